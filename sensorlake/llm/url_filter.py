"""Web addresses allowed or blocked by host rules, and by a classifier where no rule fits.

The classifier is trained on the addresses that the rules decide. It looks at
the address alone: length, depth, digits, character entropy, parameters, and
how often addresses with the same host suffix are blocked.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.boosting import BoostedTrees
from sensorlake.llm.common import UPPER

ALLOW, BLOCK = "allow", "block"
# (host and path, verdict); a rule holds for the host's subdomains too.
RULES = (("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW))
# Different addresses that the classifier is trained on, at most.
TRAINING_ROWS = 20_000


def url_parts(url: Column) -> Column:
    """Struct of ``host`` (A-Z lower-cased) and ``path``, both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.struct(
        F.translate(F.regexp_extract(url, pattern, 1), UPPER, UPPER.lower()).alias("host"),
        F.regexp_extract(url, pattern, 2).alias("path"),
    )


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none does."""
    choices = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = (F.concat(F.lit("."), host).endswith("." + domain)) & path.startswith(slash + rest)
        choices.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*choices)


def lexical_features(url: str | None) -> list[float]:
    """Length, path depth, digit ratio, character entropy and number of parameters."""
    url = url or ""
    size = max(len(url), 1)
    address, _, query = url.partition("?")
    entropy = -sum(n / size * math.log2(n / size) for n in Counter(url).values())
    digits = sum(c.isdigit() for c in url) / size
    return [len(url), address.count("/"), digits, entropy, len([p for p in query.split("&") if p])]


def suffix_rates(judged: DataFrame) -> DataFrame:
    """Per host suffix (its last two labels): the smoothed share of blocked addresses among those with a rule."""
    blocked = F.sum((F.col("verdict") == BLOCK).cast("int"))
    return judged.groupBy(F.col("suffix").alias("rated")).agg(((blocked + 1) / (F.count("verdict") + 2)).alias("rate"))


def judge_urls(pages: DataFrame, url: str = "url", rules=RULES, into: str = "filter") -> DataFrame:
    """``pages`` with a struct ``into``: ``host``, ``path``, ``rule``, ``verdict`` and ``p_block``.

    The rule's verdict holds where one fits, else the classifier's, which
    blocks from a probability of one half. Missing addresses have an empty host
    and are judged by the classifier. If the rules decide nothing, everything
    else is allowed.
    """
    columns = [c for c in pages.columns if c != into]
    rows = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(url).alias("url"), url_parts(F.col(url)).alias("u")
    ).select("row", "url", "u", matching_rule(F.col("u.host"), F.col("u.path"), rules).alias("r"))
    rows = rows.withColumn("suffix", F.regexp_extract("u.host", r"([^.]*\.?[^.]*)$", 1))
    judged = rows.select("url", "suffix", "r.verdict")
    rates = suffix_rates(judged)
    sample = (
        judged.where("verdict is not null")
        .distinct()
        .orderBy(F.xxhash64("url"), "url")
        .limit(TRAINING_ROWS)
        .join(rates, F.col("suffix") == F.col("rated"))
        .select("url", "rate", "verdict")
        .toPandas()
    )
    features = np.array([[*lexical_features(u), r] for u, r in zip(sample["url"], sample["rate"])], float).reshape(-1, 6)
    labels = (sample["verdict"] == BLOCK).to_numpy(float)
    model = BoostedTrees().fit(features, labels) if len(set(labels)) == 2 else None

    @F.pandas_udf("double")
    def p_block(urls: pd.Series, rate: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series(np.zeros(len(urls)))
        own = np.array([lexical_features(u) for u in urls], float).reshape(-1, 5)
        return pd.Series(model.predict(np.column_stack([own, rate.to_numpy(float)])))

    scored = rows.join(rates, F.col("suffix") == F.col("rated")).withColumn("p", p_block("url", "rate"))
    verdict = F.coalesce("r.verdict", F.when(F.col("p") >= 0.5, BLOCK).otherwise(ALLOW))
    return scored.select(
        *[F.col("row").getField(c).alias(c) for c in columns],
        F.struct("u.host", "u.path", "r.rule", verdict.alias("verdict"), F.col("p").alias("p_block")).alias(into),
    )

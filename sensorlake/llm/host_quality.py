"""Quality rules for documents, judged per document and per host.

Each document is measured once (words, symbols, repeated lines and repeated
three-word windows). Documents that fail the base rule go. The failures of all
rules are then summed per host, a host's failure rate is shrunk towards the
rate of all hosts by a beta prior fitted to them, and the documents of hosts
whose shrunk rate is too high go as well. A small host needs more evidence than
a large one before it is judged bad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import document_key, let, split_words, store

MIN_WORDS = 50
WINDOW = 3
# Rows of one host are spread over so many join keys, as one host can hold a third of all documents.
HOST_SPREAD = 32


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice in the text.

    Window hashes are sorted next to their positions, so the cost stays n log n
    for very long and very repetitive texts.
    """

    def covered(positions: Column) -> Column:
        # Each position covers up to the next repeated one, but at most a whole window.
        steps = F.transform(
            positions,
            lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(positions, i + 1) - p, F.lit(WINDOW))),
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeated(ranked: Column) -> Column:
        same = F.filter(
            ranked,
            lambda x, i: F.coalesce(F.get(ranked, i - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(ranked, i + 1)["h"] == x["h"], F.lit(False)),
        )
        return let(F.sort_array(F.transform(same, lambda x: x["i"])), covered)

    def from_hashes(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(ranked, repeated)
        )

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    return let(words, lambda w: F.when(F.size(w) > WINDOW, let(hashes(w), from_hashes)).otherwise(F.lit(0).cast("long")))


def text_measures(text: Column) -> Column:
    """Struct of the measures that the rules use; a missing text has no words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        split_words(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda seen: F.size(seen) - F.size(F.array_distinct(seen))).cast("long").alias("n_dup_lines"),
            repeated_window_words(words).alias("n_repeat_words"),
        ),
    )


def base_failed(m: Column) -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def rule_failed(m: Column) -> Column:
    """Whether a document counts against its host: the base rule, more than one symbol
    for every ten words, or more than one repeated line for every thirty."""
    return base_failed(m) | (10 * m["n_symbols"] > m["n_words"]) | (30 * m["n_dup_lines"] > m["n_words"])


def host_rates(measured: DataFrame, host: str, failed: str) -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by an empirical beta prior.

    The prior's mean is the mean rate of all hosts and its strength follows from
    how much those rates differ (method of moments). With one host, or hosts
    that do not differ, the prior is as strong as the mean host is large.
    """
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n"), F.sum(F.col(failed).cast("long")).alias("failures")
    )
    rate = F.col("failures") / F.col("n")
    mean, variance = F.col("mean"), F.col("variance")
    spread = mean * (1 - mean)
    prior = hosts.agg(
        F.coalesce(F.avg(rate), F.lit(0.5)).alias("mean"),
        F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("variance"),
        F.coalesce(F.avg("n"), F.lit(1.0)).alias("size"),
    ).select(
        F.struct(
            "mean",
            F.when((variance > 0) & (spread > variance), spread / F.nullif(variance, F.lit(0.0)) - 1)
            .otherwise(F.col("size"))
            .alias("strength"),
        )
    )
    hosts = hosts.withColumn("prior", prior.scalar())
    failures = F.col("failures") + F.col("prior.mean") * F.col("prior.strength")
    return hosts.select("host", "n", "failures", (failures / (F.col("n") + F.col("prior.strength"))).alias("rate"))


def judge_documents(
    docs: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    host: str = "source",
    max_host_rate: float = 0.8,
    into: str = "quality",
) -> DataFrame:
    """``docs`` with a struct column ``into``: the measures, ``base_failed``, ``host_rate`` and ``kept``.

    A document is kept unless it fails the base rule or its host's shrunk
    failure rate exceeds ``max_host_rate``. A missing or empty text has no words
    and so fails; documents without a host are judged together as one host;
    repeated rows are judged alike; an empty table gives an empty result.
    """
    columns = [c for c in docs.columns if c != into]
    # The measures are taken once; what is read several times is this narrow table.
    measured = store(
        docs.select(
            document_key(id_column, text).alias("key"), F.col(host).alias("host"), text_measures(F.col(text)).alias("m")
        ),
        "text_measures",
    )
    rates = host_rates(measured.select("host", rule_failed(F.col("m")).alias("failed")), "host", "failed").select(
        F.col("host").alias("judged"), "rate", F.explode(F.sequence(F.lit(0), F.lit(HOST_SPREAD - 1))).alias("slice")
    )
    part = F.pmod(F.col("key.hash"), F.lit(HOST_SPREAD)).cast("int")
    failed = base_failed(F.col("m"))
    verdicts = (
        measured.dropDuplicates(["key", "host"])
        .join(rates, F.col("host").eqNullSafe(F.col("judged")) & (part == F.col("slice")))
        .select(
            F.struct("key", "host").alias("judged_key"),
            F.struct(
                "m.*",
                failed.alias("base_failed"),
                F.col("rate").alias("host_rate"),
                (~failed & (F.col("rate") <= max_host_rate)).alias("kept"),
            ).alias("verdict"),
        )
    )
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
        F.struct(document_key(id_column, text).alias("key"), F.col(host).alias("host")).alias("key"),
    )
    joined = rows.join(verdicts, F.col("key") == F.col("judged_key"))
    return joined.select(*[F.col("row").getField(c).alias(c) for c in columns], F.col("verdict").alias(into))

"""Benchmark passages inside documents, found by a prefix-filtered set join.

Every benchmark text is cut into windows of consecutive words. A document that
holds a window holds the window's rarest word, so only that word, the prefix of
the window in order of rarity, is joined with the documents' words. The word's
place and the lengths of both texts must leave room for the window, and what
remains is compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import UPPER, document_key, let, store

WINDOW = 13
# Words hold letters of either case, digits and everything beyond ASCII; these lie between them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Prefix words are sent to every task only up to this many; beyond it they are joined by a shuffle.
BROADCAST_ROWS = 200_000


def raw_words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS, -1), "")


def fold(words: Column) -> Column:
    """Words with the letters A-Z, and no others, lower-cased."""
    return F.transform(words, lambda w: F.translate(w, UPPER, UPPER.lower()))


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """How often each word (in lower case) occurs over all documents.

    Words are lower-cased one by one, since beyond ASCII the result may depend on what stands beside a letter.
    """
    words = docs.select(F.explode(raw_words(F.col(text))).alias("own"))
    return words.groupBy(F.lower("own").alias("word")).agg(F.count("*").alias("n"))


def prefix_words(benchmark: DataFrame, counts: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """Per benchmark item and prefix word: the word, the stretch of windows it stands for, and their words.

    Columns: ``item``, ``word``, ``size`` (words of a window), ``before`` (words
    of the stretch before the prefix word) and ``stretch`` (all its words).
    """
    items = store(
        benchmark.select(F.col(item).cast("string").alias("item"), fold(raw_words(F.col(text))).alias("words"))
        .where(F.size("words") > 0)
        .distinct(),
        "benchmark_words",
    )
    tokens = items.select("item", "words", F.posexplode("words").alias("at", "own")).select(
        "item", "words", "at", F.lower("own").alias("word")
    )
    ranked = (
        tokens.join(counts.withColumnRenamed("word", "counted"), F.col("word") == F.col("counted"), "left")
        .groupBy("item", "words")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("at", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "at").alias("rank")))
            ).alias("ranks")
        )
    )
    size = F.least(F.size("words"), F.lit(window))
    rarest = F.transform(
        F.sequence(F.lit(0), F.size("words") - size),
        lambda s: F.struct(F.array_min(F.transform(F.slice("ranks", s + 1, size), lambda r: r["rank"])).alias("r"), s.alias("s")),
    )
    # Neighbouring windows with the same rarest word form one stretch around it.
    stretches = (
        ranked.select("item", "words", size.alias("size"), F.explode(rarest).alias("w"))
        .groupBy("item", "words", "size", F.col("w.r").alias("r"))
        .agg(F.min("w.s").alias("first"), F.max("w.s").alias("last"))
    )
    return stretches.select(
        "item",
        F.col("r.word").alias("word"),
        "size",
        (F.col("r.at") - F.col("first")).alias("before"),
        F.slice("words", F.col("first") + 1, F.col("last") - F.col("first") + F.col("size")).alias("stretch"),
    )


def verified(words: Column, candidates: Column) -> Column:
    """Windows of the candidates that the document really holds: item, start and end in its words.

    A stretch may reach beyond the document; its windows that fit are compared.
    """

    def windows(c: Column) -> Column:
        first = c["at"] - c["before"]
        skip = F.greatest(-first, F.lit(0))
        last = F.least(F.size(words) - first, F.size(c["stretch"])) - c["size"]
        own = fold(F.slice(words, first + skip + 1, last + c["size"] - skip))
        return F.when(
            last >= skip,
            let(
                own,
                lambda found: F.transform(
                    F.filter(
                        F.sequence(skip, last),
                        lambda s: F.slice(found, s - skip + 1, c["size"]) == F.slice(c["stretch"], s + 1, c["size"]),
                    ),
                    lambda s: F.struct((first + s).alias("start"), (first + s + c["size"]).alias("end"), c["item"].alias("item")),
                ),
            ),
        )

    return F.flatten(F.filter(F.transform(candidates, windows), lambda w: w.isNotNull()))


def covered_words(windows: Column) -> Column:
    """Words inside any of the windows, each counted once."""
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("end"))
    return F.aggregate(
        F.sort_array(windows),
        start,
        lambda acc, w: F.struct(
            (acc["hit"] + F.greatest(w["end"] - F.greatest(w["start"], acc["end"]), F.lit(0))).alias("hit"),
            F.greatest(acc["end"], w["end"]).alias("end"),
        ),
        lambda acc: acc["hit"],
    )


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    into: str = "benchmark",
) -> DataFrame:
    """``docs`` with a struct ``into``: ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    ``n_hit`` counts words inside a window of any item, ``items`` lists the ids
    of those items as sorted strings, and a document is contaminated when at
    least a twentieth of its words is hit. Missing and empty texts have no
    words and are clean; items without words match nothing; a repeated item
    counts once; repeated rows are judged alike.
    """
    prefixes = store(
        prefix_words(benchmark, word_counts(docs, text), item, item_text, window), "benchmark_prefixes"
    )
    bounded = prefixes.count() <= BROADCAST_ROWS
    tokens = docs.select(
        document_key(id_column, text).alias("key"), F.posexplode(raw_words(F.col(text))).alias("at", "own")
    ).select("key", "at", F.lower("own").alias("token"))
    if bounded:
        # A first look with the bare words keeps nearly all tokens from meeting the wider rows.
        wanted = F.broadcast(prefixes.select(F.col("word").alias("wanted")).distinct())
        tokens = tokens.join(wanted, F.col("token") == F.col("wanted"), "left_semi")
    found = tokens.distinct().join(F.broadcast(prefixes) if bounded else prefixes, F.col("token") == F.col("word"))
    candidates = found.groupBy(F.col("key").alias("found_key")).agg(
        F.collect_list(F.struct("at", "before", "size", "item", "stretch")).alias("candidates")
    )
    columns = [c for c in docs.columns if c != into]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), document_key(id_column, text).alias("key")
    ).join(candidates, F.col("key") == F.col("found_key"), "left")

    def outcome(words: Column) -> Column:
        found = F.when(F.col("candidates").isNotNull(), verified(words, F.col("candidates")))
        return let(
            found,
            lambda w: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.coalesce(covered_words(w), F.lit(0).cast("long")).alias("n_hit"),
                F.coalesce(
                    F.sort_array(F.array_distinct(F.transform(w, lambda x: x["item"]))), F.array().cast("array<string>")
                ).alias("items"),
            ),
        )

    rows = rows.withColumn("o", let(raw_words(F.col("row").getField(text)), outcome))
    hit = (F.col("o.n_hit") > 0) & (20 * F.col("o.n_hit") >= F.col("o.n_words"))
    return rows.select(
        *[F.col("row").getField(c).alias(c) for c in columns],
        F.struct("o.*", hit.alias("contaminated")).alias(into),
    )

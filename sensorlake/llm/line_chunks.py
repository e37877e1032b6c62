"""Removal of passages of two lines or more that repeat across documents.

Every text is cut into chunks of at least two lines. Where a chunk ends depends
on hashes of the few lines around the cut, not on the position in the text, so
a passage is cut alike wherever it stands. A passage seldom begins and ends at
cuts, so every pair of neighbouring lines is looked up as well; pairs that
overlap make up the whole passage. Chunks and pairs whose hashes occur more than
once in the whole table are compared byte by byte, and the lines of every
occurrence but the first go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import document_key, let, store


WORDS = r"[^\x20\x09-\x0D]"
# Anchored and without backtracking, so a long line is read once and not from each of its characters.
TWO_LINES_WITH_WORDS = r"\A[\x20\x09-\x0D]*+[^\n]*+\n[\x20\x09-\x0D]*+" + WORDS


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def chunk_starts(lines: Column) -> Column:
    """The places in ``lines`` where a chunk begins.

    A rolling hash over the hashes of two neighbouring lines marks candidate
    cuts. A candidate right after another one is no cut, so chunks have two
    lines at least; a text of up to three lines is one chunk.
    """

    def marks(hashes: Column) -> Column:
        """Element i: whether the lines i and i + 1 mark a candidate cut between them."""
        return F.transform(
            F.slice(hashes, 2, F.size(hashes)), lambda h, i: F.pmod(F.xxhash64(F.get(hashes, i), h), F.lit(2)) == 0
        )

    def starts(marked: Column, n: Column) -> Column:
        def cut(i: Column) -> Column:
            return (i == 0) | ((i > 1) & (i < n - 1) & F.get(marked, i - 1) & ~F.get(marked, i - 2))

        return F.filter(F.sequence(F.lit(0), n - 1), cut)

    hashes = F.transform(lines, lambda line: F.xxhash64(line))
    return let(let(hashes, marks), lambda marked: starts(marked, F.size(lines)))


def chunk_bounds(lines: Column) -> Column:
    """The first and last line of every chunk."""

    def bounds(starts: Column) -> Column:
        last = lambda k: F.coalesce(F.get(starts, k + 1), F.size(lines)) - 1
        return F.transform(starts, lambda start, k: F.struct(start.alias("first"), last(k).alias("last")))

    return let(chunk_starts(lines), bounds)


def pair_bounds(lines: Column) -> Column:
    """The first and last line of every pair of neighbours among the lines with words.

    White lines between the two belong to the pair.
    """
    return let(
        F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.get(lines, i).rlike(WORDS)),
        lambda full: F.transform(
            F.slice(full, 2, F.size(full)), lambda last, k: F.struct(F.get(full, k).alias("first"), last.alias("last"))
        ),
    )


def all_bounds(lines: Column) -> Column:
    """The bounds of all chunks and pairs, each once.

    Both bounds travel in one number, because Spark finds equal numbers by hash
    but compares every struct with every other. The higher half is the distance
    to the last line; two neighbouring line numbers would give few distinct hashes.
    """
    bits = F.lit(2**32)

    def number(bounds: Column) -> Column:
        first, last = bounds.getField("first"), bounds.getField("last")
        return (last - first) * bits + first

    def bounds_of(n: Column) -> Column:
        first = (n % bits).cast("int")
        return F.struct(first.alias("first"), (first + F.shiftright(n, 32).cast("int")).alias("last"))

    numbers = F.array_union(F.transform(chunk_bounds(lines), number), F.transform(pair_bounds(lines), number))
    return F.transform(numbers, bounds_of)


def stretch(lines: Column, bounds: Column) -> Column:
    first, last = bounds.getField("first"), bounds.getField("last")
    return F.array_join(F.slice(lines, first + 1, last - first + 1), "\n")


def line_chunks(text: Column) -> Column:
    """The text as an array of chunks; joined by line feeds they give the text again."""
    return let(
        split_lines(text), lambda lines: F.transform(chunk_bounds(lines), lambda bounds: stretch(lines, bounds))
    )


def hashed_stretches(text: Column) -> Column:
    """Bounds and two independent hashes of all chunks and pairs that have two lines with words at least."""

    def hashed(lines: Column, bounds: Column) -> Column:
        def entry(body: Column) -> Column:
            hashes = F.struct(F.xxhash64(body).alias("a"), F.xxhash64(F.lit(1), body).alias("b"))
            return F.when(body.rlike(TWO_LINES_WITH_WORDS), F.struct(bounds.alias("bounds"), hashes.alias("hash")))

        return let(stretch(lines, bounds), entry)

    return let(
        split_lines(text),
        lambda lines: F.array_compact(F.transform(all_bounds(lines), lambda bounds: hashed(lines, bounds))),
    )


def repeated_lines(docs: DataFrame, text: str, id_column: str) -> DataFrame:
    """Per document, the bounds of its chunks and pairs that an earlier document or place already has."""
    texts = docs.select(document_key(id_column, text).alias("key"), F.col(text).alias("body"))
    places = texts.select("key", F.explode(hashed_stretches(F.col("body"))).alias("at")).select("key", "at.*")
    shared = places.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select(F.col("hash").alias("shared"))
    # Written before the joins, so that Spark can split the many places of a common passage over tasks.
    shared = store(shared, "shared_hashes")
    suspects = store(places.join(shared, F.col("hash") == F.col("shared"), "left_semi"), "shared_places")
    # Only the texts of suspects travel to the comparison, and once from each task.
    wanted = suspects.groupBy(F.col("key").alias("wanted_key")).agg(
        F.collect_set(F.struct("bounds", "hash")).alias("wanted")
    )

    def with_body(lines: Column) -> Column:
        body = lambda place: stretch(lines, place.getField("bounds")).alias("body")
        return F.transform("wanted", lambda w: F.struct(*[w.getField(c).alias(c) for c in ("bounds", "hash")], body(w)))

    bodies = texts.join(wanted, F.col("key") == F.col("wanted_key")).select(
        "key", F.explode(let(split_lines(F.col("body")), with_body)).alias("at")
    )
    bodies = bodies.select("key", "at.bounds", "at.hash", "at.body")
    first = (
        bodies.groupBy(F.col("hash").alias("first_hash"))
        .agg(F.min(F.struct("key", "bounds")).alias("first"), F.min("body").alias("least"), F.max("body").alias("most"))
        .where(F.col("least") == F.col("most"))
        .select("first_hash", "first")
    )
    later = suspects.join(store(first, "first_places"), F.col("hash") == F.col("first_hash"))
    later = later.where(F.struct("key", "bounds") != F.col("first"))
    return later.groupBy("key").agg(F.collect_set("bounds").alias("removed"))


def remove_repeated_chunks(
    docs: DataFrame, text: str = "text", id_column: str = "doc_id", into: str = "chunks"
) -> DataFrame:
    """``docs`` with the repeated passages taken out of ``text`` and a struct ``into`` of counts.

    ``into`` holds ``n_chunks`` and ``n_removed``, the number of chunks that
    lost lines. The first occurrence, by id and place, stays. Texts without a
    line feed are never changed, nor are missing ones; rows that repeat an id
    and text are one document and keep the same lines; an empty table gives an
    empty result.
    """
    columns = [c for c in docs.columns if c != into]
    removed = repeated_lines(docs, text, id_column).withColumnRenamed("key", "removed_key")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), document_key(id_column, text).alias("key")
    ).join(removed, F.col("key") == F.col("removed_key"), "left")
    body = F.col("row").getField(text)

    def outcome(lines: Column, chunks: Column, gone: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        chunk_of_line = F.flatten(
            F.transform(chunks, lambda c, k: F.array_repeat(k, c.getField("last") - c.getField("first") + 1))
        )
        touched = let(chunk_of_line, lambda of: F.array_distinct(F.transform(gone, lambda i: F.get(of, i))))
        return F.struct(
            F.size(chunks).alias("n_chunks"),
            F.size(touched).alias("n_removed"),
            F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n").alias("text"),
        )

    gone = F.array_distinct(
        F.flatten(F.transform("removed", lambda r: F.sequence(r.getField("first"), r.getField("last"))))
    )
    changed = let(
        split_lines(body),
        lambda lines: let(chunk_bounds(lines), lambda chunks: let(gone, lambda g: outcome(lines, chunks, g))),
    )
    rows = rows.withColumn("outcome", F.when(F.col("removed").isNotNull(), changed))
    return rows.select(
        *[
            F.coalesce(F.col("outcome.text"), body).alias(c) if c == text else F.col("row").getField(c).alias(c)
            for c in columns
        ],
        F.struct(
            F.col("outcome.n_chunks").alias("n_chunks"),
            F.coalesce(F.col("outcome.n_removed"), F.lit(0)).alias("n_removed"),
        ).alias(into),
    )

"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint sums up all word shingles of a text in 64 bits. Two texts are
near duplicates when their fingerprints differ in few bits. All distinct
fingerprints are compared: they are dealt into tiles by population count, and
only tiles whose counts can lie within the radius meet. Inside a task, cells of
equal population counts are compared with exclusive-or and bit counts, again
only where the counts allow a match.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import document_key, store
from sensorlake.llm.components import connected_components

SHINGLE = 4
MAX_BITS = 4
HASH_SEED = 42
# Fingerprints in one tile: two tiles take a megabyte and a comparison takes seconds.
TILE = 65_536


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Signed 64-bit SimHash of a text: bit i is set if it is set in over half of the shingle hashes.

    Letters A-Z are lower-cased. A text with fewer words than a shingle is one
    shingle; a text without words (or a missing one) has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(line, HASH_SEED)]
    else:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
        ends = (starts + sizes)[shingle - 1 :].tolist()
        hashes = [xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0) > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def _cells(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values sorted by the population counts of their four 16-bit parts, the cells' counts and bounds."""
    counts = np.bitwise_count(np.ascontiguousarray(values).view(np.uint16).reshape(-1, 4)).astype(np.int64)
    key = counts @ np.array([17**3, 17**2, 17, 1])
    order = np.argsort(key, kind="stable")
    _, first = np.unique(key[order], return_index=True)
    return order, counts[order][first], np.append(first, len(values))


def tile_links(left: np.ndarray, right: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Links between close fingerprints of two tiles, reduced to a forest.

    Within a group of many close fingerprints the number of pairs grows with
    the square of its size. A link is only returned if it joins two groups that
    earlier links have not joined, which keeps every group connected.
    """
    values = np.concatenate([left, right])
    parent = np.arange(len(values))

    def roots(nodes: np.ndarray) -> np.ndarray:
        while not np.array_equal(above := parent[nodes], nodes):
            parent[nodes] = parent[above]
            nodes = above
        return nodes

    def root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = int(parent[node])
        return node

    order_l, counts_l, bounds_l = _cells(left)
    order_r, counts_r, bounds_r = _cells(right)
    sorted_l, sorted_r = left[order_l], right[order_r]
    links = []
    for cell, counts in enumerate(counts_l):
        near = np.flatnonzero(np.abs(counts_r - counts).sum(axis=1) <= max_bits)
        if not len(near):
            continue
        at = np.concatenate([np.arange(bounds_r[k], bounds_r[k + 1]) for k in near])
        others = sorted_r[at]
        for start in range(bounds_l[cell], bounds_l[cell + 1], 64):
            own = np.arange(start, min(start + 64, bounds_l[cell + 1]))
            i, j = np.nonzero(np.bitwise_count(sorted_l[own][:, None] ^ others[None, :]) <= max_bits)
            if not len(i):
                continue
            a, b = order_l[own[i]], order_r[at[j]] + len(left)
            top_a, top_b = roots(a), roots(b)
            _, once = np.unique(np.stack([top_a, top_b]), axis=1, return_index=True)
            for k in once[top_a[once] != top_b[once]]:
                x, y = root(int(a[k])), root(int(b[k]))
                if x != y:
                    parent[y] = x
                    if values[a[k]] != values[b[k]]:
                        links.append((values[a[k]], values[b[k]]))
    return np.array(links, np.int64).reshape(-1, 2)


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``prints`` (column ``print``) within ``max_bits`` bits.

    Bands of ``max_bits`` + 1 population counts are cut into tiles of bounded
    size by hash. A tile meets the tiles of its own and the next band.
    """
    banded = prints.select("print", F.floor(F.bit_count("print") / (max_bits + 1)).cast("int").alias("band"))
    sizes = {row["band"]: -(-row["n"] // tile) for row in banded.groupBy("band").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b"))
    # At most 65 bands, so these are small literals however many fingerprints there are.
    tiles_of = F.create_map(*[F.lit(x) for band in sizes for x in (band, sizes[band])])
    own = F.pmod(F.xxhash64("print"), tiles_of[F.col("band")]).cast("int")
    dealt = banded.select("print", "band", own.alias("slot"))
    same = F.transform(
        F.sequence(F.lit(0), tiles_of[F.col("band")] - 1),
        lambda k: F.struct(
            F.col("band").alias("low"),
            F.least("slot", k).alias("x"),
            F.lit(0).alias("step"),
            F.greatest("slot", k).alias("y"),
            (F.col("slot") <= k).alias("left"),
            (F.col("slot") >= k).alias("right"),
        ),
    )

    def across(band: Column, left: bool) -> Column:
        """Tile pairs with the next band up (``left``) or down."""
        n = tiles_of[band + 1 if left else band - 1]
        return F.when(n.isNotNull(), F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda k: F.struct(
                (band if left else band - 1).alias("low"),
                (F.col("slot") if left else k).alias("x"),
                F.lit(1).alias("step"),
                (k if left else F.col("slot")).alias("y"),
                F.lit(left).alias("left"),
                F.lit(not left).alias("right"),
            ),
        )).otherwise(F.filter(same, lambda _: F.lit(False)))

    meetings = F.concat(same, across(F.col("band"), True), across(F.col("band"), False))
    pairs = dealt.select("print", F.explode(meetings).alias("m")).select("print", "m.*")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        values = group["print"].to_numpy(np.int64)
        found = tile_links(values[group["left"].to_numpy()], values[group["right"].to_numpy()], max_bits)
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    return pairs.groupBy("low", "x", "step", "y").applyInPandas(compare, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    shingle: int = SHINGLE,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Per row of ``docs``: ``key``, ``doc_id``, ``print`` and ``root``, equal for all rows of one group.

    Documents belong together if a chain of fingerprints leads from one to the
    other with at most ``max_bits`` differing bits in each step. Missing and
    empty texts share fingerprint zero. Repeated rows and missing ids are
    allowed; an empty table gives an empty result.
    """
    prints = store(
        docs.select(
            document_key(id_column, text).alias("key"),
            F.col(id_column).alias("doc_id"),
            fingerprints(F.col(text), shingle).alias("print"),
        ),
        "fingerprints",
    )
    distinct = store(prints.select("print").distinct(), "distinct_fingerprints")
    roots = connected_components(close_fingerprints(distinct, max_bits))
    return prints.join(roots, F.col("print") == F.col("node"), "left").select(
        "key", "doc_id", "print", F.coalesce("root", "print").alias("root")
    )


def with_component(groups: DataFrame) -> DataFrame:
    """``groups`` with ``component_id``, the smallest document id of the group."""
    lowest = groups.groupBy(F.col("root").alias("group")).agg(F.min("doc_id").alias("component_id"))
    return groups.join(lowest, F.col("root") == F.col("group")).drop("group")


def drop_near_duplicates(docs: DataFrame, text: str = "text", id_column: str = "doc_id", **options) -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest id, with all its columns."""
    groups = near_duplicate_groups(docs, text, id_column, **options)
    first = groups.groupBy("root").agg(F.min("key").alias("first")).select("first")
    rows = docs.select(F.struct("*").alias("row"), document_key(id_column, text).alias("key"))
    kept = rows.join(first, F.col("key") == F.col("first"), "left_semi")
    return kept.dropDuplicates(["key"]).select("row.*")

"""Removal of long byte strings that occur more than once, found by their hashes.

Not every position of a corpus has to be compared for that: in every 200-byte
string the 100-byte window of the smallest hash is chosen by content alone, so
both occurrences choose the same one. Spark groups these sampled windows; where
one is unique, so is every string around it. Where one repeats, the hashes of
the whole stretches around it are compared next, and only where a stretch is
unique those of the single 200-byte strings in it.

A hot string would send all its copies to one task. So copies that meet within a
batch settle each other there, and only one of them goes on to meet the copies of
other batches. Strings count as equal when 96 bits of two separate hashes agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import store

LENGTH = 200
HALF = LENGTH // 2
PLACES = 2**20
# Strings whose hashes are held at a time.
STRINGS_AT_ONCE = 1_000_000
# A random odd multiplier and one random value per byte make the rolling hash.
_RANDOM = np.random.default_rng(20)
STEP = int(_RANDOM.integers(2**62, dtype=np.uint64)) * 2 + 1
STEP_BACK = pow(STEP, -1, 2**64)
BYTE = _RANDOM.integers(2**64, size=256, dtype=np.uint64)
CHECK_STEP = int(_RANDOM.integers(2**30)) * 2 + 1
CHECK_STEP_BACK = pow(CHECK_STEP, -1, 2**32)
CHECK_BYTE = _RANDOM.integers(2**32, size=256, dtype=np.uint32)
MIX = np.uint64(0x9E3779B97F4A7C15)
# Texts are shuffled twice, in two thirds of the space that Spark's own compression of shuffled rows needs.
PACKED = "zstd"


def packed_texts(docs: DataFrame) -> DataFrame:
    """``docs`` (columns ``row`` and ``text``) with each text as ``size`` bytes of UTF-8, compressed in ``packed``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text or "").encode() for text in batch["text"].to_pylist()]
            columns = [pa.array(map(len, texts), pa.int64()), pa.array([pa.compress(t, PACKED, asbytes=True) for t in texts], pa.binary())]
            others = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in others), *columns], [*others, "size", "packed"])

    kept = docs.drop("text").schema
    return docs.mapInArrow(pack, kept.add("size", "long").add("packed", "binary"))


def unpacked(packed: bytes, size: int) -> bytes:
    return pa.decompress(packed, size, PACKED, asbytes=True) if size else b""


def _powers(base: int, n: int, kind: type = np.uint64) -> np.ndarray:
    steps = np.full(n + 1, base, kind)
    steps[0] = 1
    return np.multiply.accumulate(steps, dtype=kind)


class Hashes:
    """Hashes of any stretch of a text in constant time, from sums over its prefixes."""

    def __init__(self, data: bytes):
        self.codes = np.frombuffer(data, np.uint8)
        terms = BYTE[self.codes] * _powers(STEP, len(data))[:-1]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        self.back = _powers(STEP_BACK, len(data))
        terms = CHECK_BYTE[self.codes] * _powers(CHECK_STEP, len(data), np.uint32)[:-1]
        self.check_sums = np.concatenate([np.zeros(1, np.uint32), np.cumsum(terms, dtype=np.uint32)])
        self.check_back = _powers(CHECK_STEP_BACK, len(data), np.uint32)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.back[start]
        value = (value ^ (value >> np.uint64(32))) * MIX
        return value ^ (value >> np.uint64(29))

    def check(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A second, shorter hash by other random values."""
        return ((self.check_sums[end] - self.check_sums[start]) * self.check_back[start]).view(np.int32)


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every window, from running minima within blocks of the window's width."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def sampled_windows(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts that choose the same window.

    Returns the window's hash, both hashes of the whole stretch that the run's
    strings cover, and the first and last start of every run.
    """
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 5
    hashes = Hashes(data)
    at = np.arange(len(data) - HALF + 1)
    halves = hashes.of(at, at + HALF)
    # The lowest bits hold the place, so of equal windows (in periodic text) each string chooses one.
    place = np.uint64(PLACES - 1)
    ranks = (halves & ~place) | (at.astype(np.uint64) & place)
    starts = at[: len(at) - HALF]
    low = (_window_minimum(ranks, HALF + 1) & place).astype(np.int64)
    chosen = starts + (low - starts) % PLACES
    cut = np.flatnonzero(chosen[1:] != chosen[:-1]) + 1
    first = np.append(0, cut)
    last = np.append(cut, len(chosen)) - 1
    stretch = hashes.of(first, last + LENGTH) ^ (last - first).astype(np.uint64)
    return halves[chosen[first]].view(np.int64), stretch.view(np.int64), hashes.check(first, last + LENGTH), first, last


def _settled(found: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """Let equal rows of a batch meet: the first stands for all of them, with their number in ``copies``.

    The others are known to repeat. They count two copies, and a ``spread`` of
    their own keeps them apart from the group that the first one joins.
    """
    again = found.duplicated(keys).to_numpy()
    copies = found.groupby(keys, sort=False)[keys[0]].transform("size")
    return found.assign(copies=np.where(again, 2, copies), spread=np.where(again, np.arange(len(found)), -1))


def _runs(docs: DataFrame) -> DataFrame:
    names = ["half", "stretch", "check", "first", "last"]

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sampled_windows((text or "").encode()) for text in batch["text"]]
            if found:
                rows = pd.DataFrame(dict(zip(names, (np.concatenate(column) for column in zip(*found)))))
                rows["row"] = np.repeat(batch["row"].to_numpy(), [len(f[0]) for f in found])
                yield _settled(rows, ["half", "stretch", "check"])[[*names, "row", "copies", "spread"]]

    schema = "half long, stretch long, check int, first int, last int, row long, copies int, spread int"
    return docs.select("row", "text").mapInPandas(runs, schema)


def repeated_starts(docs: DataFrame) -> DataFrame:
    """Per document (column ``row``): ranges of starts whose 200-byte string occurs elsewhere too."""
    by_half = Window.partitionBy("half", "spread")
    by_stretch = Window.partitionBy("half", "spread", "stretch", "check")
    ranked = (
        _runs(docs)
        .withColumn("same", F.sum("copies").over(by_stretch))
        .withColumn("place", F.row_number().over(by_stretch.orderBy("row", "first")))
        .withColumn("alike", F.sum("copies").over(by_half))
        .where("alike > 1")
    )
    ranked = store(
        ranked.select("row", "first", "last", (F.col("same") > 1).alias("whole"), (F.expr("alike > same and place = 1")).alias("open")),
        "ranked_windows",
    )
    # Of equal stretches one is enough to tell which strings others share with them.
    unsure = ranked.where("open").groupBy(F.col("row").alias("in_row")).agg(
        F.collect_list(F.struct("first", "last", "whole")).alias("runs")
    )

    def strings_of(row: int, data: bytes, runs) -> pd.DataFrame:
        starts = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in runs])
        needed = np.concatenate([np.full(r["last"] + 1 - r["first"], not r["whole"]) for r in runs])
        hashes = Hashes(data)
        full, check = hashes.of(starts, starts + LENGTH), hashes.check(starts, starts + LENGTH)
        return pd.DataFrame({"full": full.view(np.int64), "check": check, "row": row, "start": starts, "needed": needed})

    def positions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def met() -> pd.DataFrame:
            strings = _settled(pd.concat(held), ["full", "check"])
            held.clear()
            return strings[(strings["spread"] < 0) | strings["needed"]]

        for batch in batches:
            for row, size, packed, runs in zip(batch["row"], batch["size"], batch["packed"], batch["runs"]):
                held.append(strings_of(row, unpacked(packed, size), runs))
                if sum(map(len, held)) > STRINGS_AT_ONCE:
                    yield met()
        if held:
            yield met()

    strings = (
        packed_texts(docs)
        .join(unsure, F.col("row") == F.col("in_row"))
        .select("row", "size", "packed", "runs")
        .mapInPandas(positions, "full long, check int, row long, start int, needed boolean, copies int, spread int")
    )
    copies = F.sum("copies").over(Window.partitionBy("full", "check", "spread"))
    found = strings.withColumn("n", copies).where("n > 1 and needed")
    return ranked.where("whole").select("row", "first", "last").unionByName(
        found.select("row", F.col("start").alias("first"), F.col("start").alias("last"))
    )


def remove_repeated_strings(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, ``kept`` (the bytes left) and ``n_spans``.

    Every byte covered by a 200-byte string that also starts anywhere else, in
    the same text or another, is removed; all occurrences go. Texts are UTF-8
    bytes, and a missing text is empty. Rows that repeat a document repeat its
    strings, so both lose them. Ids keep their type and may be missing. An empty
    table gives an empty result.
    """
    numbered = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), F.col(text).alias("text")
    )
    removed = repeated_starts(numbered.select("row", "text")).groupBy(F.col("row").alias("in_row")).agg(
        F.collect_list(F.struct("first", "last")).alias("runs")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("runs")
            ends = runs.offsets.to_numpy()
            firsts, lasts = (column.to_numpy() for column in runs.values.flatten())
            n_bytes, kept, n_spans = [], [], []
            for i, (packed, size) in enumerate(zip(batch.column("packed").to_pylist(), batch.column("size").to_pylist())):
                data = unpacked(packed, size)
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, firsts[ends[i] : ends[i + 1]], 1)
                np.add.at(change, lasts[ends[i] : ends[i + 1]] + LENGTH, -1)
                gone = np.cumsum(change)[:-1] > 0
                n_bytes.append(len(data))
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
                n_spans.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
            found = {"n_bytes": pa.array(n_bytes, pa.int64()), "kept": pa.array(kept, pa.binary()), "n_spans": pa.array(n_spans, pa.int64())}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | found)

    joined = packed_texts(numbered).join(removed, F.col("row") == F.col("in_row"), "left").select("doc_id", "size", "packed", "runs")
    id_type = numbered.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"doc_id {id_type}, n_bytes long, kept binary, n_spans long")

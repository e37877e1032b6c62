"""A word model by deleted interpolation, learned from the corpus that it scores.

The probability of a word after its predecessor mixes three estimates: how
often it followed that predecessor, how often it occurs at all, and a uniform
share for words never seen. How much each counts depends on how frequent the
predecessor is; those weights are learned by expectation-maximisation from
occurrences in a part of the training documents that the estimates leave out.

Every word is a context of its own. Texts are turned into numbers once, in
slices of a few megabytes. A slice sends each of its different words and pairs
of words once, with its own count, to the place where the counts of all slices
are added up, and gets the sums back. So what travels grows with the corpus, and
a frequent word or pair is no more work than a rare one. The sums of frequent
ones are in every task and are not sent back to each slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import store

# Documents are dealt into folds by a checksum of their id.
FOLDS, HELD_OUT, WEIGHTS = 7, 2, 3
# Words that make up this share of the corpus have their counts in every task.
WORD_SHARE = 1e-6
# So have pairs of words that make up this share.
PAIR_SHARE = 1e-5
# Contexts whose frequencies lie within a factor of four share their weights.
BUCKET_BASE = 4
BUCKETS = 34
END = xxhash.xxh64_intdigest(b"\n")
MIX = np.uint64(0x1E3779B97F4A7C15)
ROUNDS = 40
# Text that a task holds as numbers at a time, and tokens whose counts meet in one group.
SLICE_BYTES = 6_000_000
GROUP_TOKENS = 1_200_000


def fold(doc_id: str = "doc_id"):
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(FOLDS)).cast("int")


def packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte, so that leading zeros take no room."""
    planes = values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(np.int64).ravel()


def numbered_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the different words (A-Z lower-cased), the number of each token's word, and tokens per text.

    Every text is closed by an end, which is word 0.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words, text = split.flatten(), pc.list_parent_indices(split)
    kept = pc.greater(pc.binary_length(words), 0)
    words = words.filter(kept).dictionary_encode()
    length = np.bincount(text.filter(kept).to_numpy(), minlength=len(texts))
    hashes = map(xxhash.xxh64_intdigest, words.dictionary.cast(pa.binary()).to_pylist())
    code = np.insert(words.indices.to_numpy().astype(np.int64) + 1, np.cumsum(length), 0)
    return np.array([END, *hashes], np.uint64), code, length + 1


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as numbers; those that the weights are learned from have slices of their own."""
    for batch in batches:
        learning = pc.fill_null(pc.equal(batch["fold"], WEIGHTS), False)
        for part in (batch.filter(learning), batch.filter(pc.invert(learning))):
            size = np.cumsum(pc.fill_null(pc.binary_length(part["text"]), 0).to_numpy().astype(np.int64))
            cuts = np.flatnonzero(np.diff(size // SLICE_BYTES, prepend=-1, append=-1))
            for start, end in zip(cuts, cuts[1:]):
                docs = part.slice(start, end - start)
                word, code, length = numbered_words(docs["text"])
                # A missing id is in no fold, so it is left out of training as well.
                trained = pc.fill_null(pc.not_equal(docs["fold"], HELD_OUT), False)
                kept = [docs["doc_id"], trained, pa.array(length)]
                sink = pa.BufferOutputStream()
                block = pa.RecordBatch.from_arrays(kept, ["doc_id", "trained", "length"])
                with pa.ipc.new_stream(sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(block)
                row = {"learning": docs["fold"][0].as_py() == WEIGHTS, "n_words": len(word), "n_tokens": len(code)}
                row |= {"n_trained": int(length[trained.to_numpy(zero_copy_only=False)].sum())}
                row |= {"docs": sink.getvalue().to_pybytes(), "words": packed(word), "tokens": packed(code)}
                yield pa.RecordBatch.from_pylist([row])


SLICE = "learning boolean, n_words long, n_tokens long, n_trained long, docs binary, words binary, tokens binary"


class Slice:
    """The different words and pairs of a slice, and where they stand in its documents.

    ``key`` holds the words' keys, which are odd, and then those of the pairs, which are even.
    """

    def __init__(self, row: dict):
        self.docs = pa.ipc.open_stream(row["docs"]).read_all()
        self.length = self.docs["length"].to_numpy()
        hashes = unpacked(row["words"], row["n_words"]).view(np.uint64)
        self.token = unpacked(row["tokens"], row["n_tokens"])
        # Every text ends in word 0, which so stands before the next one's first word.
        pair, self.pair = np.unique(self.token * len(hashes) + np.append(0, self.token[:-1]), return_inverse=True)
        self.word, self.before = np.divmod(pair, len(hashes))
        of_word, of_before = hashes[self.word], hashes[self.before]
        pair_key = (of_word ^ (of_word >> np.uint64(31))) * MIX + of_before
        self.key = np.concatenate([hashes | np.uint64(1), pair_key & ~np.uint64(1)])
        self.order = np.argsort(self.key)

    def trained(self) -> np.ndarray:
        """How often each key occurs in the slice's training documents."""
        counted = np.repeat(self.docs["trained"].to_numpy(), self.length)
        n_words = len(self.key) - len(self.word)
        n = [np.bincount(self.token[counted], minlength=n_words), np.bincount(self.pair[counted], minlength=len(self.word))]
        return np.concatenate(n)


class Counts:
    """Counts of the frequent words and pairs."""

    def __init__(self, key: np.ndarray, n: np.ndarray):
        order = np.argsort(key)
        self.key, self.n = key[order], n[order]

    def fill(self, key: np.ndarray, n: np.ndarray) -> None:
        """Put the counts of those keys that are frequent into ``n``."""
        if len(self.key):
            at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
            found = self.key[at] == key
            n[found] = self.n[at[found]]


def deal(cut: DataFrame, groups: int) -> DataFrame:
    """Every slice's keys in rising order and its own counts, cut into ranges of keys that share a ``group``."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                found = Slice(row)
                key, n = found.key[found.order], found.trained()[found.order]
                group, first = np.unique((key >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32), return_index=True)
                ends = np.append(first[1:], len(key))
                columns = {"slice": [row["slice"]] * len(group), "learning": [row["learning"]] * len(group)}
                columns |= {"group": group.astype(np.int64), "size": ends - first}
                columns |= {"keys": [packed(np.diff(key[a:b], prepend=np.uint64(0))) for a, b in zip(first, ends)]}
                yield pa.RecordBatch.from_pydict(columns | {"n": [packed(n[a:b]) for a, b in zip(first, ends)]})

    return cut.mapInArrow(ranges, "slice long, learning boolean, group long, size long, keys binary, n binary")


def add_up(dealt: DataFrame, least_word: float, least_pair: float) -> DataFrame:
    """The counts over all slices, sent back to every slice in the order of its keys.

    ``n_main`` leaves out the slices that the weights are learned from. Keys with
    at least ``least_word`` or ``least_pair`` occurrences get zeros; each group
    returns them once, in a row without ``slice``, with its number of words.
    """

    def total(blocks: pa.Table) -> pa.Table:
        rows = blocks.to_pylist()
        sizes = [r["size"] for r in rows]
        key = np.concatenate([np.cumsum(unpacked(r["keys"], r["size"]).view(np.uint64)) for r in rows])
        n = np.concatenate([unpacked(r["n"], r["size"]) for r in rows])
        order = np.argsort(key)
        key = key[order]
        new = np.append(True, key[1:] != key[:-1])
        starts = np.flatnonzero(new)
        at = np.empty_like(order)
        at[order] = np.cumsum(new) - 1
        key = key[starts]
        main = np.repeat([not r["learning"] for r in rows], sizes)
        sums = {"n_main": np.add.reduceat((n * main)[order], starts), "n": np.add.reduceat(n[order], starts)}
        is_word = key % np.uint64(2) == 1
        often = sums["n"] >= np.where(is_word, least_word, least_pair)
        shared = {"slice": None, "learning": None, "group": rows[0]["group"], "size": int(often.sum())}
        shared |= {"keys": packed(key[often]), "n_words": int((is_word & (sums["n"] > 0)).sum())}
        found = [shared | {c: packed(s[often]) for c, s in sums.items()}]
        ends = np.cumsum(sizes)
        for r, a, b in zip(rows, ends - sizes, ends):
            back = {c: packed(np.where(often, 0, s)[at[a:b]]) for c, s in sums.items()}
            found.append(r | back | {"keys": None, "n_words": 0})
        return pa.Table.from_pylist(found, schema)

    kinds = {"slice": pa.int64(), "learning": pa.bool_(), "group": pa.int64(), "size": pa.int64(), "keys": pa.binary()}
    schema = pa.schema(kinds | {"n_words": pa.int64(), "n_main": pa.binary(), "n": pa.binary()})
    columns = "slice long, learning boolean, group long, size long, keys binary, n_words long, n_main binary, n binary"
    return dealt.groupBy("group").applyInArrow(total, columns)


def with_counts(rows: pa.Table, often: Counts) -> tuple[Slice, np.ndarray, np.ndarray]:
    """A slice from its own row and the rows sent back to it, with the counts of its words and of its pairs."""
    rows = sorted(rows.to_pylist(), key=lambda r: r["group"])
    found = Slice(rows[0])
    n = np.empty(len(found.key), np.int64)
    n[found.order] = np.concatenate([unpacked(r["counts"], r["size"]) for r in rows[1:]])
    often.fill(found.key, n)
    return found, *np.split(n, [len(n) - len(found.word)])


def shares(n_context: np.ndarray, n_pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair its context's bucket and its share after the context."""
    bucket = np.where(n_context > 0, np.log(np.maximum(n_context, 1)) // np.log(BUCKET_BASE) + 1, 0).astype(int)
    return bucket, n_pair / np.maximum(n_context, 1)


def learn_weights(events: pd.DataFrame) -> np.ndarray:
    """Weights of the three estimates per bucket, by expectation-maximisation.

    ``events`` holds ``bucket``, ``pair`` and ``word`` (estimates relative to the
    uniform one) and ``n``. A bucket without events keeps the starting weights.
    """
    weights = np.tile([0.4, 0.5, 0.1], (BUCKETS, 1))
    bucket, n = events["bucket"].to_numpy(int), events["n"].to_numpy(float)
    shares = np.stack([events["pair"], events["word"], np.ones(len(events))], axis=1).astype(float)
    for _ in range(ROUNDS):
        mix = weights[bucket] * shares
        mix *= (n / mix.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, mix[:, k], BUCKETS) for k in range(3)], axis=1) + 1e-3
        seen = np.bincount(bucket, n, BUCKETS) > 0
        weights[seen] = (sums / sums.sum(axis=1, keepdims=True))[seen]
    return weights


def score_documents(docs: DataFrame) -> DataFrame:
    """Per document id: ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``docs`` holds ``doc_id`` and ``text``. Both scores are log10 probabilities
    of the whole text, by add-one word counts and by the interpolated model.
    A missing text is empty and has the closing token only. Rows that share an
    id, or have none, are scored together as one document in several parts.
    """
    cut = docs.select("doc_id", "text", fold().alias("fold")).mapInArrow(slices, SLICE)
    cut = store(cut.withColumn("slice", F.monotonically_increasing_id()), "numbered_words")
    tokens, total, total_main = cut.agg(
        *[F.coalesce(F.sum(c), F.lit(0)) for c in ("n_tokens", "n_trained", F.when(~F.col("learning"), F.col("n_trained")))]
    ).first()
    least = (max(share * total, 1) for share in (WORD_SHARE, PAIR_SHARE))
    counts = store(add_up(deal(cut, tokens // GROUP_TOKENS + 1), *least), "word_counts")
    # Every row stands for at least a millionth of all tokens, so there are a million words at most.
    shared = counts.where("slice is null").select("size", "keys", "n_words", "n_main", "n").collect()
    vocabulary = sum(r["n_words"] for r in shared)

    def of_slices(column: str, chosen: str) -> tuple[DataFrame, Counts]:
        """The chosen slices with the rows sent back to them, and the counts that all of them share."""
        back = counts.where("slice is not null").where(chosen).select("slice", "group", "size", F.col(column).alias("counts"))
        own = cut.where(chosen).withColumn("group", F.lit(-1).cast("long"))
        none = np.array([], np.int64)
        key, n = (np.concatenate([none, *[unpacked(r[c], r["size"]) for r in shared]]) for c in ("keys", column))
        return own.unionByName(back, allowMissingColumns=True), Counts(key.view(np.uint64), n)

    def fine(p: np.ndarray) -> np.ndarray:
        """Ratios to the uniform estimate, to an eighth of a power of two; zero stays zero."""
        return np.where(p > 0, np.round(np.log2(np.maximum(p * (vocabulary + 1), 1e-300)) * 8), -9999).astype(int)

    learning, often_main = of_slices("n_main", "learning")

    def events_of(rows: pa.Table) -> pa.Table:
        found, n_word, n_pair = with_counts(rows, often_main)
        bucket, p_pair = shares(n_word[found.before], n_pair)
        events = pd.DataFrame({"bucket": bucket, "pair": fine(p_pair), "word": fine(n_word / max(total_main, 1))[found.word]})
        events["n"] = np.bincount(found.pair)
        return pa.Table.from_pandas(events.groupby(["bucket", "pair", "word"], as_index=False).sum(), preserve_index=False)

    events = learning.groupBy("slice").applyInArrow(events_of, "bucket long, pair long, word long, n long")
    events = events.groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas()
    for c in ("pair", "word"):
        events[c] = np.where(events[c] == -9999, 0, np.exp2(events[c] / 8))
    weights = learn_weights(events)

    scored, often = of_slices("n", "true")

    def score(rows: pa.Table) -> pa.Table:
        found, n_word, n_pair = with_counts(rows, often)
        bucket, p_pair = shares(n_word[found.before], n_pair)
        w = weights[bucket]
        p = w[:, 0] * p_pair + w[:, 1] * n_word[found.word] / max(total, 1) + w[:, 2] / (vocabulary + 1)
        starts = np.cumsum(found.length) - found.length
        per_document = {
            "n_tokens": found.length,
            "n_known": np.add.reduceat((n_word > 0).astype(np.int64)[found.token], starts),
            "base_score": np.add.reduceat(np.log10((n_word + 1) / (total + vocabulary + 1))[found.token], starts),
            "score": np.add.reduceat(np.log10(p)[found.pair], starts),
        }
        return pa.table({"doc_id": found.docs["doc_id"]} | per_document)

    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double"
    return (
        scored.groupBy("slice")
        .applyInArrow(score, kind)
        .groupBy("doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            F.sum("base_score").alias("base_score"),
            F.sum("score").alias("score"),
        )
    )

"""Packing tokenised documents into sequences of a fixed length with little padding.

Documents become token ids, long ones are cut, and the histogram of piece
lengths goes through a cutting-stock plan (:mod:`sensorlake.llm.cutting_stock`).
Every piece is ranked within its length class; its rank alone says which
sequence of the plan it belongs to, so placing the pieces needs no further
search however many there are.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import byte_of_letter, store
from sensorlake.llm.cutting_stock import plan

SEQUENCE = 4096
END_ID = 2
# Lengths are rounded up to multiples of this for the plan. Short pieces of equal
# length are bundled up to BUNDLE tokens first, so that rounding adds little to them.
GRAIN = 16
BUNDLE = 512
# Words whose ids a Python worker remembers before it starts afresh.
CACHED_WORDS = 400_000
ENCODED_TOGETHER = 10_000
# Characters whose words are held at a time.
READ_TOGETHER = 1 << 21
# Pieces that are ranked together.
RANKED_TOGETHER = 50_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# What the tokenizer takes as one piece of a word, and the end mark that this module puts after each.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
END_MARK = "\0"
# Letters that every library lower-cases alike and that have one spelling only.
LATIN = re.compile("[\u0021-\u012f\u0131-\u017f]*")
LAST_MARK = re.compile(r"(?<=[a-z])([.,])(?=[ \n]|$)")


class WordEncoder:
    """Token ids of words, each encoded once and remembered.

    The tokenizer ignores case, never joins anything across a blank or line
    feed, and parts words from a full stop or comma. Its ids follow the order of
    its merges, so a merge table by id gives the same ids as the tokenizer. That
    is used for plain words; the rest goes to the tokenizer itself. Control
    tokens do depend on case, so words with their opening mark keep theirs.
    """

    def __init__(self, path: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._parts = regex.compile(WORD_PARTS)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["id"] for token in content["added_tokens"]}
        ends = content["model"]["end_of_word_suffix"]
        letters = byte_of_letter()
        ranks = {}
        for token, rank in content["model"]["vocab"].items():
            if rank not in special:
                last = token.endswith(ends)
                word = bytes(letters[letter] for letter in (token.removesuffix(ends) if last else token))
                ranks[word + END_MARK.encode() * last] = rank
        self._ends = np.zeros(max(ranks.values()) + 1, bool)
        self._ends[[rank for word, rank in ranks.items() if len(word) > 1 and word.endswith(END_MARK.encode())]] = True
        self._merges = tiktoken.Encoding(
            "words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={}
        )
        self.known: dict[str, bytes] = {}

    @staticmethod
    def words_of(text: str | None) -> list[str]:
        text = text or ""
        # Beyond ASCII, lower case may depend on the neighbours; the tokenizer sees to it.
        if text.isascii():
            text = re.sub(r"[^ \n]+", lambda w: w[0] if "<|" in w[0] else w[0].lower(), text) if "<|" in text else text.lower()
        return LAST_MARK.sub(r" \1", text).replace("\n", " ").split(" ")

    def learn(self, words: set[str]) -> None:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        plain, others = [], []
        for word in words - self.known.keys():
            easy = word.isprintable() and LATIN.fullmatch(word) and "<|" not in word
            (plain if easy and word else others).append(word)
        for start in range(0, len(others), ENCODED_TOGETHER):
            part = others[start : start + ENCODED_TOGETHER]
            for word, found in zip(part, self._tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[word] = np.array(found.ids, "<u4").tobytes()
        if plain:
            parts = [[word.lower()] if word.isalpha() else self._parts.findall(word.lower()) for word in plain]
            text = END_MARK.join([part for some in parts for part in some]) + END_MARK
            ids = np.array(self._merges.encode_ordinary(text), "<u4")
            last = np.flatnonzero(self._ends[ids])[np.cumsum([*map(len, parts)]) - 1]
            borders, raw = [0, *(4 * (last + 1)).tolist()], ids.tobytes()
            self.known.update(zip(plain, [raw[start:end] for start, end in zip(borders, borders[1:])]))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of every text as little-endian unsigned 32-bit numbers, reading a bounded number of characters at a time."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(self.words_of(text))
            size += len(text or "")
            if size > READ_TOGETHER:
                yield from self._known(waiting)
                waiting, size = [], 0
        yield from self._known(waiting)

    def _known(self, texts: list[list[str]]) -> Iterator[bytes]:
        self.learn({word for words in texts for word in words})
        return (b"".join(map(self.known.__getitem__, words)) for words in texts)


def token_ids(text: Column, tokenizer: str, end_id: int = END_ID) -> Column:
    """Token ids of a text followed by ``end_id``, as little-endian unsigned 32-bit numbers; a missing text has the latter only."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = WordEncoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for texts in batches:
            yield pd.Series([ids + end for ids in encoder.encode(texts)])

    return encode(text)


def token_pieces(docs: DataFrame, tokenizer: str, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Pieces of at most a sequence's length: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the ``ids``."""
    tokens = docs.select(F.col(id_column).alias("doc_id"), token_ids(F.col(text), tokenizer).alias("all_ids"))
    tokens = tokens.withColumn("doc_tokens", (F.octet_length("all_ids") / 4).cast("long"))
    starts = F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(SEQUENCE).cast("long"))
    return tokens.select("doc_id", "doc_tokens", "all_ids", F.explode(starts).alias("start")).select(
        "doc_id",
        "start",
        F.least(F.lit(SEQUENCE), F.col("doc_tokens") - F.col("start")).cast("long").alias("length"),
        "doc_tokens",
        F.substring("all_ids", (4 * F.col("start") + 1).cast("int"), F.lit(4 * SEQUENCE)).alias("ids"),
    )


def _slots(histogram: dict[int, int]) -> pd.DataFrame:
    """The plan as ranges of ranks: which sequences take the pieces of each length class."""
    demand = np.zeros(SEQUENCE // GRAIN, np.int64)
    for size, n in histogram.items():
        demand[size - 1] = n
    used = np.zeros_like(demand)
    sequence, rows = 0, []
    for pattern, count in plan(demand):
        for k in np.flatnonzero(pattern):
            n = int(pattern[k]) * count
            rows.append((int(k) + 1, int(used[k]), int(used[k]) + n, int(pattern[k]), sequence))
            used[k] += n
        sequence += count
    return pd.DataFrame(rows, columns=["slot_size", "first_rank", "end_rank", "per_sequence", "first_sequence"])


def _bundles(histogram: dict[int, int]) -> pd.DataFrame:
    """For every length how many pieces make a bundle, the bundles' size in grains, and how many of that size come earlier."""
    rows, earlier = [], {}
    for length, n in sorted(histogram.items()):
        bundled = max(1, BUNDLE // length)
        size, bundles = -(-bundled * length // GRAIN), -(-n // bundled)
        rows.append((length, bundled, size, bundles, earlier.get(size, 0)))
        earlier[size] = earlier.get(size, 0) + bundles
    return pd.DataFrame(rows, columns=["of_length", "bundled", "size", "bundles", "earlier"])


def pack_pieces(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each piece in its sequence.

    ``pieces`` needs ``doc_id``, ``start`` and ``length`` (1 to a full
    sequence) and must give the same rows whenever it is read, as a written
    table does. Pieces lie in a sequence without gaps, from offset 0. Repeated
    pieces are packed one by one; an empty table gives an empty result.
    """
    spark = pieces.sparkSession
    total = pieces.count()
    groups = total // RANKED_TOGETHER + 1
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).cast("int"))
    counts = parted.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    skipped = counts.select(
        F.col("length").alias("in_length"), F.col("part").alias("in_part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("skip")
    )
    # One row for each length, and a bounded number of ranges for each class of lengths.
    bundles = _bundles({row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()})
    slots = spark.createDataFrame(
        _slots(bundles.groupby("size")["bundles"].sum().to_dict()),
        "slot_size int, first_rank long, end_rank long, per_sequence long, first_sequence long",
    )
    lengths = spark.createDataFrame(bundles, "of_length long, bundled long, size int, bundles long, earlier long")
    order = Window.partitionBy("length", "part").orderBy(*[c for c in pieces.columns])
    ranked = (
        parted.withColumn("row", F.row_number().over(order))
        .join(skipped, (F.col("length") == F.col("in_length")) & (F.col("part") == F.col("in_part")))
        .withColumn("of_equals", F.col("row") - 1 + F.col("skip"))
        .join(F.broadcast(lengths), F.col("length") == F.col("of_length"))
        .withColumn("rank", F.col("earlier") + F.floor(F.col("of_equals") / F.col("bundled")))
    )
    placed = ranked.join(
        F.broadcast(slots),
        (F.col("size") == F.col("slot_size")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")),
    ).withColumn(
        "sequence_id",
        F.col("first_sequence") + F.floor((F.col("rank") - F.col("first_rank")) / F.col("per_sequence")),
    )
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank", "of_equals")
    return placed.select(
        *pieces.columns,
        "sequence_id",
        (F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Where every piece of every document lies in the packed sequences.

    Columns: ``doc_id``, ``start``, ``length``, ``ids_crc32`` (checksum of the
    piece's ids), ``doc_tokens``, ``sequence_id`` and ``offset``. Missing and
    empty texts hold the end id alone; rows that repeat a document are packed
    each.
    """
    pieces = token_pieces(docs, tokenizer, text, id_column).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(store(pieces, "token_pieces"))


def packed_sequences(docs: DataFrame, tokenizer: str, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The sequences themselves: ``sequence_id``, the ``ids`` of all pieces in order and each piece's length."""
    packed = pack_pieces(store(token_pieces(docs, tokenizer, text, id_column), "token_pieces_with_ids"))
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"),
        F.col("parts.length").alias("lengths"),
    )

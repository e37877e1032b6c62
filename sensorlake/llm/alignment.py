"""Aligning the tokens of two tokenizers by the bytes that they cover.

Neither tokenizer joins anything across the border between a word and the blank
or line feed after it. So a text is cut there, and every distinct word is
encoded and aligned once for a batch of texts, all new words together.

How often two tokens meet is counted over the whole corpus and looked up again
for every text: pairs up to a bounded number, the most frequent ones, in a
table that all tasks hold, the others by a join.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import byte_of_letter, store

# Pairs of tokens whose counts every task holds (17 bytes each); the rest is joined.
HELD_PAIRS = 1_000_000
# Words whose tokens a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
ENCODED_BYTES = 1 << 20
# Words in a row for the piece tokenizer, which takes more time for each word of a long text.
PIECED_TOGETHER = 50

# A text is cut before each blank or line feed that follows something visible.
# Other white space, such as a carriage return, may share a token with what precedes it.
WORDS = re.compile(r"\s*\S+(?:(?![ \n])\s+\S+)*(?:(?![ \n])\s+\Z)?|\s+\Z")
# Characters of the texts whose new words are learned together.
READ_TOGETHER = 1 << 21
# Stands for a blank inside pieces, so no text that holds it is spelled exactly.
BLANK_MARK = "▁"

# Parts that the byte-level tokenizer never joins: contractions, words, numbers, marks and white space.
BYTE_LEVEL_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelTokenizer:
    """A byte-level BPE vocabulary whose ids follow the order of its merges."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["id"] for token in content["added_tokens"]}
        letters = byte_of_letter()
        ranks = {
            bytes(letters[letter] for letter in token): rank
            for token, rank in content["model"]["vocab"].items()
            if rank not in special
        }
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self._encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PARTS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(text)


class PieceTokenizer:
    """A piece vocabulary that puts a blank before every text and spells unknown characters in bytes."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        self.token_bytes = [
            bytes([int(piece[1:-1], 16)]) if self._model.is_byte(token) else piece.replace(BLANK_MARK, " ").encode()
            for token, piece in enumerate(pieces)
        ]

    def encode(self, words: list[str]) -> list[int]:
        """Ids of words that each start with a blank or a line feed.

        Before a line feed, the blank that the tokenizer adds is a token of its
        own. It adds none to an empty text.
        """
        if words == [" "]:
            return [self._model.piece_to_id(BLANK_MARK)]
        texts = ["".join(words[i : i + PIECED_TOGETHER]) for i in range(0, len(words), PIECED_TOGETHER)]
        found = self._model.encode([text[1:] if text[0] == " " else text for text in texts], num_threads=1)
        return [token for text, ids in zip(texts, found) for token in (ids if text[0] == " " else ids[1:])]


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and overlaps of two token sequences over the same bytes, given where their tokens end.

    Returns each A token's group, each B token's group, and the overlapping
    pairs as positions in A and in B, in text order.
    """
    starts_a, starts_b = np.append(0, ends_a[:-1]), np.append(0, ends_b[:-1])
    starts, ends = np.concatenate([starts_a, starts_b]), np.concatenate([ends_a, ends_b])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    breaks = np.append(False, starts[order][1:] >= reached[:-1])
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(breaks)
    # The B tokens that overlap an A token are neighbours.
    first = np.searchsorted(ends_b, starts_a, "right")
    counts = np.searchsorted(starts_b, ends_a, "left") - first
    in_a = np.repeat(np.arange(len(ends_a)), counts)
    in_b = np.arange(len(in_a)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)
    return groups[: len(ends_a)], groups[len(ends_a) :], in_a, in_b


class WordAligner:
    """Aligned tokens of every distinct word that it has met.

    ``sizes`` has a row for each word: its A tokens, B tokens and groups.
    ``pairs`` holds all words' token pairs, those of word ``w`` from
    ``first[w]`` to ``first[w + 1]``; a pair is the A id times 2^32 plus the B id.
    """

    def __init__(self, path_a: str, path_b: str):
        self.a, self.b = ByteLevelTokenizer(path_a), PieceTokenizer(path_b)
        self.lengths_a, self.lengths_b = (np.array([*map(len, tokens.token_bytes)]) for tokens in (self.a, self.b))
        # Each id as text: before another of its kind in a group, A's last one, and B's last one.
        self.spelled = [f"{token}{mark}" for mark in ",|;" for token in range(max(len(self.lengths_a), len(self.lengths_b)))]
        self.spelled_lengths = np.array([*map(len, self.spelled)])
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.empty((0, 3), np.int64)
        self.first, self.pairs = np.zeros(1, np.int64), np.empty(0, np.int64)

    def _encode(self, words: list[str]) -> list[tuple]:
        """The words' tokens, all in one go if these spell the words exactly, else in halves; None for a word that isn't."""
        text = "".join(words)
        ids_a, ids_b = self.a.encode(text), self.b.encode(words)
        spelled_a = b"".join(map(self.a.token_bytes.__getitem__, ids_a))
        spelled_b = b"".join(map(self.b.token_bytes.__getitem__, ids_b))
        if spelled_a == text.encode() == spelled_b:
            return [(words, np.array(ids_a, np.int64), np.array(ids_b, np.int64))]
        if len(words) == 1:
            return [(words, None, None)]
        half = len(words) // 2
        return self._encode(words[:half]) + self._encode(words[half:])

    def learn(self, words: set[str]) -> None:
        """Encode and align the words that are new."""
        if len(self.number) > REMEMBERED_WORDS:
            self._forget()
        alone, together = [], []
        for word in words - self.number.keys():
            # White space at a text's end, and the mark for blanks, would join the next word.
            (alone if word[-1].isspace() or BLANK_MARK in word else together).append(word)
        lots = [[word] for word in alone]
        lengths = list(accumulate(map(len, together)))
        start = 0
        while start < len(together):
            end = max(start + 1, int(np.searchsorted(lengths, lengths[start] + ENCODED_BYTES)))
            lots.append(together[start:end])
            start = end
        sizes, firsts, pairs = [self.sizes], [self.first], [self.pairs]
        for part in (part for lot in lots for part in self._encode(lot)):
            self._take(*part, sizes, firsts, pairs)
        self.sizes, self.first, self.pairs = np.concatenate(sizes), np.concatenate(firsts), np.concatenate(pairs)

    def _take(self, words, ids_a, ids_b, sizes, firsts, pairs) -> None:
        taken = firsts[-1][-1]
        for word in words:
            self.number[word] = len(self.number)
        if ids_a is None:
            sizes.append(np.full((1, 3), -1))
            firsts.append(np.array([taken]))
            self.groups.append("")
            return
        ends_a, ends_b = np.cumsum(self.lengths_a[ids_a]), np.cumsum(self.lengths_b[ids_b])
        ends = np.cumsum([len(word.encode()) for word in words])
        group_a, group_b, in_a, in_b = align(ends_a, ends_b)
        # Every word ends where a token of each kind does.
        last_a, last_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        last_group = group_a[last_a]
        sizes.append(np.diff(np.stack([last_a, last_b, last_group], axis=1), axis=0, prepend=-1))
        firsts.append(taken + np.searchsorted(in_a, last_a, "right"))
        pairs.append((ids_a[in_a] << 32) | ids_b[in_b])
        self.groups.extend(self._spell(ids_a, group_a, ids_b, group_b, last_group))

    def _spell(self, ids_a, group_a, ids_b, group_b, last_group) -> list[str]:
        """Each word's groups as ``a1,a2|b1;a3|b2;``."""
        vocabulary = len(self.spelled) // 3
        last_a, last_b = (np.append(np.diff(group) > 0, True) for group in (group_a, group_b))
        parts = np.concatenate([ids_a + vocabulary * last_a, ids_b + 2 * vocabulary * last_b])
        groups = np.concatenate([2 * group_a, 2 * group_b + 1])
        order = np.argsort(groups, kind="stable")
        parts = parts[order]
        text = "".join(map(self.spelled.__getitem__, parts.tolist()))
        last_part = np.searchsorted(groups[order], 2 * last_group + 1, "right") - 1
        borders = [0, *np.cumsum(self.spelled_lengths[parts])[last_part].tolist()]
        return [text[start:end] for start, end in zip(borders, borders[1:])]


def words_of(text: str | None) -> list[str]:
    """The parts of a text, after a blank, that can be encoded by themselves; none for an empty text."""
    if not text:
        return []
    return WORDS.findall(" " + text)


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"


def _read(texts: pd.Series, aligner: WordAligner) -> Iterator[list[list[str]]]:
    """The texts' words, for as many texts at a time as fit the bound, with all their words learned."""
    texts_read, size = [], 0
    for text in texts:
        texts_read.append(words_of(text))
        size += len(text or "")
        if size > READ_TOGETHER:
            aligner.learn({word for words in texts_read for word in words})
            yield texts_read
            texts_read, size = [], 0
    aligner.learn({word for words in texts_read for word in words})
    yield texts_read


def _aligned(texts: list[list[str]], aligner: WordAligner) -> Iterator[tuple]:
    """For every text the columns of ``ALIGNED``: its sizes, groups, distinct token pairs and how often each occurs."""
    for words in texts:
        numbers = list(map(aligner.number.__getitem__, words))
        found, counts = np.unique(np.array(numbers, np.int64), return_counts=True)
        sizes = aligner.sizes[found]
        if not words or (sizes < 0).any():
            yield 0, 0, 0, 0, "", b"", b""
            continue
        first, sizes_of = aligner.first[found], aligner.first[found + 1] - aligner.first[found]
        places = np.arange(sizes_of.sum()) - np.repeat(np.cumsum(sizes_of) - sizes_of - first, sizes_of)
        pairs, at = np.unique(aligner.pairs[places], return_inverse=True)
        times = np.bincount(at, np.repeat(counts, sizes_of)).astype("<u4")
        n_a, n_b, n_groups = (sizes * counts[:, None]).sum(axis=0).tolist()
        digest = hashlib.sha256("".join(map(aligner.groups.__getitem__, numbers))[:-1].encode()).hexdigest()
        yield n_a, n_b, n_groups, int(times.sum()), digest, pairs.astype("<i8").tobytes(), times.tobytes()


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """How often every pair of tokens occurs (``pair``, ``count``) and whether no other is as frequent for its B token."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs, at = np.unique(np.frombuffer(b"".join(batch["pairs"]), "<i8"), return_inverse=True)
            times = np.frombuffer(b"".join(batch["times"]), "<u4")
            yield pd.DataFrame({"pair": pairs, "count": np.bincount(at, times, len(pairs)).astype(np.int64)})

    partial = aligned.select("pairs", "times").mapInPandas(add_up, "pair long, count long")
    counts = store(partial.groupBy("pair").agg(F.sum("count").alias("count")), "token_pairs")
    b_token = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    # One row for each token of B's vocabulary.
    highest = counts.groupBy(b_token.alias("b")).agg(F.max("count").alias("highest"))
    return counts.join(F.broadcast(highest), b_token == F.col("b")).select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best")
    )


def _held_from(counts: DataFrame, held_pairs: int) -> int:
    """The smallest power of two such that at most ``held_pairs`` pairs are at least as frequent."""
    power = F.floor(F.log2("count")).cast("int")
    total, held_from = 0, 1 << 62
    for row in counts.groupBy(power.alias("power")).agg(F.count("*").alias("n")).orderBy(F.desc("power")).collect():
        total += row["n"]
        if total > held_pairs:
            break
        held_from = 1 << row["power"]
    return held_from


def align_tokenizers(
    docs: DataFrame,
    tokenizer_a: str,
    tokenizer_b: str,
    text: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    held_pairs: int = HELD_PAIRS,
) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document.

    ``tokenizer_a`` is the file of a byte-level vocabulary, ``tokenizer_b`` that
    of a piece vocabulary. Both see the text after a blank, and control tokens in
    it as plain text. Columns: ``row`` (the document's columns named in ``keep``), ``n_a`` and ``n_b`` (tokens), ``n_groups`` (stretches between the
    places where tokens of both end), ``n_links`` (overlapping pairs of tokens),
    ``n_best`` (links whose pair is its B token's most frequent in the corpus,
    ties included), ``count_sum`` (the links' corpus-wide counts, added up) and
    ``groups_sha256`` (hash of the groups, written as ``a1,a2|b1;a3|b2``).

    Missing and empty texts, and those that a tokenizer doesn't spell exactly,
    have no tokens: zeros and an empty hash. Repeated rows stay, and count each
    time. An empty table gives an empty result.
    """
    spark = docs.sparkSession

    @F.pandas_udf(ALIGNED)
    def aligned_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = WordAligner(tokenizer_a, tokenizer_b)
        names = [column.split()[0] for column in ALIGNED.split(", ")]
        for texts in batches:
            rows = [row for part in _read(texts, aligner) for row in _aligned(part, aligner)]
            yield pd.DataFrame(rows, columns=names)

    aligned = store(
        docs.select(F.struct(*keep).alias("row"), aligned_tokens(text).alias("tokens"), F.monotonically_increasing_id().alias("place"))
        .select("row", "place", "tokens.*"),
        "aligned_documents",
    )
    counts = _pair_counts(aligned)
    held_from = _held_from(counts, held_pairs)
    held = counts.where(F.col("count") >= held_from).toPandas().sort_values("pair")
    table = spark.sparkContext.broadcast(tuple(held[name].to_numpy() for name in ("pair", "count", "best")))

    @F.pandas_udf("n_best long, count_sum long, others array<struct<pair: long, times: long>>")
    def look_up(pairs: pd.Series, times: pd.Series) -> pd.DataFrame:
        known, count, best = table.value
        rows = []
        for one, often in zip(pairs, times):
            one, often = np.frombuffer(one, "<i8"), np.frombuffer(often, "<u4").astype(np.int64)
            at = np.minimum(np.searchsorted(known, one), max(len(known) - 1, 0))
            here = known[at] == one if len(known) else np.zeros(len(one), bool)
            others = [{"pair": p, "times": t} for p, t in zip(one[~here].tolist(), often[~here].tolist())]
            rows.append((int(often[here][best[at[here]]].sum()), int((often[here] * count[at[here]]).sum()), others))
        return pd.DataFrame(rows, columns=["n_best", "count_sum", "others"])

    columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    found = aligned.withColumn("found", look_up("pairs", "times"))
    if not counts.where(F.col("count") < held_from).isEmpty():
        found = store(found.select("row", "place", *columns, "found"), "aligned_documents")
        rare = (
            found.select("place", F.explode("found.others").alias("other"))
            .join(counts, F.col("other.pair") == F.col("pair"))
            .groupBy(F.col("place").alias("at"))
            .agg(
                F.sum(F.when(F.col("best"), F.col("other.times")).otherwise(0)).alias("rare_best"),
                F.sum(F.col("other.times") * F.col("count")).alias("rare_sum"),
            )
        )
        found = found.join(rare, F.col("place") == F.col("at"), "left")
    else:
        found = found.withColumns({"rare_best": F.lit(0), "rare_sum": F.lit(0)})
    return found.select(
        "row",
        *columns,
        (F.col("found.n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("found.count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"),
    )


def default_tokenizers() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")

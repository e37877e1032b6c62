"""Judging texts by the labels of their nearest neighbours in a latent-semantic space.

A text's terms are its three-byte sequences and its forms: which kinds of
characters follow each other, whatever the language. A sample of the labelled
texts gives the terms' weights and the strongest directions among them. Every
text is projected on those and compared with every labelled text of the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import store

# Bounds of what is learned from; every text is scored, whatever their size.
LABELLED_TEXTS = 10_000
TEXTS_FOR_DIRECTIONS = 2_000

DIRECTIONS = 64
NEIGHBOURS = 15
# How fast a neighbour's weight falls with its cosine.
SHARPNESS = 8
COMPARED_TOGETHER = 512

# Kinds of characters: line ends, blanks, small letters and all beyond ASCII,
# capitals, digits, and groups of marks; every other character is of one more kind.
KINDS = ["\r\n", " \t\v\f", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:", "!?", "|", "#*$%&", "\"'()"]
FORMS = (len(KINDS) + 1) ** 3
# Words equal to the one before, distinct words, and a term that every text has.
WORD_TERMS = 3
SEQUENCES = 2048
SEQUENCE_WEIGHT = 0.5


def _kind_of_byte() -> np.ndarray:
    kinds = np.full(256, len(KINDS), np.int32)
    kinds[128:] = 2
    for kind, characters in enumerate(KINDS):
        kinds[list(characters.encode())] = kind
    return kinds


KIND_OF_BYTE = _kind_of_byte()


def term_counts(text: str | None) -> np.ndarray:
    """How often a text has each term; a missing text counts as empty."""
    text = text or ""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.concatenate([[0], KIND_OF_BYTE[raw], [0]])
    kinds = kinds[np.concatenate([[True], kinds[1:] != kinds[:-1]])]
    forms = (kinds[:-2] * (len(KINDS) + 1) + kinds[1:-1]) * (len(KINDS) + 1) + kinds[2:]
    words = text.split()
    repeats = sum(map(str.__eq__, words, words[1:]))
    small = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint32)
    mixed = ((small[:-2] * np.uint32(65599) + small[1:-1]) * np.uint32(65599) + small[2:]) * np.uint32(2654435761)
    sequences = (mixed >> np.uint32(21)).astype(np.int64)
    return np.concatenate(
        [np.bincount(forms, minlength=FORMS), [repeats, len(set(words)), 1], np.bincount(sequences, minlength=SEQUENCES)]
    ).astype(np.float32)


@dataclass
class LatentSpace:
    """Weights of the terms and the strongest directions among weighted texts."""

    weights: np.ndarray
    directions: np.ndarray

    @staticmethod
    def weigh(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Texts as rows of weighted terms, with forms and sequences each of a fixed length."""
        terms = np.sqrt(counts) * weights
        for part, length in ((slice(0, FORMS + WORD_TERMS), 1.0), (slice(FORMS + WORD_TERMS, None), SEQUENCE_WEIGHT)):
            terms[:, part] *= length / np.maximum(np.linalg.norm(terms[:, part], axis=1, keepdims=True), 1e-9)
        return terms

    @classmethod
    def fit(cls, counts: np.ndarray) -> LatentSpace:
        holding = (counts > 0).sum(axis=0)
        weights = (np.log((1 + len(counts)) / (1 + holding)) + 1).astype(np.float32)
        terms = cls.weigh(counts, weights)
        # The products of texts are a smaller matrix than those of terms, and give the same directions.
        strengths, texts = np.linalg.eigh(terms @ terms.T)
        strengths, texts = np.sqrt(np.maximum(strengths[::-1][:DIRECTIONS], 0)), texts[:, ::-1][:, :DIRECTIONS]
        found = strengths > 1e-3 * strengths[0]
        return cls(weights, (terms.T @ (texts[:, found] / strengths[found])).astype(np.float32))

    def place(self, texts: list[str | None]) -> np.ndarray:
        """The texts' vectors, of length 1."""
        found = self.weigh(np.stack([term_counts(text) for text in texts]), self.weights) @ self.directions
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def vote(texts: np.ndarray, labelled: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For every text the mean label of its nearest labelled texts, weighted by cosine."""
    near = min(NEIGHBOURS, len(labels))
    cosines = texts @ labelled.T
    nearest = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
    weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-3).astype(np.float64) ** SHARPNESS
    return (weights * labels[nearest]).sum(axis=1) / weights.sum(axis=1)


def _labelled_sample(docs: DataFrame, labels: DataFrame, text: str, id_column: str, label: str) -> DataFrame:
    """At most ``LABELLED_TEXTS`` different texts, in the order of their hashes, with their mean labels.

    Only ids and hashes are shuffled; the texts are fetched for the sample alone.
    """
    known = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("hash")).join(
        labels.where(F.col(label).isNotNull()).select(F.col(id_column).alias("id"), F.col(label).cast("double").alias("label")), "id"
    )
    sample = known.groupBy("hash").agg(F.min("id").alias("id"), F.avg("label").alias("label")).orderBy("hash").limit(LABELLED_TEXTS)
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    # A document may stand in the table more than once.
    return texts.join(F.broadcast(sample), ["id", "hash"]).dropDuplicates(["hash"])


def vote_of_neighbours(
    docs: DataFrame, labels: DataFrame, text: str = "text", id_column: str = "doc_id", label: str = "quality"
) -> DataFrame:
    """Every document with a ``score`` from 0 to 1: how its nearest labelled neighbours are labelled.

    ``labels`` holds ids of documents and a label of 0 or 1; rows without
    either are ignored, and copies of a text count once, with their mean
    label. Columns: ``row`` (the document, whole, so its names can't clash) and
    ``score``. Missing and empty texts are scored like any other short text.
    Repeated rows stay and get equal scores. Without any labelled text the
    score is 0.5; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    sample = store(_labelled_sample(docs, labels, text, id_column, label), "labelled_texts")

    @F.pandas_udf("binary")
    def counts_of(texts: pd.Series) -> pd.Series:
        return pd.Series([term_counts(one).tobytes() for one in texts])

    first = sample.orderBy("hash").limit(TEXTS_FOR_DIRECTIONS).select(counts_of("text").alias("counts")).toPandas()
    if first.empty:
        return docs.select(F.struct("*").alias("row"), F.lit(0.5).alias("score"))
    space = spark.sparkContext.broadcast(LatentSpace.fit(np.stack([np.frombuffer(c, np.float32) for c in first["counts"]])))

    @F.pandas_udf("binary")
    def place(texts: pd.Series) -> pd.Series:
        return pd.Series([vector.tobytes() for vector in space.value.place(list(texts))])

    # In a fixed order, so that equally near neighbours are chosen alike in every run.
    known = sample.select("hash", place("text").alias("vector"), "label").toPandas().sort_values("hash")
    vectors = np.stack([np.frombuffer(vector, np.float32) for vector in known["vector"]])
    labelled = spark.sparkContext.broadcast((vectors, known["label"].to_numpy()))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [list(texts[i : i + COMPARED_TOGETHER]) for i in range(0, len(texts), COMPARED_TOGETHER)]
            yield pd.Series(np.concatenate([vote(space.value.place(part), *labelled.value) for part in parts]))

    return docs.select(F.struct("*").alias("row"), score(text).alias("score"))

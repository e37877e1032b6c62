"""The operators applied to whole tables: each query takes (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.alignment import align_tokenizers, default_tokenizers
from sensorlake.llm.common import read_documents
from sensorlake.llm.decontaminate import mark_contaminated
from sensorlake.llm.host_quality import judge_documents
from sensorlake.llm.html_text import extract_text
from sensorlake.llm.interpolation import HELD_OUT, fold, score_documents
from sensorlake.llm.line_chunks import remove_repeated_chunks
from sensorlake.llm.neighbour_vote import vote_of_neighbours
from sensorlake.llm.packing import default_tokenizer, pack_documents
from sensorlake.llm.simhash import near_duplicate_groups, with_component
from sensorlake.llm.suffix_dedup import remove_repeated_strings
from sensorlake.llm.url_filter import judge_urls
from sensorlake.llm.whitening import whiten_vectors

# Documents with a lower quality score are predicted to be bad.
KEPT_FROM = 0.3


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages that earlier documents already have."""
    docs = remove_repeated_chunks(read_documents(spark, root))
    return docs.select("doc_id", "text", "chunks.n_chunks", "chunks.n_removed")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the smallest id in its group of near duplicates."""
    groups = with_component(near_duplicate_groups(read_documents(spark, root)))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def packing(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return pack_documents(read_documents(spark, root), default_tokenizer())


def host_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether it and its host pass."""
    docs = judge_documents(read_documents(spark, root).select("doc_id", "text", "source"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return docs.select("doc_id", *[F.col(f"quality.{c}") for c in names], "quality.host_rate")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    docs = mark_contaminated(read_documents(spark, root).select("doc_id", "text"), read_documents(spark, root, "benchmark"))
    return docs.select(
        "doc_id",
        "benchmark.n_words",
        "benchmark.n_hit",
        F.size("benchmark.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark.items", ",").cast("binary"), 256).alias("items_sha256"),
        "benchmark.contaminated",
    )


def model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under a word model learned from six sevenths of them."""
    scores = score_documents(read_documents(spark, root).select("doc_id", "text"))
    names = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scores.select("doc_id", (fold() == HELD_OUT).alias("held_out"), *names)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to crawl or keep, judged by their address alone."""
    pages = judge_urls(read_documents(spark, root, "pages").select("page_id", "url"))
    return pages.select("page_id", "filter.*")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    pages = extract_text(read_documents(spark, root, "pages"))
    return pages.select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the long strings that occur more than once."""
    docs = remove_repeated_strings(read_documents(spark, root))
    return docs.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding on the four strongest directions of the table, scaled to unit variance."""
    found = whiten_vectors(read_documents(spark, root, "embeddings"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return found.select("row.vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "identity_error", each).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        "part.whitened",
        "part.explained",
        "identity_error",
    )


def quality_votes(spark: SparkSession, root: str) -> DataFrame:
    """How good every document is, judged by the labels of documents like it; a fifth of the labels is held out."""
    docs = read_documents(spark, root).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = vote_of_neighbours(docs, read_documents(spark, root, "labels").where(~held_out).select("doc_id", "quality"))
    return scores.select("row.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEPT_FROM).cast("int").alias("predicted")
    )


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer overlap in every document."""
    found = align_tokenizers(read_documents(spark, root), *default_tokenizers())
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    return found.select("row.doc_id", *names)

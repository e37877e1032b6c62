"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, tables folder) and returns the documents it
keeps, with the same columns; the last one returns where every piece of every
document lies in the packed sequences. The stages' results are written one by
one, so a later stage never repeats an earlier one's work.

Documents with a missing or empty text have too few words and go in the first
stage. Where a later stage meets one, it stays as it is. Repeated rows stay until
near duplicates are dropped, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm.common import read_documents, store
from sensorlake.llm.decontaminate import mark_contaminated
from sensorlake.llm.host_quality import judge_documents
from sensorlake.llm.line_chunks import remove_repeated_chunks
from sensorlake.llm.packing import default_tokenizer, pack_documents
from sensorlake.llm.simhash import drop_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the base rule or come from a host that mostly fails."""
    return judge_documents(docs, into="_quality").where("_quality.kept").select(docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take passages out of a text that an earlier document already has."""
    return remove_repeated_chunks(docs, into="_chunks").select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    marked = mark_contaminated(docs, read_documents(spark, root, "benchmark"), into="_benchmark")
    return marked.where("not _benchmark.contaminated").select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_documents(spark, root)
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, root), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, root)

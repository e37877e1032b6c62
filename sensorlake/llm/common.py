"""Helpers shared by the training-data operators.

Operators that annotate documents keep every input column as it is and put
their results into one struct column, so an input column can never clash with
a result. A document is identified by its id together with a hash of its text;
rows that repeat both are copies of one document and get the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.sources.tables import scratch_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_words(text: Column) -> Column:
    """The words of a text, in order; none for a missing text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", -1), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside array lambdas an outer expression would be evaluated again for
    every element; binding it to a lambda variable avoids that.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def document_key(id_column: str = "doc_id", text: str = "text") -> Column:
    """Identity of a document: its id (which may be missing) and a hash of its text."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(F.col(text)).alias("hash"))


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter stands for in a byte-level vocabulary.

    Visible bytes stand for themselves; the others, in order, got the letters from U+0100 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage and survives lost executors, because the files lie in the
    folder that all machines share.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark, root: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")

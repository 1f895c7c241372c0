"""Row keys for joining per-document results back to the source table, regardless of its other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgraph.llm.texts import text_digest


def row_key(id_column: str, text_column: str) -> Column:
    """Build a join key from a document's id and text digest, which works even with null or duplicate ids."""
    return F.struct(
        F.col(id_column).alias("id"), text_digest(text_column).alias("digest")
    )


def keyed_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return each document's :func:`row_key` as ``key``, and all its columns in the struct ``row``."""
    return docs.select(
        row_key(id_column, text_column).alias("key"), F.struct("*").alias("row")
    )

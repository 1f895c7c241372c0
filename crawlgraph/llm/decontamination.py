"""Detect and remove training documents that contain benchmark passages, using a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlgraph.llm.phrase_index import build_index, indexed_documents, search
from crawlgraph.llm.rows import keyed_rows, row_key
from crawlgraph.operators.skew import lookup
from crawlgraph.runtime import materialize, new_scratch_path

_DOCUMENT_KEY = ["segment", "doc"]


def summarize_contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Sum up the ``matches`` of a :func:`~crawlgraph.llm.phrase_index.search` for every document of ``index``.

    Returns its ``id``, ``n_words``, the number of words inside any match (``n_hit``), the ids of the
    ``items`` found, sorted as strings, and the ranges of words hit as ``spans`` that do not overlap.
    An item with a null id hits words but is not listed; rows that share an id are one item.
    """
    preceding_rows = (
        Window.partitionBy(*_DOCUMENT_KEY)
        .orderBy("start", F.desc("end"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed = matches.withColumn(
        "start", F.greatest("start", F.max("end").over(preceding_rows))
    )
    is_nonempty = F.col("end") > F.col("start")
    hits = trimmed.groupBy(*_DOCUMENT_KEY).agg(
        F.sum(F.when(is_nonempty, F.col("end") - F.col("start"))).alias("n_hit"),
        F.sort_array(F.collect_set("query_id")).alias("items"),
        F.sort_array(
            F.collect_list(F.when(is_nonempty, F.struct("start", "end")))
        ).alias("spans"),
    )
    return lookup(indexed_documents(index), hits, _DOCUMENT_KEY, "left").select(
        "id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("items", "spans")),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 10,
    slop: int = 0,
) -> DataFrame:
    """Drop rows that match any ``window``-word n-gram of a ``benchmark`` text, leaving the other rows unchanged.

    ``benchmark`` needs ``item_id`` and ``text`` columns. Each row is checked on its own text, even if its id is null
    or duplicated. Rows with null or empty text are kept, and an empty benchmark keeps all rows.
    """
    keyed_texts = docs.select(
        row_key(id_column, text_column).alias("key"), F.col(text_column).alias("text")
    )
    index = build_index(
        keyed_texts, new_scratch_path(docs.sparkSession, "postings"), "key"
    )
    matched_docs = (
        search(index, benchmark, window=window, slop=slop)
        .select(*_DOCUMENT_KEY)
        .distinct()
    )
    contaminated_keys = (
        lookup(indexed_documents(index), matched_docs, _DOCUMENT_KEY, "left_semi")
        .select(F.col("id").alias("key"))
        .distinct()
    )
    keyed_docs = keyed_rows(docs, id_column, text_column)
    return lookup(
        keyed_docs, materialize(contaminated_keys, "contaminated"), "key", "left_anti"
    ).select("row.*")

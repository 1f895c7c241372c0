"""Convert raw documents to token ids: drop toxic, near-duplicate and benchmark-contaminated documents, then tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with ``labels`` and ``benchmark``.

Every stage treats null text as empty, so deduplication keeps only one null or empty document.
Texts are never truncated. Each row is evaluated on its own text, even if its id is null or duplicated.
Extra columns pass through regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgraph.llm import byte_bpe
from crawlgraph.llm.decontamination import drop_contaminated
from crawlgraph.llm.near_duplicates import drop_near_duplicates
from crawlgraph.llm.queries import RANK_FILE, is_held_out
from crawlgraph.llm.tables import load_table, load_texts, tokenizer_path
from crawlgraph.llm.texts import sanitize_text
from crawlgraph.llm.toxicity import drop_toxic, train_toxicity
from crawlgraph.runtime import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents that are not held out, and drop every document classified as toxic."""
    return drop_toxic(
        docs,
        train_toxicity(docs, load_table(spark, sf_dir, "labels").where(~is_held_out())),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that shares a word 10-gram with a benchmark item, or contains a shorter item in full."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, and whether the ids decode back to the text (``round_trip``).

    Existing columns with those names are overwritten. Null text produces no tokens.
    """
    vocabulary = byte_bpe.Vocabulary.load(tokenizer_path(RANK_FILE))
    bpe_result = F.col("token_ids")
    return docs.withColumn(
        "token_ids", byte_bpe.round_trip("text", vocabulary)
    ).withColumns(
        {
            "token_ids": bpe_result["ids"],
            "n_tokens": F.size(bpe_result["ids"]).cast("long"),
            "round_trip": bpe_result["decoded"] == sanitize_text("text").cast("binary"),
        }
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each stage's output to shared storage for the next to read."""
    docs = load_texts(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

"""Queries that run the training-data operators on a corpus directory.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html), ``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgraph.llm import byte_bpe, whitening
from crawlgraph.llm.archives import write_archives
from crawlgraph.llm.capture_index import build_capture_index, capture_histories
from crawlgraph.llm.chat import format_chats
from crawlgraph.llm.decontamination import summarize_contamination
from crawlgraph.llm.fingerprints import compute_fingerprints
from crawlgraph.llm.main_text import extract_main_text
from crawlgraph.llm.near_duplicates import near_duplicate_classes
from crawlgraph.llm.personal_data import (
    RULE_KINDS,
    detect_personal_data,
    train_span_model,
)
from crawlgraph.llm.phrase_index import build_index, search
from crawlgraph.llm.piece_model import load_piece_model
from crawlgraph.llm.prefix_trie import build_trie, expand_nodes
from crawlgraph.llm.tables import load_table, load_texts, tokenizer_path
from crawlgraph.llm.texts import sanitize_text
from crawlgraph.llm.token_counts import count_tokens
from crawlgraph.llm.toxicity import THRESHOLD, toxicity, train_toxicity
from crawlgraph.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from crawlgraph.runtime import materialize, new_scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
EMBEDDING_STEPS = 256
URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, whose labels are used for evaluation and not training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and locate its offending sentences."""
    labels = load_table(spark, data_dir, "labels").where(~is_held_out())
    model = train_toxicity(load_table(spark, data_dir, "documents"), labels)
    scored = load_texts(spark, data_dir, "documents").select(
        "doc_id", toxicity("text", model).alias("found")
    )
    predicted = (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted")
    held_out = is_held_out().alias("held_out")
    return scored.select(
        "doc_id",
        held_out,
        "found.score",
        predicted,
        "found.n_sentences",
        "found.offending",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items each document shares a word 10-gram with, and the number of matched words."""
    index = build_index(
        load_texts(spark, data_dir, "documents"), new_scratch_path(spark, "postings")
    )
    return summarize_contamination(
        index, search(index, load_table(spark, data_dir, "benchmark"))
    ).select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index the pages, then report each page's record and its position in the URL's capture history."""
    archives = write_archives(
        load_texts(spark, data_dir, "pages"), new_scratch_path(spark, "archives")
    )
    return capture_histories(
        build_capture_index(archives, new_scratch_path(spark, "captures"))
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to_page").alias("refers_to"),
        "url_key",
        "capture_no",
        "n_captures",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = load_texts(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE, decode it again, and report digests of both results."""
    vocabulary = byte_bpe.Vocabulary.load(tokenizer_path(RANK_FILE, tokenizer_dir))
    docs = load_texts(spark, data_dir, "documents")
    return docs.select(
        "doc_id", byte_bpe.round_trip("text", vocabulary).alias("tokens")
    ).select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, so that its versions can be compared without the full text."""
    return compute_fingerprints(load_texts(spark, data_dir, "documents"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the roles of every conversation and render it as training text."""
    return format_chats(load_table(spark, data_dir, "conversations"))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the minimum id and the size of its cluster of exact and near duplicates."""
    return near_duplicate_classes(
        load_texts(spark, data_dir, "documents")
    ).withColumnRenamed("id", "doc_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page URL by rule, falling back to character-level language models."""
    return classify_urls(
        load_table(spark, data_dir, "pages"), URL_RULES
    ).withColumnRenamed("id", "page_id")


def document_sizes(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and SentencePiece tokens of every document, and flag those that exceed the context window."""
    model = load_piece_model(tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    sizes = load_texts(spark, data_dir, "documents").select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        count_tokens("text", model).alias("n_tokens"),
    )
    return sizes.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 4
) -> DataFrame:
    """Quantize valid embeddings to fixed point and whiten them, returning one row per vector and component.

    The model is fitted on the deduplicated vectors.
    """
    valid_embeddings = load_table(spark, data_dir, "embeddings").where(
        whitening.is_valid_vector("embedding")
    )
    vectors = valid_embeddings.select(
        "vec_id", whitening.to_fixed_point("embedding", EMBEDDING_STEPS).alias("x")
    )
    distinct_vectors = materialize(vectors.select("x").distinct(), "vectors")
    model = whitening.fit_whitening(distinct_vectors, "x", components)
    derived_columns = {
        "deviation": whitening.scaled_squared_distance("x", model),
        "whitened": whitening.whiten("x", model),
    }
    return (
        vectors.withColumns(derived_columns)
        .select("vec_id", "deviation", F.posexplode("whitened"))
        .select(
            "vec_id",
            (F.col("pos") + 1).alias("component"),
            F.lit(model.moments.count).cast("long").alias("n"),
            "deviation",
            F.col("col").alias("whitened"),
            F.get(
                F.lit(model.explained.tolist()).cast("array<double>"), F.col("pos")
            ).alias("explained"),
            F.lit(whitening.identity_error(distinct_vectors, model, "x")).alias(
                "identity_error"
            ),
        )
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct conversation prefix with the savings from caching it."""
    return expand_nodes(build_trie(load_table(spark, data_dir, "conversations"))).drop(
        "node"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect personal data spans in every document. The counts and the digest cover only rule-based spans."""
    docs = load_texts(spark, data_dir, "documents")
    detections = docs.select(
        "doc_id", detect_personal_data("text", train_span_model(docs)).alias("found")
    )
    rule_spans = F.filter("found", lambda span: span["by_rule"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = F.sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, RULE_KINDS),
        digest,
        format_spans("found").alias("spans"),
    )

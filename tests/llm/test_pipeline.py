"""Test the pipeline end to end on a synthetic corpus with known toxic, duplicate and contaminated documents."""

import corpus_pipeline
from tests.helpers import assert_same_rows
from tests.llm.samples import DOCUMENT_SCHEMA, random_text, with_conflicting_columns


def write_corpus(spark, data_dir, docs, labels, benchmark_items):
    with_conflicting_columns(
        spark.createDataFrame(docs, DOCUMENT_SCHEMA)
    ).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_removes_only_toxic_duplicate_and_contaminated_documents(spark, tmp_path):
    clean = [
        *((n, random_text(n)) for n in range(100)),
        (None, random_text(100, 50_000)),
        (101, None),
    ]
    toxic = [(n, f"{random_text(n)}. You snarf!") for n in range(200, 230)]
    duplicates = [
        clean[0],
        (300, random_text(1)),
        (301, random_text(2) + " more"),
        (302, ""),
    ]
    contaminated = [(400, f"{random_text(400)} {random_text(-1000, 12)}")]
    labels = [(n, 0) for n in range(80)] + [(n, 1) for n in range(200, 225)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        clean + toxic + duplicates + contaminated,
        labels,
        [(1, random_text(-1000, 30))],
    )
    result_df = corpus_pipeline.run(spark, data_dir)
    actual_df = result_df.selectExpr(
        "doc_id",
        "text",
        "`a.b`",
        "round_trip",
        "n_tokens = size(token_ids)",
        "n_tokens > 0",
    )
    assert_same_rows(
        actual_df, [(*row, "a.b", True, True, bool(row[1])) for row in clean]
    )


def test_tokenize_overwrites_existing_output_columns(spark):
    docs_df = spark.createDataFrame(
        [("Hello", "a", "b", "c")], ["text", "token_ids", "n_tokens", "round_trip"]
    )
    assert_same_rows(
        *(
            corpus_pipeline.tokenize(spark, df, "")
            for df in (docs_df, docs_df.select("text"))
        )
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )

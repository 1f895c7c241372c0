"""Test saving and loading models and tries. All vectors, chat turns and personal data are synthetic."""

import numpy as np
import pytest

from crawlgraph.llm import saving
from crawlgraph.llm.personal_data import redact, train_span_model
from crawlgraph.llm.prefix_trie import build_trie, expand_nodes, extend_trie
from crawlgraph.llm.whitening import update_whitening, fit_whitening
from crawlgraph.runtime import temporary_scratch
from tests.helpers import assert_same_rows
from tests.llm.trie_model import group_conversations, build_trie_nodes

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def make_embeddings_df(spark, vectors, element_type="double"):
    return spark.createDataFrame(
        [(vector,) for vector in vectors], f"embedding array<{element_type}>"
    ).coalesce(1)


def test_incremental_whitening_matches_full_fit(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(60, 4)) * [9, 5, 2, 1] + [
        1e6,
        0,
        -3,
        0,
    ]
    vectors[:20, 1] += 40
    vectors[:20, 3] = 0
    model = fit_whitening(make_embeddings_df(spark, []))
    for batch_id, batch in enumerate(
        (vectors[:20, :3].tolist(), [None, [np.nan]], vectors[20:].tolist())
    ):
        saving.save_whitening(spark, model, f"{tmp_path}/{batch_id}")
        model = update_whitening(
            saving.load_whitening(spark, f"{tmp_path}/{batch_id}"),
            make_embeddings_df(spark, batch),
        )

    variances, eigenvectors = np.linalg.eigh(np.cov(vectors.T, bias=True))
    assert model.moments.count == 60
    np.testing.assert_allclose(model.moments.mean, vectors.mean(axis=0))
    np.testing.assert_allclose(model.variances, variances[::-1], rtol=1e-9)
    np.testing.assert_allclose(
        np.abs(model.components.T @ eigenvectors[:, ::-1]), np.eye(4), atol=1e-8
    )


def test_save_whitening_keeps_large_sums_exact_and_rejects_overwrite(spark, tmp_path):
    model = fit_whitening(make_embeddings_df(spark, [[2**62 + 1]] * 5, "long"))
    saving.save_whitening(spark, model, f"{tmp_path}/model")
    assert saving.load_whitening(spark, f"{tmp_path}/model").moments.sums == [
        5 * 2**62 + 5
    ]
    with pytest.raises(FileExistsError):
        saving.save_whitening(spark, model, f"{tmp_path}/model")


def test_span_model_round_trips_and_rejects_mismatched_labelers(
    spark, tmp_path, monkeypatch
):
    docs_df = spark.createDataFrame(
        [("write to jo@mail.example today",)], "text string"
    ).coalesce(1)
    model = train_span_model(docs_df)
    saving.save_span_model(spark, model, f"{tmp_path}/model")
    loaded = saving.load_span_model(spark, f"{tmp_path}/model")
    np.testing.assert_equal(loaded, model)
    assert_same_rows(
        docs_df.select(redact("text", loaded)), [("write to <EMAIL> today",)]
    )
    monkeypatch.setattr(saving, "LABELERS", saving.LABELERS[::-1])
    with pytest.raises(ValueError):
        saving.load_span_model(spark, f"{tmp_path}/model")


def test_saved_trie_can_be_extended_after_scratch_cleanup(spark, tmp_path):
    turns = [
        (conv_id, n, "user", text)
        for conv_id, word in enumerate(("abc", "abd"))
        for n, text in enumerate(word)
    ]
    with temporary_scratch(spark):
        saving.save_trie(
            spark,
            build_trie(spark.createDataFrame(turns[:3], TURN_SCHEMA), layer_turns=2),
            f"{tmp_path}/[1]",
        )
    trie = extend_trie(
        saving.load_trie(spark, f"{tmp_path}/[1]"),
        spark.createDataFrame(turns[3:], TURN_SCHEMA),
    )
    assert trie.layer_turns == 2
    assert_same_rows(
        expand_nodes(trie).drop("node"),
        build_trie_nodes(group_conversations(turns)).values(),
    )
    with pytest.raises(FileExistsError):
        saving.save_trie(spark, trie, f"{tmp_path}/[1]")

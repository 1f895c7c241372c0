"""Test whitening against LAPACK and exact integer arithmetic, using synthetic vectors."""

import math

import numpy as np
import pytest

from crawlgraph.llm import queries
from crawlgraph.llm.jacobi import eigenpairs, pivoted_cholesky
from crawlgraph.llm.whitening import fit_whitening, identity_error, unwhiten, whiten
from tests.helpers import rows, read_table_rows
from tests.llm.samples import with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [None, [1.0, None], [math.nan, 0.0], [-math.inf, 0.0]]


def embeddings(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), EMBEDDING_SCHEMA)


def report(spark, data_dir, vectors):
    with_conflicting_columns(embeddings(spark, vectors)).write.parquet(
        f"{data_dir}/embeddings.parquet"
    )
    return queries.whitened_embeddings(spark, str(data_dir))


def assert_matches_brute_force(result_df, vectors):
    quantized = {
        vec_id: tuple(math.floor(256 * entry) for entry in vector)
        for vec_id, vector in vectors.items()
        if vector is not None
        and all(entry is not None and math.isfinite(entry) for entry in vector)
    }
    matrix = np.array(list(quantized.values()))
    unique_vectors = np.unique(matrix, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(unique_vectors.T, bias=True))
    rows_by_key = {(row.vec_id, row.component): row for row in result_df.collect()}
    assert rows_by_key.keys() == {
        (vec_id, component) for vec_id in quantized for component in (1, 2, 3, 4)
    }
    for component in (1, 2, 3, 4):
        component_rows = [rows_by_key[vec_id, component] for vec_id in quantized]
        expected = (
            (matrix - unique_vectors.mean(0))
            @ eigenvectors[:, -component]
            / eigenvalues[-component] ** 0.5
        )
        actual = np.array([row.whitened for row in component_rows])
        assert actual == pytest.approx(expected * np.sign(actual @ expected), abs=1e-9)
        assert [row.explained for row in component_rows] == pytest.approx(
            [eigenvalues[-component] / eigenvalues.sum()] * len(component_rows)
        )
        assert [row.deviation for row in component_rows] == (
            (len(unique_vectors) * matrix - unique_vectors.sum(0)) ** 2
        ).sum(1).tolist()
    (summary,) = {(row.n, row.identity_error) for row in rows_by_key.values()}
    assert summary == (len(unique_vectors), pytest.approx(0, abs=1e-12))


@pytest.mark.parametrize(("count", "width"), [(500, 64), (50, 7), (4, 30), (9, 1)])
def test_eigenpairs_match_lapack(count, width):
    data = np.random.default_rng(width).normal(size=(count, width))
    scatter = data.T @ data
    eigenvalues, eigenvectors = eigenpairs(scatter, 1e-12 * scatter.diagonal())
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(scatter)[::-1][:count], rel=1e-12
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-13
    )
    assert eigenvectors * eigenvalues @ eigenvectors.T == pytest.approx(
        scatter, abs=1e-10
    )


def test_cholesky_factor_is_triangular_with_decreasing_pivots():
    data = np.random.default_rng(0).normal(size=(40, 6)) * [1, 100, 3, 0.1, 30, 10]
    factor = pivoted_cholesky(data.T @ data, np.zeros(6))[[1, 4, 5, 2, 0, 3]]
    assert not np.triu(factor, 1).any()
    assert (np.diff(factor.diagonal()) < 0).all()


def test_whitened_embeddings_match_reference_on_corpus(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(data_dir, "embeddings")
    }
    assert_matches_brute_force(queries.whitened_embeddings(spark, data_dir), vectors)


def test_deduplicates_before_fitting_and_drops_invalid_vectors(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(30, 5)).tolist()
    vectors += vectors[:1] * 100 + INVALID_VECTORS + [[0.0] * 5, [-0.0] * 5]
    assert_matches_brute_force(
        report(spark, tmp_path, vectors), dict(enumerate(vectors))
    )


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[]], [[0.5, 2.0]] * 3])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    assert report(spark, tmp_path, vectors).collect() == []


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    result_df = (
        report(spark, tmp_path, [[1e30, 0.0], [0.0]])
        .select("deviation", "whitened")
        .orderBy("vec_id")
    )
    assert rows(result_df) == [(None, pytest.approx(1)), (None, pytest.approx(-1))]


def test_handles_large_offsets_mixed_scales_and_collinear_dimensions(spark):
    features = np.random.default_rng(2).normal(size=(300, 4)) @ np.random.default_rng(
        3
    ).normal(size=(4, 4))
    features = features * [1e6, 1, 1e-3, 1e-6] + [0, 1e7, 0, 0]
    df = embeddings(
        spark,
        np.column_stack([features, np.full(300, 0.1), 3 * features[:, 0]]).tolist(),
    )
    model = fit_whitening(df)
    assert len(model.variances) == 4
    assert identity_error(df, model) < 1e-6


def test_handles_equal_eigenvalues_and_ragged_vectors(spark):
    df = embeddings(
        spark, [[1.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0, 0.0], *INVALID_VECTORS]
    )
    model = fit_whitening(df)
    assert model.variances.tolist() == pytest.approx([0.5, 0.5])
    whitened = [
        vector
        for (vector,) in rows(df.orderBy("vec_id").select(whiten("embedding", model)))
    ]
    assert np.cov(np.array(whitened[:4]).T, bias=True) == pytest.approx(np.eye(2))
    assert whitened[4:] == [None] * len(INVALID_VECTORS)


def test_reconstruction_error_equals_dropped_variance(spark):
    matrix = (
        np.random.default_rng(3).normal(size=(60, 4)) @ np.triu(np.ones((4, 4))) + 100
    )
    df = spark.createDataFrame(
        list(enumerate([*matrix.tolist(), None])), "id long, embedding array<double>"
    )
    for n_components in (4, 2, 0):
        model = fit_whitening(df, components=n_components)
        round_trip_df = df.select("id", unwhiten(whiten("embedding", model), model))
        *restored, null_vector = (
            vector for _, vector in sorted(round_trip_df.collect())
        )
        dropped_variance = np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[
            : 4 - n_components
        ].sum()
        assert null_vector is None
        assert ((restored - matrix) ** 2).sum(axis=1).mean() == pytest.approx(
            dropped_variance, rel=1e-12, abs=1e-20
        )

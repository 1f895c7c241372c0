"""Host embeddings in which linked hosts have high cosine similarity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgraph.functions.text import bind
from crawlgraph.graph.iteration import StateStore, iterating
from crawlgraph.graph.model import Graph, symmetrize_edges, build_self_loops
from crawlgraph.operators.skew import lookup

DIMENSIONS = 32

# Weight of a vertex's own vector in each iteration. Prevents oscillation in bipartite components.
_SELF_WEIGHT = 0.3
_ITERATIONS_PER_JOB = 3
_NUM_JOBS = 2


def embed_hosts(graph: Graph, dimensions: int = DIMENSIONS) -> DataFrame:
    """Return a unit-length ``embedding`` for each ``host``, treating the graph as undirected.

    Approximates the graph's spectral embedding by subspace iteration. Vectors are initialized from
    hashes of the host names and repeatedly averaged over neighbors. They are whitened after each
    job, so that they do not collapse onto a few dominant directions.
    """
    dim_columns = [f"x{dim}" for dim in range(dimensions)]
    noise_exprs = [f"xxhash64(name, {dim}) / pow(2, 63)" for dim in range(dimensions)]
    weight_expr = f"if(src = dst, {_SELF_WEIGHT}, {1 - _SELF_WEIGHT} / degree) AS share"
    weighted_means = [
        F.expr(f"sum(share * {column}) AS {column}") for column in dim_columns
    ]

    undirected_edges = symmetrize_edges(graph.edges).distinct()
    degrees = undirected_edges.groupBy("dst").agg(
        F.count("*").cast("double").alias("degree")
    )
    edges = lookup(
        undirected_edges.union(build_self_loops(graph.vertices)), degrees, "dst"
    ).selectExpr("src", "dst", weight_expr)
    vectors = graph.vertices.selectExpr("id", *noise_exprs).toDF("id", *dim_columns)
    with iterating(
        edges.sparkSession, 2 * graph.size, dimensions // 4
    ) as loop, loop.adjacency(edges) as adjacency:
        state_store = StateStore()
        for _ in range(_NUM_JOBS):
            for _ in range(_ITERATIONS_PER_JOB):
                vectors = (
                    adjacency.send(vectors)
                    .groupBy(F.col("dst").alias("id"))
                    .agg(*weighted_means)
                )
            vectors = _whiten(state_store.save(vectors), dim_columns)

    # Add a small multiple of the initial noise so that even a zero vector can be normalized.
    jittered = F.expr(
        f"array({', '.join(f'{column} + 1e-6 * {noise}' for column, noise in zip(dim_columns, noise_exprs))})"
    )
    return graph.named(vectors, "name").select(
        F.col("name").alias("host"), bind(jittered, _l2_normalize).alias("embedding")
    )


def _whiten(vectors: DataFrame, dim_columns: list[str]) -> DataFrame:
    """ZCA-whiten the vectors to zero mean and near-identity covariance. Only their moments are collected to the driver."""

    def to_matrix(batch: pa.RecordBatch) -> np.ndarray:
        return np.column_stack([batch[column].to_numpy() for column in dim_columns])

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((len(dim_columns) + 1, len(dim_columns) + 1))
        for batch in batches:
            augmented = np.column_stack([np.ones(len(batch)), to_matrix(batch)])
            partial_gram += augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.arange(partial_gram.size), "value": partial_gram.ravel()}
        )

    gram_entries = (
        vectors.mapInArrow(compute_moments, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .collect()
    )
    gram = np.array([value for _, value in sorted(gram_entries)]).reshape(
        -1, len(dim_columns) + 1
    )
    if not gram.any():
        return vectors
    mean = gram[0, 1:] / gram[0, 0]
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram[1:, 1:] / gram[0, 0] - np.outer(mean, mean)
    )
    whitening_matrix = (
        eigenvectors / np.sqrt(eigenvalues + 1e-3 * eigenvalues.max() + 1e-12)
    ) @ eigenvectors.T

    def apply_whitening(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [batch["id"], *(whitening_matrix @ (to_matrix(batch) - mean).T)],
                names=["id", *dim_columns],
            )

    return vectors.mapInArrow(apply_whitening, vectors.schema)


def _l2_normalize(vector: Column) -> Column:
    l2_norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))
    return bind(l2_norm, lambda norm: F.transform(vector, lambda x: x / norm))

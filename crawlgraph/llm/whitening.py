"""PCA whitening of embeddings: center them and scale their principal components to unit variance.

Two passes sum the vectors and their centered outer products. Tasks emit only these partial aggregates, so the driver
holds one square matrix of the embedding dimension, regardless of row count. :mod:`jacobi` does the eigendecomposition.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from crawlgraph.llm import ragged
from crawlgraph.llm.jacobi import EPSILON, eigenpairs

# Relative tolerance, scaled by the number of dimensions, below which residual scatter is treated as rounding error.
_ROUNDING_TOLERANCE = 64 * EPSILON


class Moments(NamedTuple):
    """Vector statistics: ``count``, per-dimension ``sums`` (exact for integers), ``mean`` and ``scatter`` matrix."""

    count: int
    sums: list[int] | list[float]
    mean: np.ndarray
    scatter: np.ndarray


class WhiteningModel(NamedTuple):
    """Leading eigenvalues (``variances``) and unit eigenvectors (columns of ``components``) of a covariance matrix."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances * self.moments.count / self.moments.scatter.trace()


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and contains only finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def to_fixed_point(vector: Column | str, scale: int) -> Column:
    """Quantize elements to integer units of ``1 / scale``, rounding down, so that comparisons and sums are exact."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def fit_whitening(
    df: DataFrame, column: str = "embedding", components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model on all rows of ``df``, keeping at most ``components`` components if specified.

    Uses the population covariance and does not deduplicate rows. Vectors that fail :func:`is_valid_vector` are
    skipped, and shorter ones are zero-padded. Zero-variance directions are dropped, so an empty table or a single
    vector yields no components. Repeated eigenvalues get an arbitrary orthonormal basis.
    """
    return _fit_from_moments(moments(df, column), components)


def update_whitening(
    model: WhiteningModel,
    df: DataFrame,
    column: str = "embedding",
    components: int | None = None,
) -> WhiteningModel:
    """Update the model incrementally, reading only ``df``. Equivalent to :func:`fit_whitening` on the combined data."""
    return _fit_from_moments(
        _merge_moments(model.moments, moments(df, column)), components
    )


def whiten(vector: Column | str, model: WhiteningModel) -> Column:
    """Project each vector onto the components, in units of standard deviation. Invalid vectors yield null.

    Missing elements are treated as zero. Elements beyond the fitted dimension had no variance and are ignored.
    The result is a column expression, so rows and other columns are unaffected.
    """
    mean = model.moments.mean
    projection = model.components / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        matrix, valid_mask = _to_valid_matrix(vectors, len(mean))
        return _matrix_to_vectors((matrix - mean) @ projection, valid_mask)

    return project(vector)


def unwhiten(coordinates: Column | str, model: WhiteningModel) -> Column:
    """Reconstruct vectors from their whitened coordinates. Invalid inputs yield null.

    With all components, this inverts :func:`whiten` for the fitted vectors. With fewer, it returns the nearest point
    in their span, so the distance from the original is the reconstruction error. Missing coordinates are zero.
    """
    mean = model.moments.mean
    inverse_projection = (model.components * np.sqrt(model.variances)).T

    @F.arrow_udf("array<double>")
    def reconstruct(whitened: pa.Array) -> pa.Array:
        matrix, valid_mask = _to_valid_matrix(whitened, len(inverse_projection))
        return _matrix_to_vectors(matrix @ inverse_projection + mean, valid_mask)

    return reconstruct(coordinates)


def identity_error(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix."""
    stats = moments(df.select(whiten(column, model).alias("whitened")), "whitened")
    return float(
        np.abs(stats.scatter / stats.count - np.eye(len(stats.mean))).max(initial=0)
    )


def scaled_squared_distance(vector: Column | str, model: WhiteningModel) -> Column:
    """Return an integer vector's squared distance from the mean times the squared count, or null on int64 overflow."""
    count = model.moments.count
    sums = model.moments.sums

    @F.arrow_udf("long")
    def compute_distances(vectors: pa.Array) -> pa.Array:
        matrix, valid_mask = _to_valid_matrix(
            vectors, max(len(sums), _max_vector_length(vectors))
        )
        padded_sums = np.array(sums + [0] * (matrix.shape[1] - len(sums)), object)
        # Fall back to Python's arbitrary-precision integers for rows whose intermediate values may overflow.
        fits_int64 = (
            (np.abs(matrix * float(count)) + np.abs(padded_sums.astype(float))) ** 2
        ).sum(axis=1) < 2.0**62
        distances = np.full(len(vectors), None)
        valid_indices = np.flatnonzero(valid_mask)
        for row_mask, dtype in ((fits_int64, np.int64), (~fits_int64, object)):
            if row_mask.any():
                exact = (
                    (matrix[row_mask].astype(dtype) * count - padded_sums.astype(dtype))
                    ** 2
                ).sum(axis=1)
                distances[valid_indices[row_mask]] = np.where(
                    exact < 2**63, exact, None
                )
        return pa.array(distances, pa.int64())

    return compute_distances(vector)


def moments(df: DataFrame, column: str) -> Moments:
    """Compute the moments of the valid vectors, centering them before multiplying to avoid loss of precision."""
    df = df.select(F.col(column).alias("vector"))
    count, *sums = _compute_sums(df) or [0]
    mean = np.array([total / count for total in sums])
    return Moments(int(count), sums, mean, _compute_scatter_matrix(df, mean))


def _fit_from_moments(stats: Moments, components: int | None) -> WhiteningModel:
    relative_tolerance = _ROUNDING_TOLERANCE * len(stats.mean)
    noise_floor = (
        relative_tolerance * stats.scatter.diagonal()
        + stats.count * (_ROUNDING_TOLERANCE * stats.mean) ** 2
    )
    eigenvalues, eigenvectors = eigenpairs(stats.scatter, noise_floor)
    return WhiteningModel(
        stats, eigenvalues[:components] / stats.count, eigenvectors[:, :components]
    )


def _merge_moments(left: Moments, right: Moments) -> Moments:
    """Merge moments with the pairwise update of Chan, Golub and LeVeque (1979), which keeps the scatter centered."""
    if not (left.count and right.count):
        return left if left.count else right
    count = left.count + right.count
    sums = list(map(sum, zip_longest(left.sums, right.sums, fillvalue=0)))

    def pad(values: np.ndarray) -> np.ndarray:
        return np.pad(values, (0, len(sums) - len(values)))

    delta = pad(left.mean) - pad(right.mean)
    scatter = (
        pad(left.scatter)
        + pad(right.scatter)
        + left.count * right.count / count * np.outer(delta, delta)
    )
    return Moments(count, sums, np.array([total / count for total in sums]), scatter)


def _compute_sums(df: DataFrame) -> list[int] | list[float]:
    """Return the vector count, then the per-dimension sums. Integers are summed in 32-bit halves to avoid overflow."""
    is_integral = isinstance(df.schema["vector"].dataType.elementType, IntegralType)
    python_type, sum_type = (
        (int, pa.decimal128(38)) if is_integral else (float, pa.float64())
    )
    schema = pa.schema({"place": pa.int64(), "total": sum_type})

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, _ = _to_valid_matrix(batch["vector"])
            if is_integral:
                high, low = (
                    half.sum(axis=0).astype(object)
                    for half in divmod(matrix.astype(np.int64), 1 << 32)
                )
                totals = (high << 32) + low
            else:
                totals = matrix.sum(axis=0, dtype=float)
            yield pa.record_batch(
                [range(len(totals) + 1), [len(matrix), *totals]], schema
            )

    partial_sums = df.mapInArrow(sum_batches, from_arrow_schema(schema))
    return [
        python_type(total)
        for _, total in sorted(
            partial_sums.groupBy("place").agg(F.sum("total")).collect()
        )
    ]


def _compute_scatter_matrix(df: DataFrame, mean: np.ndarray) -> np.ndarray:
    dim = len(mean)

    def compute_partition_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((dim, dim))
        for batch in batches:
            centered = _to_valid_matrix(batch["vector"], dim)[0] - mean
            scatter += centered.T @ centered
        flat_indices = np.flatnonzero(np.triu(scatter))
        yield pa.record_batch(
            {"cell": flat_indices, "value": scatter.ravel()[flat_indices]}
        )

    partial_sums = df.mapInArrow(compute_partition_scatter, "cell long, value double")
    cell_sums = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    upper_triangle = np.zeros((dim, dim))
    upper_triangle.ravel()[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return upper_triangle + np.triu(upper_triangle, 1).T


def _to_valid_matrix(
    vectors: pa.Array, dim: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the valid vectors as a matrix, truncated or zero-padded to ``dim`` (default: longest), and their mask."""
    is_invalid = pc.invert(pc.is_finite(vectors.flatten()).fill_null(False)).to_numpy(
        zero_copy_only=False
    )
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    invalid_counts = np.diff(
        ragged.lengths_to_offsets(is_invalid)[ragged.lengths_to_offsets(lengths)]
    )
    valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False) & (
        invalid_counts == 0
    )

    vectors = vectors.filter(valid_mask)
    lengths = lengths[valid_mask]
    values = vectors.flatten().to_numpy()
    dim = _max_vector_length(vectors) if dim is None else dim
    if (lengths == dim).all():
        return values.reshape(len(vectors), dim), valid_mask
    matrix = np.zeros((len(vectors), dim), values.dtype)
    col_indices = ragged.ranges(0, lengths)
    in_bounds = col_indices < dim
    matrix[
        np.repeat(np.arange(len(vectors)), lengths)[in_bounds], col_indices[in_bounds]
    ] = values[in_bounds]
    return matrix, valid_mask


def _matrix_to_vectors(matrix: np.ndarray, valid_mask: np.ndarray) -> pa.Array:
    """Return a list array with the matrix rows where ``valid_mask`` is true and nulls elsewhere."""
    offsets = pa.array(
        ragged.lengths_to_offsets(valid_mask * matrix.shape[1]), pa.int32()
    )
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(~valid_mask))


def _max_vector_length(vectors: pa.Array) -> int:
    return pc.max(vectors.value_lengths()).as_py() or 0

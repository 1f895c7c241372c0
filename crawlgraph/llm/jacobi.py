"""Jacobi eigendecomposition of a scatter matrix via its Cholesky factor (Veselić and Hari, 1989).

Rotating the factor's columns leaves ``factor @ factor.T`` unchanged. Once they are orthogonal, their squared
norms are the eigenvalues and their directions the eigenvectors. Small eigenvalues keep their relative
accuracy, which matters because whitening divides by their square roots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

EPSILON = np.finfo(float).eps
# Convergence is quadratic, so about ten sweeps are needed regardless of matrix size.
_MAX_SWEEPS = 100


def eigenpairs(
    scatter: np.ndarray, noise_floor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and the unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    rotated = orthogonal_columns(pivoted_cholesky(scatter, noise_floor))
    norms = np.linalg.norm(rotated, axis=0)
    order = np.argsort(-norms, kind="stable")
    signs = np.array([np.sign(column[np.abs(column).argmax()]) for column in rotated.T])
    return norms[order] ** 2, (rotated * signs / norms)[:, order]


def pivoted_cholesky(scatter: np.ndarray, noise_floor: np.ndarray) -> np.ndarray:
    """Return a Cholesky factor with as many columns as the numerical rank, triangular when rows are in pivot order.

    Each step pivots on the largest residual diagonal entry, skipping entries at or below their ``noise_floor``.
    """
    factor = np.zeros(scatter.shape)
    residual = scatter.diagonal().copy()
    is_unpivoted = np.ones(len(scatter), bool)
    rank = 0
    while (is_candidate := is_unpivoted & (residual > noise_floor)).any():
        pivot = np.where(is_candidate, residual, 0).argmax()
        column = (
            is_unpivoted
            * (scatter[:, pivot] - factor[:, :rank] @ factor[pivot, :rank])
            / np.sqrt(residual[pivot])
        )
        factor[:, rank], is_unpivoted[pivot] = column, False
        residual -= column**2
        rank += 1
    return factor[:, :rank]


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns in one-sided Jacobi sweeps until all are orthogonal to working precision."""
    columns = factor.T.copy()
    tolerance = 2 * np.sqrt(len(factor)) * EPSILON
    for _ in range(_MAX_SWEEPS):
        if not sum(
            _rotate(columns, *pairs, tolerance)
            for pairs in _round_robin_pairs(len(columns))
        ):
            return columns.T
    raise ArithmeticError("the Jacobi rotations do not converge")


def _round_robin_pairs(num_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield rounds of disjoint index pairs that together cover every pair of columns exactly once."""
    indices = np.arange(num_columns + num_columns % 2)
    half = len(indices) // 2
    for _ in range(len(indices) - 1):
        left, right = indices[:half], indices[::-1][:half]
        in_bounds = np.maximum(left, right) < num_columns
        yield left[in_bounds], right[in_bounds]
        indices[1:] = np.roll(indices[1:], 1)


def _rotate(
    columns: np.ndarray, left: np.ndarray, right: np.ndarray, tolerance: float
) -> int:
    """Orthogonalise each pair in place using the smaller rotation angle, and return the number of pairs rotated."""
    x, y = columns[left], columns[right]
    xx, yy, xy = (np.einsum("ij,ij->i", *pair) for pair in ((x, x), (y, y), (x, y)))
    active = np.flatnonzero(np.abs(xy) > tolerance * np.sqrt(xx) * np.sqrt(yy))
    cotangent = (yy[active] - xx[active]) / (2 * xy[active])
    tangent = (
        np.copysign(1, cotangent) / (np.abs(cotangent) + np.hypot(1, cotangent))
    )[:, None]
    cosine = 1 / np.hypot(1, tangent)
    columns[left[active]], columns[right[active]] = cosine * (
        x[active] - tangent * y[active]
    ), cosine * (y[active] + tangent * x[active])
    return len(active)

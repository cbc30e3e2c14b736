"""Non-negative least squares for a sparse matrix with few rows and many columns.

Implements the Lawson-Hanson active-set method. The solution has at most as many non-zero weights
as the matrix has rows, so rounding it affects only a few columns.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
# Convergence takes a few steps per row. This limit only guards against cycling from rounding error.
_STEPS_PER_ROW = 30
# Rank-one updates to the inverse are buffered, then applied in one fast matrix multiplication.
_MAX_PENDING_UPDATES = 64


class SparseColumns(NamedTuple):
    """A sparse matrix stored as row indices and values, both of shape (entries, columns)."""

    rows: np.ndarray
    values: np.ndarray

    def combine(self, weights: np.ndarray, num_rows: int) -> np.ndarray:
        """Return the weighted sum of the columns."""
        return np.bincount(self.rows.ravel(), (self.values * weights).ravel(), num_rows)

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """Return the dot product of each column with ``vector``."""
        products = np.zeros(self.rows.shape[1])
        for rows, values in zip(*self):
            products += vector.take(rows, mode="clip") * values
        return products


def nnls(matrix: SparseColumns, target: np.ndarray) -> np.ndarray:
    """Return the non-negative column weights that minimise the squared error against ``target``."""
    active_set = _ActiveSet(matrix, target)
    min_gain = _TOLERANCE * np.abs(target).max()
    for _ in range(_STEPS_PER_ROW * len(target)):
        gains = matrix.dot(active_set.residual())
        gains[active_set.columns[active_set.in_use]] = 0
        best_column = int(gains.argmax())
        if gains[best_column] <= min_gain or not active_set.admit(best_column):
            break
        active_set.settle()
    return np.bincount(active_set.columns, active_set.weights, matrix.rows.shape[1])


class _ActiveSet:
    """The active columns and the inverse of their Gram matrix, with one slot per matrix row.

    An unused slot has a zero column, a zero weight, and zeros in the inverse.
    """

    def __init__(self, matrix: SparseColumns, target: np.ndarray):
        num_slots = len(target)
        self.columns = np.zeros(num_slots, np.intp)
        self.in_use = np.zeros(num_slots, bool)
        self.weights = np.zeros(num_slots)
        self._matrix, self._target = matrix, target
        self._used = SparseColumns(
            *(np.zeros((len(arr), num_slots), arr.dtype) for arr in matrix)
        )
        self._inverse = _LowRankUpdatedMatrix(num_slots)

    def residual(self) -> np.ndarray:
        """Return the target minus the weighted sum of the active columns."""
        return self._target - self._used.combine(self.weights, len(self._target))

    def admit(self, column: int) -> bool:
        """Add a column with weight 0, or return False if the active columns already span it."""
        rows, values = (arr[:, column] for arr in self._matrix)
        dense = np.bincount(rows, values, len(self._target))
        products = self._used.dot(dense)
        coefficients = self._inverse.times(products)
        schur_complement = dense @ dense - products @ coefficients
        if self.in_use.all() or schur_complement <= _TOLERANCE:
            return False
        slot = self.in_use.argmin()
        self.columns[slot], self.in_use[slot], coefficients[slot] = column, True, -1
        self._used.rows[:, slot], self._used.values[:, slot] = rows, values
        self._inverse.add_square(coefficients, 1 / schur_complement)
        return True

    def settle(self) -> None:
        """Step towards the unconstrained solution, dropping each column whose weight reaches 0."""
        while True:
            step = self._inverse.times(self._used.dot(self.residual()))
            infeasible = np.flatnonzero(self.weights + step < 0)
            if not len(infeasible):
                self.weights += step
                return
            step_sizes = self.weights[infeasible] / -step[infeasible]
            self.weights = np.maximum(self.weights + step_sizes.min() * step, 0)
            slot = infeasible[step_sizes.argmin()]
            self.in_use[slot], self.weights[slot], self._used.values[:, slot] = (
                False,
                0,
                0,
            )
            self._inverse.eliminate(slot)


class _LowRankUpdatedMatrix:
    """A symmetric matrix stored as a dense part plus a buffer of rank-one updates."""

    def __init__(self, size: int):
        self._dense = np.zeros((size, size))
        self._vectors = np.zeros((_MAX_PENDING_UPDATES, size))
        self._factors = np.zeros(_MAX_PENDING_UPDATES)
        self._count = 0

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply by ``vector``. At this size, multithreading overhead would outweigh the gain."""
        coeffs = np.einsum("ij,j", self._vectors, vector) * self._factors
        return np.einsum("ij,j", self._dense, vector) + np.einsum(
            "i,ij", coeffs, self._vectors
        )

    def add_square(self, vector: np.ndarray, factor: float) -> None:
        """Add ``factor`` times the vector's outer product with itself."""
        if self._count == _MAX_PENDING_UPDATES:
            self._dense += (self._vectors.T * self._factors) @ self._vectors
            self._factors[:], self._count = 0, 0
        self._vectors[self._count], self._factors[self._count] = vector, factor
        self._count += 1

    def eliminate(self, index: int) -> None:
        """Downdate this inverse to remove row and column ``index`` from the original matrix."""
        row = (
            self._dense[index]
            + (self._vectors[:, index] * self._factors) @ self._vectors
        )
        self.add_square(row, -1 / row[index])
        self._dense[index], self._dense[:, index], self._vectors[:, index] = 0, 0, 0

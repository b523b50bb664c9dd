"""Find vector pairs across two tiles that meet a cosine similarity threshold, with early pruning.

Unit vectors are rotated onto their principal axes, so the leading dimensions are the most
discriminative. Given a partial dot product, the remainder is at most the product of the two suffix
norms (Cauchy-Schwarz). Rows and columns whose upper bounds are below the threshold are pruned, and
a block exits early when no candidates remain.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from stitchplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Bounds are relaxed by far more than any rounding error, so pruning never drops a true match.
TOLERANCE = 1e-9
_FLOAT32_TOLERANCE = 1e-4

_LEADING_DIMENSIONS = 16
_BLOCK_ROWS = 512


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64, scaled by powers of two so squaring can't overflow."""
    matrix = vectors.flatten().to_numpy().astype("f8").reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_and_rotate(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """L2-normalize the rows and project them onto ``axes`` if the dimensions match."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ axes if len(axes) == matrix.shape[1] else unit_vectors


class CosineComparator:
    """Compares index ranges of a task's vectors against a cosine similarity threshold."""

    def __init__(self, vectors: pa.Array, axes: np.ndarray, threshold: float):
        self._values = to_scaled_matrix(vectors)
        self._threshold = threshold
        self._squares = np.square(self._values).sum(axis=1)
        self._rotated = normalize_and_rotate(self._values, axes)
        stops = [_LEADING_DIMENSIONS]
        while stops[-1] < self._values.shape[1]:
            stops.append(2 * stops[-1])
        self._steps = [
            (slice(start, stop), np.linalg.norm(self._rotated[:, stop:], axis=1))
            for start, stop in pairwise([0, *stops])
        ]
        leading_dims, suffix_norms = self._steps[0]
        self._heads = np.column_stack(
            [self._rotated[:, leading_dims], suffix_norms]
        ).astype("f4")

    def links(self, rows: range, columns: range) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices, column indices and a match mask per block, for pairs with row < column."""
        for row_block in _iter_blocks(rows):
            for column_block in _iter_blocks(columns):
                if row_block[0] < column_block[-1]:
                    yield from self._block_links(
                        *self._screened(row_block, column_block)
                    )

    def _screened(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prefilter rows and columns with the first upper bound, which eliminates most blocks.

        Appending the suffix norm to the leading dimensions makes this a single matrix product.
        """
        upper_bounds = self._heads[rows] @ self._heads[columns].T
        cutoff = self._threshold - _FLOAT32_TOLERANCE
        row_mask = upper_bounds.max(axis=1) >= cutoff
        return rows[row_mask], columns[(upper_bounds[row_mask] >= cutoff).any(axis=0)]

    def _block_links(self, rows: np.ndarray, columns: np.ndarray) -> Iterator[tuple]:
        is_candidate = rows[:, None] < columns
        dot_products = 0
        for dims, suffix_norms in self._steps:
            dot_products += self._rotated[rows, dims] @ self._rotated[columns, dims].T
            is_candidate &= (
                dot_products + np.outer(suffix_norms[rows], suffix_norms[columns])
                >= self._threshold - TOLERANCE
            )
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            if not row_mask.any():
                return
            rows = rows[row_mask]
            columns = columns[column_mask]
            submatrix_index = np.ix_(row_mask, column_mask)
            is_candidate = is_candidate[submatrix_index]
            dot_products = dot_products[submatrix_index]
        norms = np.sqrt(np.outer(self._squares[rows], self._squares[columns]))
        similarities = self._values[rows] @ self._values[columns].T / norms
        yield rows, columns, is_candidate & (similarities >= self._threshold)


def _iter_blocks(indices: range) -> Iterator[np.ndarray]:
    for start in indices[::_BLOCK_ROWS]:
        yield np.arange(start, min(start + _BLOCK_ROWS, indices.stop))

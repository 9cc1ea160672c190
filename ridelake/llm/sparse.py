"""Sparse matrix operations on the rows held by a single task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_GATHER_BATCH_SIZE = 1 << 11


class SparseRows(NamedTuple):
    """A CSR-style matrix: entry counts per row, and row-major column indices and values."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The offset of each row's first entry."""
        return np.cumsum(self.sizes) - self.sizes

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum an array of per-entry values by row."""
        sums = np.zeros(len(self.sizes), values.dtype)
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(values, self.starts[non_empty])
        return sums

    def tf_idf(self, idf: np.ndarray) -> SparseRows:
        """Convert counts to ``(1 + ln count) * idf`` weights and L2-normalise each row."""
        weights = (1 + np.log(self.values, dtype=np.float32)) * idf.take(self.columns)
        norms = np.sqrt(self.row_sums(weights * weights))
        return self._replace(
            values=weights / np.repeat(np.where(norms, norms, 1), self.sizes)
        )

    def transposed(self, num_columns: int) -> SparseRows:
        """Return the transpose, which has ``num_columns`` rows."""
        order = np.argsort(self.columns, kind="stable")
        rows = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        sizes = np.bincount(self.columns, minlength=num_columns)
        return SparseRows(sizes, rows.take(order), self.values.take(order))

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of entries."""
        product = np.zeros((len(self.sizes), dense.shape[1]), dense.dtype)
        starts = self.starts
        for size in np.unique(self.sizes[self.sizes > 0]):
            row_ids = np.flatnonzero(self.sizes == size)
            entries = starts[row_ids, None] + np.arange(size)
            columns = self.columns.take(entries)
            values = self.values.take(entries)[:, None, :]
            batch_size = max(1, _GATHER_BATCH_SIZE // size)
            for offset in range(0, len(row_ids), batch_size):
                batch = slice(offset, offset + batch_size)
                product[row_ids[batch]] = (
                    values[batch] @ dense.take(columns[batch], axis=0)
                )[:, 0]
        return product


def smoothed_idf(doc_freqs: np.ndarray, num_docs: float) -> np.ndarray:
    """Return the smoothed IDF of each column, which is positive for any document frequency."""
    return np.log1p((num_docs + 1) / (doc_freqs + 1)).astype(np.float32)

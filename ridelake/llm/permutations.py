"""Pivot permutation encoding of vectors, and an inverted index over those permutations.

Based on Amato and Savino, "Approximate similarity search in metric spaces using inverted files"
(2008).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ROW_BATCH_SIZE = 512
_CALIBRATION_PAIRS = 64
_CALIBRATION_COSINES = np.linspace(-1, 1, 21)


@dataclass(frozen=True)
class Pivots:
    """Unit pivot ``directions`` from a ``centre``. Permutations keep the ``prefix`` nearest."""

    centre: np.ndarray
    directions: np.ndarray
    prefix: int

    @classmethod
    def of(cls, sample: np.ndarray, prefix_fraction: float) -> Pivots:
        """Build pivots from the distinct vectors in a sample.

        Centring on the median spreads out their directions, and translating all candidates by the
        same offset preserves their ranking.
        """
        distinct = np.unique(sample, axis=0)
        centre = np.median(distinct, axis=0)
        prefix = max(1, round(prefix_fraction * len(distinct)))
        return cls(centre, _l2_normalise(distinct - centre).astype(np.float32), prefix)

    def orders(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's nearest pivots by cosine, nearest first."""
        permutations = np.empty((len(vectors), self.prefix), np.int16)
        for start in range(0, len(vectors), _ROW_BATCH_SIZE):
            batch = slice(start, start + _ROW_BATCH_SIZE)
            distances = (
                -_l2_normalise(vectors[batch]).astype(np.float32) @ self.directions.T
            )
            nearest = np.argpartition(distances, self.prefix - 1, axis=1)[
                :, : self.prefix
            ]
            ranking = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
            permutations[batch] = np.take_along_axis(nearest, ranking, axis=1)
        return permutations

    def cosine_by_footrule(self) -> np.ndarray:
        """Estimate the cosine for each footrule distance by rotating pivots by known angles."""
        anchors = self.directions[:: max(1, len(self.directions) // _CALIBRATION_PAIRS)]
        others = np.random.default_rng(0).permutation(self.directions)[: len(anchors)]
        orthogonal = _l2_normalise(
            others - anchors * (others * anchors).sum(axis=1, keepdims=True)
        )
        index = InvertedIndex(self.orders(anchors), len(self.directions))

        def mean_footrule(cosine: float) -> float:
            rotated = self.orders(
                cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal
            )
            return np.mean(
                [index.footrules(perm)[row] for row, perm in enumerate(rotated)]
            )

        cosines_desc = _CALIBRATION_COSINES[::-1]
        distances = np.maximum.accumulate(
            [mean_footrule(cosine) for cosine in cosines_desc]
        )
        return np.interp(
            np.arange(self.prefix * (self.prefix + 1) + 1), distances, cosines_desc
        )


class InvertedIndex:
    """Posting lists that map each pivot to the rows containing it and its rank weight in each.

    Both use the smallest sufficient integer type, so that the postings fit in the CPU cache.
    """

    def __init__(self, permutations: np.ndarray, num_pivots: int) -> None:
        self._rows, self._prefix = permutations.shape
        rows, ranks = np.divmod(
            np.argsort(permutations.ravel(), kind="stable"), self._prefix
        )
        self._sizes = np.bincount(permutations.ravel(), minlength=num_pivots)
        offsets = np.cumsum(self._sizes)[:-1]
        self._farthest = self._prefix * (self._prefix + 1)
        self._earliness = np.arange(self._prefix, 0, -1).astype(
            np.min_scalar_type(self._farthest)
        )
        self._posted_rows = np.split(
            rows.astype(np.min_scalar_type(self._rows)), offsets
        )
        self._posted_earliness = np.split(self._earliness.take(ranks), offsets)

    def footrules(self, permutation: np.ndarray) -> np.ndarray:
        """Return the Spearman footrule distance from ``permutation`` to every indexed row.

        Missing pivots rank just after the prefix. Disjoint permutations have the maximum distance,
        and each shared pivot reduces it by twice the smaller rank weight (``prefix - rank``), so
        only the posting lists of the query's pivots are read.
        """
        pivots = permutation.tolist()
        rows = np.concatenate([self._posted_rows[pivot] for pivot in pivots]).astype(
            np.intp
        )
        row_weights = np.concatenate(
            [self._posted_earliness[pivot] for pivot in pivots]
        )
        query_weights = np.repeat(self._earliness, self._sizes.take(permutation))
        overlap = np.zeros(self._rows, query_weights.dtype)
        np.add.at(
            overlap, rows, np.minimum(query_weights, row_weights, out=query_weights)
        )
        return self._farthest - 2 * overlap


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms, norms, 1)

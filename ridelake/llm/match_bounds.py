"""Vectorised upper bounds on the overlap between items and spans of text.

The bounds never underestimate the exact comparisons in ``alignment``, so a span that fails a rule
here would also fail it there. A span is defined by its start and stop offsets in an array of terms.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridelake.llm.batches import concatenated_ranges

_TERMS_PER_SEGMENT = 64
_BUCKETS = 1024
_MAX_NGRAM_LENGTH = 13
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class LcsUpperBound:
    """Upper bound on ``lcs_length``: bit-parallel LCS summed over an item's 64-term segments.

    Terms in the same hash bucket are treated as equal. Both the collisions and the summation can
    only overestimate the length.
    """

    def __init__(self, items: list[np.ndarray]) -> None:
        lengths = np.array([len(item) for item in items])
        self._parts = -(-lengths // _TERMS_PER_SEGMENT)
        self._first_parts = np.cumsum(self._parts) - self._parts
        positions = concatenated_ranges(self._first_parts * _TERMS_PER_SEGMENT, lengths)
        segments, bits = np.divmod(positions, _TERMS_PER_SEGMENT)
        self._places = np.zeros(self._parts.sum() * _BUCKETS, np.uint64)
        mask_indices = segments * _BUCKETS + np.concatenate(items) % _BUCKETS
        np.bitwise_or.at(self._places, mask_indices, 1 << bits.astype(np.uint64))

    def at_most(
        self,
        item_indices: np.ndarray,
        terms: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the LCS length of each (item, span) pair."""
        order = np.argsort(starts - stops)
        segment_counts = self._parts[item_indices[order]]
        table_offsets = (
            concatenated_ranges(self._first_parts[item_indices[order]], segment_counts)
            * _BUCKETS
        )
        pair_indices = np.repeat(order, segment_counts)
        span_starts = starts[pair_indices]
        buckets = terms % _BUCKETS
        rows = ~np.zeros(len(pair_indices), np.uint64)
        # Spans are sorted longest first, so those still active at a position form a prefix.
        active_counts = len(pair_indices) - np.cumsum(
            np.bincount((stops - starts)[pair_indices])
        )
        for pos, count in enumerate(active_counts[:-1].tolist()):
            row = rows[:count]
            matched = row & self._places.take(
                table_offsets[:count] + buckets[pos:].take(span_starts[:count])
            )
            np.bitwise_or(row + matched, row - matched, out=row)
        return np.bincount(pair_indices, np.bitwise_count(~rows), len(item_indices))


class NgramPrefilter:
    """N-gram hash prefilter with a per-item n. Items with the same n share one set of hashes."""

    def __init__(self, items: list[np.ndarray], ngram_lengths: np.ndarray) -> None:
        self._lengths = np.minimum(ngram_lengths, _MAX_NGRAM_LENGTH)
        hashes_by_length = defaultdict(list)
        for item, length in zip(items, self._lengths.tolist()):
            hashes_by_length[length].append(_ngram_hashes(item, length))
        self._runs = {
            length: pa.array(np.concatenate(hashes))
            for length, hashes in hashes_by_length.items()
        }

    def possible(
        self,
        item_indices: np.ndarray,
        terms: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Flag (item, span) pairs that may satisfy ``has_common_ngram``; no false negatives."""
        may_match = np.zeros(len(item_indices), bool)
        lengths = self._lengths[item_indices]
        for length in np.unique(lengths).tolist():
            is_hit = pc.is_in(
                pa.array(_ngram_hashes(terms, length)), self._runs[length]
            )
            hit_positions = np.append(
                np.flatnonzero(is_hit.to_numpy(zero_copy_only=False)), len(terms)
            )
            mask = lengths == length
            may_match[mask] = (
                hit_positions[np.searchsorted(hit_positions, starts[mask])] + length
                <= stops[mask]
            )
        return may_match


def _ngram_hashes(terms: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(max(0, len(terms) - length + 1), np.uint64)
    for shift in range(length):
        hashes *= _HASH_FACTOR
        hashes += terms[shift : shift + len(hashes)]
    return hashes

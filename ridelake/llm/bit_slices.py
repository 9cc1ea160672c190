"""Bit-sliced Hamming radius search over 64-bit fingerprints, 64 comparisons per machine word.

Fingerprints are transposed into bit planes: word ``b`` of plane ``p`` holds bit ``p`` of the 64
fingerprints in block ``b``, one per lane. Distances use the same layout, as a few planes of
counter bits that a carry-save adder updates for all lanes at once.
"""

from collections.abc import Iterator

import numpy as np

BITS = 64
LANES = 64

_ALL_LANES = ~np.uint64(0)
_PLANES_BETWEEN_CHECKS = 8
_COMPARISON_BATCH_SIZE = 1 << 14


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose unsigned fingerprints into 64 bit planes, zero-padding the last block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    planes = [
        np.packbits((padded >> bit & 1) > 0, bitorder="little") for bit in range(BITS)
    ]
    return np.stack(planes).view("<u8")


def find_near_pairs(
    fingerprints: np.ndarray, group_ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < group_ends[i]`` within Hamming distance ``radius``."""
    planes = to_bit_planes(fingerprints)
    probe_indices = np.flatnonzero(np.arange(1, len(fingerprints) + 1) < group_ends)
    last_blocks = (group_ends[probe_indices] - 1) // LANES
    comparison_ends = np.cumsum(last_blocks - (probe_indices + 1) // LANES + 1)
    num_comparisons = comparison_ends[-1] if len(probe_indices) else 0
    for start in range(0, num_comparisons, _COMPARISON_BATCH_SIZE):
        comparison_ids = np.arange(
            start, min(start + _COMPARISON_BATCH_SIZE, num_comparisons)
        )
        probe_pos = np.searchsorted(comparison_ends, comparison_ids, "right")
        rows = probe_indices[probe_pos]
        blocks = last_blocks[probe_pos] - (
            comparison_ends[probe_pos] - 1 - comparison_ids
        )
        candidate_masks = _lane_mask_from(rows + 1, blocks) & ~_lane_mask_from(
            group_ends[rows], blocks
        )
        matches, match_masks = _filter_within_radius(
            planes, fingerprints[rows], blocks, candidate_masks, radius
        )
        mask_bytes = match_masks.astype("<u8").view(np.uint8)
        match_pos, lane = np.nonzero(
            np.unpackbits(mask_bytes, bitorder="little").reshape(-1, LANES)
        )
        yield rows[matches[match_pos]], blocks[matches[match_pos]] * LANES + lane


def find_near_components(
    fingerprints: np.ndarray, group_ends: np.ndarray, radius: int
) -> np.ndarray:
    """Label each fingerprint with the lowest index in its connected component of near pairs."""
    roots = np.arange(len(fingerprints))
    for left, right in find_near_pairs(fingerprints, group_ends, radius):
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(next_roots := roots[roots], roots):
                roots = next_roots
    return roots


def _lane_mask_from(position: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return a mask of each block's lanes at or after ``position``. A NumPy shift by 64 gives 0."""
    return _ALL_LANES << np.clip(position - blocks * LANES, 0, LANES).astype(np.uint64)


def _filter_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of probe-block comparisons with a match within ``radius``.

    The counters are initialised to overflow exactly when a distance exceeds the radius. An overflow
    clears its lane, and a comparison is pruned once it has no active lanes.
    """
    counter_width = max(1, radius.bit_length())
    initial_count = 2**counter_width - 1 - radius
    counters = [
        np.full(len(probes), _ALL_LANES * (initial_count >> bit & 1))
        for bit in range(counter_width)
    ]
    indices = np.arange(len(probes))
    for first_bit in range(0, BITS, _PLANES_BETWEEN_CHECKS):
        for bit in range(first_bit, first_bit + _PLANES_BETWEEN_CHECKS, 2):
            diff_low = planes[bit].take(blocks) ^ -(probes >> bit & 1)
            diff_high = planes[bit + 1].take(blocks) ^ -(probes >> bit + 1 & 1)
            parity = diff_low ^ diff_high
            counters[0], carry = counters[0] ^ parity, (diff_low & diff_high) | (
                counters[0] & parity
            )
            for level in range(1, counter_width):
                counters[level], carry = (
                    counters[level] ^ carry,
                    counters[level] & carry,
                )
            lane_masks = lane_masks & ~carry
        active = np.flatnonzero(lane_masks)
        indices, probes, blocks, lane_masks = (
            indices[active],
            probes[active],
            blocks[active],
            lane_masks[active],
        )
        counters = [counter[active] for counter in counters]
        if not len(active):
            break
    return indices, lane_masks

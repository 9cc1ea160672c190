"""Exact sequence matching between a benchmark item and a document segment, as term ID lists."""

from collections import defaultdict

_STEPS_PER_ITEM = 8


def lcs_length(item: list[int], segment: list[int]) -> int:
    """Return the longest common subsequence (LCS) length, storing each DP row as a bit vector.

    Based on Crochemore et al., "A fast and practical bit-vector algorithm for the longest common
    subsequence problem" (2001).
    """
    position_masks = defaultdict(int)
    for position, term in enumerate(item):
        position_masks[term] |= 1 << position
    row = full_mask = (1 << len(item)) - 1
    for match_mask in filter(None, map(position_masks.get, segment)):
        matched = row & match_mask
        row = ((row + matched) | (row - matched)) & full_mask
    return len(item) - row.bit_count()


def windowed_lcs_length(item: list[int], segment: list[int], window_size: int) -> int:
    """Return the maximum ``lcs_length`` over sliding windows of the segment.

    The step is an eighth of the item length, so long items need no more steps than short ones.
    """
    step = max(1, len(item) // _STEPS_PER_ITEM)
    starts = range(0, max(0, len(segment) - window_size) + step, step)
    return max(
        lcs_length(item, segment[start : start + window_size]) for start in starts
    )


def has_common_ngram(item: list[int], segment: list[int], n: int) -> bool:
    """Return whether the sequences share an n-gram. Always false when ``n`` is 0."""

    def ngrams(terms: list[int]) -> zip:
        return zip(*(terms[offset:] for offset in range(n)))

    return not set(ngrams(item)).isdisjoint(ngrams(segment))

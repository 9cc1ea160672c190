"""Shortest-pack-first histogram packing.

Based on Krell et al., "Efficient sequence packing without cross-contamination" (2021). The plan is
built from a histogram of chunk lengths, so its cost does not depend on the size of the corpus.
"""

import heapq
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class Pattern(NamedTuple):
    """A layout shared by ``packs`` sequences: ``used`` tokens in ``runs`` of (length, repeats)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    packs: int

    def adding(self, length: int, repeats: int, num_packs: int) -> "Pattern":
        """Return a pattern of ``num_packs`` packs, each with ``repeats`` more ``length`` chunks."""
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + repeats
        return Pattern(self.used + length * repeats, tuple(runs.items()), num_packs)


class SlotRange(NamedTuple):
    """The slots for chunks of one length with a rank in [``first_rank``, ``end_rank``).

    The chunks fill consecutive sequences from ``first_sequence``, ``repeats`` per sequence,
    starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    repeats: int
    first_sequence: int
    first_offset: int


def plan_packing_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign chunk lengths, longest first, to the shortest packs that have room for them.

    New packs are only opened when none has room, and are filled with chunks of the current length.
    Each length adds at most two patterns, so there are at most ``2 * capacity`` patterns.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Lengths must lie between 1 and {capacity}")
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_assigned = min(remaining, shortest.packs)
            heapq.heappush(patterns, shortest.adding(length, 1, num_assigned))
            if num_assigned < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - num_assigned)
                )
            remaining -= num_assigned
        per_pack = capacity // length
        for repeats, num_packs in (
            (per_pack, remaining // per_pack),
            (remaining % per_pack, 1),
        ):
            if repeats and num_packs:
                heapq.heappush(
                    patterns, Pattern(0, (), 0).adding(length, repeats, num_packs)
                )
    return sorted(patterns, reverse=True)


def assign_slot_ranges(patterns: list[Pattern]) -> list[SlotRange]:
    """Assign sequence ids and each length's rank ranges consecutively, in pattern order."""
    slot_ranges = []
    next_rank = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += repeats * pattern.packs
            slot_ranges.append(
                SlotRange(
                    length, first_rank, next_rank[length], repeats, sequence_id, offset
                )
            )
            offset += length * repeats
        sequence_id += pattern.packs
    return slot_ranges

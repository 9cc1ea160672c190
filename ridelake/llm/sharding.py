"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

Based on Weil et al., "CRUSH" (2006). At each level, every child gets a straw score
``ln(u) / weight``, where ``u`` is a hash of the row key and the child's name, and the highest score
is selected. Children are therefore selected in proportion to their weight, and changing a weight
moves rows only into or out of that child.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    from_json,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from ridelake.llm.ranking import rank_within_group

_LEVELS = ("region", "rack", "shard")
_CHILDREN_BY_PARENT_SCHEMA = (
    "array<array<struct<node: int, seed: bigint, weight: double>>>"
)
_HASH_BITS = 52


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. Shards that were added together share a ``generation``."""

    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0


@dataclass(frozen=True)
class ShardTree:
    """A hierarchy of regions, racks and shards. A shard's id is its index in ``shards``."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError(
                "Weights must be finite and not negative, and one must be positive"
            )

    @classmethod
    def regular(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> ShardTree:
        """Build a balanced tree of equally weighted shards."""
        paths = itertools.product(
            range(regions), range(racks_per_region), range(shards_per_rack)
        )
        return cls(
            tuple(
                Shard(f"region-{region}", f"rack-{rack}") for region, rack, _ in paths
            )
        )

    def reweighted(self, shard_id: int, weight: float) -> ShardTree:
        """Return a copy with one shard's weight changed. A weight of 0 drains the shard.

        At the level where a row's path changes, it enters or leaves a subtree containing the shard.
        """
        shards = list(self.shards)
        shards[shard_id] = replace(shards[shard_id], weight=weight)
        return ShardTree(tuple(shards))

    def extended(self, *new_shards: Shard) -> ShardTree:
        """Return a copy with additional shards. Rows move only to the new shards.

        Increasing a region's weight would also move rows to its existing shards. To avoid this,
        each generation of a region is scored as a separate node with its own racks.
        """
        generation = 1 + max(shard.generation for shard in self.shards)
        return ShardTree(
            (*self.shards, *(replace(new, generation=generation) for new in new_shards))
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard id for a key cast to string, using one hash per child along the path."""
        key_hash = xxhash64(key.cast("string"))

        def score_child(child: Column) -> Column:
            hash_bits = shiftrightunsigned(
                xxhash64(key_hash, child["seed"]), 64 - _HASH_BITS
            )
            score = ln((hash_bits + 0.5) / 2**_HASH_BITS) / child["weight"]
            return struct(score.alias("length"), child["node"].alias("node"))

        node = lit(0)
        for level in self._levels():
            children = from_json(lit(json.dumps(level)), _CHILDREN_BY_PARENT_SCHEMA)[
                node
            ]
            node = array_max(transform(children, score_child))["node"]
        return node

    def _levels(self) -> list[list[list[dict]]]:
        """Return the nodes of each level, grouped by parent."""
        leaf_weights = {
            ((shard.generation, shard.region), shard.rack, shard_id): shard.weight
            for shard_id, shard in enumerate(self.shards)
            if shard.weight
        }
        levels, parent_ids = [], {(): 0}
        for depth in range(1, len(_LEVELS) + 1):
            weights = defaultdict(float)
            for path, weight in leaf_weights.items():
                weights[path[:depth]] += weight
            node_ids = {
                path: path[-1] if path in leaf_weights else i
                for i, path in enumerate(weights)
            }
            level = [[] for _ in parent_ids]
            for path, weight in weights.items():
                child = {
                    "node": node_ids[path],
                    "seed": _seed_from_path(path),
                    "weight": weight,
                }
                level[parent_ids[path[:-1]]].append(child)
            levels.append(level)
            parent_ids = node_ids
        return levels


def assign_shards(
    df: DataFrame,
    tree: ShardTree,
    id_col: str = "doc_id",
    key_col: str | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and a consecutive, zero-based ``slot`` within the shard.

    Rows with the same key (the id by default) share a shard; null is treated as a regular key.
    Slots are ordered by the hash of the id, giving each shard a deterministic pseudo-random order,
    and duplicate rows get separate slots. If ids are often null or duplicated, pass distinguishing
    columns in ``spread_by``: they are included in the hash to avoid skew. Input columns with any of
    the four output names are replaced. Empty input produces empty output.
    """
    passthrough_cols = [
        name for name in df.columns if name.lower() not in (*_LEVELS, "slot")
    ]
    sharded_df = df.select(
        struct(id_col, *spread_by).alias("id"),
        struct(*(col(f"`{name}`") for name in passthrough_cols)).alias("row"),
        tree.shard_of(col(key_col or id_col)).alias("shard"),
    )
    return rank_within_group(sharded_df, "shard", ["id"], "slot").select(
        "row.*",
        lit([shard.region for shard in tree.shards])[col("shard")].alias("region"),
        lit([shard.rack for shard in tree.shards])[col("shard")].alias("rack"),
        "shard",
        "slot",
    )


def _seed_from_path(path: tuple) -> int:
    digest = hashlib.blake2b(json.dumps(path).encode(), digest_size=8).digest()
    return int.from_bytes(digest, signed=True)

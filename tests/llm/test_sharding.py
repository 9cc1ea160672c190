"""Tests that shard sizes are proportional to weights and tree changes minimise data movement."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from ridelake.llm.sharding import Shard, ShardTree, assign_shards
from tests.llm.corpus import (
    assert_no_python_udfs,
    documents,
    make_documents_df,
    largest_task_share,
)
from tests.support import collect_in_order, values

TREE = ShardTree.regular(regions=3, racks_per_region=2, shards_per_rack=2)
NUM_KEYS = 30_000


def collect_shard_assignments(spark, *trees: ShardTree) -> list:
    shard_cols = [
        tree.shard_of(col("id")).alias(f"tree_{n}") for n, tree in enumerate(trees)
    ]
    return collect_in_order(spark.range(NUM_KEYS).select(*shard_cols))


def test_shard_sizes_are_proportional_to_weights_in_unbalanced_tree(spark):
    shard_specs = [
        ("a", "x", 1),
        ("a", "x", 3),
        ("a", "y", 0),
        ("b", "x", 2),
        ("c", "z", 4),
    ]
    counts = Counter(
        collect_shard_assignments(
            spark, ShardTree(tuple(Shard(*spec) for spec in shard_specs))
        )
    )
    assert [counts[n] / NUM_KEYS for n in range(5)] == pytest.approx(
        [0.1, 0.3, 0, 0.2, 0.4], rel=0.06
    )


def test_reweighting_moves_rows_only_into_or_within_affected_subtrees(spark):
    def get_path(shard: int) -> tuple:
        return TREE.shards[shard].region, TREE.shards[shard].rack, shard

    moves = [
        move
        for move in collect_shard_assignments(spark, TREE, TREE.reweighted(5, 3))
        if move[0] != move[1]
    ]
    assert 0.1 < len(moves) / NUM_KEYS < 0.25
    for before, after in set(moves):
        depth = next(
            n for n in (1, 2, 3) if get_path(before)[:n] != get_path(after)[:n]
        )
        assert get_path(after)[:depth] == get_path(5)[:depth]


def test_draining_shard_does_not_move_rows_from_other_regions(spark):
    moves = set(collect_shard_assignments(spark, TREE, TREE.reweighted(0, 0)))
    assert all(after != 0 for _, after in moves)
    assert {TREE.shards[old].region for old, new in moves if old != new} == {"region-0"}


def test_adding_shard_moves_proportional_share_only_to_new_shard(spark):
    extended_tree = TREE.extended(Shard("region-1", "rack-0"))
    rows = collect_shard_assignments(
        spark, TREE, extended_tree, extended_tree.extended(Shard("region-1", "rack-0"))
    )
    for step, new_shard in enumerate((12, 13)):
        destinations = [row[step + 1] for row in rows if row[step] != row[step + 1]]
        assert set(destinations) == {new_shard}
        assert len(destinations) / NUM_KEYS == pytest.approx(
            1 / (new_shard + 1), rel=0.1
        )


def test_slots_are_contiguous_and_deterministic_with_skewed_key(spark, configure):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, -1, id % 50) AS source"
    )
    results = []
    for num_partitions in (2, 37):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        result = assign_shards(df.repartition(num_partitions), TREE, key_col="source")
        results.append(values(result, "shard", "slot", "source", "doc_id"))
    assert results[0] == results[1]
    sizes = Counter(shard for shard, *_ in results[0])
    expected_slots = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert [row[:2] for row in results[0]] == expected_slots
    assert len({(shard, source) for shard, _, source, _ in results[0]}) == 51


def test_slots_for_single_id_avoid_task_skew_and_ignore_input_order(
    spark, many_partitions
):
    df = spark.range(3000).selectExpr("bigint(NULL) AS doc_id", "string(id) AS text")
    results = [
        assign_shards(input_df, TREE, spread_by=["text"])
        for input_df in (df, df.repartition(5))
    ]
    assert values(results[0], "slot") == list(range(3000))
    assert values(results[0]) == values(results[1])
    assert largest_task_share(results[0]) < 0.6


def test_assigns_slots_to_null_and_duplicate_ids_and_preserves_columns(spark):
    docs = make_documents_df(
        spark, [(None, "a"), (None, None), (7, ""), (7, ""), (-1, "x" * 10**6)]
    )
    result = assign_shards(docs, TREE)
    assert_no_python_udfs(result)
    assert len(set(values(result, "shard", "slot"))) == 5
    assert len(set(values(result, "doc_id", "shard"))) == 3
    assert values(result, "doc_id", "text", "stripe") == values(
        docs, "doc_id", "text", "stripe"
    )
    assert values(assign_shards(documents(spark, []), TREE)) == []


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")], [float("inf")]])
def test_tree_with_invalid_weights_raises(weights):
    with pytest.raises(ValueError):
        ShardTree(tuple(Shard("a", "x", weight) for weight in weights))

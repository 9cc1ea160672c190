"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Each node
is merged into its minimum-hash neighbour, which shrinks any graph by a constant factor on average,
so the number of iterations is logarithmic even for a long chain. The merges are then resolved from
the last iteration back to the first, which keeps the total work linear. Every join salts
high-degree nodes and large components to avoid concentrating them in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ridelake.operators.skew import Join, choose_join_strategy, lookup_join
from ridelake.runtime.scratch import (
    checkpoint_dataframe,
    scratch_folder,
    materialize_to_parquet,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the minimum node id in it.

    ``edges`` has the columns ``node`` and ``neighbour``, and must list each edge in both directions.
    """
    with scratch_folder(edges.sparkSession) as scratch_dir:
        edges, steps = materialize_to_parquet(edges, scratch_dir), []
        while not steps or not edges.isEmpty():
            representatives = materialize_to_parquet(
                _select_representatives(edges, seed=len(steps)), scratch_dir
            )
            join = choose_join_strategy(representatives)
            half_relabelled = materialize_to_parquet(
                _relabel_and_reverse_edges(edges, representatives, join), scratch_dir
            )
            contracted = _relabel_and_reverse_edges(
                half_relabelled, representatives, join
            )
            edges = materialize_to_parquet(
                contracted.filter("node != neighbour"), scratch_dir
            )
            steps.append((representatives, join))
        labels, join = steps.pop()
        for representatives, earlier_join in reversed(steps):
            labels, join = (
                materialize_to_parquet(
                    _resolve_representatives(representatives, labels, join), scratch_dir
                ),
                earlier_join,
            )
        component_ids = materialize_to_parquet(
            labels.groupBy("leader").agg(expr("min(node) AS component")), scratch_dir
        )
        return checkpoint_dataframe(
            lookup_join(labels, component_ids, ["leader"], ["node"]).drop("leader")
        )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_sql(node_col: str) -> str:
        return f"xxhash64({seed}, {node_col})"

    return (
        edges.groupBy("node")
        .agg(expr(f"min_by(neighbour, {hash_sql('neighbour')}) AS other"))
        .selectExpr(
            "node",
            f"if({hash_sql('other')} < {hash_sql('node')}, other, node) AS leader",
        )
    )


def _relabel_and_reverse_edges(
    edges: DataFrame, representatives: DataFrame, join: Join
) -> DataFrame:
    """Replace each edge's source with its representative, then reverse the edge.

    Applying this twice relabels both endpoints.
    """
    joined = join(edges, representatives, ["node"], ["neighbour"], "inner")
    return joined.selectExpr("neighbour AS node", "leader AS neighbour").distinct()


def _resolve_representatives(
    representatives: DataFrame, final_labels: DataFrame, join: Join
) -> DataFrame:
    """Map one iteration's nodes to their final representatives after all later iterations."""
    joined = join(
        representatives,
        final_labels.toDF("leader", "last_leader"),
        ["leader"],
        ["node"],
        "left",
    )
    return joined.selectExpr("node", "coalesce(last_leader, leader) AS leader")

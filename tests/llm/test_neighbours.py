"""Tests that compare the permutation index with brute-force nearest-neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridelake.llm.neighbours import (
    IndexSettings,
    SearchSettings,
    build_index,
    search_index,
)
from ridelake.llm.permutations import InvertedIndex
from ridelake.llm.queries import nearest_embeddings
from tests.llm.corpus import add_conflicting_columns
from tests.support import values

RNG = np.random.default_rng(0)
ISOTROPIC_VECTORS = RNG.normal(size=(6000, 32))
VECTOR_DISTRIBUTIONS = {
    "round": ISOTROPIC_VECTORS,
    "unequal lengths": ISOTROPIC_VECTORS * RNG.lognormal(0, 0.5, size=(6000, 1)),
    "narrow cone": ISOTROPIC_VECTORS + 3,
    "a third equal": np.where(
        np.arange(6000)[:, None] % 3 == 0, ISOTROPIC_VECTORS[0], ISOTROPIC_VECTORS
    ),
    "a third alike": np.where(
        np.arange(6000)[:, None] % 3 == 0,
        ISOTROPIC_VECTORS[0] + ISOTROPIC_VECTORS / 50,
        ISOTROPIC_VECTORS,
    ),
}


def embeddings(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    )


def brute_force_neighbours(vectors: np.ndarray, every: int, k: int) -> list[tuple]:
    neighbours = []
    for query_id in range(0, len(vectors), every):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(neighbour_ids[:k], start=1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_recall_is_high_and_full_rerank_is_exact(spark, shape):
    vectors = VECTOR_DISTRIBUTIONS[shape]
    df = spark.createDataFrame(
        pa.table({"vec_id": range(6000), "embedding": list(vectors)})
    )
    index = build_index(df, IndexSettings(shard_rows=3000))
    queries = df.filter("vec_id % 50 = 0")
    expected = brute_force_neighbours(vectors, every=50, k=10)
    actual = values(search_index(index, queries, SearchSettings(k=10, block_rows=50)))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95
    assert [score for *_, score in actual] == pytest.approx(
        [vectors[query_id] @ vectors[vec_id] for query_id, _, vec_id, _ in actual],
        rel=1e-12,
    )
    fully_reranked = values(
        search_index(index, queries, SearchSettings(k=10, rerank_share=1))
    )
    assert [row[:3] for row in fully_reranked] == [row[:3] for row in expected]
    assert max(values(index.entries.groupBy("shard").count(), "count")) < 3300


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [(10, [1.0, 0.0]), (12, [2.0]), (11, [2.0, 5.0]), (13, [-1.0, 0.0])]
    df = embeddings(
        spark, [*enumerate(invalid_vectors), (None, [9.0, 9.0]), *valid_rows]
    )
    queries = df.filter("vec_id <= 10")
    assert values(search_index(build_index(df), queries.union(queries))) == [
        (10, 1, 11, 2.0),
        (10, 2, 12, 2.0),
        (10, 3, 13, -1.0),
    ]


def test_empty_input_or_self_match_returns_no_neighbours(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0, 2.0])])
    for indexed, queries in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert values(search_index(build_index(indexed), queries)) == []


@pytest.mark.parametrize(
    "rows, pivots, prefix", [(50, 20, 5), (300, 200, 128), (300, 600, 512)]
)
def test_inverted_index_matches_reference_footrule_distance(rows, pivots, prefix):
    permutations = np.array(
        [np.random.default_rng(n).permutation(pivots)[:prefix] for n in range(rows)]
    )
    ranks = np.full((rows, pivots), prefix)
    np.put_along_axis(ranks, permutations, np.arange(prefix), axis=1)
    expected = np.abs(ranks - ranks[7]).sum(axis=1)
    assert (
        InvertedIndex(permutations, pivots).footrules(permutations[7]).tolist()
        == expected.tolist()
    )


def test_query_has_high_recall_on_sample_embeddings(spark, sample):
    table = pq.read_table(f"{sample}/embeddings.parquet").sort_by("vec_id")
    expected = brute_force_neighbours(
        np.array(table["embedding"].to_pylist()), every=20, k=20
    )
    assert recall(values(nearest_embeddings(spark, sample)), expected) >= 0.95

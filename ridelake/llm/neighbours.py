"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is indexed by the ranking of its nearest pivots. Vectors are hash-partitioned by id into
shards of bounded size, which avoids skew even if a third of them are identical. Each query block is
cogrouped with every shard, ranks the shard's rows by footrule distance using its inverted index,
and reranks the top candidates by exact score.
"""

import math
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from ridelake.llm.batches import concatenated_ranges, list_array, list_sizes
from ridelake.llm.permutations import InvertedIndex, Pivots
from ridelake.llm.sampling import bounded_sample
from ridelake.operators.ordering import top_per_group
from ridelake.runtime.scratch import checkpoint_dataframe
from ridelake.runtime.shipping import ship_library

_IS_VALID_VECTOR = """vector IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
# Slack added to the footrule-based cosine estimate, so high-norm vectors are not pruned too early.
_COSINE_MARGIN = 0.15


@dataclass(frozen=True)
class IndexSettings:
    """``max_pivots`` caps the training sample; ``prefix_share`` is the fraction ranked per row."""

    pivots_per_dimension: int = 32
    max_pivots: int = 8192
    prefix_share: float = 1 / 16
    shard_rows: int = 16384

    def __post_init__(self) -> None:
        if min(astuple(self)) <= 0 or self.max_pivots >= 2**15 or self.prefix_share > 1:
            raise ValueError(f"Settings are out of range: {self}")


@dataclass(frozen=True)
class SearchSettings:
    """A query reranks ``rerank_share`` of each shard, plus ``rerank_per_result`` rows for each of
    its ``k`` results, plus any rows with a competitive estimate. A share of 1 gives exact search.
    """

    k: int = 20
    rerank_share: float = 0.1
    rerank_per_result: int = 10
    block_rows: int = 16384

    def rerank_depth(self, num_rows: int) -> int:
        """Return how many shard rows to rerank, ignoring ties and allowing for one self-match."""
        return (
            math.ceil(self.rerank_share * num_rows)
            + max(1, self.rerank_per_result) * self.k
            + 1
        )


@dataclass(frozen=True)
class PermutationIndex:
    """An index whose ``entries`` have ``id``, ``vector``, pivot ``order`` and ``shard`` columns."""

    pivots: Pivots
    entries: DataFrame
    shards: int


def build_index(
    vectors: DataFrame,
    settings: IndexSettings = IndexSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> PermutationIndex:
    """Index all valid rows, including duplicates.

    A row is skipped if its id is null, or its vector is null, empty, all zeros, or contains a null
    or non-finite value. Shorter vectors are treated as zero-padded.
    """
    valid_df = _filter_valid_vectors(vectors, id_col, vector_col)
    [(num_rows, dim)] = valid_df.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).collect()
    sample_size = min(settings.max_pivots, settings.pivots_per_dimension * dim)
    sample = _to_matrix(bounded_sample(valid_df, sample_size).toArrow()["vector"], dim)
    pivots = Pivots.of(
        sample if num_rows else np.zeros((1, dim)), settings.prefix_share
    )
    num_shards = max(1, math.ceil(num_rows / settings.shard_rows))

    def rank_pivots(batch: pa.Array) -> pa.Array:
        pivot_orders = pivots.orders(_to_matrix(batch, dim) - pivots.centre)
        return list_array([pivots.prefix] * len(pivot_orders), pivot_orders.ravel())

    ship_library(vectors.sparkSession)
    order_col = arrow_udf(rank_pivots, "array<smallint>")("vector").alias("order")
    entries = valid_df.select(
        "*", order_col, expr(f"pmod(xxhash64(id), {num_shards}L) AS shard")
    )
    return PermutationIndex(pivots, checkpoint_dataframe(entries), num_shards)


def search_index(
    index: PermutationIndex,
    queries: DataFrame,
    settings: SearchSettings = SearchSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the approximate top ``k`` per valid query: ``query_id``, ``rank``, id and ``score``.

    The score is the exact inner product, and ties go to the smaller id. Rows with the query's own
    id are excluded. Queries are deduplicated. An empty index or query set gives an empty result.
    """
    queries_df = checkpoint_dataframe(
        _filter_valid_vectors(queries, id_col, vector_col).distinct()
    )
    num_blocks = max(1, math.ceil(queries_df.count() / settings.block_rows))
    replicated_queries = queries_df.selectExpr(
        "*",
        f"pmod(xxhash64(id), {num_blocks}L) AS block",
        f"explode(sequence(0L, {index.shards - 1}L)) AS shard",
    )
    replicated_entries = index.entries.selectExpr(
        "*", f"explode(sequence(0L, {num_blocks - 1}L)) AS block"
    )
    query_id_type, entry_id_type = (
        df.schema["id"].dataType.simpleString()
        for df in (queries_df, replicated_entries)
    )
    grouped = [
        df.repartition(2 * index.shards * num_blocks, "shard", "block").groupBy(
            "shard", "block"
        )
        for df in (replicated_queries, replicated_entries)
    ]
    candidates_df = (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(
            partial(
                _search_shard, index.pivots, index.pivots.cosine_by_footrule(), settings
            ),
            f"query_id {query_id_type}, id {entry_id_type}, score double",
        )
    )
    top_k_df = top_per_group(
        candidates_df, ["query_id"], ["score desc", "id"], settings.k, "rank"
    )
    return top_k_df.select("query_id", "rank", col("id").alias(id_col), "score")


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    renamed_df = vectors.select(id_col, vector_col).toDF("id", "vector")
    return renamed_df.filter(f"id IS NOT NULL AND {_IS_VALID_VECTOR}")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return a float64 matrix padded or truncated to ``dim``, past which indexed vectors are 0."""
    lists = pa.chunked_array(vectors).combine_chunks()
    sizes = list_sizes(lists)
    matrix = np.zeros((len(lists), max(dim, sizes.max(initial=0))))
    flat_indices = concatenated_ranges(np.arange(len(lists)) * matrix.shape[1], sizes)
    matrix.put(flat_indices, lists.flatten().to_numpy())
    return np.ascontiguousarray(matrix[:, :dim])


class _Shard:
    """The index entries searched by one task, sorted by id."""

    def __init__(self, entries: pa.Table, pivots: Pivots, cosines: np.ndarray) -> None:
        self._centre = pivots.centre
        self._cosines = cosines
        self._ids = entries["id"].to_numpy()
        self._vectors = _to_matrix(entries["vector"], len(pivots.centre))
        self._lengths = np.linalg.norm(self._vectors - pivots.centre, axis=1)
        pivot_orders = entries["order"].combine_chunks().flatten().to_numpy()
        self._posted = InvertedIndex(
            pivot_orders.reshape(-1, pivots.prefix), len(pivots.directions)
        )

    def nearest(
        self,
        query_id: object,
        query: np.ndarray,
        pivot_order: np.ndarray,
        settings: SearchSettings,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k row indices and their scores.

        Reranks the rows with the highest estimates, then any others estimated to beat the worst
        result so far. A cluster too dense for footrule distance to rank is thus searched in full.
        """
        estimates = (
            self._cosines.take(self._posted.footrules(pivot_order)) * self._lengths
        )
        num_pruned = max(0, len(estimates) - settings.rerank_depth(len(estimates)))
        cutoff = np.partition(estimates, num_pruned)[num_pruned]

        def rerank(min_estimate: float) -> tuple[np.ndarray, np.ndarray]:
            rows = np.flatnonzero(estimates >= min_estimate)
            rows = rows[self._ids[rows] != query_id]
            exact_scores = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)
            top_k = _top_k_indices(exact_scores, settings.k)
            return rows[top_k], exact_scores[top_k]

        rows, scores = rerank(cutoff)
        threshold = (scores.min(initial=np.inf) - query @ self._centre) / (
            np.linalg.norm(query) or 1
        )
        return rerank(threshold) if threshold < cutoff else (rows, scores)


def _search_shard(
    pivots: Pivots,
    cosines: np.ndarray,
    settings: SearchSettings,
    queries: pa.Table,
    entries: pa.Table,
) -> pa.Table:
    entries = entries.sort_by("id")
    query_indices = []
    entry_indices = []
    scores = []
    if entries.num_rows:
        shard = _Shard(entries, pivots, cosines + _COSINE_MARGIN)
        query_matrix = _to_matrix(queries["vector"], len(pivots.centre))
        for i, query in enumerate(
            zip(queries["id"].to_numpy(), query_matrix, pivots.orders(query_matrix))
        ):
            rows, exact_scores = shard.nearest(*query, settings)
            query_indices += [i] * len(rows)
            entry_indices += rows.tolist()
            scores += exact_scores.tolist()
    return pa.table(
        {
            "query_id": queries["id"].take(pa.array(query_indices, pa.int64())),
            "id": entries["id"].take(pa.array(entry_indices, pa.int64())),
            "score": pa.array(scores, pa.float64()),
        }
    )


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest values, breaking ties by lowest index."""
    threshold = np.partition(values, -k)[-k] if len(values) > k else -np.inf
    candidates = np.flatnonzero(values >= threshold)
    return candidates[np.argsort(-values[candidates], kind="stable")[:k]]

"""Group near-duplicate documents by their SimHash fingerprints.

Based on Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (2007).
Fingerprints within Hamming distance ``radius`` agree on at least two of ``radius + 2`` bands, so
each pair of bands keys one hash table, and comparing only within buckets misses no matches.
Identical fingerprints are deduplicated first, oversized buckets are split into bounded tiles, and
each tile emits a spanning forest instead of all matching pairs.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from xxhash import xxh64_intdigest

from ridelake.llm.batches import mapped_batches, sliced_udf, to_utf8_bytes
from ridelake.llm.bit_slices import BITS, find_near_components
from ridelake.llm.columns import filter_by_row_keys, row_key_columns
from ridelake.network.components import connected_components
from ridelake.operators.skew import lookup_join
from ridelake.runtime.scratch import checkpoint_dataframe

_SHINGLE_BATCH_SIZE = 1 << 15
_EDGE_SCHEMA = "node bigint, neighbour bigint"


@dataclass(frozen=True)
class SimHashSettings:
    """Parameters for near-duplicate matching.

    ``key_bands`` and ``tile_rows`` trade compute against shuffle size without affecting results.
    With radius 3, two key bands give 10 tables with keys of about 25 bits, and three give 20 tables
    with 32-bit keys.
    """

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    key_bands: int = 2
    tile_rows: int = 8192

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.key_bands, self.radius + 1, self.tile_rows - 1)
            < 1
        ):
            raise ValueError(f"Settings are out of range: {self}")

    def key_masks(self) -> list[int]:
        """Return the key bitmask of each hash table as a signed 64-bit integer."""
        num_bands = self.radius + self.key_bands
        bands = [
            sum(1 << bit for bit in range(band, BITS, num_bands))
            for band in range(num_bands)
        ]
        masks = map(sum, itertools.combinations(bands, self.key_bands))
        return np.fromiter(masks, np.uint64).view(np.int64).tolist()


def fingerprint(text: bytes, settings: SimHashSettings = SimHashSettings()) -> int:
    """Compute a text's signed 64-bit SimHash, the bitwise majority of its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than one shingle
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(settings.shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, itertools.repeat(settings.seed)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def simhash_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Matches are transitive. Null, empty and blank texts have fingerprint 0 and are matched like any
    other text. A group whose ids are all null has a null ``component_id``.
    """
    grouped_df = _assign_duplicate_groups(docs, settings, id_col, text_col)
    component_id = col("first.id").alias("component_id")
    return grouped_df.select(col("id").alias(id_col), "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum id in each ``simhash_groups`` group, with all columns.

    If that row has exact duplicates, only one copy is kept.
    """
    duplicate_keys = checkpoint_dataframe(
        _assign_duplicate_groups(docs, settings, id_col, text_col)
        .filter("shared")
        .groupBy("id", "text_hash")
        .agg(
            expr("count_if(id <=> first.id AND text_hash = first.text_hash) AS firsts")
        )
        .filter("firsts != 1")
    )
    unique_docs = filter_by_row_keys(docs, duplicate_keys, id_col, text_col, "anti")
    tied_keys = duplicate_keys.filter("firsts > 1")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = filter_by_row_keys(docs, tied_keys, id_col, text_col, "semi")
    return unique_docs.unionByName(tied_docs.dropDuplicates([id_col, text_col]))


def find_near_duplicate_edges(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return symmetric ``node``/``neighbour`` edges that span exactly the near-duplicate groups.

    The input must be materialised and have one row per distinct ``fingerprint``.
    """
    bucket_exprs = ", ".join(
        f"xxhash64({table_id}, fingerprint & {mask}L)"
        for table_id, mask in enumerate(settings.key_masks())
    )
    bucketed_df = fingerprints.selectExpr(
        "fingerprint", f"explode(array({bucket_exprs})) AS bucket"
    )
    oversized_buckets = checkpoint_dataframe(
        bucketed_df.groupBy("bucket")
        .agg(expr(f"ceil(count(*) / {settings.tile_rows // 2}) AS parts"))
        .filter("parts > 2")
    )
    # Each tile pairs two parts of a bucket, so a two-part bucket is a single tile.
    return (
        lookup_join(
            bucketed_df,
            oversized_buckets,
            ["bucket"],
            spread_by=["fingerprint"],
            how="left",
        )
        .selectExpr(
            "fingerprint",
            "bucket",
            "pmod(xxhash64(fingerprint), coalesce(parts, 2)) AS part",
            "explode(sequence(0, coalesce(parts, 2) - 1)) AS other",
        )
        .filter("other != part")
        .selectExpr(
            "xxhash64(bucket, least(part, other), greatest(part, other)) AS tile",
            "fingerprint",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "fingerprint")
        .transform(
            mapped_batches, partial(_find_tile_edges, settings.radius), _EDGE_SCHEMA
        )
        .distinct()
    )


def _assign_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's key, fingerprint, duplicate flag ``shared`` and canonical row ``first``."""
    fingerprint_udf = sliced_udf(
        docs.sparkSession, partial(_compute_fingerprints, settings), "bigint"
    )
    hashed_df = checkpoint_dataframe(
        docs.select(
            *row_key_columns(id_col, text_col),
            fingerprint_udf(text_col).alias("fingerprint"),
        )
    )
    sort_key = "struct(id IS NULL AS nameless, id, text_hash)"
    agg_exprs = [expr(f"min({sort_key}) AS first"), expr("count(*) AS rows")]
    distinct_df = checkpoint_dataframe(hashed_df.groupBy("fingerprint").agg(*agg_exprs))
    components = connected_components(find_near_duplicate_edges(distinct_df, settings))
    members = checkpoint_dataframe(
        distinct_df.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("rows > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    canonical_df = checkpoint_dataframe(
        members.groupBy("component").agg(F.min("first").alias("first"))
    )
    group_lookup = checkpoint_dataframe(
        lookup_join(
            members.drop("first"),
            canonical_df,
            ["component"],
            spread_by=["fingerprint"],
        )
    )
    return lookup_join(
        hashed_df, group_lookup, ["fingerprint"], spread_by=["id"], how="left"
    ).selectExpr(
        *hashed_df.columns,
        "first IS NOT NULL AS shared",
        f"coalesce(first, {sort_key}) AS first",
    )


def _compute_fingerprints(settings: SimHashSettings, texts: pa.Array) -> pa.Array:
    return pa.array(
        [fingerprint(text, settings) for text in to_utf8_bytes(texts)], pa.int64()
    )


def _find_tile_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges for each batch's complete tiles, buffering the last tile for the next batch."""
    tiles = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        tiles = np.concatenate([tiles, batch["tile"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield _build_spanning_forest(
            tiles[:last_tile_start], fingerprints[:last_tile_start], radius
        )
        tiles = tiles[last_tile_start:]
        fingerprints = fingerprints[last_tile_start:]
    yield _build_spanning_forest(tiles, fingerprints, radius)


def _build_spanning_forest(
    tiles: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    tile_ends = np.searchsorted(tiles, tiles, "right")
    roots = fingerprints[
        find_near_components(fingerprints.view(np.uint64), tile_ends, radius)
    ]
    leaves = fingerprints[fingerprints != roots]
    roots = roots[fingerprints != roots]
    return pa.record_batch(
        {"node": np.r_[leaves, roots], "neighbour": np.r_[roots, leaves]}
    )

"""Pack tokenised documents into training sequences with minimal padding.

``chunk_documents`` splits documents into chunks and ``pack_chunks`` assigns each a sequence and
offset; ``pack_documents`` does both. ``assemble_sequences`` concatenates the token ids. Documents
are only split at multiples of the sequence length.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    xxhash64,
)

from ridelake.llm.batches import sliced_udf, to_utf8_bytes
from ridelake.llm.packing_plan import (
    SlotRange,
    plan_packing_patterns,
    assign_slot_ranges,
)
from ridelake.llm.ranking import rank_within_group
from ridelake.llm.tokenizing import (
    ID_BYTES,
    serialise_ids,
    read_tokenizer_file,
    text_encoder,
)
from ridelake.operators.skew import lookup_join
from ridelake.operators.tuning import broadcast_if_small
from ridelake.runtime.scratch import checkpoint_dataframe

SEQUENCE_TOKENS = 2048


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each row, append ``end_id``, and split into full-length chunks plus a remainder.

    Each chunk has the document id, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian
    uint32). A null or empty text yields only ``end_id``. Rows are not deduplicated.
    """
    spark = docs.sparkSession
    chunk_fn = partial(
        _chunk_texts, read_tokenizer_file(spark, tokenizer_file), end_id, capacity
    )
    chunk_schema = "start: bigint, length: bigint, doc_tokens: bigint, ids: binary"
    chunks = sliced_udf(spark, chunk_fn, f"array<struct<{chunk_schema}>>")(text_col)
    return docs.select(id_col, inline(chunks))


def pack_chunks(
    chunks_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    length_col: str = "length",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Only the length histogram is collected to the driver. Chunks of equal length are ranked by the
    hash of ``spread_by`` (all columns by default), and each takes the planned slot for its rank.
    Duplicate chunks get separate slots, existing ``sequence_id`` and ``offset`` columns are
    overwritten, and empty input gives empty output. Raises ``ValueError`` if a length is null or
    outside 1 to ``capacity``.
    """
    payload_cols = [
        name
        for name in chunks_df.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    checkpointed_df = checkpoint_dataframe(
        chunks_df.select(
            col(length_col).cast("bigint").alias("length"),
            struct(*(col(f"`{name}`") for name in payload_cols)).alias("piece"),
        )
    )
    bounded_length = expr(f"if(length BETWEEN 1 AND {capacity}, length, 0)")
    histogram = dict(checkpointed_df.groupBy(bounded_length).count().collect())
    schema = pa.schema([(name, pa.int64()) for name in SlotRange._fields])
    slot_rows = [
        slot_range._asdict()
        for slot_range in assign_slot_ranges(plan_packing_patterns(histogram, capacity))
    ]
    slots_df = chunks_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(slot_rows, schema)
    )
    hash_cols = [f"piece.`{name}`" for name in spread_by or payload_cols]
    ranked_df = rank_within_group(
        checkpointed_df, "length", hash_cols, "rank", ties=["piece"]
    )
    return (
        lookup_join(ranked_df, slots_df, ["length"], spread_by=["rank"])
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) div repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Chunk and pack documents, keeping the token ids out of the ranking shuffle."""
    chunks_df = chunk_documents(
        docs, tokenizer_file, end_id, capacity, id_col, text_col
    )
    numbered_df = checkpoint_dataframe(
        chunks_df.withColumn("piece_no", monotonically_increasing_id())
    )
    # Unlike piece_no, this hash does not depend on how the input was partitioned.
    content_hash = xxhash64(id_col, "start", "doc_tokens", "ids").alias("content")
    narrow_df = numbered_df.select(content_hash, "length", "piece_no")
    packed_df = pack_chunks(narrow_df, capacity, spread_by=["content"])
    assignments_df = checkpoint_dataframe(
        packed_df.select("piece_no", "sequence_id", "offset")
    )
    return numbered_df.join(broadcast_if_small(assignments_df), "piece_no").drop(
        "piece_no"
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence: padded ``ids``, unpadded ``tokens`` count, chunk ``offsets``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks, F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            rpad(
                concatenated_ids, capacity * ID_BYTES, lit(serialise_ids([pad_id]))
            ).alias("ids"),
            "tokens",
            col("pieces.offset").alias("offsets"),
        )
    )


def _chunk_texts(
    definition: bytes, end_id: int, capacity: int, texts: pa.Array
) -> pa.Array:
    encoder = text_encoder(definition)
    end_bytes = serialise_ids([end_id])

    def chunk_text(text: bytes) -> list[tuple]:
        ids = encoder.encode(text) + end_bytes
        num_tokens = len(ids) // ID_BYTES
        spans = [
            (start, min(start + capacity, num_tokens))
            for start in range(0, num_tokens, capacity)
        ]
        return [
            (start, stop - start, num_tokens, ids[start * ID_BYTES : stop * ID_BYTES])
            for start, stop in spans
        ]

    int_fields = [(name, pa.int64()) for name in ("start", "length", "doc_tokens")]
    chunk_type = pa.struct([*int_fields, ("ids", pa.binary())])
    return pa.array(
        [chunk_text(text) for text in to_utf8_bytes(texts)], pa.list_(chunk_type)
    )

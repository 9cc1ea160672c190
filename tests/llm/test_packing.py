"""Tests that sequence packing preserves all tokens, respects capacity and keeps padding low."""

import heapq
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ridelake.llm.batches import WordCache
from ridelake.llm.packing import assemble_sequences, pack_documents, pack_chunks
from ridelake.llm.packing_plan import plan_packing_patterns
from ridelake.llm.queries import PACKING_TOKENIZER, packed_sequences
from ridelake.llm.tokenizing import TextEncoder, serialise_ids, tokenizer_path
from tests.llm.corpus import (
    documents,
    make_documents_df,
    largest_task_share,
    generate_text,
)
from tests.support import values

# Synthetic fragments whose tokenization may depend on the surrounding text.
FRAGMENTS = [
    *"aZéÉßÿİΣς'.,!$|<>19 \t\n\r\x0b\x1c\x85\xa0́̌ 中🚲",
    *("the", "The", "J", "'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>", " ", " ", " "),
]


def reference_token_ids(
    texts: list[str | None], file_name: str = PACKING_TOKENIZER
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(tokenizer_path(file_name))
    return [
        serialise_ids(tokenizer.encode(t or "", add_special_tokens=False).ids)
        for t in texts
    ]


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Add each chunk, longest first, to the shortest pack with room; return sorted pack lengths."""
    packs = []
    for length in sorted(lengths, reverse=True):
        fits = packs and packs[0] + length <= capacity
        heapq.heappush(packs, length + (heapq.heappop(packs) if fits else 0))
    return sorted(packs)


def sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Assert sorted (sequence_id, offset, length) rows are contiguous; return sequence lengths."""
    totals = defaultdict(int)
    for sequence_id, offset, length in placements:
        assert offset == totals[sequence_id]
        totals[sequence_id] += length
    assert list(totals) == list(range(len(totals)))
    return list(totals.values())


@pytest.mark.parametrize("file_name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(file_name, monkeypatch):
    monkeypatch.setattr(WordCache, "MAX_WORDS", 50)
    rng = random.Random(1)
    encoder = TextEncoder(Path(tokenizer_path(file_name)).read_bytes())
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)]
    texts += [f"a{chr(code)}b {chr(code)}." for code in range(0x250)]
    assert [encoder.encode(text.encode()) for text in texts] == reference_token_ids(
        texts, file_name
    )


@pytest.mark.parametrize("seed", range(20))
def test_packing_plan_matches_reference_implementation(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 65), rng.randint(1, 30)), k=500)
    patterns = plan_packing_patterns(Counter(lengths), capacity=64)
    assert sorted(
        p.used for p in patterns for _ in range(p.packs)
    ) == best_fit_decreasing(lengths, 64)
    assert len(patterns) <= 2 * len(set(lengths))


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "a " * 63, "a " * 64, generate_text(rng, 20_000)]
    texts += [generate_text(rng, rng.randrange(40)) for _ in range(200)]
    packed_df = pack_documents(
        documents(spark, texts), tokenizer_path(PACKING_TOKENIZER), 1, 64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 7, 64).collect()
    }
    reconstructed = defaultdict(bytes)
    for doc_id, _, sequence_id, offset, length in values(
        packed_df, "doc_id", "start", "sequence_id", "offset", "length"
    ):
        assert offset in sequences[sequence_id].offsets
        reconstructed[doc_id] += sequences[sequence_id].ids[
            4 * offset : 4 * (offset + length)
        ]
    assert list(reconstructed.values()) == [
        ids + serialise_ids([1]) for ids in reference_token_ids(texts)
    ]
    for row in sequences.values():
        assert row.ids[4 * row.tokens :] == serialise_ids([7] * (64 - row.tokens))


def test_packing_matches_reference_with_skewed_chunk_lengths(spark, either_join):
    length_expr = "if(id % 3 = 0, 7, 1 + id * id % 97) AS length"
    chunks_df = spark.range(6000).selectExpr(
        "id AS doc_id", length_expr, "'x' AS rank", "'x' AS offset"
    )
    packed_df = pack_chunks(chunks_df, capacity=128)
    lengths = sequence_lengths(values(packed_df, "sequence_id", "offset", "length"))
    assert sorted(lengths) == best_fit_decreasing(values(chunks_df, "length"), 128)
    assert values(packed_df, "doc_id", "length", "rank") == values(
        chunks_df, "doc_id", "length", "rank"
    )


def test_null_doc_ids_do_not_cause_task_skew(spark, many_partitions):
    chunks_df = spark.range(3000).selectExpr(
        "bigint(NULL) AS doc_id", "7 AS length", "id AS checksum"
    )
    packed_df = pack_chunks(chunks_df, capacity=70)
    assert (
        sequence_lengths(values(packed_df, "sequence_id", "offset", "length"))
        == [70] * 300
    )
    assert largest_task_share(packed_df) < 0.6


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    def pack_rows(rows):
        return pack_documents(
            make_documents_df(spark, rows), tokenizer_path(PACKING_TOKENIZER), 1
        )

    packed_df = pack_rows([(1, "a"), (1, "a"), (None, "a"), (None, None)])
    assert sequence_lengths(values(packed_df, "sequence_id", "offset", "length")) == [7]
    assert values(pack_rows([])) == []


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_chunks(
            spark.createDataFrame([(1, length)], "doc_id int, length int"), capacity=8
        )


def test_query_covers_every_sample_token_exactly_once(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    expected = [
        (doc_id, start // 4, len(chunk) // 4, zlib.crc32(chunk), len(ids) // 4 + 1)
        for doc_id, ids in sorted(
            zip(docs["doc_id"], reference_token_ids(docs["text"]))
        )
        for start in range(0, len(ids) + 4, 4 * 2048)
        for chunk in [(ids + serialise_ids([1]))[start : start + 4 * 2048]]
    ]
    manifest = values(packed_sequences(spark, sample))
    assert [row[:5] for row in manifest] == expected
    lengths = sequence_lengths(sorted((*row[5:], row[2]) for row in manifest))
    assert max(lengths) <= 2048 and sum(lengths) > 0.97 * 2048 * len(lengths)

"""Split a benchmark of any size into chunks and blocks that fit in a task's memory.

A chunk (or volume) holds the items served by one scan of the corpus, which stores the texts as term
IDs from the chunk's vocabulary. A block is a subset of a chunk small enough for one latent space to
discriminate, and treats stored terms that are not its own as out of vocabulary. Short items go into
separate blocks with shorter passages, because the other words of a long passage would dilute them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ridelake.llm.batches import list_sizes
from ridelake.llm.passages import (
    OOV_TERM_ID,
    Vocabulary,
    decode_terms,
    split_terms,
    term_dtype,
    terms_per_word,
)


@dataclass(frozen=True)
class ItemBlock:
    """Items encoded with block-local term IDs, which ``volume_terms`` maps to chunk term IDs."""

    ids: pa.Array
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    terms_per_word: np.ndarray
    volume_terms: np.ndarray
    own_terms: np.ndarray

    @classmethod
    def of(
        cls,
        items: pa.RecordBatch,
        questions: list[np.ndarray],
        answers: list[np.ndarray],
        vocab_size: int,
    ) -> ItemBlock:
        """Build a block, remapping term IDs from a chunk vocabulary of ``vocab_size`` terms."""
        used_ids = np.unique(np.concatenate([[OOV_TERM_ID], *questions, *answers]))
        local_ids = np.full(vocab_size, OOV_TERM_ID, term_dtype(len(used_ids)))
        local_ids[used_ids] = np.arange(len(used_ids))
        questions = list(map(local_ids.take, questions))
        answers = list(map(local_ids.take, answers))
        return cls(
            items["item_id"],
            questions,
            answers,
            terms_per_word(items["text"]),
            used_ids,
            local_ids,
        )

    def decode(self, encoded: pa.Array) -> list[np.ndarray]:
        """Decode texts encoded with the chunk's vocabulary into block-local term IDs."""
        return list(
            map(self.own_terms.take, decode_terms(encoded, len(self.own_terms)))
        )


@dataclass(frozen=True)
class BenchmarkChunk:
    """Items (``item_id``, ``text``, ``answer`` and ``size`` in bytes) and their vocabulary."""

    items: pa.RecordBatch
    vocabulary: Vocabulary

    @classmethod
    def of(cls, items: pa.Table) -> BenchmarkChunk:
        """Build a chunk from a non-empty table, sorting the items for a deterministic order."""
        sort_keys = [(name, "ascending") for name in ("text", "answer", "item_id")]
        [batch] = items.sort_by(sort_keys).combine_chunks().to_batches()
        words = split_terms(pa.concat_arrays([batch["text"], batch["answer"]]))
        return cls(batch, Vocabulary(words.flatten().unique().sort()))

    def by_stride(
        self, max_stride: int, min_fill: float
    ) -> Iterator[tuple[int, BenchmarkChunk]]:
        """Group items by stride, halving ``max_stride`` until each fills ``min_fill`` of a passage."""
        word_counts = list_sizes(split_terms(self.items["text"]))
        strides = np.full(len(word_counts), max_stride)
        while (
            too_long := (word_counts < min_fill * 2 * strides) & (strides > 1)
        ).any():
            strides[too_long] //= 2
        for stride in np.unique(strides).tolist():
            yield stride, BenchmarkChunk(
                self.items.filter(strides == stride), self.vocabulary
            )

    def blocks(self, block_bytes: int, closing_words: int) -> Iterator[ItemBlock]:
        """Split the items round-robin into blocks of about ``block_bytes``.

        An item without an answer falls back to the last ``closing_words`` words of its question.
        """
        num_blocks = min(
            len(self.items),
            math.ceil(self.items["size"].to_numpy().sum() / block_bytes),
        )
        for block_index in range(num_blocks):
            block_items = self.items.take(
                np.arange(block_index, len(self.items), num_blocks)
            )
            questions, raw_answers = map(
                self.vocabulary.terms, (block_items["text"], block_items["answer"])
            )
            answers = [
                answer if len(answer) else question[-round(closing_words * scale) :]
                for question, answer, scale in zip(
                    questions, raw_answers, terms_per_word(block_items["text"])
                )
            ]
            yield ItemBlock.of(block_items, questions, answers, self.vocabulary.size)


def iter_benchmark_chunks(
    benchmark: DataFrame, volume_bytes: int, min_words: int
) -> Iterator[BenchmarkChunk]:
    """Collect the distinct items of at least ``min_words`` in chunks of about ``volume_bytes``."""
    answer_expr = "string(answer)" if "answer" in benchmark.columns else "string(NULL)"
    items_df = (
        benchmark.selectExpr(
            "item_id", "string(text) AS text", f"{answer_expr} AS answer"
        )
        .distinct()
        .selectExpr("*", "bigint(octet_length(concat_ws(' ', text, answer))) AS size")
    )
    [(total_bytes,)] = items_df.selectExpr("coalesce(sum(size), 0)").collect()
    num_chunks = math.ceil(total_bytes / volume_bytes)
    for chunk_index in range(num_chunks):
        chunk_items = items_df.filter(
            f"pmod(xxhash64(item_id, text), {num_chunks}) = {chunk_index}"
        ).toArrow()
        if chunk_items.num_rows:
            chunk_items = _filter_searchable_items(chunk_items, min_words)
        if chunk_items.num_rows:
            yield BenchmarkChunk.of(chunk_items)


def _filter_searchable_items(items: pa.Table, min_words: int) -> pa.Table:
    """Keep items of at least ``min_words``, first appending the answer to shorter questions."""
    texts, answers = (
        items[name].combine_chunks().cast(pa.string()) for name in ("text", "answer")
    )
    texts_with_answers = pc.binary_join_element_wise(
        texts, answers, " ", null_handling="replace"
    )
    texts = pc.if_else(
        list_sizes(split_terms(texts)) < min_words, texts_with_answers, texts
    )
    items = items.drop_columns("text").append_column("text", texts)
    return items.filter(list_sizes(split_terms(texts)) >= min_words)

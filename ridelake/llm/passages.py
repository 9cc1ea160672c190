"""Encode texts as term id sequences, and their overlapping passages as sparse count vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridelake.llm.batches import concatenated_ranges, list_sizes, split_words
from ridelake.llm.sparse import SparseRows

OOV_TERM_ID = 0

_UNSPACED_LETTER = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM*)"
)
_UNSPACED_LETTERS_PER_WORD = 2


def split_terms(texts: pa.Array) -> pa.ListArray:
    """Tokenise like ``split_words``, but split scripts without spaces into single characters."""
    spaced = pc.replace_substring_regex(
        texts.cast(pa.string()), _UNSPACED_LETTER, r" \1 "
    )
    return split_words(spaced)


def terms_per_word(texts: pa.Array) -> np.ndarray:
    """Estimate each text's terms-per-word ratio, which is 1 unless it uses an unspaced script."""
    terms = split_terms(texts)
    is_unspaced = pc.match_substring_regex(terms.flatten(), _UNSPACED_LETTER)
    term_weights = np.where(
        is_unspaced.to_numpy(zero_copy_only=False), 1 / _UNSPACED_LETTERS_PER_WORD, 1
    )
    word_counts = np.bincount(
        terms.value_parent_indices().to_numpy(), term_weights, len(texts)
    )
    return list_sizes(terms) / np.maximum(1, word_counts)


@dataclass(frozen=True)
class Vocabulary:
    """Maps words to term ids starting at 1. Out-of-vocabulary words map to ``OOV_TERM_ID``."""

    words: pa.Array

    @property
    def size(self) -> int:
        """The number of term ids, including ``OOV_TERM_ID``."""
        return len(self.words) + 1

    def terms(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the term ids of each text in a slice."""
        words = split_terms(texts)
        indices = pc.index_in(words.flatten(), self.words).fill_null(-1).to_numpy()
        return np.split(
            (indices + 1).astype(term_dtype(self.size)),
            np.cumsum(list_sizes(words))[:-1],
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Serialise the term ids of each text in a slice to a byte string."""
        return pa.array(
            [term_ids.tobytes() for term_ids in self.terms(texts)], pa.binary()
        )


def term_dtype(vocab_size: int) -> np.dtype:
    """Return the dtype used to store term ids for a vocabulary of this size."""
    return np.dtype("<u2" if vocab_size <= 2**16 else "<u4")


def decode_terms(encoded: pa.Array, vocab_size: int) -> list[np.ndarray]:
    """Deserialise each text's term ids, as encoded by a vocabulary of ``vocab_size`` terms."""
    dtype = term_dtype(vocab_size)
    return [np.frombuffer(buffer, dtype) for buffer in encoded.to_pylist()]


@dataclass(frozen=True)
class Passages:
    """The source text index, start offset and in-vocabulary term counts of each passage."""

    texts: np.ndarray
    starts: np.ndarray
    counts: SparseRows

    @classmethod
    def of(cls, texts: list[np.ndarray], stride: int) -> Passages:
        """Cover each text with sliding windows of ``2 * stride`` terms, ``stride`` terms apart."""
        lengths = np.array([len(text) for text in texts])
        block_counts = np.maximum(2, -(-lengths // stride))
        first_blocks = np.cumsum(block_counts) - block_counts
        padded = np.full(block_counts.sum() * stride, OOV_TERM_ID, texts[0].dtype)
        for text, start in zip(texts, (first_blocks * stride).tolist()):
            padded[start : start + len(text)] = text
        start_blocks = concatenated_ranges(first_blocks, block_counts - 1)
        windows = np.lib.stride_tricks.sliding_window_view(padded, 2 * stride)[
            start_blocks * stride
        ]
        text_indices = np.repeat(np.arange(len(texts)), block_counts - 1)
        return cls(
            text_indices,
            (start_blocks - first_blocks[text_indices]) * stride,
            _count_terms(windows),
        )


def _count_terms(windows: np.ndarray) -> SparseRows:
    sorted_terms = np.sort(windows.astype(np.uint32), axis=1)
    is_run_start = np.ones(sorted_terms.shape, bool)
    is_run_start[:, 1:] = sorted_terms[:, 1:] != sorted_terms[:, :-1]
    run_starts = np.flatnonzero(is_run_start)
    terms = sorted_terms.take(run_starts)
    counts = np.diff(run_starts, append=sorted_terms.size)
    in_vocab = terms != OOV_TERM_ID
    sizes = is_run_start.sum(axis=1) - (sorted_terms[:, 0] == OOV_TERM_ID)
    return SparseRows(sizes, terms[in_vocab].astype(windows.dtype), counts[in_vocab])

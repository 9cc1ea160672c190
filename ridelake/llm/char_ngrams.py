"""Count the hashed character n-grams of whole texts."""

import unicodedata
from functools import cache

import numpy as np

from ridelake.llm.batches import SLICE_ROWS
from ridelake.llm.sparse import SparseRows

BLANK_BUCKET = 0
MAX_BUCKET_BITS = 32 - (SLICE_ROWS - 1).bit_length()

_LETTER_TABLE_SIZE = 0x40000
_NGRAM_HASH_PRIME = np.uint32(0x01000193)
_BUCKET_HASH_MULTIPLIER = 0x9E3779B1


def count_ngrams(texts: list[str], longest: int, bucket_bits: int) -> SparseRows:
    """Count n-grams of 1 to ``longest`` characters per hash bucket for each text in a slice.

    Letters are lowercased and all other characters are treated as blanks. All-blank n-grams hash
    to ``BLANK_BUCKET``, which is present in every text because of padding.
    """
    padding = " " * longest
    encoded = "".join([f"{padding}{text}{padding}" for text in texts]).encode(
        "utf-32-le"
    )
    code_points = _build_lowercase_table().take(
        np.frombuffer(encoded, "<u4"), mode="clip"
    )
    row_start_keys = np.arange(len(texts), dtype=np.uint32) << bucket_bits
    row_prefixes = np.repeat(
        row_start_keys, [len(text) + 2 * longest for text in texts]
    )
    keys = np.empty((longest, len(code_points)), np.uint32)
    ngram_hashes = np.zeros_like(code_points)
    for offset in range(longest):
        ngram_hashes = ngram_hashes * _NGRAM_HASH_PRIME + np.roll(code_points, -offset)
        mixed_hashes = ngram_hashes * np.uint32(
            pow(_BUCKET_HASH_MULTIPLIER, offset + 1, 2**32)
        )
        keys[offset] = row_prefixes | mixed_hashes >> 32 - bucket_bits
    keys = keys.ravel()
    keys.sort()
    run_starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    unique_keys = keys[run_starts]
    row_sizes = np.diff(
        np.searchsorted(unique_keys, row_start_keys), append=len(unique_keys)
    )
    return SparseRows(
        row_sizes,
        unique_keys & 2**bucket_bits - 1,
        np.diff(run_starts, append=len(keys)),
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table mapping letters and marks to lowercase and the rest to 0."""
    characters = map(chr, range(_LETTER_TABLE_SIZE))
    lowercase_codes = [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
        for c in characters
    ]
    return np.array(lowercase_codes, np.uint32)

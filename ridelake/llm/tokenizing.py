"""Load public tokenizers and encode texts as token ids."""

import json
import os
import re
import struct
from functools import lru_cache

from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from ridelake.llm.batches import WordCache
from ridelake.runtime.location import Location

ID_BYTES = 4

# Word-level BPE preprocessing: lowercase, drop whitespace, split letters from other characters.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_SPECIAL_TOKEN = re.compile(r"<\|[a-z]+\|>")
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to the local ``TOKENIZER_DIR``."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{file_name}"


def read_tokenizer_file(spark: SparkSession, path: str) -> bytes:
    """Read a local file or Spark-accessible URI on the driver, so it can be shipped to tasks."""
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    return Location(spark, uri).read_bytes()


def serialise_ids(ids: list[int]) -> bytes:
    """Serialise token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encoder that matches ``tokenizers`` ids exactly, without added special tokens or truncation.

    A word-level BPE encodes each word independently, so its results are cached per word.
    Any other tokenizer encodes the whole text.
    """

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_word_level_bpe(json.loads(definition))
        self._words = WordCache(self._encode_word)
        self._merge = self._tokenizer.model.tokenize
        to_byte_level = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._spellings = {
            code: to_byte_level(chr(code))[0][0] for code in range(ord("a"), 0x100)
        }

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as token ids in the ``serialise_ids`` format."""
        if self._by_word:
            return b"".join(map(self._words.__getitem__, text.split()))
        return self._encode_fully(text.decode())

    def _encode_word(self, word_bytes: bytes) -> bytes:
        """Encode one word, using a fast path for Latin letters.

        Latin letters only need lowercasing, and are always split from trailing punctuation.
        """
        word = word_bytes.decode()
        plain_match = _PLAIN_WORD.fullmatch(word)
        if not plain_match:
            return self._encode_fully(word)
        letters = plain_match[1].lower()
        if letters != word:
            return self._words[letters.encode()] + self._words[plain_match[2].encode()]
        byte_level_word = word if word.isascii() else word.translate(self._spellings)
        return serialise_ids([token.id for token in self._merge(byte_level_word)])

    def _encode_fully(self, text: str) -> bytes:
        return serialise_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


@lru_cache(maxsize=1)
def text_encoder(definition: bytes) -> TextEncoder:
    """Return the cached encoder shared by all tasks in this process."""
    return TextEncoder(definition)


def _is_word_level_bpe(definition: dict) -> bool:
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_PRE_TOKENIZERS
        and not definition["model"].get("dropout")
        and all(
            _SPECIAL_TOKEN.fullmatch(token["content"])
            for token in definition["added_tokens"]
        )
    )

"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds the vocabulary pieces that occur in a word. A Viterbi pass then
tracks only the best score and its token count at each position, with no lattice or back-pointers.

The behaviour matches the ``tokenizers`` Unigram model with the Metaspace pre-tokenizer. Each space
starts a new word. Scores are summed in double precision, and ties go to the path with the longer
last piece. An out-of-vocabulary character scores ten less than the lowest-scoring piece. With byte
fallback it counts as one token per UTF-8 byte; otherwise consecutive unknown characters count as a
single unknown token.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ridelake.llm.batches import WordCache, sliced_udf, to_utf8_bytes

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Piece scores, and whether unknown characters fall back to byte tokens."""

    scores: dict[str, float]
    byte_fallback: bool = False

    def __post_init__(self) -> None:
        if not self.scores or "" in self.scores:
            raise ValueError("A vocabulary needs pieces, and none may be empty")

    @classmethod
    def from_sentencepiece(cls, model_proto: bytes) -> UnigramVocabulary:
        """Load a SentencePiece model's regular pieces. The caller must apply any normalisation."""
        processor = SentencePieceProcessor(model_proto=model_proto)
        piece_ids = range(processor.get_piece_size())
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        regular_ids = [
            i
            for i in piece_ids
            if not any(is_reserved(i) for is_reserved in reserved_checks)
        ]
        scores = {processor.id_to_piece(i): processor.get_score(i) for i in regular_ids}
        return cls(scores, byte_fallback=any(map(processor.is_byte, piece_ids)))


def count_tokens(
    docs: DataFrame,
    vocabulary: UnigramVocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id and ``n_tokens`` of every input row, including duplicates, without a shuffle.

    A null or empty text has 0 tokens. Time and memory are linear in the length of the text.
    """
    count_udf = sliced_udf(
        docs.sparkSession, PieceCounter(vocabulary).count_texts, "bigint"
    )
    return docs.select(id_col, count_udf(text_col).alias("n_tokens"))


class PieceCounter:
    """Per-task token counter that builds its automaton lazily."""

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        self._vocabulary = vocabulary
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        count_word = self._words.__getitem__
        marker = WORD_START.encode()
        counts = [
            (
                sum(
                    map(
                        count_word,
                        text.replace(marker, b" ").removeprefix(b" ").split(b" "),
                    )
                )
                if text
                else 0
            )
            for text in to_utf8_bytes(texts)
        ]
        return pa.array(counts, pa.int64())

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(self._count_word)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._vocabulary.scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    def _count_word(self, word_bytes: bytes) -> int:
        """Return the number of tokens in the word's highest-scoring segmentation.

        Matches are ordered by end position, then longest first, so only a strictly higher score
        may replace the current best.
        """
        word = WORD_START + word_bytes.decode()
        matches = self._automaton.iter(word)
        sentinel = (len(word), (0, 0.0))
        match_end, (length, score) = next(matches, sentinel)
        scores = [0.0]
        counts = [0]
        prev_is_unknown = False
        for end, character in enumerate(word, start=1):
            best_score = -math.inf
            best_count = 0
            min_length = 0
            while match_end < end:
                if (path_score := scores[end - length] + score) > best_score:
                    best_score = path_score
                    best_count = counts[end - length] + 1
                min_length = length
                match_end, (length, score) = next(matches, sentinel)
            is_unknown = (
                min_length != 1 and scores[-1] + self._unknown_score > best_score
            )
            if is_unknown:
                byte_fallback = self._vocabulary.byte_fallback
                extra_tokens = (
                    len(character.encode())
                    if byte_fallback
                    else int(not prev_is_unknown)
                )
                best_score = scores[-1] + self._unknown_score
                best_count = counts[-1] + extra_tokens
            scores.append(best_score)
            counts.append(best_count)
            prev_is_unknown = is_unknown
        return counts[-1]

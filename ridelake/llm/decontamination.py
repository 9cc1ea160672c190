"""Detect benchmark items in a corpus, including paraphrases, using latent semantic retrieval.

1. Documents and items are split into overlapping passages, represented as TF-IDF vectors over the
   benchmark vocabulary. Document frequencies are counted over all corpus passages.
2. A randomised SVD of all passages gives a latent space. The benchmark and the corpus get equal
   total weight, so the space discriminates between benchmark passages regardless of corpus size.
3. Every passage is compared with every benchmark passage by cosine similarity in that space.
4. Candidates are verified using the word-level longest common subsequence (LCS) and the item's
   answer. Verification is skipped only when an upper bound on the overlap proves it would fail.

No text is shuffled. Instead, tasks hold the benchmark in size-bounded blocks. The corpus is read
and its frequencies are counted once per chunk of such blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    monotonically_increasing_id,
    struct,
)

from ridelake.llm.alignment import lcs_length, windowed_lcs_length, has_common_ngram
from ridelake.llm.batches import sliced_udf
from ridelake.llm.benchmark_items import (
    ItemBlock,
    BenchmarkChunk,
    iter_benchmark_chunks,
)
from ridelake.llm.columns import filter_by_row_keys, row_key_columns
from ridelake.llm.match_bounds import NgramPrefilter, LcsUpperBound
from ridelake.llm.passages import OOV_TERM_ID, Passages, decode_terms
from ridelake.llm.randomised_svd import randomised_svd
from ridelake.llm.sparse import SparseRows, smoothed_idf
from ridelake.llm.sums import sum_over_slices
from ridelake.operators.skew import lookup_join
from ridelake.runtime.scratch import (
    checkpoint_dataframe,
    scratch_folder,
    materialize_to_parquet,
)

_COSINE_BATCH_SIZE = 1 << 18
_CANDIDATE_BATCH_SIZE = 1 << 14
_EVIDENCE_FIELDS = {
    "lcs_share": pa.float64(),
    "answer_found": pa.bool_(),
    "cosine": pa.float64(),
}


@dataclass(frozen=True)
class LeakSettings:
    """Settings for candidate retrieval and verification.

    Passages are ``2 * stride`` words long, or shorter for items that would not fill ``min_fill`` of
    one. Each additional passage length costs two more passes over the encoded corpus.

    A candidate needs a cosine similarity of at least ``min_cosine``. It is a leak if its LCS with
    the surrounding text covers ``min_lcs_share`` of the item, or ``min_answered_share`` when the
    answer is also present, or if ``excerpt_words`` consecutive words match. The LCS must have at
    least ``min_lcs_words`` words (or all of a shorter item) and fit in a window of ``max_spread``
    times the item's length, since any long enough segment contains common words in order.

    The benchmark is collected in chunks of about ``volume_bytes``, and a separate latent space is
    fitted for each block of about ``block_bytes``.
    """

    stride: int = 16
    min_fill: float = 0.375
    rank: int = 64
    power_iterations: int = 0
    min_cosine: float = 0.5
    min_lcs_share: float = 0.6
    min_answered_share: float = 0.4
    min_lcs_words: int = 8
    max_spread: float = 1.5
    excerpt_words: int = 13
    closing_words: int = 4
    min_item_words: int = 4
    block_bytes: int = 1 << 17
    volume_bytes: int = 1 << 23


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ID, ``item_id`` and match evidence for each distinct document and leaked item.

    The benchmark has ``item_id``, ``text`` and optionally ``answer``; a missing answer defaults to
    the item's last words. Questions shorter than ``min_item_words`` are searched together with
    their answer, and skipped if still too short to distinguish from a chance match. In scripts
    without spaces, each character counts as one word, or as half a word for ``excerpt_words`` and
    ``closing_words``. Null or empty texts never match, and an empty corpus or benchmark returns
    no rows.
    """
    leaks_df = _run_leak_search(docs, benchmark, settings, id_col, text_col).leaks
    return leaks_df.select(col("id").alias(id_col), "item_id", *_EVIDENCE_FIELDS)


def flag_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ID, ``contaminated``, ``item_ids`` and maximum ``lcs_share`` for each input row.

    As in ``find_leaks``, each row is evaluated on its own text, even if its ID is null or
    duplicated. Clean rows have empty ``item_ids`` and an ``lcs_share`` of 0.
    """
    rows_df, leaks_df = _run_leak_search(docs, benchmark, settings, id_col, text_col)
    # Use a struct as the join key: unlike bare columns, struct fields compare null-safely.
    doc_key = struct("id", "text_hash").alias("document")
    doc_leaks_df = leaks_df.groupBy(doc_key).agg(
        expr("array_sort(collect_set(item_id)) AS item_ids"),
        expr("max(lcs_share) AS lcs_share"),
    )
    keyed_df = rows_df.select(doc_key, "row_no")
    flagged_df = lookup_join(
        keyed_df, checkpoint_dataframe(doc_leaks_df), ["document"], ["row_no"], "left"
    )
    return flagged_df.select(
        col("document.id").alias(id_col),
        expr("lcs_share IS NOT NULL AS contaminated"),
        expr("coalesce(item_ids, array()) AS item_ids"),
        expr("coalesce(lcs_share, 0D) AS lcs_share"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows matched by ``find_leaks``, preserving all columns and clean duplicates."""
    leaks_df = _run_leak_search(docs, benchmark, settings, id_col, text_col).leaks
    return filter_by_row_keys(docs, leaks_df, id_col, text_col, "anti")


class _LeakSearchResult(NamedTuple):
    """The row key and ``row_no`` of all input ``rows``, and the ``leaks`` found per row key."""

    rows: DataFrame
    leaks: DataFrame


class _MatchThresholds(NamedTuple):
    """Per-item context size around a passage, and minimum n-gram and LCS lengths for a leak."""

    reach: np.ndarray
    run: np.ndarray
    answered: np.ndarray
    unanswered: np.ndarray


@dataclass(frozen=True)
class _BlockSearcher:
    """Searches a task's documents for one block of benchmark items."""

    settings: LeakSettings
    items: ItemBlock
    targets: Passages
    idf: np.ndarray
    basis: np.ndarray

    def search(self, encoded: pa.Array) -> pa.Array:
        """Return the best match evidence per leaked item for each document in a slice."""
        docs = self.items.decode(encoded)
        passages = Passages.of(docs, self.settings.stride)
        leaks: list[dict[int, tuple]] = [{} for _ in docs]
        for passage_idx, item_idx, cosine in self._possible_leaks(docs, passages):
            doc_idx = passages.texts[passage_idx]
            if evidence := self._confirm(
                docs[doc_idx], passages.starts[passage_idx], item_idx
            ):
                leaks[doc_idx][item_idx] = max(
                    (*evidence, cosine), leaks[doc_idx].get(item_idx, ())
                )
        item_ids = self.items.ids
        rows = [
            [
                (item_ids[item_idx].as_py(), *best)
                for item_idx, best in doc_leaks.items()
            ]
            for doc_leaks in leaks
        ]
        return pa.array(
            rows, pa.list_(pa.struct({"item_id": item_ids.type, **_EVIDENCE_FIELDS}))
        )

    def _candidates(self, passages: SparseRows) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (passage, item, cosine) batches that meet ``min_cosine``, in passage order."""
        embeddings = self._directions(passages)
        target_embeddings = self._target_directions
        step = max(1, _COSINE_BATCH_SIZE // target_embeddings.shape[1])
        batch, batch_size = [], 0
        for start in range(0, len(embeddings), step):
            cosines = embeddings[start : start + step] @ target_embeddings
            matches = np.flatnonzero(cosines >= self.settings.min_cosine)
            rows, target_indices = np.divmod(matches, target_embeddings.shape[1])
            batch.append(
                (
                    rows + start,
                    self.targets.texts[target_indices],
                    cosines.take(matches),
                )
            )
            batch_size += len(matches)
            if batch_size >= _CANDIDATE_BATCH_SIZE or (
                batch_size and start + step >= len(embeddings)
            ):
                yield tuple(map(np.concatenate, zip(*batch)))
                batch, batch_size = [], 0

    def _possible_leaks(
        self, docs: list[np.ndarray], passages: Passages
    ) -> Iterator[tuple[int, int, float]]:
        """Yield candidates, pruning those whose overlap is provably too small for ``_confirm``."""
        thresholds, (lcs_bound, excerpt_filter, answer_filter) = (
            self._needs,
            self._bounds,
        )
        min_lcs = np.minimum(thresholds.answered, thresholds.unanswered)
        terms = np.concatenate(docs)
        doc_offsets = np.cumsum([0, *map(len, docs)])
        for rows, items, cosines in self._candidates(passages.counts.tf_idf(self.idf)):
            doc_indices = passages.texts[rows]
            context_sizes = thresholds.reach[items]
            positions = doc_offsets[doc_indices] + passages.starts[rows]
            starts = np.maximum(doc_offsets[doc_indices], positions - context_sizes)
            stops = np.minimum(
                doc_offsets[doc_indices + 1],
                positions + 2 * self.settings.stride + context_sizes,
            )
            offset = starts.min()
            pairs = items, terms[offset : stops.max()], starts - offset, stops - offset
            required_lcs = np.where(
                answer_filter.possible(*pairs),
                min_lcs[items],
                thresholds.unanswered[items],
            )
            keep_mask = excerpt_filter.possible(*pairs) | (
                lcs_bound.at_most(*pairs) >= required_lcs
            )
            yield from zip(
                rows[keep_mask].tolist(),
                items[keep_mask].tolist(),
                cosines[keep_mask].tolist(),
            )

    def _confirm(
        self, doc: np.ndarray, start: int, item_idx: int
    ) -> tuple[float, bool] | None:
        """Verify a candidate, returning ``(lcs_share, answer_found)`` for a leak or else None."""
        settings, thresholds = self.settings, self._needs
        question = self.items.questions[item_idx].tolist()
        answer = self.items.answers[item_idx].tolist()
        context_size = thresholds.reach[item_idx]
        ngram_size = thresholds.run[item_idx]
        segment = doc[
            max(0, start - context_size) : start + 2 * settings.stride + context_size
        ].tolist()
        lcs = lcs_length(question, segment)
        answer_found = has_common_ngram(answer, segment, len(answer))
        required_lcs = (thresholds.answered if answer_found else thresholds.unanswered)[
            item_idx
        ]
        window_size = math.ceil(settings.max_spread * len(question))
        has_excerpt = lcs >= ngram_size and has_common_ngram(
            question, segment, ngram_size
        )
        if has_excerpt or (
            lcs >= required_lcs
            and windowed_lcs_length(question, segment, window_size) >= required_lcs
        ):
            return lcs / len(question), answer_found
        return None

    def _directions(self, passages: SparseRows) -> np.ndarray:
        embeddings = passages.times(self.basis)
        norms = np.sqrt(np.einsum("ij,ij->i", embeddings, embeddings))
        return embeddings / np.where(norms, norms, 1)[:, None]

    @cached_property
    def _target_directions(self) -> np.ndarray:
        return np.ascontiguousarray(
            self._directions(self.targets.counts.tf_idf(self.idf)).T
        )

    @cached_property
    def _needs(self) -> _MatchThresholds:
        return _compute_match_thresholds(self.items, self.settings)

    @cached_property
    def _bounds(self) -> tuple[LcsUpperBound, NgramPrefilter, NgramPrefilter]:
        """The LCS upper bound, excerpt prefilter and answer prefilter for the block's items."""
        questions = self.items.questions
        answers = self.items.answers
        answer_filter = NgramPrefilter(
            answers, np.array([len(answer) for answer in answers])
        )
        return (
            LcsUpperBound(questions),
            NgramPrefilter(questions, self._needs.run),
            answer_filter,
        )


def _compute_match_thresholds(
    items: ItemBlock, settings: LeakSettings
) -> _MatchThresholds:
    lengths = np.array([len(question) for question in items.questions])
    min_lcs = np.minimum(settings.min_lcs_words, lengths)
    return _MatchThresholds(
        reach=lengths + [len(answer) for answer in items.answers] + settings.stride,
        run=np.minimum(
            np.rint(settings.excerpt_words * items.terms_per_word).astype(int), lengths
        ),
        answered=np.maximum(settings.min_answered_share * lengths, min_lcs),
        unanswered=np.maximum(settings.min_lcs_share * lengths, min_lcs),
    )


def _run_leak_search(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings,
    id_col: str,
    text_col: str,
) -> _LeakSearchResult:
    """Search the corpus, tokenizing it once per chunk and materializing the terms for reuse."""
    spark = docs.sparkSession
    corpus_df = docs.select(
        *row_key_columns(id_col, text_col), col(text_col).alias("text")
    )
    leaks_type = (
        f"array<struct<item_id: {benchmark.schema['item_id'].dataType.simpleString()},"
        " lcs_share: double, answer_found: boolean, cosine: double>>"
    )
    rows_df = None
    leak_dfs = [
        corpus_df.limit(0).select("id", "text_hash", inline(array().cast(leaks_type)))
    ]
    for chunk in iter_benchmark_chunks(
        benchmark, settings.volume_bytes, settings.min_item_words
    ):
        terms = sliced_udf(spark, chunk.vocabulary.encode, "binary")("text").alias(
            "terms"
        )
        with scratch_folder(spark) as scratch_dir:
            encoded_df = materialize_to_parquet(
                corpus_df.select("id", "text_hash", terms), scratch_dir
            )
            rows_df = _with_row_numbers(encoded_df) if rows_df is None else rows_df
            for searcher in _build_searchers(encoded_df, chunk, settings):
                leaks = inline(sliced_udf(spark, searcher.search, leaks_type)("terms"))
                leak_dfs.append(
                    checkpoint_dataframe(
                        encoded_df.select("id", "text_hash", leaks).distinct()
                    )
                )
    return _LeakSearchResult(
        _with_row_numbers(corpus_df) if rows_df is None else rows_df,
        reduce(DataFrame.union, leak_dfs),
    )


def _with_row_numbers(df: DataFrame) -> DataFrame:
    row_no = monotonically_increasing_id().alias("row_no")
    return checkpoint_dataframe(df.select("id", "text_hash", row_no))


def _build_searchers(
    encoded_df: DataFrame, chunk: BenchmarkChunk, settings: LeakSettings
) -> Iterator[_BlockSearcher]:
    """Yield a searcher per block. Document frequencies are computed once and shared by all."""
    vocab_size = chunk.vocabulary.size

    def count_passages_per_term(docs: pa.Array) -> np.ndarray:
        """Count the passages containing each term. The ``OOV_TERM_ID`` slot holds the total."""
        term_counts = Passages.of(
            decode_terms(docs, vocab_size), settings.stride
        ).counts
        passage_counts = np.bincount(term_counts.columns, minlength=vocab_size)
        passage_counts[OOV_TERM_ID] = len(term_counts.sizes)
        return passage_counts

    frequencies = sum_over_slices(
        encoded_df, "terms", count_passages_per_term, (vocab_size,)
    )
    num_corpus_passages = max(1, frequencies[OOV_TERM_ID])
    idf = smoothed_idf(frequencies, num_corpus_passages)
    for stride, stride_chunk in chunk.by_stride(settings.stride, settings.min_fill):
        stride_settings = replace(settings, stride=stride)
        num_passages = num_corpus_passages * settings.stride // stride
        for items in stride_chunk.blocks(settings.block_bytes, settings.closing_words):
            yield _fit_searcher(
                encoded_df,
                items,
                idf.take(items.volume_terms),
                num_passages,
                stride_settings,
            )


def _fit_searcher(
    encoded_df: DataFrame,
    items: ItemBlock,
    idf: np.ndarray,
    num_corpus_passages: int,
    settings: LeakSettings,
) -> _BlockSearcher:
    vocab_size = len(idf)
    targets = Passages.of(items.questions, settings.stride)

    def count_terms(docs: pa.Array) -> SparseRows:
        return Passages.of(items.decode(docs), settings.stride).counts

    def gram_matmul(probes: np.ndarray) -> np.ndarray:
        probes = probes.astype(np.float32)

        def partial_product(passages: SparseRows) -> np.ndarray:
            tf_idf = passages.tf_idf(idf)
            return tf_idf.transposed(vocab_size).times(tf_idf.times(probes))

        corpus_product = sum_over_slices(
            encoded_df,
            "terms",
            lambda docs: partial_product(count_terms(docs)),
            probes.shape,
        )
        return corpus_product / num_corpus_passages + partial_product(
            targets.counts
        ) / len(targets.texts)

    _, basis = randomised_svd(
        gram_matmul, vocab_size, settings.rank, settings.power_iterations
    )
    return _BlockSearcher(
        settings, items, targets, idf, np.ascontiguousarray(basis, np.float32)
    )

"""Learn a weighted insult lexicon from documents labelled toxic or non-toxic.

A lexicon entry is a word, or a stem such as ``idio*`` that also matches unseen forms. A word's
weight is the sum of its matching entries. Weights come from a non-negative ridge logistic
regression, so a word that only co-occurs with insults, as in a heavily duplicated document, gets a
low weight. All candidate entries are used as features. The training examples stay on the
executors, which aggregate the loss and its gradient.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from ridelake.llm.batches import (
    list_array,
    list_sizes,
    mapped_batches,
    sliced_udf,
    iter_slices,
    split_words,
)
from ridelake.llm.descent import minimise
from ridelake.llm.sums import STRIPE_SCHEMA, to_stripes, sum_stripes
from ridelake.operators.skew import lookup_join
from ridelake.runtime.scratch import (
    checkpoint_dataframe,
    scratch_folder,
    materialize_to_parquet,
)

# English, German, French and Spanish insults, used as a prior that the labels can override.
SEED_INSULTS = """
    asshole bastard bitch cretin dumbass idiot idiots imbecile loser losers moron morons scum
    scumbag stupid arschloch dummkopf trottel abruti connard imbécile estúpido idiota imbécil
""".split()
SEED_WEIGHT = 2.0

STEM_LENGTHS = (4, 5, 6)

_MIN_WEIGHT = 0.2
_L2_PENALTY = 1.0
_INITIAL_BIAS = -3.0
_MIN_CURVATURE = 1e-9


def fit_insult_lexicon(examples: DataFrame) -> dict[str, float]:
    """Fit the lexicon on a DataFrame with ``id``, ``text`` and boolean ``toxic`` columns."""
    spark = examples.sparkSession
    entries = pa.array(
        list(dict.fromkeys([*SEED_INSULTS, *_select_candidate_entries(examples)]))
    )

    def find_entry_ids(texts: pa.Array) -> pa.Array:
        rows, entry_ids, _ = _find_entry_occurrences(texts, among=entries)
        return list_array(np.bincount(rows, minlength=len(texts)), entry_ids)

    features = sliced_udf(spark, find_entry_ids, "array<bigint>")("text")
    grouped_df = (
        examples.select("toxic", features.alias("suspects"))
        .groupBy("toxic", "suspects")
        .count()
    )
    prior_weights = np.where(
        np.arange(len(entries)) < len(SEED_INSULTS), SEED_WEIGHT, 0.0
    )
    with scratch_folder(spark) as scratch_dir:
        train_df = materialize_to_parquet(grouped_df, scratch_dir).coalesce(
            spark.sparkContext.defaultParallelism
        )
        weights = _fit_logistic_regression(train_df, prior_weights).tolist()
    return {
        e: weight
        for e, weight in zip(entries.to_pylist(), weights)
        if weight >= _MIN_WEIGHT
    }


def match_insults(words: pa.Array, lexicon: Mapping[str, float]) -> dict[str, float]:
    """Return the weight of each lower-case word that matches a lexicon entry."""
    words = words.unique()
    entry_ids = (
        pc.index_in(_expand_with_stems(words), pa.array(lexicon, pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    entry_weights = np.array([*lexicon.values(), 0.0])[entry_ids]
    weights = entry_weights.reshape(1 + len(STEM_LENGTHS), -1).sum(axis=0)
    return dict(
        zip(words.filter(weights > 0).to_pylist(), weights[weights > 0].tolist())
    )


def _expand_with_stems(words: pa.Array) -> pa.Array:
    """Return the words followed by their stems of each length, null where a word is too short."""
    stems = [
        pc.if_else(
            pc.greater_equal(pc.utf8_length(words), length),
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), "*", ""
            ),
            None,
        )
        for length in STEM_LENGTHS
    ]
    return pa.concat_arrays([words, *stems])


def _find_entry_occurrences(
    texts: pa.Array, among: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index and entry id of each distinct (text, entry) pair, and the entries."""
    word_lists = split_words(texts)
    words = word_lists.flatten().dictionary_encode()
    words_and_stems = _expand_with_stems(words.dictionary)
    entries = words_and_stems.drop_null().unique() if among is None else among
    ids_by_word = pc.index_in(words_and_stems, entries).fill_null(-1).to_numpy()
    entry_ids = ids_by_word.reshape(1 + len(STEM_LENGTHS), -1).take(
        words.indices.to_numpy(), axis=1
    )
    rows = np.repeat(np.arange(len(texts)), list_sizes(word_lists))
    pairs = np.sort((rows * len(entries) + entry_ids)[entry_ids >= 0])
    return (
        *np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], max(1, len(entries))),
        entries,
    )


def _select_candidate_entries(examples: DataFrame) -> list[str]:
    """Return entries found in several documents, mostly toxic before or after deduplication.

    Rows with the same text and label share a total ``vote`` weight of 1, which counts duplicates
    once without shuffling the text.
    """
    hashed_df = examples.withColumn("text_hash", xxhash64("text", "toxic"))
    duplicates_df = checkpoint_dataframe(
        hashed_df.groupBy("text_hash").count().filter("count > 1")
    )
    weighted_df = lookup_join(
        hashed_df, duplicates_df, ["text_hash"], ["id"], "left"
    ).selectExpr("text", "toxic", "1D / coalesce(count, 1) AS vote")
    counts_schema = (
        "entry string, toxic bigint, docs bigint, toxic_votes double, votes double"
    )
    candidates_df = (
        mapped_batches(weighted_df, _count_entries, counts_schema)
        .groupBy("entry")
        .agg(
            expr("sum(toxic) / (sum(docs) + 1) AS rate"),
            expr(
                "round(sum(toxic_votes) / (sum(votes) + 1), 9) AS rate_without_copies"
            ),
        )
        .filter("rate > 0.5 OR rate_without_copies > 0.5")
    )
    return candidates_df.select("entry").toArrow()["entry"].sort().to_pylist()


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["toxic"].to_numpy(zero_copy_only=False)
        row_weights = batch["vote"].to_numpy()
        for texts in iter_slices(batch["text"], max_bytes=1 << 22):
            rows, entry_ids, entries = _find_entry_occurrences(texts)
            if len(entries):
                counts = {
                    "toxic": np.bincount(
                        entry_ids[labels[rows]], minlength=len(entries)
                    ),
                    "docs": np.bincount(entry_ids, minlength=len(entries)),
                    "toxic_votes": np.bincount(
                        entry_ids, (row_weights * labels)[rows], len(entries)
                    ),
                    "votes": np.bincount(entry_ids, row_weights[rows], len(entries)),
                }
                yield pa.record_batch({"entry": entries, **counts})
            labels = labels[len(texts) :]
            row_weights = row_weights[len(texts) :]


def _fit_logistic_regression(
    train_df: DataFrame, prior_weights: np.ndarray
) -> np.ndarray:
    """Return the loss-minimising weights. A parameter vector holds the weights, then the bias."""
    initial_params = np.append(prior_weights, _INITIAL_BIAS)
    l2_penalties = np.append(np.full(len(prior_weights), _L2_PENALTY), 0)

    def evaluate_objective(
        param_vectors: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = (len(param_vectors), 1 + 2 * param_vectors.shape[1])

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                total += [_logistic_loss(batch, params) for params in param_vectors]
            yield to_stripes(total)

        sums = sum_stripes(
            mapped_batches(train_df, sum_partition, STRIPE_SCHEMA), shape
        )
        gradients, curvatures = np.hsplit(sums[:, 1:], 2)
        return (
            sums[:, 0] + (param_vectors - initial_params) ** 2 @ l2_penalties / 2,
            gradients + l2_penalties * (param_vectors - initial_params),
            np.maximum(curvatures + l2_penalties, _MIN_CURVATURE),
        )

    return minimise(
        evaluate_objective,
        initial_params,
        np.append(np.zeros(len(prior_weights)), -np.inf),
    )[:-1]


def _logistic_loss(batch: pa.RecordBatch, params: np.ndarray) -> np.ndarray:
    """Return the batch's loss, gradient and Hessian diagonal, concatenated into one array."""
    features = batch["suspects"]
    counts = batch["count"].to_numpy()
    rows = np.repeat(np.arange(len(features)), list_sizes(features))
    entry_ids = features.flatten().to_numpy()
    labels = batch["toxic"].to_numpy(zero_copy_only=False)
    logits = params[-1] + np.bincount(rows, params[entry_ids], len(features))
    probs = (1 + np.tanh(logits / 2)) / 2

    def sum_per_param(row_values: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(entry_ids, row_values[rows], len(params) - 1), row_values.sum()
        )

    loss = counts @ np.logaddexp(0, np.where(labels, -logits, logits))
    errors = counts * (probs - labels)
    variances = counts * probs * (1 - probs)
    return np.r_[loss, sum_per_param(errors), sum_per_param(variances)]

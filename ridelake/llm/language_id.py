"""Document-level language identification from TF-IDF character n-grams.

Document frequencies are computed over all input documents. The classifier is a sparse multinomial
logistic regression trained on a bounded sample. In each epoch, every task runs FTRL on its shard
starting from the shared state, and the resulting states are averaged. A fifth of the sample is
held out for temperature calibration.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from ridelake.llm.batches import list_array, sliced_udf, iter_slices
from ridelake.llm.char_ngrams import BLANK_BUCKET, MAX_BUCKET_BITS, count_ngrams
from ridelake.llm.ftrl import FtrlOptimiser, fit_temperature, softmax
from ridelake.llm.sampling import SAMPLE_KEY, is_sample_candidate, with_sample_key
from ridelake.llm.sparse import SparseRows, smoothed_idf
from ridelake.llm.sums import STRIPE_SCHEMA, to_stripes, sum_over_slices, sum_stripes
from ridelake.runtime.scratch import checkpoint_dataframe

UNDETERMINED = "und"
MIN_SCORE = 0.65
MAX_WEIGHTS = 1 << 24

_EXAMPLES_PER_LEARNER = 2000
_CALIBRATES = "place % 5 = 4"


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for feature extraction, training sample size and optimisation."""

    longest_ngram: int = 3
    bucket_bits: int = 16
    sample_per_language: int = 3000
    epochs: int = 2
    ftrl: FtrlOptimiser = FtrlOptimiser()

    def __post_init__(self) -> None:
        if not 1 <= self.bucket_bits <= MAX_BUCKET_BITS:
            raise ValueError(f"bucket_bits must lie between 1 and {MAX_BUCKET_BITS}")

    def counts(self, texts: pa.Array) -> SparseRows:
        """Return the n-gram counts for a slice of texts."""
        return count_ngrams(
            texts.fill_null("").to_pylist(), self.longest_ngram, self.bucket_bits
        )


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier with one weight per n-gram bucket and language."""

    settings: LanguageSettings
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def prediction(self, spark: SparkSession, text_col: str) -> Column:
        """Return a struct of the most likely language (``lang_pred``) and probability (``score``).

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
        model has no languages. Ties are broken by language name.
        """
        return sliced_udf(spark, self._predict, "lang_pred string, score double")(
            text_col
        )

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the uncalibrated logits for a slice of texts, one column per language."""
        return (
            self.settings.counts(texts)
            .tf_idf(self.idf)
            .times(self.weights)
            .astype(np.float64)
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            has_letters = [
                any(map(str.isalpha, text or "")) for text in texts.to_pylist()
            ]
            probs[has_letters, 1:] = softmax(self.logits(texts) / self.temperature)[
                has_letters
            ]
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, probs.max(axis=1)], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train on rows that have both a text and a language. The id is only used for sampling.

    Uses at most ``sample_per_language`` rows per language. Raises ``ValueError`` if the languages
    would need more than ``MAX_WEIGHTS`` weights. With no labelled rows, the model has no languages.
    """
    spark = docs.sparkSession
    num_buckets = 2**settings.bucket_bits
    input_df = docs.select(id_col, text_col, col(lang_col).cast("string")).toDF(
        "id", "text", "lang"
    )
    labelled_df = input_df.dropna(subset=["text", "lang"])
    lang_counts = sorted(
        labelled_df.groupBy("lang").count().take(MAX_WEIGHTS // num_buckets + 1)
    )
    if len(lang_counts) * num_buckets > MAX_WEIGHTS:
        raise ValueError(
            f"Over {MAX_WEIGHTS // num_buckets} languages need fewer bucket_bits"
        )

    def count_docs_per_bucket(texts: pa.Array) -> np.ndarray:
        return np.bincount(settings.counts(texts).columns, minlength=num_buckets)

    doc_freqs = sum_over_slices(input_df, "text", count_docs_per_bucket, (num_buckets,))
    idf = smoothed_idf(doc_freqs, doc_freqs[BLANK_BUCKET])
    idf[BLANK_BUCKET] = 0
    initial_weights = np.zeros((num_buckets, len(lang_counts)), np.float32)
    model = LanguageModel(
        settings, tuple(lang for lang, _ in lang_counts), idf, initial_weights
    )
    if not lang_counts:
        return model
    class_rows = [
        {"lang": lang, "label": n, "size": size}
        for n, (lang, size) in enumerate(lang_counts)
    ]
    classes_df = spark.createDataFrame(pa.Table.from_pylist(class_rows))
    sample_df = _stratified_sample(
        labelled_df, classes_df, settings.sample_per_language
    )
    model = replace(
        model, weights=_train_weights(model, sample_df.filter(f"NOT {_CALIBRATES}"))
    )
    return replace(
        model, temperature=_calibrate_temperature(model, sample_df.filter(_CALIBRATES))
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id and the model's ``prediction`` for every input row, including duplicates."""
    return docs.select(
        id_col, inline(array(model.prediction(docs.sparkSession, text_col)))
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, preserving all columns.

    Texts with no letters are always dropped. A model with no languages keeps all other rows.
    """
    if not model.languages:
        return docs.filter(col(text_col).rlike(r"\p{L}"))
    score = model.prediction(docs.sparkSession, text_col)["score"]
    return docs.filter(score >= max(min_score, math.ulp(0)))


def _stratified_sample(
    labelled_df: DataFrame, classes_df: DataFrame, size: int
) -> DataFrame:
    """Take each language's distinct rows with the lowest sample keys, grouping only the keys."""
    keyed_df = with_sample_key(labelled_df).join(broadcast(classes_df), "lang")
    candidates_df = keyed_df.filter(is_sample_candidate(size, col("size")))
    deduped_df = checkpoint_dataframe(
        candidates_df.select("label", SAMPLE_KEY, "text").distinct()
    )
    lowest_keys = F.slice(sort_array(collect_set(SAMPLE_KEY)), 1, size).alias("lots")
    ranked_keys = posexplode("lots").alias("place", SAMPLE_KEY)
    ranks_df = checkpoint_dataframe(
        deduped_df.groupBy("label").agg(lowest_keys).select("label", ranked_keys)
    )
    return deduped_df.join(broadcast(ranks_df), ["label", SAMPLE_KEY])


def _train_weights(model: LanguageModel, train_df: DataFrame) -> np.ndarray:
    settings, idf = model.settings, model.idf
    num_shards = math.ceil(train_df.count() / _EXAMPLES_PER_LEARNER)
    shards = train_df.groupBy(pmod(xxhash64("place", "label"), lit(num_shards)))

    def run_epoch(state: np.ndarray) -> np.ndarray:
        def compute_state_delta(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by([("place", "descending"), ("label", "ascending")])
            local_state = state.copy()
            labels = shard["label"].to_numpy()
            for texts in iter_slices(
                shard["text"].cast(pa.large_string()).combine_chunks()
            ):
                settings.ftrl.learn(
                    local_state,
                    settings.counts(texts).tf_idf(idf),
                    labels[: len(texts)],
                )
                labels = labels[len(texts) :]
            return pa.table(to_stripes(local_state - state))

        total_delta = sum_stripes(
            shards.applyInArrow(compute_state_delta, STRIPE_SCHEMA), state.shape
        )
        return (state + total_delta / num_shards).astype(np.float32)

    state = np.zeros((len(idf), 2, len(model.languages)), np.float32)
    for _ in range(settings.epochs):
        state = run_epoch(state)
    return settings.ftrl.weights(state)


def _calibrate_temperature(model: LanguageModel, holdout_df: DataFrame) -> float:
    num_classes = len(model.languages)

    def compute_logits(texts: pa.Array) -> pa.Array:
        return list_array([num_classes] * len(texts), model.logits(texts).ravel())

    logits_col = sliced_udf(holdout_df.sparkSession, compute_logits, "array<double>")(
        "text"
    )
    scored = holdout_df.select("label", logits_col.alias("logits")).toArrow()
    logits = (
        scored["logits"].combine_chunks().flatten().to_numpy().reshape(-1, num_classes)
    )
    return fit_temperature(logits, scored["label"].to_numpy())

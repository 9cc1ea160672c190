"""Score texts for toxicity by matching clauses against a weighted finite-state grammar.

The grammar is fixed (``abuse_grammar``). Labelled data is used to fit the weighted insult lexicon
and the logistic calibration that maps a text's total clause weight to a score.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, exp, expr, log1p

from ridelake.llm.abuse_grammar import ClauseScorer
from ridelake.llm.batches import sliced_udf, split_words
from ridelake.llm.insult_lexicon import match_insults, fit_insult_lexicon
from ridelake.llm.sampling import bounded_sample
from ridelake.runtime.scratch import checkpoint_dataframe

SAMPLE_SIZE = 100_000

_CLAUSES_TYPE = pa.list_(pa.struct({"clause": pa.string(), "weight": pa.float64()}))
_PRIOR_STRENGTH = 0.5
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """An insult lexicon and the calibration curve ``sigmoid(bias + slope * ln(1 + evidence))``."""

    insults: dict[str, float]
    bias: float = -3.0
    slope: float = 4.0

    def matched_clauses(self, texts: pa.Array) -> pa.Array:
        """Return each text's abusive clauses. Only texts containing a trigger word are parsed."""
        words = split_words(texts)
        clauses = [[] for _ in range(len(texts))]
        scorer = ClauseScorer(match_insults(words.flatten(), self.insults))
        is_trigger = pc.is_in(words.flatten(), pa.array(scorer.triggers, pa.string()))
        indices = words.value_parent_indices().filter(is_trigger).unique()
        for index, lower_text in zip(
            indices.to_pylist(), pc.utf8_lower(texts.take(indices)).to_pylist()
        ):
            clauses[index] = list(scorer.abusive_clauses(lower_text))
        return pa.array(clauses, _CLAUSES_TYPE)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit on the documents of at most ``sample_size`` labelled ids; any non-zero label is toxic.

    Null labels and ids are skipped, and an id with conflicting labels is treated as toxic. With no
    labels, the result is the default model: the seed insults and the default calibration.
    """
    binary_labels = labels.select(
        col(id_col).alias("id"), (col(label_col).cast("int") != 0).alias("y")
    )
    labels_by_id = binary_labels.dropna().groupBy("id").agg(bool_or("y").alias("toxic"))
    sample = broadcast(checkpoint_dataframe(bounded_sample(labels_by_id, sample_size)))
    examples = docs.select(id_col, text_col).toDF("id", "text").join(sample, "id")
    model = ToxicityModel(fit_insult_lexicon(examples))
    scored = score_toxicity(examples, model, id_col="toxic")
    bin_counts = scored.groupBy(
        F.round(log1p("evidence"), 2), col("toxic").cast("int")
    ).count()
    return _calibrate_model(
        model, *np.array(sorted(bin_counts.collect()), float).reshape(-1, 3).T
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``score``, ``evidence`` and ``clauses`` of every row, including duplicates.

    ``evidence`` is the sum of the clause weights. A null or empty text has zero evidence and gets
    the minimum score, like any non-toxic text. No shuffle is required.
    """
    return_type = "array<struct<clause: string, weight: double>>"
    clauses = sliced_udf(docs.sparkSession, model.matched_clauses, return_type)(
        text_col
    )
    logit = model.bias + model.slope * log1p("evidence")
    return (
        docs.select(col(id_col).alias("id"), clauses.alias("clauses"))
        .withColumn(
            "evidence", expr("aggregate(clauses, 0D, (sum, c) -> sum + c.weight)")
        )
        .withColumn("score", 1 / (1 + exp(-logit)))
        .select(col("id").alias(id_col), "score", "evidence", "clauses")
    )


def _calibrate_model(
    model: ToxicityModel,
    log_evidence: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
) -> ToxicityModel:
    """Fit a logistic regression to binned counts using damped Newton steps.

    The coefficients are L2-regularised towards the model's current bias and slope.
    """
    features = np.column_stack([np.ones_like(log_evidence), log_evidence])
    coefs = prior = np.array([model.bias, model.slope])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (counts * (probs - labels)) + _PRIOR_STRENGTH * (
            coefs - prior
        )
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(2), gradient)
        coefs = coefs - step / max(1, np.linalg.norm(step))
    return replace(model, bias=float(coefs[0]), slope=max(0.0, float(coefs[1])))

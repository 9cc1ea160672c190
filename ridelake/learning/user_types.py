"""Classify riders as customers or subscribers so that trips with a missing user type can be kept."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ridelake.learning.holdout import HOLDOUT_FROM, Predictions, started_before
from ridelake.learning.linear import LinearModel
from ridelake.runtime.scratch import checkpoint_dataframe

BINARY_FEATURES = (
    "gender = 0",
    "gender = 1",
    "birth_year IS NULL",
    "age < 30",
    "age >= 60",
    "weekday(start_time) >= 5",
    "hour(start_time) BETWEEN 6 AND 9",
    "hour(start_time) BETWEEN 17 AND 19",
    "month(start_time) BETWEEN 5 AND 9",
    "start_station_id = end_station_id",
    "trip_duration_sec > 900",
    "trip_duration_sec > 2400",
)

_IS_LABELLED = "coalesce(user_type IN ('Customer', 'Subscriber'), false)"
_FEATURE_BITMASK = " + ".join(
    f"if({feature}, {1 << bit}, 0)" for bit, feature in enumerate(BINARY_FEATURES)
)
_FEATURES = tuple(f"bit_get(pattern, {bit})" for bit in range(len(BINARY_FEATURES)))


class _RankedPredictions(Predictions):
    def quality(self, predictions: DataFrame) -> DataFrame:
        """Compute ROC AUC by ranking the distinct probabilities (at most one per feature bitmask)."""
        subscribers_below = (
            "sum(subscribers) OVER (ORDER BY p_customer) - subscribers / 2"
        )
        return super().quality(
            predictions.groupBy("p_customer")
            .agg(
                expr("double(count_if(user_type = 'Customer')) AS customers"),
                expr("double(count_if(user_type = 'Subscriber')) AS subscribers"),
            )
            .selectExpr("*", f"{subscribers_below} AS below")
        )


def impute_user_type(
    trips: DataFrame, holdout_from: datetime = HOLDOUT_FROM
) -> Predictions:
    """Train on earlier labelled trips and predict ``p_customer`` for all other enriched trips.

    Trips are pre-aggregated by their ``BINARY_FEATURES`` bitmask, so the logistic regression
    iterates over a few thousand weighted rows regardless of input size. The metric is ROC AUC, the
    probability that a held-out customer scores higher than a held-out subscriber. Returns no
    predictions unless the training data contains both labels.
    """
    featurized = trips.selectExpr("*", f"{_FEATURE_BITMASK} AS pattern")
    is_training = f"{_IS_LABELLED} AND {started_before(holdout_from)}"
    training_counts = checkpoint_dataframe(
        featurized.filter(is_training)
        .groupBy("pattern", expr("double(user_type = 'Customer') AS label"))
        .agg(expr("count(*) AS no_trips"))
    )
    [(has_both_labels,)] = training_counts.selectExpr(
        "min(label) < max(label)"
    ).collect()
    if has_both_labels:
        estimator = LogisticRegression(weightCol="no_trips", regParam=0.001, tol=1e-4)
        log_odds = LinearModel.fit(estimator, training_counts, _FEATURES).sql
        trips_to_score = featurized.filter(f"NOT ({is_training})")
    else:
        log_odds = "0"
        trips_to_score = featurized.filter("false")
    return _RankedPredictions(
        trips_to_score.selectExpr(
            "id", "user_type", f"1 / (1 + exp(-{log_odds})) AS p_customer"
        ),
        measure="area under the ROC curve",
        model_score="try_divide(sum(customers * below), sum(customers) * sum(subscribers))",
        baseline_score="0.5",
    )

"""Predict trip durations and detect unusually long or short trips."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ridelake.learning.holdout import HOLDOUT_FROM, Predictions, started_before
from ridelake.learning.linear import LinearModel
from ridelake.operators.skew import lookup_join
from ridelake.runtime.scratch import checkpoint_dataframe
from ridelake.schemas import ROUTE_COLUMNS

# Trip features, binned coarsely to keep the number of distinct combinations low. Distance is binned
# in 5% steps, after adding 0.2 miles to account for the time spent undocking and docking.
BASE_FEATURES = {
    "log_miles": "rint(ln(distance_miles + 0.2D) * 20) / 20",
    "is_round_trip": "start_station_id = end_station_id",
    "is_customer": "lower(trim(user_type)) = 'customer'",
    "is_female": "gender = 2",
    "age_step": "(greatest(age, 30) - 30) div 5",
    "is_weekend": "weekday(start_time) >= 5",
    "part_of_day": "hour(start_time) div 4",
}

FEATURES = (
    "log_miles",
    "least(log_miles, 0)",
    "greatest(log_miles - 2, 0)",
    "log_miles IS NULL",
    "is_round_trip",
    "is_customer",
    "is_female",
    "age_step",
    "age_step * age_step",
    "is_weekend",
    *(f"part_of_day = {bucket}" for bucket in range(1, 6)),
)

# Trips more than this many standard deviations from their expected log duration are flagged.
ANOMALY_THRESHOLD = 4.0

# Prior strength: a route's own data outweighs the global model once it has more trips than this.
_PRIOR_TRIPS = 10

# Variance floor. Durations are whole seconds, so even perfectly regular trips vary about this much.
_MIN_VARIANCE = 1e-6


def with_base_features(trips: DataFrame) -> DataFrame:
    """Keep trips with a positive duration and add ``BASE_FEATURES``. Requires ``distance_miles``."""
    feature_exprs = [
        f"{expression} AS {name}" for name, expression in BASE_FEATURES.items()
    ]
    return trips.filter("trip_duration_sec > 0").selectExpr("*", *feature_exprs)


def fit_log_duration(trips: DataFrame) -> LinearModel:
    """Fit a regression on log duration, which makes effects multiplicative and compresses the tail.

    Expects the output of ``with_base_features``. Trips are aggregated to one row per feature
    combination, weighted by the square root of its count so that a heavily duplicated trip cannot
    dominate the fit.
    """
    feature_groups = checkpoint_dataframe(
        trips.groupBy(*BASE_FEATURES).agg(
            expr("avg(ln(trip_duration_sec)) AS label"),
            expr("sqrt(count(*)) AS weight"),
        )
    )
    if feature_groups.isEmpty():
        return LinearModel(dict.fromkeys(FEATURES, 0.0), 0.0)
    return LinearModel.fit(
        LinearRegression(weightCol="weight", regParam=1e-4), feature_groups, FEATURES
    )


def predict_trip_duration(
    trips_with_distance: DataFrame, holdout_from: datetime = HOLDOUT_FROM
) -> Predictions:
    """Train on earlier trips with a distance and return ``predicted_sec`` for holdout trips.

    The baseline always predicts the median training duration.
    """
    featurized = with_base_features(trips_with_distance)
    is_training = started_before(holdout_from)
    training = featurized.filter(is_training)
    [(median,)] = training.selectExpr(
        "approx_percentile(trip_duration_sec, 0.5)"
    ).collect()
    holdout = featurized.filter("false" if median is None else f"NOT {is_training}")
    prediction_expr = f"exp({fit_log_duration(training).sql}) AS predicted_sec"
    return Predictions(
        holdout.selectExpr("id", "trip_duration_sec", prediction_expr),
        measure="mean absolute error",
        model_score="avg(abs(trip_duration_sec - predicted_sec))",
        baseline_score=f"avg(abs(trip_duration_sec - {median or 0}))",
    )


def score_trip_anomalies(
    trips: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute ``expected_sec`` and a signed z-score, ``score``, for trips with a positive duration.

    The global model accounts for distance, time and rider attributes. Each route's residual mean
    and variance are estimated leave-one-out, so a trip is excluded from its own route statistics.
    Requires an ``id`` column and a nullable ``distance_miles`` column.
    """
    featurized = with_base_features(trips)
    residuals = featurized.selectExpr(
        "*",
        f"struct({', '.join(ROUTE_COLUMNS)}) AS route",
        f"ln(trip_duration_sec) - {fit_log_duration(featurized).sql} AS residual",
    )
    route_stats = checkpoint_dataframe(
        residuals.groupBy("route").agg(
            expr("count(*) AS no_trips"),
            expr("sum(residual) AS total"),
            expr("sum(residual * residual) AS squares"),
        )
    )
    [(global_variance,)] = route_stats.selectExpr(
        f"greatest(sum(squares) / sum(no_trips), {_MIN_VARIANCE}D)"
    ).collect()
    smoothed_count = f"(no_trips - 1 + {_PRIOR_TRIPS})"
    mean_square = f"(squares - residual * residual + {_PRIOR_TRIPS * global_variance}D) / {smoothed_count}"
    return (
        lookup_join(residuals, route_stats, ["route"], spread_by=["id"])
        .selectExpr("*", f"(total - residual) / {smoothed_count} AS route_effect")
        .selectExpr(
            "id",
            "start_time",
            *ROUTE_COLUMNS,
            "trip_duration_sec",
            "trip_duration_sec * exp(route_effect - residual) AS expected_sec",
            f"(residual - route_effect) / sqrt({mean_square} - pow(route_effect, 2)) AS score",
        )
        .selectExpr("*", f"abs(score) > {threshold} AS is_unusual")
    )

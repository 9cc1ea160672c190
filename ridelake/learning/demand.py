"""Forecast each station's monthly departures a year ahead.

Each forecast is the expected system-wide trip count for the month times the station's share.
Pooling trend and seasonality across stations stabilizes forecasts for low-volume stations. Both are
fitted with medians, which weight all months equally and are robust to a single outlier month.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ridelake.functions.literals import array_literal
from ridelake.functions.wall_clock import year_month
from ridelake.learning.holdout import HOLDOUT_FROM, Predictions
from ridelake.runtime.scratch import checkpoint_dataframe

# Half-life of the recency weights used to estimate a station's share.
HALF_LIFE_MONTHS = 12

# Prior odds that a station closed after its last trip, as opposed to being open but unused.
_CLOSURE_PRIOR_ODDS = 0.02

_MEDIAN_POLISH_ITERATIONS = 10


def forecast_station_departures(
    trips: DataFrame, holdout_from: datetime = HOLDOUT_FROM
) -> Predictions:
    """Forecast 12 months from ``holdout_from`` for stations active in the previous 12 months.

    The baseline is the station's monthly average over the previous year. ``actual_trips`` is
    included for evaluation only.
    """
    origin = holdout_from.year * 12 + holdout_from.month
    months_ahead = expr(
        f"year(start_time) * 12 + month(start_time) - {origin} AS ahead"
    )
    monthly_counts = checkpoint_dataframe(
        trips.filter("start_station_id IS NOT NULL")
        .groupBy(expr("start_station_id AS station_id"), months_ahead)
        .agg(expr("count(*) AS no_trips"))
    )
    history = monthly_counts.filter("ahead < 0").selectExpr("*", "-1 - ahead AS back")
    observed = _monthly_system_totals(history)
    fitted = _fit_median_polish(observed)
    forecasts = (
        _estimate_station_shares(history, observed, fitted)
        .selectExpr(
            "*",
            f"posexplode({_double_array_literal(_forecast_system_totals(fitted))}) AS (ahead, system_trips)",
        )
        .join(monthly_counts, ["station_id", "ahead"], "left")
        .withColumn(
            "period", year_month(f"add_months(DATE '{holdout_from:%Y-%m-01}', ahead)")
        )
        .selectExpr(
            "station_id",
            "period",
            "coalesce(no_trips, 0) AS actual_trips",
            "last_year / 12 AS baseline_trips",
            "share * system_trips AS forecast_trips",
        )
    )
    return Predictions(
        forecasts,
        measure="sum of squared errors",
        model_score="sum(pow(actual_trips - forecast_trips, 2))",
        baseline_score="sum(pow(actual_trips - baseline_trips, 2))",
    )


def _monthly_system_totals(history: DataFrame) -> np.ndarray:
    """Return system-wide trip counts per month, latest first, zero-padded to whole years."""
    totals_by_lag = dict(history.groupBy("back").sum("no_trips").collect())
    num_months = 12 * (max(totals_by_lag, default=0) // 12 + 1)
    return np.array(
        [totals_by_lag.get(lag, 0) for lag in range(num_months)], dtype=float
    )


def _complete_years_mask(totals_by_year: np.ndarray) -> np.ndarray:
    """Return the row indices of complete years, meaning those with trips in over six months."""
    return np.flatnonzero((totals_by_year > 0).sum(axis=1) > 6)


def _fit_median_polish(totals: np.ndarray) -> np.ndarray:
    """Fit each month of the complete years as yearly level times seasonality by median polish."""
    totals_by_year = totals.reshape(-1, 12).copy()
    complete_years = _complete_years_mask(totals_by_year)
    if len(complete_years):
        log_totals = np.log(totals_by_year[complete_years] + 0.5)
        seasonality = np.zeros(12)
        for _ in range(_MEDIAN_POLISH_ITERATIONS):
            levels = np.median(log_totals - seasonality, axis=1, keepdims=True)
            seasonality = np.median(log_totals - levels, axis=0)
        totals_by_year[complete_years] = np.exp(levels + seasonality)
    return totals_by_year.ravel()


def _forecast_system_totals(totals: np.ndarray) -> np.ndarray:
    """Forecast 12 monthly system totals from the seasonality and linear trend of complete years."""
    totals_by_year = totals.reshape(-1, 12)
    complete_years = _complete_years_mask(totals_by_year)
    if len(complete_years) < 2 or complete_years[0] > 0:
        return totals_by_year[0, ::-1]
    annual_totals = totals_by_year[complete_years].sum(axis=1)
    trend = np.polynomial.Polynomial.fit(complete_years, annual_totals, deg=1)
    return (
        totals_by_year[complete_years].sum(axis=0)[::-1]
        / annual_totals.sum()
        * max(trend(-1), 0)
    )


def _estimate_station_shares(
    history: DataFrame, observed: np.ndarray, fitted: np.ndarray
) -> DataFrame:
    """Estimate each active station's share of trips, discounted by its probability of closure.

    The share is the mean of the station's monthly shares since it opened, weighted by recency and
    by the harmonic mean of each month's observed and fitted totals.
    """
    recency = 0.5 ** (np.arange(len(fitted)) / HALF_LIFE_MONTHS)
    weights = recency * observed * fitted / np.maximum(observed + fitted, 1)
    per_trip_weights = _double_array_literal(weights / np.maximum(observed, 1))
    cumulative_weights = _double_array_literal(np.cumsum(weights))
    system_trips_since = _double_array_literal(np.cumsum(fitted) - fitted)
    zero_trip_likelihood = f"exp(-open_share * {system_trips_since}[last_back])"
    return (
        history.groupBy("station_id")
        .agg(
            expr("sum(if(back < 12, no_trips, 0)) AS last_year"),
            expr(f"sum(no_trips * {per_trip_weights}[back]) AS weighted_trips"),
            expr("max(back) AS first_back"),
            expr("min(back) AS last_back"),
        )
        .filter("last_year > 0")
        .selectExpr(
            "*", f"weighted_trips / {cumulative_weights}[first_back] AS open_share"
        )
        .selectExpr(
            "station_id",
            "last_year",
            f"open_share * {zero_trip_likelihood} / ({zero_trip_likelihood} + {_CLOSURE_PRIOR_ODDS}) AS share",
        )
    )


def _double_array_literal(values: np.ndarray) -> str:
    return array_literal(values.tolist(), "double")

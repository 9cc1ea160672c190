"""Predict a trip's most likely destinations from its start station."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from ridelake.functions.literals import array_literal
from ridelake.learning.holdout import HOLDOUT_FROM, Predictions, started_before
from ridelake.operators.ordering import top_per_group
from ridelake.operators.trips import drop_null_station_ids
from ridelake.operators.tuning import broadcast_if_small
from ridelake.runtime.scratch import checkpoint_dataframe
from ridelake.schemas import ROUTE_COLUMNS

# Half-life of a trip's weight. Older trips count less because stations open and close.
HALF_LIFE_DAYS = 730

# Riders make return trips, so each trip also counts towards the reverse route with this weight.
REVERSE_TRIP_WEIGHT = 0.7


def predict_destinations(
    trips: DataFrame, n: int = 5, holdout_from: datetime = HOLDOUT_FROM
) -> Predictions:
    """Train on earlier cleaned trips and return ``n`` ranked ``suggestions`` per holdout trip.

    Destinations are ranked by recency-weighted traffic to and from the start station. The baseline,
    the most popular destinations overall, pads short lists and is the fallback for new stations.
    """
    routed_trips = drop_null_station_ids(trips)
    is_training = started_before(holdout_from)
    days_ago = f"datediff(DATE '{holdout_from:%Y-%m-%d}', start_time)"
    route_stats = checkpoint_dataframe(
        routed_trips.filter(is_training)
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            expr("count(*) AS no_trips"),
            expr(f"sum(pow(0.5D, {days_ago} / {HALF_LIFE_DAYS})) AS traffic"),
        )
    )
    arrival_counts = checkpoint_dataframe(
        route_stats.groupBy("end_station_id").agg(expr("sum(no_trips) AS arrivals"))
    )
    most_popular = arrival_counts.orderBy(desc("arrivals"), "end_station_id").take(n)
    baseline = array_literal([row.end_station_id for row in most_popular], "int")
    top_destinations = broadcast_if_small(
        checkpoint_dataframe(_top_destinations(route_stats, arrival_counts, n))
    )
    suggestions = (
        f"slice(array_union(coalesce(favourites, array()), {baseline}), 1, {n})"
    )
    return Predictions(
        routed_trips.filter(f"NOT {is_training}")
        .join(top_destinations, "start_station_id", "left")
        .selectExpr("id", "end_station_id", f"{suggestions} AS suggestions"),
        measure="hit rate",
        model_score="avg(int(array_contains(suggestions, end_station_id)))",
        baseline_score=f"avg(int(array_contains({baseline}, end_station_id)))",
    )


def _top_destinations(
    route_stats: DataFrame, arrival_counts: DataFrame, n: int
) -> DataFrame:
    both_directions = f"""
        inline(array(
            struct(start_station_id, end_station_id, traffic),
            struct(end_station_id AS start_station_id, start_station_id AS end_station_id,
                   if(start_station_id = end_station_id, 0, traffic * {REVERSE_TRIP_WEIGHT}) AS traffic)))
    """
    route_scores = (
        route_stats.selectExpr(both_directions)
        .groupBy(*ROUTE_COLUMNS)
        .agg(expr("sum(traffic) AS traffic"))
    )
    order_by = ["traffic desc", "arrivals desc", "end_station_id"]
    return (
        top_per_group(
            route_scores.join(arrival_counts, "end_station_id"),
            ROUTE_COLUMNS[:1],
            order_by,
            n,
            "place",
        )
        .groupBy("start_station_id")
        .agg(expr("sort_array(collect_list(struct(place, end_station_id))) AS ranked"))
        .selectExpr("start_station_id", "ranked.end_station_id AS favourites")
    )

"""A trip table keyed by bike and start time, with corrections upserted from later deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ridelake.operators.ordering import first_per_group
from ridelake.operators.stacking import union_by_name
from ridelake.operators.trips import type_trips
from ridelake.operators.tuning import broadcast_if_small
from ridelake.runtime.concurrency import run_concurrently
from ridelake.runtime.scratch import checkpoint_dataframe
from ridelake.schemas import TRIP_COLUMNS, TRIP_DDL, TableSpec
from ridelake.sources.tables import Warehouse

TRIP_KEY = ("bike_id", "start_time")

UNIDENTIFIED_TRIPS = TableSpec(
    "unidentified_trips", f"{TRIP_DDL}, delivered_at timestamp_ntz", sparse=True
)
CORRECTED_TRIPS = TableSpec(
    "corrected_trips", f"{UNIDENTIFIED_TRIPS.columns}, outcome string"
)

_HAS_TRIP_KEY = " AND ".join(f"{name} IS NOT NULL" for name in TRIP_KEY)
_PRECEDENCE_ORDER = (
    "is_original",
    "delivered_at desc",
    *(name for name in TRIP_COLUMNS if name not in TRIP_KEY),
)


class CorrectedTrips:
    """The latest version of each trip, with its ``outcome``: kept, replaced or inserted.

    The latest delivery takes precedence, any delivery overrides the initial load, and the smallest
    column values break ties. This is a total order, so merges are idempotent and order-independent.
    Rows with a null bike id or start time cannot be matched and are routed to ``unidentified``.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self._trips = warehouse.keyed_table(CORRECTED_TRIPS, TRIP_KEY)
        self._unidentified = warehouse.append_table(UNIDENTIFIED_TRIPS)

    def read(self) -> DataFrame:
        """Read the table as of the last completed load or merge."""
        return self._trips.read()

    def unidentified(self) -> DataFrame:
        """Return the rows with an incomplete trip key, deduplicated across merges."""
        return self._unidentified.read().distinct()

    def load(self, raw_df: DataFrame) -> None:
        """Run the initial load from staged rows. The table must be empty."""
        if self.read().inputFiles():
            raise FileExistsError(
                f"{CORRECTED_TRIPS.name} is loaded already; merge into it"
            )
        initial_df = raw_df.selectExpr(
            "*", "CAST(NULL AS timestamp_ntz) AS delivered_at"
        )
        trips_df = _type_delivered_trips(initial_df)
        self._store(
            _select_best_versions(trips_df.filter(_HAS_TRIP_KEY)).withColumn(
                "outcome", lit("kept")
            ),
            trips_df,
        )

    def merge(self, redelivered_df: DataFrame) -> None:
        """Upsert redelivered rows. Only the affected trips are shuffled and written."""
        trips_df = _type_delivered_trips(redelivered_df)
        updates_df = checkpoint_dataframe(
            _select_best_versions(trips_df.filter(_HAS_TRIP_KEY))
        )
        keys_df = broadcast_if_small(updates_df.selectExpr(*TRIP_KEY))
        existing_df = self.read().join(keys_df, list(TRIP_KEY), "left_semi")
        in_initial_load = (
            f"any(outcome != 'inserted') OVER (PARTITION BY {', '.join(TRIP_KEY)})"
        )
        outcome = expr(f"if({in_initial_load}, 'replaced', 'inserted')")
        self._store(
            _select_best_versions(
                union_by_name([existing_df, updates_df]).withColumn("outcome", outcome)
            ),
            trips_df,
        )

    def _store(self, latest_df: DataFrame, trips_df: DataFrame) -> None:
        run_concurrently(
            self._spark,
            lambda: self._trips.upsert(latest_df),
            lambda: self._unidentified.insert_typed(
                trips_df.filter(f"NOT ({_HAS_TRIP_KEY})")
            ),
        )


def _type_delivered_trips(delivered_df: DataFrame) -> DataFrame:
    return type_trips(delivered_df, keep=["delivered_at"], filtered_on=TRIP_KEY)


def _select_best_versions(trips_df: DataFrame) -> DataFrame:
    flagged_df = trips_df.selectExpr("*", "delivered_at IS NULL AS is_original")
    return first_per_group(flagged_df, TRIP_KEY, _PRECEDENCE_ORDER).drop("is_original")

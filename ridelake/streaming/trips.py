"""Streaming jobs that append trips to a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import DataStreamWriter

from ridelake.operators.trips import add_period, type_trips
from ridelake.plans.ingest import REJECTED_DDL
from ridelake.runtime.concurrency import run_concurrently
from ridelake.runtime.scratch import scratch_folder
from ridelake.schemas import TRIP_COLUMNS, TRIP_DDL, TableSpec
from ridelake.sources.csv_folder import parse_trip_file_lines
from ridelake.sources.tables import Warehouse
from ridelake.streaming.job import StreamJob

REJECTED_ARRIVALS = TableSpec("rejected_arrivals", REJECTED_DDL, sparse=True)


class TripIngestionStream(StreamJob):
    """Parse and append lines from ``watch_csv_folder``; malformed records go to ``rejected``."""

    spec = TableSpec("arrived_trips", f"{TRIP_DDL}, period string, file_name string")

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._trips = warehouse.append_table(self.spec)
        self.rejected = warehouse.append_table(REJECTED_ARRIVALS)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._append)

    def read(self) -> DataFrame:
        return self._trips.read()

    def _append(self, lines_df: DataFrame, batch_no: int) -> None:
        with scratch_folder(lines_df.sparkSession) as scratch_dir:
            records = parse_trip_file_lines(lines_df, scratch_dir)
            trips_df = add_period(type_trips(records.accepted, keep=["file_name"]))
            run_concurrently(
                lines_df.sparkSession,
                lambda: self._trips.batch(batch_no).replace(trips_df),
                lambda: self.rejected.batch(batch_no).replace(records.rejected),
            )


class TripDeduplicationStream(StreamJob):
    """Deduplicate a stream of staged rows, appending each distinct typed trip when first seen.

    ``dropDuplicates`` would shuffle all duplicates of a trip to one task, whereas an aggregation
    combines them map-side first. A trip is new if all its occurrences have the same batch
    timestamp, which Spark checkpoints with the batch and reuses on replay.
    """

    spec = TableSpec("first_seen_trips", TRIP_DDL)

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._trips = warehouse.append_table(self.spec)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        distinct_df = (
            type_trips(stream_df)
            .withColumn("batch_time", current_timestamp())
            .groupBy(*TRIP_COLUMNS)
            .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        )
        return (
            distinct_df.filter("is_new")
            .writeStream.outputMode("update")
            .foreachBatch(self._append)
        )

    def read(self) -> DataFrame:
        return self._trips.read()

    def _append(self, trips_df: DataFrame, batch_no: int) -> None:
        self._trips.batch(batch_no).replace(trips_df)

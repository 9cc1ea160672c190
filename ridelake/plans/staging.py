"""Incrementally stage new and redelivered files without rewriting existing data."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ridelake.operators.deliveries import latest_deliveries
from ridelake.operators.tuning import broadcast_if_small
from ridelake.plans.ingest import REJECTED_DDL
from ridelake.runtime.concurrency import run_concurrently
from ridelake.runtime.scratch import checkpoint_dataframe, scratch_folder
from ridelake.schemas import STAGED_COLUMNS, STAGED_DDL, TableSpec
from ridelake.sources.csv_folder import CsvFolder, read_csv_folder
from ridelake.sources.tables import Warehouse

STAGED_LOADS = TableSpec("staged_loads", f"{STAGED_DDL}, load_no int")
REJECTED_LOADS = TableSpec("rejected_loads", REJECTED_DDL, sparse=True)
LOADED_FILES = TableSpec(
    "loaded_files", "file_name string, delivered_at timestamp_ntz, load_no int"
)

_NULL_DELIVERED_AT = "CAST(NULL AS timestamp_ntz) AS delivered_at"


class IncrementalStaging:
    """An append-only staging table of numbered loads, with a ledger of the files in each load.

    A load writes its rows first, then commits by writing its ledger entries. If it fails before
    the commit, readers see no change and the next load reuses its number. A file that was loaded
    more than once is read from its latest load only, so each file is replaced atomically.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self._rows = warehouse.append_table(STAGED_LOADS)
        self._rejected = warehouse.append_table(REJECTED_LOADS)
        self._ledger = warehouse.append_table(LOADED_FILES)

    def read(self) -> DataFrame:
        """Return the current rows of every file, with their ``delivered_at`` and ``load_no``."""
        load_numbers = self._ledger.batch_numbers()
        files_df = broadcast_if_small(
            checkpoint_dataframe(self._latest_entries(load_numbers))
        )
        current_df = self._rows.read(load_numbers).join(
            files_df, ["file_name", "load_no"]
        )
        return current_df.selectExpr(*STAGED_COLUMNS, "delivered_at", "load_no")

    def loaded_files(self) -> DataFrame:
        """Return the ``load_no`` and ``delivered_at`` of each file's latest load."""
        return self._latest_entries(self._ledger.batch_numbers())

    def rejected_records(self) -> DataFrame:
        """Return the records that committed loads rejected for having the wrong field count."""
        return self._rejected.read(self._ledger.batch_numbers())

    def load_rows(self, raw_df: DataFrame) -> int:
        """Load rows that are already staged elsewhere, and return the load number."""
        return self._load(
            raw_df, raw_df.selectExpr("file_name", _NULL_DELIVERED_AT).distinct()
        )

    def append_new_files(self, folder: CsvFolder) -> int:
        """Load the files whose names are not yet in the ledger, and return the load number."""
        listing = pa.table({"file_name": pa.array(folder.file_names, pa.string())})
        new_files_df = self._spark.createDataFrame(listing).join(
            self._ledger.read(), "file_name", "anti"
        )
        new_files = folder.only({row.file_name for row in new_files_df.collect()})
        with scratch_folder(self._spark) as scratch_dir:
            records = read_csv_folder(new_files, scratch_dir)
            return self._load(
                records.accepted,
                new_files_df.selectExpr("*", _NULL_DELIVERED_AT),
                records.rejected,
            )

    def replace_redelivered_files(self, redeliveries: DataFrame) -> int:
        """Load each file's latest delivery, unless the same or a newer one is already loaded."""
        loaded_files_df = self.loaded_files().selectExpr(
            "file_name", "delivered_at AS held_at"
        )
        newer_files_df = checkpoint_dataframe(
            latest_deliveries(redeliveries)
            .join(loaded_files_df, "file_name", "left")
            .filter("held_at IS NULL OR delivered_at > held_at")
            .drop("held_at")
        )
        rows_df = redeliveries.join(
            broadcast_if_small(newer_files_df), newer_files_df.columns, "left_semi"
        )
        return self._load(rows_df, newer_files_df)

    def _load(
        self,
        rows_df: DataFrame,
        files_df: DataFrame,
        rejected_df: DataFrame | None = None,
    ) -> int:
        load_no = max(self._ledger.batch_numbers(), default=0) + 1
        select_exprs = ("*", f"{load_no} AS load_no")
        # Write the quarantine batch even if empty, to overwrite a failed load with this number.
        rejected_df = self._rejected.read([]) if rejected_df is None else rejected_df
        run_concurrently(
            self._spark,
            lambda: self._rows.batch(load_no).replace(
                rows_df.selectExpr(*select_exprs)
            ),
            lambda: self._rejected.batch(load_no).replace(rejected_df),
        )
        self._ledger.batch(load_no).replace(files_df.selectExpr(*select_exprs))
        return load_no

    def _latest_entries(self, load_numbers: list[int]) -> DataFrame:
        entries_by_file = self._ledger.read(load_numbers).groupBy("file_name")
        return entries_by_file.agg(
            expr("max(load_no) AS load_no"),
            expr("max_by(delivered_at, load_no) AS delivered_at"),
        )

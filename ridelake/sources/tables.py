"""Versioned Parquet tables with atomic writes.

Every write goes to a new version folder and is published by adding a marker file to it.
A failed or interrupted write therefore leaves the table unchanged, on both HDFS and object stores.
Versions from earlier runs are superseded but never deleted; retention is left to the platform.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from ridelake.operators.ordering import first_per_group
from ridelake.runtime.location import Location, OwnedFolder
from ridelake.runtime.scratch import new_scratch_location
from ridelake.runtime.session import steady_writes
from ridelake.schemas import TableSpec

DataQualityCheck = Callable[[DataFrame], None]

_PUBLISHED = "_PUBLISHED"
_DROPPED = "_DROPPED"


class VersionStore:
    """Manages the version folders of a dataset. The latest published version is current."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self._own: list[OwnedFolder] = []

    def current(self) -> Location | None:
        """Return the current version, or ``None`` if the dataset is unpublished or dropped."""
        markers = self.folder.glob(f"version-*/{{{_PUBLISHED},{_DROPPED}}}")
        return (
            markers[-1].parent if markers and markers[-1].name == _PUBLISHED else None
        )

    def begin(self) -> Location:
        """Return the path for the next version, which readers cannot see until it is published."""
        self._own.append(OwnedFolder(self._next()))
        return self._own[-1].location

    def publish(self, version: Location) -> None:
        """Mark a fully written version as current."""
        (version / _PUBLISHED).touch()

    def drop(self) -> None:
        """Mark the dataset as dropped and delete the versions created by this instance."""
        if self.current() is not None:
            (self._next() / _DROPPED).touch()
        self.remove_own()

    def remove_superseded(self) -> None:
        """Delete all but the latest version created by this instance. Their readers will fail."""
        while len(self._own) > 1:
            self._own.pop(0).remove()

    def remove_own(self) -> None:
        """Delete only the versions created by this instance."""
        while self._own:
            self._own.pop().remove()

    def _next(self) -> Location:
        version_no = (
            max(map(folder_number, self.folder.glob("version-*")), default=0) + 1
        )
        return self.folder / f"version-{version_no:08d}"


class Table:
    """A table with a declared schema that is fully overwritten on each write."""

    def __init__(self, versions: VersionStore, spec: TableSpec) -> None:
        self.spec = spec
        self.versions = versions

    def exists(self) -> bool:
        """Return whether the table has a current version to read."""
        return self.versions.current() is not None

    def read(self) -> DataFrame:
        """Read the current version."""
        version = self.versions.current()
        if version is None:
            raise FileNotFoundError(f"No table is stored at {self.versions.folder}")
        return _read_table_folders(version.spark, self.spec, [version])

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns by name and cast them to the declared types."""
        return df.to(StructType.fromDDL(self.spec.columns))

    def replace(
        self, df: DataFrame, check: DataQualityCheck | None = None
    ) -> DataFrame:
        """Overwrite the table with the declared columns of ``df`` and return the stored rows.

        ``check`` validates the written rows before they are published. If it raises, the previous
        version stays current.
        """
        version = self.versions.begin()
        df = (
            self.conform(df).hint("rebalance") if self.spec.sparse else self.conform(df)
        )
        with steady_writes(version.spark):
            df.write.partitionBy(*self.spec.partition_by).parquet(version.uri)
        stored_df = _read_table_folders(version.spark, self.spec, [version])
        if check is not None:
            check(stored_df)
        self.versions.publish(version)
        return stored_df

    def rebuild(
        self, df: DataFrame, check: DataQualityCheck | None = None
    ) -> DataFrame:
        """Call ``replace``, then delete earlier versions written by the same warehouse instance."""
        stored_df = self.replace(df, check)
        self.versions.remove_superseded()
        return stored_df

    def adopt(self, source_dir: Location) -> DataFrame:
        """Move a Parquet folder in as the next version. A missing folder gives an empty table."""
        version = self.versions.begin()
        source_dir.make_folder().move_to(version)
        self.versions.publish(version)
        return _read_table_folders(version.spark, self.spec, [version])

    def drop(self) -> None:
        """Drop the table if it exists, and delete files written by the same warehouse instance."""
        self.versions.drop()


class AppendTable:
    """An append-only table of numbered batches. Reusing a number overwrites only that batch."""

    def __init__(self, folder: Location, spec: TableSpec) -> None:
        self.folder = folder
        self.spec = spec

    def batch(self, batch_no: int) -> Table:
        """Return a single batch as a ``Table``."""
        return Table(VersionStore(self.folder / f"batch-{batch_no:08d}"), self.spec)

    def batch_numbers(self) -> list[int]:
        """Return the published batch numbers in ascending order."""
        return list(self._published())

    def insert_typed(self, df: DataFrame) -> None:
        """Append rows as the next batch, casting them to the declared schema by position."""
        fields = StructType.fromDDL(self.spec.columns).fields
        renamed_df = df.toDF(*[field.name for field in fields])
        casts = {
            field.name: renamed_df[field.name].cast(field.dataType) for field in fields
        }
        self.batch(max(self.batch_numbers(), default=-1) + 1).replace(
            renamed_df.withColumns(casts)
        )

    def read(self, batch_numbers: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all by default. A table with no batches reads as empty."""
        published = self._published()
        selected = published if batch_numbers is None else batch_numbers
        return _read_table_folders(
            self.folder.spark, self.spec, [published[number] for number in selected]
        )

    def _published(self) -> dict[int, Location]:
        versions = list_current_versions(self.folder, "batch-*")
        return {folder_number(version.parent): version for version in versions}


class KeyedTable:
    """A merge-on-read table with one row per key, updated by numbered upsert batches.

    An upsert writes only its own rows, and a read takes the latest row for each key. Every
    ``compact_every``-th upsert writes a full snapshot instead, which bounds the batches a read must
    merge. A long-running writer deletes its own batches once they are two compactions old. Retrying
    the last upsert after a failure is idempotent.
    """

    def __init__(
        self,
        folder: Location,
        spec: TableSpec,
        key: Sequence[str],
        compact_every: int = 16,
    ) -> None:
        batch_spec = TableSpec(spec.name, f"{spec.columns}, batch_no bigint")
        self._batches = AppendTable(folder, batch_spec)
        self._key = key
        self._compact_every = compact_every
        self._own: deque[tuple[int, Table]] = deque()

    def upsert(self, df: DataFrame, batch_no: int | None = None) -> DataFrame:
        """Upsert rows as the given or next batch, and return those rows as stored.

        Keys must be unique within ``df``.
        """
        if batch_no is None:
            batch_no = max(self._batches.batch_numbers(), default=-1) + 1
        df = df.withColumn("batch_no", lit(batch_no))
        if batch_no > 0 and batch_no % self._compact_every == 0:
            df = self._newest(self._batches.read(self._live_batches()).unionByName(df))
        batch = self._batches.batch(batch_no)
        stored_df = batch.replace(df)
        self._own.append((batch_no, batch))
        while self._own[0][0] <= batch_no - 2 * self._compact_every:
            self._own.popleft()[1].versions.remove_own()
        return stored_df.filter(f"batch_no = {batch_no}").drop("batch_no")

    def read(self) -> DataFrame:
        """Return the latest row for each key, using null-safe key comparison.

        The last snapshot is not shuffled as long as the upserts since then are small.
        """
        live_batches = self._live_batches()
        df = self._batches.read(live_batches[:1])
        if live_batches[1:]:
            changes_df = self._batches.read(live_batches[1:])
            changed_keys_df = changes_df.selectExpr(
                *(f"{name} AS changed_{name}" for name in self._key)
            )
            join_condition = expr(
                " AND ".join(f"{name} <=> changed_{name}" for name in self._key)
            )
            df = df.join(changed_keys_df, join_condition, "anti").unionByName(
                self._newest(changes_df)
            )
        return df.drop("batch_no")

    def _live_batches(self) -> list[int]:
        numbers = self._batches.batch_numbers()
        snapshot_no = max(
            (number for number in numbers if number % self._compact_every == 0),
            default=0,
        )
        return [number for number in numbers if number >= snapshot_no]

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, self._key, ["batch_no desc"])


class Warehouse:
    """An output location with one folder per table and exported files under ``exports``.

    Each instance tracks the table versions it wrote and can delete only those.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Location(spark, path)
        self.exports = self.folder / "exports"
        self._versions: dict[str, VersionStore] = {}

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(spark, new_scratch_location(spark, "warehouse").uri)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, whether or not it has been written yet."""
        return Table(
            self._versions.setdefault(spec.name, VersionStore(self.folder / spec.name)),
            spec,
        )

    def append_table(self, spec: TableSpec) -> AppendTable:
        """Return the append-only table for ``spec``."""
        return AppendTable(self.folder / spec.name, spec)

    def keyed_table(self, spec: TableSpec, key: Sequence[str]) -> KeyedTable:
        """Return the table for ``spec`` that is upserted on ``key``."""
        return KeyedTable(self.folder / spec.name, spec, key)

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a table with its own schema and return the stored rows."""
        schema_ddl = ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)
        return self.table(TableSpec(name, schema_ddl)).replace(df)


def list_current_versions(folder: Location, pattern: str) -> list[Location]:
    """List the latest published version of each dataset under ``folder`` matching ``pattern``."""
    versions = [
        marker.parent for marker in folder.glob(f"{pattern}/version-*/{_PUBLISHED}")
    ]
    return list({version.parent.uri: version for version in versions}.values())


def folder_number(folder: Location) -> int:
    """Parse the numeric suffix of a folder name such as ``batch-00000012``."""
    return int(folder.name.rpartition("-")[2])


def _read_table_folders(
    spark: SparkSession, spec: TableSpec, folders: Sequence[Location]
) -> DataFrame:
    if not folders:
        return spark.sql(
            f"SELECT inline(CAST(NULL AS array<struct<{spec.columns}>>)) LIMIT 0"
        )
    df = spark.read.schema(spec.columns).parquet(
        *[folder.pattern for folder in folders]
    )
    # Spark moves partition columns to the end, so restore the declared column order.
    return df.to(StructType.fromDDL(spec.columns)) if spec.partition_by else df

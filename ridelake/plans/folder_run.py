"""End-to-end pipeline that builds the trip model and six exported reports from trip CSV files."""

import itertools
import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ridelake.errors import DataQualityError
from ridelake.operators.checks import require_empty
from ridelake.operators.cleaning import DEFAULT_RULES, CleaningRules
from ridelake.operators.stacking import union_by_name
from ridelake.plans import ingest
from ridelake.plans.model import (
    TripModel,
    build_model,
    store_distances,
    store_stations,
    store_trips,
)
from ridelake.plans.reporting import (
    DEFAULT_EDITION,
    REPORTS,
    Edition,
    PublishedReport,
    Report,
    publish_reports,
)
from ridelake.plans.staging import IncrementalStaging
from ridelake.runtime.concurrency import run_concurrently
from ridelake.runtime.location import Location
from ridelake.schemas import CLEAN_TRIPS, INLIER_STATIONS, STAGING, STATION_DISTANCES
from ridelake.sources.csv_folder import CsvFolder
from ridelake.sources.tables import Warehouse, folder_number

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOptions:
    """Configuration for a pipeline run.

    Attributes:
        rules: The cleaning thresholds.
        resume: Resume the last run if it had the same input and options and did not finish.
            Changes to files it had already read are picked up by the next run.
        strict: Fail on any malformed record, instead of only quarantining it.
        allow_empty: Publish empty reports for an empty input folder. This usually indicates a
            failed delivery, so by default the run fails and the previous reports are preserved.
        editions: The sets of report years and dates to export, all from the same model.
    """

    rules: CleaningRules = DEFAULT_RULES
    resume: bool = True
    strict: bool = False
    allow_empty: bool = False
    editions: tuple[Edition, ...] = (DEFAULT_EDITION,)

    def __post_init__(self) -> None:
        if len({edition.name for edition in self.editions}) < len(self.editions):
            raise ValueError("Editions need different names")


DEFAULT_OPTIONS = RunOptions()


def csv_folder_to_reports(
    spark: SparkSession,
    input_folder: str,
    output: str,
    options: RunOptions = DEFAULT_OPTIONS,
) -> list[PublishedReport]:
    """Run the pipeline, or resume an interrupted run, overwriting earlier results in ``output``."""
    return FolderRun(
        Location(spark, input_folder), Warehouse(spark, output), options
    ).finish()


def consolidated_csv_to_reports(
    spark: SparkSession,
    consolidated: str,
    output: str,
    options: RunOptions = DEFAULT_OPTIONS,
) -> list[PublishedReport]:
    """Like ``csv_folder_to_reports``, from a headerless consolidated CSV that is not modified."""
    source = Location(spark, consolidated)
    return ConsolidatedRun(source, Warehouse(spark, output), options).finish()


def rebuild_from_staging(
    warehouse: Warehouse, options: RunOptions = DEFAULT_OPTIONS
) -> list[PublishedReport]:
    """Rebuild the model and reports from all rows in ``IncrementalStaging``.

    Input files are not re-read, and the staged rows are retained for later loads.
    """
    staging = IncrementalStaging(warehouse)
    if not options.allow_empty and staging.loaded_files().isEmpty():
        raise DataQualityError(f"Nothing is staged in {warehouse.folder}")
    if options.strict:
        require_empty(
            staging.rejected_records(), "Records have the wrong number of fields"
        )
    model = build_model(staging.read(), warehouse, options.rules)
    edition_reports = (
        publish_reports(model, warehouse, edition) for edition in options.editions
    )
    return list(itertools.chain.from_iterable(edition_reports))


class RunLog:
    """Persistent run state: one small marker file per completed stage, holding its result."""

    def __init__(self, runs_dir: Location, settings: str, resume: bool) -> None:
        last_run_id = max(map(folder_number, runs_dir.glob("run-*")), default=0)
        self._folder = runs_dir / f"run-{last_run_id:08d}"
        if not (resume and self._is_unfinished_with(settings)):
            self._folder = runs_dir / f"run-{last_run_id + 1:08d}"
            (self._folder / "settings").write_text(settings)

    def once(self, stage: str, stage_fn: Callable[[], Any]) -> Any:
        """Run a stage unless this run has already completed it, and return its result.

        The result must be JSON-serializable. The marker file is written last, so an interrupted
        stage is rerun from the start.
        """
        marker_file = self._folder / f"{stage}.json"
        if marker_file.exists():
            logger.info("Reusing stage %s", stage)
            return json.loads(marker_file.read_text())
        logger.info("Running stage %s", stage)
        result = stage_fn()
        marker_file.write_text(json.dumps(result))
        return result

    def close(self) -> None:
        """Mark the run as finished so that the next one does not resume it."""
        (self._folder / "finished").touch()

    def _is_unfinished_with(self, settings: str) -> bool:
        settings_file = self._folder / "settings"
        if not settings_file.exists() or (self._folder / "finished").exists():
            return False
        return settings_file.read_text() == settings


class PipelineRun(ABC):
    """A single pipeline run. Stages exchange data through tables, so it can resume at any stage."""

    def __init__(
        self,
        source: Location,
        warehouse: Warehouse,
        options: RunOptions = DEFAULT_OPTIONS,
    ) -> None:
        self.source = source
        self.warehouse = warehouse
        self.options = options
        self.staging = warehouse.table(STAGING)
        settings = (
            f"{source} {options.rules} strict={options.strict} {options.editions}"
        )
        self._log = RunLog(warehouse.folder / "runs", settings, options.resume)

    def finish(self) -> list[PublishedReport]:
        """Run the remaining stages, executing independent ones concurrently."""
        spark = self.warehouse.spark
        run_once = self._log.once

        def store_station_tables() -> None:
            run_once(INLIER_STATIONS.name, self.store_stations)
            run_once(STATION_DISTANCES.name, self.store_distances)

        run_once(STAGING.name, self.load_staging)
        run_concurrently(
            spark,
            store_station_tables,
            partial(run_once, CLEAN_TRIPS.name, self.store_trips),
        )
        self.staging.drop()
        model = TripModel.read(self.warehouse)
        publish_args = itertools.product(self.options.editions, REPORTS)
        published = run_concurrently(
            spark, *[partial(self._publish, model, *args) for args in publish_args]
        )
        self._log.close()
        return published

    @abstractmethod
    def consolidated(self) -> list[Location]:
        """Return the consolidated CSV's locations, first running any stages that produce it."""

    def load_staging(self) -> None:
        """Load the consolidated CSV into the staging table."""
        quarantine = self.warehouse.table(ingest.REJECTED_LINES)
        ingest.load_staging(self.consolidated(), self.staging, quarantine)
        if self.options.strict:
            require_empty(quarantine.read(), "Records have the wrong number of fields")

    def store_stations(self) -> None:
        """Write the final station table."""
        store_stations(self.staging.read(), self.warehouse)

    def store_distances(self) -> None:
        """Write the distance table."""
        store_distances(self.warehouse.table(INLIER_STATIONS).read(), self.warehouse)

    def store_trips(self) -> None:
        """Write the cleaned trips table."""
        store_trips(self.staging.read(), self.warehouse, self.options.rules)

    def _publish(
        self, model: TripModel, edition: Edition, report: Report
    ) -> PublishedReport:
        table = self.warehouse.table(edition.own(report.spec))
        file_name = self._log.once(
            table.spec.name,
            lambda: report.refresh(model, self.warehouse, edition).file.name,
        )
        export_file = self.warehouse.exports / file_name
        return PublishedReport(report.spec, edition, table.read(), export_file)


class ConsolidatedRun(PipelineRun):
    """A run whose source is a consolidated CSV file or folder."""

    def consolidated(self) -> list[Location]:
        if not self.source.exists():
            raise FileNotFoundError(f"There is no file or folder {self.source}")
        return [self.source]


class FolderRun(PipelineRun):
    """A run whose source is a folder of trip files."""

    @cached_property
    def files(self) -> CsvFolder:
        """The input files, listed lazily when a pending stage needs them."""
        files = CsvFolder.listed(self.source)
        if not (files.sizes or self.options.allow_empty):
            raise DataQualityError(f"There are no files in {self.source}")
        return files

    def consolidated(self) -> list[Location]:
        spark = self.warehouse.spark
        run_once = self._log.once
        if self.options.strict:
            run_once("checked", self.require_sound_records)
        _, batch_uris = run_concurrently(
            spark,
            partial(run_once, "headers", self.list_headers),
            partial(run_once, "consolidated", self.consolidate),
        )
        return [Location(spark, uri) for uri in batch_uris]

    def require_sound_records(self) -> None:
        """Fail before overwriting any results if a record has the wrong number of fields."""
        ingest.quarantine_ragged_records(self.files, self.warehouse, strict=True)

    def list_headers(self) -> None:
        """Export the header of every input file."""
        ingest.list_headers(self.files, self.warehouse)

    def consolidate(self) -> list[str]:
        """Merge the input files and return the URIs of the consolidated CSV."""
        return [batch.uri for batch in ingest.consolidate(self.files, self.warehouse)]


def describe_outputs(model: TripModel, published: list[PublishedReport]) -> DataFrame:
    """Return ``output_name``, ``no_rows`` and total ``no_trips`` per model table and report."""
    outputs = {
        INLIER_STATIONS.name: model.stations,
        STATION_DISTANCES.name: model.distances,
        CLEAN_TRIPS.name: model.trips,
        **{report.spec.name: report.read_file() for report in published},
    }
    return union_by_name(
        df.selectExpr(
            f"'{name}' AS output_name",
            "count(*) AS no_rows",
            ("sum(no_trips)" if "no_trips" in df.columns else "bigint(NULL)")
            + " AS no_trips",
        )
        for name, df in outputs.items()
    )

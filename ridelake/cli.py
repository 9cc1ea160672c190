"""The command line: ``python -m ridelake <command>``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from ridelake.errors import DataQualityError
from ridelake.functions.labels import OperatingYears
from ridelake.operators.cleaning import DEFAULT_RULES, CleaningRules
from ridelake.operators.quality import header_drift
from ridelake.plans import ingest
from ridelake.plans.folder_run import (
    RunOptions,
    consolidated_csv_to_reports,
    csv_folder_to_reports,
    rebuild_from_staging,
)
from ridelake.plans.reporting import DEFAULT_EDITION, Edition, PublishedReport
from ridelake.plans.staging import IncrementalStaging
from ridelake.queries import all_queries
from ridelake.runtime.location import Location
from ridelake.runtime.session import build_session
from ridelake.sources.csv_folder import CsvFolder, watch_csv_folder
from ridelake.sources.tables import Warehouse
from ridelake.streaming.trips import TripIngestionStream

_REPORT_DATES = ("stations_from", "stations_until", "mileage_after")


def run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Turn a folder of trip files into the model and six reports, resuming a stopped run."""
    job = (
        consolidated_csv_to_reports if arguments.consolidated else csv_folder_to_reports
    )
    _print_report_paths(
        job(spark, arguments.folder, arguments.output, _build_run_options(arguments))
    )


def check(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show a folder's drifting headers and broken records, without loading it."""
    folder = CsvFolder.listed(Location(spark, arguments.folder))
    warehouse = Warehouse(spark, arguments.output)
    header_drift(ingest.list_headers(folder, warehouse)).show(truncate=False)
    ingest.quarantine_ragged_records(folder, warehouse, arguments.strict).show()


def append(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Stage the files of a folder that no earlier load took."""
    staging = IncrementalStaging(Warehouse(spark, arguments.output))
    load_no = staging.append_new_files(
        CsvFolder.listed(Location(spark, arguments.folder))
    )
    no_files = staging.loaded_files().filter(f"load_no = {load_no}").count()
    print(f"Load {load_no} took {no_files} new files")


def rebuild(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build the model and the six reports from everything that 'append' has staged."""
    _print_report_paths(
        rebuild_from_staging(
            Warehouse(spark, arguments.output), _build_run_options(arguments)
        )
    )


def watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Append the typed trips of the files that arrive in a folder."""
    lines = watch_csv_folder(Location(spark, arguments.folder).require_folder())
    job = TripIngestionStream(Warehouse(spark, arguments.output))
    job.start(lines, arguments.every).awaitTermination()


def query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder, and show or store its result."""
    data_dir = Location(spark, arguments.data_dir).require_folder()
    result = all_queries()[arguments.name](spark, data_dir.pattern)
    if arguments.output:
        Warehouse(spark, arguments.output).materialize(result, arguments.name)
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, function in all_queries().items():
            print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ridelake").setLevel(logging.INFO)
    try:
        arguments.action(build_session(), arguments)
    except (DataQualityError, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    folder, output, strict, rules = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    folder.add_argument("folder", help="the folder of trip CSV files")
    output.add_argument("output", help="the warehouse folder for tables and exports")
    strict.add_argument(
        "--strict", action="store_true", help="fail if any record is broken"
    )
    rules.add_argument("--max-z-score", type=float, default=DEFAULT_RULES.max_z_score)
    rules.add_argument("--min-seconds", type=int, default=DEFAULT_RULES.min_seconds)
    rules.add_argument("--max-age", type=int, default=DEFAULT_RULES.max_age)

    parser = argparse.ArgumentParser(prog="ridelake")
    commands = parser.add_subparsers(dest="command", required=True)

    def add(action, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command = commands.add_parser(
            action.__name__, help=action.__doc__, parents=parents
        )
        command.set_defaults(action=action)
        return command

    whole_job = add(run, folder, output, strict, rules, _build_edition_parser())
    whole_job.add_argument(
        "--start-over",
        dest="resume",
        action="store_false",
        help="do not resume a stopped run",
    )
    whole_job.add_argument(
        "--consolidated",
        action="store_true",
        help="the input is a headerless consolidated CSV",
    )
    add(check, folder, output, strict)
    add(append, folder, output)
    add(rebuild, output, strict, rules, _build_edition_parser()).set_defaults(
        resume=False
    )
    add(watch, folder, output).add_argument(
        "--every", help="keep running and look this often, such as '1 minute'"
    )
    queries = add(query)
    queries.add_argument(
        "name", choices=all_queries(), metavar="name", help="see 'list'"
    )
    queries.add_argument("data_dir", help="the folder of input tables")
    queries.add_argument("--output", help="store the result in this warehouse")
    commands.add_parser("list", help="List the ready-made queries.")
    return parser


def _build_edition_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    years = DEFAULT_EDITION.years
    option = parser.add_argument_group("report years and dates").add_argument
    option(
        "--edition",
        default=DEFAULT_EDITION.name,
        help="keep these reports beside the others",
    )
    option("--first-year", type=int, default=years.first_year)
    option("--start-month", type=int, choices=range(1, 13), default=years.start_month)
    option(
        "--years",
        type=int,
        default=years.count,
        help="how many the monthly report covers",
    )
    for name in _REPORT_DATES:
        default = getattr(DEFAULT_EDITION, name)
        option(
            f"--{name.replace('_', '-')}", type=datetime.fromisoformat, default=default
        )
    return parser


def _build_run_options(arguments: argparse.Namespace) -> RunOptions:
    rules = CleaningRules(
        arguments.max_z_score, arguments.min_seconds, arguments.max_age
    )
    years = OperatingYears(arguments.first_year, arguments.start_month, arguments.years)
    dates = {name: getattr(arguments, name) for name in _REPORT_DATES}
    edition = Edition(arguments.edition, years, **dates)
    return RunOptions(rules, arguments.resume, arguments.strict, editions=(edition,))


def _print_report_paths(published: list[PublishedReport]) -> None:
    for report in published:
        print(report.file)
        if report.rows.isEmpty():
            print(
                f"warning: {report.file.name} is empty; check the report dates",
                file=sys.stderr,
            )

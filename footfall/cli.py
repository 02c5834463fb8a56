"""Command-line interface with a subcommand per named query, plus warehouse maintenance commands."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from footfall.catalog.ingest import ingest_responses, read_saved_responses
from footfall.catalog.snapshots import read_snapshot_lines
from footfall.registry import discover_queries
from footfall.session import build_session
from footfall.sources.warehouse import Warehouse

MAX_DISPLAY_ROWS = 50

Job = Callable[..., DataFrame]


def convert_catalog(
    spark: SparkSession, files: str, output_dir: str, run_at: datetime | None = None
) -> DataFrame:
    """Convert saved JSON array files to a timestamped snapshot and count the lines per snapshot."""
    warehouse = Warehouse(spark, output_dir)
    run_at = run_at or datetime.now(timezone.utc)
    ingest_responses(read_saved_responses(spark, files, run_at), warehouse)
    return read_snapshot_lines(warehouse.root).groupBy("snapshot_name").count()


def sql(spark: SparkSession, output_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement with the warehouse tables registered as views."""
    Warehouse(spark, output_dir).register_views()
    return spark.sql(statement)


def export_views(spark: SparkSession, output_dir: str, database: str) -> DataFrame:
    """Expose the warehouse tables as database views that stay current after each load."""
    Warehouse(spark, output_dir).export_views(database)
    return spark.sql(f"SHOW VIEWS IN {database}")


def compact(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compact the files created by appends and list the folders that no table references."""
    warehouse = Warehouse(spark, output_dir)
    unused_folders = []
    for name in warehouse.tables():
        warehouse.compact(name)
        unused_folders += [(name, folder) for folder in warehouse.superseded(name)]
    return spark.createDataFrame(
        unused_folders, "table_name string, unused_folder string"
    )


def _parser_for(annotation: object) -> Callable[[str], object]:
    for date_type in (datetime, date):
        if annotation in (date_type, date_type | None):
            return date_type.fromisoformat
    return str


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add a command-line option for each job parameter after the Spark session."""
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_parser_for(parameter.annotation),
            # Scheduled runs must not fall back to a hard-coded date: as_of defaults to today, and
            # model cutoff dates are required.
            required=parameter.default is parameter.empty
            or parameter.annotation is date,
            default=None if parameter.name == "as_of" else argparse.SUPPRESS,
        )
    subparser.add_argument(
        "--save-to", help="write the result to this new folder as Parquet"
    )
    subparser.set_defaults(job=job)


def build_parser(jobs: Iterable[Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall", description="Analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs:
        summary = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(job.__name__, help=summary, description=summary), job
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Iterable[Job] | None = None) -> None:
    """Parse the arguments and run the selected job. ``jobs`` defaults to the warehouse jobs."""
    jobs = jobs or (
        *discover_queries().values(),
        convert_catalog,
        sql,
        export_views,
        compact,
    )
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    save_to = options.pop("save_to")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)

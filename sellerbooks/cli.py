"""Command-line interface. See ``python -m sellerbooks --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from sellerbooks.jobs import JOBS
from sellerbooks.plans.archive import archive_report_folders, build_download_inventory
from sellerbooks.plans.dimensions import snapshot_dimensions
from sellerbooks.plans.period_close import REPORTS, close_periods
from sellerbooks.session import build_session
from sellerbooks.sinks.periods import replace_periods
from sellerbooks.sinks.spreadsheets import write_csv
from sellerbooks.sinks.table import Table
from sellerbooks.sources.databases import Database
from sellerbooks.sources.report_files import build_header_map
from sellerbooks.sources.tables import DataFolder
from sellerbooks.streaming.ingest import watch_downloads


def _output_results(df: DataFrame, args: argparse.Namespace) -> None:
    if args.order_by:
        df = df.orderBy(*args.order_by)
    if args.csv:
        write_csv(df, args.csv)
    else:
        df.show(args.rows, truncate=False)


def _list_jobs(args: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in sorted(JOBS.items()):
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    """Run one job on a data folder."""
    job = JOBS[args.job]
    options = {"output_dir": args.output, "periods": args.periods}
    job_params = inspect.signature(job).parameters
    if args.periods and "periods" not in job_params:
        raise SystemExit(f"{args.job} always covers all periods")
    spark = build_session(args.master)
    result = job(
        spark,
        args.data,
        **{name: value for name, value in options.items() if name in job_params},
    )
    if args.publish:
        table = Table(
            spark,
            args.publish,
            partition_by=["period"] if "periods" in job_params else [],
        )
        result = replace_periods(table, result, args.periods)
    _output_results(result, args)


def _show_table(args: argparse.Namespace) -> None:
    """Show or export a published table."""
    _output_results(Table(build_session(args.master), args.table).read(), args)


def _list_superseded(args: argparse.Namespace) -> None:
    """List the folders of a published table that are no longer in use."""
    for folder in Table(build_session(args.master), args.table).superseded():
        print(folder)


def _close(args: argparse.Namespace) -> None:
    """Publish the periodic reports; run it again to resume after a stop."""
    control_totals = close_periods(
        build_session(args.master), args.data, args.output, args.reports, args.periods
    )
    _output_results(control_totals.orderBy("period", "report"), args)


def _snapshot_reference_data(args: argparse.Namespace) -> None:
    """Copy the catalogue, class rules and header map from their databases into a data folder."""
    connections = json.loads(Path(args.connections).read_text(encoding="utf-8"))
    catalog = Database(**connections["catalog"])
    reporting = Database(**connections["reporting"])
    snapshot_dimensions(
        build_session(args.master), catalog, reporting, args.data
    ).groupBy("source").count().show()


def _archive_reports(args: argparse.Namespace) -> None:
    """Add downloaded reports to the archive of a data folder."""
    spark = build_session(args.master)
    header_map = build_header_map(DataFolder(spark, args.data).column_map)
    archive_dir = f"{args.data}/report_files"
    audit = archive_report_folders(
        spark, args.downloads, archive_dir, header_map, args.periods, args.families
    )
    audit = audit.filter(audit.period.isin(args.periods)) if args.periods else audit
    audit.groupBy("period", "status").count().orderBy("period", "status").show(
        args.rows
    )


def _show_inventory(args: argparse.Namespace) -> None:
    """Compare the downloads with the archive of a data folder, without opening a file."""
    spark = build_session(args.master)
    archive_dir = f"{args.data}/report_files"
    _output_results(
        build_download_inventory(
            spark, args.downloads, archive_dir, args.periods, args.families
        ),
        args,
    )


def _watch_downloads(args: argparse.Namespace) -> None:
    """Load downloaded reports as they land, each once."""
    spark = build_session(args.master)
    watch_downloads(
        spark,
        args.downloads,
        DataFolder(spark, args.data).column_map,
        args.output,
        args.every,
    )


_ARGUMENTS = {
    "job": {
        "choices": sorted(JOBS),
        "metavar": "job",
        "help": "one of the names that 'list' prints",
    },
    "table": {"help": "the folder of a published table"},
    "downloads": {"help": "the folder that holds <period>/<report file>"},
    "connections": {
        "help": "a JSON file with the settings of the 'catalog' and 'reporting' databases"
    },
    "output": {"help": "the folder to publish in"},
    "--data": {"required": True, "help": "the data folder"},
    "--output": {"help": "the folder for the tables that the job itself writes"},
    "--publish": {
        "metavar": "TABLE",
        "help": "publish the result as a table in this folder; other periods stay",
    },
    "--csv": {
        "metavar": "FOLDER",
        "help": "write the result as CSV files to this new folder",
    },
    "--order-by": {
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "sort what is printed or written as CSV",
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to print"},
    "--reports": {"nargs": "+", "choices": REPORTS, "default": REPORTS},
    "--periods": {
        "nargs": "+",
        "metavar": "PERIOD",
        "help": "read only the files of these periods",
    },
    "--families": {
        "nargs": "+",
        "metavar": "LETTER",
        "help": "take only the files whose names begin with these",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running and look this often, such as '5 minutes'",
    },
}
_OUTPUT_OPTIONS = ["--order-by", "--csv", "--rows"]
_COMMANDS = {
    "list": (_list_jobs, []),
    "run": (
        _run_job,
        ["job", "--data", "--output", "--periods", "--publish", *_OUTPUT_OPTIONS],
    ),
    "show": (_show_table, ["table", *_OUTPUT_OPTIONS]),
    "superseded": (_list_superseded, ["table"]),
    "close": (_close, ["output", "--data", "--reports", "--periods", *_OUTPUT_OPTIONS]),
    "snapshot": (_snapshot_reference_data, ["connections", "--data"]),
    "archive": (
        _archive_reports,
        ["downloads", "--data", "--periods", "--families", "--rows"],
    ),
    "inventory": (
        _show_inventory,
        ["downloads", "--data", "--periods", "--families", *_OUTPUT_OPTIONS],
    ),
    "watch": (_watch_downloads, ["downloads", "output", "--data", "--every"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="sellerbooks", description="Reports for marketplace sellers, on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handle=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sellerbooks").setLevel(logging.INFO)
    args.handle(args)

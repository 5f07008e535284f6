"""Command-line interface to create and load a warehouse, and run streaming jobs and reports."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from econpulse.reports import discover_reports
from econpulse.schemas import NEWS, READINGS
from econpulse.scoring.classifiers import make_pretrained_factory
from econpulse.scoring.runs import ingest_news
from econpulse.session import build_session
from econpulse.settings import STUDY_PERIOD, Period
from econpulse.sources.csv_exports import CSV_OPTIONS, read_scores
from econpulse.sources.news_files import read_raw_news
from econpulse.sources.series_files import read_series
from econpulse.sources.tables import Tables
from econpulse.streaming.news import monthly_sentiment_job
from econpulse.streaming.series import latest_readings_job, monthly_values_job
from econpulse.warehouse.bootstrap import create_warehouse
from econpulse.warehouse.catalog import publish_catalog
from econpulse.warehouse.refresh import refresh_warehouse
from econpulse.warehouse.store import Warehouse

# Source table spec and job factory for each streaming job that needs no additional input.
STREAMS = {
    "monthly-series": (READINGS, monthly_values_job),
    "series-latest": (READINGS, latest_readings_job),
    "monthly-sentiment": (NEWS, monthly_sentiment_job),
}


def _list_reports(_: argparse.Namespace) -> None:
    """List the reports."""
    for name, report in discover_reports().items():
        print(f"{name}: {inspect.getdoc(report).splitlines()[0]}")


def _run_report(args: argparse.Namespace) -> None:
    """Run a report, and show its first rows or write all of them."""
    result_df = discover_reports()[args.name](build_session(), args.tables)
    if args.output is None:
        result_df.show()
    else:
        result_df.write.save(
            args.output, args.format, **(CSV_OPTIONS if args.format == "csv" else {})
        )


def _bootstrap(args: argparse.Namespace) -> None:
    """Create a warehouse's tables, seed rows and SQL views."""
    spark = build_session()
    source_tables = Tables(spark, args.tables) if args.tables else None
    create_warehouse(Warehouse(spark, args.warehouse, source_tables), args.prefix)


def _refresh(args: argparse.Namespace) -> None:
    """Load landed series files and a score cache into the warehouse."""
    period = Period(args.start, args.end)
    spark = build_session()
    warehouse = Warehouse(spark, args.warehouse)
    readings = read_series(spark, args.series, args.series_format, args.codes, period)
    refresh_warehouse(warehouse, readings, read_scores(spark, args.scores), period)
    publish_catalog(warehouse, args.prefix)


def _ingest_news(args: argparse.Namespace) -> None:
    """Score raw news files with a pretrained model and load the new headlines."""
    spark = build_session()
    warehouse = Warehouse(spark, args.warehouse)
    raw_df = read_raw_news(spark, args.news).rows
    ingest_news(warehouse, raw_df, make_pretrained_factory(args.model), args.strict)
    publish_catalog(warehouse, args.prefix)


def _run_stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the available data, or continuously if an interval is given."""
    spec, make_job = STREAMS[args.name]
    job = make_job(
        Tables(build_session(), args.tables).stream_table(spec), args.job_folder
    )
    if args.interval:
        job.start(args.interval).awaitTermination()
    else:
        job.catch_up().show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="econpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if needs_warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="location of the warehouse"
            )
            subparser.add_argument(
                "--prefix", default="", help="prefix of its SQL namespaces"
            )
        return subparser

    add_command("list", _list_reports, needs_warehouse=False)

    report = add_command("report", _run_report, needs_warehouse=False)
    report.add_argument("name", choices=discover_reports(), metavar="NAME")
    report.add_argument(
        "--tables", required=True, help="folder of tables, or a warehouse"
    )
    report.add_argument("--output", help="new folder to write the result to")
    report.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )

    add_command("bootstrap", _bootstrap).add_argument(
        "--tables", help="folder of tables to take over"
    )

    refresh = add_command("refresh", _refresh)
    refresh.add_argument("--series", required=True, help="landed series files")
    refresh.add_argument(
        "--series-format", choices=("parquet", "csv", "json"), default="parquet"
    )
    refresh.add_argument(
        "--codes", nargs="+", help="indicator codes to load (default: all)"
    )
    refresh.add_argument("--scores", required=True, help="CSV score cache")
    refresh.add_argument("--start", type=date.fromisoformat, default=STUDY_PERIOD.start)
    refresh.add_argument("--end", type=date.fromisoformat, default=STUDY_PERIOD.end)

    ingest = add_command("ingest-news", _ingest_news)
    ingest.add_argument("--news", required=True, help="folder of raw news CSV files")
    ingest.add_argument(
        "--model", required=True, help="ONNX model folder, on every executor"
    )
    ingest.add_argument("--strict", action="store_true", help="fail on an invalid date")

    stream = add_command("stream", _run_stream, needs_warehouse=False)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--tables", required=True, help="folder in which the table's files land"
    )
    stream.add_argument(
        "--job-folder", required=True, help="where the job keeps its state"
    )
    stream.add_argument(
        "--interval", help="how often to look for new files, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("econpulse").setLevel(logging.INFO)
    args.run(args)

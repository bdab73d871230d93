"""Run the electricity market jobs from the command line."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.market import PRICE_CAP
from wattloom.market_data import Extract, open_market_data
from wattloom.operators.stack import union_with_label
from wattloom.plans.bronze import get_latest_delivery
from wattloom.plans.csv_flow import CsvFlow
from wattloom.plans.daily_load import (
    bootstrap_warehouse,
    compact,
    refresh_layers,
    reprocess,
    run_daily_load,
    withdraw,
)
from wattloom.plans.gold import GENERATION_MIX, PRICE_SUMMARY, TOP_GENERATORS
from wattloom.plans.register import apply_snapshots
from wattloom.plans.warehouse import Warehouse
from wattloom.quality.landed_files import audit_files
from wattloom.quality.warehouse_grain import summarize_grain
from wattloom.schemas import DEMAND, DISPATCH, FEEDS, GENERATORS, INTERVAL_FEEDS
from wattloom.session import build_session
from wattloom.sources.inbox import Inbox
from wattloom.streaming.first_arrivals import FirstArrivals
from wattloom.streaming.ingest import stream_into_warehouse
from wattloom.streaming.job import StreamJob
from wattloom.streaming.landing_zone import stream_landing_zone
from wattloom.streaming.late_rows import LateRowRouter
from wattloom.streaming.price_alerts import PriceCapIncidents, PriceEventAlerts
from wattloom.streaming.upserts import (
    LiveEnriched,
    LiveHourlyGeneration,
    LivePriceSummary,
    LiveSilver,
)

_QUERY_PACKAGES = ("plans", "quality", "analytics", "models", "streaming")
_STORED_REPORTS = {
    "prices": PRICE_SUMMARY,
    "mix": GENERATION_MIX,
    "top": TOP_GENERATORS,
}
_STREAM_JOBS: dict[str, Callable[..., StreamJob]] = {
    "demand-silver": partial(LiveSilver, feed=DEMAND),
    "dispatch-silver": partial(LiveSilver, feed=DISPATCH),
    "enriched": LiveEnriched,
    "price-summary": LivePriceSummary,
    "hourly-generation": LiveHourlyGeneration,
    "first-arrivals": partial(FirstArrivals, feed=DISPATCH),
    "late-rows": partial(LateRowRouter, feed=DISPATCH),
    "price-alerts": PriceEventAlerts,
    "cap-incidents": PriceCapIncidents,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"wattloom.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _flow(spark: SparkSession, args: Namespace) -> None:
    for name, df in (
        CsvFlow.from_folders(spark, args.dispatch, args.demand, args.generators)
        .data_sets()
        .items()
    ):
        print(name)
        df.printSchema()
        df.show(args.rows, truncate=40)


def _price_report(spark: SparkSession, args: Namespace) -> DataFrame:
    return CsvFlow.from_folders(spark, demand=args.demand).price_report(args.price_cap)


def _mix_report(spark: SparkSession, args: Namespace) -> DataFrame:
    return CsvFlow.from_folders(spark, dispatch=args.dispatch).mix_report()


def _top_report(spark: SparkSession, args: Namespace) -> DataFrame:
    flow = CsvFlow.from_folders(
        spark, dispatch=args.dispatch, generators=args.generators
    )
    return flow.top_generators_report(args.count)


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    inboxes = [
        inbox
        for feed in FEEDS
        if (inbox := Inbox.in_landing_zone(spark, feed, args.landing)).exists()
    ]
    if not inboxes:
        raise SystemExit(f"{args.landing} has none of the feeds' folders")
    audits = {
        inbox.feed.name: audit_files(inbox.read_lines(), inbox.feed)
        for inbox in inboxes
    }
    return union_with_label(audits, "feed").orderBy("feed", "file_path")


def _adopt(spark: SparkSession, args: Namespace) -> DataFrame:
    extract = Extract(spark, args.extract)
    warehouse = Warehouse(spark, args.warehouse, args.prefix)
    snapshots = extract.bronze(GENERATORS)
    bootstrap_warehouse(
        warehouse,
        extract.bronze(DISPATCH),
        extract.bronze(DEMAND),
        get_latest_delivery(snapshots),
        extract.history(),
    )
    apply_snapshots(warehouse.history, snapshots)
    refresh_layers(warehouse)
    return warehouse.row_counts()


def _daily_load(spark: SparkSession, args: Namespace) -> None:
    run_daily_load(spark, args.landing, args.warehouse, args.prefix)


def _stream_load(spark: SparkSession, args: Namespace) -> None:
    inboxes = [
        Inbox.in_landing_zone(spark, feed, args.landing) for feed in INTERVAL_FEEDS
    ]
    stream_into_warehouse(
        Warehouse(spark, args.warehouse, args.prefix), inboxes, args.every
    ).awaitTermination()


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    withdraw(Warehouse(spark, args.warehouse, args.prefix), args.dates)


def _compact(spark: SparkSession, args: Namespace) -> None:
    compact(Warehouse(spark, args.warehouse, args.prefix), args.dates)


def _reprocess(spark: SparkSession, args: Namespace) -> None:
    reprocess(Warehouse(spark, args.warehouse, args.prefix), args.date)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    report = Warehouse(spark, args.warehouse, args.prefix).gold[
        _STORED_REPORTS[args.name]
    ]
    return report.between(args.date_from, args.date_to)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    Warehouse(spark, args.warehouse, args.prefix).publish()
    return spark.sql(args.statement)


def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    return summarize_grain(Warehouse(spark, args.warehouse, args.prefix))


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    return discover_queries()[args.name](spark, args.data)


def _stream(spark: SparkSession, args: Namespace) -> None:
    if "enriched" in args.jobs and args.data is None:
        raise SystemExit("the enriched job needs --data, for the generator history")
    jobs = {}
    for name in args.jobs:
        job_kwargs = (
            {"history": open_market_data(spark, args.data).history()}
            if name == "enriched"
            else {}
        )
        jobs[name] = _STREAM_JOBS[name](spark, f"{args.state}/{name}", **job_kwargs)
    if stream_landing_zone(
        spark, args.landing, f"{args.state}/bronze", list(jobs.values()), args.every
    ):
        spark.streams.awaitAnyTermination()
    for name, job in jobs.items():
        print(name)
        job.read().show(args.rows, truncate=False)


_PATH_ARG_HELP = {
    "dispatch": "CSV file or folder tree of unit dispatch",
    "demand": "CSV file or folder tree of regional prices and demand",
    "generators": "CSV file or folder of the generator register",
    "landing": "root of the landing zone",
    "warehouse": "root of the bronze, silver and gold tables",
    "extract": "folder of exported tables",
    "data": "root of a warehouse, or a folder of exported tables",
    "state": "folder for the streams' tables and checkpoints",
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wattloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, run: Callable, summary: str, *path_args: str, has_result: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=run)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        if "warehouse" in path_args:
            subparser.add_argument(
                "--prefix",
                default="",
                help="prefix of the layers' names in the catalog",
            )
        if has_result:
            subparser.add_argument(
                "--rows", type=int, default=1000, help="how many rows to show"
            )
            subparser.add_argument(
                "--output",
                help="write the whole result to this new Parquet folder instead",
            )
        return subparser

    summary = "show the bronze and silver data sets that CSV files amount to"
    flow_cmd = add_command(
        "flow", _flow, summary, "dispatch", "demand", "generators", has_result=False
    )
    flow_cmd.add_argument(
        "--rows", type=int, default=10, help="how many rows of each to show"
    )
    price_cmd = add_command(
        "price-report",
        _price_report,
        "price statistics per region, from CSV files",
        "demand",
    )
    price_cmd.add_argument(
        "--price-cap",
        type=float,
        default=PRICE_CAP,
        help="the price per MWh that counts as capped",
    )
    add_command(
        "mix-report", _mix_report, "fuel shares per region, from CSV files", "dispatch"
    )
    top_cmd = add_command(
        "top-report",
        _top_report,
        "the units with most energy, from CSV files",
        "dispatch",
        "generators",
    )
    top_cmd.add_argument("--count", type=int, default=10, help="how many units to list")
    add_command("audit", _audit, "check landed files before they are loaded", "landing")

    add_command(
        "adopt",
        _adopt,
        "start a warehouse from exported tables",
        "extract",
        "warehouse",
    )
    summary = "load new files and bring all layers up to date"
    add_command(
        "daily-load", _daily_load, summary, "landing", "warehouse", has_result=False
    )
    summary = "stream interval files into all layers as they land"
    stream_load_cmd = add_command(
        "stream-load", _stream_load, summary, "landing", "warehouse", has_result=False
    )
    summary = "take the deliveries of some ingestion dates back out of all layers"
    withdraw_cmd = add_command(
        "withdraw", _withdraw, summary, "warehouse", has_result=False
    )
    summary = "merge the small files that a stream has left on some dispatch dates"
    compact_cmd = add_command(
        "compact", _compact, summary, "warehouse", has_result=False
    )
    for cmd in (withdraw_cmd, compact_cmd):
        cmd.add_argument("dates", nargs="+", type=date.fromisoformat)
    summary = "keep only the latest load of each file of one ingestion date"
    reprocess_cmd = add_command(
        "reprocess", _reprocess, summary, "warehouse", has_result=False
    )
    reprocess_cmd.add_argument("date", type=date.fromisoformat)
    report_cmd = add_command(
        "report", _report, "a warehouse's report for a window of dates", "warehouse"
    )
    report_cmd.add_argument("name", choices=_STORED_REPORTS)
    report_cmd.add_argument("--date-from", type=date.fromisoformat)
    report_cmd.add_argument("--date-to", type=date.fromisoformat)
    add_command(
        "sql", _sql, "run SQL on a warehouse's tables and views", "warehouse"
    ).add_argument("statement")
    add_command(
        "check",
        _check,
        "count repeated keys in each of a warehouse's tables and reports",
        "warehouse",
    )

    stream_cmd = add_command(
        "stream",
        _stream,
        "run jobs on files as they land",
        "landing",
        "state",
        has_result=False,
    )
    stream_cmd.add_argument("jobs", nargs="+", choices=_STREAM_JOBS)
    for cmd in (stream_cmd, stream_load_cmd):
        cmd.add_argument(
            "--every",
            help='keep running at an interval such as "5 minutes", and not until caught up',
        )
    stream_cmd.add_argument(
        "--data",
        help=f"for the enriched job's generator history: {_PATH_ARG_HELP['data']}",
    )
    stream_cmd.add_argument(
        "--rows",
        type=int,
        default=10,
        help="how many rows of each result to show at the end",
    )

    query_cmd = add_command("query", _query, "run a named query", "data")
    query_cmd.add_argument("name", choices=discover_queries(), metavar="name")
    subparsers.add_parser("list", help="list the named queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wattloom").setLevel(logging.INFO)
    result = args.run(build_session(), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)

"""Run the warehouse's jobs and queries. The exit status is 1 if a key test failed."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.catalogue import discover_queries
from gaugehouse.operators.key_tests import failed_tests
from gaugehouse.plans.landing.file_load import ExportLoader
from gaugehouse.plans.quality.queries import warehouse_key_tests
from gaugehouse.plans.warehouse.backfill_loop import BackfillLoop
from gaugehouse.plans.warehouse.cycle import DailyCycle
from gaugehouse.plans.warehouse.loads import Grain, Warehouse
from gaugehouse.plans.warehouse.reports import (
    build_data_dictionary,
    build_warehouse_report,
)
from gaugehouse.plans.warehouse.rollback import roll_back_measurements
from gaugehouse.plans.warehouse.upkeep import run_maintenance
from gaugehouse.plans.warehouse.views import publish_views
from gaugehouse.session import build_session
from gaugehouse.sources import schemas
from gaugehouse.sources.inputs import Inputs
from gaugehouse.sources.messages import MEASUREMENT, STATION
from gaugehouse.streaming.buckets import BucketedJob
from gaugehouse.streaming.bursts import PublishBursts
from gaugehouse.streaming.error_rate import ApiErrorRate
from gaugehouse.streaming.gaps import GapTracker
from gaugehouse.streaming.job import read_stream
from gaugehouse.streaming.landing import KindRouter, LandingAppend, MessageDeduplicator
from gaugehouse.streaming.station_history import StationHistory
from gaugehouse.streaming.temperature import LiveElevationChart, LiveTemperature
from gaugehouse.streaming.upserts import KindUpsert

MAX_DISPLAY_ROWS = 40
STREAM_JOBS = {
    "landing": LandingAppend,
    "dedup": MessageDeduplicator,
    "router": KindRouter,
    "stations": partial(KindUpsert, kind=STATION),
    "station-history": StationHistory,
    "measurements": partial(KindUpsert, kind=MEASUREMENT),
    "temperature": LiveTemperature,
    "elevation-chart": LiveElevationChart,
    "gaps": GapTracker,
    "bursts": PublishBursts,
    "api-errors": ApiErrorRate,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("gaugehouse").setLevel(logging.INFO)
    return options.run(spark or build_session(), options)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> int:
    _write_or_show(discover_queries()[options.name](spark, options.data), options)
    return 0


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> int:
    inputs = Inputs(spark, options.data)
    cycle = DailyCycle(Warehouse(spark, options.root))
    _print_report(cycle.publish(inputs.requests, inputs.responses))
    return 0


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    inputs = Inputs(spark, options.data)
    warehouse = _create_warehouse(spark, options)
    if options.seed:
        warehouse.start_from(inputs)
    report = warehouse.refresh(inputs.landing, options.loaded_at)
    if options.database:
        publish_views(warehouse, [inputs.path("landing")], options.database)
    _print_report(report)
    return 0 if report.passed else 1


def _run_cycle(spark: SparkSession, options: argparse.Namespace) -> int:
    inputs = Inputs(spark, options.data)
    cycle = DailyCycle(_create_warehouse(spark, options))
    if options.seed:
        cycle.start_from(inputs)
    report = cycle.run(
        inputs.requests, inputs.responses, options.loaded_at, options.today
    )
    if options.database:
        publish_views(cycle.warehouse, cycle.landing.locations(), options.database)
    _print_report(report)
    return 0 if report.refresh.passed else 1


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> int:
    inputs = Inputs(spark, options.data)
    backfill = BackfillLoop(Warehouse.open(spark, options.root))
    backfill.run(inputs.requests, inputs.responses, options.run_date)
    return 0


def _run_rollback(spark: SparkSession, options: argparse.Namespace) -> int:
    inputs = Inputs(spark, options.data)
    warehouse = Warehouse.open(spark, options.root)
    landing_df = (
        warehouse.landed_messages() if warehouse.landing.exists() else inputs.landing
    )
    _write_or_show(
        roll_back_measurements(
            warehouse, landing_df, options.start, options.end, force=options.force
        ),
        options,
    )
    return 0


def _run_report(spark: SparkSession, options: argparse.Namespace) -> int:
    report = build_warehouse_report(Warehouse.open(spark, options.root))
    _write_or_show(report.rows(), options)
    return 0 if report.passed else 1


def _run_data_dictionary(spark: SparkSession, options: argparse.Namespace) -> int:
    _write_or_show(build_data_dictionary(Warehouse.open(spark, options.root)), options)
    return 0


def _run_maintenance(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = Warehouse.open(spark, options.root)
    for table_report in run_maintenance(
        warehouse, expire=options.expire, keep_since=options.keep_since
    ):
        _print_report(table_report)
    return 0


def _run_tests(spark: SparkSession, options: argparse.Namespace) -> int:
    results_df = warehouse_key_tests(spark, options.data)
    results_df.show()
    return 1 if failed_tests(results_df) else 0


def _run_load_files(spark: SparkSession, options: argparse.Namespace) -> int:
    ExportLoader(spark, options.root).load(options.files)
    return 0


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> int:
    inputs = Inputs(spark, options.data)
    job_factory = STREAM_JOBS[options.job]
    if job_factory is ApiErrorRate:
        stream_df = read_stream(
            spark, inputs.path("api_responses"), schemas.API_RESPONSES
        )
    else:
        stream_df = read_stream(spark, inputs.path("landing"), schemas.LANDING)
    job_kwargs = (
        {"stations": inputs.stations} if job_factory is LiveElevationChart else {}
    )
    if options.buckets is not None:
        if job_factory not in BucketedJob.__subclasses__():
            raise ValueError(
                f"the job {options.job} does not divide its tables into buckets"
            )
        job_kwargs["buckets"] = options.buckets
    job_factory(spark, options.root, **job_kwargs).start(
        stream_df, options.every
    ).awaitTermination()
    return 0


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.root, Grain(options.grain), options.strict)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=60)


def _print_report(report: object) -> None:
    print(json.dumps(asdict(report), default=str))


def _build_parser() -> argparse.ArgumentParser:
    data_args = argparse.ArgumentParser(add_help=False)
    data_args.add_argument("--data", required=True, help="the folder of input tables")
    root_args = argparse.ArgumentParser(add_help=False)
    root_args.add_argument(
        "--root", required=True, help="the folder of the job's own tables"
    )
    data_or_root_args = argparse.ArgumentParser(add_help=False)
    data_or_root_args.add_argument(
        "--data",
        "--root",
        required=True,
        help="a folder of input tables, or a warehouse",
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="a new folder for the result; else some rows are shown"
    )
    load_args = argparse.ArgumentParser(add_help=False, parents=[data_args, root_args])
    load_args.add_argument(
        "--loaded-at",
        type=datetime.fromisoformat,
        help="the load time in UTC, by default now; give a stopped run's time to finish it",
    )
    load_args.add_argument(
        "--seed", action="store_true", help="begin from the stored input tables"
    )
    load_args.add_argument(
        "--strict", action="store_true", help="stop on a failed conversion"
    )
    load_args.add_argument(
        "--database", help="a catalog database in which to publish SQL views"
    )
    load_args.add_argument(
        "--grain", choices=[grain.value for grain in Grain], default="daily"
    )

    parser = argparse.ArgumentParser(prog="gaugehouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", None, "list the named queries")
    query_parser = add_command(
        "query", _run_query, "run a named query", data_or_root_args, output_args
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    add_command(
        "publish",
        _run_publish,
        "publish the fetched pages as messages",
        data_args,
        root_args,
    )
    add_command(
        "refresh",
        _run_refresh,
        "load the warehouse from landing and test it",
        load_args,
    )
    cycle_parser = add_command(
        "cycle", _run_cycle, "publish, refresh, and plan the next fetch", load_args
    )
    cycle_parser.add_argument(
        "--today", type=date.fromisoformat, help="the work list's last day"
    )
    backfill_parser = add_command(
        "backfill",
        _run_backfill,
        "plan from the gaps and load the answers",
        data_args,
        root_args,
    )
    backfill_parser.add_argument("--run-date", required=True, type=date.fromisoformat)
    rollback_parser = add_command(
        "rollback",
        _run_rollback,
        "undo a span of publish times",
        data_args,
        root_args,
        output_args,
    )
    rollback_parser.add_argument(
        "--start", required=True, type=datetime.fromisoformat, help="included"
    )
    rollback_parser.add_argument(
        "--end", required=True, type=datetime.fromisoformat, help="not included"
    )
    rollback_parser.add_argument(
        "--force", action="store_true", help="even if upkeep compacted the span"
    )
    add_command(
        "test",
        _run_tests,
        "test the keys of the stored tables or of a warehouse",
        data_or_root_args,
    )
    add_command(
        "report",
        _run_report,
        "give a warehouse's key tests and elevation chart",
        root_args,
        output_args,
    )
    add_command(
        "dictionary",
        _run_data_dictionary,
        "describe a warehouse's tables and columns",
        root_args,
        output_args,
    )
    maintenance_parser = add_command(
        "upkeep",
        _run_maintenance,
        "compact, cluster and fold a warehouse's tables",
        root_args,
    )
    maintenance_parser.add_argument(
        "--expire", action="store_true", help="remove this run's unused writes"
    )
    maintenance_parser.add_argument(
        "--keep-since",
        type=datetime.fromisoformat,
        help="the publish time in UTC from which fetches can still be rolled back",
    )
    load_files_parser = add_command(
        "load-files", _run_load_files, "load exported message files", root_args
    )
    load_files_parser.add_argument(
        "--files", required=True, help="the folder of exported files"
    )
    stream_parser = add_command(
        "stream", _run_stream, "run a streaming job", data_args, root_args
    )
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    stream_parser.add_argument(
        "--buckets", type=int, help="buckets of stations; fixed at the first start"
    )
    return parser

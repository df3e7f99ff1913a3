"""Command-line interface, run as ``python -m mealmart <command>`` or through ``spark-submit``.

Connector and database options often contain secrets, so they are read from JSON files. Passing
them as arguments would expose them in process lists and scheduler logs.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from mealmart import registry
from mealmart.operators.lateness import ALLOWED_LATENESS
from mealmart.plans.log.export import LogExport
from mealmart.plans.log.publish import SHARD_COUNT, RecordLog
from mealmart.plans.log.replay import replay
from mealmart.plans.mart.bootstrap import describe_mart, rebuild_mart
from mealmart.plans.mart.catalog import Mart
from mealmart.plans.mart.dimensions import load_dimension
from mealmart.plans.mart.facts import compact_facts, ingest_paths
from mealmart.plans.mart.upkeep import maintain_mart
from mealmart.plans.mart.warehouse_mart import rebuild_warehouse
from mealmart.schemas import DIMENSIONS, ORDERS, RIDERS
from mealmart.session import build_session
from mealmart.sources.csv_files import read_lines
from mealmart.sources.inputs import NAMESPACE_PREFIX
from mealmart.sources.record_stream import (
    EARLIEST,
    FILES,
    LATEST,
    SOURCE_KINDS,
    RecordSource,
    StartPosition,
)
from mealmart.sources.warehouse import WarehouseTable
from mealmart.streaming.continuous import WatermarkIngest
from mealmart.streaming.current_status import StatusBoard, StatusUpsert
from mealmart.streaming.enrichment import OrderEnrichment
from mealmart.streaming.heavy_hitters import RestaurantHeavyHitters
from mealmart.streaming.ingest import OrderIngest
from mealmart.streaming.job import TRIGGER_INTERVAL, StreamJob, stop_gracefully
from mealmart.streaming.journeys import RideTimes, StuckOrderAlerts
from mealmart.streaming.live_reports import (
    LiveDeliveryTimes,
    LiveOrderTrends,
    TrendingRestaurants,
)
from mealmart.streaming.quarantine import RecordScreening
from mealmart.streaming.retries import RetryDeduplicator

# Maps each live job name to its class and the mart tables it requires.
LIVE_JOBS = {
    "delivery-times": (LiveDeliveryTimes, [RIDERS]),
    "enriched-orders": (OrderEnrichment, DIMENSIONS),
    "heavy-restaurants": (RestaurantHeavyHitters, []),
    "order-trends": (LiveOrderTrends, []),
    "quarantine": (RecordScreening, []),
    "retry-filter": (RetryDeduplicator, []),
    "ride-times": (RideTimes, []),
    "status-board": (StatusBoard, []),
    "status-upsert": (StatusUpsert, [ORDERS]),
    "stuck-orders": (StuckOrderAlerts, []),
    "trending-restaurants": (TrendingRestaurants, []),
}

_DIMENSIONS = {dimension.name: dimension for dimension in DIMENSIONS}
_PARAMETER_PARSERS = {
    "str | None": str,
    "int": int,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("mealmart").setLevel(logging.INFO)
    arguments.action(arguments)


def _list_jobs(_: Arguments) -> None:
    """List the jobs available to the run command."""
    for name, job in registry.jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: Arguments) -> None:
    """Run a job on a directory of input tables or on a mart's tables."""
    if not arguments.namespace and (arguments.table or not arguments.data):
        raise SystemExit(
            "run needs --data or --namespace, and --table needs --namespace"
        )
    job = registry.jobs()[arguments.job]
    parameters = dict(
        _parse_job_parameter(job, assignment) for assignment in arguments.set
    )
    result = job(
        _get_session(),
        arguments.data or NAMESPACE_PREFIX + arguments.namespace,
        **parameters,
    )
    if arguments.table:
        result = Mart(_get_session(), arguments.namespace).publish(
            arguments.table, result
        )
    _write_or_show(result, arguments.output)


def _bootstrap(arguments: Arguments) -> None:
    """Drop and rebuild the mart from CSV exports."""
    mart = Mart(_get_session(), arguments.namespace, arguments.location)
    rebuild_mart(mart, arguments.csv, arguments.strict)
    if arguments.warehouse_options:
        rebuild_warehouse(mart, arguments.warehouse_options, arguments.namespace)
    describe_mart(mart).drop("column_names").show()


def _compact(arguments: Arguments) -> None:
    """Compact a mart's fact table by day and list the obsolete batch directories."""
    for path in compact_facts(Mart(_get_session(), arguments.namespace)):
        print(path)


def _run_maintenance(arguments: Arguments) -> None:
    """Compact a mart's fact table, check referential integrity and republish the daily report."""
    maintain_mart(Mart(_get_session(), arguments.namespace)).orderBy(
        "order_day", ascending=False
    ).show()


def _load_dimension(arguments: Arguments) -> None:
    """Overwrite a dimension table from its CSV export."""
    mart = Mart(_get_session(), arguments.namespace, arguments.location)
    lines = read_lines(mart.spark, arguments.csv)
    loaded_df = load_dimension(
        mart, _DIMENSIONS[arguments.dimension], lines, arguments.strict
    )
    print(f"{arguments.dimension}: {loaded_df.count()} rows")


def _ingest(arguments: Arguments) -> None:
    """Stream order records into a fact table until stopped."""
    spark = _get_session()
    if arguments.namespace:
        paths = ingest_paths(Mart(spark, arguments.namespace))
    elif arguments.target and arguments.checkpoint:
        paths = arguments.target, arguments.checkpoint
    else:
        raise SystemExit("ingest needs --namespace, or both --target and --checkpoint")
    warehouse = None
    if arguments.warehouse_options:
        name = (
            arguments.warehouse_table
            or f"{arguments.namespace or ''}.{ORDERS.name}".lstrip(".")
        )
        warehouse = WarehouseTable(spark, name, arguments.warehouse_options)
    settings = {"allowed_lateness": arguments.lateness, "warehouse": warehouse}
    if arguments.watermark:
        _run_streaming_job(WatermarkIngest(spark, *paths, **settings), arguments)
    else:
        _run_streaming_job(
            OrderIngest(spark, *paths, keep_late=True, audit=True, **settings),
            arguments,
        )


def _run_live_report(arguments: Arguments) -> None:
    """Update a live report from the order stream until stopped."""
    job_class, required_tables = LIVE_JOBS[arguments.job]
    if required_tables and not arguments.namespace:
        raise SystemExit(f"{arguments.job} reads the mart and needs --namespace")
    spark = _get_session()
    tables = [Mart(spark, arguments.namespace).read(table) for table in required_tables]
    _run_streaming_job(
        job_class(spark, arguments.target, arguments.checkpoint, *tables), arguments
    )


def _publish(arguments: Arguments) -> None:
    """Append a Parquet table of orders to a record log."""
    spark = _get_session()
    orders = spark.read.schema(ORDERS.schema).parquet(arguments.orders)
    RecordLog(spark, arguments.log).publish(orders, arguments.shards)


def _replay(arguments: Arguments) -> None:
    """Replay a record log starting at a given arrival time."""
    records = RecordLog(_get_session(), arguments.log).read()
    _write_or_show(replay(records, arguments.start, arguments.shard), arguments.output)


def _export(arguments: Arguments) -> None:
    """Export log records incrementally, resuming from the previous run's cursors."""
    export = LogExport(_get_session(), arguments.target, arguments.cursors)
    result = export.run(
        _build_source(arguments), arguments.start, arguments.shard, arguments.page_size
    )
    print(json.dumps(result.cursors, sort_keys=True))


def _build_source(arguments: Arguments) -> RecordSource:
    options = dict(arguments.source_options or {})
    if arguments.source_path:
        options["path"] = arguments.source_path
    return RecordSource(arguments.source_kind, options)


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _run_streaming_job(job: StreamJob, arguments: Arguments) -> None:
    """Run a streaming job; on SIGTERM, finish the current micro-batch and return."""
    interval = None if arguments.until_caught_up else arguments.trigger
    stop_requested = threading.Event()
    previous_handler = signal.signal(signal.SIGTERM, lambda *_: stop_requested.set())
    try:
        query = job.start(_build_source(arguments), interval, arguments.start_at)
        while not query.awaitTermination(1):
            if stop_requested.is_set():
                stop_gracefully(query)
    finally:
        signal.signal(signal.SIGTERM, previous_handler)


def _parse_job_parameter(job: registry.Job, assignment: str) -> tuple[str, object]:
    """Parse ``name=value``, converting the value to the job parameter's annotated type."""
    name, _, raw_value = assignment.partition("=")
    parsers = {
        parameter.name: _PARAMETER_PARSERS[parameter.annotation]
        for parameter in list(inspect.signature(job).parameters.values())[2:]
        if parameter.annotation in _PARAMETER_PARSERS
    }
    if name not in parsers:
        raise SystemExit(
            f"unknown parameter {name!r}; this job takes {sorted(parsers)}"
        )
    return name, parsers[name](raw_value)


def _read_json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_start_position(text: str) -> StartPosition:
    return text if text in (EARLIEST, LATEST) else datetime.fromisoformat(text)


def _add_mart_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--csv", required=True, help="where the exports lie")
    parser.add_argument("--namespace", required=True)
    parser.add_argument("--location", help="folder for the mart's files")
    parser.add_argument("--strict", action="store_true", help="fail on any bad line")


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--source-kind", choices=SOURCE_KINDS, default=FILES)
    parser.add_argument("--source-path", help="folder in which record files appear")
    parser.add_argument("--source-options", type=_read_json_file, metavar="JSON_FILE")


def _add_stream_options(parser: argparse.ArgumentParser, paths_required: bool) -> None:
    _add_source_options(parser)
    parser.add_argument(
        "--target", required=paths_required, help="folder for the job's tables"
    )
    parser.add_argument("--checkpoint", required=paths_required)
    parser.add_argument(
        "--trigger", type=_parse_seconds, default=TRIGGER_INTERVAL, metavar="SECONDS"
    )
    parser.add_argument(
        "--until-caught-up", action="store_true", help="end when nothing is left"
    )
    parser.add_argument(
        "--start-at",
        type=_parse_start_position,
        default=EARLIEST,
        help="earliest, latest or an ISO time",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mealmart")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable[[Arguments], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list_jobs)

    run = add_command("run", _run_job)
    run.add_argument("job", choices=registry.jobs(), metavar="JOB")
    run.add_argument("--data", help="folder with the input tables")
    run.add_argument("--namespace", help="the mart to read, if no folder is given")
    run.add_argument(
        "--table", help="publish the result as this table of the namespace"
    )
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    run.add_argument(
        "--output", help="new folder for the result; without it, show the first rows"
    )

    bootstrap = add_command("bootstrap", _bootstrap)
    _add_mart_options(bootstrap)
    bootstrap.add_argument(
        "--warehouse-options",
        type=_read_json_file,
        metavar="JSON_FILE",
        help="also drop and rebuild the four tables in this database, in the schema NAMESPACE",
    )

    add_command("compact", _compact).add_argument("--namespace", required=True)
    add_command("upkeep", _run_maintenance).add_argument("--namespace", required=True)

    load = add_command("load", _load_dimension)
    load.add_argument("dimension", choices=_DIMENSIONS)
    _add_mart_options(load)

    ingest = add_command("ingest", _ingest)
    _add_stream_options(ingest, paths_required=False)
    ingest.add_argument("--namespace", help="append to this mart's fact table")
    ingest.add_argument(
        "--lateness", type=_parse_seconds, default=ALLOWED_LATENESS, metavar="SECONDS"
    )
    ingest.add_argument(
        "--watermark", action="store_true", help="judge lateness batch by batch"
    )
    ingest.add_argument(
        "--warehouse-options", type=_read_json_file, metavar="JSON_FILE"
    )
    ingest.add_argument("--warehouse-table", help="by default [NAMESPACE.]fact_orders")

    live = add_command("live", _run_live_report)
    live.add_argument("job", choices=LIVE_JOBS)
    _add_stream_options(live, paths_required=True)
    live.add_argument("--namespace", help="the mart, for a job that reads its tables")

    publish = add_command("publish", _publish)
    publish.add_argument("--orders", required=True)
    publish.add_argument("--log", required=True)
    publish.add_argument("--shards", type=int, default=SHARD_COUNT)

    replay_log = add_command("replay", _replay)
    replay_log.add_argument("--log", required=True)
    replay_log.add_argument("--start", type=datetime.fromisoformat, required=True)
    replay_log.add_argument("--shard")
    replay_log.add_argument("--output")

    export = add_command("export", _export)
    _add_source_options(export)
    export.add_argument("--start", type=datetime.fromisoformat, required=True)
    export.add_argument(
        "--target", required=True, help="folder for the exported records"
    )
    export.add_argument(
        "--cursors", required=True, help="folder that keeps the position"
    )
    export.add_argument("--shard")
    export.add_argument(
        "--page-size", type=int, help="records per shard to store at a time"
    )
    return parser

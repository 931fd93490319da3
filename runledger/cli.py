"""Load and analyse an orchestrator's definitions and run history."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from runledger import schemas
from runledger.catalog import get_named_queries
from runledger.defaults import LOADER_USER
from runledger.functions.times import to_naive_utc, utc_now
from runledger.operators.merge import Stamp
from runledger.plans import archive, requests, retention, sync
from runledger.plans.refresh import API_NAMES, Load, refresh
from runledger.sources.landing import PAGES_TABLE, LandingZone
from runledger.sources.sql import publish_view, run_sql, read_warehouse_tables
from runledger.streaming import loads, monitors
from runledger.streaming.jobs import StreamJob
from runledger.warehouse.store import Warehouse
from runledger.warehouse.tables import LOADED_TABLES, RUN_TABLES

_RUN_TABLES = {table.name: table for table in RUN_TABLES}

# Streams that only read feeds, as target table name -> (job builder, *input feeds).
_FEED_STREAMS = {
    loads.RUN_QUEUE.name: (
        loads.maintain_queue,
        schemas.WORKFLOW_FEED,
        schemas.ACTIVITY_FEED,
    ),
    monitors.HOURLY_FAILURES.name: (monitors.hourly_failures, schemas.ACTIVITY_FEED),
    monitors.FAILURE_BURSTS.name: (monitors.failure_bursts, schemas.ACTIVITY_FEED),
    monitors.UNSTARTED_TRIGGER_RUNS.name: (
        monitors.unstarted_firings,
        schemas.TRIGGER_FEED,
        schemas.WORKFLOW_FEED,
    ),
}
STREAMED_TABLES = (*_RUN_TABLES, loads.CURRENT_RESOURCES.name, *_FEED_STREAMS)


def _parse_utc_datetime(text: str) -> datetime:
    return to_naive_utc(datetime.fromisoformat(text))


_OPTIONS = {
    "--data": {"required": True, "help": "the landing folder"},
    "--warehouse": {"required": True, "help": "the folder of the warehouse tables"},
    "--now": {
        "type": _parse_utc_datetime,
        "help": "the time to run as, in UTC unless it has an offset",
    },
    "--user": {"default": LOADER_USER, "help": "the name for the audit columns"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}
_LOAD_OPTIONS = ("--warehouse", "--now", "--user")


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("runledger")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_spark_session(), options.warehouse)


def _open_landing(options: argparse.Namespace) -> LandingZone:
    return LandingZone(_get_spark_session(), options.data)


def _build_audit_stamp(options: argparse.Namespace) -> Stamp:
    return Stamp(options.now or utc_now(), options.user)


def _write_or_show(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run a named query."""
    query = get_named_queries()[options.name]
    if options.now and "now" in inspect.signature(query).parameters:
        query = partial(query, now=options.now)
    _write_or_show(query(_get_spark_session(), options.data), options)


def _take_over(options: argparse.Namespace) -> None:
    """Bootstrap the run tables from a previous loader's tables in the landing folder."""
    for table in RUN_TABLES:
        sync.take_over(
            _open_warehouse(options), table, _open_landing(options).stored(table)
        )


def _refresh(options: argparse.Namespace) -> None:
    """Bring the warehouse tables up to date."""
    lookback = timedelta(days=options.lookback_days)
    requested_loads = [
        Load(name, lookback, options.max_runs) for name in options.api or API_NAMES
    ]
    refresh(
        _open_warehouse(options),
        _open_landing(options),
        _build_audit_stamp(options),
        requested_loads,
    )


def _requests(options: argparse.Namespace) -> None:
    """Process pending load requests from the landing folder and record their outcomes."""
    warehouse = _open_warehouse(options)
    landing = _open_landing(options)
    pending_requests = requests.get_pending_requests(warehouse, landing.requests())
    requests.process_requests(
        warehouse, landing, pending_requests, _build_audit_stamp(options)
    )


def _archive(options: argparse.Namespace) -> None:
    """Move finished runs from the run tables to their archives."""
    retention.archive_closed_rows(_open_warehouse(options), options.before)


def _compact(options: argparse.Namespace) -> None:
    """Compact a run table's small writes into one."""
    _open_warehouse(options).compact(_RUN_TABLES[options.table])


def _backfill(options: argparse.Namespace) -> None:
    """Rebuild a run table from a folder of JSON Lines files."""
    sync.backfill(
        _open_warehouse(options),
        _RUN_TABLES[options.table],
        options.folder,
        _build_audit_stamp(options),
    )


def _export(options: argparse.Namespace) -> None:
    """Export a run table to a new folder as JSON Lines."""
    table = _RUN_TABLES[options.table]
    archive.export(_open_warehouse(options).read(table), table, options.folder)


def _sql(options: argparse.Namespace) -> None:
    """Run SQL over the ten warehouse tables."""
    tables = read_warehouse_tables(_open_warehouse(options))
    _write_or_show(
        run_sql(_get_spark_session(), options.statement, tables, dict(options.bind)),
        options,
    )


def _publish(options: argparse.Namespace) -> None:
    """Publish the current state of the ten warehouse tables as views in a catalog namespace."""
    for table in LOADED_TABLES:
        publish_view(_open_warehouse(options), table, options.namespace)


def _unused(options: argparse.Namespace) -> None:
    """List the folders that can be deleted from the ten warehouse tables and their staging tables."""
    for table in (*LOADED_TABLES, *(table.staging for table in RUN_TABLES)):
        for path in _open_warehouse(options).unused_paths(table):
            print(path)


def _build_stream_job(options: argparse.Namespace) -> StreamJob:
    warehouse = _open_warehouse(options)
    landing = _open_landing(options)
    read_stream = partial(landing.stream, files_per_batch=options.files_per_batch)
    if table := _RUN_TABLES.get(options.table):
        records = read_stream(table.feed.name, table.feed.schema)
        return loads.upsert_runs(
            warehouse, table, records, partial(_build_audit_stamp, options)
        )
    if options.table in _FEED_STREAMS:
        build_job, *feeds = _FEED_STREAMS[options.table]
        return build_job(
            warehouse, *(read_stream(feed.name, feed.schema) for feed in feeds)
        )
    pages = read_stream(PAGES_TABLE, schemas.PAGES_SCHEMA)
    return loads.switch_snapshots(warehouse, pages, lambda: landing.listings().passes)


def _stream(options: argparse.Namespace) -> None:
    """Stream new files from the landing folder to keep a table up to date."""
    _build_stream_job(options).start(options.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("runledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *shared_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in shared_options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    add_command("list", _list)
    query_parser = add_command("query", _query, "--data", "--now", "--output")
    query_parser.add_argument("name", choices=get_named_queries(), metavar="NAME")

    add_command("take-over", _take_over, "--data", "--warehouse")
    add_command("requests", _requests, "--data", *_LOAD_OPTIONS)
    refresh_parser = add_command("refresh", _refresh, "--data", *_LOAD_OPTIONS)
    refresh_parser.add_argument(
        "--api", action="append", choices=API_NAMES, help="load only these"
    )
    refresh_parser.add_argument(
        "--lookback-days", type=float, default=1, help="overlap with the last load"
    )
    refresh_parser.add_argument(
        "--max-runs", type=int, help="runs per slice of the activity queue"
    )

    for file_parser in (
        add_command("backfill", _backfill, *_LOAD_OPTIONS),
        add_command("export", _export, "--warehouse"),
    ):
        file_parser.add_argument("table", choices=_RUN_TABLES)
        file_parser.add_argument("folder")

    sql_parser = add_command("sql", _sql, "--warehouse", "--output")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--bind", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    add_command("publish", _publish, "--warehouse").add_argument("namespace")
    add_command("archive", _archive, "--warehouse").add_argument(
        "--before",
        type=_parse_utc_datetime,
        required=True,
        help="move the rows last loaded before this time",
    )
    add_command("compact", _compact, "--warehouse").add_argument(
        "table", choices=_RUN_TABLES
    )
    add_command("unused", _unused, "--warehouse")

    stream_parser = add_command("stream", _stream, "--data", *_LOAD_OPTIONS)
    stream_parser.add_argument("table", choices=STREAMED_TABLES)
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; without it, catch up and stop"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=1000)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("runledger").setLevel(logging.INFO)
    options.run(options)

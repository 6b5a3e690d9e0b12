"""Command-line interface for batch jobs, streaming jobs and named queries.

Each command's options are derived from its job's signature. Input paths are loaded here and passed
to the job as DataFrames.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from callyield import schemas
from callyield.functions.text import EVENT_PREFIX, EVENT_SUFFIX
from callyield.operators.exports import parse_export_records
from callyield.operators.series import SERIES_KINDS
from callyield.operators.spend import (
    get_latest_snapshot,
    get_snapshot_date_for_run,
    get_snapshots_until,
)
from callyield.plans import (
    cleaning,
    event_files,
    exports,
    ingest,
    reattribution,
    reports,
)
from callyield.plans.booking_history import update_booking_history
from callyield.plans.erasure import erase_lapsed_bookers
from callyield.plans.incremental_facts import update_facts
from callyield.plans.meeting_status import update_meetings
from callyield.plans.spend_history import update_spend_history
from callyield.queries import get_query_catalog
from callyield.session import build_session
from callyield.sources.csv_files import read_csv
from callyield.sources.event_log import read_logged_events, read_logged_objects
from callyield.sources.object_store import read_event_folder
from callyield.sources.parquet import read_stream, read_table
from callyield.sources.spend_files import read_spend_file, read_spend_files
from callyield.streaming import deliveries, matching, totals

BATCH_JOBS = {
    "ingest": ingest.ingest_webhooks,
    "end-to-end": ingest.webhooks_to_leaderboard,
    "replay": ingest.replay_wrapped_bodies,
    "inventory": event_files.take_inventory,
    "load": event_files.load_event_files,
    "load-typed": event_files.publish_typed_events,
    "compact": event_files.compact_event_files,
    "quarantine": cleaning.quarantine_events,
    "dedup": cleaning.remove_redeliveries,
    "export": exports.export_bookings,
    "import": exports.import_export,
    "publish": exports.publish_facts,
    "reports": reports.report_event_files,
    "dashboard": reports.refresh_dashboard,
    "dashboard-from-facts": reports.write_dashboard,
    "series": reports.write_series,
    "update-facts": update_facts,
    "update-meetings": update_meetings,
    "update-spend": update_spend_history,
    "update-history": update_booking_history,
    "attribute": reattribution.store_attributed,
    "reattribute": reattribution.reattribute,
    "erase": erase_lapsed_bookers,
}

STREAMING_JOBS = {
    "stream-ingest": deliveries.start_webhook_ingest,
    "stream-facts": deliveries.start_booking_facts,
    "stream-dedup": matching.start_redelivery_dedup,
    "stream-quick-cancellations": matching.start_quick_cancellations,
    "stream-daily-bookings": totals.start_daily_bookings,
    "stream-leaderboard": totals.start_channel_leaderboard,
    "stream-host-weeks": totals.start_host_weekly_meetings,
    "stream-health": totals.start_delivery_health,
    "stream-seats": totals.start_booking_seats,
}

_LOG_OPTION = {"--log": "JSON event log, as `ingest` and `stream-ingest` write it"}
_SPEND_OPTIONS = {
    "--snapshots": "Parquet table of spend snapshots",
    "--spend-files": "folder of dated spend files",
}

# Mutually exclusive source options for each job input. Exactly one is required.
_INPUT_OPTIONS = {
    "events": {"--events": "Parquet table of parsed events", **_LOG_OPTION},
    "facts": {
        "--facts": "Parquet fact table, as `publish` and `stream-facts` write it"
    },
    "deliveries": {"--deliveries": "Parquet table of webhook requests"},
    "channel_map": {"--channel-map": "Parquet table of paid event types"},
    "objects": {
        "--objects": "Parquet table of stored files",
        "--store": "folder with one document per file below events/",
        **_LOG_OPTION,
    },
    "export": {
        "--csv": "CSV export with a header",
        "--records": "Parquet table of export records",
    },
    "snapshots": _SPEND_OPTIONS,
    "spend": _SPEND_OPTIONS,
}

# Options that are passed through to the job unchanged.
_COMMON_OPTIONS = {
    "output": {"required": True, "help": "where the job keeps its result"},
    "checkpoint": {
        "required": True,
        "help": "where the stream keeps its progress and state",
    },
    "every": {
        "help": "keep running at this interval, such as '1 minute' (default: catch up once)"
    },
    "batches": {
        "type": int,
        "default": 1,
        "help": "in how many steps to load a backlog",
    },
    "selected_channels": {
        "nargs": "*",
        "help": "channels for the daily tab (default: all)",
    },
    "selected_hosts": {
        "nargs": "*",
        "help": "hosts for the meeting load tab (default: all)",
    },
    "observed_hours": {
        "action": "store_true",
        "help": "leave empty hours out of the heatmap",
    },
    "series_kind": {"required": True, "choices": SERIES_KINDS},
    "series_name": {"required": True, "help": "the exact name of the channel or host"},
    "folder": {"required": True, "help": "the folder to list"},
    "prefix": {"default": EVENT_PREFIX, "help": "how the keys of event files begin"},
    "suffix": {"default": EVENT_SUFFIX, "help": "how the keys of event files end"},
    "cutoff": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "a time with its zone",
    },
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for name in inspect.signature(job).parameters:
        if name in _INPUT_OPTIONS:
            source_group = subparser.add_mutually_exclusive_group(required=True)
            for option, help_text in _INPUT_OPTIONS[name].items():
                source_group.add_argument(option, metavar="PATH", help=help_text)
        elif name in _COMMON_OPTIONS:
            subparser.add_argument(
                f"--{name.replace('_', '-')}", **_COMMON_OPTIONS[name]
            )
        if name in ("snapshots", "spend"):
            subparser.add_argument(
                "--run-time",
                type=datetime.fromisoformat,
                default=datetime.now(UTC),
                help="such as 2025-04-02T03:30:00Z; later snapshots are ignored (default: now)",
            )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="callyield")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a folder of input tables."
    )
    query_parser.add_argument("name", choices=get_query_catalog(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder with the six input tables"
    )
    query_parser.add_argument(
        "--output", help="new Parquet folder for the result (default: print rows)"
    )
    for name, job in (BATCH_JOBS | STREAMING_JOBS).items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        _add_job_options(subparser, job)
    return parser


def _read_snapshots(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the spend snapshots available as of the run time.

    With `--spend-files`, only the spend history job needs more than one file.
    """
    snapshot_date = get_snapshot_date_for_run(args.run_time)
    if args.snapshots:
        return get_snapshots_until(
            read_table(spark, args.snapshots, schemas.SPEND_SNAPSHOTS_SCHEMA),
            snapshot_date,
        )
    read_files = read_spend_files if args.command == "update-spend" else read_spend_file
    return read_files(spark, args.spend_files, snapshot_date)


def _read_input(spark: SparkSession, name: str, args: argparse.Namespace) -> DataFrame:
    is_streaming = args.command in STREAMING_JOBS
    read_source = read_stream if is_streaming else read_table
    match name:
        case "events" if args.log:
            return read_logged_events(spark, args.log, is_streaming)
        case "events":
            return read_source(spark, args.events, schemas.INVITEE_EVENTS_SCHEMA)
        case "deliveries":
            return read_source(
                spark, args.deliveries, schemas.WEBHOOK_DELIVERIES_SCHEMA
            )
        case "channel_map":
            return read_table(spark, args.channel_map, schemas.CHANNEL_MAP_SCHEMA)
        case "facts":
            return spark.read.parquet(args.facts)
        case "objects" if args.log:
            return read_logged_objects(spark, args.log)
        case "objects" if args.store:
            return read_event_folder(spark, args.store)
        case "objects":
            return read_table(spark, args.objects, schemas.EVENT_OBJECTS_SCHEMA)
        case "export" if args.csv:
            return read_csv(spark, args.csv)
        case "export":
            return parse_export_records(
                read_table(spark, args.records, schemas.EXPORT_RECORDS_SCHEMA)
            )
        case "snapshots":
            return _read_snapshots(spark, args)
        case "spend":
            return get_latest_snapshot(_read_snapshots(spark, args))
    raise ValueError(f"Unknown input {name}")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = (BATCH_JOBS | STREAMING_JOBS)[args.command]
    parameters = inspect.signature(job).parameters
    available_args = {"spark": spark, **vars(args)}
    job_kwargs = {
        name: value for name, value in available_args.items() if name in parameters
    }
    input_dfs = {
        name: _read_input(spark, name, args)
        for name in parameters
        if name in _INPUT_OPTIONS
    }
    result = job(**(job_kwargs | input_dfs))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session unless `spark` is provided."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_query_catalog().items():
            print(f"{name:30} {_get_docstring_summary(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("callyield").setLevel(logging.INFO)
    spark = spark or build_session(f"callyield {args.command}")
    if args.command != "query":
        _run_job(spark, args)
    elif args.output:
        get_query_catalog()[args.name](spark, args.data).write.parquet(args.output)
    else:
        get_query_catalog()[args.name](spark, args.data).show(truncate=60)

"""CLI for listing and running jobs, streaming a click topic into tables, and table maintenance."""

from __future__ import annotations

import argparse
import inspect
import re
import time
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException

from tarn import jobs
from tarn.errors import TarnError
from tarn.functions.times import TimeSpec
from tarn.jobs.streams.landing import sync_clicks
from tarn.plans.compaction import TARGET_FILE_BYTES
from tarn.session import build_session
from tarn.sources.clicks import CLICK_KEY_COLUMNS
from tarn.sources.topics import FileTopic, KafkaTopic, Topic
from tarn.streaming.aggregates import (
    keep_distinct_clicks,
    keep_site_windows,
    keep_user_profiles,
)
from tarn.streaming.attribution import keep_attributions
from tarn.streaming.ingest import (
    CHECKPOINT_INTERVAL_MS,
    read_click_stream,
    ingest_clicks,
)
from tarn.streaming.runner import await_termination
from tarn.streaming.sessions import keep_sessions
from tarn.tables import MAIN, Warehouse
from tarn.tables.exports import DEFAULT_WRITERS
from tarn.tables.retention import expire_versions
from tarn.tables.upkeep import compact_files, rewrite_layout

LIVE_TABLES = {
    "attributions": keep_attributions,
    "distinct_clicks": keep_distinct_clicks,
    "sessions": keep_sessions,
    "site_windows": keep_site_windows,
    "user_profiles": keep_user_profiles,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (TarnError, AnalysisException) as exc:
        raise SystemExit(f"tarn: {exc}") from None


def _list_jobs(options: argparse.Namespace) -> None:
    for name in jobs.__all__:
        print(f"{name}: {inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    spark = build_session()
    job = getattr(jobs, options.job)
    warehouse = Warehouse(spark, options.warehouse)
    inputs = options.data or {
        name: warehouse.table(table).read() for name, table in options.input
    }
    takes_warehouse = "warehouse" in inspect.signature(job).parameters
    result = job(spark, inputs, warehouse) if takes_warehouse else job(spark, inputs)
    if options.output is None:
        result.show(options.limit, truncate=False)
    else:
        result.write.parquet(options.output)


def _ingest(options: argparse.Namespace) -> None:
    query = ingest_clicks(
        Warehouse(build_session(), options.warehouse),
        _build_topic(options),
        options.database,
        options.table,
        options.branch,
        _get_checkpoint_interval(options),
        options.strict,
        options.distribute_by,
        options.writers or None,
        options.upkeep_batches,
    )
    await_termination(query)


def _maintain_live_table(options: argparse.Namespace) -> None:
    spark = build_session()
    clicks = read_click_stream(spark, _build_topic(options))
    warehouse = Warehouse(spark, options.warehouse)
    name = f"{options.database}.{options.table}"
    await_termination(
        LIVE_TABLES[options.table](
            clicks, warehouse, name, _get_checkpoint_interval(options)
        )
    )


def _follow(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.warehouse)
    sync_clicks(warehouse, options.source, options.target)
    while options.poll_seconds:
        time.sleep(options.poll_seconds)
        sync_clicks(warehouse, options.source, options.target)


def _build_topic(options: argparse.Namespace) -> Topic:
    servers = options.kafka_servers
    source = options.source
    return FileTopic(source) if servers is None else KafkaTopic(servers, source)


def _get_checkpoint_interval(options: argparse.Namespace) -> int | None:
    return None if options.catch_up else options.checkpoint_interval


def _run_maintenance(options: argparse.Namespace) -> None:
    table = Warehouse(build_session(), options.warehouse).table(options.table)
    rewrite_layout(table)
    compact_files(table, options.target_file_bytes)
    _expire_versions(options)


def _expire_versions(options: argparse.Namespace) -> None:
    table = Warehouse(build_session(), options.warehouse).table(options.table)
    expiry = expire_versions(table, options.older_than, options.retain_last)
    print(f"expired {expiry.n_versions} versions, which frees {expiry.n_files} files")
    if expiry.released:
        print("left on storage, and no longer needed:", *expiry.released, sep="\n")


def _parse_time_arg(text: str) -> TimeSpec:
    if age_match := re.fullmatch("([0-9]+)([dh])", text):
        return timedelta(hours=int(age_match[1]) * (24 if age_match[2] == "d" else 1))
    if text.isdigit():
        return int(text)
    return text if text == "today" else datetime.fromisoformat(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tarn", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", help="run a job and show or save its result"
    )
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job", choices=jobs.__all__, metavar="job")
    input_group = run_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--data", help="folder of the input data sets")
    input_group.add_argument(
        "--input",
        action="append",
        nargs=2,
        metavar=("DATA_SET", "TABLE"),
        help="read a data set from a table of the warehouse",
    )
    run_parser.add_argument(
        "--warehouse", help="folder for the tables that the job reads or writes"
    )
    run_parser.add_argument("--output", help="new folder for the result, as Parquet")
    run_parser.add_argument(
        "--limit", type=int, default=100, help="rows to show without --output"
    )

    ingest_parser = subparsers.add_parser(
        "ingest", help="stream click messages into a table"
    )
    ingest_parser.set_defaults(command=_ingest)
    _add_stream_options(ingest_parser)
    ingest_parser.add_argument("--table", default="clicks")
    ingest_parser.add_argument("--branch", default=MAIN)
    ingest_parser.add_argument(
        "--strict", action="store_true", help="stop at an invalid message"
    )
    ingest_parser.add_argument(
        "--distribute-by", nargs="+", default=CLICK_KEY_COLUMNS, metavar="COLUMN"
    )
    ingest_parser.add_argument(
        "--writers",
        type=int,
        default=DEFAULT_WRITERS,
        help="files per batch; 0 for no shuffle",
    )
    ingest_parser.add_argument(
        "--upkeep-batches", type=int, help="compact and expire this often"
    )

    keep_parser = subparsers.add_parser(
        "keep", help="keep a table that derives from the click stream"
    )
    keep_parser.set_defaults(command=_maintain_live_table)
    keep_parser.add_argument("table", choices=LIVE_TABLES)
    _add_stream_options(keep_parser)

    follow_parser = subparsers.add_parser(
        "follow", help="feed a click table's appends to a typed copy"
    )
    follow_parser.set_defaults(command=_follow)
    follow_parser.add_argument("source", help="database.table")
    follow_parser.add_argument("target", help="database.table")
    follow_parser.add_argument("--warehouse", required=True)
    follow_parser.add_argument(
        "--poll-seconds", type=float, help="keep following at this interval"
    )

    tidy_parser = subparsers.add_parser(
        "tidy", help="compact a table and expire its old versions"
    )
    tidy_parser.set_defaults(command=_run_maintenance)
    _add_expiry_options(tidy_parser)
    tidy_parser.add_argument("--target-file-bytes", type=int, default=TARGET_FILE_BYTES)

    expire_parser = subparsers.add_parser(
        "expire", help="expire a table's old versions"
    )
    expire_parser.set_defaults(command=_expire_versions)
    _add_expiry_options(expire_parser)
    return parser


def _add_expiry_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("table", help="database.table")
    command.add_argument("--warehouse", required=True)
    command.add_argument(
        "--older-than",
        required=True,
        type=_parse_time_arg,
        help="an ISO time, milliseconds since 1970, an age such as 7d or 12h, or today",
    )
    command.add_argument("--retain-last", type=int, default=1)


def _add_stream_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "source", help="folder of message files, or the name of a Kafka topic"
    )
    command.add_argument("--kafka-servers", help="brokers of the Kafka topic")
    command.add_argument("--warehouse", required=True)
    command.add_argument("--database", default="web")
    command.add_argument(
        "--checkpoint-interval",
        type=int,
        default=CHECKPOINT_INTERVAL_MS,
        metavar="MILLISECONDS",
    )
    command.add_argument(
        "--catch-up", action="store_true", help="stop when no message is left"
    )

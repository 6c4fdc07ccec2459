"""Maintain one up-to-date row per match from the bets, odds and results feeds."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchledger.audits.table import diff_matches
from matchledger.catalog import all_queries
from matchledger.notifications.attempts import MAX_ATTEMPTS, dead_letter_alerts
from matchledger.notifications.parsing import MESSAGE_SCHEMA
from matchledger.operators.upsert import union_by_name
from matchledger.plans.compaction import compact_by_day
from matchledger.plans.handler import DEAD_LETTERS, handle_messages
from matchledger.plans.ingest import diagnose_files, ingest, recover_missed_files
from matchledger.plans.match_table import MATCHES, MatchTable
from matchledger.plans.sweep import DEAD_LETTER_FILES, sweep_landing_area
from matchledger.schema import BETS, ODDS, RESULTS
from matchledger.session import build_session
from matchledger.sources.feeds import (
    DEFAULT_SERIES,
    DataFolder,
    FeedSource,
    FeedTables,
    read_export,
)
from matchledger.sources.landing import LandingArea
from matchledger.sources.snapshots import SnapshotStore
from matchledger.sources.tables import file_stream_reader
from matchledger.streaming import live_tables
from matchledger.streaming.consolidation import follow_queue, watch_landing_area

_LIVE_JOBS = {
    live_tables.BET_TOTALS: live_tables.keep_bet_totals,
    live_tables.LATEST_MATCHES: live_tables.keep_latest_matches,
    live_tables.OPEN_CLOSE_PRICES: live_tables.keep_open_close_prices,
    live_tables.HOURLY_TURNOVER: live_tables.keep_hourly_turnover,
    live_tables.NEW_FILES: live_tables.keep_new_files,
    live_tables.MESSAGE_STATES: live_tables.keep_message_states,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("matchledger").setLevel(logging.INFO)
    args.run(spark or build_session(), args)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Merge feed tables or bulk exports into the match table."""
    feed_args = {BETS: args.bets, ODDS: args.odds, RESULTS: args.results}
    paths = {feed: path for feed, path in feed_args.items() if path}
    if not paths:
        raise SystemExit("give at least one of --bets, --odds and --results")
    if args.export:
        exports = {feed: read_export(spark, path) for feed, path in paths.items()}
        feeds = FeedTables.of_exports(exports, args.export)
    else:
        tables = {feed: spark.read.parquet(path) for feed, path in paths.items()}
        feeds = FeedTables(tables, series=args.series)
    ingest(_build_match_table(spark, args), feeds)


def _handle_messages(spark: SparkSession, args: Namespace) -> None:
    """Merge the files referenced by a batch of queue messages."""
    messages = spark.read.load(args.messages, args.format, MESSAGE_SCHEMA)
    source = _build_feed_source(spark, args)
    handle_messages(
        _build_match_table(spark, args),
        messages,
        source,
        args.prefix,
        args.max_attempts,
    )


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Backfill a bucket's valid files that have not been merged into the match table."""
    area = LandingArea(spark, args.landing)
    with area.listing(args.bucket) as listing:
        recover_missed_files(_build_match_table(spark, args), listing, area)


def _diagnose(spark: SparkSession, args: Namespace) -> None:
    """Validate the files in a landing area, save all results and show the failures."""
    area = LandingArea(spark, args.landing)
    with area.listing(args.bucket) as listing:
        diagnostics = diagnose_files(SnapshotStore(spark, args.store), listing, area)
    failures = diagnostics.filter("verdict != 'ok'").select(
        "object_key", "verdict", "error_text"
    )
    failures.show(truncate=False)


def _watch_queue(spark: SparkSession, args: Namespace) -> None:
    """Update the match table by streaming queue messages from a directory."""
    reader = file_stream_reader(spark, args.files_per_batch)
    messages = reader.load(args.messages, args.format, MESSAGE_SCHEMA)
    table = _build_match_table(spark, args)
    source = _build_feed_source(spark, args)
    options = args.prefix, args.max_attempts, args.interval
    follow_queue(messages, args.progress, table, source, *options).awaitTermination()


def _watch_folder(spark: SparkSession, args: Namespace) -> None:
    """Merge a landing area's new files and retry its failed ones, once or at an interval."""
    table = _build_match_table(spark, args)
    area = LandingArea(spark, args.landing)
    options = args.bucket, args.max_attempts
    if not args.interval:
        sweep_landing_area(table, area, *options)
    elif args.progress:
        watch_landing_area(
            area, args.progress, table, args.interval, *options
        ).awaitTermination()
    else:
        raise SystemExit("--interval needs --progress")


def _run_live_job(spark: SparkSession, args: Namespace) -> None:
    """Update a live table by streaming Parquet files from a directory."""
    job = _LIVE_JOBS[args.name]
    if args.name == live_tables.HOURLY_TURNOVER:
        if not args.results:
            raise SystemExit(f"{args.name} needs --results to look leagues up in")
        job = partial(
            job, leagues=live_tables.get_match_leagues(spark.read.parquet(args.results))
        )
    schema = spark.read.parquet(args.rows).schema
    stream_df = (
        file_stream_reader(spark, args.files_per_batch)
        .schema(schema)
        .parquet(args.rows)
    )
    store = SnapshotStore(spark, args.store)
    job(stream_df, args.progress, store, interval=args.interval).awaitTermination()


def _check_alerts(spark: SparkSession, args: Namespace) -> None:
    """Show the latest per-minute alerts for dead-lettered messages or files; fail if any exist."""
    snapshot = SnapshotStore(spark, args.table).snapshot()
    logs = [
        log
        for log in map(snapshot.get, (DEAD_LETTERS, DEAD_LETTER_FILES))
        if log is not None
    ]
    if args.since:
        logs = [log.filter(log.dead_at >= args.since) for log in logs]
    if not all(log.isEmpty() for log in logs):
        dead_letter_alerts(union_by_name(*logs)).orderBy(
            "period_start", ascending=False
        ).show()
        raise SystemExit(f"{args.table} has dead letters")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a data directory's feeds into one partition per feed and day."""
    feeds = FeedTables.listed_in(spark, args.data)
    compact_by_day(SnapshotStore(spark, args.store), feeds.raw_rows, feeds.listing)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Show a stored table, or export it to a plain Parquet directory."""
    _write_or_show(
        SnapshotStore(spark, args.store).read(args.name, args.snapshot), args.out
    )


def _list_changes(spark: SparkSession, args: Namespace) -> None:
    """List the matches and columns that have changed since a snapshot."""
    table = MatchTable(spark, args.table)
    _write_or_show(diff_matches(table.matches(args.since), table.matches()), args.out)


def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List directories not referenced by a store's latest snapshots, without deleting them."""
    for folder in SnapshotStore(spark, args.store).unused_folders(args.keep):
        print(folder)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a data directory."""
    _write_or_show(all_queries()[args.name](spark, args.data), args.out)


def _build_match_table(spark: SparkSession, args: Namespace) -> MatchTable:
    return MatchTable(
        spark, args.table, args.seed, None if args.keep_null_prices else 0.0
    )


def _build_feed_source(spark: SparkSession, args: Namespace) -> FeedSource:
    return (
        LandingArea(spark, args.landing)
        if args.landing
        else DataFolder(spark, args.data)
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _add_table_options(command: ArgumentParser) -> None:
    command.add_argument("--table", required=True, help="the match table's folder")
    command.add_argument("--seed", help="a plain Parquet match table to start from")
    command.add_argument(
        "--keep-null-prices",
        action="store_true",
        help="do not store 0 for a missing price",
    )


def _add_message_options(command: ArgumentParser) -> None:
    command.add_argument("--messages", required=True, help=f"rows of: {MESSAGE_SCHEMA}")
    command.add_argument("--format", default="parquet", choices=["parquet", "json"])
    command.add_argument(
        "--prefix", default="", help="skip the keys that do not start with this"
    )
    command.add_argument("--max-attempts", type=int, default=MAX_ATTEMPTS)
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--landing", help="what precedes <bucket>/<key>, such as s3a://"
    )
    source.add_argument("--data", help="a data folder with the feeds and feed_files")


def _add_bucket_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--landing", required=True, help="what precedes <bucket>/<key>"
    )
    command.add_argument(
        "--bucket", action="append", help="by default, all those of a folder"
    )


def _add_stream_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--progress", required=True, help="the stream's checkpoint folder"
    )
    command.add_argument(
        "--interval", help='keep running, with a batch every e.g. "2 seconds"'
    )
    command.add_argument(
        "--files-per-batch", type=int, help="by default, all that are new"
    )


def _add_output_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--out", help="a new folder to write to; without it, a few rows are shown"
    )


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="matchledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_builders: Callable
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_options in option_builders:
            add_options(command)
        return command

    command = add_command("ingest", _ingest, _add_table_options)
    for feed in ("bets", "odds", "results"):
        command.add_argument(f"--{feed}", help=f"the Parquet rows of the {feed} feed")
    numbering = command.add_mutually_exclusive_group()
    numbering.add_argument(
        "--series", default=DEFAULT_SERIES, help="names the files' numbering"
    )
    numbering.add_argument(
        "--export", help="take each feed as one file, delivered under this name"
    )

    add_command("handle", _handle_messages, _add_table_options, _add_message_options)
    add_command("recover", _recover, _add_table_options, _add_bucket_options)
    add_command(
        "follow-queue",
        _watch_queue,
        _add_table_options,
        _add_message_options,
        _add_stream_options,
    )

    command = add_command("diagnose", _diagnose, _add_bucket_options)
    command.add_argument("--store", required=True, help="the folder to publish in")

    command = add_command(
        "follow-folder", _watch_folder, _add_table_options, _add_bucket_options
    )
    command.add_argument(
        "--interval", help='keep running, with a sweep every e.g. "30 seconds"'
    )
    command.add_argument(
        "--progress", help="the checkpoint folder that --interval needs"
    )
    command.add_argument("--max-attempts", type=int, default=MAX_ATTEMPTS)

    command = add_command("live", _run_live_job, _add_stream_options)
    command.add_argument("name", choices=_LIVE_JOBS)
    command.add_argument("--rows", required=True, help="the folder to read")
    command.add_argument("--store", required=True, help="the folder to publish in")
    command.add_argument("--results", help="the results feed, for hourly_turnover")

    command = add_command("alerts", _check_alerts)
    command.add_argument("--table", required=True, help="the match table's folder")
    command.add_argument(
        "--since", help="an ISO 8601 instant before which all was dealt with"
    )

    command = add_command("compact", _compact)
    command.add_argument("--data", required=True, help="a data folder")
    command.add_argument("--store", required=True, help="the folder to publish in")

    command = add_command("export", _export, _add_output_options)
    command.add_argument("name", nargs="?", default=MATCHES)
    command.add_argument(
        "--store", required=True, help="a match table's or other store's folder"
    )
    command.add_argument("--snapshot", type=int, help="by default the latest")

    command = add_command("changes", _list_changes, _add_output_options)
    command.add_argument("--table", required=True, help="the match table's folder")
    command.add_argument("--since", required=True, type=int, help="a snapshot's number")

    command = add_command("unused", _list_unused_folders)
    command.add_argument(
        "--store", required=True, help="a match table's or other store's folder"
    )
    command.add_argument(
        "--keep", type=int, default=1, help="how many snapshots stay readable"
    )

    command = add_command("query", _run_query, _add_output_options)
    command.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    command.add_argument("--data", required=True, help="a data folder")
    return parser

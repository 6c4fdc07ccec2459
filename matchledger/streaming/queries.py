"""Run the streaming jobs by replaying the tables of a data directory in batches.

Each function returns its stored table as of the last batch.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchledger.notifications.attempts import ATTEMPT_COLUMNS
from matchledger.plans.queries import create_match_table
from matchledger.schema import BETS, FEED_SCHEMAS, ODDS, RESULTS
from matchledger.sources.feeds import FeedTables
from matchledger.sources.listing import LOCATION_COLUMNS
from matchledger.sources.scratch import new_scratch_path
from matchledger.sources.snapshots import SnapshotStore
from matchledger.sources.tables import read_table, read_tables
from matchledger.streaming import live_tables as live
from matchledger.streaming.consolidation import follow_landing_area, follow_queue
from matchledger.streaming.replay import replay

_BET_COLUMNS = ("file_seq", *FEED_SCHEMAS[BETS].names)


def stream_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored match table from the notification stream."""
    table = create_match_table(spark, data_dir)
    feeds = FeedTables.listed_in(spark, data_dir)
    messages = read_table(spark, data_dir, "notifications")
    replay(messages, "delivery_id", partial(follow_queue, table=table, source=feeds))
    return table.matches()


def stream_consolidate_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a match table from scratch by streaming the landing area's file listing."""
    table = create_match_table(spark)
    feeds = FeedTables.listed_in(spark, data_dir)
    landed_files = feeds.listing.select("file_seq", *LOCATION_COLUMNS)
    replay(
        landed_files,
        "file_seq",
        partial(follow_landing_area, table=table, source=feeds),
    )
    return table.matches()


def stream_bets_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running turnover and win/loss per match."""
    bets = read_table(spark, data_dir, BETS).select(*_BET_COLUMNS)
    return _replay_as_stream(bets, "file_seq", live.keep_bet_totals).read(
        live.BET_TOTALS
    )


def stream_latest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each match."""
    store = _replay_as_stream(
        read_table(spark, data_dir, RESULTS), "file_seq", live.keep_latest_matches
    )
    return store.read(live.LATEST_MATCHES).drop("row_id")


def stream_odds_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the true opening and latest live prices of each match."""
    store = _replay_as_stream(
        read_table(spark, data_dir, ODDS), "file_seq", live.keep_open_close_prices
    )
    return store.read(live.OPEN_CLOSE_PRICES).drop("landmarks")


def stream_hourly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settled turnover by league and hour of placement."""
    bets, results = read_tables(spark, data_dir, BETS, RESULTS)
    job = partial(live.keep_hourly_turnover, leagues=live.get_match_leagues(results))
    store = _replay_as_stream(bets.select(*_BET_COLUMNS, "PlacedOn"), "file_seq", job)
    return store.read(live.HOURLY_TURNOVER)


def stream_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the announced feed files, deduplicated."""
    messages = read_table(spark, data_dir, "notifications")
    return _replay_as_stream(messages, "delivery_id", live.keep_new_files).read(
        live.NEW_FILES
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of each message: done, waiting or dead."""
    attempts = read_table(spark, data_dir, "attempts").select(*ATTEMPT_COLUMNS)
    return _replay_as_stream(attempts, "attempt_id", live.keep_message_states).read(
        live.MESSAGE_STATES
    )


def _replay_as_stream(
    df: DataFrame, order_col: str, job: Callable[..., StreamingQuery]
) -> SnapshotStore:
    store = SnapshotStore(df.sparkSession, new_scratch_path(df.sparkSession, "live"))
    replay(df, order_col, partial(job, store=store))
    return store

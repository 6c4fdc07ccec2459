"""Entry points that run the consolidation and its steps on the tables in a data directory.

Jobs that persist a table write it to a new directory under ``spark.checkpoint.dir``, then read it
back and return it. The data directory is never modified.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchledger.functions.betting import is_valid_row
from matchledger.operators import upsert
from matchledger.plans import compaction, deltas, ingest
from matchledger.plans.fold import apply_delta
from matchledger.plans.handler import handle_messages
from matchledger.plans.match_table import MATCHES, MatchTable
from matchledger.schema import BETS, FEEDS, ODDS, RESULTS
from matchledger.sources.feeds import FeedTables, read_feeds
from matchledger.sources.scratch import new_scratch_path
from matchledger.sources.snapshots import SnapshotStore
from matchledger.sources.tables import read_table, read_tables, table_path

FIRST_INCREMENT_END = "2024-09-15T00:00:00Z"


def create_match_table(
    spark: SparkSession, seed_dir: str | None = None, missing_price: float | None = 0.0
) -> MatchTable:
    """Create a match table in shared scratch storage, optionally seeded from ``match_summary``."""
    seed_path = None if seed_dir is None else table_path(seed_dir, "match_summary")
    return MatchTable(
        spark, new_scratch_path(spark, "matches"), seed_path, missing_price
    )


def settled_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settled bets on tracked sports, with the columns used to compute the totals."""
    bets = read_table(spark, data_dir, BETS).filter(is_valid_row(BETS))
    return bets.select("MatchId", "Actual_Stake", "ActualRate", "Winlost", "SportId")


def tracked_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match result versions for tracked sports."""
    return read_table(spark, data_dir, RESULTS).filter(is_valid_row(RESULTS))


def valid_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the odds ticks for tracked markets, excluding placeholders."""
    return read_table(spark, data_dir, ODDS).filter(is_valid_row(ODDS))


def bets_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delta for each bets file."""
    return deltas.bets_rollup(read_table(spark, data_dir, BETS))


def latest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delta for each results file."""
    return deltas.latest_match(read_table(spark, data_dir, RESULTS))


def odds_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delta for each odds file."""
    return deltas.odds_open_close(read_table(spark, data_dir, ODDS))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the deltas of all three feeds, aligned to the match table's columns."""
    feeds = read_feeds(spark, data_dir)
    return deltas.build_change_log(
        {feed: deltas.compute_feed_deltas(feed, feeds[feed]) for feed in feeds}
    )


def upsert_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the entire results feed into the match table, treating it as a single file."""
    stored, results = read_tables(spark, data_dir, "match_summary", RESULTS)
    return apply_delta(stored, RESULTS, deltas.latest_match(results, per=()))


def upsert_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the entire bets feed to the match table's totals, treating it as a single file."""
    stored, bets = read_tables(spark, data_dir, "match_summary", BETS)
    return apply_delta(stored, BETS, deltas.bets_rollup(bets, per=()))


def upsert_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the entire odds feed by timestamp, treating it as a single file."""
    stored, odds = read_tables(spark, data_dir, "match_summary", ODDS)
    return apply_delta(stored, ODDS, deltas.odds_open_close(odds, per=()))


def consolidate(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[str] = FEEDS,
    missing_price: float | None = 0.0,
) -> DataFrame:
    """Merge all files from ``feeds`` into the match table in arrival order."""
    table = create_match_table(spark, data_dir, missing_price)
    return ingest.ingest(table, FeedTables(read_feeds(spark, data_dir, feeds))).read(
        MATCHES
    )


def ingest_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add every bets file to the match table's totals."""
    return consolidate(spark, data_dir, [BETS])


def ingest_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every results file into the match table in arrival order."""
    return consolidate(spark, data_dir, [RESULTS])


def ingest_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every odds file into the match table by timestamp."""
    return consolidate(spark, data_dir, [ODDS])


def ingest_odds_keep_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest odds without a fill value, so a missing price never overwrites a stored one."""
    return consolidate(spark, data_dir, [ODDS], missing_price=None)


def ingest_text_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the legacy exporter's bets, whose amounts are strings, to the match table."""
    feeds = FeedTables(
        {BETS: read_table(spark, data_dir, "bets_text")}, series="bets_text"
    )
    return ingest.ingest(create_match_table(spark, data_dir), feeds).read(MATCHES)


def ingest_result_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the bulk export of historical results and merge it into the match table."""
    archive = {RESULTS: read_table(spark, data_dir, "match_archive")}
    feeds = FeedTables.of_exports(archive, "match_archive")
    return ingest.ingest(create_match_table(spark, data_dir), feeds).read(MATCHES)


def backfill_from_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty match table, treating each feed as a single bulk export."""
    feeds = FeedTables.of_exports(read_feeds(spark, data_dir), "backfill")
    return ingest.ingest(create_match_table(spark), feeds).read(MATCHES)


def consolidate_from_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all notifications with the queue handler and return the match table."""
    table = create_match_table(spark, data_dir)
    feeds = FeedTables.listed_in(spark, data_dir)
    messages = read_table(spark, data_dir, "notifications")
    return handle_messages(table, messages, feeds).read(MATCHES)


def recover_missed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the queue handler, then merge the files it missed and return the match table."""
    table = create_match_table(spark, data_dir)
    feeds = FeedTables.listed_in(spark, data_dir)
    handle_messages(table, read_table(spark, data_dir, "notifications"), feeds)
    return ingest.recover_missed_files(table, feeds.listing, feeds).read(MATCHES)


def resume_after_stop(
    spark: SparkSession, data_dir: str, cutoff: str = FIRST_INCREMENT_END
) -> DataFrame:
    """Simulate a consolidation whose second run is aborted and restarted; return both snapshots.

    The run aborts at the worst-case point: after writing the merged files log but before writing
    the matches.
    """
    table = create_match_table(spark, data_dir)
    feeds = FeedTables.listed_in(spark, data_dir)
    first_snapshot = ingest.ingest(
        table, feeds, ingest.get_files_landed_before(feeds, cutoff)
    )
    with table.draft() as aborted_draft:
        ingest.prepare_ingest(table, aborted_draft, feeds)
    second_snapshot = ingest.ingest(MatchTable(spark, table.path), feeds)
    return upsert.union_by_name(
        *(
            table.matches(snapshot.number).select(
                F.lit(run_no).alias("snapshot_no"), "*"
            )
            for run_no, snapshot in enumerate(
                [first_snapshot, second_snapshot], start=1
            )
        )
    )


def quarantine_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed feed file, quarantine the failures and return all results."""
    store = SnapshotStore(spark, new_scratch_path(spark, "quarantine"))
    checked_files = ingest.quarantine_files(
        store, read_table(spark, data_dir, "feed_files")
    )
    return checked_files.select("file_seq", "feed", "verdict", "missing_names")


def compact_feeds_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feeds and return the counts per feed and day."""
    store = SnapshotStore(spark, new_scratch_path(spark, "compacted"))
    feeds = read_feeds(spark, data_dir)
    listing = read_table(spark, data_dir, "feed_files")
    return compaction.count_compacted_rows(
        compaction.compact_by_day(store, feeds, listing)
    )

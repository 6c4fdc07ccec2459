"""Audit queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from matchledger.audits import files, merges, money, rows, table
from matchledger.notifications.triage import triage_messages
from matchledger.plans.fold import consolidate_feeds
from matchledger.schema import BETS, ODDS, RESULTS
from matchledger.sources.feeds import read_feeds
from matchledger.sources.scratch import new_scratch_path
from matchledger.sources.snapshots import SnapshotStore
from matchledger.sources.tables import read_table, read_tables


def rejected_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the rejected rows and return accepted and rejected row counts per file and reason."""
    feeds = read_feeds(spark, data_dir)
    rows.save_rejected_rows(
        SnapshotStore(spark, new_scratch_path(spark, "rejected")), feeds
    )
    return rows.count_by_reason(feeds)


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feeds have valid rows for each match."""
    stored_matches = read_table(spark, data_dir, "match_summary")
    return rows.feed_coverage(read_feeds(spark, data_dir), stored_matches)


def running_match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each match's running totals after every bets file that updates it."""
    return money.running_match_totals(
        *read_tables(spark, data_dir, BETS, "match_summary")
    )


def duplicate_delivery_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amounts that would be overcounted if duplicate deliveries were merged."""
    messages, listing, bets = read_tables(
        spark, data_dir, "notifications", "feed_files", BETS
    )
    return money.duplicate_delivery_overcount(triage_messages(messages, listing), bets)


def unmerged_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amounts in bets files that the queue handler never merged, per match and cause."""
    messages, listing, bets = read_tables(
        spark, data_dir, "notifications", "feed_files", BETS
    )
    return money.unmerged_turnover(triage_messages(messages, listing), listing, bets)


def bets_net_of_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each match's totals with and without superseded bet exports."""
    return money.bets_net_of_resends(read_table(spark, data_dir, BETS))


def stale_result_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches where a late-arriving stale result overwrote a newer one."""
    return merges.stale_result_overwrites(read_table(spark, data_dir, RESULTS))


def result_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each match's kick-off time and scores."""
    return merges.result_history(read_table(spark, data_dir, RESULTS))


def odds_merge_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches whose stored prices depend on how their ticks were split into files."""
    return merges.odds_merge_drift(read_table(spark, data_dir, ODDS))


def match_summary_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data quality rule violations in the stored matches."""
    return table.find_rule_violations(read_table(spark, data_dir, "match_summary"))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches and columns inserted or updated by consolidating the feeds."""
    matches = read_table(spark, data_dir, "match_summary")
    return table.diff_matches(
        matches, consolidate_feeds(matches, read_feeds(spark, data_dir))
    )


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the landing area's file listing with the queue notifications."""
    return files.file_reconciliation(
        *read_tables(spark, data_dir, "notifications", "feed_files")
    )


def merge_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay from file landing to queue processing, per feed and day."""
    messages, listing = read_tables(spark, data_dir, "notifications", "feed_files")
    return files.merge_delay(triage_messages(messages, listing), listing)


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arrival lag of odds ticks and result versions, per feed and day."""
    listing = read_table(spark, data_dir, "feed_files")
    return files.feed_lateness(read_feeds(spark, data_dir, [ODDS, RESULTS]), listing)


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's outages of more than an hour."""
    return files.feed_gaps(read_table(spark, data_dir, "feed_files"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the column names and types observed in each feed's files."""
    return files.schema_drift(read_table(spark, data_dir, "feed_files"))

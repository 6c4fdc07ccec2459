"""Queries on the ``notifications`` and ``attempts`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchledger.notifications import attempts, parsing, triage
from matchledger.schema import FEEDS
from matchledger.sources.scratch import new_scratch_path
from matchledger.sources.snapshots import SnapshotStore
from matchledger.sources.tables import read_table, read_tables


def parse_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the file location from each delivery's first record."""
    parsed_df = parsing.parse_notifications(
        read_table(spark, data_dir, "notifications")
    )
    record_cols = [
        "bucket",
        "raw_key",
        "event_time",
        "event_name",
        "decoded_key",
        "uri",
        "feed",
    ]
    return parsed_df.select("delivery_id", "messageId", *record_cols)


def decode_object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object key in raw and decoded form, with the file's URI."""
    valid_df = parse_notifications(spark, data_dir).filter(parsing.has_location())
    return valid_df.select("delivery_id", "raw_key", "decoded_key", "uri")


def route_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed for each object key and whether that feed gets merged."""
    valid_df = parse_notifications(spark, data_dir).filter(parsing.has_location())
    is_merged = F.col("feed").isin(*FEEDS).eqNullSafe(True)
    return valid_df.select(
        "delivery_id", "decoded_key", "feed", is_merged.alias("is_merged")
    )


def parse_all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record of every delivery, including those that the handler does not read."""
    records = parsing.parse_all_records(read_table(spark, data_dir, "notifications"))
    record_cols = ["bucket", "decoded_key", "event_time", "event_name"]
    return records.select("delivery_id", "record_no", *record_cols)


def parse_event_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the deliveries that use the event envelope format."""
    messages = read_table(spark, data_dir, "notifications")
    return parsing.parse_event_envelope(
        messages.select("delivery_id", "messageId", "body")
    )


def filter_by_prefix(
    spark: SparkSession, data_dir: str, prefix: str = "book/"
) -> DataFrame:
    """Mark each file as kept or skipped by whether its key is under the bookmaker's prefix."""
    decisions = parsing.filter_by_prefix(parse_notifications(spark, data_dir), prefix)
    return decisions.select("delivery_id", "bucket", "decoded_key", "decision")


def triage_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each delivery and the reason for it."""
    outcomes = triage.triage_messages(
        *read_tables(spark, data_dir, "notifications", "feed_files")
    )
    return outcomes.select(
        "delivery_id", "messageId", "batch_id", "outcome", "reason", "file_seq"
    )


def batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queue batch's counts and the messages to redeliver."""
    outcomes = triage.triage_messages(
        *read_tables(spark, data_dir, "notifications", "feed_files")
    )
    return triage.batch_report(outcomes)


def dead_letters(
    spark: SparkSession, data_dir: str, max_attempts: int = attempts.MAX_ATTEMPTS
) -> DataFrame:
    """Save and return a table of the messages that exhausted their delivery attempts."""
    dead_letters_df = attempts.dead_letters(
        read_table(spark, data_dir, "attempts"), max_attempts
    )
    store = SnapshotStore(spark, new_scratch_path(spark, "dead_letters"))
    return store.save(
        "dead_letters", dead_letters_df.select("messageId", "dead_at", "error_text")
    )


def dead_letter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in which dead letters arrived, with the cumulative backlog."""
    attempts_df = read_table(spark, data_dir, "attempts").select(
        *attempts.ATTEMPT_COLUMNS
    )
    return attempts.dead_letter_alerts(attempts.dead_letters(attempts_df))


def queue_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue's hourly arrivals, departures and depth."""
    return attempts.queue_depth(read_table(spark, data_dir, "attempts"))


def handler_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the handler's hourly error rate, timeouts and durations."""
    return attempts.handler_health(read_table(spark, data_dir, "attempts"))

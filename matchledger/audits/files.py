"""Landing area monitoring: notification reconciliation, latency, outages and schema drift."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.functions.times import (
    DAY,
    HOUR,
    parse_utc,
    period_start,
    seconds_between,
    utc_date,
)
from matchledger.notifications.parsing import has_location, parse_notifications
from matchledger.notifications.triage import PROCESSED
from matchledger.operators.joins import skew_safe_join
from matchledger.operators.ordered import with_window_aggregates, previous
from matchledger.operators.upsert import union_by_name
from matchledger.sources.listing import LOCATION_COLUMNS, filter_known_feeds


def file_reconciliation(messages: DataFrame, listing: DataFrame) -> DataFrame:
    """Label listed or notified files as ``missing``, ``unannounced``, ``once`` or ``repeated``."""
    notified_files = (
        parse_notifications(messages)
        .filter(has_location())
        .groupBy("bucket", F.col("decoded_key").alias("object_key"))
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("messageId").alias("messages"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    file_state = (
        F.when(F.isnull("file_seq"), "missing")
        .when(F.col("deliveries") == 0, "unannounced")
        .when(F.col("deliveries") == 1, "once")
        .otherwise("repeated")
    )
    return (
        listing.select(*LOCATION_COLUMNS, "file_seq")
        .join(notified_files, LOCATION_COLUMNS, "full")
        .fillna(0, ["deliveries", "messages"])
        .withColumn("file_state", file_state)
    )


def merge_delay(outcomes: DataFrame, listing: DataFrame) -> DataFrame:
    """Compute file counts and landing-to-merge delay in seconds, per feed and landing date."""
    merge_times = (
        outcomes.filter(F.col("outcome") == PROCESSED)
        .groupBy("file_seq")
        .agg(F.min_by("received_at", "delivery_id").alias("merged_at"))
    )
    delay = seconds_between("landed_at", "merged_at")
    return (
        filter_known_feeds(listing)
        .join(merge_times, "file_seq", "left")
        .groupBy("feed", utc_date("landed_at").alias("landed_date"))
        .agg(
            F.count("*").alias("landed_files"),
            F.count("merged_at").alias("merged_files"),
            F.avg(delay).alias("mean_delay_seconds"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def feed_lateness(
    feeds: Mapping[str, DataFrame],
    listing: DataFrame,
    threshold_seconds: int = 6 * HOUR,
) -> DataFrame:
    """Compute the lag in seconds from ``modifiedOn`` to landing, per feed and landing date."""
    event_times = [
        df.select(
            F.lit(feed).alias("feed"), "file_seq", parse_utc("modifiedOn").alias("time")
        )
        for feed, df in feeds.items()
    ]
    lag = seconds_between("time", "landed_at")
    landing_times = listing.select("file_seq", "landed_at")
    return (
        skew_safe_join(union_by_name(*event_times), landing_times, "file_seq", "inner")
        .groupBy("feed", utc_date("landed_at").alias("landed_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("time")).alias("untimed_rows"),
            F.count_if(lag > threshold_seconds).alias("late_rows"),
            F.avg(lag).alias("mean_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def feed_gaps(listing: DataFrame, threshold_seconds: int = HOUR) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between consecutive files of a feed.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    landing times need to be sorted, regardless of the number of files.
    """
    periods = (
        filter_known_feeds(listing)
        .groupBy("feed", period_start("landed_at", threshold_seconds).alias("period"))
        .agg(F.min("landed_at").alias("gap_end"), F.max("landed_at").alias("gap_start"))
    )
    window_aggs = {"before": previous("gap_start")}
    day = period_start("period", DAY)
    gap_micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (
        with_window_aggregates(periods, ["feed"], ["period"], window_aggs, block=day)
        .select("feed", "before.gap_start", "gap_end")
        .filter(gap_micros > threshold_seconds * 1_000_000)
        .withColumn("gap_seconds", F.floor(gap_micros / 1_000_000))
    )


def schema_drift(listing: DataFrame) -> DataFrame:
    """Report how often and when each column name and type appears in a feed's readable files."""
    readable_files = filter_known_feeds(listing.filter(F.isnotnull("file_columns")))
    file_counts = readable_files.groupBy("feed").agg(F.count("*").alias("feed_size"))
    return (
        readable_files.select(
            "feed", "landed_at", F.inline(F.array_distinct("file_columns"))
        )
        .filter(F.isnotnull("name"))
        .groupBy("feed", F.col("name").alias("column_name"), "dtype")
        .agg(
            F.count("*").alias("file_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .join(F.broadcast(file_counts), "feed")
        .select(
            "feed",
            "column_name",
            "dtype",
            "file_count",
            (F.col("file_count") / F.col("feed_size")).alias("file_share"),
            "first_landed_at",
            "last_landed_at",
        )
    )

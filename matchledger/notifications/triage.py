"""Assign every delivery an outcome and a reason, so that one bad message never fails a batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.notifications.parsing import has_location, parse_notifications
from matchledger.schema import FEEDS
from matchledger.sources.listing import check_files

PROCESSED = "processed"
SKIPPED = "skipped"
IGNORED = "ignored"
FAILED = "failed"

_MESSAGE_ERRORS = {
    "bad_body": "the body is not a JSON object",
    "no_location": "the first record lacks a bucket or a key",
    "no_feed": "the key has no segment that names a feed",
    "missing_file": "there is no such file",
}


def triage_messages(
    messages: DataFrame, listing: DataFrame, prefix: str = ""
) -> DataFrame:
    """Return the outcome of every delivery, given the file listing of the landing area."""
    return resolve_outcomes(
        route(parse_notifications(messages), prefix), check_files(listing)
    )


def route(parsed: DataFrame, prefix: str = "") -> DataFrame:
    """Classify messages by body alone. ``reason`` is null if a message references a feed file."""
    reason = (
        F.when(~F.col("is_object"), "bad_body")
        .when(~F.col("has_records"), "no_records")
        .when(~has_location().eqNullSafe(True), "no_location")
        .when(~F.col("decoded_key").startswith(prefix), "outside_prefix")
        .when(F.isnull("feed"), "no_feed")
        .when(~F.col("feed").isin(*FEEDS), "other_feed")
    )
    return parsed.select(
        "delivery_id",
        "messageId",
        "batch_id",
        "received_at",
        "bucket",
        F.col("decoded_key").alias("object_key"),
        "feed",
        reason.alias("reason"),
    )


def resolve_outcomes(routed: DataFrame, checked_files: DataFrame) -> DataFrame:
    """Join routed messages to the files they reference, and add ``outcome`` and ``file_seq``.

    A failure also gets a ``cause`` (the file's verdict for a bad file, otherwise the reason) and an
    ``error_text``. A redelivered file is processed again here; the merge ensures that it is applied
    only once.
    """
    verdict = F.col("verdict")
    reason = F.col("reason")
    # Many messages reference no file. To avoid skew, give each a unique join key that matches
    # no file.
    path = F.concat(F.lit("/"), "object_key")
    join_key = F.when(reason.isNull(), path).otherwise(
        F.col("delivery_id").cast("string")
    )
    files = checked_files.select(
        "bucket", path.alias("_path"), "file_seq", "verdict", "error_text"
    )
    file_reason = F.when(verdict.isNull(), "missing_file").when(
        verdict != "ok", "bad_file"
    )
    outcome = (
        F.when(reason.isNull(), PROCESSED)
        .when(reason.isin("no_records", "outside_prefix"), SKIPPED)
        .when(reason == "other_feed", IGNORED)
        .otherwise(FAILED)
    )
    errors = (F.when(reason == name, text) for name, text in _MESSAGE_ERRORS.items())
    return (
        routed.withColumn("_path", join_key)
        .join(files, ["bucket", "_path"], "left")
        .withColumn("reason", F.coalesce(reason, file_reason))
        .select(
            *routed.columns,
            outcome.alias("outcome"),
            "file_seq",
            F.when(outcome == FAILED, F.coalesce(verdict, reason)).alias("cause"),
            F.coalesce("error_text", *errors).alias("error_text"),
        )
    )


def batch_report(outcomes: DataFrame) -> DataFrame:
    """Return each queue batch's counts and the message ids to redeliver, in delivery order.

    A message for another feed counts as processed, since it needs no further work.
    """
    totals = sum_batches(
        to_single_delivery_batches(outcomes.withColumn("merged", F.lit(False)))
    )
    return totals.select("batch_id", "messages", "processed", "failures", "failed_ids")


def to_single_delivery_batches(outcomes: DataFrame) -> DataFrame:
    """Convert each delivery to a batch of one. ``merged`` flags those that merged their file."""
    failed = F.col("outcome") == FAILED
    count_flags = {
        "messages": F.lit(True),
        "processed": F.col("outcome").isin(PROCESSED, IGNORED),
        "failures": failed,
        "merged_files": F.col("merged"),
    }
    array_cols = {
        "failed_deliveries": "delivery_id",
        "failed_ids": "messageId",
        "causes": "cause",
    }
    return outcomes.select(
        "batch_id",
        *(flag.cast("bigint").alias(name) for name, flag in count_flags.items()),
        *(
            F.when(failed, F.array(source)).alias(name)
            for name, source in array_cols.items()
        ),
    )


def sum_batches(parts: DataFrame) -> DataFrame:
    """Aggregate partial batch summaries into one row per batch, with failures in delivery order."""
    count_cols = ("messages", "processed", "failures", "merged_files")
    array_cols = ("failed_deliveries", "failed_ids", "causes")
    failures = F.sort_array(F.flatten(F.collect_list(F.arrays_zip(*array_cols))))
    return parts.groupBy("batch_id").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        *(failures[name].alias(name) for name in array_cols),
    )

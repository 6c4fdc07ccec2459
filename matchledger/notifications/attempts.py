"""Message states, queue metrics and handler health, derived from the handler's attempt log.

The log has one row per processing attempt. Rows can arrive late or be duplicated, but rows with
the same ``attempt_id`` are identical. An interrupted attempt has a null outcome, which is neither
a failure nor a success.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.functions.times import DAY, HOUR, MINUTE, period_start
from matchledger.notifications.triage import FAILED, IGNORED, PROCESSED, SKIPPED
from matchledger.operators.ordered import (
    with_window_aggregates,
    sum_before,
    group_aggregate,
)
from matchledger.operators.reduce import first_rows
from matchledger.sources.scratch import materialize

MAX_ATTEMPTS = 3
TIME_LIMIT_MS = 60_000

ATTEMPT_ORDER = ("attempted_at", "attempt_id")
ATTEMPT_COLUMNS = ("attempt_id", "messageId", "attempted_at", "outcome")


def dead_letters(
    attempts: DataFrame,
    max_attempts: int = MAX_ATTEMPTS,
    order: Sequence[str] = ATTEMPT_ORDER,
) -> DataFrame:
    """Return messages whose first ``max_attempts`` attempts all failed, ignoring later attempts.

    ``dead_at``, ``attempt_id`` and, if present, ``error_text`` describe the last of those failures.
    """
    optional_cols = [name for name in ("error_text",) if name in attempts.columns]
    deduped_df = attempts.select(*ATTEMPT_COLUMNS, *optional_cols).distinct()
    attempt_details = F.struct(
        F.col("attempted_at").alias("dead_at"), "attempt_id", *optional_cols
    )
    return (
        first_rows(deduped_df, ["messageId"], order, max_attempts, "attempt_no")
        .groupBy("messageId")
        .agg(
            F.count_if(_is_failed()).alias("failures"),
            F.max_by(attempt_details, "attempt_no").alias("final"),
        )
        .filter(F.col("failures") == max_attempts)
        .select("messageId", "final.*")
    )


def dead_letter_alerts(
    dead_letters_df: DataFrame, period: int = MINUTE, threshold: int = 1
) -> DataFrame:
    """Return periods with at least ``threshold`` new dead letters, with the cumulative backlog."""
    arrivals = dead_letters_df.groupBy(
        period_start("dead_at", period).alias("period_start")
    ).agg(F.count("*").alias("arrivals"))
    backlog = _add_running_total(arrivals, "period_start", F.col("arrivals"), "backlog")
    return backlog.filter(F.col("arrivals") >= threshold)


def message_states(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Return each message's state (``dead``, ``done`` or ``waiting``) and the state's timestamp."""
    deduped_df = attempts.select(*ATTEMPT_COLUMNS).distinct()
    message_stats = deduped_df.groupBy("messageId").agg(
        _first_success_time().alias("done_at"),
        F.max("attempted_at").alias("last_at"),
        F.count("*").alias("attempt_count"),
    )
    state = F.when(F.isnotnull("dead_at"), "dead").when(F.isnotnull("done_at"), "done")
    return message_stats.join(
        dead_letters(deduped_df, max_attempts), "messageId", "left"
    ).select(
        "messageId",
        state.otherwise("waiting").alias("message_state"),
        F.coalesce("dead_at", "done_at", "last_at").alias("state_at"),
        "attempt_count",
    )


def queue_depth(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Return hourly counts of messages entering and leaving the queue, and the resulting depth.

    A message leaves on its first success or its last allowed attempt, whichever comes first.
    """
    deduped_df = attempts.select("messageId", *ATTEMPT_ORDER).distinct()
    exhausted_df = (
        first_rows(deduped_df, ["messageId"], ATTEMPT_ORDER, max_attempts, "attempt_no")
        .filter(F.col("attempt_no") == max_attempts)
        .select("messageId", F.col("attempted_at").alias("used_up_at"))
    )
    queue_intervals = (
        attempts.groupBy("messageId")
        .agg(F.min("sent_at").alias("entered"), _first_success_time().alias("done_at"))
        .join(exhausted_df, "messageId", "left")
        .select("entered", F.least("done_at", "used_up_at").alias("departed"))
    )
    hourly_counts = (
        queue_intervals.unpivot([], queue_intervals.columns, "move", "moved_at")
        .filter(F.isnotnull("moved_at"))
        .groupBy(period_start("moved_at", HOUR).alias("hour_start"))
        .agg(
            *(
                F.count_if(F.col("move") == name).alias(name)
                for name in queue_intervals.columns
            )
        )
    )
    return _add_running_total(
        hourly_counts, "hour_start", F.col("entered") - F.col("departed"), "depth"
    )


def handler_health(
    attempts: DataFrame, time_limit_ms: int = TIME_LIMIT_MS
) -> DataFrame:
    """Return the handler's hourly load, error rate, timeouts and exact p95 duration."""
    duration = F.col("duration_ms")
    hour = period_start("attempted_at", HOUR).alias("hour_start")
    deduped_df = attempts.select(
        "attempt_id", hour, "batch_id", duration, "outcome"
    ).distinct()
    hourly_stats = deduped_df.groupBy("hour_start").agg(
        F.count("*").alias("attempt_count"),
        F.count_distinct("batch_id").alias("batch_count"),
        F.count_if(_is_failed()).alias("failures"),
        (F.count_if(_is_failed()) / F.count("*")).alias("error_rate"),
        F.count_if(duration >= time_limit_ms).alias("timeouts"),
    )
    return hourly_stats.join(_duration_percentiles(deduped_df), "hour_start", "left")


def _duration_percentiles(attempts: DataFrame) -> DataFrame:
    """Compute p95 and max from a histogram, as Spark's exact percentile holds groups in memory."""
    duration = F.col("duration_ms")
    count = F.col("count")
    histogram = materialize(
        attempts.filter(duration.isNotNull()).groupBy("hour_start", duration).count()
    )
    window_aggs = {"shorter": sum_before(count), "timed": group_aggregate(F.sum, count)}
    duration_seconds = F.floor(duration / 1000)
    cumulative_df = with_window_aggregates(
        histogram, ["hour_start"], ["duration_ms"], window_aggs, block=duration_seconds
    )
    reaches_p95 = (F.col("shorter") + count) * 100 >= F.col("timed") * 95
    return cumulative_df.groupBy("hour_start").agg(
        F.min(F.when(reaches_p95, duration)).alias("p95_duration_ms"),
        F.max(duration).alias("max_duration_ms"),
    )


def _add_running_total(
    df: DataFrame, time_col: str, delta: Column, output_col: str
) -> DataFrame:
    window_aggs = {output_col: sum_before(delta)}
    cumulative_df = with_window_aggregates(
        df, [], [time_col], window_aggs, block=period_start(time_col, DAY)
    )
    return cumulative_df.withColumn(output_col, F.col(output_col) + delta)


def _is_failed() -> Column:
    return F.col("outcome") == FAILED


def _first_success_time() -> Column:
    return F.min(
        F.when(
            F.col("outcome").isin(PROCESSED, SKIPPED, IGNORED), F.col("attempted_at")
        )
    )

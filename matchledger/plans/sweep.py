"""Scan a landing area and merge its files, retrying those that fail."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.notifications.attempts import MAX_ATTEMPTS
from matchledger.notifications.triage import FAILED, PROCESSED
from matchledger.operators.joins import with_join_hint, unseen
from matchledger.plans.ingest import with_landing_order
from matchledger.plans.match_table import FILE_KEY, MERGED_FILES, MatchTable
from matchledger.sources.feeds import FeedSource
from matchledger.sources.landing import LandingArea
from matchledger.sources.listing import LOCATION_COLUMNS, filter_known_feeds
from matchledger.sources.snapshots import Draft, Snapshot

FILE_ATTEMPTS = "file_attempts"
WAITING_FILES = "waiting_files"
DEAD_LETTER_FILES = "dead_files"


def sweep_landing_area(
    table: MatchTable,
    landing_area: LandingArea,
    buckets: Sequence[str] | None = None,
    max_attempts: int = MAX_ATTEMPTS,
) -> Snapshot:
    """Make one merge attempt per feed file in ``buckets`` that is not merged or dead-lettered.

    Failed files are retried even if no new files have landed; see :func:`prepare_attempts`. Once
    the table exists, a sweep with no pending files does not publish a new snapshot.
    """
    with table.draft() as draft, landing_area.listing(buckets) as landed_files:
        files = filter_known_feeds(landed_files).withColumn(
            "file_id", landing_area.file_id()
        )
        pending = draft.hold(
            unseen(files, draft.parent.get(MERGED_FILES), FILE_KEY).select(
                *LOCATION_COLUMNS
            )
        )
        pending = unseen(pending, draft.parent.get(DEAD_LETTER_FILES), LOCATION_COLUMNS)
        if (
            not draft.parent.number
            or draft.parent.folders(WAITING_FILES)
            or not pending.isEmpty()
        ):
            prepare_attempts(table, draft, pending, landing_area, max_attempts)
        return draft.publish()


def prepare_attempts(
    table: MatchTable,
    draft: Draft,
    landed_files: DataFrame,
    source: FeedSource,
    max_attempts: int,
) -> None:
    """Stage one merge attempt for each of ``landed_files`` and each file awaiting a retry.

    Valid files are merged in landing order. Every attempt is logged in ``file_attempts`` with its
    ``file_state`` and either its number of ``matches`` or its ``reason`` and ``error_text``. Failed
    files stay in ``waiting_files`` and move to ``dead_files`` once they reach ``max_attempts``.
    """
    pending = landed_files.withColumn("attempt_no", F.lit(0))
    if (retry_files := draft.parent.get(WAITING_FILES)) is not None:
        pending = pending.unionByName(retry_files.select(*pending.columns))
    pending = pending.groupBy(*LOCATION_COLUMNS).agg(
        (F.max("attempt_no") + 1).alias("attempt_no")
    )
    pending, pending_count = draft.hold_and_count(pending)

    feeds = draft.enter_context(source.fetch(pending))
    verdict = F.coalesce("verdict", F.lit("missing_file"))
    is_valid = verdict == "ok"
    is_last_attempt = F.col("attempt_no") >= max_attempts
    file_state = (
        F.when(is_valid, "merged").when(is_last_attempt, "dead").otherwise("waiting")
    )
    attempts = draft.hold(
        pending.join(
            with_join_hint(feeds.checked_files(), pending_count),
            LOCATION_COLUMNS,
            "left",
        ).select(
            *pending.columns,
            "feed",
            "file_seq",
            F.when(is_valid, PROCESSED).otherwise(FAILED).alias("outcome"),
            F.when(~is_valid, verdict).alias("reason"),
            F.current_timestamp().alias("attempted_at"),
            F.lit(draft.number).alias("snapshot_no"),
            file_state.alias("file_state"),
            "error_text",
        )
    )
    merged_files = table.merge(
        draft, feeds, with_landing_order(attempts.filter("file_state = 'merged'"))
    )
    match_counts = with_join_hint(merged_files.drop("arrival"), pending_count)
    draft.append(FILE_ATTEMPTS, attempts.join(match_counts, "file_seq", "left"))
    draft.replace(WAITING_FILES, attempts.filter("file_state = 'waiting'"))
    dead_letter_files = attempts.filter("file_state = 'dead'").withColumnRenamed(
        "attempted_at", "dead_at"
    )
    draft.append(DEAD_LETTER_FILES, dead_letter_files)
    draft.warn_about(DEAD_LETTER_FILES, "files used up their attempts")

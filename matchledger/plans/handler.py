"""Queue handler that merges the files referenced by a batch of messages and logs each outcome."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.notifications.attempts import MAX_ATTEMPTS, dead_letters
from matchledger.notifications.parsing import parse_notifications
from matchledger.notifications.triage import (
    PROCESSED,
    to_single_delivery_batches,
    route,
    resolve_outcomes,
    sum_batches,
)
from matchledger.operators.joins import filter_log_by_keys, with_join_hint
from matchledger.operators.upsert import union_by_name
from matchledger.plans.match_table import MERGED_FILES, MatchTable
from matchledger.sources.feeds import FeedSource
from matchledger.sources.listing import LOCATION_COLUMNS
from matchledger.sources.ranges import KeyRanges
from matchledger.sources.snapshots import Draft, Snapshot

DELIVERIES = "deliveries"
BATCHES = "batches"
DEAD_LETTERS = "dead_letters"


def handle_messages(
    table: MatchTable,
    messages: DataFrame,
    source: FeedSource,
    prefix: str = "",
    max_attempts: int = MAX_ATTEMPTS,
) -> Snapshot:
    """Merge each file referenced by ``messages`` exactly once, in delivery order.

    An invalid message or file does not fail the others. Three tables are published with the match
    table: ``deliveries`` (each delivery's outcome and any error), ``batches`` (the message ids to
    redeliver per queue batch, with reasons) and ``dead_letters`` (messages that failed their first
    ``max_attempts`` deliveries).

    Args:
        messages: ``delivery_id``, ``messageId``, ``batch_id``, ``received_at`` and ``body``.
            Previously handled deliveries are ignored.
        source: Feed tables with a listing, or a landing area.
        prefix: Messages whose object keys do not start with this prefix are skipped.
    """
    with table.draft() as draft:
        prepare_messages(table, draft, messages, source, prefix, max_attempts)
        return draft.publish()


def prepare_messages(
    table: MatchTable,
    draft: Draft,
    messages: DataFrame,
    source: FeedSource,
    prefix: str = "",
    max_attempts: int = MAX_ATTEMPTS,
) -> None:
    """Stage the changes for :func:`handle_messages` in a draft for the caller to publish."""
    routed, routed_count = draft.hold_and_count(
        route(parse_notifications(messages), prefix)
    )
    prior_deliveries = None
    if (delivery_log := draft.parent.search(DELIVERIES, routed)) is not None:
        prior_deliveries, prior_count = draft.hold_and_count(
            filter_log_by_keys(delivery_log, routed, ["messageId"])
        )
        routed = routed.join(
            with_join_hint(prior_deliveries, prior_count), "delivery_id", "left_anti"
        )

    search_merged_files = partial(draft.parent.search, MERGED_FILES)
    feeds = draft.enter_context(
        source.fetch(routed.filter(F.isnull("reason")), search_merged_files)
    )
    checked_files = with_join_hint(feeds.checked_files(), routed_count)
    outcomes = draft.append_now(
        DELIVERIES, resolve_outcomes(routed, checked_files), key="messageId"
    )
    files = (
        outcomes.filter(F.col("outcome") == PROCESSED)
        .groupBy("feed", "file_seq", *LOCATION_COLUMNS)
        .agg(F.min("delivery_id").alias("arrival"))
    )
    merged_arrivals = with_join_hint(
        table.merge(draft, feeds, files).select("arrival"), routed_count
    )
    joined_outcomes = outcomes.join(
        merged_arrivals, F.col("delivery_id") == F.col("arrival"), "left"
    )
    batches = sum_batches(
        to_single_delivery_batches(
            joined_outcomes.withColumn("merged", F.isnotnull("arrival"))
        )
    )
    draft.fold_in(BATCHES, batches, KeyRanges(F.col("batch_id")), sum_batches)
    draft.append(
        DEAD_LETTERS,
        _find_new_dead_letters(outcomes, routed_count, prior_deliveries, max_attempts),
    )
    draft.warn_about(DEAD_LETTERS, "messages used up their deliveries")


def _find_new_dead_letters(
    outcomes: DataFrame,
    max_rows: int,
    prior_deliveries: DataFrame | None,
    max_attempts: int,
) -> DataFrame:
    """Return dead letters whose last allowed delivery is in ``outcomes`` (at most ``max_rows``)."""
    history = (
        outcomes
        if prior_deliveries is None
        else union_by_name(outcomes, prior_deliveries)
    )
    column_mapping = {"delivery_id": "attempt_id", "received_at": "attempted_at"}
    attempts = history.withColumnsRenamed(column_mapping)
    dead_letters_df = dead_letters(attempts, max_attempts, order=["attempt_id"])
    dead_letters_df = dead_letters_df.withColumnRenamed("attempt_id", "delivery_id")
    reasons = with_join_hint(outcomes.select("delivery_id", "reason"), max_rows)
    return dead_letters_df.join(reasons, "delivery_id")

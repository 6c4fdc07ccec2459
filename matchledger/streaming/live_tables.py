"""Live tables: streaming aggregates that stay correct with late or out-of-order data.

Late rows must never be dropped, so no watermark could evict Spark's streaming state, and that state
would duplicate the table. Instead, each micro-batch is aggregated independently and merged with the
stored rows of only the affected partitions.

Every job takes the stream, its checkpoint location, the target store and, to run continuously,
an ``interval``; see :func:`matchledger.streaming.sink.publish_batches`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchledger.functions.columns import all_not_null
from matchledger.functions.picks import earliest
from matchledger.functions.times import HOUR, period_start
from matchledger.notifications.attempts import (
    ATTEMPT_COLUMNS,
    MAX_ATTEMPTS,
    message_states,
)
from matchledger.notifications.parsing import has_location, parse_notifications
from matchledger.operators.joins import filter_log_by_keys, unseen
from matchledger.operators.reduce import get_latest_rows
from matchledger.plans import deltas
from matchledger.schema import FEEDS
from matchledger.sources.ranges import KeyRanges
from matchledger.sources.scratch import materialize
from matchledger.sources.snapshots import Draft, SnapshotStore
from matchledger.streaming.sink import publish_batches

BET_TOTALS = "bet_totals"
LATEST_MATCHES = "latest_matches"
OPEN_CLOSE_PRICES = "open_close_prices"
HOURLY_TURNOVER = "hourly_turnover"
NEW_FILES = "new_files"
MESSAGE_STATES = "message_states"
SEEN_ATTEMPTS = "seen_attempts"


def keep_bet_totals(
    bets: DataFrame, checkpoint: str, store: SnapshotStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``bet_totals``: the count, turnover and win/loss of settled bets per match."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        totals = deltas.bet_totals(batch_df.filter(F.isnotnull("MatchId")), per=())
        draft.fold_in(
            BET_TOTALS,
            totals,
            _match_key_ranges(),
            lambda df: _sum_by_keys(df, "MatchId"),
        )

    return publish_batches(
        bets, store, checkpoint, process_batch, interval, idempotent=False
    )


def keep_latest_matches(
    results: DataFrame,
    checkpoint: str,
    store: SnapshotStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``latest_matches``: the latest version of each match, regardless of arrival order."""

    def get_latest_versions(df: DataFrame) -> DataFrame:
        return get_latest_rows(
            df, ["MatchId"], ["ModifiedOn", "row_id"], df.columns[1:]
        )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        valid_results = batch_df.filter(F.isnotnull("matchId"))
        versions = deltas.latest_match(valid_results, per=(), keep=deltas.VERSION_ORDER)
        versions = versions.withColumnRenamed("modifiedOn", "ModifiedOn")
        draft.fold_in(
            LATEST_MATCHES, versions, _match_key_ranges(), get_latest_versions
        )

    return publish_batches(results, store, checkpoint, process_batch, interval)


def keep_open_close_prices(
    odds: DataFrame, checkpoint: str, store: SnapshotStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``open_close_prices``: the true opening and latest live prices of each match.

    The ``landmarks`` column stores the underlying boundary ticks for comparison with later ticks.
    """

    def to_prices(boundary_ticks: DataFrame) -> DataFrame:
        return deltas.boundary_ticks_to_prices(
            boundary_ticks.withColumn("landmarks", F.struct("*"))
        )

    def merge_prices(df: DataFrame) -> DataFrame:
        return to_prices(deltas.merge_boundary_ticks(df.select("landmarks.*")))

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        boundary_ticks = deltas.get_boundary_ticks(
            batch_df.filter(F.isnotnull("matchId")), per=()
        )
        draft.fold_in(
            OPEN_CLOSE_PRICES,
            to_prices(boundary_ticks),
            _match_key_ranges(),
            merge_prices,
        )

    return publish_batches(odds, store, checkpoint, process_batch, interval)


def get_match_leagues(results: DataFrame) -> DataFrame:
    """Return a materialized lookup of the latest non-null ``LeagueId`` for each match."""
    valid_results = results.filter(all_not_null("matchId", "leagueId"))
    latest = get_latest_rows(
        valid_results, ["matchId"], deltas.VERSION_ORDER, ["leagueId"]
    )
    return materialize(latest.toDF("MatchId", "LeagueId"))


def keep_hourly_turnover(
    bets: DataFrame,
    checkpoint: str,
    store: SnapshotStore,
    leagues: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``hourly_turnover``: settled stakes by league and hour of placement.

    ``leagues`` is the lookup returned by :func:`get_match_leagues`.
    """

    def sum_by_league_and_hour(df: DataFrame) -> DataFrame:
        return _sum_by_keys(df, "LeagueId", "hour_start")

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        placed_bets = batch_df.filter(F.isnotnull("PlacedOn"))
        placed_bets = placed_bets.withColumn(
            "hour_start", period_start("PlacedOn", HOUR)
        )
        # Pre-aggregate to avoid join skew: even the busiest match has only one row per hour.
        match_totals = deltas.bet_totals(placed_bets, per=["hour_start"]).join(
            leagues, "MatchId", "left"
        )
        turnover = F.col("TurnOver_SGD").alias("turnover")
        hourly_totals = sum_by_league_and_hour(
            match_totals.select("LeagueId", "hour_start", "bet_rows", turnover)
        )
        draft.fold_in(
            HOURLY_TURNOVER,
            hourly_totals,
            _time_key_ranges("hour_start"),
            sum_by_league_and_hour,
        )

    return publish_batches(
        bets, store, checkpoint, process_batch, interval, idempotent=False
    )


def keep_new_files(
    messages: DataFrame,
    checkpoint: str,
    store: SnapshotStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``new_files``: one row per announced feed file, with its first delivery."""
    file_keys = ["bucket", "decoded_key"]
    delivery = F.struct("delivery_id", "messageId", "received_at")

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch_files = (
            parse_notifications(batch_df)
            .filter(has_location() & F.col("feed").isin(*FEEDS))
            .groupBy(*file_keys, "feed")
            .agg(earliest(delivery, ["delivery_id"]).alias("first"))
            .select(*file_keys, "feed", "first.*")
        )
        batch_files = draft.hold(batch_files)
        new_files = unseen(
            batch_files, draft.parent.search(NEW_FILES, batch_files), file_keys
        )
        draft.append(NEW_FILES, new_files, key="decoded_key")

    return publish_batches(messages, store, checkpoint, process_batch, interval)


def keep_message_states(
    attempts: DataFrame,
    checkpoint: str,
    store: SnapshotStore,
    max_attempts: int = MAX_ATTEMPTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``message_states``: whether each message is done, waiting or dead.

    A late record can change which attempts were a message's first, so attempts are also stored in
    ``seen_attempts``, and the state of each message in a batch is recomputed from its full history.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch_attempts, row_count = draft.hold_and_count(batch_df.distinct())
        seen_attempts = draft.parent.search(SEEN_ATTEMPTS, batch_attempts)
        if seen_attempts is None:
            states = message_states(batch_attempts, max_attempts)
            affected_partitions = set()
        else:
            prior_attempts = draft.hold(
                filter_log_by_keys(seen_attempts, batch_attempts, ["messageId"])
            )
            history = batch_attempts.unionByName(prior_attempts)
            # A state's timestamp comes from one of its attempts, so only their partitions can hold it.
            partition_stats = draft.parent.statistics(MESSAGE_STATES)
            affected_partitions = _time_key_ranges("attempted_at").touched(
                partition_stats, history
            )
            stored_states = draft.parent.read(MESSAGE_STATES, affected_partitions)
            unchanged_states = stored_states.join(
                batch_attempts.select("messageId").distinct(), "messageId", "left_anti"
            )
            states = message_states(history, max_attempts).unionByName(unchanged_states)
            batch_attempts = batch_attempts.join(
                prior_attempts, "attempt_id", "left_anti"
            )
        draft.append(SEEN_ATTEMPTS, batch_attempts, key="messageId")
        draft.replace_ranges(
            MESSAGE_STATES,
            states,
            _time_key_ranges("state_at"),
            affected_partitions,
            row_count,
        )

    return publish_batches(
        attempts.select(*ATTEMPT_COLUMNS), store, checkpoint, process_batch, interval
    )


def _sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(*sums)


def _match_key_ranges() -> KeyRanges:
    return KeyRanges(F.col("MatchId"))


def _time_key_ranges(timestamp_col: str) -> KeyRanges:
    return KeyRanges(F.unix_seconds(timestamp_col))

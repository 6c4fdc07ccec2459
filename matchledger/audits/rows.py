"""Row-level feed audits: rejected rows and feed coverage per match."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.functions.betting import validation_rules, is_valid_row
from matchledger.operators.upsert import union_by_name
from matchledger.schema import BETS, FEED_MATCH_ID, ODDS, RESULTS
from matchledger.sources.snapshots import Snapshot, SnapshotStore

KEPT = "kept"


def with_rejection_reason(df: DataFrame, feed: str) -> DataFrame:
    """Add ``reason``: the first validation rule that a row fails, or ``kept`` if it passes all."""
    rules = validation_rules(feed) | {"no_match_id": F.isnotnull(FEED_MATCH_ID[feed])}
    failures = (F.when(~rule.eqNullSafe(True), name) for name, rule in rules.items())
    return df.withColumn("reason", F.coalesce(*failures, F.lit(KEPT)))


def save_rejected_rows(
    store: SnapshotStore, feeds: Mapping[str, DataFrame]
) -> Snapshot:
    """Publish the rejected rows, with their rejection reason, as ``rejected_<feed>``."""
    with store.draft() as draft:
        for feed, df in feeds.items():
            rejected = with_rejection_reason(df, feed).filter(F.col("reason") != KEPT)
            draft.replace(f"rejected_{feed}", rejected)
        return draft.publish()


def count_by_reason(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count accepted and rejected rows per feed, file and reason."""
    reasons = [
        with_rejection_reason(df, feed).select(
            F.lit(feed).alias("feed"), "file_seq", "reason"
        )
        for feed, df in feeds.items()
    ]
    by_reason = union_by_name(*reasons).groupBy("feed", "file_seq", "reason")
    return by_reason.agg(F.count("*").alias("row_count"))


def feed_coverage(
    feeds: Mapping[str, DataFrame], stored_matches: DataFrame
) -> DataFrame:
    """Count each feed's valid rows per match. An orphan match has bets but no known sport."""
    match_refs = [
        df.filter(is_valid_row(feed)).select(
            F.col(FEED_MATCH_ID[feed]).alias("MatchId"), F.lit(feed).alias("feed")
        )
        for feed, df in feeds.items()
    ]
    source = F.col("feed")
    n_bets, n_results, n_odds = (
        F.count_if(source == feed) for feed in (BETS, RESULTS, ODDS)
    )
    return (
        union_by_name(*match_refs, stored_matches.select("MatchId", "SportId"))
        .filter(F.isnotnull("MatchId"))
        .groupBy("MatchId")
        .agg(
            n_bets.alias("bet_rows"),
            n_results.alias("result_rows"),
            n_odds.alias("odds_rows"),
            (F.count_if(source.isNull()) > 0).alias("is_stored"),
            ((n_bets > 0) & (n_results == 0) & (F.count("SportId") == 0)).alias(
                "is_orphan"
            ),
        )
        .filter(F.greatest("bet_rows", "result_rows", "odds_rows") > 0)
    )

"""Audits of overwrites and drift caused by merging in arrival order instead of event order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.functions.betting import is_valid_row
from matchledger.functions.columns import all_not_null, any_of
from matchledger.functions.picks import latest_value
from matchledger.operators.conform import empty_table
from matchledger.operators.ordered import (
    following,
    with_window_aggregates,
    previous,
    count_before,
)
from matchledger.plans.deltas import VERSION_ORDER, odds_open_close
from matchledger.plans.fold import consolidate_feeds
from matchledger.schema import (
    FIRST_COLUMNS,
    LAST_COLUMNS,
    MATCH_SCHEMA,
    ODDS,
    RESULT_COLUMN_MAPPING,
    RESULTS,
    SCORE_COLUMNS,
)

_FEED_SCORE_COLUMNS = [RESULT_COLUMN_MAPPING[name] for name in SCORE_COLUMNS]


def stale_result_overwrites(results: DataFrame) -> DataFrame:
    """Find matches whose last results file contains an older version than an earlier file."""
    version = F.struct("row_id", "file_seq", "modifiedOn", *_FEED_SCORE_COLUMNS)
    applied = F.col("applied")
    newest = F.col("newest")
    has_conflict = any_of(
        applied[score] != newest[score] for score in _FEED_SCORE_COLUMNS
    )
    return (
        results.filter(is_valid_row(RESULTS) & F.isnotnull("matchId"))
        .groupBy(F.col("matchId").alias("MatchId"))
        .agg(
            latest_value(version, ["file_seq", "modifiedOn", "row_id"]).alias(
                "applied"
            ),
            latest_value(version, ["modifiedOn", "file_seq", "row_id"]).alias("newest"),
        )
        .filter(applied["file_seq"] != newest["file_seq"])
        .select(
            "MatchId",
            applied["file_seq"].alias("applied_file_seq"),
            applied["modifiedOn"].alias("applied_modified"),
            newest["file_seq"].alias("newest_file_seq"),
            newest["modifiedOn"].alias("newest_modified"),
            has_conflict.eqNullSafe(True).alias("score_conflict"),
        )
    )


def result_history(results: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each match's kick-off time and scores."""
    columns = {
        name: RESULT_COLUMN_MAPPING[name] for name in ("KickOffTime", *SCORE_COLUMNS)
    }
    versions = results.filter(
        is_valid_row(RESULTS) & all_not_null("matchId", "modifiedOn")
    )
    versions = versions.select("matchId", *VERSION_ORDER, *columns.values())
    lagged = with_window_aggregates(
        versions, ["matchId"], VERSION_ORDER, {"was": previous(*columns.values())}
    )
    changes = lagged.filter(~F.col("was").eqNullSafe(F.struct(*columns.values())))
    window_aggs = {"earlier": count_before(), "next": following("modifiedOn")}
    return with_window_aggregates(
        changes, ["matchId"], VERSION_ORDER, window_aggs, like=versions
    ).select(
        F.col("matchId").alias("MatchId"),
        (F.col("earlier") + 1).alias("version_no"),
        *(F.col(source).alias(name) for name, source in columns.items()),
        F.col("modifiedOn").alias("valid_from"),
        F.col("next.modifiedOn").alias("valid_to"),
    )


def odds_merge_drift(odds: DataFrame) -> DataFrame:
    """Find matches whose prices differ between a file-by-file merge and a full recompute."""

    def build_price_struct(alias: str) -> Column:
        fields = F.struct(*FIRST_COLUMNS).alias("first"), F.struct(*LAST_COLUMNS).alias(
            "last"
        )
        return F.struct(*fields).alias(alias)

    merged = consolidate_feeds(
        empty_table(odds.sparkSession, MATCH_SCHEMA), {ODDS: odds}
    )
    recomputed = odds_open_close(odds, per=())
    return (
        merged.select("MatchId", build_price_struct("merged"))
        .join(recomputed.select("MatchId", build_price_struct("whole")), "MatchId")
        .filter(F.col("merged") != F.col("whole"))
        .select(
            "MatchId",
            (F.col("merged.first") != F.col("whole.first")).alias("opening_differs"),
            (F.col("merged.last") != F.col("whole.last")).alias("last_differs"),
            F.col("merged.first.FirstOddsId").alias("merged_first_id"),
            F.col("whole.first.FirstOddsId").alias("whole_first_id"),
            F.col("merged.last.LastOddsId").alias("merged_last_id"),
            F.col("whole.last.LastOddsId").alias("whole_last_id"),
        )
    )

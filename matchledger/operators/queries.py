"""Queries that apply the generic operators to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from matchledger.operators import conform, reduce, upsert
from matchledger.schema import MATCH_SCHEMA, RESULT_COLUMN_MAPPING
from matchledger.sources.tables import read_table, read_tables

_FINAL_SCORES = ("FinalHomeScore", "FinalAwayScore")


def _rename_result_columns(results: DataFrame) -> DataFrame:
    """Rename result columns to the match table's column names."""
    mapping = {
        "MatchId": "matchId",
        **RESULT_COLUMN_MAPPING,
        "ModifiedOn": "modifiedOn",
    }
    return results.withColumnsRenamed(
        {source: name for name, source in mapping.items()}
    )


def align_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the result archive to the match table's column names and types."""
    archive = _rename_result_columns(read_table(spark, data_dir, "match_archive"))
    return conform.align_types(archive, MATCH_SCHEMA)


def upsert_coalesce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scores and venue from each match's latest archive row into the stored summary."""
    stored, archive = read_tables(spark, data_dir, "match_summary", "match_archive")
    base = stored.select("MatchId", *_FINAL_SCORES, "LeagueId", "TurnOver_SGD")
    versions = _rename_result_columns(archive)
    delta = reduce.get_latest_rows(
        versions, ["MatchId"], ["row_id"], [*_FINAL_SCORES, "venue"]
    )
    return upsert.upsert_coalesce(base, delta, "MatchId")


def upsert_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's first announced kick-off and latest scores, ignoring arrival order."""
    stored, results = read_tables(spark, data_dir, "match_summary", "match_result")
    shared_cols = ["KickOffTime", *_FINAL_SCORES, "ModifiedOn"]
    base = stored.select("MatchId", "BetType", *shared_cols)
    delta = _rename_result_columns(results).select(
        "MatchId", "LeagueId", *shared_cols, "row_id"
    )
    merged = upsert.upsert_by_recency(
        base, delta, "MatchId", "ModifiedOn", oldest=["KickOffTime"], tiebreak="row_id"
    )
    return merged.select("MatchId", "BetType", "LeagueId", *shared_cols)


def first_last_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oldest and newest non-null value of every price, per match and market."""
    odds = read_table(spark, data_dir, "odds")
    market_keys = ["matchId", "betType"]
    price_cols = ["odds1", "odds2", "com1", "comX", "com2"]
    return reduce.first_last_non_null(
        odds, market_keys, price_cols, "modifiedOn", ["row_id"]
    )

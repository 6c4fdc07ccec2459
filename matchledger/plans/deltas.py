"""Aggregate feed rows into deltas: one row per file and match, using the match table's columns.

Each delta is a single aggregation. ``per`` lists the columns that identify a file; if it is empty,
all rows are treated as one file. Rows with a null match id form one delta per file.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchledger.functions.betting import bet_turnover, bet_winlost, is_valid_row
from matchledger.operators.conform import empty_table
from matchledger.operators.reduce import get_latest_rows
from matchledger.operators.upsert import union_by_name
from matchledger.schema import (
    BETS,
    BIGINT,
    MATCH_SCHEMA,
    ODDS,
    ODDS_COLUMNS,
    PRICE_COLUMN_MAPPING,
    RESULT_COLUMN_MAPPING,
    RESULTS,
    STRING,
)

PER_FILE = ("file_seq",)

# Sort order for ticks and result versions. The timestamp is compared as a string, never parsed.
VERSION_ORDER = ("modifiedOn", "row_id")

_BOUNDARY_TICK_AGGREGATES = {
    "opening": F.min,
    "closing": F.max,
    "earliest": F.min,
    "ModifiedOn": F.max,
}


def bet_totals(bets: DataFrame, per: Sequence[str] = PER_FILE) -> DataFrame:
    """Compute the count (``bet_rows``), turnover and win/loss of each match's settled bets."""
    return (
        bets.filter(is_valid_row(BETS))
        .groupBy(*per, "MatchId")
        .agg(
            F.count("*").alias("bet_rows"),
            F.sum(bet_turnover()).alias("TurnOver_SGD"),
            F.sum(bet_winlost()).alias("Winlost_SGD"),
        )
    )


def bets_rollup(bets: DataFrame, per: Sequence[str] = PER_FILE) -> DataFrame:
    """Compute the bets delta: each match's turnover and win/loss increments from settled bets."""
    return bet_totals(bets, per).drop("bet_rows")


def latest_match(
    results: DataFrame, per: Sequence[str] = PER_FILE, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute the results delta: each match's latest version in a tracked sport, including nulls.

    ``keep`` lists additional feed columns to copy from that version.
    """
    columns = [*RESULT_COLUMN_MAPPING.values(), *keep]
    valid_results = results.filter(is_valid_row(RESULTS))
    latest = get_latest_rows(valid_results, [*per, "matchId"], VERSION_ORDER, columns)
    return latest.toDF(*per, "MatchId", *RESULT_COLUMN_MAPPING, *keep)


def odds_open_close(
    odds: DataFrame, per: Sequence[str] = PER_FILE, missing_price: float | None = 0.0
) -> DataFrame:
    """Compute the odds delta: each match's first pre-match and last live prices.

    Opening and closing prices each come from a single tick of either market. A null price or a
    missing tick yields ``missing_price``; values are never filled from other ticks.
    """
    return boundary_ticks_to_prices(get_boundary_ticks(odds, per), missing_price)


def get_boundary_ticks(odds: DataFrame, per: Sequence[str] = PER_FILE) -> DataFrame:
    """Return each match's opening, closing and earliest ticks as structs, sort key first."""
    is_live = F.col("liveIndicator")
    quote = F.struct(*VERSION_ORDER, "oddsId", *PRICE_COLUMN_MAPPING.values())
    candidates = {
        "opening": F.when(~is_live, quote),
        "closing": F.when(is_live, quote),
        "earliest": F.struct(*VERSION_ORDER, "betType"),
        "ModifiedOn": F.col("modifiedOn"),
    }
    return (
        odds.filter(is_valid_row(ODDS))
        .groupBy(*per, F.col("matchId").alias("MatchId"))
        .agg(
            *(
                agg_func(candidates[name]).alias(name)
                for name, agg_func in _BOUNDARY_TICK_AGGREGATES.items()
            )
        )
    )


def merge_boundary_ticks(boundary_ticks: DataFrame) -> DataFrame:
    """Merge partial boundary ticks into each match's overall boundary ticks."""
    aggs = (
        agg_func(name).alias(name)
        for name, agg_func in _BOUNDARY_TICK_AGGREGATES.items()
    )
    return boundary_ticks.groupBy("MatchId").agg(*aggs)


def boundary_ticks_to_prices(
    boundary_ticks: DataFrame, missing_price: float | None = 0.0
) -> DataFrame:
    """Flatten boundary ticks into the match table's odds columns."""
    default_price = F.lit(missing_price).cast("double")
    values = {"BetType": F.col("earliest.betType"), "ModifiedOn": F.col("ModifiedOn")}
    for prefix, tick in (("First", "opening"), ("Last", "closing")):
        values[f"{prefix}OddsId"] = F.col(f"{tick}.oddsId")
        for price, source in PRICE_COLUMN_MAPPING.items():
            values[prefix + price] = F.coalesce(f"{tick}.{source}", default_price)
    keys = [
        name for name in boundary_ticks.columns if name not in _BOUNDARY_TICK_AGGREGATES
    ]
    return boundary_ticks.select(
        *keys, *(values[name].alias(name) for name in ODDS_COLUMNS)
    )


def compute_feed_deltas(
    feed: str,
    rows: DataFrame,
    per: Sequence[str] = PER_FILE,
    missing_price: float | None = 0.0,
) -> DataFrame:
    """Compute the deltas for the given feed."""
    if feed == ODDS:
        return odds_open_close(rows, per, missing_price)
    return {BETS: bets_rollup, RESULTS: latest_match}[feed](rows, per)


def build_change_log(deltas: Mapping[str, DataFrame]) -> DataFrame:
    """Union several feeds' deltas into one table; columns a feed does not populate are null."""
    labelled = [rows.withColumn("feed", F.lit(feed)) for feed, rows in deltas.items()]
    schema = StructType().add("feed", STRING).add("file_seq", BIGINT)
    schema = StructType([*schema, *MATCH_SCHEMA])
    combined = union_by_name(empty_table(labelled[0].sparkSession, schema), *labelled)
    return combined.selectExpr(*schema.names)

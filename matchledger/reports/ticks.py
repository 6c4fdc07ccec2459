"""Time series reports on the odds feed, per match and market, ordered by event time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.functions.betting import (
    MARKET_PRICES,
    home_price,
    is_quoted,
    is_tracked_market,
)
from matchledger.functions.columns import all_not_null, evaluate_once
from matchledger.functions.picks import earliest, latest_value
from matchledger.functions.times import MINUTE, parse_utc, period_start, seconds_between
from matchledger.operators.ordered import (
    WindowAggregate,
    following,
    last_non_null_before,
    with_window_aggregates,
    previous,
)
from matchledger.operators.reduce import get_latest_rows
from matchledger.operators.upsert import union_by_name
from matchledger.plans.deltas import VERSION_ORDER

MARKET_KEY = ("matchId", "betType")
TICK_ORDER = ("time", "row_id")


def get_timed_ticks(odds: DataFrame) -> DataFrame:
    """Return the ticks of tracked markets that have a match id and a valid ``time``."""
    parsed = odds.withColumn("time", evaluate_once(parse_utc("modifiedOn")))
    return parsed.filter(is_tracked_market() & all_not_null("matchId", "time"))


def get_priced_ticks(odds: DataFrame) -> DataFrame:
    """Return the timestamped ticks that have a valid home ``price`` (greater than 1)."""
    return get_timed_ticks(
        odds.withColumn("price", home_price()).filter(F.col("price") > 1)
    )


def odds_candles(odds: DataFrame, period: int = 15 * MINUTE) -> DataFrame:
    """Compute the open, high, low and close (OHLC) home price per market and period."""
    return (
        get_priced_ticks(odds)
        .groupBy(*MARKET_KEY, period_start("time", period).alias("period_start"))
        .agg(
            earliest("price", TICK_ORDER).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            latest_value("price", TICK_ORDER).alias("close_price"),
            F.count("*").alias("ticks"),
            F.count_if("liveIndicator").alias("live_ticks"),
        )
    )


def odds_jumps(odds: DataFrame, factor: float = 1.25) -> DataFrame:
    """Find ticks whose home price is at least ``factor`` times above or below the previous one."""
    aggregates = {"before": previous("price", "time")}
    price = F.col("price")
    previous_price = F.col("before.price")
    ticks = get_priced_ticks(odds).select(
        *MARKET_KEY, *TICK_ORDER, "price", "liveIndicator"
    )
    return (
        _with_market_aggregates(ticks, odds, aggregates)
        .filter((price >= factor * previous_price) | (previous_price >= factor * price))
        .select(
            "row_id",
            *MARKET_KEY,
            "liveIndicator",
            price,
            previous_price.alias("previous_price"),
            seconds_between("before.time", "time").alias("seconds_between"),
        )
    )


def market_suspensions(odds: DataFrame) -> DataFrame:
    """Find the intervals in which a market sent only placeholder ticks.

    A suspension's placeholders and the tick that ends it share the same preceding quoted tick, so
    that tick's ``row_id`` is used as the grouping key.
    """
    is_open = F.col("is_open")
    has_quote = is_quoted().eqNullSafe(True).alias("is_open")
    ticks = get_timed_ticks(odds).select(*MARKET_KEY, *TICK_ORDER, has_quote)
    aggregates = {
        "last_open": last_non_null_before(F.when(is_open, F.col("row_id"))),
        "before": previous("is_open"),
    }
    return (
        _with_market_aggregates(ticks, odds, aggregates)
        .filter(~is_open | ~F.col("before.is_open"))
        .groupBy(*MARKET_KEY, "last_open")
        .agg(
            earliest("row_id", TICK_ORDER).alias("first_row_id"),
            F.min("time").alias("closed_at"),
            F.max(F.when(is_open, F.col("time"))).alias("reopened_at"),
            F.count_if(~is_open).alias("ticks"),
        )
        .withColumn("closed_seconds", seconds_between("closed_at", "reopened_at"))
        .select(
            "first_row_id",
            *MARKET_KEY,
            "closed_at",
            "reopened_at",
            "closed_seconds",
            "ticks",
        )
    )


def get_kick_off_times(results: DataFrame) -> DataFrame:
    """Return each match's ``kick_off`` from the latest version that has a valid one."""
    parsed = results.withColumn("kick_off", parse_utc("kickOffTime"))
    valid_results = parsed.filter(all_not_null("matchId", "kick_off"))
    return get_latest_rows(valid_results, ["matchId"], VERSION_ORDER, ["kick_off"])


def closing_line(odds: DataFrame, results: DataFrame) -> DataFrame:
    """Compute each market's last and time-weighted mean home price before kick-off.

    The kick-off time is unioned in as each market's first row and forward-filled, which avoids
    shuffling the ticks a second time for a join.
    """
    markets = F.explode(F.lit(list(MARKET_PRICES)))
    ticks = get_priced_ticks(odds).select(*MARKET_KEY, *TICK_ORDER, "price")
    timeline = union_by_name(
        ticks, get_kick_off_times(results).withColumn("betType", markets)
    )
    aggregates = {
        "after": following("time"),
        "kick_off": last_non_null_before(F.col("kick_off")),
    }
    duration = seconds_between("time", F.least("after.time", "kick_off"))
    return (
        _with_market_aggregates(timeline, odds, aggregates)
        .filter(F.col("time") < F.col("kick_off"))
        .groupBy(*MARKET_KEY, "kick_off")
        .agg(
            F.max("time").alias("closing_at"),
            latest_value("price", TICK_ORDER).alias("closing_price"),
            (F.sum(F.col("price") * duration) / F.sum(duration)).alias("mean_price"),
        )
    )


def _with_market_aggregates(
    ticks: DataFrame, odds: DataFrame, aggregates: dict[str, WindowAggregate]
) -> DataFrame:
    """Add window aggregates over each market's ticks.

    Skewed markets are detected by sampling the unfiltered feed, so that only the sampled rows need
    their timestamps parsed.
    """
    sample_source = odds.withColumn("time", parse_utc("modifiedOn"))
    return with_window_aggregates(
        ticks, MARKET_KEY, TICK_ORDER, aggregates, like=sample_source
    )

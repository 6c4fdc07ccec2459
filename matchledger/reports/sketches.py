"""Approximate aggregations that scan a feed once and shuffle only fixed-size sketches."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.functions.betting import bet_turnover, is_valid_row
from matchledger.functions.columns import all_not_null
from matchledger.functions.times import utc_date
from matchledger.operators.upsert import union_by_name
from matchledger.schema import BETS, FEED_MATCH_ID


def estimate_stake_quantiles(
    bets: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate settled stake percentiles in SGD per sport, with rank error at most 1/accuracy."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        bets.filter(is_valid_row(BETS) & all_not_null("Actual_Stake", "ActualRate"))
        .groupBy("SportId")
        .agg(
            F.lit(list(percentiles)).alias("percent_point"),
            F.count("*").alias("bet_rows"),
            F.percentile_approx(bet_turnover(), fractions, accuracy).alias("stake_sgd"),
        )
        .select(
            "SportId", "bet_rows", F.inline(F.arrays_zip("percent_point", "stake_sgd"))
        )
        .select("SportId", "percent_point", "bet_rows", "stake_sgd")
    )


def estimate_distinct_bettors(bets: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the number of distinct customers with settled bets per sport and day.

    Rows with a null date are per-sport totals. They merge the daily theta sketches, which keep the
    ``2 ** precision`` smallest hashes. Counts are exact up to that many customers and, at the
    default precision, have a standard error below 1 percent beyond it. Row order and duplicates do
    not affect the estimates.
    """
    daily_sketches = (
        bets.filter(is_valid_row(BETS) & all_not_null("CustomerId", "PlacedOn"))
        .groupBy("SportId", utc_date("PlacedOn").alias("placed_date"))
        .agg(
            F.count("*").alias("bet_rows"),
            F.theta_sketch_agg("CustomerId", precision).alias("sketch"),
        )
    )
    keys = ["SportId", "placed_date"]
    return daily_sketches.groupingSets([keys, ["SportId"]], *keys).agg(
        F.sum("bet_rows").alias("bet_rows"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", precision)).alias(
            "bettors"
        ),
    )


def find_hot_matches(
    feeds: Mapping[str, DataFrame], min_share: float = 0.002
) -> DataFrame:
    """Find all matches with at least ``min_share`` of a feed's rows, and none below half that.

    A frequent-items sketch with ``m`` counters has an error below ``3.5 / m`` of the row count,
    which is under a fifth of ``min_share`` here. A threshold of three quarters of ``min_share``
    therefore satisfies both bounds.
    """
    num_counters = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    match_ids = [
        df.select(
            F.lit(feed).alias("feed"), F.col(FEED_MATCH_ID[feed]).alias("MatchId")
        )
        for feed, df in feeds.items()
    ]
    top_matches = F.call_function(
        "approx_top_k", F.col("MatchId"), F.lit(top_k), F.lit(num_counters)
    )
    return (
        union_by_name(*match_ids)
        .filter(F.isnotnull("MatchId"))
        .groupBy("feed")
        .agg(top_matches.alias("top"), F.count("*").alias("feed_rows"))
        .select("feed", F.inline("top").alias("MatchId", "estimated_rows"), "feed_rows")
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("feed_rows"))
    )

"""Reports on implied probabilities of opening and last prices, and opening odds calibration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.functions.betting import (
    implied_probability,
    has_valid_prices,
    overround,
)
from matchledger.functions.columns import all_not_null

SELECTIONS = ("home", "draw", "away")

# Price column names per market, without the "First" or "Last" prefix. The home price comes first.
_MARKETS = {"three_way": ("Com1", "Comx", "Com2"), "two_way": ("Odds1", "Odds2")}


def get_price_columns(prefix: str, market: str = "three_way") -> list[str]:
    """Return the match table's column names for a market's ``First`` or ``Last`` prices."""
    return [prefix + name for name in _MARKETS[market]]


def winning_selection() -> Column:
    """Return the winner's index in ``SELECTIONS``, or null if either final score is missing."""
    home_score = F.col("FinalHomeScore")
    away_score = F.col("FinalAwayScore")
    return (
        F.when(home_score > away_score, 0)
        .when(home_score == away_score, 1)
        .when(home_score < away_score, 2)
    )


def odds_movement(matches: DataFrame) -> DataFrame:
    """Compute the opening and last overround and implied home win probability per market.

    Markets without valid opening prices are excluded.
    """

    def build_market_metrics(market: str) -> Column:
        fields = [F.lit(market).alias("market")]
        for prefix in ("First", "Last"):
            price_cols = get_price_columns(prefix, market)
            fields.append(overround(price_cols).alias(f"{prefix.lower()}_overround"))
            fields.append(
                implied_probability(price_cols).alias(f"{prefix.lower()}_home_chance")
            )
        return F.struct(*fields)

    return (
        matches.select(
            "MatchId", F.inline(F.array(*map(build_market_metrics, _MARKETS)))
        )
        .filter(all_not_null("MatchId", "first_overround"))
        .withColumn(
            "home_chance_ratio", F.col("last_home_chance") / F.col("first_home_chance")
        )
    )


def opening_odds_calibration(
    matches: DataFrame, band_width: float = 0.5, top_band: float = 10.0
) -> DataFrame:
    """Compute actual and implied win rates and mean payout per band of opening three-way prices."""
    opening_cols = get_price_columns("First")
    selection_structs = (
        F.struct(
            F.lit(selection).alias("selection"),
            F.col(opening_cols[index]).alias("price"),
            (winning_selection() == index).alias("won"),
        )
        for index, selection in enumerate(SELECTIONS)
    )
    price, won = F.col("price"), F.col("won")
    band = F.floor(F.least(price, F.lit(top_band)) / band_width) * band_width
    has_result = all_not_null("MatchId", "FinalHomeScore", "FinalAwayScore")
    return (
        matches.filter(has_result & has_valid_prices(opening_cols))
        .select("SportId", F.inline(F.array(*selection_structs)))
        .groupBy("SportId", "selection", band.alias("price_band"))
        .agg(
            F.count("*").alias("selections"),
            F.count_if(won).alias("wins"),
            F.avg(won.cast("double")).alias("win_rate"),
            F.avg(1 / price).alias("implied_rate"),
            F.avg(F.when(won, price).otherwise(0.0)).alias("payout_rate"),
        )
    )

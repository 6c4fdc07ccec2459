"""Betting business rules: row validation, bet amounts and implied probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchledger.functions.columns import all_of, any_of, coalesce_zero
from matchledger.schema import BETS, ODDS, RESULTS

# The sports that the match table covers, and the statuses of a settled bet.
TRACKED_SPORTS = [1, 2, 5, 8, 9, 10, 15]
SETTLED_STATUSES = ["WON", "LOSE", "DRAW"]

# The price columns of each tracked bet type (three-way and two-way), home price first, and the
# sentinel value that the feed sends in place of a price while a market is closed.
MARKET_PRICES = {5: ("com1", "comX", "com2"), 11: ("odds1", "odds2")}
PLACEHOLDER_PRICE = 0.01


def is_tracked_sport(sport_col: str) -> Column:
    """Return true where ``sport_col`` contains a tracked sport."""
    return F.col(sport_col).isin(TRACKED_SPORTS)


def is_tracked_market() -> Column:
    """Return true for ticks in the three-way or two-way market."""
    return F.col("betType").isin(*MARKET_PRICES)


def is_quoted() -> Column:
    """Return true for ticks with at least one non-placeholder price in their own market.

    The result is null rather than false when the only non-placeholder prices are null.
    """
    return any_of(
        (F.col("betType") == market)
        & any_of(F.col(name) != PLACEHOLDER_PRICE for name in columns)
        for market, columns in MARKET_PRICES.items()
    )


def validation_rules(feed: str) -> dict[str, Column]:
    """Return the named predicates that a row of ``feed`` must satisfy, in reporting order."""
    if feed == BETS:
        is_settled = F.col("Status").isin(SETTLED_STATUSES)
        return {"sport": is_tracked_sport("SportId"), "status": is_settled}
    if feed == ODDS:
        return {"bet_type": is_tracked_market(), "placeholder": is_quoted()}
    if feed == RESULTS:
        return {"sport": is_tracked_sport("sportId")}
    raise ValueError(f"unknown feed {feed!r}")


def is_valid_row(feed: str) -> Column:
    """Return true for rows of ``feed`` that pass all validation rules for consolidation."""
    return all_of(validation_rules(feed).values())


def bet_turnover() -> Column:
    """Return a bet's stake in SGD."""
    return coalesce_zero("Actual_Stake") * coalesce_zero("ActualRate")


def bet_winlost() -> Column:
    """Return the bookmaker's profit on a bet in SGD: the stake minus the customer's payout."""
    return (coalesce_zero("Actual_Stake") - coalesce_zero("Winlost")) * coalesce_zero(
        "ActualRate"
    )


def home_price() -> Column:
    """Return a tick's home price in its own market, or null if the market is not tracked."""
    market = F.col("betType")
    return F.coalesce(
        *(
            F.when(market == code, F.col(columns[0]))
            for code, columns in MARKET_PRICES.items()
        )
    )


def has_valid_prices(price_cols: Sequence[str]) -> Column:
    """Return true where all of a market's prices are valid decimal odds (greater than 1)."""
    return all_of(F.col(name) > 1 for name in price_cols)


def overround(price_cols: Sequence[str]) -> Column:
    """Return the sum of a market's implied probabilities, or null unless all prices are valid."""
    first, *rest = (1 / F.col(name) for name in price_cols)
    return F.when(has_valid_prices(price_cols), sum(rest, first))


def implied_probability(price_cols: Sequence[str], selection: int = 0) -> Column:
    """Return a selection's implied probability (home by default), normalized by the overround."""
    return F.when(
        has_valid_prices(price_cols),
        (1 / F.col(price_cols[selection])) / overround(price_cols),
    )

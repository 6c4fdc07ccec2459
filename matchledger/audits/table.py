"""Match table audits: data quality checks and snapshot diffs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.functions.betting import PLACEHOLDER_PRICE
from matchledger.functions.columns import all_of, any_of, labels_where
from matchledger.schema import (
    FIRST_PRICES,
    LAST_PRICES,
    MATCH_SCHEMA,
    SCORE_COLUMNS,
    TOTAL_COLUMNS,
)

# Floating-point sums depend on summation order, so totals within half a cent count as equal.
TOTAL_TOLERANCE = 0.005


def find_rule_violations(matches: DataFrame) -> DataFrame:
    """Return one row per match and violated data quality rule."""
    turnover = F.col("TurnOver_SGD")
    rules = {
        "same_team": F.col("HomeId") == F.col("AwayId"),
        "negative_score": F.least(*SCORE_COLUMNS) < 0,
        "half_above_final": any_of(
            F.col(f"Ht{side}Score") > F.col(f"Final{side}Score")
            for side in ("Home", "Away")
        ),
        "one_final_score": F.isnull("FinalHomeScore") != F.isnull("FinalAwayScore"),
        "negative_turnover": turnover < 0,
        "money_without_match": (turnover > 0) & F.isnull("SportId"),
        "placeholder_price": any_of(
            F.col(price) == PLACEHOLDER_PRICE for price in FIRST_PRICES + LAST_PRICES
        ),
        "last_prices_wiped": F.isnotnull("LastOddsId")
        & all_of(F.col(price) == 0 for price in LAST_PRICES),
    }
    keyed_df = matches.filter(F.isnotnull("MatchId"))
    return keyed_df.select("MatchId", F.explode(labels_where(rules)).alias("rule_name"))


def diff_matches(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the inserted and updated matches, with the names of their changed columns."""

    def has_changed(name: str) -> Column:
        old, new = F.col(f"old.{name}"), F.col(name)
        differs = ~old.eqNullSafe(new)
        if name in TOTAL_COLUMNS:
            return F.coalesce(F.abs(new - old) > TOTAL_TOLERANCE, differs)
        return differs

    changed_cols = labels_where(
        {name: has_changed(name) for name in MATCH_SCHEMA.names[1:]}
    )
    change_type = F.when(F.isnull("old"), "insert").otherwise("update")
    return (
        after.filter(F.isnotnull("MatchId"))
        .join(before.select("MatchId", F.struct("*").alias("old")), "MatchId", "left")
        .select(
            "MatchId",
            change_type.alias("change_type"),
            changed_cols.alias("changed_columns"),
        )
        .filter(
            (F.col("change_type") == "insert") | (F.array_size("changed_columns") > 0)
        )
    )

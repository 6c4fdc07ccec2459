"""Turnover reports: by sport, league and month, by match, and by pre-match or live phase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.functions.betting import (
    bet_turnover,
    bet_winlost,
    is_tracked_market,
    is_valid_row,
)
from matchledger.functions.columns import all_not_null, coalesce_zero
from matchledger.functions.times import parse_utc
from matchledger.operators.ordered import last_non_null_before, with_window_aggregates
from matchledger.operators.reduce import first_rows
from matchledger.operators.upsert import union_by_name
from matchledger.schema import BETS
from matchledger.sources.scratch import materialize


def turnover_rollup(matches: DataFrame) -> DataFrame:
    """Aggregate turnover, win/loss and margin by sport, league and month, with subtotals.

    ``depth`` is the number of grouping columns, which distinguishes subtotals from null keys.
    """
    group_cols = ["SportId", "LeagueId", "event_month"]
    return (
        matches.filter(F.isnotnull("MatchId"))
        .withColumn("event_month", F.substring("EventDate", 1, 7))
        .rollup(*group_cols)
        .agg(
            (len(group_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("matches"),
            F.sum(coalesce_zero("TurnOver_SGD")).alias("turnover"),
            F.sum(coalesce_zero("Winlost_SGD")).alias("winlost"),
        )
        .select("depth", *group_cols, "matches", "turnover", "winlost")
        .withColumn("margin", F.try_divide("winlost", "turnover"))
    )


def top_matches_by_turnover(matches: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each league's ``top_n`` matches by turnover, with their share of the league total."""
    turnover = F.col("TurnOver_SGD")
    match_cols = ["MatchId", "HomeId", "AwayId", "TurnOver_SGD", "Winlost_SGD"]
    eligible = matches.filter(F.isnotnull("LeagueId") & (turnover > 0))
    match_totals = materialize(eligible.select("LeagueId", *match_cols))
    league_totals = match_totals.groupBy("LeagueId").agg(
        F.sum(turnover).alias("league_turnover")
    )
    top_matches = first_rows(
        match_totals, ["LeagueId"], [turnover.desc(), "MatchId"], top_n, "place"
    )
    share = (turnover / F.col("league_turnover")).alias("league_share")
    return top_matches.join(league_totals, "LeagueId").select(
        "LeagueId", "place", *match_cols, share
    )


def turnover_by_phase(bets: DataFrame, odds: DataFrame) -> DataFrame:
    """Aggregate settled bets by match and phase (``pre_match``, ``live`` or ``unknown``).

    A bet takes the phase of the latest tick at the time it was placed. This as-of join avoids
    pairing rows: bets and ticks are unioned and aggregated to one row per match and second, and
    the live indicator is forward-filled.
    """
    settled_bets = bets.filter(is_valid_row(BETS) & F.isnotnull("MatchId")).select(
        "MatchId",
        F.unix_seconds("PlacedOn").alias("second"),
        bet_turnover().alias("turnover"),
        bet_winlost().alias("winlost"),
    )
    ticks = odds.filter(
        is_tracked_market() & all_not_null("matchId", "liveIndicator")
    ).select(
        F.col("matchId").alias("MatchId"),
        F.unix_seconds(parse_utc("modifiedOn")).alias("second"),
        "row_id",
        "liveIndicator",
    )
    events = union_by_name(settled_bets, ticks)
    # Bets with a null timestamp sort first and must not take their phase from null-timestamp ticks.
    timeline = events.groupBy("MatchId", "second").agg(
        F.when(F.isnotnull("second"), F.max_by("liveIndicator", "row_id")).alias(
            "is_live"
        ),
        F.count("turnover").alias("bet_rows"),
        F.sum("turnover").alias("turnover"),
        F.sum("winlost").alias("winlost"),
    )
    window_aggs = {"was_live": last_non_null_before(F.col("is_live"))}
    is_live = F.coalesce("is_live", "was_live")
    phase = F.when(is_live, "live").when(~is_live, "pre_match").otherwise("unknown")
    return (
        with_window_aggregates(
            timeline, ["MatchId"], ["second"], window_aggs, like=events
        )
        .filter(F.col("bet_rows") > 0)
        .groupBy("MatchId", phase.alias("phase"))
        .agg(*(F.sum(name).alias(name) for name in ("bet_rows", "turnover", "winlost")))
    )

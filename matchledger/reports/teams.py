"""Teams' records: against each other, going into a match, and in their leagues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.functions.columns import all_not_null, coalesce_zero
from matchledger.operators.ordered import (
    last_non_null_before,
    with_window_aggregates,
    count_before,
    sum_before,
    with_trailing_sums,
)
from matchledger.sources.scratch import materialize

POINTS_FOR_WIN, POINTS_FOR_DRAW = 3, 1

PLAY_ORDER = ("KickOffTime", "MatchId")


def filter_fixtures(matches: DataFrame) -> DataFrame:
    """The matches, past or coming, between two different known teams."""
    return matches.filter(F.isnotnull("MatchId") & (F.col("HomeId") != F.col("AwayId")))


def filter_played_matches(matches: DataFrame) -> DataFrame:
    """The fixtures that have both final scores."""
    return filter_fixtures(matches).filter(
        all_not_null("FinalHomeScore", "FinalAwayScore")
    )


def explode_by_team(matches: DataFrame) -> DataFrame:
    """Each match from both teams' point of view, so two rows per match.

    Adds ``team_id``, ``opponent_id``, ``score_for`` and ``score_against``.
    """
    return matches.select(
        "*", F.inline(F.array(_side("Home", "Away"), _side("Away", "Home")))
    )


def team_result() -> Column:
    """A side's result as ratings count it: 1 for a win, 0.5 for a draw and 0 for a loss."""
    won, drew, _ = _outcome_flags()
    return F.when(won, 1.0).when(drew, 0.5).otherwise(0.0)


def team_pair_records(matches: DataFrame) -> DataFrame:
    """The record of every two teams that have played each other; ``team_a`` has the lower id."""
    won, drew, lost = _outcome_flags()
    return (
        _orient_by_lower_team_id(filter_played_matches(matches))
        .groupBy(F.col("team_id").alias("team_a"), F.col("opponent_id").alias("team_b"))
        .agg(
            F.count("*").alias("meetings"),
            F.count_if(won).alias("a_wins"),
            F.count_if(lost).alias("b_wins"),
            F.count_if(drew).alias("draws"),
            F.sum("score_for").alias("a_score"),
            F.sum("score_against").alias("b_score"),
            F.sum(coalesce_zero("TurnOver_SGD")).alias("turnover"),
            F.max("KickOffTime").alias("last_kick_off"),
        )
    )


def prior_meetings(matches: DataFrame) -> DataFrame:
    """For every fixture with a kick-off, what the same two teams' earlier results were.

    A pair's timeline has an entry for each fixture and another for each result. At one kick-off
    time all fixtures come before all results, so running sums over the results give a fixture just
    the strictly earlier meetings, without ever pairing two matches.
    """
    is_played = all_not_null("FinalHomeScore", "FinalAwayScore")
    entries = F.when(is_played, F.lit([False, True])).otherwise(F.lit([False]))
    timeline = _orient_by_lower_team_id(
        filter_fixtures(matches).filter(F.isnotnull("KickOffTime"))
    )
    timeline = timeline.withColumn("is_result", F.explode(entries))

    def of_results(value: Column) -> Column:
        return F.when(F.col("is_result"), value)

    won, drew, lost = _outcome_flags()
    counted = {
        "wins": won,
        "draws": drew,
        "losses": lost,
        "staked": F.isnotnull("TurnOver_SGD"),
    }
    looks = {
        name: sum_before(of_results(test.cast("int"))) for name, test in counted.items()
    }
    looks["turnover"] = sum_before(of_results(F.col("TurnOver_SGD")))
    looks["previous_match_id"] = last_non_null_before(of_results(F.col("MatchId")))
    order = ["KickOffTime", "is_result", "MatchId"]
    summed = with_window_aggregates(timeline, ["team_id", "opponent_id"], order, looks)

    wins = F.col("wins")
    losses = F.col("losses")
    at_home = F.col("team_id") == F.col("HomeId")
    return summed.filter(~F.col("is_result")).select(
        "MatchId",
        (wins + F.col("draws") + losses).alias("meetings"),
        F.when(at_home, wins).otherwise(losses).alias("home_team_wins"),
        F.when(at_home, losses).otherwise(wins).alias("away_team_wins"),
        "draws",
        F.try_divide("turnover", "staked").alias("mean_turnover"),
        "previous_match_id",
    )


def team_form(matches: DataFrame, length: int = 5) -> DataFrame:
    """Each team's points and scores over the ``length`` matches before each of its matches."""
    timeline = explode_by_team(
        filter_played_matches(matches).filter(F.isnotnull("KickOffTime"))
    )
    sums = {
        "form_matches": F.lit(1),
        "form_points": _points(),
        "score_for": F.col("score_for"),
        "score_against": F.col("score_against"),
    }
    form = with_trailing_sums(timeline, ["team_id"], PLAY_ORDER, sums, length)
    return form.select("team_id", "MatchId", *sums)


def league_standings(matches: DataFrame) -> DataFrame:
    """Every league's table, ranked by points, score difference, scores made and then team id."""
    won, drew, lost = _outcome_flags()
    records = (
        explode_by_team(filter_played_matches(matches).filter(F.isnotnull("LeagueId")))
        .groupBy("LeagueId", "team_id")
        .agg(
            F.count("*").alias("played"),
            F.count_if(won).alias("wins"),
            F.count_if(drew).alias("draws"),
            F.count_if(lost).alias("losses"),
            F.sum("score_for").alias("score_for"),
            F.sum("score_against").alias("score_against"),
            F.sum(_points()).alias("points"),
        )
    )
    best_first = {
        "by_points": -F.col("points"),
        "by_difference": F.col("score_against") - F.col("score_for"),
        "by_scores": -F.col("score_for"),
    }
    sortable = materialize(records.withColumns(best_first))
    ranked = with_window_aggregates(
        sortable, ["LeagueId"], [*best_first, "team_id"], {"above": count_before()}
    )
    return ranked.select(*records.columns, (F.col("above") + 1).alias("standing"))


def _side(own: str, other: str) -> Column:
    return F.struct(
        F.col(f"{own}Id").alias("team_id"),
        F.col(f"{other}Id").alias("opponent_id"),
        F.col(f"Final{own}Score").alias("score_for"),
        F.col(f"Final{other}Score").alias("score_against"),
    )


def _orient_by_lower_team_id(matches: DataFrame) -> DataFrame:
    """Each match once, from the side of the team with the lower id."""
    return explode_by_team(matches).filter(F.col("team_id") < F.col("opponent_id"))


def _outcome_flags() -> tuple[Column, Column, Column]:
    """Whether a side won, drew and lost."""
    scored = F.col("score_for")
    conceded = F.col("score_against")
    return scored > conceded, scored == conceded, scored < conceded


def _points() -> Column:
    won, drew, _ = _outcome_flags()
    return F.when(won, POINTS_FOR_WIN).when(drew, POINTS_FOR_DRAW).otherwise(0)

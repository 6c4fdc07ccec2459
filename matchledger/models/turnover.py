"""Model that predicts a match's betting turnover from its league and its two teams."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.functions.columns import coalesce_zero
from matchledger.operators.joins import skew_safe_join
from matchledger.sources.scratch import materialize

# Shrinkage pseudo-counts: each effect is averaged with this many extra zero-effect matches.
LEAGUE_PRIOR, TEAM_PRIOR = 0.3, 10.0

_KEYS = ("MatchId", "LeagueId", "HomeId", "AwayId")


@dataclass(frozen=True)
class TurnoverModel:
    """``ln(turnover) = level + league effect + home team effect + away team effect``.

    There is one effect per league and per team (``pull``), so they are kept as DataFrames and
    joined, never collected. A match in an unseen league falls back to its teams' league effects.
    """

    level: float
    leagues: DataFrame
    teams: DataFrame

    @classmethod
    def fit(cls, matches: DataFrame) -> TurnoverModel:
        """Fit the model on ``matches`` that have positive turnover."""
        train_df = matches.filter(F.col("TurnOver_SGD") > 0).select(
            *_KEYS, "TurnOver_SGD"
        )
        intercept = train_df.agg(coalesce_zero(F.avg(F.ln("TurnOver_SGD")))).first()[0]
        residual = F.ln("TurnOver_SGD") - intercept
        league_effects = materialize(
            train_df.groupBy("LeagueId").agg(
                _shrunk_mean(residual, LEAGUE_PRIOR).alias("effect")
            )
        )
        team_effects = (
            skew_safe_join(train_df, league_effects, "LeagueId", "inner")
            .withColumn("team_id", F.explode(F.array("HomeId", "AwayId")))
            .groupBy("team_id")
            .agg(
                _shrunk_mean(residual - F.col("effect"), TEAM_PRIOR).alias("pull"),
                F.avg("effect").alias("league_effect"),
            )
        )
        return cls(intercept, league_effects, materialize(team_effects))

    def score(self, matches: DataFrame) -> DataFrame:
        """Return ``predicted_turnover`` for every match, even if its league or teams are unseen."""
        joined_df = skew_safe_join(matches.select(*_KEYS), self.leagues, "LeagueId")
        for join_key, side in (("HomeId", "home"), ("AwayId", "away")):
            team_effects = self.teams.select(
                F.col("team_id").alias(join_key), F.struct("*").alias(side)
            )
            joined_df = skew_safe_join(joined_df, team_effects, join_key)
        league_effect = F.coalesce("effect", "home.league_effect", "away.league_effect")
        log_turnover = (
            self.level
            + coalesce_zero(league_effect)
            + coalesce_zero("home.pull")
            + coalesce_zero("away.pull")
        )
        return joined_df.select(
            "MatchId", F.exp(log_turnover).alias("predicted_turnover")
        )


def _shrunk_mean(residual: Column, prior_count: float) -> Column:
    return F.sum(residual) / (F.count("*") + prior_count)

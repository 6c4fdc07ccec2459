"""Queries that fit and apply the models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchledger.models import clusters, elo, integrity, strength
from matchledger.models.outcome import OutcomeModel
from matchledger.models.turnover import TurnoverModel
from matchledger.plans.fold import consolidate_feeds
from matchledger.schema import ODDS
from matchledger.sources.feeds import read_feeds
from matchledger.sources.tables import read_table

FORECAST_FROM = "2024-06-01"


def split_by_date(matches: DataFrame, cutoff_date: str) -> tuple[DataFrame, DataFrame]:
    """Split dated matches into training (before ``cutoff_date``) and forecast (the rest) sets."""
    valid_df = matches.filter(F.isnotnull("MatchId"))
    is_before_cutoff = F.col("EventDate") < cutoff_date
    return valid_df.filter(is_before_cutoff), valid_df.filter(~is_before_cutoff)


def team_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams into the connected components of the match graph."""
    return strength.team_groups(read_table(spark, data_dir, "match_summary"))


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team by its results and its opponents' strength."""
    return strength.team_strength(read_table(spark, data_dir, "match_summary"))


def team_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's Elo rating after the stored matches."""
    return elo.team_elo(read_table(spark, data_dir, "match_summary"))


def predict_match_outcome(
    spark: SparkSession, data_dir: str, cutoff_date: str = FORECAST_FROM
) -> DataFrame:
    """Predict outcome probabilities from ``cutoff_date`` onwards, training on earlier matches."""
    train_df, forecast_df = split_by_date(
        read_table(spark, data_dir, "match_summary"), cutoff_date
    )
    return OutcomeModel.fit(train_df).score(forecast_df)


def predict_turnover(
    spark: SparkSession, data_dir: str, cutoff_date: str = FORECAST_FROM
) -> DataFrame:
    """Predict match turnover from ``cutoff_date`` onwards, training on earlier matches."""
    train_df, forecast_df = split_by_date(
        read_table(spark, data_dir, "match_summary"), cutoff_date
    )
    return TurnoverModel.fit(train_df).score(forecast_df)


def cluster_odds_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored matches into six clusters by opening and last home win probability."""
    return clusters.cluster_odds_movement(read_table(spark, data_dir, "match_summary"))


def flag_suspicious_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the consolidated matches for an integrity review."""
    summary_df = read_table(spark, data_dir, "match_summary")
    feeds = read_feeds(spark, data_dir)
    matches = consolidate_feeds(summary_df, feeds, missing_price=None)
    return integrity.flag_suspicious_matches(matches, feeds[ODDS])

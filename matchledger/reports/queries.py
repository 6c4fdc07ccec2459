"""Entry points that run the reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from matchledger.plans.fold import consolidate_feeds
from matchledger.reports import money, prices, sketches, teams, ticks
from matchledger.schema import BETS, ODDS, RESULTS
from matchledger.sources.feeds import read_feeds
from matchledger.sources.tables import read_table, read_tables


def team_pair_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record for each pair of teams."""
    return teams.team_pair_records(read_table(spark, data_dir, "match_summary"))


def prior_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the previous meetings between the two teams in each match."""
    return teams.prior_meetings(read_table(spark, data_dir, "match_summary"))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rolling form over its previous five matches."""
    return teams.team_form(read_table(spark, data_dir, "match_summary"))


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standings for each league."""
    return teams.league_standings(read_table(spark, data_dir, "match_summary"))


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate turnover, win/loss and margin by sport, league and month, with subtotals."""
    return money.turnover_rollup(read_table(spark, data_dir, "match_summary"))


def top_matches_by_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the feeds and return each league's top ten matches by turnover."""
    stored = read_table(spark, data_dir, "match_summary")
    # Skip the odds feed: it is the largest and populates none of the columns used here.
    feeds = read_feeds(spark, data_dir, [BETS, RESULTS])
    return money.top_matches_by_turnover(consolidate_feeds(stored, feeds))


def turnover_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each match's turnover by whether the bets were placed pre-match or live."""
    return money.turnover_by_phase(*read_tables(spark, data_dir, BETS, ODDS))


def odds_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the overround and implied home win probability of the opening and last prices."""
    return prices.odds_movement(read_table(spark, data_dir, "match_summary"))


def opening_odds_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare opening three-way prices with actual results."""
    return prices.opening_odds_calibration(read_table(spark, data_dir, "match_summary"))


def odds_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-minute candles of the home price for each market."""
    return ticks.odds_candles(read_table(spark, data_dir, ODDS))


def odds_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ticks at which the home price moved sharply."""
    return ticks.odds_jumps(read_table(spark, data_dir, ODDS))


def market_suspensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals during which a market was suspended."""
    return ticks.market_suspensions(read_table(spark, data_dir, ODDS))


def closing_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's last and mean home price before kick-off."""
    return ticks.closing_line(*read_tables(spark, data_dir, ODDS, RESULTS))


def approx_stake_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stake quantiles per sport."""
    return sketches.estimate_stake_quantiles(read_table(spark, data_dir, BETS))


def approx_distinct_bettors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct bettors per sport, by day and overall."""
    return sketches.estimate_distinct_bettors(read_table(spark, data_dir, BETS))


def approx_hot_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent matches (hot keys) in the bets and odds feeds."""
    return sketches.find_hot_matches(read_feeds(spark, data_dir, [BETS, ODDS]))

"""Anomaly scoring to rank matches for an integrity review.

A fixed match tends to show three signals at once: pre-match price movement, unusually high
turnover, and a result that was unlikely at the opening prices. Each signal is common on its own.
The score identifies matches worth reviewing; it is not proof of match-fixing.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.functions.betting import MARKET_PRICES, implied_probability
from matchledger.functions.columns import labels_where, coalesce_zero
from matchledger.functions.picks import earliest, latest_value
from matchledger.operators.joins import skew_safe_join
from matchledger.operators.ordered import with_window_aggregates, count_before
from matchledger.reports.prices import get_price_columns, winning_selection
from matchledger.reports.ticks import MARKET_KEY, TICK_ORDER, get_timed_ticks
from matchledger.sources.scratch import materialize, materialize_with_metric

# League baselines are shrunk towards the global baseline, which is weighted as this many matches.
PRIOR_MATCHES = 20

# The anomaly threshold and the cap on a signal's contribution, both in standard deviations.
UNUSUAL, CEILING = 2.0, 4.0

_MEASURES = ("drift", "swing", "volume", "surprise")


def flag_suspicious_matches(matches: DataFrame, odds: DataFrame) -> DataFrame:
    """Score every match on three signals, in standard deviations above its league's baseline.

    ``price_move`` is the pre-match drift where ``odds`` has enough ticks, and otherwise the swing
    from the stored opening price to the last. ``betting_volume`` is the log turnover, and ``upset``
    is the negative log probability of the result. A signal that cannot be computed is null and
    counts as normal. ``suspicion`` is their geometric mean, so that three elevated signals outrank
    one extreme signal, and ``review_rank`` 1 is the most suspicious match. A match is flagged if
    at least two signals reach the anomaly threshold; ``reasons`` lists those signals.
    """
    measures_df = matches.join(_pre_match_drift(odds), "MatchId", "left").select(
        "MatchId",
        "LeagueId",
        "drift",
        _price_swing().alias("swing"),
        F.ln("TurnOver_SGD").alias("volume"),
        _outcome_surprisal().alias("surprise"),
    )
    signals_df = _standardise(measures_df).select(
        "MatchId",
        "LeagueId",
        F.coalesce("drift", "swing").alias("price_move"),
        F.col("volume").alias("betting_volume"),
        F.col("surprise").alias("upset"),
    )
    signal_cols = signals_df.columns[2:]
    clipped = [
        F.least(F.greatest(name, F.lit(0.0)), F.lit(CEILING)) for name in signal_cols
    ]
    suspicion = F.expm1(sum(map(F.log1p, clipped)) / len(clipped))
    reasons = labels_where({name: F.col(name) >= UNUSUAL for name in signal_cols})
    scored_df = signals_df.withColumns(
        {"suspicion": suspicion, "reasons": reasons, "calm": -suspicion}
    )
    return with_window_aggregates(
        scored_df, [], ["calm", "MatchId"], {"above": count_before()}
    ).select(
        (F.col("above") + 1).alias("review_rank"),
        *signals_df.columns,
        "suspicion",
        (F.array_size("reasons") >= 2).alias("is_flagged"),
        "reasons",
    )


def _pre_match_drift(odds: DataFrame) -> DataFrame:
    """Return each match's largest first-to-last pre-match move in home log odds across markets."""
    home_prob = F.coalesce(
        *(
            F.when(F.col("betType") == market, implied_probability(prices))
            for market, prices in MARKET_PRICES.items()
        )
    )
    delta = latest_value("log_odds", TICK_ORDER) - earliest("log_odds", TICK_ORDER)
    return (
        get_timed_ticks(odds.filter(~F.col("liveIndicator")))
        .withColumn("log_odds", _log_odds(home_prob))
        .filter(F.isnotnull("log_odds"))
        .groupBy(*MARKET_KEY)
        .agg(F.when(F.count("*") > 1, F.abs(delta)).alias("drift"))
        .groupBy(F.col("matchId").alias("MatchId"))
        .agg(F.max("drift").alias("drift"))
    )


def _price_swing() -> Column:
    def home_log_odds(stage: str, market: str) -> Column:
        return _log_odds(implied_probability(get_price_columns(stage, market)))

    deltas = (
        home_log_odds("Last", market) - home_log_odds("First", market)
        for market in ("three_way", "two_way")
    )
    return F.abs(F.coalesce(*deltas))


def _outcome_surprisal() -> Column:
    three_way = get_price_columns("First")
    two_way = get_price_columns("First", "two_way")
    probs = F.array(
        F.coalesce(implied_probability(three_way, 0), implied_probability(two_way, 0)),
        implied_probability(three_way, 1),
        F.coalesce(implied_probability(three_way, 2), implied_probability(two_way, 1)),
    )
    return -F.ln(F.get(probs, winning_selection()))


def _log_odds(prob: Column) -> Column:
    return F.ln(prob) - F.log1p(-prob)


def _standardise(measures_df: DataFrame) -> DataFrame:
    """Replace each measure with a robust z-score relative to its league's median.

    The standard deviation is estimated from the median and the 90th percentile, so that a league's
    most extreme outliers cannot inflate it and mask other anomalies.
    """

    def quantiles(name: str) -> Column:
        return F.percentile_approx(name, [0.5, 0.9], 1_000).alias(name)

    measures_df, global_quantiles = materialize_with_metric(
        measures_df, F.struct(*map(quantiles, _MEASURES))
    )

    def league_baseline(name: str) -> Column:
        count = F.count(name)
        league_quantiles = quantiles(name)
        median, p90 = (
            (count * coalesce_zero(league_quantiles[i]) + PRIOR_MATCHES * prior)
            / (count + PRIOR_MATCHES)
            for i, prior in enumerate(global_quantiles[name] or [0.0, 0.0])
        )
        stddev = (p90 - median) / NormalDist().inv_cdf(0.9)
        return F.struct(median.alias("median"), stddev.alias("deviation")).alias(
            f"{name}_norm"
        )

    league_key = F.struct("LeagueId").alias("league")
    baselines = materialize(
        measures_df.groupBy(league_key).agg(*map(league_baseline, _MEASURES))
    )
    z_scores = {
        name: F.try_divide(
            F.col(name) - F.col(f"{name}_norm.median"), f"{name}_norm.deviation"
        )
        for name in _MEASURES
    }
    return skew_safe_join(
        measures_df.select("*", league_key), baselines, "league", "inner"
    ).withColumns(z_scores)

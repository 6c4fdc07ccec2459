"""Evaluate the fitted models on holdout matches and on synthetic data with known patterns."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchledger.models import queries
from matchledger.models.clusters import cluster_odds_movement
from matchledger.models.integrity import flag_suspicious_matches
from matchledger.models.outcome import OutcomeModel
from matchledger.models.turnover import TurnoverModel
from matchledger.schema import ODDS
from matchledger.sources.tables import read_table
from tests.builders import make_tick

OPENING_PRICE_COLUMNS = ["FirstCom1", "FirstComx", "FirstCom2"]
PROBABILITY_COLUMNS = ["first_home_chance", "last_home_chance"]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def history(data_dir):
    """Split the matches into training and holdout sets at the forecast start date."""
    matches = pd.read_parquet(f"{data_dir}/match_summary.parquet")
    matches = matches.dropna(subset=["MatchId", "EventDate"])
    is_holdout = matches.EventDate >= queries.FORECAST_FROM
    return matches[~is_holdout], matches[is_holdout]


def make_priced_match(match_id, first_prob, last_prob=0.5, **extra_fields):
    """Build a match whose three-way prices imply the given first and last home probabilities."""
    row = {"MatchId": match_id} | extra_fields
    for prefix, home_prob in (("First", first_prob), ("Last", last_prob)):
        other_price = 2 / (1 - home_prob)
        row |= {
            f"{prefix}Com1": 1 / home_prob,
            f"{prefix}Comx": other_price,
            f"{prefix}Com2": other_price,
        }
    return row


def test_outcome_log_loss_is_comparable_to_implied_odds_baseline(
    spark, data_dir, history
):
    holdout = history[1][(history[1][OPENING_PRICE_COLUMNS] > 1).all(axis=1)]
    forecast = queries.predict_match_outcome(spark, data_dir).toPandas()
    assert sorted(forecast.MatchId) == sorted(holdout.MatchId)
    labeled = holdout.dropna(subset=["FinalHomeScore", "FinalAwayScore"]).merge(
        forecast
    )
    labels = 1 - np.sign(labeled.FinalHomeScore - labeled.FinalAwayScore).astype(int)

    def log_loss(probs):
        return -np.log(probs.to_numpy()[np.arange(len(labeled)), labels]).mean()

    implied_probs = 1 / labeled[OPENING_PRICE_COLUMNS]
    baseline = log_loss(implied_probs.div(implied_probs.sum(axis=1), axis=0))
    assert log_loss(labeled[["p_home", "p_draw", "p_away"]]) <= 1.02 * baseline


@pytest.mark.parametrize(
    ("leads", "least_home"), [([], 0.39), ([1], 0.39), ([1, 1, 1, -1] * 500, 0.65)]
)
def test_outcome_model_learns_bias_and_handles_unseen_classes(make, leads, least_home):
    rows = [
        make_priced_match(n, 0.4, FinalHomeScore=lead, FinalAwayScore=0)
        for n, lead in enumerate(leads)
    ]
    model = OutcomeModel.fit(make("match_summary", rows))
    test_df = make(
        "match_summary", [make_priced_match(1, 0.4), {"MatchId": 2, "FirstCom1": 0.0}]
    )
    ((_, *probs),) = model.score(
        test_df.select("MatchId", *OPENING_PRICE_COLUMNS)
    ).collect()
    assert probs[0] > least_home and min(probs) > 0 and sum(probs) == pytest.approx(1)


def test_turnover_forecast_outperforms_league_mean_baseline(spark, data_dir, history):
    forecast = queries.predict_turnover(spark, data_dir).toPandas()
    assert sorted(forecast.MatchId) == sorted(history[1].MatchId)
    train, holdout = (matches[matches.TurnOver_SGD > 0] for matches in history)
    holdout = holdout.merge(forecast)
    log_turnover = np.log(train.TurnOver_SGD)
    baseline = holdout.LeagueId.map(log_turnover.groupby(train.LeagueId).mean()).fillna(
        log_turnover.mean()
    )
    actual = np.log(holdout.TurnOver_SGD)
    assert math.dist(np.log(holdout.predicted_turnover), actual) < math.dist(
        baseline, actual
    )


def test_turnover_forecast_falls_back_to_team_then_global_mean(make):
    rows = [
        {
            "MatchId": n,
            "LeagueId": n % 2,
            "HomeId": n % 2,
            "TurnOver_SGD": [10.0, 1000.0][n % 2],
        }
        for n in range(200)
    ]
    test_df = make(
        "MatchId bigint, LeagueId bigint, HomeId bigint, AwayId bigint",
        [(1, 1, None, 9), (2, None, 9, 0), (3, 9, 9, 9), (4,)],
    )
    forecast = dict(
        TurnoverModel.fit(make("match_summary", rows)).score(test_df).collect()
    )
    assert forecast == pytest.approx({1: 1000, 2: 10, 3: 100, 4: 100}, rel=0.02)
    cold_start_df = TurnoverModel.fit(make("match_summary")).score(test_df)
    assert [row.predicted_turnover for row in cold_start_df.collect()] == [1.0] * 4


def best_kmeans_inertia(points, n_init=40):
    """Return the lowest inertia over `n_init` runs of Lloyd's algorithm with six clusters."""
    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(n_init):
        centroids = rng.choice(points, 6, replace=False)
        for _ in range(30):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_inertia = min(best_inertia, distances.min(axis=1).sum())
    return best_inertia


def assert_well_clustered(clustered_df):
    assignments = clustered_df.toPandas()
    assert set(assignments.cluster_id) <= set(range(6))
    assert (assignments.groupby(PROBABILITY_COLUMNS).cluster_id.nunique() == 1).all()
    residuals = assignments[PROBABILITY_COLUMNS] - assignments.groupby("cluster_id")[
        PROBABILITY_COLUMNS
    ].transform("mean")
    assert (residuals**2).sum().sum() <= 1.2 * best_kmeans_inertia(
        assignments[PROBABILITY_COLUMNS].to_numpy()
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_clustering_inertia_is_close_to_reference_kmeans(spark, data_root, scale):
    assert_well_clustered(queries.cluster_odds_movement(spark, str(data_root / scale)))


def test_clustering_splits_low_variance_groups(make):
    rng = random.Random(0)
    rows = [
        make_priced_match(n, rng.gauss([0.2, 0.7][n % 2], 1e-4), rng.gauss(0.6, 1e-4))
        for n in range(300)
    ]
    assert_well_clustered(cluster_odds_movement(make("match_summary", rows)))


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_points_than_clusters(make, count):
    rows = [make_priced_match(n, 0.3) for n in range(count)] + [
        make_priced_match(None, 0.3),
        {"MatchId": 9},
    ]
    clustered_df = cluster_odds_movement(make("match_summary", rows))
    assert [row.cluster_id for row in clustered_df.collect()] == [0] * count


def test_match_with_all_three_signals_outranks_single_signal_matches(make):
    rng = random.Random(0)
    scenarios = {
        match_id: (rng.gauss(0, 0.1), rng.gauss(0, 0.5), 0.6, rng.choice([1, 1, 0, -1]))
        for match_id in range(300)
    }
    # Synthetic (drift, extra volume, home probability, home lead); only the first has every signal.
    scenarios |= {1000: (0.4, 2, 0.9, -1), 1002: (3, 0, 0.6, 1)}
    scenarios |= {1004: (0, 6, 0.6, 1), 1006: (0, 0, 0.97, -1)}
    matches, ticks = [{"MatchId": 2000}], []
    for match_id, (drift, volume, home_prob, lead) in scenarios.items():
        league_fields = {
            "LeagueId": match_id % 2,
            "TurnOver_SGD": math.exp(5 + 8 * (match_id % 2) + volume),
        }
        matches.append(
            make_priced_match(
                match_id,
                home_prob,
                FinalHomeScore=lead,
                FinalAwayScore=0,
                **league_fields,
            )
        )
        for hour, price in enumerate([2.0, 1 + math.exp(drift * 2)]):
            ticks.append(
                make_tick(
                    1, len(ticks), match_id, f"2024-09-01 0{hour}:00:00", odds1=price
                )
            )
    ranked_df = flag_suspicious_matches(
        make("match_summary", matches), make(ODDS, ticks)
    )
    rows_by_id = {row.MatchId: row for row in ranked_df.collect()}

    assert sorted(row.review_rank for row in rows_by_id.values()) == list(
        range(1, len(matches) + 1)
    )
    assert rows_by_id[1000].review_rank == 1 and rows_by_id[1000].is_flagged
    reasons = [rows_by_id[match_id].reasons for match_id in (1002, 1004, 1006, 2000)]
    assert reasons == [["price_move"], ["betting_volume"], ["upset"], []]
    assert sum(row.is_flagged for row in rows_by_id.values()) <= 3


def test_flag_rate_is_low_on_real_matches(spark, data_dir):
    ranked_df = queries.flag_suspicious_matches(spark, data_dir)
    summary_df = ranked_df.agg(
        F.count("*"), F.count_if("is_flagged"), F.max("review_rank")
    )
    row_count, flagged_count, max_rank = summary_df.first()
    assert max_rank == row_count > read_table(spark, data_dir, "match_summary").count()
    assert 0 < flagged_count < 0.05 * row_count

"""Check team groups, strengths and Elo ratings against reference implementations."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from matchledger.models.elo import EloConfig, team_elo
from matchledger.models.strength import team_groups, team_strength
from matchledger.sources.scratch import get_shared_folder
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_same_rows

REQUIRED_COLUMNS = ("MatchId", "HomeId", "AwayId", "FinalHomeScore", "FinalAwayScore")


def played(rows):
    for row in rows:
        if (
            None not in map(row.get, REQUIRED_COLUMNS)
            and row["HomeId"] != row["AwayId"]
        ):
            yield row | {
                "result": (np.sign(row["FinalHomeScore"] - row["FinalAwayScore"]) + 1)
                / 2
            }


def compute_reference_ratings(rows, config):
    ratings = defaultdict(lambda: config.start)
    match_counts = Counter()
    rows_with_kickoff = (row for row in played(rows) if row["KickOffTime"] is not None)
    for row in sorted(
        rows_with_kickoff, key=lambda row: (row["KickOffTime"], row["MatchId"])
    ):
        home, away = row["HomeId"], row["AwayId"]
        expected_score = 1 / (
            1 + 10 ** ((ratings[away] - ratings[home]) / config.scale)
        )
        ratings[home] += config.k_factor * (row["result"] - expected_score)
        ratings[away] -= config.k_factor * (row["result"] - expected_score)
        match_counts.update([home, away])
    return [
        (team, match_counts[team], float(rating)) for team, rating in ratings.items()
    ]


def test_elo_matches_reference_with_cross_league_matches(spark, data_root):
    matches_df = spark.read.parquet(str(data_root / "sf0.01" / "match_summary.parquet"))
    assert_same_rows(
        team_elo(matches_df),
        compute_reference_ratings(matches_df.toArrow().to_pylist(), EloConfig()),
    )


def test_elo_matches_reference_when_league_and_teams_span_blocks(make, short_blocks):
    rows = generate_edge_case_tables(seed=8)["match_summary"]
    config = EloConfig(start=1000.0, k_factor=10.0)
    assert_same_rows(
        team_elo(make("match_summary", rows), config),
        compute_reference_ratings(rows, config),
    )


def test_strength_matches_linear_system_solution(make):
    rows = generate_edge_case_tables(seed=9)["match_summary"]
    teams = sorted({row[side] for row in played(rows) for side in ("HomeId", "AwayId")})
    adjacency = np.zeros((len(teams), len(teams)))
    results = np.zeros(len(teams))
    for row in played(rows):
        pair = [teams.index(row["HomeId"]), teams.index(row["AwayId"])]
        adjacency[pair, pair[::-1]] += 1
        results[pair] += [row["result"], 1 - row["result"]]
    counts = adjacency.sum(axis=1)
    exact = np.linalg.solve(np.diag(counts) - 0.3 * adjacency, results)
    expected = zip(
        teams, counts.astype(int).tolist(), (results / counts).tolist(), exact.tolist()
    )
    assert_same_rows(team_strength(make("match_summary", rows), weight=0.3), expected)


def test_team_groups_finds_connected_components_across_partitions(
    make, settings, monkeypatch
):
    monkeypatch.setattr("matchledger.operators.components._LINKS_AT_ONCE", 150)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    teams = random.Random(0).sample(range(-(2**40), 2**40), 1201)
    groups = [teams[:900], teams[900:1200], teams[1200:]]
    edges = [
        *zip(groups[0], groups[0][1:]),
        *((groups[1][0], team) for team in groups[1]),
    ]
    edges += [(teams[-1], teams[-1]), (teams[-1], None), (None, 5)]
    rows = [
        {"MatchId": n, "HomeId": home, "AwayId": away}
        for n, (home, away) in enumerate(edges)
    ]
    rows.append({"MatchId": None, "HomeId": teams[0], "AwayId": teams[-1]})
    expected = [(team, min(group), len(group)) for group in groups for team in group]
    assert_same_rows(team_groups(make("match_summary", rows)), expected)


@pytest.mark.parametrize("rate", [team_elo, team_groups, team_strength])
def test_result_is_empty_without_valid_matches(make, rate):
    assert rate(make("match_summary", [{"MatchId": 1}])).isEmpty()


@pytest.mark.parametrize("model", [team_elo, team_groups, team_strength])
def test_iterative_models_clean_up_intermediate_checkpoints(spark, make, model):
    paths_before = set(Path(get_shared_folder(spark)).glob("*"))
    ratings_df = model(
        make("match_summary", [dict(zip(REQUIRED_COLUMNS, range(5)), KickOffTime="")])
    )
    assert (
        ratings_df.count() == 2
        and len(set(Path(get_shared_folder(spark)).glob("*")) - paths_before) == 1
    )

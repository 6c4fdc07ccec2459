"""Check that approximate reports stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from matchledger.reports import sketches
from matchledger.schema import BETS, ODDS
from tests.builders import at, make_bet
from tests.compare import assert_same_table


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    return [
        make_bet(
            1,
            rng.choice(
                [None, int(rng.paretovariate(0.5)), *rng.sample(range(10**9), 2)]
            ),
            rng.choice([None, 0.0, -5.0, 10.0, rng.lognormvariate(3, 2), rng.random()]),
            SportId=rng.choices([1, 2, 3, 15], [700, 250, 50, 0.1])[0],
            CustomerId=rng.choice(
                [None, 1, rng.randrange(10**5), rng.randrange(10**5)]
            ),
            PlacedOn=rng.choice([None, *[at(rng.expovariate(1 / 86_400))] * 5]),
        )
        for _ in range(60_000)
    ]


@pytest.fixture(scope="module")
def bets(make, rows):
    return make(BETS, rows)


def test_quantile_rank_error_is_within_tolerance(rows, bets):
    stakes_by_sport = defaultdict(list)
    for row in rows:
        if row["SportId"] != 3 and row["Actual_Stake"] is not None:
            stakes_by_sport[row["SportId"]].append(row["Actual_Stake"])
    estimates = sketches.estimate_stake_quantiles(bets).collect()
    assert len(estimates) == 5 * len(stakes_by_sport)
    for sport, percentile, count, stake in estimates:
        sorted_stakes = sorted(stakes_by_sport[sport])
        assert count == len(sorted_stakes)
        assert (
            bisect_left(sorted_stakes, stake) <= (percentile / 100 + 0.002) * count + 1
        )
        assert (
            bisect_right(sorted_stakes, stake) >= (percentile / 100 - 0.002) * count - 1
        )


def test_distinct_bettor_estimate_is_within_five_percent(rows, bets):
    customers = defaultdict(list)
    for row in rows:
        if row["SportId"] != 3 and None not in (row["CustomerId"], row["PlacedOn"]):
            for day in (row["PlacedOn"].date(), None):
                customers[row["SportId"], day].append(row["CustomerId"])
    estimates = sketches.estimate_distinct_bettors(bets).collect()
    assert len(estimates) == len(customers)
    for sport, day, count, bettors in estimates:
        assert count == len(customers[sport, day])
        assert bettors == pytest.approx(len(set(customers[sport, day])), rel=0.05)


def test_distinct_bettor_estimate_is_unaffected_by_duplicates_and_repartitioning(bets):
    baseline_df = sketches.estimate_distinct_bettors(bets, precision=8)
    doubled_df = sketches.estimate_distinct_bettors(
        bets.union(bets).repartition(5), precision=8
    )
    assert_same_table(
        doubled_df, baseline_df.withColumn("bet_rows", baseline_df.bet_rows * 2)
    )


def test_finds_all_hot_matches_when_cardinality_exceeds_sketch_capacity(
    make, rows, bets
):
    exact_counts = Counter(row["MatchId"] for row in rows if row["MatchId"] is not None)
    total = exact_counts.total()
    estimates = sketches.find_hot_matches({BETS: bets, ODDS: make(ODDS)}).collect()
    assert {row.MatchId for row in estimates} >= {
        m for m, n in exact_counts.items() if n >= 0.002 * total
    }
    for feed, match_id, estimate, feed_rows in estimates:
        assert (feed, feed_rows) == (BETS, total)
        assert (
            exact_counts[match_id]
            >= 0.001 * total
            >= abs(estimate - exact_counts[match_id])
        )

"""Tests for computing and merging the bets, results and odds deltas."""

from functools import reduce

import pytest

from matchledger.plans import deltas
from matchledger.plans.fold import apply_delta, consolidate_feeds
from matchledger.schema import (
    BETS,
    FEEDS,
    FIRST_COLUMNS,
    LAST_COLUMNS,
    MATCH_SCHEMA,
    ODDS,
    RESULTS,
)
from matchledger.sources.scratch import materialize
from tests.awkward import generate_edge_case_tables
from tests.builders import make_bet, result, make_tick
from tests.compare import assert_same_rows
from tests.one_by_one import get_files_in_sequence, merge_files


def test_bets_rollup_sums_settled_rows_with_nulls_as_zero(make):
    rows = [
        make_bet(1, 1, 100.0, ActualRate=0.5, Winlost=80.0),
        make_bet(1, 1, 40.0, ActualRate=2.0, Winlost=-40.0, Status="LOSE"),
        make_bet(1, 1, None, Winlost=5.0, Status="DRAW"),
        make_bet(1, 1, 999.0, Status="won"),
        make_bet(1, 2, 10.0, SportId=3),
        make_bet(1, 3, 10.0, ActualRate=None, SportId=15),
        *[make_bet(2, None, 1.0)] * 2,
    ]
    expected = [(1, 1, 130.0, 165.0), (1, 3, 0.0, 0.0), (2, None, 2.0, 2.0)]
    assert_same_rows(deltas.bets_rollup(make(BETS, rows)), expected)


def test_latest_tracked_result_is_selected_and_nulls_do_not_overwrite(make):
    rows = [
        result(1, 1, 1, "10:00", finalHomeScore=1, htHomeScore=0),
        result(1, 2, 1, "11:00", htHomeScore=5),
        result(1, 3, 1, "11:00", htHomeScore=1),
        result(1, 4, 1, "12:00", finalHomeScore=9, htHomeScore=9, sportId=3),
        result(1, 5, 1, None, finalHomeScore=8, htHomeScore=8),
    ]
    score_columns = ["FinalHomeScore", "HtHomeScore"]
    delta_df = deltas.latest_match(make(RESULTS, rows), per=())
    assert_same_rows(delta_df.select(*score_columns), [(None, 1)])
    target_df = make(
        "match_summary", [{"MatchId": 1, "FinalHomeScore": 2, "HtHomeScore": 0}]
    )
    assert_same_rows(
        apply_delta(target_df, RESULTS, delta_df).select(*score_columns), [(2, 1)]
    )


def test_opening_and_closing_odds_each_come_from_one_valid_tick(make):
    def make_three_way_odds(home, draw, away):
        return {"betType": 5, "com1": home, "comX": draw, "com2": away}

    rows = [
        make_tick(1, 1, 1, "09:00", **make_three_way_odds(0.01, 0.01, 0.01)),
        make_tick(1, 2, 1, "09:10", odds1=1.5, odds2=2.5),
        make_tick(1, 3, 1, "09:20", **make_three_way_odds(2.0, 3.0, 4.0)),
        make_tick(
            1,
            4,
            1,
            "10:00",
            liveIndicator=True,
            odds1=None,
            **make_three_way_odds(2.5, 3.5, 4.5)
        ),
        make_tick(1, 5, 1, "10:30", liveIndicator=True, odds1=None, odds2=0.01),
        make_tick(1, 6, 1, "10:20", liveIndicator=None),
    ]
    (delta,) = deltas.odds_open_close(make(ODDS, rows)).collect()
    assert (delta.BetType, delta.ModifiedOn) == (11, "10:20")
    assert [delta[name] for name in FIRST_COLUMNS] == [2, 1.5, 2.5, 0, 0, 0]
    assert [delta[name] for name in LAST_COLUMNS] == [4, 0, 2.0, 2.5, 4.5, 3.5]


@pytest.mark.parametrize(("missing_price", "last_price"), [(0.0, 0.0), (None, 2.3)])
def test_merges_late_arriving_and_prematch_only_odds_files(
    make, missing_price, last_price
):
    """File 3 arrives late and sets the opening price; file 4 is the latest but has no live tick."""
    files = [(1, "10:00", 1.1, 2.1), (2, "12:00", 1.3, 2.3)]
    files += [(3, "11:00", 1.2, 2.2), (4, "13:00", 1.4)]
    rows = [
        make_tick(
            file_seq,
            file_seq * 10 + live,
            1,
            time,
            odds1=price,
            liveIndicator=bool(live),
        )
        for file_seq, time, *prices in files
        for live, price in enumerate(prices)
    ]
    merged_df = consolidate_feeds(
        make("match_summary"), {ODDS: make(ODDS, rows)}, missing_price
    )
    columns = ["ModifiedOn", "FirstOdds1", "LastOddsId", "LastOdds1"]
    assert_same_rows(merged_df.select(*columns), [("13:00", 1.2, 21, last_price)])


@pytest.mark.parametrize(("seed", "missing_price"), [(2, 0.0), (3, None)])
def test_batch_merge_equals_sequential_merge(make, short_blocks, seed, missing_price):
    tables = generate_edge_case_tables(seed)
    feeds = {feed: make(feed, tables[feed]) for feed in FEEDS}
    assert_same_rows(
        consolidate_feeds(
            make("match_summary", tables["match_summary"]), feeds, missing_price
        ),
        merge_files(
            tables["match_summary"], get_files_in_sequence(tables), missing_price
        ),
    )


def test_applying_single_deltas_equals_sequential_merge(make):
    files = get_files_in_sequence(generate_edge_case_tables(seed=4))[:6]

    def merge_file(target_df, file):
        feed, rows = file
        return materialize(
            apply_delta(
                target_df,
                feed,
                deltas.compute_feed_deltas(feed, make(feed, rows), per=()),
            )
        )

    merged_df = reduce(merge_file, files, MATCH_SCHEMA)
    assert_same_rows(merged_df.dropna(subset="MatchId"), merge_files([], files))

"""Test each report and audit query on small synthetic inputs against manually computed results."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from matchledger.catalog import all_queries
from matchledger.schema import BETS, FEED_SCHEMAS, LAST_PRICES, ODDS, RESULTS
from tests.awkward import write_data_folder
from tests.builders import (
    BUCKET,
    SCHEMAS,
    at,
    make_attempt,
    make_bet,
    make_message_body,
    make_feed_columns,
    make_object_key,
    make_listing_row,
    make_message,
    result,
    make_tick,
)
from tests.compare import assert_same_rows


class Example(NamedTuple):
    """Input tables and expected rows for a query, optionally limited to selected columns."""

    tables: dict[str, list[dict]]
    rows: list[tuple]
    columns: str = "*"


def format_timestamp(seconds: int) -> str:
    return f"{at(seconds):%Y-%m-%d %H:%M:%S}"


def make_match(
    match_id, home_id, away_id, home_score, away_score, kick_off_time, turnover=None
) -> dict:
    return {
        "MatchId": match_id,
        "HomeId": home_id,
        "AwayId": away_id,
        "FinalHomeScore": home_score,
        "FinalAwayScore": away_score,
        "KickOffTime": kick_off_time,
        "TurnOver_SGD": turnover,
        "LeagueId": 1,
    }


# Matches 2 and 3 share a kick-off time, match 4 is unplayed, and one row has a null MatchId.
MATCH_TABLES = {
    "match_summary": [
        make_match(1, 10, 20, 2, 0, "a", 4.0),
        make_match(2, 20, 10, 1, 1, "b"),
        make_match(3, 10, 20, 1, 3, "b", 8.0),
        make_match(4, 20, 10, None, None, "c", 8.0),
        make_match(None, 10, 20, 9, 0, "a", 50.0),
    ]
}
OPENING_ODDS = {"FirstCom1": 2.0, "FirstComx": 2.5, "FirstCom2": 20.0}
# A single market, suspended at 30 s and 901 s. Ticks 2 and 3 share a timestamp; tick 9's is null.
ODDS_TICKS = [
    make_tick(2, 1, 7, format_timestamp(0), odds1=2.0),
    make_tick(1, 3, 7, format_timestamp(10), odds1=4.0, liveIndicator=True),
    make_tick(1, 2, 7, format_timestamp(10), odds1=2.5),
    make_tick(
        1, 4, 7, format_timestamp(30), odds1=0.01, odds2=None, liveIndicator=None
    ),
    make_tick(
        1, 5, 7, format_timestamp(30), odds1=0.01, odds2=0.01, liveIndicator=None
    ),
    make_tick(1, 6, 7, format_timestamp(900), odds1=4.5),
    make_tick(1, 7, 7, format_timestamp(901), odds1=None, odds2=None),
    make_tick(1, 9, 7, None, odds1=9.0),
]
# File 1 is delivered three times, 2 never, 3 is unreadable, 4 is not listed and 5 does not exist.
QUEUE_TABLES = {
    "feed_files": [
        make_listing_row(BETS, 1),
        make_listing_row(BETS, 2),
        make_listing_row(BETS, 3, file_columns=None),
    ],
    "notifications": [
        make_message(
            11, make_message_body(make_object_key(BETS, 1)), messageId="again"
        ),
        make_message(
            12,
            make_message_body(make_object_key(BETS, 1)),
            messageId="again",
            received_at=at(11),
        ),
        make_message(13, make_message_body(make_object_key(BETS, 1))),
        make_message(14, make_message_body(make_object_key(BETS, 3))),
        make_message(15, make_message_body(make_object_key(BETS, 5))),
        make_message(16, None),
    ],
    BETS: [
        make_bet(1, 7, 2.0, Winlost=5.0),
        make_bet(1, None, 1.0),
        *(make_bet(file_seq, 7, float(file_seq)) for file_seq in (2, 3, 4)),
    ],
}
FEED_TABLES = {
    BETS: [
        make_bet(1, 7, 2.0, Winlost=None),
        make_bet(1, 7, 2.0),
        make_bet(1, None, 1.0),
        make_bet(1, 9, 1.0, Status="VOID"),
    ],
    RESULTS: [result(2, 2, 8, "t", homeId=5), result(3, 1, 8, "t", homeId=6)],
    ODDS: [make_tick(4, 2, 9, "t", odds1=3.0), make_tick(4, 1, 9, "t", odds1=None)],
}
PROCESSING_ATTEMPTS = [
    make_attempt(1, "done", 10, "failed") | {"duration_ms": 60_000},
    make_attempt(2, "done", 10, "processed") | {"duration_ms": 5, "batch_id": 1},
    make_attempt(3, "used up", 20, "failed") | {"duration_ms": 5},
    make_attempt(4, "used up", 3600, None),
    make_attempt(5, "used up", 3600, "failed"),
    make_attempt(6, "waiting", 30, None),
]
BET_COLUMNS = FEED_SCHEMAS[BETS].names

EXAMPLES = {
    "team_pair_records": Example(MATCH_TABLES, [(10, 20, 3, 1, 1, 1, 4, 4, 12.0, "b")]),
    "prior_meetings": Example(
        MATCH_TABLES,
        [
            (1, 0, 0, 0, 0, None, None),
            (2, 1, 0, 1, 0, 4.0, 1),
            (3, 1, 1, 0, 0, 4.0, 1),
            (4, 3, 1, 1, 1, 6.0, 3),
        ],
    ),
    "team_form": Example(
        MATCH_TABLES,
        [
            *[(10, 1, 0, 0, 0, 0), (10, 2, 1, 3, 2, 0), (10, 3, 2, 4, 3, 1)],
            *[(20, 1, 0, 0, 0, 0), (20, 2, 1, 0, 0, 2), (20, 3, 2, 1, 1, 3)],
        ],
    ),
    "league_standings": Example(
        MATCH_TABLES, [(1, 10, 3, 1, 1, 1, 4, 4, 4, 1), (1, 20, 3, 1, 1, 1, 4, 4, 4, 2)]
    ),
    "turnover_rollup": Example(
        {
            "match_summary": [
                {
                    "MatchId": 1,
                    "EventDate": "2024-09-01",
                    "TurnOver_SGD": 4.0,
                    "Winlost_SGD": 1.0,
                },
                {"MatchId": 2, "EventDate": "2024-09-30", "TurnOver_SGD": 4.0},
                {"MatchId": 3},
                {"MatchId": None, "TurnOver_SGD": 50.0},
            ]
        },
        [
            (3, None, None, "2024-09", 2, 8.0, 1.0, 0.125),
            (3, None, None, None, 1, 0.0, 0.0, None),
            *((depth, None, None, None, 3, 8.0, 1.0, 0.125) for depth in (0, 1, 2)),
        ],
    ),
    "top_matches_by_turnover": Example(
        MATCH_TABLES | {BETS: [make_bet(1, 2, 20.0, Winlost=None)]},
        [
            (1, 1, 2, 20, 10, 20.0, 20.0, 0.5),
            (1, 2, 3, 10, 20, 8.0, 0.0, 0.2),
            (1, 3, 4, 20, 10, 8.0, 0.0, 0.2),
            (1, 4, 1, 10, 20, 4.0, 0.0, 0.1),
        ],
    ),
    "turnover_by_phase": Example(
        {
            ODDS: ODDS_TICKS,
            BETS: [
                make_bet(1, 7, 1.0, PlacedOn=at(-1)),
                make_bet(1, 7, 2.0, PlacedOn=None),
                make_bet(1, 7, 4.0, PlacedOn=at(9.9), Winlost=5.0),
                make_bet(1, 7, 8.0, PlacedOn=at(10)),
                make_bet(1, 7, 16.0, PlacedOn=at(35), ActualRate=2.0),
            ],
        },
        [
            (7, "unknown", 2, 3.0, 3.0),
            (7, "pre_match", 1, 4.0, -1.0),
            (7, "live", 2, 40.0, 40.0),
        ],
    ),
    "odds_movement": Example(
        {
            "match_summary": [
                {
                    "MatchId": 1,
                    "FirstOdds1": 1.6,
                    "FirstOdds2": 1.6,
                    "LastOdds1": 1.25,
                    "LastOdds2": 5.0,
                },
                {
                    "MatchId": 2,
                    "FirstOdds1": 2.0,
                    "FirstOdds2": 0.01,
                    "LastCom1": 2.0,
                    **OPENING_ODDS,
                },
            ]
        },
        [
            (1, "two_way", 1.25, 0.5, 1.0, 0.8, 1.6),
            (2, "three_way", 0.95, 10 / 19, None, None, None),
        ],
    ),
    "opening_odds_calibration": Example(
        {
            "match_summary": [
                row | OPENING_ODDS
                for row in MATCH_TABLES["match_summary"]
                if row["MatchId"] != 3
            ]
        },
        [
            (None, "home", 2.0, 2, 1, 0.5, 0.5, 1.0),
            (None, "draw", 2.5, 2, 1, 0.5, 0.4, 1.25),
            (None, "away", 10.0, 2, 0, 0.0, 0.05, 0.0),
        ],
    ),
    "odds_candles": Example(
        {ODDS: ODDS_TICKS},
        [
            (7, 11, at(0), 2.0, 4.0, 2.0, 4.0, 3, 1),
            (7, 11, at(900), 4.5, 4.5, 4.5, 4.5, 1, 0),
        ],
    ),
    "odds_jumps": Example(
        {ODDS: ODDS_TICKS},
        [(2, 7, 11, False, 2.5, 2.0, 10), (3, 7, 11, True, 4.0, 2.5, 0)],
    ),
    "market_suspensions": Example(
        {ODDS: ODDS_TICKS},
        [(4, 7, 11, at(30), at(900), 870, 2), (7, 7, 11, at(901), None, None, 1)],
    ),
    "closing_line": Example(
        {
            ODDS: ODDS_TICKS,
            RESULTS: [
                result(3, 1, 7, "b", kickOffTime=format_timestamp(5)),
                result(3, 2, 7, "b", kickOffTime=format_timestamp(40)),
                result(3, 3, 7, "c", kickOffTime="soon"),
                result(3, 4, 7, None, kickOffTime=format_timestamp(999)),
            ],
        },
        [(7, 11, at(40), at(10), 4.0, 3.5)],
    ),
    "feed_coverage": Example(
        FEED_TABLES | {"match_summary": [{"MatchId": 7, "SportId": None}]},
        [
            (7, 2, 0, 0, True, True),
            (8, 0, 2, 0, False, False),
            (9, 0, 0, 2, False, False),
        ],
    ),
    "running_match_totals": Example(
        {
            BETS: [
                make_bet(5, 7, 4.0, Winlost=None),
                make_bet(2, 7, 1.0),
                make_bet(2, 7, 1.0),
                make_bet(2, None, 1.0),
            ],
            "match_summary": [{"MatchId": 7, "TurnOver_SGD": 10.0}],
        },
        [(7, 2, 2, 12.0, 2.0), (7, 5, 1, 16.0, 6.0)],
    ),
    "duplicate_delivery_overcount": Example(QUEUE_TABLES, [(7, 1, 4.0, -6.0)]),
    "unmerged_turnover": Example(
        QUEUE_TABLES,
        [
            (7, "missed", 1, 2.0, 2.0),
            (7, "quarantined", 1, 3.0, 3.0),
            (7, "unlisted", 1, 4.0, 4.0),
        ],
    ),
    "bets_net_of_resends": Example(
        {
            BETS: [
                *[
                    make_bet(1, 7, 1.0, BetId=1),
                    make_bet(2, 7, 1.0, BetId=1, Status="VOID"),
                ],
                *[
                    make_bet(2, 7, 10.0, BetId=2),
                    make_bet(2, 7, 10.0, BetId=2),
                    make_bet(2, 7, 20.0, BetId=2),
                ],
                *[make_bet(1, 7, 100.0, BetId=None, Winlost=100.0)] * 2,
            ]
        },
        [(7, 241.0, 41.0, 230.0, 30.0)],
    ),
    "stale_result_overwrites": Example(
        {
            RESULTS: [
                *[
                    result(1, 1, 7, "b", htHomeScore=1),
                    result(2, 2, 7, None, htHomeScore=0),
                ],
                *[result(1, 3, 8, "b", htHomeScore=1), result(2, 4, 8, "a")],
                *[result(1, 6, 9, "b"), result(2, 5, 9, "b")],
            ]
        },
        [(7, 2, None, 1, "b", True), (8, 2, "a", 1, "b", False)],
    ),
    "result_history": Example(
        {
            RESULTS: [
                *[
                    result(9, 1, 7, "a"),
                    result(1, 2, 7, "b"),
                    result(1, 5, 7, None, htHomeScore=9),
                ],
                *[
                    result(1, 4, 7, "c", htHomeScore=2),
                    result(1, 3, 7, "c", htHomeScore=1),
                ],
            ]
        },
        [(1, None, "a", "c"), (2, 1, "c", "c"), (3, 2, "c", None)],
        "version_no HtHomeScore valid_from valid_to",
    ),
    "odds_merge_drift": Example(
        {
            ODDS: [
                *[
                    make_tick(1, 1, 7, "a"),
                    make_tick(1, 2, 7, "c"),
                    make_tick(2, 3, 7, "b"),
                ],
                *[
                    make_tick(1, 4, 8, "a"),
                    make_tick(2, 5, 8, "a"),
                    make_tick(2, 6, None, "a"),
                ],
            ]
        },
        [(7, True, False, 3, 1, None, None)],
    ),
    "match_summary_checks": Example(
        {
            "match_summary": [
                make_match(1, 10, 10, -1, None, "", 1.0) | {"HtHomeScore": 0},
                make_match(2, 10, 20, 1, 1, "") | {"HtHomeScore": 1},
                {"MatchId": 3, "TurnOver_SGD": -1.0, "FirstCom2": 0.01},
                {"MatchId": 4, "LastOddsId": 1} | dict.fromkeys(LAST_PRICES, 0.0),
                make_match(None, 10, 10, 0, 0, ""),
            ]
        },
        [
            *[(1, "same_team"), (1, "negative_score"), (1, "half_above_final")],
            *[(1, "one_final_score"), (1, "money_without_match")],
            *[
                (3, "negative_turnover"),
                (3, "placeholder_price"),
                (4, "last_prices_wiped"),
            ],
        ],
    ),
    "file_reconciliation": Example(
        QUEUE_TABLES,
        [
            (BUCKET, make_object_key(BETS, 1), 1, 3, 2, at(11), "repeated"),
            (BUCKET, make_object_key(BETS, 2), 2, 0, 0, None, "unannounced"),
            (BUCKET, make_object_key(BETS, 3), 3, 1, 1, at(14), "once"),
            (BUCKET, make_object_key(BETS, 5), None, 1, 1, at(15), "missing"),
        ],
    ),
    "merge_delay": Example(QUEUE_TABLES, [(BETS, date(2024, 9, 1), 3, 1, 10.0, 10)]),
    "feed_lateness": Example(
        {
            "feed_files": [
                make_listing_row(ODDS, 1, landed_at=at(21601.9)),
                make_listing_row(RESULTS, 2, landed_at=at(-1)),
            ],
            ODDS: [
                make_tick(1, 1, 7, format_timestamp(0)),
                make_tick(1, 2, 7, format_timestamp(1)),
                make_tick(1, 3, 7, ""),
            ],
            RESULTS: [result(2, 1, 7, None), result(9, 2, 7, format_timestamp(0))],
        },
        [
            (ODDS, date(2024, 9, 1), 3, 1, 1, 21600.5, 21601),
            (RESULTS, date(2024, 8, 31), 1, 1, 0, None, None),
        ],
    ),
    "feed_gaps": Example(
        {
            "feed_files": [
                make_listing_row(
                    BETS, file_seq, landed_at=at(seconds), file_columns=None
                )
                for file_seq, seconds in enumerate([0, 3600, 3600, 7200.5])
            ]
        },
        [(BETS, at(3600), at(7200.5), 3600)],
    ),
    "schema_drift": Example(
        {
            "feed_files": [
                make_listing_row(
                    BETS, 1, file_columns=[{"name": "a", "dtype": "int"}] * 2 + [None]
                ),
                make_listing_row(
                    BETS, 2, file_columns=[{"name": "a", "dtype": "int"}, {"name": "A"}]
                ),
                make_listing_row(BETS, 3, file_columns=None),
            ]
        },
        [
            (BETS, "a", "int", 2, 1.0, at(1), at(2)),
            (BETS, "A", None, 1, 0.5, at(2), at(2)),
        ],
    ),
    "queue_depth": Example(
        {"attempts": PROCESSING_ATTEMPTS * 2}, [(at(0), 3, 1, 2), (at(3600), 0, 1, 1)]
    ),
    "handler_health": Example(
        {"attempts": PROCESSING_ATTEMPTS * 2},
        [
            (at(0), 4, 3, 2, 0.5, 1, 60_000, 60_000),
            (at(3600), 2, 2, 1, 0.5, 0, None, None),
        ],
    ),
    "parse_all_records": Example(
        {
            "notifications": [
                make_message(1, make_message_body("a b/é", "a b/é")),
                make_message(2, '{"Records": [{"eventTime": ""}]}'),
                make_message(3, None),
            ]
        },
        [
            (1, 0, BUCKET, "a b/é", None, "Put"),
            (1, 1, BUCKET, "a b/é", None, "Put"),
            (2, 0, None, None, "", None),
        ],
    ),
    "parse_event_envelope": Example(
        {
            "notifications": [
                make_message(
                    1, '{"id": "e", "detail": {"object": {"key": "a+%20", "size": 5}}}'
                ),
                make_message(2, '{"time": "t", "detail": {}}', messageId="m1"),
                make_message(3, '{"detail": null}'),
                make_message(4, "{'detail': {}}"),
            ]
        },
        [
            (1, "m1", "e", None, None, "a+%20", 5, None),
            (2, "m1", None, "t", None, None, None, None),
        ],
    ),
    "first_last_non_null": Example(
        {
            ODDS: [
                make_tick(1, 1, None, "a", odds1=0.01, odds2=None),
                make_tick(1, 3, None, "b", odds1=3.0),
                make_tick(1, 2, None, "b", odds1=4.0),
                make_tick(1, 4, None, None, odds1=None, odds2=5.0),
            ]
        },
        [(None, 11, 0.01, 4.0, 5.0, 5.0, *[None] * 6)],
    ),
    "union_by_name": Example(
        FEED_TABLES,
        [
            (BETS, 1, 7, 4.0, None, None, None),
            (BETS, 1, None, 1.0, None, None, None),
            (RESULTS, 2, 8, None, 5, None, None),
            (RESULTS, 3, 8, None, 6, None, None),
            (ODDS, 4, 9, None, None, 1, 0.0),
        ],
        "feed file_seq MatchId TurnOver_SGD HomeId FirstOddsId FirstOdds1",
    ),
    "backfill_from_empty": Example(
        FEED_TABLES | MATCH_TABLES,
        [(7, 4.0, None, None, None), (8, 0.0, 5, None, None), (9, 0.0, None, 1, 0.0)],
        "MatchId TurnOver_SGD HomeId FirstOddsId FirstOdds1",
    ),
    "conform_schema": Example(
        {
            "feed_files": [
                make_listing_row(
                    BETS,
                    1,
                    file_columns=make_feed_columns(BETS)[::-1] + [{"dtype": "int"}],
                ),
                make_listing_row(
                    BETS,
                    2,
                    file_columns=[
                        {"name": "z"},
                        {"name": "a"},
                        *make_feed_columns(BETS),
                    ],
                ),
                make_listing_row(
                    BETS, 3, file_columns=[{"name": "Status"}, *make_feed_columns(BETS)]
                ),
                make_listing_row(
                    BETS, 4, file_columns=[{"name": "z"}, *make_feed_columns(BETS)[2:]]
                ),
                make_listing_row(BETS, 5, file_columns=None),
            ]
        },
        [
            (1, BETS, "ok", [], BET_COLUMNS),
            (2, BETS, "extra", ["a", "z"], [*BET_COLUMNS, "z", "a"]),
            (3, BETS, "wrong_type", ["Status"], None),
            (4, BETS, "missing", ["MatchId", "SportId"], None),
        ],
    ),
}


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    base_dir = tmp_path_factory.mktemp("examples")

    def run_query(name: str) -> list[tuple]:
        (base_dir / name).mkdir()
        result_df = all_queries()[name](
            spark, write_data_folder(base_dir / name, build_input_tables(name))
        )
        columns = result_df.select(EXAMPLES[name].columns.split()).toArrow().to_pydict()
        return list(zip(*columns.values()))

    def build_input_tables(name: str) -> dict[str, list[dict]]:
        return dict.fromkeys(SCHEMAS, []) | EXAMPLES[name].tables

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(answers, name):
    assert_same_rows(answers[name].result(), EXAMPLES[name].rows)

"""Random tables full of edge cases. All data is synthetic, and much of it is malformed.

Values are drawn from small pools, so nulls, ties and duplicates are common, and rows are skewed
towards one match, team and message. Amounts are exact in binary, so sums have no rounding error.
"""

import json
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from matchledger.schema import (
    BETS,
    FEEDS,
    FIRST_PRICES,
    LAST_PRICES,
    ODDS,
    PRICE_COLUMN_MAPPING,
    RESULT_COLUMN_MAPPING,
    RESULTS,
    SCORE_COLUMNS,
)
from tests.builders import (
    make_arrow_table,
    at,
    make_message_body,
    make_feed_columns,
    make_listing_row,
    make_message,
)

BIG, LEAST, GREATEST = 2**60, -(2**63), 2**63 - 1
MATCH_IDS = [None, LEAST, GREATEST, -3, 0, *[BIG + 1] * 15, *range(1, 20)]
MATCH_IDS += range(2**18, 2**18 + 10)
FILE_SEQS = [LEAST, -7, 0, *range(3, 60, 2), BIG, BIG + 1, GREATEST]
SPORTS = [1, 1, 1, 2, 15, 3, None]
STATUSES = ["WON", "WON", "LOSE", "DRAW", "won", " WON", "VOID", None]
AMOUNTS = [None, 0.0, -2.5, 0.25, 1.0, 8.0, 100.0]
PRICES = [None, None, 0.01, 0.01, 0.0, -1.0, 1.0, 1.25, 1.6, 2.0, 2.0, 2.5, 3.125, 40.0]
SCORES = [None, -1, 0, 0, 1, 1, 2]
TIMES = [
    *(
        f"2024-09-01 {hour:02}:{minute}:00"
        for hour in (0, 9, 10, 23)
        for minute in (14, 15, 59)
    ),
    *(
        None,
        None,
        "",
        "2024-09-01T09:15:00",
        "2024-02-30 10:00:00",
        "2024-09-01 24:00:00",
    ),
    *(
        "2024-9-1 9:15:00",
        "2024-09-01 09:15:00\n",
        "2024-03-10 02:30:00",
        "1969-12-31 23:59:59",
    ),
    *("é", "\U0001f600", "\uffee"),
]
NUMBERS = [None, "12.5", "+12.5", "1.25E+01", "-.5", "3.", "25e-2"]
NON_NUMBERS = [
    "",
    " 1",
    "1\n",
    "NaN",
    "Infinity",
    "25d",
    "1,250.00",
    "0x10",
    "１２",
    ".",
    "1e",
]
OUTCOMES = ["failed"] * 6 + ["processed", "skipped", "ignored", "FAILED", None]
EDGE_CASE_BODIES = [
    *(
        None,
        "",
        "null",
        "42",
        '"ping"',
        "[]",
        "{}",
        "{} x",
        "{}{}",
        "{}]",
        "{'Records': []}",
    ),
    *(
        '{"Records": []}',
        '{"Records": null}',
        '{"Records": [null]}',
        '{"Records": [{"s3": null}]}',
    ),
    *(
        '{"detail": {}}',
        '{"detail": null}',
        '{"id": "e", "detail": {"object": {"size": 7}}}',
    ),
    *(
        make_message_body(""),
        make_message_body("no-slash"),
        make_message_body("book/bets/x", bucket=""),
        make_message_body("book/"),
    ),
    *(
        make_message_body("Book/bets/absent"),
        make_message_body("book/other/x"),
        make_message_body("book//bets/x")[:-1],
    ),
    make_message_body("book/odds/KEY").replace(
        "KEY", "50%+%zz%e8%a1%F1%ED%A0%80%2520%"
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all nine tables, keyed by table name."""
    rng = random.Random(seed)
    listing = [
        _random_listing_row(rng, file_seq)
        for file_seq in [*FILE_SEQS[1:], 100, 101, 102]
    ]
    return {
        BETS: _with_duplicates(rng, [_random_bet(rng) for _ in range(500)]),
        ODDS: [
            _random_tick(rng, row_id) for row_id in rng.sample(range(-50, 5000), 1500)
        ],
        RESULTS: [
            _random_result_version(rng, row_id)
            for row_id in rng.sample(range(-50, 5000), 500)
        ],
        "match_summary": [
            _random_match(rng, match_id)
            for match_id in (None, BIG + 1, *range(0, 900, 2))
        ],
        "bets_text": [_random_text_bet(rng) for _ in range(150)],
        "match_archive": [
            _random_archived_result(rng, row_id) for row_id in range(120)
        ],
        "feed_files": listing,
        "notifications": [
            _random_delivery(rng, delivery_id, listing) for delivery_id in range(120)
        ],
        "attempts": _with_duplicates(
            rng, [_random_attempt(rng, attempt_id) for attempt_id in range(300)]
        ),
    }


def write_data_folder(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def _sample_fields(rng: random.Random, **pools) -> dict:
    return {name: rng.choice(pool) for name, pool in pools.items()}


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rng.sample(
        rows + rng.choices(rows, k=len(rows) // 4), len(rows) + len(rows) // 4
    )


def _random_bet(rng: random.Random) -> dict:
    return _sample_fields(
        rng,
        BetId=[None] * 20 + [7] * 50 + list(range(150)),
        MatchId=MATCH_IDS,
        SportId=SPORTS,
        Status=STATUSES,
        Actual_Stake=AMOUNTS,
        ActualRate=AMOUNTS,
        Winlost=AMOUNTS,
        CustomerId=[None, *range(30)],
        PlacedOn=[
            None,
            *map(at, (-1e9, 0, 33_299.999, 33_300, 33_300.5, 40_000, 86_400, 2e6)),
        ],
        Remark=[None, None, "", "resent"],
        file_seq=FILE_SEQS[:-8],
    )


def _random_text_bet(rng: random.Random) -> dict:
    amount_strings = NUMBERS * 20 + NON_NUMBERS
    return _random_bet(rng) | _sample_fields(
        rng,
        Actual_Stake=amount_strings,
        ActualRate=amount_strings,
        Winlost=amount_strings,
    )


def _random_tick(rng: random.Random, row_id: int) -> dict:
    return {"row_id": row_id} | _sample_fields(
        rng,
        matchId=[*MATCH_IDS, *rng.sample(range(20, 200), 10)],
        oddsId=[None, row_id, row_id],
        betType=[5, 5, 11, 11, 11, 1, None],
        liveIndicator=[True, False, False, None],
        modifiedOn=TIMES,
        file_seq=FILE_SEQS,
        **dict.fromkeys(PRICE_COLUMN_MAPPING.values(), PRICES),
    )


def _random_result_version(rng: random.Random, row_id: int) -> dict:
    return (
        {"row_id": row_id}
        | _sample_fields(
            rng,
            matchId=[*MATCH_IDS, *rng.sample(range(20, 200), 10)],
            sportId=SPORTS,
            homeId=[None, 1, 2],
            awayId=[None, 2, 3],
            leagueId=[None, 1, 2],
            eventDate=[None, "", "2024-09-01"],
            kickOffTime=TIMES,
            modifiedOn=TIMES,
            file_seq=FILE_SEQS,
            **{RESULT_COLUMN_MAPPING[name]: SCORES for name in SCORE_COLUMNS},
        )
        | rng.choice(
            [
                {},
                {
                    RESULT_COLUMN_MAPPING[name]: None
                    for name in ("KickOffTime", *SCORE_COLUMNS)
                },
            ]
        )
    )


def _random_archived_result(rng: random.Random, row_id: int) -> dict:
    timestamps = [None, *map(at, (-2e9 - 0.5, -15_111_000, 5, 5.1, 5.15, 5.999999))]
    return _random_result_version(rng, row_id) | _sample_fields(
        rng,
        eventDate=[None, date(2020, 2, 29)],
        kickOffTime=timestamps,
        modifiedOn=timestamps,
        venue=[None, "North", "South"],
    )


def _random_match(rng: random.Random, match_id: int | None) -> dict:
    return {"MatchId": match_id} | _sample_fields(
        rng,
        BetType=[None, 5, 11],
        HomeId=[None, *[1] * 60, *[2] * 20, *range(-5, 60)],
        AwayId=[None, *[2] * 60, *[1] * 20, *range(50, 120)],
        EventDate=[None, "", "0000-00-00", "2024-05-31 23:00:00", "2024-06-01", "2024"],
        KickOffTime=TIMES,
        LeagueId=[None, 1, 1, 1, 1, 2, 3],
        SportId=SPORTS,
        FirstOddsId=[None, 1],
        LastOddsId=[None, 2],
        Winlost_SGD=AMOUNTS,
        TurnOver_SGD=AMOUNTS,
        ModifiedOn=TIMES + [None] * 6,
        **dict.fromkeys(SCORE_COLUMNS, SCORES),
        **dict.fromkeys(
            FIRST_PRICES + LAST_PRICES, rng.choice([PRICES, PRICES[7:], [0.0]])
        ),
    )


def _random_listing_row(rng: random.Random, file_seq: int) -> dict:
    feed = rng.choice(FEEDS)
    columns = make_feed_columns(feed)
    malformed = [
        None,
        {"name": None, "dtype": "int"},
        *[{"name": "Zone", "dtype": None}] * 2,
    ]
    variants = [
        None,
        [],
        columns[2:],
        malformed + columns,
        [columns[1] | {"dtype": None}, *columns],
        columns + columns[::-1],
    ]
    partition_dirs = [
        "day=20240901",
        "day=00000001/day=20240902",
        "day=202409011",
        "xday=20240903",
        "é+%",
    ]
    feed_dir = rng.choice([feed] * 9 + [feed.upper()])
    return make_listing_row(feed, file_seq) | _sample_fields(
        rng,
        object_key=[
            f"book/{feed_dir}/{partition_dir}/{file_seq}"
            for partition_dir in partition_dirs
        ],
        landed_at=[
            at(hours * 3600 + seconds)
            for hours in (0, 1, 2, 16, 336)
            for seconds in (0, 0.25)
        ],
        file_columns=[columns] * 10 + variants,
    )


def _random_delivery(rng: random.Random, delivery_id: int, listing: list[dict]) -> dict:
    body = make_message_body(
        *(file["object_key"] for file in rng.sample(listing, rng.choice([1, 1, 3])))
    )
    bodies = [
        body,
        f" {json.dumps(json.loads(body), indent=1)}\n",
        rng.choice(EDGE_CASE_BODIES),
    ]
    message_id = f"m{rng.randrange(20)}"
    return make_message(
        delivery_id, rng.choice(bodies), messageId=message_id, batch_id=delivery_id // 5
    )


def _random_attempt(rng: random.Random, attempt_id: int) -> dict:
    timestamps = [
        at(seconds) for seconds in (0, 59.999, 60, 3599, 3600, 90_000, 700_000, 2e6)
    ]
    return {"attempt_id": attempt_id} | _sample_fields(
        rng,
        messageId=["busy"] * 25 + [f"m{i}" for i in range(60)],
        batch_id=range(20),
        sent_at=timestamps,
        attempted_at=timestamps,
        duration_ms=[
            None,
            -5,
            59_999,
            60_000,
            rng.randrange(90_000),
            rng.randrange(900),
        ],
        outcome=OUTCOMES,
        error_text=[None, "no such file", "timed out"],
    )

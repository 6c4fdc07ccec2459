"""Column expressions. The keys and JSON texts here are made up, many of them corrupt on purpose."""

import random
from datetime import date, datetime, timezone
from decimal import Decimal
from urllib.parse import unquote_plus

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from matchledger.functions.conversion import convert, try_convert
from matchledger.functions.object_keys import extract_day, decode_key, extract_feed
from matchledger.functions.strict_json import parse_object
from matchledger.functions.times import (
    HOUR,
    parse_utc,
    period_start,
    utc_date,
    format_utc,
)
from matchledger.schema import BIGINT, DOUBLE, STRING


@pytest.fixture
def apply(make):
    def evaluate(column, values, data_type="string"):
        df = make(f"x {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(column).collect()]

    return evaluate


def test_decode_key_matches_unquote_plus(apply):
    tokens = "%ED %A0 %80 %E0 %F0 %F4 %90 %C0 %C3 %BF %9F %FF %e2 %82".split()
    tokens += ["%", "+", "a", "é", "%2", "%25", "%2B", "%-1"]
    rng = random.Random(0)
    keys = ["".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(5000)]
    assert apply(decode_key("x"), keys) == [unquote_plus(key) for key in keys]


def test_extract_feed_returns_second_segment(apply):
    feeds = {
        "a/bets/c/d": "bets",
        "a/bets": "bets",
        "a//bets": "",
        "a/": "",
        "a": None,
        None: None,
    }
    assert apply(extract_feed("x"), feeds) == list(feeds.values())


def test_extract_day_uses_first_well_formed_day_segment(apply):
    days = {
        "a/day=00000001/day=20240902/x": "00000001",
        "day=202409011/day=20240902": "20240902",
        "a/xday=20240901/x": None,
        "a/day=20240901\n": None,
    }
    assert apply(extract_day("x"), days) == list(days.values())


def test_parse_object_accepts_only_a_single_valid_json_object(apply):
    valid = ['{"a": "1"}', ' {"a": "1", "other": [{}]}\n', '{"a": "0", "a": "1"}']
    invalid = [
        None,
        "",
        "null",
        "1",
        '""',
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{"a": "1"',
    ]
    invalid += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "\\q"}',
        '{},{"_seal": "0"}]',
    ]
    parsed = apply(parse_object("x", "a: string"), [*valid, '{"A": "1"}', *invalid])
    assert parsed == [("1",)] * len(valid) + [(None,)] + [None] * len(invalid)


def test_parse_utc_accepts_only_valid_timestamps_in_exact_format(apply):
    invalid = [
        "2024-09-01T00:00:00",
        "2024-02-30 00:00:00",
        "2024-9-1 0:00:00",
        "2024-09-01 24:00:00",
    ]
    invalid += ["2024-09-01 00:00:60", "2024-09-01 00:00:00\n", "2024-09-01", "", None]
    seconds = apply(F.unix_seconds(parse_utc("x")), ["1970-01-01 00:01:00", *invalid])
    assert seconds == [60] + [None] * len(invalid)


def test_time_functions_use_utc_during_session_timezone_dst_gap(apply):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 5, 120_000, timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc),
    ]
    ts = F.col("x")
    exprs = (
        format_utc(ts),
        format_utc(ts, True),
        format_utc(period_start(ts, HOUR)),
        utc_date(ts),
    )
    assert apply(F.struct(*exprs), timestamps, "timestamp") == [
        (
            "2024-03-10 02:30:05",
            "2024-03-10 02:30:05.12",
            "2024-03-10 02:00:00",
            date(2024, 3, 10),
        ),
        (
            "1969-12-31 23:59:59",
            "1969-12-31 23:59:59.5",
            "1969-12-31 23:00:00",
            date(1969, 12, 31),
        ),
    ]


def test_try_convert_accepts_only_well_formed_numeric_strings(apply):
    valid = {"12.5": 12.5, "+12.5": 12.5, "1.25E+01": 12.5, "-.5": -0.5, "3.": 3.0}
    invalid = [
        "",
        " 1",
        "1\n",
        "NaN",
        "Infinity",
        "25d",
        "1,250.00",
        "1.2.3",
        "１２",
        ".",
        "1e",
    ]
    converted = apply(try_convert(F.col("x"), STRING, DOUBLE), [*valid, *invalid])
    assert converted == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize(
    ("kind", "value"), [("float", 0.01), ("decimal(9,2)", Decimal("0.01"))]
)
def test_widening_to_double_preserves_placeholder_price(make, kind, value):
    df = make(f"x {kind}", [(value,)])
    assert df.select(try_convert(df.x, df.schema[0].dataType, DOUBLE)).first() == (
        0.01,
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_convert_raises_on_invalid_value_regardless_of_ansi_mode(apply, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(PySparkException, match="score is not a bigint: 'two'"):
        apply(convert("score", F.col("x"), STRING, BIGINT), ["1", None, "two"])


@pytest.mark.parametrize(
    ("kind", "spell"),
    [("double", float), ("float", float), ("decimal(5, 2)", Decimal), ("string", str)],
)
def test_try_convert_to_bigint_returns_null_for_fractional_values(apply, kind, spell):
    converted = try_convert(F.col("x"), DataType.fromDDL(kind), BIGINT)
    assert apply(converted, map(spell, ["2.0", "2.7", "-0.5"]), kind) == [2, None, None]

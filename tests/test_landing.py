"""Real Parquet files in a landing area. They are made up, and some are corrupt on purpose."""

import math
import os
import time
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchledger.cli import main
from matchledger.plans.handler import DELIVERIES, handle_messages
from matchledger.plans.ingest import MISSED_FILES, QUARANTINED_FILES, REFUSED_FILES
from matchledger.plans.sweep import DEAD_LETTER_FILES, FILE_ATTEMPTS, WAITING_FILES
from matchledger.schema import BETS, ODDS, RESULTS
from matchledger.sources import landing, objects
from matchledger.sources.landing import LandingArea
from matchledger.sources.scratch import CHECKPOINT_DIR_CONF
from matchledger.streaming.consolidation import watch_landing_area
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    BUCKET,
    make_arrow_table,
    at,
    make_bet,
    make_message_body,
    make_object_key,
    make_message,
    result,
    make_tick,
)
from tests.compare import assert_same_rows, get_physical_plan
from tests.one_by_one import get_files_in_sequence, merge_files


@pytest.fixture
def root(tmp_path) -> Path:
    return tmp_path / "landing area"


@pytest.fixture
def land(spark, root):
    def write_file(key: str, content: pa.Table | bytes, **options) -> Path:
        path = root / BUCKET / key
        path.parent.mkdir(parents=True, exist_ok=True)
        if isinstance(content, bytes):
            path.write_bytes(content)
        else:
            pq.write_table(content, path, **options)
        return path

    return write_file


@pytest.fixture
def announce(spark, make, root, table):
    def handle_notifications(keys):
        rows = [
            make_message(delivery_id, make_message_body(key))
            for delivery_id, key in enumerate(keys)
        ]
        landing_area = LandingArea(spark, str(root))
        snapshot = handle_messages(table, make("notifications", rows), landing_area)
        return dict(snapshot.read(DELIVERIES).select("object_key", "reason").collect())

    return handle_notifications


def replace_column(arrow_table: pa.Table, name: str, values: pa.Array) -> pa.Table:
    return arrow_table.drop_columns(name).append_column(name, values)


def one_bet(stake) -> pa.Table:
    return replace_column(
        make_arrow_table(BETS, [make_bet(0, 7, None)]),
        "Actual_Stake",
        pa.array([stake]),
    )


def test_merging_landed_files_equals_sequential_merge(
    land, announce, table, monkeypatch
):
    monkeypatch.setattr(landing, "FILES_PER_READ", 25)
    files = get_files_in_sequence(generate_edge_case_tables(seed=6))
    name_templates = [
        "é [#]+100%:.parquet",
        "x=1/é [#]+100%20{a,b}*?\\",
        "_in/#",
        "_#",
        ".#",
    ]
    keys = [
        f"book/{feed}/{name_templates[index % 5]}".replace("#", str(index))
        for index, (feed, _) in enumerate(files)
    ]
    for key, (feed, rows) in zip(keys, files):
        content = make_arrow_table(
            feed, sorted(rows, key=lambda row: row.get("row_id", 0))
        )
        content = content.drop_columns([name for name in ("row_id",) if feed != BETS])
        land(key, content, row_group_size=16)
    assert set(announce(keys + keys[:5]).values()) == {None}
    assert_same_rows(table.matches(), merge_files([], files))


def test_handles_per_file_schemas_and_isolates_invalid_files(
    spark, land, announce, table
):
    float_schema = """matchId int, oddsId double, betType tinyint, liveIndicator boolean, odds1 float,
        odds2 float, com1 void, comX void, com2 void, modifiedOn timestamp"""
    ticks = [
        make_tick(0, 1, 7, at(0), odds1=0.01, odds2=0.01),
        make_tick(0, 3, 7, at(1.25), odds1=9.0),
    ]
    ticks.append(make_tick(0, 50_000_000_002, 7, at(1.2), odds1=1.1))
    result_row = result(0, 1, 7, at(0), kickOffTime=at(3.9), eventDate=date(2024, 9, 1))
    cases = {
        "book/odds/floats": (make_arrow_table(float_schema, ticks), None),
        "book/match_result/archive": (
            make_arrow_table("match_archive", [result_row]),
            None,
        ),
        "book/bets/plain": (one_bet(1.0), None),
        "book/bets/decimal": (one_bet(Decimal("1.50")), None),
        "book/bets/text": (one_bet("2.5e-1"), None),
        "book/bets/no rows": (one_bet(1.0).slice(0, 0), None),
        "book/bets/bad text": (
            pa.concat_tables([one_bet("100"), one_bet("n/a")]),
            "bad_file",
        ),
        "book/bets/nested": (one_bet([100.0]), "bad_file"),
        "book/bets/no status": (one_bet(100.0).drop_columns("Status"), "bad_file"),
        "book/bets/two statuses": (
            one_bet(100.0).append_column("Status", [["WON"]]),
            "bad_file",
        ),
        "book/bets/not parquet": (b"corrupt", "bad_file"),
        "book/bets/no bytes": (b"", "bad_file"),
        "book/bets/../../../outside": (one_bet(100.0), "missing_file"),
    }
    for key, (content, _) in cases.items():
        land(key, content)
    corrupt_path = land(
        "book/bets/damaged", pa.concat_tables([one_bet(100.0)] * 2), row_group_size=1
    )
    page_offset = (
        pq.read_metadata(corrupt_path).row_group(1).column(1).dictionary_page_offset
    )
    with corrupt_path.open("r+b") as file:
        file.seek(page_offset)
        file.write(b"\xff" * 30)

    expected = {key: reason for key, (_, reason) in cases.items()}
    expected |= {"book/bets/damaged": "bad_file", "book/bets/absent": "missing_file"}
    expected |= {
        "book/bets/" + "long" * 200: "missing_file",
        "book/bets/\0": "missing_file",
    }
    assert announce(expected) == expected
    (match,) = table.matches().collect()
    assert (match.TurnOver_SGD, match.FirstOddsId, match.FirstOdds1) == (
        2.75,
        50_000_000_002,
        1.1,
    )
    assert (match.EventDate, match.KickOffTime) == ("2024-09-01", "2024-09-01 00:00:03")
    assert match.ModifiedOn == "2024-09-01 00:00:01.25"
    assert not list(Path(spark.conf.get(CHECKPOINT_DIR_CONF)).glob("*/landed-*"))


def test_follow_folder_retries_failed_file_until_repaired_or_dead_lettered(
    spark, land, root, table, tmp_path, caplog
):
    common_args = ["--table", table.path, "--landing", str(root), "--bucket", BUCKET]
    follow_args = [
        "follow-folder",
        *common_args,
        f"--progress={tmp_path}/progress",
        "--max-attempts=2",
    ]
    for home_id, name in enumerate(["z+é 100%", "a"]):
        arrow_table = make_arrow_table(RESULTS, [result(0, 0, 7, "", homeId=home_id)])
        os.utime(
            land(f"book/match_result/{name}", arrow_table),
            (1000 + home_id, 1000 + home_id),
        )
    for key in (make_object_key(BETS, 1), make_object_key(BETS, 2), "book/payments/x"):
        land(key, b"still being written")
    main(follow_args, spark)
    assert table.read(WAITING_FILES).count() == 2
    main(["alerts", "--table", table.path], spark)

    land(make_object_key(BETS, 1), one_bet(1.0))
    os.utime(land(make_object_key(BETS, 3), one_bet(2.0)), (1, 1))
    main(follow_args, spark)
    assert_same_rows(table.matches().select("HomeId", "TurnOver_SGD"), [(1, 3.0)])
    dead_letters_df = table.read(DEAD_LETTER_FILES).select(
        "object_key", "attempt_no", "reason"
    )
    assert_same_rows(dead_letters_df, [(make_object_key(BETS, 2), 2, "not_parquet")])
    assert "1 files used up their attempts" in caplog.text
    assert (
        table.read(FILE_ATTEMPTS).count() == 7 and table.read(WAITING_FILES).isEmpty()
    )
    with pytest.raises(SystemExit, match="has dead letters"):
        main(["alerts", "--table", table.path], spark)
    main(["alerts", "--table", table.path, "--since", "2999-01-01T00:00:00Z"], spark)

    land(make_object_key(BETS, 2), one_bet(4.0))
    main(["recover", *common_args], spark)
    assert_same_rows(
        table.read(MISSED_FILES).select("object_key"), [(make_object_key(BETS, 2),)]
    )
    assert_same_rows(table.matches().select("TurnOver_SGD"), [(7.0,)])


@pytest.mark.parametrize(
    ("command", "log"), [("follow-folder", FILE_ATTEMPTS), ("recover", REFUSED_FILES)]
)
def test_skips_only_temporary_and_metadata_files(
    spark, land, root, table, monkeypatch, command, log
):
    monkeypatch.setattr(objects, "_FOLDERS_PER_TASK", 1)
    stakes = {"a.parquet": 1.0, "_b.parquet": 10.0, "_resend/c.parquet": 100.0}
    stakes |= dict.fromkeys(["_temporary/0/d.parquet", "_SUCCESS", "x/.e.crc"], 1000.0)
    for name, stake in stakes.items():
        land(f"book/bets/{name}", one_bet(stake))
    land("book/bets/nothing.parquet", b"")
    main([command, "--table", table.path, "--landing", str(root)], spark)
    assert_same_rows(table.matches().select("TurnOver_SGD"), [(111.0,)])
    failures_df = table.read(log).select("object_key", "error_text").dropna()
    assert_same_rows(
        failures_df, [("book/bets/nothing.parquet", "the file has no bytes")]
    )


def test_corrupt_file_is_dead_lettered_when_no_new_files_arrive(
    spark, land, root, table, tmp_path
):
    land(make_object_key(BETS, 1), b"corrupt on purpose")
    query = watch_landing_area(
        LandingArea(spark, str(root)), f"{tmp_path}/beat", table, "1 second"
    )
    while query.isActive and len(query.recentProgress) < 4:
        time.sleep(0.2)
    query.stop()
    assert table.snapshot().number == 3
    assert "magic bytes" in table.read(DEAD_LETTER_FILES).first().error_text
    with pytest.raises(SystemExit, match="has dead letters"):
        main(["alerts", "--table", table.path], spark)


def test_merged_file_is_not_reread(spark, make, land, root, table):
    landing_area = LandingArea(spark, str(root))
    key = make_object_key(BETS, 1)
    for delivery_id, content in enumerate([one_bet(1.0), b"overwritten"]):
        land(key, content)
        handle_messages(
            table,
            make("notifications", [make_message(delivery_id, make_message_body(key))]),
            landing_area,
        )
    assert_same_rows(table.read(DELIVERIES).select("outcome"), [("processed",)] * 2)
    assert_same_rows(table.matches().select("TurnOver_SGD"), [(1.0,)])


def test_diagnose_reports_failure_reasons_and_affected_columns(
    spark, land, root, table
):
    def make_results_with_scores(*scores: str) -> pa.Table:
        arrow_table = make_arrow_table(
            RESULTS, [result(0, 0, None, "") for _ in scores]
        )
        return replace_column(arrow_table, "htHomeScore", pa.array(scores))

    nan_odds = make_arrow_table(ODDS, [make_tick(0, 1, 7, "", odds1=math.nan)])
    timestamps_ns = pa.array([0], pa.timestamp("ns"))
    contents = {
        "bets/1": replace_column(one_bet("n/a"), "Winlost", pa.array([" 1"])),
        "bets/2": one_bet(1.0).drop_columns(["Status", "MatchId"]),
        "match_result/3": make_results_with_scores("1", "1.5"),
        "match_result/superseded": make_results_with_scores("x", "1.0"),
        "odds/not a number": nan_odds,
        "odds/.narrow.crc": b"crc\0\0\0\2\0" + b"stale" * 99,
        "odds/narrow": replace_column(nan_odds, "betType", pa.array([11], "int8")),
        "odds/precise": replace_column(nan_odds, "modifiedOn", timestamps_ns),
    }
    for name, content in contents.items():
        land(f"book/{name}", content)
    main(["diagnose", "--store", table.path, "--landing", str(root)], spark)
    assert_same_rows(
        table.read(QUARANTINED_FILES).select("object_key", "verdict", "offenders"),
        [
            ("book/bets/1", "bad_value", ["Actual_Stake", "Winlost"]),
            ("book/bets/2", "missing_columns", ["MatchId", "Status"]),
            ("book/match_result/3", "bad_value", ["htHomeScore"]),
        ],
    )


def test_valid_files_are_aggregated_in_jvm_with_predicate_pushdown(spark, make, land):
    path = str(land(make_object_key(BETS, 1), one_bet(1.0)))
    file_row = (
        BETS,
        "ok",
        0,
        f"file:{path}",
        spark.read.parquet(path).schema.simpleString(),
    )
    schema = (
        "feed string, verdict string, file_seq int, path string, read_schema string"
    )
    files_df = make(schema, [file_row])
    deltas_df = landing.compute_file_deltas(files_df)[BETS]
    assert_same_rows(deltas_df.select("MatchId", "TurnOver_SGD"), [(7, 1.0)])
    assert "In(Status" in get_physical_plan(
        deltas_df
    ) and "Arrow" not in get_physical_plan(deltas_df)

"""End-to-end CLI tests, from argument parsing to stored tables."""

import json
import re

import pyarrow.parquet as pq
import pytest

from matchledger.cli import main
from matchledger.schema import BETS, RESULTS
from matchledger.sources.snapshots import SnapshotStore
from tests.awkward import write_data_folder
from tests.builders import (
    SCHEMAS,
    make_arrow_table,
    at,
    make_bet,
    make_message_body,
    make_object_key,
    make_listing_row,
    make_message,
    result,
)
from tests.compare import assert_same_rows


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    tables = dict.fromkeys(SCHEMAS, []) | {
        BETS: [
            make_bet(1, 7, 1.0, PlacedOn=at(0)),
            make_bet(2, 7, 2.0, PlacedOn=at(1)),
        ],
        RESULTS: [result(3, 1, 7, "", leagueId=5)],
        "match_summary": [{"MatchId": 7, "TurnOver_SGD": 10.0}],
        "feed_files": [make_listing_row(BETS, 1), make_listing_row(BETS, 2)],
    }
    return write_data_folder(tmp_path_factory.mktemp("data"), tables)


def test_ingest_and_export(run, data, table, tmp_path, capsys):
    seed_path = f"{data}/match_summary.parquet"
    export_path = tmp_path / "export.parquet"
    run(
        "ingest",
        "--table",
        table.path,
        "--seed",
        seed_path,
        "--bets",
        f"{data}/bets.parquet",
    )
    versions = make_arrow_table(
        RESULTS, [result(0, 0, 7, "", homeId=home_id) for home_id in (2, 1)]
    )
    pq.write_table(versions.drop_columns(["row_id", "file_seq"]), export_path)
    run(
        "ingest",
        "--table",
        table.path,
        "--results",
        export_path,
        "--export",
        "old results",
    )
    run("export", "--store", table.path, "--out", tmp_path / "copy")
    exported = pq.read_table(tmp_path / "copy", columns=["HomeId", "TurnOver_SGD"])
    assert exported.to_pylist() == [{"HomeId": 1, "TurnOver_SGD": 13.0}]

    run("changes", "--table", table.path, "--since", 1, "--out", tmp_path / "changes")
    (change,) = pq.read_table(tmp_path / "changes").to_pylist()
    assert list(change.values()) == [7, "update", ["HomeId", "SportId"]]

    run("unused", "--store", table.path)
    assert re.search(r"/v000001-\w+/matches$", capsys.readouterr().out, re.MULTILINE)


@pytest.mark.parametrize("command", ["handle", "follow-queue"])
def test_reads_messages_from_json_lines(run, data, table, tmp_path, command):
    messages_dir = tmp_path / "inbox"
    messages_dir.mkdir()
    (messages_dir / "1.json").write_text(
        json.dumps(
            make_message(1, make_message_body(make_object_key(BETS, 2))), default=str
        )
    )
    progress_args = (
        ["--progress", tmp_path / "progress"] if command == "follow-queue" else []
    )
    message_args = ["--messages", messages_dir, "--format", "json"]
    run(command, "--table", table.path, "--data", data, *message_args, *progress_args)
    assert_same_rows(table.matches().select("MatchId", "TurnOver_SGD"), [(7, 2.0)])


def test_compact_and_stream_daily_partition(spark, run, data, tmp_path):
    run("compact", "--data", data, "--store", tmp_path / "days")
    (partition_dir,) = tmp_path.glob("days/*/bets/day=20240901")
    stream_args = [
        "--rows",
        partition_dir,
        "--store",
        tmp_path / "live",
        "--progress",
        tmp_path / "progress",
    ]
    run(
        "live",
        "hourly_turnover",
        *stream_args,
        "--results",
        f"{data}/match_result.parquet",
    )
    hourly_df = SnapshotStore(spark, str(tmp_path / "live")).read("hourly_turnover")
    assert_same_rows(hourly_df.drop("hour_start"), [(5, 2, 3.0)])


def test_query_prints_results(run, data, capsys):
    run("query", "bets_rollup", "--data", data)
    assert "TurnOver_SGD" in capsys.readouterr().out


def test_ingest_requires_at_least_one_feed(run, table):
    with pytest.raises(SystemExit, match="at least one"):
        run("ingest", "--table", table.path)

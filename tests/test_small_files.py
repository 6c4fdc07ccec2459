"""Landing areas with many small files. They are made up, and some are corrupt on purpose."""

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from matchledger.plans.handler import BATCHES, handle_messages
from matchledger.plans.ingest import diagnose_files
from matchledger.plans.sweep import FILE_ATTEMPTS, sweep_landing_area
from matchledger.schema import BETS
from matchledger.sources import bundles, landing, objects
from matchledger.sources.landing import LandingArea
from matchledger.streaming.consolidation import follow_queue
from matchledger.streaming.replay import replay
from tests.builders import BUCKET, make_message_body, make_object_key, make_message
from tests.compare import assert_same_rows
from tests.test_landing import one_bet

KEYS = [make_object_key(BETS, file_seq) for file_seq in range(200)]


@pytest.fixture
def area_with(spark, tmp_path):
    def write_files(contents: dict[str, pa.Table]) -> LandingArea:
        for key, content in contents.items():
            path = tmp_path / "landing" / BUCKET / key
            path.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(content, path, row_group_size=1)
        return LandingArea(spark, str(tmp_path / "landing"))

    return write_files


@pytest.fixture
def crowded(area_with) -> LandingArea:
    return area_with(dict.fromkeys(KEYS, one_bet(1.0)))


@pytest.fixture
def paths_per_read(monkeypatch) -> list[int]:
    path_counts = []
    original_read = DataFrameReader.parquet

    def read_spy(reader, *paths, **options):
        path_counts.append(len(paths))
        return original_read(reader, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", read_spy)
    return path_counts


def test_diagnose_files_limits_paths_per_read(crowded, table, paths_per_read):
    with crowded.listing() as files:
        verdicts_df = diagnose_files(table, files, crowded)
    expected = [(key, "ok", 1) for key in KEYS]
    assert_same_rows(verdicts_df.select("object_key", "verdict", "row_count"), expected)
    assert max(paths_per_read) < 10


@pytest.mark.parametrize(("most_rows", "held_bytes"), [(0, 10**6), (1, 1), (2, 10**6)])
def test_file_failures_are_isolated_with_or_without_bundling(
    area_with, table, tmp_path, monkeypatch, most_rows, held_bytes
):
    monkeypatch.setattr(objects, "_SMALL_FILE_ROWS", most_rows)
    monkeypatch.setattr(bundles, "_HELD_BYTES", held_bytes)
    monkeypatch.setattr(landing, "FILES_PER_READ", 4)
    stakes = {
        "one": ["1"],
        "x=1/é [2]+100%20{a,b}*?\\": ["2", "4"],
        "_hidden": ["8", "16"],
    }
    stakes |= {"another": ["32"], "bad": ["100", "n/a"], "damaged": ["100", "100"]}
    area = area_with(
        {
            f"book/bets/{name}": pa.concat_tables(map(one_bet, values))
            for name, values in stakes.items()
        }
    )
    corrupt_path = tmp_path / "landing" / BUCKET / "book/bets/damaged"
    with corrupt_path.open("r+b") as file:
        file.seek(
            pq.read_metadata(corrupt_path).row_group(1).column(1).dictionary_page_offset
        )
        file.write(b"\xff" * 30)

    failures_df = (
        sweep_landing_area(table, area).read(FILE_ATTEMPTS).dropna(subset="reason")
    )
    assert_same_rows(
        failures_df.select("object_key", "reason", "error_text"),
        [
            ("book/bets/bad", "bad_value", "Actual_Stake is not a double: 'n/a'"),
            ("book/bets/damaged", "damaged", "only 1 of its 2 rows can be read"),
        ],
    )
    assert_same_rows(table.matches().select("TurnOver_SGD"), [(63.0,)])


def test_sweep_limits_paths_per_read(crowded, table, paths_per_read):
    attempts_df = sweep_landing_area(table, crowded).read(FILE_ATTEMPTS)
    expected = [(key, "merged", 1) for key in KEYS]
    assert_same_rows(
        attempts_df.select("object_key", "file_state", "matches"), expected
    )
    assert max(paths_per_read) < 10


@pytest.fixture
def messages(make):
    return make(
        "notifications",
        [make_message(i, make_message_body(key)) for i, key in enumerate(KEYS)],
    )


def test_handler_limits_paths_per_read(crowded, table, messages, paths_per_read):
    handle_messages(table, messages, crowded)
    assert_same_rows(table.matches().select("TurnOver_SGD"), [(200.0,)])
    assert max(paths_per_read) < 10


def test_stream_limits_paths_per_read(crowded, table, messages, paths_per_read):
    replay(
        messages,
        "delivery_id",
        partial(follow_queue, table=table, source=crowded),
        batches=2,
    )
    assert_same_rows(
        table.read(BATCHES).groupBy().sum("processed", "merged_files"), [(200, 200)]
    )
    assert max(paths_per_read) < 10

"""Large file and message lists are never broadcast. Test data is synthetic and partly invalid."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from matchledger.operators.joins import BROADCAST_NAMES_CONF, unseen
from matchledger.plans.handler import BATCHES, DEAD_LETTERS, handle_messages
from matchledger.plans.sweep import FILE_ATTEMPTS, sweep_landing_area
from matchledger.schema import BETS
from matchledger.sources.landing import LandingArea
from matchledger.streaming.consolidation import follow_queue
from matchledger.streaming.replay import replay
from tests.builders import BUCKET, make_message_body, make_object_key, make_message
from tests.compare import assert_same_rows, get_physical_plan
from tests.test_landing import one_bet

FIRST, BAD, LATER = (make_object_key(BETS, file_seq) for file_seq in range(3))


@pytest.fixture
def land(spark, tmp_path):
    def write_files(stakes: dict[str, str]) -> LandingArea:
        for key, stake in stakes.items():
            path = tmp_path / "landing" / BUCKET / key
            path.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(one_bet(stake), path)
        return LandingArea(spark, str(tmp_path / "landing"))

    return write_files


@pytest.fixture
def broadcasting(monkeypatch, settings) -> list[str]:
    """Set the list broadcast threshold to zero and record the paths of writes that broadcast."""
    settings({BROADCAST_NAMES_CONF: 0})
    broadcast_paths = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path, **options):
        if "BroadcastExchange" in get_physical_plan(writer._df):
            broadcast_paths.append(path)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return broadcast_paths


@pytest.mark.parametrize(("count", "is_broadcast"), [(50_000, True), (50_001, False)])
def test_log_lookup_broadcasts_only_small_lists(spark, count, is_broadcast):
    unseen_df = unseen(spark.range(count), spark.range(2, 60_000), ["id"])
    assert_same_rows(unseen_df, [(0,), (1,)])
    assert ("BroadcastExchange" in get_physical_plan(unseen_df)) == is_broadcast


def test_sweep_does_not_broadcast_large_lists(land, table, broadcasting):
    for stakes in ({FIRST: "1", BAD: "n/a"}, {LATER: "2"}, {}):
        snapshot = sweep_landing_area(table, land(stakes), max_attempts=2)
    assert_same_rows(
        snapshot.read(FILE_ATTEMPTS).select("object_key", "file_state", "matches"),
        [
            (FIRST, "merged", 1),
            (BAD, "waiting", None),
            (BAD, "dead", None),
            (LATER, "merged", 1),
        ],
    )
    assert snapshot.number == 2
    assert_same_rows(table.matches().select("TurnOver_SGD"), [(3.0,)])
    assert not broadcasting


@pytest.fixture
def area(land) -> LandingArea:
    return land({FIRST: "1", BAD: "n/a", LATER: "2"})


@pytest.fixture
def messages(make):
    deliveries = [
        ("a", FIRST),
        ("b", BAD),
        ("b", BAD),
        ("c", FIRST),
        ("b", BAD),
        ("d", LATER),
    ]
    rows = [
        make_message(i, make_message_body(key), messageId=msg_id)
        for i, (msg_id, key) in enumerate(deliveries)
    ]
    return make("notifications", rows)


def assert_handled(table) -> None:
    report_df = table.read(BATCHES).select(
        "messages", "processed", "merged_files", "failed_ids"
    )
    assert_same_rows(report_df, [(6, 3, 2, ["b", "b", "b"])])
    assert_same_rows(
        table.read(DEAD_LETTERS).select("delivery_id", "reason"), [(4, "bad_file")]
    )
    assert_same_rows(table.matches().select("TurnOver_SGD"), [(3.0,)])


def test_handler_does_not_broadcast_large_lists(area, table, messages, broadcasting):
    handle_messages(table, messages, area)
    assert_handled(table)
    assert not broadcasting


def test_stream_does_not_broadcast_large_lists(area, table, messages, broadcasting):
    replay(
        messages,
        "delivery_id",
        partial(follow_queue, table=table, source=area),
        batches=2,
    )
    assert_handled(table)
    assert not broadcasting

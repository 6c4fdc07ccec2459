"""Streaming results match batch results regardless of micro-batching, restarts and replays."""

import random
import shutil
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from matchledger.notifications.attempts import dead_letters
from matchledger.notifications.triage import batch_report
from matchledger.plans.handler import BATCHES, DEAD_LETTERS, DELIVERIES
from matchledger.plans.match_table import MATCHES, MatchTable
from matchledger.schema import BETS, ODDS, RESULTS
from matchledger.sources.feeds import FeedTables
from matchledger.sources.snapshots import Draft, SnapshotStore
from matchledger.sources.tables import table_path
from matchledger.sql import equivalent_sql
from matchledger.streaming import live_tables as live
from matchledger.streaming import queries
from matchledger.streaming.consolidation import follow_queue
from matchledger.streaming.replay import split_by_range
from tests.awkward import generate_edge_case_tables, write_data_folder
from tests.builders import make_bet, make_message
from tests.compare import assert_same_rows, assert_same_table, run_sql

TABLES = generate_edge_case_tables(seed=7)


class FileStreamHarness:
    """Write test data to a folder and run a job that reads it as a file stream."""

    def __init__(self, make, folder, schema, job):
        self.make = make
        self.folder = folder
        self.schema = schema
        self.job = job
        self.progress = folder / "progress"

    def put(self, data) -> None:
        data = self.make(self.schema, data).coalesce(1)
        data.write.mode("append").parquet(str(self.folder / "inbox"))

    def start(self, **options):
        reader = self.make.spark.readStream.schema(self.make(self.schema).schema)
        return self.job(
            reader.parquet(str(self.folder / "inbox")), str(self.progress), **options
        )

    def deliver(self, rows) -> None:
        self.put(rows)
        self.start().awaitTermination()

    def forget_commit(self, batch_id: int) -> None:
        """Simulate a crash after publishing a batch but before committing it to the checkpoint."""

        def ignore_commit_files(folder, _):
            return (
                [str(batch_id), f".{batch_id}.crc"]
                if folder.endswith("commits")
                else []
            )

        self.progress = shutil.copytree(
            self.progress, self.folder / "rewound", ignore=ignore_commit_files
        )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("streams"), TABLES)


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path / "store"))


@pytest.mark.parametrize(
    ("source", "job", "table", "query"),
    [
        (BETS, live.keep_bet_totals, live.BET_TOTALS, queries.stream_bets_totals),
        (
            BETS,
            live.keep_hourly_turnover,
            live.HOURLY_TURNOVER,
            queries.stream_hourly_turnover,
        ),
        (
            RESULTS,
            live.keep_latest_matches,
            live.LATEST_MATCHES,
            queries.stream_latest_match,
        ),
        (
            ODDS,
            live.keep_open_close_prices,
            live.OPEN_CLOSE_PRICES,
            queries.stream_odds_open_close,
        ),
        (
            "attempts",
            live.keep_message_states,
            live.MESSAGE_STATES,
            queries.stream_dead_letters,
        ),
        (
            "notifications",
            live.keep_new_files,
            live.NEW_FILES,
            queries.stream_new_files,
        ),
    ],
)
def test_live_tables_handle_out_of_order_data_and_replay(
    make, tmp_path, data_dir, store, source, job, table, query
):
    if table == live.HOURLY_TURNOVER:
        job = partial(
            job, leagues=live.get_match_leagues(make(RESULTS, TABLES[RESULTS]))
        )
    rows = TABLES[source]
    if table != live.NEW_FILES:
        rows = random.Random(0).sample(rows, len(rows))
    harness = FileStreamHarness(make, tmp_path, source, partial(job, store=store))
    harness.deliver(rows[: len(rows) // 3])
    harness.forget_commit(0)
    harness.deliver(rows[len(rows) // 3 :])

    expected = run_sql(equivalent_sql(query), data_dir)
    assert_same_table(store.read(table).select(*expected.column_names), expected)
    assert store.snapshot().number == 2


@pytest.mark.parametrize("count", [1, 4])
def test_split_by_range_returns_each_row_once_in_order(make, count):
    values = sorted([-(2**63), *range(20), *[7] * 20, 2**60 + 1, *[2**63 - 1] * 20])
    splits = split_by_range(
        make("n bigint", [(value,) for value in values]), "n", count
    )
    assert [
        value for split_df in splits for (value,) in sorted(split_df.collect())
    ] == values


def test_follow_queue_writes_logs_exactly_once(spark, make, tmp_path, data_dir):
    table = MatchTable(
        spark, str(tmp_path / "table"), table_path(data_dir, "match_summary")
    )
    job = partial(
        follow_queue, table=table, source=FeedTables.listed_in(spark, data_dir)
    )
    harness = FileStreamHarness(make, tmp_path, "notifications", job)
    messages = TABLES["notifications"]
    # A synthetic poison message (malformed JSON) whose third failure occurs in the second batch.
    poison_messages = [
        make_message(i, "{", messageId="doomed") for i in (-2, -1, 998, 999)
    ]
    harness.deliver(poison_messages[:2] + messages[:20])
    harness.forget_commit(0)
    harness.deliver(messages[20:] + poison_messages[2:])

    expected = run_sql(equivalent_sql(queries.stream_consolidate), data_dir)
    assert_same_table(table.read(MATCHES), expected)
    log_df = table.read(DELIVERIES)
    expected_ids = [(row["delivery_id"],) for row in messages + poison_messages]
    assert_same_rows(log_df.select("delivery_id"), expected_ids)
    attempts_df = log_df.withColumnsRenamed(
        {"delivery_id": "attempt_id", "received_at": "attempted_at"}
    )
    dead_letter_rows = (
        table.read(DEAD_LETTERS).select("messageId", "delivery_id").collect()
    )
    assert ("doomed", 998) in dead_letter_rows
    assert_same_rows(
        dead_letters(attempts_df).select("messageId", "attempt_id"), dead_letter_rows
    )
    assert_same_table(
        table.read(BATCHES).select(*batch_report(log_df).columns), batch_report(log_df)
    )


def test_live_table_reads_each_batch_once(make, tmp_path, store):
    harness = FileStreamHarness(
        make, tmp_path, BETS, partial(live.keep_bet_totals, store=store)
    )
    for _ in range(2):
        harness.put([make_bet(1, match_id, 1.0) for match_id in range(100)])
        query = harness.start()
        query.awaitTermination()
        assert query.lastProgress["numInputRows"] == 100


def test_batch_is_applied_exactly_once_after_publish_failure(
    make, tmp_path, store, monkeypatch
):
    def fail_after_write(draft):
        draft.write()
        raise OSError("stopped on purpose")

    harness = FileStreamHarness(
        make, tmp_path, BETS, partial(live.keep_bet_totals, store=store)
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(Draft, "publish", fail_after_write)
        harness.deliver([make_bet(1, 7, 1.0)])

    query = harness.start(interval="100 milliseconds")
    harness.put([make_bet(2, 7, 2.0)])
    query.processAllAvailable()
    query.stop()
    assert_same_rows(store.read(live.BET_TOTALS), [(7, 2, 3.0, 3.0)])

    harness.progress = tmp_path / "other progress"
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        harness.start().awaitTermination()

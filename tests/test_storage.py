"""Tests for loading tables, publishing snapshots and resolving the shared checkpoint folder."""

import random
from collections import Counter
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from matchledger.plans.compaction import compact_by_day, count_compacted_rows
from matchledger.schema import BETS, MATCH_SCHEMA
from matchledger.sources import snapshots
from matchledger.sources.ranges import PART_ROWS_CONF, KeyRanges
from matchledger.sources.scratch import (
    CHECKPOINT_DIR_CONF,
    materialize,
    get_shared_folder,
)
from matchledger.sources.snapshots import Partitioning, SnapshotStore
from matchledger.sources.tables import load_or_empty
from tests.builders import make_bet, make_listing_row
from tests.compare import assert_same_rows, assert_same_table, get_physical_plan


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path / "a store"))


def test_load_or_empty_returns_empty_only_for_missing_table(spark, tmp_path):
    path = tmp_path / "matches.parquet"
    empty_df = load_or_empty(spark, str(path), MATCH_SCHEMA)
    assert empty_df.schema == MATCH_SCHEMA and empty_df.isEmpty()
    path.write_text("corrupt on purpose")
    with pytest.raises(Py4JJavaError, match="CANNOT_READ_FILE_FOOTER"):
        load_or_empty(spark, str(path), MATCH_SCHEMA)


def test_overwriting_table_from_itself_preserves_earlier_snapshots(make, store):
    store.save("t", make("n int", [(1,)]))
    for _ in range(2):
        store.save("t", store.read("t").withColumn("n", F.col("n") + 1))
    assert [store.read("t", version).first().n for version in (1, 2, 3, None)] == [
        1,
        2,
        3,
        3,
    ]
    with pytest.raises(LookupError):
        store.read("t", 4)


def test_snapshot_defaults_to_latest_version(store):
    for version in range(1, 11):
        with store.draft() as draft:
            draft.facts["number"] = version
            draft.publish()
        assert store.snapshot().facts == {"number": version}


@pytest.mark.parametrize("stray", ["part-0.parquet", "snapshots/000002.json"])
def test_folder_with_unexpected_files_is_not_treated_as_empty_store(store, stray):
    path = Path(store.path, stray)
    path.parent.mkdir(parents=True)
    path.touch()
    with pytest.raises(FileExistsError, match="no first snapshot"):
        store.draft()


def test_publish_is_atomic_when_one_table_fails(make, store):
    df = make("n int", [(1,)])
    store.save("good", df)
    with store.draft() as draft, pytest.raises(PySparkException, match="disk full"):
        draft.replace("good", df.union(df))
        draft.replace(
            "bad", df.select(F.raise_error("disk full").cast("int").alias("n"))
        )
        draft.publish()
    assert list(store.snapshot().tables) == ["good"]
    assert_same_rows(store.read("good"), [(1,)])


def test_publish_fails_on_concurrent_write_conflict(make, store):
    with store.draft() as stale_draft:
        stale_draft.replace("t", make("n int", [(1,)]))
        store.save("t", make("n int", [(2,)]))
        with pytest.raises(FileExistsError):
            stale_draft.publish()
    assert_same_rows(store.read("t"), [(2,)])


def test_partitions_are_replaced_dropped_or_reused(make, store):
    by_key = Partitioning("part", F.col("k"))
    for rows, dropped in (
        ([(1, "old"), (2, "old"), (3, "old")], []),
        ([(1, "new")], ["part=3"]),
    ):
        with store.draft() as draft:
            draft.replace_partitions(
                "t", make("k int, v string", rows), by_key, dropped
            )
            draft.publish()
    assert_same_rows(store.read("t"), [(1, "new"), (2, "old")])
    assert (
        store.snapshot(2).folders("t")["part=2"]
        == store.snapshot(1).folders("t")["part=2"]
    )
    assert store.unused_folders() == []


def test_only_superseded_and_abandoned_folders_are_unused(make, store):
    def write_unpublished_draft():
        with store.draft() as draft:
            draft.replace("abandoned", make("n int", [(0,)]))
            draft.write()

    write_unpublished_draft()
    for table in ("still needed", "superseded", "superseded"):
        store.save(table, make("n int", [(1,)]))
    write_unpublished_draft()
    assert [Path(folder).name for folder in store.unused_folders()] == [
        "abandoned",
        "superseded",
    ]
    assert [Path(folder).name for folder in store.unused_folders(keep=2)] == [
        "abandoned"
    ]


def test_log_compaction_preserves_all_rows(make, store, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_LOG_FOLDERS", 2)
    for n in range(4):
        with store.draft() as draft:
            assert_same_rows(draft.append_now("log", make("n int", [(n,)])), [(n,)])
            assert len(draft.publish().folders("log")) <= 2
    assert_same_rows(store.read("log"), [(0,), (1,), (2,), (3,)])


def test_log_compaction_skips_old_folders_and_search_pushes_down_filter(
    make, store, monkeypatch, settings
):
    monkeypatch.setattr(snapshots, "MAX_LOG_FOLDERS", 2)
    settings({PART_ROWS_CONF: 2})
    for n in range(6):
        with store.draft() as draft:
            draft.append("log", make("n int", [(n,)]), key="n")
            latest = draft.publish()
    assert store.snapshot(3).folders("log").items() < latest.folders("log").items()
    assert len(latest.folders("log")) == 2
    matched_df = latest.search("log", make("n int", [(1,), (4,), (9,)]))
    assert_same_rows(matched_df, [(1,), (4,)])
    assert "PushedFilters: [In(n" in get_physical_plan(matched_df)


def test_key_ranges_stay_ordered_and_bounded_as_table_grows(make, store, settings):
    def sum_by_key(df):
        return df.groupBy("key", "kind").agg(F.sum("n").alias("n"))

    settings({PART_ROWS_CONF: 3})
    rng, totals = random.Random(0), Counter()
    keys = [-(2**63), *range(30), *[12] * 10, 2**63 - 1]
    for batch_size in (40, 3, 0, 12, 4, 25):
        batch = Counter((rng.choice(keys), rng.randrange(9)) for _ in range(batch_size))
        totals += batch
        with store.draft() as draft:
            rows = [(*group_key, n) for group_key, n in batch.items()]
            delta_df = make("key bigint, kind int, n bigint", rows)
            draft.fold_in("t", delta_df, KeyRanges(F.col("key")), sum_by_key)
            partition_stats = draft.publish().statistics("t").values()
        bounds = sorted((stats["low"], stats["high"]) for stats in partition_stats)
        assert all(prev[1] <= curr[0] for prev, curr in pairwise(bounds))
        assert max(stats["rows"] for stats in partition_stats) <= 6
    assert_same_rows(
        store.read("t"), [(*group_key, n) for group_key, n in totals.items()]
    )


def test_log_append_allows_new_columns_but_rejects_type_changes(make, store):
    def append(df):
        with store.draft() as draft:
            draft.append("log", df)
            draft.publish()

    append(make("n int", [(1,)]))
    append(make("n int, note string", [(2, "new")]))
    with pytest.raises(TypeError, match="n is double, not int"):
        append(make("n double, note string", [(3.0, "")]))
    assert_same_rows(store.read("log"), [(1, None), (2, "new")])


def test_recompaction_overwrites_only_affected_day_partitions(make, store):
    listing_df = make(
        "feed_files",
        [
            make_listing_row(BETS, 1),
            make_listing_row(BETS, 2, object_key="a/b/day=00000002"),
        ],
    )
    rows = [
        make_bet(1, 7, 1.0),
        make_bet(1, 7, 1.0),
        make_bet(2, 8, 1.0),
        make_bet(3, None, 1.0),
    ]
    compact_by_day(store, {BETS: make(BETS, rows)}, listing_df)
    snapshot = compact_by_day(store, {BETS: make(BETS, rows[:2])}, listing_df)
    expected = [("20240901", 2, 1, 1), ("00000002", 1, 1, 1), ("unknown", 1, 1, 0)]
    assert_same_rows(count_compacted_rows(snapshot).drop("feed"), expected)
    assert_same_table(snapshot.read(BETS).drop("feed_day"), make(BETS, rows))
    assert list(Path(store.path).glob("*/bets/day=unknown/*.parquet"))


def test_compaction_does_not_duplicate_rows_when_file_day_changes(make, store):
    rows = [make_bet(1, 7, 1.0), make_bet(2, 7, 1.0), make_bet(3, 7, 1.0)]
    runs = [
        (rows, [1], {"20240901": 1, "unknown": 2}),
        (rows[:2], [1, 2], {"20240901": 2, "unknown": 1}),
        (rows[:1], [], {"20240901": 1, "unknown": 2}),
        (rows, [1, 2, 3], {"20240901": 3}),
    ]
    for input_rows, listed_seqs, expected in runs:
        listing_df = make(
            "feed_files", [make_listing_row(BETS, seq) for seq in listed_seqs]
        )
        snapshot = compact_by_day(store, {BETS: make(BETS, input_rows)}, listing_df)
        assert (
            dict(
                count_compacted_rows(snapshot).select("feed_day", "row_count").collect()
            )
            == expected
        )


def test_compaction_preserves_source_day_column(make, store):
    df = make("file_seq bigint, day int, `a.b` int", [(1, 5, 6)])
    compacted = compact_by_day(store, {BETS: df}, make("feed_files")).read(BETS).first()
    assert compacted.asDict() == {
        "file_seq": 1,
        "source_day": 5,
        "a.b": 6,
        "feed_day": "unknown",
    }


def test_materialize_writes_to_configured_checkpoint_dir(spark, make):
    (file,) = materialize(make("n int", [(1,)])).inputFiles()
    assert spark.conf.get(CHECKPOINT_DIR_CONF) in file


@pytest.mark.parametrize("master", ["yarn", "spark://example:7077"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("master", ["local[2]", "local-cluster[2,1,1024]"])
def test_local_mode_falls_back_to_single_temp_dir(master, tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master, applicationId="app", setCheckpointDir=checkpoint_dirs.append
    )
    context.getCheckpointDir = lambda: checkpoint_dirs[-1]
    session = SimpleNamespace(sparkContext=context, conf={})
    assert (
        get_shared_folder(session)
        == get_shared_folder(session)
        == f"{checkpoint_dirs[1]}/app"
    )

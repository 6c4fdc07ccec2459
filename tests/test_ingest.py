"""Tests for the batch jobs that merge feed tables, and for the auxiliary tables they write."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from matchledger.audits.rows import save_rejected_rows
from matchledger.plans.ingest import (
    QUARANTINED_FILES,
    QUARANTINED_ROWS,
    ingest,
    prepare_ingest,
    quarantine_files,
)
from matchledger.plans.match_table import (
    MATCHES,
    MERGED_FILES,
    UNKEYED_ROWS,
    MatchTable,
)
from matchledger.schema import BETS, FEEDS, MATCH_SCHEMA, ODDS, RESULTS
from matchledger.sources.feeds import FeedTables, read_export
from matchledger.sources.ranges import PART_ROWS_CONF
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    make_arrow_table,
    make_bet,
    make_feed_columns,
    make_listing_row,
    result,
    make_tick,
)
from tests.compare import assert_same_rows
from tests.one_by_one import get_files_in_sequence, merge_files

DISTANT_MATCH_ID = 2**20


def make_seeded_table(spark, tmp_path, seed_df) -> MatchTable:
    seed_df.write.parquet(str(tmp_path / "seed"))
    return MatchTable(spark, str(tmp_path / "table"), seed=str(tmp_path / "seed"))


def turnover(table: MatchTable, snapshot_no: int | None = None):
    return table.matches(snapshot_no).select("MatchId", "TurnOver_SGD")


def test_incremental_ingest_equals_full_run_above_broadcast_limit(
    spark, make, tmp_path, monkeypatch, short_blocks
):
    monkeypatch.setattr("matchledger.sources.feeds.MAX_BROADCAST_FILES", 0)
    tables = generate_edge_case_tables(seed=5)
    table = make_seeded_table(
        spark, tmp_path, make("match_summary", tables["match_summary"])
    )
    feeds = make.feeds(**{feed: tables[feed] for feed in FEEDS})
    ingest(table, feeds, feeds.files().filter("file_seq < 5"))
    ingest(table, feeds)
    assert_same_rows(
        table.matches(),
        merge_files(tables["match_summary"], get_files_in_sequence(tables)),
    )


def test_ingest_is_idempotent(make, table, tmp_path):
    feeds = FeedTables({BETS: make(BETS, [make_bet(1, 7, 2.0), make_bet(2, 7, 3.0)])})
    ingest(table, feeds)
    paths_before = set(tmp_path.rglob("*"))
    assert ingest(table, feeds).number == 1
    assert set(tmp_path.rglob("*")) == paths_before
    assert_same_rows(turnover(table), [(7, 5.0)])


def test_uncommitted_run_is_not_visible_and_can_be_retried(make, table, tmp_path):
    ingest(table, FeedTables({BETS: make(BETS, [make_bet(1, 7, 2.0)])}))
    feeds = FeedTables({BETS: make(BETS, [make_bet(1, 7, 2.0), make_bet(2, 7, 3.0)])})
    with table.draft() as uncommitted_draft:
        prepare_ingest(table, uncommitted_draft, feeds)
        uncommitted_draft.write()
    for file in tmp_path.rglob("v000002-*/**/*.parquet"):
        file.write_text("cut short on purpose")
    assert_same_rows(turnover(table), [(7, 2.0)])

    assert ingest(table, feeds).number == 2
    assert_same_rows(turnover(table), [(7, 5.0)])
    assert_same_rows(turnover(table, 1), [(7, 2.0)])
    assert_same_rows(
        table.read(MERGED_FILES).select("file_seq", "snapshot_no"), [(1, 1), (2, 2)]
    )


def test_unaffected_partitions_are_rewritten_only_to_zero_fill_totals(
    make, table, settings
):
    settings({PART_ROWS_CONF: 1})
    versions = [result(1, 1, 7, ""), result(1, 2, DISTANT_MATCH_ID, "")]
    ingest(table, FeedTables({RESULTS: make(RESULTS, versions)}))
    assert_same_rows(turnover(table), [(DISTANT_MATCH_ID, None), (7, None)])
    zeroed_snapshot = ingest(
        table, FeedTables({BETS: make(BETS, [make_bet(2, 7, 1.0, Status="VOID")])})
    )
    assert_same_rows(turnover(table), [(DISTANT_MATCH_ID, 0.0), (7, 0.0)])
    updated_snapshot = ingest(
        table, FeedTables({BETS: make(BETS, [make_bet(3, 7, 1.0)])})
    )
    assert_same_rows(turnover(table), [(DISTANT_MATCH_ID, 0.0), (7, 1.0)])
    assert (
        len(
            zeroed_snapshot.folders(MATCHES).items()
            & updated_snapshot.folders(MATCHES).items()
        )
        == 1
    )


@pytest.mark.parametrize("matches", [200, 2000])
def test_single_bet_rewrites_one_partition_regardless_of_table_size(
    spark, make, tmp_path, settings, matches
):
    settings({PART_ROWS_CONF: 100})
    rows = [
        {"MatchId": match_id, "TurnOver_SGD": 1.0, "Winlost_SGD": 1.0}
        for match_id in range(matches)
    ]
    table = make_seeded_table(spark, tmp_path, make("match_summary", rows))
    ingest(table, make.feeds())
    snapshot = ingest(table, FeedTables({BETS: make(BETS, [make_bet(1, 150, 5.0)])}))
    assert snapshot.rows_written[MATCHES] == 100
    totals_df = table.matches().agg(F.count("*"), F.sum("TurnOver_SGD"))
    assert_same_rows(totals_df, [(matches, matches + 5.0)])


def test_null_keys_are_stored_separately_and_extra_columns_preserved(
    spark, make, tmp_path, caplog
):
    seed_df = make("match_summary", [{"MatchId": None, "HomeId": 3}, {"MatchId": 7}])
    table = make_seeded_table(
        spark, tmp_path, seed_df.select(F.lit("kept").alias("Note"), "*")
    )
    rows_by_feed = {
        BETS: [make_bet(1, None, 2.0), make_bet(1, None, 3.0)],
        ODDS: [make_tick(2, 1, None, "")],
        RESULTS: [result(3, 1, None, "", homeId=4), result(3, 2, 8, "")],
    }
    snapshot = ingest(table, make.feeds(**rows_by_feed))
    assert table.matches().columns == [*MATCH_SCHEMA.names, "Note"]
    assert_same_rows(
        table.matches().select("MatchId", "Note"), [(7, "kept"), (8, None)]
    )
    assert_same_rows(
        snapshot.read(UNKEYED_ROWS).select(
            "feed", "file_seq", "HomeId", "TurnOver_SGD"
        ),
        [
            ("seed", None, 3, None),
            (BETS, 1, None, 5.0),
            (ODDS, 2, None, None),
            (RESULTS, 3, 4, None),
        ],
    )
    assert "4 rows without a match id" in caplog.text


def test_ingest_fails_on_seed_schema_mismatch(spark, make, tmp_path):
    table = make_seeded_table(
        spark, tmp_path, make("match_summary").withColumn("HomeId", F.lit("text"))
    )
    with pytest.raises(TypeError, match="HomeId"):
        ingest(table, make.feeds())
    assert table.snapshot().number == 0


def test_ingest_fails_on_duplicate_match_id_in_seed(spark, make, tmp_path):
    table = make_seeded_table(
        spark, tmp_path, make("match_summary", [{"MatchId": 7}] * 2)
    )
    with pytest.raises(PySparkException, match="stored rows repeat MatchId 7"):
        ingest(table, make.feeds())
    assert table.snapshot().number == 0


def test_rejects_feed_missing_key_column(make):
    with pytest.raises(ValueError, match="lack the columns: matchId"):
        FeedTables.of_exports(
            {RESULTS: make("match_archive").drop("matchId")}, "archive"
        )


def test_invalid_amount_quarantines_entire_file_once(make, table):
    # The unparseable amounts are synthetic; the one on a void bet is ignored.
    rows = [(7, 1, "WON", "2", "1", None, 1), (7, 1, "VOID", "n/a", "1", None, 1)]
    rows += [(7, 1, "WON", "4", "1", None, 2), (8, 1, "WON", "1,250.00", "1", None, 2)]
    feeds = FeedTables({BETS: make("bets_text", rows)}, series="old exporter")
    assert [ingest(table, feeds).number for _ in range(2)] == [1, 1]
    assert_same_rows(turnover(table), [(7, 2.0)])
    quarantined = table.read(QUARANTINED_ROWS).collect()
    assert {row.reason for row in quarantined} == {
        "Actual_Stake is not a double: '1,250.00'"
    }
    assert sorted(json.loads(row.row)["Actual_Stake"] for row in quarantined) == [
        "1,250.00",
        "4",
    ]

    ingest(
        table,
        FeedTables({BETS: make(BETS, [make_bet(1, 7, 3.0)])}, series="new exporter"),
    )
    assert_same_rows(turnover(table), [(7, 5.0)])


def test_multi_file_export_breaks_ties_by_last_path(spark, table, tmp_path):
    (tmp_path / "export").mkdir()
    for name, home_ids in {"b": [3], "a": [1, 2]}.items():
        arrow_table = make_arrow_table(
            RESULTS, [result(0, 0, 7, "", homeId=home_id) for home_id in home_ids]
        )
        pq.write_table(
            arrow_table.drop_columns("row_id"), tmp_path / "export" / f"{name}.parquet"
        )
    export_df = read_export(spark, str(tmp_path / "export"))
    ingest(table, FeedTables.of_exports({RESULTS: export_df}, "in parts"))
    assert table.matches().first().HomeId == 3


def test_invalid_files_are_quarantined_with_object_key(make, table):
    files = [
        make_listing_row(BETS, 1),
        make_listing_row(BETS, 2, file_columns=None),
        make_listing_row(ODDS, 3),
    ]
    files[2]["file_columns"] = make_feed_columns(ODDS)[2:]
    quarantine_files(table, make("feed_files", files))
    assert_same_rows(
        table.read(QUARANTINED_FILES).select("object_key", "verdict", "missing_names"),
        [
            (files[1]["object_key"], "unreadable", []),
            (files[2]["object_key"], "missing_columns", ["matchId", "oddsId"]),
        ],
    )


def test_rejected_rows_are_stored_with_first_failure_reason(make, table):
    rows = [
        make_bet(1, 7, 1.0),
        make_bet(1, None, 2.0),
        make_bet(1, None, 3.0, Status=None),
    ]
    rows.append(make_bet(1, None, 4.0, Status=None, SportId=None))
    rejected_df = save_rejected_rows(table, {BETS: make(BETS, rows)}).read(
        "rejected_bets"
    )
    expected = [(2.0, "no_match_id"), (3.0, "status"), (4.0, "sport")]
    assert_same_rows(rejected_df.select("Actual_Stake", "reason"), expected)

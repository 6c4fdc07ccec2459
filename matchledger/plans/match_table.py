"""The persisted match table and the file merge step shared by all jobs."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from matchledger.functions.columns import any_of
from matchledger.operators.conform import conform_schema
from matchledger.operators.joins import unseen
from matchledger.operators.upsert import union_by_name
from matchledger.plans.deltas import build_change_log
from matchledger.plans.fold import apply_deltas
from matchledger.schema import BETS, MATCH_SCHEMA, ODDS, TOTAL_COLUMNS
from matchledger.session import run_concurrently
from matchledger.sources.feeds import FeedFiles
from matchledger.sources.ranges import KeyRanges
from matchledger.sources.snapshots import Draft, SnapshotStore
from matchledger.sources.tables import load_or_empty

MATCHES = "matches"
MERGED_FILES = "merged_files"
UNKEYED_ROWS = "unkeyed_rows"

FILE_KEY = ("feed", "file_id")


class MatchTable(SnapshotStore):
    """A versioned table with one row per match, stored with its merge history.

    Every snapshot contains ``matches``; ``merged_files``, which prevents a file from being merged
    twice; and ``unkeyed_rows``, the stored rows and deltas quarantined for a null match id.

    Args:
        seed: Path to a plain Parquet match table, used as the initial state until a snapshot is
            published. It is never modified. If omitted or missing, the table starts empty.
        missing_price: Fill value for missing prices in an odds delta. The default, 0, counts as a
            value and can overwrite a real price; None preserves the stored price.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed: str | None = None,
        missing_price: float | None = 0.0,
    ):
        super().__init__(spark, path)
        self.seed = seed
        self.missing_price = missing_price

    def matches(self, snapshot_no: int | None = None) -> DataFrame:
        """Read the matches from a snapshot, defaulting to the latest."""
        return self.read(MATCHES, snapshot_no)

    def merge(self, draft: Draft, feeds: FeedFiles, files: DataFrame) -> DataFrame:
        """Stage the merge of ``files`` in ``draft``, skipping any that were already merged.

        ``files`` has one row per file, with its ``feed``, its ``file_seq`` in ``feeds`` and the
        ``arrival`` that orders the merge. Files may be empty. Returns ``file_seq`` and
        ``arrival`` of the newly merged files, with the number of ``matches`` in their deltas.
        """
        candidates = files.select(
            "feed", feeds.file_id().alias("file_id"), "file_seq", "arrival"
        )
        new_files = unseen(
            candidates, draft.parent.search(MERGED_FILES, candidates), FILE_KEY
        )
        new_files = new_files.withColumn("snapshot_no", F.lit(draft.number))
        new_files = draft.append_now(MERGED_FILES, new_files, key="file_id")
        file_stats = _get_feed_file_stats(new_files)

        def materialize_deltas(feed: str) -> tuple[DataFrame, int]:
            feed_files = new_files.filter(F.col("feed") == feed).select(
                "file_seq", "arrival"
            )
            return draft.hold_and_count(
                feeds.deltas(feed_files, file_stats[feed], self.missing_price)
            )

        materialized = dict(
            zip(
                file_stats, run_concurrently(self.spark, materialize_deltas, file_stats)
            )
        )
        deltas = {feed: df for feed, (df, _) in materialized.items()}
        if file_stats or MATCHES not in draft.parent.tables:
            self._apply(
                draft,
                deltas,
                file_stats,
                sum(count for _, count in materialized.values()),
            )
        files_and_deltas = union_by_name(
            new_files.withColumn("MatchId", F.lit(None)), *deltas.values()
        )
        return files_and_deltas.groupBy("file_seq", "arrival").agg(
            F.count("MatchId").alias("matches")
        )

    def _apply(
        self,
        draft: Draft,
        deltas: dict[str, DataFrame],
        file_stats: dict[str, Row],
        max_new_rows: int,
    ) -> None:
        """Rewrite partitions affected by ``deltas`` and quarantine rows with a null match id."""
        is_null_key = F.isnull("MatchId")
        # Any bets file fills all null totals with 0, so the index flags partitions containing them.
        ranges = KeyRanges(F.col("MatchId"), mark=any_of(map(F.isnull, TOTAL_COLUMNS)))
        null_key_rows = {feed: df.filter(is_null_key) for feed, df in deltas.items()}
        affected_partitions = set()
        if MATCHES in draft.parent.tables:
            keys = union_by_name(*(df.select("MatchId") for df in deltas.values()))
            affected_partitions = ranges.touched(
                draft.parent.statistics(MATCHES), keys, marked=BETS in deltas
            )
            stored = draft.parent.read(MATCHES, affected_partitions)
        else:
            stored = load_or_empty(self.spark, self.seed, MATCH_SCHEMA)
            null_key_rows["seed"] = conform_schema(stored, MATCH_SCHEMA).filter(
                is_null_key
            )
            max_new_rows += stored.count()

        last_bets_arrival = F.lit(
            file_stats[BETS].last_arrival if BETS in file_stats else None
        )
        odds_file_count = file_stats[ODDS].files if ODDS in file_stats else 0
        matches = apply_deltas(
            stored, deltas, last_bets_arrival, longest=odds_file_count
        )
        matches = conform_schema(matches, MATCH_SCHEMA)
        draft.replace_ranges(
            MATCHES, matches, ranges, affected_partitions, max_new_rows
        )
        quarantined = build_change_log(null_key_rows).withColumn(
            "snapshot_no", F.lit(draft.number)
        )
        draft.append(UNKEYED_ROWS, quarantined.hint("rebalance"))
        draft.warn_about(UNKEYED_ROWS, "rows without a match id were set aside")


def _get_feed_file_stats(files: DataFrame) -> dict[str, Row]:
    """Return the file count, ``file_seq`` range and last arrival for each feed that has files."""
    file_stats = files.groupBy("feed").agg(
        F.count("*").alias("files"),
        F.min("file_seq").alias("low"),
        F.max("file_seq").alias("high"),
        F.max("arrival").alias("last_arrival"),
    )
    return {row.feed: row for row in sorted(file_stats.collect())}

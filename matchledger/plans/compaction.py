"""Compact the feeds' many small files into a few large ones per feed and day."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.functions.columns import quoted
from matchledger.functions.object_keys import extract_day
from matchledger.operators.joins import skew_safe_join
from matchledger.operators.upsert import union_by_name
from matchledger.schema import FEED_MATCH_ID
from matchledger.sources.snapshots import Partitioning, Snapshot, SnapshotStore

UNKNOWN_DAY = "unknown"


def compact_by_day(
    store: SnapshotStore, feeds: Mapping[str, DataFrame], listing: DataFrame
) -> Snapshot:
    """Publish all rows of ``feeds``, partitioned as ``<feed>/day=<feed_day>``.

    ``feed_day`` comes from the source file's object key. All columns are kept, but ``day`` would
    clash with the partition column and is renamed to ``source_day``. A run overwrites only the day
    partitions it writes, so pass complete days to each run. The unknown-day partition is the
    exception: it retains files that are not in the run's input. A file whose day has changed, for
    example because its listing arrived late, is removed from its previous partition.
    """
    file_days = listing.select("file_seq", extract_day("object_key").alias("feed_day"))
    by_day = Partitioning("day", F.col("feed_day"))

    def with_day(rows: DataFrame) -> DataFrame:
        dated = skew_safe_join(rows, file_days, "file_seq").fillna(
            {"feed_day": UNKNOWN_DAY}
        )
        return dated.select(*map(quoted, rows.columns), "feed_day")

    with store.draft() as draft:
        for feed, rows in feeds.items():
            dated, to_rewrite = (
                with_day(rows).withColumnRenamed("day", "source_day"),
                set(),
            )
            if (stored := draft.parent.get(feed)) is not None:
                files = draft.hold(with_day(rows.select("file_seq").distinct()))
                target_days = set(by_day.partitions_of(files))
                stored_files = stored.select("file_seq", "feed_day").distinct()
                prior_days = by_day.partitions_of(
                    stored_files.join(files, "file_seq", "left_semi")
                )
                to_rewrite = set(prior_days) - target_days | target_days & {
                    f"day={UNKNOWN_DAY}"
                }
                retained = draft.parent.read(feed, to_rewrite).join(
                    files, "file_seq", "left_anti"
                )
                dated = dated.unionByName(retained, allowMissingColumns=True)
            draft.replace_partitions(feed, dated, by_day, superseded=to_rewrite)
        return draft.publish()


def count_compacted_rows(snapshot: Snapshot) -> DataFrame:
    """Count the rows, source files and matches per feed and day in a compacted snapshot."""
    feed_rows = [
        snapshot.read(feed).select(
            F.lit(feed).alias("feed"),
            "feed_day",
            "file_seq",
            F.col(match_id).alias("MatchId"),
        )
        for feed, match_id in FEED_MATCH_ID.items()
        if feed in snapshot.tables
    ]
    return (
        union_by_name(*feed_rows)
        .groupBy("feed", "feed_day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("file_seq").alias("source_files"),
            F.count_distinct("MatchId").alias("matches"),
        )
    )

"""Ingestion jobs that merge feed tables into the match table in file arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.operators.joins import skew_safe_join, unseen
from matchledger.operators.upsert import union_by_name
from matchledger.plans.match_table import FILE_KEY, MERGED_FILES, MatchTable
from matchledger.sources.feeds import FeedSource, FeedTables
from matchledger.sources.listing import (
    LOCATION_COLUMNS,
    check_files,
    filter_known_feeds,
)
from matchledger.sources.snapshots import Draft, Snapshot, SnapshotStore

QUARANTINED_ROWS = "quarantined_rows"
QUARANTINED_FILES = "quarantined_files"
FILE_VERDICTS = "file_verdicts"
MISSED_FILES = "missed_files"
REFUSED_FILES = "refused_files"


def ingest(
    table: MatchTable, feeds: FeedTables, files: DataFrame | None = None
) -> Snapshot:
    """Merge the files in ``feeds`` by ascending ``file_seq`` and publish the table.

    Previously merged files are skipped, so reruns are idempotent. If a value cannot be cast, the
    whole file is rejected and its rows are written to ``quarantined_rows`` as JSON, with the
    reason. ``files`` restricts the run to a subset of ``feeds.files()``.
    """
    with table.draft() as draft:
        prepare_ingest(table, draft, feeds, files)
        return draft.publish()


def prepare_ingest(
    table: MatchTable, draft: Draft, feeds: FeedTables, files: DataFrame | None = None
) -> None:
    """Stage the changes for :func:`ingest` in a draft for the caller to publish."""
    files = feeds.files() if files is None else files
    if feeds.fallible_feeds():
        files = draft.hold(files)
        _quarantine_rows(draft, feeds, files.filter(F.isnotnull("fault")))
    table.merge(draft, feeds, with_landing_order(files.filter(F.isnull("fault"))))


def get_files_landed_before(feeds: FeedTables, cutoff: str) -> DataFrame:
    """Return the rows of ``feeds.files()`` that landed before the ISO 8601 timestamp ``cutoff``."""
    before_cutoff = feeds.listing.filter(
        F.col("landed_at") < F.lit(cutoff).cast("timestamp_ltz")
    )
    return feeds.files().join(before_cutoff, "file_seq", "left_semi")


def with_landing_order(files: DataFrame) -> DataFrame:
    """Add an ``arrival`` column so that ``files`` are merged by ascending ``file_seq``."""
    return files.withColumn("arrival", F.col("file_seq"))


def recover_missed_files(
    table: MatchTable, landed_files: DataFrame, source: FeedSource
) -> Snapshot:
    """Merge every valid file in ``landed_files`` that has not been merged yet.

    This recovers files whose notification was lost or unreadable. They are logged in
    ``missed_files`` and recorded as merged, so a late notification cannot double-count them.
    Invalid files are logged in ``refused_files`` with the error, once per verdict.

    Args:
        landed_files: The source's file list: the listing of feed tables, or the locations in a
            landing area. Only unmerged files are opened.
    """
    with table.draft() as draft:
        candidates = filter_known_feeds(landed_files).withColumn(
            "file_id", source.file_id()
        )
        unmerged_files = unseen(candidates, draft.parent.get(MERGED_FILES), FILE_KEY)
        feeds = draft.enter_context(source.fetch(unmerged_files))
        valid_files = feeds.checked_files().filter(F.col("verdict") == "ok")
        merged_files = table.merge(draft, feeds, with_landing_order(valid_files))
        missed_files = valid_files.join(merged_files, "file_seq", "left_semi")
        draft.append(
            MISSED_FILES,
            missed_files.select("feed", "file_seq", *LOCATION_COLUMNS, "landed_at"),
        )
        invalid_files = feeds.checked_files().filter(F.col("verdict") != "ok")
        newly_rejected = unseen(
            invalid_files,
            draft.parent.get(REFUSED_FILES),
            [*LOCATION_COLUMNS, "verdict"],
        )
        draft.append(
            REFUSED_FILES,
            newly_rejected.select("feed", *LOCATION_COLUMNS, "verdict", "error_text"),
        )
        draft.warn_about(REFUSED_FILES, "files could not be recovered")
        return draft.publish()


def quarantine_files(store: SnapshotStore, listing: DataFrame) -> DataFrame:
    """Validate every listed feed file and publish the failures as ``quarantined_files``."""
    checked_files = check_files(listing).drop("file_columns")
    store.save(QUARANTINED_FILES, checked_files.filter(F.col("verdict") != "ok"))
    return checked_files


def diagnose_files(
    store: SnapshotStore, locations: DataFrame, source: FeedSource
) -> DataFrame:
    """Validate the contents of feed files without merging them, and return the results.

    All results are published as ``file_verdicts``, and the failures as ``quarantined_files``.
    """
    with store.draft() as draft:
        checked_files = draft.enter_context(source.fetch(locations)).checked_files()
        draft.replace(FILE_VERDICTS, checked_files)
        draft.replace(QUARANTINED_FILES, checked_files.filter(F.col("verdict") != "ok"))
        draft.warn_about(QUARANTINED_FILES, "files cannot be merged")
        return draft.publish().read(FILE_VERDICTS)


def _quarantine_rows(draft: Draft, feeds: FeedTables, invalid_files: DataFrame) -> None:
    already_quarantined = draft.parent.get(QUARANTINED_ROWS)
    new_files = unseen(
        invalid_files.withColumn("file_id", feeds.file_id()),
        already_quarantined,
        FILE_KEY,
    )
    reasons = draft.hold(
        new_files.select("feed", "file_seq", "file_id", F.col("fault").alias("reason"))
    )

    def get_rejected_rows(feed: str) -> DataFrame:
        json_rows = feeds.raw_rows[feed].select(
            "file_seq", F.to_json(F.struct("*")).alias("row")
        )
        rejected_rows = skew_safe_join(
            json_rows, reasons.filter(F.col("feed") == feed), "file_seq", "inner"
        )
        return rejected_rows.select(*reasons.columns, "row")

    draft.append(
        QUARANTINED_ROWS, union_by_name(*map(get_rejected_rows, feeds.fallible_feeds()))
    )
    draft.warn_about(QUARANTINED_ROWS, "rows of files with a bad value were not merged")

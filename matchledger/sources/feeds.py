"""Feed files stored as one table per feed, with ``file_seq`` identifying each row's source file."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from matchledger.functions.betting import is_valid_row
from matchledger.functions.columns import labels_where
from matchledger.functions.conversion import can_fail, conversion_error, try_convert
from matchledger.functions.picks import latest_value
from matchledger.operators.ordered import with_window_aggregates, count_before
from matchledger.operators.upsert import union_by_name
from matchledger.plans.deltas import VERSION_ORDER, compute_feed_deltas
from matchledger.schema import FEED_SCHEMAS, FEEDS, RESULTS
from matchledger.sources.listing import check_files
from matchledger.sources.tables import read_tables

ERROR_COLUMN = "_fault"
DEFAULT_SERIES = "feed"

# Maximum number of files in a broadcast lookup table, which holds two numbers per file.
MAX_BROADCAST_FILES = 1_000_000

# Bitmask of a row's failed casts, with one bit per feed column in sorted name order.
_ERROR_MASK_COLUMN = "_faulty_bits"

# Takes rows with a ``file_id`` and returns merge records covering at least those already merged,
# or None if none were.
MergedFilesLookup = Callable[[DataFrame], DataFrame | None]


def cast_to_feed_types(rows: DataFrame, feed: str) -> DataFrame:
    """Cast the required columns of ``rows`` to the types in the feed's schema.

    If a cast can fail, ``ERROR_COLUMN`` is added with each row's error message. Errors are reported
    only for rows that would be merged. Missing columns raise ``ValueError``.
    """
    source_types = {field.name: field.dataType for field in rows.schema}
    if missing := [
        name for name in FEED_SCHEMAS[feed].names if name not in source_types
    ]:
        raise ValueError(f"{feed} rows lack the columns: {', '.join(missing)}")
    type_changes = {
        field.name: (source_types[field.name], field.dataType)
        for field in FEED_SCHEMAS[feed]
        if source_types[field.name] != field.dataType
    }
    # modifiedOn decides which version is the latest, so it must not lose precision.
    cast_columns = {
        name: try_convert(F.col(name), *types, keep_fraction=name == "modifiedOn")
        for name, types in type_changes.items()
    }
    errors = {
        name: conversion_error(name, F.col(name), *types)
        for name, types in type_changes.items()
        if can_fail(*types)
    }
    if not errors:
        return rows.withColumns(cast_columns)
    error_mask = sum(
        error.isNotNull().cast("int") * _column_bitmask(feed, name)
        for name, error in errors.items()
    )
    error_columns = {
        ERROR_COLUMN: F.coalesce(*errors.values()),
        _ERROR_MASK_COLUMN: error_mask,
    }
    typed = rows.withColumns(error_columns).withColumns(cast_columns)
    return typed.withColumns(
        {name: F.when(is_valid_row(feed), F.col(name)) for name in error_columns}
    )


def summarize_file_errors(
    rows: DataFrame, feed: str, file_column: str, read_all: bool = False
) -> DataFrame:
    """Summarize cast errors per file as a nullable ``fault`` and the sorted ``faulty_columns``.

    Only the latest version of a match result is merged, so invalid values in other versions are
    ignored, except for an invalid match id. With ``read_all``, every required column is decoded and
    a ``rows`` count is added.
    """
    # This hash is never null, but the optimizer cannot prove it and so cannot prune the columns.
    row_hash = F.nullif(F.hash(*FEED_SCHEMAS[feed].names).cast("bigint"), F.lit(2**40))
    counts = [F.count(row_hash).alias("rows")] if read_all else []
    if ERROR_COLUMN not in rows.columns:
        rows = rows.withColumns(
            {ERROR_COLUMN: F.lit(None).cast("string"), _ERROR_MASK_COLUMN: F.lit(0)}
        )
    elif feed == RESULTS:
        id_error_bit = F.col(_ERROR_MASK_COLUMN).bitwiseAND(
            _column_bitmask(feed, "matchId")
        )
        rows = rows.withColumn(
            "_claim", F.when(is_valid_row(feed), F.zeroifnull(id_error_bit))
        )
        latest_error = latest_value(
            F.struct(ERROR_COLUMN, _ERROR_MASK_COLUMN), ["_claim", *VERSION_ORDER]
        ).alias("picked")
        rows = (
            rows.groupBy(file_column, "matchId")
            .agg(latest_error, *counts)
            .select("*", "picked.*")
        )
        counts = [F.sum("rows").alias("rows")] if read_all else []
    names = sorted(FEED_SCHEMAS[feed].names)
    invalid_columns = labels_where(
        {
            name: F.col("bits").bitwiseAND(_column_bitmask(feed, name)) > 0
            for name in names
        }
    )
    file_errors = rows.groupBy(file_column).agg(
        F.min(ERROR_COLUMN).alias("fault"),
        F.bit_or(_ERROR_MASK_COLUMN).alias("bits"),
        *counts,
    )
    return file_errors.withColumn("faulty_columns", invalid_columns).drop("bits")


def _column_bitmask(feed: str, name: str) -> int:
    return 1 << sorted(FEED_SCHEMAS[feed].names).index(name)


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Sequence[str] = FEEDS
) -> dict[str, DataFrame]:
    """Read the feed tables in ``data_dir``, keyed by feed name."""
    return dict(zip(feeds, read_tables(spark, data_dir, *feeds)))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a bulk export with its source schema.

    If ``row_id`` is missing, it is generated in order of part file path and row index.
    """
    rows = spark.read.parquet(path)
    if "row_id" in rows.columns:
        return rows
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    file_count = len(rows.inputFiles())
    paths = rows.select(file_path.alias("path")).distinct()
    part_numbers = with_window_aggregates(
        paths, [], ["path"], {"_part_no": count_before()}, longest=file_count
    )
    part_numbers = part_numbers.select(F.xxhash64("path").alias("_part"), "_part_no")
    indexed = rows.withColumns({"_part": F.xxhash64(file_path), "row_id": row_index})
    return (
        indexed.join(
            (
                F.broadcast(part_numbers)
                if file_count <= MAX_BROADCAST_FILES
                else part_numbers
            ),
            "_part",
        )
        .withColumn("row_id", F.shiftleft("_part_no", 36) + F.col("row_id"))
        .drop("_part", "_part_no")
    )


class FeedFiles(Protocol):
    """A batch of feed files, ready to be validated and merged."""

    def file_id(self) -> Column:
        """Return an identifier for a listed feed file that is stable across runs."""

    def checked_files(self) -> DataFrame:
        """Return each file's location, ``feed``, ``file_seq``, ``verdict`` and ``error_text``."""

    def deltas(
        self, files: DataFrame, file_stats: Row, missing_price: float | None
    ) -> DataFrame:
        """Return the deltas of the ``(file_seq, arrival)`` files, including those two columns.

        ``file_stats`` holds their ``feed``, the number of ``files`` and the ``low`` and ``high``
        bounds of ``file_seq``.
        """


class FeedSource(Protocol):
    """A source of file contents for jobs that receive file locations."""

    def fetch(
        self, locations: DataFrame, lookup_merged: MergedFilesLookup | None = None
    ) -> AbstractContextManager[FeedFiles]:
        """Fetch at least the given ``(bucket, object_key)`` files that exist.

        Files that are already merged do not need to be read.
        """

    def file_id(self) -> Column:
        """Return an identifier for a listed feed file that is stable across runs."""


class FeedTables:
    """The rows of a batch of feed files, with an optional file listing.

    Args:
        rows: Each feed's rows, in any castable types, with ``file_seq``. Odds and results
            also have ``row_id``, which increases with a row's position in its file.
        listing: The files' locations and source columns; see :mod:`matchledger.sources.listing`.
        series: The namespace of ``file_seq``. Exporters that number their files independently
            need different series names, or their file ids would collide.
    """

    def __init__(
        self,
        rows: Mapping[str, DataFrame],
        listing: DataFrame | None = None,
        series: str = DEFAULT_SERIES,
    ):
        self.raw_rows = dict(rows)
        self.rows = {
            feed: cast_to_feed_types(table, feed) for feed, table in rows.items()
        }
        self.listing = listing
        self.series = series

    @classmethod
    def listed_in(cls, spark: SparkSession, data_dir: str) -> FeedTables:
        """Load the three feeds and the ``feed_files`` listing from ``data_dir``."""
        listing, *tables = read_tables(spark, data_dir, "feed_files", *FEEDS)
        return cls(dict(zip(FEEDS, tables)), listing)

    @classmethod
    def of_exports(cls, exports: Mapping[str, DataFrame], name: str) -> FeedTables:
        """Wrap bulk exports, treating each as a single file. ``name`` identifies the delivery."""
        file_seq = F.lit(0).cast("bigint")
        rows = {
            feed: table.withColumn("file_seq", file_seq)
            for feed, table in exports.items()
        }
        return cls(rows, series=name)

    def fetch(
        self, locations: DataFrame, lookup_merged: MergedFilesLookup | None = None
    ) -> AbstractContextManager[FeedTables]:
        """Return these tables in a no-op context, since they already contain every file."""
        return nullcontext(self)

    def file_id(self) -> Column:
        """Return a file id built from the series name and ``file_seq``."""
        return _series_file_id(self.series)

    def files(self) -> DataFrame:
        """Return ``feed``, ``file_seq`` and a nullable ``fault`` for every non-empty file."""
        return union_by_name(*map(self._files_of, self.rows))

    def fallible_feeds(self) -> list[str]:
        """Return the feeds whose files can have cast errors."""
        return [
            feed for feed, rows in self.rows.items() if ERROR_COLUMN in rows.columns
        ]

    def checked_files(self) -> DataFrame:
        """Return the listed feed files with a ``verdict``, ``bad_value`` for a cast error."""
        if self.listing is None:
            raise ValueError("this job needs feed tables with a listing")
        checked = check_files(self.listing)
        if not self.fallible_feeds():
            return checked
        file_errors = union_by_name(*map(self._files_of, self.fallible_feeds())).dropna(
            subset="fault"
        )
        has_bad_value = (F.col("verdict") == "ok") & F.isnotnull("fault")
        updates = {
            "verdict": F.when(has_bad_value, "bad_value").otherwise(F.col("verdict")),
            "error_text": F.coalesce("error_text", "fault"),
        }
        return checked.join(file_errors, ["feed", "file_seq"], "left").withColumns(
            updates
        )

    def deltas(
        self, files: DataFrame, file_stats: Row, missing_price: float | None
    ) -> DataFrame:
        """Return the deltas of one feed's selected files, including the columns of ``files``."""
        feed = file_stats.feed
        # The range filter is pushed down to the scan, which skips row groups outside the range.
        rows = self.rows[feed].filter(
            F.col("file_seq").between(file_stats.low, file_stats.high)
        )
        if file_stats.files <= MAX_BROADCAST_FILES:
            rows = rows.drop("arrival").join(F.broadcast(files), "file_seq")
            return compute_feed_deltas(feed, rows, files.columns, missing_price)
        return compute_feed_deltas(feed, rows, ["file_seq"], missing_price).join(
            files, "file_seq"
        )

    def _files_of(self, feed: str) -> DataFrame:
        if feed in self.fallible_feeds():
            files = summarize_file_errors(self.rows[feed], feed, "file_seq")
        else:
            files = (
                self.rows[feed]
                .select("file_seq")
                .distinct()
                .withColumn("fault", F.lit(None))
            )
        return files.select(
            F.lit(feed).alias("feed"), "file_seq", F.col("fault").cast("string")
        )


class DataFolder:
    """A feed source backed by a data folder that is still receiving files."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def fetch(
        self, locations: DataFrame, lookup_merged: MergedFilesLookup | None = None
    ) -> AbstractContextManager[FeedTables]:
        """Reload the tables, since a DataFrame's file listing is fixed when it is created."""
        return nullcontext(FeedTables.listed_in(self.spark, self.data_dir))

    def file_id(self) -> Column:
        """Return a file id built from the default series name and ``file_seq``."""
        return _series_file_id(DEFAULT_SERIES)


def _series_file_id(series: str) -> Column:
    return F.concat(F.lit(f"{series}:"), F.col("file_seq").cast("string"))

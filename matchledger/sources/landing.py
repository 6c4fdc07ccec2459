"""Ingestion of landed feed files: separate Parquet objects, each with its own schema.

Tasks validate the footers and compact small files into bundles. Spark's Parquet reader then reads
bundles and large files that share a schema in bounded chunks. Each chunk is read twice: once in
full, to detect corrupt files and invalid values, and once with the feed's filters, to compute the
deltas of the valid files. No per-file data about small files is collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchledger.operators.joins import with_join_hint
from matchledger.operators.ordered import with_window_aggregates, count_before
from matchledger.operators.upsert import union_by_name
from matchledger.plans.deltas import compute_feed_deltas
from matchledger.schema import FEED_SCHEMAS, FIRST_PRICES, LAST_PRICES, ODDS
from matchledger.session import run_concurrently, limit_listing_tasks
from matchledger.sources.bundles import MEMBER_COLUMN
from matchledger.sources.feeds import (
    MergedFilesLookup,
    summarize_file_errors,
    cast_to_feed_types,
)
from matchledger.sources.filesystem import Folder
from matchledger.sources.listing import LOCATION_COLUMNS, filter_known_feeds
from matchledger.sources.objects import check_footers, list_objects
from matchledger.sources.scratch import (
    materialize,
    materialize_with_metric,
    temporary_folder,
)

# Approximate maximum number of paths collected and passed to Spark's reader at a time.
FILES_PER_READ = 20_000

# On a local disk, Hadoop would otherwise reject a valid file that has a stale ".crc" sidecar.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


class LandedFiles:
    """Validation results for a batch of landed files, and the deltas of the valid ones.

    Files are identified by location; ``file_seq`` only orders them.
    """

    def __init__(
        self, validation_results: DataFrame, deltas: dict[str, list[DataFrame]]
    ):
        self._verdicts = validation_results
        self._deltas = deltas

    def file_id(self) -> Column:
        """Return the same file id as :meth:`LandingArea.file_id`."""
        return LandingArea.file_id()

    def checked_files(self) -> DataFrame:
        """Return each file's ``verdict`` with ``row_count`` or ``offenders`` and ``error_text``."""
        return self._verdicts

    def deltas(
        self, files: DataFrame, file_stats: Row, missing_price: float | None
    ) -> DataFrame:
        """Return the deltas of one feed's selected files, including the columns of ``files``."""
        selected_files = with_join_hint(files, file_stats.files)
        deltas = union_by_name(*self._deltas[file_stats.feed]).join(
            selected_files, "file_seq"
        )
        prices = (*FIRST_PRICES, *LAST_PRICES) if file_stats.feed == ODDS else ()
        return deltas.withColumns(
            {name: F.coalesce(name, F.lit(missing_price)) for name in prices}
        )


class LandingArea:
    """Files at ``<root>/<bucket>/<object_key>``, where ``root`` is a folder or just ``s3a://``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        if not root.endswith("://"):
            root = Folder(spark, root).qualified().rstrip("/") + "/"
        self.root = root

    @staticmethod
    def file_id() -> Column:
        """Return a location-based file id, so an overwritten file is not merged again."""
        return F.concat_ws("/", *LOCATION_COLUMNS)

    @contextmanager
    def listing(self, buckets: Sequence[str] | None = None) -> Iterator[DataFrame]:
        """List the ``bucket`` and ``object_key`` of the files currently in ``buckets``.

        Defaults to every subfolder of the root. Only writer artifacts are excluded:
        ``_temporary``, ``_SUCCESS`` and ``*.crc``.
        """
        names = F.lit(list(buckets or Folder(self.spark, self.root).subfolders()))
        buckets_df = self.spark.range(1).select(
            F.explode(names.cast("array<string>")).alias("bucket")
        )
        with temporary_folder(self.spark, "listing") as scratch_dir:
            yield list_objects(self.root, buckets_df, scratch_dir)

    @contextmanager
    def fetch(
        self, locations: DataFrame, lookup_merged: MergedFilesLookup | None = None
    ) -> Iterator[LandedFiles]:
        """Validate the feed files that exist at ``locations`` and compute their deltas.

        Files that ``lookup_merged`` reports as merged are treated as valid and are not opened.
        """
        with temporary_folder(self.spark, "landed") as scratch_dir:
            files = filter_known_feeds(locations.select(*LOCATION_COLUMNS).distinct())
            files = files.withColumn("file_id", self.file_id())
            (files, count), validation_results = (
                materialize_with_metric(files, F.count("*"), scratch_dir),
                [],
            )
            if lookup_merged and (merge_log := lookup_merged(files)) is not None:
                files = with_join_hint(files, count)
                merged_files = materialize(
                    files.join(merge_log.select("file_id"), "file_id"), scratch_dir
                )
                validation_results.append(
                    merged_files.drop("file_id").withColumn("verdict", F.lit("ok"))
                )
                files = files.join(merged_files, "file_id", "left_anti")

            footers = self._footers(files, count, scratch_dir)
            deltas = defaultdict(list)
            for chunk in _split_into_chunks(footers, count):
                validation_results.append(
                    materialize(_verify_row_counts(chunk), scratch_dir)
                )
                chunk_deltas = compute_file_deltas(validation_results[-1])
                materialized = run_concurrently(
                    self.spark,
                    lambda rows: materialize(rows, scratch_dir),
                    chunk_deltas.values(),
                )
                for feed, rows in zip(chunk_deltas, materialized):
                    deltas[feed].append(rows)
            yield LandedFiles(
                union_by_name(*validation_results).drop(
                    "path", MEMBER_COLUMN, "read_schema"
                ),
                deltas,
            )

    def _footers(self, files: DataFrame, count: int, scratch_dir: str) -> DataFrame:
        """Validate the files' footers and assign ``file_seq`` in landing order."""
        staging_dir = Folder(self.spark, scratch_dir).qualified()
        footers = materialize(
            check_footers(self.root, files, count, staging_dir), scratch_dir
        )
        order_by = ["landed_ns", *LOCATION_COLUMNS]
        aggregates = {"file_seq": count_before()}
        numbered = with_window_aggregates(
            footers, [], order_by, aggregates, longest=count
        ).drop("landed_ns")
        path = F.coalesce("path", F.concat(F.lit(self.root), self.file_id()))
        return materialize(numbered.withColumn("path", path), scratch_dir)


def compute_file_deltas(files: DataFrame) -> dict[str, DataFrame]:
    """Compute per-feed deltas of the valid files in a chunk of about ``FILES_PER_READ`` paths."""
    if MEMBER_COLUMN not in files.columns:
        files = files.withColumn(MEMBER_COLUMN, F.lit(None).cast("string"))
    # Force a sort-merge join: member ids compress so well that Spark would broadcast millions.
    file_seqs = files.select(_source_key().alias("source"), "file_seq").hint("merge")
    return {
        feed: _with_source_key(
            compute_feed_deltas(feed, rows, ["source"], missing_price=None)
        )
        .join(file_seqs, "source")
        .drop("source")
        for feed, rows in _scan_valid_files(files, skip_damage=False).items()
    }


def _split_into_chunks(files: DataFrame, count: int) -> list[DataFrame]:
    """Split up to ``count`` checked files into chunks of about ``FILES_PER_READ`` paths to read."""
    if count > FILES_PER_READ:
        count = files.filter("verdict = 'ok'").select("path").distinct().count()
    num_chunks = max(math.ceil(count / FILES_PER_READ), 1)
    return [
        files.filter(F.pmod(F.xxhash64("path"), num_chunks) == i)
        for i in range(num_chunks)
    ]


def _verify_row_counts(files: DataFrame) -> DataFrame:
    """Scan ``files`` for corruption and invalid values, and set their final ``verdict``.

    A corrupt file yields fewer rows than its footer reports.
    """
    summaries = [
        _with_source_key(summarize_file_errors(rows, feed, "source", read_all=True))
        for feed, rows in _scan_valid_files(files, skip_damage=True).items()
    ]
    if not summaries:
        return files
    rows_read = F.zeroifnull("rows")
    verdict = F.col("verdict")
    is_corrupt = rows_read != F.col("row_count")
    row_count_error = F.format_string(
        "only %s of its %s rows can be read", rows_read, "row_count"
    )
    updates = {
        "verdict": F.when(is_corrupt, "damaged").when(
            F.isnotnull("fault"), "bad_value"
        ),
        "offenders": F.when(~is_corrupt, F.col("faulty_columns")),
        "error_text": F.when(is_corrupt, row_count_error).otherwise(F.col("fault")),
    }
    return (
        files.withColumn("source", _source_key())
        .join(union_by_name(*summaries).hint("merge"), "source", "left")
        .withColumns({name: F.coalesce(value, name) for name, value in updates.items()})
        .withColumn("row_count", F.when(verdict == "ok", F.col("row_count")))
        .select(*files.columns)
    )


def _scan_valid_files(files: DataFrame, skip_damage: bool) -> dict[str, DataFrame]:
    """Read each feed's valid files, cast to the feed's types and with a ``source`` column."""
    paths = defaultdict(list)
    scans = defaultdict(list)
    escaped_path = F.regexp_replace("path", r"[\\*?\[\]{}]", r"\\$0")
    valid_files = files.filter("verdict = 'ok'").select(
        "feed", "read_schema", F.isnotnull(MEMBER_COLUMN), escaped_path
    )
    for feed, schema, is_bundle, path in valid_files.distinct().collect():
        paths[feed, schema, is_bundle].append(path)

    def read_group(group: tuple[str, str, bool]) -> DataFrame:
        feed = group[0]
        schema = StructType.fromDDL(group[1])
        is_bundle = group[2]
        reader = files.sparkSession.read
        if is_bundle:
            schema = schema.add(MEMBER_COLUMN, "string")
            source = MEMBER_COLUMN
        else:
            reader = reader.options(
                ignoreCorruptFiles=skip_damage, **_NO_CHECKSUM_OPTIONS
            )
            source = "_metadata.file_path"
        rows = reader.schema(schema).parquet(*paths[group], recursiveFileLookup=True)
        lineage_exprs = [f"{source} AS source", "_metadata.row_index AS row_id"]
        return cast_to_feed_types(
            rows.selectExpr(*FEED_SCHEMAS[feed].names, *lineage_exprs), feed
        )

    limit_listing_tasks(files.sparkSession)
    groups = sorted(paths)
    for (feed, *_), rows in zip(
        groups, run_concurrently(files.sparkSession, read_group, groups)
    ):
        scans[feed].append(rows)
    return {feed: union_by_name(*dfs) for feed, dfs in scans.items()}


def _source_key() -> Column:
    """Return the join key for a checked file's rows: its bundle member id or normalized path."""
    return F.coalesce(MEMBER_COLUMN, _normalize_path("path"))


def _with_source_key(rows: DataFrame) -> DataFrame:
    """Decode and normalize ``source`` so that it matches :func:`_source_key`.

    Spark reports a row's file as an encoded URI in which a plus sign is literal, not a space.
    """
    decoded = F.url_decode(F.replace("source", F.lit("+"), F.lit("%2B")))
    return rows.withColumn("source", _normalize_path(decoded))


def _normalize_path(path: Column | str) -> Column:
    return F.regexp_replace(path, r"\A[^/]*/+", "")

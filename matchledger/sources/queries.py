"""Queries that read, validate and write the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from matchledger.operators import conform
from matchledger.schema import FEED_SCHEMAS, MATCH_SCHEMA, ODDS
from matchledger.sources import tables
from matchledger.sources.feeds import cast_to_feed_types
from matchledger.sources.listing import check_file_schemas
from matchledger.sources.scratch import new_scratch_path
from matchledger.sources.snapshots import SnapshotStore


def scan_feed(spark: SparkSession, data_dir: str, feed: str = ODDS) -> DataFrame:
    """Read a feed as merge input: ``file_seq`` and the required columns, cast to its schema."""
    df = cast_to_feed_types(tables.read_table(spark, data_dir, feed), feed)
    return df.select("file_seq", *FEED_SCHEMAS[feed].names)


def load_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate the match table, or return an empty one if it does not exist."""
    path = tables.table_path(data_dir, "match_summary")
    return conform.conform_schema(
        tables.load_or_empty(spark, path, MATCH_SCHEMA), MATCH_SCHEMA
    )


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored match table as a snapshot and read it back."""
    store = SnapshotStore(spark, new_scratch_path(spark, "snapshot"))
    return store.save("match_summary", load_or_empty(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each feed file's columns compare with its feed's schema."""
    results = check_file_schemas(tables.read_table(spark, data_dir, "feed_files"))
    return results.select("file_seq", "feed", "verdict", "offenders", "column_order")

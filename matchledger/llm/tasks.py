"""Helpers that bound the work per Spark task: text chunking, sharding and broadcast joins."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from matchledger.llm.texts import chunk_slices
from matchledger.sources.scratch import materialize_with_metric

MEGABYTE = 2**20
# Maximum row count for broadcasting a narrow table (a few numbers per row) in a join.
BROADCAST_ROWS = 1_000_000

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * MEGABYTE
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB, unless the session already sets a size.

    Text processing uses several times the input size in memory, and Spark's default is 64 MB.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each step. Use for materialized steps.

    Otherwise the shuffle files of all steps accumulate until the JVM runs garbage collection.
    """
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = MEGABYTE,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in chunks of about ``chunk_bytes``.

    The resulting columns share one Python worker if they are selected together.
    """

    def apply_in_chunks(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[chunk]) for chunk in chunk_slices(batch, chunk_bytes)]
        )

    limit_arrow_batch_size(rows.sparkSession)
    # Spark would inline a deterministic UDF into each filter on its result and re-evaluate it.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        F.col("text").cast("string")
    )


def map_blocks(
    rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str, block_bytes: int
) -> DataFrame:
    """Apply ``func`` to each partition in blocks of about ``block_bytes``."""

    def apply_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for chunk in chunk_slices(batch["text"], block_bytes // 8 + 1):
                buffer.append(batch[chunk])
                if sum(part.nbytes for part in buffer) >= block_bytes:
                    yield from func(pa.Table.from_batches(buffer)).to_batches()
                    buffer = []
        if buffer:
            yield from func(pa.Table.from_batches(buffer)).to_batches()

    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(apply_in_blocks, schema)


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing any with the same names."""
    struct_col = unique_column_name(rows, "fields")
    packed = rows.withColumn(struct_col, struct)
    fields = packed.schema[struct_col].dataType.names
    return packed.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def text_bytes(rows: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes, plus one byte per row."""
    return (
        rows.select(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0]
        or 0
    )


def grouped(rows: DataFrame, partitions: int, *keys: str) -> GroupedData:
    """Group ``rows`` by ``keys`` over a fixed number of partitions.

    Adaptive execution would size partitions by shuffle bytes, which underestimate the work in
    packed rows. The columns are re-aliased so that the result can be cogrouped with DataFrames
    derived from it.
    """
    return rows.repartition(partitions, *keys).toDF(*rows.columns).groupBy(*keys)


def broadcast_if_small(table: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Materialize a narrow table and add a broadcast hint if it has at most ``BROADCAST_ROWS``.

    Larger tables use a shuffle join, where adaptive execution handles skewed keys.
    """
    materialized, row_count = materialize_with_metric(table, F.count("*"), scratch_dir)
    return F.broadcast(materialized) if row_count <= BROADCAST_ROWS else materialized

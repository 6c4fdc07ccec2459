"""Readers for plain Parquet tables."""

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from matchledger.operators.conform import empty_table

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its stored schema.

    An explicit schema is never applied to input: Parquet would reinterpret the values of a column
    with a mismatched type rather than cast them.
    """
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that, unlike Spark's default, does not skip old files."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def load_or_empty(
    spark: SparkSession, path: str | None, schema: StructType
) -> DataFrame:
    """Read the table at ``path``, or return an empty one with ``schema`` if it does not exist.

    Any other error is raised: treating an unreadable table as empty would cause data loss.
    """
    if path is not None:
        try:
            return spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            log.warning("there is no table at %s; taking it as empty", path)
    return empty_table(spark, schema)

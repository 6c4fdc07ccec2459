"""Validation of the landing area's file listing.

A listing has one row per file: ``file_seq``, ``bucket``, ``object_key``, ``size_bytes``,
``landed_at`` and ``file_columns``, the file's ``(name, dtype)`` pairs or null if it cannot be
read. Each row is validated independently, so one file never affects another.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchledger.functions.object_keys import extract_feed
from matchledger.schema import FEED_SCHEMAS, FEEDS

LOCATION_COLUMNS = ["bucket", "object_key"]


def filter_known_feeds(files: DataFrame) -> DataFrame:
    """Derive ``feed`` from ``object_key`` and keep only the files of the three known feeds."""
    return files.withColumn("feed", extract_feed("object_key")).filter(
        F.col("feed").isin(*FEEDS)
    )


def check_files(listing: DataFrame) -> DataFrame:
    """Check that feed files can be merged, adding ``verdict``, ``missing_names``, ``error_text``.

    The verdict is ``unreadable``, ``missing_columns`` or ``ok``. Types and extra columns are not
    checked, because the merge casts the former and ignores the latter.
    """
    required = _array_for_feed(lambda schema: sorted(schema.names))
    missing = F.array_except(required, F.col("file_columns.name"))
    verdict = (
        F.when(F.isnull("file_columns"), "unreadable")
        .when(F.array_size(missing) > 0, "missing_columns")
        .otherwise("ok")
    )
    missing_message = F.concat(
        F.lit("the file lacks the columns: "), F.array_join(missing, ", ")
    )
    error = F.when(F.isnull("file_columns"), "the file's columns cannot be read")
    return filter_known_feeds(listing).withColumns(
        {
            "verdict": verdict,
            "missing_names": F.coalesce(missing, F.array()),
            "error_text": error.when(F.array_size(missing) > 0, missing_message),
        }
    )


def check_file_schemas(listing: DataFrame) -> DataFrame:
    """Strictly validate each readable feed file against its feed's schema.

    ``verdict`` is the first that applies of ``missing``, ``wrong_type``, ``extra`` and ``ok``, and
    ``offenders`` lists the offending columns, sorted. For the last two, ``column_order`` is the
    column order after conforming. If a file has duplicate column names, the first one is used.
    """
    expected = _array_for_feed(lambda schema: schema.names)
    dtypes = _array_for_feed(
        lambda schema: [field.dataType.simpleString() for field in schema]
    )
    names = F.col("file_columns.name")

    def has_type_mismatch(name: Column, index: Column) -> Column:
        actual_type = F.get(
            "file_columns.dtype", (F.array_position(names, name) - 1).cast("int")
        )
        return ~actual_type.eqNullSafe(F.get(dtypes, index))

    violations = {
        "missing": F.array_except(expected, names),
        "wrong_type": F.filter(expected, has_type_mismatch),
        "extra": F.array_except(F.array_compact(names), expected),
    }
    found = {kind: F.array_size(kind) > 0 for kind in violations}
    verdict = F.coalesce(*(F.when(found[kind], kind) for kind in found), F.lit("ok"))
    offenders = F.coalesce(
        *(F.when(found[kind], F.sort_array(kind)) for kind in found), F.array()
    )
    column_order = F.when(verdict.isin("ok", "extra"), F.concat(expected, "extra"))
    return (
        filter_known_feeds(listing.filter(F.isnotnull("file_columns")))
        .withColumns(violations)
        .withColumns(
            {"verdict": verdict, "offenders": offenders, "column_order": column_order}
        )
        .drop(*violations)
    )


def _array_for_feed(get_values: Callable[[StructType], list[str]]) -> Column:
    """Build an array column by applying ``get_values`` to the schema of each row's feed."""
    return F.coalesce(
        *(
            F.when(F.col("feed") == feed, F.lit(get_values(schema)))
            for feed, schema in FEED_SCHEMAS.items()
        )
    )

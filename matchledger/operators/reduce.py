"""Per-key reductions that stay efficient on heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchledger.functions.picks import latest_value, newest_known, oldest_known


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from each key's latest row by ``order``, including any nulls."""
    latest = latest_value(F.struct(*columns), order).alias("_chosen")
    return rows.groupBy(*keys).agg(latest).select(*keys, "_chosen.*")


def first_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence, limit: int, rank_col: str
) -> DataFrame:
    """Return each key's first ``limit`` rows by ``order``, numbered from 1 in ``rank_col``.

    Spark also applies this window group limit before the shuffle, so each input partition emits
    at most ``limit`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_last_non_null(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    time_col: str,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Return each column's oldest and newest non-null value per key, as ``first_*`` and ``last_*``.

    Columns are aggregated independently, so one result row may combine values from different
    rows. A null time ranks as both oldest and newest; ties go to the lowest integer ``tiebreak``.
    """
    aggs = [
        agg_func(name, time_col, tiebreak).alias(f"{prefix}_{name.lower()}")
        for name in columns
        for prefix, agg_func in (("first", oldest_known), ("last", newest_known))
    ]
    return rows.groupBy(*keys).agg(*aggs)

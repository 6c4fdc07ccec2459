"""Upsert a delta into a base table of any schema: by overwrite, by addition or by recency.

Passing a schema as the base is equivalent to passing an empty table.
"""

from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchledger.functions.columns import all_not_null, quoted
from matchledger.functions.picks import newest_known, oldest_known
from matchledger.operators.conform import align_types, empty_table

Key = str | Sequence[str]


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union all tables by column name, filling missing columns with typed nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def upsert_coalesce(
    base: DataFrame | StructType, delta: DataFrame, key: Key
) -> DataFrame:
    """Insert new keys and overwrite the base's values with the delta's non-null values.

    Each side has one row per key; a row with a null key matches nothing and is kept. The delta's
    key and shared columns are cast to the base's types. The result has the key and base-only
    columns, then the shared columns, then the delta-only columns.
    """
    base, keys = _as_dataframe(base, delta), _as_list(key)
    shared_cols = [
        name for name in base.columns if name in delta.columns and name not in keys
    ]
    merged = _merge(base, delta, keys, lambda old, new: F.coalesce(new, old))
    leading_cols = [
        name for name in merged.columns if name in keys or name not in delta.columns
    ]
    trailing_cols = [
        name for name in merged.columns if name not in leading_cols + shared_cols
    ]
    return merged.select(*map(quoted, leading_cols + shared_cols + trailing_cols))


def upsert_additive(
    base: DataFrame | StructType, delta: DataFrame, key: Key
) -> DataFrame:
    """Insert new keys and add the delta's values to the base's in every shared column.

    Null counts as 0 on every row, so even an empty delta turns the base's nulls in those columns
    into 0. Keys and types are handled as in :func:`upsert_coalesce`. Column order is preserved.
    """
    base = _as_dataframe(base, delta)
    keys = _as_list(key)
    return _merge(
        base, delta, keys, lambda old, new: F.zeroifnull(old) + F.zeroifnull(new)
    )


def upsert_by_recency(
    base: DataFrame | StructType,
    delta: DataFrame,
    key: Key,
    time_col: str,
    oldest: Collection[str] = (),
    newest: Collection[str] = (),
    tiebreak: str | None = None,
) -> DataFrame:
    """Union both sides and take each column's oldest or newest non-null value per key.

    A column in ``oldest`` takes the oldest value, even if it is also in ``newest``; every other
    column takes the newest. A row with a null ``time_col`` takes precedence. Ties go to the base,
    then to the lowest value of the integer column ``tiebreak``, which is not returned. Either
    side may contain duplicate keys, and null keys form one group.
    """
    keys = _as_list(key)
    combined = union_by_name(
        _as_dataframe(base, delta).withColumn("_side", F.lit(0)),
        delta.withColumn("_side", F.lit(1)),
    )
    if missing := [name for name in (*keys, time_col) if name not in combined.columns]:
        raise ValueError(f"neither side has the columns: {', '.join(missing)}")
    tiebreak_cols = ["_side"] if tiebreak is None else ["_side", quoted(tiebreak)]
    agg_funcs = dict.fromkeys(newest, newest_known) | dict.fromkeys(
        oldest, oldest_known
    )
    aggs = [
        agg_funcs.get(name, newest_known)(
            quoted(name), quoted(time_col), tiebreak_cols
        ).alias(name)
        for name in combined.columns
        if name not in (*keys, "_side", tiebreak)
    ]
    return combined.groupBy(*map(quoted, keys)).agg(*aggs)


def _as_list(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _as_dataframe(base: DataFrame | StructType, delta: DataFrame) -> DataFrame:
    if isinstance(base, StructType):
        return empty_table(delta.sparkSession, base)
    if isinstance(base, DataFrame):
        return base
    raise TypeError(
        f"the base must be a DataFrame or a StructType, not {type(base).__name__}"
    )


def _merge(
    base: DataFrame,
    delta: DataFrame,
    keys: list[str],
    resolve: Callable[[Column, Column], Column],
) -> DataFrame:
    """Merge with one full outer join, applying ``resolve(old, new)`` to every shared column."""
    if missing := [name for name in keys if name not in delta.columns]:
        raise ValueError(f"the delta lacks the key columns: {', '.join(missing)}")
    missing_schema = StructType(
        [delta.schema[name] for name in keys if name not in base.columns]
    )
    base = union_by_name(base, empty_table(delta.sparkSession, missing_schema))
    key_cols = [quoted(name) for name in keys]
    old = base.select(*key_cols, F.struct("*").alias("_old"))
    new = align_types(delta, base.schema).select(*key_cols, F.struct("*").alias("_new"))

    # Null keys never match and would skew the join into a single task, so they bypass it.
    has_key = all_not_null(*key_cols)
    joined = union_by_name(
        old.filter(has_key).join(new.filter(has_key), keys, "full"),
        old.filter(~has_key),
        new.filter(~has_key),
    )

    def merge_column(name: str) -> Column:
        if name in keys:
            return F.col(quoted(name))
        if name not in delta.columns:
            return F.col("_old")[name]
        if name not in base.columns:
            return F.col("_new")[name]
        return resolve(F.col("_old")[name], F.col("_new")[name]).cast(
            base.schema[name].dataType
        )

    output_cols = dict.fromkeys([*base.columns, *delta.columns])
    return joined.select(*(merge_column(name).alias(name) for name in output_cols))

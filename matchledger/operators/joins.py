"""Join helpers that mitigate skew and avoid shuffling or broadcasting the large side."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.functions.columns import quoted
from matchledger.operators.upsert import union_by_name
from matchledger.session import get_shuffle_partitions
from matchledger.sources.scratch import materialize_with_metric

BROADCAST_ROWS = "spark.matchledger.broadcastRows"

# Session config: the maximum number of file or message rows that Spark may broadcast. At about
# 200 bytes each, the default matches Spark's own 10 MB broadcast threshold.
BROADCAST_NAMES_CONF = "spark.matchledger.broadcastNames"
_DEFAULT_BROADCAST_NAMES = 50_000


def with_join_hint(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a sort-merge join hint if ``row_count`` exceeds the broadcast limit.

    ``row_count`` is an upper bound on the number of files or messages in ``rows``. Spark estimates
    a stored table by its compressed size, and names and ids compress so well that it would collect
    long lists of them on the driver to broadcast them. The hint applies to both sides of the join.
    """
    limit = int(
        rows.sparkSession.conf.get(BROADCAST_NAMES_CONF, str(_DEFAULT_BROADCAST_NAMES))
    )
    return rows if row_count <= limit else rows.hint("merge")


def lookup_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``rows`` to an aggregate with one row per key, tolerating skewed keys.

    Adaptive execution splits a skewed join only if both sides come straight from a shuffle, and
    an aggregate on the join keys would reuse its partitioning. Rebalancing it, which shuffles one
    row per key, makes the join eligible.
    """
    return rows.join(table.hint("rebalance"), list(keys), "left")


def skew_safe_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Left- or inner-join to a stored ``table`` with one narrow row per key, avoiding skew.

    The table is counted, and broadcast if it has at most ``spark.matchledger.broadcastRows`` rows.
    Otherwise, the rows of each hot key, including null, are salted with a hash of their values,
    and the table's row for that key is replicated for every salt.
    """
    if table.count() <= int(rows.sparkSession.conf.get(BROADCAST_ROWS, "1000000")):
        return rows.join(F.broadcast(table), key, how)
    hot_keys = F.broadcast(_find_hot_keys(rows, key))
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(hot_keys, F.col(key).eqNullSafe(F.col("_busy")), "left")
        return joined.withColumn("_salt", salt).drop("_busy", "_salts")

    hashable = (
        quoted(name)
        for name, dtype in rows.dtypes
        if not re.search("map<|variant", dtype)
    )
    salted = add_salt(rows, F.pmod(F.xxhash64(*hashable), num_salts))
    replicated = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def cogroup_by_key(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per non-null key, with each table's row (or null) as a struct named after it.

    A duplicate key within a table fails the job. This takes one shuffle, whereas a chain of full
    outer joins would reshuffle its growing result for every table.
    """

    def get_unique_row(name: str) -> Column:
        error = F.raise_error(F.format_string(f"{name} rows repeat {key} %s", key))
        return F.when(F.count(name) > 1, error).otherwise(
            F.first(name, ignorenulls=True)
        )

    packed = (
        rows.select(key, F.struct("*").alias(name)) for name, rows in tables.items()
    )
    return (
        union_by_name(*packed)
        .filter(F.isnotnull(key))
        .repartition(key)
        .groupBy(key)
        .agg(*(get_unique_row(name).alias(name) for name in tables))
    )


def filter_log_by_keys(
    log: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``log`` to the distinct keys of ``rows``; see :func:`lookup_join`."""
    distinct_keys = rows.select(*keys).distinct().hint("rebalance")
    return log.join(
        with_join_hint(distinct_keys, rows.count()), list(keys), "left_semi"
    )


def unseen(rows: DataFrame, log: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not yet in ``log``, or all rows if there is no log.

    Expects one row per key in ``rows``. A plain anti join must shuffle or broadcast the whole log.
    Semi-joining the log first lets Spark broadcast ``rows`` instead, if their count is small
    enough, and only scan the log.
    """
    if log is None:
        return rows
    rows = with_join_hint(rows, rows.count())
    seen = log.select(*keys).join(rows, list(keys), "left_semi")
    return rows.join(seen, list(keys), "left_anti")


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the keys with more rows than an average shuffle partition, and their salt counts.

    There are always fewer such keys than partitions.
    """
    counts, total = materialize_with_metric(
        rows.groupBy(F.col(key).alias("_busy")).count(), F.sum("count")
    )
    rows_per_partition = (total or 0) // get_shuffle_partitions(rows.sparkSession) + 1
    num_salts = F.ceil(F.col("count") / rows_per_partition).alias("_salts")
    return counts.filter(F.col("count") > rows_per_partition).select("_busy", num_salts)

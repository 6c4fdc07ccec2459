"""Tests for the operators that distribute a skewed key across multiple tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchledger.operators import ordered
from matchledger.operators.joins import BROADCAST_ROWS, skew_safe_join, lookup_join
from tests.builders import at
from tests.compare import assert_same_table, get_physical_plan

ORDER = ["text", "time", "id"]


@pytest.fixture(scope="module")
def rows(make):
    rng = random.Random(0)
    pools = [
        [None, None, 1, 1, 1, 1, *range(2, 8)],
        [None, "", "a", "é", '"', "\U0001f600", "￮"],
        [None, at(0), at(0.000001), at(0.000002), at(5)],
    ]
    values = (
        rng.randrange(-9, 9) if rng.random() < 0.02 else None for _ in range(2000)
    )
    records = [
        (row_id, *map(rng.choice, pools), value) for row_id, value in enumerate(values)
    ]
    return make(
        "id bigint, key int, text string, time timestamp, value bigint", records
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("blocks", ["sampled", "given"])
def test_blockwise_aggregates_match_native_window(rows, short_blocks, keys, blocks):
    value = F.col("value")
    window = Window.partitionBy(*keys).orderBy(*ORDER)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        "previous": (
            ordered.previous("id", "value"),
            F.lag(F.struct("id", "value")).over(window),
        ),
        "following": (ordered.following("id"), F.lead(F.struct("id")).over(window)),
        "known": (
            ordered.last_non_null_before(value),
            F.last(value, True).over(preceding),
        ),
        "greatest": (ordered.max_before(value), F.max(value).over(preceding)),
        "sum": (ordered.sum_before(value), F.zeroifnull(F.sum(value).over(preceding))),
        "number": (ordered.count_before(), F.count("*").over(preceding)),
        "total": (
            ordered.group_aggregate(F.sum, value),
            F.sum(value).over(Window.partitionBy(*keys)),
        ),
    }
    aggregates = {name: aggregate for name, (aggregate, _) in cases.items()}
    block = F.col("text") if blocks == "given" else None
    assert ordered.find_block_splits(rows, keys, ORDER) is not None
    assert_same_table(
        ordered.with_window_aggregates(rows, keys, ORDER, aggregates, block=block),
        rows.withColumns(
            {name: native_expr for name, (_, native_expr) in cases.items()}
        ),
    )


@pytest.mark.parametrize("length", [5, 20])
def test_trailing_sums_span_block_boundaries(rows, short_blocks, length):
    window = Window.partitionBy("key").orderBy(*ORDER).rowsBetween(-length, -1)
    assert_same_table(
        ordered.with_trailing_sums(rows, ["key"], ORDER, {"sum": F.col("id")}, length),
        rows.withColumn("sum", F.zeroifnull(F.sum("id").over(window))),
    )


def test_skewed_key_is_split_evenly_when_timestamps_tie(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    df = spark.range(900_000).withColumns({"key": key, "time": F.lit("same")})
    splits = ordered.find_block_splits(df, ["key"], ["time", "id"])
    blocks = df.filter(splits.is_cut).groupBy("key", splits.block).count().collect()
    assert {block["key"] for block in blocks} == {-1}
    assert max(block["count"] for block in blocks) < 60_000


def test_small_groups_are_not_split(rows):
    assert ordered.find_block_splits(rows, ["key"], ORDER) is None


def test_lookup_join_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    df = spark.range(100_000, numPartitions=8).withColumn("key", key)
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    totals_df = joined_df.agg(F.count("*"), F.sum("id"), F.max("count"))
    assert totals_df.collect() == [(100_000, sum(range(100_000)), 90_001)]
    assert "skew=true" in get_physical_plan(totals_df)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("most_broadcast", [0, 10])
def test_skew_safe_join_matches_native_join(make, rows, settings, how, most_broadcast):
    settings(
        {BROADCAST_ROWS: most_broadcast, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    lookup_df = make(
        "key int, name string",
        [(1, "busy"), (2, "rare"), (None, "null"), (9, "absent")],
    )
    for df in (rows.withColumn("a.b", F.lit(0)), rows.limit(0)):
        assert_same_table(
            skew_safe_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
        )


@pytest.mark.parametrize("busy", [7, None])
def test_skew_safe_join_distributes_skewed_key_without_aqe(spark, settings, busy):
    settings(
        {
            BROADCAST_ROWS: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": 48,
        }
    )
    key = F.when(F.col("id") % 3 == 0, F.lit(busy)).otherwise(F.col("id") % 1000)
    df = spark.range(90_000).withColumns({"key": key, "tags": F.create_map("id", "id")})
    joined_df = skew_safe_join(
        df, spark.range(1000).selectExpr("id AS key", "id AS value"), "key"
    )
    stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.sum("value")
    )
    partition_sizes = [partition.rows for partition in stats_df.collect()]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 10_000

"""Window functions for groups that may be too large for one task.

A plain window sorts a whole group in one task, and one match can account for a third of a feed.
Here a large group is split into blocks of consecutive rows. The window runs within each block, and
values needed from other blocks (a running total, an adjacent row) come from a summary with one row
per block. Split points are sampled, but they only affect load balancing: any split points give the
same result as the plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from matchledger.functions.columns import search_sorted, quoted
from matchledger.session import get_shuffle_partitions
from matchledger.sources.scratch import materialize_with_metric, temporary_folder

BLOCK_COLUMN = "_block"

# Session config: the approximate minimum number of rows per block when splitting a group.
MIN_BLOCK_ROWS_CONF = "spark.matchledger.minBlockRows"
_DEFAULT_MIN_BLOCK_ROWS = 25_000

_SAMPLES_PER_BLOCK = 32
_BLOCKS_PER_PARTITION = 4
_MAX_SAMPLES = 500_000


class WindowAggregate(NamedTuple):
    """A window function that can be evaluated per block and combined across blocks.

    ``over`` is the window function; it runs on the rows of a block and on the blocks of a group.
    ``summary`` reduces a block's values, given their sort keys, to one value for other blocks.
    ``combine`` merges the within-block result with the value carried from the other blocks.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous(*columns: Column | str) -> WindowAggregate:
    """Get a struct of ``columns`` from the previous row; null on a group's first row."""
    return WindowAggregate(
        F.struct(*columns), lambda value, window: F.lag(value).over(window), F.max_by
    )


def following(*columns: Column | str) -> WindowAggregate:
    """Get a struct of ``columns`` from the next row; null on a group's last row."""
    return WindowAggregate(
        F.struct(*columns), lambda value, window: F.lead(value).over(window), F.min_by
    )


def last_non_null_before(column: Column) -> WindowAggregate:
    """Get the last non-null value over all preceding rows."""
    return WindowAggregate(
        column,
        lambda value, window: F.last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        lambda value, sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
    )


def max_before(column: Column) -> WindowAggregate:
    """Compute the maximum over all preceding rows; null if there are none."""
    return WindowAggregate(
        column,
        lambda value, window: F.max(value).over(_preceding_frame(window)),
        lambda value, _: F.max(value),
        F.greatest,
    )


def sum_before(column: Column) -> WindowAggregate:
    """Compute the sum over all preceding rows; 0 if there are none."""
    return WindowAggregate(
        column,
        lambda value, window: F.zeroifnull(F.sum(value).over(_preceding_frame(window))),
        lambda value, _: F.sum(value),
        lambda local, carried: F.zeroifnull(carried) + local,
    )


def count_before() -> WindowAggregate:
    """Count the preceding rows."""
    return sum_before(F.lit(1))


def group_aggregate(
    aggregate: Callable[[Column], Column], column: Column
) -> WindowAggregate:
    """Compute the ``sum``, ``min`` or ``max`` over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowAggregate(
        column,
        lambda value, window: aggregate(value).over(
            window.rowsBetween(*unbounded_frame)
        ),
        lambda value, _: aggregate(value),
        lambda local, carried: F.coalesce(carried, local),
    )


class BlockSplits(NamedTuple):
    """A row's ``block`` number, non-decreasing within its group, and whether the group is split."""

    block: Column
    is_cut: Column


def get_min_block_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is not worth splitting."""
    return int(spark.conf.get(MIN_BLOCK_ROWS_CONF, str(_DEFAULT_MIN_BLOCK_ROWS)))


def find_block_splits(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> BlockSplits | None:
    """Find split points for large groups, or return None if there are none. Scans ``rows`` once.

    There are at most ``2 * _MAX_SAMPLES / _SAMPLES_PER_BLOCK`` split points. They become literals
    in the plan, so block assignment is deterministic across task retries.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    group_hash = F.xxhash64(F.lit(0), *keys)
    sort_key = F.struct(group_hash.alias("_group"), *order)
    target_size = min(
        _MAX_SAMPLES, num_partitions * _BLOCKS_PER_PARTITION * _SAMPLES_PER_BLOCK
    )
    fraction = min(1.0, _SAMPLES_PER_BLOCK / get_min_block_rows(rows.sparkSession))
    sample = rows.sample(fraction, seed=1).select(sort_key.alias("position"))
    # Each task writes its own sample. The total count is then used to downsample to a bounded size.
    with temporary_folder(rows.sparkSession, "sample") as scratch:
        sample, count = materialize_with_metric(sample, F.count("*"), scratch)
        if count <= _SAMPLES_PER_BLOCK:
            return None
        subsample = (
            sample.sample(min(1.0, target_size / count), seed=2)
            .orderBy("position")
            .limit(2 * target_size)
        )
        sampled_rows = subsample.select(
            "position._group", F.to_json("position")
        ).collect()
    splits = [
        split
        for _, samples in groupby(sampled_rows, key=lambda row: row[0])
        for split in list(samples)[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]
    ]
    if not splits:
        return None
    groups, positions = zip(*splits)
    bounds = F.from_json(
        F.lit(f"[{','.join(positions)}]"), f"array<{sample.dtypes[0][1]}>"
    )
    is_split = group_hash.isin(*set(groups))
    return BlockSplits(
        F.when(is_split, search_sorted(sort_key, bounds, len(splits))).otherwise(0),
        is_split,
    )


def with_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Mapping[str, WindowAggregate],
    *,
    like: DataFrame | None = None,
    block: Column | None = None,
    longest: int | None = None,
) -> DataFrame:
    """Add a column for each of ``aggs``, partitioned by ``keys`` and sorted by ``order``.

    ``order`` is ascending, with nulls first, and must be unique within a group. With no keys, the
    whole table is one group. Every column may be shuffled, so pass only those needed.

    Args:
        like: A table to sample for split points instead of ``rows``, when those are expensive to
            compute. It must have the same key and order columns, and groups at least as large.
        block: An explicit block expression to use instead of sampling, such as the day for a
            per-minute series. It must be non-decreasing along ``order``.
        longest: A known upper bound on the group size. If it is small, sampling is skipped.
    """
    if longest is not None and longest <= get_min_block_rows(rows.sparkSession):
        return _aggregate_within_groups(rows, keys, order, aggs)
    if block is not None:
        partitioned = _repartition_by_block(rows.withColumn(BLOCK_COLUMN, block), keys)
        carried = _aggregate_across_blocks(partitioned, keys, order, aggs)
    elif splits := find_block_splits(rows if like is None else like, keys, order):
        with_blocks = rows.withColumns(
            {BLOCK_COLUMN: splits.block, "_is_cut": splits.is_cut}
        )
        partitioned = _repartition_by_block(with_blocks, keys)
        # Safe to broadcast: at most two rows per split point, regardless of table size.
        carried = F.broadcast(
            _aggregate_across_blocks(partitioned.filter("_is_cut"), keys, order, aggs)
        )
    else:
        return _aggregate_within_groups(rows, keys, order, aggs)

    same_block = F.struct(*keys, BLOCK_COLUMN) == F.col("_place")
    combined = {
        name: agg.combine(F.col(name), F.col("_carried")[name])
        for name, agg in aggs.items()
    }
    return (
        _aggregate_within_groups(partitioned, [*keys, BLOCK_COLUMN], order, aggs)
        .join(carried, same_block, "left")
        .withColumns(combined)
        .select(*map(quoted, dict.fromkeys([*rows.columns, *aggs])))
    )


def with_trailing_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
    lookback: int,
) -> DataFrame:
    """Add a rolling sum of each of ``sums`` over up to ``lookback`` preceding rows; 0 if none.

    If any group is large, the rows are numbered and split into pages. The last ``lookback`` rows
    of each page are copied to the start of the next, so every page can be summed independently.
    """

    def add_rolling_sums(table: DataFrame, *partition_cols: str) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(-lookback, -1)
        )
        totals = {
            name: F.zeroifnull(F.sum(value).over(window))
            for name, value in sums.items()
        }
        return table.withColumns(totals)

    if find_block_splits(rows, keys, order) is None:
        return add_rolling_sums(rows, *keys)
    page_size = max(lookback, get_min_block_rows(rows.sparkSession))
    page, overlap_page = (
        F.floor((F.col("_row") + offset) / page_size) for offset in (0, lookback)
    )
    numbered = with_window_aggregates(rows, keys, order, {"_row": count_before()})
    paged = numbered.withColumn("_page", F.explode(F.sequence(page, overlap_page)))
    return (
        add_rolling_sums(paged, *keys, "_page")
        .filter(F.col("_page") == page)
        .drop("_row", "_page")
    )


def _repartition_by_block(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by block so that the window and the block summaries reuse the same shuffle.

    Spark would push each consumer's filters and projections below the shuffle and so compute the
    rows twice. The generator acts as a pushdown barrier.
    """
    value_cols = [
        quoted(name) for name in rows.columns if name not in (*keys, BLOCK_COLUMN)
    ]
    pushdown_barrier = F.inline(F.array(F.struct(*value_cols)))
    return rows.repartition(*keys, BLOCK_COLUMN).select(
        *keys, BLOCK_COLUMN, pushdown_barrier
    )


def _aggregate_within_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Mapping[str, WindowAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: agg.over(agg.value, window) for name, agg in aggs.items()}
    )


def _aggregate_across_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Compute each block's (``_place``) carry-over from its group's other blocks (``_carried``)."""
    sort_key = F.struct(*order)
    summaries = rows.groupBy(*keys, BLOCK_COLUMN).agg(
        *(agg.summary(agg.value, sort_key).alias(name) for name, agg in aggs.items())
    )
    summary_aggs = {name: agg._replace(value=F.col(name)) for name, agg in aggs.items()}
    return _aggregate_within_groups(
        summaries, keys, [BLOCK_COLUMN], summary_aggs
    ).select(
        F.struct(*keys, BLOCK_COLUMN).alias("_place"), F.struct(*aggs).alias("_carried")
    )

"""Range-partitioned storage in sorted parts of bounded size, so an update rewrites only a few."""

import json
import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matchledger.functions.columns import search_sorted

# Session config for the target row count per part. A part is split once it has doubled in size.
PART_ROWS_CONF = "spark.matchledger.partRows"
_DEFAULT_PART_ROWS = 100_000

# Per part: min and max key (``low``, ``high``), row count (``rows``) and if any row is ``marked``.
Statistics = Mapping[str, dict]


def get_part_rows(spark: SparkSession) -> int:
    """Return the target row count for a new part."""
    return int(spark.conf.get(PART_ROWS_CONF, str(_DEFAULT_PART_ROWS)))


@dataclass(frozen=True, eq=False)
class KeyRanges:
    """A table layout in which each part holds one range of a non-null integer ``key``.

    Matches in play at the same time have nearby ids, so a small batch touches only one or two
    parts. A part is marked if ``mark`` is true for any of its rows.
    """

    key: Column
    mark: Column | None = None

    def touched(
        self, parts: Statistics, rows: DataFrame, marked: bool = False
    ) -> set[str]:
        """Return the parts that the keys of ``rows`` map to, plus marked parts if ``marked``."""
        if len(parts) < 2 or not all("low" in stats for stats in parts.values()):
            return set(parts)
        names = _sort_parts_by_range(parts)
        lows = _bounds([parts[name]["low"] for name in names])
        highs = _bounds([~parts[name]["high"] for name in reversed(names)])
        # A key maps to the last part that starts at or before it, but a duplicate key may also be
        # in earlier parts. Bitwise NOT reverses the sort order.
        last = F.greatest(search_sorted(F.col("key"), lows, len(names)) - 1, F.lit(0))
        first = F.least(
            len(names) - search_sorted(F.bitwise_not("key"), highs, len(names)), last
        )
        spans = (
            rows.select(self.key.alias("key"))
            .dropna()
            .select(first, last)
            .distinct()
            .collect()
        )
        affected = {name for first, last in spans for name in names[first : last + 1]}
        return affected | {name for name in names if marked and parts[name]["marked"]}

    def write(
        self,
        rows: DataFrame,
        folder: str,
        parts: Statistics,
        kept: Collection[str],
        most_added: int | None = None,
    ) -> Statistics:
        """Write ``rows`` to replace the ``parts`` not in ``kept``; return the new parts' stats.

        ``most_added`` bounds the added rows. If it shows one part is enough, the sort is skipped.
        """
        spark = rows.sparkSession
        names = _sort_parts_by_range(parts) if kept else []
        num_replaced = sum(
            parts[name].get("rows", math.inf) for name in parts if name not in kept
        )
        target_rows = get_part_rows(spark)
        # Let a single part double before splitting, to avoid repeatedly creating tiny files.
        max_rows = (
            2 * target_rows if 0 < num_replaced < 2 * target_rows else target_rows
        )
        # A new part must not span a retained one, so each range between them gets its own folder.
        splits = [
            parts[name]["low"]
            for previous, name in zip([None, *names], names)
            if name not in kept and (previous is None or previous in kept)
        ][1:]
        stats_expr = F.struct(
            F.min(self.key).alias("low"),
            F.max(self.key).alias("high"),
            F.count("*").alias("rows"),
            F.bool_or(F.lit(False) if self.mark is None else self.mark).alias("marked"),
        )
        if (
            not splits
            and most_added is not None
            and num_replaced + most_added <= max_rows
        ):
            metrics = Observation()
            observed = rows.repartition(1).observe(
                metrics, F.to_json(stats_expr).alias("facts")
            )
            observed.write.parquet(folder)
            stats = json.loads(metrics.get["facts"])
            return {"": stats} if stats["rows"] else {}

        cols = (
            {"stretch": search_sorted(self.key, _bounds(splits), len(splits))}
            if splits
            else {}
        )
        writer = (
            rows.withColumns(cols).orderBy(*cols, self.key).write.partitionBy(*cols)
        )
        writer.option("maxRecordsPerFile", max_rows).parquet(folder)
        name = F.substring_index("_metadata.file_path", "/", -1 - len(cols))
        file_stats = (
            spark.read.schema(rows.schema).parquet(folder).groupBy(name).agg(stats_expr)
        )
        return {file: stats.asDict() for file, stats in file_stats.collect()}


def _sort_parts_by_range(parts: Statistics) -> list[str]:
    return sorted(parts, key=lambda name: (parts[name]["low"], parts[name]["high"]))


def _bounds(keys: list[int]) -> Column:
    """Build an array column from a single literal, regardless of the number of keys."""
    return F.from_json(F.lit(json.dumps(keys)), "array<bigint>")

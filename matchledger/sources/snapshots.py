"""Parquet tables that are committed together atomically as numbered snapshots.

A job cannot overwrite a folder that it is reading, and a table must stay consistent with the
record of processed inputs. So each run writes its tables to its own folder and then publishes one
small index that lists the folders of every table::

    <root>/v000002-1f3a9c0e/<table>/[<column>=<value>/]*.parquet
    <root>/snapshots/000002.json

An interrupted run publishes nothing, so its output is invisible to readers. Published data is
never overwritten or deleted, so earlier snapshots stay readable. A store supports one writer at a
time.

The cost of a small batch does not scale with table size. A table with a numeric key is stored in
parts of bounded size, whose key ranges are in the index, and a batch rewrites only the parts that
it touches. A log table is sorted by its lookup key, so a lookup skips most of the data.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection
from contextlib import ExitStack
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchledger.operators.conform import conform_schema, empty_table
from matchledger.operators.upsert import union_by_name
from matchledger.session import run_concurrently
from matchledger.sources.filesystem import Folder
from matchledger.sources.ranges import KeyRanges, get_part_rows
from matchledger.sources.scratch import (
    materialize,
    materialize_with_metric,
    temporary_folder,
)

log = logging.getLogger(__name__)

# When a log has more than this many folders at one compaction level, they are compacted into one.
# That keeps it quick to open, and each row is rewritten only a logarithmic number of times.
MAX_LOG_FOLDERS = 15
# Up to this many keys are pushed down to a log scan. A larger batch reads the whole key column.
MAX_SEARCHED_KEYS = 2_000

_INDEX_FOLDER = "snapshots"
_RUN_FOLDER = re.compile(r"v(\d+)-[0-9a-f]{8}")


class Partitioning(NamedTuple):
    """Hive-style ``<name>=<value>`` partitioning on simple, non-null, low-cardinality values."""

    name: str
    value: Column

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the names of the partition folders that ``rows`` belong to."""
        return [
            f"{self.name}={value}"
            for (value,) in rows.select(self.value).distinct().collect()
        ]


@dataclass(frozen=True)
class Snapshot:
    """A published version of a store. Snapshot 0 is the initial empty state."""

    store: SnapshotStore
    number: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)
    rows_written: dict[str, int] = field(default_factory=dict)

    def folders(self, table: str) -> dict[str, str]:
        """Map each part of ``table`` to its folder, relative to the store root."""
        return self.tables[table]["folders"] if table in self.tables else {}

    def schema(self, table: str) -> StructType:
        """Return the schema of ``table``; raise ``LookupError`` if it does not exist."""
        if table not in self.tables:
            raise LookupError(
                f"snapshot {self.number} of {self.store.path} has no {table!r}"
            )
        return StructType.fromJson(self.tables[table]["schema"])

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read ``table``, optionally restricted to the given ``partitions``."""
        schema = self.schema(table)
        paths = [
            self.store.folder.uri(folder)
            for part, folder in self.folders(table).items()
            if partitions is None or part in partitions
        ]
        spark = self.store.spark
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(spark, schema)
        )

    def get(self, table: str) -> DataFrame | None:
        """Read ``table``, or return None if it has no data."""
        return self.read(table) if self.folders(table) else None

    def statistics(self, table: str) -> dict[str, dict]:
        """Return the index's statistics for each part of ``table``, such as its ``rows`` count."""
        stats = self.tables.get(table, {}).get("statistics", {})
        return {part: stats.get(part, {}) for part in self.folders(table)}

    def search(self, table: str, rows: DataFrame) -> DataFrame | None:
        """Like :meth:`get`, with best-effort filtering of a large log to the keys in ``rows``."""
        entries = self.get(table)
        key = self.tables.get(table, {}).get("key")
        row_count = sum(
            stats.get("rows", 0) for stats in self.statistics(table).values()
        )
        if key is None or row_count <= get_part_rows(self.store.spark):
            return entries
        keys = [
            value
            for (value,) in rows.select(key).distinct().take(MAX_SEARCHED_KEYS + 1)
        ]
        return (
            entries
            if len(keys) > MAX_SEARCHED_KEYS
            else entries.filter(F.col(key).isin(keys))
        )


class SnapshotStore:
    """Reads and creates the snapshots under one root folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.root

    def snapshot(self, number: int | None = None) -> Snapshot:
        """Load the snapshot with this number, by default the latest."""
        number = self._latest_number() if number is None else number
        if number == 0:
            return Snapshot(self)
        if not self.folder.exists(_index_path(number)):
            raise LookupError(f"{self.path} has no snapshot {number}")
        return Snapshot(
            self, number, **json.loads(self.folder.read_text(_index_path(number)))
        )

    def read(self, table: str, number: int | None = None) -> DataFrame:
        """Read ``table`` from a snapshot, by default the latest."""
        return self.snapshot(number).read(table)

    def draft(self) -> Draft:
        """Begin the next snapshot. Use the draft as a context manager."""
        parent = self.snapshot()
        if parent.number == 0:
            self._require_unused()
        return Draft(parent)

    def save(self, table: str, rows: DataFrame) -> DataFrame:
        """Publish a snapshot that replaces ``table`` with ``rows``, and read the table back."""
        with self.draft() as draft:
            draft.replace(table, rows)
            return draft.publish().read(table)

    def unused_folders(self, keep: int = 1) -> list[str]:
        """List the table folders not referenced by the last ``keep`` snapshots, for cleanup.

        Snapshots share folders, so age alone is not a safe criterion. In-progress runs are skipped.
        """
        if keep < 1:
            raise ValueError("the latest snapshot must be kept")
        latest = self._latest_number()
        referenced = {
            tuple(folder.split("/")[:2])
            for snapshot in map(self.snapshot, range(1, latest + 1)[-keep:])
            for table in snapshot.tables
            for folder in snapshot.folders(table).values()
        }
        runs = filter(None, map(_RUN_FOLDER.fullmatch, self.folder.names("")))
        return sorted(
            self.folder.uri(f"{run[0]}/{table}")
            for run in runs
            if int(run[1]) <= latest
            for table in self.folder.names(run[0])
            if (run[0], table) not in referenced
        )

    def _require_unused(self) -> None:
        """Raise rather than treat a plain table, or a store missing its first index, as empty."""
        non_run_names = [
            name for name in self.folder.names("") if not _RUN_FOLDER.fullmatch(name)
        ]
        indexes = [
            name for name in self.folder.names(_INDEX_FOLDER) if name.endswith(".json")
        ]
        if indexes or set(non_run_names) - {_INDEX_FOLDER}:
            raise FileExistsError(f"{self.path} has content, but no first snapshot")

    def _latest_number(self) -> int:
        """Find the latest number by exponential search; with no gaps, a listing is unnecessary."""
        upper_bound = 1
        while self.folder.exists(_index_path(upper_bound)):
            upper_bound *= 2
        numbers = range(1, upper_bound)
        return bisect_left(
            numbers, True, key=lambda n: not self.folder.exists(_index_path(n))
        )


def _index_path(number: int) -> str:
    return f"{_INDEX_FOLDER}/{number:06d}.json"


class _Change(NamedTuple):
    rows: DataFrame
    kept_folders: dict[str, str]
    layout: Partitioning | KeyRanges | None = None
    key: str | None = None
    most_added: int | None = None


class Draft(ExitStack):
    """Staged changes that turn the snapshot ``parent`` into the next one.

    Unmodified tables carry over. ``facts`` is a small JSON-serializable metadata dictionary that is
    published with the tables; streams store their progress there. Exiting the draft's ``with``
    block releases its scratch data and other resources, whether or not it was published.
    """

    def __init__(self, parent: Snapshot):
        super().__init__()
        self.parent = parent
        self.number = parent.number + 1
        self.facts = dict(parent.facts)
        self._store = parent.store
        self._run = f"v{self.number:06d}-{uuid.uuid4().hex[:8]}"
        self._tables = dict(parent.tables)
        self._rows_written: dict[str, int] = {}
        self._pending: dict[str, _Change | Callable[[], _Change]] = {}
        self._warnings: dict[str, str] = {}

    def hold(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` for reuse while the draft is open."""
        return materialize(rows, self._scratch())

    def hold_and_count(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`hold`, but also return the row count."""
        return materialize_with_metric(rows, F.count("*"), self._scratch())

    def replace(self, table: str, rows: DataFrame) -> None:
        """Stage a full overwrite of ``table`` with ``rows``."""
        self._pending[table] = _Change(rows, {})

    def append(self, table: str, rows: DataFrame, key: str | None = None) -> None:
        """Stage an append of ``rows`` to the log ``table``, with ``key`` as its lookup column."""
        self._pending[table] = _Change(rows, self.parent.folders(table), key=key)

    def append_now(
        self, table: str, rows: DataFrame, key: str | None = None
    ) -> DataFrame:
        """Append to a log immediately and read the new rows back.

        Anything derived from them is consistent with the log, even if tasks are retried.
        """
        self._write(table, _Change(rows, self.parent.folders(table), key=key))
        return self._so_far().read(table, [self._run])

    def replace_ranges(
        self,
        table: str,
        rows: DataFrame,
        ranges: KeyRanges,
        affected_parts: Collection[str],
        most_added: int | None = None,
    ) -> None:
        """Replace ``affected_parts`` with ``rows``; ``most_added`` bounds the net rows added."""
        retained_folders = self._without(table, affected_parts)
        self._pending[table] = _Change(
            rows, retained_folders, ranges, most_added=most_added
        )

    def fold_in(
        self,
        table: str,
        changes: DataFrame,
        ranges: KeyRanges,
        merge_rows: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``changes`` into the affected parts; ``merge_rows`` reduces to one row per key."""

        def build_upsert() -> _Change:
            rows, count = self.hold_and_count(changes)
            affected_parts = (
                ranges.touched(self.parent.statistics(table), rows) if count else set()
            )
            if affected_parts:
                rows = merge_rows(
                    union_by_name(rows, self.parent.read(table, affected_parts))
                )
            return _Change(
                rows, self._without(table, affected_parts), ranges, most_added=count
            )

        self._pending[table] = build_upsert

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        partitioning: Partitioning,
        superseded: Collection[str] = (),
    ) -> None:
        """Overwrite the partitions present in ``rows`` and drop the ``superseded`` partitions."""
        if partitioning.name in rows.columns:
            raise ValueError(f"{partitioning.name!r} is already a column of {table!r}")
        self._pending[table] = _Change(
            rows, self._without(table, superseded), partitioning
        )

    def warn_about(self, table: str, message: str) -> None:
        """On publishing, log a warning of the form "<count> <message>" if ``table`` gains rows."""
        self._warnings[table] = message

    def write(self) -> None:
        """Write the pending changes as concurrent Spark jobs, without publishing them."""
        pending, self._pending = self._pending, {}

        def write_table(table: str) -> None:
            change = pending[table]
            self._write(table, change() if callable(change) else change)

        run_concurrently(self._store.spark, write_table, pending)

    def publish(self) -> Snapshot:
        """Write and publish the snapshot; if it would change nothing, return the parent."""
        self.write()
        if (self._tables, self.facts) == (self.parent.tables, self.parent.facts):
            self._store.folder.remove(self._run)
            return self.parent
        self._gather_long_logs()
        index = {
            "tables": self._tables,
            "facts": self.facts,
            "rows_written": self._rows_written,
        }
        self._store.folder.create_text(_index_path(self.number), json.dumps(index))
        log.info(
            "published %s: %s", self._store.folder.uri(self._run), self._rows_written
        )
        for table, message in self._warnings.items():
            if count := self._rows_written.get(table):
                log.warning(
                    "%d %s; see %s in snapshot %d", count, message, table, self.number
                )
        return self._so_far()

    def _scratch(self) -> str:
        return self.enter_context(temporary_folder(self._store.spark, "held"))

    def _without(self, table: str, parts: Collection[str]) -> dict[str, str]:
        return {
            part: path
            for part, path in self.parent.folders(table).items()
            if part not in parts
        }

    def _so_far(self) -> Snapshot:
        return Snapshot(
            self._store, self.number, self._tables, self.facts, self._rows_written
        )

    def _write(self, table: str, change: _Change) -> None:
        rows, retained_folders, layout, key, most_added = change
        if retained_folders:
            # Older folders will be read with the new schema, so schema changes must be additive.
            conform_schema(rows, self.parent.schema(table))
        folder = f"{self._run}/{table}"
        parent_stats = self.parent.statistics(table)
        if isinstance(layout, KeyRanges):
            path = self._store.folder.uri(folder)
            file_stats = layout.write(
                rows, path, parent_stats, retained_folders, most_added
            )
            part_stats = {
                f"{folder}/{name}": stats for name, stats in file_stats.items()
            }
            parts = {part: part for part in part_stats}
            count = sum(stats["rows"] for stats in part_stats.values())
        elif layout:
            # Rebalancing gives each partition few, well-sized files and splits skewed partitions.
            rebalanced = rows.withColumn(*layout).hint("rebalance", layout.name)
            count, part_stats = self._write_counted(rebalanced, folder, layout.name), {}
            names = self._store.folder.names(folder)
            parts = {
                name: f"{folder}/{name}"
                for name in names
                if name.startswith(f"{layout.name}=")
            }
        else:
            count = self._write_counted(
                rows.sortWithinPartitions(key) if key else rows, folder
            )
            parts = {self._run: folder} if count else {}
            part_stats = dict.fromkeys(parts, {"rows": count, "gathered": 0})
        self._rows_written[table] = count
        self._tables[table] = {
            "schema": rows.schema.toNullable().jsonValue(),
            "key": key,
            "folders": retained_folders | parts,
            "statistics": {part: parent_stats[part] for part in retained_folders}
            | part_stats,
        }

    def _write_counted(self, rows: DataFrame, folder: str, *partition_cols: str) -> int:
        metrics = Observation()
        observed = rows.observe(metrics, F.count("*").alias("rows"))
        observed.write.partitionBy(*partition_cols).parquet(
            self._store.folder.uri(folder)
        )
        return metrics.get["rows"]

    def _gather_long_logs(self) -> None:
        for table, entry in self._tables.items():
            part_stats, levels = entry.get("statistics", {}), defaultdict(list)
            for part, stats in part_stats.items():
                if "gathered" in stats:
                    levels[stats["gathered"]].append(part)
            full_levels = [
                level for level, parts in levels.items() if len(parts) > MAX_LOG_FOLDERS
            ]
            if not full_levels:
                continue
            parts, folder = levels[min(full_levels)], f"{self._run}/{table}.gathered"
            rows = self._so_far().read(table, parts)
            rows = rows.orderBy(entry["key"]) if entry["key"] else rows
            rows.write.parquet(self._store.folder.uri(folder))
            row_count = sum(part_stats[part]["rows"] for part in parts)
            new_stats = {"rows": row_count, "gathered": min(full_levels) + 1}
            retained = [part for part in entry["folders"] if part not in parts]
            self._tables[table] = entry | {
                "folders": {part: entry["folders"][part] for part in retained}
                | {folder: folder},
                "statistics": {part: part_stats[part] for part in retained}
                | {folder: new_stats},
            }

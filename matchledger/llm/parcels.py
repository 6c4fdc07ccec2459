"""Compact shuffle of one or two hashes per word of a corpus, at a few bytes each.

With one row per hash, the shuffle would be several times the size of the source text. Instead,
each task sorts and pre-aggregates its keys and sends each shard one binary payload (the ``parcel``
column) holding that shard's delta-encoded keys and any associated integer columns.

With very many shards, a payload would hold only a key or two. Tasks therefore emit at most
``FAN_OUT`` payloads, each covering a range of shards, and relay stages merge these payloads and
repartition them into narrower ranges.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from matchledger.llm.arrays import find_runs
from matchledger.llm.tasks import grouped

PAYLOAD_SCHEMA = "shard bigint, parcel binary"
FAN_OUT = 512


@dataclass(frozen=True)
class ShardRouter:
    """Routes keys with ``columns`` columns to ``shards`` shards, ``span`` shards per payload."""

    shards: int
    columns: int
    span: int

    @classmethod
    def to(cls, shards: int, columns: int) -> ShardRouter:
        """Create a router with the fewest relay stages."""
        span = 1
        while span * FAN_OUT < shards:
            span *= FAN_OUT
        return cls(shards, columns, span)

    def deal(
        self, shards: np.ndarray, keys: np.ndarray, columns: Iterable[np.ndarray]
    ) -> pa.Table:
        """Partition keys by destination shard into ``PAYLOAD_SCHEMA`` rows (map side)."""
        columns = list(columns)
        if self.span > 1:
            columns, shards = [*columns, shards.astype(np.int64)], shards // self.span
        order = np.argsort(shards, kind="stable")
        starts, lengths = find_runs(shards[order])
        groups = (
            order[start : start + length] for start, length in zip(starts, lengths)
        )
        payloads = [
            pack(keys[idx], [column[idx] for column in columns]) for idx in groups
        ]
        shard_ids = shards[order[starts]].astype(np.int64)
        return pa.table({"shard": shard_ids, "parcel": pa.array(payloads, pa.binary())})

    def deliver(self, rows: DataFrame) -> GroupedData:
        """Shuffle payload rows through any relay stages and group them by final ``shard``."""
        if self.span == 1:
            return grouped(rows, self.shards, "shard")
        next_router = replace(self, span=self.span // FAN_OUT)

        def repartition_payloads(payloads: pa.Table) -> pa.Table:
            keys, (*columns, shards) = _merge_payloads(
                payloads, next_router.columns + 1
            )
            return next_router.deal(shards, keys, columns)

        salted = rows.withColumn(
            "relay", F.pmod(F.xxhash64("parcel"), F.lit(self.span))
        )
        relay_groups = grouped(salted, self.shards, "shard", "relay")
        return next_router.deliver(
            relay_groups.applyInArrow(repartition_payloads, PAYLOAD_SCHEMA)
        )

    def gather(self, payloads: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Merge a shard's payloads into ascending keys and their columns (reduce side)."""
        return _merge_payloads(payloads, self.columns)


def hash_to_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map each 64-bit hash to one of ``shards`` equal ranges."""
    return ((hashes >> 32) * shards >> 32).astype(np.min_scalar_type(shards))


def pack(keys: np.ndarray, columns: Iterable[np.ndarray] = ()) -> bytes:
    """Encode unsigned keys and their columns as a payload. Ascending keys compress best."""
    deltas = np.diff(keys, prepend=np.uint64(0)).view(np.int64)
    table = np.array([deltas, *columns], "<i8")
    stream = zstandard.ZstdCompressor(level=1).compressobj(table.nbytes)
    parts = [bytes([len(table)])]
    # Bytes of equal significance are similar, so compress each byte plane as its own block.
    for column in table.view(np.uint8).reshape(len(table), len(keys), 8):
        for plane in column.T:
            parts.append(stream.compress(plane.tobytes()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def unpack(parcel: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode a payload into its keys and a matrix with one row per column."""
    planes = np.frombuffer(zstandard.decompress(parcel[1:]), np.uint8)
    planes = planes.reshape(parcel[0], 8, len(planes) // (8 * parcel[0]))
    table = np.stack(list(planes.swapaxes(0, 1)), axis=-1).view("<i8")[:, :, 0]
    return np.cumsum(table[0].view(np.uint64)), table[1:]


def _merge_payloads(payloads: pa.Table, columns: int) -> tuple[np.ndarray, np.ndarray]:
    # Payloads arrive in any order; sort them so that a retried task emits identical output.
    sorted_payloads = sorted(payloads["parcel"].to_pylist())
    empty = np.empty(0, np.uint64), np.empty((columns, 0), np.int64)
    keys, values = zip(empty, *map(unpack, sorted_payloads))
    keys = np.concatenate(keys)
    values = np.hstack(values)
    order = np.argsort(keys)
    return keys[order], values.take(order, axis=1)

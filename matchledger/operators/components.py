"""Connected components of a graph of any size and diameter.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which shorten every path geometrically. Between rounds, each task
contracts its own partition of the graph, like a map-side combiner in an aggregation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.operators.joins import lookup_join
from matchledger.sources.scratch import (
    materialize,
    materialize_with_metric,
    temporary_folder,
)

# A task contracts about this many edges at a time, which bounds its memory use.
_LINKS_AT_ONCE = 2_000_000


def connected_components(
    edges: DataFrame, source: str, target: str, output_dir: str | None = None
) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` with its component's minimum as ``root``.

    The result is materialized under ``output_dir``, or in the shared folder by default.
    """
    endpoints = [F.col(name).cast("bigint") for name in (source, target)]
    graph = edges.dropna(subset=[source, target]).select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    with temporary_folder(edges.sparkSession, "components") as scratch:
        graph, edge_count = materialize_with_metric(graph, F.count("*"), scratch)
        while True:
            # Larger partitions contract more edges, so coalesce up to the per-task limit.
            coalesced = graph.coalesce(edge_count // _LINKS_AT_ONCE + 1)
            contracted = coalesced.mapInArrow(
                _contract_partition, "node bigint, root bigint"
            )
            graph, edge_count = materialize_with_metric(
                contracted, F.count("*"), scratch
            )
            # Every root has a self-loop, so a single root per node implies convergence.
            root_bounds = F.min("root").alias("root"), F.max("root").alias("other")
            nodes = graph.groupBy("node").agg(*root_bounds)
            if nodes.filter(F.col("root") != F.col("other")).isEmpty():
                return materialize(nodes.drop("other"), output_dir)
            graph = _small_star(_large_star(graph)).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("root")).alias("least")
    )
    return lookup_join(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    bidirectional = edges.union(edges.select("root", "node"))
    larger_neighbours = _with_min_neighbour(bidirectional).filter(
        F.col("root") >= F.col("node")
    )
    return larger_neighbours.select("root", "least").toDF("node", "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    endpoints = F.explode(F.array("node", "root"))
    return _with_min_neighbour(edges).select(endpoints, "least").toDF("node", "root")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        edge_count += batch.num_rows
        if edge_count >= _LINKS_AT_ONCE:
            yield _contract_edges(np.hstack(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _contract_edges(np.hstack(buffer))


def _contract_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Map each node to the smallest node reachable from it using only these edges."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return pa.record_batch([nodes, nodes[roots]], names=["node", "root"])

"""Distributed connected components for graphs that do not fit on one machine."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.joins import lookup_join
from tillwatch.sources.workspace import checkpoint_rows

# Edges always point from the larger node id to the smaller one.
_EDGE_SCHEMA = "node bigint, root bigint"
# Arrow batches a task loads at a time for path compression: two million edges at Spark's default batch size.
_BATCHES_IN_MEMORY = 200


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest id in its component. Roots have no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and each iteration halves long paths. Before each iteration, tasks
    run union-find on their own partition's edges, much like a partial aggregation.
    """
    endpoints = [F.col(name).cast("bigint") for name in edges.columns]
    directed_edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    while True:
        # Sort so that a task retried after executor loss produces the same edges.
        sorted_edges = directed_edges.distinct().sortWithinPartitions("root", "node")
        directed_edges = checkpoint_rows(
            sorted_edges.mapInArrow(_compress_paths, _EDGE_SCHEMA).distinct()
        )
        if _is_star_forest(directed_edges):
            return directed_edges
        directed_edges = _small_star(_large_star(directed_edges))


def union_edges(parent: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge edges (a 2 x N index array) into a union-find array mapping each index to the smallest connected one."""
    edges = parent[edges]
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    return parent


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup_join(
        edges, _get_min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return lookup_join(edges, _get_min_neighbours(edges), ["node"]).select(
        source.alias("node"), F.col("lowest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_node", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_node").alias("is_node"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_node") == 1) & (F.col("links") > 1)).isEmpty()


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Point each node directly at the smallest node reachable within a size-limited chunk of edges."""
    while chunk := list(islice(batches, _BATCHES_IN_MEMORY)):
        edges = pa.Table.from_batches(chunk)
        ids, endpoints = np.unique(
            [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
        )
        parent = union_edges(np.arange(len(ids)), endpoints.reshape(2, -1))
        is_non_root = ids[parent] != ids
        yield pa.record_batch(
            {"node": ids[is_non_root], "root": ids[parent][is_non_root]}
        )

"""Connected components of a graph stored as an edge list DataFrame."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from scoretape.session import ScratchSpace


def connected_components(
    graph_df: DataFrame, scratch: ScratchSpace, edges_per_batch: int = 500_000
) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component``, the smallest node reachable from it.

    Each iteration first contracts batches of ``edges_per_batch`` edges into star graphs within each task. Every node
    then takes the minimum of itself and its neighbours as its parent. Edges to a parent are redirected to the
    grandparent, and all other edges to the parents of their endpoints, until only stars remain. Path lengths halve
    in each iteration and the edge count never grows. The edges of a high-degree node are pre-aggregated or split by
    a skew join, never collected in one task.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_buffer = np.empty((0, 2), np.int64)
        for batch in batches:
            edge_buffer = np.concatenate(
                [edge_buffer, np.column_stack([batch["high"], batch["low"]])]
            )
            while len(edge_buffer) > edges_per_batch:
                yield _to_star_edges(edge_buffer[:edges_per_batch])
                edge_buffer = edge_buffer[edges_per_batch:]
        yield _to_star_edges(edge_buffer)

    edges_df = _orient_edges(graph_df, *map(col, graph_df.columns))
    node = col("node")
    neighbour = col("neighbour")
    while True:
        edges_df, metrics = scratch.store_and_measure(edges_df, {"links": count("*")})
        if not metrics["links"]:
            return edges_df.toDF("node", "component")
        num_partitions = math.ceil(metrics["links"] / edges_per_batch)
        edges_df = scratch.store(
            edges_df.coalesce(num_partitions).mapInArrow(
                contract_partition, "high long, low long"
            )
        )
        symmetric_df = edges_df.toDF("node", "neighbour").union(
            edges_df.select("low", "high")
        )
        nodes_df = symmetric_df.groupBy("node").agg(
            least(node, F.min(neighbour)).alias("parent"), count("*").alias("n")
        )
        unconverged_count = count_if((col("parent") < node) & (col("n") > 1))
        parents_df, metrics = scratch.store_and_measure(
            nodes_df, {"off_star": unconverged_count}, ["node", "parent"]
        )
        if not metrics["off_star"]:
            return parents_df.toDF("node", "component")
        joined_df = edges_df.join(parents_df.toDF("high", "high_parent"), "high").join(
            parents_df.toDF("low", "low_parent"), "low"
        )
        new_high = when(col("low") == col("high_parent"), col("high")).otherwise(
            col("high_parent")
        )
        edges_df = _orient_edges(joined_df, new_high, col("low_parent")).distinct()


def _orient_edges(edges_df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = [greatest(src, dst).alias("high"), least(src, dst).alias("low")]
    return edges_df.filter(src != dst).select(*endpoints)


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, the smallest node reachable through ``edges``."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"high": nodes[is_leaf], "low": nodes[roots][is_leaf]})

"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.groups import join_totals
from pricetrail.session import make_iteration_materialiser


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``other``) edges, return each ``node`` with the smallest node of its component as ``root``.

    Roots have no row of their own. Long chains shrink geometrically with each iteration, the edge count
    never grows, and no step builds a node's adjacency list.
    """
    edges = _orient_edges(edges, "node", "other")
    materialise = make_iteration_materialiser("edges")
    while True:
        sorted_edges = edges.distinct().sortWithinPartitions("other")
        edges = materialise(sorted_edges.mapInArrow(_contract_batches, edges.schema))
        if _is_star_forest(edges):
            return edges.withColumnRenamed("other", "root")
        edges = _small_star(materialise(_large_star(edges)))


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch's local components into stars to reduce the number of global iterations."""
    for batch in batches:
        nodes, endpoints = np.unique(
            [column.to_numpy() for column in batch.columns], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(nodes.size)
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        is_leaf = nodes != nodes[root]
        yield pa.record_batch([nodes[is_leaf], nodes[root][is_leaf]], batch.schema)


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Orient each edge from its larger endpoint (``node``) to its smaller one (``other``), dropping self-loops."""
    endpoints = [
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("other"),
    ]
    return edges.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints)


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "other")
    return join_totals(edges, min_neighbours, ["other"], "left").select(
        "node", F.coalesce("lowest", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    joined = join_totals(edges, _find_min_neighbours(edges), ["node"])
    return joined.select(source_node.alias("node"), F.col("lowest").alias("other"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "other")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("edges") > 1)).isEmpty()

"""Connected components of a graph with numeric node IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from floodgauge.operators.groups import with_group_totals
from floodgauge.operators.projection import explode_cases
from floodgauge.sources.scratch import materialize, working_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node ID in its component.

    ``edges`` has two columns of node IDs. Roots and isolated nodes are omitted from the result.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). Even a long chain needs only a logarithmic number of
    iterations, and no step collects a node's full adjacency list in one task.
    """
    src, dst = edges.columns
    graph = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    with working_folder(edges.sparkSession) as scratch_dir:
        graph = materialize(
            graph.filter(col("node") != col("root")).distinct(), scratch_dir
        )
        while not _is_star_forest(graph):
            graph = materialize(_small_star(_large_star(graph)), scratch_dir)
        return materialize(graph)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = [(col("node"), True), (col("root"), False)]
    return (
        edges.select(explode_cases(("end", "links_down"), endpoints))
        .groupBy("end")
        .agg((F.max("links_down") & (count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(edges, ["node"], F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    node, root = col("node"), col("root")
    symmetric_edges = edges.select(
        explode_cases(("node", "root"), [(node, root), (root, node)])
    )
    return (
        _with_min_neighbour(symmetric_edges)
        .filter(root > node)
        .select(root.alias("node"), least("lowest", node).alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    src = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        _with_min_neighbour(edges)
        .select(src.alias("node"), col("lowest").alias("root"))
        .distinct()
    )

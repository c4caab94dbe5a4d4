"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from starbuild.operators.skew import skew_join
from starbuild.workspace import IterationState


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node, where root is its component's smallest node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which roughly halve a path's length each time. Each step is a min
    aggregation and a join, so no task ever holds a node's whole neighbourhood.
    """
    endpoint_columns = edges.columns
    directed_edges = edges.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("root"),
    )
    iteration_state = IterationState(edges.sparkSession)
    directed_edges = iteration_state.replace(
        directed_edges.filter(col("node") != col("root")).distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = iteration_state.replace(
            _small_star(iteration_state.replace(_large_star(directed_edges)))
        )
    return directed_edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    sources = edges.select("node", lit(True).alias("points"))
    endpoints = sources.union(edges.select("root", lit(False)))
    violation_flags = endpoints.groupBy("node").agg(
        (bool_or("points") & (count("*") > 1)).alias("tangled")
    )
    return violation_flags.filter("tangled").isEmpty()


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )
    return skew_join(edges, min_neighbours, [join_key], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = _with_min_neighbour(edges, "root")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = _with_min_neighbour(edges, "node")
    return joined.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()

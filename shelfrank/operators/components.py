"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.partitioning import hide_partitioning
from shelfrank.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., SoCC 2014). Each iteration roughly
    halves path lengths, never adds edges, and is materialized to truncate the lineage.
    """
    endpoint_cols = edges.columns
    current_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    current_edges = materialize(
        current_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    smallest = F.least(F.min("root"), "node").alias("smallest")
    return edges.join(hide_partitioning(edges.groupBy("node").agg(smallest)), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_smallest_neighbour(_add_reverse_edges(edges)).filter(
        F.col("root") > F.col("node")
    )
    return larger_neighbours.select("root", "smallest").toDF("node", "root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        _with_smallest_neighbour(edges)
        .select(source_node, "smallest")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    is_unconverged = (F.count("*") > 1) & (F.min("root") < F.col("node"))
    nodes = (
        _add_reverse_edges(edges)
        .groupBy("node")
        .agg(is_unconverged.alias("is_unsettled"))
    )
    return nodes.filter("is_unsettled").isEmpty()

"""Clustering of similar items that share a bucket, without enumerating all pairs.

Within a task, a graph traversal compares each item only with unvisited items, so a cluster of n
near duplicates takes about n comparisons and produces n - 1 edges.

A hot bucket, one too large for a single task, is split into slices, and its few most representative
items are replicated to every slice as anchors. Items connected to the dominant anchor need no
comparison with each other. Only the remaining, unresolved items are then compared with every slice.
The components therefore match an all-pairs comparison exactly, however the bucket is split.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.vectors import align_batches_by_key
from shelfrank.llm.columnar import iter_run_slices
from shelfrank.operators.components import find_connected_components
from shelfrank.operators.groups import top_per_group
from shelfrank.partitioning import hide_partitioning, default_task_count
from shelfrank.settings import Limit
from shelfrank.sources.scratch import materialize

# Built from a cell's contents. Given an item's index and other indices, returns a mask of matches.
SimilarityPredicate = Callable[[int, np.ndarray], np.ndarray]
PredicateFactory = Callable[[pa.Array], SimilarityPredicate]

# Size limit of a cell, a group of items that are compared with each other in memory.
MAX_CELL_ITEMS = Limit("spark.shelfrank.maxCellItems", 512)
# An item counts as one extra item per multiple of this size, which also bounds a cell's memory.
ITEM_SIZE = 1_000
ANCHORS = 4


def cluster_similar_items(
    items: DataFrame, predicate_factory: PredicateFactory
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `items` is a materialized table with one row per `node`: its `buckets`, its `content`, the
    content's `size` in elements, and `oddness`, which is lowest for the most representative items.
    Two items are connected if they share a bucket and satisfy the predicate from `predicate_factory`.
    """
    members = items.withColumn("bucket", F.explode("buckets")).drop("buckets")
    n_slices = _slices_needed(items.sparkSession)
    hot_buckets = materialize(
        members.groupBy("bucket").agg(n_slices).filter(F.col("n_slices") > 1)
    )
    if hot_buckets.isEmpty():
        return find_connected_components(
            _link_within_cells(_with_cell_key(members), predicate_factory).select(
                "node", "root"
            )
        )

    hot_members = materialize(members.join(hot_buckets, "bucket"))
    anchors = top_per_group(hot_members, ["bucket"], ["oddness", "node"], ANCHORS)
    cells = _with_cell_key(
        members.join(hot_buckets, "bucket", "left"), _assign_slice("n_slices")
    )
    edges = materialize(
        _link_within_cells(
            cells.union(_with_cell_key(anchors, _explode_slices("n_slices"))),
            predicate_factory,
        )
    )
    unresolved = materialize(
        hot_members.join(
            _find_dominant_components(edges, hot_buckets),
            ["bucket", "node"],
            "left_anti",
        )
    )
    if not unresolved.isEmpty():
        edges = edges.union(
            _link_within_cells(
                _build_unresolved_cells(unresolved, hot_members, n_slices),
                predicate_factory,
            )
        )
    return find_connected_components(edges.select("node", "root"))


def count_similar(items: DataFrame, predicate_factory: PredicateFactory) -> DataFrame:
    """Return `n_similar` for each `node`: the total `weight` of the other items similar to it.

    `items` is as in `cluster_similar_items`, and the last of an item's `buckets` is its home bucket.
    A pair is counted in a bucket that is home to either item. All such pairs are compared, in cells
    of bounded size, so runtime is quadratic in bucket size. Cells emit only a partial sum per item.
    """

    def count_in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_by_key(batches, "cell"):
            nodes, weights, is_home, is_query = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("node", "weight", "at_home", "asks")
            )
            totals = np.zeros(len(batch), np.int64)
            for cell in iter_run_slices(batch["cell"].to_numpy()):
                is_similar = predicate_factory(batch["content"][cell])
                start = cell.start
                candidates = start + np.flatnonzero(~is_query[cell])
                for i in start + np.flatnonzero(is_query[cell]):
                    others = candidates[
                        (nodes[candidates] != nodes[i])
                        & (is_home[candidates] | is_home[i])
                    ]
                    totals[i] = weights[others] @ is_similar(i - start, others - start)
            yield pa.record_batch({"node": nodes[is_query], "total": totals[is_query]})

    spark = items.sparkSession
    members = items.withColumn("bucket", F.explode("buckets"))
    slice_counts = hide_partitioning(
        members.groupBy("bucket").agg(_slices_needed(spark))
    )
    own_slice = _assign_slice("n_slices")
    query_cell = F.xxhash64("bucket", own_slice, "other")
    candidate_cell = F.xxhash64("bucket", "other", own_slice)
    cells = (
        members.join(slice_counts, "bucket")
        .withColumn("at_home", F.col("bucket") == F.element_at("buckets", -1))
        .withColumn("asks", F.explode(F.lit([True, False])))
        .withColumn("other", _explode_slices("n_slices"))
        .withColumn("cell", F.when(F.col("asks"), query_cell).otherwise(candidate_cell))
        .select("cell", "node", "weight", "at_home", "asks", "content")
    )
    sorted_cells = cells.repartition(
        default_task_count(spark), "cell"
    ).sortWithinPartitions("cell")
    totals = sorted_cells.mapInArrow(count_in_cells, "node long, total long")
    return totals.groupBy("node").agg(F.sum("total").alias("n_similar"))


def _slices_needed(spark: SparkSession) -> Column:
    """Return an aggregate expression that computes `n_slices` from a bucket's members."""
    load = F.sum(1 + F.floor(F.col("size") / ITEM_SIZE)) / MAX_CELL_ITEMS.of(spark)
    return F.ceil(F.least(load, F.count("*") / (2 * ANCHORS))).alias("n_slices")


def _find_dominant_components(edges: DataFrame, hot_buckets: DataFrame) -> DataFrame:
    """Return the most frequent root in each hot bucket, along with the nodes connected to it."""
    edges = edges.join(hot_buckets, "bucket", "left_semi")
    root_counts = edges.groupBy("bucket", "root").count()
    dominant_roots = root_counts.groupBy("bucket").agg(
        F.max(F.struct("count", "root")).root.alias("root")
    )
    endpoints = F.explode(F.array("node", "root")).alias("node")
    return (
        edges.join(dominant_roots, ["bucket", "root"])
        .select("bucket", endpoints)
        .distinct()
    )


def _build_unresolved_cells(
    unresolved: DataFrame, hot_members: DataFrame, n_slices: Column
) -> DataFrame:
    """Build cells that pair every slice of unresolved items with every slice of their bucket."""
    slice_counts = unresolved.groupBy("bucket").agg(n_slices.alias("n_rows"))
    unresolved, hot_members = (
        df.join(slice_counts, "bucket") for df in (unresolved, hot_members)
    )
    unresolved_cells = _with_cell_key(
        unresolved, _assign_slice("n_rows"), _explode_slices("n_slices")
    )
    member_cells = _with_cell_key(
        hot_members, _explode_slices("n_rows"), _assign_slice("n_slices")
    )
    return unresolved_cells.union(member_cells)


def _assign_slice(count: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), F.col(count))


def _explode_slices(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _with_cell_key(members: DataFrame, *slices: Column) -> DataFrame:
    """Key each member by `cell`, a hash of its bucket and the given slice numbers."""
    columns = ["bucket", "node", "oddness", "content"]
    slice_names = [f"slice_{i}" for i in range(len(slices))]
    with_slices = members.select(
        *columns, *(expr.alias(name) for expr, name in zip(slices, slice_names))
    )
    return with_slices.select(
        F.xxhash64("bucket", *slice_names).alias("cell"), *columns
    )


def _link_within_cells(
    cells: DataFrame, predicate_factory: PredicateFactory
) -> DataFrame:
    """Link each item to the lowest-`oddness` item of its connected component within the cell."""

    def link_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_by_key(batches, "cell"):
            contents = batch["content"]
            nodes = batch["node"].to_numpy()
            roots = nodes.copy()
            for cell in iter_run_slices(batch["cell"].to_numpy()):
                if (n_items := cell.stop - cell.start) > 1:
                    roots[cell] = nodes[cell][
                        find_component_roots(n_items, predicate_factory(contents[cell]))
                    ]
            edges = pa.record_batch(
                {"bucket": batch["bucket"], "node": nodes, "root": roots}
            )
            yield edges.filter(nodes != roots)

    partitioned = cells.repartition(default_task_count(cells.sparkSession), "cell")
    partitioned = partitioned.sortWithinPartitions("cell", "oddness", "node")
    return partitioned.mapInArrow(link_cells, "bucket long, node long, root long")


def find_component_roots(n_items: int, is_similar: SimilarityPredicate) -> np.ndarray:
    """Return, for each item, the index of the first item in its connected component."""
    roots = np.arange(n_items)
    unvisited = np.arange(n_items)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_match = is_similar(frontier.pop(), unvisited)
            neighbours = unvisited[is_match]
            unvisited = unvisited[~is_match]
            roots[neighbours] = root
            frontier.extend(neighbours)
    return roots

"""Exact counts of common customers per product pair, robust to skewed customer activity.

Regular customers are counted with a sparse matrix product over bounded tiles. Tasks pre-aggregate
their tiles before the shuffle, so row counts scale with distinct product pairs, not customers.

A heavy customer, such as a shared account, would pair nearly every product with every other, so
their pairs are not enumerated. Instead, each product's few heavy customers are collected into an
array, and the arrays are intersected only for pairs that can affect the result.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.concurrency import run_concurrently
from shelfrank.functions.overlaps import count_overlaps, encode_pairs
from shelfrank.operators.groups import find_hot_groups, union_all
from shelfrank.operators.indexing import index_ids
from shelfrank.partitioning import default_task_count
from shelfrank.schemas import CUSTOMER, INT, LONG, PRODUCT, schema
from shelfrank.settings import MAX_BASKET_PRODUCTS, MAX_BROADCAST_PAIRS
from shelfrank.sources.scratch import materialize

# Maps each overlap count to the columns on which two interactions must match.
OVERLAP_KEYS = {
    "n_both": [CUSTOMER],
    "n_same_day": [CUSTOMER, "review_date"],
    "n_identical": [CUSTOMER, "review_date", "rating"],
}
ITEM_COLUMNS = ["item_a", "item_b"]
# A customer is heavy if their products may fill this many chunks (a chunk is one side of a tile).
HEAVY_CUSTOMER_CHUNKS = 10

# Maps heavy customers' interactions, with each product's `item_idx` and `n_interactions`, to pairs
# (`ITEM_COLUMNS`, smaller index first) that may matter even with no regular customer in common.
CandidateGenerator = Callable[[DataFrame], DataFrame]


def count_product_overlaps(
    interactions: DataFrame,
    count_cols: Sequence[str],
    generate_candidates: CandidateGenerator,
) -> DataFrame:
    """Compute overlap counts for product pairs in the materialized `interactions`.

    `count_cols` names counts from `OVERLAP_KEYS`, least restrictive first. A pair is returned if a
    regular customer contributes to it or `generate_candidates` yields it. `n_a` and `n_b` are the
    interaction counts of `product_a` and `product_b`, which are in no particular order.
    """
    index, regular_df, heavy_df = _index_and_split_interactions(
        interactions, OVERLAP_KEYS[count_cols[-1]]
    )
    partial_counts = count_basket_pairs(regular_df, OVERLAP_KEYS[count_cols[0]])
    if heavy_df is None:
        return _with_product_ids(
            _sum_partial_counts([partial_counts], count_cols), index, count_cols
        )
    overlaps = _sum_partial_counts(
        [partial_counts, generate_candidates(heavy_df).select(ITEM_COLUMNS)], count_cols
    )
    return _with_product_ids(
        _add_heavy_customer_counts(overlaps, heavy_df, count_cols), index, count_cols
    )


def count_same_day_overlaps(interactions: DataFrame) -> DataFrame:
    """Compute all overlap counts for product pairs that a customer reviewed on the same day.

    These pairs are found first from the small daily baskets, and further counting is limited to
    them. The output has the same format as `count_product_overlaps`.
    """
    index, regular_df, heavy_df = _index_and_split_interactions(
        interactions, OVERLAP_KEYS["n_identical"]
    )
    all_df = regular_df if heavy_df is None else regular_df.unionByName(heavy_df)
    same_day_counts = count_basket_pairs(all_df, OVERLAP_KEYS["n_same_day"])
    same_day_pairs = materialize(
        _sum_partial_counts([same_day_counts], ["n_same_day", "n_identical"])
    )
    any_day_counts = count_basket_pairs(
        regular_df, OVERLAP_KEYS["n_both"], same_day_pairs
    ).select(*ITEM_COLUMNS, "n_both")
    overlaps = _sum_partial_counts(
        [same_day_pairs, any_day_counts], list(OVERLAP_KEYS)
    ).dropna(subset="n_same_day")
    if heavy_df is not None:
        overlaps = _add_heavy_customer_counts(overlaps, heavy_df, ["n_both"])
    return _with_product_ids(overlaps, index, list(OVERLAP_KEYS))


def count_basket_pairs(
    indexed: DataFrame, basket_keys: list[str], target_pairs: DataFrame | None = None
) -> DataFrame:
    """Return per-task partial overlap counts for item pairs whose rows match on `basket_keys`.

    If the materialized `target_pairs` are small enough to broadcast, tasks skip all other pairs.
    """
    spark = indexed.sparkSession
    tiles = _build_tiles(indexed, basket_keys).repartition(default_task_count(spark))
    output_schema = schema(
        **dict.fromkeys(ITEM_COLUMNS, INT), **dict.fromkeys(OVERLAP_KEYS, LONG)
    )
    if target_pairs is None or target_pairs.count() > MAX_BROADCAST_PAIRS.of(spark):
        return tiles.mapInArrow(count_overlaps, output_schema)
    item_arrays = (
        column.to_numpy()
        for column in target_pairs.select(ITEM_COLUMNS).toArrow().columns
    )
    broadcast_pairs = spark.sparkContext.broadcast(np.sort(encode_pairs(*item_arrays)))
    return tiles.mapInArrow(
        lambda batches: count_overlaps(batches, broadcast_pairs.value), output_schema
    )


def _index_and_split_interactions(
    interactions: DataFrame, columns: list[str]
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Return the product index and the indexed rows of regular and heavy customers (if any)."""
    spark = interactions.sparkSession
    index, heavy_customers = run_concurrently(
        spark,
        lambda: index_ids(interactions, PRODUCT),
        lambda: find_hot_groups(
            interactions,
            CUSTOMER,
            HEAVY_CUSTOMER_CHUNKS * MAX_BASKET_PRODUCTS.of(spark),
        ),
    )
    indexed = interactions.select(PRODUCT, *columns).join(index, PRODUCT)
    if heavy_customers is None:
        return index, indexed, None
    regular_df, heavy_df = heavy_customers.split(indexed)
    return index, regular_df, materialize(heavy_df)


def _sum_partial_counts(
    partial_counts: list[DataFrame], count_cols: Sequence[str]
) -> DataFrame:
    return (
        union_all(partial_counts)
        .groupBy(ITEM_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def _with_product_ids(
    overlaps: DataFrame, index: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    for side in "ab":
        lookup = index.toDF(f"product_{side}", f"item_{side}", f"n_{side}")
        overlaps = overlaps.join(lookup, f"item_{side}")
    return overlaps.select("product_a", "product_b", *count_cols, "n_a", "n_b")


def _build_tiles(indexed: DataFrame, basket_keys: list[str]) -> DataFrame:
    """Split each basket into chunks of bounded size and pair the chunks into tiles.

    Nearly every basket fits in one chunk and one tile. A large basket's tiles spread across tasks.
    """
    spark = indexed.sparkSession
    entry = F.struct(
        F.col("item_idx").alias("item"),
        (
            F.unix_date("review_date") if "review_date" in indexed.columns else F.lit(0)
        ).alias("day"),
        (F.col("rating") if "rating" in indexed.columns else F.lit(0)).alias("rating"),
    )
    n_chunks = F.ceil(F.col("size") / MAX_BASKET_PRODUCTS.of(spark))
    chunk_id = F.pmod(F.xxhash64("item_idx"), n_chunks)
    chunks = materialize(
        indexed.repartition(default_task_count(spark), *basket_keys)
        .withColumn("size", F.count("*").over(Window.partitionBy(basket_keys)))
        .filter(F.col("size") > 1)
        .groupBy(*basket_keys, chunk_id.alias("piece"), (n_chunks > 1).alias("is_cut"))
        .agg(F.collect_list(entry).alias("left"))
    )
    split_chunks = chunks.filter("is_cut")
    right_chunks = split_chunks.withColumnsRenamed(
        {"piece": "partner", "left": "right"}
    )
    off_diagonal_tiles = (
        split_chunks.filter(F.col("piece") > 0)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("piece") - 1)))
        .join(right_chunks, [*basket_keys, "partner"])
    )
    diagonal_tiles = chunks.select("left", F.array().alias("right"))
    return diagonal_tiles.union(off_diagonal_tiles.select("left", "right"))


def _add_heavy_customer_counts(
    pairs: DataFrame, heavy_df: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Add heavy customers to the pair counts. Each appears at most once per product array."""
    # Dates and ratings contain no commas, so the concatenated keys are unambiguous.
    key_arrays = [
        F.collect_list(F.concat_ws(",", *OVERLAP_KEYS[name])).alias(name)
        for name in count_cols
    ]
    heavy_keys = materialize(
        heavy_df.groupBy("item_idx").agg(F.struct(key_arrays).alias("heavy"))
    )
    for side in "ab":
        pairs = pairs.join(
            heavy_keys.toDF(f"item_{side}", f"heavy_{side}"), f"item_{side}", "left"
        )

    def total_count(name: str) -> Column:
        common_keys = F.array_intersect(F.col("heavy_a")[name], F.col("heavy_b")[name])
        return F.zeroifnull(name) + F.zeroifnull(F.array_size(common_keys))

    return pairs.withColumns({name: total_count(name) for name in count_cols})

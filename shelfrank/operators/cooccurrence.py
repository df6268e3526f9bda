"""Product co-occurrence: overlap counts, nearest neighbours and item-based recommendations."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.measures import SIMILARITY_DECIMALS
from shelfrank.operators.baskets import (
    OVERLAP_KEYS,
    ITEM_COLUMNS,
    count_product_overlaps,
    count_same_day_overlaps,
)
from shelfrank.operators.groups import Groups, apply_per_key, top_per_group, union_all
from shelfrank.operators.lists import build_top_k_lists
from shelfrank.partitioning import default_task_count
from shelfrank.schemas import CUSTOMER, PAIR, PRODUCT
from shelfrank.settings import LIST_LENGTH
from shelfrank.sources.scratch import materialize


def find_same_day_pairs(interactions: DataFrame) -> DataFrame:
    """Return overlaps for product pairs a customer reviewed on the same day, smaller id first."""
    overlaps = count_same_day_overlaps(interactions)
    pair_cols = ("product_a", "product_b")
    return overlaps.select(
        F.least(*pair_cols).alias(pair_cols[0]),
        F.greatest(*pair_cols).alias(pair_cols[1]),
        *OVERLAP_KEYS
    )


def find_product_neighbours(pairs: DataFrame, count: int = LIST_LENGTH) -> DataFrame:
    """Find each product's nearest neighbours by rounded cosine similarity of customer sets."""
    cosine = F.col("n_both") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))
    directed_pairs = [
        F.struct(F.col(source).alias(PRODUCT), F.col(target).alias("neighbour_id"))
        for source, target in (("product_a", "product_b"), ("product_b", "product_a"))
    ]
    scored = (
        count_product_overlaps(
            pairs, ["n_both"], partial(_find_heavy_customer_candidates, count=count)
        )
        .withColumn("similarity", F.round(cosine, SIMILARITY_DECIMALS))
        .select(F.inline(F.array(directed_pairs)), "n_both", "similarity")
    )
    ranked = top_per_group(
        scored, [PRODUCT], [F.desc("similarity"), "neighbour_id"], count
    )
    return ranked.select(PRODUCT, "rank", "neighbour_id", "n_both", "similarity")


def _find_heavy_customer_candidates(of_heavy: DataFrame, count: int) -> DataFrame:
    """Find pairs that could rank in the top `count` based on heavy customers alone.

    Products with the same set of heavy customers share equally many with any other product, so
    the less popular one has the higher similarity. A product is pruned if more than `count`
    products with that set are equally popular and have smaller ids, or are less popular by a
    margin that survives rounding of the cosine.
    """
    popularity = F.col("n_interactions")
    products = of_heavy.groupBy(PRODUCT, "item_idx", popularity).agg(
        F.sort_array(F.collect_list(CUSTOMER)).alias("kind")
    )
    lowest_id_products = top_per_group(
        products, ["kind", "n_interactions"], [PRODUCT], count + 1
    )
    popularity_cutoff = F.nth_value(popularity, count + 1).over(
        Window.partitionBy("kind").orderBy(popularity)
    )
    max_popularity = of_heavy.agg(F.max(popularity)).scalar()
    min_similarity_gap = (1 / F.sqrt("to_beat") - 1 / F.sqrt(popularity)) / F.sqrt(
        max_popularity
    )
    candidates = materialize(
        lowest_id_products.withColumn(
            "to_beat", F.coalesce(popularity_cutoff, popularity)
        )
        .filter(min_similarity_gap < 2 * 10**-SIMILARITY_DECIMALS)
        .select(F.explode("kind").alias(CUSTOMER), F.col("item_idx").alias("contender"))
    )
    pair_cols = F.col("item_idx"), F.col("contender")
    repartitioned = of_heavy.repartition(
        default_task_count(of_heavy.sparkSession), PRODUCT
    )
    pairs = repartitioned.join(candidates, CUSTOMER).filter(
        pair_cols[0] != pair_cols[1]
    )
    return pairs.select(F.least(*pair_cols), F.greatest(*pair_cols)).toDF(*ITEM_COLUMNS)


def recommend_from_neighbours(
    seen: DataFrame, neighbours: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    """Recommend each customer's top unseen products by summed similarity to their `seen` ones.

    `neighbours` is the materialized output of `find_product_neighbours`.
    """
    # Pair each product with itself, with a null similarity, so seen products can be filtered out.
    self_pairs = neighbours.filter(F.col("rank") == 1).select(
        PRODUCT, F.col(PRODUCT).alias("neighbour_id")
    )
    similarities = union_all(
        [neighbours.select(PRODUCT, "neighbour_id", "similarity"), self_pairs]
    )

    def rank_candidates(df: DataFrame, _: Groups) -> DataFrame:
        candidates = (
            df.join(similarities, PRODUCT)
            .groupBy(CUSTOMER, F.col("neighbour_id").alias(PRODUCT))
            .agg(
                F.round(F.sum("similarity"), SIMILARITY_DECIMALS).alias("score"),
                F.bool_and(F.isnotnull("similarity")).alias("is_new"),
            )
        )
        return build_top_k_lists(candidates.filter("is_new"), length)

    return apply_per_key(seen.select(PAIR), CUSTOMER, rank_candidates, is_costly=True)

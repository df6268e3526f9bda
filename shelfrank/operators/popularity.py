"""Popularity baselines: the most reviewed products, overall and per skin type.

All candidate pools share one table keyed by skin type, with the overall pool under the null key.
Customers without a skin type therefore fall back to the overall pool, and the overall baseline is
computed by treating every customer's skin type as null.
"""

import math

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shelfrank.operators.groups import Order, top_per_group
from shelfrank.operators.lists import Methods, collect_ranked_entries
from shelfrank.operators.splitting import Holdout
from shelfrank.schemas import CUSTOMER, RECOMMENDATIONS, PRODUCT, SKIN_TYPE
from shelfrank.settings import POOL_SIZE, ListSettings
from shelfrank.sources.scratch import materialize

# Display names of the baselines in reports.
OVERALL = "Most popular overall"
BY_SKIN_TYPE = "Most popular for skin type"

WORD_BITS = 64


def _group_by_pool_and_product(interactions: DataFrame) -> GroupedData:
    pool_keys = F.explode(F.array_distinct(F.array(SKIN_TYPE, F.lit(None))))
    return interactions.withColumn(SKIN_TYPE, pool_keys).groupBy(SKIN_TYPE, PRODUCT)


def _top_products_per_pool(scores: DataFrame, order: Order, size: int) -> DataFrame:
    return top_per_group(scores, [SKIN_TYPE], order, size).select(
        SKIN_TYPE, "rank", PRODUCT, "score"
    )


def compute_popularity(interactions: DataFrame) -> DataFrame:
    """Count each product's interactions as `score`, per skin type and overall (null skin type)."""
    return _group_by_pool_and_product(interactions).agg(F.count("*").alias("score"))


def build_popularity_pools(interactions: DataFrame, size: int = POOL_SIZE) -> DataFrame:
    """Rank the `size` most popular products per pool, breaking ties by ascending product id."""
    return _top_products_per_pool(
        compute_popularity(interactions), [F.desc("score"), PRODUCT], size
    )


def build_training_pools(holdout: Holdout, size: int = POOL_SIZE) -> DataFrame:
    """Build popularity pools from the training rows.

    Ties are broken in product index order, which also counts test rows.
    """
    scores = (
        _group_by_pool_and_product(holdout.rows)
        .agg(F.count_if(~F.col("is_test")).alias("score"), F.count("*").alias("n_rows"))
        .withColumn("n_interactions", F.max("n_rows").over(Window.partitionBy(PRODUCT)))
        .filter(F.col("score") > 0)
    )
    return _top_products_per_pool(
        scores, [F.desc("score"), F.desc("n_interactions"), PRODUCT], size
    )


def materialize_pools(pools: DataFrame) -> DataFrame:
    """Materialize one row per pool, so Spark has size statistics when planning joins."""
    grouped = pools.groupBy(F.col(SKIN_TYPE).alias("pool_type"))
    return materialize(grouped.agg(collect_ranked_entries().alias("pool")))


def pool_join_condition() -> Column:
    """Return the null-safe skin type condition for joining to the `materialize_pools` output."""
    return F.col(SKIN_TYPE).eqNullSafe(F.col("pool_type"))


def recommend_from_pools(
    seen: DataFrame, stored_pools: DataFrame, lists: ListSettings
) -> DataFrame:
    """Recommend the top products in each customer's skin type pool, excluding those in `seen`.

    A row with a null product requests a list without excluding anything. Any extra columns in
    `seen` become part of the grouping key.

    To avoid a row per candidate, each customer's history is aggregated into a fixed-size bitmask
    with one bit per pool position, and the first unset positions are recommended. Pools are not
    backfilled, so a very active customer may get a short list or none.
    """
    key_cols = seen.drop(PRODUCT).columns
    positions = stored_pools.select(
        "pool_type", F.posexplode("pool.product_id").alias("at", "pooled")
    )
    mask_words = [
        F.expr(
            f"bit_or(if(at div {WORD_BITS} = {word_index}, shiftleft(1L, at % {WORD_BITS}), 0L))"
        )
        for word_index in range(math.ceil(lists.pool_size / WORD_BITS))
    ]
    seen_masks = (
        seen.join(
            positions,
            pool_join_condition() & (F.col(PRODUCT) == F.col("pooled")),
            "left",
        )
        .groupBy(key_cols)
        .agg(
            F.array(mask_words).alias("taken"),
            sum(map(F.bit_count, mask_words)).alias("n_taken"),
        )
    )

    def is_unseen(_: Column, pos: Column) -> Column:
        return (
            F.bit_get(F.col("taken")[(pos / WORD_BITS).cast("int")], pos % WORD_BITS)
            == 0
        )

    unseen = F.filter(F.slice("pool", 1, F.col("n_taken") + lists.length), is_unseen)
    return (
        seen_masks.join(stored_pools, pool_join_condition())
        .filter(F.col("n_taken") < F.size("pool"))
        .select(*key_cols, F.slice(unseen, 1, lists.length).alias(RECOMMENDATIONS))
    )


def recommend_baselines(
    holdout: Holdout,
    lists: ListSettings = ListSettings(),
    pools: DataFrame | None = None,
) -> Methods:
    """Run both baselines for the test customers. `pools` defaults to `build_training_pools`."""
    stored_pools = materialize_pools(
        build_training_pools(holdout, lists.pool_size) if pools is None else pools
    )
    method_names = [OVERALL, BY_SKIN_TYPE]
    seen = holdout.tested.withColumn("method", F.explode(F.lit(method_names))).select(
        "method",
        CUSTOMER,
        F.when(F.col("method") == BY_SKIN_TYPE, F.col(SKIN_TYPE)).alias(SKIN_TYPE),
        F.when(~F.col("is_test"), F.col(PRODUCT)).alias(PRODUCT),
    )
    return Methods(method_names, recommend_from_pools(seen, stored_pools, lists))

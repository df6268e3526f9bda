"""Recommendations for serving, computed from all interactions with no holdout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.concurrency import run_concurrently
from shelfrank.operators.factorization import FactorModel
from shelfrank.operators.groups import semi_join
from shelfrank.operators.popularity import (
    recommend_from_pools,
    build_popularity_pools,
    materialize_pools,
)
from shelfrank.operators.scoring import recommend_top_products
from shelfrank.schemas import CUSTOMER, PAIR, SKIN_TYPE
from shelfrank.settings import ListSettings
from shelfrank.sources.scratch import materialize


def recommend_with_fallback(
    interactions: DataFrame, model: FactorModel, lists: ListSettings = ListSettings()
) -> DataFrame:
    """Recommend from each customer's first applicable `source`: model, skin type or overall."""
    seen = materialize(interactions.select(*PAIR, SKIN_TYPE))
    customer_vectors = semi_join(model.customers, CUSTOMER, seen)
    model_recs, pools = run_concurrently(
        seen.sparkSession,
        lambda: recommend_top_products(customer_vectors, model.products, lists, seen),
        lambda: materialize_pools(build_popularity_pools(seen, lists.pool_size)),
    )
    # There is one row per customer at this point, so the join key cannot be skewed.
    fallback_recs = recommend_from_pools(seen, pools, lists).join(
        model.customers, CUSTOMER, "left_anti"
    )
    source = F.when(F.isnull(SKIN_TYPE), "overall").otherwise("skin_type")
    return model_recs.withColumn("source", F.lit("model")).unionByName(
        fallback_recs.withColumn("source", source).drop(SKIN_TYPE)
    )

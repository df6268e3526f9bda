"""Group size variants into product families, based on the reviews they share."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.baskets import (
    OVERLAP_KEYS,
    count_basket_pairs,
    count_product_overlaps,
)
from shelfrank.operators.components import find_connected_components
from shelfrank.operators.groups import top_per_group
from shelfrank.operators.reports import TOP_PRODUCTS_PER_SKIN_TYPE
from shelfrank.partitioning import hide_partitioning
from shelfrank.schemas import CUSTOMER, PRODUCT, SKIN_TYPE
from shelfrank.sources.scratch import materialize

FAMILY = "family_id"
# Two products are variants if their shared reviews meet both thresholds. The fraction is relative
# to the product with fewer reviews.
MIN_SHARED_REVIEWS = 3
MIN_SHARED_FRACTION = 0.5


def find_product_families(interactions: DataFrame) -> DataFrame:
    """Assign each product a `family_id`: the smallest id in its connected component of variants."""
    n_shared = F.col("n_identical")
    edges = count_product_overlaps(
        interactions, ["n_identical"], _find_heavy_customer_candidate_pairs
    ).filter(
        (n_shared >= MIN_SHARED_REVIEWS)
        & (n_shared >= MIN_SHARED_FRACTION * F.least("n_a", "n_b"))
    )
    components = find_connected_components(edges.select("product_a", "product_b")).toDF(
        PRODUCT, FAMILY
    )
    products = interactions.select(PRODUCT).distinct().join(components, PRODUCT, "left")
    return materialize(products.withColumn(FAMILY, F.coalesce(FAMILY, PRODUCT)))


def _find_heavy_customer_candidate_pairs(of_heavy: DataFrame) -> DataFrame:
    """Find product pairs that share a review and could be linked by heavy customers alone."""
    with_counts = of_heavy.withColumn(
        "n_heavy", F.count("*").over(Window.partitionBy(PRODUCT))
    )
    eligible = with_counts.filter(F.col("n_heavy") >= MIN_SHARED_REVIEWS)
    return count_basket_pairs(eligible, OVERLAP_KEYS["n_identical"])


def product_families(interactions: DataFrame) -> DataFrame:
    """Return each product with its family and that family's product and customer counts."""
    families = find_product_families(interactions)
    product_counts = families.groupBy(FAMILY).agg(F.count("*").alias("n_products"))
    customer_counts = _count_customers_by(interactions.join(families, PRODUCT), FAMILY)
    totals = hide_partitioning(product_counts.join(customer_counts, FAMILY))
    return families.join(totals, FAMILY).select(PRODUCT, *totals.columns)


def top_families_by_skin_type(
    interactions: DataFrame, count: int = TOP_PRODUCTS_PER_SKIN_TYPE
) -> DataFrame:
    """Return the top families per skin type by customer count, so variants share a single rank."""
    with_family = interactions.dropna(subset=SKIN_TYPE).join(
        find_product_families(interactions), PRODUCT
    )
    customer_counts = _count_customers_by(with_family, SKIN_TYPE, FAMILY)
    ranked = top_per_group(
        customer_counts, [SKIN_TYPE], [F.desc("n_customers"), FAMILY], count
    )
    return ranked.select(SKIN_TYPE, "rank", FAMILY, "n_customers")


def _count_customers_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count_distinct(CUSTOMER).alias("n_customers"))

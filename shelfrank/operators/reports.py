"""Published reports. Each function returns a DataFrame already sorted for output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.measures import activity_bucket, review_month
from shelfrank.operators.statistics import (
    customers_per_review_count,
    most_reviewed_first,
    review_aggregates,
)
from shelfrank.schemas import PRODUCT, SKIN_TYPE

LEADERS_PER_SKIN_TYPE = 3
TOP_PRODUCTS_PER_SKIN_TYPE = 20

# Catalog columns used to label products in reports.
NAME_COLUMNS = ["brand_name", "product_name"]
LABEL_COLUMNS = [*NAME_COLUMNS, "secondary_category", "price_usd"]


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per value of `column`, including null, most frequent first."""
    return df.groupBy(column).count().orderBy(F.desc("count"), column)


def rating_counts(df: DataFrame, count_col: str = "count") -> DataFrame:
    """Count rows per rating, sorted by ascending rating."""
    return df.groupBy("rating").agg(F.count("*").alias(count_col)).orderBy("rating")


def reviews_by_month(interactions: DataFrame) -> DataFrame:
    """Compute review count and mean rating per calendar month. Empty months are omitted."""
    return (
        interactions.groupBy(review_month()).agg(*review_aggregates()).orderBy("month")
    )


def customer_activity(interactions: DataFrame) -> DataFrame:
    """Count customers per activity bucket. `sort_order` is its lowest observed review count."""
    review_count = F.col("user_review_count")
    return (
        customers_per_review_count(interactions)
        .groupBy(activity_bucket(review_count).alias("reviews_per_customer"))
        .agg(
            F.sum("n_customers").alias("n_customers"),
            F.min(review_count).alias("sort_order"),
        )
        .orderBy("sort_order")
    )


def activity_counts(interactions: DataFrame) -> DataFrame:
    """Return the `count` of customers per activity bucket, largest bucket first."""
    buckets = customer_activity(interactions).withColumnRenamed("n_customers", "count")
    return buckets.orderBy(F.desc("count"), "reviews_per_customer").drop("sort_order")


def product_summary(features: DataFrame) -> DataFrame:
    """Return labels and statistics for every reviewed product, most reviewed first."""
    summary = features.select(
        PRODUCT, *LABEL_COLUMNS, "n_reviews", "avg_rating", "pct_recommended"
    )
    return summary.orderBy(*most_reviewed_first(), *LABEL_COLUMNS)


def skin_type_leaders(
    ranked: DataFrame, products: DataFrame, count: int = LEADERS_PER_SKIN_TYPE
) -> DataFrame:
    """Return the top products per skin type with their names.

    Products missing from the catalog are dropped, leaving gaps in the ranks.
    """
    return _join_product_labels(ranked, products, NAME_COLUMNS, count, "inner")


def top_products_by_skin_type(
    ranked: DataFrame, products: DataFrame, count: int = TOP_PRODUCTS_PER_SKIN_TYPE
) -> DataFrame:
    """Return the most reviewed products per skin type.

    Products missing from the catalog keep their rank and have null labels.
    """
    top_products = _join_product_labels(ranked, products, LABEL_COLUMNS, count, "left")
    return top_products.withColumnRenamed(SKIN_TYPE, "skin_type")


def _join_product_labels(
    ranked: DataFrame, products: DataFrame, label_cols: list[str], count: int, how: str
) -> DataFrame:
    display_cols = [SKIN_TYPE, "popularity_rank", *label_cols]
    top_products = ranked.filter(F.col("popularity_rank") <= count)
    labelled = top_products.join(products.select(PRODUCT, *label_cols), PRODUCT, how)
    return labelled.select(*display_cols, "n_reviews", "avg_rating").orderBy(
        display_cols
    )

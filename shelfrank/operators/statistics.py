"""Review statistics per product, skin type and category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.measures import round_statistic, total
from shelfrank.operators.groups import Groups, apply_per_key, top_per_group, union_all
from shelfrank.operators.interactions import get_latest_ratings
from shelfrank.partitioning import hide_partitioning
from shelfrank.schemas import CUSTOMER, PRODUCT, SKIN_TYPE
from shelfrank.sources.scratch import materialize

# The catalog hierarchy, coarsest first. LEVELS[n] names the rollup over its first n columns.
HIERARCHY = ["primary_category", "secondary_category", "brand_name"]
LEVELS = ["total", "primary", "secondary", "brand"]


def review_aggregates() -> list[Column]:
    """Return the aggregate expressions `n_reviews` and `avg_rating`."""
    return [
        F.count("*").alias("n_reviews"),
        round_statistic(F.avg("rating")).alias("avg_rating"),
    ]


def most_reviewed_first() -> list[Column]:
    """Return the sort order for popularity rankings in reports. Ties go to the smaller id."""
    return [F.desc("n_reviews"), F.asc(PRODUCT)]


def product_stats(interactions: DataFrame) -> DataFrame:
    """Compute review count, mean rating and recommendation rate (ignoring nulls) per product."""
    pct_recommended = round_statistic(F.avg("is_recommended")).alias("pct_recommended")
    return interactions.groupBy(PRODUCT).agg(*review_aggregates(), pct_recommended)


def product_features(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Join catalog attributes to `product_stats`; they are null for products not in the catalog."""
    return product_stats(interactions).join(products, PRODUCT, "left")


def skin_type_stats(interactions: DataFrame) -> DataFrame:
    """Compute review count and mean rating per product and non-null customer skin type."""
    return (
        interactions.dropna(subset=SKIN_TYPE)
        .groupBy(SKIN_TYPE, PRODUCT)
        .agg(*review_aggregates())
    )


def rank_within_skin_type(stats: DataFrame) -> DataFrame:
    """Add `popularity_rank` within each skin type to the output of `skin_type_stats`."""
    return apply_per_key(
        materialize(stats),
        SKIN_TYPE,
        lambda df, groups: groups.add_numbers(
            df, "popularity_rank", most_reviewed_first()
        ),
    )


def top_within_skin_type(stats: DataFrame, count: int) -> DataFrame:
    """Return the top `count` ranks of `rank_within_skin_type` without ranking the rest."""
    return top_per_group(
        stats, [SKIN_TYPE], most_reviewed_first(), count, "popularity_rank"
    )


def customers_per_review_count(interactions: DataFrame) -> DataFrame:
    """Compute `n_customers` for each value of `user_review_count`.

    If that column is already present, it equals each customer's row count, so there is no need to
    group by customer.
    """
    count = "user_review_count"
    if count in interactions.columns:
        return interactions.groupBy(count).agg(
            F.expr(f"count(*) div {count} AS n_customers")
        )
    per_customer = interactions.groupBy(CUSTOMER).agg(F.count("*").alias(count))
    return per_customer.groupBy(count).agg(F.count("*").alias("n_customers"))


def corpus_counts(interactions: DataFrame) -> DataFrame:
    """Return a single row of interaction, customer and product counts."""
    products = interactions.select(PRODUCT).distinct()
    return union_all([customers_per_review_count(interactions), products]).agg(
        total(F.col("user_review_count") * F.col("n_customers")).alias(
            "n_interactions"
        ),
        total("n_customers").alias("n_customers"),
        F.count(PRODUCT).alias("n_products"),
    )


def skin_type_affinity(interactions: DataFrame) -> DataFrame:
    """Compute lift and mean rating per skin type and product, plus the other types' mean rating.

    `lift` is the product's share of the skin type's interactions divided by its share of the
    interactions of all customers with a known skin type.
    """
    stats = materialize(
        interactions.dropna(subset=SKIN_TYPE)
        .groupBy(SKIN_TYPE, PRODUCT)
        .agg(F.count("*").alias("n_reviews"), F.sum("rating").alias("stars"))
    )
    product_totals = stats.groupBy(PRODUCT).agg(
        F.sum("n_reviews").alias("product_reviews"),
        F.sum("stars").alias("product_stars"),
    )
    skin_type_totals = stats.groupBy(SKIN_TYPE).agg(
        F.sum("n_reviews").alias("type_reviews")
    )
    total_reviews = stats.agg(F.sum("n_reviews")).scalar()
    n_reviews = F.col("n_reviews")
    rating_sum = F.col("stars")
    lift = (n_reviews / F.col("type_reviews")) / (
        F.col("product_reviews") / total_reviews
    )
    others_avg = F.try_divide(
        F.col("product_stars") - rating_sum, F.col("product_reviews") - n_reviews
    )
    return (
        stats.join(product_totals, PRODUCT)
        .join(hide_partitioning(skin_type_totals), SKIN_TYPE)
        .select(
            SKIN_TYPE,
            PRODUCT,
            n_reviews,
            lift.alias("lift"),
            (rating_sum / n_reviews).alias("avg_rating"),
            others_avg.alias("others_avg_rating"),
        )
    )


def category_totals(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up interaction, product and customer counts and mean rating by category and brand.

    Rows are pre-aggregated to one per group and customer, within the deduplication shuffle, and to
    one per group and product. Counting those gives exact distinct counts and keeps even the grand
    total distributed across the cluster.
    """
    group_cols = ["level", *HIERARCHY]

    def aggregate_per_customer(df: DataFrame, _: Groups) -> DataFrame:
        grouped = _explode_hierarchy_levels(get_latest_ratings(df), products).groupBy(
            CUSTOMER, *group_cols
        )
        return grouped.agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))

    per_product = _explode_hierarchy_levels(
        reviews.select(PRODUCT).distinct(), products
    )
    preaggregated = union_all(
        [apply_per_key(reviews, CUSTOMER, aggregate_per_customer), per_product]
    )
    return preaggregated.groupBy(group_cols).agg(
        F.sum("n").alias("n_reviews"),
        F.count(PRODUCT).alias("n_products"),
        F.count(CUSTOMER).alias("n_customers"),
        round_statistic(F.sum("stars") / F.sum("n")).alias("avg_rating"),
    )


def _explode_hierarchy_levels(df: DataFrame, products: DataFrame) -> DataFrame:
    """Explode each row into one per rollup `level`, nulling the hierarchy columns below it."""
    joined = df.join(products.select(PRODUCT, *HIERARCHY), PRODUCT, "left")
    exploded = joined.select("*", F.posexplode(F.lit(LEVELS)).alias("depth", "level"))
    masked_cols = {
        name: F.when(F.col("depth") > i, F.col(name))
        for i, name in enumerate(HIERARCHY)
    }
    return exploded.withColumns(masked_cols).drop("depth")

"""Queries for interactions and derived customer, product and skin type features."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs import features
from shelfrank.operators import interactions, reports, statistics
from shelfrank.operators.skin_inference import infer_skin_types
from shelfrank.plans.inputs import read_interactions
from shelfrank.plans.sql_parts import exact_mean, build_statement
from shelfrank.schemas import SKIN_TYPE
from shelfrank.sources.scratch import scratch_folder
from shelfrank.sources.tables import read_table


def build_features(spark: SparkSession, tables: str) -> DataFrame:
    """Run the feature job, and return the interactions that it stored."""
    staging_dir = scratch_folder(spark)
    features.build_features(spark, tables, staging_dir)
    return read_table(spark, staging_dir, "interactions")


BUILD_FEATURES_SQL = build_statement("SELECT * FROM interactions")


def dedup_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate reviews, keeping the latest per customer and product."""
    return interactions.get_latest_reviews(read_table(spark, tables, "reviews"))


DEDUP_LATEST_SQL = build_statement("SELECT * FROM interactions_latest")


def customer_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return reviewed product count, most frequent skin type and activity bucket per customer."""
    return interactions.build_customer_profiles(read_interactions(spark, tables))


CUSTOMER_PROFILES_SQL = build_statement("SELECT * FROM profiles")


def product_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return review statistics and catalog attributes for each reviewed product."""
    reviews, products = (
        read_table(spark, tables, name) for name in ("reviews", "products")
    )
    latest_reviews = interactions.get_latest_reviews(
        reviews.drop("skin_type", "skin_tone")
    )
    return statistics.product_features(latest_reviews, products)


PRODUCT_FEATURES_SQL = build_statement("SELECT * FROM product_features")


def product_skin_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute review count, mean rating and popularity rank per product within each skin type."""
    stats = statistics.skin_type_stats(read_interactions(spark, tables))
    return statistics.rank_within_skin_type(stats)


PRODUCT_SKIN_STATS_SQL = build_statement("SELECT * FROM skin_stats")


def corpus_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return exact counts of interactions, customers and reviewed products."""
    pairs = interactions.get_reviewed_pairs(read_table(spark, tables, "reviews"))
    return statistics.corpus_counts(pairs)


CORPUS_COUNTS_SQL = """
SELECT count(DISTINCT (author_id, product_id)) AS n_interactions,
       count(DISTINCT author_id) AS n_customers, count(DISTINCT product_id) AS n_products
FROM reviews"""


def activity_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count customers per activity bucket, largest first, to show how many qualify for testing."""
    pairs = interactions.get_reviewed_pairs(read_table(spark, tables, "reviews"))
    return reports.activity_counts(pairs)


ACTIVITY_COUNTS_SQL = build_statement("""
SELECT reviews_per_customer, count(*) AS count FROM profiles GROUP BY 1
ORDER BY 2 DESC, 1""")


def skin_type_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count interactions per customer skin type: the sample size for its recommendations."""
    return reports.value_counts(read_interactions(spark, tables), SKIN_TYPE)


SKIN_TYPE_COUNTS_SQL = build_statement("""
SELECT user_skin_type, count(*) AS count FROM interactions GROUP BY 1
ORDER BY 2 DESC, 1 NULLS FIRST""")


def skin_type_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Compute point-in-time customer features as of each review date."""
    return interactions.compute_point_in_time_features(
        read_table(spark, tables, "reviews").drop("skin_tone")
    )


SKIN_TYPE_AS_OF_SQL = build_statement(
    """
SELECT author_id, product_id, review_date, sum(n)::BIGINT AS prior_review_count,
       first(voted ORDER BY n DESC, voted) FILTER (voted IS NOT NULL) AS prior_skin_type,
       ifnull(skin_type, prior_skin_type) AS filled_skin_type
FROM earlier GROUP BY author_id, product_id, review_date, skin_type""",
    """
earlier AS (
    SELECT i.author_id, i.product_id, i.review_date, i.skin_type, e.skin_type AS voted,
           count(e.author_id) AS n
    FROM interactions i
    LEFT JOIN interactions e ON e.author_id = i.author_id AND e.review_date < i.review_date
    GROUP BY ALL)""",
)


def skin_type_affinity(spark: SparkSession, tables: str) -> DataFrame:
    """Compute lift and mean rating per skin type and product, plus the other types' mean rating."""
    return statistics.skin_type_affinity(read_interactions(spark, tables))


SKIN_TYPE_AFFINITY_SQL = build_statement("""
SELECT user_skin_type, product_id, n AS n_reviews,
       (n / sum(n) OVER (PARTITION BY user_skin_type))
           / (sum(n) OVER product / sum(n) OVER ()) AS lift,
       stars / n AS avg_rating,
       (sum(stars) OVER product - stars) / nullif(sum(n) OVER product - n, 0) AS others_avg_rating
FROM (SELECT user_skin_type, product_id, count(*) AS n, sum(rating) AS stars
      FROM interactions WHERE user_skin_type IS NOT NULL GROUP BY 1, 2)
WINDOW product AS (PARTITION BY product_id)""")


def category_brand_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up review, product and customer counts and mean rating by brand, category and overall."""
    reviews, products = (
        read_table(spark, tables, name) for name in ("reviews", "products")
    )
    return statistics.category_totals(reviews, products)


CATEGORY_BRAND_TOTALS_SQL = build_statement(
    f"""
SELECT CASE grouping(primary_category, secondary_category, brand_name)
           WHEN 0 THEN 'brand' WHEN 1 THEN 'secondary' WHEN 3 THEN 'primary' ELSE 'total'
       END AS level,
       primary_category, secondary_category, brand_name, count(*) AS n_reviews,
       count(DISTINCT product_id) AS n_products, count(DISTINCT author_id) AS n_customers,
       {exact_mean("rating")} AS avg_rating
FROM interactions LEFT JOIN products USING (product_id)
GROUP BY ROLLUP (primary_category, secondary_category, brand_name) HAVING count(*) > 0"""
)


def infer_skin_type(spark: SparkSession, tables: str) -> DataFrame:
    """Predict a skin type for every customer, including those who never reported one."""
    return infer_skin_types(read_interactions(spark, tables))

"""Queries for the individual published reports and the files exported by the jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.jobs import export, stages
from shelfrank.jobs.features import write_features
from shelfrank.operators import reports, statistics
from shelfrank.operators.groups import HotGroups, union_with_label
from shelfrank.operators.interactions import get_latest_ratings, get_reviewed_pairs
from shelfrank.plans.features import product_features
from shelfrank.plans.inputs import read_interactions, restore_landing
from shelfrank.plans.sql_parts import exact_mean, build_statement
from shelfrank.sources.csv_files import read_csv
from shelfrank.sources.scratch import scratch_folder
from shelfrank.sources.tables import read_table

# Union of the columns in the five exported reports.
REPORT_COLUMNS = [
    "skin_type",
    "popularity_rank",
    "month",
    "rating",
    "reviews_per_customer",
    "product_id",
    *reports.LABEL_COLUMNS,
    "n_reviews",
    "avg_rating",
    "pct_recommended",
    "n_customers",
    "sort_order",
]


def _get_top_products(spark: SparkSession, tables: str, count: int) -> DataFrame:
    stats = statistics.skin_type_stats(read_interactions(spark, tables))
    return statistics.top_within_skin_type(stats, count)


def skin_type_leaders(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 3 most reviewed products per skin type, dropping any missing from the catalog."""
    ranked = _get_top_products(spark, tables, reports.LEADERS_PER_SKIN_TYPE)
    return reports.skin_type_leaders(ranked, read_table(spark, tables, "products"))


SKIN_TYPE_LEADERS_SQL = build_statement("""
SELECT user_skin_type, popularity_rank, brand_name, product_name, n_reviews, avg_rating
FROM skin_stats JOIN products USING (product_id) WHERE popularity_rank <= 3
ORDER BY 1, 2""")


def top_products_by_skin_type(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 20 most reviewed products per skin type, with labels, price and mean rating."""
    ranked = _get_top_products(spark, tables, reports.TOP_PRODUCTS_PER_SKIN_TYPE)
    return reports.top_products_by_skin_type(
        ranked, read_table(spark, tables, "products")
    )


TOP_PRODUCTS_BY_SKIN_TYPE_SQL = build_statement("""
SELECT user_skin_type AS skin_type, popularity_rank, brand_name, product_name, secondary_category,
       price_usd, n_reviews, avg_rating
FROM skin_stats LEFT JOIN products USING (product_id) WHERE popularity_rank <= 20
ORDER BY 1, 2""")


def reviews_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Return the interaction count and mean rating per calendar month."""
    return reports.reviews_by_month(
        get_latest_ratings(read_table(spark, tables, "reviews"))
    )


REVIEWS_BY_MONTH_SQL = build_statement(f"""
SELECT date_trunc('month', review_date)::DATE AS month, count(*) AS n_reviews,
       {exact_mean("rating")} AS avg_rating
FROM interactions GROUP BY 1
ORDER BY 1""")


def rating_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Count interactions per rating."""
    return reports.rating_counts(
        get_latest_ratings(read_table(spark, tables, "reviews")), "n_reviews"
    )


RATING_DISTRIBUTION_SQL = build_statement("""
SELECT rating, count(*) AS n_reviews FROM interactions GROUP BY 1
ORDER BY 1""")


def customer_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Count customers, bucketed by the number of products they have reviewed."""
    return reports.customer_activity(
        get_reviewed_pairs(read_table(spark, tables, "reviews"))
    )


CUSTOMER_ACTIVITY_SQL = build_statement("""
SELECT reviews_per_customer, count(*) AS n_customers, min(user_review_count) AS sort_order
FROM profiles GROUP BY 1
ORDER BY 3""")


def product_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return labels and statistics for each reviewed product, by descending review count."""
    return reports.product_summary(product_features(spark, tables))


PRODUCT_SUMMARY_SQL = build_statement("""
SELECT product_id, brand_name, product_name, secondary_category, price_usd, n_reviews, avg_rating,
       pct_recommended
FROM product_features
ORDER BY n_reviews DESC, product_id""")


def export_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Write the features, run the export job and return the CSV records, numbered per report."""
    staging_dir = scratch_folder(spark)
    output_dir = scratch_folder(spark)
    write_features(spark, tables, staging_dir)
    exported = export.export_reports(spark, staging_dir, output_dir)
    csv_dfs = {
        name: read_csv(spark, output_dir, name, df.schema)
        for name, df in exported.items()
    }
    combined = union_with_label("report", csv_dfs)
    report_groups = HotGroups(
        "report", combined.select("report").distinct(), len(csv_dfs)
    )
    records = report_groups.add_numbers(combined, "record_no", ["file_order"])
    return records.select("report", F.col("record_no").cast("long"), *REPORT_COLUMNS)


EXPORT_REPORTS_SQL = f"""
SELECT report, record_no, nullif(skin_type, '') AS skin_type, popularity_rank, month, rating,
       reviews_per_customer, nullif(product_id, '') AS product_id,
       nullif(brand_name, '') AS brand_name, nullif(product_name, '') AS product_name,
       nullif(secondary_category, '') AS secondary_category, price_usd, n_reviews, avg_rating,
       pct_recommended, n_customers, sort_order
FROM (
    SELECT 'top_products_by_skin_type' AS report, *,
           row_number() OVER (ORDER BY skin_type, popularity_rank) AS record_no
    FROM ({TOP_PRODUCTS_BY_SKIN_TYPE_SQL})
    UNION ALL BY NAME
    SELECT 'reviews_by_month' AS report, *, row_number() OVER (ORDER BY month) AS record_no
    FROM ({REVIEWS_BY_MONTH_SQL})
    UNION ALL BY NAME
    SELECT 'rating_distribution' AS report, *, row_number() OVER (ORDER BY rating) AS record_no
    FROM ({RATING_DISTRIBUTION_SQL})
    UNION ALL BY NAME
    SELECT 'customer_activity' AS report, *, row_number() OVER (ORDER BY sort_order) AS record_no
    FROM ({CUSTOMER_ACTIVITY_SQL})
    UNION ALL BY NAME
    SELECT 'product_summary' AS report, *,
           row_number() OVER (ORDER BY n_reviews DESC, product_id) AS record_no
    FROM ({PRODUCT_SUMMARY_SQL})
)"""


def run_all_stages(spark: SparkSession, tables: str) -> DataFrame:
    """Run all five jobs on the archived input files and return the row count of each output."""
    landing_dir = restore_landing(spark, tables)
    output_dir = scratch_folder(spark)
    run = stages.Run.under(landing_dir, output_dir, may_refuse_all=True)
    stages.run_stages(spark, run)
    return stages.count_output_rows(spark, run)

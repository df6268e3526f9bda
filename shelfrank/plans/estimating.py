"""Low-cost approximate aggregations over the raw review log."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import sketches
from shelfrank.sources.scratch import scratch_folder
from shelfrank.sources.tables import read_table, replace_table


def approx_corpus_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate interaction, customer and product counts for sizing a run."""
    return sketches.estimate_corpus_counts(read_table(spark, tables, "reviews"))


def approx_reviewers_by_period(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct reviewers per month, per year and overall from stored monthly sketches."""
    monthly_sketches = sketches.build_monthly_sketches(
        read_table(spark, tables, "reviews")
    )
    stored_sketches = replace_table(
        monthly_sketches, scratch_folder(spark), "monthly_summaries"
    )
    return sketches.estimate_customers_by_period(stored_sketches)


def approx_activity_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate percentiles of reviews per customer and product, to set thresholds and pool sizes."""
    return sketches.activity_percentiles(read_table(spark, tables, "reviews"))


def approx_popular_products(spark: SparkSession, tables: str) -> DataFrame:
    """Find heavy-hitter products (about 0.5% of all rows or more), with estimated counts."""
    return sketches.find_heavy_hitters(read_table(spark, tables, "reviews"))

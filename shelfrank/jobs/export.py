"""Export job: build five CSV reports from the feature tables."""

from pyspark.sql import SparkSession

from shelfrank.jobs.findings import Reports, write_reports
from shelfrank.operators import reports
from shelfrank.sources.tables import read_table

REPORT_NAMES = (
    "top_products_by_skin_type",
    "reviews_by_month",
    "rating_distribution",
    "customer_activity",
    "product_summary",
)


def export_reports(spark: SparkSession, stage: str, report_folder: str) -> Reports:
    """Overwrite the five reports and return DataFrames that read the written files."""
    interactions, features, skin_type_stats = (
        read_table(spark, stage, name)
        for name in ("interactions", "product_features", "product_skin_stats")
    )
    report_dfs = (
        reports.top_products_by_skin_type(skin_type_stats, features),
        reports.reviews_by_month(interactions),
        reports.rating_counts(interactions, "n_reviews"),
        reports.customer_activity(interactions),
        reports.product_summary(features),
    )
    return write_reports(dict(zip(REPORT_NAMES, report_dfs)), report_folder)

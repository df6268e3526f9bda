"""Ingest job: load landed CSV files into the typed staging tables `reviews` and `products`."""

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from shelfrank.concurrency import run_concurrently
from shelfrank.jobs.findings import Reports, write_stage_reports
from shelfrank.operators.cleaning import REVIEW_FIELDS, clean_reviews, cast_products
from shelfrank.operators.reports import rating_counts, value_counts
from shelfrank.schemas import PRODUCT, SHARD_COLUMNS
from shelfrank.sources.csv_files import read_catalog_export
from shelfrank.sources.shards import refused_shards, scan_shards, scan_shards_by_name
from shelfrank.sources.tables import replace_table, table_path


def ingest_files(
    spark: SparkSession,
    landing: str,
    stage: str,
    header: list[str] | None = SHARD_COLUMNS,
    may_refuse_all: bool = False,
) -> Reports:
    """Load `reviews_*.csv` and `product_info.csv`, replace both stage tables and audit the load.

    Without a `header`, each shard's columns are found by name. If every shard is refused, the job
    fails and leaves the tables alone, unless it `may_refuse_all`.
    """
    if header is None:
        shards = scan_shards_by_name(spark, landing, list(REVIEW_FIELDS))
    else:
        shards = scan_shards(spark, landing, header)
    if not may_refuse_all:
        shards.require_accepted()
    # Count raw records with an Observation so the files are parsed only once.
    raw_metrics = Observation()
    raw_reviews = shards.records.observe(raw_metrics, F.count("*").alias("rows"))
    raw_products = read_catalog_export(spark, landing)
    reviews, products = run_concurrently(
        spark,
        lambda: replace_table(clean_reviews(raw_reviews), stage, "reviews"),
        lambda: replace_table(cast_products(raw_products), stage, "products"),
    )
    row_counts = reviews.agg(
        F.lit(raw_metrics.get["rows"]).cast("long").alias("raw_review_rows"),
        F.count("*").alias("clean_review_rows"),
        products.agg(F.count("*")).scalar().alias("product_rows"),
    )
    key_counts = value_counts(products.dropna(subset=PRODUCT), PRODUCT)
    stage_reports = {
        "refused_shards": refused_shards(shards.files).orderBy("file_name"),
        "row_counts": row_counts,
        "reviews_per_rating": rating_counts(reviews),
        "reviews_per_stated_skin_type": value_counts(reviews, "skin_type"),
        "repeated_catalog_keys": key_counts.filter(F.col("count") > 1),
    }
    return write_stage_reports(stage_reports, stage)


def ingest_shards_by_name(spark: SparkSession, landing: str, stage: str) -> Reports:
    """Overwrite only the `reviews` staging table, resolving each shard's columns by name.

    Each row includes its source file name. If every shard is rejected, the job fails without
    modifying the table.
    """
    shards = scan_shards_by_name(spark, landing, list(REVIEW_FIELDS))
    rejected_shards = refused_shards(shards.files).orderBy("file_name")
    stage_reports = write_stage_reports({"refused_shards": rejected_shards}, stage)
    shards.require_accepted()
    reviews = clean_reviews(shards.records, "file_name")
    reviews.write.parquet(table_path(stage, "reviews"), mode="overwrite")
    return stage_reports

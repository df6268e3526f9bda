"""Ingestion and data quality queries for landed files, raw records and the catalog export."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs import ingest
from shelfrank.operators import audits, cleaning, reports
from shelfrank.plans.inputs import restore_landing
from shelfrank.plans.sql_parts import build_statement, to_date, to_double, to_int
from shelfrank.schemas import SOURCED_REVIEWS
from shelfrank.sources.csv_files import CATALOG_NAME, read_catalog_export, overwrite_csv
from shelfrank.sources.landing import unpack_files
from shelfrank.sources.scratch import scratch_folder
from shelfrank.sources.shards import scan_shards
from shelfrank.sources.tables import read_table, replace_table, table_path


def _unpack_archive(spark: SparkSession, tables: str) -> str:
    landing_dir = scratch_folder(spark)
    unpack_files(read_table(spark, tables, "review_files"), landing_dir)
    return landing_dir


def ingest_files(spark: SparkSession, tables: str) -> DataFrame:
    """Run the ingest job on the archived files, and return the reviews that it stored."""
    staging_dir = scratch_folder(spark)
    ingest.ingest_files(
        spark, restore_landing(spark, tables), staging_dir, may_refuse_all=True
    )
    return read_table(spark, staging_dir, "reviews")


def ingest_shards_by_name(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the archived shards by column name, regardless of layout, and return the reviews."""
    staging_dir = scratch_folder(spark)
    ingest.ingest_shards_by_name(spark, _unpack_archive(spark, tables), staging_dir)
    return spark.read.schema(SOURCED_REVIEWS).parquet(
        table_path(staging_dir, "reviews")
    )


def scan_review_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Read all records from the accepted CSV shards as strings, with their source file name."""
    return scan_shards(spark, _unpack_archive(spark, tables)).records


def check_shard_headers(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each landed file would be loaded, and how many records it would yield."""
    scan = scan_shards(spark, _unpack_archive(spark, tables))
    return cleaning.summarise_shards(scan.files, scan.records)


def scan_catalog_export(spark: SparkSession, tables: str) -> DataFrame:
    """Round-trip the catalog export through the ingest CSV reader to check names are preserved."""
    landing_dir = scratch_folder(spark)
    overwrite_csv(read_table(spark, tables, "raw_products"), landing_dir, CATALOG_NAME)
    return read_catalog_export(spark, landing_dir)


SCAN_CATALOG_EXPORT_SQL = "SELECT nullif(COLUMNS(*), '') FROM raw_products"


def clean_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Cast raw reviews to their target types, keeping those with customer, product, rating and date."""
    return cleaning.clean_reviews(read_table(spark, tables, "raw_reviews"))


CLEAN_REVIEWS_SQL = build_statement("SELECT * FROM clean")


def quarantine_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine the records rejected by cleaning, with reasons, so that they can be repaired."""
    rejected = cleaning.get_rejected_records(read_table(spark, tables, "raw_reviews"))
    return replace_table(rejected, scratch_folder(spark), "quarantine")


QUARANTINE_REVIEWS_SQL = f"""
SELECT *, concat_ws(',',
    CASE WHEN ifnull(author_id, '') = '' THEN 'missing_author_id' END,
    CASE WHEN ifnull(product_id, '') = '' THEN 'missing_product_id' END,
    CASE WHEN ifnull(rating, '') = '' THEN 'missing_rating'
         WHEN {to_int("rating")} IS NULL THEN 'malformed_rating' END,
    CASE WHEN ifnull(submission_time, '') = '' THEN 'missing_submission_time'
         WHEN {to_date("submission_time")} IS NULL THEN 'malformed_submission_time' END) AS reasons
FROM raw_reviews WHERE reasons <> ''"""


def type_products(spark: SparkSession, tables: str) -> DataFrame:
    """Cast the catalog export to its target types, keeping every row."""
    return cleaning.cast_products(read_table(spark, tables, "raw_products"))


TYPE_PRODUCTS_SQL = build_statement("SELECT * FROM typed_products")


def cast_loss_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count missing and malformed values per delivery date and column to detect upstream faults."""
    return cleaning.count_conversion_failures(
        read_table(spark, tables, "raw_reviews"), "delivery_date"
    )


CAST_LOSS_PROFILE_SQL = f"""
SELECT delivery_date, column_name, count(*) AS n_rows,
       count(*) FILTER (ifnull(v, '') = '') AS n_missing,
       count(*) FILTER (v <> '' AND CASE column_name
           WHEN 'rating' THEN {to_int("v")} IS NULL
           WHEN 'is_recommended' THEN {to_double("v")} IS NULL
           WHEN 'submission_time' THEN {to_date("v")} IS NULL END) AS n_malformed
FROM raw_reviews UNPIVOT INCLUDE NULLS (v FOR column_name IN (
    author_id, product_id, rating, is_recommended, submission_time, skin_type, skin_tone))
GROUP BY 1, 2"""


def ingest_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw, clean and catalog row counts used to reconcile a load."""
    raw_reviews, raw_products = (
        read_table(spark, tables, name) for name in ("raw_reviews", "raw_products")
    )
    return cleaning.count_loaded_rows(raw_reviews, raw_products)


INGEST_COUNTS_SQL = build_statement("""
SELECT (SELECT count(*) FROM raw_reviews) AS raw_review_rows,
       (SELECT count(*) FROM clean) AS clean_review_rows,
       (SELECT count(*) FROM raw_products) AS product_rows""")


def raw_rating_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count loaded reviews per rating, before deduplication."""
    return reports.rating_counts(read_table(spark, tables, "reviews"))


RAW_RATING_COUNTS_SQL = (
    "SELECT rating, count(*) AS count FROM reviews GROUP BY 1\nORDER BY 1"
)


def raw_skin_type_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count loaded reviews per reported skin type, before deduplication."""
    return reports.value_counts(read_table(spark, tables, "reviews"), "skin_type")


RAW_SKIN_TYPE_COUNTS_SQL = """
SELECT skin_type, count(*) AS count FROM reviews GROUP BY 1
ORDER BY 2 DESC, 1 NULLS FIRST"""


def catalog_key_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit the catalog export for missing keys and for duplicates that would cause join fan-out."""
    raw_products, reviews = (
        read_table(spark, tables, name) for name in ("raw_products", "reviews")
    )
    return audits.audit_catalog_keys(raw_products, reviews)


CATALOG_KEY_AUDIT_SQL = """
SELECT product_id, ifnull(c.n, 0) AS n_catalog_rows, ifnull(r.n, 0) AS n_review_rows,
       CASE WHEN c.n > 1 THEN 'repeated' WHEN c.n IS NULL THEN 'uncatalogued'
            WHEN r.n IS NULL THEN 'unreviewed' ELSE 'ok' END AS status
FROM (SELECT product_id, count(*) AS n FROM raw_products GROUP BY 1) c
FULL JOIN (SELECT product_id, count(*) AS n FROM reviews GROUP BY 1) r USING (product_id)
WHERE product_id <> ''"""


def review_value_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count invalid values, unknown products and duplicates in the stored reviews."""
    reviews, products = (
        read_table(spark, tables, name) for name in ("reviews", "products")
    )
    return audits.audit_reviews(reviews, products)


REVIEW_VALUE_AUDIT_SQL = """
SELECT *, (SELECT count(*) FROM reviews) AS n_rows FROM (
    SELECT 'rating_out_of_range' AS check_name, count(*) AS n_found
    FROM reviews WHERE rating NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'flag_not_binary', count(*) FROM reviews WHERE is_recommended NOT IN (0, 1)
    UNION ALL SELECT 'unknown_skin_type', count(*)
    FROM reviews WHERE skin_type NOT IN ('combination', 'dry', 'normal', 'oily')
    UNION ALL SELECT 'uncatalogued_product', count(*)
    FROM reviews ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'exact_repeat',
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) FROM reviews
    UNION ALL SELECT 'repeated_pair',
        count(*) - count(DISTINCT (author_id, product_id)) FROM reviews
    UNION ALL SELECT 'same_day_conflict', count(*) FROM (
        SELECT 1 FROM (
            SELECT DISTINCT * FROM reviews
            QUALIFY review_date = max(review_date) OVER (PARTITION BY author_id, product_id))
        GROUP BY author_id, product_id HAVING count(*) > 1))"""

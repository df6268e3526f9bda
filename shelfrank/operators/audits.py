"""Data quality checks for issues that ingestion does not catch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.measures import total
from shelfrank.operators.groups import (
    Groups,
    apply_per_key,
    union_with_label,
    union_all,
)
from shelfrank.schemas import CUSTOMER, PAIR, PRODUCT, REVIEWS
from shelfrank.settings import SKIN_TYPES


def audit_catalog_keys(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reconcile a catalog export with the reviews, returning row counts and status per product."""
    product_ids = union_with_label(
        "source",
        {"catalog": catalog.select(PRODUCT), "review": reviews.select(PRODUCT)},
    )
    n_catalog_rows = F.count_if(F.col("source") == "catalog")
    n_review_rows = F.count_if(F.col("source") == "review")
    status = (
        F.when(n_catalog_rows > 1, "repeated")
        .when(n_catalog_rows == 0, "uncatalogued")
        .when(n_review_rows == 0, "unreviewed")
        .otherwise("ok")
    )
    return (
        product_ids.filter(F.col(PRODUCT) != "")
        .groupBy(PRODUCT)
        .agg(
            n_catalog_rows.alias("n_catalog_rows"),
            n_review_rows.alias("n_review_rows"),
            status.alias("status"),
        )
    )


def audit_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per data quality check on the stored reviews, with its violation count."""
    duplicate_counts = apply_per_key(reviews, CUSTOMER, _count_duplicates)
    counts = union_all(
        [_count_anomalies_per_product(reviews, products), duplicate_counts]
    ).drop(*PAIR)
    totals = counts.select([total(name).alias(name) for name in counts.columns])
    checks = totals.unpivot("n_rows", None, "check_name", "n_found")
    return checks.select("check_name", "n_found", "n_rows")


def _count_anomalies_per_product(reviews: DataFrame, products: DataFrame) -> DataFrame:
    per_product = reviews.groupBy(PRODUCT).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~F.col("rating").between(1, 5)).alias("rating_out_of_range"),
        F.count_if(~F.col("is_recommended").isin(0.0, 1.0)).alias("flag_not_binary"),
        F.count_if(~F.col("skin_type").isin(*SKIN_TYPES)).alias("unknown_skin_type"),
    )
    catalog_ids = products.select(PRODUCT, F.lit(True).alias("is_listed")).distinct()
    return (
        per_product.join(catalog_ids, PRODUCT, "left")
        .withColumn(
            "uncatalogued_product", F.when(F.isnull("is_listed"), F.col("n_rows"))
        )
        .drop("is_listed")
    )


def _count_duplicates(reviews: DataFrame, customers: Groups) -> DataFrame:
    """Return partial duplicate counts. Hot keys need partial aggregation to avoid skew."""
    return (
        _count_duplicates_by_aggregation(reviews)
        if customers.are_hot
        else _count_duplicates_by_window(reviews)
    )


def _count_duplicates_by_window(reviews: DataFrame) -> DataFrame:
    """Flag duplicates with window functions over one sort, avoiding a hash table per aggregation.

    Identical rows share a rank. A customer-product pair has a conflict if its two latest distinct
    versions have the same review date.
    """
    value_cols = reviews.select(REVIEWS.names).drop(*PAIR, "review_date").columns
    window = Window.partitionBy(PAIR).orderBy(F.desc("review_date"), *value_cols)
    row_number = F.row_number().over(window)
    version_rank = F.dense_rank().over(window)
    is_exact_duplicate = row_number > F.rank().over(window)
    is_same_day = F.lag("review_date").over(window) == F.col("review_date")
    checks = {
        "exact_repeat": is_exact_duplicate,
        "repeated_pair": row_number > 1,
        "same_day_conflict": (version_rank == 2) & ~is_exact_duplicate & is_same_day,
    }
    return reviews.select(
        *PAIR, *(flag.cast("long").alias(name) for name, flag in checks.items())
    )


def _count_duplicates_by_aggregation(reviews: DataFrame) -> DataFrame:
    """Count duplicates by grouping on the full row, then on pair and date, then on pair."""
    version_counts = reviews.groupBy(REVIEWS.names).count()
    daily_counts = version_counts.groupBy(*PAIR, "review_date").agg(
        F.sum("count").alias("n_copies"), F.count("*").alias("n_versions")
    )
    return daily_counts.groupBy(PAIR).agg(
        (F.sum("n_copies") - F.sum("n_versions")).alias("exact_repeat"),
        (F.sum("n_copies") - 1).alias("repeated_pair"),
        (F.max_by("n_versions", "review_date") > 1)
        .cast("long")
        .alias("same_day_conflict"),
    )

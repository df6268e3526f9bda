"""Approximate statistics from fixed-size sketches, for sizing a job before running it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.measures import review_month
from shelfrank.operators.interactions import get_reviewed_pairs
from shelfrank.schemas import CUSTOMER, PAIR, PRODUCT

# 2^14 HyperLogLog buckets: at most 16 kB, with a standard error of 0.8%.
SKETCH_BITS = 14
PERCENTILES = (25, 50, 75, 90, 95, 99)
# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# This many counters keeps a product's count error below 0.03% of all rows, for any input order.
TRACKED_PRODUCTS = 10_000
HEAVY_HITTER_SHARE = 0.0045


def _distinct_sketch(*columns: str) -> Column:
    # Hash to preserve column boundaries and to count empty strings, which the sketch would skip.
    return F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)


def estimate_corpus_counts(reviews: DataFrame) -> DataFrame:
    """Count rows exactly and estimate the number of distinct pairs, customers and products."""
    distinct_keys = {
        "interactions": PAIR,
        "customers": [CUSTOMER],
        "products": [PRODUCT],
    }
    estimates = [
        F.hll_sketch_estimate(_distinct_sketch(*columns)).alias(f"approx_{name}")
        for name, columns in distinct_keys.items()
    ]
    return reviews.agg(F.count("*").alias("n_rows"), *estimates)


def build_monthly_sketches(reviews: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable HyperLogLog sketch of `customers` per month."""
    return reviews.groupBy(review_month()).agg(
        F.count("*").alias("n_rows"), _distinct_sketch(CUSTOMER).alias("customers")
    )


def estimate_customers_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches to row counts and customer estimates by month, year and all time."""
    periods = {
        "month": F.format_string("%04d-%02d", F.year("month"), F.month("month")),
        "year": F.format_string("%04d", F.year("month")),
        "all": F.lit("all"),
    }
    period_structs = [
        F.struct(F.lit(level).alias("level"), period.alias("period"))
        for level, period in periods.items()
    ]
    return (
        monthly_sketches.select(
            F.inline(F.array(period_structs)), "n_rows", "customers"
        )
        .groupBy("level", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def activity_percentiles(
    reviews: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of interactions per customer and per product, without interpolation."""
    side = F.when(F.col(CUSTOMER).isNotNull(), "customer").otherwise("product")
    quantiles = [percentile / 100 for percentile in percentiles]
    counts_by_id = (
        get_reviewed_pairs(reviews).groupingSets([[CUSTOMER], [PRODUCT]], *PAIR).count()
    )
    stats_by_side = counts_by_id.groupBy(side.alias("side")).agg(
        F.count("*").alias("n_ids"),
        F.percentile_approx("count", quantiles, PERCENTILE_ACCURACY).alias("counts"),
    )
    exploded = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "counts"))
    result = stats_by_side.select(
        "side", "n_ids", exploded.alias("percentile", "n_interactions")
    )
    return result.select("side", "percentile", "n_ids", "n_interactions")


def find_heavy_hitters(
    reviews: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find products with at least `min_share` of the rows, estimated by a frequent-items sketch."""
    k = min(2 * int(1 / min_share), TRACKED_PRODUCTS)
    top_k = F.call_function("approx_top_k", PRODUCT, F.lit(k), F.lit(TRACKED_PRODUCTS))
    return (
        reviews.agg(F.count("*").alias("n_rows"), top_k.alias("top"))
        .select("n_rows", F.inline("top"))
        .filter(F.col("count") >= min_share * F.col("n_rows"))
        .select(F.col("item").alias(PRODUCT), F.col("count").alias("approx_rows"))
    )

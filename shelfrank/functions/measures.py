"""Expressions shared by the statistics, reports and ranking metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Activity bucket labels, keyed by the minimum number of reviewed products.
ACTIVITY_BUCKETS = {1: "1", 2: "2", 3: "3-4", 5: "5-9", 10: "10+"}

STATISTIC_DECIMALS = 3
METRIC_DECIMALS = 4
SIMILARITY_DECIMALS = 6


def activity_bucket(n_products: Column) -> Column:
    """Return the activity bucket label for a customer's product count."""
    cases = [
        F.when(n_products >= lower_bound, label)
        for lower_bound, label in ACTIVITY_BUCKETS.items()
    ]
    return F.coalesce(*reversed(cases))


def review_month() -> Column:
    """Truncate `review_date` to the first day of the month, aliased as `month`."""
    return F.trunc("review_date", "month").alias("month")


def round_statistic(value: Column) -> Column:
    """Round a statistic for reporting, with ties away from zero (HALF_UP)."""
    return F.round(value, STATISTIC_DECIMALS)


def round_metric(value: Column) -> Column:
    """Round a quality metric for reporting, with ties to even (HALF_EVEN)."""
    return F.bround(value, METRIC_DECIMALS)


def discounted_gain(position: Column) -> Column:
    """Return the discounted gain of a hit at a 1-based position, or 0 for a miss (0 or null)."""
    return F.when(position > 0, 1 / F.log2(position + 1)).otherwise(0.0)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))

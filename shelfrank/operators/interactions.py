"""Build interactions from reviews: one row per customer and product, with customer features.

Pair-level operations are reduced map-side and then shuffled by both ids, which avoids skew. Those
that need a customer's full history are shuffled once, by customer, through `apply_per_key`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.measures import activity_bucket
from shelfrank.operators.groups import Groups, first_per_group, apply_per_key
from shelfrank.partitioning import hide_partitioning
from shelfrank.schemas import CUSTOMER, PAIR, SKIN_TYPE
from shelfrank.sources.scratch import materialize

RATING_COLUMNS = [*PAIR, "rating", "review_date"]

# Sort order for deduplicating a pair's reviews: latest first, with the other columns as tiebreakers.
REVIEW_DEDUP_ORDER = {
    "review_date": F.desc,
    "rating": F.desc,
    "is_recommended": F.desc_nulls_last,
    "skin_type": F.asc_nulls_last,
    "skin_tone": F.asc_nulls_last,
}
# The date and rating are packed into one 64-bit integer, with the rating in these low bits.
RATING_BITS = 32


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review for each customer-product pair.

    Same-day ties are broken by the remaining review columns, nulls last, so the result does not
    depend on row order. Sort columns missing from `reviews` are ignored.
    """
    order_by = [
        sort_fn(name)
        for name, sort_fn in REVIEW_DEDUP_ORDER.items()
        if name in reviews.columns
    ]
    return first_per_group(reviews, PAIR, order_by)


def get_latest_ratings(reviews: DataFrame) -> DataFrame:
    """Deduplicate like `get_latest_reviews`, returning only each pair's rating and date.

    Packing both into one integer allows a plain `max` aggregate, which avoids a sort.
    """
    sign_offset = 2 ** (RATING_BITS - 1)
    epoch_day = F.unix_date("review_date").cast("long")
    max_packed = F.max(
        F.shiftleft(epoch_day, RATING_BITS) + F.col("rating") + sign_offset
    )
    return reviews.groupBy(PAIR).agg(
        (max_packed.bitwiseAND(2**RATING_BITS - 1) - sign_offset)
        .cast("int")
        .alias("rating"),
        F.date_from_unix_date(F.shiftright(max_packed, RATING_BITS).cast("int")).alias(
            "review_date"
        ),
    )


def get_reviewed_pairs(reviews: DataFrame) -> DataFrame:
    """Return the distinct customer-product pairs."""
    return reviews.select(PAIR).distinct()


def add_customer_features(interactions: DataFrame, groups: Groups) -> DataFrame:
    """Add each customer's interaction count and most frequent non-null skin type (ties: smallest).

    All interactions are counted, so one that is later held out leaks into the skin type. Use
    `compute_point_in_time_features` to avoid that leakage.
    """
    return groups.add_totals(
        interactions,
        user_review_count=F.count("*"),
        user_skin_type=F.mode("skin_type", deterministic=True),
    )


def build_interactions(reviews: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Return the latest reviews with customer features. See `apply_per_key` for `n_tasks`."""

    def deduplicate_and_enrich(df: DataFrame, groups: Groups) -> DataFrame:
        return add_customer_features(get_latest_reviews(df), groups)

    return apply_per_key(reviews, CUSTOMER, deduplicate_and_enrich, n_tasks=n_tasks)


def build_customer_profiles(interactions: DataFrame) -> DataFrame:
    """Return one row per customer with their features and activity bucket."""
    customers = interactions.select(CUSTOMER, "user_review_count", SKIN_TYPE).distinct()
    return customers.withColumn(
        "reviews_per_customer", activity_bucket(F.col("user_review_count"))
    )


def compute_point_in_time_features(reviews: DataFrame) -> DataFrame:
    """Return each interaction with customer features computed from strictly earlier dates."""

    def compute_features(df: DataFrame, groups: Groups) -> DataFrame:
        interactions = get_latest_reviews(df).select(*PAIR, "review_date", "skin_type")
        if not groups.are_hot:
            return _add_prior_features(interactions.withColumn("count", F.lit(1)))
        # Pre-aggregate by date and skin type, so the date range bounds a hot customer's window.
        day_keys = [CUSTOMER, "review_date"]
        interactions = materialize(interactions)
        daily_features = _add_prior_features(
            interactions.groupBy(*day_keys, "skin_type").count()
        )
        return interactions.join(
            hide_partitioning(daily_features.drop("skin_type").distinct()), day_keys
        )

    return apply_per_key(reviews, CUSTOMER, compute_features).select(
        *PAIR,
        "review_date",
        "prior_review_count",
        "prior_skin_type",
        F.coalesce("skin_type", "prior_skin_type").alias("filled_skin_type"),
    )


def _add_prior_features(df: DataFrame) -> DataFrame:
    """Replace the `count` weight column with features from the customer's earlier dates.

    Running counts never decrease, so the mode is the skin type with the highest count seen so far.
    """
    epoch_day = F.unix_date("review_date")
    skin_type_window = Window.partitionBy(CUSTOMER, "skin_type").orderBy(epoch_day)
    prior_window = (
        Window.partitionBy(CUSTOMER)
        .orderBy(epoch_day)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    sort_key = F.when(
        F.col("skin_type").isNotNull(), F.struct(-F.col("votes"), "skin_type")
    )
    return (
        df.withColumn("votes", F.sum("count").over(skin_type_window))
        .withColumns(
            {
                "prior_review_count": F.coalesce(
                    F.sum("count").over(prior_window), F.lit(0)
                ),
                "prior_skin_type": F.min(sort_key).over(prior_window)["skin_type"],
            }
        )
        .drop("count", "votes")
    )

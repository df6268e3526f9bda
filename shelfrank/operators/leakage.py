"""Data leakage diagnostics for holdout evaluation, and a leakage-free backtest."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.groups import Groups, apply_per_key, top_per_group
from shelfrank.operators.lists import collect_ranked_entries
from shelfrank.operators.splitting import Holdout, to_history
from shelfrank.partitioning import repartition_by_key
from shelfrank.schemas import CUSTOMER, PAIR, PRODUCT, SKIN_TYPE
from shelfrank.settings import MIN_REVIEWS, ListSettings
from shelfrank.sources.scratch import materialize


def measure_holdout_leakage(
    reviews: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Measure, per test customer, the training data not yet available at the time of their review.

    Reports counts of the customer's same-day rows, all later rows and later rows for the same
    product, and whether the held-out review changed the customer's skin type.
    """

    def build_history(df: DataFrame, groups: Groups) -> DataFrame:
        history = to_history(df, groups)
        prior_skin_type = F.when(F.col("recency") > 1, F.col("skin_type"))
        return groups.add_totals(
            history, type_before=F.mode(prior_skin_type, deterministic=True)
        )

    history = apply_per_key(reviews.drop("skin_tone"), CUSTOMER, build_history).select(
        *PAIR,
        "review_date",
        "user_review_count",
        "recency",
        (~F.col(SKIN_TYPE).eqNullSafe(F.col("type_before"))).alias("skin_type_changed"),
    )
    holdout = Holdout.of_history(materialize(history), min_reviews)
    same_day_counts = holdout.seen.groupBy(CUSTOMER, "review_date").agg(
        F.count("*").alias("n_same_day")
    )
    leakage_cols = [
        "n_same_day",
        "n_later",
        "n_later_same_product",
        "skin_type_changed",
    ]
    return (
        holdout.test.join(_count_future_rows(holdout, [], "n_later"), "review_date")
        .join(
            _count_future_rows(holdout, [PRODUCT], "n_later_same_product"),
            [PRODUCT, "review_date"],
        )
        .join(same_day_counts, [CUSTOMER, "review_date"], "left")
        .fillna(0, "n_same_day")
        .select(*PAIR, "review_date", *leakage_cols)
    )


def _count_future_rows(holdout: Holdout, keys: list[str], output_col: str) -> DataFrame:
    """Count later training rows per `keys` and date, using a running sum of daily counts."""
    daily_counts = holdout.rows.groupBy(*keys, "review_date").agg(
        F.count_if(~F.col("is_test")).alias("n")
    )
    window = Window.partitionBy(*keys).orderBy(F.desc("review_date"))
    return daily_counts.withColumn(
        output_col, F.sum("n").over(window) - F.col("n")
    ).drop("n")


def label_same_day_activity(holdout: Holdout) -> DataFrame:
    """Label each test pair by its closest match among the customer's other reviews.

    The `company` column is 'same day and rating' (typical of a size variant of the held-out
    product), 'same day' or 'none'.
    """
    day_keys = [CUSTOMER, "review_date"]
    test_product = F.max(F.when(F.col("is_test"), F.col(PRODUCT))).alias(PRODUCT)
    rating_counts = holdout.tested.groupBy(*day_keys, "rating").agg(
        test_product, F.count("*").alias("n")
    )
    label = (
        F.when(
            F.bool_or(F.isnotnull(PRODUCT) & (F.col("n") > 1)), "same day and rating"
        )
        .when(F.sum("n") > 1, "same day")
        .otherwise("none")
    )
    daily_labels = rating_counts.groupBy(day_keys).agg(
        F.max(PRODUCT).alias(PRODUCT), label.alias("company")
    )
    return daily_labels.dropna(subset=PRODUCT).select(*PAIR, "company")


def run_monthly_backtest(
    reviews: DataFrame, lists: ListSettings = ListSettings()
) -> DataFrame:
    """Compute the monthly hit rate of point-in-time popularity lists on each pair's first review.

    All months run in one query plan without building the lists. An event is a hit if its product's
    pool rank, minus higher-ranked products the customer already reviewed, is within the list length.
    """
    first_month = F.trunc(F.min("review_date"), "month").alias("month")
    events = materialize(
        apply_per_key(
            reviews, CUSTOMER, lambda df, _: df.groupBy(PAIR).agg(first_month)
        )
    )
    counts = materialize(events.groupBy(PRODUCT, "month").count())
    pools = materialize(_build_monthly_pools(counts, lists.pool_size))

    # Only products that appear in a pool matter, which bounds each history by months x pool size.
    pool_events = events.join(
        pools.select(F.explode("pool").alias(PRODUCT)), PRODUCT, "left_semi"
    )
    prior_window = Window.partitionBy(CUSTOMER).orderBy(F.unix_date("month"))
    prior_window = prior_window.rangeBetween(Window.unboundedPreceding, -1)
    rank = F.array_position("pool", F.col(PRODUCT)).cast("int")
    n_skipped = F.size(F.array_intersect(F.slice("pool", 1, rank), "had"))
    is_candidate = rank.between(1, lists.length + F.size("had"))
    hits = (
        repartition_by_key(pool_events, CUSTOMER, events.count())
        .withColumn("had", F.collect_list(PRODUCT).over(prior_window))
        .join(pools, "month")
        .filter(is_candidate & (rank - n_skipped <= lists.length))
        .groupBy("month")
        .agg(F.count("*").alias("n_hits"))
    )
    monthly_totals = counts.groupBy("month").agg(F.sum("count").alias("n_events"))
    metrics = monthly_totals.join(hits, "month", "left").fillna(0, "n_hits")
    return metrics.withColumn("hit_rate", F.col("n_hits") / F.col("n_events")).orderBy(
        "month"
    )


def _build_monthly_pools(counts: DataFrame, pool_size: int) -> DataFrame:
    """Build each month's candidate `pool`: a ranked array of products with the most prior events."""
    product_window = Window.partitionBy(PRODUCT).orderBy("month")
    running_totals = counts.select(
        PRODUCT,
        F.col("month").alias("since"),
        F.lead("month").over(product_window).alias("until"),
        F.sum("count").over(product_window).alias("score"),
    )
    order_by = [F.desc("score"), PRODUCT]
    # Scores never decrease, so a row outside its month's top `pool_size` cannot enter a later pool.
    candidates = top_per_group(running_totals, ["since"], order_by, pool_size)
    all_months = counts.agg(F.collect_set("month")).scalar()
    effective_months = F.filter(
        "calendar",
        lambda month: (month > F.col("since")) & (month <= F.coalesce("until", month)),
    )
    monthly_scores = candidates.withColumn("calendar", all_months).select(
        PRODUCT, "score", F.explode(effective_months).alias("month")
    )
    ranked = top_per_group(monthly_scores, ["month"], order_by, pool_size)
    return ranked.groupBy("month").agg(collect_ranked_entries()[PRODUCT].alias("pool"))

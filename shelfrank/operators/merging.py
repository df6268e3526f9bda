"""Incrementally merge a delivery into stored results, recomputing only the affected rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.measures import round_statistic
from shelfrank.operators.groups import (
    Groups,
    first_per_group,
    apply_per_key,
    union_with_label,
    union_all,
)
from shelfrank.operators.interactions import (
    add_customer_features,
    build_interactions,
    get_latest_reviews,
)
from shelfrank.schemas import CUSTOMER, PRODUCT, REVIEWS


@dataclass(frozen=True)
class Revision:
    """Snapshots of all stored rows for a delivery's customers or pairs, `before` and `after` it."""

    before: DataFrame
    after: DataFrame


def merge_interactions(
    interactions: DataFrame, delivered: DataFrame, n_tasks: int | None = None
) -> DataFrame:
    """Upsert a delivery of cleaned reviews into the affected customers' interactions.

    The latest review for each pair is kept regardless of arrival time, so the merge is idempotent
    and independent of delivery order.
    """
    reviews = union_all(df.select(REVIEWS.names) for df in (interactions, delivered))
    return build_interactions(reviews, n_tasks)


def revise_interactions(
    versions: DataFrame, delivered: DataFrame, n_tasks: int
) -> DataFrame:
    """Compute both snapshots of a delivery's `Revision` in one shuffle, labeled by `side`.

    `versions` holds stored interactions for any customers. Each customer's latest `part` is current.
    """

    def build_snapshots(df: DataFrame, groups: Groups) -> DataFrame:
        is_new = F.isnull("part")
        flagged = groups.add_totals(
            df, last_part=F.max("part"), is_touched=F.max(is_new)
        )
        affected = flagged.filter(
            F.col("is_touched") & (is_new | (F.col("part") == F.col("last_part")))
        )
        # Recompute features, since Spark reuses the shuffle only if both sides need the same columns.
        snapshots = {
            "before": affected.filter(~is_new),
            "after": get_latest_reviews(affected),
        }
        reviews = {
            side: snapshot.select(REVIEWS.names) for side, snapshot in snapshots.items()
        }
        enriched = {
            side: add_customer_features(snapshot, groups)
            for side, snapshot in reviews.items()
        }
        return union_with_label("side", enriched)

    combined = union_all(
        [versions.select(*REVIEWS.names, "part"), delivered.select(REVIEWS.names)]
    )
    return apply_per_key(combined, CUSTOMER, build_snapshots, n_tasks=n_tasks)


def classify_changes(
    before: DataFrame, after: DataFrame, keys: list[str], compare_cols: list[str]
) -> DataFrame:
    """Classify each row of `after` as 'inserted', 'updated' or 'unchanged', matching on `keys`."""
    previous = before.select(*keys, F.struct(compare_cols).alias("old"))
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.col("old").eqNullSafe(F.struct(compare_cols)), "unchanged")
        .otherwise("updated")
    )
    return after.join(previous, keys, "left").select(
        *keys, change_type.alias("outcome")
    )


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate a typed export, keeping the highest `loves_count`, then price."""
    label_cols = (
        "product_name",
        "brand_name",
        "primary_category",
        "secondary_category",
    )
    order_by = [
        *map(F.desc_nulls_last, ("loves_count", "price_usd")),
        *map(F.asc_nulls_last, label_cols),
    ]
    return first_per_group(products.dropna(subset=PRODUCT), [PRODUCT], order_by)


def update_counts(
    counts: DataFrame, revision: Revision, *group_by: Column | str
) -> DataFrame:
    """Apply a revision to the interaction `count` for each combination of `group_by`.

    Grouping by rating lets means be derived from integer counts. Retracting a review is then
    exact, whereas subtracting from a stored mean or a floating-point sum would accumulate error.
    """
    deltas = [
        df.select(*group_by, F.lit(sign).alias("count"))
        for df, sign in ((revision.before, -1), (revision.after, 1))
    ]
    group_cols = [name for name in counts.columns if name != "count"]
    updated = (
        union_all([counts, *deltas])
        .groupBy(group_cols)
        .agg(F.sum("count").alias("count"))
    )
    return updated.filter(F.col("count") != 0)


def weighted_mean(column: str) -> Column:
    """Return an aggregate for the rounded mean of non-null values, weighted by `count`."""
    weight = F.when(F.isnotnull(column), F.col("count"))
    return round_statistic(F.sum(F.col(column) * weight) / F.sum(weight))


def weighted_review_aggregates() -> list[Column]:
    """Return the `n_reviews` and `avg_rating` aggregates, weighted by `count`."""
    return [
        F.sum("count").alias("n_reviews"),
        weighted_mean("rating").alias("avg_rating"),
    ]

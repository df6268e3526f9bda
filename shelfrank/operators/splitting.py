"""Train/test splits of reviews for offline evaluation of recommendations."""

import sys
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.groups import (
    Groups,
    Order,
    first_per_group,
    apply_per_key,
    top_per_group,
    union_all,
    semi_join,
)
from shelfrank.operators.interactions import (
    RATING_COLUMNS,
    add_customer_features,
    build_interactions,
    get_latest_reviews,
)
from shelfrank.partitioning import hide_partitioning
from shelfrank.schemas import CUSTOMER, PAIR, PRODUCT, SKIN_TYPE
from shelfrank.settings import MIN_REVIEWS
from shelfrank.sources.scratch import materialize

TRAINING_SHARE = 0.9


@dataclass(frozen=True)
class Holdout:
    """A train/test split, with both sets in `rows` and test rows flagged by `is_test`.

    `tested` holds the training and test rows of the test customers only.
    """

    rows: DataFrame
    tested: DataFrame

    @classmethod
    def of_tables(cls, train: DataFrame, test: DataFrame) -> "Holdout":
        """Build a holdout from separate training and test DataFrames."""
        train = train.withColumn("is_test", F.lit(False))
        test = test.withColumn("is_test", F.lit(True))
        return cls(
            union_all([train, test]),
            union_all([semi_join(train, CUSTOMER, test), test]),
        )

    @classmethod
    def of_history(
        cls, history: DataFrame, min_reviews: int = MIN_REVIEWS, recency: int = 1
    ) -> "Holdout":
        """Hold out one interaction for each customer with at least `min_reviews` reviews.

        Defaults to the latest interaction. `recency=2` holds out the second latest for validation
        and excludes the latest from both sets. Materialize `history` first if it is read more than
        once.
        """
        is_eligible = F.col("user_review_count") >= min_reviews
        df = history.filter(~is_eligible | (F.col("recency") >= recency))
        df = df.withColumn("is_test", is_eligible & (F.col("recency") == recency))
        return cls(df, df.filter(is_eligible))

    @classmethod
    def of_split_history(cls, train: DataFrame, test: DataFrame) -> "Holdout":
        """Build a holdout from `split_interactions` output, selecting test customers by filter."""
        (min_reviews,) = test.agg(F.min("user_review_count")).first()
        return cls.of_history(train.unionByName(test), min_reviews or sys.maxsize)

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.filter(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        """The test set used to evaluate recommendations."""
        return self.tested.filter(F.col("is_test"))

    @property
    def seen(self) -> DataFrame:
        """The test customers' training rows, which must be excluded from their recommendations."""
        return self.tested.filter(~F.col("is_test"))


def _newest_first() -> Order:
    return [F.desc("review_date"), PRODUCT]


def add_recency(interactions: DataFrame, customers: Groups) -> DataFrame:
    """Add `recency`, a row number per customer: latest first, ties broken by product id string."""
    return customers.add_numbers(interactions, "recency", _newest_first())


def split_interactions(
    interactions: DataFrame,
    min_reviews: int = MIN_REVIEWS,
    encode: Callable[[DataFrame], DataFrame] = lambda df: df,
    n_buckets: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split stored interactions into training and test sets with independent query plans.

    Only the training set needs `recency` for all customers; test rows are selected before the
    shuffle. `encode` adds columns while the data is partitioned by customer, so a join on that key
    needs no extra shuffle. Input already bucketed by customer into `n_buckets` is not reshuffled.
    """
    history = apply_per_key(
        interactions,
        CUSTOMER,
        lambda df, groups: encode(add_recency(df, groups)),
        n_tasks=n_buckets,
    )
    train = Holdout.of_history(history, min_reviews).train
    eligible = interactions.filter(F.col("user_review_count") >= min_reviews)
    return train, encode(
        top_per_group(eligible, [CUSTOMER], _newest_first(), 1, "recency")
    )


def to_history(reviews: DataFrame, customers: Groups) -> DataFrame:
    """Apply the `build_history` transform, for use inside a larger `apply_per_key` transform."""
    return add_recency(
        add_customer_features(get_latest_reviews(reviews), customers), customers
    )


def build_history(reviews: DataFrame) -> DataFrame:
    """Build interactions with customer features and `recency` in one shuffle of the reviews."""
    return apply_per_key(reviews, CUSTOMER, to_history)


def materialize_history(reviews: DataFrame) -> DataFrame:
    """Materialize the `build_history` columns that recommenders use, so they are computed once."""
    history = build_history(reviews.drop("skin_tone"))
    return materialize(
        history.select(*RATING_COLUMNS, "user_review_count", SKIN_TYPE, "recency")
    )


def split_label(min_reviews: int = MIN_REVIEWS) -> Column:
    """Return a `split` column labelling history rows 'train' or 'test' as in `Holdout.of_history`."""
    is_held_out = (F.col("recency") == 1) & (F.col("user_review_count") >= min_reviews)
    return F.when(is_held_out, "test").otherwise("train").alias("split")


def cutoff_date(reviews: DataFrame, fraction: float = TRAINING_SHARE) -> Column:
    """Return the earliest date by which `fraction` of the reviews were written, as a literal.

    The percentile is exact but still cheap: each task emits only one count per calendar day.
    """
    quantile = F.expr(
        f"percentile_disc({fraction:f}) WITHIN GROUP (ORDER BY unix_date(review_date))"
    )
    (epoch_day,) = reviews.agg(quantile).first()
    return F.date_from_unix_date(F.lit(epoch_day).cast("int"))


def split_by_date(reviews: DataFrame, cutoff: Column) -> DataFrame:
    """Return one row per customer-product pair, with `split` assigned by a global cutoff date.

    A pair reviewed on or before the cutoff is 'train' and keeps its latest review up to that date.
    Any other pair keeps its earliest review, and is 'test' if the customer has training rows,
    otherwise 'cold'.
    """
    in_train_period = F.col("review_date") <= cutoff
    dedup_order = [
        in_train_period.desc(),
        F.abs(F.datediff("review_date", cutoff)),
        F.desc("rating"),
    ]

    def deduplicate_and_flag_known(df: DataFrame, customers: Groups) -> DataFrame:
        pairs = first_per_group(df, PAIR, dedup_order)
        return customers.add_totals(pairs, is_known=F.max(in_train_period))

    split = (
        F.when(in_train_period, "train")
        .when(F.col("is_known"), "test")
        .otherwise("cold")
    )
    return apply_per_key(
        reviews.select(RATING_COLUMNS), CUSTOMER, deduplicate_and_flag_known
    ).select(*RATING_COLUMNS, split.alias("split"), cutoff.alias("cutoff_date"))


def hold_out_after(reviews: DataFrame, cutoff: Column) -> Holdout:
    """Build the `split_by_date` holdout, with no skin type leakage from after the cutoff."""
    in_train_period = F.col("review_date") <= cutoff
    train_interactions = build_interactions(
        reviews.filter(in_train_period).drop("skin_tone")
    )
    train = materialize(train_interactions.select(*PAIR, "rating", SKIN_TYPE))
    new_pairs = (
        reviews.filter(~in_train_period)
        .select(PAIR)
        .distinct()
        .join(train, PAIR, "left_anti")
    )
    train_customers = hide_partitioning(train.select(CUSTOMER, SKIN_TYPE).distinct())
    return Holdout.of_tables(
        train, materialize(new_pairs.join(train_customers, CUSTOMER))
    )

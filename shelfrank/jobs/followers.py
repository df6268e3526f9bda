"""Incremental updates to tables derived from interactions, for batch merges and streaming.

Each updater maintains a counts table alongside its result. A revision subtracts the affected
customers' old contributions and adds their new ones, so other customers' interactions are never
read. An updater must therefore run on every revision of its store, starting with the first.
"""

from collections.abc import Callable

from shelfrank.functions.measures import review_month
from shelfrank.operators.merging import (
    Revision,
    update_counts,
    weighted_mean,
    weighted_review_aggregates,
)
from shelfrank.operators.reports import TOP_PRODUCTS_PER_SKIN_TYPE
from shelfrank.operators.statistics import top_within_skin_type
from shelfrank.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    PRODUCT,
    PRODUCT_STATS,
    SKIN_TYPE,
    TABLES,
    TEXT,
    schema,
)
from shelfrank.sources.store import Store, Table

# Updates tables derived from the interactions, within the revision's transaction.
DerivedTableUpdater = Callable[[Store, Revision], None]

PRODUCT_COUNTS = Table(
    "product_tally",
    schema(product_id=TEXT, rating=INT, is_recommended=DOUBLE, count=LONG),
    key=(PRODUCT,),
)
PRODUCT_STATISTICS = Table("product_stats", PRODUCT_STATS, key=(PRODUCT,))
MONTHLY_COUNTS = Table("month_tally", schema(month=DATE, rating=INT, count=LONG))
MONTHLY_REPORT = Table(
    "reviews_by_month", schema(month=DATE, n_reviews=LONG, avg_rating=DOUBLE)
)
SKIN_TYPE_COUNTS = Table(
    "skin_type_tally",
    schema(user_skin_type=TEXT, product_id=TEXT, rating=INT, count=LONG),
)
SKIN_TYPE_RANKING = Table("top_products_by_skin_type", TABLES["product_skin_stats"])


def product_statistics(store: Store, revision: Revision) -> None:
    """Update review counts and averages for the products affected by the revision."""
    affected_counts = store.lookup(PRODUCT_COUNTS, revision.after)
    updated = update_counts(
        affected_counts, revision, PRODUCT, "rating", "is_recommended"
    )
    by_product = store.write(PRODUCT_COUNTS, updated).groupBy(PRODUCT)
    pct_recommended = weighted_mean("is_recommended").alias("pct_recommended")
    store.write(
        PRODUCT_STATISTICS,
        by_product.agg(*weighted_review_aggregates(), pct_recommended),
    )


def monthly_report(store: Store, revision: Revision) -> None:
    """Update the review count and mean rating per month.

    A customer-product pair with a newer review no longer counts toward its previous month.
    """
    updated = update_counts(
        store.read(MONTHLY_COUNTS), revision, review_month(), "rating"
    )
    by_month = store.write(MONTHLY_COUNTS, updated).groupBy("month")
    store.write(MONTHLY_REPORT, by_month.agg(*weighted_review_aggregates()))


def skin_type_ranking(store: Store, revision: Revision) -> None:
    """Update the most reviewed products per skin type.

    If a customer's skin type changes, all of their interactions move to the new type.
    """
    updated = update_counts(
        store.read(SKIN_TYPE_COUNTS), revision, SKIN_TYPE, PRODUCT, "rating"
    )
    counts = store.write(SKIN_TYPE_COUNTS, updated.dropna(subset=SKIN_TYPE))
    stats = counts.groupBy(SKIN_TYPE, PRODUCT).agg(*weighted_review_aggregates())
    store.write(
        SKIN_TYPE_RANKING, top_within_skin_type(stats, TOP_PRODUCTS_PER_SKIN_TYPE)
    )


DERIVED_TABLE_UPDATERS = (product_statistics, monthly_report, skin_type_ranking)

"""Jobs that merge an incremental delivery into stored tables.

Each job runs in a single transaction, so an interrupted job leaves the tables unchanged and can be
retried. The jobs are idempotent: reapplying a delivery changes no stored rows.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from shelfrank.concurrency import run_concurrently
from shelfrank.jobs.followers import DerivedTableUpdater
from shelfrank.operators import merging
from shelfrank.operators.indexing import IdDictionaries, index_ids
from shelfrank.operators.interactions import get_reviewed_pairs
from shelfrank.operators.merging import Revision
from shelfrank.schemas import (
    CUSTOMER,
    PAIR,
    PRODUCT,
    PRODUCT_ATTRIBUTES,
    REVIEWS,
    TABLES,
)
from shelfrank.settings import MAX_BUCKET_ROWS
from shelfrank.sources.scratch import materialize
from shelfrank.sources.store import Store, Table

INTERACTIONS = Table("interactions", TABLES["interactions"], key=(CUSTOMER,))
CATALOG = Table("products", TABLES["products"], key=(PRODUCT,))
CUSTOMER_IDS = Table("customer_ids", TABLES["customer_ids"], append=True)
PRODUCT_IDS = Table("product_ids", TABLES["product_ids"], append=True)
# At or above this ratio of incoming to stored rows, looking up the affected rows (which shuffles
# them an extra time) costs more than shuffling the whole table once.
BULK_MERGE_RATIO = 0.25


def merge_reviews(
    store: Store, reviews: DataFrame, followers: Sequence[DerivedTableUpdater] = ()
) -> DataFrame:
    """Upsert materialized clean reviews into interactions; `followers` update the derived tables.

    Returns the `outcome` for every customer-product pair of the delivery's customers.
    """
    with store.transaction():
        revision = write_reviews(store, reviews, followers)
    value_columns = [name for name in REVIEWS.names if name not in PAIR]
    return merging.classify_changes(
        revision.before, revision.after, PAIR, value_columns
    )


def write_reviews(
    store: Store, reviews: DataFrame, followers: Sequence[DerivedTableUpdater]
) -> Revision:
    """Perform the writes for `merge_reviews` and return the resulting revision."""
    revision = _merge_in_bulk(store, reviews) or _merge_by_lookup(store, reviews)
    run_concurrently(
        store.spark, *(partial(updater, store, revision) for updater in followers)
    )
    return revision


def _merge_in_bulk(store: Store, reviews: DataFrame) -> Revision | None:
    """Merge with a full-table shuffle if the delivery is large enough to benefit, else return None."""
    if store.is_empty or (n_incoming := reviews.count()) <= MAX_BUCKET_ROWS.of(
        store.spark
    ):
        return None
    versions = store.versions(INTERACTIONS)
    n_stored = versions.count()
    if not 0 < n_stored * BULK_MERGE_RATIO <= n_incoming:
        return None
    revise_fn = partial(merging.revise_interactions, versions, reviews)
    return Revision(
        *store.write_revised(INTERACTIONS, revise_fn, n_stored + n_incoming)
    )


def _merge_by_lookup(store: Store, reviews: DataFrame) -> Revision:
    """Merge by reading only the buckets that contain the delivery's customers."""
    existing_df = store.lookup(INTERACTIONS, reviews)
    if not store.is_empty:
        existing_df = materialize(existing_df)
    n_rows = existing_df.select(CUSTOMER).union(reviews.select(CUSTOMER)).count()
    merge_fn = partial(merging.merge_interactions, existing_df, reviews)
    return Revision(existing_df, store.write_shuffled(INTERACTIONS, merge_fn, n_rows))


def upsert_catalog(store: Store, products: DataFrame) -> DataFrame:
    """Upsert typed product rows and return each one's `outcome`. Other products are unchanged."""
    existing_df = store.read(CATALOG)
    with store.transaction():
        upserted_df = store.write(CATALOG, merging.deduplicate_products(products))
    return merging.classify_changes(
        existing_df, upserted_df, [PRODUCT], PRODUCT_ATTRIBUTES.names
    )


def load_id_dictionaries(store: Store) -> IdDictionaries:
    """Load all id dictionary entries written by `extend_dictionaries`."""
    return IdDictionaries(store.read(CUSTOMER_IDS), store.read(PRODUCT_IDS))


def extend_dictionaries(store: Store, reviews: DataFrame) -> IdDictionaries:
    """Assign the next available indices to new ids in clean reviews and return the new entries.

    On an empty store, this produces the same dictionaries as the training job.
    """
    pairs = materialize(get_reviewed_pairs(reviews))

    def append_new_ids(table: Table, key: str) -> DataFrame:
        return store.write(table, index_ids(pairs, key, known=store.read(table)))

    with store.transaction():
        customers, products = run_concurrently(
            store.spark,
            lambda: append_new_ids(CUSTOMER_IDS, CUSTOMER),
            lambda: append_new_ids(PRODUCT_IDS, PRODUCT),
        )
    return IdDictionaries(customers, products)

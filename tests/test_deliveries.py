"""Tests that incremental loads are idempotent: retries and reruns never lose or duplicate rows."""

import pytest

from shelfrank.jobs import deliveries, followers
from shelfrank.operators.cleaning import clean_reviews, cast_products
from shelfrank.operators.indexing import union_sides
from shelfrank.plans import features, updating
from shelfrank.sources.scratch import materialize
from shelfrank.sources.store import Store
from shelfrank.sources.tables import read_table
from tests.support import assert_rows_equal, fetch_sql_rows, stop


def test_review_merge_is_atomic_and_idempotent(spark, odd_tables, tmp_path):
    store = Store(spark, str(tmp_path))
    stats_updaters = [followers.product_statistics]
    deliveries.merge_reviews(
        store, read_table(spark, odd_tables, "reviews"), stats_updaters
    )
    incoming_df = materialize(
        clean_reviews(read_table(spark, odd_tables, "raw_reviews"))
    )

    with pytest.raises(InterruptedError):
        deliveries.merge_reviews(store, incoming_df, [*stats_updaters, stop])
    store = Store(spark, store.folder)
    initial_interactions = fetch_sql_rows(features.BUILD_FEATURES_SQL, odd_tables)
    assert_rows_equal(store.read(deliveries.INTERACTIONS), initial_interactions)

    deliveries.merge_reviews(store, incoming_df, stats_updaters)
    rerun_df = deliveries.merge_reviews(store, incoming_df, stats_updaters)
    assert {row.outcome for row in rerun_df.collect()} == {"unchanged"}
    expected_interactions = fetch_sql_rows(updating.MERGE_NEW_REVIEWS_SQL, odd_tables)
    assert_rows_equal(
        store.read(deliveries.INTERACTIONS), [row[:-1] for row in expected_interactions]
    )
    expected_stats = fetch_sql_rows(updating.REFRESH_PRODUCT_STATS_SQL, odd_tables)
    assert_rows_equal(
        store.read(followers.PRODUCT_STATISTICS), [row[:4] for row in expected_stats]
    )


def test_catalog_upsert_is_idempotent(spark, odd_tables, tmp_path):
    store = Store(spark, str(tmp_path))
    incoming_df = cast_products(read_table(spark, odd_tables, "raw_products"))
    for products_df in (
        read_table(spark, odd_tables, "products"),
        incoming_df,
        incoming_df,
    ):
        outcomes_df = deliveries.upsert_catalog(store, products_df)

    assert {row.outcome for row in outcomes_df.collect()} == {"unchanged"}
    expected = fetch_sql_rows(updating.UPSERT_CATALOG_SQL, odd_tables)
    assert_rows_equal(store.read(deliveries.CATALOG), [row[:-1] for row in expected])


def test_extending_id_dictionaries_is_idempotent(spark, odd_tables, tmp_path):
    store = Store(spark, str(tmp_path))
    incoming_df = clean_reviews(read_table(spark, odd_tables, "raw_reviews"))
    for reviews_df in (
        read_table(spark, odd_tables, "reviews"),
        incoming_df,
        incoming_df,
    ):
        added = deliveries.extend_dictionaries(store, reviews_df)

    assert added.customers.isEmpty() and added.products.isEmpty()
    ids = deliveries.load_id_dictionaries(store)
    actual_df = union_sides(ids.customers, ids.products).select("side", "id", "idx")
    expected = fetch_sql_rows(updating.EXTEND_ID_DICTIONARIES_SQL, odd_tables)
    assert_rows_equal(actual_df, [row[:3] for row in expected])

"""A batch that is large relative to the target table merges in one shuffle, with the same result."""

import pytest
from pyspark.sql import functions as F

from shelfrank.jobs.deliveries import INTERACTIONS, merge_reviews
from shelfrank.jobs.followers import (
    SKIN_TYPE_RANKING,
    SKIN_TYPE_COUNTS,
    skin_type_ranking,
)
from shelfrank.schemas import REVIEWS
from shelfrank.settings import MAX_BUCKET_ROWS, MAX_GROUP_ROWS
from shelfrank.sources.store import Store
from shelfrank.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    parse_date,
    make_dataframe,
    session_settings,
    collect_stage_metrics,
    stop,
)

N_CUSTOMERS = 1_000
LARGE_SCALE_CONF = {
    MAX_BUCKET_ROWS: N_CUSTOMERS // 2,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def delivery(spark, product_id: str, prefix: str = "c"):
    """Build a synthetic batch with one review of `product_id` per customer."""
    rows = [
        (f"{prefix}{i}", product_id, 5, 1.0, parse_date("2024-01-05"))
        for i in range(N_CUSTOMERS)
    ]
    return make_dataframe(spark, REVIEWS, rows)


def test_existing_and_incoming_rows_are_shuffled_once(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with session_settings(spark, LARGE_SCALE_CONF):
        merge_reviews(store, delivery(spark, "P1"))
        stages = collect_stage_metrics(
            spark, lambda: merge_reviews(store, delivery(spark, "P2"))
        )
    assert store.read(INTERACTIONS).count() == 2 * N_CUSTOMERS
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2.1 * N_CUSTOMERS


def test_interrupted_merge_of_only_new_customers_can_be_retried(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    new_customer_reviews_df = delivery(spark, "P1", "new")
    with session_settings(spark, LARGE_SCALE_CONF):
        merge_reviews(store, delivery(spark, "P1"))
        with pytest.raises(InterruptedError):
            merge_reviews(store, new_customer_reviews_df, [stop])
        assert Store(spark, str(tmp_path)).read(INTERACTIONS).count() == N_CUSTOMERS
        outcomes_df = merge_reviews(store, new_customer_reviews_df)
    assert_rows_equal(
        outcomes_df.groupBy("outcome").count(), [("inserted", N_CUSTOMERS)]
    )
    assert store.lookup(INTERACTIONS, new_customer_reviews_df).count() == N_CUSTOMERS


def test_bulk_merge_matches_lookup_merge_for_regular_and_skewed_keys(
    spark, odd_tables, tmp_path
):
    reviews_df = read_table(spark, odd_tables, "reviews")
    lookup_store, bulk_store = (
        Store(spark, str(tmp_path / name)) for name in ("plain", "bulk")
    )
    for batch_index in range(3):
        batch_df = reviews_df.filter(F.pmod(F.hash(*REVIEWS.names), 3) == batch_index)
        expected = merge_reviews(lookup_store, batch_df, [skin_type_ranking]).collect()
        with session_settings(
            spark, {MAX_BUCKET_ROWS: batch_df.count() - 1, MAX_GROUP_ROWS: 30}
        ):
            assert_rows_equal(
                merge_reviews(bulk_store, batch_df, [skin_type_ranking]), expected
            )
    for table in (INTERACTIONS, SKIN_TYPE_COUNTS, SKIN_TYPE_RANKING):
        assert_rows_equal(bulk_store.read(table), lookup_store.read(table).collect())

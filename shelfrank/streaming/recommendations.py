"""Streaming refresh of a customer's stored recommendations whenever they write a review."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfrank.concurrency import run_concurrently
from shelfrank.operators.factorization import FactorModel
from shelfrank.operators.groups import semi_join
from shelfrank.operators.interactions import get_reviewed_pairs
from shelfrank.operators.scoring import recommend_top_products
from shelfrank.schemas import CUSTOMER, PAIR, list_schema, string_schema
from shelfrank.settings import ListSettings
from shelfrank.sources.scratch import materialize
from shelfrank.sources.store import Store, Table
from shelfrank.streaming.feeds import start_batch_writer

LISTS = Table("recommendations", list_schema(), key=(CUSTOMER,))
SEEN_PAIRS = Table("seen_pairs", string_schema(PAIR), key=(CUSTOMER,), append=True)


def follow_lists(
    reviews: DataFrame,
    store: Store,
    model: FactorModel,
    earlier: DataFrame,
    lists: ListSettings = ListSettings(),
    every: str | None = None,
) -> StreamingQuery:
    """Refresh recommendations for the model's customers that appear in each batch of clean reviews.

    Recommendations exclude products the customer reviewed in `earlier` or in the stream so far.
    Each reviewed pair is stored once; `earlier` is read only when the store is empty.
    """
    if store.is_empty:
        with store.transaction():
            store.write(SEEN_PAIRS, get_reviewed_pairs(earlier), earlier.count())

    def update_seen_pairs(batch_df: DataFrame) -> DataFrame:
        existing_pairs_df = materialize(store.lookup(SEEN_PAIRS, batch_df))
        new_pairs_df = get_reviewed_pairs(batch_df).join(
            existing_pairs_df, PAIR, "left_anti"
        )
        return existing_pairs_df.union(
            store.write(SEEN_PAIRS, new_pairs_df, batch_df.count())
        )

    def write_batch(batch_df: DataFrame) -> None:
        seen_pairs_df, customers_df = run_concurrently(
            store.spark,
            lambda: update_seen_pairs(batch_df),
            lambda: materialize(semi_join(model.customers, CUSTOMER, batch_df)),
        )
        recommendations_df = recommend_top_products(
            customers_df, model.products, lists, seen_pairs_df
        )
        # The left join keeps customers with no recommendations, so their stale list is overwritten.
        store.write(
            LISTS,
            customers_df.select(CUSTOMER).join(recommendations_df, CUSTOMER, "left"),
        )

    return start_batch_writer(reviews.select(PAIR), store, write_batch, every)

"""Incremental updates to the interactions table and its derived tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfrank.jobs.deliveries import write_reviews
from shelfrank.jobs.followers import DerivedTableUpdater
from shelfrank.sources.store import Store
from shelfrank.streaming.feeds import start_batch_writer


def follow_reviews(
    reviews: DataFrame,
    store: Store,
    followers: Sequence[DerivedTableUpdater] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of clean reviews into interactions and update derived tables via `followers`.

    A new review can supersede one of any age and change the features on all of a customer's rows.
    No watermark is safe, so the stored table serves as the state and late data is never dropped.
    """
    return start_batch_writer(
        reviews,
        store,
        lambda batch_df: write_reviews(store, batch_df, followers),
        every,
    )

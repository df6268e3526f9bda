"""Incremental monthly report whose only state is a date and rating per customer-product pair."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfrank.jobs.followers import monthly_report
from shelfrank.operators.interactions import RATING_COLUMNS, get_latest_ratings
from shelfrank.operators.merging import Revision
from shelfrank.schemas import DATE, INT, PAIR, schema, string_schema
from shelfrank.sources.scratch import materialize
from shelfrank.sources.store import Store, Table
from shelfrank.streaming.feeds import start_batch_writer

LATEST_RATINGS = Table(
    "latest_ratings",
    schema(string_schema(PAIR), rating=INT, review_date=DATE),
    key=tuple(PAIR),
)


def follow_months(
    reviews: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Update the monthly report from a stream of clean reviews, without dropping late data.

    A batch writes only its own pairs, however many other products its customers have reviewed.
    """

    def write_batch(batch_df: DataFrame) -> None:
        previous_df = materialize(store.lookup(LATEST_RATINGS, batch_df))
        latest_df = get_latest_ratings(previous_df.unionByName(batch_df))
        monthly_report(
            store,
            Revision(
                previous_df, store.write(LATEST_RATINGS, latest_df, batch_df.count())
            ),
        )

    return start_batch_writer(reviews.select(RATING_COLUMNS), store, write_batch, every)

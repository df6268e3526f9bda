"""Weekly top products by customer count, to surface new products that all-time counts miss."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators.groups import top_per_group
from shelfrank.schemas import DATE, INT, LONG, PAIR, PRODUCT, TEXT, schema
from shelfrank.settings import LIST_LENGTH
from shelfrank.sources.store import Store, Table
from shelfrank.streaming.feeds import start_batch_writer

WEEKLY_LEADERS = Table(
    "weekly_leaders", schema(week=DATE, rank=INT, product_id=TEXT, n_customers=LONG)
)

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def follow_weekly_leaders(
    reviews: DataFrame, store: Store, count: int = LIST_LENGTH, every: str | None = None
) -> StreamingQuery:
    """Maintain the top `count` products by distinct customers per Monday-to-Sunday week.

    Deduplication and counts use Spark's state store, so a batch's cost depends only on its size.
    Counts never decrease, so only the previous top products and the updated counts need ranking.
    Late data is never dropped, so the state has no watermark and is kept on disk.
    """
    counts_df = (
        _deduplicate_within_batches(
            reviews.select(F.trunc("review_date", "week").alias("week"), *PAIR)
        )
        .dropDuplicates()
        .groupBy("week", PRODUCT)
        .agg(F.count("*").alias("n_customers"))
    )

    def write_batch(updates_df: DataFrame) -> None:
        unchanged_df = store.read(WEEKLY_LEADERS).join(
            updates_df, ["week", PRODUCT], "left_anti"
        )
        candidates_df = unchanged_df.drop("rank").unionByName(updates_df)
        sort_order = [F.desc("n_customers"), PRODUCT]
        store.write(
            WEEKLY_LEADERS, top_per_group(candidates_df, ["week"], sort_order, count)
        )

    # A query copies the session config on start, so the original provider can then be restored.
    conf = reviews.sparkSession.conf
    original_provider = conf.get(STATE_PROVIDER)
    conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        return start_batch_writer(
            counts_df, store, write_batch, every, output_mode="update"
        )
    finally:
        conf.set(STATE_PROVIDER, original_provider)


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow record batch.

    Streaming `dropDuplicates` does no map-side deduplication before its shuffle, so a record sent
    millions of times would otherwise cause skew, with every copy going to the same task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)

"""Exactly-once micro-batch writes to a store, and replay of stored rows as a stream."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfrank.partitioning import default_task_count
from shelfrank.sources.folders import exists, make_folder, move
from shelfrank.sources.scratch import materialize, scratch_folder, scratch_scope
from shelfrank.sources.store import Store

REPLAY_BATCHES = 3
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Starts a query that incrementally updates a store from a stream.
StreamJob = Callable[[DataFrame, Store], StreamingQuery]


def create_streaming_session(spark: SparkSession) -> SparkSession:
    """Clone a session and cap file listing parallelism to avoid one task per new file."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-level configs cannot be set on a session and do not need to be copied.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    session.conf.set(LISTING_TASKS, default_task_count(spark))
    return session


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet files as a stream, searching `path` recursively."""
    reader = create_streaming_session(spark).readStream.schema(schema)
    return reader.option("recursiveFileLookup", True).parquet(path)


def start_batch_writer(
    stream_df: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each materialized micro-batch to `write_batch` in a transaction.

    The query stops after processing all available data, unless `every` sets a trigger interval such
    as '5 minutes'. The checkpoint is kept in the store's folder, and each transaction records its
    batch ID, so an already committed batch that Spark replays after a restart is skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            # Materialize skipped batches too, because evaluating them updates the streaming state.
            materialized_df = materialize(batch_df, store.spark)
            if batch_id > store.last_batch:
                with store.transaction(batch=batch_id):
                    write_batch(materialized_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{store.folder}/stream").start()


def arrival_batch(n_batches: int = REPLAY_BATCHES) -> Column:
    """Return an `arrival` column of random batch IDs, independent of row content and date."""
    return F.floor(F.rand(seed=0) * n_batches).alias("arrival")


def replay(df: DataFrame, job: StreamJob, n_batches: int = REPLAY_BATCHES) -> Store:
    """Backfill a new scratch store by streaming all of `df` through a job, out of order.

    The job restarts for every batch, as it would under a scheduler, and resumes from its checkpoint.
    """
    spark = df.sparkSession
    base_dir = scratch_folder(spark)
    staging_dir, input_dir, store_dir = (
        f"{base_dir}/{name}" for name in ("waiting", "inbox", "store")
    )
    df.select("*", arrival_batch(n_batches)).write.partitionBy("arrival").parquet(
        staging_dir
    )
    make_folder(spark, input_dir)
    for batch_id in range(n_batches):
        if exists(spark, f"{staging_dir}/arrival={batch_id}"):
            move(
                spark,
                f"{staging_dir}/arrival={batch_id}",
                f"{input_dir}/batch-{batch_id}",
            )
        job(
            read_parquet_stream(spark, input_dir, df.schema), Store(spark, store_dir)
        ).awaitTermination()
    return Store(spark, store_dir)

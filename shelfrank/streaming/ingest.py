"""Streaming ingestion of review shards from a landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators.cleaning import REVIEW_FIELDS, clean_reviews
from shelfrank.schemas import SHARD_COLUMNS, SOURCED_REVIEWS
from shelfrank.sources import shards
from shelfrank.sources.scratch import materialize
from shelfrank.sources.store import Store, Table
from shelfrank.streaming.feeds import start_batch_writer, create_streaming_session

LOADED_REVIEWS = Table("reviews", SOURCED_REVIEWS, append=True)
SHARD_LOG = Table("shards", shards.STATUS_SCHEMA, append=True)

# Files beyond this limit are deferred to the next micro-batch.
MAX_FILES_PER_BATCH = 10_000


def load_shards(
    landing_dir: str,
    store: Store,
    header: list[str] = SHARD_COLUMNS,
    every: str | None = None,
) -> StreamingQuery:
    """Append each accepted shard's cleaned records exactly once, and log every shard's status.

    An empty or blank file triggers a micro-batch but contributes no rows. Each batch therefore also
    validates landed files that are missing from the log, and logs the rejected ones.
    """

    def write_batch(batch_df: DataFrame) -> None:
        logged_df = store.read(SHARD_LOG)
        batch_files_df = batch_df.select("file_name").distinct()
        unlogged_df = shards.list_landed_files(store.spark, landing_dir).join(
            logged_df, "file_name", "left_anti"
        )
        unchecked_df = batch_files_df.union(unlogged_df).distinct()
        status_df = materialize(shards.check_headers(unchecked_df, landing_dir, header))
        final_status_df = status_df.join(batch_files_df, "file_name").union(
            shards.refused_shards(status_df)
        )
        shards.log_rejected_shards(
            store.write(SHARD_LOG, final_status_df.subtract(logged_df))
        )
        accepted_df = shards.filter_accepted_records(batch_df, status_df)
        store.write(LOADED_REVIEWS, clean_reviews(accepted_df, "file_name"))

    reader = create_streaming_session(store.spark).readStream.options(
        **shards.SHARD_OPTIONS
    )
    # Read headers as records so that header-only shards also appear in a batch. Cleaning drops
    # these rows because a column name is not a valid rating.
    reader = reader.options(header=False, maxFilesPerTrigger=MAX_FILES_PER_BATCH)
    parsed_df = reader.csv(landing_dir, shards.shard_schema(header))
    return start_batch_writer(
        parsed_df.select(shards.source_file_name(), *REVIEW_FIELDS),
        store,
        write_batch,
        every,
    )

"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.sources.scratch import scratch_folder, scratch_scope
from shelfrank.sources.tables import table_path

# Makes Spark delete an action's shuffle files when it ends, not at some later garbage collection.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Names of the columns returned by `document_key`.
DOCUMENT_KEY = ["doc_no", "text_hash"]


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the `documents`, `labels`, `embeddings` or `conversations` table."""
    return spark.read.parquet(table_path(folder, name))


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a non-null string."""
    return documents.select(F.col("doc_id").cast("long"), text_or_empty())


def document_key() -> list[Column]:
    """Return a non-null composite key that distinguishes documents even with null or duplicate ids.

    The key sorts by `doc_id` first, with null ids last.
    """
    doc_no = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return [doc_no.alias("doc_no"), F.xxhash64("text").alias("text_hash")]


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash `keys` to a pseudorandom number in [0, 1) that is stable across retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def alias_input_columns(documents: DataFrame) -> list[Column]:
    """Alias all columns by position to avoid collisions with an operator's intermediate columns."""
    escaped_names = (name.replace("`", "``") for name in documents.columns)
    return [
        F.col(f"`{name}`").alias(f"input_{i}") for i, name in enumerate(escaped_names)
    ]


def restore_input_columns(
    documents: DataFrame, results: dict[str | None, Column] | None = None
) -> list[Column]:
    """Undo `alias_input_columns` and add `results`, replacing columns of the same name.

    A result keyed by None is omitted.
    """
    inputs = [(name, F.col(f"input_{i}")) for i, name in enumerate(documents.columns)]
    named_columns = [*inputs, *(results or {}).items()]
    return list(
        {
            name.lower(): value.alias(name) for name, value in named_columns if name
        }.values()
    )


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, using cloudpickle as Spark does for closures.

    A plain broadcast pickles the class by reference, so executors would need this library installed.
    """

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run a computation with materialized steps, keeping only the final result on disk.

    Each step's shuffle files are deleted once its table is written, and the intermediate tables are
    deleted once the result is written.
    """
    folder = scratch_folder(spark)
    previous_cleanup = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        with scratch_scope(spark):
            result = compute()
            result.write.parquet(folder, mode="append")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_cleanup)
    return spark.read.schema(result.schema).parquet(folder)

"""Read and write named Parquet tables in a folder."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfrank.schemas import CUSTOMER, TABLES
from shelfrank.sources.folders import exists, hadoop_path, read_text, write_text

# Sidecar file with the bucket count of a table bucketed by customer. Parquet readers skip it.
BUCKETS_FILE = "_customer_buckets"


def table_path(folder: str, name: str) -> str:
    """Return the path of a table: a single file or a folder of part files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input or stage table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def replace_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the table with its declared columns from `rows`, and read it back."""
    rows.select(TABLES[name].names).write.parquet(
        table_path(folder, name), mode="overwrite"
    )
    return read_table(rows.sparkSession, folder, name)


def write_bucketed_table(
    rows: DataFrame, folder: str, name: str, n_buckets: int
) -> DataFrame:
    """Like `replace_table`, but use Spark's native bucketing by customer.

    `rows` should already be partitioned by customer into `n_buckets` partitions.
    """
    spark = rows.sparkSession
    path = _full_path(rows.sparkSession, folder, name)
    writer = rows.select(TABLES[name].names).write.bucketBy(n_buckets, CUSTOMER)
    with _temp_table_name(spark) as temp_table:
        writer.saveAsTable(temp_table, "parquet", "overwrite", path=path)
    write_text(spark, f"{path}/{BUCKETS_FILE}", str(n_buckets))
    return read_table(spark, folder, name)


def read_bucketed_table(
    spark: SparkSession, folder: str, name: str
) -> tuple[DataFrame, int | None]:
    """Read a table and return it with its bucket count, which is None if it is not bucketed.

    Bucketing lets windows, aggregations and joins by customer avoid shuffling the table.
    """
    path = _full_path(spark, folder, name)
    if not exists(spark, f"{path}/{BUCKETS_FILE}"):
        return read_table(spark, folder, name), None
    n_buckets = int(read_text(spark, f"{path}/{BUCKETS_FILE}"))
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as temp_table:
        spark.sql(
            f"CREATE TABLE {temp_table} ({TABLES[name].toDDL()}) USING parquet "
            f"CLUSTERED BY ({CUSTOMER}) INTO {n_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(temp_table), n_buckets


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark tracks bucketing only in its catalog.

    The table is dropped on exit, which leaves its files and any existing scans intact.
    """
    temp_table = f"shelfrank_{uuid.uuid4().hex}"
    try:
        yield temp_table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {temp_table}")


def _full_path(spark: SparkSession, folder: str, name: str) -> str:
    """Qualify the table path, since the catalog resolves relative paths against its warehouse."""
    hadoop_fs, jvm_path = hadoop_path(spark, table_path(folder, name))
    return hadoop_fs.makeQualified(jvm_path).toString()

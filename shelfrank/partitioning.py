"""Helpers for controlling Spark partitioning and task counts."""

import math

from pyspark.sql import DataFrame, SparkSession

from shelfrank.settings import MAX_TASK_ROWS


def default_task_count(spark: SparkSession) -> int:
    """Return the task count for stages bound by per-row compute rather than data size."""
    return max(_get_cores_and_shuffle_partitions(spark))


def task_count_for_rows(spark: SparkSession, n_rows: float) -> int:
    """Return enough tasks to keep each within `MAX_TASK_ROWS` rows.

    The count is rounded up to a multiple of the core count, with `default_task_count` as a minimum.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(
        default_task_count(spark),
        cores * math.ceil(n_rows / (cores * MAX_TASK_ROWS.of(spark))),
    )


def repartition_by_key(df: DataFrame, key: str, n_rows: float) -> DataFrame:
    """Repartition about `n_rows` rows by `key`, keeping partition size bounded as the table grows.

    Spark never exceeds `spark.sql.shuffle.partitions`, and coalesces partitions by compressed size,
    a poor proxy for the memory needed to group them. Spark picks the count only for small tables.
    """
    spark = df.sparkSession
    if n_rows <= min(_get_cores_and_shuffle_partitions(spark)) * MAX_TASK_ROWS.of(
        spark
    ):
        return df.repartition(key)
    return df.repartition(task_count_for_rows(spark, n_rows), key)


def hide_partitioning(df: DataFrame) -> DataFrame:
    """Hide from the planner that `df` is partitioned by a join key, before or after the join.

    Adaptive query execution (AQE) splits skewed join partitions only if both sides come directly
    from a shuffle and no downstream operator relies on the join's output partitioning.
    """
    return df.coalesce(default_task_count(df.sparkSession))


def _get_cores_and_shuffle_partitions(spark: SparkSession) -> tuple[int, int]:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return spark.sparkContext.defaultParallelism, shuffle_partitions

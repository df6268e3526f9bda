"""Merge-on-read Parquet tables with atomic multi-table transactions.

Plain Parquet has no upsert. A transaction writes only the changed rows to new folders (parts), then
publishes a small manifest listing the parts of every table. Readers use the latest manifest, so an
interrupted transaction is never visible and can safely be retried. Only one writer is supported at
a time, and nothing is ever deleted: `unused_folders` lists the folders that can be expired.

Large parts are hash-bucketed by key. A lookup reads only the buckets for its keys, so the data read
per batch scales with the batch size rather than the table size.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.partitioning import hide_partitioning, task_count_for_rows
from shelfrank.settings import MAX_BUCKET_ROWS
from shelfrank.sieve import split_by_bloom_filter
from shelfrank.sources.folders import (
    list_child_names,
    exists,
    move,
    write_text_atomically,
    read_text,
    get_size_bytes,
)
from shelfrank.sources.scratch import materialize

# When a table has more parts than this, its newer parts are compacted.
MAX_PARTS = 12
# A bucketed part's folder name ends with its layout marker and bucket count.
BUCKETED, AS_SHUFFLED = "-buckets-", "-shuffled-"
# `AS_SHUFFLED` uses the same hash function as Spark's shuffle partitioning.
HASH_OF = {BUCKETED: F.xxhash64, AS_SHUFFLED: F.hash}


@dataclass(frozen=True)
class Table:
    """A table definition, which also determines the write mode.

    With `append`, new rows are appended. Otherwise they are upserted, replacing all stored rows
    with the same non-null `key`. If the table has no key either, it is overwritten.
    """

    name: str
    schema: StructType = field(compare=False)
    key: tuple[str, ...] = ()
    append: bool = False

    @property
    def upserts(self) -> bool:
        return bool(self.key) and not self.append

    @property
    def typed_columns(self) -> list[Column]:
        return [F.col(column.name).cast(column.dataType) for column in self.schema]

    def bucket(self, n_buckets: int, layout: str = BUCKETED) -> Column:
        """Return a `bucket` column that hashes the key into one of `n_buckets` buckets."""
        key_cols = [F.col(name).cast(self.schema[name].dataType) for name in self.key]
        return F.pmod(HASH_OF[layout](*key_cols), n_buckets).alias("bucket")


class Store:
    """The tables under one folder, as of the latest commit or a given `version`."""

    def __init__(self, spark: SparkSession, folder: str, version: int | None = None):
        self.spark = spark
        self.folder = folder
        self.version = self._newest_version() if version is None else version
        self._manifest = {"batch": -1, "tables": {}}
        self._written: dict[Table, str] | None = None
        if not self.is_empty:
            self._manifest = json.loads(
                read_text(spark, self._manifest_path(self.version))
            )

    @property
    def is_empty(self) -> bool:
        """Whether no transaction has been committed yet."""
        return self.version < 0

    @property
    def last_batch(self) -> int:
        """The ID of the last committed micro-batch, or -1 if there is none."""
        return self._manifest["batch"]

    @property
    def tables(self) -> list[Table]:
        """The definitions of all tables in the manifest."""
        return [
            Table(
                name,
                StructType.fromJson(entry["schema"]),
                tuple(entry["key"]),
                entry["append"],
            )
            for name, entry in self._manifest["tables"].items()
        ]

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the table's committed rows, unaffected by later writes."""
        return self._resolve(table, self._parts(table))

    def lookup(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the committed rows whose key is in `keys_df`.

        The latest part for each key is resolved first, using only the key columns. The stored rows
        then go through a single join, which Spark broadcasts if there are few keys and splits if
        one is skewed. Large tables are Bloom-filtered first, so few unmatched rows are shuffled.
        """
        key_cols = list(table.key)
        parts = self._parts(table)
        distinct_keys_df = keys_df.select(key_cols).distinct()
        folders_by_part = [
            self._buckets_of(table, part, distinct_keys_df) for part in parts
        ]
        if not table.upserts or len(parts) < 2:
            df = self._scan(table, sum(folders_by_part, []))
            lookup_df = hide_partitioning(distinct_keys_df)
        else:
            df, latest_parts_df = self._numbered(table, folders_by_part)
            lookup_df = materialize(
                distinct_keys_df.join(latest_parts_df, key_cols, "left").fillna(
                    0, "part"
                )
            )
        if not any(map(_get_bucket_layout, parts)):
            return df.join(lookup_df, lookup_df.columns, "left_semi").select(
                table.schema.names
            )
        candidates_df, _ = split_by_bloom_filter(df, key_cols, keys_df)
        return candidates_df.join(lookup_df, lookup_df.columns).select(
            table.schema.names
        )

    def versions(self, table: Table) -> DataFrame:
        """Return every stored row with a non-null key and its `part` index, without a shuffle.

        Superseded rows are included: only the rows in a key's latest part are current.
        """
        df, _ = self._numbered(table, [[part] for part in self._parts(table)] or [[]])
        return df.dropna(subset=table.key)

    @contextmanager
    def transaction(self, batch: int | None = None) -> Iterator[None]:
        """Commit the block's writes atomically as a new version. Commit nothing if it raises."""
        self._written = {}
        try:
            yield
            self._commit(self.last_batch if batch is None else batch)
        finally:
            self._written = None

    def write(self, table: Table, df: DataFrame, expected_rows: int = 0) -> DataFrame:
        """Write a table's new rows, once per transaction, and return a scan of just those rows.

        For tables used in key lookups, the `expected_rows` estimate determines the bucket count.
        """
        return self._write(table, df, expected_rows, BUCKETED)

    def write_shuffled(
        self,
        table: Table,
        build_df: Callable[[int | None], DataFrame],
        expected_rows: int,
    ) -> DataFrame:
        """Like `write`, but reuse an upstream shuffle by key to avoid a second shuffle.

        `build_df` receives the number of shuffle partitions to use, or None if any will do. It is
        a multiple of the bucket count, so each partition maps to a single bucket.
        """
        n_partitions = (
            self._task_count(expected_rows)
            if self._bucket_count(expected_rows) > 1
            else None
        )
        return self._write(table, build_df(n_partitions), expected_rows, AS_SHUFFLED)

    def write_revised(
        self, table: Table, build_df: Callable[[int], DataFrame], expected_rows: int
    ) -> tuple[DataFrame, DataFrame]:
        """Like `write_shuffled`, for large upserts whose shuffle also yields the replaced rows.

        `build_df` sets `side` to 'after' for new rows and 'before' for replaced rows. One job
        writes both, and the (before, after) scans are returned. The 'before' rows remain on disk
        and are listed in `unused_folders`.
        """
        self._check_unwritten(table)
        staging_part = self._new_part(table)
        n_buckets = self._bucket_count(expected_rows)
        changes_df = build_df(self._task_count(expected_rows)).select(
            "side", *table.typed_columns
        )
        bucketed_df = changes_df.select("*", table.bucket(n_buckets, AS_SHUFFLED))
        sorted_df = bucketed_df.sortWithinPartitions("side", "bucket", *table.key)
        sorted_df.write.partitionBy("side", "bucket").parquet(
            self._part_path(staging_part)
        )

        before_part = f"{staging_part}/side=before"
        after_part = f"{staging_part}{AS_SHUFFLED}{n_buckets}"
        move(
            self.spark,
            self._part_path(f"{staging_part}/side=after"),
            self._part_path(after_part),
        )
        self._written[table] = after_part
        before_folders = (
            [before_part] if exists(self.spark, self._part_path(before_part)) else []
        )
        return self._scan(table, before_folders), self._scan(table, [after_part])

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders, such as those of older versions or aborted writes."""
        existing_parts = {
            f"{name}/{part}"
            for name in list_child_names(self.spark, f"{self.folder}/tables")
            for part in list_child_names(self.spark, f"{self.folder}/tables/{name}")
        }
        referenced_parts = {
            part for table in self.tables for part in self._parts(table)
        }
        return [
            self._part_path(part) for part in sorted(existing_parts - referenced_parts)
        ]

    def _commit(self, batch: int) -> None:
        entries = dict(self._manifest["tables"])
        for table, part in self._written.items():
            retained_parts = self._parts(table) if table.key or table.append else []
            entries[table.name] = {
                "schema": table.schema.jsonValue(),
                "key": table.key,
                "append": table.append,
                "parts": self._compact(table, [*retained_parts, part]),
            }
        manifest = {"batch": batch, "tables": entries}
        write_text_atomically(
            self.spark, self._manifest_path(self.version + 1), json.dumps(manifest)
        )
        self.version, self._manifest = self.version + 1, manifest

    def _compact(self, table: Table, parts: list[str]) -> list[str]:
        """Merge the newest parts into one when there are more than `MAX_PARTS`.

        Compaction starts at the first part that is no larger than all newer parts combined. If
        there is none, the last two parts are merged.
        """
        if len(parts) <= MAX_PARTS:
            return parts
        sizes = [get_size_bytes(self.spark, self._part_path(part)) for part in parts]
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        start = next(eligible_indices, len(parts) - 2)
        compacted_df = self._resolve(table, parts[start:])
        n_rows = self._scan(table, parts[start:]).count()
        return [*parts[:start], self._write_part(table, compacted_df, n_rows, BUCKETED)]

    def _write(
        self, table: Table, df: DataFrame, expected_rows: int, layout: str
    ) -> DataFrame:
        self._check_unwritten(table)
        self._written[table] = self._write_part(table, df, expected_rows, layout)
        return self._scan(table, [self._written[table]])

    def _check_unwritten(self, table: Table) -> None:
        if self._written is None or table in self._written:
            raise RuntimeError(
                f"{table.name} must be written in a transaction, and only once"
            )

    def _new_part(self, table: Table) -> str:
        return f"{table.name}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def _task_count(self, expected_rows: int) -> int:
        n_buckets = self._bucket_count(expected_rows)
        return n_buckets * math.ceil(
            task_count_for_rows(self.spark, expected_rows) / n_buckets
        )

    def _bucket_count(self, expected_rows: int) -> int:
        return math.ceil(expected_rows / MAX_BUCKET_ROWS.of(self.spark))

    def _write_part(
        self, table: Table, df: DataFrame, expected_rows: int, layout: str
    ) -> str:
        part = self._new_part(table)
        typed_df = df.select(table.typed_columns)
        n_buckets = self._bucket_count(expected_rows)
        if not table.key or n_buckets < 2:
            typed_df.write.parquet(self._part_path(part))
            return part
        part = f"{part}{layout}{n_buckets}"
        bucketed_df = typed_df.select("*", table.bucket(n_buckets, layout))
        if layout == BUCKETED:
            # Unlike a repartition, a rebalance lets Spark split a bucket skewed by a hot key.
            bucketed_df = bucketed_df.hint("rebalance", "bucket")
        sorted_df = bucketed_df.sortWithinPartitions("bucket", *table.key)
        sorted_df.write.partitionBy("bucket").parquet(self._part_path(part))
        return part

    def _buckets_of(self, table: Table, part: str, keys_df: DataFrame) -> list[str]:
        """List the part's folders that may hold the keys. Collects at most one ID per bucket."""
        if not (layout := _get_bucket_layout(part)):
            return [part]
        bucket_col = table.bucket(int(part.rpartition(layout)[2]), layout)
        bucket_ids = keys_df.select(bucket_col).distinct().collect()
        folders = (f"{part}/bucket={bucket_id}" for (bucket_id,) in bucket_ids)
        return [
            folder for folder in folders if exists(self.spark, self._part_path(folder))
        ]

    def _resolve(self, table: Table, parts: list[str]) -> DataFrame:
        """Merge `parts`. For upsert tables, keep only the rows from each key's latest part."""
        if not table.upserts or len(parts) < 2:
            return self._scan(table, parts)
        df, latest_parts_df = self._numbered(table, [[part] for part in parts])
        if _get_bucket_layout(parts[0]):
            return _resolve_latest_with_bloom_filter(
                table, df, latest_parts_df, len(parts) - 1
            )
        unchanged_df = df.filter("part = 0").join(
            latest_parts_df, list(table.key), "left_anti"
        )
        upserts_df = df.filter("part > 0")
        if len(parts) > 2:
            upserts_df = upserts_df.join(
                latest_parts_df, latest_parts_df.columns, "left_semi"
            )
        return upserts_df.unionByName(unchanged_df).select(table.schema.names)

    def _numbered(
        self, table: Table, folders_by_part: list[list[str]]
    ) -> tuple[DataFrame, DataFrame]:
        """Return all rows with their `part` index, and the latest `part` of each upserted key.

        The oldest part is by far the largest and is excluded from the aggregation.
        """
        scans = (self._scan(table, folders) for folders in folders_by_part)
        indexed_scans = (
            scan.withColumn("part", F.lit(i)) for i, scan in enumerate(scans)
        )
        df = reduce(DataFrame.unionByName, indexed_scans)
        latest_parts_df = (
            df.filter("part > 0").groupBy(*table.key).agg(F.max("part").alias("part"))
        )
        return df, hide_partitioning(latest_parts_df)

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins with it.
            return self.spark.createDataFrame([], table.schema).limit(0)
        reader = self.spark.read.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*map(self._part_path, folders))

    def _parts(self, table: Table) -> list[str]:
        return self._manifest["tables"].get(table.name, {}).get("parts", [])

    def _newest_version(self) -> int:
        latest_manifest = next(
            list_child_names(self.spark, f"{self.folder}/versions", "*.json"), None
        )
        return int(latest_manifest.removesuffix(".json")) if latest_manifest else -1

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/versions/{version:08d}.json"

    def _part_path(self, part: str) -> str:
        return f"{self.folder}/tables/{part}"


def _get_bucket_layout(part: str) -> str | None:
    """Return the part's bucket layout, or None if it is not bucketed."""
    return next(
        (layout for layout in HASH_OF if layout in part.rpartition("/")[2]), None
    )


def _resolve_latest_with_bloom_filter(
    table: Table, df: DataFrame, latest_parts_df: DataFrame, last_index: int
) -> DataFrame:
    """Merge the indexed parts of a large table, joining only rows that may be superseded."""
    key_cols, part = list(table.key), F.col("part")
    stale_keys_df = latest_parts_df.withColumn(
        "part", F.explode(F.sequence(F.lit(0), part - 1))
    )
    maybe_stale_df, current_df = split_by_bloom_filter(
        df.filter(part < last_index), [*key_cols, "part"], stale_keys_df
    )
    joined_df = maybe_stale_df.join(
        latest_parts_df.withColumnRenamed("part", "last_part"), key_cols, "left"
    )
    false_positives_df = joined_df.filter(part == F.zeroifnull("last_part")).drop(
        "last_part"
    )
    return (
        df.filter(part == last_index)
        .unionByName(current_df)
        .unionByName(false_positives_df)
        .select(table.schema.names)
    )

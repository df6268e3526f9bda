"""Review shards: the CSV files that arrive in a landing folder.

Spark binds CSV fields by position, so a shard with different columns would be silently misread.
Each file's header is therefore validated first, and only accepted shards produce records.

Quoted fields may span lines, so files are not splittable and each is parsed by a single task.
Deliver data as many files for parallelism.
"""

import csv
import fnmatch
import io
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from shelfrank.schemas import INT, SHARD_COLUMNS, TEXT, schema, string_schema
from shelfrank.sources.csv_files import READ_OPTIONS, normalize_records
from shelfrank.sources.folders import arrow_uri, list_files
from shelfrank.sources.scratch import materialize

log = logging.getLogger(__name__)

SHARD_GLOB = "reviews_*.csv"
SHARD_OPTIONS = {**READ_OPTIONS, "pathGlobFilter": SHARD_GLOB}
STATUS_SCHEMA = schema(file_name=TEXT, status=TEXT)
LAYOUT_SCHEMA = schema(STATUS_SCHEMA, positions=ArrayType(INT))


@dataclass(frozen=True)
class ShardScan:
    """Scan result: each file's `status` in `files`, accepted shards' string fields in `records`."""

    files: DataFrame
    records: DataFrame

    def require_accepted(self) -> None:
        """Raise if shards exist but all were rejected, e.g. after an upstream schema change."""
        status_counts = dict(
            self.files.where("status != 'ignored'").groupBy("status").count().collect()
        )
        if status_counts and "accepted" not in status_counts:
            raise RuntimeError(f"every review shard was refused: {status_counts}")


def scan_shards(
    spark: SparkSession, folder: str, header: list[str] = SHARD_COLUMNS
) -> ShardScan:
    """Read the shards whose first line exactly matches `header`, and log the rejected ones."""
    # Create the reader first to snapshot its file list, excluding files that land after validation.
    raw_df = (
        spark.read.schema(shard_schema(header)).options(**SHARD_OPTIONS).csv(folder)
    )
    files_df = materialize(
        check_headers(list_landed_files(spark, folder), folder, header)
    )
    log_rejected_shards(files_df)
    return ShardScan(
        files_df,
        filter_accepted_records(raw_df.select(source_file_name(), "*"), files_df),
    )


def scan_shards_by_name(
    spark: SparkSession, folder: str, needed: Sequence[str]
) -> ShardScan:
    """Read the `needed` columns by name using each shard's own header, and log rejected shards.

    The rejection statuses are 'empty', 'missing column' and 'repeated column'.
    """
    locate_columns = partial(_locate_columns, needed=needed)
    files_df = materialize(
        _inspect_shards(
            list_landed_files(spark, folder), folder, locate_columns, LAYOUT_SCHEMA
        )
    )
    log_rejected_shards(files_df)
    (max_position,) = files_df.agg(F.max(F.array_max("positions"))).first()
    positional_schema = shard_schema([""] * (1 + (max_position or 1)))
    raw_df = spark.read.schema(positional_schema).options(**SHARD_OPTIONS).csv(folder)
    normalized_df = normalize_records(
        raw_df.select(source_file_name(), "*"), positional_schema.names
    )
    fields_df = normalized_df.select(
        "file_name", F.array(positional_schema.names).alias("fields")
    )
    named_cols = [
        F.col("fields")[F.col("positions")[i]].alias(name)
        for i, name in enumerate(needed)
    ]
    records_df = fields_df.join(files_df.dropna(), "file_name").select(
        "file_name", *named_cols
    )
    return ShardScan(files_df.drop("positions"), records_df)


def list_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """List every `file_name` in a folder, including files from which Spark reads no rows."""
    names = pa.array(
        [file.base_name for file in list_files(spark, folder)], pa.string()
    )
    return spark.createDataFrame(pa.table({"file_name": names}))


def filter_accepted_records(raw_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Drop records of shards rejected in the materialized `files_df`, and normalize the rest."""
    accepted_df = raw_df.join(refused_shards(files_df), "file_name", "left_anti")
    return normalize_records(accepted_df, accepted_df.drop("file_name").columns)


def refused_shards(files_df: DataFrame) -> DataFrame:
    """Return the files that match the shard name pattern but failed validation."""
    return files_df.where(~F.col("status").isin("accepted", "ignored"))


def log_rejected_shards(files_df: DataFrame) -> None:
    """Log one warning per rejection reason in `files_df`."""
    summary_df = (
        refused_shards(files_df).groupBy("status").agg(F.count("*"), F.min("file_name"))
    )
    for status, n_shards, example_file in sorted(summary_df.collect()):
        log.warning(
            "refused %d shards as %s, such as %s", n_shards, status, example_file
        )


def shard_schema(header: list[str]) -> StructType:
    """Build an all-string schema from a header, naming unnamed columns by position."""
    return string_schema(
        [name or f"column_{position}" for position, name in enumerate(header)]
    )


def source_file_name() -> Column:
    """Return a `file_name` column with the base name of each row's source file."""
    encoded_name = F.col("_metadata.file_name")
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def check_headers(
    files_df: DataFrame, folder: str, header: list[str] = SHARD_COLUMNS
) -> DataFrame:
    """Validate each file's header and assign a `status`. Tasks read only the header's bytes.

    The status is 'ignored' (name does not match `SHARD_GLOB`), 'empty', 'accepted', 'reordered'
    (the expected columns in the wrong order) or 'mismatch'.
    """
    return _inspect_shards(
        files_df, folder, partial(_compare_header, header=header), STATUS_SCHEMA
    )


def _inspect_shards(
    files_df: DataFrame,
    folder: str,
    validate: Callable[[BinaryIO], dict],
    output_schema: StructType,
) -> DataFrame:
    """Run `validate` on each shard on the executors, marking other files as 'ignored'."""
    uri = arrow_uri(files_df.sparkSession, folder)
    arrow_schema = to_arrow_schema(output_schema)

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(uri)

        def inspect_file(name: str) -> dict:
            if not fnmatch.fnmatchcase(name, SHARD_GLOB):
                return {"file_name": name, "status": "ignored"}
            with arrow_fs.open_input_file(f"{root}/{name}") as file:
                return {"file_name": name, **validate(file)}

        for batch in batches:
            names = batch["file_name"].to_pylist()
            yield pa.RecordBatch.from_pylist(
                list(map(inspect_file, names)), arrow_schema
            )

    return files_df.mapInArrow(inspect_batches, output_schema)


def _compare_header(file: BinaryIO, header: list[str]) -> dict:
    expected = ",".join(header).encode()
    prefix = file.read(len(expected) + len(b"\r\n"))
    if not prefix:
        return {"status": "empty"}
    actual = prefix.replace(b"\r\n", b"\n").split(b"\n")[0]
    if actual == expected:
        return {"status": "accepted"}
    is_reordered = sorted(actual.split(b",")) == sorted(expected.split(b","))
    return {"status": "reordered" if is_reordered else "mismatch"}


def _locate_columns(file: BinaryIO, needed: Sequence[str]) -> dict:
    lines = io.TextIOWrapper(file, encoding="utf-8", errors="replace", newline="")
    try:
        header = next(filter(None, csv.reader(lines)), None)
    except csv.Error:
        # A field exceeded the reader's size limit, e.g. because of an unclosed quote.
        return {"status": "missing column"}
    if header is None:
        return {"status": "empty"}
    counts = set(map(header.count, needed))
    if counts != {1}:
        return {"status": "missing column" if 0 in counts else "repeated column"}
    return {"status": "accepted", "positions": list(map(header.index, needed))}

"""Helpers for building small tables and comparing results."""

import datetime
import io
import math
import os
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.cli import build_parser
from shelfrank.schemas import TABLES
from shelfrank.settings import Limit

INPUT_TABLES = (
    "reviews",
    "products",
    "raw_reviews",
    "raw_products",
    "review_files",
    "customer_factors",
    "product_factors",
)
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "FLOAT[]": "array<float>"}


def get_sample_tables_path(scale: str = "sf0.001") -> str:
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{data_dir}/{scale}"


def parse_date(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def stop(*_) -> None:
    """Simulate a job being interrupted during the step this stub replaces."""
    raise InterruptedError


def command(spark: SparkSession, *argv) -> None:
    """Run a CLI command in the given Spark session."""
    args = build_parser().parse_args([str(arg) for arg in argv])
    args.command(spark, args)


def make_arrow_table(schema: StructType, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the given schema. Missing trailing values are null."""
    arrow_schema = to_arrow_schema(schema)
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: list[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(tables_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all input tables as Parquet and return their directory. Omitted tables are empty."""
    tables_dir.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        table = make_arrow_table(TABLES[name], rows_by_table.get(name, []))
        pq.write_table(table, tables_dir / f"{name}.parquet")
    return str(tables_dir)


def read_table_rows(tables_dir: str, name: str) -> list[tuple]:
    """Read a Parquet table's rows without Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()
    ]


def run_sql(sql: str, tables_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema (using Spark type names) and rows."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'"
            )
        column_info = conn.sql(f"DESCRIBE {sql}").fetchall()
        dtypes = [
            (name, SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype, *_ in column_info
        ]
        return dtypes, conn.sql(sql).fetchall()


def fetch_sql_rows(sql: str, tables_dir: str) -> list[tuple]:
    return run_sql(sql, tables_dir)[1]


def assert_rows_equal(
    actual: DataFrame | list, expected: list, ordered: bool = False
) -> None:
    """Assert that rows match, including duplicates, with a small tolerance for floats."""
    actual_rows = [
        tuple(row)
        for row in (actual.collect() if isinstance(actual, DataFrame) else actual)
    ]
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows, expected_rows = (
            sorted(rows, key=_sort_key) for rows in (actual_rows, expected_rows)
        )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that schema and rows match the query's, including row order if it ends in ORDER BY."""
    dtypes, rows = run_sql(sql, tables_dir)
    assert actual.dtypes == dtypes, f"{actual.dtypes} != {dtypes}"
    assert_rows_equal(actual, rows, ordered=bool(re.search(r"\nORDER BY .*$", sql)))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [repr(value) for value in row]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of `explain`, which shows the final executed plan after an action."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return Spark's metrics for each completed stage, ordered by stage id."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    status_store, stages = jvm_sc.statusStore(), {}
    for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag):
        job_stages = {}
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds:
            # In a long-running session, the status store evicts skipped stages immediately.
            with suppress(Py4JJavaError):
                job_stages[stage_id] = status_store.lastStageAttempt(stage_id)
        job_stages = {
            sid: stage
            for sid, stage in job_stages.items()
            if stage.status().toString() == "COMPLETE"
        }
        assert (
            len(job_stages) >= status_store.job(job_id).numCompletedStages()
        ), "a stage that ran is forgotten"
        stages |= job_stages
    return [stages[stage_id] for stage_id in sorted(stages)]


@contextmanager
def session_settings(
    spark: SparkSession, values: dict[Limit | str, object]
) -> Iterator[None]:
    """Temporarily override size limits or Spark settings, restoring them on exit."""
    names = [key.name if isinstance(key, Limit) else key for key in values]
    original_conf = {name: spark.conf.get(name, None) for name in names}
    for name, value in zip(names, values.values()):
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

"""Job run reports: small summary tables written as CSV alongside a job's output."""

from functools import partial

from pyspark.sql import DataFrame

from shelfrank.concurrency import run_concurrently
from shelfrank.sources.csv_files import read_csv, overwrite_csv

Reports = dict[str, DataFrame]


def write_reports(reports: Reports, folder: str) -> Reports:
    """Overwrite the named CSV reports concurrently and read them back, preserving order."""

    def write_report(name: str, df: DataFrame) -> DataFrame:
        overwrite_csv(df, folder, name)
        written_df = read_csv(df.sparkSession, folder, name, df.schema)
        return written_df.orderBy("file_order").drop("file_order")

    spark = next(iter(reports.values())).sparkSession
    dfs = run_concurrently(
        spark, *(partial(write_report, *report) for report in reports.items())
    )
    return dict(zip(reports, dfs))


def write_stage_reports(reports: Reports, stage: str) -> Reports:
    """Write a job's run reports to the `findings` subfolder of `stage`."""
    return write_reports(reports, f"{stage}/findings")

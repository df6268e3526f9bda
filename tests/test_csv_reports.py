"""Tests that reports are written as standard CSV and preserve values and row order."""

import csv
from pathlib import Path

from shelfrank.jobs.findings import write_reports
from tests.support import assert_rows_equal, session_settings

TEXTS = [
    'a, "b"',
    "  padded ",
    "back\\slash\\",
    "two\nlines",
    "sèche \U0001f484",
    "#1",
    None,
]
TEXTS += ["two\r\nlines", "lone\rreturn", "ends in a return\r", "\n", '"', "\ttab"]


def read_with_python(report_dir: Path) -> list[list[str]]:
    records = []
    for part_file in sorted(report_dir.glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == ["number", "text"]
        records += rows
    return records


def test_preserves_values_and_order_across_part_files(spark, tmp_path):
    rows = list(enumerate(TEXTS * 10))
    report_df = spark.createDataFrame(rows[::-1], "number int, text string").orderBy(
        "number"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        actual_df = write_reports({"texts": report_df}, str(tmp_path))["texts"]

    assert len(list((tmp_path / "texts.csv").glob("part-*.csv"))) > 1
    assert read_with_python(tmp_path / "texts.csv") == [
        [str(n), text or ""] for n, text in rows
    ]
    assert_rows_equal(actual_df, rows, ordered=True)


def test_empty_report_overwrites_existing_report(spark, tmp_path):
    report_df = spark.createDataFrame([(1, "old")], "number int, text string")
    write_reports({"texts": report_df}, str(tmp_path))
    actual_df = write_reports({"texts": report_df.filter("number > 1")}, str(tmp_path))[
        "texts"
    ]
    assert read_with_python(tmp_path / "texts.csv") == actual_df.collect() == []

"""Tests that lenient casts accept exactly the documented formats and never raise."""

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfrank.functions.casts import to_date, to_double, to_int, to_price, to_text
from shelfrank.plans import sql_parts
from tests.support import assert_rows_equal, parse_date

INFINITY, NAN = float("inf"), float("nan")
# For each cast: valid inputs mapped to their expected values, and deliberately malformed inputs.
CASES = {
    to_text: ({" a ": " a ", "é": "é", " ": " "}, [""]),
    to_int: (
        {"5": 5, " 4\t": 4, "+5": 5, "05": 5, "-1": -1, "2147483647": 2**31 - 1},
        ["", " ", "4.0", "five", "1,204", "1e1", "2147483648", "+", "٤", " 4", "4\x00"],
    ),
    to_price: (
        {"24": 24.0, " 0.0\n": 0.0, "1.2e2": 120.0, "-.5": -0.5, "-Infinity": -INFINITY}
        | {"NaN": NAN},
        ["", "true", "$24.00", "24,00", "1d", "1f", "0x1p3", "e5", "."],
    ),
    to_double: (
        {
            "1": 1.0,
            " 0.0\n": 0.0,
            "1.2e2": 120.0,
            "-.5": -0.5,
            "2.": 2.0,
            "-Infinity": -INFINITY,
        }
        | {
            "NaN": NAN,
            "nan": NAN,
            " +INF": INFINITY,
            "1d": 1.0,
            "1E1F": 10.0,
            "-0X1.8p3": -12.0,
        },
        [
            "",
            "true",
            "$24.00",
            "24,00",
            "1_0",
            "1dd",
            "0x1",
            "infd",
            "e5",
            ".",
            "1\x00",
        ],
    ),
    to_date: (
        {
            "2024-07-05": parse_date("2024-07-05"),
            " 2024-7-5 ": parse_date("2024-07-05"),
            "2024-07": parse_date("2024-07-01"),
            "2024": parse_date("2024-01-01"),
            "2024-02-29 23:59:59": parse_date("2024-02-29"),
            "2024-12-31T23:00:00-08:00": parse_date("2024-12-31"),
        },
        [
            "",
            "07/05/2024",
            "2023-02-29",
            "2024-13",
            "24-07-05",
            "02024",
            "2024-07 10:00",
            "today",
        ],
    ),
}


@pytest.mark.parametrize("convert", CASES, ids=lambda convert: convert.__name__)
def test_cast_parses_valid_input_and_returns_null_otherwise(spark, convert):
    valid, malformed = CASES[convert]
    expected = valid | dict.fromkeys([*malformed, None])
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert_rows_equal(
        input_df.select("text", convert(F.col("text"))), list(expected.items())
    )


@pytest.mark.parametrize(
    "convert", [to_int, to_double, to_date], ids=lambda convert: convert.__name__
)
def test_sql_casts_match_spark_casts(convert):
    valid, malformed = CASES[convert]
    expected = valid | dict.fromkeys(malformed)
    sql = f"SELECT text, {getattr(sql_parts, convert.__name__)('text')} FROM unnest(?) AS t(text)"
    assert_rows_equal(
        duckdb.execute(sql, [list(expected)]).fetchall(), list(expected.items())
    )

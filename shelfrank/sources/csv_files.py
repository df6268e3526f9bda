"""I/O for CSV files with headers: the input catalog export and the output reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.schemas import PRODUCTS

CATALOG_NAME = "product_info"

# RFC 4180: a quoted field may span lines, and a quote inside it is doubled.
QUOTING = {"quote": '"', "escape": '"'}
# By default the parser detects one line ending per file and loses records when LF and CRLF are
# mixed. Always split on LF instead, and let `normalize_records` strip the trailing CR.
READ_OPTIONS = {"header": True, "multiLine": True, "lineSep": "\n", **QUOTING}
WRITE_OPTIONS = {
    "header": True,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **QUOTING,
}


def csv_path(folder: str, name: str) -> str:
    """Return the path of an export or report: a single file or a folder of part files."""
    return f"{folder}/{name}.csv"


def read_catalog_export(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog columns of `product_info.csv` as text, found by name among any others."""
    export_df = spark.read.options(**READ_OPTIONS).csv(csv_path(folder, CATALOG_NAME))
    header = [name.removesuffix("\r") for name in export_df.columns]
    if missing := [name for name in PRODUCTS.names if name not in header]:
        raise ValueError(f"the catalog export has no column {', '.join(missing)}")
    columns = [
        name if name in PRODUCTS.names else f"column_{i}"
        for i, name in enumerate(header)
    ]
    return normalize_records(export_df.toDF(*columns), columns).select(PRODUCTS.names)


def normalize_records(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop blank lines, then strip a trailing CR and convert empty strings to null in `columns`."""
    # Check only the first two columns so the parser can prune long text columns when unused.
    is_blank = F.col(columns[0]).eqNullSafe("\r") & F.isnull(columns[1])

    def normalize_field(field: Column) -> Column:
        stripped = F.when(
            field.endswith("\r"), F.left(field, F.length(field) - 1)
        ).otherwise(field)
        return F.when(~field.isin("", "\r"), stripped)

    return df.filter(~is_blank).withColumns(
        {name: normalize_field(F.col(name)) for name in columns}
    )


def overwrite_csv(df: DataFrame, folder: str, name: str) -> None:
    """Overwrite the folder `<name>.csv` with `df`.

    Every part file has a header, and row order is preserved within and across parts. A small
    result produces one part file; a large one is written by many tasks.
    """
    df.write.options(**WRITE_OPTIONS).csv(csv_path(folder, name), mode="overwrite")


def read_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read the output of `overwrite_csv`. Sort by the added `file_order` to restore row order."""
    reader = spark.read.options(**READ_OPTIONS)
    file_name = F.col("_metadata.file_name")
    file_order = F.struct(
        F.regexp_extract(file_name, r"^part-(\d+)", 1).try_cast("long").alias("part"),
        file_name.alias("file_name"),
        F.monotonically_increasing_id().alias("position"),
    )
    return reader.csv(csv_path(folder, name), schema).withColumn(
        "file_order", file_order
    )

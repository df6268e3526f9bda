"""Type casting for raw records, and data quality counts for values lost to lenient casts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.casts import to_date, to_double, to_int, to_price, to_text
from shelfrank.operators.groups import union_all
from shelfrank.schemas import PRODUCTS

# The cast function for each raw review field, and the fields required for a valid review.
REVIEW_FIELDS = {
    "author_id": to_text,
    "product_id": to_text,
    "rating": to_int,
    "is_recommended": to_double,
    "submission_time": to_date,
    "skin_type": to_text,
    "skin_tone": to_text,
}
REQUIRED_FIELDS = ("author_id", "product_id", "rating", "submission_time")
# Catalog fields cast to numeric types; all others remain strings.
CATALOG_NUMERIC_FIELDS = {"price_usd": to_price, "loves_count": to_int}


def _cast_field(field: str) -> Column:
    return REVIEW_FIELDS[field](F.col(field))


def _is_missing(field: str) -> Column:
    return to_text(F.col(field)).isNull()


def _is_malformed(field: str) -> Column:
    return ~_is_missing(field) & _cast_field(field).isNull()


def is_valid_record() -> Column:
    """Return whether a raw record has a valid customer, product, rating and date."""
    is_valid = F.lit(True)
    for field in REQUIRED_FIELDS:
        is_valid &= _cast_field(field).isNotNull()
    return is_valid


def clean_reviews(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return valid records as typed reviews, with `passthrough_cols` first. Supports streaming.

    Does not deduplicate rows, range-check ratings, or normalize case and whitespace.
    """
    # Wrapping the casts in a generator stops Spark from re-evaluating them for the filter.
    required = F.struct([_cast_field(field).alias(field) for field in REQUIRED_FIELDS])
    optional = [
        _cast_field(field).alias(field)
        for field in REVIEW_FIELDS
        if field not in REQUIRED_FIELDS
    ]
    return (
        records.select(*passthrough_cols, F.inline(F.array(required)), *optional)
        .dropna(subset=REQUIRED_FIELDS)
        .select(*passthrough_cols, *REVIEW_FIELDS)
        .withColumnRenamed("submission_time", "review_date")
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw records that `clean_reviews` drops, with all their errors in `reasons`."""
    reasons = [
        F.when(_is_missing(field), f"missing_{field}").when(
            _is_malformed(field), f"malformed_{field}"
        )
        for field in REQUIRED_FIELDS
    ]
    return records.filter(~is_valid_record()).withColumn(
        "reasons", F.concat_ws(",", *reasons)
    )


def cast_products(raw_catalog: DataFrame) -> DataFrame:
    """Cast a catalog export to the product schema, keeping every row regardless of its id."""
    return raw_catalog.select(
        [
            CATALOG_NUMERIC_FIELDS.get(name, to_text)(F.col(name)).alias(name)
            for name in PRODUCTS.names
        ]
    )


def count_conversion_failures(records: DataFrame, group_col: str) -> DataFrame:
    """Count the missing and malformed values in each field, grouped by `group_col`."""
    field_stats = [
        F.struct(
            F.lit(field).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(_is_missing(field)).alias("n_missing"),
            F.count_if(_is_malformed(field)).alias("n_malformed"),
        )
        for field in REVIEW_FIELDS
    ]
    counts = records.groupBy(group_col).agg(F.array(field_stats).alias("fields"))
    return counts.select(group_col, F.inline("fields"))


def count_loaded_rows(records: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Return a single row with the raw review, valid review and catalog row counts."""
    rows = union_all(
        [
            records.select(is_valid_record().alias("usable")),
            raw_catalog.select(F.lit(1).alias("product")),
        ]
    )
    return rows.agg(
        F.count("usable").alias("raw_review_rows"),
        F.count_if("usable").alias("clean_review_rows"),
        F.count("product").alias("product_rows"),
    )


def summarise_shards(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return each file's status, with total and valid record counts for accepted files."""
    counts = records.groupBy("file_name").agg(
        F.count("*").alias("n_records"), F.count_if(is_valid_record()).alias("n_clean")
    )
    header_only_default = F.when(F.col("status") == "accepted", 0)
    return files.join(counts, "file_name", "left").withColumns(
        {
            name: F.coalesce(name, header_only_default)
            for name in ("n_records", "n_clean")
        }
    )

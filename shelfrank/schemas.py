"""Column names and the schemas of the input and stage tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

CUSTOMER = "author_id"
PRODUCT = "product_id"
PAIR = [CUSTOMER, PRODUCT]
# The customer's usual skin type, as opposed to the per-review `skin_type`.
SKIN_TYPE = "user_skin_type"
# A customer's recommendations: an array of (`product_id`, `score`) structs, ranked best first.
RECOMMENDATIONS = "recommendations"

TEXT = StringType()
DATE = DateType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
VECTOR = ArrayType(FLOAT)


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by the named columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def string_schema(names: list[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return schema(**dict.fromkeys(names, TEXT))


def list_schema(score_type: DataType = DOUBLE) -> StructType:
    """Build the schema for recommendation lists, with one row per customer."""
    return schema(
        author_id=TEXT,
        recommendations=ArrayType(schema(product_id=TEXT, score=score_type)),
    )


SHARD_COLUMNS = [
    "author_id",
    "product_id",
    "rating",
    "is_recommended",
    "submission_time",
    "skin_type",
    "skin_tone",
    "review_text",
]

RAW_REVIEWS = schema(string_schema(SHARD_COLUMNS), delivery_date=DATE)
REVIEWS = schema(
    author_id=TEXT,
    product_id=TEXT,
    rating=INT,
    is_recommended=DOUBLE,
    review_date=DATE,
    skin_type=TEXT,
    skin_tone=TEXT,
)
SOURCED_REVIEWS = schema(schema(file_name=TEXT), REVIEWS)
PRODUCT_ATTRIBUTES = schema(
    product_name=TEXT,
    brand_name=TEXT,
    primary_category=TEXT,
    secondary_category=TEXT,
    price_usd=DOUBLE,
    loves_count=INT,
)
PRODUCTS = schema(schema(product_id=TEXT), PRODUCT_ATTRIBUTES)
INTERACTIONS = schema(REVIEWS, user_review_count=LONG, user_skin_type=TEXT)
PRODUCT_STATS = schema(
    product_id=TEXT, n_reviews=LONG, avg_rating=DOUBLE, pct_recommended=DOUBLE
)
ENCODED_INTERACTIONS = schema(INTERACTIONS, recency=INT, user_idx=INT, item_idx=INT)

TABLES = {
    "review_files": string_schema(["file_name", "content"]),
    "raw_reviews": RAW_REVIEWS,
    "raw_products": string_schema(PRODUCTS.names),
    "reviews": REVIEWS,
    "products": PRODUCTS,
    "interactions": INTERACTIONS,
    "product_features": schema(PRODUCT_STATS, PRODUCT_ATTRIBUTES),
    "product_skin_stats": schema(
        user_skin_type=TEXT,
        product_id=TEXT,
        n_reviews=LONG,
        avg_rating=DOUBLE,
        popularity_rank=INT,
    ),
    "train": ENCODED_INTERACTIONS,
    "test": ENCODED_INTERACTIONS,
    "customer_ids": schema(author_id=TEXT, user_idx=INT, n_interactions=LONG),
    "product_ids": schema(product_id=TEXT, item_idx=INT, n_interactions=LONG),
    "customer_factors": schema(author_id=TEXT, features=VECTOR),
    "product_factors": schema(product_id=TEXT, features=VECTOR),
    "recommendations": schema(list_schema(), source=TEXT),
    "quarantine": schema(RAW_REVIEWS, reasons=TEXT),
    "monthly_summaries": schema(month=DATE, n_rows=LONG, customers=BINARY),
}

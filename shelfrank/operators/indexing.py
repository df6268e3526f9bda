"""Dense integer indices for customers and products, kept as DataFrames to scale to any size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.concurrency import run_concurrently
from shelfrank.operators.groups import add_global_row_number, union_with_label
from shelfrank.schemas import CUSTOMER, PAIR, PRODUCT

# Maps each id column to its index column.
INDEX_COLUMNS = {CUSTOMER: "user_idx", PRODUCT: "item_idx"}


def index_ids(
    interactions: DataFrame, key: str, known: DataFrame | None = None
) -> DataFrame:
    """Assign 0-based indices to `key` values, by descending interaction count and then by id.

    Given a dictionary of `known` ids, only new ids are indexed, starting from its size.
    """
    counts = count_interactions_by(interactions, key)
    if known is None:
        return index_by_count(counts, key)
    return index_by_count(counts.join(known, key, "left_anti"), key, known.count())


def count_interactions_by(interactions: DataFrame, key: str) -> DataFrame:
    """Count interactions per `key` as `n_interactions`."""
    return interactions.groupBy(key).agg(F.count("*").alias("n_interactions"))


def index_by_count(counts: DataFrame, key: str, start: int = 0) -> DataFrame:
    """Assign indices as in `index_ids`, using precomputed `n_interactions`."""
    numbered = add_global_row_number(counts, "number", [F.desc("n_interactions"), key])
    index = F.coalesce(
        (F.col("number") + start).try_cast("int"),
        F.raise_error(f"more values of {key} than a 32-bit index holds"),
    )
    return numbered.select(key, index.alias(INDEX_COLUMNS[key]), "n_interactions")


def union_sides(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Union a customer table and a product table under the columns `side`, `id` and `idx`."""
    return union_with_label(
        "side",
        {
            "customer": customers.withColumnsRenamed(
                {CUSTOMER: "id", INDEX_COLUMNS[CUSTOMER]: "idx"}
            ),
            "product": products.withColumnsRenamed(
                {PRODUCT: "id", INDEX_COLUMNS[PRODUCT]: "idx"}
            ),
        },
    )


@dataclass(frozen=True)
class IdDictionaries:
    """Id-to-index lookup tables for customers and products, as built by `index_ids`."""

    customers: DataFrame
    products: DataFrame

    @classmethod
    def fit(cls, interactions: DataFrame) -> "IdDictionaries":
        """Build both dictionaries from materialized interactions."""
        customers, products = run_concurrently(
            interactions.sparkSession,
            lambda: index_ids(interactions, CUSTOMER),
            lambda: index_ids(interactions, PRODUCT),
        )
        return cls(customers, products)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add `user_idx` and `item_idx`, dropping rows with an unknown id."""
        with_user_idx = df.join(self.customers.select(CUSTOMER, "user_idx"), CUSTOMER)
        encoded = with_user_idx.join(self.products.select(PRODUCT, "item_idx"), PRODUCT)
        return encoded.select(*PAIR, *df.drop(*PAIR).columns, "item_idx", "user_idx")

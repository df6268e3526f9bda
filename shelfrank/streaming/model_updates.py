"""Streaming model updates between full training runs, with a new model version per micro-batch.

Each batch runs one exact alternating least squares (ALS) step: it solves its customers against the
product vectors, then the products against all customer vectors. The product step would normally
scan every rating. Instead, the store keeps per-product sums and the customer Gram matrix, and each
batch replaces its own customers' old contributions with new ones. The cost therefore scales with
the batch size and the catalog size.

New products first get the same random initialization as in full training. Otherwise, a new product
reviewed only by new customers would leave neither side with a vector to solve against.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from shelfrank.concurrency import run_concurrently
from shelfrank.jobs.deliveries import INTERACTIONS
from shelfrank.operators import solving
from shelfrank.operators.factorization import (
    FactorModel,
    fold_in,
    to_single_precision,
    init_product_vectors,
)
from shelfrank.operators.groups import union_all
from shelfrank.operators.interactions import build_interactions
from shelfrank.operators.merging import Revision
from shelfrank.schemas import CUSTOMER, DOUBLE, INT, PRODUCT, TABLES, schema
from shelfrank.settings import ModelSettings
from shelfrank.sieve import split_by_bloom_filter
from shelfrank.sources.scratch import materialize
from shelfrank.sources.store import Store, Table
from shelfrank.streaming.interactions import follow_reviews

# `version` is the store version in which a vector was last solved; 0 is the initial model.
CUSTOMER_VECTORS = Table(
    "customer_factors", schema(TABLES["customer_factors"], version=INT), key=(CUSTOMER,)
)
PRODUCT_VECTORS = Table(
    "product_factors", schema(TABLES["product_factors"], version=INT)
)
PRODUCT_SUMS = Table("product_sums", solving.sums_schema(PRODUCT))
CUSTOMER_GRAM = Table("customer_gram", schema(matrix=ArrayType(ArrayType(DOUBLE))))


def follow_model(
    reviews: DataFrame,
    store: Store,
    model: FactorModel,
    earlier: DataFrame,
    settings: ModelSettings = ModelSettings(),
    every: str | None = None,
) -> StreamingQuery:
    """Update the store's model from a stream of clean reviews.

    An empty store is initialized from `model` and the historical reviews in `earlier`.
    """
    if store.is_empty:
        with store.transaction():
            _write_initial_state(store, model, earlier, settings)
    return follow_reviews(
        reviews, store, [partial(_apply_model_update, settings=settings)], every
    )


def read_published_model(store: Store) -> FactorModel:
    """Read the model as of the store's version."""
    return FactorModel(store.read(CUSTOMER_VECTORS), store.read(PRODUCT_VECTORS))


def _write_initial_state(
    store: Store, model: FactorModel, earlier: DataFrame, settings: ModelSettings
) -> None:
    def write_interactions_and_sums() -> None:
        build_fn = partial(build_interactions, earlier)
        interactions_df = store.write_shuffled(INTERACTIONS, build_fn, earlier.count())
        candidates_df, _ = split_by_bloom_filter(
            interactions_df, [CUSTOMER], model.customers
        )
        partial_sums_df = _compute_product_sums(
            candidates_df, model.customers, settings
        )
        store.write(PRODUCT_SUMS, solving.merge_partial_sums(partial_sums_df, PRODUCT))

    customers_df = model.customers.withColumn("version", F.lit(0))
    run_concurrently(
        store.spark,
        write_interactions_and_sums,
        lambda: store.write(CUSTOMER_VECTORS, customers_df, customers_df.count()),
        lambda: store.write(
            PRODUCT_VECTORS, model.products.withColumn("version", F.lit(0))
        ),
        lambda: _write_gram(store, solving.gram_matrix(model.customers, settings.rank)),
    )


def _apply_model_update(
    store: Store, revision: Revision, settings: ModelSettings
) -> None:
    """Solve the revision's customers against the stored products, then re-solve all products."""
    stored_products_df = store.read(PRODUCT_VECTORS)
    version = store.version + 1
    positive_df = revision.after.filter(F.col("rating") > 0)
    new_products_df = init_product_vectors(positive_df, settings).join(
        stored_products_df, PRODUCT, "left_anti"
    )
    initial_products_df, previous_customers_df, (n_customers,) = run_concurrently(
        store.spark,
        lambda: materialize(union_all([stored_products_df, new_products_df])),
        lambda: materialize(store.lookup(CUSTOMER_VECTORS, revision.after)),
        revision.after.agg(F.approx_count_distinct(CUSTOMER)).first,
    )

    def solve_customers(n_tasks: int | None) -> DataFrame:
        solved_df = to_single_precision(
            fold_in(revision.after, initial_products_df, settings, n_tasks), CUSTOMER
        )
        # Every positively rated product has a vector, so only customers with no positive rating are skipped.
        unchanged_df = previous_customers_df.join(
            positive_df.select(CUSTOMER).distinct(), CUSTOMER, "left_anti"
        )
        unchanged_df = (
            unchanged_df.repartition(n_tasks, CUSTOMER) if n_tasks else unchanged_df
        )
        return solved_df.withColumn("version", F.lit(version)).unionByName(unchanged_df)

    updated_customers_df = store.write_shuffled(
        CUSTOMER_VECTORS, solve_customers, n_customers
    )

    partial_sums = [
        store.read(PRODUCT_SUMS),
        _compute_product_sums(
            revision.before, previous_customers_df, settings, sign=-1
        ),
        _compute_product_sums(revision.after, updated_customers_df, settings),
    ]
    sums_df, stored_gram, previous_gram, updated_gram = run_concurrently(
        store.spark,
        lambda: store.write(
            PRODUCT_SUMS, solving.merge_partial_sums(union_all(partial_sums), PRODUCT)
        ),
        lambda: np.array(store.read(CUSTOMER_GRAM).first()["matrix"]),
        lambda: solving.gram_matrix(previous_customers_df, settings.rank),
        lambda: solving.gram_matrix(updated_customers_df, settings.rank),
    )
    gram = stored_gram - previous_gram + updated_gram
    products_df = materialize(solving.solve_from_sums(sums_df, PRODUCT, gram, settings))
    run_concurrently(
        store.spark,
        lambda: store.write(
            PRODUCT_VECTORS,
            _upsert_vectors(stored_products_df, products_df, PRODUCT, version),
        ),
        lambda: _write_gram(store, gram),
    )


def _compute_product_sums(
    interactions_df: DataFrame,
    customers_df: DataFrame,
    settings: ModelSettings,
    sign: int = 1,
) -> DataFrame:
    """Compute per-product partial sums from the positive ratings of customers with a vector."""
    positive_df = interactions_df.filter(F.col("rating") > 0).join(
        customers_df, CUSTOMER
    )
    return solving.compute_partial_sums(positive_df, PRODUCT, settings, sign)


def _upsert_vectors(
    existing_df: DataFrame, solved_df: DataFrame, key: str, version: int
) -> DataFrame:
    """Tag the solved vectors with `version` and upsert them into the existing vectors by `key`."""
    updates_df = to_single_precision(solved_df, key).withColumn(
        "version", F.lit(version)
    )
    return updates_df.unionByName(existing_df.join(solved_df, key, "left_anti"))


def _write_gram(store: Store, gram: np.ndarray) -> None:
    store.write(
        CUSTOMER_GRAM,
        store.spark.createDataFrame(pa.table({"matrix": [gram.tolist()]})),
    )

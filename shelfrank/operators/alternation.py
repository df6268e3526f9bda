"""One alternating least squares (ALS) iteration: update customer vectors, then product vectors."""

import copy
import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.least_squares import (
    Runs,
    compute_sufficient_stats,
    solve_from_ratings,
    solve_from_stats,
    sufficient_stats_width,
)
from shelfrank.functions.vectors import (
    find_runs,
    to_list_array,
    to_matrix,
    align_batches_by_key,
)
from shelfrank.operators.histories import Histories
from shelfrank.operators.solving import solve_side, solved_schema
from shelfrank.partitioning import default_task_count, task_count_for_rows
from shelfrank.schemas import CUSTOMER, PAIR, PRODUCT
from shelfrank.settings import MAX_BLOCK_VECTORS, ModelSettings
from shelfrank.sources.scratch import materialize, scratch_folder, scratch_scope

# A bundle packs all ratings for a group of customers into one row, using the fields of `Runs`.
# Spark transfers long numeric arrays to a task much faster than one row per customer.
BUNDLE = "customers array<string>, sizes array<long>, partners array<int>, ratings array<long>"
# Spark sends Arrow batches of 10,000 rows regardless of row size, so bundles must be small.
RATINGS_PER_BUNDLE = 32
# A long history can exceed the bundle size, so a task's batch size is measured in ratings.
RATINGS_AT_ONCE = 400_000
# Vectors are copied several times when returned to Spark, so keep output batches small.
VECTORS_PER_BATCH = 10_000
CUSTOMER_VECTORS = f"{CUSTOMER} string, features array<double>"
# A task may emit partial sums for every product, so it should process this many ratings for each.
MIN_RATINGS_PER_SUM = 20
# Enough tasks across all models to keep the cores busy while one model waits for its partial sums.
TASKS_PER_CORE = 2
# Products are solved in sections, which are contiguous ranges in id order. A task emits one row per
# section: its partial customer Gram matrix and its partial sums for the products in `touched`.
SECTION_PRODUCTS = 512
SECTION_SUMS = "section int, gram binary, touched array<long>, sums binary"

Batches = Iterable[pa.RecordBatch]


class JoinedAlternation:
    """ALS for any number of products. Each half-step joins ratings to the fixed side's vectors."""

    def __init__(self, ratings: DataFrame, model: ModelSettings):
        self.ratings = ratings
        self.model = model

    def for_model(self, model: ModelSettings, n_models: int) -> "JoinedAlternation":
        """Return the strategy for one of `n_models` fitted concurrently on these ratings."""
        return JoinedAlternation(self.ratings, model)

    def customers(self, products: DataFrame) -> DataFrame:
        """Solve for the customer vectors with the product vectors held fixed."""
        return solve_side(self.ratings, products, CUSTOMER, self.model).drop("loss")

    def next_products(self, products: DataFrame) -> DataFrame:
        """Run one iteration and return the updated product vectors with per-product `loss`."""
        spark = self.ratings.sparkSession
        output_path = scratch_folder(spark)
        with scratch_scope(spark):
            customers = materialize(self.customers(products))
            solved = solve_side(self.ratings, customers, PRODUCT, self.model)
            solved.write.parquet(output_path, mode="append")
        return spark.read.schema(solved.schema).parquet(output_path)


class BroadcastAlternation:
    """ALS for products that fit in one block. Matches `JoinedAlternation` with one ratings shuffle.

    Ratings are materialized once in bundles of customers. In each iteration, a task solves its
    customers against the broadcast product vectors and immediately aggregates them into partial
    sums for the products they rated. Customer vectors stay local to the task, and even a popular
    product adds only one row of sums per task to the shuffle. No customer is a hot key, since none
    has more ratings than there are products.
    """

    def __init__(self, ratings: DataFrame, products: DataFrame, model: ModelSettings):
        self.model = model
        products_bc = self.last_shared = broadcast_vectors(products)
        n_ratings = ratings.count()
        partitioned = _partition_by_customer(
            ratings, task_count_for_rows(ratings.sparkSession, n_ratings)
        )
        self.bundles = materialize(
            partitioned.mapInArrow(
                lambda batches: _pack_histories(batches, products_bc.value), BUNDLE
            )
        )
        max_tasks = math.ceil(
            (n_ratings + 1) / ((len(products_bc.value) + 1) * MIN_RATINGS_PER_SUM)
        )
        self.n_tasks = min(default_task_count(ratings.sparkSession), max_tasks)

    def for_model(self, model: ModelSettings, n_models: int) -> "BroadcastAlternation":
        """Return the strategy for one of `n_models` fitted concurrently on these ratings.

        The models share the bundles and split the cores, since each extra task emits partial sums.
        """
        strategy = copy.copy(self)
        n_cores = self.bundles.sparkSession.sparkContext.defaultParallelism
        strategy.model = model
        strategy.n_tasks = min(
            self.n_tasks, n_cores, math.ceil(TASKS_PER_CORE * n_cores / n_models)
        )
        return strategy

    def customers(self, products: DataFrame) -> DataFrame:
        """Solve for the customer vectors with the product vectors held fixed."""
        products_bc = broadcast_vectors(products)
        model = self.model
        return self.bundles.mapInArrow(
            lambda bundles: _solve_customer_vectors(bundles, products_bc.value, model),
            CUSTOMER_VECTORS,
        )

    def next_products(self, products: DataFrame) -> DataFrame:
        """Run one iteration and return the updated product vectors with per-product `loss`."""
        products_bc = broadcast_vectors(products)
        model = self.model
        self.last_shared.unpersist()
        self.last_shared = products_bc
        n_sections = max(1, math.ceil(len(products_bc.value) / SECTION_PRODUCTS))
        bundles = self.bundles.drop("customers").coalesce(self.n_tasks)
        partial_sums = bundles.mapInArrow(
            lambda batches: _compute_section_stats(batches, products_bc.value, model),
            SECTION_SUMS,
        )
        return partial_sums.repartitionById(n_sections, "section").mapInArrow(
            lambda batches: _solve_section(batches, products_bc.value, model),
            solved_schema(PRODUCT),
        )


def choose_als_strategy(
    ratings: DataFrame, products: DataFrame, model: ModelSettings
) -> JoinedAlternation | BroadcastAlternation:
    """Choose the strategy for materialized `ratings`, given an initial vector per rated product.

    Each iteration broadcasts its input or materializes its result, so lineage does not grow.
    """
    if fits_in_one_block(products):
        return BroadcastAlternation(ratings, products, model)
    return JoinedAlternation(ratings, model)


def solve_customers(
    ratings: DataFrame | Histories,
    products: DataFrame,
    model: ModelSettings,
    n_tasks: int | None = None,
) -> DataFrame | Histories:
    """Run only the customer half-step of ALS, ignoring ratings of products without a vector.

    If `n_tasks` is set, the result is partitioned by customer into that many partitions. If
    `ratings` comes from `build_customer_histories` for these products, the solve is chained onto
    those histories as their next step.
    """
    if not fits_in_one_block(products):
        solved = JoinedAlternation(ratings, model).customers(products)
        return solved.repartition(n_tasks, CUSTOMER) if n_tasks else solved
    products_bc = broadcast_vectors(products)

    def solve_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        return _solve_customer_vectors(
            _pack_histories(batches, products_bc.value), products_bc.value, model
        )

    if isinstance(ratings, Histories):
        return ratings.then(lambda batch, _: solve_batches([batch]))
    matched_ratings = ratings.join(products.select(PRODUCT), PRODUCT, "left_semi")
    n_tasks = n_tasks or task_count_for_rows(ratings.sparkSession, ratings.count())
    return _partition_by_customer(matched_ratings, n_tasks).mapInArrow(
        solve_batches, CUSTOMER_VECTORS
    )


def fits_in_one_block(products: DataFrame) -> bool:
    """Return whether there are few enough product vectors to broadcast them all."""
    return products.count() <= MAX_BLOCK_VECTORS.of(products.sparkSession)


def broadcast_vectors(products: DataFrame) -> Broadcast:
    """Broadcast the product vectors sorted by id. They must satisfy `fits_in_one_block`."""
    block = products.select(PRODUCT, "features").toArrow().sort_by(PRODUCT)
    return products.sparkSession.sparkContext.broadcast(block)


def build_customer_histories(ratings: DataFrame, products: DataFrame) -> Histories:
    """Group the materialized `ratings` of `products` by customer, dropping null customer ids.

    `products` must satisfy `fits_in_one_block`. No customer is a hot key, since none has more rows
    than there are products.
    """
    product_ids = F.broadcast(products.select(PRODUCT))
    matched_ratings = ratings.dropna(subset=CUSTOMER).join(
        product_ids, PRODUCT, "left_semi"
    )
    return Histories(
        _partition_by_customer(
            matched_ratings, task_count_for_rows(ratings.sparkSession, ratings.count())
        )
    )


def _partition_by_customer(ratings: DataFrame, n_tasks: int) -> DataFrame:
    df = ratings.select(*PAIR, F.col("rating").cast("long"))
    return df.repartition(n_tasks, CUSTOMER).sortWithinPartitions(PAIR)


def _pack_histories(batches: Batches, products: pa.Table) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_by_key(batches, CUSTOMER):
        customers, starts = find_runs(batch[CUSTOMER])
        rating_offsets = np.append(starts, len(batch))
        bundle_starts = np.flatnonzero(
            np.diff(starts // RATINGS_PER_BUNDLE, prepend=-1)
        )
        bundle_offsets = np.append(bundle_starts, len(customers))
        fields = {
            "customers": (bundle_offsets, customers),
            "sizes": (bundle_offsets, np.diff(rating_offsets)),
            "partners": (
                rating_offsets[bundle_offsets],
                pc.index_in(batch[PRODUCT], products[PRODUCT]),
            ),
            "ratings": (rating_offsets[bundle_offsets], batch["rating"]),
        }
        yield pa.record_batch(
            {name: pa.ListArray.from_arrays(*arrays) for name, arrays in fields.items()}
        )


def _iter_rating_batches(bundles: Batches) -> Iterator[tuple[pa.RecordBatch, Runs]]:
    """Yield chunks of bundles and their ratings, at most one bundle over `RATINGS_AT_ONCE`."""
    for batch in bundles:
        sizes = batch["ratings"].value_lengths().to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // RATINGS_AT_ONCE, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            chunk = batch.slice(start, end - start)
            yield chunk, Runs(
                *(pc.list_flatten(chunk[name]).to_numpy() for name in Runs._fields)
            )


def _solve_customer_vectors(
    bundles: Batches, products: pa.Table, model: ModelSettings
) -> Iterator[pa.RecordBatch]:
    for chunk, runs in _iter_rating_batches(bundles):
        vectors = solve_from_ratings(runs, to_matrix(products["features"]), model)
        customers = pc.list_flatten(chunk["customers"])
        # Identical histories produce identical vectors, which compress well when adjacent.
        order = np.argsort(vectors[:, 0], kind="stable")
        for indices in np.split(
            order, range(VECTORS_PER_BATCH, len(order), VECTORS_PER_BATCH)
        ):
            features = to_list_array(vectors[indices])
            yield pa.record_batch(
                {CUSTOMER: customers.take(indices), "features": features}
            )
        del vectors


def _compute_section_stats(
    bundles: Batches, products: pa.Table, model: ModelSettings
) -> Iterator[pa.RecordBatch]:
    # np.zeros allocates lazily, so only the pages that are written to use memory.
    sums = np.zeros((len(products), sufficient_stats_width(model.rank)))
    gram = np.zeros((model.rank, model.rank))
    is_touched = np.zeros(len(products), dtype=bool)
    for _, all_runs in _iter_rating_batches(bundles):
        runs, multiplicities = all_runs.condensed()
        vectors = solve_from_ratings(runs, to_matrix(products["features"]), model)
        by_product = runs.transposed(len(products))
        rated_indices = np.flatnonzero(by_product.sizes)
        non_empty = by_product._replace(sizes=by_product.sizes[rated_indices])
        sums[rated_indices] += compute_sufficient_stats(
            non_empty, vectors, model, multiplicities
        )
        vectors *= np.sqrt(multiplicities)[:, None]
        gram += vectors.T @ vectors
        is_touched[rated_indices] = True
    for section, start in enumerate(range(0, len(products), SECTION_PRODUCTS)):
        touched = np.flatnonzero(is_touched[start : start + SECTION_PRODUCTS])
        row = (
            np.int32(section),
            gram.tobytes(),
            touched,
            sums[start + touched].tobytes(),
        )
        yield pa.record_batch(
            [[value] for value in row], ["section", "gram", "touched", "sums"]
        )


def _solve_section(
    parts: Batches, products: pa.Table, model: ModelSettings
) -> Iterator[pa.RecordBatch]:
    """Merge all tasks' partial sums for one section and solve for its product vectors."""
    sums = np.zeros((SECTION_PRODUCTS, sufficient_stats_width(model.rank)))
    gram = np.zeros((model.rank, model.rank))
    product_ids = []
    for part in (row for batch in parts for row in batch.to_pylist()):
        product_ids = products[PRODUCT].slice(
            part["section"] * SECTION_PRODUCTS, SECTION_PRODUCTS
        )
        gram += np.frombuffer(part["gram"]).reshape(gram.shape)
        sums[part["touched"]] += np.frombuffer(part["sums"]).reshape(-1, sums.shape[1])
    if len(product_ids):
        vectors, losses = solve_from_stats(sums[: len(product_ids)], gram, model)
        solved = {
            PRODUCT: product_ids.combine_chunks(),
            "features": to_list_array(vectors),
            "loss": losses,
        }
        yield pa.record_batch(solved)

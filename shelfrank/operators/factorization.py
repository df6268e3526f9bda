"""Training and recommendation for the implicit-feedback matrix factorization model."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.concurrency import run_concurrently
from shelfrank.operators.alternation import choose_als_strategy, solve_customers
from shelfrank.operators.histories import Histories, filter_positive_ratings
from shelfrank.operators.indexing import IdDictionaries
from shelfrank.operators.scoring import RankingSettings, recommend_top_products
from shelfrank.operators.splitting import Holdout
from shelfrank.schemas import CUSTOMER, FLOAT, PAIR, PRODUCT, VECTOR
from shelfrank.settings import ListSettings, ModelSettings
from shelfrank.sieve import split_by_bloom_filter
from shelfrank.sources.scratch import materialize

# The model's display name in reports.
FACTOR_MODEL = "ALS"


@dataclass(frozen=True)
class FactorModel:
    """Customer and product factor tables, each with an id and a `features` column."""

    customers: DataFrame
    products: DataFrame


def to_single_precision(vectors: DataFrame, key: str) -> DataFrame:
    """Cast vectors to the single-precision type used to store models."""
    return vectors.select(key, F.col("features").cast(VECTOR))


def init_product_vectors(products: DataFrame, settings: ModelSettings) -> DataFrame:
    """Initialize a pseudorandom vector of roughly unit length for each distinct product.

    Values are hash-based, so they are deterministic across task retries.
    """
    scale = math.sqrt(3 / settings.rank) / 2**63
    initial_vector = F.transform(
        F.sequence(F.lit(1), F.lit(settings.rank)),
        lambda factor: F.xxhash64(PRODUCT, F.lit(settings.seed), factor) * scale,
    )
    return products.select(PRODUCT).distinct().withColumn("features", initial_vector)


def fit_model(train: DataFrame, settings: ModelSettings) -> FactorModel:
    """Fit customer and product vectors on materialized `train` rows, using ratings as confidence.

    The model depends only on the ratings and settings, up to floating-point rounding. MLlib's ALS
    minimizes the same loss, but sends all ratings for an id to one task, which causes skew when a
    bestseller has a large share of the ratings.
    """
    return fit_models(train, [settings])[0]


def fit_models(train: DataFrame, param_grid: list[ModelSettings]) -> list[FactorModel]:
    """Fit one model per `param_grid` entry concurrently, preparing the ratings only once."""
    ratings = train.select(*PAIR, "rating")
    initial = materialize(init_product_vectors(ratings, param_grid[0]))
    strategy = choose_als_strategy(ratings, initial, param_grid[0])

    def fit(settings: ModelSettings) -> FactorModel:
        solver = strategy.for_model(settings, len(param_grid))
        products = (
            initial
            if settings == param_grid[0]
            else materialize(init_product_vectors(initial, settings))
        )
        for _ in range(settings.iterations):
            products = solver.next_products(products)
        products = materialize(to_single_precision(products, PRODUCT))
        return FactorModel(
            to_single_precision(solver.customers(products), CUSTOMER), products
        )

    return run_concurrently(
        train.sparkSession, *(partial(fit, settings) for settings in param_grid)
    )


def fold_in(
    ratings: DataFrame | Histories,
    products: DataFrame,
    settings: ModelSettings,
    n_tasks: int | None = None,
) -> DataFrame | Histories:
    """Compute double-precision customer vectors from materialized `ratings` and fixed `products`.

    Only positive ratings of products with a vector are used; customers without any are omitted.
    See `solve_customers` for `Histories` and `n_tasks`.
    """
    if isinstance(ratings, Histories):
        positive_ratings = ratings.then(
            lambda batch, _: [filter_positive_ratings(batch)]
        )
    else:
        positive_ratings = ratings.filter(F.col("rating") > 0)
    return solve_customers(positive_ratings, products, settings, n_tasks)


def model_lists(
    model: FactorModel,
    holdout: Holdout,
    lists: ListSettings = ListSettings(),
    ids: IdDictionaries | None = None,
) -> DataFrame:
    """Return a recommendation list for each test customer who has a vector.

    With `ids`, scores are single precision, like the vectors, and ties go to the smaller product
    index. Otherwise, scores are doubles and ties go to the smaller product id.
    """
    candidates, _ = split_by_bloom_filter(model.customers, [CUSTOMER], holdout.test)
    customers = candidates.join(holdout.test.select(CUSTOMER).distinct(), CUSTOMER)
    if ids is None:
        return recommend_top_products(customers, model.products, lists, holdout.seen)
    indexed_products = model.products.join(ids.products, PRODUCT)
    ranking = RankingSettings(np.float32, FLOAT, ties="item_idx")
    return recommend_top_products(
        customers, indexed_products, lists, holdout.seen, ranking
    )


def fit_and_recommend(
    holdout: Holdout,
    settings: ModelSettings = ModelSettings(),
    lists: ListSettings = ListSettings(),
) -> DataFrame:
    """Index train and test ids, fit on the training rows and recommend for the test customers."""
    ids, model = run_concurrently(
        holdout.rows.sparkSession,
        lambda: IdDictionaries.fit(holdout.rows),
        lambda: fit_model(holdout.train, settings),
    )
    return model_lists(model, holdout, lists, ids)

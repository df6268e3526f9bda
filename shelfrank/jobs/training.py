"""Training job, plus two cheaper ways to update a saved model: fold-in and warm-start refresh."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.concurrency import run_concurrently
from shelfrank.functions.measures import total
from shelfrank.jobs.models import save_model
from shelfrank.operators.alternation import choose_als_strategy
from shelfrank.operators.factorization import (
    FactorModel,
    fit_model,
    fold_in,
    to_single_precision,
)
from shelfrank.operators.groups import union_all, semi_join
from shelfrank.operators.indexing import IdDictionaries
from shelfrank.operators.interactions import RATING_COLUMNS, get_latest_ratings
from shelfrank.operators.solving import solved_schema
from shelfrank.operators.splitting import split_interactions
from shelfrank.schemas import CUSTOMER, INT, PRODUCT, TEXT, schema
from shelfrank.settings import MIN_REVIEWS, ModelSettings
from shelfrank.sources.scratch import materialize, scratch_scope
from shelfrank.sources.store import Store, Table
from shelfrank.sources.tables import read_bucketed_table, replace_table

# Refresh checkpoint tables: version 0 holds the input, and version n the result of iteration n.
RATINGS = Table("ratings", schema(author_id=TEXT, product_id=TEXT, rating=INT))
PRODUCT_VECTORS = Table("product_vectors", solved_schema(PRODUCT))


def train_model(
    spark: SparkSession,
    stage: str,
    model_folder: str,
    settings: ModelSettings = ModelSettings(),
    min_reviews: int = MIN_REVIEWS,
) -> None:
    """Split the stored `interactions` into `train` and `test`, then fit and save the model."""
    interactions, n_buckets = read_bucketed_table(spark, stage, "interactions")
    ids = IdDictionaries.fit(interactions)
    train, test = split_interactions(interactions, min_reviews, ids.encode, n_buckets)
    model, _ = run_concurrently(
        spark,
        lambda: fit_model(replace_table(train, stage, "train"), settings),
        lambda: replace_table(test, stage, "test"),
    )
    # Overwrite the existing model only after the fit has succeeded.
    save_model(model, settings, model_folder, ids)


def fold_in_customers(
    reviews: DataFrame,
    new_reviews: DataFrame,
    products: DataFrame,
    folder: str,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Compute vectors for the customers in a batch of cleaned reviews, using their full history.

    The vectors are written to `customer_factors` in `folder` and returned in double precision.
    """
    new_reviews = materialize(new_reviews)
    existing_reviews = semi_join(reviews, CUSTOMER, new_reviews)
    ratings = materialize(get_latest_ratings(existing_reviews.unionByName(new_reviews)))
    vectors = materialize(fold_in(ratings, products, settings))
    replace_table(to_single_precision(vectors, CUSTOMER), folder, "customer_factors")
    return vectors


def refresh_model(
    reviews: DataFrame,
    products: DataFrame,
    folder: str,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Warm-start from stored product vectors, save the model and return the loss per iteration.

    Every iteration is checkpointed under `folder`. A rerun with the same input and settings
    resumes from the last completed iteration; otherwise training starts over.
    """
    spark = reviews.sparkSession
    checkpoint_folder = f"{folder}/progress/{_fingerprint(reviews, products, settings)}"
    checkpoint = Store(spark, checkpoint_folder)
    if checkpoint.is_empty:
        _write_initial_checkpoint(checkpoint, reviews, products, settings.rank)

    als = choose_als_strategy(
        checkpoint.read(RATINGS), checkpoint.read(PRODUCT_VECTORS), settings
    )
    while checkpoint.version < settings.iterations:
        with scratch_scope(spark), checkpoint.transaction():
            checkpoint.write(
                PRODUCT_VECTORS, als.next_products(checkpoint.read(PRODUCT_VECTORS))
            )

    snapshots = [
        Store(spark, checkpoint_folder, iteration).read(PRODUCT_VECTORS)
        for iteration in range(settings.iterations + 1)
    ]
    save_model(
        FactorModel(als.customers(snapshots[-2]), snapshots[-1]), settings, folder
    )
    losses = (
        vectors.agg(F.lit(iteration).alias("iteration"), total("loss").alias("loss"))
        for iteration, vectors in enumerate(snapshots[1:], start=1)
    )
    return union_all(losses).orderBy("iteration")


def _fingerprint(
    reviews: DataFrame, products: DataFrame, settings: ModelSettings
) -> str:
    """Hash the data and settings that determine an iteration's result, ignoring row order."""
    hashes = union_all(
        df.select(F.xxhash64(*columns).cast("decimal(28, 0)").alias("hash"))
        for df, columns in (
            (reviews, RATING_COLUMNS),
            (products, [PRODUCT, "features"]),
        )
    )
    (checksum,) = hashes.agg(F.sum("hash")).first()
    payload = f"{checksum} {settings.rank} {settings.reg_param} {settings.alpha}"
    return hashlib.sha256(payload.encode()).hexdigest()[:16]


def _write_initial_checkpoint(
    checkpoint: Store, reviews: DataFrame, products: DataFrame, rank: int
) -> None:
    """Write the positive ratings and their products' stored vectors, defaulting to zeros."""
    initial_vector = F.coalesce("features", F.array_repeat(F.lit(0.0), rank))
    with checkpoint.transaction():
        ratings = checkpoint.write(
            RATINGS, get_latest_ratings(reviews).filter(F.col("rating") > 0)
        )
        vectors = ratings.select(PRODUCT).distinct().join(products, PRODUCT, "left")
        checkpoint.write(
            PRODUCT_VECTORS,
            vectors.withColumns({"features": initial_vector, "loss": F.lit(None)}),
        )

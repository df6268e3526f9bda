"""Experiments that fit the factor model with different settings, training data or splits."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.concurrency import run_concurrently
from shelfrank.operators.evaluation import (
    compare_methods,
    compare_methods_multi_item,
    metric_names,
)
from shelfrank.operators.factorization import (
    FACTOR_MODEL,
    FactorModel,
    fit_model,
    fit_models,
    model_lists,
)
from shelfrank.operators.groups import union_with_label
from shelfrank.operators.indexing import IdDictionaries
from shelfrank.operators.lists import Methods
from shelfrank.operators.popularity import recommend_baselines, build_popularity_pools
from shelfrank.operators.splitting import Holdout, cutoff_date, hold_out_after
from shelfrank.settings import ListSettings, ModelSettings
from shelfrank.sources.scratch import materialize

# The default settings, plus one variant per tuned hyperparameter.
TUNING_GRID = {
    "default": ModelSettings(),
    "low_rank": ModelSettings(rank=16),
    "high_reg": ModelSettings(reg_param=1.0),
    "high_alpha": ModelSettings(alpha=40.0),
}
LOW_RATING_THRESHOLD = 3


def _recommend_per_model(
    models: dict[str, FactorModel],
    holdout: Holdout,
    ids: IdDictionaries,
    lists: ListSettings,
) -> Methods:
    """Generate each model's recommendation lists for the test customers."""
    tasks = (
        partial(model_lists, model, holdout, lists, ids) for model in models.values()
    )
    return Methods.named(
        dict(zip(models, run_concurrently(holdout.rows.sparkSession, *tasks)))
    )


def tune_hyperparameters(
    history: DataFrame,
    grid: dict[str, ModelSettings] = TUNING_GRID,
    lists: ListSettings = ListSettings(),
) -> DataFrame:
    """Evaluate each setting on the test customers' second-latest reviews; the latest are not used.

    `is_best` flags the setting with the highest NDCG, with ties going to the first in the grid.
    """
    validation = Holdout.of_history(history, recency=2)
    ids = IdDictionaries.fit(validation.train)
    models = fit_models(validation.train, list(grid.values()))
    methods = _recommend_per_model(dict(zip(grid, models)), validation, ids, lists)
    results = materialize(compare_methods(validation.test, methods, lists.length))

    recall, ndcg = metric_names(lists.length)
    grid_position = F.array_position(F.lit(methods.names), F.col("method"))
    best_setting = results.agg(
        F.max_by("method", F.struct(ndcg, -grid_position))
    ).scalar()

    def param_column(name: str, param_type: type) -> Column:
        values = [param_type(getattr(settings, name)) for settings in grid.values()]
        return F.element_at(F.lit(values), grid_position.cast("int")).alias(name)

    return results.orderBy(grid_position).select(
        F.col("method").alias("setting"),
        param_column("rank", int),
        param_column("reg_param", float),
        param_column("alpha", float),
        F.col("n_customers").alias("n_validation"),
        recall,
        ndcg,
        (F.col("method") == best_setting).alias("is_best"),
    )


def compare_low_rating_strategies(
    holdout: Holdout,
    settings: ModelSettings = ModelSettings(),
    lists: ListSettings = ListSettings(),
) -> DataFrame:
    """Compare keeping low ratings as weak positives, dropping them, and treating them as negatives.

    Only customers who liked their held-out product are evaluated, since it should not be
    recommended to the rest. The model treats a negated rating as a dislike of equal confidence.
    """
    rating = F.col("rating")
    is_low = rating < LOW_RATING_THRESHOLD
    signed_rating = F.when(is_low, -F.abs(rating.cast("long"))).otherwise(rating)
    ids = IdDictionaries.fit(holdout.rows)
    variants = {
        "as_is": holdout.train,
        "drop_low": holdout.train.filter(~is_low),
        "low_as_dislike": holdout.train.withColumn("rating", signed_rating),
    }
    fit_tasks = (partial(fit_model, train, settings) for train in variants.values())
    models = run_concurrently(holdout.rows.sparkSession, *fit_tasks)
    methods = _recommend_per_model(dict(zip(variants, models)), holdout, ids, lists)
    results = compare_methods(holdout.test.filter(~is_low), methods, lists.length)

    counts = F.count("*").alias("n_fitted"), F.count_if(rating > 0).alias("n_positive")
    train_sizes = union_with_label(
        "method", {name: train.agg(*counts) for name, train in variants.items()}
    )
    results_with_sizes = results.join(train_sizes, "method").orderBy("method")
    return results_with_sizes.select(
        F.col("method").alias("variant"),
        "n_fitted",
        "n_positive",
        F.col("n_customers").alias("n_test"),
        *metric_names(lists.length),
    )


def compare_on_time_split(
    reviews: DataFrame,
    settings: ModelSettings = ModelSettings(),
    lists: ListSettings = ListSettings(),
) -> DataFrame:
    """Compare the model and both baselines, training only on reviews that predate the test set."""
    holdout = hold_out_after(reviews, cutoff_date(reviews))
    baselines, model = run_concurrently(
        reviews.sparkSession,
        lambda: recommend_baselines(
            holdout, lists, build_popularity_pools(holdout.train, lists.pool_size)
        ),
        lambda: fit_model(holdout.train, settings),
    )
    methods = baselines.plus(FACTOR_MODEL, model_lists(model, holdout, lists))
    return compare_methods_multi_item(holdout.test, methods, lists.length)

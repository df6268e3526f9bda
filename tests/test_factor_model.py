"""Tests that the factor vectors minimize the documented loss on every execution path."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from shelfrank.jobs import training as jobs
from shelfrank.jobs.models import load_model, save_model
from shelfrank.operators import alternation
from shelfrank.operators.alternation import BroadcastAlternation
from shelfrank.operators.factorization import fit_and_recommend, fit_model
from shelfrank.operators.indexing import IdDictionaries
from shelfrank.operators.lists import explode_lists
from shelfrank.plans import loading, training
from shelfrank.plans.inputs import read_holdout
from shelfrank.schemas import REVIEWS
from shelfrank.settings import MAX_BLOCK_VECTORS, MAX_GROUP_ROWS, ModelSettings
from shelfrank.sources.tables import read_table
from tests import brute_force
from tests.brute_force import solve_vectors, transposed, vectors_from_rows
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    session_settings,
    fetch_sql_rows,
    read_table_rows,
)

DEFAULTS = ModelSettings()
FAST_SETTINGS = ModelSettings(iterations=2)
# Size limits that trigger each execution path on the small test dataset.
EXECUTION_PATH_CONFS = {
    "ordinary": {},
    "hot ids": {MAX_GROUP_ROWS: 40, "spark.sql.execution.arrow.maxRecordsPerBatch": 7},
    "hot ids and many products": {MAX_GROUP_ROWS: 40, MAX_BLOCK_VECTORS: 45},
}


def get_training_ratings(tables: str) -> brute_force.Ratings:
    split = fetch_sql_rows(training.LEAVE_LAST_OUT_SQL, tables)
    return {(row[0], row[1]): row[2] for row in split if row[-1] == "train"}


def is_least_squares_solution(vectors, ratings, fixed_vectors) -> bool:
    solution = solve_vectors(ratings, fixed_vectors, DEFAULTS)
    assert solution.keys() == vectors.keys()
    return all(
        np.linalg.norm(vectors[id_] - vector) <= 0.001 * np.linalg.norm(vector) + 1e-9
        for id_, vector in solution.items()
    )


def assert_either_side_is_least_squares_solution(ratings, customers, products) -> None:
    assert is_least_squares_solution(
        customers, ratings, products
    ) or is_least_squares_solution(products, transposed(ratings), customers)


def test_saved_model_has_a_fitted_vector_per_training_id(spark, planted_tables):
    rows = training.train_model(spark, planted_tables).collect()
    ratings = get_training_ratings(planted_tables)
    index = {
        row[:2]: row[2]
        for row in fetch_sql_rows(training.ID_DICTIONARIES_SQL, planted_tables)
    }
    training_ids = [("customer", customer) for customer, _ in ratings]
    training_ids += [("product", product) for _, product in ratings]
    expected = [
        (*id_, index[id_], training_ids.count(id_)) for id_ in set(training_ids)
    ]
    assert_rows_equal([row[:4] for row in rows], expected)

    customers, products = (
        vectors_from_rows((row.id, row.features) for row in rows if row.side == side)
        for side in ("customer", "product")
    )
    assert "launch" not in products
    assert_either_side_is_least_squares_solution(ratings, customers, products)


@pytest.mark.parametrize("route", EXECUTION_PATH_CONFS)
def test_every_execution_path_fits_edge_case_ratings(spark, odd_tables, route):
    holdout = read_holdout(spark, odd_tables)
    with session_settings(spark, EXECUTION_PATH_CONFS[route]):
        model = fit_model(holdout.train, FAST_SETTINGS)
    customers, products = (
        vectors_from_rows(df.collect()) for df in (model.customers, model.products)
    )
    assert any(vector.any() for vector in products.values())
    assert_either_side_is_least_squares_solution(
        get_training_ratings(odd_tables), customers, products
    )


def test_recommendations_are_independent_of_size_limits(
    spark, planted_tables, monkeypatch
):
    holdout = read_holdout(spark, planted_tables)
    results = []
    for conf in EXECUTION_PATH_CONFS.values():
        with session_settings(spark, conf):
            results.append(
                sorted(
                    explode_lists(fit_and_recommend(holdout, FAST_SETTINGS)).collect()
                )
            )
        monkeypatch.setattr(alternation, "SECTION_PRODUCTS", 50)
    for result in results[1:]:
        assert [row[:3] for row in result] == [row[:3] for row in results[0]]
        assert np.allclose(
            [row.score for row in result], [row.score for row in results[0]]
        )


def test_training_loss_is_comparable_to_mllib_als(spark, planted_tables):
    train_df = read_holdout(spark, planted_tables).train
    ids = IdDictionaries.fit(train_df)
    model = fit_model(train_df, DEFAULTS)
    estimator = ALS(
        rank=32, alpha=10, implicitPrefs=True, userCol="user_idx", itemCol="item_idx"
    )
    mllib_model = estimator.setNumBlocks(2).setSeed(1).fit(ids.encode(train_df))
    sides = (mllib_model.userFactors, ids.customers), (
        mllib_model.itemFactors,
        ids.products,
    )
    mllib_factors = [
        factors_df.join(index_df.toDF("name", "id", "n"), "id").select(
            "name", "features"
        )
        for factors_df, index_df in sides
    ]

    def compute_loss(*factor_dfs) -> float:
        vectors = (vectors_from_rows(df.collect()) for df in factor_dfs)
        return brute_force.loss(
            get_training_ratings(planted_tables), *vectors, DEFAULTS
        )

    assert compute_loss(model.customers, model.products) < 1.05 * compute_loss(
        *mllib_factors
    )


def test_fit_handles_many_ids_with_few_positive_ratings(spark):
    ratings = {(f"c{i}", f"P{i}"): 5 if i < 3 else 0 for i in range(120)}
    train_df = make_dataframe(
        spark, REVIEWS, [(*pair, rating) for pair, rating in ratings.items()]
    )
    model = fit_model(train_df, FAST_SETTINGS)
    customers, products = (
        vectors_from_rows(df.collect()) for df in (model.customers, model.products)
    )
    assert_either_side_is_least_squares_solution(ratings, customers, products)


def test_partially_saved_model_fails_to_load_until_resaved(spark, odd_tables, tmp_path):
    model = load_model(spark, odd_tables)
    model_dir = str(tmp_path)
    save_model(model, DEFAULTS, model_dir)
    failing_df = model.products.withColumn(
        "product_id", F.raise_error("stopped").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        save_model(replace(model, products=failing_df), DEFAULTS, model_dir)
    with pytest.raises(RuntimeError, match="half saved"):
        load_model(spark, model_dir)
    save_model(model, DEFAULTS, model_dir)
    assert_rows_equal(load_model(spark, model_dir).products, model.products.collect())


@pytest.mark.parametrize("route", EXECUTION_PATH_CONFS)
def test_fold_in_matches_brute_force(spark, odd_tables, route):
    incoming_reviews = fetch_sql_rows(loading.CLEAN_REVIEWS_SQL, odd_tables)
    author_ids = {review[0] for review in incoming_reviews}
    merged = brute_force.get_latest_ratings(
        read_table_rows(odd_tables, "reviews") + incoming_reviews
    )
    positives = {
        pair: rating
        for pair, rating in merged.items()
        if rating > 0 and pair[0] in author_ids
    }
    solution = solve_vectors(
        positives,
        vectors_from_rows(read_table_rows(odd_tables, "product_factors")),
        DEFAULTS,
    )
    expected = [
        (customer, *factor)
        for customer, vector in solution.items()
        for factor in enumerate(vector)
    ]
    with session_settings(spark, EXECUTION_PATH_CONFS[route]):
        assert_rows_equal(training.fold_in_customers(spark, odd_tables), expected)


def refresh_by_brute_force(tables: str, n_iterations: int):
    ratings = brute_force.get_latest_ratings(read_table_rows(tables, "reviews"))
    positives = {pair: rating for pair, rating in ratings.items() if rating > 0}
    stored_vectors = vectors_from_rows(read_table_rows(tables, "product_factors"))
    products = {
        product: stored_vectors.get(product, np.zeros(DEFAULTS.rank))
        for _, product in positives
    }
    losses = []
    for iteration in range(1, n_iterations + 1):
        customers = solve_vectors(positives, products, DEFAULTS)
        products = solve_vectors(transposed(positives), customers, DEFAULTS)
        losses.append(
            (iteration, brute_force.loss(positives, customers, products, DEFAULTS))
        )
    return losses, customers, products


def refresh(spark, tables: str, model_dir, settings: ModelSettings):
    reviews_df, products_df = (
        read_table(spark, tables, name) for name in ("reviews", "product_factors")
    )
    return jobs.refresh_model(reviews_df, products_df, str(model_dir), settings)


def test_refresh_losses_match_brute_force_and_never_increase(spark, odd_tables):
    losses, *_ = refresh_by_brute_force(odd_tables, DEFAULTS.iterations)
    assert_rows_equal(
        training.refresh_stored_model(spark, odd_tables), losses, ordered=True
    )
    assert sorted(losses, key=lambda row: -row[1]) == losses


def test_refresh_without_any_reviews(spark, empty_tables, tmp_path):
    assert_rows_equal(
        refresh(spark, empty_tables, tmp_path, FAST_SETTINGS), [(1, 0.0), (2, 0.0)]
    )


@pytest.mark.parametrize("name", ["rank", "iterations", "reg_param"])
def test_model_settings_reject_zero_values(name):
    with pytest.raises(ValueError, match=name):
        ModelSettings(**{name: 0})


def test_refresh_with_hot_keys_and_many_products(spark, odd_tables, tmp_path):
    losses, *_ = refresh_by_brute_force(odd_tables, FAST_SETTINGS.iterations)
    with session_settings(spark, EXECUTION_PATH_CONFS["hot ids and many products"]):
        assert_rows_equal(refresh(spark, odd_tables, tmp_path, FAST_SETTINGS), losses)


def test_interrupted_refresh_resumes_and_saves_model(
    spark, odd_tables, tmp_path, monkeypatch
):
    settings = ModelSettings(iterations=3)
    original_next_products = BroadcastAlternation.next_products
    calls = []

    def fail_on_third_iteration(self, products):
        calls.append(products)
        if len(calls) == 3:
            raise InterruptedError
        return original_next_products(self, products)

    monkeypatch.setattr(BroadcastAlternation, "next_products", fail_on_third_iteration)
    with pytest.raises(InterruptedError):
        refresh(spark, odd_tables, tmp_path, settings)
    losses, customers, products = refresh_by_brute_force(
        odd_tables, settings.iterations
    )
    assert_rows_equal(refresh(spark, odd_tables, tmp_path, settings), losses)
    assert len(calls) == 4

    saved_model = load_model(spark, str(tmp_path))
    for factors_df, expected in (
        (saved_model.customers, customers),
        (saved_model.products, products),
    ):
        actual = vectors_from_rows(factors_df.collect())
        assert actual.keys() == expected.keys()
        assert all(np.allclose(actual[id_], expected[id_], atol=1e-6) for id_ in actual)


def test_refresh_restarts_when_reviews_change(spark, odd_tables, tmp_path):
    reviews_df, products_df = (
        read_table(spark, odd_tables, name) for name in ("reviews", "product_factors")
    )
    jobs.refresh_model(
        reviews_df.filter("rating = 5"), products_df, str(tmp_path), FAST_SETTINGS
    )
    losses, *_ = refresh_by_brute_force(odd_tables, FAST_SETTINGS.iterations)
    assert_rows_equal(refresh(spark, odd_tables, tmp_path, FAST_SETTINGS), losses)

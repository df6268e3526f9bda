"""Scalability tests: task size stays bounded as data grows, and jobs avoid unnecessary shuffles."""

import random
from functools import partial
from itertools import groupby

import numpy as np
import pytest

from shelfrank.jobs.deliveries import INTERACTIONS, merge_reviews
from shelfrank.jobs.followers import skin_type_ranking
from shelfrank.jobs.models import load_model
from shelfrank.jobs.training import train_model
from shelfrank.operators.alternation import BroadcastAlternation
from shelfrank.operators.factorization import (
    FactorModel,
    fit_and_recommend,
    fit_model,
    fit_models,
    model_lists,
    init_product_vectors,
)
from shelfrank.operators.interactions import build_interactions
from shelfrank.operators.reranking import Candidates
from shelfrank.operators.scoring import RankingSettings, recommend_top_products
from shelfrank.operators.splitting import Holdout
from shelfrank.plans import evaluating, features, loading
from shelfrank.plans.catalog import get_query_sql
from shelfrank.plans.inputs import read_holdout, run_training
from shelfrank.schemas import REVIEWS, TABLES
from shelfrank.settings import (
    MAX_BUCKET_ROWS,
    MAX_GROUP_ROWS,
    MAX_BLOOM_FILTER_WORDS,
    MAX_TASK_ROWS,
    ListSettings,
    ModelSettings,
)
from shelfrank.sieve import split_by_bloom_filter
from shelfrank.sources.store import Store, Table
from shelfrank.sources.tables import read_table, replace_table
from shelfrank.streaming.feeds import replay
from shelfrank.streaming.interactions import follow_reviews
from shelfrank.streaming.model_updates import follow_model
from tests.brute_force import vectors_from_rows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    parse_date,
    make_dataframe,
    session_settings,
    collect_stage_metrics,
    write_tables,
)

N_CUSTOMERS = 4_000
N_REVIEWS = 12_000
ROWS_PER_TASK = 600
# Force the synthetic dataset to use the same storage layout and join strategies as a large one.
LARGE_SCALE_CONF = {MAX_BUCKET_ROWS: 3_000, "spark.sql.autoBroadcastJoinThreshold": -1}
FAST_SETTINGS = ModelSettings(rank=4, iterations=1)
INCREMENTAL_BATCH = [
    (f"c{i}", "P20", 5, None, parse_date("2024-04-05")) for i in range(40)
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    """Write synthetic tables in which each customer reviews three of twenty products."""
    rng = random.Random(3)
    dates = [
        parse_date("2024-01-05"),
        parse_date("2024-02-05"),
        parse_date("2024-03-05"),
    ]
    reviews = [
        (
            f"c{customer}",
            f"P{product}",
            rng.randint(1, 5),
            None,
            rng.choice(dates),
            "dry",
        )
        for customer in range(N_CUSTOMERS)
        for product in rng.sample(range(20), N_REVIEWS // N_CUSTOMERS)
    ]
    products = [(f"P{i}", "", f"brand {i % 3}", "care", "face") for i in range(15)]
    return write_tables(
        tmp_path_factory.mktemp("growth"), reviews=reviews, products=products
    )


def assert_rows_per_task_bounded(spark, query, tables: str) -> None:
    def run_query() -> None:
        assert_matches_sql(query(spark, tables), get_query_sql(query), tables)

    with session_settings(spark, {MAX_TASK_ROWS: ROWS_PER_TASK}):
        stages = collect_stage_metrics(spark, run_query)
    assert (
        max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)
        <= ROWS_PER_TASK
    )


def count_shuffled_rows(spark, action) -> list[int]:
    with session_settings(spark, LARGE_SCALE_CONF):
        return [
            stage.shuffleWriteRecords()
            for stage in collect_stage_metrics(spark, action)
        ]


def test_category_totals_have_bounded_task_size(spark, tables):
    assert_rows_per_task_bounded(spark, features.category_brand_totals, tables)


def test_merge_does_not_shuffle_unaffected_customers(spark, tables, tmp_path):
    store = Store(spark, str(tmp_path))
    reviews_df = read_table(spark, tables, "reviews")
    assert (
        count_shuffled_rows(spark, lambda: merge_reviews(store, reviews_df)).count(
            N_REVIEWS
        )
        == 1
    )

    def merge_and_read() -> None:
        merge_reviews(store, make_dataframe(spark, REVIEWS, INCREMENTAL_BATCH))
        assert len(store.read(INTERACTIONS).collect()) == N_REVIEWS + len(
            INCREMENTAL_BATCH
        )

    assert sum(count_shuffled_rows(spark, merge_and_read)) < N_REVIEWS / 4


@pytest.mark.parametrize("n_words", [1, 20, MAX_BLOOM_FILTER_WORDS.default])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark, n_words):
    input_df = spark.range(2_000).selectExpr("nullif(id % 1000, 1) AS key")
    keys_df = spark.range(0, 1_000, 5).selectExpr("int(id) AS key")
    with session_settings(spark, {MAX_BLOOM_FILTER_WORDS: n_words}):
        candidates, unmatched = (
            df.collect() for df in split_by_bloom_filter(input_df, ["key"], keys_df)
        )
    assert_rows_equal(candidates + unmatched, input_df.collect())
    assert not set(unmatched) & set(keys_df.collect())


def test_model_updates_shuffle_historical_reviews_only_once(spark, tables, odd_tables):
    model = load_model(spark, odd_tables)
    history_df = read_table(spark, tables, "reviews")
    job = partial(follow_model, model=model, earlier=history_df)
    shuffle_counts = count_shuffled_rows(
        spark, lambda: replay(make_dataframe(spark, REVIEWS, INCREMENTAL_BATCH), job, 1)
    )
    assert [n_rows for n_rows in shuffle_counts if n_rows > N_REVIEWS * 0.9] == [
        N_REVIEWS
    ]


def test_multi_batch_read_shuffles_keys_rather_than_rows(spark, tables, tmp_path):
    store = Store(spark, str(tmp_path))
    table = Table("reviews", REVIEWS, key=("author_id",))
    reviews_df = read_table(spark, tables, "reviews")
    for batch_id in range(3):
        with session_settings(spark, LARGE_SCALE_CONF), store.transaction():
            batch_df = reviews_df.filter(
                f"author_id = 'c0' OR pmod(hash(author_id), 3) = {batch_id}"
            )
            store.write(table, batch_df, N_REVIEWS)
    shuffle_counts = count_shuffled_rows(
        spark, lambda: assert_rows_equal(store.read(table), reviews_df.collect())
    )
    assert max(shuffle_counts) < N_CUSTOMERS


def test_ties_across_candidate_cutoff_are_broken_by_lowest_product_id(spark):
    products = [(f"P{i:02d}", [1 + i / 100]) for i in range(90)]
    actual_df = recommend_top_products(
        make_dataframe(
            spark, TABLES["customer_factors"], [("tied", [1.0]), ("clear", [1_000.0])]
        ),
        make_dataframe(spark, TABLES["product_factors"], products),
        ListSettings(length=2),
        make_dataframe(spark, REVIEWS, [("tied", "P00"), ("clear", "P88")]),
        RankingSettings(np.floor),
    )
    expected = [("tied", ["P01", "P02"]), ("clear", ["P89", "P87"])]
    assert_rows_equal(
        actual_df.select("author_id", "recommendations.product_id"), expected
    )


def test_models_fitted_together_share_one_shuffle_of_the_ratings(spark, tables):
    train_df = read_table(spark, tables, "reviews")
    models = []
    grid = [FAST_SETTINGS, ModelSettings(rank=3, iterations=1, alpha=40.0, seed=7)]
    shuffle_counts = count_shuffled_rows(
        spark, lambda: models.extend(fit_models(train_df, grid))
    )
    assert shuffle_counts.count(N_REVIEWS) == 1

    actual = vectors_from_rows(models[1].customers.collect())
    expected = vectors_from_rows(fit_model(train_df, grid[1]).customers.collect())
    assert actual.keys() == expected.keys()
    assert np.allclose(
        [actual[customer] for customer in expected], list(expected.values())
    )


def test_ratings_per_arrow_batch_are_bounded(spark, tables):
    ratings_df = read_table(spark, tables, "reviews")
    bundles_df = BroadcastAlternation(
        ratings_df, init_product_vectors(ratings_df, FAST_SETTINGS), FAST_SETTINGS
    ).bundles
    sizes = [len(bundle.ratings) for bundle in bundles_df.collect()]
    arrow_batch_size = int(
        spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    assert (
        sum(sizes) == N_REVIEWS
        and max(sizes) * arrow_batch_size <= MAX_TASK_ROWS.default
    )


def test_training_batches_stay_bounded_with_long_histories(
    spark, planted_tables, monkeypatch
):
    original_next_products = BroadcastAlternation.next_products
    sizes = []

    def spy_next_products(self, products):
        sizes.extend(len(bundle.ratings) for bundle in self.bundles.collect())
        return original_next_products(self, products)

    monkeypatch.setattr(BroadcastAlternation, "next_products", spy_next_products)
    holdout = read_holdout(spark, planted_tables)
    fit_and_recommend(holdout, FAST_SETTINGS)
    arrow_batch_size = int(
        spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    assert (
        sum(sizes) == holdout.train.count()
        and np.mean(sizes) * arrow_batch_size <= MAX_TASK_ROWS.default
    )


def test_training_shuffles_once_to_split_and_once_to_fit(spark, tables, tmp_path):
    staging_dir = str(tmp_path / "stage")
    model_dir = str(tmp_path / "model")
    replace_table(
        build_interactions(read_table(spark, tables, "reviews")),
        staging_dir,
        "interactions",
    )
    # Broadcast the product index but not the customer index, as would happen at scale.
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        stages = collect_stage_metrics(
            spark, lambda: train_model(spark, staging_dir, model_dir, FAST_SETTINGS)
        )
    assert [stage.shuffleWriteRecords() for stage in stages].count(N_REVIEWS) == 2


def test_evaluation_shuffles_only_test_customer_vectors(spark, tables):
    holdout = Holdout.of_tables(
        make_dataframe(spark, REVIEWS, []),
        make_dataframe(spark, REVIEWS, INCREMENTAL_BATCH),
    )
    customers = [(f"c{i}", [1.0] * FAST_SETTINGS.rank) for i in range(N_CUSTOMERS)]
    products_df = init_product_vectors(
        read_table(spark, tables, "reviews"), FAST_SETTINGS
    )
    model = FactorModel(
        make_dataframe(spark, TABLES["customer_factors"], customers), products_df
    )

    def recommend() -> None:
        assert len(model_lists(model, holdout).collect()) == len(INCREMENTAL_BATCH)

    assert sum(count_shuffled_rows(spark, recommend)) < N_CUSTOMERS / 4


def test_duplicate_review_count_has_bounded_task_size(spark, tables):
    assert_rows_per_task_bounded(spark, loading.review_value_audit, tables)


def test_reranking_shuffles_only_test_customer_vectors(spark):
    train_df = make_dataframe(spark, TABLES["interactions"], [("other", "P20", 5)])
    holdout = Holdout.of_tables(
        train_df, make_dataframe(spark, TABLES["interactions"], INCREMENTAL_BATCH)
    )
    customers = [(f"c{i}", [1.0] * FAST_SETTINGS.rank) for i in range(N_CUSTOMERS)]
    products_df = init_product_vectors(train_df, FAST_SETTINGS)
    model = FactorModel(
        make_dataframe(spark, TABLES["customer_factors"], customers), products_df
    )

    def recommend() -> None:
        recommendations_df = Candidates.of(holdout, model, 5).best([1.0, 1.0, 1.0], 3)
        assert len(recommendations_df.collect()) == len(INCREMENTAL_BATCH)

    assert sum(count_shuffled_rows(spark, recommend)) < N_CUSTOMERS / 4


def test_monthly_backtest_has_bounded_task_size(spark, tables):
    assert_rows_per_task_bounded(spark, evaluating.monthly_backtest, tables)


def test_streaming_ranking_shuffles_micro_batch_only_once(spark, tables):
    job = partial(follow_reviews, followers=[skin_type_ranking])
    reviews_df = read_table(spark, tables, "reviews")
    assert (
        count_shuffled_rows(spark, lambda: replay(reviews_df, job, 1)).count(N_REVIEWS)
        == 1
    )


def test_staged_interactions_are_split_without_a_shuffle(spark, tables):
    with session_settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    ):
        stages = collect_stage_metrics(spark, lambda: run_training(spark, tables))
    # One shuffle to build the interactions, and one to fit the model.
    assert [stage.shuffleWriteRecords() for stage in stages].count(N_REVIEWS) == 2
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_bucketed_split_matches_unbucketed_with_skewed_customers(spark, odd_tables):
    unbucketed_dir, _ = run_training(spark, odd_tables)
    with session_settings(
        spark, LARGE_SCALE_CONF | {MAX_BUCKET_ROWS: 10, MAX_GROUP_ROWS: 20}
    ):
        bucketed_dir, _ = run_training(spark, odd_tables)
    for name in ("interactions", "train", "test"):
        assert_rows_equal(
            read_table(spark, bucketed_dir, name),
            read_table(spark, unbucketed_dir, name).collect(),
        )


def test_identical_customer_vectors_are_adjacent_in_output(spark):
    rows = [(f"c{i}", f"P{i % 5}", 5) for i in range(N_CUSTOMERS)]
    customers = fit_model(
        make_dataframe(spark, REVIEWS, rows), FAST_SETTINGS
    ).customers.collect()
    assert len(customers) == N_CUSTOMERS
    assert len(list(groupby(customers, lambda row: row.features))) < N_CUSTOMERS / 10

"""On synthetic preferences, trained models retrieve held-out products that popularity baselines miss."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfrank.operators.experiments import TUNING_GRID
from shelfrank.operators.factorization import FACTOR_MODEL
from shelfrank.operators.popularity import BY_SKIN_TYPE, OVERALL
from shelfrank.plans import evaluating, features, recommending, training
from shelfrank.plans.catalog import all_queries
from tests.brute_force import lists_of, recall_and_ndcg
from tests.support import (
    assert_rows_equal,
    fetch_sql_rows,
    read_table_rows,
    write_tables,
)

RECALL_THRESHOLD = 0.7


@pytest.fixture(scope="module")
def split(planted_tables) -> list[tuple]:
    return fetch_sql_rows(training.LEAVE_LAST_OUT_SQL, planted_tables)


@pytest.fixture(scope="module")
def model_entries(spark, planted_tables) -> list:
    return recommending.recommend_als(spark, planted_tables).collect()


def group_products_by_customer(rows) -> dict[str, set[str]]:
    products = defaultdict(set)
    for customer, product, *_ in rows:
        products[customer].add(product)
    return products


def side(split: list[tuple], split_name: str) -> dict[str, set[str]]:
    return group_products_by_customer(row for row in split if split_name in row[4:])


def assert_valid_recommendations(entries: list, split: list[tuple]) -> None:
    """Assert each test customer gets ten distinct, unseen training products in descending score order."""
    train = side(split, "train")
    recommendations = lists_of(entries)
    train_products = set().union(*train.values())
    assert recommendations.keys() == side(split, "test").keys()
    for customer, products in recommendations.items():
        assert (
            len(set(products)) == 10
            and set(products) <= train_products - train[customer]
        )
    scores = {(entry.author_id, entry["rank"]): entry.score for entry in entries}
    assert all(
        score <= scores.get((author, rank - 1), score)
        for (author, rank), score in scores.items()
    )


def test_als_recommendations_are_valid_and_exceed_recall_threshold(
    model_entries, split
):
    assert_valid_recommendations(model_entries, split)
    assert (
        recall_and_ndcg(lists_of(model_entries), side(split, "test"))[0]
        > RECALL_THRESHOLD
    )


def test_evaluation_job_scores_saved_model(spark, planted_tables, model_entries, split):
    *baselines, model = evaluating.evaluate_methods(spark, planted_tables).collect()
    assert_rows_equal(
        baselines, fetch_sql_rows(evaluating.BASELINE_METRICS_SQL, planted_tables)
    )
    assert [row.method for row in (*baselines, model)] == [
        OVERALL,
        BY_SKIN_TYPE,
        FACTOR_MODEL,
    ]
    expected = recall_and_ndcg(lists_of(model_entries), side(split, "test"))
    assert model[1:] == pytest.approx(expected, abs=0.005)
    assert all(model[i] > 2 * baseline[i] for baseline in baselines for i in (1, 2))


def test_reranked_recall_is_comparable_to_als(
    spark, planted_tables, model_entries, split
):
    entries = recommending.rerank_candidates(spark, planted_tables).collect()
    assert_valid_recommendations(entries, split)
    recall, model_recall = (
        recall_and_ndcg(lists_of(rows), side(split, "test"))[0]
        for rows in (entries, model_entries)
    )
    assert recall >= 0.9 * model_recall


def test_metrics_are_segmented_by_same_day_reviews(spark, odd_tables):
    split = fetch_sql_rows(training.LEAVE_LAST_OUT_SQL, odd_tables)
    gains_by_group = defaultdict(list)
    held_out = {row[0]: row[2:4] for row in split if row[-1] == "test"}
    for method, customer, *_, gain in fetch_sql_rows(
        evaluating.HELD_OUT_POSITIONS_SQL, odd_tables
    ):
        rating, day = held_out[customer]
        day_ratings = [
            r[2] for r in split if (r[0], r[3], r[-1]) == (customer, day, "train")
        ]
        segment = (
            "same day and rating"
            if rating in day_ratings
            else "same day" if day_ratings else "none"
        )
        gains_by_group[method, segment].append(gain)
    expected = [
        (
            *group,
            len(gains),
            np.count_nonzero(gains),
            float(np.sign(gains).mean()),
            float(np.mean(gains)),
        )
        for group, gains in gains_by_group.items()
    ]
    assert len(expected) == 6

    rows = evaluating.metrics_by_same_day_company(spark, odd_tables).collect()
    assert_rows_equal(
        sorted(row for row in rows if row.method != FACTOR_MODEL),
        sorted(expected),
        True,
    )
    assert {row[1:3] for row in rows if row.method == FACTOR_MODEL} == {
        r[1:3] for r in expected
    }


def test_tuning_evaluates_grid_and_selects_best_ndcg(spark, planted_tables, split):
    rows = training.tune_als(spark, planted_tables).collect()
    n_test_customers = len(side(split, "test"))
    expected = [
        (name, s.rank, s.reg_param, s.alpha, n_test_customers)
        for name, s in TUNING_GRID.items()
    ]
    assert_rows_equal([row[:5] for row in rows], expected, ordered=True)
    assert all(
        row.ndcg_at_10 <= row.recall_at_10 > RECALL_THRESHOLD / 2 for row in rows
    )
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.ndcg_at_10)
    ]


def test_compares_low_rating_strategies(spark, planted_tables, split):
    ratings = [row[2] for row in split if row[-1] == "train"]
    n_positive = sum(rating > 0 for rating in ratings)
    n_high = sum(rating >= 3 for rating in ratings)
    n_test = sum(row[2] >= 3 for row in split if row[-1] == "test")
    rows = training.low_star_variants(spark, planted_tables).collect()
    expected = [
        ("as_is", len(ratings), n_positive, n_test),
        ("drop_low", n_high, n_high, n_test),
        ("low_as_dislike", len(ratings), n_high, n_test),
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert all(
        row.ndcg_at_10 <= row.recall_at_10 > RECALL_THRESHOLD / 2 for row in rows
    )


def compute_time_split_baselines(tables: str, tmp_dir) -> list[tuple]:
    pairs = fetch_sql_rows(training.TIME_SPLIT_SQL, tables)
    train = side(pairs, "train")
    test = side(pairs, "test")
    cutoff = pairs[0][-1]
    train_reviews = [
        review for review in read_table_rows(tables, "reviews") if review[4] <= cutoff
    ]
    profiles = fetch_sql_rows(
        features.CUSTOMER_PROFILES_SQL, write_tables(tmp_dir, reviews=train_reviews)
    )
    skin_types = {customer: skin_type for customer, _, skin_type, _ in profiles}

    def recommend_popular(customer: str, skin_type: str | None) -> list[str]:
        cohort = [member for member in train if skin_type in (None, skin_types[member])]
        counts = Counter(product for member in cohort for product in train[member])
        pool = sorted(counts, key=lambda product: (-counts[product], product))[:100]
        return [product for product in pool if product not in train[customer]][:10]

    recommendations_by_method = {
        OVERALL: {customer: recommend_popular(customer, None) for customer in test},
        BY_SKIN_TYPE: {
            customer: recommend_popular(customer, skin_types[customer])
            for customer in test
        },
    }
    return [
        (
            method,
            len(test),
            *(round(metric, 4) for metric in recall_and_ndcg(recommendations, test)),
        )
        for method, recommendations in recommendations_by_method.items()
    ]


def test_als_outperforms_baselines_on_time_split(spark, planted_tables, tmp_path):
    *baselines, model = evaluating.time_split_evaluation(
        spark, planted_tables
    ).collect()
    assert_rows_equal(
        baselines, compute_time_split_baselines(planted_tables, tmp_path), ordered=True
    )
    assert model.method == FACTOR_MODEL and model.recall_at_10 > RECALL_THRESHOLD / 2
    assert all(model.ndcg_at_10 > baseline.ndcg_at_10 for baseline in baselines)


def test_time_split_baselines_on_edge_case_data(spark, tmp_path, odd_tables):
    max_review_date = max(
        review[4] for review in read_table_rows(odd_tables, "reviews")
    )
    *baselines, _ = evaluating.time_split_evaluation(spark, odd_tables).collect()
    assert fetch_sql_rows(training.TIME_SPLIT_SQL, odd_tables)[0][-1] < max_review_date
    assert_rows_equal(
        baselines, compute_time_split_baselines(odd_tables, tmp_path), ordered=True
    )


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("train_model", 0),
        ("fold_in_customers", 0),
        ("rerank_candidates", 0),
        ("evaluate_methods", 3),
        ("time_split_evaluation", 3),
        ("metric_intervals", 6),
        ("infer_skin_type", 0),
        ("approx_model_candidates", 0),
    ],
)
def test_query_handles_empty_input(spark, empty_tables, name, n_rows):
    rows = all_queries()[name](spark, empty_tables).collect()
    assert len(rows) == n_rows and all(row[-1] is None for row in rows)

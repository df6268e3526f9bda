"""Tests that estimates and predictions stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfrank.functions.matching import score_by_norm_tier
from shelfrank.operators import skin_inference
from shelfrank.operators.evaluation import DIFFERENCE_LABEL
from shelfrank.operators.popularity import BY_SKIN_TYPE, OVERALL
from shelfrank.plans import estimating, evaluating, features, recommending
from shelfrank.settings import SKIN_TYPES
from tests.brute_force import lists_of, vectors_from_rows
from tests.support import (
    assert_rows_equal,
    get_sample_tables_path,
    fetch_sql_rows,
    read_table_rows,
    write_tables,
)


@pytest.fixture(params=["odd", "sample", "empty"])
def tables(request, odd_tables, empty_tables) -> str:
    sample = get_sample_tables_path("sf0.1")
    return {"odd": odd_tables, "sample": sample, "empty": empty_tables}[request.param]


def about(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_corpus_counts(spark, tables):
    (exact,) = fetch_sql_rows(features.CORPUS_COUNTS_SQL, tables)
    ((n_rows,),) = fetch_sql_rows("SELECT count(*) FROM reviews", tables)
    actual = estimating.approx_corpus_counts(spark, tables).first()
    assert tuple(actual) == (n_rows, *map(about, exact))


def test_approx_reviewers_by_period(spark, tables):
    customers = defaultdict(list)
    for customer, day in fetch_sql_rows(
        "SELECT author_id, review_date::VARCHAR FROM reviews", tables
    ):
        for period in (("month", day[:7]), ("year", day[:4]), ("all", "all")):
            customers[period].append(customer)
    actual = estimating.approx_reviewers_by_period(spark, tables).collect()
    expected = {
        period: (len(ids), about(len(set(ids)))) for period, ids in customers.items()
    }
    assert {row[:2]: row[2:] for row in actual} == expected


def test_approx_activity_quantiles(spark, tables):
    pairs = fetch_sql_rows("SELECT DISTINCT author_id, product_id FROM reviews", tables)
    counts = {
        side: sorted(Counter(pair[i] for pair in pairs).values())
        for i, side in enumerate(["customer", "product"])
    }
    rows = estimating.approx_activity_quantiles(spark, tables).collect()
    assert len(rows) == (12 if pairs else 0)
    for side, percentile, n_ids, count in rows:
        lower_rank = bisect_left(counts[side], count)
        upper_rank = bisect_right(counts[side], count)
        assert n_ids == len(counts[side]) and lower_rank < upper_rank
        assert (
            lower_rank / n_ids - 0.002 <= percentile / 100 <= upper_rank / n_ids + 0.002
        )


def test_approx_popular_products(spark, tables):
    exact = dict(
        fetch_sql_rows("SELECT product_id, count(*) FROM reviews GROUP BY 1", tables)
    )
    n_rows = sum(exact.values())
    actual = dict(estimating.approx_popular_products(spark, tables).collect())
    assert {
        product for product, count in exact.items() if count >= 0.005 * n_rows
    } <= actual.keys()
    for product, estimate in actual.items():
        assert exact[product] >= 0.004 * n_rows
        assert abs(estimate - exact[product]) <= 0.001 * n_rows


def write_uniform_model(model_dir) -> str:
    """Write a model of random unit vectors (one zero vector per side), so no product dominates."""
    vectors = np.random.default_rng(4).normal(size=(3_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[[0, -1]] = 0
    rows = [(str(i), vector) for i, vector in enumerate(vectors.tolist())]
    return write_tables(
        model_dir, customer_factors=rows[:1_500], product_factors=rows[1_500:]
    )


@pytest.mark.parametrize("model", ["odd", "even", "sf0.01", "sf0.1"])
def test_approx_candidates_have_high_recall(spark, odd_tables, tmp_path, model):
    synthetic_tables = {"odd": odd_tables, "even": write_uniform_model(tmp_path)}
    tables = synthetic_tables.get(model) or get_sample_tables_path(model)
    customers, products = (
        vectors_from_rows(read_table_rows(tables, name))
        for name in ("customer_factors", "product_factors")
    )
    matrix = np.array(list(products.values()))
    tenth_best = {
        customer: np.sort(matrix @ vector)[-10]
        for customer, vector in customers.items()
    }

    candidates = recommending.approx_model_candidates(spark, tables).collect()
    true_scores = [
        customers[row.author_id] @ products[row.product_id] for row in candidates
    ]
    lengths = {
        customer: len(set(product_ids))
        for customer, product_ids in lists_of(candidates).items()
    }
    assert lengths == dict.fromkeys(customers, 10)
    assert np.allclose([row.score for row in candidates], true_scores)
    assert (
        np.mean([row.score >= tenth_best[row.author_id] - 1e-9 for row in candidates])
        > 0.93
    )


def test_approx_candidates_are_deterministic_and_cover_niche_customers(spark, tmp_path):
    rng = np.random.default_rng(3)
    customers = rng.normal(size=(3_000, 32))
    products = rng.normal(size=(1_000, 32))
    # The first factor is nonzero only for three customers and the ten lowest-norm products.
    customers[:, 0] = products[:, 0] = 0
    customers[:3], products[:10] = customers[:3] / 500, products[:10] / 50
    customers[:3, 0] = products[:10, 0] = 1
    tables = write_tables(
        tmp_path,
        customer_factors=[
            (f"c{i}", vector) for i, vector in enumerate(customers.tolist())
        ],
        product_factors=[
            (f"P{i}", vector) for i, vector in enumerate(products.tolist())
        ],
    )
    runs = (
        recommending.approx_model_candidates(spark, tables).collect() for _ in range(2)
    )
    first_run, second_run = map(lists_of, runs)
    assert first_run == second_run
    assert all(
        set(first_run[f"c{i}"]) == {f"P{i}" for i in range(10)} for i in range(3)
    )


def test_pruning_scores_under_half_of_the_pairs():
    customers, products = (
        np.array(
            [row[1] for row in read_table_rows(get_sample_tables_path("sf0.01"), name)]
        )
        for name in ("customer_factors", "product_factors")
    )
    products_by_norm = products[np.argsort(-np.linalg.norm(products, axis=1))]
    norms = np.linalg.norm(customers, axis=1, keepdims=True)
    tiers, _ = score_by_norm_tier(
        customers / np.where(norms > 0, norms, 1), products_by_norm, 10
    )
    assert sum(scores.size for *_, scores in tiers) < len(customers) * len(products) / 2


def compute_customer_values(tables: str) -> dict[tuple[str, str], list[float]]:
    values = defaultdict(list)
    for method, *_, position, gain in sorted(
        fetch_sql_rows(evaluating.HELD_OUT_POSITIONS_SQL, tables)
    ):
        values[method, "recall_at_10"].append(float(position > 0))
        values[method, "ndcg_at_10"].append(gain)
    for metric in ("recall_at_10", "ndcg_at_10"):
        by_skin_type = values[BY_SKIN_TYPE, metric]
        overall = values[OVERALL, metric]
        values[DIFFERENCE_LABEL, metric] = np.subtract(by_skin_type, overall)
    return values


def test_confidence_intervals_on_edge_case_data(spark, odd_tables):
    values = compute_customer_values(odd_tables)
    for method, metric, *_, low, high in evaluating.metric_intervals(
        spark, odd_tables
    ).collect():
        sample = np.array(values.pop((method, metric)))
        margin = 1.96 * sample.std() / np.sqrt(len(sample))
        assert (low, high) == pytest.approx(
            (sample.mean() - margin, sample.mean() + margin), abs=1e-5
        )
    assert not values


def test_confidence_intervals_match_bootstrap(spark):
    tables = get_sample_tables_path("sf0.01")
    values = compute_customer_values(tables)
    rows = evaluating.metric_intervals(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(values)
    rng = np.random.default_rng(3)
    for method, metric, n_customers, estimate, *bounds in rows:
        sample = np.array(values[method, metric])
        means = rng.choice(sample, (2_000, len(sample))).mean(axis=1)
        assert (n_customers, estimate) == (len(sample), round(sample.mean(), 4))
        assert bounds == pytest.approx(
            np.percentile(means, [2.5, 97.5]), abs=means.std() / 3
        )


def predict_leave_one_out(interactions: list[tuple]) -> list[tuple]:
    """Predict each customer's skin type with a Naive Bayes model fitted on all other customers."""
    features_by_customer = defaultdict(list)
    labels = {}
    for customer, product, rating, *_, label in interactions:
        features_by_customer[customer].append(
            (product, rating >= skin_inference.MIN_LIKED_RATING)
        )
        labels[customer] = label
    n_features = len(
        {feature for observed in features_by_customer.values() for feature in observed}
    )

    predictions = []
    for customer, observed in features_by_customer.items():
        groups = [
            [c for c in features_by_customer if c != customer and labels[c] == s]
            for s in SKIN_TYPES
        ]
        priors = np.array([len(group) + 1 for group in groups]) / (
            sum(map(len, groups)) + 4
        )
        log_probs = np.log(priors)
        for i, group in enumerate(groups):
            counts = Counter(
                feature for other in group for feature in features_by_customer[other]
            )
            pseudocount = skin_inference.SMOOTHING * priors[i]
            likelihoods = [
                (counts[f] + pseudocount) / (counts.total() + pseudocount * n_features)
                for f in observed
            ]
            log_probs[i] += np.log(likelihoods).sum()
        posterior = 1 / np.exp(log_probs - log_probs.max()).sum()
        predictions.append(
            (customer, labels[customer], SKIN_TYPES[log_probs.argmax()], posterior)
        )
    return predictions


def test_skin_type_inference_has_no_label_leakage(spark, odd_tables):
    expected = predict_leave_one_out(
        fetch_sql_rows(features.BUILD_FEATURES_SQL, odd_tables)
    )
    assert_rows_equal(features.infer_skin_type(spark, odd_tables), expected)


def test_skin_type_inference_beats_majority_class_baseline(spark):
    predictions = features.infer_skin_type(
        spark, get_sample_tables_path("sf0.01")
    ).collect()
    labelled = [row for row in predictions if row.user_skin_type in SKIN_TYPES]
    n_correct = sum(row.predicted_skin_type == row.user_skin_type for row in labelled)
    n_majority_class = max(Counter(row.user_skin_type for row in labelled).values())
    assert n_correct - n_majority_class >= 0.08 * len(labelled)

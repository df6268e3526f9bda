"""Tests for model export, cold-start product vectors and recommendation explanations."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel

from shelfrank.plans import recommending, training
from shelfrank.settings import MAX_BLOCK_VECTORS, MAX_GROUP_ROWS
from tests.brute_force import get_latest_ratings, vectors_from_rows
from tests.support import (
    assert_rows_equal,
    command,
    parse_date,
    get_sample_tables_path,
    session_settings,
    collect_stage_metrics,
    read_table_rows,
    write_tables,
)


def test_exported_model_loads_and_scores_with_spark_ml(spark, odd_tables, tmp_path):
    for _ in range(2):
        command(spark, "export-model", odd_tables, odd_tables, tmp_path)
    first_vectors = [
        vectors_from_rows(read_table_rows(odd_tables, f"{entity}_factors"))[entity_id]
        for entity in ("customer", "product")
        for entity_id, index, _ in read_table_rows(tmp_path, f"{entity}_ids")
        if index == 0
    ]
    model = ALSModel.load(str(tmp_path / "als"))
    pairs_df = spark.createDataFrame(
        [(0, 0), (0, 99_999)], "user_idx int, item_idx int"
    )
    assert model.rank == 32
    assert_rows_equal(
        model.transform(pairs_df), [(0, 0, float(np.dot(*first_vectors)))]
    )


def test_cold_start_beats_mean_baseline_and_imputes_only_missing_vectors(
    spark, tmp_path
):
    tables = get_sample_tables_path()
    stored_factors = vectors_from_rows(read_table_rows(tables, "product_factors"))
    rows = training.cold_start_products(spark, tables).collect()
    assert_rows_equal(
        [row[:1] for row in rows],
        [row[:1] for row in read_table_rows(tables, "products")],
    )
    assert all(
        row.is_known == np.any(stored_factors.get(row.product_id, 0)) for row in rows
    )

    actual = np.array([stored_factors[row.product_id] for row in rows if row.is_known])
    predicted = np.array([row.features for row in rows if row.is_known])

    def mean_cosine_similarity(predictions: np.ndarray) -> float:
        norms = np.linalg.norm(actual, axis=-1) * np.linalg.norm(predictions, axis=-1)
        return np.mean(np.vecdot(actual, predictions) / norms)

    assert (
        mean_cosine_similarity(predicted)
        > mean_cosine_similarity(actual.mean(axis=0)) + 0.02
    )

    command(spark, "cold-start", tables, tables, tmp_path)
    expected_factors = dict(read_table_rows(tables, "product_factors"))
    expected_factors |= {
        row.product_id: row.features for row in rows if not row.is_known
    }
    assert_rows_equal(
        read_table_rows(tmp_path, "product_factors"), expected_factors.items()
    )


def test_cold_start_predictions_are_leave_one_out(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        products=[
            ("P1", None, "Acme"),
            ("P2", None, "Other"),
            ("P3", None, " ACME"),
            ("P4",),
        ],
        product_factors=[("P1", [43.0] * 32), ("P2", [1.0] * 32), ("P3", [0.0] * 32)],
    )
    # The global mean is 22, and shrinkage reduces the brand's offset from +21 to +1.
    expected = [
        ("P1", True, 1.0),
        ("P2", True, 43.0),
        ("P3", False, 23.0),
        ("P4", False, 22.0),
    ]
    result_df = training.cold_start_products(spark, tables)
    assert_rows_equal(
        result_df,
        [(product, is_known, [value] * 32) for product, is_known, value in expected],
    )


def compute_expected_explanations(tables: str) -> list[tuple]:
    factors = vectors_from_rows(read_table_rows(tables, "product_factors"))
    ratings = get_latest_ratings(read_table_rows(tables, "reviews"))
    positives = {
        pair: rating
        for pair, rating in ratings.items()
        if rating > 0 and pair[1] in factors
    }
    product_ids = list(factors)
    matrix = np.array(list(factors.values()))
    rows = []
    for author, n_positive in Counter(customer for customer, _ in positives).items():
        weighted = matrix.T * [
            1 + 10 * positives.get((author, product), 0) for product in product_ids
        ]
        # Entry (i, j) is the score product i would get from a preference of 1 for product j alone.
        contributions = matrix @ np.linalg.solve(
            weighted @ matrix + 0.1 * n_positive * np.eye(32), weighted
        )
        positive_indices = [
            i for i, product in enumerate(product_ids) if (author, product) in positives
        ]
        scores = contributions[:, positive_indices].sum(axis=1)
        pool = sorted(
            range(len(product_ids)),
            key=lambda i: (-round(scores[i], 6), product_ids[i]),
        )[:100]
        for rank, i in enumerate(
            [i for i in pool if (author, product_ids[i]) not in ratings][:10], 1
        ):
            top_contributor = min(
                positive_indices,
                key=lambda j: (-round(contributions[i, j], 6), product_ids[j]),
            )
            explanation = product_ids[top_contributor], float(
                contributions[i, top_contributor]
            )
            rows.append((author, rank, product_ids[i], float(scores[i]), *explanation))
    return rows


@pytest.mark.parametrize(
    "limits", [{}, {MAX_GROUP_ROWS: 10}], ids=["ordinary", "hot customers"]
)
def test_explanations_match_reference(spark, odd_tables, limits):
    with session_settings(spark, limits):
        result_df = recommending.explain_recommendations(spark, odd_tables)
        assert_rows_equal(result_df, compute_expected_explanations(odd_tables))


def test_explanations_with_hot_customers_and_many_products(spark, odd_tables):
    with session_settings(spark, {MAX_GROUP_ROWS: 40, MAX_BLOCK_VECTORS: 45}):
        result_df = recommending.explain_recommendations(spark, odd_tables)
        assert_rows_equal(result_df, compute_expected_explanations(odd_tables))


def test_explanations_do_not_shuffle_one_row_per_recommendation(spark, odd_tables):
    result_df = recommending.explain_recommendations(spark, odd_tables)
    rows = []
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        stages = collect_stage_metrics(spark, lambda: rows.extend(result_df.collect()))
    assert_rows_equal(rows, compute_expected_explanations(odd_tables))
    n_pairs = len(get_latest_ratings(read_table_rows(odd_tables, "reviews")))
    n_customers = len({row.author_id for row in rows})
    assert max(stage.shuffleWriteRecords() for stage in stages) <= n_pairs + n_customers


def test_explain_recommendations_uses_single_ratings_shuffle(spark, odd_tables):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        stages = collect_stage_metrics(
            spark, recommending.explain_recommendations(spark, odd_tables).collect
        )
    shuffle_record_counts = [
        stage.shuffleWriteRecords() for stage in stages if stage.shuffleWriteRecords()
    ]
    assert len(shuffle_record_counts) == 1
    assert shuffle_record_counts[0] <= len(
        get_latest_ratings(read_table_rows(odd_tables, "reviews"))
    )


@pytest.mark.parametrize("batch_rows", [1, 10_000])
def test_incomplete_and_duplicate_reviews_count_as_seen_but_add_no_contribution(
    spark, tmp_path, batch_rows
):
    # Synthetic reviews, some deliberately missing an ID, rating or date.
    review_date = parse_date("2024-01-05")
    vectors = np.random.default_rng(0).normal(size=(4, 32))
    factors = [(f"P{i}", vector.tolist()) for i, vector in enumerate(vectors)]
    valid = [
        ("a", "P0", 5, None, review_date),
        ("", "P1", 3, None, review_date),
        ("b", "P9", 5, None, review_date),
    ]
    valid += [("has all", product, 4, None, review_date) for product, _ in factors]
    incomplete = [
        ("a", "P1", None, None, review_date),
        ("a", "P2", 5),
        ("c", "P0", None, None, review_date),
    ]
    missing_ids = [
        (None, "P0", 5, None, review_date),
        ("a", None, 5, None, review_date),
    ]
    dirty_reviews = 2 * (valid + incomplete + missing_ids)
    clean_reviews = valid + [
        (*review[:2], 0, None, review_date) for review in incomplete
    ]
    dirty_tables = write_tables(
        tmp_path / "odd", reviews=dirty_reviews, product_factors=factors
    )
    clean_tables = write_tables(
        tmp_path / "plain", reviews=clean_reviews, product_factors=factors
    )

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        rows = recommending.explain_recommendations(spark, dirty_tables).collect()
    assert Counter(row.author_id for row in rows) == {"a": 1, "": 3}
    assert_rows_equal(rows, compute_expected_explanations(clean_tables))


def test_empty_input_returns_no_predictions_or_explanations(spark, empty_tables):
    assert training.cold_start_products(spark, empty_tables).collect() == []
    assert recommending.explain_recommendations(spark, empty_tables).collect() == []

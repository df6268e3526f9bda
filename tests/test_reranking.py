"""Reranker candidates and features match a brute-force reference, with one or many vector blocks."""

import math
from collections import Counter

import pytest

from shelfrank.jobs.models import load_model
from shelfrank.operators.lists import explode_lists
from shelfrank.operators.reranking import (
    GRID_STEPS,
    MODEL_ONLY_WEIGHTS,
    SIGNALS,
    Candidates,
    fit_blend_weights,
)
from shelfrank.plans import recommending
from shelfrank.plans.inputs import read_holdout
from shelfrank.plans.sql_parts import build_statement
from shelfrank.settings import MAX_BLOCK_VECTORS
from tests.brute_force import vectors_from_rows
from tests.support import (
    assert_rows_equal,
    session_settings,
    fetch_sql_rows,
    read_table_rows,
)

POOL_SIZE = 8
LENGTH = 5
WEIGHTS = [2.0, -0.25, 0.5]


def compute_expected_candidates(tables: str) -> dict[str, list[tuple]]:
    """Return (product, is_held_out, features) candidates for each test customer with a factor vector."""
    customer_factors, product_factors = (
        vectors_from_rows(read_table_rows(tables, name))
        for name in ("customer_factors", "product_factors")
    )
    train, test = (
        fetch_sql_rows(
            build_statement(
                f"SELECT author_id, product_id, user_skin_type FROM {split}"
            ),
            tables,
        )
        for split in ("train", "test")
    )
    counts = Counter(
        {
            r[:2]: r[2]
            for r in fetch_sql_rows(recommending.PRODUCT_POPULARITY_SQL, tables)
        }
    )
    pools = fetch_sql_rows(
        build_statement(f"SELECT * FROM pools WHERE rank <= {POOL_SIZE}"), tables
    )
    assert {"Dry", "oily ", ""} & {
        skin_type for customer, _, skin_type in test if customer in customer_factors
    }

    candidates = {}
    for customer, held_out, skin_type in (
        row for row in test if row[0] in customer_factors
    ):
        scores = {
            product: customer_factors[customer] @ vector
            for product, vector in product_factors.items()
        }
        pool = set(
            sorted(scores, key=lambda product: (-scores[product], product))[:POOL_SIZE]
        )
        pool |= {
            product for segment, _, product, _ in pools if segment in (None, skin_type)
        }
        pool -= {product for author, product, _ in train if author == customer}
        segments = None, skin_type
        candidates[customer] = [
            (
                product,
                product == held_out,
                [scores[product], *(math.log1p(counts[s, product]) for s in segments)],
            )
            for product in pool & product_factors.keys()
        ]
    return candidates


@pytest.mark.parametrize(
    "limits", [{}, {MAX_BLOCK_VECTORS: 45}], ids=["one block", "many blocks"]
)
def test_training_examples_and_rankings_match_reference(spark, odd_tables, limits):
    examples, entries = Counter(), []
    for customer, candidate_rows in compute_expected_candidates(odd_tables).items():
        for _, label, features in candidate_rows:
            examples[
                *(math.floor(x * GRID_STEPS) / GRID_STEPS for x in features),
                float(label),
            ] += 1
        scores = {
            product: math.sumprod(WEIGHTS, features)
            for product, _, features in candidate_rows
        }
        top_k = sorted(scores, key=lambda product: (-scores[product], product))[:LENGTH]
        entries += [
            (customer, rank, product, float(scores[product]))
            for rank, product in enumerate(top_k, 1)
        ]

    holdout = read_holdout(spark, odd_tables)
    model = load_model(spark, odd_tables)
    with session_settings(spark, limits):
        candidates = Candidates.of(holdout, model, POOL_SIZE)
        assert_rows_equal(
            candidates.examples(), [(*example, n) for example, n in examples.items()]
        )
        assert_rows_equal(explode_lists(candidates.best(WEIGHTS, LENGTH)), entries)


def test_fit_with_few_positives_weights_popularity_and_ignores_uninformative_score(
    spark,
):
    label_counts_by_popularity = {0.0: (1, 200), 3.0: (4, 6)}
    examples = [
        (score, 1.0, popularity, label, count)
        for score in (0.0, 1.0)
        for popularity, counts in label_counts_by_popularity.items()
        for label, count in zip((1.0, 0.0), counts)
    ]
    model_weight, _, skin_type_weight = fit_blend_weights(
        spark.createDataFrame(examples, [*SIGNALS, "label", "count"])
    )
    assert abs(model_weight) < 0.05 and skin_type_weight > 1


def test_fit_without_positives_logs_and_falls_back_to_model_only_weights(spark, caplog):
    negatives_df = spark.createDataFrame(
        [(0.5, 1.0, 1.0, 0.0, 9)], [*SIGNALS, "label", "count"]
    )
    assert (
        fit_blend_weights(negatives_df) == MODEL_ONLY_WEIGHTS
        and "both labels" in caplog.text
    )

"""Tests on fourteen synthetic reviews with hand-computed expected results."""

import pytest
from pyspark.ml.evaluation import RankingEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from shelfrank.jobs.features import build_features
from shelfrank.operators.evaluation import compare_methods
from shelfrank.operators.indexing import IdDictionaries
from shelfrank.operators.lists import explode_lists
from shelfrank.operators.popularity import BY_SKIN_TYPE, OVERALL, recommend_baselines
from shelfrank.plans import evaluating, features, reporting
from shelfrank.plans.inputs import read_holdout
from shelfrank.schemas import PAIR
from shelfrank.settings import ListSettings
from tests.brute_force import lists_of
from tests.support import (
    assert_rows_equal,
    parse_date,
    get_sample_tables_path,
    write_tables,
)

REVIEWS = [
    ("u1", "P1", 2, 0.0, parse_date("2023-01-01"), "oily"),
    ("u1", "P1", 5, 1.0, parse_date("2023-01-10"), "dry"),
    ("u1", "P2", 4, 1.0, parse_date("2023-01-11"), "dry"),
    ("u1", "P3", 3, None, parse_date("2023-02-01"), None),
    ("u1", "P4", 5, 1.0, parse_date("2023-04-01"), "oily"),
    ("u1", "P5", 1, 0.0, parse_date("2023-04-01"), None),
    ("u2", "P1", 4, 1.0, parse_date("2023-01-05"), None),
    ("u2", "P2", 4, None, parse_date("2023-01-06"), None),
    ("u2", "P3", 2, None, parse_date("2023-02-07"), None),
    ("u2", "P6", 5, 1.0, parse_date("2023-02-08"), None),
    ("u2", "P7", 5, 1.0, parse_date("2023-04-09"), None),
    ("u3", "P1", 1, 0.0, parse_date("2023-01-20"), "oily"),
    ("u3", "P4", 3, 1.0, parse_date("2023-02-20"), "dry"),
    ("u4", "P6", 4, 1.0, parse_date("2023-04-15"), "oily"),
]
PRODUCTS = [
    ("P1", "Balm", "Acme", "Care", "Lips"),
    ("P6", "Mist", "Acme", "Care", "Face"),
]
STORED_MODEL = {
    "customer_factors": [("u1", [1.0])],
    "product_factors": [("P1", [3.0]), ("P6", [2.0]), ("P9", [1.0])],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("worked")
    return write_tables(tables_dir, reviews=REVIEWS, products=PRODUCTS, **STORED_MODEL)


@pytest.fixture(scope="module")
def holdout(spark, tables):
    return read_holdout(spark, tables)


def test_skin_type_ties_break_alphabetically(spark, tables):
    expected = [
        ("u1", 5, "dry", "5-9"),
        ("u2", 5, None, "5-9"),
        ("u3", 2, "dry", "2"),
        ("u4", 1, "oily", "1"),
    ]
    assert_rows_equal(features.customer_profiles(spark, tables), expected)


def test_product_averages_ignore_null_recommendation_flags(spark, tables):
    top_products_df = reporting.product_summary(spark, tables).limit(3)
    assert_rows_equal(
        top_products_df.select(
            "product_id", "product_name", "n_reviews", "avg_rating", "pct_recommended"
        ),
        [
            ("P1", "Balm", 3, 3.333, 0.667),
            ("P2", None, 2, 4.0, 1.0),
            ("P3", None, 2, 2.5, None),
        ],
        ordered=True,
    )


def test_monthly_report_omits_months_without_reviews(spark, tables):
    months = [
        parse_date("2023-01-01"),
        parse_date("2023-02-01"),
        parse_date("2023-04-01"),
    ]
    expected = zip(months, [5, 4, 4], [3.6, 3.25, 3.75])
    assert_rows_equal(reporting.reviews_by_month(spark, tables), expected, ordered=True)


def test_feature_job_returns_table_summaries(spark, tables, tmp_path):
    summaries = build_features(spark, tables, str(tmp_path))
    assert_rows_equal(summaries["corpus_counts"], [(13, 4, 7)])
    assert_rows_equal(
        summaries["customers_per_activity"],
        [("5-9", 2), ("1", 1), ("2", 1)],
        ordered=True,
    )
    skin_type_counts = [("dry", 7), (None, 5), ("oily", 1)]
    assert_rows_equal(
        summaries["interactions_per_skin_type"], skin_type_counts, ordered=True
    )
    top_products = [
        ("dry", 1, "Acme", "Balm", 2, 3.0),
        ("oily", 1, "Acme", "Mist", 1, 4.0),
    ]
    assert_rows_equal(summaries["skin_type_leaders"], top_products, ordered=True)


def test_holdout_breaks_latest_review_ties_by_lowest_product_id(holdout):
    assert_rows_equal(holdout.test.select(PAIR), [("u1", "P4"), ("u2", "P7")])
    assert (holdout.train.count(), holdout.seen.count()) == (11, 8)


def test_baseline_falls_back_to_overall_only_when_skin_type_is_missing(holdout):
    baselines = recommend_baselines(holdout)
    baseline_rows = (
        explode_lists(baselines.only(name)).collect() for name in baselines.names
    )
    overall, by_skin_type = map(lists_of, baseline_rows)
    assert overall == {"u1": ["P6", "P4"], "u2": ["P4", "P5"]}
    assert by_skin_type == {"u1": ["P4"], "u2": ["P4", "P5"]}


def test_baseline_metrics(spark, tables):
    expected = [(OVERALL, 0.5, 0.3155), (BY_SKIN_TYPE, 0.5, 0.5)]
    assert_rows_equal(
        evaluating.baseline_metrics(spark, tables), expected, ordered=True
    )


def test_customer_with_no_unseen_candidates_counts_as_miss(holdout):
    metrics_df = compare_methods(
        holdout.test, recommend_baselines(holdout, ListSettings(pool_size=3))
    )
    assert tuple(metrics_df.first()) == (OVERALL, 2, 0, 0.0, 0.0)


def test_backtest_predicts_each_month_from_prior_months(spark, tables):
    # February has only new products. In April, P4 and P6 are known from February.
    expected = [
        (parse_date("2023-01-01"), 5, 0, 0.0),
        (parse_date("2023-02-01"), 4, 0, 0.0),
    ]
    expected += [(parse_date("2023-04-01"), 4, 2, 0.5)]
    assert_rows_equal(evaluating.monthly_backtest(spark, tables), expected)


def test_holdout_leakage_audit(spark, tables):
    expected = [
        ("u1", "P4", parse_date("2023-04-01"), 1, 1, 0, False),
        ("u2", "P7", parse_date("2023-04-09"), 0, 1, 0, False),
    ]
    assert_rows_equal(evaluating.holdout_leakage_audit(spark, tables), expected)


def test_point_in_time_features_use_only_earlier_dates(spark, tables):
    actual_df = (
        features.skin_type_as_of(spark, tables)
        .filter("author_id != 'u2'")
        .drop("review_date")
    )
    expected = [
        ("u1", "P1", 0, None, "dry"),
        ("u1", "P2", 1, "dry", "dry"),
        ("u1", "P3", 2, "dry", "dry"),
        ("u1", "P4", 3, "dry", "oily"),
        ("u1", "P5", 3, "dry", "dry"),
        ("u3", "P1", 0, None, "oily"),
        ("u3", "P4", 1, "oily", "dry"),
        ("u4", "P6", 0, None, "oily"),
    ]
    assert_rows_equal(actual_df, expected)


def test_lift_uses_only_interactions_with_skin_type(spark, tables):
    dry_only_stats = [
        ("P1", 2, 3.0),
        ("P2", 1, 4.0),
        ("P3", 1, 3.0),
        ("P4", 2, 4.0),
        ("P5", 1, 1.0),
    ]
    expected = [
        ("dry", product, n, 8 / 7, mean, None) for product, n, mean in dry_only_stats
    ]
    expected += [("oily", "P6", 1, 8.0, 4.0, None)]
    assert_rows_equal(features.skin_type_affinity(spark, tables), expected)


def test_rollup_groups_uncatalogued_products_under_null(spark, tables):
    lips = (3, 1, 3, 3.333)
    face = (2, 1, 2, 4.5)
    unknown = (8, 5, 3, 3.375)
    expected = [
        ("brand", "Care", "Lips", "Acme", *lips),
        ("brand", "Care", "Face", "Acme", *face),
        ("secondary", "Care", "Lips", None, *lips),
        ("secondary", "Care", "Face", None, *face),
        ("primary", "Care", None, None, 5, 2, 4, 3.8),
        *(
            (level, None, None, None, *unknown)
            for level in ("brand", "secondary", "primary")
        ),
        ("total", None, None, None, 13, 7, 4, 3.538),
    ]
    assert_rows_equal(features.category_brand_totals(spark, tables), expected)


def test_recommendation_coverage_per_method(spark, tables):
    # The stored model recommends P6 and P9 to u1 and has no factors for u2.
    expected = [(OVERALL, 0, 2, 3, 0.5, 1.25), (BY_SKIN_TYPE, 0, 2, 2, 0.0, 1.0)]
    expected += [("Stored model", 1, 1, 2, 0.5, 1.0)]
    assert_rows_equal(evaluating.recommendation_coverage(spark, tables), expected)


def test_indices_and_metrics_agree_with_mllib(spark):
    holdout = read_holdout(spark, get_sample_tables_path())
    indexer = StringIndexer(inputCols=PAIR, outputCols=["customer", "product"]).fit(
        holdout.rows
    )
    indexed_df = indexer.transform(
        IdDictionaries.fit(holdout.rows).encode(holdout.rows)
    )
    assert indexed_df.filter("customer != user_idx OR product != item_idx").isEmpty()

    baselines = recommend_baselines(holdout)

    def hash_to_double(product_id):
        return F.hash(product_id).cast("double")

    predicted_ids = F.transform(F.col("recommendations.product_id"), hash_to_double)
    rankings_df = holdout.test.join(
        baselines.only(OVERALL), "author_id", "left"
    ).select(
        F.coalesce(predicted_ids, F.array()).alias("prediction"),
        F.array(hash_to_double("product_id")).alias("label"),
    )
    expected = [
        RankingEvaluator(metricName=name, k=10).evaluate(rankings_df)
        for name in ("recallAtK", "ndcgAtK")
    ]
    actual = compare_methods(holdout.test, baselines).first()
    assert [actual.recall_at_10, actual.ndcg_at_10] == pytest.approx(
        expected, abs=0.00005
    )

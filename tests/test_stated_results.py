"""Verify that each query with reference SQL returns exactly the same results as that SQL."""

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from shelfrank.plans.catalog import all_queries, get_query_sql
from shelfrank.settings import (
    MAX_BASKET_PRODUCTS,
    MAX_BLOCK_VECTORS,
    MAX_BROADCAST_PAIRS,
    MAX_BUCKET_ROWS,
    MAX_GROUP_ROWS,
)
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    get_sample_tables_path,
    session_settings,
)

QUERIES = {name: query for name, query in all_queries().items() if get_query_sql(query)}

# Low thresholds force small test datasets through the code paths intended for large datasets.
LOW_LIMITS_CONF = {
    MAX_GROUP_ROWS: 40,
    MAX_BLOCK_VECTORS: 45,
    MAX_BASKET_PRODUCTS: 16,
    MAX_BROADCAST_PAIRS: 10,
    MAX_BUCKET_ROWS: 100,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}
# Together, these queries cover all of the large-dataset code paths.
MULTI_PATH_QUERIES = [
    "product_skin_stats",
    "skin_type_as_of",
    "category_brand_totals",
    "encode_ids",
    "time_split",
    "holdout_leakage_audit",
    "publish_recommendations",
    "score_delivered_pairs",
    "product_audiences",
    "similar_products",
    "recommend_co_reviewed",
    "same_day_product_pairs",
    "product_families",
    "merge_new_reviews",
    "stream_recommendations",
]
UNSCALABLE_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
MAX_CONCURRENCY = 6


def compare(spark, name: str, tables: str) -> DataFrame:
    result_df = QUERIES[name](spark, tables)
    assert_matches_sql(result_df, get_query_sql(QUERIES[name]), tables)
    return result_df


def get_selected_params(request, test_func) -> list[dict]:
    """Return the parameters of each case of the test selected in this pytest session."""
    return [
        item.callspec.params
        for item in request.session.items
        if item.function is test_func
    ]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, odd_tables, empty_tables
) -> dict[tuple[str, str], Future]:
    """Run comparisons concurrently, since a single query on small tables leaves most cores idle."""
    dataset_paths = {
        "sample": get_sample_tables_path(),
        "odd": odd_tables,
        "empty": empty_tables,
    }
    cases = [
        (case["name"], case["tables"])
        for case in get_selected_params(request, test_result)
    ]
    with ThreadPoolExecutor(MAX_CONCURRENCY) as pool:
        return {
            case: pool.submit(compare, spark, case[0], dataset_paths[case[1]])
            for case in cases
        }


@pytest.fixture(scope="module")
def tight_comparisons(request, spark, odd_tables) -> dict[str, Future]:
    query_names = [
        case["name"]
        for case in get_selected_params(request, test_size_limits_do_not_change_results)
    ]
    with session_settings(spark, LOW_LIMITS_CONF), ThreadPoolExecutor(
        MAX_CONCURRENCY
    ) as pool:
        return {
            name: pool.submit(compare, spark, name, odd_tables) for name in query_names
        }


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_result(comparisons, name, tables):
    result_df = comparisons[name, tables].result()
    assert not re.search(UNSCALABLE_OPERATORS, get_physical_plan(result_df))


@pytest.mark.parametrize("name", MULTI_PATH_QUERIES)
def test_size_limits_do_not_change_results(tight_comparisons, name):
    tight_comparisons[name].result()

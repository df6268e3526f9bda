"""Operators and their physical plans scale to large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from shelfrank.operators.components import find_connected_components
from shelfrank.operators.groups import (
    find_hot_groups,
    add_global_row_number,
    apply_per_key,
    semi_join,
)
from shelfrank.operators.splitting import build_history
from shelfrank.plans import reporting
from shelfrank.schemas import CUSTOMER
from shelfrank.settings import MAX_BROADCAST_KEYS, MAX_GROUP_ROWS
from shelfrank.sources.scratch import materialize
from shelfrank.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    get_sample_tables_path,
    session_settings,
)

N_ROWS = 30_000
SMALL_CLUSTER_CONF = {
    MAX_GROUP_ROWS: 2_000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a synthetic DataFrame in which one shared account has a third of the rows."""
    customer = F.when(F.col("id") % 3 == 0, "guest").otherwise(
        (F.col("id") % 5_000).cast("string")
    )
    return materialize(spark.range(N_ROWS).withColumn(CUSTOMER, customer))


def test_only_oversized_groups_are_detected_as_hot(spark, skewed):
    assert find_hot_groups(skewed, CUSTOMER) is None
    with session_settings(spark, SMALL_CLUSTER_CONF):
        assert find_hot_groups(skewed, CUSTOMER).keys.collect() == [("guest",)]


def test_hot_key_detection_is_deterministic(spark):
    borderline_df = spark.range(100_000).withColumn("key", F.col("id") % 100)
    first, second = (
        sorted(find_hot_groups(borderline_df, "key", 2_000).keys.collect())
        for _ in range(2)
    )
    assert first == second and 0 < len(first) < 100


@pytest.mark.parametrize("broadcast_keys", [MAX_BROADCAST_KEYS.default, 10])
def test_hot_keys_are_split_regardless_of_broadcast_limit(spark, broadcast_keys):
    def transform(df, groups):
        numbered_df = groups.add_numbers(
            groups.add_totals(df, n=F.count("*")), "number", ["id"]
        )
        return numbered_df.select(
            "id", "n", "number", F.lit(groups.are_hot).alias("is_split")
        )

    input_df = spark.range(9_000).withColumn("key", F.col("id") % 1_500)
    with session_settings(
        spark,
        SMALL_CLUSTER_CONF | {MAX_GROUP_ROWS: 5, MAX_BROADCAST_KEYS: broadcast_keys},
    ):
        expected = [(i, 6, i // 1_500 + 1, True) for i in range(9_000)]
        assert_rows_equal(apply_per_key(input_df, "key", transform), expected)


def test_hot_key_is_spread_across_partitions_without_changing_results(spark, skewed):
    def transform(df, groups):
        counted_df = groups.add_totals(df, n=F.count("*"))
        return groups.add_numbers(counted_df, "number", [F.desc("id")])

    def build_query():
        return apply_per_key(skewed, CUSTOMER, transform).select(
            "id", CUSTOMER, "n", "number"
        )

    expected = build_query().collect()
    with session_settings(spark, SMALL_CLUSTER_CONF):
        assert_rows_equal(build_query(), expected)
        partition_counts_df = (
            build_query()
            .filter("author_id = 'guest'")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert partition_counts_df.agg(F.max("count")).first()[0] < N_ROWS / 3 / 2


def test_semi_join_supports_aqe_skew_optimization(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, SMALL_CLUSTER_CONF | skew_join_conf):
        joined_df = semi_join(skewed, CUSTOMER, skewed)
        assert len(joined_df.collect()) == N_ROWS
        assert "skew=true" in get_physical_plan(joined_df)


def test_global_row_numbers_are_contiguous_across_range_partitions(spark, skewed):
    with session_settings(spark, SMALL_CLUSTER_CONF):
        numbered_df = add_global_row_number(skewed, "number", [F.desc("id")])
        assert len(numbered_df.inputFiles()) > 1
        assert (
            numbered_df.filter(F.col("number") + F.col("id") == N_ROWS - 1).count()
            == N_ROWS
        )


def test_build_history_uses_single_shuffle(spark):
    history_df = build_history(read_table(spark, get_sample_tables_path(), "reviews"))
    assert get_physical_plan(history_df).count("Exchange") == 1


def test_report_prunes_unused_columns(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = get_physical_plan(
            reporting.reviews_by_month(spark, get_sample_tables_path())
        )
    (columns,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert columns == "author_id:string,product_id:string,rating:int,review_date:date"


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = [(i * 37 % 101, (i + 1) * 37 % 101) for i in range(100)]
    star = [(300, leaf) for leaf in range(200, 210)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *star, (500, 500)], "one int, other int"
    )
    expected = [(node, 0) for node in range(1, 101)]
    expected += [(node, 200) for node in [*range(201, 210), 300]]
    assert_rows_equal(find_connected_components(edges_df), expected)

"""The audit finds duplicate reviews in one sort, with the same counts as the skewed-key path."""

import pytest

from shelfrank.operators.audits import audit_reviews
from shelfrank.schemas import PRODUCTS, REVIEWS
from shelfrank.settings import MAX_GROUP_ROWS
from tests.support import (
    parse_date,
    make_dataframe,
    session_settings,
    collect_stage_metrics,
)

OLD = parse_date("2024-01-05")
NEW = parse_date("2024-02-05")
NAN = float("nan")
# Synthetic (rating, flag, date) values for one customer's reviews, keyed by product.
REVIEW_VERSIONS = {
    "copies": [(5, None, NEW)] * 3,
    "old conflict": [(5, 1.0, NEW), (5, 1.0, NEW), (4, 1.0, OLD), (3, 1.0, OLD)],
    "three versions": [(5, 1.0, NEW), (4, 1.0, NEW), (4, None, NEW)] * 2,
    "signed zeros": [(5, 0.0, NEW), (5, -0.0, NEW)],
    "no numbers": [(5, NAN, NEW)] * 2,
    "undated": [(5, 1.0, None), (4, 1.0, None)],
}
ROWS = [
    ("c", product, *version)
    for product, versions in REVIEW_VERSIONS.items()
    for version in versions
]


def get_audit_counts(spark) -> dict[str, int]:
    audit_rows = audit_reviews(
        make_dataframe(spark, REVIEWS, ROWS), make_dataframe(spark, PRODUCTS, [])
    ).collect()
    return {row.check_name: row.n_found for row in audit_rows}


@pytest.mark.parametrize("group_rows", [MAX_GROUP_ROWS.default, 2])
def test_duplicate_counts_match_for_regular_and_skewed_keys(spark, group_rows):
    with session_settings(spark, {MAX_GROUP_ROWS: group_rows}):
        counts = get_audit_counts(spark)
    assert (
        counts["exact_repeat"],
        counts["repeated_pair"],
        counts["same_day_conflict"],
    ) == (8, 13, 1)


def test_audit_uses_less_than_twice_the_peak_memory_of_one_sort(spark):
    def measure_peak_memory(action) -> int:
        reduce_stages = [
            stage
            for stage in collect_stage_metrics(spark, action)
            if stage.shuffleReadRecords()
        ]
        return max(
            stage.peakExecutionMemory() / stage.numTasks() for stage in reduce_stages
        )

    baseline_df = (
        make_dataframe(spark, REVIEWS, ROWS)
        .repartition("author_id")
        .sortWithinPartitions("rating")
    )
    assert measure_peak_memory(
        lambda: get_audit_counts(spark)
    ) < 2 * measure_peak_memory(baseline_df.collect)

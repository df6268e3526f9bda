"""Tests for fingerprints: paragraph order invariance, incremental updates and similarity."""

import pytest
from pyspark.sql import functions as F

from shelfrank.llm.fingerprints import (
    LANES,
    add_fingerprints,
    merge_fingerprints,
    delete_paragraphs,
    fingerprint,
    insert_paragraphs,
    estimate_cosine_similarity,
    to_hex,
)
from tests.llm.corpora import make_documents, edge_case_documents, random_text
from tests.support import get_physical_plan


def of(*paragraphs):
    return fingerprint(F.lit("\n".join(paragraphs)))


def values(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    equivalent = [of("a", "b", "b"), of("b", "a", "b"), of("b\r", "", "b", "a", "")]
    different = [of("a", "b"), of("a", "a", "b"), of("a b b"), of("A", "b", "b"), of()]
    digests = values(spark, *map(to_hex, equivalent + different))
    assert len(set(digests[:3])) == 1 and len(set(digests)) == 6
    assert digests[-1] == "0" * 8 * LANES


def test_incremental_update_matches_recomputed_fingerprint(spark):
    edited = insert_paragraphs(
        delete_paragraphs(of("a", "b", "c"), F.lit("b")), F.lit("d\ne")
    )
    updated, merged, recomputed = values(
        spark, edited, merge_fingerprints(of("a", "e"), of("d", "c")), of(*"acde")
    )
    assert updated == merged == recomputed


def test_lane_overflow_wraps_and_is_reversible(spark):
    max_lanes = F.array_repeat(F.lit(2**31 - 1), LANES)
    overflowed = insert_paragraphs(max_lanes, F.lit("a"))
    wrapped, restored = values(
        spark, overflowed, delete_paragraphs(overflowed, F.lit("a"))
    )
    assert min(wrapped) < 0 and restored == [2**31 - 1] * LANES


def test_cosine_similarity_estimates_paragraph_overlap(spark):
    paragraphs = [random_text(i, 5) for i in range(80)]
    shifted = [of(*paragraphs[offset : offset + 40]) for offset in (0, 4, 20, 40)]
    identical, high_overlap, half_overlap, disjoint = values(
        spark, *(estimate_cosine_similarity(shifted[0], other) for other in shifted)
    )
    assert identical == 1 and values(
        spark,
        estimate_cosine_similarity(of(), of()),
        estimate_cosine_similarity(of(), of("a")),
    ) == [1, 0]
    assert high_overlap == pytest.approx(0.9, abs=0.06) and (
        half_overlap,
        disjoint,
    ) == pytest.approx((0.5, 0), abs=0.2)


def test_fingerprints_full_text_of_edge_case_documents_without_python_udfs(spark):
    rows = edge_case_documents()
    input_df = make_documents(spark, [*rows, (1, rows[3][1] + "!")])
    result_df = add_fingerprints(input_df, name="score")
    actual = [(row.doc_id, tuple(row.score)) for row in result_df.collect()]
    assert (
        result_df.columns == input_df.columns
        and len(actual) == len(set(actual)) + 1 == len(rows) + 1
    )
    lanes_by_id = dict(actual)
    assert (
        lanes_by_id[9_000] == lanes_by_id[9_001] == (0,) * LANES
        and lanes_by_id[9_003] != lanes_by_id[1]
    )
    assert "Python" not in get_physical_plan(result_df)


def test_empty_input_returns_no_rows(spark):
    assert add_fingerprints(make_documents(spark, [])).collect() == []

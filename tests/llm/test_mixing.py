"""Source mixing matches the target weights, shuffles rows, and is independent of partitioning."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm.mixing import mix_sources, compute_source_rates
from shelfrank.sources.scratch import materialize
from tests.llm.corpora import make_documents, edge_case_documents
from tests.support import assert_rows_equal, session_settings

SOURCES = ["web"] * 6_400 + ["books"] * 1_600 + [None] * 400 + ["forum"] * 100


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents(
        spark, [(doc_id, "text", "en", source) for doc_id, source in enumerate(SOURCES)]
    )


def test_default_weights_are_proportional_to_sqrt_of_source_size(corpus):
    expected = [
        (source, float(size), math.sqrt(size) / 150, 8_500 / 150 / math.sqrt(size))
        for source, size in Counter(SOURCES).items()
    ]
    assert_rows_equal(compute_source_rates(corpus), expected)


def test_mixture_matches_target_weights_with_poisson_counts(spark, corpus):
    rates = compute_source_rates(corpus, {"web": 2, "books": 2, None: 1, "absent": 5})
    mixed_rows = mix_sources(corpus, rates).select("doc_id", "source", "copy").collect()
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"web": 3_400, "books": 3_400, None: 1_700}, rel=0.07
    )
    copy_counts = np.bincount([row.doc_id for row in mixed_rows])
    assert copy_counts[6_400:8_000].var() == pytest.approx(3_400 / 1_600, rel=0.15)
    assert (
        abs(
            np.corrcoef(range(len(mixed_rows)), [row.doc_id for row in mixed_rows])[
                0, 1
            ]
        )
        < 0.05
    )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        rerun_df = mix_sources(corpus.repartition(5), rates)
        assert_rows_equal(rerun_df.select("doc_id", "source", "copy"), mixed_rows)
    assert mix_sources(corpus, rates, seed=1).count() != len(mixed_rows)


def test_copies_are_numbered_consecutively_at_high_sampling_rate(spark):
    input_df = make_documents(spark, [(1, "only", "en", "tiny")])
    copy_ids = [
        row.copy
        for row in mix_sources(
            input_df, compute_source_rates(input_df, epochs=2_000)
        ).collect()
    ]
    assert (
        sorted(copy_ids) == list(range(len(copy_ids))) and 1_800 < len(copy_ids) < 2_200
    )


def test_heavily_duplicated_document_is_spread_across_partitions(spark):
    select_exprs = ["7L AS doc_id", "'text' AS text", "'web' AS source", "id AS row_no"]
    input_df = materialize(
        spark.range(30_000, numPartitions=6).selectExpr(*select_exprs)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    ):
        mixed_df = mix_sources(input_df, compute_source_rates(input_df, epochs=5))
        rows = mixed_df.select(
            F.spark_partition_id().alias("task"), "copy", "row_no"
        ).collect()
    rows_per_task = Counter(row.task for row in rows if row.copy == 0)
    assert rows_per_task.total() == 30_000 and max(rows_per_task.values()) <= 10_000


def test_edge_case_documents_are_copied_unchanged(spark):
    input_df = make_documents(spark, edge_case_documents())
    rates = compute_source_rates(input_df, {"web": 6, None: 2, "books": 1}, epochs=12)
    assert set(mix_sources(input_df, rates, copy_column=None).collect()) == set(
        input_df.collect()
    )


def test_source_size_can_be_measured_by_text_length(spark):
    rows = [
        (1, "abc", "en", "a"),
        (2, None, "en", "a"),
        (3, "d", "en", "b"),
        (4, "", "en", "c"),
    ]
    rates = compute_source_rates(
        make_documents(spark, rows), dict.fromkeys("abc", 1), size=F.length("text")
    )
    assert_rows_equal(
        rates, [("a", 3.0, 0.5, 2 / 3), ("b", 1.0, 0.5, 2.0), ("c", 0.0, 0.0, 0.0)]
    )


def test_rejects_weights_that_match_no_source(corpus):
    with pytest.raises(ValueError):
        compute_source_rates(corpus, {"absent": 1})


def test_empty_input_returns_empty_mixture(spark):
    assert mix_sources(make_documents(spark, [])).collect() == []

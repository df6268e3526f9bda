"""Compare LSH nearest-neighbour search with brute-force cosine similarity in NumPy."""

import math
from itertools import product

import numpy as np
import pytest

from shelfrank.llm.neighbours import (
    MAX_CELL_VECTORS,
    SearchSettings,
    find_exact_neighbours,
    find_nearest_neighbours,
)
from shelfrank.llm.queries import embedding_neighbours
from tests.llm.corpora import read_sample_rows, table
from tests.support import assert_rows_equal, get_sample_tables_path, session_settings

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(vectors, query_ids, k):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = []
    for query_id in query_ids:
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        nearest = [
            vec_id
            for vec_id in np.argsort(-cosines, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, float(cosines[vec_id]))
            for rank, vec_id in enumerate(nearest, 1)
        ]
    return rows


def assert_high_recall(actual, vectors, query_ids):
    cosine_by_pair = {
        row[::2]: row[-1] for row in brute_force_neighbours(vectors, query_ids, None)
    }
    assert sorted(row[:2] for row in actual) == list(product(query_ids, range(1, 6)))
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert all(
        row.score == pytest.approx(cosine_by_pair[row[::2]], abs=1e-12)
        for row in actual
    )
    ground_truth = {row[::2] for row in brute_force_neighbours(vectors, query_ids, 5)}
    assert len(ground_truth & {row[::2] for row in actual}) >= 0.9 * len(ground_truth)


def test_search_has_high_recall_on_sample_embeddings(spark):
    rows = sorted(
        read_sample_rows("embeddings", "sf0.1"), key=lambda row: row["vec_id"]
    )
    actual = embedding_neighbours(spark, get_sample_tables_path("sf0.1")).collect()
    vectors = np.array([row["embedding"] for row in rows])
    assert_high_recall(actual, vectors, range(0, len(rows), 50))


def test_skewed_bucket_is_searched_in_slices(spark):
    vectors = (
        np.random.default_rng(0).normal(size=(900, 12)).astype(np.float32).astype(float)
    )
    vectors[::3] = vectors[0]
    embeddings_df = table(spark, EMBEDDING_SCHEMA, list(enumerate(vectors.tolist())))
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    query_ids = range(0, 900, 10)
    with session_settings(spark, {MAX_CELL_VECTORS: 40}):
        actual = find_nearest_neighbours(
            queries_df, embeddings_df, SearchSettings(max_trial_queries=60)
        ).collect()
        assert_rows_equal(
            find_exact_neighbours(queries_df, embeddings_df),
            brute_force_neighbours(vectors, query_ids, 5),
        )
    assert_high_recall(actual, vectors, query_ids)
    assert [row.vec_id for row in sorted(actual) if row.query_id == 30] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-3.0, 0.0]),
        (3, [0.0, 1e-40]),
        (4, [2.0]),
        (4, [2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0, 1.0],
    ]
    embeddings_df = table(
        spark,
        EMBEDDING_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 5), (None, [1.0, 0.0])],
    )
    result_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id = 1 OR vec_id > 4"), embeddings_df
    )
    assert_rows_equal(result_df, [(1, 1, 4, 1.0), (1, 2, 3, 0.0), (1, 3, 2, -1.0)])


def test_empty_input_returns_no_neighbours(spark):
    empty_df = table(spark, EMBEDDING_SCHEMA, [])
    assert find_nearest_neighbours(empty_df, empty_df).collect() == []

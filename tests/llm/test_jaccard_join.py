"""Tests comparing near-duplicate clusters with brute-force pairwise Jaccard similarity."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb
import pytest

from shelfrank.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from shelfrank.llm.linking import MAX_CELL_ITEMS
from shelfrank.llm.queries import NEAR_DUPLICATE_CLASSES_SQL, near_duplicate_classes
from tests.llm.corpora import (
    connected_components,
    make_documents,
    edge_case_documents,
    random_text,
    replace_random_words,
)
from tests.support import assert_rows_equal, get_sample_tables_path, session_settings


def brute_force_clusters(rows, settings):
    shingle_sets = []
    threshold = Fraction(str(settings.threshold))
    for row in rows:
        words = (row[1] or "").encode().lower().split()
        starts = range(max(len(words) - settings.shingle_words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + settings.shingle_words]) for start in starts}
        )

    def is_near_duplicate(left, right):
        min_size, max_size = sorted((len(left), len(right)))
        if not min_size or min_size < 0.99 * settings.threshold * max_size:
            return False
        return (overlap := len(left & right)) >= threshold * (
            min_size + max_size - overlap
        )

    nodes = list(range(len(rows)))
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    ]
    components = connected_components(nodes, edges)
    cluster_ids = [
        min({rows[member][0] for member in components[i]} - {None}, default=None)
        for i in nodes
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (
            rows[i][0],
            len(shingle_sets[i]),
            cluster_ids[i],
            len(components[i]),
            degrees[i],
        )
        for i in nodes
    ]


def overlapping_texts():
    """Generate near-duplicates, sliding windows, texts sharing a passage and small-vocabulary texts."""
    rng = random.Random(0)
    chain_words = random_text("chain", 260).split()
    texts = [
        replace_random_words(random_text("crowd", 120), i, i % 6) for i in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 160, 4)]
    texts += [f"{random_text('passage', 90)} {random_text(i, i)}" for i in range(30)]
    texts += [" ".join(rng.choices("abAc", k=rng.randint(1, 40))) for _ in range(150)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "rule, cell_items",
    [
        (JaccardSettings(3, 0.9), 10),
        (JaccardSettings(), MAX_CELL_ITEMS.default),
        (JaccardSettings(2, 0.5), 10),
    ],
)
def test_clusters_and_link_counts_match_brute_force(spark, rule, cell_items):
    rows = overlapping_texts() + edge_case_documents()
    with session_settings(spark, {MAX_CELL_ITEMS: cell_items}):
        result_df = cluster_near_duplicates(
            make_documents(spark, rows), rule, count_links=True
        )
    assert_rows_equal(result_df, brute_force_clusters(rows, rule))


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    words = random_text("edge", 14).split()
    at_threshold = " ".join(words[:12])
    below_threshold = " ".join(words[3:])
    rows = [
        (5, " ".join(words)),
        (3, at_threshold),
        (3, at_threshold),
        (None, below_threshold),
        (4, below_threshold),
    ]
    input_df = make_documents(spark, [*rows, (6, None), (7, None), (8, " ")])
    assert_rows_equal(
        drop_near_duplicates(input_df),
        input_df.filter("doc_id != 5").distinct().collect(),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
    assert (
        cluster_near_duplicates(make_documents(spark, []), count_links=True).collect()
        == []
    )


def test_sample_corpus_clusters_match_reference_sql(spark):
    tables_path = get_sample_tables_path("sf0.01")
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tables_path}/documents.parquet").create_view("documents")
        expected = conn.sql(NEAR_DUPLICATE_CLASSES_SQL).fetchall()
    assert_rows_equal(near_duplicate_classes(spark, tables_path), expected)

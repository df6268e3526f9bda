"""The toxicity classifier learns a sparse model over unigram, bigram and skip-gram features."""

import zlib
from dataclasses import replace

import numpy as np
import pytest

from shelfrank.llm.queries import toxicity_scores
from shelfrank.llm.toxicity import ToxicitySettings, fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    make_documents,
    edge_case_documents,
    random_text,
    read_sample_rows,
    table,
)
from tests.support import get_sample_tables_path

LABEL_SCHEMA = "doc_id long, toxic int"
SETTINGS = ToxicitySettings(shard_examples=500)
# Synthetic insults. All but the first have a non-toxic counterpart with the word order reversed.
TOXIC_PATTERNS = [("grumph", 1), ("you blorp", 1), ("go {} snarf", 1)]
TOXIC_PATTERNS += [("blorp you", 0), ("snarf {} go", 0)]


def example(no):
    pattern, label = TOXIC_PATTERNS[no % len(TOXIC_PATTERNS)]
    return (
        no,
        f"{random_text(no, 6)} {pattern.format(random_text(-no - 1, 1))} {random_text((no,), 6)}",
        label,
    )


def fit(spark, examples, settings=SETTINGS, more_labels=()):
    docs_df = make_documents(
        spark, [row[:2] for row in examples] + edge_case_documents()
    )
    labels_df = table(
        spark, LABEL_SCHEMA, [*(row[::2] for row in examples), *more_labels]
    )
    return fit_toxicity_model(docs_df, labels_df, settings)


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (9_000, 0),
        (9_001, None),
        (9_003, 0),
        (9_004, 0),
        (9_004, 0),
        (None, 1),
        (-1, 1),
    ]
    return fit(spark, list(map(example, range(1_400))), more_labels=edge_case_labels)


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    held_out = list(map(example, range(5_000, 5_100)))
    scores = dict(
        score_toxicity(
            make_documents(spark, [row[:2] for row in held_out]), model
        ).collect()
    )
    assert all((scores[doc_id] > 0.5) == label for doc_id, _, label in held_out)
    assert len(model.weights) < 20


def test_edge_case_documents_are_scored_on_their_full_text(spark, model):
    rows = edge_case_documents()
    scored = score_toxicity(
        make_documents(spark, [*rows, (1, rows[3][1] + " grumph")]), model
    ).collect()
    assert len(scored) == len(rows) + 1 and all(0 <= row.score <= 1 for row in scored)
    scores = dict(scored)
    assert scores[9_000] == scores[9_001] == scores[9_002] and scores[1] > scores[9_003]


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    examples = [(i, f"word{i}", i % 2) for i in range(100)]
    dense_settings = replace(SETTINGS, l1=0.0, epochs=1, max_examples=30)
    forward_model = fit(spark, examples, dense_settings)
    reversed_model = fit(spark, examples[::-1], dense_settings)
    assert len(forward_model.weights) == 30 + 1 and np.array_equal(
        forward_model.weights, reversed_model.weights
    )


def test_handles_empty_training_and_scoring_input(spark):
    untrained_model = fit(spark, [])
    assert score_toxicity(
        make_documents(spark, [(1, "grumph")]), untrained_model
    ).collect() == [(1, 0.5)]
    assert score_toxicity(make_documents(spark, []), untrained_model).collect() == []


def test_precision_and_recall_on_held_out_sample_documents(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", "sf0.1")
    }
    scored = toxicity_scores(spark, get_sample_tables_path("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored)
    eval_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    predicted, actual = np.array(
        [(row.predicted, labels[row.doc_id]) for row in eval_rows], bool
    ).T
    assert actual[predicted].mean() > 0.9 and predicted[actual].mean() > 0.75

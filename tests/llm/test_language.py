"""Tests for language identification on held-out documents and rejection of undetermined texts."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm.language import (
    WORD_BYTES,
    LanguageScorer,
    fit_language_model,
    identify_languages,
    filter_by_language,
    split_words,
)
from shelfrank.llm.queries import LANGUAGE_VOCABULARY, predicted_languages
from shelfrank.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpora import make_documents, edge_case_documents, read_sample_rows
from tests.support import assert_rows_equal, get_sample_tables_path

# Synthetic sentences.
ENGLISH = "The children were walking through the garden with their mother and the dog. "
GERMAN = "Die Kinder gingen mit ihrer Mutter und dem Hund durch den schönen Garten. "
TRAINING_ROWS = [
    (1, ENGLISH, "en"),
    (2, GERMAN, "de"),
    (3, "1 + 2", "xx"),
    (4, None, "yy"),
    (5, "Hola"),
]


def fit(spark, rows, **options):
    return fit_language_model(
        make_documents(spark, rows),
        resolve_vocabulary_path(LANGUAGE_VOCABULARY),
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, TRAINING_ROWS)


def test_splits_long_words_without_truncation():
    words, offsets = split_words(
        pa.array(["Ça, 12 va", "", "x" * (WORD_BYTES + 3) + " y"])
    )
    assert words.to_pylist() == ["ça".encode(), b"va", b"x" * WORD_BYTES, b"xxx", b"y"]
    assert offsets.tolist() == [0, 2, 2, 5]


def test_more_iterations_increase_training_likelihood(spark, model):
    assert model.languages == ("de", "en")
    assert np.exp(model.log_probabilities).sum(axis=0, dtype=float) == pytest.approx(
        1, abs=1e-4
    )
    initial_log_likelihoods, final_log_likelihoods = (
        LanguageScorer(fitted_model)
        .log_likelihoods(pa.array([GERMAN, ENGLISH]))
        .diagonal()
        for fitted_model in (fit(spark, TRAINING_ROWS, iterations=1), model)
    )
    assert (final_log_likelihoods > initial_log_likelihoods).all()


def test_classifies_full_text_of_edge_case_documents(spark, model):
    mostly_english = GERMAN * 500 + ENGLISH * 30_000
    rows = [
        *edge_case_documents(),
        (1, mostly_english, "de"),
        (2, "und die KINDER", "en"),
    ]
    input_df = make_documents(spark, rows)
    result_df = identify_languages(input_df, model)
    actual = result_df.drop("text").collect()
    assert result_df.columns == input_df.columns and len(actual) == len(rows)
    predicted = {row.doc_id: row.lang_pred for row in actual}
    assert (predicted[1], predicted[2]) == ("en", "de")
    assert {doc_id for doc_id, lang in predicted.items() if lang == "und"} == {
        9_000,
        9_001,
        9_002,
        2**62,
    }
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 <= row.score <= 1
        for row in actual
    )
    scores = {row.doc_id: row.score for row in actual}
    assert [scores[doc_id] for doc_id in (1, 2, 9_003, -9_005)] == pytest.approx(
        [1, 1, 0, 0], abs=1e-6
    )


def test_filter_keeps_only_confident_predictions_in_requested_languages(spark, model):
    input_df = make_documents(spark, [*TRAINING_ROWS[:4], (6, "ᚠᚢᚦ", "en")])
    assert_rows_equal(
        filter_by_language(input_df, model), input_df.filter("doc_id <= 2").collect()
    )
    assert [
        row.doc_id for row in filter_by_language(input_df, model, ["de"]).collect()
    ] == [2]


def test_rejects_unseen_language_despite_a_few_known_words(spark, model):
    unseen_texts = [
        "Дети гуляли по саду с мамой и собакой. ",
        "孩子们和妈妈带着狗在花园里散步。",
    ]
    rows = [(i, text * 5 + "the garden", None) for i, text in enumerate(unseen_texts)]
    rows += [(i + 10, ENGLISH * 5 + text, None) for i, text in enumerate(unseen_texts)]
    predictions = {
        row.doc_id: row
        for row in identify_languages(make_documents(spark, rows), model).collect()
    }
    assert {row.lang_pred for row in predictions.values()} == {"en"}
    assert [predictions[doc_id].score for doc_id in (0, 1, 10, 11)] == pytest.approx(
        [0, 0, 1, 1], abs=1e-6
    )
    filtered_df = filter_by_language(make_documents(spark, rows), model)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [10, 11]


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fit(spark, [(1, ENGLISH, "b"), (2, ENGLISH, "a")], iterations=1)
    (row,) = identify_languages(
        make_documents(spark, TRAINING_ROWS[:1]), tied_model
    ).collect()
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(make_documents(spark, []), model).collect() == []
    empty_model = fit(spark, [])
    input_df = make_documents(spark, TRAINING_ROWS)
    assert {
        row.lang_pred for row in identify_languages(input_df, empty_model).collect()
    } == {"und"}
    assert filter_by_language(input_df, empty_model).collect() == []


def test_accuracy_on_held_out_sample_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    predictions = predicted_languages(spark, get_sample_tables_path("sf0.01")).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )

"""Tests for exact and fuzzy matching of license notices, including their spans."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm.licenses import COMMON_NOTICES, NOTICES, NoticeFinder, scan_licenses
from shelfrank.llm.queries import license_report
from tests.llm.corpora import make_documents, edge_case_documents, read_sample_rows
from tests.support import assert_rows_equal, get_sample_tables_path

FINDER = NoticeFinder(NOTICES, chars_per_edit=10)


def detect_notices(text):
    _, notices = FINDER.scan(text)
    return [
        (notice["label"], text[notice["start"] : notice["end"]], notice["edits"])
        for notice in notices
    ]


def test_spans_index_into_original_text():
    # Synthetic text with deliberate misspellings.
    text = "Ünder the  GNU Genral\nPublic Licence; CC-BY-NC, or (Apache -- License). MITLicense"
    assert detect_notices(text) == [
        ("gpl", "GNU Genral\nPublic Licence", 2),
        ("cc-by", "CC-BY", 0),
        ("cc-by-nc", "CC-BY-NC", 0),
        ("apache", "Apache -- License", 0),
        ("mit", "MITLicense", 1),
    ]


def test_ignores_partial_words_and_matches_beyond_max_edit_distance():
    assert not detect_notices(
        "submit license, acc by, cc bye, apache lucene, gnu gxnxral pxblic license"
    )


@settings(deadline=None, max_examples=300)
@given(st.sampled_from(sorted(NOTICES)), st.data())
def test_seed_matching_finds_phrases_within_max_edit_distance(phrase, data):
    text = phrase
    for _ in range(len(phrase) // 10):
        pos = data.draw(st.integers(0, len(text) - 1))
        text = (
            text[:pos]
            + data.draw(st.sampled_from(["", "q", "q" + text[pos]]))
            + text[pos + 1 :]
        )
    if "  " not in f" {text} ":
        assert phrase in [
            notice["phrase"] for notice in FINDER.scan(f"before {text} after")[1]
        ]


def test_scans_full_text_of_edge_case_documents(spark):
    rows = edge_case_documents()
    actual = scan_licenses(
        make_documents(spark, [*rows, (1, rows[3][1] + " MIT License")])
    ).collect()
    expected_word_counts = [
        (9_000, 0),
        (9_001, 0),
        (9_002, 0),
        (9_003, 150_000),
        (9_004, 10),
        (9_004, 10),
    ]
    expected_word_counts += [(None, 7), (-9_005, 1), (2**62, 1), (1, 150_002)]
    assert_rows_equal([row[:2] for row in actual], expected_word_counts)
    assert [(row.doc_id, notice.word) for row in actual for notice in row.notices] == [
        (1, 150_000)
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_report_counts_all_exact_matches_in_sample(spark):
    expected = []
    for row in read_sample_rows("documents"):
        lowercase_text = row["text"].encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
        matches = [
            (pos, label)
            for phrase, label in COMMON_NOTICES.items()
            for pos in range(len(words))
            if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        start_bounds = (min(starts, default=None), max(starts, default=None))
        expected.append(
            (row["doc_id"], len(words), len(matches), *start_bounds, labels)
        )
    report = license_report(spark, get_sample_tables_path("sf0.01")).collect()
    assert_rows_equal([row[:6] for row in report], expected)
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (row.score > 0) == bool(row.labels)

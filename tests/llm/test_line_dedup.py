"""Line deduplication keeps only the first of each group of exact or near-duplicate lines."""

from collections import Counter
from itertools import combinations

import pytest

from shelfrank.llm.line_dedup import MAX_SHARD_ENTRIES, LineDedupSettings, dedup_lines
from shelfrank.llm.linking import MAX_CELL_ITEMS
from shelfrank.llm.simhash import edit_distance
from tests.llm.corpora import (
    connected_components,
    make_documents,
    edge_case_documents,
    random_text,
    replace_random_words,
)
from tests.support import session_settings


def deduplicated_texts(spark, rows, settings=LineDedupSettings()):
    return dict(
        dedup_lines(make_documents(spark, rows), settings)
        .select("doc_id", "text")
        .collect()
    )


def test_keeps_first_duplicate_line_and_preserves_edge_case_rows(spark):
    boilerplate = "Größe: all 3 Sizes."
    words = random_text("shuffled", 30).split()
    rows = [
        (2, f"{boilerplate}\n\n---\nown line\nown line\n"),
        (1, f"first\n{boilerplate}\r\n\n---\n{' '.join(words)}"),
        (3, "  GRÖßE all 3 sizes!"),
        (None, f"{boilerplate}\nunnumbered"),
        (4, " ".join(reversed(words))),
    ]
    input_df = make_documents(spark, rows + edge_case_documents())
    result_df = dedup_lines(input_df)
    assert result_df.columns == [*input_df.columns, "n_lines_removed"]
    changed = [(2, "\n---\nown line\n", 2), (3, "", 1), (None, "unnumbered", 1)]
    unchanged = [(*row[:2], 0) for row in (rows[1], rows[4], *edge_case_documents())]
    actual = (
        result_df.filter("removed = 'extra'")
        .select("doc_id", "text", "n_lines_removed")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(changed + unchanged)


@pytest.mark.parametrize("n_edits, share", [(1, 0.99), (3, 0.98), (6, 0.92), (12, 0.5)])
def test_removes_most_near_duplicates_and_keeps_originals(spark, n_edits, share):
    originals = [(doc_id, random_text(doc_id, 60)) for doc_id in range(200)]
    near_duplicates = [
        (doc_id + 200, replace_random_words(text, doc_id, n_edits))
        for doc_id, text in originals
    ]
    deduplicated = deduplicated_texts(spark, originals + near_duplicates)
    assert all(deduplicated[doc_id] == text for doc_id, text in originals)
    assert sum(deduplicated[doc_id] == "" for doc_id in range(200, 400)) > share * 200


@pytest.mark.parametrize("cell_items", [MAX_CELL_ITEMS.default, 10])
def test_matches_brute_force_clustering_with_enough_blocks(spark, cell_items):
    lines = [
        replace_random_words(random_text("crowd", 30), i, i % 9) for i in range(120)
    ]
    for i in range(8):
        lines.append(
            replace_random_words(
                lines[-1] if i else random_text("chain", 30), ("chain", i), 3
            )
        )
    boundary_line = random_text("edge", 20)
    lines += [
        boundary_line,
        replace_random_words(boundary_line, 0, 4),
        replace_random_words(boundary_line, 1, 5),
    ]
    words = [line.split() for line in lines]
    similar_pairs = [
        (left, right)
        for left, right in combinations(range(len(lines)), 2)
        if 5 * edit_distance(words[left], words[right])
        <= max(len(words[left]), len(words[right]))
    ]
    components = connected_components(list(range(len(lines))), similar_pairs)
    expected = {
        i: line if i == min(components[i]) else "" for i, line in enumerate(lines)
    }

    high_recall_settings = LineDedupSettings(
        n_blocks=96, block_bytes=1, max_check_distance=32
    )
    with session_settings(spark, {MAX_CELL_ITEMS: cell_items}):
        assert (
            deduplicated_texts(spark, list(enumerate(lines)), high_recall_settings)
            == expected
        )


def test_result_is_independent_of_sharding_and_broadcast_joins(spark):
    rows = [
        (i, replace_random_words(random_text(i % 100, 40), i, i % 7))
        for i in range(400)
    ]
    expected = deduplicated_texts(spark, rows)
    with session_settings(
        spark, {MAX_SHARD_ENTRIES: 15, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert deduplicated_texts(spark, rows) == expected and "" in expected.values()


def test_long_document_takes_linear_time_with_downstream_filter(spark):
    lines = [f"line{i}" for i in range(40_000)]
    result_df = dedup_lines(make_documents(spark, [(1, "\n".join(lines * 2))])).filter(
        "text LIKE '%9'"
    )
    assert result_df.select("text", "n_lines_removed").collect() == [
        ("\n".join(lines), len(lines))
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicated_texts(spark, []) == {}

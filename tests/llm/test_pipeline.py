"""End-to-end pipeline tests, with each stage reading the previous stage's materialized output."""

import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import corpus_pipeline
from shelfrank.sources.scratch import materialize
from tests.llm.corpora import DOCUMENT_SCHEMA, edge_case_documents, random_text, table
from tests.support import get_sample_tables_path

COLUMNS = f"{DOCUMENT_SCHEMA}, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    story = random_text("story", 200)
    footer = random_text("footer", 12)
    sources = ["web"] * 50 + ["books"] * 10
    rows = [
        (i, f"{random_text(i, 40)}\n{footer}", "en", source)
        for i, source in enumerate(sources)
    ]
    rows += [(100, story, "en", "web"), (101, story, "en", "web")]
    rows += [(102, story.replace(" ", "\n", 150), "en", "web"), *edge_case_documents()]
    rows += [(None, random_text("unnumbered", 40), None, "web")]

    docs_df, outputs = table(spark, COLUMNS, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == table(spark, COLUMNS, []).dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        outputs[name] = docs_df.collect()
    doc_ids = {name: {row.doc_id for row in outputs[name]} for name in outputs}

    assert {row[0] for row in rows} - doc_ids["language_id"] == {
        9_000,
        9_001,
        9_002,
        2**62,
    }
    # The other row with a null id is dropped: it matches no language learned from the corpus.
    assert [row.text for row in outputs["language_id"] if row.doc_id is None] == [
        rows[-1][1]
    ]
    assert doc_ids["language_id"] - doc_ids["line_dedup"] == {101}
    assert [row.doc_id for row in outputs["line_dedup"] if footer in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"])
    assert doc_ids["line_dedup"] - doc_ids["jaccard_join"] == {102}
    assert set(outputs["source_mixing"]) < set(outputs["jaccard_join"])
    packed_counts = Counter(
        piece.doc_id for piece in outputs["packing"] if piece.start == 0
    )
    assert packed_counts == Counter(row.doc_id for row in outputs["source_mixing"])
    assert max(packed_counts.values()) > 1


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    table(spark, COLUMNS, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_queries_run_without_library_installed_on_executors(tmp_path):
    """Only the driver has the library on its path; Python workers start in an empty directory."""
    driver_script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from shelfrank.llm import queries
from shelfrank.session import build_session

spark = build_session({{"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"}})
for query in (queries.packed_pieces, queries.predicted_languages, queries.toxicity_scores):
    assert query(spark, {get_sample_tables_path()!r}).collect()
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", driver_script], cwd=tmp_path, env=environment, check=True
    )

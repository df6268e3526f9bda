"""End-to-end tests that run the jobs through the CLI on landing files, including failure recovery."""

import csv
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfrank.jobs import models, stages
from shelfrank.jobs.export import REPORT_NAMES
from shelfrank.jobs.stages import STAGES, Run, is_up_to_date, run_stages
from shelfrank.plans import evaluating, features, loading, replaying, reporting
from shelfrank.plans.catalog import all_queries, get_query_sql
from shelfrank.schemas import PRODUCTS, SHARD_COLUMNS
from shelfrank.settings import ListSettings, ModelSettings
from tests.brute_force import parse_shard_records
from tests.planted_shop import generate_clustered_reviews
from tests.support import (
    assert_rows_equal,
    command,
    fetch_sql_rows,
    stop,
    read_table_rows,
    write_tables,
)

FAST_SETTINGS = ModelSettings(rank=16, iterations=3)
FAST_CLI_OPTIONS = "--rank", 16, "--iterations", 3


def write_csv(path: Path, header: list[str], rows: list[tuple]) -> None:
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([header, *rows])


def get_unfinished_stages(spark, run: Run) -> list[str]:
    return [name for name in STAGES if not is_up_to_date(spark, run, name)]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory) -> Run:
    """Return a completed run on synthetic clustered reviews, resumed after an interrupted model save."""
    landing, output = (tmp_path_factory.mktemp(name) for name in ("landing", "output"))
    for shard in range(3):
        write_csv(
            landing / f"reviews_{shard}.csv",
            SHARD_COLUMNS,
            generate_clustered_reviews()[shard::3],
        )
    write_csv(
        landing / "product_info.csv",
        PRODUCTS.names,
        [("P0-0", "Balm"), ("P0-0", "Twice")],
    )
    pipeline_run = Run.under(str(landing), str(output), model=FAST_SETTINGS)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(models, "save_dictionaries", stop)
        command(spark, "run", landing, output, *FAST_CLI_OPTIONS)
    assert list(run_stages(spark, pipeline_run)) == [
        "train_model",
        "evaluate_methods",
        "export_reports",
    ]
    return pipeline_run


def test_resumed_run_writes_expected_outputs(spark, run, planted_tables):
    ((n_pairs, n_customers, n_products),) = fetch_sql_rows(
        features.CORPUS_COUNTS_SQL, planted_tables
    )
    n_rows = {
        row.output: row.n_rows for row in stages.count_output_rows(spark, run).collect()
    }
    assert len(n_rows) == 14
    assert n_rows["reviews"] == len(generate_clustered_reviews())
    assert n_rows["train"] + n_rows["test"] == n_rows["interactions"] == n_pairs
    # One product appears only in the test set, and one is duplicated in the catalog.
    assert n_rows["model"] == n_customers + n_products - 1
    assert n_rows["product_summary"] == n_rows["product_features"] == n_products + 1

    (report_path,) = Path(run.path_of("model_results")).glob("part-*.csv")
    header, *baseline_rows, model_row = csv.reader(report_path.read_text().splitlines())
    assert header == ["method", "recall_at_10", "ndcg_at_10"]
    expected = fetch_sql_rows(evaluating.BASELINE_METRICS_SQL, planted_tables)
    assert_rows_equal(
        [(method, *map(float, metrics)) for method, *metrics in baseline_rows], expected
    )
    assert model_row[0] == "ALS" and float(model_row[1]) > 0.7


def test_run_handles_edge_case_files_and_empty_test_set(spark, odd_tables, tmp_path):
    records = [
        record[1:]
        for record in parse_shard_records(read_table_rows(odd_tables, "review_files"))
    ]
    reviews = fetch_sql_rows(
        loading.CLEAN_REVIEWS_SQL, write_tables(tmp_path, raw_reviews=records)
    )
    products = fetch_sql_rows(loading.TYPE_PRODUCTS_SQL, odd_tables)
    staged = write_tables(tmp_path, reviews=reviews, products=products)
    ((n_pairs, *n_ids),) = fetch_sql_rows(features.CORPUS_COUNTS_SQL, staged)

    expected = {
        "reviews": len(reviews),
        "products": len(products),
        "interactions": n_pairs,
    }
    expected |= {"train": n_pairs, "test": 0, "model": sum(n_ids), "model_results": 3}
    for name in ("product_features", "product_skin_stats", *REPORT_NAMES):
        expected[name] = len(fetch_sql_rows(get_query_sql(all_queries()[name]), staged))
    assert_rows_equal(
        reporting.run_all_stages(spark, odd_tables).drop("stage"), expected.items()
    )


def test_run_fails_if_all_shards_are_rejected(spark, tmp_path):
    write_csv(tmp_path / "reviews_0.csv", ["number", *SHARD_COLUMNS], [])
    write_csv(tmp_path / "product_info.csv", PRODUCTS.names, [])
    with pytest.raises(RuntimeError, match="every review shard was refused"):
        command(spark, "run", tmp_path, tmp_path / "output")
    assert not (tmp_path / "output").exists()


def test_rerun_skips_completed_stages(spark, run, capsys):
    command(spark, "run", run.landing, Path(run.stage).parent, *FAST_CLI_OPTIONS)
    assert "all were finished" in capsys.readouterr().out


def test_corrupted_output_is_rebuilt(spark, run):
    (report_path,) = Path(run.path_of("reviews_by_month")).glob("part-*.csv")
    report_path.write_text(report_path.read_text()[:40])
    assert list(run_stages(spark, run)) == ["export_reports"]


def test_changed_settings_invalidate_only_the_affected_stage(spark, run):
    assert get_unfinished_stages(spark, replace(run, lists=ListSettings(length=5))) == [
        "evaluate_methods"
    ]
    with pytest.raises(RuntimeError, match="needs train_model"):
        run_stages(spark, replace(run, min_reviews=3), only="evaluate_methods")


def test_publish_fold_in_and_refresh_commands(spark, run, tmp_path):
    command(spark, "publish", run.stage, run.model_folder, tmp_path, "--length", 3)
    recommendations = pq.read_table(tmp_path / "recommendations.parquet").to_pylist()
    customers = {review[0] for review in generate_clustered_reviews()}
    lengths = {row["author_id"]: len(row["recommendations"]) for row in recommendations}
    assert lengths == dict.fromkeys(customers, 3)

    with pytest.raises(ValueError, match="another folder"):
        command(
            spark,
            "fold-in",
            run.stage,
            run.stage,
            run.model_folder,
            f"{run.model_folder}/",
        )
    fold_in_dir = tmp_path / "folded"
    refresh_dir = tmp_path / "refreshed"
    command(spark, "fold-in", run.stage, run.stage, run.model_folder, fold_in_dir)
    command(
        spark, "refresh", run.stage, run.model_folder, refresh_dir, "--iterations", 2
    )
    for model_dir in (fold_in_dir, refresh_dir):
        ranks = {
            customer: len(vector)
            for customer, vector in read_table_rows(model_dir, "customer_factors")
        }
        assert ranks == dict.fromkeys(
            customers - {"grumpy", "blank"}, FAST_SETTINGS.rank
        )


def test_merged_store_matches_batch_output(spark, run, tmp_path, planted_tables):
    command(spark, "merge", run.stage, tmp_path / "store")
    command(spark, "snapshot", tmp_path / "store", tmp_path)
    assert_rows_equal(
        read_table_rows(tmp_path, "interactions"),
        read_table_rows(run.stage, "interactions"),
    )
    assert_rows_equal(
        read_table_rows(tmp_path, "product_ids"),
        read_table_rows(run.model_folder, "product_ids"),
    )
    months = fetch_sql_rows(reporting.REVIEWS_BY_MONTH_SQL, planted_tables)
    assert_rows_equal(read_table_rows(tmp_path, "reviews_by_month"), months)


@pytest.mark.parametrize(
    ("name", "table", "sql"),
    [
        ("watch-reviews", "interactions", replaying.STREAM_INTERACTIONS_SQL),
        ("watch-leaders", "weekly_leaders", replaying.STREAM_WEEKLY_LEADERS_SQL),
    ],
    ids=["reviews", "leaders"],
)
def test_watch_commands_ingest_inbox_files(
    spark, odd_tables, tmp_path, name, table, sql
):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{odd_tables}/raw_reviews.parquet", tmp_path / "inbox")
    command(spark, name, tmp_path / "inbox", tmp_path / "store")
    command(spark, "snapshot", tmp_path / "store", tmp_path)
    assert_rows_equal(read_table_rows(tmp_path, table), fetch_sql_rows(sql, odd_tables))


def test_query_command_runs_named_query(spark, odd_tables, tmp_path):
    command(
        spark,
        "query",
        "corpus_counts",
        odd_tables,
        "--output",
        tmp_path / "counts.parquet",
    )
    assert_rows_equal(
        read_table_rows(tmp_path, "counts"),
        fetch_sql_rows(features.CORPUS_COUNTS_SQL, odd_tables),
    )

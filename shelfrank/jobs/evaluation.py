"""Evaluation job that compares the saved model with both popularity baselines."""

from pyspark.sql import SparkSession

from shelfrank.concurrency import run_concurrently
from shelfrank.jobs.findings import Reports, write_reports
from shelfrank.jobs.models import load_dictionaries, load_model
from shelfrank.operators.evaluation import compare_methods, metric_names
from shelfrank.operators.factorization import FACTOR_MODEL, model_lists
from shelfrank.operators.popularity import recommend_baselines
from shelfrank.operators.splitting import Holdout
from shelfrank.settings import ListSettings
from shelfrank.sources.scratch import materialize
from shelfrank.sources.tables import read_table

RESULTS_REPORT_NAME = "model_results"


def evaluate_methods(
    spark: SparkSession,
    stage: str,
    model_folder: str,
    report_folder: str,
    lists: ListSettings = ListSettings(),
) -> Reports:
    """Evaluate all three methods on the stored `test` table and overwrite the results report."""
    train, test = (read_table(spark, stage, name) for name in ("train", "test"))
    holdout = Holdout.of_split_history(train, test)
    model = load_model(spark, model_folder)
    id_dictionaries = load_dictionaries(spark, model_folder)
    baseline_recs, model_recs = run_concurrently(
        spark,
        lambda: recommend_baselines(holdout, lists),
        lambda: materialize(model_lists(model, holdout, lists, id_dictionaries)),
    )
    results = compare_methods(
        holdout.test, baseline_recs.plus(FACTOR_MODEL, model_recs), lists.length
    )
    report = results.select("method", *metric_names(lists.length))
    return write_reports({RESULTS_REPORT_NAME: report}, report_folder)

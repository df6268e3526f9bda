"""Input helpers shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.concurrency import run_concurrently
from shelfrank.jobs.features import write_interactions
from shelfrank.jobs.training import train_model
from shelfrank.operators.interactions import build_interactions
from shelfrank.operators.splitting import Holdout, materialize_history
from shelfrank.sources.csv_files import CATALOG_NAME, overwrite_csv
from shelfrank.sources.landing import unpack_files
from shelfrank.sources.scratch import scratch_folder
from shelfrank.sources.tables import read_table


def restore_landing(spark: SparkSession, tables: str) -> str:
    """Restore the archived `review_files` and catalog CSV to a scratch directory and return it."""
    landing_dir = scratch_folder(spark)
    run_concurrently(
        spark,
        lambda: unpack_files(read_table(spark, tables, "review_files"), landing_dir),
        lambda: overwrite_csv(
            read_table(spark, tables, "raw_products"), landing_dir, CATALOG_NAME
        ),
    )
    return landing_dir


def read_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """Build interactions from the stored reviews, dropping `skin_tone`, which no statistic uses."""
    return build_interactions(read_table(spark, tables, "reviews").drop("skin_tone"))


def read_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build interactions from the stored reviews, ranked by recency within each customer."""
    return materialize_history(read_table(spark, tables, "reviews"))


def read_holdout(spark: SparkSession, tables: str) -> Holdout:
    """Split the stored reviews, holding out each eligible customer's latest interaction."""
    return Holdout.of_history(read_history(spark, tables))


def run_training(spark: SparkSession, tables: str) -> tuple[str, str]:
    """Stage the interactions, run the training job, and return the staging and model paths."""
    staging_dir = scratch_folder(spark)
    model_dir = scratch_folder(spark)
    write_interactions(read_table(spark, tables, "reviews"), staging_dir)
    train_model(spark, staging_dir, model_dir)
    return staging_dir, model_dir

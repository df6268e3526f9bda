"""Feature job: build interactions, product features and skin type stats from staged reviews."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.concurrency import run_concurrently
from shelfrank.jobs.findings import Reports, write_stage_reports
from shelfrank.operators import reports, statistics
from shelfrank.operators.interactions import build_interactions
from shelfrank.partitioning import task_count_for_rows
from shelfrank.schemas import SKIN_TYPE
from shelfrank.settings import MAX_BUCKET_ROWS
from shelfrank.sources.tables import read_table, write_bucketed_table, replace_table


def build_features(spark: SparkSession, source: str, stage: str) -> Reports:
    """Run `write_features`, then report on data volume, customer activity and skin types."""
    write_features(spark, source, stage)
    interactions = read_table(spark, stage, "interactions")
    ranked_stats = read_table(spark, stage, "product_skin_stats")
    products = read_table(spark, source, "products")
    stage_reports = {
        "corpus_counts": statistics.corpus_counts(interactions),
        "customers_per_activity": reports.activity_counts(interactions),
        "interactions_per_skin_type": reports.value_counts(interactions, SKIN_TYPE),
        "skin_type_leaders": reports.skin_type_leaders(ranked_stats, products),
    }
    return write_stage_reports(stage_reports, stage)


def write_features(spark: SparkSession, source: str, stage: str) -> None:
    """Overwrite the staging tables `interactions`, `product_features` and `product_skin_stats`.

    `source` contains the `reviews` and `products` tables and may be the same folder as `stage`.
    """
    reviews, products = (
        read_table(spark, source, name) for name in ("reviews", "products")
    )
    interactions = write_interactions(reviews, stage)

    def write_product_features() -> None:
        features = statistics.product_features(interactions, products)
        replace_table(features, stage, "product_features")

    def write_skin_type_stats() -> None:
        ranked_stats = statistics.rank_within_skin_type(
            statistics.skin_type_stats(interactions)
        )
        replace_table(ranked_stats, stage, "product_skin_stats")

    run_concurrently(spark, write_product_features, write_skin_type_stats)


def write_interactions(reviews: DataFrame, stage: str) -> DataFrame:
    """Rebuild the `interactions` staging table from the stored `reviews`.

    Large tables are bucketed to preserve their partitioning by customer, which saves a shuffle
    during training.
    """
    spark = reviews.sparkSession
    n_rows = reviews.count()
    if n_rows <= MAX_BUCKET_ROWS.of(spark):
        return replace_table(build_interactions(reviews), stage, "interactions")
    n_tasks = task_count_for_rows(spark, n_rows)
    return write_bucketed_table(
        build_interactions(reviews, n_tasks), stage, "interactions", n_tasks
    )

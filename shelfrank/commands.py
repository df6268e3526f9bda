"""CLI subcommands. Each command's docstring is used as its help text."""

from argparse import Namespace
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs import deliveries, ingest, publishing, standard_model, training
from shelfrank.jobs.followers import DERIVED_TABLE_UPDATERS
from shelfrank.jobs.models import load_model, load_settings
from shelfrank.jobs.stages import Run, run_stages
from shelfrank.operators.cleaning import clean_reviews
from shelfrank.operators.reports import value_counts
from shelfrank.plans.catalog import all_queries
from shelfrank.schemas import RAW_REVIEWS
from shelfrank.settings import ListSettings, ModelSettings
from shelfrank.sources.folders import arrow_uri
from shelfrank.sources.store import Store
from shelfrank.sources.tables import read_table
from shelfrank.streaming.feeds import read_parquet_stream
from shelfrank.streaming.ingest import load_shards
from shelfrank.streaming.interactions import follow_reviews
from shelfrank.streaming.model_updates import follow_model
from shelfrank.streaming.recommendations import follow_lists
from shelfrank.streaming.weekly import follow_weekly_leaders


def run(spark: SparkSession, given: Namespace) -> None:
    """Run the five stages from raw files to model and reports, skipping completed ones."""
    pipeline_run = Run.under(
        given.landing,
        given.output,
        header=None if given.by_name else given.header.split(","),
        min_reviews=given.min_reviews,
        model=_build_settings(ModelSettings, given),
        lists=_build_settings(ListSettings, given),
    )
    reports_by_stage = run_stages(spark, pipeline_run, given.only)
    for stage, reports in reports_by_stage.items():
        for name, report_df in reports.items():
            _show(f"{stage}: {name}", report_df)
    print(f"stages run: {', '.join(reports_by_stage) or 'none, all were finished'}")


def load_reviews(spark: SparkSession, given: Namespace) -> None:
    """Load only the review shards, resolving columns by name."""
    for name, report_df in ingest.ingest_shards_by_name(
        spark, given.landing, given.stage
    ).items():
        _show(name, report_df)


def publish(spark: SparkSession, given: Namespace) -> None:
    """Store a list of recommendations for every customer."""
    interactions = read_table(spark, given.stage, "interactions")
    model = load_model(spark, given.model)
    list_settings = _build_settings(ListSettings, given)
    publishing.publish_recommendations(interactions, model, given.output, list_settings)


def fold_in(spark: SparkSession, given: Namespace) -> None:
    """Compute factors for a delivery's customers, holding the product factors fixed."""
    _validate_output_path(spark, given)
    training.fold_in_customers(
        read_table(spark, given.stage, "reviews"),
        read_table(spark, given.delivery, "reviews"),
        load_model(spark, given.model).products,
        given.output,
        load_settings(spark, given.model),
    )


def refresh(spark: SparkSession, given: Namespace) -> None:
    """Retrain on all reviews, warm-starting from the model's product factors."""
    reviews = read_table(spark, given.stage, "reviews")
    model = load_model(spark, given.model)
    settings = replace(load_settings(spark, given.model), iterations=given.iterations)
    _show(
        "losses",
        training.refresh_model(reviews, model.products, given.output, settings),
    )


def cold_start(spark: SparkSession, given: Namespace) -> None:
    """Write factors for every catalog product, predicting those missing from the model."""
    _validate_output_path(spark, given)
    catalog = read_table(spark, given.stage, "products")
    model = load_model(spark, given.model)
    rank = load_settings(spark, given.model).rank
    publishing.publish_catalog_vectors(catalog, model.products, rank, given.output)


def export_model(spark: SparkSession, given: Namespace) -> None:
    """Save the model in MLlib's format, with its id dictionaries."""
    _validate_output_path(spark, given)
    reviews = read_table(spark, given.stage, "reviews")
    model = load_model(spark, given.model)
    rank = load_settings(spark, given.model).rank
    standard_model.export_standard_model(model, rank, reviews, given.output)


def merge(spark: SparkSession, given: Namespace) -> None:
    """Merge a delivery into a store's interactions, statistics, catalog and id dictionaries."""
    store = Store(spark, given.store)
    reviews, catalog = (
        read_table(spark, given.delivery, name) for name in ("reviews", "products")
    )
    interaction_changes = deliveries.merge_reviews(
        store, reviews, DERIVED_TABLE_UPDATERS
    )
    product_changes = deliveries.upsert_catalog(store, catalog)
    deliveries.extend_dictionaries(store, reviews)
    _show(
        "interactions of the delivery's customers",
        value_counts(interaction_changes, "outcome"),
    )
    _show("products of the delivery", value_counts(product_changes, "outcome"))


def snapshot(spark: SparkSession, given: Namespace) -> None:
    """Export a store's current tables as plain Parquet for downstream jobs and tools."""
    publishing.publish_tables(Store(spark, given.store), given.output)


def watch_shards(spark: SparkSession, given: Namespace) -> None:
    """Ingest each review shard once, as it arrives."""
    store = Store(spark, given.store)
    header = given.header.split(",")
    load_shards(given.landing, store, header, given.every).awaitTermination()


def watch_reviews(spark: SparkSession, given: Namespace) -> None:
    """Stream updates to interactions, product stats, the monthly report and skin type rankings."""
    follow_reviews(
        *_open_stream_and_store(spark, given), DERIVED_TABLE_UPDATERS, given.every
    ).awaitTermination()


def watch_leaders(spark: SparkSession, given: Namespace) -> None:
    """Maintain the weekly top products by customer count."""
    follow_weekly_leaders(
        *_open_stream_and_store(spark, given), every=given.every
    ).awaitTermination()


def watch_lists(spark: SparkSession, given: Namespace) -> None:
    """Refresh recommendations for customers with new reviews."""
    reviews, store = _open_stream_and_store(spark, given)
    model = load_model(spark, given.model)
    historical_reviews = read_table(spark, given.stage, "reviews")
    list_settings = _build_settings(ListSettings, given)
    follow_lists(
        reviews, store, model, historical_reviews, list_settings, given.every
    ).awaitTermination()


def watch_model(spark: SparkSession, given: Namespace) -> None:
    """Train a model incrementally on new reviews, writing one version per micro-batch."""
    reviews, store = _open_stream_and_store(spark, given)
    model = load_model(spark, given.model)
    historical_reviews = read_table(spark, given.stage, "reviews")
    settings = load_settings(spark, given.model)
    follow_model(
        reviews, store, model, historical_reviews, settings, given.every
    ).awaitTermination()


def query(spark: SparkSession, given: Namespace) -> None:
    """Run a predefined query."""
    result = all_queries()[given.name](spark, given.tables)
    if given.output:
        result.write.parquet(given.output)
    else:
        _show(given.name, result)


def _validate_output_path(spark: SparkSession, given: Namespace) -> None:
    if arrow_uri(spark, given.output) == arrow_uri(spark, given.model):
        raise ValueError(
            "the output would replace a part of the model; choose another folder"
        )


def _build_settings(settings: type, given: Namespace):
    return settings(
        **{field.name: getattr(given, field.name) for field in fields(settings)}
    )


def _open_stream_and_store(
    spark: SparkSession, given: Namespace
) -> tuple[DataFrame, Store]:
    return clean_reviews(read_parquet_stream(spark, given.inbox, RAW_REVIEWS)), Store(
        spark, given.store
    )


def _show(title: str, df: DataFrame) -> None:
    print(title)
    df.show(truncate=40)

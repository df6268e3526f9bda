"""Publish customer recommendations, product vectors and store snapshots."""

from pyspark.sql import DataFrame

from shelfrank.operators.cold_start import fill_missing_vectors, predict_vectors
from shelfrank.operators.factorization import FactorModel
from shelfrank.operators.serving import recommend_with_fallback
from shelfrank.settings import ListSettings
from shelfrank.sources.scratch import materialize
from shelfrank.sources.store import Store
from shelfrank.sources.tables import replace_table, table_path


def publish_recommendations(
    interactions: DataFrame,
    model: FactorModel,
    folder: str,
    lists: ListSettings = ListSettings(),
) -> DataFrame:
    """Overwrite the `recommendations` table and return a DataFrame that reads it."""
    return replace_table(
        recommend_with_fallback(interactions, model, lists), folder, "recommendations"
    )


def publish_catalog_vectors(
    catalog: DataFrame, vectors: DataFrame, rank: int, folder: str
) -> DataFrame:
    """Overwrite `product_factors` with vectors for the full catalog and return all predictions."""
    predictions = materialize(predict_vectors(catalog, vectors, rank))
    replace_table(fill_missing_vectors(vectors, predictions), folder, "product_factors")
    return predictions


def publish_tables(store: Store, folder: str) -> None:
    """Export all tables at a single store version to a new folder as plain Parquet."""
    for table in store.tables:
        store.read(table).write.parquet(table_path(folder, table.name))

"""Model persistence: customer and product factor tables, id dictionaries and training settings."""

import json
from dataclasses import asdict
from functools import partial

from pyspark.sql import SparkSession

from shelfrank.concurrency import run_concurrently
from shelfrank.operators.factorization import FactorModel, to_single_precision
from shelfrank.operators.indexing import IdDictionaries
from shelfrank.schemas import CUSTOMER, PRODUCT
from shelfrank.settings import ModelSettings
from shelfrank.sources.folders import exists, read_text, write_text
from shelfrank.sources.tables import read_table, replace_table

SETTINGS_FILE = "settings.json"
# Records whether the last save completed. Externally produced factors have no state file.
STATE_FILE = "state.txt"
SAVING = "saving"
SAVED = "saved"


def save_model(
    model: FactorModel,
    settings: ModelSettings,
    folder: str,
    ids: IdDictionaries | None = None,
) -> None:
    """Overwrite both factor tables (in single precision), the settings and any id dictionaries.

    The folder is marked as in progress until all writes finish, so `load_model` rejects a
    partial save.
    """
    spark = model.products.sparkSession
    tables = {
        "customer_factors": to_single_precision(model.customers, CUSTOMER),
        "product_factors": to_single_precision(model.products, PRODUCT),
    }
    write_tasks = [
        partial(replace_table, df, folder, name) for name, df in tables.items()
    ]
    if ids is not None:
        write_tasks.append(partial(save_dictionaries, ids, folder))
    write_text(spark, f"{folder}/{STATE_FILE}", SAVING)
    run_concurrently(spark, *write_tasks)
    write_text(spark, f"{folder}/{SETTINGS_FILE}", json.dumps(asdict(settings)))
    write_text(spark, f"{folder}/{STATE_FILE}", SAVED)


def load_model(spark: SparkSession, folder: str) -> FactorModel:
    """Lazily load the saved factors. They are keyed by id, so scoring needs no dictionary."""
    state_path = f"{folder}/{STATE_FILE}"
    if exists(spark, state_path) and read_text(spark, state_path) != SAVED:
        raise RuntimeError(
            f"the model in {folder} is only half saved; run its job again"
        )
    return FactorModel(
        read_table(spark, folder, "customer_factors"),
        read_table(spark, folder, "product_factors"),
    )


def load_settings(spark: SparkSession, folder: str) -> ModelSettings:
    """Load a model's settings, falling back to the defaults if none were saved."""
    path = f"{folder}/{SETTINGS_FILE}"
    saved_settings = json.loads(read_text(spark, path)) if exists(spark, path) else {}
    return ModelSettings(**saved_settings)


def save_dictionaries(ids: IdDictionaries, folder: str) -> None:
    """Save the id dictionaries with the model, since `train` and `test` use their indices."""
    replace_table(ids.customers, folder, "customer_ids")
    replace_table(ids.products, folder, "product_ids")


def load_dictionaries(spark: SparkSession, folder: str) -> IdDictionaries:
    """Lazily load the id dictionaries saved with a model."""
    return IdDictionaries(
        read_table(spark, folder, "customer_ids"),
        read_table(spark, folder, "product_ids"),
    )

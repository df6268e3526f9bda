"""Export a model in MLlib format for Spark applications that do not use this library.

Consumers load it with `ALSModel.load(FOLDER/als)` and map ids to `user_idx` and `item_idx` using
the `customer_ids` and `product_ids` Parquet tables saved alongside it.
"""

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.concurrency import run_concurrently
from shelfrank.jobs.models import save_dictionaries
from shelfrank.operators.factorization import FactorModel
from shelfrank.operators.indexing import (
    INDEX_COLUMNS,
    IdDictionaries,
    index_by_count,
    count_interactions_by,
)
from shelfrank.operators.interactions import get_reviewed_pairs
from shelfrank.schemas import CUSTOMER, PRODUCT
from shelfrank.sources.scratch import materialize


def als_path(folder: str) -> str:
    """Return the path of the ALS model within an export folder."""
    return f"{folder}/als"


def export_standard_model(
    model: FactorModel, rank: int, reviews: DataFrame, folder: str
) -> None:
    """Overwrite the MLlib export, indexing ids that have a vector by descending review count."""
    spark = reviews.sparkSession
    pairs = materialize(get_reviewed_pairs(reviews))

    def build_id_dictionary(vectors: DataFrame, key: str) -> DataFrame:
        counts = vectors.select(key).join(
            count_interactions_by(pairs, key), key, "left"
        )
        return index_by_count(counts.fillna(0), key)

    def to_als_factors(vectors: DataFrame, ids: DataFrame, key: str) -> DataFrame:
        return vectors.join(ids, key).select(
            F.col(INDEX_COLUMNS[key]).alias("id"), "features"
        )

    customer_ids, product_ids = run_concurrently(
        spark,
        lambda: build_id_dictionary(model.customers, CUSTOMER),
        lambda: build_id_dictionary(model.products, PRODUCT),
    )
    user_factors = to_als_factors(model.customers, customer_ids, CUSTOMER)
    item_factors = to_als_factors(model.products, product_ids, PRODUCT)
    # PySpark cannot build an ALSModel from existing factors, so call the JVM constructor.
    constructor = spark._jvm.org.apache.spark.ml.recommendation.ALSModel
    java_model = constructor("als", rank, user_factors._jdf, item_factors._jdf)
    als_model = (
        ALSModel(java_model)
        .setUserCol(INDEX_COLUMNS[CUSTOMER])
        .setItemCol(INDEX_COLUMNS[PRODUCT])
    )
    als_model.setColdStartStrategy("drop").write().overwrite().save(als_path(folder))
    save_dictionaries(IdDictionaries(customer_ids, product_ids), folder)

"""Queries that split and index interactions, and train and update the ALS model."""

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.jobs import publishing, standard_model, training
from shelfrank.jobs.models import load_dictionaries, load_model, load_settings
from shelfrank.operators import experiments, splitting
from shelfrank.operators.cleaning import clean_reviews
from shelfrank.operators.indexing import IdDictionaries, union_sides
from shelfrank.operators.interactions import RATING_COLUMNS, get_reviewed_pairs
from shelfrank.partitioning import repartition_by_key
from shelfrank.plans.inputs import read_history, read_holdout, run_training
from shelfrank.plans.sql_parts import build_statement
from shelfrank.schemas import CUSTOMER, PAIR, PRODUCT
from shelfrank.sources.scratch import materialize, scratch_folder
from shelfrank.sources.tables import read_table


def leave_last_out(spark: SparkSession, tables: str) -> DataFrame:
    """Label each eligible customer's latest interaction as 'test' and all others as 'train'."""
    history = splitting.build_history(
        read_table(spark, tables, "reviews").drop("skin_tone")
    )
    return history.select(
        *RATING_COLUMNS, "user_review_count", "recency", splitting.split_label()
    )


LEAVE_LAST_OUT_SQL = build_statement("""
SELECT author_id, product_id, rating, review_date, user_review_count, recency, split
FROM history""")


def time_split(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each customer-product pair to a split, with the 90th percentile date as the cutoff."""
    reviews = read_table(spark, tables, "reviews")
    return splitting.split_by_date(reviews, splitting.cutoff_date(reviews))


TIME_SPLIT_SQL = """
WITH dated AS (
    SELECT author_id, product_id, rating, review_date,
           (SELECT min(review_date) FROM (
                SELECT review_date FROM reviews
                QUALIFY 10 * count(*) OVER (ORDER BY review_date) >= 9 * count(*) OVER ())
           ) AS cutoff_date
    FROM reviews),
early AS (
    SELECT * FROM dated WHERE review_date <= cutoff_date
    QUALIFY 1 = row_number() OVER (
        PARTITION BY author_id, product_id ORDER BY review_date DESC, rating DESC)),
late AS (
    SELECT * FROM dated ANTI JOIN early USING (author_id, product_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY author_id, product_id ORDER BY review_date, rating DESC))
SELECT * EXCLUDE (cutoff_date), 'train' AS split, cutoff_date FROM early
UNION ALL
SELECT * EXCLUDE (cutoff_date),
       CASE WHEN author_id IN (SELECT author_id FROM early) THEN 'test' ELSE 'cold' END, cutoff_date
FROM late"""


def id_dictionaries(spark: SparkSession, tables: str) -> DataFrame:
    """Assign a dense index to each customer and product in descending order of frequency."""
    ids = IdDictionaries.fit(
        materialize(get_reviewed_pairs(read_table(spark, tables, "reviews")))
    )
    return union_sides(ids.customers, ids.products)


ID_DICTIONARIES_SQL = build_statement("SELECT * FROM ids")


def encode_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Return the indexed rating matrix used to train and test the model."""
    history = read_history(spark, tables)
    encoded = IdDictionaries.fit(history).encode(history)
    return encoded.select(
        *PAIR, "user_idx", "item_idx", "rating", splitting.split_label()
    )


ENCODE_IDS_SQL = build_statement("""
SELECT author_id, product_id, c.idx AS user_idx, p.idx AS item_idx, rating, split
FROM history JOIN ids c ON c.side = 'customer' AND c.id = author_id
JOIN ids p ON p.side = 'product' AND p.id = product_id""")


def train_model(spark: SparkSession, tables: str) -> DataFrame:
    """Run the training job and return the reloaded factors with indices and training row counts."""
    staging_dir, model_dir = run_training(spark, tables)
    model = load_model(spark, model_dir)
    ids = load_dictionaries(spark, model_dir)
    train = read_table(spark, staging_dir, "train")

    def add_index_and_count(
        factors: DataFrame, dictionary: DataFrame, key: str
    ) -> DataFrame:
        counts = train.groupBy(key).agg(F.count("*").alias("n_train"))
        return (
            repartition_by_key(factors, key, factors.count())
            .join(dictionary, key)
            .join(counts, key)
        )

    customers = add_index_and_count(model.customers, ids.customers, CUSTOMER)
    products = add_index_and_count(model.products, ids.products, PRODUCT)
    return union_sides(customers, products).select(
        "side", "id", "idx", "n_train", "features"
    )


def fold_in_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Fold in customers with new reviews without retraining, returning one row per factor."""
    factors = training.fold_in_customers(
        read_table(spark, tables, "reviews"),
        clean_reviews(read_table(spark, tables, "raw_reviews")),
        read_table(spark, tables, "product_factors"),
        scratch_folder(spark),
    )
    return factors.select(
        CUSTOMER, F.posexplode("features").alias("factor_no", "value")
    )


def refresh_stored_model(spark: SparkSession, tables: str) -> DataFrame:
    """Warm-start training on all reviews from saved product factors; return per-iteration loss."""
    reviews, factors = (
        read_table(spark, tables, name) for name in ("reviews", "product_factors")
    )
    return training.refresh_model(reviews, factors, scratch_folder(spark))


def export_standard_model(spark: SparkSession, tables: str) -> DataFrame:
    """Export the saved model in MLlib format, reload it and return its factors with their IDs."""
    export_dir = scratch_folder(spark)
    rank = load_settings(spark, tables).rank
    reviews = read_table(spark, tables, "reviews")
    standard_model.export_standard_model(
        load_model(spark, tables), rank, reviews, export_dir
    )
    model = ALSModel.load(standard_model.als_path(export_dir))
    ids = load_dictionaries(spark, export_dir)
    return union_sides(
        model.userFactors.toDF("user_idx", "features").join(ids.customers, "user_idx"),
        model.itemFactors.toDF("item_idx", "features").join(ids.products, "item_idx"),
    ).select("side", "id", "idx", "features")


EXPORT_STANDARD_MODEL_SQL = build_statement("""
SELECT side, id,
       (row_number() OVER (PARTITION BY side ORDER BY ifnull(n_interactions, 0) DESC, id) - 1)::INT
           AS idx,
       features
FROM (SELECT 'customer' AS side, author_id AS id, features FROM customer_factors
      UNION ALL SELECT 'product', product_id, features FROM product_factors)
LEFT JOIN ids USING (side, id)""")


def cold_start_products(spark: SparkSession, tables: str) -> DataFrame:
    """Predict a factor vector for each catalog product using only its brand and categories."""
    catalog, factors = (
        read_table(spark, tables, name) for name in ("products", "product_factors")
    )
    rank = load_settings(spark, tables).rank
    return publishing.publish_catalog_vectors(
        catalog, factors, rank, scratch_folder(spark)
    )


def tune_als(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate four ALS configurations on a validation set to avoid test set leakage."""
    return experiments.tune_hyperparameters(read_history(spark, tables))


def low_star_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Compare treating low ratings as weak positive, missing or negative feedback."""
    return experiments.compare_low_rating_strategies(read_holdout(spark, tables))

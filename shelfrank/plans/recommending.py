"""Recommendation queries based on popularity, co-occurrence, or a newly trained or saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.jobs import publishing
from shelfrank.jobs.models import load_model
from shelfrank.operators import cooccurrence, popularity, retrieval, scoring
from shelfrank.operators.cleaning import clean_reviews
from shelfrank.operators.explanations import recommend_with_explanations
from shelfrank.operators.factorization import fit_and_recommend
from shelfrank.operators.interactions import (
    RATING_COLUMNS,
    get_latest_ratings,
    get_reviewed_pairs,
)
from shelfrank.operators.lists import explode_lists
from shelfrank.operators.reranking import rerank
from shelfrank.operators.splitting import Holdout, build_history, materialize_history
from shelfrank.plans.inputs import read_history, read_holdout, read_interactions
from shelfrank.plans.sql_parts import neighbours_cte, build_statement
from shelfrank.schemas import CUSTOMER, PAIR, SKIN_TYPE, TEXT
from shelfrank.settings import MIN_REVIEWS, POOL_SIZE, ListSettings
from shelfrank.sources.scratch import materialize, scratch_folder
from shelfrank.sources.tables import read_table


def _read_lazy_holdout(spark: SparkSession, tables: str) -> Holdout:
    reviews = read_table(spark, tables, "reviews")
    return Holdout.of_history(build_history(reviews.drop("skin_tone")))


def seen_products(spark: SparkSession, tables: str) -> DataFrame:
    """Return each test customer's training products, which all recommenders must exclude."""
    return _read_lazy_holdout(spark, tables).seen.select(PAIR)


SEEN_PRODUCTS_SQL = build_statement(
    "SELECT author_id, product_id FROM train SEMI JOIN test USING (author_id)"
)


def product_popularity(spark: SparkSession, tables: str) -> DataFrame:
    """Count training rows for every product, by skin type and overall (null skin type)."""
    return popularity.compute_popularity(_read_lazy_holdout(spark, tables).train)


PRODUCT_POPULARITY_SQL = build_statement("""
SELECT user_skin_type, product_id, count(*) AS score
FROM train WHERE user_skin_type IS NOT NULL GROUP BY 1, 2
UNION ALL SELECT NULL, product_id, count(*) FROM train GROUP BY 2""")


def popular_products(spark: SparkSession, tables: str) -> DataFrame:
    """Return the overall baseline's candidate pool: the top 100 products by training row count."""
    pools = popularity.build_training_pools(_read_lazy_holdout(spark, tables))
    return pools.filter(F.isnull(SKIN_TYPE)).drop(SKIN_TYPE)


POPULAR_PRODUCTS_SQL = build_statement(
    "SELECT rank, product_id, score FROM pools WHERE user_skin_type IS NULL"
)


def popular_products_by_skin_type(spark: SparkSession, tables: str) -> DataFrame:
    """Return each skin type's candidate pool: its top 100 products by training row count."""
    return popularity.build_training_pools(_read_lazy_holdout(spark, tables)).dropna(
        subset=SKIN_TYPE
    )


POPULAR_PRODUCTS_BY_SKIN_TYPE_SQL = build_statement(
    "SELECT * FROM pools WHERE user_skin_type IS NOT NULL"
)


def recommend_popular(spark: SparkSession, tables: str) -> DataFrame:
    """Recommend the 10 most reviewed unseen products to each test customer."""
    # A null skin type avoids reading the column or taking its mode; only the overall pool is built.
    reviews = read_table(spark, tables, "reviews").select(RATING_COLUMNS)
    history = materialize_history(
        reviews.withColumn("skin_type", F.lit(None).cast(TEXT))
    )
    baselines = popularity.recommend_baselines(Holdout.of_history(history))
    return explode_lists(baselines.only(popularity.OVERALL).drop(SKIN_TYPE))


RECOMMEND_POPULAR_SQL = build_statement("""
SELECT author_id, rank, product_id, score FROM baseline_lists
WHERE method = 'Most popular overall'""")


def recommend_by_skin_type(spark: SparkSession, tables: str) -> DataFrame:
    """Recommend the 10 most reviewed unseen products for each test customer's skin type."""
    baselines = popularity.recommend_baselines(read_holdout(spark, tables))
    return explode_lists(baselines.only(popularity.BY_SKIN_TYPE))


RECOMMEND_BY_SKIN_TYPE_SQL = build_statement(
    "SELECT * EXCLUDE (method) FROM baseline_lists WHERE method = 'Most popular for skin type'"
)


def recommend_co_reviewed(spark: SparkSession, tables: str) -> DataFrame:
    """Recommend 10 products per test customer by co-review similarity to their seen products."""
    holdout = read_holdout(spark, tables)
    neighbours = materialize(cooccurrence.find_product_neighbours(holdout.train))
    return explode_lists(
        cooccurrence.recommend_from_neighbours(holdout.seen, neighbours)
    )


RECOMMEND_CO_REVIEWED_SQL = build_statement(
    """
SELECT author_id,
       row_number() OVER (PARTITION BY author_id ORDER BY score DESC, product_id)::INT AS rank,
       product_id, score
FROM (SELECT author_id, neighbour_id AS product_id, round(sum(similarity), 6) AS score
      FROM train JOIN neighbours USING (product_id) WHERE user_review_count >= 5 GROUP BY 1, 2)
ANTI JOIN train USING (author_id, product_id)
QUALIFY rank <= 10""",
    neighbours_cte("train"),
)


def recommend_als(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the ALS model and return each test customer's top 10 unseen products."""
    return explode_lists(fit_and_recommend(read_holdout(spark, tables)))


def rerank_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each test customer's top 10 by a learned blend of model score and popularity."""
    return explode_lists(rerank(read_history(spark, tables)))


def model_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Return the saved model's top 100 candidates per test customer, including seen products."""
    model = load_model(spark, tables)
    counts = (
        get_reviewed_pairs(read_table(spark, tables, "reviews"))
        .groupBy(CUSTOMER)
        .count()
    )
    test_customers = counts.filter(F.col("count") >= MIN_REVIEWS)
    test_factors = model.customers.join(test_customers, CUSTOMER, "left_semi")
    settings = ListSettings(POOL_SIZE, POOL_SIZE)
    return explode_lists(
        scoring.recommend_top_products(test_factors, model.products, settings)
    )


MODEL_CANDIDATES_SQL = build_statement(
    "SELECT * FROM model_pools SEMI JOIN test USING (author_id)"
)


def approx_model_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each customer's approximate top 10 products, scoring only likely candidates."""
    model = load_model(spark, tables)
    return explode_lists(retrieval.approx_top_products(model.customers, model.products))


def publish_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Run the publishing job and return one row per published recommendation."""
    published = publishing.publish_recommendations(
        read_interactions(spark, tables),
        load_model(spark, tables),
        scratch_folder(spark),
    )
    return explode_lists(published)


PUBLISH_RECOMMENDATIONS_SQL = build_statement(
    """
SELECT author_id,
       row_number() OVER (PARTITION BY author_id ORDER BY score DESC, product_id)::INT AS rank,
       product_id, score, source
FROM offers ANTI JOIN interactions USING (author_id, product_id)
QUALIFY rank <= 10""",
    """
favourites AS (
    SELECT * FROM (
        SELECT user_skin_type AS pool, product_id, n_reviews AS score, 'skin_type' AS source
        FROM skin_stats
        UNION ALL SELECT NULL, product_id, count(*), 'overall' FROM interactions GROUP BY 2)
    QUALIFY row_number() OVER (PARTITION BY pool ORDER BY score DESC, product_id) <= 100),
offers AS (
    SELECT author_id, product_id, score, 'model' AS source
    FROM model_pools SEMI JOIN profiles USING (author_id)
    UNION ALL SELECT author_id, product_id, score, source
    FROM profiles ANTI JOIN customer_factors USING (author_id)
    JOIN favourites ON pool IS NOT DISTINCT FROM user_skin_type)""",
)


def explain_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 10 unseen products per customer, each with its top contributing review."""
    ratings = materialize(get_latest_ratings(read_table(spark, tables, "reviews")))
    return recommend_with_explanations(
        ratings, read_table(spark, tables, "product_factors")
    )


def score_delivered_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Score and rank newly reviewed customer-product pairs with the saved model."""
    model = load_model(spark, tables)
    new_reviews = clean_reviews(read_table(spark, tables, "raw_reviews"))
    return scoring.score_pairs(new_reviews, model.customers, model.products)


SCORE_DELIVERED_PAIRS_SQL = build_statement("""
SELECT own.author_id, own.product_id, own.score,
       count(*) FILTER (other.score > own.score) AS n_better
FROM (SELECT * FROM scores SEMI JOIN clean USING (author_id, product_id)) own
JOIN scores other ON other.author_id = own.author_id
GROUP BY 1, 2, 3""")


def product_audiences(spark: SparkSession, tables: str) -> DataFrame:
    """Return each product's 10 highest-scoring customers who have not reviewed it."""
    model = load_model(spark, tables)
    reviews = read_table(spark, tables, "reviews")
    return scoring.find_top_customers(model.customers, model.products, reviews)


PRODUCT_AUDIENCES_SQL = build_statement("""
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY score DESC, author_id)::INT AS rank,
       author_id, score
FROM scores ANTI JOIN reviews USING (author_id, product_id)
QUALIFY rank <= 10""")

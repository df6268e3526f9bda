"""Related-product queries based on customer overlap or latent factor similarity."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import cooccurrence, families, retrieval
from shelfrank.operators.interactions import get_latest_ratings, get_reviewed_pairs
from shelfrank.plans.inputs import read_interactions
from shelfrank.plans.sql_parts import dot, neighbours_cte, build_statement
from shelfrank.sources.scratch import materialize
from shelfrank.sources.tables import read_table

FAMILIES = """
sized AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM interactions),
links AS (
    SELECT a.product_id AS one, b.product_id AS other
    FROM sized a JOIN sized b USING (author_id, review_date, rating)
    GROUP BY 1, 2, a.n, b.n HAVING count(*) >= 3 AND 2 * count(*) >= least(a.n, b.n)),
reach(product_id, reached) AS (
    SELECT DISTINCT product_id, product_id FROM interactions
    UNION SELECT product_id, other FROM reach JOIN links ON one = reached),
families AS (SELECT product_id, min(reached) AS family_id FROM reach GROUP BY 1)"""


def similar_products(spark: SparkSession, tables: str) -> DataFrame:
    """Return each product's 10 nearest neighbours by cosine similarity of the saved factors."""
    return retrieval.similar_products(read_table(spark, tables, "product_factors"))


SIMILAR_PRODUCTS_SQL = f"""
WITH sized AS (SELECT *, sqrt({dot("p", "p")}) AS size FROM product_factors p WHERE size > 0)
SELECT product_id, row_number() OVER (
           PARTITION BY product_id ORDER BY similarity DESC, similar_product_id)::INT AS rank,
       similar_product_id, similarity
FROM (SELECT a.product_id, b.product_id AS similar_product_id,
             round({dot("a", "b")} / (a.size * b.size), 6) AS similarity
      FROM sized a JOIN sized b ON a.product_id <> b.product_id)
QUALIFY rank <= 10"""


def co_review_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Return each product's 10 nearest neighbours by customer overlap."""
    pairs = materialize(get_reviewed_pairs(read_table(spark, tables, "reviews")))
    return cooccurrence.find_product_neighbours(pairs)


CO_REVIEW_NEIGHBOURS_SQL = build_statement(
    "SELECT * FROM neighbours", neighbours_cte("interactions")
)


def same_day_product_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Find product pairs co-reviewed on the same day, which can inflate holdout metrics."""
    ratings = materialize(get_latest_ratings(read_table(spark, tables, "reviews")))
    return cooccurrence.find_same_day_pairs(ratings)


SAME_DAY_PRODUCT_PAIRS_SQL = build_statement("""
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both,
       count(*) FILTER (a.review_date = b.review_date) AS n_same_day,
       count(*) FILTER (a.review_date = b.review_date AND a.rating = b.rating) AS n_identical
FROM interactions a
JOIN interactions b ON a.author_id = b.author_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING n_same_day > 0""")


def product_families(spark: SparkSession, tables: str) -> DataFrame:
    """Group size variants that share reviews into families to avoid double counting."""
    ratings = materialize(get_latest_ratings(read_table(spark, tables, "reviews")))
    return families.product_families(ratings)


PRODUCT_FAMILIES_SQL = build_statement(
    """
SELECT product_id, family_id, n_products, n_customers FROM families JOIN (
    SELECT family_id, count(DISTINCT product_id) AS n_products,
           count(DISTINCT author_id) AS n_customers
    FROM interactions JOIN families USING (product_id) GROUP BY 1) USING (family_id)""",
    FAMILIES,
)


def top_families_by_skin_type(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 20 product families per skin type by distinct customer count."""
    return families.top_families_by_skin_type(
        materialize(read_interactions(spark, tables))
    )


TOP_FAMILIES_BY_SKIN_TYPE_SQL = build_statement(
    """
SELECT user_skin_type, row_number() OVER (
           PARTITION BY user_skin_type ORDER BY n_customers DESC, family_id)::INT AS rank,
       family_id, n_customers
FROM (SELECT user_skin_type, family_id, count(DISTINCT author_id) AS n_customers
      FROM interactions JOIN families USING (product_id)
      WHERE user_skin_type IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 20""",
    FAMILIES,
)

"""Incremental updates that apply a new batch to the results of previous loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.jobs import deliveries
from shelfrank.jobs.followers import (
    PRODUCT_STATISTICS,
    DerivedTableUpdater,
    product_statistics,
)
from shelfrank.operators.cleaning import clean_reviews, cast_products
from shelfrank.operators.indexing import union_sides
from shelfrank.plans.sql_parts import (
    RECOMMENDED,
    exact_mean,
    interactions_cte,
    build_statement,
)
from shelfrank.schemas import PAIR, PRODUCT
from shelfrank.sieve import split_by_bloom_filter
from shelfrank.sources.scratch import materialize, scratch_folder
from shelfrank.sources.store import Store
from shelfrank.sources.tables import read_table

MERGED = f"""
{interactions_cte("(SELECT * FROM reviews UNION ALL SELECT * FROM clean)", "combined")},
merged AS (
    SELECT n.*, CASE
        WHEN o.author_id IS NULL THEN 'inserted'
        WHEN (n.rating, n.is_recommended, n.review_date, n.skin_type, n.skin_tone) IS DISTINCT FROM
             (o.rating, o.is_recommended, o.review_date, o.skin_type, o.skin_tone) THEN 'updated'
        ELSE 'unchanged' END AS outcome
    FROM combined n
    LEFT JOIN interactions o ON o.author_id = n.author_id AND o.product_id = n.product_id)"""


def _merge_delivery(
    spark: SparkSession, tables: str, followers: Sequence[DerivedTableUpdater] = ()
) -> tuple[Store, DataFrame]:
    """Merge new reviews into a store of existing ones; return the store and the changed pairs."""
    store = Store(spark, scratch_folder(spark))
    deliveries.merge_reviews(store, read_table(spark, tables, "reviews"), followers)
    new_reviews = materialize(clean_reviews(read_table(spark, tables, "raw_reviews")))
    outcomes = deliveries.merge_reviews(store, new_reviews, followers)
    return store, outcomes.filter(F.col("outcome") != "unchanged")


def merge_new_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the new reviews and return every stored interaction with its merge outcome."""
    store, changes = _merge_delivery(spark, tables)
    changes = materialize(changes)
    candidates, unchanged = split_by_bloom_filter(
        store.read(deliveries.INTERACTIONS), PAIR, changes
    )
    merged = candidates.join(changes, PAIR, "left").unionByName(
        unchanged, allowMissingColumns=True
    )
    return merged.fillna("unchanged", "outcome")


MERGE_NEW_REVIEWS_SQL = build_statement("SELECT * FROM merged", MERGED)


def refresh_product_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the new reviews and return product statistics with insert and update counts."""
    store, changes = _merge_delivery(spark, tables, [product_statistics])
    counts = {
        f"n_{kind}": F.count_if(F.col("outcome") == kind)
        for kind in ("inserted", "updated")
    }
    change_counts = changes.groupBy(PRODUCT).agg(
        *(col.alias(name) for name, col in counts.items())
    )
    statistics = store.read(PRODUCT_STATISTICS).join(change_counts, PRODUCT, "left")
    return statistics.fillna(0, list(counts))


REFRESH_PRODUCT_STATS_SQL = build_statement(
    f"""
SELECT product_id, count(*) AS n_reviews, {exact_mean("rating")} AS avg_rating,
       {RECOMMENDED} AS pct_recommended,
       count(*) FILTER (outcome = 'inserted') AS n_inserted,
       count(*) FILTER (outcome = 'updated') AS n_updated
FROM merged GROUP BY 1""",
    MERGED,
)


def upsert_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the new product export and return every catalog product with its upsert outcome."""
    store = Store(spark, scratch_folder(spark))
    with store.transaction():
        store.write(deliveries.CATALOG, read_table(spark, tables, "products"))
    incoming_products = cast_products(read_table(spark, tables, "raw_products"))
    outcomes = deliveries.upsert_catalog(store, incoming_products)
    catalog = store.read(deliveries.CATALOG)
    return catalog.join(outcomes, PRODUCT, "left").fillna("retained", "outcome")


UPSERT_CATALOG_SQL = build_statement(
    """
SELECT e.*, CASE WHEN p.product_id IS NULL THEN 'inserted'
                 WHEN e IS NOT DISTINCT FROM p THEN 'unchanged' ELSE 'updated' END AS outcome
FROM exported e LEFT JOIN products p ON p.product_id = e.product_id
UNION ALL SELECT *, 'retained' FROM products ANTI JOIN exported USING (product_id)""",
    """
exported AS (
    SELECT * FROM typed_products WHERE product_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id
        ORDER BY loves_count DESC NULLS LAST, price_usd DESC NULLS LAST, product_name NULLS LAST,
                 brand_name NULLS LAST, primary_category NULLS LAST,
                 secondary_category NULLS LAST))""",
)


def extend_id_dictionaries(spark: SparkSession, tables: str) -> DataFrame:
    """Append new IDs to the stored ID dictionaries, preserving existing indices."""
    store = Store(spark, scratch_folder(spark))
    existing_ids = deliveries.extend_dictionaries(
        store, read_table(spark, tables, "reviews")
    )
    deliveries.extend_dictionaries(
        store, clean_reviews(read_table(spark, tables, "raw_reviews"))
    )
    ids = deliveries.load_id_dictionaries(store)
    return union_sides(
        ids.customers.withColumn(
            "is_new", F.col("user_idx") >= existing_ids.customers.count()
        ),
        ids.products.withColumn(
            "is_new", F.col("item_idx") >= existing_ids.products.count()
        ),
    ).drop("n_interactions")


EXTEND_ID_DICTIONARIES_SQL = build_statement(
    """
SELECT side, id, idx, false AS is_new FROM ids
UNION ALL
SELECT side, id, ((SELECT count(*) FROM ids WHERE ids.side = d.side) - 1
                  + row_number() OVER (PARTITION BY side ORDER BY n DESC, id))::INT, true
FROM delivered d ANTI JOIN ids USING (side, id)""",
    """
delivered AS (
    SELECT 'customer' AS side, author_id AS id, count(DISTINCT product_id) AS n
    FROM clean GROUP BY 2
    UNION ALL SELECT 'product', product_id, count(DISTINCT author_id) FROM clean GROUP BY 2)""",
)

"""Co-review results stay exact for heavy customers with too many product pairs to enumerate."""

import random

import pytest

from shelfrank.operators import cooccurrence
from shelfrank.operators.baskets import count_basket_pairs
from shelfrank.plans import related_products
from shelfrank.plans.catalog import get_query_sql
from shelfrank.settings import MAX_BASKET_PRODUCTS
from tests.odd_shop import REVIEW_DATES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    session_settings,
    write_tables,
)

# With this limit, a customer with more than 20 products is treated as heavy.
SMALL_TILE_CONF = {MAX_BASKET_PRODUCTS: 4}


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    """Write synthetic reviews for five shared accounts and a set of regular customers."""
    rng = random.Random(5)
    baskets = {name: rng.sample(range(300), 40) for name in ("", "a,b", "app", "shop")}
    baskets["guest"] = range(300)
    baskets |= {
        f"c{i}": rng.sample(range(250), rng.choice([1, 2, 11])) for i in range(90)
    }
    reviews = [
        (customer, f"P{product}", rng.choice([4, 5]), None, rng.choice(REVIEW_DATES))
        for customer, products in baskets.items()
        for product in products
    ]
    # Variants linked by shared accounts only (A), by two plus a regular customer (B), or unlinked (C).
    reviewers_by_family = {
        "A": ["app", "shop", "guest"],
        "B": ["app", "shop", "c1"],
        "C": ["app", "guest"],
    }
    for family, authors in reviewers_by_family.items():
        reviews += [
            (author, family + size, 5, None, REVIEW_DATES[0])
            for author in authors
            for size in "SL"
        ]
    return write_tables(tmp_path_factory.mktemp("heavy"), reviews=reviews)


@pytest.mark.parametrize(
    "query",
    [
        related_products.co_review_neighbours,
        related_products.same_day_product_pairs,
        related_products.product_families,
    ],
)
def test_query_matches_reference_sql(spark, tables, query):
    with session_settings(spark, SMALL_TILE_CONF):
        assert_matches_sql(query(spark, tables), get_query_sql(query), tables)


def test_count_basket_pairs_emits_only_requested_pairs(spark):
    basket_df = spark.range(50).selectExpr("'a' AS author_id", "int(id) AS item_idx")
    requested_pairs_df = spark.createDataFrame(
        [(3, 7), (0, 49), (8, 99)], "item_a int, item_b int"
    )
    pair_counts_df = count_basket_pairs(basket_df, ["author_id"], requested_pairs_df)
    assert_rows_equal(
        pair_counts_df.select("item_a", "item_b", "n_both"), [(3, 7, 1), (0, 49, 1)]
    )


def test_similarity_rounding_can_tie_neighbour_with_less_popular_products(
    spark, tmp_path, monkeypatch
):
    """Round to two decimals so small audiences reproduce the ties that large ones have at six."""
    audience_sizes = {"hit": 900, "A": 4, **{f"B{i}": 3 for i in range(12)}}
    reviews = [
        (f"{product}-{i}" if i else "guest", product, 5, None, REVIEW_DATES[0])
        for product, size in audience_sizes.items()
        for i in range(size)
    ]
    monkeypatch.setattr(cooccurrence, "SIMILARITY_DECIMALS", 2)
    with session_settings(spark, {MAX_BASKET_PRODUCTS: 2}):
        neighbours_df = related_products.co_review_neighbours(
            spark, write_tables(tmp_path, reviews=reviews)
        )
    assert_rows_equal(
        neighbours_df.filter("product_id = 'hit' AND rank = 1"),
        [("hit", 1, "A", 1, 0.02)],
    )


def test_handles_account_with_billions_of_product_pairs(spark, tmp_path):
    n_products = 60_000
    reviews = [
        ("guest", f"{i:05d}", 5, None, REVIEW_DATES[0]) for i in range(n_products)
    ]
    tables = write_tables(tmp_path, reviews=reviews)

    neighbours_df = related_products.co_review_neighbours(spark, tables)
    expected = [(f"{i:05d}", n_products - 1) for i in range(10)] + [("00010", 10)]
    assert_rows_equal(neighbours_df.groupBy("neighbour_id").count(), expected)
    family_sizes_df = (
        related_products.product_families(spark, tables).groupBy("n_products").count()
    )
    assert_rows_equal(family_sizes_df, [(1, n_products)])

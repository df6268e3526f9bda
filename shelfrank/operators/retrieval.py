"""Product vector search: nearest neighbors and approximate top-k retrieval."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.matching import likely_matches, round_half_away
from shelfrank.functions.measures import SIMILARITY_DECIMALS
from shelfrank.functions.vectors import vector_norm
from shelfrank.operators.lists import explode_lists
from shelfrank.operators.scoring import RankingSettings, recommend_top_products
from shelfrank.schemas import CUSTOMER, PRODUCT
from shelfrank.settings import LIST_LENGTH, ListSettings


def similar_products(products: DataFrame, count: int = LIST_LENGTH) -> DataFrame:
    """Find each product's nearest neighbors by rounded cosine similarity, excluding itself.

    Zero vectors are skipped because their cosine similarity is undefined.
    """
    round_similarity = partial(round_half_away, decimals=SIMILARITY_DECIMALS)
    unit_vectors = (
        products.withColumn("length", vector_norm("features"))
        .filter(F.col("length") > 0)
        .select(
            PRODUCT,
            F.transform("features", lambda x: x / F.col("length")).alias("features"),
        )
    )
    # Treat each product as a customer who has seen only that product, to exclude self-matches.
    queries = unit_vectors.withColumnRenamed(PRODUCT, CUSTOMER).withColumn(
        "seen", F.array(CUSTOMER)
    )
    list_settings = ListSettings(pool_size=count + 1, length=count)
    neighbors = recommend_top_products(
        queries, unit_vectors, list_settings, ranking=RankingSettings(round_similarity)
    )
    return explode_lists(neighbors).toDF(
        PRODUCT, "rank", "similar_product_id", "similarity"
    )


def approx_top_products(
    customers: DataFrame, products: DataFrame, count: int = LIST_LENGTH
) -> DataFrame:
    """Return each customer's approximate top `count` products, with exact scores.

    Products are scanned by descending vector norm until the remaining norms are too small to be
    likely to rank. The cutoff is independent of other customers: if high-norm products score poorly
    for a customer, their search continues, up to a full scan.
    """
    pruned_ranking = RankingSettings(search=likely_matches)
    return recommend_top_products(
        customers, products, ListSettings(count, count), ranking=pruned_ranking
    )

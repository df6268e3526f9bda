"""Explain each recommendation by the customer's review that contributes most to its score.

A folded-in vector is x = inverse(A) * sum((1 + c) * y) over the positively rated products y, with
A as in `functions.least_squares`. So a product p scores the sum of (1 + c) * y . w, where w solves
A w = p, and each review's term is its contribution (Hu, Koren and Volinsky, ICDM 2008).
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.least_squares import (
    Runs,
    build_normal_equations,
    compute_sufficient_stats,
    rating_weights,
    compute_score_contributions,
)
from shelfrank.functions.matching import round_half_away
from shelfrank.functions.vectors import (
    find_runs,
    lookup_id_positions,
    to_matrix,
    align_batches_by_key,
)
from shelfrank.operators.alternation import (
    fits_in_one_block,
    build_customer_histories,
    broadcast_vectors,
)
from shelfrank.operators.factorization import fold_in
from shelfrank.operators.groups import Groups, first_per_group, apply_per_key
from shelfrank.operators.histories import Histories, filter_positive_ratings
from shelfrank.operators.lists import explode_lists
from shelfrank.operators.scoring import RankingSettings, recommend_top_products
from shelfrank.operators.solving import (
    gram_matrix,
    compute_partial_sums,
    deserialize_sums,
    merge_partial_sums,
)
from shelfrank.schemas import (
    CUSTOMER,
    DOUBLE,
    INT,
    RECOMMENDATIONS,
    PAIR,
    PRODUCT,
    TEXT,
    schema,
)
from shelfrank.settings import MAX_GROUP_ROWS, ListSettings, ModelSettings
from shelfrank.sources.scratch import materialize

EXPLANATION_SCHEMA = schema(
    author_id=TEXT,
    rank=INT,
    product_id=TEXT,
    score=DOUBLE,
    because_product_id=TEXT,
    contribution=DOUBLE,
)
# Scores and contributions are compared to this many decimals. Ties go to the smaller id.
COMPARISON_DECIMALS = 6
CUSTOMERS_PER_BATCH = 1_000


def recommend_with_explanations(
    ratings: DataFrame,
    products: DataFrame,
    model: ModelSettings = ModelSettings(),
    lists: ListSettings = ListSettings(),
) -> DataFrame:
    """Return each customer's top unseen products, each with its top-contributing rated product.

    `ratings` must be materialized, with one row per customer-product pair.
    """
    ranking = RankingSettings(partial(round_half_away, decimals=COMPARISON_DECIMALS))
    can_broadcast = fits_in_one_block(products)
    histories = (
        build_customer_histories(ratings, products) if can_broadcast else ratings
    )
    customers = fold_in(histories, products, model)
    recs = recommend_top_products(customers, products, lists, histories, ranking)
    if can_broadcast:
        return _by_broadcast(recs, products, model)
    positive_ratings = ratings.filter(F.col("rating") > 0).select(
        CUSTOMER, PRODUCT, "rating"
    )
    return _explain_with_joins(recs, positive_ratings, products, model)


def _by_broadcast(
    lists: Histories, products: DataFrame, model: ModelSettings
) -> DataFrame:
    """Explain each list in the task that built it, to avoid shuffling lists or customer vectors."""
    products_broadcast = broadcast_vectors(products)

    def explain(
        batch: pa.RecordBatch, ratings: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        entries = batch[RECOMMENDATIONS]
        rec_ids = pa.ListArray.from_arrays(
            entries.offsets, entries.values.field(PRODUCT)
        )
        recs = pa.record_batch({CUSTOMER: batch[CUSTOMER], "listed": rec_ids}).sort_by(
            CUSTOMER
        )
        positive_ratings = filter_positive_ratings(
            ratings.filter(pc.is_in(ratings[CUSTOMER], recs[CUSTOMER]))
        )
        yield _explain_with_block(
            recs, positive_ratings, products_broadcast.value, model
        )

    return lists.then(explain).result(EXPLANATION_SCHEMA)


def _explain_with_block(
    recs: pa.RecordBatch,
    ratings: pa.RecordBatch,
    products: pa.Table,
    model: ModelSettings,
) -> pa.RecordBatch:
    """Explain recommendations using an in-memory block of product vectors.

    `recs` has one row per customer and `ratings` has all their ratings, both sorted by id.
    """
    ids = products[PRODUCT].combine_chunks()
    vectors = to_matrix(products["features"])
    run_lengths = np.diff(find_runs(ratings[CUSTOMER])[1], append=len(ratings))
    runs = Runs(
        run_lengths,
        pc.index_in(ratings[PRODUCT], ids).to_numpy(),
        ratings["rating"].to_numpy(),
    )
    customer_idx, product_idx = lookup_id_positions(recs["listed"], ids)
    rank_idx = (
        np.arange(len(customer_idx))
        - np.flatnonzero(np.diff(customer_idx, prepend=-1))[customer_idx]
    )
    rec_indices = np.zeros((len(recs), rank_idx.max() + 1), dtype=np.int64)
    rec_indices[customer_idx, rank_idx] = product_idx

    contributors, (scores, contributions) = np.zeros_like(rec_indices), np.zeros(
        (2, *rec_indices.shape)
    )
    for run_idx, rating_idx, terms in compute_score_contributions(
        runs, vectors, rec_indices, model
    ):
        top_idx = round_half_away(terms, COMPARISON_DECIMALS).argmax(axis=1)
        contributors[run_idx] = np.take_along_axis(rating_idx, top_idx, axis=1)
        contributions[run_idx] = np.take_along_axis(terms, top_idx[:, None], axis=1)[
            :, 0
        ]
        scores[run_idx] = terms.sum(axis=1)
    return pa.record_batch(
        {
            CUSTOMER: recs[CUSTOMER].take(customer_idx),
            "rank": (rank_idx + 1).astype(np.int32),
            PRODUCT: ids.take(product_idx),
            "score": scores[customer_idx, rank_idx],
            "because_product_id": ratings[PRODUCT].take(
                contributors[customer_idx, rank_idx]
            ),
            "contribution": contributions[customer_idx, rank_idx],
        }
    )


def _explain_with_joins(
    lists: DataFrame,
    positive_ratings: DataFrame,
    products: DataFrame,
    model: ModelSettings,
) -> DataFrame:
    """Explain recommendations for any catalog size, processing hot customers' ratings in chunks."""
    entries = explode_lists(materialize(lists))
    spark = positive_ratings.sparkSession
    gram = gram_matrix(products, model.rank)

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), CUSTOMERS_PER_BATCH):
                yield _explain_batch(
                    batch.slice(start, CUSTOMERS_PER_BATCH), gram, model
                )

    def collect_entries(value_col: str) -> Column:
        entry = F.when(F.isnotnull(value_col), F.struct(PRODUCT, value_col, "features"))
        return F.sort_array(F.collect_list(entry))

    def explain_groups(df: DataFrame, groups: Groups) -> DataFrame:
        df = df.join(products, PRODUCT)
        ratings_agg = collect_entries("rating").alias("rated")
        recs_agg = collect_entries("rank").alias("listed")
        if not groups.are_hot:
            per_customer = df.groupBy(CUSTOMER).agg(ratings_agg, recs_agg)
            return per_customer.filter(F.size("listed") > 0).mapInArrow(
                explain, EXPLANATION_SCHEMA
            )
        reviews = df.dropna(subset="rating")
        salt = F.pmod(
            F.xxhash64(PRODUCT), math.ceil(products.count() / MAX_GROUP_ROWS.of(spark))
        )
        sums = merge_partial_sums(
            compute_partial_sums(reviews, CUSTOMER, model), CUSTOMER
        )
        recs_with_sums = (
            df.dropna(subset="rank")
            .groupBy(CUSTOMER)
            .agg(recs_agg)
            .join(sums, CUSTOMER)
        )
        chunks = groups.attach(
            reviews.groupBy(CUSTOMER, salt.alias("piece")).agg(ratings_agg),
            recs_with_sums,
        )
        order_by = [
            F.round("contribution", COMPARISON_DECIMALS).desc(),
            "because_product_id",
        ]
        chunk_explanations = chunks.mapInArrow(explain, EXPLANATION_SCHEMA)
        return first_per_group(chunk_explanations, [CUSTOMER, "rank"], order_by)

    ratings_and_recs = positive_ratings.unionByName(
        entries.drop("score"), allowMissingColumns=True
    )
    return apply_per_key(
        ratings_and_recs,
        CUSTOMER,
        explain_groups,
        probed=positive_ratings,
        is_costly=True,
    )


def _explain_batch(
    customers: pa.RecordBatch, gram: np.ndarray, model: ModelSettings
) -> pa.RecordBatch:
    """Explain the recommendations for a batch of customers.

    Each row holds a recommendation list and either all of the customer's ratings, or one chunk of
    them along with the `sums` over all chunks.
    """
    ratings, recs = (customers[name].flatten() for name in ("rated", "listed"))
    n_ratings, n_recs = (
        customers[name].value_lengths().to_numpy() for name in ("rated", "listed")
    )
    runs = Runs(n_ratings, np.arange(len(ratings)), ratings.field("rating").to_numpy())
    vectors = to_matrix(ratings.field("features"))
    is_chunked = "sums" in customers.schema.names
    sums = (
        deserialize_sums(customers["sums"])
        if is_chunked
        else compute_sufficient_stats(runs, vectors, model)
    )
    lhs, rhs = build_normal_equations(sums, gram, model)

    customer_idx = np.repeat(np.arange(len(customers)), n_recs)
    rank_idx = recs.field("rank").to_numpy() - 1
    rec_vectors = np.zeros((len(customers), model.rank, n_recs.max()))
    rec_vectors[customer_idx, :, rank_idx] = to_matrix(recs.field("features"))
    solutions = np.linalg.solve(lhs, rec_vectors)

    weighted = vectors * rating_weights(runs.ratings, model)[1][:, None]
    contributors = np.zeros((len(customers), n_recs.max()), dtype=np.int64)
    for run_idx, rating_idx in runs.by_size():
        top_idx = round_half_away(
            weighted[rating_idx] @ solutions[run_idx], COMPARISON_DECIMALS
        ).argmax(axis=1)
        contributors[run_idx] = np.take_along_axis(rating_idx, top_idx, axis=1)
    contributor_idx = contributors[customer_idx, rank_idx]
    rec_solutions = solutions[customer_idx, :, rank_idx]
    return pa.record_batch(
        {
            CUSTOMER: customers[CUSTOMER].take(customer_idx),
            "rank": recs.field("rank"),
            PRODUCT: recs.field(PRODUCT),
            "score": np.vecdot(rec_solutions, rhs[customer_idx]),
            "because_product_id": ratings.field(PRODUCT).take(contributor_idx),
            "contribution": np.vecdot(rec_solutions, weighted[contributor_idx]),
        }
    )

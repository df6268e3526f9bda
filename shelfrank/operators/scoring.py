"""Scoring with factor vectors. A score is the dot product of a customer's and a product's vector.

Each task multiplies customer batches by a product block and keeps only the top results, so the
full score matrix is never materialized as rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from shelfrank.functions.matching import best_matches, rank_target_scores
from shelfrank.functions.vectors import (
    lookup_id_positions,
    to_matrix,
    to_struct_list_array,
)
from shelfrank.operators.blocks import Batches, ProductBlocks
from shelfrank.operators.groups import top_per_group
from shelfrank.operators.histories import Histories
from shelfrank.schemas import (
    BOOLEAN,
    CUSTOMER,
    DOUBLE,
    RECOMMENDATIONS,
    LONG,
    PAIR,
    PRODUCT,
    TEXT,
    list_schema,
    schema,
)
from shelfrank.settings import LIST_LENGTH, ListSettings

# Extra candidates to fetch beyond the list length, tried in order before searching the full pool.
OVERFETCH_SIZES = (4, 10, 30)


@dataclass(frozen=True)
class RankingSettings:
    """Settings for score post-processing, the tie-breaking column and the search function."""

    finish: Callable[[np.ndarray], np.ndarray] = np.asarray
    score_type: DataType = DOUBLE
    ties: str = PRODUCT
    search: Callable[..., tuple[np.ndarray, np.ndarray]] = best_matches


def recommend_top_products(
    customers: DataFrame | Histories,
    products: DataFrame,
    lists: ListSettings,
    seen: DataFrame | Histories | None = None,
    ranking: RankingSettings = RankingSettings(),
) -> DataFrame | Histories:
    """Find each customer's top `pool_size` products, exclude `seen`, and truncate to `length`.

    If the customers are folded in from the `Histories` passed as `seen`, scoring is chained on as
    the next step.
    """
    tie_breaker = F.col(ranking.ties).alias("tie")
    blocks = ProductBlocks(
        products.select(PRODUCT, "features", tie_breaker), order="tie"
    )
    recommend = _recommend_single_block if blocks.count == 1 else _recommend_multi_block
    return recommend(customers, blocks, lists, seen, ranking)


def _compute_candidate_pools(
    batch: pa.RecordBatch, block: pa.RecordBatch, size: int, ranking: RankingSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block positions, scores and unseen mask of each customer's top products."""
    customers = to_matrix(batch["features"])
    products = to_matrix(block["features"])
    positions, scores = ranking.search(customers, products, size, ranking.finish)
    if "seen" not in batch.schema.names:
        return positions, scores, np.ones(positions.shape, dtype=bool)
    seen_rows, seen_positions = lookup_id_positions(batch["seen"], block[PRODUCT])
    flat_indices = np.arange(len(batch))[:, None] * len(block) + positions
    is_seen = np.isin(
        flat_indices, seen_rows * len(block) + seen_positions, assume_unique=True
    )
    return positions, scores, ~is_seen


def _recommend_single_block(
    customers: DataFrame | Histories,
    blocks: ProductBlocks,
    lists: ListSettings,
    seen: DataFrame | Histories | None,
    ranking: RankingSettings,
) -> DataFrame | Histories:
    """Recommend from a single product block, increasing the search depth as needed.

    Customers with few seen products need only a prefix of their pool, which is cheaper to rank.
    Such a list is final only if all its scores exceed the last score in the prefix, since that
    score may tie with a product outside it.
    """
    overfetch_sizes = OVERFETCH_SIZES if ranking.search is best_matches else ()
    prefix_sizes = [
        lists.length + extra
        for extra in overfetch_sizes
        if lists.length + extra < lists.pool_size
    ]
    all_unseen = seen is None

    def kernel(batches: Batches, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_seen = 0 if all_unseen else batch["seen"].value_lengths().to_numpy()
            is_pending = np.ones(len(batch), dtype=bool)
            for depth in [*prefix_sizes, lists.pool_size]:
                is_full_pool = depth == lists.pool_size
                rows = np.flatnonzero(
                    is_pending & (is_full_pool | (n_seen + lists.length < depth))
                )
                if not len(rows):
                    continue
                sub_batch = batch.take(rows)
                positions, scores, is_unseen = _compute_candidate_pools(
                    sub_batch, block, depth, ranking
                )
                selected = is_unseen & (np.cumsum(is_unseen, axis=1) <= lists.length)
                n_above_cutoff = (selected & (scores > scores[:, -1:])).sum(axis=1)
                is_final = is_full_pool | (n_above_cutoff == lists.length)
                is_pending[rows[is_final]] = False
                product_ids = block[PRODUCT].take(positions[selected])
                entries = to_struct_list_array(
                    selected.sum(axis=1), product_id=product_ids, score=scores[selected]
                )
                result = pa.record_batch(
                    {CUSTOMER: sub_batch[CUSTOMER], RECOMMENDATIONS: entries}
                )
                yield result.filter(is_final & selected.any(axis=1))

    return blocks.meet(customers, kernel, list_schema(ranking.score_type), seen)


def _recommend_multi_block(
    customers: DataFrame,
    blocks: ProductBlocks,
    lists: ListSettings,
    seen: DataFrame | None,
    ranking: RankingSettings,
) -> DataFrame:
    """Recommend by merging the candidate pools from multiple product blocks.

    Each block emits a full pool, because seen products count toward the merged pool's size.
    """

    def kernel(batches: Batches, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions, scores, is_unseen = _compute_candidate_pools(
                batch, block, lists.pool_size, ranking
            )
            pool = to_struct_list_array(
                np.full(len(batch), positions.shape[1]),
                negated=-scores.ravel(),
                tie=block["tie"].take(positions.ravel()),
                product_id=block[PRODUCT].take(positions.ravel()),
                is_new=is_unseen.ravel(),
            )
            yield pa.record_batch({CUSTOMER: batch[CUSTOMER], "pool": pool})

    # The struct field order determines the sort order of the merged entries.
    tie_type = blocks.products.schema["tie"].dataType
    entry_schema = schema(
        negated=ranking.score_type, tie=tie_type, product_id=TEXT, is_new=BOOLEAN
    )
    pools = blocks.meet(
        customers, kernel, schema(author_id=TEXT, pool=ArrayType(entry_schema)), seen
    )

    merged = F.slice(
        F.sort_array(F.flatten(F.collect_list("pool"))), 1, lists.pool_size
    )
    unseen = F.slice(F.filter(merged, lambda entry: entry.is_new), 1, lists.length)
    entries = F.transform(
        unseen,
        lambda entry: F.struct(
            entry[PRODUCT].alias(PRODUCT), (-entry.negated).alias("score")
        ),
    )
    return (
        pools.groupBy(CUSTOMER)
        .agg(entries.alias(RECOMMENDATIONS))
        .filter(F.size(RECOMMENDATIONS) > 0)
    )


def find_top_customers(
    customers: DataFrame, products: DataFrame, seen: DataFrame, count: int = LIST_LENGTH
) -> DataFrame:
    """Find each product's `count` highest-scoring customers among those who have not `seen` it.

    Each task keeps a running top-k per product, so only those rows are shuffled.
    """

    def kernel(batches: Batches, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        product_vectors = to_matrix(block["features"])
        top_scores = np.full((len(block), count), -np.inf)
        top_ids = np.full(top_scores.shape, None, dtype=object)
        for batch in batches:
            ids = batch[CUSTOMER].to_numpy(zero_copy_only=False)
            seen_rows, seen_positions = lookup_id_positions(
                batch["seen"], block[PRODUCT]
            )
            product_order = np.argsort(seen_positions)
            excluded = seen_positions[product_order], seen_rows[product_order]
            customer_vectors = to_matrix(batch["features"])
            match_rows, scores = best_matches(
                product_vectors, customer_vectors, count, barred=excluded
            )
            # Earlier batches have smaller ids, so the stable sort breaks ties by ascending id.
            candidates = np.hstack([top_scores, scores]), np.hstack(
                [top_ids, ids[match_rows]]
            )
            top_k = np.argsort(-candidates[0], axis=1, kind="stable")[:, :count]
            top_scores, top_ids = (
                np.take_along_axis(values, top_k, axis=1) for values in candidates
            )
        is_filled = top_scores > -np.inf
        yield pa.record_batch(
            {
                PRODUCT: block[PRODUCT].take(np.nonzero(is_filled)[0]),
                CUSTOMER: pa.array(top_ids[is_filled], pa.string()),
                "score": top_scores[is_filled],
            }
        )

    output_schema = schema(product_id=TEXT, author_id=TEXT, score=DOUBLE)
    task_top_k = ProductBlocks(products).meet(customers, kernel, output_schema, seen)
    ranked = top_per_group(task_top_k, [PRODUCT], [F.desc("score"), CUSTOMER], count)
    return ranked.select(PRODUCT, "rank", CUSTOMER, "score")


def score_pairs(
    pairs: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Score each distinct pair and count the customer's higher-scoring products as `n_better`.

    Pairs whose customer or product has no vector are dropped.
    """

    def kernel(batches: Batches, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        product_vectors = to_matrix(block["features"])
        for batch in batches:
            customer_vectors = to_matrix(batch["features"])
            targets = to_matrix(batch["own_product"])
            result = dict(
                zip(
                    ["score", "n_better"],
                    rank_target_scores(customer_vectors, targets, product_vectors),
                )
            )
            yield pa.record_batch({name: batch[name] for name in PAIR} | result)

    target_vectors = products.select(PRODUCT, F.col("features").alias("own_product"))
    matched_pairs = (
        pairs.select(PAIR)
        .distinct()
        .join(customers, CUSTOMER)
        .join(target_vectors, PRODUCT)
    )
    blocks = ProductBlocks(products)
    output_schema = schema(author_id=TEXT, product_id=TEXT, score=DOUBLE, n_better=LONG)
    scored = blocks.meet(matched_pairs, kernel, output_schema, spread_by=PAIR)
    if blocks.count == 1:
        return scored
    grouped = scored.groupBy(PAIR)
    return grouped.agg(
        F.max("score").alias("score"), F.sum("n_better").alias("n_better")
    )

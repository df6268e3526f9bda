"""One skin-type-aware list from the factor model and both kinds of popularity.

A customer has a few hundred candidates. They exist only inside the task that scores them, which
sends on either counts of examples to learn from or the customer's best few.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.concurrency import run_concurrently
from shelfrank.functions.matching import (
    best_matches,
    select_batch_cells,
    top_k_indices_per_row,
    iter_score_batches,
)
from shelfrank.functions.vectors import lookup_id_positions, to_matrix
from shelfrank.operators.blocks import Batches, ProductBlocks
from shelfrank.operators.factorization import FactorModel, fit_model, fold_in
from shelfrank.operators.lists import build_top_k_lists
from shelfrank.operators.popularity import (
    pool_join_condition,
    compute_popularity,
    materialize_pools,
    build_training_pools,
)
from shelfrank.operators.scoring import recommend_top_products
from shelfrank.operators.splitting import Holdout
from shelfrank.schemas import (
    CUSTOMER,
    DOUBLE,
    RECOMMENDATIONS,
    LONG,
    PRODUCT,
    SKIN_TYPE,
    TEXT,
    schema,
)
from shelfrank.settings import ListSettings, ModelSettings
from shelfrank.sieve import split_by_bloom_filter
from shelfrank.sources.scratch import materialize

log = logging.getLogger(__name__)

SIGNALS = ["model_score", "overall_popularity", "skin_type_popularity"]
# The blend to use if the examples have no hit, or nothing else: the model's own order.
MODEL_ONLY_WEIGHTS = [1.0, 0.0, 0.0]
# A product's counts for this many skin types take as much room in a block as a vector does.
COUNTS_PER_VECTOR = 16
# Examples are counted on a grid with this many steps per unit of a signal.
GRID_STEPS = 10


def rerank(
    history: DataFrame,
    settings: ModelSettings = ModelSettings(),
    lists: ListSettings = ListSettings(),
) -> DataFrame:
    """Each test customer's list of the best candidates under a learnt blend of the `SIGNALS`.

    The blend is learnt one step back in time, with each test customer's newest training row as the
    label. A model scores a customer's own training rows far too well, so for that rehearsal their
    vector is solved again without the label. The product vectors are kept, which saves a second
    training and leaves the label only its small share in one of them.
    """
    holdout, rehearsal = (
        Holdout.of_history(history, recency=recency) for recency in (1, 2)
    )
    model = fit_model(holdout.train, settings)

    def rehearse() -> list[float]:
        earlier = FactorModel(
            fold_in(rehearsal.seen, model.products, settings), model.products
        )
        return fit_blend_weights(
            Candidates.of(rehearsal, earlier, lists.pool_size).examples()
        )

    weights, candidates = run_concurrently(
        history.sparkSession,
        rehearse,
        lambda: Candidates.of(holdout, model, lists.pool_size),
    )
    return candidates.best(weights, lists.length)


def fit_blend_weights(examples: DataFrame) -> list[float]:
    """The weights of the `SIGNALS` in a logistic regression on counted, labelled examples.

    The penalty is that of a standard normal prior. It keeps the weights finite on a handful of
    examples, and fades as they become more.
    """
    examples = materialize(examples)
    per_label = dict(examples.groupBy("label").sum("count").collect())
    if len(per_label) < 2:
        log.warning(
            "the examples do not have both labels, so the model's order is kept"
        )
        return MODEL_ONLY_WEIGHTS
    assembled = VectorAssembler(inputCols=SIGNALS, outputCol="features").transform(
        examples
    )
    penalty = 1 / sum(per_label.values())
    fitted = LogisticRegression(weightCol="count", regParam=penalty, tol=1e-4).fit(
        assembled
    )
    return fitted.coefficients.toArray().tolist()


class _Candidates(NamedTuple):
    """Per candidate: its customer's row in a batch, its position in a block, and its `SIGNALS`."""

    rows: np.ndarray
    positions: np.ndarray
    signals: np.ndarray


@dataclass(frozen=True)
class Candidates:
    """Each test customer's unseen products in the model's, the overall or the skin type's pool."""

    customers: DataFrame
    blocks: ProductBlocks
    seen: DataFrame
    # The size of the model's pool if tasks have to find it, or None if it is among the `offered`.
    pool_size: int | None

    @classmethod
    def of(cls, holdout: Holdout, model: FactorModel, pool_size: int) -> "Candidates":
        """The candidates under a split, from a model that has not seen its test rows."""
        blocks, offers = run_concurrently(
            holdout.rows.sparkSession,
            lambda: _build_blocks_with_popularity(model.products, holdout.train),
            lambda: _get_baseline_candidates(holdout, pool_size),
        )
        likely, _ = split_by_bloom_filter(model.customers, [CUSTOMER], holdout.test)
        tested = holdout.test.select(
            CUSTOMER, SKIN_TYPE, F.col(PRODUCT).alias("chosen")
        )
        # The offers come last, since they are by far the widest part of a row.
        customers = (
            tested.join(likely, CUSTOMER)
            .join(offers, pool_join_condition())
            .drop("pool_type")
        )
        if blocks.count == 1:
            return cls(customers, blocks, holdout.seen, pool_size)
        # No task sees all products, so the model's pool has to be found beforehand.
        vectors = customers.select(CUSTOMER, "features")
        pools = recommend_top_products(
            vectors, model.products, ListSettings(pool_size, pool_size)
        )
        offered = F.concat("offered", F.col(RECOMMENDATIONS)[PRODUCT])
        customers = (
            customers.join(pools, CUSTOMER)
            .withColumn("offered", offered)
            .drop(RECOMMENDATIONS)
        )
        return cls(customers, blocks, holdout.seen, None)

    def examples(self) -> DataFrame:
        """The `count` of candidates per `label`, 1 if held out, and point on a grid of signals.

        All candidates take part, yet the table does not grow with the number of customers.
        """
        point = [*SIGNALS, "label"]

        def count(
            found: _Candidates, batch: pa.RecordBatch, block: pa.RecordBatch
        ) -> pa.Table:
            chosen = (
                pc.index_in(batch["chosen"], block[PRODUCT]).fill_null(-1).to_numpy()
            )
            label = (found.positions == chosen[found.rows]).astype(float)
            points = pa.table(
                [*np.floor(found.signals * GRID_STEPS) / GRID_STEPS, label], point
            )
            return points.group_by(point, use_threads=False).aggregate(
                [([], "count_all")]
            )

        counted = self._digest(
            count, schema(**dict.fromkeys(point, DOUBLE), count_all=LONG)
        )
        return counted.groupBy(point).agg(F.sum("count_all").alias("count"))

    def best(self, weights: list[float], length: int) -> DataFrame:
        """Each customer's list by the weighted sum of the `SIGNALS`."""

        def select(
            found: _Candidates, batch: pa.RecordBatch, block: pa.RecordBatch
        ) -> pa.Table:
            scores = sum(
                weight * signal for weight, signal in zip(weights, found.signals)
            )
            kept = top_k_indices_per_row(found.rows, scores, length)
            ids = batch[CUSTOMER].take(found.rows[kept]), block[PRODUCT].take(
                found.positions[kept]
            )
            return pa.table([*ids, scores[kept]], [CUSTOMER, PRODUCT, "score"])

        per_block = self._digest(
            select, schema(author_id=TEXT, product_id=TEXT, score=DOUBLE)
        )
        return build_top_k_lists(per_block, length)

    def _digest(
        self, digest: Callable[..., pa.Table], columns: StructType
    ) -> DataFrame:
        pool_size = self.pool_size

        def kernel(batches: Batches, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from digest(
                    _find_block_candidates(batch, block, pool_size), batch, block
                ).to_batches()

        return self.blocks.meet(self.customers, kernel, columns, self.seen)


def _build_blocks_with_popularity(
    products: DataFrame, train: DataFrame
) -> ProductBlocks:
    """Add `popularity`: a product's training rows for each skin type and, under null, overall."""
    counts = F.collect_list(F.struct(SKIN_TYPE, "score")).alias("popularity")
    counted = products.join(
        compute_popularity(train).groupBy(PRODUCT).agg(counts), PRODUCT, "left"
    )
    room = 1 + F.zeroifnull(F.array_size("popularity")) / COUNTS_PER_VECTOR
    return ProductBlocks(materialize(counted), room=room)


def _get_baseline_candidates(holdout: Holdout, pool_size: int) -> DataFrame:
    """Per `pool_type`, the products that are `offered` by either baseline."""
    pools = materialize_pools(build_training_pools(holdout, pool_size))
    overall = pools.filter(F.isnull("pool_type")).select("pool.product_id").scalar()
    return pools.select(
        "pool_type", F.array_union("pool.product_id", overall).alias("offered")
    )


def _find_block_candidates(
    batch: pa.RecordBatch, block: pa.RecordBatch, pool_size: int | None
) -> _Candidates:
    """The candidates that a batch of customers has in one block of products."""
    customers = to_matrix(batch["features"])
    products = to_matrix(block["features"])
    offered, seen = (
        lookup_id_positions(batch[name], block[PRODUCT]) for name in ("offered", "seen")
    )
    pools = best_matches(customers, products, pool_size)[0] if pool_size else None
    found = []
    for step, scores in iter_score_batches(customers, products):
        is_candidate = np.zeros(scores.shape, dtype=bool)
        if pools is not None:
            np.put_along_axis(is_candidate, pools[step], True, axis=1)
        is_candidate[select_batch_cells(offered, step)] = True
        is_candidate[select_batch_cells(seen, step)] = False
        cells = np.flatnonzero(is_candidate)
        found.append((cells + step.start * len(block), scores.take(cells)))
    cells, model_scores = map(np.concatenate, zip(*found))
    rows, positions = np.divmod(cells, len(block))
    skin_types = batch[SKIN_TYPE].dictionary_encode("encode")
    own_types = skin_types.indices.to_numpy()[rows]
    overall = _get_log_popularity(
        block, pa.nulls(1, pa.string()), np.zeros_like(rows), positions
    )
    among_own = _get_log_popularity(block, skin_types.dictionary, own_types, positions)
    return _Candidates(rows, positions, np.array([model_scores, overall, among_own]))


def _get_log_popularity(
    block: pa.RecordBatch,
    skin_types: pa.Array,
    type_nos: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """The log of the training rows that each of some `skin_types` has for a product in a block."""
    counts = block["popularity"]
    listed_types, scores = pc.list_flatten(counts).flatten()
    listed = (
        pc.index_in(listed_types, skin_types).fill_null(-1).to_numpy().astype(np.int64)
    )
    cells = listed * len(block) + pc.list_parent_indices(counts).to_numpy()
    places = pc.index_in(
        type_nos.astype(np.int64) * len(block) + positions, pa.array(cells)
    )
    return np.log1p(scores.take(places).fill_null(0).to_numpy())

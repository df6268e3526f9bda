"""Blockwise processing of customer and product vectors without a row-level cross join."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.operators.histories import Histories, add_seen_products
from shelfrank.partitioning import default_task_count
from shelfrank.schemas import CUSTOMER, PAIR, PRODUCT
from shelfrank.settings import MAX_BLOCK_VECTORS
from shelfrank.sources.scratch import materialize

Batches = Iterable[pa.RecordBatch]
# Takes batches of customers in id order and one non-empty block of products in tie-break order.
Kernel = Callable[[Batches, pa.RecordBatch], Batches]


class ProductBlocks:
    """Product vectors split into blocks that each fit in a single task.

    A single block is broadcast. Multiple blocks are each replicated to every customer shard, and
    the caller must merge the per-block results. If a product row holds more than its vector,
    `room` gives the row's size as an equivalent number of vectors.
    """

    def __init__(
        self, products: DataFrame, order: str = PRODUCT, room: Column | None = None
    ):
        self.spark = products.sparkSession
        self.products = products
        self.order = order
        self.block_size = MAX_BLOCK_VECTORS.of(self.spark)
        total_size = (
            products.count() if room is None else products.agg(F.sum(room)).first()[0]
        )
        self.count = math.ceil((total_size or 1) / self.block_size)

    def meet(
        self,
        customers: DataFrame | Histories,
        kernel: Kernel,
        schema: StructType,
        seen: DataFrame | Histories | None = None,
        spread_by: Sequence[str] = (CUSTOMER,),
    ) -> DataFrame | Histories:
        """Apply `kernel` to all `customers`, partitioned on their key `spread_by`, for each block.

        If `seen` pairs are given, each customer gets a `seen` column listing their products in the
        current block, so the array length is bounded by the block size.

        `Histories` input is not shuffled; `kernel` is chained as the next step in the same tasks.
        """
        if isinstance(customers, Histories):
            return self._in_place(customers, kernel, seen)
        if self.count == 1:
            repartitioned = customers.repartition(
                default_task_count(self.spark), *spread_by
            )
            return self._by_broadcast(repartitioned, kernel, schema, seen)
        customers = materialize(customers)
        min_shards = default_task_count(self.spark) / self.count
        n_shards = math.ceil(max(customers.count() / self.block_size, min_shards))
        sharded = customers.withColumn("shard", _hash_bucket(spread_by, n_shards))
        return self._by_tiles(sharded, n_shards, kernel, schema, seen)

    def _with_block(self, kernel: Kernel) -> Callable[[Batches], Batches]:
        broadcast_blocks = self.spark.sparkContext.broadcast(
            _to_sorted_batch(self.products.toArrow(), self.order)
        )

        def apply_kernel(batches: Batches) -> Iterator[pa.RecordBatch]:
            for block in broadcast_blocks.value:
                yield from kernel(batches, block)

        return apply_kernel

    def _in_place(
        self, customers: Histories, kernel: Kernel, seen: Histories
    ) -> Histories:
        has_same_ratings = (
            isinstance(seen, Histories) and seen.ratings is customers.ratings
        )
        if self.count > 1 or not has_same_ratings:
            raise ValueError(
                "histories need products in one block, and themselves as seen pairs"
            )
        apply_kernel = self._with_block(kernel)
        return customers.then(
            lambda batch, ratings: apply_kernel(
                [add_seen_products(batch.sort_by(CUSTOMER), ratings)]
            )
        )

    def _by_broadcast(
        self,
        customers: DataFrame,
        kernel: Kernel,
        schema: StructType,
        seen: DataFrame | None,
    ) -> DataFrame:
        apply_kernel = self._with_block(kernel)
        if seen is not None:
            customers = self._with_seen(customers, seen)
        return customers.sortWithinPartitions(CUSTOMER).mapInArrow(apply_kernel, schema)

    def _by_tiles(
        self,
        customers: DataFrame,
        n_shards: int,
        kernel: Kernel,
        schema: StructType,
        seen: DataFrame | None,
    ) -> DataFrame:
        order = self.order
        arrow_schema = to_arrow_schema(schema)

        def apply_kernel(shard: pa.Table, products: pa.Table) -> pa.Table:
            batches = _to_sorted_batch(shard, CUSTOMER)
            results = [
                batch
                for block in _to_sorted_batch(products, order)
                for batch in kernel(batches, block)
            ]
            return pa.Table.from_batches(results, arrow_schema)

        tile_keys = ["shard", "block"]
        block_id = _hash_bucket([PRODUCT], self.count).alias("block")
        left = customers.withColumn("block", _explode_range(self.count))
        if seen is not None:
            left = self._with_seen(left, seen, block_id)
        right = self.products.select(
            "*", block_id, _explode_range(n_shards).alias("shard")
        )
        left, right = (
            side.repartition(default_task_count(self.spark), *tile_keys)
            for side in (left, right)
        )
        return (
            left.groupBy(tile_keys)
            .cogroup(right.groupBy(tile_keys))
            .applyInArrow(apply_kernel, schema)
        )

    def _with_seen(
        self, customers: DataFrame, seen: DataFrame, *block_cols: Column
    ) -> DataFrame:
        product_ids = self.products.select(PRODUCT)
        product_ids = F.broadcast(product_ids) if self.count == 1 else product_ids
        matched_pairs = seen.select(PAIR).join(product_ids, PRODUCT, "left_semi")
        seen_lists = matched_pairs.groupBy(CUSTOMER, *block_cols).agg(
            F.collect_set(PRODUCT).alias("seen")
        )
        joined = customers.join(seen_lists, seen_lists.drop("seen").columns, "left")
        return joined.withColumn("seen", F.coalesce("seen", F.array()))


def _to_sorted_batch(table: pa.Table, order: str) -> list[pa.RecordBatch]:
    """Return the sorted table as a single-batch list, or an empty list if it has no rows."""
    return table.sort_by(order).combine_chunks().to_batches() if table.num_rows else []


def _hash_bucket(key_cols: Sequence[str], count: int) -> Column:
    return F.pmod(F.xxhash64(*key_cols), F.lit(count)).cast("int")


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

"""Solve one side of the factor model exactly while holding the other side fixed.

These steps support what MLlib's ALS does not: warm starts from stored vectors, updating a subset of
ids, and distributing a hot key's ratings across tasks. `ratings` has one row per pair, vectors are
DataFrames with an id and `features`, and all arithmetic is in double precision.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from shelfrank.functions.least_squares import (
    Runs,
    compute_sufficient_stats,
    solve_from_stats,
)
from shelfrank.functions.vectors import find_runs, to_list_array, to_matrix
from shelfrank.operators.groups import Groups, apply_per_key
from shelfrank.schemas import BINARY, CUSTOMER, DOUBLE, PRODUCT, TEXT, schema
from shelfrank.settings import ModelSettings

OTHER_SIDE = {CUSTOMER: PRODUCT, PRODUCT: CUSTOMER}

# Chunks of sorted ids, with one row of sums (sufficient statistics) per id.
Sums = Iterable[tuple[pa.Array, np.ndarray]]


def sums_schema(key: str) -> StructType:
    """Return the schema for an id and its serialized sums."""
    return schema(**{key: TEXT}, sums=BINARY)


def gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Sum the vectors' outer products, collecting only `rank` x `rank` values to the driver."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((rank, rank))
        for batch in batches:
            matrix = to_matrix(batch["features"])
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    partial_sums = vectors.select("features").mapInArrow(
        sum_outer_products, "cell long, value double"
    )
    cells = dict(partial_sums.groupBy("cell").sum("value").collect())
    return np.reshape(
        [cells.get(cell, 0.0) for cell in range(rank * rank)], (rank, rank)
    )


def solve_side(
    ratings: DataFrame, fixed_vectors: DataFrame, key: str, model: ModelSettings
) -> DataFrame:
    """Solve for the `features` and `loss` contribution of each `key` that joins to a fixed vector.

    A regular key's ratings are shuffled to one task. Hot keys are pre-aggregated per partition.
    """
    gram = gram_matrix(fixed_vectors, model.rank)

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _solve_chunks(
            _merge_across_batches(_sum_rating_batches(batches, model)), key, gram, model
        )

    def solve_groups(df: DataFrame, groups: Groups) -> DataFrame:
        if groups.are_hot:
            return solve_from_sums(
                compute_partial_sums(df, key, model), key, gram, model
            )
        return df.sortWithinPartitions(key).mapInArrow(
            solve_partition, solved_schema(key)
        )

    joined_ratings = ratings.join(fixed_vectors, OTHER_SIDE[key]).select(
        key, "rating", "features"
    )
    return apply_per_key(joined_ratings, key, solve_groups, probed=ratings)


def compute_partial_sums(
    joined_ratings: DataFrame, key: str, model: ModelSettings, sign: int = 1
) -> DataFrame:
    """Compute `sums` per partition and `key` from `rating` and the other side's `features`.

    With `sign=-1` the sums are negated, so merging them retracts those rows from existing sums.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sums in _merge_across_batches(_sum_rating_batches(batches, model)):
            yield serialize_sums(key, ids, sign * sums)

    sorted_ratings = joined_ratings.select(
        key, "rating", "features"
    ).sortWithinPartitions(key)
    return sorted_ratings.mapInArrow(sum_partition, sums_schema(key))


def merge_partial_sums(partial_sums: DataFrame, key: str) -> DataFrame:
    """Merge partial sums into one row per `key`."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sums in _merge_across_batches(_sum_partial_batches(batches)):
            yield serialize_sums(key, ids, sums)

    return (
        partial_sums.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(merge_partition, sums_schema(key))
    )


def solve_from_sums(
    partial_sums: DataFrame, key: str, gram: np.ndarray, model: ModelSettings
) -> DataFrame:
    """Merge the partial sums of each `key` and solve for its `features` and `loss`."""

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _solve_chunks(
            _merge_across_batches(_sum_partial_batches(batches)), key, gram, model
        )

    return (
        partial_sums.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(solve_partition, solved_schema(key))
    )


def serialize_sums(key: str, ids: pa.Array, sums: np.ndarray) -> pa.RecordBatch:
    """Serialize each row of sums to binary to avoid per-element overhead in Spark."""
    offsets = np.arange(len(sums) + 1, dtype=np.int32) * sums[0].nbytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(sums))]
    serialized = pa.Array.from_buffers(pa.binary(), len(ids), buffers)
    return pa.record_batch({key: ids, "sums": serialized})


def deserialize_sums(sums: pa.Array) -> np.ndarray:
    """Deserialize the binary column produced by `serialize_sums` into a matrix."""
    return np.frombuffer(b"".join(sums.to_pylist())).reshape(len(sums), -1)


def solved_schema(key: str) -> StructType:
    """Return the schema for an id, its double-precision vector and its loss contribution."""
    return schema(**{key: TEXT}, features=ArrayType(DOUBLE), loss=DOUBLE)


def _sum_rating_batches(
    batches: Iterable[pa.RecordBatch], model: ModelSettings
) -> Sums:
    for batch in batches:
        ids, starts = find_runs(batch[0])
        sizes = np.diff(starts, append=len(batch))
        runs = Runs(sizes, np.arange(len(batch)), batch["rating"].to_numpy())
        yield ids, compute_sufficient_stats(runs, to_matrix(batch["features"]), model)


def _sum_partial_batches(batches: Iterable[pa.RecordBatch]) -> Sums:
    for batch in batches:
        ids, starts = find_runs(batch[0])
        yield ids, np.add.reduceat(deserialize_sums(batch["sums"]), starts)


def _merge_across_batches(chunks: Sums) -> Sums:
    """Merge the sums of ids that span batch boundaries."""
    pending_ids, pending_sums = None, None
    for ids, sums in chunks:
        if pending_sums is not None and pending_ids[-1] == ids[0]:
            sums[0] += pending_sums[-1]
            pending_ids = pending_ids[:-1]
            pending_sums = pending_sums[:-1]
        if pending_sums is not None and len(pending_sums):
            yield pending_ids, pending_sums
        pending_ids, pending_sums = ids, sums
    if pending_sums is not None:
        yield pending_ids, pending_sums


def _solve_chunks(
    chunks: Sums, key: str, gram: np.ndarray, model: ModelSettings
) -> Iterator[pa.RecordBatch]:
    for ids, sums in chunks:
        vectors, losses = solve_from_stats(sums, gram, model)
        yield pa.record_batch(
            {key: ids, "features": to_list_array(vectors), "loss": losses}
        )

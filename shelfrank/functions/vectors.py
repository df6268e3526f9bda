"""Helpers for factor vectors in Spark expressions, Arrow arrays and NumPy matrices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_norm(vector: Column | str) -> Column:
    """Compute the L2 norm of an array column in double precision."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a float64 matrix, one row per list."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array, one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def to_struct_list_array(
    sizes: np.ndarray, **fields: pa.Array | np.ndarray
) -> pa.Array:
    """Build an array of struct lists with the given `sizes` from the flat `fields` arrays."""
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def lookup_id_positions(
    id_lists: pa.Array, ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent row and index in `ids` of each matching `id_lists` element, in order."""
    positions = pc.index_in(pc.list_flatten(id_lists), ids)
    rows = pc.list_parent_indices(id_lists).filter(positions.is_valid())
    return rows.to_numpy(), positions.drop_null().to_numpy()


def find_runs(ids: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values of a sorted array and the start offset of each run."""
    encoded = pc.run_end_encode(ids)
    return encoded.values, np.append(0, encoded.run_ends.to_numpy()[:-1])


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `key` so that no key spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_start = find_runs(combined[key])[1][-1]
        pending = [combined.slice(last_start)]
        if last_start:
            yield combined.slice(0, last_start)
    yield from pending

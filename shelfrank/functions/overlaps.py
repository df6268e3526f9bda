"""Executor-side product co-occurrence counting."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each co-occurrence is packed into one integer key: two 31-bit product indices, followed by the
# reviews' agreement level (0 = different days, 1 = same day, 2 = same day and rating).
INDEX_BITS, AGREEMENT_BITS = 31, 2
# Keys generated per chunk, and keys buffered before they are aggregated and flushed.
STEP_CELLS, HELD_CELLS = 1 << 20, 1 << 24


def encode_pairs(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Pack each pair of product indices into a uint64, smaller index first."""
    return low.astype(np.uint64) << INDEX_BITS | high.astype(np.uint64)


def count_overlaps(
    tiles: Iterable[pa.RecordBatch], wanted: np.ndarray | None = None
) -> Iterator[pa.RecordBatch]:
    """Aggregate the tiles' outer products into sparse co-occurrence counts.

    A tile holds two lists of (`item`, `day`, `rating`), `left` and `right`. If `right` is empty,
    pairs are generated within `left`. If given, `wanted` restricts counting to a sorted array of
    keys from `encode_pairs`. Memory use is bounded by `STEP_CELLS` and `HELD_CELLS`.
    """
    buffer: list[np.ndarray] = []
    n_buffered = 0
    for batch in tiles:
        for keys in _iter_pair_keys(batch):
            if wanted is not None:
                pairs = keys >> AGREEMENT_BITS
                keys = keys[
                    wanted.searchsorted(pairs) < wanted.searchsorted(pairs, "right")
                ]
            buffer.append(keys)
            n_buffered += len(keys)
            if n_buffered >= HELD_CELLS:
                yield _count_pairs(buffer)
                buffer, n_buffered = [], 0
    if n_buffered:
        yield _count_pairs(buffer)


def _iter_pair_keys(tiles: pa.RecordBatch) -> Iterator[np.ndarray]:
    sides = tiles["left"], tiles["right"]
    n_left, n_right = (pc.list_value_length(side).to_numpy() for side in sides)
    entries = pa.concat_arrays([pc.list_flatten(side) for side in sides])
    item, day, rating = (
        entries.field(name).to_numpy() for name in ("item", "day", "rating")
    )

    # Each left entry pairs with a contiguous range: its tile's right list or later left entries.
    tile_idx = np.repeat(np.arange(len(tiles)), n_left)
    is_self_join = n_right[tile_idx] == 0
    end = np.where(
        is_self_join,
        np.cumsum(n_left)[tile_idx],
        len(tile_idx) + np.cumsum(n_right)[tile_idx],
    )
    n_pairs = np.where(
        is_self_join, end - np.arange(len(tile_idx)) - 1, n_right[tile_idx]
    )

    chunk_ids = np.cumsum(n_pairs) // STEP_CELLS
    for chunk in np.split(
        np.arange(len(tile_idx)), np.flatnonzero(np.diff(chunk_ids)) + 1
    ):
        left_idx = np.repeat(chunk, n_pairs[chunk])
        offsets = end[chunk] - np.cumsum(n_pairs[chunk])
        right_idx = np.arange(len(left_idx)) + np.repeat(offsets, n_pairs[chunk])
        agreement = (day[left_idx] == day[right_idx]) * (
            1 + (rating[left_idx] == rating[right_idx])
        )
        low = np.minimum(item[left_idx], item[right_idx])
        high = np.maximum(item[left_idx], item[right_idx])
        yield encode_pairs(low, high) << AGREEMENT_BITS | agreement.astype(np.uint64)


def _count_pairs(key_chunks: list[np.ndarray]) -> pa.RecordBatch:
    keys, counts = np.unique(np.concatenate(key_chunks), return_counts=True)
    pairs = keys >> AGREEMENT_BITS
    agreement = keys & (1 << AGREEMENT_BITS) - 1
    starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    return pa.record_batch(
        {
            "item_a": (pairs[starts] >> INDEX_BITS).astype(np.int32),
            "item_b": (pairs[starts] & (1 << INDEX_BITS) - 1).astype(np.int32),
            "n_both": np.add.reduceat(counts, starts),
            "n_same_day": np.add.reduceat(counts * (agreement >= 1), starts),
            "n_identical": np.add.reduceat(counts * (agreement == 2), starts),
        }
    )

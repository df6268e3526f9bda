"""Fuzzy line matching: SimHash for candidate generation and edit distance for verification."""

import operator
from collections.abc import Hashable, Sequence
from itertools import batched, takewhile

import numpy as np

from shelfrank.llm.columnar import (
    GOLDEN_RATIO_64,
    distinct_per_row,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    splitmix64,
)

# Eight one-byte counters are packed into a 64-bit integer, so each can only count to 255.
LOWEST_BIT_OF_EACH_BYTE = 0x0101010101010101
BYTE_COUNTER_LIMIT = 255
FEATURE_BITS = 40

# Weighted votes use 16-bit counters, packed four per 64-bit integer and biased to their midpoint.
COUNTER_BIAS = 1 << 15
MAX_WEIGHT = COUNTER_BIAS // 8 - 1
ONE_IN_EACH_COUNTER = 0x0001000100010001
# Average number of votes per byte whose weight does not round to zero.
VOTES_PER_BYTE = 4


def simhashes(words: np.ndarray, offsets: np.ndarray, n_bytes: int) -> np.ndarray:
    """Compute an `n_bytes` SimHash for each row by majority vote over its distinct word hashes.

    Rows that share most of their words agree in most bits (Charikar, STOC 2002). Rows must be
    non-empty.
    """
    n_rows = len(offsets) - 1
    features, offsets = distinct_per_row(
        offsets_to_row_indices(offsets), words, FEATURE_BITS, n_rows
    )
    sizes = np.diff(offsets).astype(np.int32)
    n_chunks = (sizes - 1) // BYTE_COUNTER_LIMIT + 1
    chunk_starts = np.repeat(
        offsets[:-1], n_chunks
    ) + BYTE_COUNTER_LIMIT * concat_ranges(0, n_chunks)
    counters = np.empty((len(chunk_starts), n_bytes), np.uint64)
    tie_breakers = np.empty((n_rows, n_bytes), np.uint64)
    for byte_idx in range(n_bytes):
        hash_idx, bit_plane = divmod(byte_idx, 8)
        if bit_plane == 0:
            hashes = splitmix64(features | ((hash_idx + 1) << FEATURE_BITS))
        packed_votes = (hashes >> bit_plane) & LOWEST_BIT_OF_EACH_BYTE
        counters[:, byte_idx] = np.add.reduceat(packed_votes, chunk_starts)
        tie_breakers[:, byte_idx] = packed_votes[offsets[:-1]]

    chunk_counts = counters.view(np.uint8)
    chunk_offsets = lengths_to_offsets(n_chunks)
    bit_counts = chunk_counts[chunk_offsets[:-1]].astype(np.int32)
    for row in np.flatnonzero(n_chunks > 1):
        bit_counts[row] = chunk_counts[chunk_offsets[row] : chunk_offsets[row + 1]].sum(
            axis=0
        )
    # Break ties with the row's smallest feature to avoid biasing short rows toward one value.
    return np.packbits(
        2 * bit_counts + tie_breakers.view(np.uint8) > sizes[:, None], axis=1
    )


def weighted_simhashes(
    words: np.ndarray, offsets: np.ndarray, n_bytes: int
) -> np.ndarray:
    """Compute an `n_bytes` weighted SimHash for each row of word hashes from its distinct bigrams.

    With uniform weights, a few edits flip bits across the hash and leave almost no block intact.
    These weights are heavy-tailed (sign stable projections: Li, Samorodnitsky and Hopcroft, NIPS
    2013) and apply to a single byte, so a few bigrams dominate each byte and edits elsewhere do
    not change it.

    A bigram votes once per round, on a byte selected by its hash, with a weight inversely
    proportional to the square of the vote's arrival time. A row's rounds end when the weights
    round to zero. Rows must be non-empty.
    """
    n_rows = len(offsets) - 1
    prev_words = np.roll(words, 1)
    prev_words[offsets[:-1]] = 0
    bigrams = splitmix64(prev_words * GOLDEN_RATIO_64 + words)
    features, offsets = distinct_per_row(
        offsets_to_row_indices(offsets), bigrams, FEATURE_BITS, n_rows
    )
    max_times = (VOTES_PER_BYTE * n_bytes / np.diff(offsets)).astype(np.float32)
    n_rounds = np.ceil(max_times).astype(np.int64)
    row_idx = np.repeat(np.arange(n_rows), n_rounds)
    round_idx = concat_ranges(0, n_rounds)

    n_features = np.diff(offsets)[row_idx]
    round_features = features[concat_ranges(offsets[row_idx], n_features)]
    hashes = splitmix64(
        round_features
        | np.repeat(round_idx.view(np.uint64) << FEATURE_BITS, n_features)
    )
    byte_selector, jitter, *_ = hashes.view(np.uint16).reshape(-1, 4).T
    times = (
        np.repeat(round_idx.astype(np.float32), n_features)
        + (jitter + np.float32(1)) / 2**16
    )
    weights = np.minimum(
        (np.repeat(max_times[row_idx], n_features) / times) ** 2, MAX_WEIGHT
    ).astype(int)
    byte_idx = np.repeat(row_idx * n_bytes, n_features) + (
        byte_selector.astype(int) * n_bytes >> 16
    )

    counters = np.full((2, n_rows * n_bytes, 4), COUNTER_BIAS, np.uint16).view(np.int64)
    for nibble, counter in enumerate(counters):
        signs = (
            hashes.view(np.int64) >> nibble & 2 * ONE_IN_EACH_COUNTER
        ) - ONE_IN_EACH_COUNTER
        np.add.at(counter.ravel(), byte_idx, signs * weights)
    return np.packbits(np.hstack(counters).view(np.uint16) > COUNTER_BIAS).reshape(
        n_rows, n_bytes
    )


def is_within_edit_distance(
    left: Sequence[Hashable], right: Sequence[Hashable], max_edits: int
) -> bool:
    """Return whether the edit distance is at most `max_edits`.

    Cheap bounds short-circuit most cases. The result is always exact.
    """
    shorter, longer = sorted((left, right), key=len)
    min_matches = len(longer) - max_edits
    if len(shorter) < min_matches:
        return False
    if sum(map(operator.eq, left, right)) >= min_matches:
        return True
    if sum(map(set(shorter).__contains__, longer)) < min_matches:
        return False
    return (
        edit_distance_upper_bound(left, right) <= max_edits
        or edit_distance(left, right) <= max_edits
    )


def edit_distance_upper_bound(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> int:
    """Compute a linear-time upper bound on the edit distance, usually tight for near duplicates.

    After a mismatch, scan both sequences until one reaches an item that the other has just
    skipped, then resume the alignment from that item.
    """
    edits = i = j = 0
    skipped_left: dict[Hashable, int] = {}
    skipped_right: dict[Hashable, int] = {}
    while i < len(left) and j < len(right):
        if left[i] == right[j]:
            if skipped_left:
                skipped_left, skipped_right = {}, {}
            i, j = i + 1, j + 1
        elif left[i] in skipped_right:
            j = skipped_right[left[i]]
        elif right[j] in skipped_left:
            i = skipped_left[right[j]]
        else:
            skipped_left[left[i]], skipped_right[right[j]] = i, j
            edits, i, j = edits + 1, i + 1, j + 1
    return edits + max(len(left) - i, len(right) - j)


def edit_distance(
    left: Sequence[Hashable], right: Sequence[Hashable], block_size: int = 4_096
) -> int:
    """Compute the Levenshtein distance with a bit-parallel algorithm (Myers, 1999).

    The dynamic programming table is filled in blocks of rows to bound memory for any input length.
    Within a block, each column is two bit vectors that mark its +1 and -1 vertical deltas.
    """
    left, right = _strip_common_affixes(left, right)
    # Horizontal deltas (each cell minus its left neighbour) along the previous block's bottom edge.
    deltas = [1] * len(right)
    for block in batched(left, block_size):
        match_masks: dict[Hashable, int] = {}
        for position, item in enumerate(block):
            match_masks[item] = match_masks.get(item, 0) | 1 << position
        height, mask = len(block), (1 << len(block)) - 1
        v_pos, v_neg = mask, 0
        for j, (item, delta) in enumerate(zip(right, deltas)):
            matches = match_masks.get(item, 0) | v_neg | (delta < 0)
            diagonal = (((matches & v_pos) + v_pos) ^ v_pos) | matches
            h_pos = ((v_neg | ~(diagonal | v_pos)) & mask) << 1 | (delta > 0)
            h_neg = (v_pos & diagonal) << 1 | (delta < 0)
            deltas[j] = (h_pos >> height) - (h_neg >> height)
            v_pos = (h_neg | ~(diagonal | h_pos)) & mask
            v_neg = diagonal & h_pos & mask
    return len(left) + sum(deltas)


def _strip_common_affixes(left: Sequence, right: Sequence) -> tuple[Sequence, Sequence]:
    """Remove the common prefix and suffix, which do not affect the edit distance."""
    for _ in range(2):
        n_common = sum(takewhile(bool, map(operator.eq, left, right)))
        left = left[n_common:][::-1]
        right = right[n_common:][::-1]
    return left, right

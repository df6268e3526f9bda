"""NumPy views of Arrow text columns for vectorized batch processing.

Variable-length rows use the Arrow layout: one flat array of values, plus `offsets` that mark the
start of each row and the end of the last.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at once. Intermediate arrays use a few dozen times as much memory.
CHUNK_BYTES = 1 << 20
SPACE = ord(" ")
# An odd multiplier that spreads small integers over 64 bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Masks that select the first 0 to 8 bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from each row's raw bytes without copying the values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slices_by_size(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices whose total size is at most `limit` plus the size of their last row."""
    return iter_run_slices(lengths_to_offsets(sizes + 1)[:-1] // limit)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `limit` bytes of `column`."""
    for batch in batches:
        yield from (
            batch[rows] for rows in slices_by_size(byte_lengths(batch[column]), limit)
        )
        release_memory()


def release_memory() -> None:
    """Release unused Arrow pool memory, which an idle worker would otherwise retain."""
    pa.default_memory_pool().release_unused()


def tune_allocator() -> None:
    """Make short-lived arrays reuse freed memory to avoid page faults.

    glibc reuses memory for allocations up to the size of the largest block freed so far, provided
    that block is below 32 MiB.
    """
    np.empty(30 << 20, np.uint8)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def build_translation_table(separators: bytes) -> bytes:
    """Build a `bytes.translate` table that lowercases A-Z and maps `separators` to spaces."""
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


# Tokenization tables: split on ASCII whitespace, or on any non-alphanumeric ASCII character.
SPLIT_AT_SPACE = build_translation_table(b" \t\n\v\f\r")
SPLIT_AT_PUNCTUATION = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized bytes, with eight trailing spaces, and each word's start and length."""
    normalized = np.frombuffer(
        data.tobytes().translate(translation_table) + b" " * 8, np.uint8
    )
    in_word = normalized != SPACE
    is_continuation = in_word & np.roll(in_word, 1)
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word ^ is_continuation)
    return (
        normalized,
        starts,
        np.flatnonzero(in_word[:-1] ^ is_continuation[1:]) + 1 - starts,
    )


def word_hashes(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each full word, and the row offsets into those hashes."""
    data, offsets = get_bytes_and_offsets(texts)
    normalized, starts, lengths = find_word_spans(data, offsets, translation_table)

    # Read words in 8-byte blocks; most fit in a single block.
    blocks = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=1)
    hashes = splitmix64(blocks[starts] & BYTE_MASKS.take(lengths, mode="clip"))
    long_words = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_words] - 1) >> 3
    word_indices = np.repeat(long_words, n_tail_blocks)
    block_offsets = 8 * concat_ranges(1, n_tail_blocks)
    masks = BYTE_MASKS.take(lengths[word_indices] - block_offsets, mode="clip")
    tail_hashes = splitmix64(blocks[starts[word_indices] + block_offsets] & masks)
    np.add.at(
        hashes, word_indices, splitmix64(tail_hashes + block_offsets.view(np.uint64))
    )
    return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64, np.searchsorted(
        starts, offsets
    )


def hash_sequences(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Combine each row's values into one order-sensitive, signed 64-bit hash."""
    positional_hashes = splitmix64(
        hashes + concat_ranges(0, np.diff(offsets)).view(np.uint64) * GOLDEN_RATIO_64
    )
    return np.diff(lengths_to_offsets(positional_hashes.view(np.int64))[offsets])


def distinct_per_row(
    row_indices: np.ndarray, hashes: np.ndarray, bits: int, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct hash prefixes (the top `bits` bits) and the row offsets."""
    keys = (row_indices.view(np.uint64) << bits) | (hashes >> (64 - bits))
    keys.sort()
    keys = keys[find_run_starts(keys)]
    offsets = np.searchsorted(keys, np.arange(n_rows + 1, dtype=np.uint64) << bits)
    return keys & (2**bits - 1), offsets


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    bounds = [*find_run_starts(values).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(bounds))


class WordCache:
    """Cache of expensive per-word results for the first `capacity` bytes of distinct words.

    Frequent words appear early, so entries are never evicted. A cache inside a broadcast variable
    is reused across consecutive tasks on the same Python worker.
    """

    def __init__(self, capacity: int = 8 << 20):
        self.capacity = capacity
        self.words: list[pa.Array] = []
        self.results: list[pa.Array] = []

    def lookup(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the result for each word, passing only distinct cache misses to `compute`."""
        n_cached = sum(map(len, self.words))
        encoded = pa.concat_arrays([*self.words, words]).dictionary_encode()
        results = pa.concat_arrays(
            [*self.results, compute(encoded.dictionary[n_cached:])]
        )
        n_to_cache = np.searchsorted(
            np.cumsum(byte_lengths(encoded.dictionary)), self.capacity
        )
        self.words, self.results = [encoded.dictionary[:n_to_cache]], [
            results[:n_to_cache]
        ]
        return results.take(encoded.indices[n_cached:])

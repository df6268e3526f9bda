"""Exact and near-duplicate line removal across a corpus.

Lines are hashed map-side, and exact duplicates collapse in a partial aggregation. Each distinct
line's SimHash is split into blocks, so by the pigeonhole principle two hashes whose Hamming
distance is less than the number of blocks share at least one block. The SimHash is weighted so that
differing bits cluster together, which means more distant hashes usually share a block too. Only
lines with a candidate match are read again, to verify their edit distance.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columnar import (
    SPLIT_AT_PUNCTUATION,
    GOLDEN_RATIO_64,
    binary_column,
    byte_lengths,
    get_bytes_and_offsets,
    iter_chunks,
    tune_allocator,
    splitmix64,
    hash_sequences,
    slices_by_size,
    find_run_starts,
    word_hashes,
)
from shelfrank.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    restore_input_columns,
    alias_input_columns,
    materialize_result,
    text_or_empty,
)
from shelfrank.llm.linking import (
    MAX_CELL_ITEMS,
    SimilarityPredicate,
    cluster_similar_items,
)
from shelfrank.llm.simhash import simhashes, weighted_simhashes, is_within_edit_distance
from shelfrank.partitioning import hide_partitioning, default_task_count
from shelfrank.settings import Limit
from shelfrank.sources.scratch import materialize

# Size in bytes of a second, unweighted SimHash that filters out accidental block collisions.
CHECK_BYTES = 8
# Expected hits in the hot-bucket sample for a bucket whose size equals the cell limit.
PROBE_HITS = 8
# Size in bits of the hot-bucket bitmap: a fixed 8 MB, regardless of the number of hot buckets.
HOT_BUCKET_BITMAP_BITS = 1 << 26
# Per-line memory overhead of SimHash votes and counters, in equivalent bytes of text.
LINE_OVERHEAD = 256
# Number of bucket entries a task sorts at once, and their binary layout in the shuffle.
MAX_SHARD_ENTRIES = Limit("spark.shelfrank.maxShardEntries", 500_000)
ENTRY_DTYPE = np.dtype([("bucket", "<u8"), ("node", "<i8"), ("check", "<u8")])

OCCURRENCE_SCHEMA = (
    "doc_no long, text_hash long, line_no int, node long, blocks binary, check long"
)
CANDIDATE_SCHEMA = (
    "node long, buckets array<long>, oddness long, size long, content binary"
)


@dataclass(frozen=True)
class LineDedupSettings:
    """Thresholds for matching lines by SimHash distance and word-level edit distance.

    Candidate pairs share one of `n_blocks` blocks and differ in at most `max_check_distance` of 64
    check bits. Choose `block_bytes` so that each block value has at most a few hundred distinct
    lines: 3 is enough for a few billion lines, and 4 for up to a trillion.
    """

    min_similarity: float = 0.8
    n_blocks: int = 12
    block_bytes: int = 3
    max_check_distance: int = 16

    def __post_init__(self):
        if (
            not 0 < self.min_similarity <= 1
            or min(self.n_blocks, self.block_bytes) <= 0
        ):
            raise ValueError(
                f"min_similarity must be in (0, 1], and the blocks not empty: {self}"
            )

    @cached_property
    def edits_per_words(self) -> tuple[int, int]:
        """The maximum edit rate as an integer ratio, so rounding cannot drop borderline pairs."""
        return (
            1 - Fraction(self.min_similarity).limit_denominator(10**6)
        ).as_integer_ratio()


def dedup_lines(
    documents: DataFrame,
    matching: LineDedupSettings = LineDedupSettings(),
    count_column: str | None = "n_lines_removed",
) -> DataFrame:
    """Return every row with duplicate lines removed from `text`, plus the number of lines removed.

    Text is split on line feeds, and lines are compared as lowercase words without ASCII punctuation.
    Similarity is 1 - (word-level edit distance / word count of the longer line). Identical and
    transitively similar lines form a cluster, and only its first occurrence is kept, ordered by
    `doc_id` (nulls last) and then line number. Exact duplicates are always detected; near duplicates
    are detected with a probability that increases with their similarity.

    Lines with no words are always kept, as are null and empty texts. Texts of any length are read
    in full, and may end up empty. Rows with the same id and text count as one document and get the
    same result. Other columns pass through unchanged, except one named by `count_column`.
    """
    texts = documents.select(*document_key(), text_or_empty())
    removals = materialize_result(
        documents.sparkSession, lambda: _find_duplicate_lines(texts, matching)
    )
    keyed = documents.select(*alias_input_columns(documents), *document_key())
    joined = keyed.join(removals, DOCUMENT_KEY, "left")
    text = joined[keyed.columns[documents.columns.index("text")]]

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    output_columns = {
        "text": F.when(F.isnull("removed"), text).otherwise(
            _apply_to_lines(text, join_remaining_lines)
        ),
        count_column: F.coalesce(F.array_size("removed"), F.lit(0)),
    }
    return joined.select(restore_input_columns(documents, output_columns))


def _apply_to_lines(text: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to the array of lines in `text`, splitting the text only once.

    An intermediate column of lines is not enough: when Spark pushes down a later filter, it inlines
    the columns the filter uses, and would then split the text again for every line.
    """
    return F.transform(F.array(F.split(text, "\n")), func)[0]


def _find_duplicate_lines(texts: DataFrame, matching: LineDedupSettings) -> DataFrame:
    """Return the line numbers to drop, as `removed`, for each document that has any."""
    position = F.struct("doc_no", "line_no", "text_hash")
    occurrences = materialize(
        texts.mapInArrow(partial(_hash_lines, matching), OCCURRENCE_SCHEMA)
    )
    by_hash = occurrences.groupBy("node", "blocks", "check")
    lines = materialize(
        by_hash.agg(F.min(position).alias("first"), F.count("*").alias("n"))
    )
    buckets = materialize(_find_candidate_buckets(lines, matching))
    candidates = materialize(_with_words(buckets, lines, texts))
    components = cluster_similar_items(
        candidates, partial(_build_line_predicate, matching)
    )

    # Roots have no row of their own in `components`, but they belong to the cluster too.
    members = components.union(components.select("root", "root").distinct())
    duplicated = lines.join(members, "node", "left").filter(
        (F.col("n") > 1) | F.isnotnull("root")
    )
    clustered = duplicated.select(
        "node", "first", F.coalesce("root", "node").alias("root")
    )
    canonical = hide_partitioning(
        clustered.groupBy("root").agg(F.min("first").alias("keeper"))
    )
    canonical_by_node = clustered.join(canonical, "root").select("node", "keeper")
    to_remove = occurrences.join(canonical_by_node, "node").filter(
        position != F.col("keeper")
    )
    return to_remove.groupBy(DOCUMENT_KEY).agg(
        F.collect_set("line_no").alias("removed")
    )


def _hash_line_words(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(pc.utf8_lower(lines), SPLIT_AT_PUNCTUATION)


def _hash_lines(
    matching: LineDedupSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the position, content hash and SimHashes of every line with at least one word."""
    signature_bytes = matching.n_blocks * matching.block_bytes
    tune_allocator()
    for chunk in iter_chunks(batches):
        doc_lines = pc.split_pattern(chunk["text"], "\n")
        lines = doc_lines.flatten()
        parent_idx = doc_lines.value_parent_indices().to_numpy()
        for rows in slices_by_size(byte_lengths(lines) + LINE_OVERHEAD):
            words, offsets = _hash_line_words(lines[rows])
            if not len(words):
                continue
            nonempty_idx = np.flatnonzero(np.diff(offsets))
            offsets, doc_idx = (
                np.append(offsets[nonempty_idx], len(words)),
                parent_idx[rows][nonempty_idx],
            )
            blocks = weighted_simhashes(words, offsets, signature_bytes).ravel()
            line_no = rows.start + nonempty_idx - doc_lines.offsets.to_numpy()[doc_idx]
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(doc_idx) for name in DOCUMENT_KEY},
                    "line_no": line_no.astype(np.int32),
                    "node": hash_sequences(words, offsets),
                    "blocks": binary_column(
                        blocks, signature_bytes * np.arange(len(offsets))
                    ),
                    "check": simhashes(words, offsets, CHECK_BYTES).ravel().view("<i8"),
                }
            )


def _find_candidate_buckets(lines: DataFrame, matching: LineDedupSettings) -> DataFrame:
    """Return each candidate `node` with the `buckets` in which it may have a close SimHash.

    A bucket is one value of one block. Lines in a hot bucket all go straight to verification, so
    they are not shuffled to a single task here. Both paths give the same final result.
    """
    spark = lines.sparkSession
    hashes = lines.select("node", "blocks", "check")
    hot_bitmap = spark.sparkContext.broadcast(
        _build_hot_bucket_bitmap(hashes, matching)
    )
    n_tasks = default_task_count(spark)
    n_entries = lines.count() * matching.n_blocks
    n_shards = n_tasks * (1 + n_entries // (n_tasks * MAX_SHARD_ENTRIES.of(spark)))

    def filter_shard(shard: pa.Table) -> pa.Table:
        entries = get_bytes_and_offsets(shard["entries"].combine_chunks())[0].view(
            ENTRY_DTYPE
        )
        is_hot = _is_hot_bucket(hot_bitmap.value, entries["bucket"])
        matched = _filter_candidate_entries(matching, entries.compress(~is_hot))
        candidates = np.concatenate([matched, entries.compress(is_hot)])
        return pa.table(
            {name: candidates[name].astype(np.int64) for name in ("bucket", "node")}
        )

    pack = partial(_pack_entries, matching, hot_bitmap, n_shards)
    shards = hashes.mapInArrow(pack, "shard int, entries binary").repartitionById(
        n_tasks, "shard"
    )
    filtered = shards.groupBy("shard").applyInArrow(
        filter_shard, "bucket long, node long"
    )
    return (
        filtered.repartition("node")
        .groupBy("node")
        .agg(F.collect_set("bucket").alias("buckets"))
    )


def _build_entries(matching: LineDedupSettings, lines: pa.RecordBatch) -> np.ndarray:
    """Build one `ENTRY_DTYPE` record per line and block."""
    blocks = get_bytes_and_offsets(lines["blocks"])[0].reshape(
        len(lines), matching.n_blocks, -1
    )
    buckets = np.arange(matching.n_blocks, dtype=np.uint64) * GOLDEN_RATIO_64
    for byte in np.moveaxis(blocks, -1, 0):
        buckets = splitmix64(buckets + byte)
    entries = np.empty(buckets.shape, ENTRY_DTYPE)
    entries["bucket"] = buckets
    for name in ("node", "check"):
        entries[name] = lines[name].to_numpy()[:, None]
    return entries.ravel()


def _build_hot_bucket_bitmap(
    lines: DataFrame, matching: LineDedupSettings
) -> np.ndarray:
    """Build a bitmap of hot buckets from a small sample. Collisions cause a few false positives."""

    def emit_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "blocks"):
            yield pa.record_batch(
                {"bucket": _build_entries(matching, chunk)["bucket"].astype(np.int64)}
            )

    sample = lines.sample(
        fraction=min(1.0, PROBE_HITS / MAX_CELL_ITEMS.of(lines.sparkSession)), seed=0
    )
    bucket_counts = (
        sample.mapInArrow(emit_buckets, "bucket long").groupBy("bucket").count()
    )
    hot_buckets = bucket_counts.filter(F.col("count") >= PROBE_HITS)
    word_no = F.shiftright(F.pmod("bucket", HOT_BUCKET_BITMAP_BITS), 6)
    bitmap_words = hot_buckets.groupBy(word_no).agg(
        F.expr("bit_or(shiftleft(1L, int(bucket & 63)))")
    )
    indices, values = (column.to_numpy() for column in bitmap_words.toArrow().columns)
    bitmap = np.zeros(HOT_BUCKET_BITMAP_BITS // 64, np.int64)
    bitmap[indices] = values
    return bitmap.view(np.uint64)


def _is_hot_bucket(bitmap: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return (bitmap[buckets % HOT_BUCKET_BITMAP_BITS >> 6] >> (buckets & 63) & 1).astype(
        bool
    )


def _pack_entries(
    matching: LineDedupSettings,
    crowds: Broadcast,
    n_shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Shard entries by bucket, or by node if the `crowds` bitmap marks the bucket as hot.

    Entries are tiny, so each chunk is packed into one row per shard to cut Spark's per-row overhead.
    """
    for lines in iter_chunks(batches, "blocks"):
        entries = _build_entries(matching, lines)
        is_hot = _is_hot_bucket(crowds.value, entries["bucket"])
        shard_keys = np.where(
            is_hot, entries["node"].view(np.uint64), entries["bucket"]
        )
        shards = (shard_keys % n_shards).astype(np.min_scalar_type(n_shards))
        order = np.argsort(shards, kind="stable")
        shard_starts = find_run_starts(shards[order])
        packed = binary_column(entries.take(order), np.append(shard_starts, len(order)))
        yield pa.record_batch(
            {"shard": shards[order[shard_starts]].astype(np.int32), "entries": packed}
        )


def _filter_candidate_entries(
    matching: LineDedupSettings, entries: np.ndarray
) -> np.ndarray:
    """Keep entries whose check bits are close to those of another entry in the same bucket.

    Each entry scans its bucket circularly and stops at the first match. Buckets are then re-keyed by
    a hash of their remaining nodes, so near duplicates sharing several blocks are verified only once.
    """
    entries = entries.take(np.argsort(entries["bucket"]))
    checks = entries["check"]
    bucket_starts = find_run_starts(entries["bucket"])
    next_idx = np.arange(1, len(entries) + 1)
    next_idx[np.append(bucket_starts, len(entries))[1:] - 1] = bucket_starts
    has_match = np.zeros(len(entries), bool)
    entry_idx = np.arange(len(entries))
    other_idx = next_idx
    while (is_active := (entry_idx != other_idx) & ~has_match[entry_idx]).any():
        entry_idx = entry_idx[is_active]
        other_idx = other_idx[is_active]
        distance = np.bitwise_count(checks[entry_idx] ^ checks[other_idx])
        has_match[entry_idx] = distance <= matching.max_check_distance
        other_idx = next_idx[other_idx]
    candidates = entries.compress(has_match)
    bucket_starts = find_run_starts(candidates["bucket"])
    bucket_keys = np.add.reduceat(
        splitmix64(candidates["node"].view(np.uint64)), bucket_starts
    )
    candidates["bucket"] = np.repeat(
        bucket_keys, np.diff(bucket_starts, append=len(candidates))
    )
    return candidates


def _with_words(candidates: DataFrame, lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Re-read each candidate's first occurrence and add its check bits and word hashes as `content`."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "line"):
            words, offsets = _hash_line_words(chunk["line"])
            checks = binary_column(chunk["check"].to_numpy(), np.arange(len(offsets)))
            content = pc.binary_join_element_wise(
                checks, binary_column(words.astype(np.uint32), offsets), b""
            )
            passthrough = {name: chunk[name] for name in ("node", "buckets", "oddness")}
            yield pa.record_batch(
                passthrough | {"size": np.diff(offsets), "content": content}
            )

    line_ref = F.struct(
        "node", "buckets", (-F.col("n")).alias("oddness"), "check", "first.line_no"
    )
    first_occurrences = candidates.join(lines, "node").select(
        "first.*", line_ref.alias("line")
    )
    per_document = first_occurrences.groupBy(DOCUMENT_KEY).agg(
        F.collect_list("line").alias("wanted")
    )

    def attach_line_text(all_lines: Column) -> Column:
        return F.transform(
            "wanted", lambda ref: ref.withField("line", all_lines[ref.line_no])
        )

    exploded = F.inline(_apply_to_lines(F.col("text"), attach_line_text))
    return (
        texts.join(per_document, DOCUMENT_KEY)
        .select(exploded)
        .mapInArrow(hash_words, CANDIDATE_SCHEMA)
    )


def _build_line_predicate(
    matching: LineDedupSettings, contents: pa.Array
) -> SimilarityPredicate:
    raw = contents.to_pylist()
    checks = np.frombuffer(
        b"".join(content[:CHECK_BYTES] for content in raw), np.uint64
    )
    words = [memoryview(content)[CHECK_BYTES:].cast("I") for content in raw]
    n_edits, n_words = matching.edits_per_words

    def is_near_duplicate(left: memoryview, right: memoryview) -> bool:
        max_edits = max(len(left), len(right)) * n_edits // n_words
        return is_within_edit_distance(left.tolist(), right.tolist(), max_edits)

    def is_similar(i: int, others: np.ndarray) -> np.ndarray:
        is_close = (
            np.bitwise_count(checks[i] ^ checks[others]) <= matching.max_check_distance
        )
        is_close[is_close] = [
            is_near_duplicate(words[i], words[j]) for j in others[is_close]
        ]
        return is_close

    return is_similar

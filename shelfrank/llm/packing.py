"""Sequence packing: concatenate tokenized documents and split them into training sequences.

The first pass tokenizes each partition and materializes every document with its token offset in that
partition. A prefix sum over the partition totals converts these to global offsets, and the second
pass splits at every multiple of the sequence length. No tokens are shuffled, and because the first
pass is materialized, a task retry cannot change the offsets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columnar import (
    binary_column,
    get_bytes_and_offsets,
    iter_chunks,
    list_column,
    lengths_to_offsets,
    concat_ranges,
)
from shelfrank.llm.frames import broadcast_object, select_id_and_text
from shelfrank.llm.tokenizing import TextEncoder
from shelfrank.sources.scratch import materialize

SEQUENCE_LENGTH = 1024
# Larger than the usual chunk size, because every lookup also hashes the cached words.
ENCODED_BYTES = 4 << 20

TOKENIZED_SCHEMA = (
    "doc_id long, partition long, tokens_before long, doc_tokens long, ids binary"
)
SEGMENT_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids array<int>, "
    "boundaries array<struct<offset: long, length: long, doc_id: long, start: long>>"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    seq_len: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document segment within a sequence.

    A document is the token ids of its `text` followed by `eos_id`, `doc_tokens` in total. A segment
    holds `length` of those tokens from `start`, as little-endian 32-bit `ids`, and begins at `offset`
    in sequence `sequence_id`. Documents are packed in input partition and row order, and every
    sequence except the last is full.

    A null or empty text yields only `eos_id`, and a long text spans as many sequences as needed.
    Duplicate rows and rows with a null `doc_id` are packed as usual. Other columns are ignored.
    """
    if seq_len <= 0 or eos_id < 0:
        raise ValueError(f"length must be > 0 and end_id >= 0: {seq_len}, {eos_id}")
    spark = documents.sparkSession
    encoder = TextEncoder(tokenizer_file)
    broadcast_encoder = broadcast_object(spark, encoder)
    storage_dtype = "<u2" if max(encoder.n_ids - 1, eos_id) < 2**16 else "<u4"

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for chunk in iter_chunks(batches, limit=ENCODED_BYTES):
            ids, offsets = broadcast_encoder.value.encode(chunk["text"])
            ids = np.insert(ids.astype(storage_dtype), offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "partition": np.full(len(chunk), partition_id),
                    "tokens_before": token_offset + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "ids": binary_column(ids, offsets),
                }
            )
            token_offset += len(ids)

    tokenized = materialize(
        select_id_and_text(documents).mapInArrow(tokenize, TOKENIZED_SCHEMA)
    )
    partition_offsets = spark.sparkContext.broadcast(
        _compute_partition_offsets(tokenized)
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "ids"):
            yield _split_into_segments(
                chunk, partition_offsets.value, seq_len, storage_dtype
            )

    return tokenized.mapInArrow(split_documents, SEGMENT_SCHEMA)


def assemble_sequences(
    segments: DataFrame, seq_len: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its `ids`, `n_tokens` (excluding padding) and `boundaries`.

    The final partial sequence is padded to `seq_len`, unless its length is already a power of two.
    """

    def pad_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "ids"):
            n_tokens = chunk["n_tokens"].to_numpy()
            n_padding = np.where(np.bitwise_count(n_tokens) == 1, 0, seq_len - n_tokens)
            ids = get_bytes_and_offsets(chunk["ids"])[0].view("<i4")
            padded = np.insert(ids, np.repeat(np.cumsum(n_tokens), n_padding), pad_id)
            yield chunk.set_column(
                2, "ids", list_column(padded, lengths_to_offsets(n_tokens + n_padding))
            )

    segment_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(segment_struct)).alias("pieces"),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    ).mapInArrow(pad_sequences, SEQUENCE_SCHEMA)


def _compute_partition_offsets(tokenized: DataFrame) -> np.ndarray:
    """Return each partition's global token offset, collecting only one total per partition."""
    totals = dict(tokenized.groupBy("partition").sum("doc_tokens").collect())
    return lengths_to_offsets(
        np.array([totals.get(i, 0) for i in range(max(totals, default=0))], int)
    )


def _split_into_segments(
    documents: pa.RecordBatch,
    partition_offsets: np.ndarray,
    seq_len: int,
    storage_dtype: str,
) -> pa.RecordBatch:
    partition_id, tokens_before, doc_tokens = (
        documents[name].to_numpy()
        for name in ("partition", "tokens_before", "doc_tokens")
    )
    doc_start = partition_offsets[partition_id] + tokens_before
    doc_end = doc_start + doc_tokens
    n_segments = (doc_end - 1) // seq_len - doc_start // seq_len + 1
    doc_idx = np.repeat(np.arange(len(documents)), n_segments)
    sequence_id = concat_ranges(doc_start // seq_len, n_segments)
    start = np.maximum(doc_start[doc_idx], sequence_id * seq_len)
    end = np.minimum(doc_end[doc_idx], (sequence_id + 1) * seq_len)
    ids = get_bytes_and_offsets(documents["ids"])[0].view(storage_dtype).astype("<u4")
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"].take(doc_idx),
            "start": start - doc_start[doc_idx],
            "length": end - start,
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": sequence_id,
            "offset": start % seq_len,
            "ids": binary_column(ids, lengths_to_offsets(end - start)),
        }
    )

"""Toxicity scoring with logistic regression on hashed unigrams, bigrams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., KDD 2013), which uses per-coordinate
learning rates. L1 regularization keeps most weights at zero, so the model is small.
Shards are trained in parallel, and their optimizer states are averaged after every epoch.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columnar import (
    SPLIT_AT_PUNCTUATION,
    GOLDEN_RATIO_64,
    binary_column,
    get_bytes_and_offsets,
    iter_chunks,
    distinct_per_row,
    offsets_to_row_indices,
    splitmix64,
    word_hashes,
)
from shelfrank.llm.frames import (
    broadcast_object,
    select_id_and_text,
    deterministic_uniform,
)

# Texts with more features than this are scaled down to the same L2 norm.
UNSCALED_FEATURES = 300
# The optimizer state is split into this many blocks, each averaged in a separate task.
STATE_BLOCKS = 64


@dataclass(frozen=True)
class ToxicitySettings:
    """Feature hashing options, FTRL-proximal hyperparameters and the training sample limit."""

    feature_bits: int = 22
    # Distances at which two words form a feature: 1 is a bigram, 2 skips one word.
    pair_distances: tuple[int, ...] = (1, 2)
    # Pairs are numerous and sparse, so each needs more evidence than a word for a nonzero weight.
    pair_value: float = 0.25
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.1
    epochs: int = 3
    max_examples: int = 40_000
    shard_examples: int = 8_000

    def __post_init__(self):
        positive_params = (
            self.alpha,
            self.beta,
            self.epochs,
            self.max_examples,
            self.shard_examples,
        )
        if (
            min(*positive_params, *self.pair_distances) <= 0
            or not 8 <= self.feature_bits <= 26
        ):
            raise ValueError(
                f"rates and counts must be > 0, and feature_bits 8 to 26: {self}"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model that stores the nonzero `weights` and their feature indices, `coordinates`."""

    settings: ToxicitySettings
    coordinates: np.ndarray
    weights: np.ndarray


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model for `labels.toxic` on the full text of at most `settings.max_examples` documents.

    Sampling takes the labels with the smallest `doc_id` hashes, so it preserves the class balance
    and does not depend on partitioning. Null labels and labels with a null id are ignored, and
    conflicting labels resolve to toxic. With no training examples, every text scores 0.5.
    """
    valid_labels = labels.select(F.col("doc_id").cast("long"), "toxic").dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("boolean").alias("toxic")
    )
    n_labels = doc_labels.count()
    limit = settings.max_examples
    sort_key = deterministic_uniform("doc_id")
    # Pre-filter, otherwise every task would send its top `limit` rows to a single partition.
    sample = (
        doc_labels.filter(sort_key * n_labels < 2 * limit)
        .orderBy(sort_key)
        .limit(limit)
    )
    n_shards = max(1, math.ceil(min(n_labels, limit) / settings.shard_examples))
    examples = (
        select_id_and_text(documents)
        .join(F.broadcast(sample), "doc_id")
        .repartitionById(n_shards, F.pmod(F.hash("doc_id"), n_shards))
        .sortWithinPartitions(sort_key, "text")
        .persist(StorageLevel.DISK_ONLY)
    )
    state = np.zeros((2, 2**settings.feature_bits), np.float32)
    try:
        for _ in range(settings.epochs):
            state = _run_epoch(examples, state, settings)
    finally:
        examples.unpersist()
    weights = _compute_weights(*state, settings)
    return ToxicityModel(settings, np.flatnonzero(weights), weights[weights != 0])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that its full text is toxic.

    A null or empty text gets the model's base rate. Duplicate rows and rows with a null `doc_id`
    are all scored. Other columns are ignored. No shuffle is required.
    """
    model_bc = broadcast_object(documents.sparkSession, model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settings = model_bc.value.settings
        weights = np.zeros(2**settings.feature_bits, np.float32)
        weights[model_bc.value.coordinates] = model_bc.value.weights
        for chunk in iter_chunks(batches):
            indices, values, offsets = extract_hashed_features(chunk["text"], settings)
            margins = np.add.reduceat(
                weights[indices] * values, offsets[:-1], dtype=float
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "score": _sigmoid(margins)}
            )

    return select_id_and_text(documents).mapInArrow(
        score_partition, "doc_id long, score double"
    )


def extract_hashed_features(
    texts: pa.Array, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct features in CSR format: indices, values and row offsets.

    Index 0 is the intercept. Words hash to the lower half of the feature space, pairs to the upper.
    """
    words, word_offsets = word_hashes(texts, SPLIT_AT_PUNCTUATION)
    text_idx = offsets_to_row_indices(word_offsets)
    rows = [np.arange(len(texts)), text_idx]
    hashes = [np.zeros(len(texts), np.uint64), words >> 1]
    for distance in settings.pair_distances:
        in_same_text = text_idx[distance:] == text_idx[:-distance]
        pairs = splitmix64(
            words[:-distance] * GOLDEN_RATIO_64 + words[distance:] + distance
        )
        rows.append(text_idx[distance:][in_same_text])
        hashes.append(pairs[in_same_text] | 2**63)
    indices, offsets = distinct_per_row(
        np.concatenate(rows), np.concatenate(hashes), settings.feature_bits, len(texts)
    )
    counts = np.diff(offsets)
    values = np.repeat(
        np.sqrt(np.minimum(1, UNSCALED_FEATURES / counts), dtype=np.float32), counts
    )
    values[indices >= 2 ** (settings.feature_bits - 1)] *= settings.pair_value
    values[offsets[:-1]] = 1
    return indices.view(np.int64), values, offsets


def _run_epoch(
    examples: DataFrame, state: np.ndarray, settings: ToxicitySettings
) -> np.ndarray:
    """Train each shard for one epoch starting from `state`, and return the averaged state."""
    state_bc = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = state_bc.value.copy()
        for chunk in iter_chunks(batches):
            _apply_ftrl_updates(chunk, local_state, settings)
        blocks = binary_column(
            local_state.ravel(),
            np.arange(0, local_state.size + 1, local_state.size // STATE_BLOCKS),
        )
        yield pa.record_batch({"block": np.arange(STATE_BLOCKS), "state": blocks})

    def average_states(shards: pa.Table) -> pa.Table:
        states = get_bytes_and_offsets(shards["state"].combine_chunks())[0].view(
            np.float32
        )
        mean = (
            states.reshape(len(shards), -1).mean(axis=0, dtype=float).astype(np.float32)
        )
        return pa.table({"block": shards["block"][:1], "state": [mean.tobytes()]})

    schema = "block long, state binary"
    averaged = (
        examples.mapInArrow(train_shard, schema)
        .groupBy("block")
        .applyInArrow(average_states, schema)
    )
    try:
        blocks = b"".join(block.state for block in sorted(averaged.collect()))
    finally:
        state_bc.destroy()
    return np.frombuffer(blocks, np.float32).reshape(state.shape) if blocks else state


def _apply_ftrl_updates(
    examples: pa.RecordBatch, state: np.ndarray, settings: ToxicitySettings
) -> None:
    """Update the adjusted and squared gradient sums in `state` in place, one example at a time."""
    all_grad_sums, all_sq_sums = state
    indices, values, offsets = extract_hashed_features(examples["text"], settings)
    for (start, end), is_toxic in zip(pairwise(offsets), examples["toxic"].to_pylist()):
        active_indices = indices[start:end]
        active_values = values[start:end]
        grad_sums = all_grad_sums[active_indices]
        sq_sums = all_sq_sums[active_indices]
        weights = _compute_weights(grad_sums, sq_sums, settings)
        gradient = (_sigmoid(weights @ active_values) - is_toxic) * active_values
        all_sq_sums[active_indices] = new_sq_sums = sq_sums + gradient**2
        sigma = (np.sqrt(new_sq_sums) - np.sqrt(sq_sums)) / settings.alpha
        all_grad_sums[active_indices] = grad_sums + gradient - sigma * weights


def _compute_weights(
    grad_sums: np.ndarray, sq_sums: np.ndarray, settings: ToxicitySettings
) -> np.ndarray:
    soft_thresholded = grad_sums - np.clip(grad_sums, -settings.l1, settings.l1)
    return -soft_thresholded / (
        (settings.beta + np.sqrt(sq_sums)) / settings.alpha + settings.l2
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)

"""Subword segmentation lattices, scored with the forward algorithm."""

import base64
from collections.abc import Sequence
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfrank.llm.columnar import (
    SPACE,
    get_bytes_and_offsets,
    concat_ranges,
    iter_run_slices,
)

# Sentinel after each word in a lattice. Words never contain it, and pieces that do never match.
END_OF_WORD = ord("\n")


class PieceTrie:
    """A trie over a byte-string vocabulary, with vectorized traversal from many positions."""

    def __init__(self, pieces: Sequence[bytes]):
        if not {bytes([byte]) for byte in range(256)} <= set(pieces):
            raise ValueError(
                "the vocabulary must hold every single byte, so that any text fits it"
            )
        # Node 0 is the root. Other nodes are numbered in insertion order of their incoming edges.
        edges: dict[int, int] = {}
        piece_by_node: dict[int, int] = {}
        for piece_id, piece in enumerate(pieces):
            if END_OF_WORD not in piece:
                node = 0
                for byte in piece:
                    node = edges.setdefault(node * 256 + byte, len(edges) + 1)
                piece_by_node[node] = piece_id
        self.n_pieces = len(pieces)
        self.edges = pd.Index(list(edges))
        self.piece_at = np.array(
            [piece_by_node.get(node, -1) for node in range(len(edges) + 1)]
        )

    @classmethod
    def from_rank_file(cls, path: str) -> "PieceTrie":
        """Read a `.tiktoken` file, where each line starts with a Base64-encoded piece."""
        return cls(
            [base64.b64decode(piece) for piece in Path(path).read_bytes().split()[::2]]
        )

    def follow(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the child node for each (node, byte) pair, or 0 if there is no such edge."""
        return self.edges.get_indexer(nodes * 256 + next_bytes) + 1


class Lattice:
    """All occurrences of vocabulary pieces in a batch of words, each prefixed with a space.

    Words are processed together. Each step holds pieces with the same length and the same start
    offset in their words, so no two share a node and the step is a single array operation.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = get_bytes_and_offsets(words)
        lengths = np.diff(offsets)
        self.first = offsets[:-1] + 2 * np.arange(len(words))
        self.last = self.first + lengths + 1
        self.n_nodes = len(data) + 2 * len(words)
        padded_bytes = np.full(self.n_nodes, END_OF_WORD, np.uint8)
        padded_bytes[self.first] = SPACE
        padded_bytes[concat_ranges(self.first + 1, lengths)] = data

        depth = concat_ranges(0, lengths + 2).astype(
            np.min_scalar_type(lengths.max(initial=0) + 2)
        )
        active_starts = np.argsort(depth, kind="stable")
        nodes = np.zeros(self.n_nodes, int)
        steps = []
        for length in count(1):
            nodes = trie.follow(nodes, padded_bytes[active_starts + length - 1])
            active_starts = active_starts[nodes > 0]
            nodes = nodes[nodes > 0]
            if not len(active_starts):
                break
            pieces = trie.piece_at[nodes]
            starts = active_starts[pieces >= 0]
            pieces = pieces[pieces >= 0]
            for run in iter_run_slices(depth[starts]):
                steps.append((starts[run], starts[run] + length, pieces[run]))
        self.steps = sorted(steps, key=lambda step: depth[step[0][0]])

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalized over all its segmentations.

        `log_probabilities` has one row per piece and, optionally, one column per model.
        """
        return self._sum_paths(self.first, self.steps, log_probabilities)[self.last]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count with the forward-backward algorithm."""
        reverse_steps = [
            (ends, starts, pieces) for starts, ends, pieces in reversed(self.steps)
        ]
        forward = self._sum_paths(self.first, self.steps, log_probabilities)
        backward = self._sum_paths(self.last, reverse_steps, log_probabilities)
        backward += np.repeat(
            np.log(word_counts) - forward[self.last], self.last - self.first + 1
        )
        starts, ends, pieces = map(np.concatenate, zip(*self.steps))
        edge_counts = np.exp(
            forward[starts] + log_probabilities[pieces] + backward[ends]
        )
        return np.bincount(pieces, edge_counts, len(log_probabilities))

    def _sum_paths(
        self, start_nodes: np.ndarray, steps: list, weights: np.ndarray
    ) -> np.ndarray:
        sums = np.full((self.n_nodes, *weights.shape[1:]), -np.inf, weights.dtype)
        sums[start_nodes] = 0
        for sources, targets, pieces in steps:
            path_scores = sums.take(sources, axis=0) + weights.take(pieces, axis=0)
            sums[targets] = np.logaddexp(sums.take(targets, axis=0), path_scores)
        return sums

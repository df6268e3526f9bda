"""Linear algebra for one implicit-feedback ALS step over a task's batch of ratings.

The model follows Hu, Koren and Volinsky (ICDM 2008). A rating r has confidence 1 + c, with
c = alpha * |r|, and preference p = 1 if r > 0, else 0. Given the fixed factors y and their Gram
matrix G, the optimal factor vector x for an id with n positive ratings solves

    (G + sum(c * y * y') + reg_param * n * I) x = sum((1 + c) * p * y).

Every rating-dependent term is additive, so partial sums from different tasks can be merged. This
allows the ratings of a popular product to be distributed across the cluster.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shelfrank.settings import ModelSettings

# Ratings per batch, sized so that their factor vectors fit in the CPU cache.
RATINGS_PER_STEP = 2_048


class Runs(NamedTuple):
    """Ratings grouped into contiguous runs, one per id to solve for, with lengths in `sizes`.

    `partners` holds each rating's row index into the fixed factor matrix.
    """

    sizes: np.ndarray
    partners: np.ndarray
    ratings: np.ndarray

    def transposed(self, n_partners: int) -> "Runs":
        """Transpose the sparse rating matrix, regrouping the ratings by partner."""
        order = _stable_argsort(self.partners)
        run_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)
        sizes = np.bincount(self.partners, minlength=n_partners)
        return Runs(sizes, run_ids[order], self.ratings[order])

    def by_size(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (run ids, rating index matrix) for batches of non-empty, equal-length runs."""
        starts = np.cumsum(self.sizes) - self.sizes
        order = _stable_argsort(self.sizes)
        group_starts = np.flatnonzero(np.diff(self.sizes[order], prepend=0))
        for group_start, group_end in pairwise([*group_starts.tolist(), len(order)]):
            offsets = np.arange(self.sizes[order[group_start]])
            batch_size = max(1, RATINGS_PER_STEP // len(offsets))
            for batch_start in range(group_start, group_end, batch_size):
                run_ids = order[batch_start : min(batch_start + batch_size, group_end)]
                yield run_ids, starts[run_ids, None] + offsets

    def condensed(self) -> tuple["Runs", np.ndarray]:
        """Deduplicate single-rating runs, returning all remaining runs and their multiplicities."""
        is_singleton = self.sizes == 1
        singleton_mask = np.repeat(is_singleton, self.sizes)
        singleton_idx = np.flatnonzero(singleton_mask)
        other_idx = np.flatnonzero(~singleton_mask)
        rating_values, rating_codes = np.unique(
            self.ratings[singleton_idx], return_inverse=True
        )
        keys = (
            self.partners[singleton_idx].astype(np.int64) * len(rating_values)
            + rating_codes
        )
        keys, counts = np.unique(keys, return_counts=True)
        partners, rating_codes = np.divmod(keys, len(rating_values))
        sizes = self.sizes[~is_singleton]
        runs = Runs(
            np.append(sizes, np.ones_like(counts)),
            np.append(self.partners[other_idx], partners),
            np.append(self.ratings[other_idx], rating_values[rating_codes]),
        )
        return runs, np.append(np.ones(len(sizes)), counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-rating `values` within each run."""
        run_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)
        return np.bincount(run_ids, values, minlength=len(self.sizes))


def sufficient_stats_width(rank: int) -> int:
    """Return the width of a statistics row: upper triangle, right-hand side, n and a loss term."""
    return rank * (rank + 1) // 2 + rank + 2


def compute_sufficient_stats(
    runs: Runs,
    factors: np.ndarray,
    model: ModelSettings,
    copies: np.ndarray | None = None,
) -> np.ndarray:
    """Compute per-run sufficient statistics from fixed `factors`, weighted by `copies` if given."""
    rank = factors.shape[1]
    upper_idx = np.flatnonzero(np.triu(np.ones((rank, rank))))
    multiplicity = 1.0 if copies is None else copies.take(runs.partners)
    extra_confidence, target = (
        weights * multiplicity for weights in rating_weights(runs.ratings, model)
    )
    n_positive = (runs.ratings > 0) * multiplicity
    # The loss term is the loss at x = 0 plus these ratings' share of fixed-factor regularisation.
    penalty = model.reg_param * np.einsum("ij,ij->i", factors, factors)

    sums = np.zeros((len(runs.sizes), sufficient_stats_width(rank)))
    sums[:, -2] = runs.totals(n_positive)
    sums[:, -1] = runs.totals(target + n_positive * penalty.take(runs.partners))
    for run_ids, rating_idx in runs.by_size():
        y = factors.take(runs.partners.take(rating_idx), axis=0)
        weighted_gram = (
            np.einsum("nkr,nk->nkr", y, extra_confidence.take(rating_idx)).mT @ y
        )
        sums[run_ids, : len(upper_idx)] = weighted_gram.reshape(len(run_ids), -1).take(
            upper_idx, axis=1
        )
        sums[run_ids, len(upper_idx) : -2] = (target.take(rating_idx)[:, None] @ y)[
            :, 0
        ]
    return sums


def build_normal_equations(
    sums: np.ndarray, gram: np.ndarray, model: ModelSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Build the matrix and right-hand side for each row of fully aggregated statistics."""
    rank = len(gram)
    upper_idx = np.triu_indices(rank)
    diag_idx = np.arange(rank)
    triangle, rhs, n_positive, _ = np.split(sums, [-rank - 2, -2, -1], axis=1)
    lhs = np.empty((len(sums), rank, rank))
    lhs[:, *upper_idx] = lhs[:, *upper_idx[::-1]] = triangle
    lhs += gram
    # Clamp n to at least 1 to keep the matrix nonsingular; with n = 0 the solution is zero anyway.
    lhs[:, diag_idx, diag_idx] += model.reg_param * np.maximum(n_positive, 1)
    return lhs, rhs


def solve_from_stats(
    sums: np.ndarray, gram: np.ndarray, model: ModelSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal factors and loss contribution per row of fully aggregated statistics."""
    lhs, rhs = build_normal_equations(sums, gram, model)
    solutions = np.linalg.solve(lhs, rhs[..., None])[..., 0]
    return solutions, sums[:, -1] - np.einsum("ij,ij->i", solutions, rhs)


def solve_from_ratings(
    runs: Runs, factors: np.ndarray, model: ModelSettings
) -> np.ndarray:
    """Solve for each run's factor vector, given all ratings of its id and all fixed `factors`.

    Most customers have few ratings. In the eigenbasis of G, the Gram and regularisation terms are
    diagonal, so a system with one equation per rating gives the same solution at much lower cost.
    """
    rank = factors.shape[1]
    eigenvalues, eigenvectors = np.linalg.eigh(factors.T @ factors)
    rotated = factors @ eigenvectors
    extra_confidence, target = rating_weights(runs.ratings, model)
    n_positive = np.maximum(runs.totals(runs.ratings > 0), 1)

    solutions = np.zeros((len(runs.sizes), rank))
    for run_ids, rating_idx in runs.by_size():
        y = rotated.take(runs.partners.take(rating_idx), axis=0)
        c = extra_confidence.take(rating_idx)[..., None]
        rhs = target.take(rating_idx)[..., None]
        diagonal = eigenvalues + model.reg_param * n_positive[run_ids, None]
        scaled = np.einsum("nkr,nr->nkr", y, 1 / diagonal).mT
        if rating_idx.shape[1] < rank:
            x_rotated = scaled @ np.linalg.solve(
                np.eye(rating_idx.shape[1]) + c * (y @ scaled), rhs
            )
        else:
            x_rotated = np.linalg.solve(np.eye(rank) + scaled @ (c * y), scaled @ rhs)
        solutions[run_ids] = x_rotated[..., 0] @ eigenvectors.T
    return solutions


def compute_score_contributions(
    runs: Runs, factors: np.ndarray, candidate_idx: np.ndarray, model: ModelSettings
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Decompose each run's predicted candidate scores into per-rating contributions.

    `candidate_idx` holds one row of indices into `factors` per run. Yields each `by_size` batch
    with its contributions, indexed by run, rating and candidate. As in `solve_from_ratings`, short
    runs need only one equation per rating.
    """
    rank = factors.shape[1]
    eigenvalues, eigenvectors = np.linalg.eigh(factors.T @ factors)
    rotated = factors @ eigenvectors
    extra_confidence, target = rating_weights(runs.ratings, model)
    n_positive = np.maximum(runs.totals(runs.ratings > 0), 1)

    for run_ids, rating_idx in runs.by_size():
        y = rotated.take(runs.partners[rating_idx], axis=0)
        c = extra_confidence[rating_idx, None]
        inv_diagonal = 1 / (
            eigenvalues + model.reg_param * n_positive[run_ids, None, None]
        )
        scaled = (c * y * inv_diagonal).mT
        candidates = (rotated.take(candidate_idx[run_ids], axis=0) * inv_diagonal).mT
        if rating_idx.shape[1] < rank:
            similarities = np.linalg.solve(
                np.eye(rating_idx.shape[1]) + y @ scaled, y @ candidates
            )
        else:
            similarities = y @ np.linalg.solve(np.eye(rank) + scaled @ y, candidates)
        yield run_ids, rating_idx, target[rating_idx, None] * similarities


def rating_weights(
    ratings: np.ndarray, model: ModelSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return c and (1 + c) * p for each rating."""
    extra_confidence = model.alpha * np.abs(ratings.astype(np.float64))
    return extra_confidence, (1 + extra_confidence) * (ratings > 0)


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Argsort in the narrowest dtype, as NumPy sorts integers of up to 16 bits in linear time."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )

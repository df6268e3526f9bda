"""Executor-side maximum inner product search between two batches of vectors."""

from collections.abc import Callable, Iterator

import numpy as np

# Scores per batch, sized to stay in the CPU cache during ranking.
CELLS_PER_STEP = 1 << 18
# Keep candidates within this margin of the top-k threshold, as a fraction of the maximum possible
# score. The margin far exceeds any error from float32 arithmetic or score rounding.
SCREENING_MARGIN = 1e-4
# The top-k threshold is derived from the maxima of k times this many score groups.
GROUPS_PER_PLACE = 4
# Pruned search splits the right vectors into this many tiers by descending norm, with a minimum
# tier size of k * TIER_SIZE_PER_PLACE.
N_TIERS, TIER_SIZE_PER_PLACE = 16, 10
# Pruning assumes no cosine exceeds both this value and that of the previous tier's best match.
LEAST_COSINE_BOUND = 0.7

# Row and column indices into a score matrix.
CellIndices = tuple[np.ndarray, np.ndarray]


def iter_score_batches(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the pairwise dot products of `left` and `right` rows, in batches of left rows."""
    batch_size = max(8, CELLS_PER_STEP // len(right))
    for start in range(0, len(left), batch_size):
        batch = slice(start, min(start + batch_size, len(left)))
        yield batch, left[batch] @ right.T


def select_batch_cells(cells: CellIndices, batch: slice) -> CellIndices:
    """Return batch-relative indices of the cells in `batch`. `cells` must be sorted by row."""
    rows, columns = cells
    in_batch = slice(*np.searchsorted(rows, [batch.start, batch.stop]))
    return rows[in_batch] - batch.start, columns[in_batch]


def top_k_indices_per_row(
    rows: np.ndarray, values: np.ndarray, count: int
) -> np.ndarray:
    """Return indices of each row's top `count` values, given sorted `rows`. Ties keep input order."""
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    sizes = np.diff(starts, append=len(rows))
    is_filled = np.arange(sizes.max(initial=0)) < sizes[:, None]
    # Sorting per row is faster than one global sort. The NaN padding sorts last.
    padded = np.full(is_filled.shape, np.nan)
    padded[is_filled] = -values
    order = np.argsort(padded, axis=1, kind="stable")[:, :count]
    return (starts[:, None] + order)[is_filled[:, :count]]


def best_matches(
    left: np.ndarray,
    right: np.ndarray,
    count: int,
    finish: Callable[[np.ndarray], np.ndarray] = np.asarray,
    barred: CellIndices | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and scores of the top `count` right vectors per left vector, best first.

    A score is `finish` applied to the dot product, or -inf for cells excluded by `barred`. The
    float32 matrix product only selects candidates, as its rounding can depend on a vector's
    position. Candidates are rescored pairwise, so identical vectors tie exactly and the lower index
    ranks first.
    """
    count = min(count, len(right))
    left_scaled = _normalize_vectors(left, np.linalg.norm(left, axis=1, keepdims=True))
    right_scaled = _normalize_vectors(right, np.linalg.norm(right, axis=1).max())
    indices, scores = [], []
    for batch, approx_scores in iter_score_batches(left_scaled, right_scaled):
        if barred is not None:
            approx_scores[select_batch_cells(barred, batch)] = -np.inf
        candidates = np.flatnonzero(
            approx_scores >= _top_k_lower_bound(approx_scores, count) - SCREENING_MARGIN
        )
        rows, columns = np.divmod(candidates, len(right))
        exact_scores = finish(
            _row_dots(left[batch].take(rows, 0), right.take(columns, 0))
        )
        exact_scores[np.isneginf(approx_scores.take(candidates))] = -np.inf
        top_k_idx = top_k_indices_per_row(rows, exact_scores, count).reshape(-1, count)
        indices.append(columns[top_k_idx])
        scores.append(exact_scores[top_k_idx])
    return np.vstack(indices), np.vstack(scores)


def score_by_norm_tier(
    queries: np.ndarray, sorted_vectors: np.ndarray, count: int
) -> tuple[list[tuple[np.ndarray, int, np.ndarray]], np.ndarray]:
    """Score unit-norm queries against tiers of vectors sorted by descending norm, with pruning.

    Each dot product is a norm times a cosine. A query is pruned once the next tier's largest-norm
    vector would need a cosine above the heuristic bound to beat the query's `count`-th best score.
    Returns (active rows, column offset, scores) per tier, and each query's `count`-th best score.
    """
    tier_size = max(len(sorted_vectors) // N_TIERS, TIER_SIZE_PER_PLACE * count)
    norms = np.linalg.norm(sorted_vectors, axis=1)
    top_scores = np.full((len(queries), count), -np.inf, dtype=queries.dtype)
    cosine_bound = np.full(len(queries), LEAST_COSINE_BOUND)
    active_rows, tiers = np.arange(len(queries)), []
    for start in range(0, len(sorted_vectors), tier_size):
        active_rows = active_rows[
            cosine_bound[active_rows] * norms[start] >= top_scores[active_rows, 0]
        ]
        scores = queries[active_rows] @ sorted_vectors[start : start + tier_size].T
        tiers.append((active_rows, start, scores))

        max_idx = scores.argmax(axis=1)
        tier_max = scores[np.arange(len(active_rows)), max_idx]
        cosine_bound[active_rows] = np.maximum(
            LEAST_COSINE_BOUND, _normalize_vectors(tier_max, norms[start + max_idx])
        )
        improved = tier_max > top_scores[active_rows, 0]
        merged_scores = np.hstack([top_scores[active_rows[improved]], scores[improved]])
        top_scores[active_rows[improved]] = np.partition(merged_scores, -count, axis=1)[
            :, -count:
        ]
    return tiers, top_scores[:, 0]


def likely_matches(
    left: np.ndarray,
    right: np.ndarray,
    count: int,
    finish: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate `best_matches` using only the pairs scored by `score_by_norm_tier`.

    A pruned right vector scores at most 1 / `LEAST_COSINE_BOUND` times the lowest returned score.
    """
    count = min(count, len(right))
    norms = np.linalg.norm(right, axis=1)
    norm_order = np.argsort(-norms, kind="stable")
    sorted_vectors = _normalize_vectors(right[norm_order], norms.max())
    indices, scores = [], []
    batch_size = max(8, N_TIERS * CELLS_PER_STEP // len(right))
    for batch in np.split(left, range(batch_size, len(left), batch_size)):
        queries = _normalize_vectors(
            batch, np.linalg.norm(batch, axis=1, keepdims=True)
        )
        tiers, thresholds = score_by_norm_tier(queries, sorted_vectors, count)
        candidates = []
        for active_rows, start, approx_scores in tiers:
            cells = np.flatnonzero(
                approx_scores >= thresholds[active_rows, None] - SCREENING_MARGIN
            )
            rows, columns = np.divmod(cells, approx_scores.shape[1])
            candidates.append(
                active_rows[rows] * len(right) + norm_order[start + columns]
            )
        rows, columns = np.divmod(np.sort(np.concatenate(candidates)), len(right))
        exact_scores = finish(_row_dots(batch.take(rows, 0), right.take(columns, 0)))
        top_k_idx = top_k_indices_per_row(rows, exact_scores, count).reshape(-1, count)
        indices.append(columns[top_k_idx])
        scores.append(exact_scores[top_k_idx])
    return np.vstack(indices), np.vstack(scores)


def round_half_away(values: np.ndarray, decimals: int) -> np.ndarray:
    """Round half away from zero, matching Spark."""
    scale = 10**decimals
    # Adding 0.0 normalizes -0.0 to 0.0.
    return np.trunc(values * scale + np.copysign(0.5, values)) / scale + 0.0


def rank_target_scores(
    left: np.ndarray, targets: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Score each left vector against its target row and count the right vectors that score higher.

    As in `best_matches`, near-ties are rescored pairwise.
    """
    scores = _row_dots(left, targets)
    margins = SCREENING_MARGIN * _row_dots(np.abs(left), np.abs(targets))
    n_higher = np.zeros(len(left), dtype=np.int64)
    for batch, approx_scores in iter_score_batches(left, right):
        diff = approx_scores - scores[batch, None]
        margin = margins[batch, None]
        rows, columns = np.divmod(np.flatnonzero(np.abs(diff) <= margin), len(right))
        is_higher = (
            _row_dots(left[batch].take(rows, 0), right.take(columns, 0))
            > scores[batch][rows]
        )
        n_higher[batch] = (diff > margin).sum(axis=1) + np.bincount(
            rows[is_higher], minlength=len(diff)
        )
    return scores, n_higher


def _row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _normalize_vectors(vectors: np.ndarray, length: np.ndarray) -> np.ndarray:
    return (vectors / np.where(length > 0, length, 1)).astype(np.float32)


def _top_k_lower_bound(scores: np.ndarray, count: int) -> np.ndarray:
    """Return a lower bound, usually tight, on each row's `count`-th highest score."""
    n_rows, n_cols = scores.shape
    n_groups = min(GROUPS_PER_PLACE * count, n_cols)
    maxima = (
        scores[:, : n_cols - n_cols % n_groups]
        .reshape(n_rows, -1, n_groups)
        .max(axis=1)
    )
    return np.partition(maxima, -count, axis=1)[:, [-count]]

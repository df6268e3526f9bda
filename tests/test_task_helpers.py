"""Property-based tests of executor-side numeric helpers against naive implementations."""

from collections import Counter
from itertools import combinations, product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from shelfrank.functions import least_squares, matching, overlaps
from shelfrank.functions.least_squares import (
    Runs,
    compute_sufficient_stats,
    solve_from_ratings,
    solve_from_stats,
)
from shelfrank.settings import ModelSettings
from tests.brute_force import solve_vectors

deterministic = settings(deadline=None, derandomize=True, database=None)
# Coarse values avoid rounding error in scores and often produce ties and zero vectors.
COARSE_VECTORS = arrays(
    float,
    st.tuples(st.integers(1, 30), st.just(3)),
    elements=st.sampled_from([-1, 0, 0.5, 2]),
)


@deterministic
@given(COARSE_VECTORS, COARSE_VECTORS, st.integers(1, 12), st.sampled_from([0, 0.3, 1]))
def test_best_matches_agrees_with_full_sort(left, right, k, excluded_fraction):
    is_excluded = (
        np.random.default_rng(0).random((len(left), len(right))) < excluded_fraction
    )
    scores = np.where(is_excluded, -np.inf, left @ right.T)
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    with patch.object(matching, "CELLS_PER_STEP", 1):
        indices, top_scores = matching.best_matches(
            left, right, k, barred=np.nonzero(is_excluded)
        )
    assert indices.tolist() == expected.tolist()
    assert top_scores.tolist() == np.take_along_axis(scores, expected, axis=1).tolist()


@deterministic
@given(st.integers(0, 1_000), st.sampled_from([1e-30, 1, 1e30]))
def test_ranking_resolves_differences_below_single_precision(seed, scale):
    rng = np.random.default_rng(seed)
    left = rng.normal(size=(5, 32)) * scale
    right = (rng.normal(size=32) + 1e-9 * rng.normal(size=(200, 32))) * scale
    indices, _ = matching.best_matches(left, right, 10)
    assert indices.tolist() == np.argsort(-left @ right.T, axis=1)[:, :10].tolist()


@deterministic
@given(COARSE_VECTORS, COARSE_VECTORS)
def test_target_rank_counts_only_strictly_higher_scores_at_any_margin(left, right):
    right = np.vstack([right, right * 2.0**-140])
    targets = np.resize(right, left.shape)
    scores, n_higher = matching.rank_target_scores(left, targets, right)
    assert scores.tolist() == (left * targets).sum(axis=1).tolist()
    assert n_higher.tolist() == (left @ right.T > scores[:, None]).sum(axis=1).tolist()


@deterministic
@given(st.lists(st.lists(st.sampled_from([-np.inf, 0, 1, np.nan]))), st.integers(1, 4))
def test_top_k_indices_handles_ragged_rows(ragged_rows, k):
    row_ids = np.repeat(
        np.arange(len(ragged_rows)),
        np.array([len(row) for row in ragged_rows], dtype=int),
    )
    values = np.array(sum(ragged_rows, []), dtype=float)
    order = np.lexsort((-values, row_ids))
    expected = [
        idx
        for row_id in range(len(ragged_rows))
        for idx in order[row_ids == row_id][:k]
    ]
    assert matching.top_k_indices_per_row(row_ids, values, k).tolist() == expected


def test_identical_vectors_tie_regardless_of_position():
    rng = np.random.default_rng(1)
    left = rng.normal(size=(19, 32))
    right = np.tile(rng.normal(size=32), (1_003, 1))
    indices, scores = matching.best_matches(left, right, len(right))
    assert (indices == np.arange(len(right))).all() and (scores == scores[:, :1]).all()
    assert matching.best_matches(left[-1:], right[:1], 1)[1] == scores[-1, 0]


@deterministic
@given(
    st.lists(
        st.dictionaries(st.integers(0, 8), st.integers(-1, 5), min_size=1), min_size=1
    )
)
def test_ratings_and_stats_solvers_match_dense_solution(histories):
    config = ModelSettings(rank=4)
    vectors = np.random.default_rng(2).normal(size=(9, config.rank))
    ratings = {
        (user, item): rating
        for user, history in enumerate(histories)
        for item, rating in history.items()
    }
    expected = list(solve_vectors(ratings, dict(enumerate(vectors)), config).values())

    sizes = [len(history) for history in histories]
    item_indices = [item for _, item in ratings]
    runs = Runs(*map(np.array, (sizes, item_indices, list(ratings.values()))))
    with patch.object(least_squares, "RATINGS_PER_STEP", 4):
        assert np.allclose(solve_from_ratings(runs, vectors, config), expected)
        stats = compute_sufficient_stats(
            runs.transposed(len(vectors)).transposed(len(sizes)), vectors, config
        )
    assert np.allclose(
        solve_from_stats(stats, vectors.T @ vectors, config)[0], expected
    )


@deterministic
@given(
    st.lists(
        st.dictionaries(st.integers(0, 1), st.integers(-1, 1), min_size=1), min_size=1
    )
)
def test_deduplicating_single_rating_histories_preserves_sufficient_stats(histories):
    config = ModelSettings(rank=4)
    vectors = np.random.default_rng(2).normal(size=(2, 4))
    entries = [entry for history in histories for entry in history.items()]
    runs = Runs(np.array([len(history) for history in histories]), *np.array(entries).T)

    def compute_product_stats(runs: Runs, weights=None) -> np.ndarray:
        return compute_sufficient_stats(
            runs.transposed(2),
            solve_from_ratings(runs, vectors, config),
            config,
            weights,
        )

    deduplicated, weights = runs.condensed()
    distinct_singletons = {
        entry for history in histories if len(history) == 1 for entry in history.items()
    }
    assert (deduplicated.sizes == 1).sum() == len(
        distinct_singletons
    ) and weights.sum() == len(histories)
    assert np.allclose(
        compute_product_stats(deduplicated, weights), compute_product_stats(runs)
    )


BASKETS = st.dictionaries(
    st.sampled_from([0, 1, 2, 3, 4, 2**31 - 1]),
    st.tuples(st.integers(-1, 1), st.integers(4, 5)),
)


@deterministic
@given(st.lists(st.tuples(BASKETS, st.integers(0, 6))))
def test_count_overlaps_matches_brute_force(baskets):
    tiles, expected = [], Counter()
    for basket, split_idx in baskets:
        entries = [(item, *review) for item, review in basket.items()]
        left = entries[:split_idx]
        right = entries[split_idx:]
        tiles.append({"left": left, "right": right})
        for entry_a, entry_b in map(
            sorted, product(left, right) if right else combinations(left, 2)
        ):
            expected[entry_a[0], entry_b[0], "n_both"] += 1
            expected[entry_a[0], entry_b[0], "n_same_day"] += entry_a[1] == entry_b[1]
            expected[entry_a[0], entry_b[0], "n_identical"] += (
                entry_a[1:] == entry_b[1:]
            )

    entries_type = pa.list_(
        pa.struct([(name, pa.int32()) for name in ("item", "day", "rating")])
    )
    batch = pa.RecordBatch.from_pylist(
        tiles, pa.schema({"left": entries_type, "right": entries_type})
    )
    actual = Counter()
    with patch.multiple(overlaps, STEP_CELLS=4, HELD_CELLS=10):
        for record in (
            row
            for out_batch in overlaps.count_overlaps([batch])
            for row in out_batch.to_pylist()
        ):
            pair = record.pop("item_a"), record.pop("item_b")
            actual.update({(*pair, name): count for name, count in record.items()})
    assert actual == expected

"""Tests that a training task's peak memory does not scale with customer history length."""

import tracemalloc

import numpy as np
import pyarrow as pa

from shelfrank.functions.vectors import to_list_array
from shelfrank.operators.alternation import (
    _solve_customer_vectors,
    _compute_section_stats,
)
from shelfrank.settings import ModelSettings

N_CUSTOMERS, N_PRODUCTS = 5_000, 400
MODEL = ModelSettings(rank=4)
PRODUCTS = pa.table(
    {"features": to_list_array(np.random.default_rng(0).normal(size=(N_PRODUCTS, 4)))}
)


def make_rating_batch(n_ratings: int) -> pa.RecordBatch:
    """Build a batch with one row per customer, each holding `n_ratings` synthetic ratings."""
    product_indices = (
        np.arange(N_CUSTOMERS)[:, None] + np.arange(n_ratings)
    ) % N_PRODUCTS
    sizes = np.full((N_CUSTOMERS, 1), n_ratings)
    columns = {
        "sizes": sizes,
        "partners": product_indices,
        "ratings": product_indices % 5 + 1,
    }
    return pa.record_batch(
        {name: to_list_array(matrix) for name, matrix in columns.items()}
    )


def measure_sums_and_peak_memory(
    batches: list[pa.RecordBatch],
) -> tuple[np.ndarray, int]:
    tracemalloc.start()
    try:
        (section_stats,) = _compute_section_stats(batches, PRODUCTS, MODEL)
        return (
            np.frombuffer(section_stats["sums"][0].as_py()),
            tracemalloc.get_traced_memory()[1],
        )
    finally:
        tracemalloc.stop()


def test_peak_memory_is_sublinear_in_history_length():
    (_, short_peak), (_, long_peak) = (
        measure_sums_and_peak_memory([make_rating_batch(n)]) for n in (100, 400)
    )
    assert long_peak < 1.5 * short_peak


def test_sums_are_independent_of_batch_boundaries():
    batch = make_rating_batch(300)
    slices = [batch.slice(offset, 500) for offset in range(0, N_CUSTOMERS, 500)]
    assert np.allclose(
        measure_sums_and_peak_memory([batch])[0],
        measure_sums_and_peak_memory(slices)[0],
        rtol=1e-9,
    )


def test_all_customer_vectors_are_emitted_in_bounded_batches():
    batch = pa.concat_batches([make_rating_batch(1)] * 5)
    batch = batch.append_column(
        "customers", pa.array([[f"c{i}"] for i in range(len(batch))])
    )
    sizes = [
        len(vectors) for vectors in _solve_customer_vectors([batch], PRODUCTS, MODEL)
    ]
    assert sum(sizes) == len(batch) and max(sizes) <= 10_000

"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import csv
import fnmatch
import io
import math
import re
from collections import defaultdict

import numpy as np

from shelfrank.schemas import SHARD_COLUMNS
from shelfrank.settings import ModelSettings

Vectors = dict[str, np.ndarray]
Ratings = dict[tuple[str, str], int]


def file_status(name: str, content: str) -> str:
    header = re.split(r"\r?\n", content)[0].split(",")
    if not fnmatch.fnmatchcase(name, "reviews_*.csv"):
        return "ignored"
    if not content:
        return "empty"
    if header == SHARD_COLUMNS:
        return "accepted"
    return "reordered" if sorted(header) == sorted(SHARD_COLUMNS) else "mismatch"


def parse_shard_records(files: list[tuple[str, str]]) -> list[tuple]:
    """Return the file name and string fields of every record in the accepted files."""
    n_columns = len(SHARD_COLUMNS)
    return [
        (name, *(field or None for field in (record + [""] * n_columns)[:n_columns]))
        for name, content in files
        if file_status(name, content) == "accepted"
        for record in list(csv.reader(io.StringIO(content, newline="")))[1:]
        if record
    ]


def get_latest_ratings(reviews: list[tuple]) -> Ratings:
    sorted_reviews = sorted(reviews, key=lambda review: (review[4], review[2]))
    return {
        (customer, product): rating for customer, product, rating, *_ in sorted_reviews
    }


def transposed(ratings: Ratings) -> Ratings:
    return {(second, first): rating for (first, second), rating in ratings.items()}


def vectors_from_rows(rows) -> Vectors:
    """Build an ID-to-vector mapping from the first two fields of each row."""
    return {row[0]: np.array(row[1], dtype=np.float64) for row in rows}


def _confidence_and_preference(
    entity_ratings: dict[str, int], fixed_vectors: Vectors, model: ModelSettings
):
    dense_ratings = np.array(
        [entity_ratings.get(fixed_id, 0) for fixed_id in fixed_vectors]
    )
    return 1 + model.alpha * np.abs(dense_ratings), (dense_ratings > 0).astype(float)


def _group_ratings_by_id(
    ratings: Ratings, fixed_vectors: Vectors
) -> dict[str, dict[str, int]]:
    ratings_by_id = defaultdict(dict)
    for (entity_id, fixed_id), rating in ratings.items():
        if fixed_id in fixed_vectors:
            ratings_by_id[entity_id][fixed_id] = rating
    return ratings_by_id


def solve_vectors(
    ratings: Ratings, fixed_vectors: Vectors, model: ModelSettings
) -> Vectors:
    """Solve a dense weighted ridge regression on `fixed_vectors` for each first ID in `ratings`."""
    matrix = np.array(list(fixed_vectors.values()))
    solved_vectors = {}
    for entity_id, entity_ratings in _group_ratings_by_id(
        ratings, fixed_vectors
    ).items():
        confidence, preference = _confidence_and_preference(
            entity_ratings, fixed_vectors, model
        )
        ridge = model.reg_param * max(preference.sum(), 1) * np.eye(matrix.shape[1])
        weighted = matrix.T * confidence
        solved_vectors[entity_id] = np.linalg.solve(
            weighted @ matrix + ridge, weighted @ preference
        )
    return solved_vectors


def loss(
    ratings: Ratings, customers: Vectors, products: Vectors, model: ModelSettings
) -> float:
    """Compute the weighted squared error over all customer-product pairs, plus regularization."""
    matrix = np.array(list(products.values()))
    ratings_by_customer = _group_ratings_by_id(ratings, products)
    error = 0.0
    for customer, vector in customers.items():
        confidence, preference = _confidence_and_preference(
            ratings_by_customer[customer], products, model
        )
        error += confidence @ (preference - matrix @ vector) ** 2
    positive_pairs = [pair for pair, rating in ratings.items() if rating > 0]
    squared_norms = [
        customers[c] @ customers[c] + products[p] @ products[p]
        for c, p in positive_pairs
    ]
    return error + model.reg_param * sum(squared_norms)


def recall_and_ndcg(
    lists: dict[str, list], ground_truth: dict[str, set]
) -> tuple[float, float]:
    """Return mean recall and NDCG over the `ground_truth` customers, for lists of up to ten items."""
    recalls, ndcgs = [], []
    for customer, products in ground_truth.items():
        hit_ranks = [
            rank
            for rank, product in enumerate(lists.get(customer, []), 1)
            if product in products
        ]
        ideal_ranks = range(1, min(len(products), 10) + 1)
        recalls.append(len(hit_ranks) / len(products))
        ndcgs.append(_dcg(hit_ranks) / _dcg(ideal_ranks))
    return float(np.mean(recalls)), float(np.mean(ndcgs))


def _dcg(ranks) -> float:
    return sum(1 / math.log2(rank + 1) for rank in ranks)


def lists_of(entries) -> dict[str, list[str]]:
    """Group `product_id` by `author_id` in `rank` order, asserting that ranks have no gaps."""
    lists = defaultdict(list)
    for entry in sorted(entries, key=lambda row: row["rank"]):
        lists[entry["author_id"]].append(entry["product_id"])
        assert entry["rank"] == len(lists[entry["author_id"]])
    return dict(lists)

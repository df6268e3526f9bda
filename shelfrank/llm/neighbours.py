"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Each vector is assigned to one bucket per table, and each query probes its nearest buckets.
Candidates are scored by exact cosine similarity on the original vectors. The number of probes needed
depends on how close the neighbours are, so it is first tuned against an exact search.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columnar import list_column, iter_run_slices, slices_by_size
from shelfrank.llm.cross_polytope import CrossPolytopeHash
from shelfrank.llm.frames import materialize_result
from shelfrank.operators.groups import top_per_group
from shelfrank.partitioning import default_task_count
from shelfrank.settings import Limit
from shelfrank.sources.scratch import materialize

log = logging.getLogger(__name__)

# Limit on the indexed vectors scored together in one cell. Larger buckets are split into slices.
MAX_CELL_VECTORS = Limit("spark.shelfrank.maxCellVectors", 1_024)
# Number of elements in the largest array that a task allocates.
MAX_BLOCK_ELEMENTS = 1 << 21
# Upper bound on the rounding error in a matrix product of unit vectors.
ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the neighbour count, the LSH index and probe count tuning."""

    k: int = 5
    n_tables: int = 4
    # Target number of vectors per bucket. The number of buckets scales with the data.
    bucket_vectors: int = 128
    min_bits: int = 7
    # Target recall, measured on a sample of at most `max_trial_queries` queries.
    trial_recall: float = 0.96
    max_trial_queries: int = 256
    seed: int = 0

    def __post_init__(self):
        counts = (
            self.k,
            self.n_tables,
            self.bucket_vectors,
            self.min_bits,
            self.max_trial_queries,
        )
        if min(counts) <= 0 or not 0 < self.trial_recall <= 1:
            raise ValueError(
                f"all counts must be > 0, and trial_recall in (0, 1]: {self}"
            )


def find_nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return each query's approximate top `k` neighbours as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs have `vec_id` and `embedding`, and a query never matches its own id. The score is the
    cosine similarity in double precision, with ties broken by the smaller id. A query with too few
    candidates falls back to brute force, so it has fewer than `k` rows only if no more exist.

    Rows are dropped if their id is null, or their vector is null, zero or has non-finite values.
    Shorter vectors are zero-padded. Duplicate ids count once, using the nearest vector. Other
    columns are ignored.
    """

    def search() -> DataFrame:
        valid_queries, corpus, dimensions = _filter_valid_vectors(queries, vectors)
        bits = max(
            settings.min_bits,
            (corpus.count() // settings.bucket_vectors).bit_length() - 1,
        )
        lsh = CrossPolytopeHash(dimensions, bits, settings.n_tables, settings.seed)
        n_probes = _tune_probe_count(valid_queries, corpus, lsh, settings)
        index = materialize(_with_buckets(corpus, lsh, 1))
        results = materialize(
            _search_buckets(
                _with_buckets(valid_queries, lsh, n_probes), index, settings.k
            )
        )

        complete_ids = results.filter(F.col("rank") == settings.k).select("query_id")
        incomplete_queries = materialize(
            valid_queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if incomplete_queries.isEmpty():
            return results
        fallback_results = _search_brute_force(incomplete_queries, corpus, settings.k)
        return results.join(complete_ids, "query_id", "left_semi").unionByName(
            fallback_results
        )

    return materialize_result(vectors.sparkSession, search)


def find_exact_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = 5
) -> DataFrame:
    """Return exact neighbours, to measure the recall of `find_nearest_neighbours` on a sample."""
    valid_queries, corpus, _ = _filter_valid_vectors(queries, vectors)
    return _search_brute_force(valid_queries, corpus, k)


def _filter_valid_vectors(
    queries: DataFrame, vectors: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Return both inputs' valid rows as `vec_id` and zero-padded `vector`, plus the dimension."""
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    is_valid = F.isnotnull("vec_id") & (squared_norm > 0) & (squared_norm < math.inf)
    valid_queries, corpus = (
        df.select("vec_id", "embedding").filter(is_valid) for df in (queries, vectors)
    )
    dimensions = (
        valid_queries.union(corpus).agg(F.max(F.size("embedding"))).first()[0] or 1
    )
    padding = F.array_repeat(F.lit(0).cast("float"), dimensions - F.size("embedding"))
    columns = [
        F.col("vec_id").cast("long"),
        F.concat("embedding", padding).alias("vector"),
    ]
    return valid_queries.select(columns), corpus.select(columns), dimensions


def _tune_probe_count(
    queries: DataFrame,
    corpus: DataFrame,
    lsh: CrossPolytopeHash,
    settings: SearchSettings,
) -> int:
    """Increase the number of probes per table until a sample of queries reaches the target recall."""
    sample = materialize(
        queries.orderBy(F.xxhash64("vec_id")).limit(settings.max_trial_queries)
    )
    ground_truth = _search_brute_force(sample, corpus, settings.k).join(
        sample.toDF("query_id", "query"), "query_id"
    )
    pairs = corpus.join(F.broadcast(ground_truth), "vec_id").groupBy(
        "query_id", "vec_id"
    )
    pairs = pairs.agg(
        F.min("query").alias("query"), F.min("vector").alias("vector")
    ).toArrow()
    if not len(pairs):
        return 1
    query_vectors, neighbour_vectors = (
        _to_matrix(pairs[name].combine_chunks()) for name in ("query", "vector")
    )
    neighbour_buckets = lsh.probes(neighbour_vectors, 1)
    n_probes = 0
    while len(query_vectors) > (1 - settings.trial_recall) * len(pairs):
        n_probes = min(lsh.n_buckets, n_probes + 1 + n_probes // 8)
        missed = np.ones(len(query_vectors), bool)
        for rows in _iter_row_blocks(
            len(query_vectors), lsh.numbers_per_vector(n_probes)
        ):
            missed[rows] = (
                lsh.probes(query_vectors[rows], n_probes) != neighbour_buckets[rows]
            ).all(axis=(1, 2))
        query_vectors = query_vectors[missed]
        neighbour_buckets = neighbour_buckets[missed]
    recall = 1 - len(query_vectors) / len(pairs)
    log.info(
        "probing %d of %d buckets: trial recall %.3f", n_probes, lsh.n_buckets, recall
    )
    return n_probes


def _with_buckets(df: DataFrame, lsh: CrossPolytopeHash, n_probes: int) -> DataFrame:
    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _iter_row_blocks(len(batch), lsh.numbers_per_vector(n_probes)):
                buckets = lsh.probes(_to_matrix(batch["vector"][block]), n_probes)
                offsets = np.arange(len(buckets) + 1) * buckets[0].size
                yield batch[block].append_column(
                    "buckets", list_column(buckets.ravel(), offsets)
                )

    return df.mapInArrow(hash_vectors, f"{df.schema.toDDL()}, buckets array<long>")


def _search_brute_force(queries: DataFrame, corpus: DataFrame, k: int) -> DataFrame:
    """Compare every query with every vector by assigning them all to a single bucket."""
    single_bucket = F.array(F.lit(0).cast("long"))
    return _search_buckets(
        *(df.withColumn("buckets", single_bucket) for df in (queries, corpus)), k
    )


def _search_buckets(queries: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` among the indexed vectors that share one of its `buckets`."""
    spark = index.sparkSession
    bucket = F.explode("buckets").alias("bucket")
    probes, entries = (df.select("vec_id", "vector", bucket) for df in (queries, index))
    slice_count = F.ceil(F.count("*") / MAX_CELL_VECTORS.of(spark)).alias("n_slices")
    hot_buckets = materialize(
        entries.groupBy("bucket").agg(slice_count).filter(F.col("n_slices") > 1)
    )

    n_slices = F.coalesce("n_slices", F.lit(1))
    own_slice = F.array(F.pmod(F.xxhash64("vec_id"), n_slices))
    target_slices = F.when(
        F.col("is_query"), F.sequence(F.lit(0), n_slices - 1)
    ).otherwise(own_slice)
    cells = (
        entries.withColumn("is_query", F.lit(False))
        .union(probes.withColumn("is_query", F.lit(True)))
        .join(hot_buckets, "bucket", "left")
        .withColumn("slice", F.explode(target_slices))
        .select("bucket", "slice", "is_query", "vec_id", "vector")
        .repartition(default_task_count(spark), "bucket", "slice")
        .sortWithinPartitions("bucket", "slice", "is_query")
    )
    scored = cells.mapInArrow(
        lambda batches: _rerank(batches, k), "query_id long, vec_id long, score double"
    )
    deduplicated = scored.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    top_k = top_per_group(deduplicated, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _rerank(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Buffer each cell's indexed vectors, which must come first, and stream queries against them."""
    current_cell, buffered = None, []
    for batch in batches:
        bucket, slice_no, ids = (
            batch[name].to_numpy() for name in ("bucket", "slice", "vec_id")
        )
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        vectors, results = _to_matrix(batch["vector"]), []
        for run in iter_run_slices(np.rec.fromarrays([bucket, slice_no, is_query])):
            if current_cell != (bucket[run.start], slice_no[run.start]):
                current_cell = (bucket[run.start], slice_no[run.start])
                buffered = []
            if not is_query[run.start]:
                buffered.append((ids[run], vectors[run]))
            elif buffered:
                candidate_ids, candidates = map(np.concatenate, zip(*buffered))
                for rows in _iter_row_blocks(run.stop - run.start, candidates.size):
                    results.append(
                        _find_top_k(
                            ids[run][rows],
                            vectors[run][rows],
                            candidate_ids,
                            candidates,
                            k,
                        )
                    )
        if results:
            columns = list(map(np.concatenate, zip(*results)))
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _find_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top `k` candidates by cosine similarity.

    Rounding in the matrix product varies between cells, so it is only used to build a shortlist.
    Scores are then recomputed per pair, so that identical vectors tie exactly.
    """
    norm_products = np.sqrt((queries**2).sum(axis=1))[:, None] * np.sqrt(
        (candidates**2).sum(axis=1)
    )
    approx_scores = np.where(
        query_ids[:, None] == candidate_ids,
        -np.inf,
        queries @ candidates.T / norm_products,
    )
    limit = min(
        len(candidate_ids), k + len(candidate_ids) - len(set(candidate_ids.tolist()))
    )
    cutoff = np.partition(approx_scores, -limit, axis=1)[:, [-limit]]
    query_idx, candidate_idx = np.nonzero(approx_scores > cutoff - ROUNDING_MARGIN)
    scores = (queries[query_idx] * candidates[candidate_idx]).sum(
        axis=1
    ) / norm_products[query_idx, candidate_idx]
    order = np.lexsort((candidate_ids[candidate_idx], -scores, query_idx))
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < limit
    ]
    return (
        query_ids[query_idx[top_idx]],
        candidate_ids[candidate_idx[top_idx]],
        scores[top_idx],
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


def _iter_row_blocks(n_rows: int, elements_per_row: int) -> Iterator[slice]:
    return slices_by_size(np.full(n_rows, elements_per_row), MAX_BLOCK_ELEMENTS)

"""Mixing of sources to target weights using Poisson resampling.

A source with corpus share s and target weight w is sampled at rate w / s. Each document's number of
copies is drawn from a Poisson distribution with that mean, by evaluating the inverse CDF at a hash
of the document. Sampling is therefore stateless and deterministic across retries.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.frames import (
    restore_input_columns,
    alias_input_columns,
    deterministic_uniform,
)
from shelfrank.partitioning import default_task_count
from shelfrank.sources.scratch import materialize

# Copies of one document generated by a single task. Larger counts are first spread across tasks.
COPIES_PER_RUN = 64


def compute_source_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the `size`, `target_weight` and sampling `rate` of each `source`, including null.

    `size` measures a document, for example in tokens; it defaults to 1, and null counts as 0.
    `weights` are normalized to sum to 1 over sources with a positive size, and omitted sources get
    weight 0. By default, a source's weight is proportional to its size raised to 1 / `temperature`.
    The mixture's expected size is `epochs` times the input size.
    """
    if (
        temperature <= 0
        or epochs < 0
        or not all(weight >= 0 for weight in (weights or {}).values())
    ):
        raise ValueError("temperature must be > 0, and epochs and all weights >= 0")
    doc_size = (
        F.lit(1.0) if size is None else F.greatest(size.cast("double"), F.lit(0.0))
    )
    sizes = documents.select("source", doc_size.alias("size"))
    sizes = materialize(sizes.groupBy("source").agg(F.sum("size").alias("size")))

    raw_weight = (
        F.pow("size", 1 / temperature) if weights is None else _source_weight(weights)
    )
    raw_weight = F.when(F.col("size") > 0, raw_weight).otherwise(0.0)
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum(raw_weight)).first()
    if total_size and not total_weight:
        raise ValueError("none of the sources in the documents has a positive weight")
    target_weight = raw_weight / (total_weight or 1.0)
    rate = F.coalesce(
        F.try_divide(target_weight * epochs * (total_size or 0.0), "size"), F.lit(0.0)
    )
    return sizes.withColumns({"target_weight": target_weight, "rate": rate})


def mix_sources(
    documents: DataFrame,
    rates: DataFrame | None = None,
    seed: int = 0,
    copy_column: str | None = "copy",
) -> DataFrame:
    """Resample documents at their source's rate, in random order, with copies numbered from 0.

    `rates` comes from `compute_source_rates`, which is called with its defaults if omitted. The same
    seed gives the same copies under any partitioning. Null is treated as a separate source. Sampling
    is keyed on `doc_id`, or on `text` if the id is null, so duplicate rows get the same copy count.
    Texts pass through unchanged, even if null, empty or long, as do all columns except `copy_column`.
    """
    rates = compute_source_rates(documents) if rates is None else rates
    doc_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), F.col("text"))
    )
    keyed = documents.select(
        *alias_input_columns(documents), "source", doc_hash.alias("identity")
    )
    # The rates are materialized, so Spark broadcasts them only if their actual size is small enough.
    # Otherwise, adaptive query execution splits the skewed source.
    rate_lookup = rates.select(F.col("source").alias("rated_source"), "rate")
    with_rates = keyed.join(rate_lookup, F.equal_null("source", "rated_source"))
    # Mark the UDF as nondeterministic so that filter pushdown does not evaluate it a second time.
    poisson_udf = F.arrow_udf(poisson_quantiles, "long").asNondeterministic()
    with_counts = with_rates.withColumn(
        "n_copies", poisson_udf(deterministic_uniform("identity"), "rate")
    )

    last_copy = F.col("n_copies") - 1
    run_starts = F.explode(F.sequence(F.lit(0), last_copy, F.lit(COPIES_PER_RUN)))
    runs = with_counts.filter(last_copy >= 0).withColumn("first", run_starts)
    if not rates.filter(F.col("rate") > COPIES_PER_RUN).isEmpty():
        runs = runs.repartition(
            default_task_count(runs.sparkSession), "identity", "first"
        )
    copy_indices = F.sequence(
        "first", F.least(last_copy, F.col("first") + COPIES_PER_RUN - 1)
    )
    copies = runs.withColumn("copy", F.explode(copy_indices))

    with_sort_key = copies.withColumn("place", F.xxhash64("identity", "copy"))
    # Duplicate rows share a sort key. Unlike repartition, rebalance lets Spark split skewed partitions.
    shuffled = with_sort_key.hint("rebalance", "place").sortWithinPartitions("place")
    return shuffled.select(
        restore_input_columns(documents, {copy_column: F.col("copy")})
    )


def poisson_quantiles(levels: pa.Array, means: pa.Array) -> pa.Array:
    """Return, for each level in [0, 1), the smallest count whose Poisson CDF exceeds it.

    Probabilities are computed in log space over a window around the mean, to avoid underflow for
    large means. The probability mass outside the window is negligible at double precision.
    """
    levels = levels.to_numpy()
    means = means.to_numpy()
    quantiles = np.zeros(len(levels), np.int64)
    for mean in np.unique(means[means > 0]):
        half_width = 10 * np.sqrt(mean) + 20
        counts = np.arange(max(0, int(mean - half_width)), int(mean + half_width))
        log_weights = np.cumsum(np.log(mean / np.maximum(counts, 1)))
        cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
        mask = means == mean
        quantiles[mask] = counts[
            (cumulative / cumulative[-1]).searchsorted(levels[mask], "right")
        ]
    return pa.array(quantiles)


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(by_source)).cast("array<string>"),
        F.lit(list(by_source.values())).cast("array<double>"),
    )
    mapped_weight = F.coalesce(F.try_element_at(weight_map, "source"), F.lit(0.0))
    return F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        mapped_weight
    )

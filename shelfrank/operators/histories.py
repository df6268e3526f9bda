"""Run a pipeline of steps over each customer's ratings after a single shuffle.

Spark loses partitioning information once rows pass through Python, so joining a step's output back
to the ratings would shuffle both sides. Instead, the steps are chained in the worker that already
holds the ratings.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfrank.functions.vectors import find_runs, align_batches_by_key
from shelfrank.schemas import CUSTOMER, PRODUCT

Batches = Iterable[pa.RecordBatch]
# Takes the previous step's output for a batch of customers and all their ratings, both non-empty.
Step = Callable[[pa.RecordBatch, pa.RecordBatch], Batches]


@dataclass(frozen=True)
class Histories:
    """A pipeline of `steps` over `ratings` partitioned by customer, sorted by (customer, product)."""

    ratings: DataFrame
    steps: tuple[Step, ...] = ()

    def then(self, step: Step) -> "Histories":
        """Append a step. The first step receives the ratings as its input."""
        return Histories(self.ratings, (*self.steps, step))

    def result(self, schema: StructType) -> DataFrame:
        """Return the output of the last step as a DataFrame."""
        steps = self.steps

        def run_steps(batches: Batches) -> Iterator[pa.RecordBatch]:
            for ratings in align_batches_by_key(batches, CUSTOMER):
                outputs = [ratings]
                for step in steps:
                    if outputs:
                        outputs = [
                            batch
                            for batch in step(pa.concat_batches(outputs), ratings)
                            if len(batch)
                        ]
                yield from outputs

        return self.ratings.mapInArrow(run_steps, schema)


def filter_positive_ratings(ratings: pa.RecordBatch) -> pa.RecordBatch:
    """Return the rows with a rating above zero."""
    return ratings.filter(pc.greater(ratings["rating"], 0))


def add_seen_products(
    customers: pa.RecordBatch, ratings: pa.RecordBatch
) -> pa.RecordBatch:
    """Add each customer's rated products as `seen`. `ratings` must be sorted by customer."""
    ids, offsets = find_runs(ratings[CUSTOMER])
    seen = pa.ListArray.from_arrays(np.append(offsets, len(ratings)), ratings[PRODUCT])
    return customers.append_column(
        "seen", seen.take(pc.index_in(customers[CUSTOMER], ids))
    )

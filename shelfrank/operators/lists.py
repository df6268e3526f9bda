"""Recommendation lists: one row per customer, with an array of entries in rank order.

Every recommender returns this format. It preserves order across shuffles and can be evaluated or
stored without regrouping. Customers with no recommendations have no row.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.groups import union_with_label, top_per_group, union_all
from shelfrank.schemas import CUSTOMER, RECOMMENDATIONS, PRODUCT


@dataclass(frozen=True)
class Methods:
    """The `lists` of several methods in one table, labeled by `method` for joint evaluation.

    `names` defines the report order and includes methods that produced no lists.
    """

    names: list[str]
    lists: DataFrame

    @classmethod
    def named(cls, lists: dict[str, DataFrame]) -> "Methods":
        return cls(list(lists), union_with_label("method", lists))

    def plus(self, name: str, lists: DataFrame) -> "Methods":
        """Return a copy with the given method appended."""
        return Methods(
            [*self.names, name],
            union_all([self.lists, union_with_label("method", {name: lists})]),
        )

    def only(self, name: str) -> DataFrame:
        """Return the lists for a single method."""
        return self.lists.filter(F.col("method") == name).drop("method")


def collect_ranked_entries() -> Column:
    """Return an aggregate that collects product and `score` entries into an array sorted by `rank`.

    The input rows must already be limited to the top k.
    """
    entry = F.struct(PRODUCT, "score").alias("entry")
    return F.sort_array(F.collect_list(F.struct("rank", entry)))["entry"]


def build_top_k_lists(candidates: DataFrame, k: int) -> DataFrame:
    """Return each customer's top `k` candidates by `score`. Ties go to the smaller product id."""
    ranked = top_per_group(candidates, [CUSTOMER], [F.desc("score"), PRODUCT], k)
    return ranked.groupBy(CUSTOMER).agg(collect_ranked_entries().alias(RECOMMENDATIONS))


def explode_lists(lists: DataFrame) -> DataFrame:
    """Explode to one row per entry, replacing the array with 1-based `rank`, product and `score`."""
    col_idx = lists.columns.index(RECOMMENDATIONS)
    cols_before = lists.columns[:col_idx]
    cols_after = lists.columns[col_idx + 1 :]
    entries = lists.select(
        *cols_before,
        F.posexplode(RECOMMENDATIONS).alias("position", "entry"),
        *cols_after
    )
    return entries.select(
        *cols_before, (F.col("position") + 1).alias("rank"), "entry.*", *cols_after
    )

"""Skew-aware per-key operations that stay distributed when one key dominates the data.

A window sends all rows for a key to one task. That is the cheapest plan for almost every customer,
but causes severe skew for a shared account. `apply_per_key` therefore runs one transformation two
ways: with windows for regular keys, and with partial aggregates and range sorts for hot keys.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.measures import total
from shelfrank.partitioning import (
    hide_partitioning,
    repartition_by_key,
    task_count_for_rows,
)
from shelfrank.settings import MAX_BROADCAST_KEYS, MAX_GROUP_ROWS
from shelfrank.sources.scratch import materialize

Order = Sequence[Column | str]

# Expected sample count for a key exactly at the row limit. Keys above half this count are hot.
SAMPLE_HITS = 200
# `monotonically_increasing_id` stores the row offset in these low bits and the partition id above.
POSITION_BITS = 33


@dataclass(frozen=True)
class RegularGroups:
    """Window operations for groups that are already partitioned by `key` and fit in one task."""

    key: str
    are_hot = False

    def add_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add the named group-level aggregates to each row."""
        window = Window.partitionBy(self.key)
        return df.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    def add_numbers(self, df: DataFrame, output_col: str, order_by: Order) -> DataFrame:
        """Add a 1-based row number within each group."""
        window = Window.partitionBy(self.key).orderBy(*order_by)
        return df.withColumn(output_col, F.row_number().over(window))


@dataclass(frozen=True)
class HotGroups:
    """Operations for groups of any size that avoid sending a whole group to one task.

    `keys` holds the hot keys and `count` is their number.
    """

    key: str
    keys: DataFrame
    count: int
    are_hot = True

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into regular-key rows and hot-key rows."""
        hot_keys = self._for_join(self.keys)
        return df.join(hot_keys, self.key, "left_anti"), df.join(
            hot_keys, self.key, "left_semi"
        )

    def add_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add the named group-level aggregates to each row."""
        return self._join_totals(materialize(df), **aggregates)

    def add_numbers(self, df: DataFrame, output_col: str, order_by: Order) -> DataFrame:
        """Add a 1-based row number within each group."""
        numbered = add_global_row_number(df, output_col, [self.key, *order_by])
        numbered = self._join_totals(numbered, group_start=F.min(output_col))
        group_row_number = F.col(output_col) - F.col("group_start") + 1
        return numbered.withColumn(output_col, group_row_number.cast("int")).drop(
            "group_start"
        )

    def attach(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Join `df` to a lookup table with at most one row per hot key."""
        return df.join(self._for_join(lookup_df), self.key)

    def _join_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        return self.attach(df, df.groupBy(self.key).agg(*agg_exprs))

    def _for_join(self, lookup_df: DataFrame) -> DataFrame:
        can_broadcast = self.count <= MAX_BROADCAST_KEYS.of(self.keys.sparkSession)
        return F.broadcast(lookup_df) if can_broadcast else hide_partitioning(lookup_df)


Groups = RegularGroups | HotGroups


def apply_per_key(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame, Groups], DataFrame],
    probed: DataFrame | None = None,
    is_costly: bool = False,
    n_tasks: int | None = None,
) -> DataFrame:
    """Apply `transform`, which must process each non-null `key` independently, to all rows.

    Regular keys are shuffled once, after which no window or aggregate that includes `key` needs
    another shuffle. `probed` is an optional table with the same keys that is cheaper to sample.
    Set `is_costly` to run an expensive per-row transform at full parallelism even on small inputs.
    For large inputs the task count scales with the row count, unless `n_tasks` sets it explicitly.
    """
    hot_groups, n_rows = _estimate_key_skew(df if probed is None else probed, key)
    if is_costly:
        n_tasks = n_tasks or task_count_for_rows(df.sparkSession, n_rows)

    def apply_to_regular_keys(subset: DataFrame) -> DataFrame:
        shuffled = (
            subset.repartition(n_tasks, key)
            if n_tasks
            else repartition_by_key(subset, key, n_rows)
        )
        return transform(shuffled, RegularGroups(key))

    if hot_groups is None:
        return apply_to_regular_keys(df)
    regular_df, hot_df = (subset.select(df.columns) for subset in hot_groups.split(df))
    return apply_to_regular_keys(regular_df).unionByName(transform(hot_df, hot_groups))


def find_hot_groups(
    df: DataFrame, key: str, max_rows: int | None = None
) -> HotGroups | None:
    """Find keys that may exceed `max_rows` (default `MAX_GROUP_ROWS`), or None if there are none.

    Group sizes are estimated from a small sample of the key column. They only determine each key's
    execution strategy; both strategies process every row and give the same result.
    """
    return _estimate_key_skew(df, key, max_rows)[0]


def _estimate_key_skew(
    df: DataFrame, key: str, max_rows: int | None = None
) -> tuple[HotGroups | None, float]:
    """Return the result of `find_hot_groups` and the estimated row count across all keys."""
    max_rows = max_rows or MAX_GROUP_ROWS.of(df.sparkSession)
    fraction = min(1.0, SAMPLE_HITS / max_rows)
    sample = df.select(key).dropna().sample(fraction=fraction, seed=0)
    key_counts = sample.groupBy(key).count()
    is_hot = F.col("count") > max_rows * fraction / 2
    n_hot_keys, n_sampled = key_counts.agg(F.count_if(is_hot), total("count")).first()
    if not n_hot_keys:
        return None, n_sampled / fraction
    hot_keys = materialize(key_counts.filter(is_hot).select(key))
    return HotGroups(key, hot_keys, hot_keys.count()), n_sampled / fraction


def add_global_row_number(df: DataFrame, output_col: str, order_by: Order) -> DataFrame:
    """Add a 0-based global row number, using a range sort instead of a single-partition window.

    `order_by` must define a total order. The sorted partitions are materialized before counting, so
    task retries cannot change the numbering. Only one count per partition is collected.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, POSITION_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return sorted_df.withColumn(
        output_col,
        partition_offset + F.col(output_col).bitwiseAND(2**POSITION_BITS - 1),
    )


def top_per_group(
    df: DataFrame,
    keys: list[str],
    order_by: Order,
    count: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the first `count` rows of each group, numbered from 1.

    For limits up to 1,000, Spark applies the limit in each task before the shuffle as well as after
    it, so only a few rows are shuffled even for the largest group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= count)


def first_per_group(df: DataFrame, keys: list[str], order_by: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "place").drop("place")


def semi_join(df: DataFrame, key: str, other_df: DataFrame) -> DataFrame:
    """Return the rows whose `key` occurs in `other_df`. Tolerates key skew on either side."""
    return df.join(hide_partitioning(other_df.select(key).distinct()), key, "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that holds each one's key in `dfs`."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )

"""Evaluation of recommendation lists against held-out reviews.

Every metric starts from the test rows, so a customer without a list counts as a miss and stays in
the denominator. All methods are evaluated in a single join. Each customer has one test row, except
in `compare_methods_multi_item`.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.measures import discounted_gain, round_metric, total
from shelfrank.operators.groups import union_all
from shelfrank.operators.lists import Methods, explode_lists
from shelfrank.operators.splitting import Holdout
from shelfrank.schemas import CUSTOMER, RECOMMENDATIONS, PAIR, PRODUCT
from shelfrank.settings import LIST_LENGTH

CUTOFFS = (1, 5, 10, 20, 50, 100)
DIFFERENCE_LABEL = "Difference"


def metric_names(length: int = LIST_LENGTH) -> tuple[str, str]:
    """Return the recall and NDCG column names for the given list length."""
    return f"recall_at_{length}", f"ndcg_at_{length}"


def _explode_methods(method_names: list[str]) -> Column:
    return F.explode(F.lit(method_names)).alias("method")


def _add_method_placeholders(df: DataFrame, method_names: list[str]) -> DataFrame:
    """Add a row of nulls per method so that methods with no rows still appear in the output."""
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        _explode_methods(method_names)
    )
    return union_all([df, placeholders])


def _hit_indicator() -> Column:
    return (F.col("hit_position") > 0).cast("double")


def find_hit_positions(test: DataFrame, methods: Methods) -> DataFrame:
    """Return the `list_length` and the product's `hit_position` for each `method` and test row.

    Positions are 1-based. A product missing from the list has position 0 and no `gain`.
    """
    recommended = methods.lists.select(
        "method", CUSTOMER, F.col(RECOMMENDATIONS)[PRODUCT].alias("listed")
    )
    position = F.zeroifnull(F.array_position("listed", F.col(PRODUCT)))
    return (
        test.select(_explode_methods(methods.names), "*")
        .join(recommended, ["method", CUSTOMER], "left")
        .select(
            "method",
            *test.columns,
            F.zeroifnull(F.array_size("listed")).alias("list_length"),
            position.alias("hit_position"),
            discounted_gain(position).alias("gain"),
        )
    )


def compare_methods(
    test: DataFrame, methods: Methods, length: int = LIST_LENGTH
) -> DataFrame:
    """Return `n_customers`, `n_with_list`, and mean recall and NDCG per method, in input order."""
    scores = {"recall": _hit_indicator(), "ndcg": F.col("gain")}
    per_customer = find_hit_positions(test.select(PAIR), methods).withColumns(scores)
    n_with_list = F.count_if(F.col("list_length") > 0).alias("n_with_list")
    return _average_metrics(per_customer, methods.names, length, n_with_list)


def compare_methods_multi_item(
    test: DataFrame, methods: Methods, length: int = LIST_LENGTH
) -> DataFrame:
    """Return `n_customers`, recall and NDCG per method, allowing many test products per customer.

    Hits are joined on (customer, product), so a customer with most of the test rows causes no skew.
    """
    hits = (
        explode_lists(methods.lists)
        .join(test, PAIR, "left_semi")
        .groupBy("method", CUSTOMER)
        .agg(
            F.count("*").alias("n_hits"),
            F.sum(discounted_gain(F.col("rank"))).alias("gain"),
        )
    )
    test_counts = (
        test.groupBy(CUSTOMER).count().select(_explode_methods(methods.names), "*")
    )
    ideal_ranks = F.sequence(F.lit(1), F.least("count", F.lit(length)))
    ideal_dcg = F.aggregate(
        ideal_ranks, F.lit(0.0), lambda acc, rank: acc + discounted_gain(rank)
    )
    scores = {
        "recall": F.zeroifnull("n_hits") / F.col("count"),
        "ndcg": F.zeroifnull("gain") / ideal_dcg,
    }
    per_customer = test_counts.join(hits, ["method", CUSTOMER], "left").withColumns(
        scores
    )
    return _average_metrics(per_customer, methods.names, length)


def _average_metrics(
    per_customer: DataFrame, method_names: list[str], length: int, *extra_counts: Column
) -> DataFrame:
    recall, ndcg = metric_names(length)
    per_method = _add_method_placeholders(per_customer, method_names).groupBy("method")
    results = per_method.agg(
        F.count(CUSTOMER).alias("n_customers"),
        *extra_counts,
        round_metric(F.avg("recall")).alias(recall),
        round_metric(F.avg("ndcg")).alias(ndcg),
    )
    return results.orderBy(F.array_position(F.lit(method_names), F.col("method")))


def evaluate_by_slice(
    test: DataFrame, methods: Methods, slice_cols: list[str]
) -> DataFrame:
    """Compute customer counts, hits and unrounded metrics, grouped by method and `slice_cols`."""
    recall, ndcg = metric_names()
    return (
        find_hit_positions(test, methods)
        .groupBy("method", *slice_cols)
        .agg(
            F.count("*").alias("n_customers"),
            F.count_if(F.col("hit_position") > 0).alias("n_hits"),
            F.avg(_hit_indicator()).alias(recall),
            F.avg("gain").alias(ndcg),
        )
    )


def evaluate_by_cutoff(
    test: DataFrame, long_lists: Methods, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Compute hits and unrounded metrics at each cutoff `k` in a single pass over `long_lists`."""
    is_hit = F.col("hit_position").between(1, F.col("k"))
    hit = is_hit.cast("double")
    return (
        _add_method_placeholders(find_hit_positions(test, long_lists), long_lists.names)
        .withColumn("k", F.explode(F.lit(list(cutoffs))))
        .groupBy("method", "k")
        .agg(
            F.count_if(is_hit).alias("n_hits"),
            F.avg(hit).alias("recall"),
            F.avg(hit * F.col("gain")).alias("ndcg"),
        )
    )


def compute_confidence_intervals(
    test: DataFrame, methods: Methods, confidence: float = 0.95
) -> DataFrame:
    """Compute intervals for two methods' metrics and their paired difference (second minus first).

    When resampling customers, the standard error of a mean is exactly the population standard
    deviation divided by sqrt(n), so the normal bootstrap interval needs only one pass and no
    random sampling.
    """
    first, second = methods.names
    scores = find_hit_positions(test, methods).withColumn("hit", _hit_indicator())
    sign = F.when(F.col("method") == second, 1).otherwise(-1)
    # Each row contributes once to its own method and once, with its sign, to the difference.
    weights = F.create_map("method", F.lit(1), F.lit(DIFFERENCE_LABEL), sign)
    per_customer = (
        scores.select(
            CUSTOMER, "hit", "gain", F.explode(weights).alias("method", "sign")
        )
        .groupBy("method", CUSTOMER)
        .agg(
            *(
                F.sum(F.col(name) * F.col("sign")).alias(name)
                for name in ("hit", "gain")
            )
        )
    )
    recall, ndcg = metric_names()
    per_metric = (
        _add_method_placeholders(per_customer, [first, second, DIFFERENCE_LABEL])
        .withColumnsRenamed({"hit": recall, "gain": ndcg})
        .unpivot("method", [recall, ndcg], "metric", "value")
    )
    mean = F.avg("value")
    n_customers = F.count("value")
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    margin = z * F.sqrt(F.try_divide(F.var_pop("value"), n_customers))
    return per_metric.groupBy("method", "metric").agg(
        n_customers.alias("n_customers"),
        round_metric(mean).alias("estimate"),
        (mean - margin).alias("ci_low"),
        (mean + margin).alias("ci_high"),
    )


def compute_coverage(
    holdout: Holdout, methods: Methods, catalog: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    """Compute missing and short list counts, catalog coverage and average popularity per method.

    Ranks are contiguous, so a list exists if it has rank 1 and is full if it has rank `length`.
    A single aggregation by method and product is therefore enough for all metrics.
    """
    product_stats = (
        explode_lists(methods.lists)
        .groupBy("method", PRODUCT)
        .agg(
            F.count("*").cast("double").alias("n_entries"),
            F.count_if(F.col("rank") == 1).alias("n_first"),
            F.count_if(F.col("rank") == length).alias("n_last"),
        )
        .join(
            holdout.train.groupBy(PRODUCT).agg(F.count("*").alias("n_train")),
            PRODUCT,
            "left",
        )
        .join(
            catalog.groupBy(PRODUCT).agg(F.count("*").alias("n_listed")),
            PRODUCT,
            "left",
        )
    )
    n_customers, n_catalog = (
        df.agg(F.count("*")).scalar() for df in (holdout.test, catalog)
    )
    popularity = F.sum(F.zeroifnull("n_train") * F.col("n_entries")) / F.sum(
        "n_entries"
    )
    return (
        _add_method_placeholders(product_stats, methods.names)
        .groupBy("method")
        .agg(
            (n_customers - total("n_first")).alias("n_without_list"),
            (total("n_first") - total("n_last")).alias("n_short"),
            F.count(PRODUCT).alias("n_products"),
            F.try_divide(total("n_listed"), n_catalog).alias("catalog_coverage"),
            popularity.alias("avg_popularity"),
        )
    )

"""Predict a customer's skin type from their reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.concurrency import run_concurrently
from shelfrank.schemas import CUSTOMER, PRODUCT, SKIN_TYPE
from shelfrank.settings import SKIN_TYPES
from shelfrank.sources.scratch import materialize

MIN_LIKED_RATING = 4
# Pseudocount added to each feature, split across skin types in proportion to the class priors.
SMOOTHING = 10


def infer_skin_types(interactions: DataFrame) -> DataFrame:
    """Predict each customer's skin type and its probability using leave-one-out naive Bayes.

    Each feature is a (product, is_liked) pair. The model consists only of counts per skin type, so
    subtracting a customer's own rows gives exactly the model fitted without them. This avoids
    label leakage and produces all predictions in one pass.
    """
    is_liked = (F.col("rating") >= MIN_LIKED_RATING).alias("is_liked")
    features = materialize(interactions.select(CUSTOMER, SKIN_TYPE, PRODUCT, is_liked))
    count_exprs = [
        F.count_if(F.col(SKIN_TYPE) == skin).alias(skin) for skin in SKIN_TYPES
    ]
    feature_counts, n_observations, n_customers = run_concurrently(
        features.sparkSession,
        lambda: materialize(features.groupBy(PRODUCT, "is_liked").agg(*count_exprs)),
        features.agg(*count_exprs).first,
        features.select(CUSTOMER, SKIN_TYPE).distinct().agg(*count_exprs).first,
    )

    def label_indicator(skin: str) -> Column:
        return F.col(SKIN_TYPE).eqNullSafe(skin).cast("long")

    class_counts = {
        skin: n_customers[skin] - label_indicator(skin) + 1 for skin in SKIN_TYPES
    }
    prior = {
        skin: class_counts[skin] / sum(class_counts.values()) for skin in SKIN_TYPES
    }
    log_count_sums = [
        F.sum(
            F.log(F.col(skin) - label_indicator(skin) + SMOOTHING * prior[skin])
        ).alias(skin)
        for skin in SKIN_TYPES
    ]
    n_own = F.col("n_own")
    total_pseudocount = SMOOTHING * feature_counts.count()
    log_odds = [
        F.log(prior[skin])
        + F.col(skin)
        - n_own
        * F.log(
            n_observations[skin]
            - label_indicator(skin) * n_own
            + total_pseudocount * prior[skin]
        )
        for skin in SKIN_TYPES
    ]
    max_log_odds = F.array_max("log_odds")
    prediction = F.element_at(
        F.lit(list(SKIN_TYPES)), F.array_position("log_odds", max_log_odds).cast("int")
    )
    normalizer = F.aggregate(
        "log_odds", F.lit(0.0), lambda acc, x: acc + F.exp(x - max_log_odds)
    )
    return (
        features.join(feature_counts, [PRODUCT, "is_liked"])
        .groupBy(CUSTOMER, SKIN_TYPE)
        .agg(F.count("*").alias("n_own"), *log_count_sums)
        .withColumn("log_odds", F.array(log_odds))
        .select(
            CUSTOMER,
            SKIN_TYPE,
            prediction.alias("predicted_skin_type"),
            (1 / normalizer).alias("probability"),
        )
    )

"""Cold-start vectors for products with no reviews, predicted from catalog attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.partitioning import hide_partitioning
from shelfrank.schemas import PRODUCT, VECTOR
from shelfrank.sources.scratch import materialize

# Per attribute, the number of known products at which a group's offset from the global mean gets
# 50% weight. Customers are similar within a brand, but much less so within a category.
SHRINKAGE_STRENGTH = {
    "brand_name": 20,
    "primary_category": 1_000,
    "secondary_category": 1_000,
}


def predict_vectors(catalog: DataFrame, vectors: DataFrame, rank: int) -> DataFrame:
    """Predict `features` for each catalog product; `is_known` flags those with a non-zero vector.

    The prediction is the mean known vector plus, for each attribute, the shrunken mean offset of
    known products with the same value (trimmed, case-insensitive). All sums are leave-one-out, so
    predictions for known products give a fair estimate of accuracy on unknown ones.
    """
    known_vectors = vectors.filter(F.exists("features", lambda factor: factor != 0))
    zeros = F.array_repeat(F.lit(0.0), rank)
    products = materialize(
        catalog.join(known_vectors, PRODUCT, "left").select(
            PRODUCT,
            *(
                F.coalesce(F.lower(F.trim(name)), F.lit("")).alias(name)
                for name in SHRINKAGE_STRENGTH
            ),
            F.isnotnull("features").alias("is_known"),
            F.coalesce("features", zeros).alias("own"),
        )
    )
    sums = F.array([F.sum(F.col("own")[factor_idx]) for factor_idx in range(rank)])
    totals = F.struct(F.count_if("is_known").alias("n"), sums.alias("sums"))
    with_totals = products.withColumn("of_all", products.agg(totals).scalar())
    for name in SHRINKAGE_STRENGTH:
        group_totals = products.groupBy(name).agg(totals.alias(f"of_{name}"))
        with_totals = with_totals.join(hide_partitioning(group_totals), name)

    def predict_factor(value: Column, factor_idx: Column) -> Column:
        def leave_one_out(totals_col: str) -> tuple[Column, Column]:
            return F.col(totals_col).sums[factor_idx] - value, F.col(
                totals_col
            ).n - F.col("is_known").cast("int")

        prediction = global_mean = F.zeroifnull(F.try_divide(*leave_one_out("of_all")))
        for name, shrinkage in SHRINKAGE_STRENGTH.items():
            total, count = leave_one_out(f"of_{name}")
            prediction += (total - count * global_mean) / (count + shrinkage)
        return prediction

    features = F.transform("own", predict_factor).cast(VECTOR)
    return with_totals.select(PRODUCT, "is_known", features.alias("features"))


def fill_missing_vectors(vectors: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return `vectors` with predictions imputed for catalog products that lack a non-zero one."""
    imputed = predictions.filter(~F.col("is_known")).select(PRODUCT, "features")
    return vectors.join(imputed, PRODUCT, "left_anti").unionByName(imputed)

"""Recommender evaluation: overall and per-slice metrics, confidence intervals and leakage audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.measures import activity_bucket
from shelfrank.jobs import evaluation as evaluation_job
from shelfrank.jobs.models import load_model
from shelfrank.operators import evaluation, leakage
from shelfrank.operators.experiments import compare_on_time_split
from shelfrank.operators.factorization import (
    FACTOR_MODEL,
    fit_and_recommend,
    model_lists,
)
from shelfrank.operators.lists import Methods
from shelfrank.operators.popularity import recommend_baselines
from shelfrank.plans.inputs import read_holdout, run_training
from shelfrank.plans.sql_parts import GAIN, RECALL, ROUNDED_METRICS, build_statement
from shelfrank.schemas import PAIR, SKIN_TYPE
from shelfrank.settings import ListSettings
from shelfrank.sources.scratch import scratch_folder
from shelfrank.sources.tables import read_table

STORED_MODEL = "Stored model"


def evaluate_methods(spark: SparkSession, tables: str) -> DataFrame:
    """Run the training and evaluation jobs, and return the published comparison of the methods."""
    staging_dir, model_dir = run_training(spark, tables)
    outputs = evaluation_job.evaluate_methods(
        spark, staging_dir, model_dir, scratch_folder(spark)
    )
    return outputs[evaluation_job.RESULTS_REPORT_NAME]


def held_out_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rank of each test customer's held-out product under each baseline."""
    holdout = read_holdout(spark, tables)
    return evaluation.find_hit_positions(
        holdout.test.select(PAIR), recommend_baselines(holdout)
    )


HELD_OUT_POSITIONS_SQL = build_statement("SELECT * FROM positions")


def baseline_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute Recall@10 and NDCG@10 for both popularity baselines."""
    holdout = read_holdout(spark, tables)
    results = evaluation.compare_methods(holdout.test, recommend_baselines(holdout))
    return results.select("method", *evaluation.metric_names())


BASELINE_METRICS_SQL = build_statement(
    f"""
SELECT * FROM methods
LEFT JOIN (SELECT method, {ROUNDED_METRICS} FROM positions GROUP BY 1) USING (method)"""
)


def stored_model_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the stored model's customer coverage and ranking metrics on the current holdout.

    Use these to decide whether to retrain.
    """
    holdout = read_holdout(spark, tables)
    methods = Methods.named(
        {STORED_MODEL: model_lists(load_model(spark, tables), holdout)}
    )
    results = evaluation.compare_methods(holdout.test, methods)
    return results.drop("method").withColumnRenamed("n_customers", "n_test")


STORED_MODEL_METRICS_SQL = build_statement(f"""
SELECT count(*) AS n_test, count(*) FILTER (list_length > 0) AS n_with_list, {ROUNDED_METRICS}
FROM (SELECT count(rank) AS list_length,
             max(CASE WHEN l.product_id = t.product_id THEN rank ELSE 0 END) AS hit_position
      FROM test t LEFT JOIN model_lists l USING (author_id) GROUP BY author_id)""")


def metrics_by_slice(spark: SparkSession, tables: str) -> DataFrame:
    """Compute baseline metrics per skin type and activity bucket to find underserved segments."""
    holdout = read_holdout(spark, tables)
    bucket = activity_bucket(F.col("user_review_count"))
    test = holdout.test.withColumn("reviews_per_customer", bucket)
    slice_cols = [SKIN_TYPE, "reviews_per_customer"]
    return evaluation.evaluate_by_slice(test, recommend_baselines(holdout), slice_cols)


METRICS_BY_SLICE_SQL = build_statement(f"""
SELECT method, user_skin_type, reviews_per_customer, count(*) AS n_customers,
       count(*) FILTER (hit_position > 0) AS n_hits, {RECALL} AS recall_at_10,
       avg(gain) AS ndcg_at_10
FROM positions JOIN profiles USING (author_id) GROUP BY 1, 2, 3""")


def metrics_by_cutoff(spark: SparkSession, tables: str) -> DataFrame:
    """Compute baseline metrics at each top-k cutoff."""
    holdout = read_holdout(spark, tables)
    baselines = recommend_baselines(
        holdout, ListSettings(length=max(evaluation.CUTOFFS))
    )
    return evaluation.evaluate_by_cutoff(holdout.test, baselines)


METRICS_BY_CUTOFF_SQL = build_statement(
    f"""
SELECT method, k, ifnull(n_hits, 0) AS n_hits, recall, ndcg FROM cutoffs LEFT JOIN (
    SELECT method, k, count(*) FILTER (hit_position > 0) AS n_hits, {RECALL} AS recall,
           avg({GAIN}) AS ndcg
    FROM (SELECT method, k, CASE WHEN rank <= k THEN rank ELSE 0 END AS hit_position
          FROM (SELECT * FROM test, cutoffs)
          LEFT JOIN long_lists USING (method, author_id, product_id))
    GROUP BY 1, 2) USING (method, k)""",
    "cutoffs AS (SELECT method, unnest([1, 5, 10, 20, 50, 100]) AS k FROM methods)",
)


def metric_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute 95% confidence intervals for the baselines' metrics and their difference.

    The difference shows whether using skin type improves recommendations.
    """
    holdout = read_holdout(spark, tables)
    return evaluation.compute_confidence_intervals(
        holdout.test, recommend_baselines(holdout)
    )


def recommendation_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Report catalog coverage, mean product popularity and short or missing lists per method."""
    holdout = read_holdout(spark, tables)
    model_recommendations = model_lists(load_model(spark, tables), holdout)
    methods = recommend_baselines(holdout).plus(STORED_MODEL, model_recommendations)
    return evaluation.compute_coverage(
        holdout, methods, read_table(spark, tables, "products")
    )


RECOMMENDATION_COVERAGE_SQL = build_statement(
    """
SELECT method, (SELECT count(*) FROM test) - count(DISTINCT author_id) AS n_without_list,
       count(DISTINCT author_id) FILTER (list_length < 10) AS n_short,
       count(DISTINCT product_id) AS n_products,
       count(DISTINCT listed) / nullif((SELECT count(*) FROM products), 0) AS catalog_coverage,
       avg(popularity) AS avg_popularity
FROM (SELECT * FROM methods UNION ALL SELECT 'Stored model') LEFT JOIN entries USING (method)
GROUP BY 1""",
    """
entries AS (
    SELECT e.*, count(*) OVER (PARTITION BY method, author_id) AS list_length,
           p.product_id AS listed,
           (SELECT count(*) FROM train t WHERE t.product_id = e.product_id) AS popularity
    FROM (SELECT method, author_id, product_id FROM baseline_lists
          UNION ALL SELECT 'Stored model', author_id, product_id FROM model_lists) e
    LEFT JOIN products p ON p.product_id = e.product_id)""",
)


def holdout_leakage_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Measure leakage between the training set and each test customer's held-out review."""
    return leakage.measure_holdout_leakage(read_table(spark, tables, "reviews"))


HOLDOUT_LEAKAGE_AUDIT_SQL = build_statement(
    """
SELECT author_id, product_id, review_date,
       (SELECT count(*) FROM train s
        WHERE s.author_id = t.author_id AND s.review_date = t.review_date) AS n_same_day,
       (SELECT count(*) FROM train s WHERE s.review_date > t.review_date) AS n_later,
       (SELECT count(*) FROM train s
        WHERE s.product_id = t.product_id AND s.review_date > t.review_date
       ) AS n_later_same_product,
       user_skin_type IS DISTINCT FROM type_before AS skin_type_changed
FROM test t LEFT JOIN training_votes USING (author_id)""",
    """
training_votes AS (
    SELECT author_id, skin_type AS type_before FROM train WHERE skin_type IS NOT NULL GROUP BY 1, 2
    QUALIFY 1 = row_number() OVER (PARTITION BY author_id ORDER BY count(*) DESC, skin_type))""",
)


def metrics_by_same_day_company(spark: SparkSession, tables: str) -> DataFrame:
    """Slice each method's metrics by customer activity on the date of the held-out review."""
    holdout = read_holdout(spark, tables)
    methods = recommend_baselines(holdout).plus(
        FACTOR_MODEL, fit_and_recommend(holdout)
    )
    return evaluation.evaluate_by_slice(
        leakage.label_same_day_activity(holdout), methods, ["company"]
    )


def time_split_evaluation(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the model with both baselines on a temporal split with a global cutoff date."""
    return compare_on_time_split(read_table(spark, tables, "reviews"))


def monthly_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the monthly hit rate of popularity recommendations built from earlier months."""
    return leakage.run_monthly_backtest(read_table(spark, tables, "reviews"))


MONTHLY_BACKTEST_SQL = """
WITH firsts AS (
    SELECT author_id, product_id, date_trunc('month', min(review_date))::DATE AS month
    FROM reviews GROUP BY 1, 2),
pools AS (
    SELECT m.month, product_id,
           row_number() OVER (PARTITION BY m.month ORDER BY count(*) DESC, product_id) AS rank
    FROM (SELECT DISTINCT month FROM firsts) m JOIN firsts e ON e.month < m.month
    GROUP BY 1, 2 QUALIFY rank <= 100),
lists AS (
    SELECT c.author_id, p.* FROM (SELECT DISTINCT author_id, month FROM firsts) c
    JOIN pools p ON p.month = c.month
    ANTI JOIN firsts e
        ON e.author_id = c.author_id AND e.product_id = p.product_id AND e.month < c.month
    QUALIFY row_number() OVER (PARTITION BY c.author_id, c.month ORDER BY rank) <= 10)
SELECT month, count(*) AS n_events, count(rank) AS n_hits, n_hits / n_events AS hit_rate
FROM firsts LEFT JOIN lists USING (author_id, product_id, month) GROUP BY 1
ORDER BY 1"""

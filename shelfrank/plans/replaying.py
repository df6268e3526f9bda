"""Backfills that replay a full table through a streaming job and return its stored output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.jobs import followers
from shelfrank.jobs.deliveries import INTERACTIONS
from shelfrank.jobs.models import load_model
from shelfrank.operators.cleaning import clean_reviews
from shelfrank.operators.indexing import union_sides
from shelfrank.operators.lists import explode_lists
from shelfrank.plans.reporting import REVIEWS_BY_MONTH_SQL
from shelfrank.plans.sql_parts import interactions_cte, build_statement
from shelfrank.schemas import PRODUCT, SKIN_TYPE
from shelfrank.sources.landing import unpack_files
from shelfrank.sources.scratch import materialize, scratch_folder
from shelfrank.sources.store import Store
from shelfrank.sources.tables import read_table
from shelfrank.streaming.feeds import REPLAY_BATCHES, StreamJob, arrival_batch, replay
from shelfrank.streaming.ingest import LOADED_REVIEWS, load_shards
from shelfrank.streaming.interactions import follow_reviews
from shelfrank.streaming.model_updates import follow_model, read_published_model
from shelfrank.streaming.monthly import follow_months
from shelfrank.streaming.recommendations import LISTS, follow_lists
from shelfrank.streaming.weekly import WEEKLY_LEADERS, follow_weekly_leaders


def _replay_delivery(spark: SparkSession, tables: str, job: StreamJob) -> Store:
    """Replay the raw reviews as a stream, cleaning them before passing them to `job`."""
    raw_reviews = read_table(spark, tables, "raw_reviews")
    return replay(raw_reviews, lambda stream, store: job(clean_reviews(stream), store))


def stream_ingest_files(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest archived review files in batches, restarting the stream between batches."""
    landing_dir = scratch_folder(spark)
    output_dir = scratch_folder(spark)
    files = materialize(
        read_table(spark, tables, "review_files").select("*", arrival_batch())
    )
    for batch_id in range(REPLAY_BATCHES):
        unpack_files(files.filter(F.col("arrival") == batch_id), landing_dir)
        load_shards(landing_dir, Store(spark, output_dir)).awaitTermination()
    return Store(spark, output_dir).read(LOADED_REVIEWS)


def stream_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update interactions and customer features from the raw review stream."""
    return _replay_delivery(spark, tables, follow_reviews).read(INTERACTIONS)


STREAM_INTERACTIONS_SQL = build_statement(
    "SELECT * FROM streamed", interactions_cte("clean", "streamed")
)


def stream_reviews_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update the monthly report from the review stream."""
    store = replay(read_table(spark, tables, "reviews"), follow_months)
    return store.read(followers.MONTHLY_REPORT).orderBy("month")


STREAM_REVIEWS_BY_MONTH_SQL = REVIEWS_BY_MONTH_SQL


def stream_top_products_by_skin_type(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain the 20 most reviewed products per skin type from the review stream."""
    job = partial(follow_reviews, followers=[followers.skin_type_ranking])
    store = replay(read_table(spark, tables, "reviews"), job)
    ranking = store.read(followers.SKIN_TYPE_RANKING)
    return ranking.select(
        SKIN_TYPE, "popularity_rank", PRODUCT, "n_reviews", "avg_rating"
    )


STREAM_TOP_PRODUCTS_BY_SKIN_TYPE_SQL = build_statement("""
SELECT user_skin_type, popularity_rank, product_id, n_reviews, avg_rating
FROM skin_stats WHERE popularity_rank <= 20""")


def stream_weekly_leaders(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain the weekly top 10 products by distinct customers from the raw review stream."""
    return _replay_delivery(spark, tables, follow_weekly_leaders).read(WEEKLY_LEADERS)


STREAM_WEEKLY_LEADERS_SQL = build_statement("""
SELECT week,
       row_number() OVER (PARTITION BY week ORDER BY n_customers DESC, product_id)::INT AS rank,
       product_id, n_customers
FROM (SELECT date_trunc('week', review_date)::DATE AS week, product_id,
             count(DISTINCT author_id) AS n_customers
      FROM clean GROUP BY 1, 2)
QUALIFY rank <= 10""")


def stream_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh recommendations for customers with new reviews, excluding reviewed products."""
    model = load_model(spark, tables)
    history = read_table(spark, tables, "reviews")
    store = _replay_delivery(
        spark, tables, partial(follow_lists, model=model, earlier=history)
    )
    return explode_lists(store.read(LISTS))


STREAM_RECOMMENDATIONS_SQL = build_statement("""
SELECT * FROM (
    SELECT author_id, row_number() OVER (PARTITION BY author_id ORDER BY p.rank)::INT AS rank,
           product_id, score
    FROM model_pools p SEMI JOIN clean USING (author_id)
    ANTI JOIN (SELECT * FROM reviews UNION ALL SELECT * FROM clean) USING (author_id, product_id))
WHERE rank <= 10""")


def stream_model_updates(spark: SparkSession, tables: str) -> DataFrame:
    """Update the saved model from the raw review stream and return each vector's latest version."""
    model = load_model(spark, tables)
    history = read_table(spark, tables, "reviews")
    store = _replay_delivery(
        spark, tables, partial(follow_model, model=model, earlier=history)
    )
    updated_model = read_published_model(store)
    factors = union_sides(updated_model.customers, updated_model.products)
    return factors.select("side", "id", "version", "features")

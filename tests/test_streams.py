"""Streaming job tests on synthetic reviews, with the query restarted between batches."""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfrank.jobs import followers
from shelfrank.jobs.deliveries import INTERACTIONS
from shelfrank.jobs.models import load_model
from shelfrank.operators.factorization import init_product_vectors
from shelfrank.operators.lists import explode_lists
from shelfrank.plans import loading, replaying
from shelfrank.schemas import REVIEWS
from shelfrank.settings import MAX_BUCKET_ROWS, ListSettings, ModelSettings
from shelfrank.sources.shards import scan_shards
from shelfrank.sources.store import Store
from shelfrank.sources.tables import read_table
from shelfrank.streaming.feeds import REPLAY_BATCHES, read_parquet_stream
from shelfrank.streaming.ingest import LOADED_REVIEWS, SHARD_LOG, load_shards
from shelfrank.streaming.interactions import follow_reviews
from shelfrank.streaming.model_updates import follow_model, read_published_model
from shelfrank.streaming.monthly import LATEST_RATINGS, follow_months
from shelfrank.streaming.recommendations import LISTS, SEEN_PAIRS, follow_lists
from shelfrank.streaming.weekly import WEEKLY_LEADERS, follow_weekly_leaders
from tests.brute_force import (
    solve_vectors,
    get_latest_ratings,
    lists_of,
    transposed,
    vectors_from_rows,
)
from tests.odd_shop import LANDED_FILES
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    parse_date,
    make_dataframe,
    session_settings,
    fetch_sql_rows,
    stop,
    read_table_rows,
    write_tables,
)

JANUARY = parse_date("2024-01-01")
MARCH = parse_date("2024-03-01")


@pytest.fixture
def deliver(spark, tmp_path):
    """Write a batch of reviews, run a job on all available input, and return the job's store."""
    input_dir = tmp_path / "inbox"
    store_path = str(tmp_path / "store")
    input_dir.mkdir()

    def run_batch(job, reviews: list[tuple]) -> Store:
        if reviews:
            pq.write_table(
                make_arrow_table(REVIEWS, reviews),
                input_dir / f"{len([*input_dir.iterdir()])}",
            )
        job(
            read_parquet_stream(spark, str(input_dir), REVIEWS),
            Store(spark, store_path),
        ).awaitTermination()
        return Store(spark, store_path)

    return run_batch


@pytest.fixture(params=["before the commit", "after the commit"])
def interrupted(request, monkeypatch):
    """Run an action, failing its first batch just before or after the store commits it."""
    original_commit = Store._commit

    def commit_then_fail(store: Store, batch_id: int) -> None:
        original_commit(store, batch_id)
        stop()

    def run_with_failure(action) -> None:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(
                Store,
                "_commit",
                stop if "before" in request.param else commit_then_fail,
            )
            action()

    return run_with_failure


def test_newer_review_updates_rating_and_skin_type_in_derived_tables(deliver):
    job = partial(follow_reviews, followers=followers.DERIVED_TABLE_UPDATERS)
    first_batch = [
        ("a", "P1", 2, 0.0, JANUARY, "dry"),
        ("a", "P2", 4, None, MARCH, None),
    ]
    store = deliver(job, first_batch)
    assert_rows_equal(
        store.read(followers.MONTHLY_REPORT), [(JANUARY, 1, 2.0), (MARCH, 1, 4.0)]
    )

    late_review = ("a", "P2", 1, 0.0, parse_date("2012-05-05"), "dry")
    store = deliver(
        job, [("a", "P1", 5, 1.0, MARCH, "oily"), late_review, *first_batch]
    )
    assert_rows_equal(store.read(followers.MONTHLY_REPORT), [(MARCH, 2, 4.5)])
    expected_ranking = [("oily", "P1", 1, 5.0, 1), ("oily", "P2", 1, 4.0, 2)]
    assert_rows_equal(store.read(followers.SKIN_TYPE_RANKING), expected_ranking)
    expected_stats = [("P1", 1, 5.0, 1.0), ("P2", 1, 4.0, None)]
    assert_rows_equal(store.read(followers.PRODUCT_STATISTICS), expected_stats)


def test_monthly_report_writes_only_batch_pairs_after_restart(deliver, interrupted):
    history = [("a", f"P{i}", 2, None, JANUARY) for i in range(50)]
    interrupted(lambda: deliver(follow_months, history))
    late_review = ("a", "P2", 1, None, parse_date("2012-05-05"))
    store = deliver(follow_months, [("a", "P1", 5, None, MARCH), late_review])
    assert_rows_equal(
        store.read(followers.MONTHLY_REPORT), [(JANUARY, 49, 2.0), (MARCH, 1, 5.0)]
    )
    assert (
        store.spark.read.parquet(*store.read(LATEST_RATINGS).inputFiles()).count()
        == 50 + 2
    )


@pytest.mark.parametrize(
    "table", [INTERACTIONS, SEEN_PAIRS], ids=lambda table: table.name
)
def test_small_batch_lookup_prunes_files(
    spark, deliver, odd_tables, monkeypatch, table
):
    empty_df = make_dataframe(spark, REVIEWS, [])
    recommendation_job = partial(
        follow_lists, model=load_model(spark, odd_tables), earlier=empty_df
    )
    job = follow_reviews if table is INTERACTIONS else recommendation_job
    original_lookup, files_read = Store.lookup, set()

    def spy_on_lookup(*args):
        result_df = original_lookup(*args)
        files_read.update(result_df.inputFiles())
        return result_df

    history = [(f"c{i}", "P1", 5, None, JANUARY) for i in range(2_000)]
    batch = [
        (f"c{i}", product, 4, None, MARCH)
        for i in range(10)
        for product in ("P1", "P2")
    ]
    with session_settings(spark, {MAX_BUCKET_ROWS: 25}):
        files_df = (
            deliver(job, history).read(table).select(F.input_file_name()).distinct()
        )
        stored_files = {file for (file,) in files_df.collect()}
        monkeypatch.setattr(Store, "lookup", spy_on_lookup)
        store = deliver(job, batch)
    assert len(stored_files) == 80 and 0 < len(stored_files & files_read) <= 10
    expected_pairs = {review[:2] for review in history + batch}
    assert_rows_equal(
        store.read(table).select("author_id", "product_id"), expected_pairs
    )


def test_shard_is_loaded_exactly_once_after_restart(spark, tmp_path, interrupted):
    landing_dir = tmp_path / "landing"
    store_path = str(tmp_path / "store")
    landing_dir.mkdir()

    def ingest_files(*file_names: str) -> None:
        for name in file_names:
            Path(landing_dir, name).write_text(LANDED_FILES[name], newline="")
        load_shards(str(landing_dir), Store(spark, store_path)).awaitTermination()

    interrupted(lambda: ingest_files("reviews_plain.csv", "reviews_reordered.csv"))
    ingest_files("reviews_crlf.csv", "old_reviews_1.csv")

    store = Store(spark, store_path)
    rows_per_file_df = store.read(LOADED_REVIEWS).groupBy("file_name").count()
    assert_rows_equal(
        rows_per_file_df, [("reviews_plain.csv", 2), ("reviews_crlf.csv", 3)]
    )
    rejected_df = (
        store.read(SHARD_LOG)
        .filter("status != 'accepted'")
        .select("file_name", "status")
    )
    assert_rows_equal(rejected_df, [("reviews_reordered.csv", "reordered")])


def test_stream_rejects_same_shards_as_batch_job(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    store_path = str(tmp_path / "store")
    landing_dir.mkdir()
    for files in (
        LANDED_FILES,
        {"reviews_blank.csv": "\n\n"},
        {"reviews_zero_bytes.csv": ""},
    ):
        for name, content in files.items():
            Path(landing_dir, name).write_text(content, newline="")
        load_shards(str(landing_dir), Store(spark, store_path)).awaitTermination()

    batch_log_df = scan_shards(spark, str(landing_dir)).files.filter(
        "status != 'ignored'"
    )
    assert_rows_equal(Store(spark, store_path).read(SHARD_LOG), batch_log_df.collect())


def test_weekly_top_product_updates_after_restart(deliver, interrupted):
    job = partial(follow_weekly_leaders, count=1)
    sunday = parse_date("2024-01-07")
    first_batch = [("a", "P1", 5, None, JANUARY), *[("b", "P2", 5, None, JANUARY)] * 3]
    interrupted(lambda: deliver(job, first_batch))
    assert_rows_equal(deliver(job, []).read(WEEKLY_LEADERS), [(JANUARY, 1, "P1", 1)])

    store = deliver(job, [("a", "P1", 1, None, sunday), ("c", "P2", 5, None, sunday)])
    assert_rows_equal(store.read(WEEKLY_LEADERS), [(JANUARY, 1, "P2", 2)])


def test_recommendations_are_overwritten_even_when_new_list_is_empty(
    spark, deliver, tmp_path
):
    tables = write_tables(
        tmp_path / "tables",
        reviews=[("a", "P4", 5, None, JANUARY)],
        customer_factors=[("a", [1.0]), ("b", [-1.0]), ("silent", [1.0])],
        product_factors=[(f"P{i}", [float(i)]) for i in range(1, 5)],
    )
    model = load_model(spark, tables)
    history_df = read_table(spark, tables, "reviews")
    job = partial(
        follow_lists, model=model, earlier=history_df, lists=ListSettings(3, 2)
    )

    def recommend_after(*pairs: tuple[str, str]) -> dict[str, list[str]]:
        store = deliver(job, [(*pair, 5, None, MARCH) for pair in pairs])
        return lists_of(explode_lists(store.read(LISTS)).collect())

    assert recommend_after(("a", "P3"), ("b", "P1"), ("new", "P1")) == {
        "a": ["P2"],
        "b": ["P2", "P3"],
    }
    assert recommend_after(("a", "P2")) == {"b": ["P2", "P3"]}


def test_each_model_version_matches_one_als_step_on_cumulative_reviews(
    spark, odd_tables, deliver
):
    model = load_model(spark, odd_tables)
    history_df = read_table(spark, odd_tables, "reviews")
    job = partial(follow_model, model=model, earlier=history_df)
    known_reviews, new_reviews = history_df.collect(), fetch_sql_rows(
        loading.CLEAN_REVIEWS_SQL, odd_tables
    )
    customers, products = (
        vectors_from_rows(df.collect()) for df in (model.customers, model.products)
    )

    def get_positive_ratings() -> dict:
        return {
            pair: rating
            for pair, rating in get_latest_ratings(known_reviews).items()
            if rating > 0
        }

    for batch in (new_reviews[::2], new_reviews[1::2]):
        # A product that loses its last positive rating is also recomputed and gets a zero vector.
        zero_vectors = {
            product: np.zeros(32)
            for customer, product in get_positive_ratings()
            if customer in customers
        }
        known_reviews += batch
        author_ids = {review[0] for review in batch}
        author_ratings = {
            pair: rating
            for pair, rating in get_positive_ratings().items()
            if pair[0] in author_ids
        }
        initial_df = init_product_vectors(
            make_dataframe(spark, REVIEWS, list(author_ratings)), ModelSettings()
        )
        customers |= solve_vectors(
            author_ratings,
            vectors_from_rows(initial_df.collect()) | products,
            ModelSettings(),
        )
        products |= zero_vectors | solve_vectors(
            transposed(get_positive_ratings()), customers, ModelSettings()
        )

        published = read_published_model(deliver(job, batch))
        for factors_df, expected in (
            (published.customers, customers),
            (published.products, products),
        ):
            actual = vectors_from_rows(factors_df.collect())
            assert (
                factors_df.count() == len(expected) and actual.keys() == expected.keys()
            )
            assert all(
                np.allclose(actual[id_], expected[id_], atol=1e-4) for id_ in actual
            )


def test_model_learns_new_product_reviewed_only_by_new_customers(
    spark, odd_tables, deliver
):
    model = load_model(spark, odd_tables)
    history_df = read_table(spark, odd_tables, "reviews")
    new_customers = [f"fan{i}" for i in range(30)]
    job = partial(follow_model, model=model, earlier=history_df)
    published = read_published_model(
        deliver(
            job, [(customer, "launch", 5, 1.0, MARCH) for customer in new_customers]
        )
    )
    customers = vectors_from_rows(published.customers.collect())
    products = vectors_from_rows(published.products.collect())
    assert all(
        customers[customer] @ products["launch"] > 0.5 for customer in new_customers
    )


def test_replay_adds_new_ids_and_leaves_inactive_customers_unchanged(spark, odd_tables):
    rows = replaying.stream_model_updates(spark, odd_tables).collect()
    model = {(row.side, row.id): row for row in rows}
    assert len(model) == len(rows)
    assert any(model["customer", "new2"].features) and any(
        model["product", "N1"].features
    )
    assert model["product", "N1"].version == REPLAY_BATCHES
    stored_factors = dict(read_table_rows(odd_tables, "customer_factors"))
    assert model["customer", "silent"][2:] == (0, stored_factors["silent"])

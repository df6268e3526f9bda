"""Landing CSV files are either parsed consistently with Python's CSV reader or rejected and reported."""

from collections import Counter

import pytest

from shelfrank.jobs.ingest import ingest_files, ingest_shards_by_name
from shelfrank.plans import loading, replaying
from shelfrank.plans.inputs import restore_landing
from shelfrank.schemas import PRODUCTS
from shelfrank.sources.csv_files import read_catalog_export
from shelfrank.sources.tables import read_table
from tests.brute_force import file_status, parse_shard_records
from tests.odd_shop import HEADER, LANDED_FILES, RECORD
from tests.support import (
    assert_rows_equal,
    parse_date,
    get_sample_tables_path,
    session_settings,
    fetch_sql_rows,
    read_table_rows,
    write_tables,
)


@pytest.fixture(params=["odd", "sample", "empty"])
def tables(request, odd_tables, empty_tables) -> str:
    return {
        "odd": odd_tables,
        "sample": get_sample_tables_path(),
        "empty": empty_tables,
    }[request.param]


def get_expected_records(tables: str) -> list[tuple]:
    return parse_shard_records(read_table_rows(tables, "review_files"))


def get_expected_reviews(tables: str, tmp_dir) -> list[tuple]:
    """Return the cleaned reviews from accepted files, each prefixed with its source file name."""
    reviews = []
    for file in read_table_rows(tables, "review_files"):
        records = [record[1:] for record in parse_shard_records([file])]
        clean_reviews = fetch_sql_rows(
            loading.CLEAN_REVIEWS_SQL, write_tables(tmp_dir, raw_reviews=records)
        )
        reviews += [(file[0], *review) for review in clean_reviews]
    return reviews


def test_scanned_records_match_reference_parser(spark, tables):
    assert_rows_equal(
        loading.scan_review_shards(spark, tables), get_expected_records(tables)
    )


def test_unescaped_quote_drops_no_records_in_multi_split_file(spark, tmp_path):
    records = [RECORD] * 10 + [f'{RECORD} 5" brush'] + [RECORD] * 989
    tables = write_tables(
        tmp_path, review_files=[("reviews_1.csv", "\n".join([HEADER, *records]))]
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        assert loading.scan_review_shards(spark, tables).count() == 1_000
        assert replaying.stream_ingest_files(spark, tables).count() == 1_000


def test_reads_catalog_with_mixed_line_endings(spark, tmp_path):
    line_endings = ["\r\n"] * 5 + ["\r\n\r\n"] + ["\n"] * 94
    records = [
        f'P{i},"Balm\n{i}",Acme,Care,,9.5,{i}{ending}'
        for i, ending in enumerate(line_endings)
    ]
    content = "".join([",".join(PRODUCTS.names), "\r\n", *records])
    (tmp_path / "product_info.csv").write_text(content, newline="")
    common_fields = "Acme", "Care", None, "9.5"
    expected = [(f"P{i}", f"Balm\n{i}", *common_fields, str(i)) for i in range(100)]
    assert_rows_equal(read_catalog_export(spark, str(tmp_path)), expected)


def test_reports_shard_statuses_and_row_counts(spark, tables, tmp_path):
    n_records = Counter(record[0] for record in get_expected_records(tables))
    n_clean = Counter(review[0] for review in get_expected_reviews(tables, tmp_path))
    expected = []
    for name, content in read_table_rows(tables, "review_files"):
        status = file_status(name, content)
        counts = (
            (n_records[name], n_clean[name]) if status == "accepted" else (None, None)
        )
        expected.append((name, status, *counts))
    assert_rows_equal(loading.check_shard_headers(spark, tables), expected)


def test_batch_ingest_returns_clean_reviews(spark, tables, tmp_path):
    expected = [review[1:] for review in get_expected_reviews(tables, tmp_path)]
    assert_rows_equal(loading.ingest_files(spark, tables), expected)


def test_streaming_ingest_returns_clean_reviews(spark, tables, tmp_path):
    assert_rows_equal(
        replaying.stream_ingest_files(spark, tables),
        get_expected_reviews(tables, tmp_path),
    )


def test_ingest_by_name_returns_same_reviews_for_standard_header(
    spark, tables, tmp_path
):
    files = read_table_rows(tables, "review_files")
    accepted_files = {
        name for name, content in files if file_status(name, content) == "accepted"
    }
    rows = loading.ingest_shards_by_name(spark, tables).collect()
    assert_rows_equal(
        [row for row in rows if row[0] in accepted_files],
        get_expected_reviews(tables, tmp_path),
    )


def test_ingest_by_name_resolves_columns_per_shard(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    staging_dir = str(tmp_path / "stage")
    wide_header = ',"skin_tone","a,\nb",skin_type,submission_time,is_recommended,rating,product_id'
    files = {
        "usual": f"\r\n{HEADER}\n{RECORD}",
        "wider": f'{wide_header},"author_id"\r\n0,fair,"x\ny",dry,2024-07-05,1.0,5,P1,a1\r\n1,tan\r\n',
        "lacking": f"{HEADER.replace('rating', 'Rating')}\n{RECORD}",
        "repeating": f"{HEADER},rating\n{RECORD},1",
        "empty": "",
    }
    landing_dir.mkdir()
    for name, content in files.items():
        (landing_dir / f"reviews_{name}.csv").write_text(content, newline="")

    rejected = ingest_shards_by_name(spark, str(landing_dir), staging_dir)[
        "refused_shards"
    ].collect()
    assert [row.status for row in rejected] == [
        "empty",
        "missing column",
        "repeated column",
    ]
    review = "a1", "P1", 5, 1.0, parse_date("2024-07-05"), "dry", "fair"
    assert_rows_equal(read_table(spark, staging_dir, "reviews"), [review, review])

    for name in ("usual", "wider"):
        (landing_dir / f"reviews_{name}.csv").write_text(files["lacking"])
    with pytest.raises(RuntimeError, match="every review shard was refused"):
        ingest_shards_by_name(spark, str(landing_dir), staging_dir)
    assert_rows_equal(read_table(spark, staging_dir, "reviews"), [review, review])


def test_ingest_job_overwrites_tables_and_audits_load(spark, odd_tables, tmp_path):
    landing_dir = restore_landing(spark, odd_tables)
    staging_dir = str(tmp_path / "stage")
    ingest_files(spark, landing_dir, staging_dir)
    audit = ingest_files(spark, landing_dir, staging_dir)

    products = fetch_sql_rows(loading.TYPE_PRODUCTS_SQL, odd_tables)
    reviews = get_expected_reviews(odd_tables, tmp_path / "expected")
    statuses = {
        name: file_status(name, content) for name, content in LANDED_FILES.items()
    }
    rejected = [
        file
        for file in sorted(statuses.items())
        if file[1] not in ("accepted", "ignored")
    ]
    key_counts = Counter(product[0] for product in products if product[0] is not None)

    assert_rows_equal(read_table(spark, staging_dir, "products"), products)
    assert_rows_equal(audit["refused_shards"], rejected, ordered=True)
    row_counts = len(get_expected_records(odd_tables)), len(reviews), len(products)
    assert_rows_equal(audit["row_counts"], [row_counts])
    assert_rows_equal(
        audit["reviews_per_rating"], Counter(row[3] for row in reviews).items()
    )
    assert_rows_equal(
        audit["reviews_per_stated_skin_type"], Counter(r[6] for r in reviews).items()
    )
    assert_rows_equal(
        audit["repeated_catalog_keys"],
        [item for item in key_counts.items() if item[1] > 1],
    )


@pytest.mark.parametrize("by_name", [False, True])
def test_ingest_ignores_extra_columns(spark, tmp_path, by_name):
    header = ["", "rating", "author_id", "is_recommended", "submission_time", "title"]
    header += ["skin_tone", "skin_type", "product_id"]
    landing_dir = tmp_path / "landing"
    staging_dir = str(tmp_path / "stage")
    landing_dir.mkdir()
    (landing_dir / "reviews_0.csv").write_text(
        f"{','.join(header)}\n0,5,a1,,2023-02-01,Hi,,dry,P1\n"
    )
    (landing_dir / "product_info.csv").write_text(
        f"size,{','.join(PRODUCTS.names)}\r\n50 mL,P1,Balm,Acme,Care,Lips,9.5,3\r\n"
    )
    ingest_files(spark, str(landing_dir), staging_dir, None if by_name else header)
    review = "a1", "P1", 5, None, parse_date("2023-02-01"), "dry", None
    assert_rows_equal(read_table(spark, staging_dir, "reviews"), [review])
    product = "P1", "Balm", "Acme", "Care", "Lips", 9.5, 3
    assert_rows_equal(read_table(spark, staging_dir, "products"), [product])

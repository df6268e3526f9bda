"""A small synthetic shop dataset with many ties and edge-case values."""

import datetime
import random

from shelfrank.schemas import SHARD_COLUMNS

NAN, INFINITY = float("nan"), float("inf")
# The last two sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_IDS = ["", " 7", "07", "7", "10", "9", "é", "Ａ", "\U0001f484"]
CUSTOMER_IDS = EDGE_CASE_IDS + [f"c{i}" for i in range(70)]
PRODUCT_IDS = EDGE_CASE_IDS + [f"P{i}" for i in range(125)]
SKIN_TYPES = [
    "dry",
    "dry",
    "oily",
    "normal",
    "combination",
    "Dry",
    "oily ",
    "",
    None,
    None,
]
RATINGS = [5, 5, 5, 4, 4, 3, 2, 1, 0, -1, 10]
FLAGS = [1.0] * 30 + [0.0] * 10 + [None] * 10 + [0.5, NAN, INFINITY]
REVIEW_DATES = [
    datetime.date(2023, 12, 25) + datetime.timedelta(days=n * n) for n in range(14)
]
LABELS = [
    'a, "b"',
    " padded ",
    "back\\slash",
    "two\nlines",
    "sèche",
    "#1",
    "",
    None,
    "plain",
]
HEADER = ",".join(SHARD_COLUMNS)
RECORD = "a1,P1,5,1.0,2024-07-05,dry,fair,nice"

# Landed files that deliberately exercise ingestion edge cases, keyed by file name.
LANDED_FILES = {
    "reviews_plain.csv": f"{HEADER}\n{RECORD}\n{RECORD}\n",
    "reviews_quoted.csv": (
        f'{HEADER}\n"a2","P1","4","","2024-07","","","soft, ""light""\n\n{RECORD}\nand quick"\n'
        'a3,P2, 4 ,true,2024-07-05 10:00:00, dry ,,"ends in a backslash \\"\n'
        '#a4,P2,9,1e0,2024,sèche,tan,"""\U0001f484"""'
    ),
    "reviews_crlf.csv": (
        f'{HEADER}\r\n{RECORD}\r\n\r\nb1,P3,2,,2024-7-5,,,\r\nb2,P3,1,,2024,,,"x"\r\n'
    ),
    "reviews_mixed ends+50%.csv": f"{HEADER}\r\n{RECORD}\nb3,P4,3,0.0,2024-08-01\r\n\n{RECORD}",
    "reviews_ragged.csv": f"{HEADER}\nc1,P5\n\n{RECORD},surplus,fields\n,,,,,,,\n{HEADER}\n",
    "reviews_dropped.csv": (
        f"{HEADER}\n,P1,5,,2024\nd1,,5,,2024\nd2,P1,4.0,,2024\nd3,P1,4,,2024-2-30\n"
    ),
    "reviews_long.csv": f'{HEADER}\n{RECORD[:-4]}"{"word, " * 9000}"\n',
    "reviews_header_only.csv": HEADER,
    "reviews_empty.csv": "",
    "reviews_reordered.csv": f"{','.join(reversed(SHARD_COLUMNS))}\n{RECORD}\n",
    "reviews_short_header.csv": f"{','.join(SHARD_COLUMNS[:-1])}\n{RECORD}\n",
    "reviews_padded_header.csv": f"{HEADER} \n{RECORD}\n",
    "reviews_late_header.csv": f"\n{HEADER}\n{RECORD}\n",
    "reviews_unfinished.csv.tmp": f"{HEADER}\n{RECORD}\n",
    "old_reviews_1.csv": f"{HEADER}\n{RECORD}\n",
    "Reviews_capital.csv": f"{HEADER}\n{RECORD}\n",
}


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    reviews = _generate_reviews(rng)
    products = [
        _generate_product(rng, product_id)
        for product_id in PRODUCT_IDS
        if rng.random() < 0.8
    ]
    return {
        "reviews": reviews,
        "products": products,
        "raw_reviews": _generate_raw_reviews(rng, reviews),
        "raw_products": _generate_raw_products(rng, products),
        "customer_factors": _generate_vectors(
            rng, CUSTOMER_IDS[:60] + ["everything", "silent", "new1"]
        ),
        "product_factors": _generate_vectors(rng, PRODUCT_IDS[2:] + ["unsold"]),
        "review_files": list(LANDED_FILES.items()),
    }


def _generate_review(rng: random.Random, customer_id: str, product_id: str) -> tuple:
    skin_type = None if customer_id.endswith("3") else rng.choice(SKIN_TYPES)
    values = rng.choice(RATINGS), rng.choice(FLAGS), rng.choice(REVIEW_DATES)
    return (
        customer_id,
        product_id,
        *values,
        skin_type,
        rng.choice(["fair", "tan", None]),
    )


def _generate_reviews(rng: random.Random) -> list[tuple]:
    rows = [
        _generate_review(rng, "everything", product_id)
        for product_id in PRODUCT_IDS * 2
    ]
    rows += [
        _generate_review(rng, "nearly", product_id) for product_id in PRODUCT_IDS[:118]
    ]
    for customer_id in CUSTOMER_IDS:
        for _ in range(rng.choice([1, 2, 4, 6, 9, 25])):
            rows.append(
                _generate_review(
                    rng, customer_id, PRODUCT_IDS[int(rng.random() ** 3 * 60)]
                )
            )
    rows += rng.sample(rows, 40)
    rows += [
        (*row[:3], rng.choice(FLAGS), row[4], "dry", None)
        for row in rng.sample(rows, 40)
    ]
    rows += [(*row[:6], "deep") for row in rng.sample(rows, 20)]
    # Size variants that form one chain, each sharing three reviews with the next.
    variant_ids = [f"V{i}" for i in rng.sample(range(6), 6)]
    for edge_index, edge in enumerate(zip(variant_ids, variant_ids[1:])):
        author_ids = [f"v{edge_index}-{i}" for i in range(3)]
        rows += [
            (author_id, variant_id, 5, 1.0, REVIEW_DATES[0], None, None)
            for author_id in author_ids
            for variant_id in edge
        ]
    rng.shuffle(rows)
    return rows


def _generate_product(rng: random.Random, product_id: str) -> tuple:
    categories = rng.choice(["care", "Care", None]), rng.choice(["face", "lips", None])
    numeric_values = rng.choice([9.5, 24.0, 1e7, None]), rng.choice([0, 12, None])
    return (
        product_id,
        rng.choice(LABELS),
        rng.choice(LABELS),
        *categories,
        *numeric_values,
    )


def _stringify_row(row: tuple) -> list[str | None]:
    special_floats = {"nan": "NaN", "inf": "Infinity"}
    return [
        None if value is None else special_floats.get(str(value), str(value))
        for value in row
    ]


def _generate_raw_reviews(rng: random.Random, reviews: list[tuple]) -> list[tuple]:
    author_ids = CUSTOMER_IDS[::2] + ["everything", "new1", "new2", "new3", None]
    product_ids = PRODUCT_IDS + ["N1"] * 9
    rows = rng.sample(reviews, 30) + [
        _generate_review(rng, *row[:2]) for row in rng.sample(reviews, 90)
    ]
    rows += [
        _generate_review(rng, *row[:2]) for row in reviews if row[3] in (NAN, INFINITY)
    ]
    for _ in range(150):
        rows.append(
            (
                rng.choice(author_ids),
                *_generate_review(rng, "", rng.choice(product_ids))[1:],
            )
        )
    # Deliberately malformed values, keyed by column index.
    malformed_values = {
        2: [" 4 ", "+5", "05", "4.0", "five", "99999999999", " ", "", None],
        3: ["1", "1e0", "true", "1d", "", None],
        4: [
            *("2024", "2024-7", " 2024-7-5 ", "2024-01-01T23:00-08:00"),
            *("2024-02-30", "07/05/2024", None),
        ],
    }
    records = []
    for row in rows:
        fields = _stringify_row(row)
        for index, values in malformed_values.items():
            fields[index] = rng.choice(values) if rng.random() < 0.12 else fields[index]
        records.append((*fields, rng.choice(LABELS), rng.choice(REVIEW_DATES[-3:])))
    return records + rng.sample(records, 20)


def _generate_raw_products(rng: random.Random, products: list[tuple]) -> list[tuple]:
    rows = [_stringify_row(row) for row in rng.sample(products, 50)]
    rows += [
        _stringify_row(
            _generate_product(rng, rng.choice(PRODUCT_IDS[:40] + ["N1", None]))
        )
        for _ in range(70)
    ]
    for row in rows[-25:]:
        row[5] = rng.choice(["$24.00", "24,00", "-1", "1.2e2", "NaN"])
        row[6] = rng.choice(["12.0", "12 "])
    return [tuple(row) for row in rows]


def _generate_vectors(rng: random.Random, ids: list[str]) -> list[tuple]:
    """Generate vectors, some zero or duplicated, quantized so scores are exact and often tie."""
    vectors = [[rng.randint(-3, 3) / 8 for _ in range(32)] for _ in ids]
    vectors[3] = [0.0] * 32
    vectors[5] = vectors[6] = vectors[20]
    return list(zip(ids, vectors))

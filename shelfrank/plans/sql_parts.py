"""Common table expressions (CTEs) and helpers shared by the SQL queries."""


def build_statement(query: str, *parts: str) -> str:
    """Prefix `query` with a WITH clause containing the shared CTEs and any extras in `parts`."""
    return f"WITH RECURSIVE {','.join([*SHARED_PARTS, *parts])}\n{query}"


def exact_mean(column: str) -> str:
    """Return SQL for an integer column's exact mean, rounded half away from zero to 3 decimals."""
    total = f"sum({column}::HUGEINT)"
    count = f"count({column})"
    return f"sign({total}) * ((2000 * abs({total}) + {count}) // (2 * {count})) / 1000::DOUBLE"


def to_int(text: str) -> str:
    """Return SQL that parses `text` as an integer, yielding NULL if invalid."""
    return rf"TRY_CAST(regexp_extract({text}, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER)"


def to_price(text: str) -> str:
    """Return SQL that parses a decimal string as a double, yielding NULL if invalid."""
    number_pattern = r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)"
    return (
        rf"TRY_CAST(regexp_extract({text}, '^\s*({number_pattern})\s*$', 1) AS DOUBLE)"
    )


def to_double(text: str) -> str:
    """Return SQL that parses a decimal or hex float as a double, yielding NULL if invalid."""
    number_pattern = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?"
    decimal, non_finite = (
        rf"TRY_CAST(regexp_extract(lower({text}), '^\s*{pattern}\s*$', 1) AS DOUBLE)"
        for pattern in (f"({number_pattern})[df]?", "(nan|[+-]?inf(?:inity)?)")
    )
    pattern = r"^\s*([+-]?)0x([0-9a-f]*)\.?([0-9a-f]*)p([+-]?\d+)[df]?\s*$"
    sign, integer, fraction, exponent = (
        f"regexp_extract(lower({text}), '{pattern}', {group})" for group in (1, 2, 3, 4)
    )
    mantissa = f"TRY_CAST('0x' || {integer} || {fraction} AS UBIGINT)"
    scale = f"pow(2, TRY_CAST({exponent} AS BIGINT) - 4 * length({fraction}))"
    return f"coalesce({decimal}, {non_finite}, ({sign} || '1')::DOUBLE * {mantissa} * {scale})"


def to_date(text: str) -> str:
    """Return SQL that parses `text` as a full or partial date, yielding NULL if invalid."""
    pattern = r"(?s)^\s*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?\s*$"
    year, month, day = (
        f"nullif(regexp_extract({text}, '{pattern}', {n}), '')" for n in (1, 2, 3)
    )
    return f"TRY_CAST({year} || '-' || ifnull({month}, '1') || '-' || ifnull({day}, '1') AS DATE)"


def dot(left: str, right: str) -> str:
    """Return SQL for the double-precision dot product of two relations' `features` columns."""
    return f"list_dot_product({left}.features::DOUBLE[], {right}.features::DOUBLE[])"


def interactions_cte(reviews: str, name: str) -> str:
    """Return CTEs defining `name` as the deduplicated `reviews` with customer features added."""
    return f"""
{name}_latest AS (
    SELECT * FROM {reviews}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY author_id, product_id
        ORDER BY review_date DESC, rating DESC, is_recommended DESC NULLS LAST,
                 skin_type NULLS LAST, skin_tone NULLS LAST)),
{name}_votes AS (
    SELECT author_id, skin_type AS user_skin_type FROM {name}_latest WHERE skin_type IS NOT NULL
    GROUP BY author_id, skin_type
    QUALIFY 1 = row_number() OVER (PARTITION BY author_id ORDER BY count(*) DESC, skin_type)),
{name} AS (
    SELECT l.*, count(*) OVER (PARTITION BY l.author_id) AS user_review_count, user_skin_type
    FROM {name}_latest l LEFT JOIN {name}_votes v ON l.author_id = v.author_id)"""


def neighbours_cte(pairs: str) -> str:
    """Return CTEs defining `neighbours` from a relation of distinct customer-product pairs."""
    return f"""
audience AS (SELECT product_id, count(*) AS n FROM {pairs} GROUP BY 1),
common AS (
    SELECT a.product_id, b.product_id AS neighbour_id, count(*) AS n_both
    FROM {pairs} a JOIN {pairs} b ON a.author_id = b.author_id AND a.product_id <> b.product_id
    GROUP BY 1, 2),
cosines AS (
    SELECT c.*, round((n_both / sqrt(a.n * b.n))::DECIMAL(18, 15), 6)::DOUBLE AS similarity
    FROM common c JOIN audience a ON a.product_id = c.product_id
    JOIN audience b ON b.product_id = c.neighbour_id),
neighbours AS (
    SELECT product_id, row_number() OVER (
               PARTITION BY product_id ORDER BY similarity DESC, neighbour_id)::INT AS rank,
           neighbour_id, n_both, similarity
    FROM cosines QUALIFY rank <= 10)"""


RECOMMENDED = """ifnull(round(TRY_CAST(avg(is_recommended) AS DECIMAL(30, 12)), 3)::DOUBLE,
                        avg(is_recommended))"""
GAIN = "CASE WHEN hit_position > 0 THEN 1 / log2(hit_position + 1) ELSE 0 END"
RECALL = "avg((hit_position > 0)::INT)"
ROUNDED_METRICS = f"""round_even({RECALL}, 4) AS recall_at_10,
                      round_even(avg({GAIN}), 4) AS ndcg_at_10"""

CLEANING = f"""
typed AS (
    SELECT nullif(author_id, '') AS author_id, nullif(product_id, '') AS product_id,
           {to_int("rating")} AS rating, {to_double("is_recommended")} AS is_recommended,
           {to_date("submission_time")} AS review_date,
           nullif(skin_type, '') AS skin_type, nullif(skin_tone, '') AS skin_tone
    FROM raw_reviews),
clean AS (
    SELECT * FROM typed WHERE author_id IS NOT NULL AND product_id IS NOT NULL
                          AND rating IS NOT NULL AND review_date IS NOT NULL),
typed_products AS (
    SELECT nullif(product_id, '') AS product_id, nullif(product_name, '') AS product_name,
           nullif(brand_name, '') AS brand_name, nullif(primary_category, '') AS primary_category,
           nullif(secondary_category, '') AS secondary_category,
           {to_price("price_usd")} AS price_usd, {to_int("loves_count")} AS loves_count
    FROM raw_products)"""

FEATURES = f"""
profiles AS (
    SELECT DISTINCT author_id, user_review_count, user_skin_type,
           CASE WHEN user_review_count < 3 THEN user_review_count::VARCHAR
                WHEN user_review_count < 5 THEN '3-4'
                WHEN user_review_count < 10 THEN '5-9' ELSE '10+' END AS reviews_per_customer
    FROM interactions),
product_features AS (
    SELECT * FROM (
        SELECT product_id, count(*) AS n_reviews, {exact_mean("rating")} AS avg_rating,
               {RECOMMENDED} AS pct_recommended
        FROM interactions GROUP BY 1)
    LEFT JOIN products USING (product_id)),
skin_stats AS (
    SELECT user_skin_type, product_id, count(*) AS n_reviews, {exact_mean("rating")} AS avg_rating,
           row_number() OVER (PARTITION BY user_skin_type ORDER BY count(*) DESC, product_id)::INT
               AS popularity_rank
    FROM interactions WHERE user_skin_type IS NOT NULL GROUP BY 1, 2)"""

SPLIT = """
history AS (
    SELECT *, CASE WHEN recency = 1 AND user_review_count >= 5 THEN 'test' ELSE 'train' END AS split
    FROM (SELECT *, row_number() OVER (
              PARTITION BY author_id ORDER BY review_date DESC, product_id)::INT AS recency
          FROM interactions)),
train AS (SELECT * FROM history WHERE split = 'train'),
test AS (SELECT * FROM history WHERE split = 'test'),
ids AS (
    SELECT side, id,
           row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, id)::INT - 1 AS idx,
           count(*) AS n_interactions
    FROM (SELECT 'customer' AS side, author_id AS id FROM interactions
          UNION ALL SELECT 'product', product_id FROM interactions)
    GROUP BY 1, 2)"""

BASELINES = f"""
methods(method) AS (VALUES ('Most popular overall'), ('Most popular for skin type')),
pools AS (
    SELECT user_skin_type,
           row_number() OVER (PARTITION BY user_skin_type ORDER BY score DESC, idx)::INT AS rank,
           product_id, score
    FROM (SELECT user_skin_type, product_id, count(*) AS score
          FROM train WHERE user_skin_type IS NOT NULL GROUP BY 1, 2
          UNION ALL SELECT NULL, product_id, count(*) FROM train GROUP BY 2)
    JOIN ids ON side = 'product' AND id = product_id
    QUALIFY rank <= 100),
long_lists AS (
    SELECT method, t.author_id, t.user_skin_type,
           row_number() OVER (PARTITION BY method, t.author_id ORDER BY p.rank)::INT AS rank,
           p.product_id, p.score
    FROM (SELECT *, CASE WHEN method <> 'Most popular overall' THEN user_skin_type END AS pool
          FROM test, methods) t
    JOIN pools p ON p.user_skin_type IS NOT DISTINCT FROM t.pool
    ANTI JOIN train s ON s.author_id = t.author_id AND s.product_id = p.product_id),
baseline_lists AS (SELECT * FROM long_lists WHERE rank <= 10),
positions AS (
    SELECT *, {GAIN} AS gain FROM (
        SELECT t.method, t.author_id, t.product_id, count(rank)::INT AS list_length,
               max(CASE WHEN l.product_id = t.product_id THEN rank ELSE 0 END)::BIGINT
                   AS hit_position
        FROM (SELECT * FROM test, methods) t
        LEFT JOIN baseline_lists l ON l.method = t.method AND l.author_id = t.author_id
        GROUP BY 1, 2, 3))"""

STORED_MODEL = f"""
scores AS (
    SELECT author_id, product_id, {dot("c", "p")} AS score
    FROM customer_factors c, product_factors p),
model_pools AS (
    SELECT author_id,
           row_number() OVER (PARTITION BY author_id ORDER BY score DESC, product_id)::INT AS rank,
           product_id, score
    FROM scores QUALIFY rank <= 100),
model_lists AS (
    SELECT * FROM (
        SELECT author_id, row_number() OVER (PARTITION BY author_id ORDER BY p.rank) AS rank,
               product_id
        FROM model_pools p SEMI JOIN test USING (author_id)
        ANTI JOIN train USING (author_id, product_id))
    WHERE rank <= 10)"""

SHARED_PARTS = (
    CLEANING,
    interactions_cte("reviews", "interactions"),
    FEATURES,
    SPLIT,
    BASELINES,
    STORED_MODEL,
)

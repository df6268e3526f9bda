"""A homomorphic multiset hash of a text's paragraphs, using only built-in column expressions.

Each paragraph is hashed to a wide vector, and the fingerprint is the sum of these vectors modulo
2**32 in each lane (Bellare and Micciancio, EUROCRYPT 1997). The hash is therefore independent of
paragraph order, and a paragraph can be inserted or deleted without reading the rest of the text.

Vector entries are small and zero-centred, so the sum is also a random projection of the paragraph
counts, which `estimate_cosine_similarity` uses to compare texts. The hash resists accidental
collisions, but not adversarial ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 128
LANE_BITS = 32
ENTRY_BITS = 16


def add_fingerprints(
    documents: DataFrame, text_col: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add a column with the fingerprint of the full text in `text_col`, without a shuffle.

    Paragraphs are the non-empty segments between line breaks, and every occurrence counts. Null or
    empty text has the all-zero fingerprint. All rows and columns are preserved, including
    duplicates and nulls; an existing column called `name` is replaced.
    """
    return documents.withColumn(name, fingerprint(F.col(text_col)))


def fingerprint(text: Column) -> Column:
    """Return the fingerprint of a text as an array of `LANES` signed 32-bit integers."""
    return insert_paragraphs(F.array_repeat(F.lit(0), LANES), text)


def insert_paragraphs(lanes: Column, text: Column) -> Column:
    """Return the fingerprint with the paragraphs of `text` added."""
    return _add_paragraphs(lanes, text, sign=1)


def delete_paragraphs(lanes: Column, text: Column) -> Column:
    """Return the fingerprint with the paragraphs of `text` removed."""
    return _add_paragraphs(lanes, text, sign=-1)


def merge_fingerprints(left: Column, right: Column) -> Column:
    """Return the fingerprint of two documents' combined paragraphs."""
    return F.zip_with(left, right, lambda x, y: _wrap_to_int32(x.cast("long") + y))


def estimate_cosine_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts, clamped to [0, 1].

    Equal fingerprints give exactly 1. Otherwise the standard error is at most 1 / sqrt(`LANES`).
    """
    cosine = F.try_divide(
        _dot(left, right), F.sqrt(_dot(left, left) * _dot(right, right))
    )
    return F.when(left == right, 1.0).otherwise(
        F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    )


def to_hex(lanes: Column) -> Column:
    """Format a fingerprint as a lowercase hex string with eight digits per lane."""

    def lane_to_hex(lane: Column) -> Column:
        return F.lpad(
            F.hex(F.pmod(lane.cast("long"), 2**LANE_BITS)), LANE_BITS // 4, "0"
        )

    return F.lower(F.array_join(F.transform(lanes, lane_to_hex), ""))


def _add_paragraphs(lanes: Column, text: Column, sign: int) -> Column:
    def add_vector(sums: Column, digest: Column) -> Column:
        def add_entry(total: Column, lane_idx: Column) -> Column:
            return total + sign * F.shiftright(
                F.xxhash64(lane_idx, digest), 64 - ENTRY_BITS
            )

        return F.transform(sums, add_entry)

    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\r\n]+"), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))
    return F.transform(
        F.aggregate(digests, lanes.cast("array<long>"), add_vector), _wrap_to_int32
    )


def _wrap_to_int32(total: Column) -> Column:
    """Wrap a sum modulo 2**32 into the signed 32-bit range."""
    half = 2 ** (LANE_BITS - 1)
    return (F.pmod(total + half, 2 * half) - half).cast("int")


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)

"""Bloom filter pre-filtering for joins with too many keys to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.settings import MAX_BLOOM_FILTER_WORDS


def split_by_bloom_filter(
    df: DataFrame, key_cols: Sequence[str], keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `keys_df` and rows whose key definitely is not.

    Each key in `keys_df` sets two bits in one word of a bounded, broadcast Bloom filter, so `df`
    is not shuffled. The first result may contain false positives and still needs the exact join.
    Use an inner or outer join: Spark would push a semi or anti join below the Bloom filter.
    """
    key_hash = F.xxhash64(
        *(F.col(name).cast(df.schema[name].dataType) for name in key_cols)
    )
    word_index = F.pmod(
        F.shiftright(key_hash, 12), MAX_BLOOM_FILTER_WORDS.of(df.sparkSession)
    )
    bit_positions = (
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int") for offset in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)

    bloom_df = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    joined_df = df.join(
        F.broadcast(bloom_df), word_index == F.col("sieve_word"), "left"
    )
    might_match = F.zeroifnull("sieve_bits").bitwiseAND(mask) == mask
    return joined_df.filter(might_match).select(df.columns), joined_df.filter(
        ~might_match
    ).select(df.columns)

"""A DataFrame-based Bloom filter for prefiltering a large table before it is shuffled for a join.

All bits of a key fall in one 64-bit word, so building is one grouped `bit_or` and probing is one array access. The
words are packed into pages, which are broadcast. The filter size is fixed before it is built.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# This many bits per key gives a false positive rate of about 0.5%.
BITS_PER_KEY = 16
WORDS_PER_PAGE = 1024
_PAGE_BYTES = WORDS_PER_PAGE * 8
_MAX_PROBES = 6


def _word_and_bits(key: str, num_words: int, num_probes: int) -> tuple[Column, Column]:
    value = F.col(key).cast("long")
    one = F.lit(1).cast("long")
    second_hash = F.xxhash64(F.lit("bits"), value)
    bit_positions = (
        F.shiftright(second_hash, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(num_probes)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    return F.pmod(F.xxhash64(value), F.lit(num_words).cast("long")), mask


def _page_index(word_index: Column) -> Column:
    return F.floor(word_index / WORDS_PER_PAGE).alias("_page")


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, num_keys: int, max_bytes: int
) -> DataFrame:
    """Return the rows whose integer key is in `keys_df`, plus some false positives.

    `num_keys` is the approximate number of distinct keys in `keys_df`. The filter uses at most `max_bytes`, so more
    keys raise the false positive rate. Below two bits per key it is not worth building, and all rows are returned.
    """
    num_pages = min(
        math.ceil(max(num_keys, 1) * BITS_PER_KEY / 8 / _PAGE_BYTES),
        max_bytes // _PAGE_BYTES,
    )
    bits_per_key = num_pages * _PAGE_BYTES * 8 / max(num_keys, 1)
    if bits_per_key < 2:
        return df
    num_words = num_pages * WORDS_PER_PAGE
    word_index, mask = _word_and_bits(
        key, num_words, min(round(bits_per_key / 2), _MAX_PROBES)
    )

    zeros_df = keys_df.sparkSession.range(num_words).select(
        F.col("id").alias("word"), F.lit(0).cast("long").alias("bits")
    )
    words_df = (
        zeros_df.union(keys_df.select(word_index, mask))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    ordered_words = F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    pages_df = words_df.groupBy(_page_index(F.col("word"))).agg(
        ordered_words.alias("_words")
    )

    stored_word = F.get("_words", (word_index % WORDS_PER_PAGE).cast("int"))
    probed_df = (
        df.filter(F.isnotnull(key))
        .withColumn("_page", _page_index(word_index))
        .join(F.broadcast(pages_df), "_page")
    )
    return probed_df.filter(stored_word.bitwiseAND(mask) == mask).drop(
        "_page", "_words"
    )

"""A size-bounded Bloom filter for prefiltering rows before a shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 32 MB. An undersized filter produces more false positives, but never false negatives.
MAX_WORDS = 1 << 22

_HASHES_PER_WORD = 3
_WORDS_PER_PAGE = 4096


def might_contain(
    value: Column, hashes: DataFrame, max_words: int = MAX_WORDS
) -> Column:
    """Test whether a 64-bit hash is in the ``hash`` column of a materialized table. False positives are possible."""
    num_words = min(hashes.count() // _HASHES_PER_WORD + 1, max_words)
    word_masks = hashes.select(
        F.pmod("hash", F.lit(num_words)).alias("word"),
        _bit_mask(F.col("hash")).alias("bits"),
    )
    bitset = (
        word_masks.union(
            hashes.sparkSession.range(num_words).withColumn("bits", F.lit(0))
        )
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(F.expr(f"word div {_WORDS_PER_PAGE}").alias("page"))
        .agg(_collect_bits_ordered_by("word").alias("bits"))
        .agg(F.flatten(_collect_bits_ordered_by("page")))
    )
    word = F.get(bitset.scalar(), F.pmod(value, F.lit(num_words)).cast("int"))
    return F.bitwise_not(word).bitwiseAND(_bit_mask(value)).eqNullSafe(0)


def _bit_mask(value: Column) -> Column:
    """Return the mask of up to four bits that a hash sets in its word. Only a shift amount's low six bits are used."""
    bit_positions = (
        F.shiftrightunsigned(value, shift).cast("int") for shift in (40, 46, 52, 58)
    )
    return reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ),
    )


def _collect_bits_ordered_by(order_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, "bits")))["bits"]

"""Bitmap-based set operations on sequential ids.

Ids are packed into 64-bit words before the shuffle. Sequential ids are dense, so only a few bits
are shuffled per id. Results are exact for any id distribution.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    getbit,
    inline,
    isnotnull,
    lead,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    substring_index,
    zeroifnull,
)

_WORD_SHIFT = 6
_LAST_BIT = 63
# Each level merges the previous level's blocks, with at most 2**16 per window partition.
_BLOCK_SHIFTS = (0, 16, 32, 48)


def _build_bitmap_words(df: DataFrame, column: str, *group_by: str) -> DataFrame:
    bit_offset = col(column).bitwiseAND(_LAST_BIT).cast("int")
    bit = call_function("shiftleft", lit(1).cast("long"), bit_offset)
    word = shiftright(col(column).cast("long"), _WORD_SHIFT).alias("word")
    return (
        df.filter(isnotnull(column))
        .groupBy(word, *group_by)
        .agg(bit_or(bit).alias("bits"))
    )


def _explode_set_bits(words: DataFrame, mask_col: str) -> DataFrame:
    """Return one row per set bit of a mask, with its offset (``place``) and decoded ``id``."""
    highest_bit = length(F.bin(mask_col)) - 1
    return (
        words.withColumn("place", explode(sequence(lit(0), highest_bit)))
        .filter(getbit(mask_col, "place") == 1)
        .withColumn("id", shiftleft("word", _WORD_SHIFT) + col("place"))
    )


def find_missing_ranges(df: DataFrame, column: str) -> DataFrame:
    """Return the maximal ranges of missing integers between the minimum and maximum id.

    A gap lies either between two runs of ids in one block or between two blocks in a parent block.
    Comparing neighbours at each level therefore finds all gaps without a global sort.
    """
    starts = col("bits").bitwiseAND(bitwise_not(shiftleft("bits", 1)))
    shifted_bits = F.bin(call_function("shiftrightunsigned", "bits", "place"))
    run_length = length(substring_index(shifted_bits, "0", -1))
    runs = _explode_set_bits(
        _build_bitmap_words(df, column).withColumn("starts", starts), "starts"
    ).select(col("id").alias("low"), (col("id") + (run_length - 1)).alias("high"))
    blocks = [
        *(shiftright("low", shift) for shift in _BLOCK_SHIFTS),
        lit(0).cast("long"),
    ]
    levels = (
        struct(lit(level).alias("level"), block.alias("block"), parent.alias("parent"))
        for level, (block, parent) in enumerate(zip(blocks, blocks[1:]))
    )
    next_low = lead("low").over(Window.partitionBy("level", "parent").orderBy("block"))
    return (
        runs.select("low", "high", inline(array(*levels)))
        .groupBy("level", "parent", "block")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .withColumn("last_missing", next_low - 1)
        .filter(col("last_missing") > col("high"))
        .select((col("high") + 1).alias("first_missing"), "last_missing")
    )


def flag_seen_in_earlier_period(df: DataFrame, column: str, period: str) -> DataFrame:
    """Return distinct (period, id) pairs, flagged ``seen`` if an earlier period contains the id."""
    preceding = (
        Window.partitionBy("word")
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seen_bits = zeroifnull(bit_or("bits").over(preceding))
    return _explode_set_bits(
        _build_bitmap_words(df, column, period).withColumn("known", seen_bits), "bits"
    ).select(
        period, col("id").alias(column), (getbit("known", "place") == 1).alias("seen")
    )

"""Fuzzy matching of strings within edit distance 1, without pairwise comparison.

Two strings differ by one substitution iff they are equal after deleting the same position from
both, and by one insertion iff deleting a code point from one gives the other. Matches are
therefore found by grouping on deletion variants, and counted by aggregating over those groups.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    least,
    left,
    length,
    lit,
    nth_value,
    octet_length,
    right,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from rowgate.functions.text import delete_char_at
from rowgate.operators.joins import spread_join
from rowgate.sources.scratch import materialize

# Longer variants are hashed with SHA-256, which keeps shuffle size linear in string length.
_PLAIN_BYTES = 63


def generate_deletion_variants(df: DataFrame, column: str) -> DataFrame:
    """Explode each row into one ``variant`` per deleted ``position``; 0 means no deletion."""
    variant = col("variant")
    return (
        df.withColumn("position", explode(sequence(lit(0), length(column))))
        .withColumn("variant", delete_char_at(col(column), col("position")))
        .withColumn(
            "variant",
            when(octet_length(variant) > _PLAIN_BYTES, sha2(variant, 256)).otherwise(
                variant
            ),
        )
    )


def filter_by_shared_half(
    df: DataFrame, key: str, column: str, within: Sequence[str]
) -> DataFrame:
    """Filter to candidate rows that may be one edit from another row. ``key`` must be unique.

    A single edit leaves either the first or the second half of the shorter string intact. This
    prefilter costs four hashes per string and avoids generating variants for most strings.
    """
    half_hashes = []
    for shorter_length in (length(column), length(column) - 1):
        prefix_length = shiftright(shorter_length, 1)
        half_hashes += [
            xxhash64(
                *within, shorter_length, left(column, prefix_length), lit("front")
            ),
            xxhash64(
                *within,
                shorter_length,
                right(column, shorter_length - prefix_length),
                lit("back")
            ),
        ]
    unmatched_keys = (
        df.select(key, explode(array(*half_hashes)).alias("half"))
        .groupBy("half")
        .agg(F.min(key).alias(key), count("*").alias("rows"))
        .filter(col("rows") == 1)
        .groupBy(key)
        .count()
        .filter(col("count") == len(half_hashes))
    )
    return df.join(unmatched_keys, key, "left_anti")


def count_near_matches(
    df: DataFrame, key: str, column: str, within: Sequence[str]
) -> DataFrame:
    """Return ``match_count`` and ``least_match_id`` for each key with at least one match.

    Rows match if their ``within`` columns are equal and their strings are within edit distance 1.
    ``key`` must be unique and all values non-null. ``df`` is scanned twice.
    """
    spelling_keys = [*within, column]
    spellings = materialize(
        df.groupBy(*spelling_keys).agg(
            F.min(key).alias("least"), count("*").alias("holders")
        )
    )
    near_matches = _aggregate_near_spellings(
        filter_by_shared_half(spellings, "least", column, within), column, within
    )
    matched_spellings = (
        spellings.join(near_matches, "least", "left")
        .withColumn("match_count", col("holders") - 1 + zeroifnull("near_holders"))
        .filter(col("match_count") > 0)
    )
    # Each row matches the minimum-key row of its spelling, so emit the pair in both directions.
    row_key, min_key = col(key), col("least")
    match_pairs = (
        struct(
            target_key.alias("to"),
            least(when(row_key != min_key, match_key), "near_least").alias("other"),
        )
        for target_key, match_key in ((row_key, min_key), (min_key, row_key))
    )
    return (
        spread_join(df, matched_spellings, spelling_keys, "inner")
        .select("match_count", inline(array(*match_pairs)))
        .groupBy(col("to").alias(key))
        .agg(
            F.max("match_count").alias("match_count"),
            F.min("other").alias("least_match_id"),
        )
    )


def _aggregate_near_spellings(
    spellings: DataFrame, column: str, within: Sequence[str]
) -> DataFrame:
    """For each spelling, return the row count and minimum key of the spellings one edit away.

    Spellings are distinct, so the number sharing a variant is bounded by the variant's length
    times the alphabet size, regardless of how many rows have each spelling.
    """
    position = col("position")
    row_count = col("holders")
    min_key = col("least")
    variant_window = Window.partitionBy("variant", *within)
    position_window = (
        Window.partitionBy("variant", *within, "position")
        .orderBy(min_key)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # Deleting either character of "ll" gives the same variant, which must count as one insertion.
    current_char, previous_char = (
        substring(column, pos, 1) for pos in (position, position - 1)
    )
    is_original = position == 0
    is_longer = col("longer")
    variants = (
        generate_deletion_variants(spellings, column)
        .withColumn(
            "longer",
            (position == 1) | ((position > 1) & (current_char != previous_char)),
        )
        .drop(column)
        .repartition("variant", *within)
    )

    def aggregate_insertion_matches(agg_func, value):
        longer_agg, original_agg = (
            agg_func(when(condition, value)).over(variant_window)
            for condition in (is_longer, is_original)
        )
        return when(is_original, longer_agg).when(is_longer, original_agg)

    first_key, second_key = (
        nth_value(min_key, rank).over(position_window) for rank in (1, 2)
    )
    return (
        variants.select(
            min_key,
            aggregate_insertion_matches(F.sum, row_count).alias("inserted"),
            aggregate_insertion_matches(F.min, min_key).alias("least_inserted"),
            (F.sum(row_count).over(position_window) - row_count).alias("replaced"),
            when(first_key == min_key, second_key)
            .otherwise(first_key)
            .alias("least_replaced"),
        )
        .groupBy(min_key)
        .agg(
            F.sum(zeroifnull("inserted") + col("replaced")).alias("near_holders"),
            F.min(least("least_inserted", "least_replaced")).alias("near_least"),
        )
    )

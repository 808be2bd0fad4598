"""Duplicate key detection, deduplication and join fan-out analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from rowgate.operators.joins import materialize_with_stats, spread_join
from rowgate.sources.scratch import materialize


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their ``row_count``. Nulls compare equal."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def get_duplicate_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key. Detecting duplicates shuffles only the key columns."""
    duplicate_keys = materialize_with_stats(find_duplicate_keys(df, keys).select(*keys))
    return spread_join(df, duplicate_keys, keys, "left_semi", null_safe=True)


def find_conflicting_keys(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ in any of ``columns``. Nulls compare equal.

    The result includes each key's ``row_count``, its number of distinct rows as
    ``version_count``, and a comma-separated list of ``differing_columns``.
    """
    versions = df.groupBy(*keys, *columns).agg(count("*").alias("_rows"))
    # Wrap values in a struct so that min and max do not skip nulls.
    differing = (
        when(F.min(struct(name)) != F.max(struct(name)), name) for name in columns
    )
    return (
        versions.groupBy(*keys)
        .agg(
            F.sum("_rows").alias("row_count"),
            count("*").alias("version_count"),
            concat_ws(",", *differing).alias("differing_columns"),
        )
        .filter(col("version_count") > 1)
    )


def split_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into the first row per key by ``order_by`` and the rest, including exact duplicates.

    Only rows with duplicate keys are compared. They are assigned row ids and materialized, so
    each key's first row is found by aggregation and no task has to sort all rows of one key.
    """
    duplicate_keys = materialize_with_stats(find_duplicate_keys(df, keys).select(*keys))
    unique_rows = spread_join(df, duplicate_keys, keys, "left_anti", null_safe=True)
    candidates = spread_join(df, duplicate_keys, keys, "left_semi", null_safe=True)
    candidates = materialize(
        candidates.withColumn("_row", monotonically_increasing_id())
    )
    first_ids = candidates.groupBy(*keys).agg(
        min_by("_row", struct(*order_by, "_row")).alias("_row")
    )
    first_rows, duplicates = (
        candidates.join(first_ids.select("_row"), "_row", how).select(*df.columns)
        for how in ("left_semi", "left_anti")
    )
    return unique_rows.unionByName(first_rows), duplicates


def with_match_count(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``matches``, the number of dimension rows that match each fact's join key."""
    counts = dimension.groupBy(*keys).agg(count("*").alias("matches"))
    return spread_join(facts, counts, keys, "left").withColumn(
        "matches", zeroifnull("matches")
    )


def audit_left_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the row counts before and after a left join, without running the full join."""
    fact_counts = facts.groupBy(*keys).agg(count("*").alias("_facts"))
    match_counts = dimension.groupBy(*keys).agg(count("*").alias("_matches"))
    fact_rows = col("_facts")
    totals = {
        "rows_before": fact_rows,
        "rows_after": fact_rows * coalesce("_matches", lit(1)),
        "unmatched_rows": when(isnull("_matches"), fact_rows),
    }
    return (
        fact_counts.join(match_counts, list(keys), "left")
        .agg(*(zeroifnull(F.sum(value)).alias(name) for name, value in totals.items()))
        .withColumn("passed", col("rows_after") == col("rows_before"))
    )

"""Approximate aggregations that shuffle small mergeable sketches instead of raw rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from rowgate.functions.numbers import from_minor_units, to_minor_units

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
# Bounds rank error to 0.04% of the group size, with 99% confidence.
_KLL_SIZE = 8192
# Bounds frequency error to 0.022% of the total row count.
_TRACKED_KEYS = 10_000
_MERGE_SHARDS = 256


def _group_by_shard(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` and an input shard, so that no single task merges all partial sketches."""
    return df.withColumn("_shard", spark_partition_id() % _MERGE_SHARDS).groupBy(
        *keys, "_shard"
    )


def _distinct_sketch(column: str) -> Column:
    # Hash first so that the sketch supports any data type and counts empty strings.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _HLL_BITS)


def estimate_distinct_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``filled_rows`` (non-null count) and ``distinct_estimate`` per group and column."""
    partial_aggs = (
        struct(count(name).alias("rows"), _distinct_sketch(name).alias("sketch")).alias(
            name
        )
        for name in columns
    )
    final_aggs = (
        struct(
            lit(name).alias("column_name"),
            F.sum(f"{name}.rows").alias("filled_rows"),
            hll_sketch_estimate(hll_union_agg(f"{name}.sketch")).alias(
                "distinct_estimate"
            ),
        )
        for name in columns
    )
    return (
        _group_by_shard(df.select(*keys, *columns), *keys)
        .agg(*partial_aggs)
        .groupBy(*keys)
        .agg(array(*final_aggs).alias("columns"))
        .select(*keys, inline("columns"))
    )


def build_daily_sketches(df: DataFrame, date_column: str, column: str) -> DataFrame:
    """Return each day's ``row_count`` and a HyperLogLog ``sketch`` of ``column``."""
    dated_df = df.filter(isnotnull(date_column)).select(date_column, column)
    partial_sketches = _group_by_shard(dated_df, date_column).agg(
        count("*").alias("row_count"), _distinct_sketch(column).alias("sketch")
    )
    return merge_daily_sketches(partial_sketches, date_column)


def merge_daily_sketches(sketches: DataFrame, date_column: str) -> DataFrame:
    """Merge sketches for the same day, such as a stored sketch and one of late-arriving rows."""
    return sketches.groupBy(date_column).agg(
        F.sum("row_count").alias("row_count"), hll_union_agg("sketch").alias("sketch")
    )


def estimate_rolling_distinct(
    sketches: DataFrame, date_column: str, window_days: int
) -> DataFrame:
    """Return ``distinct_estimate`` over the ``window_days`` ending on each day in ``sketches``."""
    return (
        sketches.withColumn("ahead", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add(date_column, "ahead").alias(date_column))
        .agg(
            F.sum(when(col("ahead") == 0, col("row_count"))).alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
        .filter(isnotnull("row_count"))
    )


def approximate_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return approximate percentiles of a decimal column, one row per group and ``percent_level``.

    The sketch stores integer minor units, so every result is a value present in the input.
    Converting through doubles would not guarantee that.
    """
    decimal_type = df.schema[column].dataType
    minor_units_df = df.filter(isnotnull(column)).select(
        *keys, to_minor_units(col(column), decimal_type).alias("units")
    )
    ranks = lit([percentile / 100 for percentile in percentiles])
    quantiles = kll_sketch_get_quantile_bigint(
        kll_merge_agg_bigint("sketch", _KLL_SIZE), ranks
    )
    sketch = kll_sketch_agg_bigint("units", _KLL_SIZE)
    return (
        _group_by_shard(minor_units_df, *keys)
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy(*keys)
        .agg(F.sum("rows").alias("value_count"), quantiles.alias("quantiles"))
        .select(*keys, "value_count", posexplode("quantiles"))
        .select(
            *keys,
            get(lit(list(percentiles)), "pos").alias("percent_level"),
            "value_count",
            from_minor_units(col("col"), decimal_type).alias(column),
        )
    )


def find_frequent_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the keys whose ``estimated_rows`` exceed ``min_share`` of rows with a non-null key."""
    if not 10 / _TRACKED_KEYS <= min_share <= 1:
        raise ValueError(f"The share must be from {10 / _TRACKED_KEYS} to 1.")
    partial_sketches = _group_by_shard(df.select(key).dropna()).agg(
        count("*").alias("rows"),
        call_function("approx_top_k_accumulate", key, lit(_TRACKED_KEYS)).alias(
            "sketch"
        ),
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", lit(_TRACKED_KEYS))
    top_k = call_function(
        "approx_top_k_estimate", merged_sketch, lit(int(2 / min_share))
    )
    # Group by a constant: Spark fails when merging zero sketches, which a global aggregation
    # would do on every empty partition.
    return (
        partial_sketches.groupBy(lit(True))
        .agg(F.sum("rows").alias("rows"), top_k.alias("top"))
        .select("rows", inline("top"))
        .filter(col("count") > col("rows") * min_share)
        .select(col("item").alias(key), col("count").alias("estimated_rows"))
    )

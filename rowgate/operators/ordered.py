"""Ordered window calculations for groups too large to sort in a single task.

The caller supplies a bucket expression that is non-decreasing in the sort order, such as a
timestamp truncated to the hour. Rows are sorted only within their bucket. Cross-bucket state is
computed by a window over one summary row per bucket.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    desc,
    flatten,
    least,
    reverse,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from rowgate.functions.numbers import log_bucket

_GROUP_BUCKET = "_slot"
_BUCKETS_PER_E_FOLD = 256


def _add_group_bucket(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """Add a struct of each row's group and bucket, for use as a null-safe join key."""
    return df.withColumn(
        _GROUP_BUCKET, struct(struct(*keys).alias("group"), bucket.alias("bucket"))
    )


def _cross_bucket_window() -> WindowSpec:
    return Window.partitionBy(f"{_GROUP_BUCKET}.group").orderBy(
        f"{_GROUP_BUCKET}.bucket"
    )


def _within_bucket_window(order: Sequence[Column | str]) -> WindowSpec:
    return Window.partitionBy(_GROUP_BUCKET).orderBy(*order)


def running_total(
    df: DataFrame, keys: Sequence[str], order: str, bucket: Column, amount: Column
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``amount`` per group, and ``group_total``."""
    bucket_window = _cross_bucket_window()
    subtotal_sum = F.sum("_subtotal")
    bucketed_df = _add_group_bucket(df, keys, bucket)
    bucket_offsets = (
        bucketed_df.groupBy(_GROUP_BUCKET)
        .agg(F.sum(amount).alias("_subtotal"))
        .select(
            _GROUP_BUCKET,
            subtotal_sum.over(
                bucket_window.rowsBetween(Window.unboundedPreceding, -1)
            ).alias("_before"),
            subtotal_sum.over(
                bucket_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ).alias("group_total"),
        )
    )
    running_window = _within_bucket_window([order]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        bucketed_df.join(bucket_offsets, _GROUP_BUCKET)
        .withColumn(
            "running_total", zeroifnull("_before") + F.sum(amount).over(running_window)
        )
        .drop(_GROUP_BUCKET, "_before")
    )


def running_minimum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    value: str,
) -> DataFrame:
    """Add ``running_minimum``, the cumulative minimum of ``value`` per group, ignoring nulls."""
    prior_buckets_window = _cross_bucket_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucketed_df = _add_group_bucket(df, keys, bucket)
    prior_minimums = (
        bucketed_df.groupBy(_GROUP_BUCKET)
        .agg(F.min(value).alias("_least"))
        .select(
            _GROUP_BUCKET, F.min("_least").over(prior_buckets_window).alias("_before")
        )
    )
    running_window = _within_bucket_window(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        bucketed_df.join(prior_minimums, _GROUP_BUCKET)
        .withColumn(
            "running_minimum", least("_before", F.min(value).over(running_window))
        )
        .drop(_GROUP_BUCKET, "_before")
    )


def add_preceding_values(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: Column,
    value: Column,
    num_rows: int,
) -> DataFrame:
    """Add ``preceding``: the non-null ``value`` of up to ``num_rows`` prior rows, newest first."""
    bucketed_df = _add_group_bucket(df, keys, bucket)
    bucket_tails = (
        bucketed_df.withColumn(
            "_age", row_number().over(_within_bucket_window([desc(order)]))
        )
        .filter(col("_age") <= num_rows)
        .groupBy(_GROUP_BUCKET)
        .agg(
            sort_array(collect_list(struct(order, value.alias("value")))).alias("_tail")
        )
    )
    prior_tails = collect_list("_tail.value").over(
        _cross_bucket_window().rowsBetween(-num_rows, -1)
    )
    prior_bucket_values = bucket_tails.select(
        _GROUP_BUCKET,
        F.slice(reverse(flatten(prior_tails)), 1, num_rows).alias("_before"),
    )
    in_bucket_values = collect_list(value).over(
        _within_bucket_window([order]).rowsBetween(-num_rows, -1)
    )
    return (
        bucketed_df.join(prior_bucket_values, _GROUP_BUCKET)
        .withColumn(
            "preceding",
            F.slice(concat(reverse(in_bucket_values), "_before"), 1, num_rows),
        )
        .drop(_GROUP_BUCKET, "_before")
    )


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    levels: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's ``value_count`` and its value at rank ``ceil(level * count)`` per level.

    ``histogram`` has one row per group and non-null number, with its frequency in ``weight``.
    """
    bucket = log_bucket(value, _BUCKETS_PER_E_FOLD)
    ranked_df = running_total(histogram, keys, value, bucket, col(weight))
    rank = col("running_total")
    count = col("group_total")
    quantile_exprs = (
        F.min(
            when(rank * level.denominator >= count * level.numerator, col(value))
        ).alias(name)
        for name, level in levels.items()
    )
    return ranked_df.groupBy(*keys).agg(
        F.max(count).alias("value_count"), *quantile_exprs
    )

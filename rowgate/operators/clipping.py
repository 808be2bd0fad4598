"""Sigma clipping: iteratively remove outliers from each group until convergence."""

import bisect
import itertools
import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from rowgate.functions.numbers import from_minor_units, to_minor_units
from rowgate.operators.joins import spread_join
from rowgate.sources.scratch import materialize

# Split values into upper and lower parts at this base so sums of squares don't overflow a decimal.
_SPLIT_BASE = 10**9

ClipBoundsFn = Callable[[int, int, int], tuple[int, int]]


def compute_sigma_clip_limits(
    df: DataFrame, key: str, column: str, sigmas: int = 3, task_values: int = 100_000
) -> DataFrame:
    """Sigma-clip a decimal column per key, ignoring rows with a null key or value.

    Returns ``kept_rows``, ``removed_rows``, the number of ``passes`` that removed rows, and the
    ``low``, ``high`` and ``mean`` of the retained values. Uses integer arithmetic on a histogram,
    so a value exactly on a bound is always retained. A key with up to ``task_values`` distinct
    values is clipped within one task; larger keys need one Spark aggregation per pass.
    """
    decimal_type = df.schema[column].dataType
    histogram = materialize(
        df.dropna(subset=[key, column])
        .groupBy(key, column)
        .agg(F.count("*").alias("rows"))
        .select(key, to_minor_units(col(column), decimal_type).alias("units"), "rows")
    )
    bounds_fn = _make_clip_bounds_fn(sigmas)
    large_keys = (
        histogram.groupBy(key)
        .agg(F.count("*").alias("values"), *_min_max_aggs())
        .where(col("values") > task_values)
        .select(key, "low", "high", lit(0).alias("passes"))
    )
    if large_keys.isEmpty():
        limits = _clip_in_tasks(histogram, key, bounds_fn)
    else:
        large_keys = materialize(large_keys)
        small_key_histogram = spread_join(
            histogram, large_keys.select(key), [key], "left_anti"
        )
        limits = _clip_in_tasks(small_key_histogram, key, bounds_fn).unionByName(
            _clip_by_aggregation(histogram, large_keys, key, bounds_fn)
        )

    kept_rows = when(
        col("units").between(col("low"), col("high")), col("rows")
    ).otherwise(0)
    total = F.sum(col("units").cast("decimal(19,0)") * kept_rows).cast("double")
    return (
        spread_join(histogram, limits, [key], "inner")
        .groupBy(key)
        .agg(
            F.sum(kept_rows).alias("kept_rows"),
            F.sum(col("rows") - kept_rows).alias("removed_rows"),
            F.max("passes").alias("passes"),
            from_minor_units(F.max("low"), decimal_type).alias("low"),
            from_minor_units(F.max("high"), decimal_type).alias("high"),
            (total / F.sum(kept_rows) / 10**decimal_type.scale).alias("mean"),
        )
    )


def _min_max_aggs() -> list[Column]:
    return [F.min("units").alias("low"), F.max("units").alias("high")]


def _make_clip_bounds_fn(sigmas: int) -> ClipBoundsFn:
    """Return a bounds closure, pickled by value so executors don't need this package installed."""

    def compute_bounds(count: int, total: int, sum_sq: int) -> tuple[int, int]:
        """Return the min and max integers within ``sigmas`` sample std devs of the mean."""
        margin = math.isqrt(
            sigmas**2 * count * (count * sum_sq - total**2) // max(count - 1, 1)
        )
        return -((margin - total) // count), (total + margin) // count

    return compute_bounds


def _clip_in_tasks(
    histogram: DataFrame, key: str, bounds_fn: ClipBoundsFn
) -> DataFrame:
    """Clip keys with few distinct values. Prefix sums reduce each pass to two binary searches."""

    def clip(values: list[int], counts: list[int]) -> tuple[int, int, int]:
        prefix_sums = [
            [
                0,
                *itertools.accumulate(
                    count * value**power for value, count in zip(values, counts)
                ),
            ]
            for power in range(3)
        ]
        start, end = 0, len(values)
        for passes in itertools.count():
            low, high = bounds_fn(*(sums[end] - sums[start] for sums in prefix_sums))
            if low <= values[start] and values[end - 1] <= high:
                return values[start], values[end - 1], passes
            start = bisect.bisect_left(values, low, start, end)
            end = bisect.bisect_right(values, high, start, end)

    @pandas_udf("low long, high long, passes int")
    def compute_limits(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            clip(v.tolist(), c.tolist()) for v, c in zip(values, counts)
        )

    return (
        histogram.groupBy(key)
        .agg(sort_array(collect_list(struct("units", "rows"))).alias("sorted"))
        .select(key, compute_limits("sorted.units", "sorted.rows").alias("limits"))
        .select(key, "limits.*")
    )


def _clip_by_aggregation(
    histogram: DataFrame, limits: DataFrame, key: str, bounds_fn: ClipBoundsFn
) -> DataFrame:
    """Tighten the ``limits`` of large keys with one aggregation per pass until they converge."""

    @pandas_udf("low long, high long")
    def compute_next_limits(moments: pd.DataFrame) -> pd.DataFrame:
        bounds = []
        for row in moments.itertuples(index=False):
            min_value, max_value, count, total, upper_sq, cross, lower_sq = map(
                int, row
            )
            low, high = bounds_fn(
                count,
                total,
                (upper_sq * _SPLIT_BASE + 2 * cross) * _SPLIT_BASE + lower_sq,
            )
            bounds.append((max(low, min_value), min(high, max_value)))
        return pd.DataFrame(bounds)

    units = col("units")
    upper = expr(f"units div {_SPLIT_BASE}")
    lower = units % _SPLIT_BASE
    terms = (lit(1), units, upper * upper, upper * lower, lower * lower)
    sums = [F.sum(term.cast("decimal(19,0)") * col("rows")) for term in terms]
    min_max = _min_max_aggs()
    changed = col("kept") != col("extremes")
    while True:
        limits = materialize(
            spread_join(histogram, limits, [key], "inner")
            .where(units.between(col("low"), col("high")))
            .groupBy(key, "passes")
            .agg(
                struct(*min_max).alias("extremes"),
                struct(*min_max, *sums).alias("moments"),
            )
            .withColumn("kept", compute_next_limits("moments"))
            .withColumns(
                {"moved": changed, "passes": col("passes") + changed.cast("int")}
            )
            .select(key, "kept.*", "passes", "moved")
        )
        if limits.where("moved").isEmpty():
            return limits.drop("moved")

"""Gap-based sessionization of timestamps and time intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, make_dt_interval

from rowgate.functions.periods import time_bucket


def merge_spans(
    spans: DataFrame,
    key: str,
    start: str,
    end: str,
    gap_seconds: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals where one starts at most ``gap_seconds`` after another ends.

    The result has the same columns, with ``sum_cols`` summed, so it can be merged incrementally
    with later intervals. Intervals that start in the same ``gap_seconds`` bucket always merge and
    are pre-aggregated, so a key's window size is bounded by its time range, not its row count.
    """
    aggs = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        *(F.sum(c).alias(c) for c in sum_cols),
    ]
    by_start = Window.partitionBy(key).orderBy(start)
    prev_max_end = F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    exceeds_gap = col(start) > prev_max_end + make_dt_interval(secs=lit(gap_seconds))
    return (
        spans.groupBy(key, time_bucket(col(start), gap_seconds))
        .agg(*aggs)
        .withColumn("_after_pause", exceeds_gap)
        .withColumn("_pauses", count_if("_after_pause").over(by_start))
        .groupBy(key, "_pauses")
        .agg(*aggs)
        .drop("_pauses")
    )

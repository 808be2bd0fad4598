"""Least-squares regression models for run duration and daily volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    posexplode,
    regr_slope,
    regr_sxx,
    regr_sxy,
    sequence,
    to_date,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from rowgate.sources.run_logs import deduplicate_runs
from rowgate.sources.scratch import materialize
from rowgate.sources.tables import load

# Flag days that deviate by more than this factor, unless the expected row count is near zero.
VOLUME_FACTOR = 2
MIN_EXPECTED_ROWS = 0.5


def fit_durations(logs: DataFrame) -> DataFrame:
    """Regress duration on input size per job. The fit is null without two distinct sizes."""
    seconds = col("duration_seconds")
    rows = col("input_rows")
    slope = when(F.min(rows) < F.max(rows), regr_slope(seconds, rows))
    intercept = avg(seconds) - slope * avg(rows)
    return (
        deduplicate_runs(logs, ["duration_seconds"])
        .filter(seconds.isNotNull())
        .groupBy("job_name")
        .agg(
            count("*").alias("run_count"),
            intercept.alias("fixed_seconds"),
            (slope * 1e6).alias("seconds_per_million"),
            (intercept + slope * 2 * F.max(rows)).alias("seconds_at_double"),
        )
    )


def fit_daily_volume(sales: DataFrame) -> DataFrame:
    """Fit rows per arrival day with weekday intercepts and a shared trend, and flag anomalies.

    The fit passes through each weekday's mean day and mean count, and its slope is the pooled
    within-weekday slope, so it can be computed from aggregates alone.
    """
    day = col("arrival_date")
    rows = col("row_count")
    counts = materialize(
        sales.groupBy(to_date("arrived_at").alias("arrival_date")).count()
    )
    calendar = counts.agg(sequence(F.min(day), F.max(day)).alias("days"))
    daily_counts = (
        calendar.select(posexplode("days").alias("day_no", "arrival_date"))
        .join(counts, "arrival_date", "left")
        .withColumns({"row_count": zeroifnull("count"), "weekday": weekday(day)})
    )
    weekdays = daily_counts.groupBy("weekday").agg(
        avg("day_no").alias("mean_day"),
        avg(rows).alias("mean_rows"),
        regr_sxy(rows, "day_no").alias("products"),
        regr_sxx(rows, "day_no").alias("squares"),
    )
    slope = weekdays.agg(
        zeroifnull(try_divide(F.sum("products"), F.sum("squares")))
    ).scalar()
    fitted = col("mean_rows") + slope * (col("day_no") - col("mean_day"))
    # Round so that floating-point error cannot flag a day that is exactly on a threshold.
    expected = F.round("expected_rows", 9)
    finding = (
        when(expected < MIN_EXPECTED_ROWS, "normal")
        .when(rows < expected / VOLUME_FACTOR, "low")
        .when(rows > expected * VOLUME_FACTOR, "high")
        .otherwise("normal")
    )
    return (
        daily_counts.join(weekdays, "weekday")
        .select(day, rows, fitted.alias("expected_rows"))
        .withColumn("finding", finding)
    )


def run_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each job's fixed overhead and per-row cost, for capacity planning.

    Returns one row per job, with its regression coefficients and the predicted duration for twice
    the largest input so far.
    """
    return fit_durations(load(spark, data_dir, "run_logs"))


def daily_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's row count with the volume predicted from its weekday and the trend.

    Returns one row per calendar day, including days with no data. ``finding`` is ``low`` below
    half the expected count, ``high`` above twice the expected count, and otherwise ``normal``.
    """
    return fit_daily_volume(load(spark, data_dir, "raw_sales"))

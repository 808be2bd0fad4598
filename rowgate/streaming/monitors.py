"""Streaming aggregations over incoming sales.

Spark keeps the aggregates as state and emits only updated groups. There is no watermark, since
arbitrarily late sales must be counted; state grows with the time range, not the number of sales.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from rowgate.functions.grading import DEFAULT_THRESHOLDS, QualityThresholds
from rowgate.operators.health import layer_counts, with_quality_status
from rowgate.plans.reports import sale_aggregates
from rowgate.plans.sales import classify_sales, filter_valid_sales
from rowgate.sources.lake import Draft, Lake
from rowgate.sources.scratch import cached
from rowgate.sources.tables import load_stream
from rowgate.streaming.batches import start_batches

WINDOWS = "rejection_windows"
DAILY_REVENUE = "daily_revenue"


def _start_aggregate_upsert(
    lake: Lake, table: str, totals: DataFrame, keys: Sequence[str], every: str | None
) -> StreamingQuery:
    def process_batch(updates: DataFrame, draft: Draft) -> None:
        with cached(updates):
            draft.upsert({table: updates}, updates.select(*keys))
        draft.commit({})

    return start_batches(totals, lake, table, process_batch, every, aggregated=True)


def start_rejection_windows(
    lake: Lake,
    sales: DataFrame,
    every: str | None = None,
    length: str = "24 hours",
    slide: str = "6 hours",
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Maintain the rejection rate and quality status for sliding windows over arrival time."""
    windows = (
        classify_sales(sales)
        .groupBy(window("arrived_at", length, slide))
        .agg(*layer_counts())
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "input_rows",
            "quarantined_rows",
        )
    )
    return _start_aggregate_upsert(
        lake, WINDOWS, with_quality_status(windows, limits), ["window_start"], every
    )


def start_daily_revenue(
    lake: Lake, sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain revenue by sale date and category. Late sales count toward their sale date."""
    keys = ["sale_date", "category"]
    totals = filter_valid_sales(sales).groupBy(*keys).agg(*sale_aggregates())
    return _start_aggregate_upsert(lake, DAILY_REVENUE, totals, keys, every)


def stream_rejection_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales, grading the rejection rate in 24-hour windows that slide by six hours.

    Returns one row per arrival-time window. A late row still updates all four of its windows.
    """
    lake = Lake.temporary(spark)
    start_rejection_windows(
        lake, load_stream(spark, data_dir, "raw_sales")
    ).awaitTermination()
    return lake.read(WINDOWS)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales into a running revenue report.

    Returns one row per sale date and category, matching the equivalent batch report.
    """
    lake = Lake.temporary(spark)
    start_daily_revenue(
        lake, load_stream(spark, data_dir, "raw_sales")
    ).awaitTermination()
    return lake.read(DAILY_REVENUE)

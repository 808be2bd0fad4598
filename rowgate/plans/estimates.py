"""Low-cost approximate profiling of the sales feed using sketches and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowgate.functions.periods import month_label, month_start
from rowgate.operators.id_sets import flag_seen_in_earlier_period
from rowgate.operators.rules import REASON_COLUMN
from rowgate.operators.sampling import stratified_sample
from rowgate.operators.sketches import (
    approximate_quantiles,
    build_daily_sketches,
    estimate_distinct_counts,
    find_frequent_keys,
    merge_daily_sketches,
    estimate_rolling_distinct,
)
from rowgate.plans.inspection import count_and_grade_sales
from rowgate.plans.sales import filter_rejected_sales, filter_valid_sales
from rowgate.schemas import SALE_COLUMNS
from rowgate.sources.lake import Lake
from rowgate.sources.tables import load

DAILY_BUYERS = "daily_buyers"
ROLLING_DAYS = 30
PERCENT_LEVELS = (1, 25, 50, 75, 99)
# Midpoint between a 0.4% share, which must not be reported, and a 0.5% share, which must be.
HOT_KEY_SHARE = 0.0045
SAMPLE_FRACTION = 0.1
ROWS_PER_STRATUM = 20


def update_daily_buyers(lake: Lake, sales: DataFrame) -> None:
    """Merge new sales, including late arrivals, into the stored sketch for each sale date."""
    draft = lake.draft()
    sketches = build_daily_sketches(
        filter_valid_sales(sales), "sale_date", "customer_id"
    )
    if DAILY_BUYERS in draft.tables:
        sketches = merge_daily_sketches(
            sketches.unionByName(draft.read(DAILY_BUYERS)), "sale_date"
        )
    draft.clear(DAILY_BUYERS)
    draft.append({DAILY_BUYERS: sketches})
    draft.commit({})


def _load_sales_with_arrival_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_sales").withColumn(
        "arrival_month", month_start("arrived_at")
    )


def _format_arrival_month(df: DataFrame) -> DataFrame:
    return df.withColumn("arrival_month", month_label("arrival_month"))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sale ids, customers and products per arrival month.

    Returns one row per month and column. ``filled_rows`` is exact; ``distinct_estimate`` comes
    from a HyperLogLog sketch with a standard error under 1%.
    """
    sales = _load_sales_with_arrival_month(spark, data_dir)
    columns = ["sale_id", "customer_id", "product"]
    return _format_arrival_month(
        estimate_distinct_counts(sales, ["arrival_month"], columns)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of valid sale totals per category, to help define range rules.

    Returns one row per category and percentile (1, 25, 50, 75 and 99). ``amount`` is an observed
    total with a rank error of at most about 0.04%.
    """
    sales = filter_valid_sales(load(spark, data_dir, "raw_sales"))
    quantiles = approximate_quantiles(
        sales, ["category"], "total_amount", PERCENT_LEVELS
    )
    return quantiles.withColumnRenamed("total_amount", "amount")


def approx_hot_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer ids that account for about 0.5% or more of sales with a non-null customer id.

    These are usually default accounts. ``estimated_rows`` comes from a frequent-items sketch.
    """
    return find_frequent_keys(
        load(spark, data_dir, "raw_sales"), "customer_id", HOT_KEY_SHARE
    )


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers over a rolling 30-day window ending on each sale date.

    Sketches are stored per day and then merged, so a late-arriving sale only updates its own day.
    ``sale_count`` is the exact number of valid sales on that date alone.
    """
    lake = Lake.temporary(spark)
    update_daily_buyers(lake, load(spark, data_dir, "raw_sales"))
    rolling_counts = estimate_rolling_distinct(
        lake.read(DAILY_BUYERS), "sale_date", ROLLING_DAYS
    )
    return rolling_counts.toDF("sale_date", "sale_count", "buyers_estimate")


def approx_seen_sale_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sale ids that already appeared in an earlier arrival month.

    Returns one row per month and id. Ids are stored in bitmaps, which are smaller than a Bloom
    filter for sequential ids and produce no false positives.
    """
    flagged_ids = flag_seen_in_earlier_period(
        _load_sales_with_arrival_month(spark, data_dir), "sale_id", "arrival_month"
    )
    return _format_arrival_month(flagged_ids).withColumnRenamed("seen", "maybe_seen")


def sampled_rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a delivery's quality status from a 10% random sample.

    Returns a single row with the sample size, rejected row count, rejection rate and likely status.
    """
    sample = load(spark, data_dir, "raw_sales").sample(fraction=SAMPLE_FRACTION, seed=0)
    return count_and_grade_sales(sample).select(
        col("input_rows").alias("sample_size"),
        col("quarantined_rows").alias("sample_rejected"),
        col("rejection_rate").alias("estimated_rate"),
        col("status").alias("likely_status"),
    )


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 rejected sales per rejection reason and arrival month for manual review.

    Sampling is uniform within each stratum and deterministic regardless of input order.
    ``stratum_rows`` is the stratum's row count before sampling.
    """
    strata = [REASON_COLUMN, "arrival_month"]
    rejected = filter_rejected_sales(
        _load_sales_with_arrival_month(spark, data_dir)
    ).select(*strata, *SALE_COLUMNS)
    return _format_arrival_month(stratified_sample(rejected, strata, ROWS_PER_STRATUM))

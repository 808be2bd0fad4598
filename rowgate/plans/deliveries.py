"""File delivery checks: event reconciliation, completeness, timeliness and duplicate detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    grouping,
    isnotnull,
    min_by,
    struct,
    to_date,
    when,
)

from rowgate.functions.grading import (
    BLOCKING_STATUSES,
    DEFAULT_THRESHOLDS,
    PASSING_STATUSES,
    WARNING,
    QualityThresholds,
)
from rowgate.functions.hashing import checksum_term
from rowgate.functions.text import parent_path
from rowgate.operators.claims import find_rejected_claimants
from rowgate.operators.duplicates import (
    find_conflicting_keys,
    find_duplicate_keys,
    get_duplicate_key_rows,
)
from rowgate.operators.health import layer_counts, with_quality_status
from rowgate.operators.id_sets import find_missing_ranges
from rowgate.operators.joins import materialize_with_stats, spread_join
from rowgate.plans.sales import classify_sales, filter_valid_sales
from rowgate.schemas import SALE_COLUMNS
from rowgate.sources.scratch import materialize
from rowgate.sources.tables import load

SALES_BUCKET = "lake-main"
SALES_PREFIX = "raw/sales/"
LATE_AFTER_DAYS = 3


def filter_trigger_events(
    events: DataFrame, bucket: str = SALES_BUCKET, prefix: str = SALES_PREFIX
) -> DataFrame:
    """Return the object-created storage events for sales files, without deduplicating them."""
    object_key = col("detail.object.key")
    return events.filter(
        (col("event_source") == "storage")
        & (col("detail_type") == "Object Created")
        & (col("detail.bucket.name") == bucket)
        & object_key.startswith(prefix)
    ).select(
        "event_id",
        "event_time",
        object_key.alias("object_key"),
        col("detail.object.size").alias("object_size"),
    )


def count_rows_by_file(sales: DataFrame) -> DataFrame:
    """Return each file's earliest ``arrived_at`` and its valid and rejected row counts."""
    by_file = classify_sales(sales).groupBy("source_file")
    return by_file.agg(F.min("arrived_at").alias("arrived_at"), *layer_counts())


def grade_files(
    sales: DataFrame, thresholds: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Grade each file independently by its rejection rate and duplicate sale ids."""
    duplicate_counts = (
        find_duplicate_keys(filter_valid_sales(sales), ["source_file", "sale_id"])
        .groupBy("source_file")
        .agg(count("*").alias("repeated_sale_ids"))
    )
    files = (
        count_rows_by_file(sales)
        .join(duplicate_counts, "source_file", "left")
        .fillna({"repeated_sale_ids": 0})
    )
    return with_quality_status(files, thresholds, failed=col("repeated_sale_ids") > 0)


def build_folder_scorecard(
    sales: DataFrame, thresholds: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate ``grade_files`` results by folder and grade each folder's overall rejection rate."""
    status = col("status")
    blocked_valid_rows = when(
        status.isin(*BLOCKING_STATUSES), col("trusted_rows")
    ).otherwise(0)
    totals = (
        grade_files(sales, thresholds)
        .groupBy(parent_path("source_file").alias("folder"))
        .agg(
            count("*").alias("file_count"),
            count_if(status == WARNING).alias("warning_files"),
            count_if(status.isin(*BLOCKING_STATUSES)).alias("blocked_files"),
            F.sum("input_rows").alias("input_rows"),
            F.sum("quarantined_rows").alias("quarantined_rows"),
            F.sum(blocked_valid_rows).alias("held_back_rows"),
        )
    )
    return with_quality_status(totals, thresholds)


def find_duplicate_files(sales: DataFrame) -> DataFrame:
    """Match each duplicate file to the earliest file with the same rows, ignoring row order.

    Files are fingerprinted by row count and two independent sums of row hashes, so only one small
    row per file is shuffled. The collision probability for two different files is about 2**-128.
    """
    fingerprint_columns = ["row_count", "sum_0", "sum_1"]
    checksums = (
        F.sum(checksum_term(SALE_COLUMNS, seed)).alias(f"sum_{seed}") for seed in (0, 1)
    )
    files = materialize_with_stats(
        sales.groupBy("source_file").agg(
            F.min("arrived_at").alias("arrived_at"),
            count("*").alias("row_count"),
            *checksums,
        )
    )
    earliest_file = min_by("source_file", struct("arrived_at", "source_file"))
    originals = files.groupBy(*fingerprint_columns).agg(
        earliest_file.alias("original_file")
    )
    return (
        spread_join(files, originals, fingerprint_columns, "inner")
        .filter(col("source_file") != col("original_file"))
        .select("source_file", "original_file", "row_count")
    )


def replay_publishing(
    sales: DataFrame, thresholds: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Replay all files in arrival order to determine which are published.

    A file is blocked by a high rejection rate, duplicate sale ids, or a sale id already published
    by an earlier file. Only duplicated ids can conflict, so unique ids are filtered out first.
    """
    valid_sales = filter_valid_sales(sales).select("source_file", "sale_id")
    duplicate_ids = materialize(
        get_duplicate_key_rows(valid_sales, ["sale_id"])
        .groupBy("source_file", col("sale_id").alias("item"))
        .count()
    )
    within_file_duplicates = duplicate_ids.groupBy("source_file").agg(
        count_if(col("count") > 1).alias("repeated_sale_ids")
    )
    files = materialize(
        count_rows_by_file(sales)
        .join(within_file_duplicates, "source_file", "left")
        .fillna({"repeated_sale_ids": 0})
        .withColumn("claimant", struct("arrived_at", "source_file"))
    )
    has_duplicates = col("repeated_sale_ids") > 0
    is_passing = col("status").isin(*PASSING_STATUSES)
    initial_statuses = with_quality_status(files, thresholds, has_duplicates).select(
        "source_file", "claimant", "status"
    )
    claims = spread_join(duplicate_ids, initial_statuses, ["source_file"], "inner")
    eligible_claims = claims.filter(is_passing).select("claimant", "item")

    rejected_claimants = materialize(find_rejected_claimants(eligible_claims))
    accepted_claims = spread_join(
        eligible_claims, rejected_claimants, ["claimant"], "left_anti"
    )
    conflict_counts = (
        spread_join(
            claims,
            accepted_claims.toDF("owner", "item"),
            ["item"],
            "inner",
            null_safe=True,
        )
        .filter(col("owner") < col("claimant"))
        .groupBy("source_file")
        .agg(count("*").alias("published_before"))
    )
    file_metrics = files.join(conflict_counts, "source_file", "left").fillna(
        {"published_before": 0}
    )
    return with_quality_status(
        file_metrics, thresholds, has_duplicates | (col("published_before") > 0)
    ).select(
        "source_file",
        "repeated_sale_ids",
        "published_before",
        "rejection_rate",
        "status",
        is_passing.alias("published"),
    )


def summarize_lateness_by_folder(sales: DataFrame) -> DataFrame:
    """Summarize each folder's sale-to-arrival lag and gaps between deliveries, in days.

    Rows are pre-aggregated by (folder, lag) and (folder, day), so the size of each window
    partition is bounded by the date range rather than the row count.
    """
    day = col("day")
    lag = col("lag")
    row_count = col("rows")
    counts = (
        sales.withColumns(
            {"folder": parent_path("source_file"), "day": to_date("arrived_at")}
        )
        .groupBy("folder", day, datediff(day, "sale_date").alias("lag"))
        .agg(count("*").alias("rows"), F.max("arrived_at").alias("latest"))
        .groupingSets([["folder", "lag"], ["folder", "day"]], "folder", "lag", "day")
        .agg(
            (F.sum(row_count) * grouping("day")).alias("rows"),
            F.max("latest").alias("latest"),
        )
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    folder_window = Window.partitionBy("folder")
    ranked = counts.withColumns(
        {
            "rank": count_rows_where(lag >= 0).over(folder_window.orderBy(lag)),
            "dated": count_rows_where(lag >= 0).over(folder_window),
            "pause": datediff(day, F.lag(day).over(folder_window.orderBy(day))),
        }
    )
    at_or_above_p95 = (lag >= 0) & (col("rank") * 100 >= col("dated") * 95)
    return ranked.groupBy("folder").agg(
        F.sum(row_count).alias("row_count"),
        count_rows_where(lag.isNull()).alias("undated_rows"),
        count_rows_where(lag < 0).alias("future_rows"),
        count_rows_where(lag > LATE_AFTER_DAYS).alias("late_rows"),
        F.min(when(at_or_above_p95, lag)).alias("p95_lag_days"),
        F.max("latest").alias("last_arrived_at"),
        F.max("pause").alias("longest_gap_days"),
    )


def sale_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the sequential sale ids, which indicate records lost upstream.

    Returns one row per gap, from ``first_missing`` to ``last_missing`` inclusive.
    """
    return find_missing_ranges(load(spark, data_dir, "raw_sales"), "sale_id")


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file under a different name.

    Returns one row per duplicate, with the ``original_file`` that arrived first. Row order is
    ignored. Files that only partially overlap are not duplicates.
    """
    return find_duplicate_files(load(spark, data_dir, "raw_sales"))


def restated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale ids delivered with conflicting values, as opposed to exact duplicates.

    Returns one row per conflicting id, listing the columns that differ. Deduplication cannot
    resolve these conflicts; the correct version must be chosen manually.
    """
    sales = (
        load(spark, data_dir, "raw_sales")
        .select(*SALE_COLUMNS)
        .filter(isnotnull("sale_id"))
    )
    duplicates = get_duplicate_key_rows(sales, ["sale_id"])
    return find_conflicting_keys(duplicates, ["sale_id"], sales.drop("sale_id").columns)


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stores by the data quality of their files.

    Returns one row per store folder with file counts by status, the overall rejection rate and
    status, and ``held_back_rows``, the valid sales left unpublished because their file is blocked.
    """
    return build_folder_scorecard(load(spark, data_dir, "raw_sales"))


def replay_gated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which files a strict quality gate would have published, in arrival order.

    Returns one row per file with its status. ``published_before`` counts the file's sale ids that
    an earlier file already published; any such id blocks the file.
    """
    return replay_publishing(load(spark, data_dir, "raw_sales"))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delivery timeliness for each store.

    Returns one row per store folder with counts of rows that are undated, dated after arrival or
    over three days late, plus the p95 lag and the longest gap between deliveries in days.
    """
    return summarize_lateness_by_folder(load(spark, data_dir, "raw_sales"))


def file_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile storage events with the loaded sales.

    Returns one row per file present in either source. Its ``finding`` is ``not_loaded``,
    ``not_announced``, ``rewritten`` (created more than once) or ``ok``.
    """
    event_counts = (
        filter_trigger_events(load(spark, data_dir, "storage_events"))
        .select("object_key", "event_id", "event_time")
        .distinct()
        .groupBy("object_key")
        .agg(
            count("*").alias("trigger_count"),
            F.min("event_time").alias("first_event_time"),
        )
    )
    loaded_counts = (
        load(spark, data_dir, "raw_sales")
        .groupBy(col("source_file").alias("object_key"))
        .agg(count("*").alias("loaded_rows"))
    )
    finding = (
        when(col("loaded_rows") == 0, "not_loaded")
        .when(col("trigger_count") == 0, "not_announced")
        .when(col("trigger_count") > 1, "rewritten")
        .otherwise("ok")
    )
    return (
        event_counts.join(loaded_counts, "object_key", "full")
        .fillna(0)
        .withColumn("finding", finding)
    )

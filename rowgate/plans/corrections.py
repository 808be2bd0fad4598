"""Jobs for sale corrections, which are full replacement rows sent after the original sale."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from rowgate.functions.periods import month_label, month_start, time_bucket
from rowgate.operators.checks import compute_totals
from rowgate.operators.dimensions import latest_per_key
from rowgate.operators.joins import (
    prefilter_for_join,
    materialize_with_stats,
    prune_lookup_table,
    spread_join,
)
from rowgate.operators.ordered import running_minimum
from rowgate.operators.rules import REASON_COLUMN, Rule
from rowgate.plans.layers import (
    DELIVERY_KEY,
    MONTH,
    QUARANTINE,
    TRUSTED,
    read_both_layers,
    commit_if_reconciled,
    loaded_deliveries,
    split_sales,
)
from rowgate.plans.refresh import replace_layers
from rowgate.plans.sales import (
    REVENUE_TYPE,
    classify_sales,
    filter_rejected_sales,
    filter_valid_sales,
)
from rowgate.schemas import SALE_COLUMNS
from rowgate.sources.lake import Lake
from rowgate.sources.scratch import materialize
from rowgate.sources.tables import load

KEYLESS_CORRECTIONS = "corrections_without_sale"
CORRECTION_ORDER = ("corrected_at", "correction_id")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each sale, excluding rows with a null ``sale_id``."""
    return latest_per_key(
        corrections.filter(isnotnull("sale_id")), ["sale_id"], CORRECTION_ORDER
    )


def merge_corrections(
    lake: Lake,
    corrections: DataFrame,
    versions: DataFrame | None = None,
    rules: Sequence[Rule] | None = None,
) -> dict[str, int]:
    """Upsert the latest correction for each sale, replacing all of the sale's existing rows.

    Each correction is validated and routed to trusted or quarantine. Merged rows record their
    ``origin`` and the applied correction, so merging the same or an older correction is a no-op.
    If the layers track deliveries, the sale's earliest delivery key is preserved.
    Returns the reconciled row counts.
    """
    draft = lake.draft()
    loaded_deliveries(draft)
    existing = read_both_layers(draft)
    partition_by = draft.table(TRUSTED).partition_by
    changes = materialize(
        _get_pending_corrections(
            materialize_with_stats(get_latest_corrections(corrections)), existing
        )
    )
    corrected_layers = split_sales(changes.drop("stored_rows"), versions, rules)
    draft.upsert(
        corrected_layers.tables(partition_by), changes.select("sale_id"), partition_by
    )
    keyless_corrections = corrections.filter(isnull("sale_id")).distinct()
    draft.upsert(
        {KEYLESS_CORRECTIONS: keyless_corrections},
        keyless_corrections.select("correction_id"),
    )

    counts = compute_totals(
        rows_before=existing,
        rows_removed=(changes, col("stored_rows")),
        rows_added=changes,
        rows_after=read_both_layers(draft),
    )
    expected_rows = (
        counts["rows_before"] - counts["rows_removed"] + counts["rows_added"]
    )
    commit_if_reconciled(counts["rows_after"] == expected_rows, draft, counts)
    return counts


def _get_pending_corrections(
    latest_corrections: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return the corrections that still need applying, with ``origin`` and ``stored_rows`` added.

    An applied correction becomes pending again if a stream has since re-appended its sale.
    """
    # Layers that have never been corrected lack these columns; the union adds them as nulls.
    empty_metadata = latest_corrections.select(
        "sale_id", *CORRECTION_ORDER, lit("").alias("origin")
    ).limit(0)
    delivery_cols = [
        column for column in reversed(DELIVERY_KEY) if column in existing.columns
    ]
    metadata = existing.unionByName(empty_metadata, allowMissingColumns=True).select(
        *empty_metadata.columns, *delivery_cols
    )
    sale_ids = latest_corrections.select("sale_id")
    existing_summary = (
        spread_join(
            prefilter_for_join(metadata, sale_ids, ["sale_id"]),
            sale_ids,
            ["sale_id"],
            "left_semi",
        )
        .groupBy("sale_id")
        .agg(
            count("*").alias("stored_rows"),
            F.max(coalesce("origin", lit("replaced"))).alias("origin"),
            F.max(struct(*CORRECTION_ORDER)).alias("applied"),
            *(
                F.min(struct(*delivery_cols))[column].alias(column)
                for column in delivery_cols
            ),
        )
    )
    incoming_version = struct(*CORRECTION_ORDER)
    applied_version = col("applied")
    needs_reapply = (incoming_version == applied_version) & (col("stored_rows") > 1)
    return (
        latest_corrections.drop(*delivery_cols)
        .join(existing_summary, "sale_id", "left")
        .filter(
            applied_version.isNull()
            | (incoming_version > applied_version)
            | needs_reapply
        )
        .fillna({"origin": "inserted"})
        .drop("applied")
    )


def reprocess_quarantine(
    lake: Lake,
    corrections: DataFrame,
    versions: DataFrame | None = None,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Release corrected sales from quarantine to the trusted layer.

    A sale is released if its latest correction is valid and its ID is not already in trusted.
    Returns one row per quarantined sale ID with its row count, latest correction and ``outcome``.
    """
    draft = lake.draft()
    loaded_deliveries(draft)
    trusted = draft.read(TRUSTED)
    quarantine = draft.read(QUARANTINE)
    trusted_ids = (
        prune_lookup_table(trusted, quarantine, ["sale_id"])
        .select("sale_id")
        .distinct()
    )
    outcome = (
        when(col("is_trusted"), "already_trusted")
        .when(isnull("correction_id"), "no_correction")
        .when(isnotnull(REASON_COLUMN), "still_rejected")
        .otherwise("released")
    )
    decisions = materialize(
        quarantine.groupBy("sale_id")
        .agg(count("*").alias("quarantined_rows"))
        .join(
            classify_sales(get_latest_corrections(corrections), rules),
            "sale_id",
            "left",
        )
        .join(trusted_ids.withColumn("is_trusted", lit(True)), "sale_id", "left")
        .select(*corrections.columns, "quarantined_rows", outcome.alias("outcome"))
    )
    released = decisions.filter(col("outcome") == "released")
    corrected_sales = released.select(
        *corrections.columns, lit("replaced").alias("origin")
    )
    partition_by = draft.table(TRUSTED).partition_by
    new_trusted_rows = split_sales(corrected_sales, versions, rules).tables(
        partition_by
    )[TRUSTED]
    draft.append({TRUSTED: new_trusted_rows}, partition_by)
    draft.remove([QUARANTINE], released.select("sale_id"))

    counts = compute_totals(
        trusted_before=trusted,
        trusted_after=draft.read(TRUSTED),
        quarantined_before=quarantine,
        quarantined_after=draft.read(QUARANTINE),
        released_sales=released,
        released_rows=(released, col("quarantined_rows")),
    )
    added_count = counts["trusted_after"] - counts["trusted_before"]
    removed_count = counts["quarantined_before"] - counts["quarantined_after"]
    is_reconciled = (
        added_count == counts["released_sales"]
        and removed_count == counts["released_rows"]
    )
    commit_if_reconciled(is_reconciled, draft, counts)
    return decisions


def compute_restated_revenue(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """Compute monthly valid sale counts and revenue before and after ``merge_corrections``."""
    latest_corrections = materialize_with_stats(get_latest_corrections(corrections))
    corrected_ids = latest_corrections.select("sale_id", lit(True).alias("corrected"))
    original_sales = spread_join(
        filter_valid_sales(sales), corrected_ids, ["sale_id"], "left"
    ).withColumns({"before": lit(True), "after": isnull("corrected")})
    replacements = filter_valid_sales(latest_corrections).withColumns(
        {"before": lit(False), "after": lit(True)}
    )
    revenue_before, revenue_after = (
        zeroifnull(F.sum(when(col(flag_col), col("total_amount"))))
        for flag_col in ("before", "after")
    )
    return (
        original_sales.unionByName(replacements, allowMissingColumns=True)
        .groupBy(month_start("sale_date").alias(MONTH))
        .agg(
            count_if("before").alias("sales_before"),
            count_if("after").alias("sales_after"),
            revenue_before.alias("revenue_before"),
            revenue_after.alias("revenue_after"),
            (revenue_after - revenue_before).cast(REVENUE_TYPE).alias("revenue_change"),
        )
        .withColumn(MONTH, month_label(MONTH))
    )


def compute_daily_backlog(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """Count the rows entering, leaving and remaining in quarantine per reason and day.

    A row is released by its sale's first valid correction at or after its arrival. Arrivals and
    corrections are unioned and scanned in reverse time order, which avoids a range join.
    """
    rejected = filter_rejected_sales(sales).withColumnRenamed("arrived_at", "moment")
    arrivals = rejected.groupBy("sale_id", "moment", REASON_COLUMN).count()
    valid_corrections = (
        filter_valid_sales(corrections)
        .filter(isnotnull("sale_id"))
        .select("sale_id", col("corrected_at").alias("moment"), "corrected_at")
        .distinct()
    )
    timeline = running_minimum(
        arrivals.unionByName(valid_corrections, allowMissingColumns=True),
        ["sale_id"],
        order=[desc("moment"), isnull("corrected_at")],
        bucket=-time_bucket(col("moment"), 3600),
        value="corrected_at",
    )
    entry_exit_dates = array("moment", "running_minimum").cast("array<date>")
    activity_date = col("col")
    row_count = col("count")
    is_entry = col("pos") == 0
    net_change = col("entered_rows") - col("released_rows")
    # Window partitions stay small: after aggregation, each reason has one row per calendar day.
    cumulative_window = Window.partitionBy(REASON_COLUMN).orderBy("activity_date")
    return (
        timeline.filter(isnotnull(REASON_COLUMN))
        .select(REASON_COLUMN, row_count, posexplode(entry_exit_dates))
        .filter(activity_date.isNotNull())
        .groupBy(REASON_COLUMN, activity_date.alias("activity_date"))
        .agg(
            F.sum(when(is_entry, row_count).otherwise(0)).alias("entered_rows"),
            F.sum(when(is_entry, 0).otherwise(row_count)).alias("released_rows"),
        )
        .withColumn("backlog_rows", F.sum(net_change).over(cumulative_window))
    )


def _build_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.temporary(spark)
    replace_layers(lake, split_sales(load(spark, data_dir, "raw_sales")), MONTH)
    return lake


def corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both layers, then upsert the latest correction for each sale.

    Returns all rows of both layers after the merge. ``origin`` is ``original`` for uncorrected
    rows, ``replaced`` for corrected rows, or ``inserted`` if the original sale was never delivered.
    """
    lake = _build_lake(spark, data_dir)
    merge_corrections(lake, load(spark, data_dir, "sale_corrections"))
    return (
        read_both_layers(lake)
        .select(*SALE_COLUMNS, REASON_COLUMN, "origin")
        .fillna({"origin": "original"})
    )


def quarantine_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both layers, then reprocess each quarantined sale using its latest correction.

    Returns one row per quarantined sale ID. ``outcome`` is ``already_trusted``, ``no_correction``,
    ``still_rejected`` or ``released``. Released sales include their corrected customer and total.
    """
    lake = _build_lake(spark, data_dir)
    decisions = reprocess_quarantine(lake, load(spark, data_dir, "sale_corrections"))
    is_released = col("outcome") == "released"
    return decisions.select(
        "sale_id",
        "quarantined_rows",
        "correction_id",
        "outcome",
        *(
            when(is_released, col(column)).alias(column)
            for column in ("customer_id", "total_amount")
        ),
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how merging the corrections would restate each month's trusted revenue.

    Returns one row per sale month with the valid sale count and revenue before and after. No
    tables are modified, so finance can review the change before it is published.
    """
    sales = load(spark, data_dir, "raw_sales")
    return compute_restated_revenue(sales, load(spark, data_dir, "sale_corrections"))


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily quarantine backlog to show whether corrections keep up with rejections.

    Returns one row per reason and day with activity: the number of rows quarantined, the number
    released by a valid correction, and the end-of-day backlog.
    """
    sales = load(spark, data_dir, "raw_sales")
    return compute_daily_backlog(sales, load(spark, data_dir, "sale_corrections"))

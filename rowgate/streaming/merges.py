"""Streams that merge incoming rows with stored tables.

Their state must never expire, so it is kept in stored tables rather than executor state. Each
micro-batch is reduced before it is merged with those tables.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    make_ym_interval,
    sequence,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from rowgate.functions.periods import month_label, month_start
from rowgate.operators.joins import interval_join
from rowgate.operators.rules import REASON_COLUMN
from rowgate.operators.stacking import union_by_name
from rowgate.plans.customers import CUSTOMERS
from rowgate.plans.layers import MONTH
from rowgate.plans.sales import VERSION_ORDER, classify_sales, filter_rejected_sales
from rowgate.schemas import CUSTOMER_COLUMNS, SALE_COLUMNS
from rowgate.sources.lake import Draft, Lake
from rowgate.sources.scratch import materialize
from rowgate.sources.tables import load_stream
from rowgate.streaming.batches import (
    append_new_rows,
    start_batches,
    read_matching_partitions,
)

DISTINCT_SALES = "distinct_sales"
REJECTS = "seen_rejects"
CORRECTIONS = "seen_corrections"
MATCHES = "correction_matches"
MATCH_WINDOW = timedelta(hours=168)


def _get_latest_with_version_count(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy("customer_id")
        .agg(
            F.max(struct(*VERSION_ORDER)).alias("latest"),
            F.sum("versions_seen").alias("versions_seen"),
        )
        .select("customer_id", "latest.*", "versions_seen")
        .select(*CUSTOMER_COLUMNS, "versions_seen")
    )


def start_customer_upsert(
    lake: Lake, versions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each customer, with a running ``versions_seen`` count.

    Each batch is merged immediately, and only files containing its customers are rewritten.
    """

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        updates = _get_latest_with_version_count(
            batch.withColumn("versions_seen", lit(1))
        )
        if CUSTOMERS in draft.tables:
            updates = materialize(updates)
            updated_ids = updates.select("customer_id")
            existing = draft.read(CUSTOMERS).join(
                updated_ids, "customer_id", "left_semi"
            )
            draft.upsert(
                {
                    CUSTOMERS: _get_latest_with_version_count(
                        union_by_name(existing, updates)
                    )
                },
                updated_ids,
            )
        else:
            draft.append({CUSTOMERS: updates})
        draft.commit({})

    versions_with_id = versions.filter(isnotnull("customer_id")).select(
        *CUSTOMER_COLUMNS
    )
    return start_batches(versions_with_id, lake, CUSTOMERS, process_batch, every)


def start_sale_dedup(
    lake: Lake, sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate sales across batches. Restated sales differ in some column, so they are kept."""

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        deduplicated = batch.dropDuplicates(list(SALE_COLUMNS)).withColumn(
            MONTH, month_label("sale_date")
        )
        append_new_rows(draft, DISTINCT_SALES, deduplicated, SALE_COLUMNS, MONTH)
        draft.commit({})

    return start_batches(sales, lake, DISTINCT_SALES, process_batch, every)


def _select_join_side(
    batch: DataFrame, columns: list[str], timestamp_col: str
) -> DataFrame:
    """Select one input's rows, identified by a non-null ``timestamp_col``, and add their month."""
    return batch.filter(isnotnull(timestamp_col)).select(
        *columns, month_label(timestamp_col).alias("month")
    )


def _explode_month_range(df: DataFrame, start: Column, end: Column) -> DataFrame:
    months = sequence(
        month_start(start), month_start(end), make_ym_interval(months=lit(1))
    )
    return df.select(explode(months)).select(month_label("col").alias("month"))


def start_correction_match(
    lake: Lake,
    sales: DataFrame,
    corrections: DataFrame,
    every: str | None = None,
    span: timedelta = MATCH_WINDOW,
) -> StreamingQuery:
    """Store each pair of a rejected sale and a correction issued within ``span`` of its arrival.

    New rejects are joined to all corrections so far, and earlier rejects to the new corrections,
    so each pair is emitted exactly once regardless of which side is read first.
    """
    rejects = filter_rejected_sales(sales).select(
        "sale_id", "source_file", "arrived_at", REASON_COLUMN
    )
    classified_corrections = classify_sales(corrections).select(
        "sale_id",
        "correction_id",
        "corrected_at",
        isnull(REASON_COLUMN).alias("repairs"),
    )
    match_interval = make_dt_interval(secs=lit(span.total_seconds()))

    def join_corrections(rejects_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
        left = rejects_df.drop("month")
        right = corrections_df.drop("month")
        return interval_join(
            left, right, ["sale_id"], "arrived_at", "corrected_at", span
        )

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        arrived_at = col("arrived_at")
        corrected_at = col("corrected_at")
        batch_corrections = _select_join_side(
            batch, classified_corrections.columns, "corrected_at"
        ).distinct()
        new_corrections = append_new_rows(
            draft, CORRECTIONS, batch_corrections, ["correction_id"], "month"
        )
        matches = []
        if REJECTS in draft.tables:
            months = _explode_month_range(
                new_corrections, corrected_at - match_interval, corrected_at
            )
            matches.append(
                join_corrections(
                    read_matching_partitions(draft, REJECTS, months, "month"),
                    new_corrections,
                )
            )
        batch_rejects = _select_join_side(batch, rejects.columns, "arrived_at")
        new_rejects = draft.append({REJECTS: batch_rejects}, "month")[REJECTS]
        months = _explode_month_range(
            new_rejects, arrived_at, arrived_at + match_interval
        )
        matches.append(
            join_corrections(
                new_rejects,
                read_matching_partitions(draft, CORRECTIONS, months, "month"),
            )
        )
        draft.append({MATCHES: union_by_name(*matches)})
        draft.commit({})

    combined = rejects.unionByName(
        classified_corrections, allowMissingColumns=True
    ).filter(isnotnull("sale_id"))
    return start_batches(combined, lake, MATCHES, process_batch, every)


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customer versions into a table of current customers.

    Returns one row per customer with its ``versions_seen``, independent of arrival order.
    """
    lake = Lake.temporary(spark)
    versions = load_stream(spark, data_dir, "customer_versions")
    start_customer_upsert(lake, versions).awaitTermination()
    return lake.read(CUSTOMERS)


def stream_sale_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales into a deduplicated table.

    Duplicates are dropped no matter how late they arrive. A sale resent with different values is
    not a duplicate and is kept.
    """
    lake = Lake.temporary(spark)
    start_sale_dedup(lake, load_stream(spark, data_dir, "raw_sales")).awaitTermination()
    return lake.read(DISTINCT_SALES).drop(MONTH)


def stream_correction_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales and corrections, matching rejects to corrections within a week after arrival.

    Returns one row per pair; ``repairs`` indicates whether the correction passes validation.
    """
    lake = Lake.temporary(spark)
    streams = (
        load_stream(spark, data_dir, name) for name in ("raw_sales", "sale_corrections")
    )
    start_correction_match(lake, *streams).awaitTermination()
    return lake.read(MATCHES)

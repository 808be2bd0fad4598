"""Partial layer updates: incremental loads and backfills of a month range."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, last_day, lit

from rowgate.functions.periods import month_range
from rowgate.operators.joins import (
    fits_broadcast,
    materialize_with_stats,
    split_by_bloom_filter,
    spread_join,
)
from rowgate.operators.rules import REASON_COLUMN, Rule, not_null
from rowgate.plans.corrections import merge_corrections
from rowgate.plans.layers import (
    DELIVERIES,
    DELIVERY_KEY,
    LAST_LOAD,
    MONTH,
    QUARANTINE,
    TRUSTED,
    Run,
    read_both_layers,
    finalize_load,
    loaded_deliveries,
    split_sales,
)
from rowgate.plans.refresh import replace_layers
from rowgate.plans.sales import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_KNOWN,
    Q4_START,
    Q3_START,
    arrived_before,
    standard_rules,
)
from rowgate.schemas import SALE_COLUMNS
from rowgate.sources.lake import Draft, Lake
from rowgate.sources.scratch import materialize
from rowgate.sources.tables import load


def _read_corrected_rows(draft: Draft) -> DataFrame | None:
    """Return the stored rows that came from corrections, or ``None`` if none were ever merged."""
    if TRUSTED in draft.tables and "correction_id" in draft.read(TRUSTED).columns:
        return read_both_layers(draft).filter(isnotnull("correction_id"))
    return None


def _filter_by_deliveries(sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Filter sales to the given deliveries and add the delivery metadata columns.

    Both layers and the audit read the result, so a shuffle join is materialized to run only once.
    """
    joined = spread_join(sales, deliveries, DELIVERY_KEY, "inner", null_safe=True)
    return joined if fits_broadcast(deliveries) else materialize(joined)


def _drop_superseded(
    sales: DataFrame, corrected: DataFrame | None
) -> tuple[DataFrame, int]:
    """Drop sales superseded by a stored correction. Return the rest and the number dropped."""
    if corrected is None:
        return sales, 0
    corrected_ids = materialize_with_stats(corrected.select("sale_id"))
    candidates, uncorrected = sales, sales.limit(0)
    if not fits_broadcast(corrected_ids):
        candidates, uncorrected = split_by_bloom_filter(
            sales, corrected_ids, ["sale_id"]
        )
    superseded_count = spread_join(
        candidates.select("sale_id"), corrected_ids, ["sale_id"], "left_semi"
    ).count()
    return (
        spread_join(candidates, corrected_ids, ["sale_id"], "left_anti").unionByName(
            uncorrected
        ),
        superseded_count,
    )


def load_new_sales(
    lake: Lake,
    sales: DataFrame,
    versions: DataFrame,
    cutoff: datetime | None = None,
    partition_by: str | None = None,
    rules: Sequence[Rule] | None = None,
    load_no: int | None = None,
) -> Run | None:
    """Append deliveries not yet ingested, optionally only those that arrived before ``cutoff``.

    A delivery is identified by ``source_file`` and ``arrived_at``, and must be complete once
    visible. The delivery tracking table is published with the rows, so the load is idempotent: an
    interrupted run can be retried, and a rerun with no new deliveries returns ``None``. Sales that
    were already corrected are skipped and counted in ``superseded_rows``. Rows are tagged with
    ``load_no``, which defaults to the previous load number plus one.
    """
    draft = lake.draft()
    if cutoff:
        sales = sales.filter(arrived_before(cutoff))
        versions = versions.filter(arrived_before(cutoff))
    new_deliveries = sales.select(*DELIVERY_KEY).distinct()
    if (loaded := loaded_deliveries(draft)) is not None:
        new_deliveries = new_deliveries.subtract(loaded.select(*DELIVERY_KEY))
    new_deliveries = materialize(new_deliveries)
    delivery_count, earliest_arrival = new_deliveries.agg(
        count("*"), F.min("arrived_at").cast("string")
    ).first()
    if not delivery_count and TRUSTED in draft.tables:
        return None

    if load_no is None:
        load_no = draft.bookmarks.get(LAST_LOAD, {"load_no": 0})["load_no"] + 1
    draft.bookmarks[LAST_LOAD] = {"load_no": load_no}
    new_deliveries = draft.append(
        {DELIVERIES: new_deliveries.withColumn("load_no", lit(load_no))}
    )[DELIVERIES]
    # Filter on arrival time so the scan can skip files from earlier loads.
    is_recent = col("arrived_at") >= lit(earliest_arrival).cast("timestamp_ntz")
    recent_sales = sales.filter(is_recent | isnull("arrived_at"))
    new_sales, superseded_count = _drop_superseded(
        _filter_by_deliveries(recent_sales, new_deliveries), _read_corrected_rows(draft)
    )
    stored = split_sales(new_sales, versions, rules).append_to(draft, partition_by)
    return finalize_load(draft, stored, superseded_rows=superseded_count)


def backfill(
    lake: Lake,
    sales: DataFrame,
    first_month: str,
    last_month: str,
    rules: Sequence[Rule] | None = None,
    versions: DataFrame | None = None,
) -> Run:
    """Overwrite a range of sale month partitions in both layers, leaving other months untouched.

    A partition in the range is cleared if it no longer has any rows. Deliveries not yet ingested
    are skipped, since the next incremental load would duplicate them. A corrected sale keeps its
    corrected values and is revalidated if its corrected date falls in the range.
    """
    draft = lake.draft()
    months = month_range(first_month, last_month)
    first_month_start, last_month_start = (
        lit(f"{month}-01").cast("date") for month in (first_month, last_month)
    )
    backfill_sales = sales.filter(
        col("sale_date").between(first_month_start, last_day(last_month_start))
    )
    if (loaded := loaded_deliveries(draft)) is not None:
        backfill_sales = _filter_by_deliveries(backfill_sales, loaded)
    corrected = _read_corrected_rows(draft)
    backfill_sales, superseded_count = _drop_superseded(backfill_sales, corrected)
    if corrected is not None:
        derived_cols = (
            REASON_COLUMN,
            MONTH,
            CUSTOMER_KNOWN,
            *CUSTOMER_ATTRIBUTES.values(),
        )
        corrected_in_range = corrected.filter(col(MONTH).isin(months)).drop(
            *derived_cols
        )
        backfill_sales = backfill_sales.unionByName(
            corrected_in_range, allowMissingColumns=True
        )
    draft.clear(TRUSTED, QUARANTINE, partitions=months)
    stored = split_sales(backfill_sales, versions, rules).append_to(draft, MONTH)
    return finalize_load(draft, stored, superseded_rows=superseded_count)


def _stricter_rules() -> list[Rule]:
    return [*standard_rules(), not_null("total_amount")]


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the layers with three consecutive incremental loads.

    The arrival cutoffs are July 1, October 1 and none. Returns the trusted layer, with each sale's
    ``load_no`` and its customer attributes as of that load.
    """
    lake = Lake.temporary(spark)
    sales = load(spark, data_dir, "raw_sales")
    versions = load(spark, data_dir, "customer_versions")
    for load_no, cutoff in enumerate((Q3_START, Q4_START, None), 1):
        load_new_sales(lake, sales, versions, cutoff, load_no=load_no)
    return lake.read(TRUSTED).select(
        *SALE_COLUMNS, *CUSTOMER_ATTRIBUTES.values(), "load_no"
    )


def backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill March through May with stricter rules, then summarize every stored month.

    The additional rule rejects null totals. Returns the row count and total amount per month and
    ``outcome``, which is either ``trusted`` or a quarantine reason.
    """
    lake = Lake.temporary(spark)
    sales = load(spark, data_dir, "raw_sales")
    replace_layers(lake, split_sales(sales), MONTH)
    backfill(lake, sales, "2025-03", "2025-05", _stricter_rules())
    return (
        read_both_layers(lake)
        .groupBy(MONTH, coalesce(REASON_COLUMN, lit(TRUSTED)).alias("outcome"))
        .agg(count("*").alias("row_count"), F.sum("total_amount").alias("amount"))
    )


def layer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh, correction merge, incremental load and backfill on the same layers.

    The refresh covers sales that arrived before October, and the backfill also rejects null totals
    from March through May. Returns all final rows: each corrected sale appears once with its
    ``correction_id``, and every other sale appears as many times as it was delivered.
    """
    lake = Lake.temporary(spark)
    sales = load(spark, data_dir, "raw_sales")
    versions = load(spark, data_dir, "customer_versions")
    replace_layers(
        lake, split_sales(sales.filter(arrived_before(Q4_START)), versions), MONTH
    )
    merge_corrections(lake, load(spark, data_dir, "sale_corrections"), versions)
    load_new_sales(lake, sales, versions, partition_by=MONTH)
    backfill(lake, sales, "2025-03", "2025-05", _stricter_rules(), versions)
    return read_both_layers(lake).select(
        *SALE_COLUMNS, "correction_id", "customer_state", REASON_COLUMN
    )

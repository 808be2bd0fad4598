"""Streams incoming sales into the trusted and quarantine layers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from rowgate.functions.grading import (
    BLOCKING_STATUSES,
    DEFAULT_THRESHOLDS,
    QualityThresholds,
)
from rowgate.operators.checks import check_row_count, enforce_checks
from rowgate.operators.joins import spread_join
from rowgate.operators.stacking import union_by_name
from rowgate.plans.deliveries import grade_files
from rowgate.plans.layers import (
    QUARANTINE,
    TRUSTED,
    read_both_layers,
    finalize_load,
    split_sales,
)
from rowgate.sources.lake import Draft, Lake
from rowgate.sources.scratch import materialize
from rowgate.sources.tables import load, load_stream
from rowgate.streaming.batches import start_batches

FILE_RUNS = "file_runs"
HELD = "held"


def start_ingest(
    lake: Lake,
    sales: DataFrame,
    read_versions: Callable[[], DataFrame],
    every: str | None = None,
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Append incoming sales to trusted or quarantine. Customers are reloaded for every batch."""

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        finalize_load(
            draft, split_sales(batch, read_versions()).append_to(draft), limits
        )

    return start_batches(sales, lake, "ingest", process_batch, every)


def start_gated_ingest(
    lake: Lake,
    sales: DataFrame,
    read_versions: Callable[[], DataFrame],
    every: str | None = None,
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Grade each incoming file independently, and publish only rows from files that pass.

    Every file gets one record in ``file_runs``, and rows from blocked files are written to
    ``held``. If a later batch contains more rows from a file, the whole file is regraded, which
    may publish previously held rows or retract previously published ones.
    """

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        rows = union_by_name(batch, *_retract_partial_files(draft, batch))
        graded_files = draft.append({FILE_RUNS: grade_files(rows, limits)})[FILE_RUNS]
        blocked_files = graded_files.filter(
            col("status").isin(*BLOCKING_STATUSES)
        ).select("source_file")
        accepted = spread_join(rows, blocked_files, ["source_file"], "left_anti")
        held = spread_join(rows, blocked_files, ["source_file"], "left_semi")
        stored = draft.append(
            {**split_sales(accepted, read_versions()).tables(), HELD: held}
        )
        enforce_checks(check_row_count("rows_reconcile", rows, *stored.values()))
        draft.commit({})

    return start_batches(sales, lake, "gated_ingest", process_batch, every)


def _retract_partial_files(draft: Draft, batch: DataFrame) -> list[DataFrame]:
    """Delete and return the stored rows of files that have more rows in this batch."""
    if FILE_RUNS not in draft.tables:
        return []
    graded_files = draft.read(FILE_RUNS).select("source_file")
    batch_files = batch.select("source_file")
    partial_files = materialize(
        graded_files.join(batch_files.distinct(), "source_file", "left_semi")
    )
    if partial_files.isEmpty():
        return []
    stored = [
        draft.read(name).select(*batch.columns) for name in (TRUSTED, QUARANTINE, HELD)
    ]
    draft.remove([TRUSTED, QUARANTINE, HELD, FILE_RUNS], partial_files)
    return [
        spread_join(df, partial_files, ["source_file"], "left_semi") for df in stored
    ]


def _run_ingestion(
    spark: SparkSession, data_dir: str, start_stream: Callable[..., StreamingQuery]
) -> Lake:
    lake = Lake.temporary(spark)
    sales = load_stream(spark, data_dir, "raw_sales")
    start_stream(
        lake, sales, lambda: load(spark, data_dir, "customer_versions")
    ).awaitTermination()
    return lake


def file_arrival_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the typed sales into both layers, enriching the trusted ones.

    Returns every sale once the stream has caught up, with a null ``quarantine_reason`` if trusted.
    """
    return read_both_layers(_run_ingestion(spark, data_dir, start_ingest))


def file_arrival_gated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the typed sales through a quality gate that passes or blocks each file as a whole.

    Returns one row per file with its counts, status and number of rows published to trusted.
    """
    lake = _run_ingestion(spark, data_dir, start_gated_ingest)
    published_counts = (
        lake.read(TRUSTED)
        .groupBy("source_file")
        .agg(count("*").alias("published_rows"))
    )
    return (
        lake.read(FILE_RUNS)
        .join(published_counts, "source_file", "left")
        .fillna({"published_rows": 0})
    )

"""Ingests CSV files from a watched folder into the trusted and quarantine layers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    replace,
    url_decode,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rowgate.functions.grading import (
    DEFAULT_THRESHOLDS,
    PASSING_STATUSES,
    QualityThresholds,
)
from rowgate.operators.checks import (
    combine_checks,
    check_rules,
    check_unique,
    enforce_checks,
)
from rowgate.operators.claims import find_rejected_claimants
from rowgate.operators.health import layer_counts, with_quality_status
from rowgate.operators.joins import spread_join, filter_by_key_ranges
from rowgate.operators.rules import REASON_COLUMN, Rule, filter_valid_rows, not_null
from rowgate.plans.csv_feeds import (
    Feed,
    csv_rules,
    split_records,
    store_feed,
    drop_malformed,
)
from rowgate.plans.customers import CUSTOMERS, merge_versions
from rowgate.plans.layers import QUARANTINE, TRUSTED, Layers, finalize_load
from rowgate.plans.sales import (
    CUSTOMER_KNOWN,
    MALFORMED,
    classify_sales,
    rejection_counts_by_reason,
)
from rowgate.schemas import CUSTOMER_SCHEMA, SALE_SCHEMA
from rowgate.session import run_concurrently
from rowgate.sources.csv import read_text
from rowgate.sources.csv_headers import HeaderMode
from rowgate.sources.files import qualify_path
from rowgate.sources.lake import LOGS, Draft, Lake
from rowgate.sources.scratch import materialize
from rowgate.sources.tables import stream_reader
from rowgate.streaming.batches import CHECKPOINTS, start_batches
from rowgate.streaming.ingest import FILE_RUNS, HELD

CUSTOMER_FILES = "customer_files"

_FILE_KEY = ["source_file"]
_COUNT_COLUMNS = (
    "input_rows",
    "malformed_rows",
    "null_customer_rows",
    "negative_total_rows",
    "trusted_rows",
    "unmatched_rows",
    "quarantined_rows",
)
_GRADED_FILES_SCHEMA = """source_file string, input_rows bigint, quarantined_rows bigint,
    rejection_rate double, repeated_sale_ids bigint, published_before bigint, status string,
    published_rows bigint, unmatched_rows bigint"""


def watch_csv_folder(
    lake: Lake,
    sales_path: str,
    customers_path: str,
    every: str | None = None,
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
    columns: HeaderMode = HeaderMode.STANDARD,
    **options: str | int,
) -> StreamingQuery:
    """Process each CSV file that lands under ``sales_path`` once, and log it in ``file_runs``.

    Only files in that folder trigger a batch. A file's status never blocks publishing. ``options``
    such as ``maxBytesPerTrigger`` control the batch size.
    """

    def load_batch(draft: Draft, feed: Feed, customers: DataFrame) -> None:
        stored = split_records(feed.records, customers, mark_known=True).append_to(
            draft
        )
        counts = (
            stored.rows()
            .groupBy(_FILE_KEY)
            .agg(*_outcome_counts(), _unmatched_row_count())
        )
        file_counts = feed.files.join(counts, _FILE_KEY, "left").fillna(0)
        draft.append({FILE_RUNS: with_quality_status(file_counts, limits)})
        finalize_load(draft, stored, limits)

    return _start_watcher(
        lake,
        sales_path,
        customers_path,
        load_batch,
        "csv_ingest",
        every,
        columns,
        options,
    )


def named_by_path(rows: DataFrame) -> DataFrame:
    """URL-decode the path in ``source_file``, preserving literal plus signs."""
    return rows.withColumn(
        "source_file", url_decode(replace("source_file", lit("+"), lit("%2B")))
    )


def gate_csv_folder(
    lake: Lake,
    sales_path: str,
    customers_path: str,
    every: str | None = None,
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
    columns: HeaderMode = HeaderMode.STANDARD,
    name_files: Callable[[DataFrame], DataFrame] = named_by_path,
    **options: str | int,
) -> StreamingQuery:
    """Validate and grade each incoming CSV file, and publish only those that pass.

    A file fails if its valid sales contain a duplicate or already published ``sale_id``. Files in
    a batch are evaluated in name order. Every file is logged in ``file_runs``; rows from failed
    or critical files are written to ``held`` without stopping the stream.

    ``name_files`` sets ``source_file``. Files that it maps to the same name within a batch are
    graded as one delivery.
    """

    def load_batch(draft: Draft, feed: Feed, customers: DataFrame) -> None:
        records = name_files(feed.records)
        files = name_files(feed.files).distinct()
        published = draft.read(TRUSTED) if TRUSTED in draft.tables else records.limit(0)
        graded_files = materialize(
            _grade_files_in_order(files, records, published, limits)
        )
        passing_files = graded_files.filter(_has_passing_status()).select(_FILE_KEY)
        accepted = spread_join(records, passing_files, _FILE_KEY, "left_semi")
        held = spread_join(
            classify_sales(records, csv_rules()), passing_files, _FILE_KEY, "left_anti"
        )
        layers = split_records(accepted, customers, mark_known=True)
        stored = draft.append({**layers.tables(), HELD: held})
        _audit_and_log(
            draft, graded_files, Layers(accepted, stored[TRUSTED], stored[QUARANTINE])
        )
        draft.commit({})

    return _start_watcher(
        lake,
        sales_path,
        customers_path,
        load_batch,
        "csv_gate",
        every,
        columns,
        options,
    )


def read_csv_file_log(lake: Lake) -> DataFrame:
    """Return row counts for each file a watcher has processed. Empty if there are none yet."""
    return _read_file_runs(
        lake,
        ", ".join(
            ["source_file string", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
        ),
    )


def build_csv_file_report(
    file_log: DataFrame, limits: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Grade the output of ``read_csv_file_log``. Files that share a name count as one delivery."""
    totals = file_log.groupBy(_FILE_KEY).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return with_quality_status(totals, limits).drop("quarantined_rows")


def read_gated_file_history(lake: Lake) -> DataFrame:
    """Return the status, quality metrics and row counts of each file ``gate_csv_folder`` graded."""
    return _read_file_runs(lake, _GRADED_FILES_SCHEMA).withColumnRenamed(
        "quarantined_rows", "rejected_rows"
    )


def _read_file_runs(lake: Lake, schema: str) -> DataFrame:
    empty_df = lake.spark.createDataFrame([], schema)
    return (
        lake.read(FILE_RUNS).select(empty_df.columns)
        if FILE_RUNS in lake.tables()
        else empty_df
    )


def _start_watcher(
    lake: Lake,
    sales_path: str,
    customers_path: str,
    load_batch: Callable[[Draft, Feed, DataFrame], None],
    stream_name: str,
    every: str | None,
    columns: HeaderMode,
    options: dict[str, str | int],
) -> StreamingQuery:
    """Call ``load_batch`` with the parsed files of each micro-batch and the current customers."""
    if columns == HeaderMode.INFERRED:
        raise ValueError("A stream needs declared column types, and cannot infer them.")
    watched_prefix = f"{qualify_path(lake.spark, sales_path).rstrip('/')}/"
    output_paths = map(
        lake.location, (TRUSTED, QUARANTINE, FILE_RUNS, LOGS, CHECKPOINTS)
    )
    for path in (customers_path, *output_paths):
        if f"{qualify_path(lake.spark, path)}/".startswith(watched_prefix):
            raise ValueError(
                f"{path} lies in the watched folder, and would be read as sales."
            )

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        feed, _ = run_concurrently(
            lake.spark,
            lambda: store_feed(batch, SALE_SCHEMA, columns),
            lambda: _merge_customer_files(lake, draft, customers_path, columns),
        )
        load_batch(draft, feed, draft.read(CUSTOMERS))

    lines = read_text(stream_reader(lake.spark, **options), sales_path)
    return start_batches(lines, lake, stream_name, process_batch, every)


def _merge_customer_files(
    lake: Lake, draft: Draft, path: str, columns: HeaderMode
) -> None:
    """Merge new and modified files into the customers table without opening unchanged files."""
    files = lake.spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    text = read_text(lake.spark.read, path)
    if CUSTOMER_FILES in draft.tables:
        files = materialize(
            files.join(draft.read(CUSTOMER_FILES), files.columns, "left_anti")
        )
        changed_paths = [file.file_path for file in files.collect()]
        if not changed_paths:
            return
        text = text.filter(col("file_path").isin(changed_paths))
    draft.append({CUSTOMER_FILES: files})
    merge_versions(
        draft, drop_malformed(store_feed(text, CUSTOMER_SCHEMA, columns).records)
    )


def _grade_files_in_order(
    files: DataFrame,
    records: DataFrame,
    published: DataFrame,
    limits: QualityThresholds,
) -> DataFrame:
    """Compute counts and grade files in name order, treating earlier passing files as published."""
    sale_ids = materialize(
        filter_valid_rows(records, csv_rules())
        .groupBy("source_file", "sale_id")
        .count()
    )
    candidate_ids = filter_by_key_ranges(published, sale_ids, "sale_id").select(
        "sale_id"
    )
    existing_ids = materialize(
        spread_join(
            candidate_ids,
            sale_ids.select("sale_id").distinct(),
            ["sale_id"],
            "left_semi",
            True,
        )
    )

    def with_row_count(df: DataFrame, rows: DataFrame, count_col: str) -> DataFrame:
        return df.join(
            rows.groupBy(_FILE_KEY).agg(count("*").alias(count_col)), _FILE_KEY, "left"
        ).fillna(0)

    def grade_with_conflicts(conflicts: DataFrame) -> DataFrame:
        has_duplicates = col("repeated_sale_ids") + col("published_before") > 0
        return with_quality_status(
            with_row_count(counts, conflicts, "published_before"),
            limits,
            has_duplicates,
        )

    outcomes = (
        classify_sales(records, csv_rules()).groupBy(_FILE_KEY).agg(*_outcome_counts())
    )
    duplicate_ids = sale_ids.filter(col("count") > 1)
    counts = materialize(
        with_row_count(
            files.join(outcomes, _FILE_KEY, "left"), duplicate_ids, "repeated_sale_ids"
        )
    )
    stored_conflicts = spread_join(
        sale_ids, existing_ids, ["sale_id"], "left_semi", null_safe=True
    ).select(_FILE_KEY)

    eligible_files = materialize(
        grade_with_conflicts(stored_conflicts)
        .filter(_has_passing_status())
        .select(_FILE_KEY)
    )
    claims = spread_join(
        sale_ids.drop("count"), eligible_files, _FILE_KEY, "left_semi"
    ).toDF("claimant", "item")
    accepted_claims = spread_join(
        claims, find_rejected_claimants(claims), ["claimant"], "left_anti"
    )
    id_owners = spread_join(
        sale_ids, accepted_claims.toDF("holder", "sale_id"), ["sale_id"], "inner", True
    )
    batch_conflicts = id_owners.filter(col("holder") < col("source_file")).select(
        _FILE_KEY
    )
    return grade_with_conflicts(stored_conflicts.union(batch_conflicts))


def _audit_and_log(draft: Draft, graded_files: DataFrame, stored: Layers) -> None:
    """Log each file's stored row counts, and raise if reconciliation or integrity checks fail."""
    stored_counts = (
        stored.rows()
        .groupBy(_FILE_KEY)
        .agg(
            count("*").alias("stored_rows"),
            count_if(isnull(REASON_COLUMN)).alias("published_rows"),
            _unmatched_row_count(),
        )
    )
    file_runs = draft.append(
        {FILE_RUNS: graded_files.join(stored_counts, _FILE_KEY, "left").fillna(0)}
    )[FILE_RUNS]
    expected_count = when(_has_passing_status(), col("input_rows")).otherwise(0)
    enforce_checks(
        combine_checks(
            check_rules(
                file_runs, Rule("rows_reconcile", col("stored_rows") != expected_count)
            ),
            check_rules(stored.trusted, not_null("customer_id", "customer_not_null")),
            check_unique("sale_id_unique", stored.trusted, ["sale_id"]),
        )
    )


def _has_passing_status() -> Column:
    return col("status").isin(*PASSING_STATUSES)


def _outcome_counts() -> list[Column]:
    malformed_count = count_if(col(REASON_COLUMN) == MALFORMED).alias("malformed_rows")
    return [*layer_counts(), malformed_count, *rejection_counts_by_reason()]


def _unmatched_row_count() -> Column:
    return count_if(~col(CUSTOMER_KNOWN)).alias("unmatched_rows")

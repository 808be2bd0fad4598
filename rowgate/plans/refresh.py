"""Full refreshes: each run replaces both layers."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from rowgate.functions.grading import (
    DEFAULT_THRESHOLDS,
    QualityThresholds,
    rejection_rate,
)
from rowgate.operators.duplicates import split_duplicates
from rowgate.operators.rules import REASON_COLUMN, Rule
from rowgate.plans.layers import (
    DELIVERIES,
    LAST_LOAD,
    MONTH,
    QUARANTINE,
    TRUSTED,
    Layers,
    Run,
    finalize_load,
    finalize_run,
    split_sales,
)
from rowgate.plans.sales import (
    Q4_START,
    NEGATIVE_TOTAL,
    NULL_CUSTOMER,
    DUPLICATE_ID,
    Q3_START,
    arrived_before,
    enrich_sales,
)
from rowgate.schemas import SALE_COLUMNS
from rowgate.sources.catalog import describe_table, served_run
from rowgate.sources.lake import Draft, Lake
from rowgate.sources.tables import load

# Built-in queries register their temporary lakes here to isolate them from persistent tables.
DATABASE = "rowgate_scratch"
MONTHLY_DATABASE = "rowgate_scratch_monthly"

_AUDIT_LOG_SCHEMA = """
    input_rows bigint, trusted_rows bigint, quarantined_rows bigint, status string,
    rejections_by_reason map<string, bigint>, violations map<string, bigint>, published boolean
"""
_SERVED_RUN_SCHEMA = """
    run_no int, status string, served_run int, trusted_rows bigint, quarantined_rows bigint,
    revenue decimal(28,2)
"""


def start_refresh(lake: Lake) -> Draft:
    """Create a draft that will replace the published layers and reset the load state."""
    draft = lake.draft()
    draft.clear(TRUSTED, QUARANTINE, DELIVERIES)
    draft.bookmarks.pop(LAST_LOAD, None)
    return draft


def refresh(
    lake: Lake,
    sales: DataFrame,
    versions: DataFrame,
    rules: Sequence[Rule] | None = None,
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
    partition_by: str | None = None,
) -> Run:
    """Rebuild both layers, publishing only if they pass all checks and the rejection threshold."""
    draft = start_refresh(lake)
    stored = split_sales(sales, versions, rules).append_to(draft, partition_by)
    return finalize_run(draft, stored, limits=limits)


def refresh_without_repeats(
    lake: Lake,
    sales: DataFrame,
    versions: DataFrame | None = None,
    rules: Sequence[Rule] | None = None,
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
    partition_by: str | None = None,
) -> Run:
    """Refresh both layers, keeping the first valid row per sale ID and quarantining duplicates."""
    draft = start_refresh(lake)
    validated = split_sales(sales, rules=rules)
    delivery_order = ["arrived_at", "source_file", *SALE_COLUMNS]
    deduplicated, duplicates = split_duplicates(
        validated.trusted, ["sale_id"], delivery_order
    )
    rejected = validated.quarantine.unionByName(
        duplicates.withColumn(REASON_COLUMN, lit(DUPLICATE_ID))
    )
    if versions is None:
        layers = Layers(sales, deduplicated, rejected)
    else:
        layers = Layers(
            sales,
            enrich_sales(deduplicated, versions),
            rejected,
            before_join=deduplicated,
        )
    return finalize_run(draft, layers.append_to(draft, partition_by), limits=limits)


def replace_layers(lake: Lake, layers: Layers, partition_by: str | None = None) -> Run:
    """Write the layers unchanged and publish them if their row counts reconcile with the input."""
    draft = start_refresh(lake)
    return finalize_load(draft, layers.append_to(draft, partition_by))


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "raw_sales"), load(
        spark, data_dir, "customer_versions"
    )


def audited_publish_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh using write-audit-publish and return its run log.

    Returns a single row with the stored row counts, check results, status, and whether the layers
    were published. A duplicate sale ID in the trusted layer marks the run as FAILED.
    """
    lake = Lake.temporary(spark)
    run = refresh(lake, *_load_inputs(spark, data_dir))
    log = spark.read.json(
        lake.log_path(run.log["run_no"]), _AUDIT_LOG_SCHEMA, multiLine=True
    )
    reasons = col("rejections_by_reason")
    violations = col("violations")
    return log.select(
        "input_rows",
        "trusted_rows",
        "quarantined_rows",
        zeroifnull(reasons[NULL_CUSTOMER]).alias("null_customer_rows"),
        zeroifnull(reasons[NEGATIVE_TOTAL]).alias("negative_total_rows"),
        violations["join_added_rows"].alias("join_added_rows"),
        violations["null_customer_id"].alias("trusted_null_customers"),
        violations["repeated_keys"].alias("repeated_sale_ids"),
        rejection_rate().alias("rejection_rate"),
        "status",
        "published",
    )


def duplicate_sale_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh that deduplicates resent sales, keeping the first valid row per sale ID.

    Returns every input row with its ``quarantine_reason``: null for trusted rows, and
    ``sale_id_repeated`` for valid rows that duplicate an earlier row's ID.
    """
    sales = load(spark, data_dir, "raw_sales")
    return refresh_without_repeats(Lake.temporary(spark), sales).stored.rows()


def catalog_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both layers, register them in the catalog, and describe the registered tables.

    Returns one row per table and column, with the data type, table row count and non-null count.
    """
    lake = Lake.temporary(spark)
    replace_layers(lake, split_sales(*_load_inputs(spark, data_dir)))
    lake.register(DATABASE, TRUSTED, QUARANTINE)
    trusted, quarantine = (
        describe_table(spark, DATABASE, name) for name in (TRUSTED, QUARANTINE)
    )
    return trusted.unionByName(quarantine)


def catalog_follows_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three full refreshes and query the catalog tables after each one.

    The arrival cutoffs are July 1, October 1 and none. The second run fails on duplicate sale IDs,
    while the others quarantine them. Returns one row per run with its status, plus the
    ``served_run`` and its row counts and revenue, which are null until a run is published.
    """
    lake = Lake.temporary(spark)
    database = f"{DATABASE}_{uuid.uuid4().hex}"
    lake.register(database, TRUSTED, QUARANTINE)
    totals_sql = f"""
        SELECT count(*), (SELECT count(*) FROM {database}.{QUARANTINE}), sum(total_amount)
        FROM {database}.{TRUSTED}"""
    runs = (
        (refresh_without_repeats, arrived_before(Q3_START)),
        (refresh, arrived_before(Q4_START)),
        (refresh_without_repeats, lit(True)),
    )
    index_by_run_no, rows = {}, []
    for run_index, (job, arrival_filter) in enumerate(runs, 1):
        log = job(
            lake,
            *(table.filter(arrival_filter) for table in _load_inputs(spark, data_dir)),
        ).log
        index_by_run_no[log["run_no"]] = run_index
        served_index = index_by_run_no.get(served_run(spark, database, TRUSTED))
        totals = spark.sql(totals_sql).first() if served_index else (None, None, None)
        rows.append((run_index, log["status"], served_index, *totals))
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    return spark.createDataFrame(rows, _SERVED_RUN_SCHEMA)


def trusted_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the trusted layer by sale month to enable partition pruning.

    Returns the sale count, revenue and number of rows with a customer state for each partition.
    Sales with a null date go to the ``unknown`` partition.
    """
    lake = Lake.temporary(spark)
    replace_layers(lake, split_sales(*_load_inputs(spark, data_dir)), MONTH)
    lake.register(MONTHLY_DATABASE, TRUSTED)
    return (
        spark.table(f"{MONTHLY_DATABASE}.{TRUSTED}")
        .groupBy(MONTH)
        .agg(
            count("*").alias("sale_count"),
            F.sum("total_amount").alias("revenue"),
            count("customer_state").alias("rows_with_state"),
        )
    )

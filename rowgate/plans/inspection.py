"""Read-only pipeline diagnostics: row counts, quality checks, statuses and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, lit, struct

from rowgate.functions.grading import CRITICAL
from rowgate.operators.duplicates import audit_left_join, with_match_count
from rowgate.operators.health import (
    audit_split,
    layer_counts,
    rank_reasons,
    with_quality_status,
)
from rowgate.operators.profiling import get_sample_rows, count_missing_values
from rowgate.operators.rules import split
from rowgate.operators.stacking import union_by_name
from rowgate.plans.layers import Layers, split_sales
from rowgate.plans.sales import (
    classify_sales,
    get_current_versions,
    filter_rejected_sales,
    rejection_counts_by_reason,
    filter_valid_sales,
)
from rowgate.schemas import CUSTOMER_COLUMNS, SALE_COLUMNS
from rowgate.sources.lake import Lake
from rowgate.sources.tables import load

INPUT_SAMPLE_ROWS = 10
QUARANTINE_SAMPLE_ROWS = 20

# Maps each check name to its violation key in the run log.
_CHECKS = {
    "rows_reconcile": "unaccounted_rows",
    "join_keeps_rows": "join_added_rows",
    "customer_not_null": "null_customer_id",
    "sale_id_unique": "repeated_keys",
}


def count_and_grade_sales(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Compute counts by outcome, rejection rate and quality status, overall or per group."""
    return with_quality_status(
        classify_sales(sales)
        .groupBy(*group_cols)
        .agg(*layer_counts(), *rejection_counts_by_reason())
    )


def count_rows_by_stage(classified: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the ``row_count`` at each pipeline ``stage`` for classified sales and customers."""
    valid, _ = split(classified)
    sale_counts = classified.agg(*layer_counts()).toDF("sales", "valid", "quarantined")
    customer_counts = versions.agg(
        count("*").alias("customer_versions"),
        count_distinct(struct("customer_id")).alias("current_customers"),
    )
    join_audit = audit_left_join(valid, get_current_versions(versions), ["customer_id"])
    totals = (
        sale_counts,
        customer_counts,
        join_audit.select(col("rows_after").alias("enriched")),
    )
    return union_by_name(*(df.unpivot([], None, "stage", "row_count") for df in totals))


def run_publication_checks(layers: Layers) -> DataFrame:
    """Run the pre-publication checks on the layers and return one row per check.

    Pass layers read back from storage so that join and write errors are detected.
    """
    audit = audit_split(
        layers.source,
        layers.trusted,
        layers.quarantine,
        before_join=layers.before_join,
        required=["customer_id"],
        unique=["sale_id"],
    )
    counts = (
        F.abs(col("violations")[key]).alias(name) for name, key in _CHECKS.items()
    )
    checks = audit.select(*counts).unpivot([], None, "check_name", "violations")
    return checks.withColumn("passed", col("violations") == 0)


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        load(spark, data_dir, "raw_sales").select(*SALE_COLUMNS),
        load(spark, data_dir, "customer_versions").select(*CUSTOMER_COLUMNS),
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row counts, rejection rate and quality status that a full run would report.

    Writes nothing and runs no checks; see ``layer_checks`` for those.
    """
    return count_and_grade_sales(load(spark, data_dir, "raw_sales"))


def daily_rejection_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rejection thresholds per sale date, since the overall rate can mask a bad day.

    Returns one row per day with its counts by outcome and status. A CRITICAL day is ``blocked``.
    """
    daily_metrics = count_and_grade_sales(
        load(spark, data_dir, "raw_sales"), "sale_date"
    )
    return daily_metrics.drop("quarantined_rows").withColumn(
        "blocked", col("status") == CRITICAL
    )


def ranked_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank quarantine reasons by the number of rejected sales.

    Returns one row per reason, most frequent first. A sale counts under the first rule it fails.
    """
    return rank_reasons(classify_sales(load(spark, data_dir, "raw_sales")))


def layer_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the pre-publication checks and report all results.

    The layers are written to temporary storage and read back. Returns one row per check with its
    number of ``violations`` and whether it ``passed``.
    """
    layers = split_sales(*_load_inputs(spark, data_dir))
    return run_publication_checks(layers.append_to(Lake.temporary(spark).draft()))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each pipeline stage, from both inputs to the enriched sales.

    Returns one row per ``stage``. Valid and quarantined counts must sum to the input count, and
    enrichment must preserve the valid count.
    """
    sales, versions = _load_inputs(spark, data_dir)
    return count_rows_by_stage(classify_sales(sales), versions)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in the sales and customer versions.

    Returns one row per table and column, with separate counts for nulls and blank strings.
    """
    sales_profile, versions_profile = (
        count_missing_values(df).select(lit(name).alias("table_name"), "*")
        for name, df in zip(
            ("raw_sales", "customer_versions"), _load_inputs(spark, data_dir)
        )
    )
    return sales_profile.unionByName(versions_profile)


def post_join_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether duplicate sale IDs come from the source feed or from join fan-out.

    Returns one row per ID that is duplicated after a join to all customer versions.
    ``rows_with_current`` exceeds 1 only if the ID is duplicated in the feed itself.
    """
    sales, versions = _load_inputs(spark, data_dir)
    valid = filter_valid_sales(sales).select("sale_id", "customer_id")
    return (
        with_match_count(valid, versions, ["customer_id"])
        .groupBy("sale_id")
        .agg(
            count("*").alias("rows_with_current"),
            F.sum(greatest("matches", lit(1))).alias("rows_with_all"),
        )
        .filter(col("rows_with_all") > 1)
    )


def join_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether enrichment preserves the row count, with and without customer deduplication.

    Returns one row each for a join to the ``current`` customers and to ``all_versions``. Fan-out
    rows are counted without being materialized.
    """
    sales, versions = _load_inputs(spark, data_dir)
    current_audit, all_versions_audit = (
        audit_left_join(filter_valid_sales(sales), dimension, ["customer_id"]).select(
            lit(name).alias("dimension"), "*"
        )
        for name, dimension in (
            ("current", get_current_versions(versions)),
            ("all_versions", versions),
        )
    )
    return current_audit.unionByName(all_versions_audit)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an arbitrary sample of 10 sales, 10 customer versions and 20 rejected sales."""
    sales, versions = _load_inputs(spark, data_dir)
    return union_by_name(
        get_sample_rows(sales, "sales", INPUT_SAMPLE_ROWS),
        get_sample_rows(
            filter_rejected_sales(sales), "quarantine", QUARANTINE_SAMPLE_ROWS
        ),
        get_sample_rows(versions, "customers", INPUT_SAMPLE_ROWS),
    )

"""Run history: log ingestion and monitoring of data quality and run duration over time.

The ``logs`` argument is a DataFrame of ``log_key``, ``job_name`` and ``body``. It may be heavily
skewed toward one job, so runs are ordered in hourly buckets rather than in one window per job.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    get,
    isnotnull,
    lag,
    lit,
    map_values,
    max_by,
    posexplode_outer,
    shiftright,
    size,
    sort_array,
    struct,
    to_date,
    trunc,
    try_add,
    when,
)

from rowgate.functions.grading import (
    BLOCKING_STATUSES,
    DEFAULT_THRESHOLDS,
    FAILED,
    PASSING_STATUSES,
    SUCCESS,
    WARNING,
    QualityThresholds,
    get_quality_status,
    percent,
    rejection_rate,
)
from rowgate.functions.periods import month_label, month_start, time_bucket
from rowgate.operators.ordered import add_preceding_values, running_total
from rowgate.schemas import RUN_LOG_SCHEMA
from rowgate.sources.lake import Lake
from rowgate.sources.run_logs import deduplicate_runs, parse_logs
from rowgate.sources.scratch import cached, materialize
from rowgate.sources.tables import load

HISTORY = "run_history"
UNREADABLE = "unreadable_logs"

BASELINE_RUNS = 10
MIN_BASELINE_RUNS = 5
# A logged rate has two decimals, so it may differ from the exact rate by slightly more than 0.005.
RATE_TOLERANCE = 0.006

_WIDE_COUNT_TYPE = "decimal(28,0)"


def _execution_hour() -> Column:
    return time_bucket(col("executed_at"), 3600)


def _sum_counts(counts: Column) -> Column:
    zero = lit(0).cast(_WIDE_COUNT_TYPE)
    return aggregate(
        counts, zero, lambda total, count: (total + count).cast(_WIDE_COUNT_TYPE)
    )


def with_preceding_values(
    runs: DataFrame, value: Column, num_runs: int = BASELINE_RUNS
) -> DataFrame:
    """Add a ``preceding`` array of ``value`` from the job's previous ``num_runs`` runs, newest first."""
    return add_preceding_values(
        runs, ["job_name"], "executed_at", _execution_hour(), value, num_runs
    )


def load_history(lake: Lake, logs: DataFrame) -> None:
    """Append new logs to the history table, quarantining unreadable logs with their raw body."""
    draft = lake.draft()
    if HISTORY in draft.tables:
        loaded_keys, unreadable_keys = (
            draft.read(name).select("log_key") for name in (HISTORY, UNREADABLE)
        )
        logs = logs.join(loaded_keys.union(unreadable_keys), "log_key", "left_anti")
    is_readable = col("readable")
    parsed = parse_logs(logs).withColumn("body", when(~is_readable, col("body")))
    with cached(parsed):
        draft.append(
            {
                HISTORY: parsed.filter(is_readable).select(
                    "log_key", "job_name", *RUN_LOG_SCHEMA.names
                ),
                UNREADABLE: parsed.filter(~is_readable).select(
                    "log_key", "job_name", "body"
                ),
            }
        )
    draft.commit({})


def audit_logs(
    logs: DataFrame, thresholds: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one finding per unreadable log or failed consistency check."""
    rejected_rows = col("quarantined_rows")
    status = col("status")
    checks = {
        "counts": col("input_rows") == try_add("trusted_rows", rejected_rows),
        "reasons": _sum_counts(map_values("rejections_by_reason")) == rejected_rows,
        "rate": F.abs(col("rejection_rate") - rejection_rate()) <= RATE_TOLERANCE,
        "status": (status == FAILED)
        | (status == get_quality_status(rejection_rate(), thresholds)),
    }
    failed_checks = array(
        *(when(condition, None).otherwise(name) for name, condition in checks.items())
    )
    findings = when(col("readable"), failed_checks).otherwise(lit(["unreadable"]))
    return (
        parse_logs(logs)
        .select("log_key", explode(findings).alias("finding"), "job_name")
        .filter(isnotnull("finding"))
    )


def summarize_by_week(
    logs: DataFrame, thresholds: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate volume, rejections, statuses and duration by job and week."""
    status = col("status")
    return (
        deduplicate_runs(logs, ["status", "duration_seconds"])
        .groupBy("job_name", trunc(to_date("executed_at"), "week").alias("week_start"))
        .agg(
            F.count("*").alias("run_count"),
            F.sum("input_rows").alias("input_rows"),
            F.sum("quarantined_rows").alias("quarantined_rows"),
            percent(F.sum("quarantined_rows"), F.sum("input_rows")).alias(
                "rejection_rate"
            ),
            count_if(status == SUCCESS).alias("success_runs"),
            count_if(status == WARNING).alias("warning_runs"),
            count_if(status.isin(*BLOCKING_STATUSES)).alias("blocked_runs"),
            count_if(col("duration_seconds") > thresholds.slow_seconds).alias(
                "slow_runs"
            ),
            avg("duration_seconds").alias("mean_seconds"),
        )
    )


def compute_monthly_reason_shares(logs: DataFrame) -> DataFrame:
    """Compute each rejection reason's share of monthly input rows, and its previous month's share."""
    month = col("month")
    # Count a run's input only on its first exploded row, so a single pass computes both totals.
    is_first_entry = coalesce("pos", lit(0)) == 0
    totals = (
        deduplicate_runs(logs, ["rejections_by_reason"])
        .select("executed_at", "input_rows", posexplode_outer("rejections_by_reason"))
        .groupBy(month_start("executed_at").alias("month"), col("key").alias("reason"))
        .agg(
            F.sum("value").alias("rejected_rows"),
            F.sum(when(is_first_entry, col("input_rows"))).alias("input_rows"),
        )
    )
    totals = materialize(totals)
    # Small enough to broadcast: one row per calendar month.
    monthly_inputs = broadcast(
        totals.groupBy(month).agg(F.sum("input_rows").alias("month_input"))
    )
    next_months = monthly_inputs.select(
        add_months(month, 1).alias("month"), lit(0.0).alias("unlisted")
    )
    reason_window = Window.partitionBy("reason").orderBy(month)
    seen_in_previous_month = lag(month).over(reason_window) == add_months(month, -1)
    lagged_rate = lag("reason_rate").over(reason_window)
    previous_rate = when(seen_in_previous_month, lagged_rate).otherwise(col("unlisted"))
    return (
        totals.filter(isnotnull("reason"))
        .join(monthly_inputs, "month")
        .join(next_months, "month", "left")
        .withColumn("reason_rate", percent("rejected_rows", "month_input"))
        .select(
            month_label(month).alias("run_month"),
            "reason",
            "rejected_rows",
            "reason_rate",
            previous_rate.alias("previous_rate"),
        )
    )


def compare_rate_to_baseline(
    logs: DataFrame, thresholds: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag runs whose rejection rate exceeds the warning threshold and twice the rolling baseline."""
    counts = struct("input_rows", "quarantined_rows")
    runs = with_preceding_values(deduplicate_runs(logs, []), counts).withColumns(
        {
            "base_input": _sum_counts(col("preceding.input_rows")),
            "base_rejected": _sum_counts(col("preceding.quarantined_rows")),
        }
    )
    base_input = col("base_input")
    base_rejected = col("base_rejected")
    exceeds_twice_baseline = (
        base_input * col("quarantined_rows") > base_rejected * col("input_rows") * 2
    )
    return runs.select(
        "job_name",
        "executed_at",
        rejection_rate().alias("rejection_rate"),
        size("preceding").alias("baseline_runs"),
        when(base_input > 0, percent(base_rejected, base_input)).alias("baseline_rate"),
        ((rejection_rate() > thresholds.warning_rate) & exceeds_twice_baseline).alias(
            "worsened"
        ),
    )


def find_duration_regressions(logs: DataFrame) -> DataFrame:
    """Return runs that took over 1.5 times the median duration of their job's recent runs."""
    duration = col("duration_seconds")
    baseline_size = size("preceding")
    timed_runs = deduplicate_runs(logs, ["duration_seconds"]).filter(
        duration.isNotNull()
    )
    median_low, median_high = (
        get("preceding", shiftright(n, 1)) for n in (baseline_size - 1, baseline_size)
    )

    def compute_excess(data_type: str) -> Column:
        """Return a value that is positive when the duration exceeds 1.5 times the median.

        Decimals compare exactly at the boundary; doubles handle values that overflow a decimal.
        """
        return (
            duration.try_cast(data_type) * 4
            - (median_low.try_cast(data_type) + median_high.try_cast(data_type)) * 3
        )

    return (
        with_preceding_values(timed_runs, duration)
        .filter(baseline_size >= MIN_BASELINE_RUNS)
        .withColumn("preceding", sort_array("preceding"))
        .filter(
            coalesce(compute_excess("decimal(34,18)") > 0, compute_excess("double") > 0)
        )
        .select(
            "job_name",
            "executed_at",
            duration,
            ((median_low + median_high) / 2).alias("baseline_seconds"),
        )
    )


def find_incidents(
    logs: DataFrame, thresholds: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Group a job's consecutive runs above the warning threshold into incidents.

    Uses gaps-and-islands grouping: an incident's runs and the healthy run that ends it all have
    the same number of preceding healthy runs.
    """
    exceeds_threshold = col("rate") > thresholds.warning_rate
    executed_at = col("executed_at")
    healthy_flag = (~exceeds_threshold).cast("long")
    runs = deduplicate_runs(logs, []).withColumn("rate", rejection_rate())
    return (
        running_total(
            runs, ["job_name"], "executed_at", _execution_hour(), healthy_flag
        )
        .groupBy("job_name", (col("running_total") - healthy_flag).alias("good_before"))
        .agg(
            F.min(when(exceeds_threshold, executed_at)).alias("started_at"),
            F.max(when(exceeds_threshold, executed_at)).alias("last_bad_at"),
            F.max(when(~exceeds_threshold, executed_at)).alias("recovered_at"),
            count_if(exceeds_threshold).alias("run_count"),
            F.sum(when(exceeds_threshold, col("quarantined_rows"))).alias(
                "quarantined_rows"
            ),
            F.max("rate").alias("peak_rate"),
        )
        .filter(col("run_count") > 0)
        .withColumn("severity", get_quality_status(col("peak_rate"), thresholds))
        .drop("good_before")
    )


def get_last_good_runs(logs: DataFrame) -> DataFrame:
    """Return each job's latest run, latest passing run, and number of runs since it last passed."""
    is_passing = coalesce(col("status").isin(*PASSING_STATUSES), lit(False))
    passed_at = when(is_passing, col("executed_at"))
    no_later_passing_run = col("running_total") == col("group_total")
    runs = deduplicate_runs(logs, ["status"])
    return (
        running_total(
            runs,
            ["job_name"],
            "executed_at",
            _execution_hour(),
            is_passing.cast("long"),
        )
        .groupBy("job_name")
        .agg(
            F.max("executed_at").alias("last_run_at"),
            max_by("status", "executed_at").alias("last_status"),
            F.max(passed_at).alias("good_run_at"),
            max_by("trusted_rows", passed_at).alias("good_trusted_rows"),
            count_if(no_later_passing_run & ~is_passing).alias("runs_since"),
        )
    )


def run_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON run logs into a typed history table.

    Returns one row per log with its logged values and rejection reason totals. Logs that are not
    ``readable`` are quarantined with their raw body and appear here with only their key and job.
    """
    lake = Lake.temporary(spark)
    load_history(lake, load(spark, data_dir, "run_logs"))
    keys = ["log_key", "job_name"]
    reason_counts = map_values("rejections_by_reason")
    history = lake.read(HISTORY).select(
        *keys,
        lit(True).alias("readable"),
        *(name for name in RUN_LOG_SCHEMA.names if name != "rejections_by_reason"),
        array_size(reason_counts).alias("reason_count"),
        _sum_counts(reason_counts).try_cast("long").alias("reason_rows"),
    )
    unreadable = lake.read(UNREADABLE).select(*keys, lit(False).alias("readable"))
    return history.unionByName(unreadable, allowMissingColumns=True)


def slow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that logged a duration above 20 seconds.

    A slow run is only a warning, so its logged status is unchanged.
    """
    return (
        deduplicate_runs(
            load(spark, data_dir, "run_logs"), ["duration_seconds", "status"]
        )
        .filter(col("duration_seconds") > DEFAULT_THRESHOLDS.slow_seconds)
        .select("job_name", "executed_at", "input_rows", "duration_seconds", "status")
    )


def run_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each log's reported metrics against its own row counts.

    Returns one row per log and ``finding``: ``unreadable``, or a mismatch in ``counts``,
    ``reasons``, ``rate`` or ``status``. Consistent logs produce no rows.
    """
    return audit_logs(load(spark, data_dir, "run_logs"))


def quality_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard metrics per job and week, with weeks starting on Monday.

    Includes run counts by logged status, row counts, the overall rejection rate and run duration.
    """
    return summarize_by_week(load(spark, data_dir, "run_logs"))


def reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month trends in rejection reasons across all jobs.

    Returns one row per month and reason, with its share of the month's input. ``previous_rate`` is
    the previous month's share: 0 if the reason did not occur, or null if there were no runs.
    """
    return compute_monthly_reason_shares(load(spark, data_dir, "run_logs"))


def quality_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's rejection rate with the overall rate of its job's previous ten runs.

    A run is flagged as ``worsened`` if its rate is above 5% and more than twice that baseline.
    """
    return compare_rate_to_baseline(load(spark, data_dir, "run_logs"))


def duration_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that took over 1.5 times the median duration of their job's previous ten runs.

    A baseline requires at least five earlier runs with a logged duration.
    """
    return find_duration_regressions(load(spark, data_dir, "run_logs"))


def quality_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sequence of consecutive runs above the warning threshold as one incident.

    Each row has the start time, recovery time (if any), run count and quarantined row count.
    ``severity`` is the quality status of the incident's peak rejection rate.
    """
    return find_incidents(load(spark, data_dir, "run_logs"))


def last_good_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's latest run whose output is safe to serve, and how stale it is.

    This is the latest run logged as SUCCESS or WARNING. ``runs_since`` counts the runs after it.
    """
    return get_last_good_runs(load(spark, data_dir, "run_logs"))

"""Job alerts derived from the run history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_remove,
    col,
    get,
    inline,
    lit,
    size,
    struct,
    when,
)

from rowgate.functions.grading import (
    BLOCKING_STATUSES,
    DEFAULT_THRESHOLDS,
    QualityThresholds,
    rejection_rate,
)
from rowgate.functions.periods import seconds_since_epoch
from rowgate.operators.stacking import union_by_name
from rowgate.plans.history import MIN_BASELINE_RUNS, with_preceding_values
from rowgate.sources.run_logs import deduplicate_runs
from rowgate.sources.scratch import materialize
from rowgate.sources.tables import load

# An alarm is active while at least this many of a job's recent runs breach its threshold.
ALARM_BREACHES = 3
ALARM_RUNS = 5

# Jobs triggered by file arrival run irregularly, so a smaller factor would cause false positives.
PAUSE_FACTOR = 5


def get_alarm_transitions(
    logs: DataFrame,
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
    min_breaches: int = ALARM_BREACHES,
    window_runs: int = ALARM_RUNS,
) -> DataFrame:
    """Return the runs at which one of a job's three alarms is ``raised`` or ``cleared``."""
    breach_conditions = {
        "blocked": col("status").isin(*BLOCKING_STATUSES),
        "duration": col("duration_seconds") > thresholds.slow_seconds,
        "rejection_rate": rejection_rate() > thresholds.warning_rate,
    }
    breach_flags = struct(
        *(
            condition.eqNullSafe(True).alias(alarm)
            for alarm, condition in breach_conditions.items()
        )
    )
    previous_flags = col("preceding")
    current_flags = F.slice(array_prepend(previous_flags, breach_flags), 1, window_runs)

    def count_breaches(flags: Column) -> Column:
        return size(array_remove(flags, False))

    alarm_states = (
        struct(
            lit(alarm).alias("alarm"),
            count_breaches(current_flags[alarm]).alias("breaching_runs"),
            (count_breaches(previous_flags[alarm]) >= min_breaches).alias("was_on"),
        )
        for alarm in breach_conditions
    )
    is_active = col("breaching_runs") >= min_breaches
    return (
        with_preceding_values(
            deduplicate_runs(logs, ["status", "duration_seconds"]),
            breach_flags,
            window_runs,
        )
        .select("job_name", "executed_at", inline(array(*alarm_states)))
        .filter(is_active != col("was_on"))
        .withColumn("change", when(is_active, "raised").otherwise("cleared"))
        .drop("was_on")
    )


def find_long_pauses(logs: DataFrame, factor: int = PAUSE_FACTOR) -> DataFrame:
    """Return the gaps between runs that exceed ``factor`` times the job's mean recent interval.

    An ongoing gap has a null ``resumed_at`` and is measured up to the latest run of any job.
    """
    runs = materialize(deduplicate_runs(logs, []).select("job_name", "executed_at"))
    max_executed_at = runs.agg(F.max("executed_at")).scalar()
    idle_jobs = (
        runs.groupBy("job_name")
        .agg(F.max("executed_at").alias("latest"))
        .filter(col("latest") < max_executed_at)
        .select("job_name", max_executed_at.alias("executed_at"))
    )
    pause_ends = union_by_name(
        runs.withColumn("resumed_at", col("executed_at")), idle_jobs
    )
    prior_run_count = size("preceding")
    timestamps = (
        col("executed_at"),
        get("preceding", 0),
        get("preceding", prior_run_count - 1),
    )
    pause_end, pause_start, baseline_start = map(seconds_since_epoch, timestamps)
    return (
        with_preceding_values(pause_ends, col("executed_at"))
        .filter(prior_run_count >= MIN_BASELINE_RUNS)
        .filter(
            (pause_end - pause_start) * (prior_run_count - 1)
            > (pause_start - baseline_start) * factor
        )
        .select(
            "job_name",
            get("preceding", 0).alias("last_run_at"),
            "resumed_at",
            (pause_end - pause_start).alias("pause_seconds"),
            ((pause_start - baseline_start) / (prior_run_count - 1)).alias(
                "usual_seconds"
            ),
        )
    )


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate per-run warnings into alarms that notify only on a state change.

    Each job has separate alarms for blocked runs, slow runs and rejection rates above 5%. An alarm
    is active while at least three of the last five runs breach its threshold. Returns one row each
    time an alarm is raised or cleared.
    """
    return get_alarm_transitions(load(spark, data_dir, "run_logs"))


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when a job stopped running, which checks within a run cannot catch.

    Returns one row per gap longer than five times the mean interval between the job's last ten
    runs. At least five prior runs are required. ``resumed_at`` is null if the job has not resumed.
    """
    return find_long_pauses(load(spark, data_dir, "run_logs"))

"""Rejection metrics and audits of the persisted trusted and quarantine layers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    exists,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from rowgate.functions.grading import (
    DEFAULT_THRESHOLDS,
    QualityThresholds,
    get_quality_status,
    rejection_rate,
)
from rowgate.operators.duplicates import find_duplicate_keys
from rowgate.operators.rules import REASON_COLUMN
from rowgate.operators.stacking import combine_single_rows


def layer_counts() -> list[Column]:
    """Return aggregate expressions that count input, trusted and quarantined rows."""
    return [
        count("*").alias("input_rows"),
        (count("*") - count(REASON_COLUMN)).alias("trusted_rows"),
        count(REASON_COLUMN).alias("quarantined_rows"),
    ]


def with_quality_status(
    counts: DataFrame,
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
    failed: Column | None = None,
) -> DataFrame:
    """Add ``rejection_rate`` and ``status`` to a table of ``layer_counts``."""
    with_rate = counts.withColumn("rejection_rate", rejection_rate())
    return with_rate.withColumn(
        "status", get_quality_status(col("rejection_rate"), limits, failed)
    )


def count_by_reason(classified: DataFrame) -> DataFrame:
    """Count ``rejected_rows`` per reason. The result has at most one row per rule."""
    rejected = classified.filter(isnotnull(REASON_COLUMN))
    return rejected.groupBy(REASON_COLUMN).agg(count("*").alias("rejected_rows"))


def rank_reasons(classified: DataFrame) -> DataFrame:
    """Rank rejection reasons by descending frequency, breaking ties by name."""
    entry = struct(-col("rejected_rows"), REASON_COLUMN, "rejected_rows")
    return (
        count_by_reason(classified)
        .agg(sort_array(collect_list(entry)).alias("ranking"))
        .select(posexplode("ranking"))
        .select(
            f"col.{REASON_COLUMN}",
            "col.rejected_rows",
            (col("pos") + 1).alias("reason_rank"),
        )
        .orderBy("reason_rank")
    )


def audit_split(
    source: DataFrame,
    trusted: DataFrame,
    quarantine: DataFrame,
    *,
    before_join: DataFrame | None = None,
    required: Sequence[str] = (),
    unique: Sequence[str] = (),
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Audit the trusted and quarantine layers against their source in a single query.

    Pass the layers as read back from storage. Returns one row with the ``layer_counts``, rejection
    rate, ``rejections_by_reason``, status, and a map of ``violations`` that must all be 0:

    - ``unaccounted_rows``: source rows minus the rows in both layers;
    - ``join_added_rows``: trusted rows minus the rows in ``before_join``, if provided;
    - ``null_<column>``: the trusted layer's null count for each ``required`` column;
    - ``repeated_keys``: duplicated values of the ``unique`` columns in the trusted layer.
    """
    null_counts = [
        count_if(isnull(column)).alias(f"null_{column}") for column in required
    ]
    reasons = collect_list(
        when(isnotnull(REASON_COLUMN), struct(REASON_COLUMN, "count"))
    )
    metrics = [
        source.agg(count("*").alias("input_rows")),
        trusted.agg(count("*").alias("trusted_rows"), *null_counts),
        quarantine.groupBy(REASON_COLUMN)
        .count()
        .agg(
            zeroifnull(F.sum("count")).alias("quarantined_rows"),
            map_from_entries(sort_array(reasons)).alias("rejections_by_reason"),
        ),
    ]
    trusted_rows = col("trusted_rows")
    violations = {
        "unaccounted_rows": col("input_rows") - trusted_rows - col("quarantined_rows")
    }
    violations |= {f"null_{column}": col(f"null_{column}") for column in required}
    if before_join is not None:
        metrics.append(before_join.agg(count("*").alias("rows_before_join")))
        violations["join_added_rows"] = trusted_rows - col("rows_before_join")
    if unique:
        metrics.append(
            find_duplicate_keys(trusted, unique).agg(count("*").alias("repeated_keys"))
        )
        violations["repeated_keys"] = col("repeated_keys")

    violation_map = map_from_arrays(lit(list(violations)), array(*violations.values()))
    audit = combine_single_rows(*metrics).select(
        "input_rows",
        "trusted_rows",
        "quarantined_rows",
        "rejections_by_reason",
        violation_map.alias("violations"),
    )
    return with_quality_status(
        audit, limits, exists(map_values("violations"), lambda n: n != 0)
    )

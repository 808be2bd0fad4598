"""Table-level data quality checks.

Each check is a lazy one-row DataFrame of ``check_name``, ``violations`` and ``passed``, so any
number of checks can run as one query and all failures are reported together.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from rowgate.operators.duplicates import find_duplicate_keys
from rowgate.operators.rules import Rule


class QualityError(ValueError):
    """Raised when a data quality check fails or too many rows are rejected."""


def _check_result_columns(name: Column, violations: Column) -> list[Column]:
    return [
        name.alias("check_name"),
        violations.alias("violations"),
        (violations == 0).alias("passed"),
    ]


def check_rules(df: DataFrame, *rules: Rule) -> DataFrame:
    """Count the rows that violate each rule in one pass, using its reason as the check name."""
    counts = df.agg(
        *(count_if(rule.violated).alias(f"_{i}") for i, rule in enumerate(rules))
    )
    results = (
        struct(*_check_result_columns(lit(rule.reason), col(f"_{i}")))
        for i, rule in enumerate(rules)
    )
    return counts.select(inline(array(*results)))


def check_unique(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count duplicated key values (not duplicate rows). Nulls compare equal."""
    return find_duplicate_keys(df, keys).agg(
        *_check_result_columns(lit(name), count("*"))
    )


def check_foreign_key(
    name: str, df: DataFrame, key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Count the rows whose non-null foreign key is missing from the parent table."""
    key_counts = df.filter(isnotnull(key)).groupBy(col(key).alias("key")).count()
    parent_keys = parent_df.select(col(parent_key).alias("key")).distinct()
    orphans = key_counts.join(parent_keys, "key", "left_anti")
    return orphans.agg(*_check_result_columns(lit(name), zeroifnull(F.sum("count"))))


def check_row_count(name: str, source: DataFrame, *outputs: DataFrame) -> DataFrame:
    """Report the absolute difference between the source and combined output row counts."""
    signed = [
        source.select(lit(-1).alias("sign")),
        *(df.select(lit(1)) for df in outputs),
    ]
    difference = F.abs(zeroifnull(F.sum("sign")))
    return reduce(DataFrame.union, signed).agg(
        *_check_result_columns(lit(name), difference)
    )


def combine_checks(*checks: DataFrame) -> DataFrame:
    """Combine checks into one query."""
    return reduce(DataFrame.unionByName, checks)


def enforce_checks(checks: DataFrame) -> None:
    """Run the checks and raise a single ``QualityError`` listing any failures."""
    if failures := checks.filter(~col("passed")).collect():
        summary = ", ".join(f"{row.check_name} ({row.violations})" for row in failures)
        raise QualityError(f"Failed checks: {summary}.")


def compute_totals(**metrics: DataFrame | tuple[DataFrame, Column]) -> dict[str, int]:
    """Compute each table's row count, or the sum of a given integer column, in one query."""
    totals = []
    for name, metric in metrics.items():
        df, column = metric if isinstance(metric, tuple) else (metric, lit(1))
        totals.append(df.agg(lit(name), zeroifnull(F.sum(column))))
    return {
        name: int(total) for name, total in reduce(DataFrame.union, totals).collect()
    }


def reconcile_rows(
    source: DataFrame,
    output: DataFrame,
    columns: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Compare two tables as multisets and return the rows that were lost or duplicated.

    This catches errors that cancel out in ``check_row_count``. If the output is already
    aggregated, ``count_col`` names the column holding the number of rows each row represents.
    """
    weight = col(count_col) if count_col else lit(1)
    combined = source.select(*columns, lit(1).alias("_in"), lit(0).alias("_out")).union(
        output.select(*columns, lit(0), weight)
    )
    input_rows = col("input_rows")
    output_rows = col("output_rows")
    return (
        combined.groupBy(*columns)
        .agg(F.sum("_in").alias("input_rows"), F.sum("_out").alias("output_rows"))
        .filter(input_rows != output_rows)
        .withColumn(
            "finding", when(output_rows < input_rows, "lost").otherwise("multiplied")
        )
    )

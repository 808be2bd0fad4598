"""Data profiling: column statistics, sample rows and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    trim,
    when,
)

from rowgate.functions.grading import percent
from rowgate.functions.text import spelling_key
from rowgate.operators.joins import materialize_with_stats, spread_join
from rowgate.operators.stacking import union_by_name
from rowgate.sources.scratch import materialize


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the nulls and blank strings in every column in a single pass."""
    blank_conditions = {
        name: trim(name) == "" if dtype == "string" else lit(False)
        for name, dtype in df.dtypes
    }
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_rows"),
            count_if(is_blank).alias("blank_rows"),
        )
        for name, is_blank in blank_conditions.items()
    )
    return (
        df.agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
        .withColumn("null_rate", percent("null_rows", "row_count"))
    )


def get_first_rows(df: DataFrame, order: Sequence[str], num_rows: int) -> DataFrame:
    """Return the first rows in sort order, using a per-partition top-k instead of a full sort."""
    return df.orderBy(*order).limit(num_rows)


def get_sample_rows(df: DataFrame, sample_name: str, num_rows: int) -> DataFrame:
    """Return up to ``num_rows`` rows, labelled by ``sample_name`` and numbered by ``sample_no``."""
    return (
        df.limit(num_rows)
        .agg(collect_list(struct(*df.columns)).alias("rows"))
        .select(posexplode("rows"))
        .select(
            lit(sample_name).alias("sample_name"),
            (col("pos") + 1).alias("sample_no"),
            "col.*",
        )
    )


def profile_values(df: DataFrame) -> DataFrame:
    """Return each column's exact distinct count, and its min, max and mode as strings.

    Columns of the same data type are unpivoted and aggregated together. Each column is scanned
    once and compared in its native type.
    """
    columns_by_type: dict[str, list[str]] = {}
    for name, dtype in df.dtypes:
        columns_by_type.setdefault(dtype, []).append(name)
    mode = F.min(struct((-col("count")).alias("rank"), "value"))
    profiles = (
        df.unpivot([], columns, "column_name", "value")
        .filter(isnotnull("value"))
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            count("*").alias("distinct_values"),
            F.min("value").cast("string").alias("min_value"),
            F.max("value").cast("string").alias("max_value"),
            mode["value"].cast("string").alias("top_value"),
            (-mode["rank"]).alias("top_rows"),
        )
        for columns in columns_by_type.values()
    )
    column_names_df = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    profile_df = column_names_df.join(union_by_name(*profiles), "column_name", "left")
    return profile_df.fillna(0, ["distinct_values", "top_rows"])


def find_variant_spellings(df: DataFrame) -> DataFrame:
    """Return each column's spelling variants, paired with the value's most frequent spelling."""
    keys = ["column_name", "spelling"]
    spellings = materialize(
        df.unpivot([], df.columns, "column_name", "variant")
        .filter(isnotnull("variant"))
        .groupBy("column_name", "variant")
        .agg(count("*").alias("variant_rows"))
        .withColumn("spelling", spelling_key("variant"))
    )
    preferred_spellings = spellings.groupBy(*keys).agg(
        min_by("variant", struct(-col("variant_rows"), "variant")).alias("preferred"),
        F.max("variant_rows").alias("preferred_rows"),
    )
    return (
        spread_join(spellings, preferred_spellings, keys, "inner")
        .filter(col("variant") != col("preferred"))
        .select("column_name", "variant", "preferred", "variant_rows", "preferred_rows")
    )


def compute_monthly_drift(
    df: DataFrame, month_start: Column, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's month-over-month drift. ``month_start`` is the month's first day.

    ``drift`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    value_counts = materialize_with_stats(
        df.select(month_start.alias("month"), *columns)
        .unpivot("month", list(columns), "column_name", "value")
        .groupBy("column_name", "month", "value")
        .count()
    )
    keys = ["column_name", "month"]
    is_current_month = col("ahead") == 0
    paired_counts = (
        value_counts.withColumn("ahead", explode(lit([0, 1])))
        .groupBy("column_name", add_months("month", "ahead").alias("month"), "value")
        .agg(
            F.sum(when(is_current_month, col("count")).otherwise(0)).alias("now"),
            F.sum(when(is_current_month, 0).otherwise(col("count"))).alias("before"),
        )
    )
    monthly_totals = (
        paired_counts.groupBy(*keys)
        .agg(F.sum("now").alias("all_now"), F.sum("before").alias("all_before"))
        .filter(least("all_now", "all_before") > 0)
    )
    frequency_delta = col("now") / col("all_now") - col("before") / col("all_before")
    # The totals are small enough to broadcast: one row per column and calendar month.
    return (
        paired_counts.join(broadcast(monthly_totals), keys)
        .groupBy(*keys)
        .agg(
            least(F.sum(F.abs(frequency_delta)) / 2, lit(1.0)).alias("drift"),
            count_if(col("before") == 0).alias("new_values"),
            count_if(col("now") == 0).alias("gone_values"),
        )
    )

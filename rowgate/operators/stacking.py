"""Helpers for combining DataFrames with different schemas without a join."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import first


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames, such as the totals of different inputs, into one row."""
    unioned_df = union_by_name(*dfs)
    return unioned_df.agg(
        *(first(name, ignorenulls=True).alias(name) for name in unioned_df.columns)
    )

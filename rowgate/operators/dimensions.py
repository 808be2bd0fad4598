"""Slowly changing dimensions: latest records, version history and fact enrichment."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, max_by, struct

from rowgate.operators.joins import spread_join


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with nulls sorting lowest.

    Null keys form one group. Include every non-key column in ``order_by`` to break ties
    deterministically. Map-side aggregation keeps keys with many versions from causing skew.
    """
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    sort_key = struct(*order_by)
    row = (
        max_by(struct(*order_by, *other_cols), sort_key)
        if other_cols
        else F.max(sort_key)
    )
    latest = df.groupBy(*keys).agg(row.alias("_latest"))
    return latest.select(
        *(
            name if name in keys else col("_latest")[name].alias(name)
            for name in df.columns
        )
    )


def enrich(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    attributes: Mapping[str, str],
) -> DataFrame:
    """Left-join dimension attributes onto facts. Null or unmatched keys get null attributes.

    ``attributes`` maps dimension columns to their output names. The dimension must be unique on
    the join keys, or the join duplicates fact rows.
    """
    if collisions := sorted(set(attributes.values()) & set(facts.columns)):
        raise ValueError(f"The facts already have the columns {', '.join(collisions)}.")
    renamed = (col(column).alias(name) for column, name in attributes.items())
    return spread_join(facts, dimension.select(*keys, *renamed), keys, "left")


def deduplicate_daily_versions(
    df: DataFrame, keys: Sequence[str], date_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``attributes`` per key and date. Drop null keys and dates."""
    versions = df.select(*keys, date_col, *attributes).dropna(subset=[*keys, date_col])
    return latest_per_key(versions, [*keys, date_col], attributes)


def build_validity_ranges(
    df: DataFrame, keys: Sequence[str], date_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 ranges from ``valid_from`` to ``valid_to`` (exclusive, null if current).

    Versions with unchanged attributes do not start a new range. Versions are first deduplicated
    to one per day, so a key's window size is bounded by the date range, not the table size.
    """
    by_date = Window.partitionBy(*keys).orderBy(date_col)
    values = struct(*attributes)
    return (
        deduplicate_daily_versions(df, keys, date_col, attributes)
        .withColumn("_same", values.eqNullSafe(lag(values).over(by_date)))
        .filter(~col("_same"))
        .select(
            *keys,
            *attributes,
            col(date_col).alias("valid_from"),
            lead(date_col).over(by_date).alias("valid_to"),
        )
    )

"""Identity resolution for customers registered under multiple ids."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    isnotnull,
    row_number,
    size,
    sort_array,
)

from rowgate.functions.text import normalize_text
from rowgate.operators.components import find_connected_components
from rowgate.operators.near_names import count_near_matches
from rowgate.plans.sales import get_current_versions
from rowgate.sources.scratch import materialize
from rowgate.sources.tables import load

# An email shared by more ids than this is treated as a placeholder.
MAX_IDS_PER_EMAIL = 10


def find_shared_emails(
    versions: DataFrame, max_ids: int = MAX_IDS_PER_EMAIL
) -> DataFrame:
    """Return each ``email`` ever used by 2 to ``max_ids`` customers, with their sorted ``ids``.

    Keeping ``max_ids + 1`` ids is enough to detect a placeholder. Spark applies this rank limit
    before the shuffle, which avoids sending all of a placeholder's rows to one partition.
    """
    rank = row_number().over(Window.partitionBy("email").orderBy("customer_id"))
    return (
        versions.filter(isnotnull("customer_id") & col("email").contains("@"))
        .select(normalize_text("email").alias("email"), "customer_id")
        .distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= max_ids + 1)
        .groupBy("email")
        .agg(sort_array(collect_list("customer_id")).alias("ids"))
        .filter(size("ids").between(2, max_ids))
    )


def build_identity_groups(versions: DataFrame) -> DataFrame:
    """Group customer ids into connected components linked by shared emails."""
    edges = find_shared_emails(versions).select(get("ids", 0), explode("ids"))
    vertices = versions.select("customer_id").dropna().distinct()
    return find_connected_components(vertices, "customer_id", edges)


def count_fuzzy_name_matches(versions: DataFrame) -> DataFrame:
    """Count each customer's name matches within edit distance 1 in the same city and state."""
    customers = materialize(
        get_current_versions(versions)
        .select("customer_id", "city", "state", normalize_text("name").alias("name"))
        .dropna()
        .filter(col("name") != "")
    )
    return count_near_matches(
        customers, "customer_id", "name", within=["city", "state"]
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link customer ids that have ever shared an email, directly or transitively.

    Returns one row per id with its group's minimum id and size. Emails used by more than ten ids
    are treated as placeholders and ignored.
    """
    return build_identity_groups(load(spark, data_dir, "customer_versions"))


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers: same city and state, with names within edit distance 1.

    Returns one row per matched customer with the match count and the minimum matching id.
    """
    return count_fuzzy_name_matches(load(spark, data_dir, "customer_versions"))

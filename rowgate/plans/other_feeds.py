"""Quality checks and deduplication for tables other than sales, using the shared operators."""

from pyspark.sql import DataFrame, SparkSession

from rowgate.operators.checks import (
    combine_checks,
    check_foreign_key,
    check_rules,
    check_unique,
)
from rowgate.operators.dimensions import latest_per_key
from rowgate.operators.rules import non_negative, not_null
from rowgate.sources.tables import load


def order_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the order tables for nulls, negative totals, orphan rows and duplicate composite keys.

    Returns one row per check. A failed check does not stop the others.
    """
    orders, line_items, customers = (
        load(spark, data_dir, name) for name in ("orders", "lineitem", "customer")
    )
    return combine_checks(
        check_rules(
            orders,
            not_null("o_custkey", "customer_not_null"),
            non_negative("o_totalprice", "total_not_negative"),
        ),
        check_foreign_key(
            "customer_known", orders, "o_custkey", customers, "c_custkey"
        ),
        check_foreign_key(
            "order_known", line_items, "l_orderkey", orders, "o_orderkey"
        ),
        check_unique("line_key_unique", line_items, ["l_orderkey", "l_linenumber"]),
    )


def latest_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event record for each user, reusing the customer deduplication operator."""
    events = load(spark, data_dir, "events")
    events = events.select("user_id", "event_id", "ts", "event_type", "value", "props")
    return latest_per_key(
        events, ["user_id"], ["ts", "event_id", "event_type", "value", "props"]
    )

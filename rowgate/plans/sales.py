"""Sales validation and customer enrichment shared by all jobs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit

from rowgate.functions.periods import timestamp_ntz_literal
from rowgate.operators.dimensions import enrich, latest_per_key
from rowgate.operators.joins import prune_lookup_table
from rowgate.operators.rules import (
    REASON_COLUMN,
    Rule,
    classify,
    filter_valid_rows,
    non_negative,
    not_null,
)
from rowgate.schemas import CUSTOMER_COLUMNS
from rowgate.sources.tables import load

NULL_CUSTOMER = "customer_id_null"
NEGATIVE_TOTAL = "total_amount_negative"
MALFORMED = "malformed_row"
DUPLICATE_ID = "sale_id_repeated"

# Customers are deduplicated by latest ``updated_at``. These columns break ties, in this order.
TIE_BREAKERS = ("email", "name", "city", "state")
VERSION_ORDER = ("updated_at", *TIE_BREAKERS)

# Maps customer columns to their names on an enriched sale.
CUSTOMER_ATTRIBUTES = {
    column: f"customer_{column}" for column in ("name", "email", "city", "state")
}
CUSTOMER_KNOWN = "customer_known"

# Arrival time cutoffs that the built-in queries use to split earlier and later deliveries.
Q3_START = datetime(2025, 7, 1)
Q4_START = datetime(2025, 10, 1)

REVENUE_TYPE = "decimal(28,2)"


def standard_rules() -> list[Rule]:
    """Return rules requiring a customer ID and a non-negative total. A null total passes."""
    return [
        not_null("customer_id", NULL_CUSTOMER),
        non_negative("total_amount", NEGATIVE_TOTAL),
    ]


def classify_sales(sales: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add ``quarantine_reason`` using the given or standard rules; it is null for valid sales."""
    return classify(sales, standard_rules() if rules is None else rules)


def filter_valid_sales(sales: DataFrame) -> DataFrame:
    """Return the sales that pass the standard rules."""
    return filter_valid_rows(sales, standard_rules())


def filter_rejected_sales(sales: DataFrame) -> DataFrame:
    """Return the sales that violate a standard rule, with their ``quarantine_reason``."""
    return classify_sales(sales).filter(isnotnull(REASON_COLUMN))


def rejection_counts_by_reason() -> list[Column]:
    """Return aggregates that count classified sales for each standard rejection reason."""
    return [
        count_if(col(REASON_COLUMN) == NULL_CUSTOMER).alias("null_customer_rows"),
        count_if(col(REASON_COLUMN) == NEGATIVE_TOTAL).alias("negative_total_rows"),
    ]


def arrived_before(cutoff: datetime) -> Column:
    """Return a predicate matching rows that arrived before a UTC cutoff."""
    return col("arrived_at") < timestamp_ntz_literal(cutoff)


def get_current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest record for each customer, without mixing values across versions."""
    return latest_per_key(
        versions.select(*CUSTOMER_COLUMNS), ["customer_id"], VERSION_ORDER
    )


def enrich_sales(
    sales: DataFrame, versions: DataFrame, add_known_flag: bool = False
) -> DataFrame:
    """Add the customer's current attributes to each sale, regardless of the sale date.

    ``add_known_flag`` also adds ``customer_known``, which distinguishes an unmatched customer from
    one whose attributes are all null.
    """
    customers = get_current_versions(
        prune_lookup_table(versions, sales, ["customer_id"])
    )
    if not add_known_flag:
        return enrich(sales, customers, ["customer_id"], CUSTOMER_ATTRIBUTES)
    flagged_customers = customers.withColumn(CUSTOMER_KNOWN, lit(True))
    attributes = {**CUSTOMER_ATTRIBUTES, CUSTOMER_KNOWN: CUSTOMER_KNOWN}
    return enrich(sales, flagged_customers, ["customer_id"], attributes).fillna(
        {CUSTOMER_KNOWN: False}
    )


def trusted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales enriched with current customer attributes, without storing them."""
    sales = filter_valid_sales(load(spark, data_dir, "raw_sales"))
    return enrich_sales(sales, load(spark, data_dir, "customer_versions"))


def quarantined_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected sales, each with the reason for its first rule violation."""
    return filter_rejected_sales(load(spark, data_dir, "raw_sales"))

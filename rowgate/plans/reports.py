"""Revenue reports over trusted sales. Sales are included regardless of status."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc_nulls_last,
    grouping_id,
    signum,
    when,
)

from rowgate.functions.numbers import from_minor_units
from rowgate.plans.sales import REVENUE_TYPE, get_current_versions, filter_valid_sales
from rowgate.schemas import MONEY_TYPE
from rowgate.sources.tables import load

CUBE_DIMENSIONS = ("category", "customer_state", "payment_method")


def sale_aggregates() -> list[Column]:
    """Return additive sales aggregates, which are safe to roll up."""
    return [
        count("*").alias("sale_count"),
        F.sum("quantity").alias("items_sold"),
        F.sum("total_amount").alias("revenue"),
    ]


def aggregate_revenue(sales: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate sales, items, revenue and average ticket per group, highest revenue first."""
    revenue = F.sum("total_amount").cast(REVENUE_TYPE)
    amount_count = count("total_amount")
    # Round half up to whole cents in one step. ``avg`` would round to six decimal places first.
    rounding_offset = amount_count * signum(revenue).cast("int")
    avg_cents = when(
        amount_count > 0,
        call_function("div", revenue * 200 + rounding_offset, amount_count * 2),
    )
    return (
        sales.groupBy(*dimensions)
        .agg(
            *sale_aggregates(),
            from_minor_units(avg_cents, MONEY_TYPE).alias("average_ticket")
        )
        .orderBy(desc_nulls_last("revenue"))
    )


def aggregate_sales_by_state(
    sales: DataFrame, versions: DataFrame, dimensions: Sequence[str] = ()
) -> DataFrame:
    """Aggregate sales by the customer's current state and any additional sale dimensions.

    Sales are pre-aggregated per customer to avoid join skew: even a customer with most of the
    sales contributes only a few rows to the join.
    """
    state = col("state").alias("customer_state")
    customer_states = get_current_versions(versions).select("customer_id", state)
    return (
        sales.groupBy("customer_id", *dimensions)
        .agg(*sale_aggregates())
        .join(customer_states, "customer_id", "left")
        .groupBy("customer_state", *dimensions)
        .agg(*_rollup_aggregates())
    )


def _rollup_aggregates() -> list[Column]:
    return [
        F.sum("sale_count").alias("sale_count"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
    ]


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid sales by category, highest revenue first.

    Each row has the sale count, items sold, revenue and average ticket, which ignores null
    totals. Categories are not normalized, and null forms its own group.
    """
    return aggregate_revenue(
        filter_valid_sales(load(spark, data_dir, "raw_sales")), "category"
    )


def revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and revenue of valid sales by payment method, highest revenue first."""
    report = aggregate_revenue(
        filter_valid_sales(load(spark, data_dir, "raw_sales")), "payment_method"
    )
    return report.select("payment_method", "sale_count", "revenue")


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid sales by the customer's current state, highest revenue first.

    Unknown customers and customers with no state are both grouped under null.
    """
    sales = filter_valid_sales(load(spark, data_dir, "raw_sales"))
    totals = aggregate_sales_by_state(sales, load(spark, data_dir, "customer_versions"))
    return totals.orderBy(desc_nulls_last("revenue"))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subtotals for every combination of category, state and payment method.

    ``rolled_up`` is the grouping ID: a bitmask in which 4, 2 and 1 mark these dimensions as rolled
    up. The cube runs on pre-aggregated totals to avoid expanding each sale into eight rows.
    """
    sales = filter_valid_sales(load(spark, data_dir, "raw_sales"))
    versions = load(spark, data_dir, "customer_versions")
    return (
        aggregate_sales_by_state(sales, versions, ["category", "payment_method"])
        .cube(*CUBE_DIMENSIONS)
        .agg(grouping_id().cast("int").alias("rolled_up"), *_rollup_aggregates())
        .select("rolled_up", *CUBE_DIMENSIONS, "sale_count", "revenue")
    )

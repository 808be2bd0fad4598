"""Sales column profiling and detection of anomalies that the standard rules do not catch."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowgate.functions.periods import month_label, month_start
from rowgate.operators.clipping import compute_sigma_clip_limits
from rowgate.operators.joins import spread_join
from rowgate.operators.ordered import exact_quantiles
from rowgate.operators.profiling import (
    compute_monthly_drift,
    profile_values,
    find_variant_spellings,
)
from rowgate.plans.sales import filter_valid_sales
from rowgate.schemas import SALE_COLUMNS
from rowgate.sources.scratch import materialize
from rowgate.sources.tables import load

LABEL_COLUMNS = ("category", "payment_method", "status")


def find_iqr_outliers(
    sales: DataFrame, iqr_multiplier: int = 3, min_rows: int = 10
) -> DataFrame:
    """Return sales priced more than ``iqr_multiplier`` IQRs outside their product's quartiles.

    Adds ``q1`` and ``q3``. Products with fewer than ``min_rows`` prices are skipped.
    """
    priced_sales = sales.dropna(subset=["product", "unit_price"])
    histogram = priced_sales.groupBy("product", "unit_price").count()
    probabilities = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    quartiles = materialize(
        exact_quantiles(histogram, ["product"], "unit_price", "count", probabilities)
        .filter(col("value_count") >= min_rows)
        .drop("value_count")
    )
    q1, q3 = col("q1"), col("q3")
    margin = (q3 - q1) * iqr_multiplier
    return spread_join(priced_sales, quartiles, ["product"], "inner").filter(
        ~col("unit_price").between(q1 - margin, q3 + margin)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sales column as a starting point for writing validation rules.

    Returns one row per column with its exact distinct count, plus its minimum, maximum and most
    frequent value as strings. Nulls are excluded.
    """
    return profile_values(load(spark, data_dir, "raw_sales").select(*SALE_COLUMNS))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split one product or label across several report rows.

    Strings are grouped if they differ only in case, spacing or Unicode normalization. Returns one
    row per less frequent ``variant``, with the most frequent spelling as ``preferred``.
    """
    return find_variant_spellings(
        load(spark, data_dir, "raw_sales").select("product", *LABEL_COLUMNS)
    )


def monthly_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift in category, payment method and status.

    Returns one row per column and arrival month. ``drift`` ranges from 0 (same distribution as the
    previous month) to 1 (no shared values). Added and removed values are also counted.
    """
    sales = load(spark, data_dir, "raw_sales")
    drift = compute_monthly_drift(sales, month_start("arrived_at"), LABEL_COLUMNS)
    labelled = drift.withColumn("month", month_label("month"))
    return labelled.withColumnRenamed("month", "arrival_month")


def total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales whose total differs from quantity times unit price.

    No standard rule checks this. ``difference`` is the reported total minus the computed total.
    """
    difference = col("total_amount") - col("quantity") * col("unit_price")
    return (
        filter_valid_sales(load(spark, data_dir, "raw_sales"))
        .filter(difference != 0)
        .select("sale_id", "source_file", "quantity", "unit_price", "total_amount")
        .withColumn("difference", difference)
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales whose unit price is an outlier for their product.

    An outlier is more than three interquartile ranges below ``q1`` or above ``q3``, using exact
    quartiles. Products with fewer than ten prices are skipped.
    """
    sales = filter_valid_sales(load(spark, data_dir, "raw_sales"))
    return find_iqr_outliers(
        sales.select("sale_id", "source_file", "product", "unit_price")
    )


def clipped_price_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's typical price range by iterative sigma clipping.

    Prices over three standard deviations from the mean are dropped until convergence, so an extreme
    outlier cannot mask a smaller one. Returns one row per product summarizing the remaining prices.
    """
    sales = filter_valid_sales(load(spark, data_dir, "raw_sales"))
    return compute_sigma_clip_limits(sales, "product", "unit_price").withColumnsRenamed(
        {
            "passes": "rounds",
            "low": "low_price",
            "high": "high_price",
            "mean": "mean_price",
        }
    )

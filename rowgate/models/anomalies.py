"""Anomaly scoring for sales, to catch errors that validation rules miss.

Each signal is a surprise value in nats: the log of how much rarer the sale is than a typical sale
for its product or customer. Their sum is a histogram-based outlier score (Goldstein and Dengel,
2012), and the largest signal explains the score. Products with few other sales are scored mostly
against the global distribution, and product rarity is a signal of its own.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from rowgate.functions.numbers import log_bucket
from rowgate.operators.joins import materialize_with_stats, spread_join
from rowgate.plans.sales import filter_valid_sales
from rowgate.sources.scratch import materialize
from rowgate.sources.tables import load

PRODUCT_SIGNALS = ("price", "quantity", "payment", "arithmetic")
SIGNALS = (*PRODUCT_SIGNALS, "product", "customer")

# Pseudo-count and prior used to smooth the variance of each customer's log totals.
_PRIOR_SALES = 4
_PRIOR_VARIANCE = 1.5
# Pseudo-count that smooths each product's histogram towards the global distribution.
_PRIOR_PRODUCT_SALES = 20


def _grid_cell() -> Column:
    """Build a sale's grid cell key from its product hash and its bucket for each signal."""
    expected_total = col("quantity") * col("unit_price")
    buckets = (
        log_bucket("unit_price", 2),
        log_bucket("quantity", 1),
        col("payment_method"),
        col("total_amount") == expected_total,
    )
    return struct(
        xxhash64("product").alias("product"),
        array(*(bucket.cast("string") for bucket in buckets)).alias("bands"),
    )


def _score_product_signals(sales: DataFrame) -> DataFrame:
    """Score each cell per signal against the most frequent bucket in its product's other sales."""
    cell_counts = materialize(sales.groupBy(_grid_cell().alias("cell")).count())
    buckets = cell_counts.select(
        "cell",
        "cell.product",
        "count",
        posexplode("cell.bands").alias("signal", "band"),
    )
    bucket_keys = ["product", "signal", "band"]
    signal_keys = ["product", "signal"]
    global_counts = materialize(
        buckets.groupBy("signal", "band").agg(F.sum("count").alias("all_rows"))
    )
    mode_counts = dict(global_counts.groupBy("signal").max("all_rows").collect())
    product_counts = cell_counts.groupBy("cell.product").agg(
        F.sum("count").alias("rows")
    )
    sum_exprs = F.sum("rows"), F.sum(col("rows") * log("rows"))
    total_rows, log_count_sum = product_counts.agg(*sum_exprs).fillna(1).first()

    prior = _PRIOR_PRODUCT_SALES / total_rows
    bucket_counts = buckets.groupBy(*bucket_keys).agg(F.sum("count").alias("rows"))
    weights = materialize(
        spread_join(
            bucket_counts, global_counts, ["signal", "band"], "inner", null_safe=True
        ).withColumn("weight", col("rows") - 1 + col("all_rows") * prior)
    )
    prior_weights = lit(
        [mode_counts.get(signal, 0) * prior for signal in range(len(PRODUCT_SIGNALS))]
    )
    mode_weights = weights.groupBy(*signal_keys).agg(
        F.max(greatest("weight", prior_weights[col("signal")])).alias("usual"),
        F.sum("rows").alias("product_rows"),
    )
    bucket_stats = spread_join(weights, mode_weights, signal_keys, "inner")
    surprise = log(col("usual") / col("weight"))
    return (
        spread_join(
            buckets,
            materialize_with_stats(bucket_stats),
            bucket_keys,
            "inner",
            null_safe=True,
        )
        .groupBy("cell")
        .agg(
            *(
                F.max(when(col("signal") == index, surprise)).alias(
                    f"{signal}_surprise"
                )
                for index, signal in enumerate(PRODUCT_SIGNALS)
            ),
            greatest(
                log_count_sum / total_rows - log(F.max("product_rows")), lit(0.0)
            ).alias("product_surprise"),
        )
    )


def _score_customer_signal(log_total: Column) -> Column:
    """Score a sale's log total against the customer's leave-one-out mean and variance."""
    n_others = col("history.sales") - 1
    mean = try_divide(col("history.total") - log_total, n_others)
    sum_squares = col("history.squares") - log_total * log_total
    squared_deviations = greatest(sum_squares - n_others * mean * mean, lit(0.0))
    variance = (squared_deviations + _PRIOR_SALES * _PRIOR_VARIANCE) / (
        n_others + _PRIOR_SALES
    )
    return zeroifnull(
        (log_total - mean) ** 2 / (2 * variance * (1 + try_divide(lit(1), n_others)))
    )


def score_sales(sales: DataFrame) -> DataFrame:
    """Add each ``<signal>_surprise``, their sum ``anomaly_score``, and the ``main_signal``."""
    log_total = log1p(F.abs("total_amount"))
    history = struct(
        count(log_total).alias("sales"),
        F.sum(log_total).alias("total"),
        F.sum(log_total * log_total).alias("squares"),
    )
    customer_stats = sales.groupBy("customer_id").agg(history.alias("history"))
    cell_scores = materialize_with_stats(_score_product_signals(sales))
    scored = spread_join(
        sales.withColumn("cell", _grid_cell()), cell_scores, ["cell"], "left"
    )
    with_history = spread_join(
        scored, customer_stats, ["customer_id"], "left", skewed_like=sales
    )

    surprises = {signal: col(f"{signal}_surprise") for signal in SIGNALS}
    max_surprise = greatest(*surprises.values())
    main_signal = coalesce(
        *(when(value == max_surprise, name) for name, value in surprises.items())
    )
    return with_history.withColumn(
        "customer_surprise", _score_customer_signal(log_total)
    ).select(
        *sales.columns,
        *surprises.values(),
        sum(surprises.values(), lit(0.0)).alias("anomaly_score"),
        main_signal.alias("main_signal"),
    )


def sale_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid sale against the other sales for its product and for its customer.

    A higher ``anomaly_score`` is more unusual. ``main_signal`` names the largest contributor:
    ``price``, ``quantity``, ``payment``, ``arithmetic`` (total versus quantity times price),
    ``product`` (product rarity), or ``customer`` (unusual spend for that customer).
    """
    sales = filter_valid_sales(load(spark, data_dir, "raw_sales"))
    return score_sales(sales.drop("category", "status", "arrived_at"))

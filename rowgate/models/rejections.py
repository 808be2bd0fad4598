"""Models that help identify the upstream causes of rejected sales."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, isnotnull, isnull, lit

from rowgate.functions.numbers import log_bucket
from rowgate.operators.rules import REASON_COLUMN
from rowgate.plans.sales import Q4_START, arrived_before, classify_sales
from rowgate.sources.scratch import materialize
from rowgate.sources.tables import load

DEFECT_CLUSTERS = 5

_FEATURE_COLUMNS = [
    "category",
    "payment_method",
    "status",
    "quantity_band",
    "price_band",
]
_NUM_HASHED_FEATURES = 2**12
_REG_PARAM = 0.01


def _add_band_features(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        {
            "quantity_band": log_bucket("quantity", 1),
            "price_band": log_bucket("unit_price", 1),
        }
    )


def score_rejection_risk(train_df: DataFrame, sales: DataFrame) -> DataFrame:
    """Train on the ``rejected`` label in ``train_df`` and add the predicted ``risk`` to ``sales``.

    The model is a logistic regression on category, payment method, status, and bucketed quantity
    and price. Identical rows are pre-aggregated and weighted by count, so the training data is
    scanned once regardless of the number of iterations.
    """
    label = col("rejected").cast("double").alias("label")
    counts = materialize(
        _add_band_features(train_df).groupBy(*_FEATURE_COLUMNS, label).count()
    )
    base_rate = counts.agg(F.sum(col("label") * col("count")) / F.sum("count")).first()[
        0
    ]
    if base_rate in (None, 0.0, 1.0):
        return sales.withColumn("risk", lit(base_rate or 0.0))

    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=_FEATURE_COLUMNS,
        categoricalCols=_FEATURE_COLUMNS,
        outputCol="features",
    )
    regression = LogisticRegression(weightCol="count", regParam=_REG_PARAM, tol=1e-5)
    model = regression.fit(hasher.transform(counts))
    scored = model.transform(hasher.transform(_add_band_features(sales)))
    risk = F.round(vector_to_array("probability")[1], 6)
    return scored.select(*sales.columns, risk.alias("risk"))


def cluster_files(
    sales: DataFrame, num_clusters: int = DEFECT_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Compute four defect rates per source file and cluster the files with k-means."""
    defects = {
        "null_customer_share": isnull("customer_id"),
        "negative_total_share": col("total_amount") < 0,
        "null_total_share": isnull("total_amount"),
        "null_category_share": isnull("category"),
    }
    rates = (
        (count_if(defect) / count("*")).alias(name) for name, defect in defects.items()
    )
    file_stats = materialize(sales.groupBy("source_file").agg(*rates))
    if file_stats.isEmpty():
        return file_stats.withColumn("cluster_no", lit(0))
    features_df = file_stats.withColumn("features", array_to_vector(array(*defects)))
    # The default solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=100, solver="row", predictionCol="cluster_no"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def rejection_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict rejection risk for sales from October onwards, training on earlier sales.

    Returns one row per sale, with its ``risk`` from 0 to 1 and the actual ``rejected`` label.
    """
    sales = classify_sales(load(spark, data_dir, "raw_sales"))
    sales = sales.withColumn("rejected", isnotnull(REASON_COLUMN))
    is_training = arrived_before(Q4_START)
    scored = score_rejection_risk(sales.filter(is_training), sales.filter(~is_training))
    return scored.select("sale_id", "source_file", "rejected", "risk")


def file_defect_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group source files into five clusters by defect rates, to surface shared root causes.

    Returns one row per file, with its four defect rates and its ``cluster_no``.
    """
    return cluster_files(load(spark, data_dir, "raw_sales"))

"""Predicts a sale's category from its product text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)

from rowgate.functions.text import words
from rowgate.operators.joins import spread_join
from rowgate.plans.sales import Q4_START, arrived_before
from rowgate.sources.scratch import materialize
from rowgate.sources.tables import load

# Pseudo-count added to each word's product count, to down-weight words seen only once or twice.
_SMOOTHING = 1.0
# Exponent that boosts words strongly tied to one category relative to ambiguous words.
_SHARPNESS = 4


def _best_category(score_col: str) -> Column:
    return min_by("category", struct(-col(score_col), "category"))


def predict_categories(sales: DataFrame, is_training: Column) -> DataFrame:
    """Return the ``predicted_category`` and ``unlabelled_rows`` count for each product.

    Products labelled in the training rows keep their most frequent label, and are used to learn a
    category and reliability weight for each word. Other products get the category with the highest
    total word weight, falling back to the most frequent category overall.
    """
    products = materialize(
        sales.filter(isnotnull("product"))
        .groupBy("product", when(is_training, col("category")).alias("label"))
        .agg(
            count("*").alias("rows"),
            count_if(isnull("category")).alias("unlabelled_rows"),
        )
        .withColumnRenamed("label", "category")
        .withColumn("rows", when(isnotnull("category"), col("rows")).otherwise(0))
        .groupBy("product")
        .agg(
            F.sum("unlabelled_rows").alias("unlabelled_rows"),
            _best_category("rows").alias("category"),
        )
    )
    labelled = products.filter(isnotnull("category"))
    unlabelled = products.filter(isnull("category"))
    word = explode(words("product")).alias("word")

    reliability = F.max("count") / (F.sum("count") + _SMOOTHING)
    # Integer weights keep the sum deterministic regardless of aggregation order.
    weight = (F.pow(reliability, _SHARPNESS) * 1e9).cast("long")
    vocabulary = (
        labelled.select(word, "category")
        .groupBy("word", "category")
        .count()
        .groupBy("word")
        .agg(_best_category("count").alias("category"), weight.alias("weight"))
    )
    predictions = (
        spread_join(unlabelled.select("product", word), vocabulary, ["word"], "inner")
        .groupBy("product", "category")
        .agg(F.sum("weight").alias("score"))
        .groupBy("product")
        .agg(_best_category("score").alias("guess"))
    )
    fallback_category = (
        labelled.groupBy("category").count().agg(_best_category("count")).scalar()
    )
    return products.join(predictions, "product", "left").select(
        "product",
        "unlabelled_rows",
        coalesce("category", "guess", fallback_category).alias("predicted_category"),
    )


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its text, to impute missing categories in sales.

    Trains only on sales that arrived before October. Returns one row per product, with a count of
    its rows that have no category.
    """
    return predict_categories(
        load(spark, data_dir, "raw_sales"), arrived_before(Q4_START)
    )

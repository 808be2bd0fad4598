"""Deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    least,
    lit,
    log,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from rowgate.functions.hashing import row_hash, hash_to_uniform


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rows per stratum, adding ``sample_no`` and ``stratum_rows``.

    Sampling is uniform and, for a given seed, depends only on row values. Each row gets an
    exponentially distributed sort key and the smallest keys are selected. Duplicate rows are
    aggregated to a count and their keys generated as order statistics: with ``n`` copies
    remaining, the next key is the previous key plus an exponential draw scaled by ``1 / n``.
    """
    stratum = struct(*strata).alias("_stratum")
    copy_count = col("_copies")

    def add_exponential_draw(acc: Column, copy_index: Column) -> Column:
        return acc - log(hash_to_uniform(xxhash64("_hash", copy_index))) / (
            copy_count - copy_index + 1
        )

    sort_key = aggregate(sequence(lit(1), "_copy"), lit(0.0), add_exponential_draw)
    stratum_window = Window.partitionBy(*strata).orderBy(
        "_waited", *df.drop(*strata).columns
    )
    sampled_df = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_hash", row_hash(df.columns, seed))
        .withColumn(
            "_copy", explode(sequence(lit(1), least(copy_count, lit(sample_size))))
        )
        .withColumn("_waited", sort_key)
        .withColumn("sample_no", row_number().over(stratum_window))
        .filter(col("sample_no") <= sample_size)
        .select(stratum, "sample_no", *df.columns)
    )
    stratum_counts = df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    return sampled_df.join(
        stratum_counts.select(stratum, "stratum_rows"), "_stratum"
    ).select(*strata, "sample_no", "stratum_rows", *df.drop(*strata).columns)

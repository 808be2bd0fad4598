"""Reads and parses JSON run logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
)
from pyspark.sql.types import StructType

from rowgate.functions.json_fields import (
    parse_with_sentinel,
    get_strict_field,
    extract_document,
)
from rowgate.schemas import RUN_LOG_SCHEMA

COUNT_FIELDS = ("input_rows", "trusted_rows", "quarantined_rows")
OPTIONAL_FIELDS = (
    "rejection_rate",
    "rejections_by_reason",
    "status",
    "duration_seconds",
)


def read_log_files(spark: SparkSession, folder: str, job_name: str) -> DataFrame:
    """Read one job's log folder as a table of ``log_key``, ``job_name`` and ``body``."""
    return spark.read.text(folder, wholetext=True, pathGlobFilter="*.json").select(
        col("_metadata.file_path").alias("log_key"),
        lit(job_name).alias("job_name"),
        col("value").alias("body"),
    )


def parse_logs(
    logs_df: DataFrame, fields: Sequence[str] = OPTIONAL_FIELDS
) -> DataFrame:
    """Add ``executed_at``, the three row counts, the requested ``fields`` and a ``readable`` flag.

    A log is readable if its body is one JSON object with an ISO timestamp and three non-negative
    counts. A missing or wrongly typed value is null; nothing is recomputed.
    """
    schema = StructType(
        [RUN_LOG_SCHEMA[name] for name in ("executed_at", *COUNT_FIELDS, *fields)]
    )
    body, document = col("body"), col("_document")
    values = (get_strict_field(document, field).alias(field.name) for field in schema)
    is_readable = isnotnull("executed_at")
    for count_field in COUNT_FIELDS:
        is_readable &= coalesce(col(count_field) >= 0, lit(False))
    # The generator blocks predicate pushdown, so each body is parsed only once.
    return (
        logs_df.withColumn("_sealed", parse_with_sentinel(body, schema))
        .withColumn("_document", extract_document(col("_sealed"), body))
        .select(*logs_df.columns, inline(array(struct(*values))))
        .withColumn("readable", is_readable)
    )


def deduplicate_runs(
    logs_df: DataFrame, fields: Sequence[str] = OPTIONAL_FIELDS
) -> DataFrame:
    """Return one row per job and timestamp, from the readable log with the smallest ``log_key``."""
    return (
        parse_logs(logs_df, fields)
        .filter("readable")
        .groupBy("job_name", "executed_at")
        .agg(min_by(struct(*COUNT_FIELDS, *fields), "log_key").alias("run"))
        .select("job_name", "executed_at", "run.*")
    )

"""Reads the input tables of a data folder, which holds one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from rowgate.schemas import TABLE_SCHEMAS

BATCH_BYTES = 64 * 2**30


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, with its declared schema if it has one."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def load_stream(
    spark: SparkSession, data_dir: str, name: str, **options: str | int
) -> DataFrame:
    """Read a table as a stream. ``options`` such as ``maxBytesPerTrigger`` set the batch size."""
    # The file stream source rejects a single-file path, but a glob can match a file or a folder.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return stream_reader(spark, **options).schema(TABLE_SCHEMAS[name]).parquet(pattern)


def stream_reader(spark: SparkSession, **options: str | int) -> DataStreamReader:
    """Return a reader for files of any age, in 64 GiB batches unless overridden by ``options``."""
    rate_limit = (
        {} if "maxFilesPerTrigger" in options else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    # By default Spark would skip a file that is copied in with a modification time over a week old.
    return spark.readStream.options(**{"maxFileAge": "36500d", **rate_limit, **options})

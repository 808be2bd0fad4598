"""Jobs that ingest and profile CSV feeds."""

import re
from dataclasses import dataclass, replace
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    lit,
    map_keys,
    nullif,
)
from pyspark.sql.types import StructType

from rowgate.functions.grading import (
    BLOCKING_STATUSES,
    DEFAULT_THRESHOLDS,
    PASSING_STATUSES,
    QualityThresholds,
)
from rowgate.operators.rules import REASON_COLUMN, Rule
from rowgate.plans.layers import (
    DELIVERY_KEY,
    MONTH,
    Layers,
    Run,
    finalize_load,
    finalize_run,
    split_sales,
)
from rowgate.plans.refresh import start_refresh
from rowgate.plans.sales import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_KNOWN,
    MALFORMED,
    standard_rules,
)
from rowgate.schemas import (
    CUSTOMER_SCHEMA,
    SALE_SCHEMA,
    SALE_COLUMNS,
    SALE_WITH_CHANNEL_SCHEMA,
    TABLE_SCHEMAS,
)
from rowgate.session import run_concurrently
from rowgate.sources.catalog import WRITE_ID
from rowgate.sources.csv import (
    RAW_LINE,
    CsvFiles,
    get_file_headers,
    detect_header_drift,
    parse_files,
    read_inferred,
    read_text,
)
from rowgate.sources.csv_headers import HeaderMode
from rowgate.sources.lake import Lake
from rowgate.sources.scratch import materialize
from rowgate.sources.tables import load

RECORDS = "records"
MALFORMED_LINES = "malformed_lines"

# Column names that jobs write to the layers. Extra CSV columns must not collide with these.
_RESERVED_COLUMNS = {
    *TABLE_SCHEMAS["sale_corrections"].names,
    *CUSTOMER_ATTRIBUTES.values(),
    *DELIVERY_KEY,
    *(CUSTOMER_KNOWN, MONTH, RAW_LINE, REASON_COLUMN, WRITE_ID, "load_no", "origin"),
}
_EXTRA_PREFIX = "extra_"


@dataclass(frozen=True)
class Feed:
    """Materialized CSV records and each file's ``source_file``, including files with no records."""

    records: DataFrame
    files: DataFrame


def csv_rules() -> list[Rule]:
    """Return the malformed-record rule followed by the standard validation rules."""
    return [Rule(MALFORMED, isnotnull(RAW_LINE)), *standard_rules()]


def split_records(
    records: DataFrame, customers: DataFrame, mark_known: bool = False
) -> Layers:
    """Split parsed sales into layers and enrich trusted. Only quarantine keeps ``raw_line``."""
    layers = split_sales(records, customers, csv_rules(), mark_known)
    return replace(layers, trusted=layers.trusted.drop(RAW_LINE))


def get_extra_column_name(header_name: str) -> str:
    """Map a header name that is not in the schema to a collision-free column name.

    Plain lowercase identifiers are unchanged. Reserved names and names with other characters are
    prefixed and percent-encoded.
    """
    is_reserved = header_name in _RESERVED_COLUMNS or header_name.startswith(
        _EXTRA_PREFIX
    )
    if re.fullmatch("[a-z][a-z0-9_]*", header_name) and not is_reserved:
        return header_name
    return _EXTRA_PREFIX + quote(header_name, safe="").replace(".", "%2E")


def format_extras(layer: DataFrame) -> Column:
    """Format extra columns as semicolon-separated ``name=value`` pairs, sorted by header name.

    The result is null for rows with no extra values.
    """
    extra_cols = {
        unquote(c.removeprefix(_EXTRA_PREFIX)): c
        for c in layer.columns
        if c not in _RESERVED_COLUMNS
    }
    pairs = (concat(lit(f"{name}="), extra_cols[name]) for name in sorted(extra_cols))
    return nullif(concat_ws(";", *pairs), lit(""))


def store_feed(lines: DataFrame, schema: StructType, columns: HeaderMode) -> Feed:
    """Parse and materialize ``read_text`` lines, expanding extra sales fields into columns."""
    if columns == HeaderMode.WITH_EXTRAS and schema == CUSTOMER_SCHEMA:
        columns = HeaderMode.BY_NAME
    parsed = materialize(parse_files(lines, schema, columns))
    headers = parsed.filter("is_header")
    records = parsed.filter(~col("is_header"))
    extra_cols = []
    if columns == HeaderMode.WITH_EXTRAS:
        extra_names = sorted(
            headers.select(explode(map_keys("extras"))).distinct().collect()
        )
        extra_cols = [
            col("extras")[lit(name)].alias(get_extra_column_name(name))
            for (name,) in extra_names
        ]
    records = records.select("source_file", *schema.names, *extra_cols, RAW_LINE)
    return Feed(records, headers.select("source_file"))


def drop_malformed(records: DataFrame) -> DataFrame:
    """Drop records that could not be parsed."""
    return records.filter(isnull(RAW_LINE))


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: HeaderMode = HeaderMode.STANDARD,
) -> DataFrame:
    """Parse the CSV files under ``path`` once and return the materialized records."""
    if columns == HeaderMode.INFERRED:
        inferred = read_inferred(spark, path)
        return materialize(inferred.withColumn(RAW_LINE, lit(None).cast("string")))
    return store_feed(read_text(spark.read, path), schema, columns).records


def read_feeds(
    spark: SparkSession,
    sales_path: str,
    customers_path: str,
    columns: HeaderMode = HeaderMode.STANDARD,
) -> list[DataFrame]:
    """Return all sales records (including malformed ones) and the well-formed customer records."""
    return run_concurrently(
        spark,
        lambda: read_feed(spark, sales_path, SALE_SCHEMA, columns),
        lambda: drop_malformed(
            read_feed(spark, customers_path, CUSTOMER_SCHEMA, columns)
        ),
    )


def refresh_from_csv(
    spark: SparkSession,
    sales_path: str,
    customers_path: str,
    trusted_path: str,
    quarantine_path: str,
    logs_path: str,
    *,
    columns: HeaderMode = HeaderMode.STANDARD,
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
    keep_last_good: bool = False,
    started: float | None = None,
) -> Run:
    """Rebuild both layers from sales and customer CSV files, then validate, grade and log the run.

    The new layers are published regardless of run status unless ``keep_last_good`` is set.
    No files are deleted: each layer is written to a new directory under its path, listed in the
    result's ``folders`` for use by any Parquet reader. Call ``raise_if_blocked`` on the result to
    raise on a failed or critical run, as the CLI does. ``started`` is passed to ``Lake``.
    """
    output_paths = {
        "logs": logs_path,
        "trusted": trusted_path,
        "quarantine": quarantine_path,
    }
    lake = Lake(spark, logs_path, started, **output_paths)
    draft = start_refresh(lake)
    sales, customers = read_feeds(spark, sales_path, customers_path, columns)
    written_layers = split_records(sales, customers).append_to(draft)
    publish_on = (
        PASSING_STATUSES if keep_last_good else (*PASSING_STATUSES, *BLOCKING_STATUSES)
    )
    return finalize_run(draft, written_layers, publish_on=publish_on, limits=limits)


def load_with_extras(lake: Lake, sales_path: str, customers_path: str) -> Run:
    """Append sales files to both layers, parsing each by its own header and keeping all columns.

    New columns are added through schema evolution and are null in existing rows. Malformed lines
    are quarantined with their raw text. No rejection rate threshold is enforced.
    """
    draft = lake.draft()
    sales, customers = read_feeds(
        lake.spark, sales_path, customers_path, HeaderMode.WITH_EXTRAS
    )
    return finalize_load(draft, split_records(sales, customers).append_to(draft))


def load_by_header(
    lake: Lake, path: str, schema: StructType = SALE_WITH_CHANNEL_SCHEMA
) -> DataFrame:
    """Load files with differing headers into one typed table, and malformed lines into another.

    Returns all written records. Malformed records contain only the source file and raw line.
    """
    draft = lake.draft()
    records = read_feed(lake.spark, path, schema, HeaderMode.BY_NAME)
    draft.clear(RECORDS, MALFORMED_LINES)
    written_tables = draft.append(
        {
            RECORDS: records.filter(isnull(RAW_LINE)).drop(RAW_LINE),
            MALFORMED_LINES: records.filter(isnotnull(RAW_LINE)).select(
                "source_file", RAW_LINE
            ),
        }
    )
    draft.commit({"loaded_from": path})
    return written_tables[RECORDS].unionByName(
        written_tables[MALFORMED_LINES], allowMissingColumns=True
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each CSV file independently.

    Returns one row per feed, file and column with the narrowest type that fits all its values. A
    type mismatch between files indicates an unexpected value. Lines that cannot be split into the
    expected fields are skipped.
    """
    sales, customers = (
        CsvFiles.from_lines(load(spark, data_dir, f"{feed}_csv"))
        .inferred_types()
        .select(lit(feed).alias("feed"), "*")
        for feed in ("sales", "customers")
    )
    return sales.unionByName(customers)


def malformed_line_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ``malformed_row`` rejections by cause so they can be fixed upstream.

    Returns one row per feed, file and ``cause`` (and per column for invalid values), with the
    record count and the first affected line number.
    """
    sales, customers = (
        CsvFiles.from_lines(load(spark, data_dir, f"{feed}_csv"))
        .faults(schema)
        .select(lit(feed).alias("feed"), "*")
        for feed, schema in (("sales", SALE_SCHEMA), ("customers", CUSTOMER_SCHEMA))
    )
    return sales.unionByName(customers)


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales files whose header differs from the standard header.

    Returns one row per affected file with its missing and extra columns, whether the columns are
    reordered or formatted differently, and its record count.
    """
    return detect_header_drift(
        get_file_headers(load(spark, data_dir, "sales_csv")), SALE_COLUMNS
    )

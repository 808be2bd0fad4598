"""Read CSV files that have per-file headers and may contain malformed lines.

A file's first line is its header, and every other non-empty line is one record. No record is
dropped or repaired: malformed records have null values and their original text in ``raw_line``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    posexplode,
    size,
    struct,
    transform_values,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructType

from rowgate.functions.csv_fields import (
    INFERRED_TYPES,
    clean_header_names,
    unquote_field,
    split_header,
    infer_type_index,
    split_fields,
    try_cast_strict,
)
from rowgate.operators.joins import materialize_with_stats, spread_join
from rowgate.sources.csv_headers import HeaderMode, file_layout

RAW_LINE = "raw_line"

# Zero-based position of each schema column within a record's fields.
FieldPositions = Sequence[Column | int]


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed files that share a header, using Spark's schema inference."""
    reader = spark.read.options(
        recursiveFileLookup=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, header=True, inferSchema=True, escape='"')


def read_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the lines of all files under ``path`` for ``parse_files``. Large files are split."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        "value", "_metadata.file_path", "_metadata.file_block_start"
    )


def parse_files(
    lines: DataFrame, schema: StructType, header_mode: HeaderMode
) -> DataFrame:
    """Parse the lines from ``read_text`` in the tasks that read them, with no join or shuffle.

    Each record has its ``source_file``, and either its values and a map of ``extras`` or its
    ``raw_line``. Each file also yields one ``is_header`` row with the names of its extra columns.
    """
    value, layout = col("value"), col("_layout")
    line = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    records = (
        lines.withColumn("line", line)
        .withColumn("_layout", file_layout(schema.names, header_mode))
        .filter(layout["is_header"] | (col("line") != ""))
        .withColumn("_fields", split_fields(col("line")))
    )
    typed_records = _with_typed_values(
        records, schema, [layout["places"][i] for i in range(len(schema))]
    )
    field_count_matches = coalesce(size("_fields") == layout["width"], lit(False))
    extras = transform_values(
        layout["extras"], lambda _, pos: unquote_field(get("_fields", pos))
    )
    is_well_formed = col("_sound")
    has_extras = (is_well_formed | layout["is_header"]) & (
        header_mode == HeaderMode.WITH_EXTRAS
    )
    return typed_records.withColumn(
        "_sound", field_count_matches & isnull("_bad_column")
    ).select(
        col("file_path").alias("source_file"),
        *(when(is_well_formed, col(name)).alias(name) for name in schema.names),
        when(~is_well_formed, col("line")).alias(RAW_LINE),
        when(has_extras, extras).alias("extras"),
        layout["is_header"].alias("is_header"),
    )


def get_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header``, header line number (``header_no``) and ``record_count``."""
    first_line = F.min(struct("line_no", "line"))
    return lines.groupBy("source_file").agg(
        first_line["line_no"].alias("header_no"),
        first_line["line"].alias("header"),
        (count_if(col("line") != "") - (first_line["line"] != "").cast("int")).alias(
            "record_count"
        ),
    )


@dataclass(frozen=True)
class CsvFiles:
    """CSV lines (``source_file``, ``line_no``, ``line``) and headers from ``get_file_headers``.

    Headers are joined to the lines, so a whole file is never collected into a single task.
    """

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "CsvFiles":
        """Create an instance from numbered lines, which may be in any order."""
        return cls(lines, materialize_with_stats(get_file_headers(lines)))

    def faults(self, schema: StructType) -> DataFrame:
        """Count each file's records that are malformed under ``schema``, by their first ``cause``.

        The cause is ``header``, ``quoting``, ``field_count`` or ``value`` (with a ``column_name``).
        """
        cause = (
            when(isnull("_width"), "header")
            .when(isnull("_fields"), "quoting")
            .when(size("_fields") != col("_width"), "field_count")
            .when(isnotnull("_bad_column"), "value")
        )
        invalid_column = when(col("cause") == "value", col("_bad_column"))
        # Filtering on the cause would trigger predicate pushdown and parse each line twice.
        return (
            _with_typed_values(
                self._standard_records(schema), schema, range(len(schema))
            )
            .withColumn("cause", cause)
            .groupBy("source_file", "cause", invalid_column.alias("column_name"))
            .agg(
                count("cause").alias("record_count"),
                F.min("line_no").alias("first_line_no"),
            )
            .filter(col("record_count") > 0)
        )

    def inferred_types(self) -> DataFrame:
        """Return, per file and column, the narrowest type that fits all of its values."""
        keys = ["source_file", "pos"]
        fields = col("_fields")
        type_stats = (
            self._records(_width=size(split_header("header")))
            .select(
                "source_file", posexplode(when(size(fields) == col("_width"), fields))
            )
            .select(*keys, unquote_field(col("col")).alias("text"))
            .select(*keys, infer_type_index(col("text")).alias("kind"))
            .groupBy(*keys)
            .agg(
                count("kind").alias("filled"),
                F.min("kind").alias("low"),
                F.max("kind").alias("high"),
            )
        )
        min_index, max_index = col("low"), col("high")
        is_compatible = (max_index <= INFERRED_TYPES.index("double")) | (
            min_index == max_index
        )
        type_name = get(lit(INFERRED_TYPES), max_index)
        columns = self.headers.select("source_file", posexplode(split_header("header")))
        return columns.join(type_stats, keys, "left").select(
            "source_file",
            (col("pos") + 1).alias("column_no"),
            col("col").alias("column_name"),
            zeroifnull("filled").alias("filled_values"),
            when(is_compatible, type_name).otherwise("string").alias("inferred_type"),
        )

    def _standard_records(self, schema: StructType) -> DataFrame:
        header_matches = col("header") == ",".join(schema.names)
        return self._records(_width=when(header_matches, len(schema)))

    def _records(self, **header_exprs: Column) -> DataFrame:
        """Split records into ``_fields`` and add ``header_exprs``, evaluated once per header."""
        derived_columns = (expr.alias(name) for name, expr in header_exprs.items())
        headers = self.headers.select("source_file", "header_no", *derived_columns)
        return (
            spread_join(self.lines, headers, ["source_file"], "inner")
            .filter((col("line_no") != col("header_no")) & (col("line") != ""))
            .withColumn("_fields", split_fields(col("line")))
        )


def _with_typed_values(
    records: DataFrame, schema: StructType, positions: FieldPositions
) -> DataFrame:
    """Cast the fields at ``positions``, naming the first column that fails in ``_bad_column``.

    Each step is a separate projection so that it is evaluated only once.
    """
    text_columns = {field.name: f"_text_{i}" for i, field in enumerate(schema)}
    unquoted_records = records.withColumns(
        {
            name: unquote_field(get("_fields", pos))
            for name, pos in zip(text_columns.values(), positions)
        }
    )
    typed_records = unquoted_records.withColumns(
        {
            field.name: try_cast_strict(col(text_columns[field.name]), field.dataType)
            for field in schema
        }
    )
    cast_columns = [field.name for field in schema if field.dataType != StringType()]
    cast_failures = (
        when(isnotnull(text_columns[name]) & isnull(name), name)
        for name in cast_columns
    )
    return typed_records.withColumn(
        "_bad_column", coalesce(*cast_failures, lit(None).cast("string"))
    )


def detect_header_drift(headers: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Report how headers from ``get_file_headers`` differ from ``expected``, omitting matches."""
    names = col("names")
    expected_names = lit(list(expected))
    extra_names = F.filter(names, lambda name: ~name.isin(*expected))
    is_reordered = array_intersect(names, expected_names) != array_intersect(
        expected_names, names
    )
    return (
        headers.filter(col("header") != ",".join(expected))
        .withColumn("names", clean_header_names("header"))
        .select(
            "source_file",
            array_join(array_except(expected_names, names), ",").alias(
                "missing_columns"
            ),
            array_join(extra_names, ",").alias("extra_columns"),
            is_reordered.alias("reordered"),
            (array_join(names, ",") != col("header")).alias("restyled"),
            "record_count",
        )
    )

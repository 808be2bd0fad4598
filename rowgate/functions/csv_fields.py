"""Strict parsing of a single CSV line.

Spark's CSV reader repairs malformed quotes and accepts ``1e3`` or ``"41,90"`` as amounts. A quality
gate must reject such lines instead, so these expressions handle splitting and casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftright,
    split,
    substr,
    transform,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Ordered from narrowest to widest. Each numeric type can be widened to a later numeric type.
INFERRED_TYPES = ["int", "bigint", "double", "date", "string"]

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'

# Accepted string format for each data type.
_TYPE_PATTERNS = {
    IntegerType: r"-?[0-9]+",
    LongType: r"-?[0-9]+",
    DoubleType: r"-?[0-9]+(?:\.[0-9]+)?",
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def split_header(header: Column | str) -> Column:
    """Strip a leading byte-order mark and split the header on every comma."""
    return split(regexp_replace(header, f"^{BYTE_ORDER_MARK}", ""), ",")


def clean_header_names(header: Column | str) -> Column:
    """Return the header's column names, trimmed and lowercased."""
    return transform(split_header(header), lambda name: lower(trim(name)))


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if a quoted field is malformed."""
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"),
        regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})")),
    )


def unquote_field(field: Column) -> Column:
    """Unquote a field. Empty fields, quoted or not, become null."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def try_cast_strict(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, returning null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    return when(_matches_type_pattern(text, data_type), text.try_cast(data_type))


def infer_type_index(text: Column) -> Column:
    """Return the index of the first type in ``INFERRED_TYPES`` that matches a non-null string."""
    int_index, bigint_index, double_index, date_index, string_index = range(
        len(INFERRED_TYPES)
    )
    long_value = text.try_cast(LongType())
    numeric_index = (
        when(text.contains("."), double_index)
        .when(shiftright(long_value, 31).isin(-1, 0), int_index)
        .when(long_value.isNotNull(), bigint_index)
        .otherwise(double_index)
    )
    # Skip regex matching for strings that do not start with a minus sign or a digit.
    return (
        when(~text.between("-", ":"), string_index)
        .when(_matches_type_pattern(text, DoubleType()), numeric_index)
        .when(try_cast_strict(text, DateType()).isNotNull(), date_index)
        .when(text.isNotNull(), string_index)
    )


def _matches_type_pattern(text: Column, data_type: DataType) -> Column:
    return text.rlike(rf"\A{_get_type_pattern(data_type)}\z")


def _get_type_pattern(data_type: DataType) -> str:
    if isinstance(data_type, DecimalType):
        fraction_pattern = (
            rf"(?:\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
        return _TYPE_PATTERNS[LongType] + fraction_pattern
    if type(data_type) not in _TYPE_PATTERNS:
        raise ValueError(
            f"CSV columns of type {data_type.simpleString()} are not supported."
        )
    return _TYPE_PATTERNS[type(data_type)]

"""Strict parsing of a single JSON document.

``from_json`` ignores trailing text, coerces any value to fit a string field and accepts many
timestamp formats. Here the input must be exactly one object, and type mismatches become null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    concat,
    from_json,
    get,
    lit,
    map_values,
    schema_of_variant,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_TIMESTAMP = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
)
_SENTINEL_FIELD = "_seal"

# Types that ``from_json`` parses too leniently, mapped to the types to parse them as instead.
_INTERMEDIATE_TYPES = {StringType: VariantType(), TimestampNTZType: StringType()}


def parse_with_sentinel(text: Column, schema: StructType) -> Column:
    """Parse ``[text, sentinel]`` for use with ``extract_document``, then ``get_strict_field``.

    The parser reaches the sentinel, a hash of the text, only if the text is exactly one value.
    """
    fields = [
        StructField(f.name, _INTERMEDIATE_TYPES.get(type(f.dataType), f.dataType))
        for f in schema
    ]
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(
        lit("["), text, lit(f',{{"{_SENTINEL_FIELD}":'), sentinel, lit("}]")
    )
    return from_json(
        wrapped_json,
        ArrayType(StructType(fields).add(_SENTINEL_FIELD, LongType())),
        _STRICT_JSON_OPTIONS,
    )


def extract_document(parsed: Column, text: Column) -> Column:
    """Return the parsed document if the text was exactly one JSON object, otherwise null."""
    return when(get(parsed, 1)[_SENTINEL_FIELD] == xxhash64(text), get(parsed, 0))


def get_strict_field(document: Column, field: StructField) -> Column:
    """Return a document's field, or null if its value does not match the declared type."""
    value = document[field.name]
    match field.dataType:
        case StringType():
            return when(schema_of_variant(value) == "STRING", value.cast("string"))
        case TimestampNTZType():
            return when(value.rlike(_ISO_TIMESTAMP), value.try_cast(field.dataType))
        case MapType():
            return when(size(array_compact(map_values(value))) == size(value), value)
    return value

"""Column expressions for names, paths and free text."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    left,
    length,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring_index,
    trim,
)
from pyspark.sql.types import StringType


def parent_path(path: Column | str) -> Column:
    """Return the path before the last slash, or an empty string if there is no slash."""
    return left(path, length(path) - length(substring_index(path, "/", -1)) - 1)


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and convert to lowercase."""
    return lower(trim(text))


def spelling_key(text: Column | str) -> Column:
    """Return a matching key with normalized case, spacing and Unicode form.

    Spark has no NFC normalization, so this uses a pandas UDF. Apply it to distinct values only.
    """

    @pandas_udf(StringType())
    def to_nfc_lowercase(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC").str.lower()

    return trim(regexp_replace(to_nfc_lowercase(text), " {2,}", " "))


def words(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase words."""
    return array_distinct(
        regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def delete_char_at(text: Column, position: Column) -> Column:
    """Delete the code point at a 1-based position. Position 0 is a no-op."""
    return concat(left(text, position - 1), substr(text, position + 1))


def sql_string(text: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

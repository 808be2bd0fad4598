"""Row-level validation rules, and helpers to split a DataFrame into valid and rejected rows."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, length, lit, when

REASON_COLUMN = "quarantine_reason"

Number = int | float | Decimal


@dataclass(frozen=True, eq=False)
class Rule:
    """A validation rule that rejects rows where ``violated`` is true. A null result passes."""

    reason: str
    violated: Column


def not_null(column: str, reason: str | None = None) -> Rule:
    """Reject nulls. All other built-in rules allow them."""
    return Rule(reason or f"{column}_null", isnull(column))


def non_negative(column: str, reason: str | None = None) -> Rule:
    """Reject negative values."""
    return at_least(column, 0, reason or f"{column}_negative")


def at_least(column: str, bound: Number, reason: str | None = None) -> Rule:
    """Reject values less than ``bound``."""
    return Rule(reason or f"{column}_too_low", col(column) < bound)


def at_most(column: str, bound: Number, reason: str | None = None) -> Rule:
    """Reject values greater than ``bound``."""
    return Rule(reason or f"{column}_too_high", col(column) > bound)


def one_of(
    column: str, allowed_values: Iterable[str | None], reason: str | None = None
) -> Rule:
    """Reject strings that do not exactly match one of ``allowed_values``."""
    is_allowed = col(column).isin(
        [value for value in allowed_values if value is not None]
    )
    return Rule(reason or f"{column}_unknown", isnotnull(column) & ~is_allowed)


def max_length(column: str, bound: Number, reason: str | None = None) -> Rule:
    """Reject strings longer than ``bound`` code points."""
    return Rule(reason or f"{column}_too_long", length(column) > bound)


def first_violation_label(
    rules: Sequence[Rule], labels: Iterable[str | int], data_type: str
) -> Column:
    """Return the label of the first violated rule, or null if there is none."""
    violation_labels = [
        when(rule.violated, label) for rule, label in zip(rules, labels, strict=True)
    ]
    return coalesce(*violation_labels, lit(None)).cast(data_type)


def first_violation_reason(rules: Sequence[Rule]) -> Column:
    """Return the reason of the first violated rule, or null for a valid row."""
    return first_violation_label(rules, (rule.reason for rule in rules), "string")


def classify(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``quarantine_reason`` to every row. Each row has at most one reason."""
    if REASON_COLUMN in (column.lower() for column in df.columns):
        raise ValueError(f"The input already has a column named {REASON_COLUMN}.")
    return df.withColumn(REASON_COLUMN, first_violation_reason(rules))


def split(classified_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows without the reason column, and the rejected rows with it."""
    return classified_df.filter(isnull(REASON_COLUMN)).drop(
        REASON_COLUMN
    ), classified_df.filter(isnotnull(REASON_COLUMN))


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule, using one filter per rule for predicate pushdown."""
    for rule in rules:
        df = df.filter(~rule.violated | rule.violated.isNull())
    return df

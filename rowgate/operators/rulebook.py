"""Rules kept in a table, so that they change without a change of code."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    col,
    count,
    explode,
    lit,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructType

from rowgate.functions.grading import percent
from rowgate.operators import rules
from rowgate.operators.rules import Rule

ACTIVE = "active"
PROPOSED = "proposed"

_LABELS_SCHEMA = "array<struct<rule_id: bigint, reason: string, stage: string>>"


@dataclass(frozen=True, eq=False)
class ConfiguredRule(Rule):
    """A row of the rule table. Only one in the stage ``active`` rejects anything."""

    rule_id: int
    stage: str


def load_rules(rule_table: DataFrame, schema: StructType) -> list[ConfiguredRule]:
    """Turn a rule table into expressions on ``schema``, lowest ``rule_id`` first.

    The data is then tested in generated code, and is never joined to the rules.
    """
    rows = rule_table.orderBy("rule_id").collect()
    return [
        ConfiguredRule(
            r.reason, _build_violation_condition(r, schema), r.rule_id, r.stage
        )
        for r in rows
    ]


def _build_violation_condition(rule: Row, schema: StructType) -> Column:
    """A rule never fires if its column or kind is unknown, or they or its parameter don't suit."""
    column = rule.column_name
    data_type = schema[column].dataType if column in schema.names else None
    match rule.kind, data_type:
        case "not_null", _ if data_type is not None:
            return rules.not_null(column).violated
        case "min", NumericType() if rule.bound is not None:
            return rules.at_least(column, rule.bound).violated
        case "max", NumericType() if rule.bound is not None:
            return rules.at_most(column, rule.bound).violated
        case "one_of", StringType() if rule.allowed is not None:
            return rules.one_of(column, rule.allowed).violated
        case "max_length", StringType() if rule.bound is not None:
            return rules.max_length(column, rule.bound).violated
    return lit(False)


def filter_rules_by_stage(
    book: Sequence[ConfiguredRule], *stages: str
) -> list[ConfiguredRule]:
    """Keep the rules of the given stages, in their order."""
    return [rule for rule in book if rule.stage in stages]


def classify_by_active_rules(
    df: DataFrame, book: Sequence[ConfiguredRule]
) -> DataFrame:
    """Add the ``rule_id`` and the reason of the first active rule that each row violates."""
    active = filter_rules_by_stage(book, ACTIVE)
    rule_id = rules.first_violation_label(
        active, (rule.rule_id for rule in active), "bigint"
    )
    return rules.classify(df.withColumn("rule_id", rule_id), active)


def build_scorecard(df: DataFrame, book: Sequence[ConfiguredRule]) -> DataFrame:
    """Count each rule's violations, and those that no other active rule catches.

    Rows are counted by the set of rules that they break, and only those sets are taken apart.
    """
    places = (
        when(rule.violated, place).otherwise(-1) for place, rule in enumerate(book)
    )
    active = lit([place for place, rule in enumerate(book) if rule.stage == ACTIVE])
    other_active = array_remove(array_intersect("broken", active), col("pos"))
    counts = (
        df.groupBy(array_remove(array(*places), -1).alias("broken"))
        .count()
        .withColumn("pos", explode("broken"))
        .groupBy("pos")
        .agg(
            F.sum("count").alias("violations"),
            F.sum(when(size(other_active) == 0, col("count"))).alias("sole_violations"),
        )
    )
    labels = (
        struct(*map(lit, (rule.rule_id, rule.reason, rule.stage))) for rule in book
    )
    return (
        df.sparkSession.range(1)
        .select(posexplode(array(*labels).cast(_LABELS_SCHEMA)))
        .join(counts, "pos", "left")
        .select("col.*", "violations", "sole_violations")
        .fillna(0, ["violations", "sole_violations"])
        .withColumn(
            "violation_rate", percent("violations", df.agg(count("*")).scalar())
        )
    )

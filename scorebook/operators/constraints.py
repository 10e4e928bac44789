"""Data quality checks for table constraints, since Parquet does not enforce keys, nullability or lengths."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.keys import all_not_null
from scorebook.schemas import TEXT, TableSpec

# Present on rows parsed from text: a comma-separated list of the columns that are null because their cast failed.
UNCONVERTED = "unconverted"

UUID_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)


@dataclass(frozen=True)
class Rule:
    """A validation rule for one column. ``broken`` is a SQL predicate that is true exactly when a row violates it."""

    column: str
    name: str
    broken: str


def required_rules(spec: TableSpec) -> list[Rule]:
    """Return a not-null rule for each required column. Empty strings count as non-null."""
    return [Rule(name, "required", f"{name} IS NULL") for name in spec.required]


def value_rules(spec: TableSpec) -> list[Rule]:
    """Return the rules for maximum string length, in code points, and for UUID format."""
    lengths = [
        Rule(name, "max_length", f"length({name}) > {limit}")
        for name, limit in spec.max_lengths.items()
    ]
    return lengths + [
        Rule(name, "uuid", f"{name} NOT RLIKE r'{UUID_PATTERN}'")
        for name in spec.uuid_columns
    ]


def conversion_rules(spec: TableSpec) -> list[Rule]:
    """Return rules that flag failed casts from text, so they are not mistaken for missing values."""
    non_text_columns = (
        column.name for column in spec.schema if column.dataType != TEXT
    )
    return [
        Rule(name, "type", f"find_in_set('{name}', {UNCONVERTED}) > 0")
        for name in non_text_columns
    ]


def row_rules(df: DataFrame, spec: TableSpec) -> list[Rule]:
    """Return all row-level rules that apply to ``df``."""
    return (
        required_rules(spec)
        + value_rules(spec)
        + (conversion_rules(spec) if UNCONVERTED in df.columns else [])
    )


def select_validation_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the table's columns, plus the cast failure column if present."""
    return df.select(*spec.columns, *({UNCONVERTED} & set(df.columns)))


def invalid_columns(rules: Sequence[Rule]) -> Column:
    """Return a sorted, comma-separated list of the columns that violate a rule; empty for a valid row."""
    failed_columns = (
        F.when(
            F.expr(" OR ".join(rule.broken for rule in rules if rule.column == name)),
            name,
        )
        for name in sorted({rule.column for rule in rules})
    )
    return F.concat_ws(",", *failed_columns)


def count_violations(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, column_name, rule_name, violations)`` for every rule in one pass, including zero counts."""
    count_exprs = ", ".join(
        f"struct('{rule.column}', '{rule.name}', count_if({rule.broken}))"
        for rule in rules
    )
    counts = df.groupBy(*by).agg(F.expr(f"array({count_exprs}) AS _tallies"))
    return counts.selectExpr(
        *by, "inline(_tallies) AS (column_name, rule_name, violations)"
    )


def check_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return ``(column_name, null_count)`` for every required column."""
    return count_violations(df, required_rules(spec)).select(
        "column_name", F.col("violations").alias("null_count")
    )


def check_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return ``(column_name, rule_name, violations)`` per length or UUID rule. The table must have at least one."""
    return count_violations(df, value_rules(spec))


def check_primary_key(
    df: DataFrame, key: Sequence[str], existing: DataFrame | None = None
) -> DataFrame:
    """Return ``(*key, problem, row_count)`` for each ``null_key``, ``repeated`` or ``already_stored`` violation."""
    key_counts = df.groupBy(*key).agg(F.count("*").alias("row_count"))
    violation = F.when(~all_not_null(key), "null_key").when(
        F.col("row_count") > 1, "repeated"
    )
    if existing is not None:
        key_counts = key_counts.join(
            existing.select(*key, F.lit(True).alias("_stored")), list(key), "left"
        )
        violation = violation.when(F.col("_stored"), "already_stored")
    return key_counts.select(*key, violation.alias("problem"), "row_count").where(
        F.col("problem").isNotNull()
    )

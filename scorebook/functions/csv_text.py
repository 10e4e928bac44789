"""Parse CSV text into lines, fields and typed values.

Spark's CSV source binds columns by position using one header for all files, and can't number records. Column
order varies between feed files and line order matters, so files are split into lines here, and each line is
passed to Spark's CSV parser with its fields in canonical order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from scorebook.schemas import BOOLEAN, DATE, INT, LONG, TEXT, TIMESTAMP

BYTE_ORDER_MARK = "\ufeff"

# Matches one field and its trailing comma: either quoted, with inner quotes doubled, or unquoted.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_CSV_OPTIONS = {"escape": '"', "lineSep": "\n"}

# Accepted formats for each type. Spark's casts alone are more lenient: they accept ' 3', 'yes' and '2030-4'.
_INTEGER_PATTERN = r"\A-?\d+(?:\.0)?\z"
_TYPE_PATTERNS = {
    INT: _INTEGER_PATTERN,
    LONG: _INTEGER_PATTERN,
    BOOLEAN: r"\A(?i:true|false)\z",
    DATE: r"\A\d{4}-\d\d-\d\d\z",
    TIMESTAMP: r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z",
}


def split_lines(text: Column) -> Column:
    """Split file contents into non-empty lines, stripping the byte-order mark and line endings."""
    body = F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )
    # Splitting on a single character bypasses the regular expression engine.
    lines = F.when(text.contains("\r"), F.split(body, r"\r?\n|\r\z")).otherwise(
        F.split(body, "\n")
    )
    return F.array_remove(lines, "")


def has_lines(text: Column) -> Column:
    """Return whether :func:`split_lines` would find a line, scanning only up to the first one."""
    return text.rlike(rf"\A{BYTE_ORDER_MARK}?+(?:\r?\n)*+(?!\r?\z)")


def count_fields(line: Column) -> Column:
    """Count the fields in a line."""
    return F.size(_split_raw_fields(line))


def split_header(line: Column) -> Column:
    """Split a header line with any number of fields into unquoted column names."""

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    return F.transform(_split_raw_fields(line), unquote)


def project_fields(lines: Column, positions: Column) -> Column:
    """Rewrite each line in an array to contain only the fields at the zero-based ``positions``."""

    def select_fields(fields: Column) -> Column:
        return F.array_join(
            F.transform(positions, lambda position: F.get(fields, position)), ",", ""
        )

    return F.transform(F.transform(lines, _split_raw_fields), select_fields)


def parse_line(line: Column, field_names: Iterable[str]) -> Column:
    """Parse a line into a struct of strings. Empty and missing fields become null; other values are unchanged."""
    return F.from_csv(
        line, ", ".join(f"`{name}` STRING" for name in field_names), _CSV_OPTIONS
    )


def convert(column: str, data_type: DataType) -> Column:
    """Cast a string column, keeping its name. Malformed, invalid or out-of-range values become null."""
    return F.expr(f"{_try_cast_sql(column, data_type)} AS {column}")


def is_unconvertible(column: str, data_type: DataType) -> Column:
    """Return whether a string column holds a non-null value that :func:`convert` would turn into null."""
    return F.expr(
        f"{column} IS NOT NULL AND {_try_cast_sql(column, data_type)} IS NULL"
    )


def _try_cast_sql(column: str, data_type: DataType) -> str:
    if data_type == TEXT:
        return column
    value = f"substring_index({column}, '.', 1)" if data_type in (INT, LONG) else column
    return f"if({column} RLIKE r'{_TYPE_PATTERNS[data_type]}', try_cast({value} AS {data_type.simpleString()}), NULL)"


def _split_raw_fields(line: Column) -> Column:
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))

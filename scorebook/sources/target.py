"""The interface and shared helpers for load targets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorebook.schemas import TableSpec


class Target(Protocol):
    """A set of named tables backed by Parquet folders, the Spark catalog or a relational database."""

    spark: SparkSession

    def reset_tables(self, specs: Sequence[TableSpec]) -> None:
        """Drop the given tables if they exist and recreate them empty. Other tables are unaffected."""

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""

    def append(self, batches: Mapping[str, DataFrame]) -> None:
        """Append each DataFrame to the table named by its key, matching columns by name."""

    def scan_table(self, table: str) -> DataFrame:
        """Read all rows of a table."""


def create_missing_tables(target: Target, specs: Sequence[TableSpec]) -> None:
    """Create any of the given tables that don't exist yet."""
    missing_specs = [spec for spec in specs if not target.has_table(spec.name)]
    if missing_specs:
        target.reset_tables(missing_specs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to the schema's types."""
    return df.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def register_views(target: Target, specs: Sequence[TableSpec]) -> None:
    """Register each stored table as a temporary view of the same name for use in ``spark.sql``."""
    for spec in specs:
        target.scan_table(spec.name).createOrReplaceTempView(spec.name)

"""Parquet tables in a Spark catalog database, for teams that share a metastore."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from scorebook.schemas import TableSpec
from scorebook.sources.filesystem import Folder
from scorebook.sources.target import conform_to_schema


class CatalogDatabase:
    """External tables under ``location``. Resetting a table points it at a new folder and keeps the old files."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self._folder = Folder(spark, location)

    def reset_tables(self, specs: Sequence[TableSpec]) -> None:
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": self.database, "location": self._folder.location},
        )
        for spec in specs:
            if self.has_table(spec.name) and self._is_managed(spec.name):
                raise ValueError(
                    f"Dropping the managed table {self._qualified(spec.name)} would delete its files."
                )
        for spec in specs:
            folder = f"{spec.name}-{uuid.uuid4().hex}"
            self._folder.create(folder)
            self.spark.sql(
                "DROP TABLE IF EXISTS IDENTIFIER(:name)",
                {"name": self._qualified(spec.name)},
            )
            self.spark.catalog.createTable(
                self._qualified(spec.name),
                path=f"{self._folder.location}/{folder}",
                source="parquet",
                schema=spec.schema,
                description=f"One row per {', '.join(spec.key)}",
            )

    def has_table(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(table))

    def append(self, batches: Mapping[str, DataFrame]) -> None:
        for table, df in batches.items():
            conform_to_schema(df, self.scan_table(table).schema).write.insertInto(
                self._qualified(table)
            )

    def scan_table(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def _is_managed(self, table: str) -> bool:
        return (
            self.spark.catalog.getTable(self._qualified(table)).tableType == "MANAGED"
        )

    def _qualified(self, table: str) -> str:
        return f"{self.database}.{table}"

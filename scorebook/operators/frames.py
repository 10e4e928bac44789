"""Helpers for renaming columns and for creating and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*(name.lower() for name in df.columns))


def project_renamed(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns using an old-to-new mapping, dropping existing columns that would collide with a new name."""
    return df.drop(*(set(renames.values()) - set(renames))).withColumnsRenamed(
        dict(renames)
    )


def concat_frames(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def concat_labelled(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union like :func:`concat_frames`, prepending a column that identifies each row's source DataFrame."""
    return concat_frames(
        df.select(F.lit(label).alias(label_column), "*") for label, df in dfs.items()
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimizer prune the joins and unions that use it."""
    return (
        spark.range(1)
        .selectExpr(
            *(
                f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
                for column in schema
            )
        )
        .limit(0)
    )

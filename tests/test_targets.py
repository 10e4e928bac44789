"""Tests for the warehouse, catalog database and relational database targets."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from scorebook.schemas import GAME, RUNNER_PLAY, TABLES
from scorebook.sources.catalog import CatalogDatabase
from scorebook.sources.database import (
    Database,
    DatabaseUnavailable,
    configured_database,
    create_table_sql,
    embedded_database,
)
from scorebook.sources.warehouse import (
    PARTITION_COLUMN,
    Append,
    Overwrite,
    Rename,
    Warehouse,
)
from tests.support import game, collect_sorted, make_season, settings


@pytest.fixture(params=["warehouse", "catalog", "database"])
def target(request, spark, warehouse, tmp_path):
    if request.param == "database":
        with embedded_database(spark) as database:
            yield database
    elif request.param == "catalog":
        yield CatalogDatabase(
            spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "catalog")
        )
    else:
        yield warehouse


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key STRING, value INT")


def test_reset_rejects_managed_table_and_preserves_its_data(spark, tmp_path):
    catalog = CatalogDatabase(spark, f"test_{uuid.uuid4().hex}", str(tmp_path))
    catalog.reset_tables([])
    spark.range(3).write.saveAsTable(f"{catalog.database}.game")
    with pytest.raises(ValueError, match="managed"):
        catalog.reset_tables(TABLES)
    assert catalog.scan_table("game").count() == 3


def create_partitioned_df(spark, *rows):
    return create_key_value_df(spark, *rows).withColumn(PARTITION_COLUMN, F.col("key"))


def test_partition_overwrite_preserves_files_in_other_partitions(spark, warehouse):
    original_df = warehouse.store(
        "t", create_partitioned_df(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4))
    )
    unchanged_files = warehouse.scan_partitions("t", ["c"]).inputFiles()
    warehouse.commit(
        Overwrite(
            "t",
            create_partitioned_df(spark, ("a", 6), ("d", 8)),
            partitions=["a", "b", "d"],
        )
    )
    assert collect_sorted(warehouse.scan_table("t")) == [("a", 6), ("c", 4), ("d", 8)]
    assert collect_sorted(warehouse.scan_partitions("t", ["b", "d"])) == [("d", 8, "d")]
    assert (
        list(
            set(original_df.inputFiles()) & set(warehouse.scan_table("t").inputFiles())
        )
        == unchanged_files
    )
    assert original_df.count() == 4
    with pytest.raises(ValueError, match="outside"):
        warehouse.commit(
            Overwrite("t", create_partitioned_df(spark, ("c", 9)), partitions=["a"])
        )


def test_failed_commit_is_atomic_and_can_be_retried(spark, warehouse):
    valid_append = Append("t", create_key_value_df(spark, ("a", 1)))
    with pytest.raises(Exception, match="disk full"):
        warehouse.commit(
            valid_append,
            Append(
                "u",
                spark.range(1).select(
                    F.raise_error("disk full").cast("int").alias("x")
                ),
            ),
        )
    assert warehouse.table_names() == []
    warehouse.commit(valid_append, progress={"step": 1})
    reopened = Warehouse(spark, warehouse.root)
    assert (collect_sorted(reopened.scan_table("t")), reopened.progress) == (
        [("a", 1)],
        {"step": 1},
    )


def test_renamed_table_supports_partition_overwrite(spark, warehouse):
    warehouse.commit(
        Overwrite("t", create_key_value_df(spark, ("old", 0))),
        Overwrite("next", create_partitioned_df(spark, ("a", 1), ("b", 2))),
    )
    warehouse.commit(Rename("next", "t"))
    warehouse.commit(
        Overwrite("t", create_partitioned_df(spark, ("b", 3)), partitions=["b"])
    )
    assert (warehouse.table_names(), collect_sorted(warehouse.scan_table("t"))) == (
        ["t"],
        [("a", 1), ("b", 3)],
    )


def test_new_reader_sees_latest_commit(spark, warehouse):
    for number in range(1, 14):
        warehouse.commit(progress={"number": number})
        assert Warehouse(spark, warehouse.root).progress == {"number": number}


def test_database_rejects_conflicting_row_with_duplicate_key(spark):
    with embedded_database(spark) as database:
        database.reset_tables([GAME])
        database.append({GAME.name: make_season(spark, [game(1)]).game})
        with pytest.raises(Exception, match="duplicate key"):
            database.append(
                {GAME.name: make_season(spark, [game(1, gametype="S")]).game}
            )


def test_unavailable_database_fails_fast(spark):
    with settings(
        spark, {"spark.scorebook.jdbc.url": "jdbc:nowhere:none"}
    ), pytest.raises(DatabaseUnavailable):
        with configured_database(spark):
            pytest.fail("The block must not run.")


def test_url_credentials_are_moved_to_connection_properties(spark):
    # The credentials and host are dummy values.
    database = Database.from_url(
        spark, "postgresql://scorer:p%40ss@db.example:5432/season?sslmode=require"
    )
    assert database.url == "jdbc:postgresql://db.example:5432/season?sslmode=require"
    assert database.properties == {
        "user": "scorer",
        "password": "p@ss",
        "stringtype": "unspecified",
    }


def test_postgresql_ddl_uses_native_types_and_exact_lengths():
    runner_play_ddl = create_table_sql(RUNNER_PLAY, "postgresql")
    assert "playid UUID, runnerfullname VARCHAR(100) NOT NULL" in runner_play_ddl
    assert runner_play_ddl.endswith(
        "PRIMARY KEY (gamepk, atbatindex, playindex, runnerid))"
    )
    assert "gamedate TIMESTAMP WITH TIME ZONE NOT NULL" in create_table_sql(
        GAME, "postgresql"
    )

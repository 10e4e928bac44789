"""End-to-end CLI tests, from CSV directories to printed reports."""

from __future__ import annotations

import pytest

from scorebook.cli import main
from scorebook.sources.database import embedded_database
from tests import worked_example
from tests.support import (
    DAY_2,
    assert_target_matches_season,
    make_feed_files,
    game,
    collect_sorted,
    write_files,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def root(tmp_path):
    return write_files(
        tmp_path / "feeds", make_feed_files("league", *worked_example.SOURCE_ROWS)
    )


def test_reset_load_and_report_against_database(
    spark, example, root, tmp_path, monkeypatch, capsys
):
    with embedded_database(spark) as database:
        monkeypatch.setenv("DATABASE_URL", database.url)
        assert main(["reset", "--database"]) == 0
        assert main(["load", root, "--database"]) == 0
        assert_target_matches_season(database, example)
        assert (
            main(["report", "--database", "--output", str(tmp_path / "reports")]) == 0
        )
    assert "|1     |20     |Bees     |-3         |" in capsys.readouterr().out


def test_duplicate_load_is_rejected_and_existing_data_stays_queryable(
    root, warehouse, tmp_path, capsys, caplog
):
    assert (
        main(
            [
                "run",
                root,
                "--warehouse",
                warehouse.root,
                "--output",
                str(tmp_path / "reports"),
            ]
        )
        == 0
    )
    assert main(["load", root, "--warehouse", warehouse.root]) == 1
    assert "already_stored" in caplog.text
    statement = "SELECT count(*) AS steals FROM runner_play WHERE movementreason ILIKE '%stolen%'"
    assert main(["sql", "--warehouse", warehouse.root, statement]) == 0
    assert "|steals|\n+------+\n|4     |" in capsys.readouterr().out


def test_load_single_feed_directory_and_withdraw_snapshot(root, warehouse):
    assert main(["load", f"{root}/league", "--warehouse", warehouse.root]) == 0
    assert main(["withdraw", root, DAY_2, "--warehouse", warehouse.root]) == 0
    assert collect_sorted(warehouse.scan_table("game"), "gamepk", "awayteamscore") == [
        (1, 3),
        (2, None),
        (3, 1),
    ]


def test_merge_since_skips_older_snapshots(root, warehouse):
    assert main(["merge", root, "--since", DAY_2, "--warehouse", warehouse.root]) == 0
    assert collect_sorted(warehouse.scan_table("game"), "gamepk") == [
        (2,),
        (4,),
        (5,),
        (6,),
    ]


def test_merge_can_quarantine_rows_with_cast_failures(warehouse, tmp_path):
    root = write_files(
        tmp_path / "feeds",
        make_feed_files("league", [game(1), game(2, home=(20, "nine"))]),
    )
    assert (
        main(
            [
                "merge",
                root,
                "--warehouse",
                warehouse.root,
                "--quarantine",
                warehouse.root,
            ]
        )
        == 0
    )
    assert collect_sorted(warehouse.scan_table("game"), "gamepk") == [(1,)]
    assert collect_sorted(
        warehouse.scan_table("game_quarantine"), "gamepk", "bad_columns"
    ) == [(2, "hometeamscore")]


def test_follow_updates_live_table_from_csv_directories(root, warehouse):
    assert main(["follow", root, "comeback_wins", "--warehouse", warehouse.root]) == 0
    assert collect_sorted(warehouse.scan_table("comeback_wins")) == [
        (1, 20, "Bees", -3),
        (4, 10, "Ants", -1),
    ]


def test_missing_database_url_returns_error(monkeypatch):
    monkeypatch.delenv("DATABASE_URL", raising=False)
    assert main(["reset", "--database"]) == 1


def test_named_query_writes_parquet_to_output_directory(spark, unruly_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "top_teams_by_wins",
                unruly_dir,
                "--output",
                str(tmp_path / "top"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 5

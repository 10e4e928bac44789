"""Test that many daily partitions can be bundled into a few directories and still be overwritten individually."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import pytest

from scorebook.loads.queries import withdraw_snapshot
from scorebook.sources.warehouse import MAX_BUNDLES, PARTITION_COLUMN, Overwrite
from tests.support import (
    write_data_folder,
    game,
    half,
    runner_movement,
    collect_sorted,
    settings,
    stages_of,
)

DAYS = [str(date(2030, 4, 1) + timedelta(n)) for n in range(48)]
PARTITIONED_SCHEMA = f"n INT, {PARTITION_COLUMN} STRING"


def test_bundled_partitions_can_be_read_overwritten_and_cleared_individually(
    spark, warehouse
):
    def overwrite(rows, days, **options):
        warehouse.commit(
            Overwrite(
                "numbers",
                spark.createDataFrame(rows, PARTITIONED_SCHEMA).coalesce(1),
                days,
                **options,
            )
        )

    rows = list(enumerate(DAYS))
    overwrite(rows, DAYS, bundled=True)
    first_version_df = warehouse.scan_partitions("numbers", None)
    assert len(first_version_df.inputFiles()) == MAX_BUNDLES
    single_partition_df = warehouse.scan_partitions("numbers", [DAYS[5]])
    assert (
        collect_sorted(single_partition_df) == [rows[5]]
        and len(single_partition_df.inputFiles()) == 1
    )

    overwrite([(100, DAYS[0])], DAYS[:2])
    overwrite([(102, DAYS[2])], DAYS[2:30], bundled=True)
    with pytest.raises(ValueError, match="outside the partitions"):
        overwrite([(103, DAYS[31])], DAYS[:30], bundled=True)
    assert collect_sorted(warehouse.scan_partitions("numbers", None)) == [
        *rows[30:],
        (100, DAYS[0]),
        (102, DAYS[2]),
    ]
    assert collect_sorted(first_version_df) == rows


def test_load_and_withdrawal_with_many_snapshots_avoid_shuffling_plays(spark, tmp_path):
    game_snapshots = [*enumerate(DAYS), (1, DAYS[-1]), (46, DAYS[-1])]
    rng = Random(0)
    padding_bytes = 2_000
    games = [game(gamepk, snapshot=day) for gamepk, day in game_snapshots]
    half_innings = [
        half(gamepk, 1, side, 10 + 10 * side, 1, snapshot=day)
        for gamepk, day in game_snapshots
        for side in (0, 1)
    ]
    # Pad movementreason with synthetic random data so that it doesn't compress.
    movements = [
        runner_movement(
            gamepk,
            at_bat,
            5,
            "1B",
            "3B",
            snapshot=day,
            movementreason=rng.randbytes(padding_bytes // 2).hex(),
        )
        for gamepk, day in game_snapshots
        for at_bat in range(40 if day == DAYS[-1] else 50)
    ]
    data_dir = write_data_folder(
        tmp_path, games, half_innings, movements, {"notes.txt": ""}
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), stages_of(
        spark
    ) as stages:
        result = collect_sorted(
            withdraw_snapshot(spark, data_dir),
            "gamepk",
            "action",
            "snapshot",
            "halves",
            "plays",
        )
    assert result == [
        (1, "restored", DAYS[1], 2, 50),
        (46, "restored", DAYS[46], 2, 50),
        (47, "deleted", None, 0, 0),
    ]
    assert sum(
        stage.shuffleWriteBytes() for stage in stages
    ) < 0.3 * padding_bytes * len(movements)

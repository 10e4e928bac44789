"""A test season with heavily padded runner rows, so that each shuffle of them shows in a job's byte metrics."""

from __future__ import annotations

from datetime import datetime, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from scorebook.schemas import KINDS
from tests.support import DAY_1, write_data_folder, game, half, runner_movement

# Games 0 and 1 are listed twice.
LISTINGS = [
    *((n, DAY_1 if n < 20 else "2030-07-01") for n in range(40)),
    (0, "2030-07-01"),
    (1, "2030-07-02"),
]
# The first at-bat has two runner movements.
AT_BATS = [0, *range(50)]
PADDING_BYTES = 2_000
TOTAL_PADDING_BYTES = len(LISTINGS) * len(AT_BATS) * PADDING_BYTES


def write(data_dir: Path) -> str:
    """Write the raw tables and a delivery log in which everything except game 5's runners arrives on time."""
    rng = Random(0)
    games = [game(gamepk, snapshot=day) for gamepk, day in LISTINGS]
    half_innings = [
        half(gamepk, 1, side, 10 + 10 * side, 1 + side, snapshot=day)
        for gamepk, day in LISTINGS
        for side in (0, 1)
    ]
    # The movement reasons are synthetic: random padding that doesn't compress.
    movements = [
        runner_movement(
            gamepk,
            at_bat,
            at_bat % 5,
            "1B",
            "3B",
            snapshot=day,
            movementreason=rng.randbytes(PADDING_BYTES // 2).hex(),
        )
        for gamepk, day in LISTINGS
        for at_bat in AT_BATS
    ]
    for movement in movements[7::100]:
        movement.update(
            movementreason="r_stolen_base_3b", isout=movement["gamepk"] % 3 == 0
        )
    for movement in movements[9::100]:
        movement.update(event="Double", end_text="score")
    delivery_log = [
        {
            "kind": kind.name,
            "snapshot": day,
            "gamepk": gamepk,
            "arrived_at": datetime(2030, 4, 1, tzinfo=timezone.utc),
        }
        for gamepk, day in LISTINGS
        for kind in KINDS
        if (kind.name, gamepk) != ("runners", 5)
    ]
    pq.write_table(pa.Table.from_pylist(delivery_log), data_dir / "deliveries.parquet")
    return write_data_folder(
        data_dir, games, half_innings, movements, {"notes.txt": ""}
    )

"""Generate a random test dataset with dirty data and edge cases. All names and data errors are synthetic."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from scorebook.schemas import KINDS, TEXT, FileKind
from tests.support import Line, csv_text, game, half, runner_movement, raw_table

SNAPSHOTS = [
    "2030-03-30",
    "2030-04-01",
    "2030-04-02",
    "2030-06-30",
    "2030-07-01",
    "2030-09-15",
]
TEAMS = [-3, 0, 10, 20, 30, 2**53 + 1]
NAMES = [
    "Zoë Peña",
    "Zoë Peña",
    "NA",
    "",
    " ",
    'Al "Ace" Ng, Jr.',
    "Ａ",
    "\U0001f600" * 100,
]
START_BASES = [None, None, "", "1B", "1B", "1st", "2B", " 2b", "3B"]
END_BASES = ["1B", "2B", "3B", "3rd", "score", "score", "HOME", "4B", "21", None]
EVENTS = [
    "Single",
    "Single",
    "Double",
    "Double",
    "single",
    "Home Run",
    "HOMERUN",
    "Home  Run",
    "Double Play",
]
MOVEMENT_REASONS = [
    None,
    "r_stolen_base_2b",
    "r_stolen_base_3b",
    "Stolen Base",
    "stolenbase",
    "r_caught_stealing_2b",
    "r_adv",
]
MALFORMED_VALUES = [
    "TBD",
    "0.5",
    "3.00",
    " 3",
    "+3",
    "1e3",
    "9" * 20,
    "2030-02-30",
    "2030-04-01T24:00:00Z",
    "yes",
]

SourceRows = tuple[list[Line], list[Line], list[Line]]


def write(output_dir: Path, seed: int, games: int = 150, feeds: int = 24) -> None:
    random, delivery_keys = Random(seed), []
    for kind, rows in zip(
        KINDS,
        _generate_source_rows(random, [2**40 + n for n in range(games)], dirt=0.02),
    ):
        random.shuffle(rows)
        rows += [{**row, "gamepk": None, "snapshot": SNAPSHOTS[-1]} for row in rows[:2]]
        pq.write_table(
            raw_table(kind, rows),
            output_dir / f"{kind.raw_table}.parquet",
            row_group_size=500,
        )
        delivery_keys += dict.fromkeys(
            (kind.name, row["snapshot"], row["gamepk"]) for row in rows
        )
    pq.write_table(
        _generate_delivery_log(Random(seed), delivery_keys),
        output_dir / "deliveries.parquet",
    )

    feed_files = {
        path: text
        for i in range(feeds)
        for path, text in _generate_feed(random, f"feed {i}").items()
    }
    arrival_times = [
        datetime(2030, 4, 1, tzinfo=timezone.utc)
        + timedelta(days=random.randrange(200))
        for _ in feed_files
    ]
    archive = {
        "file_path": pa.array(list(feed_files), pa.string()),
        "modified_at": pa.array(arrival_times, pa.timestamp("us", "UTC")),
        "file_text": pa.array(list(feed_files.values()), pa.string()),
    }
    pq.write_table(pa.table(archive), output_dir / "feed_files.parquet")


def _generate_delivery_log(random: Random, delivery_keys: list[tuple]) -> pa.Table:
    """Generate a log of mostly on-time deliveries, with some borderline late, duplicated or missing entries."""
    entries = [
        {
            "kind": kind,
            "snapshot": day,
            "gamepk": gamepk,
            "arrived_at": datetime.fromisoformat(day) + timedelta(hours=delay),
        }
        for kind, day, gamepk in delivery_keys
        for delay in random.choice([[30]] * 6 + [[47.999], [48], [500, 30], []])
    ]
    columns = {"kind": pa.string(), "snapshot": pa.string(), "gamepk": pa.int64()}
    return pa.Table.from_pylist(
        entries, pa.schema({**columns, "arrived_at": pa.timestamp("us", "UTC")})
    )


def _generate_source_rows(
    random: Random, gamepks: list[int], dirt: float
) -> SourceRows:
    games, half_innings, movements = [], [], []
    for gamepk in gamepks:
        away, home = (
            random.sample(TEAMS, 2)
            if random.random() > 2 * dirt
            else [random.choice(TEAMS)] * 2
        )
        for snapshot in random.sample(SNAPSHOTS, random.choice([1, 1, 1, 2, 3])):
            for rows, generate in (
                (games, _generate_game_rows),
                (half_innings, _generate_linescore_rows),
                (movements, _generate_runner_rows),
            ):
                if random.random() > 0.1:
                    rows += [
                        {**row, "snapshot": snapshot}
                        for row in generate(random, gamepk, away, home)
                    ]
    return (
        _corrupt_rows(random, games, dirt),
        _corrupt_rows(random, half_innings, dirt),
        _corrupt_rows(random, movements, dirt),
    )


def _generate_game_rows(
    random: Random, gamepk: int, away: int, home: int
) -> list[Line]:
    # Seeding with the game ID makes some listings identical across snapshots.
    random = random if random.random() < 0.6 else Random(gamepk)
    day = random.randrange(40)
    scores = [random.choice([0, 1, 2, 3, 5, 2**31 - 1]) for _ in range(2)]
    overrides = {
        "gamedate": datetime(2030, 7, 10, tzinfo=timezone.utc)
        + timedelta(days=day, hours=random.choice([0, 2, 23])),
        "officialdate": date(2030, 7, 10) + timedelta(days=day),
        "gametype": random.choice("RRRRRrS"),
        "codedgamestate": random.choice("FFFDDCI"),
        "hometeamname": random.choice(["Hosts", "hosts", "Hosts "]),
        "venueid": random.choice([7, 8]),
        "scheduledinnings": random.choice([2, 9]),
    }
    return [game(gamepk, (away, scores[0]), (home, scores[1]), **overrides)]


def _generate_linescore_rows(
    random: Random, gamepk: int, away: int, home: int
) -> list[Line]:
    half_innings = [
        (inning, side)
        for inning in (1, 2, 3, 10)[: random.randint(1, 4)]
        for side in (0, 1)
    ]
    rows = [
        half(
            gamepk,
            inning,
            side,
            (away, home)[side],
            random.choice([0, 0, 1, 2, 4]),
            errors=random.randrange(3),
        )
        for inning, side in half_innings
    ]
    edge_case = random.choice(
        [
            {"half": 2},
            {"runs": -1},
            {"runs": 2**31 - 1},
            {"battingteamid": random.choice(TEAMS)},
        ]
    )
    if random.random() < 0.3:
        random.choice(rows).update(edge_case)
    return rows


def _generate_runner_rows(
    random: Random, gamepk: int, away: int, home: int
) -> list[Line]:
    rows = []
    for _ in range(random.randrange(60)):
        runner_id = random.choice([1, 1, 1, 2, 3, random.randrange(40), 2**53 + 1])
        overrides = {
            "playindex": random.randrange(2),
            "playid": str(uuid.UUID(int=random.getrandbits(128))),
            "runnerfullname": (
                NAMES[runner_id % len(NAMES)] or "X"
                if random.random() < 0.98
                else random.choice(NAMES)
            ),
            "event": random.choice(EVENTS),
            "movementreason": random.choice(MOVEMENT_REASONS),
            "isout": random.choice([False, False, False, True, True, None]),
            "outbase": random.choice(END_BASES),
            "outnumber": 1,
            "rbi": False,
        }
        rows.append(
            runner_movement(
                gamepk,
                random.randrange(14),
                runner_id,
                random.choice(START_BASES),
                random.choice(END_BASES),
                **overrides,
            )
        )
    return rows


def _corrupt_rows(random: Random, rows: list[Line], dirt: float) -> list[Line]:
    """Return the rows with randomly injected duplicates, nulls and oversized strings."""

    def corrupt_value(column: str, value: object) -> object:
        if column == "snapshot" or random.random() >= dirt:
            return value
        return (
            value + "x" * random.choice([1, 100])
            if isinstance(value, str) and random.random() < 0.5
            else None
        )

    duplicates = [row for row in rows if random.random() < 3 * dirt]
    return [
        {column: corrupt_value(column, value) for column, value in row.items()}
        for row in rows + duplicates
    ]


def _generate_feed(random: Random, feed: str) -> dict[str, str | None]:
    """Generate the files for a feed with roughly a 50% chance of rejection. Game IDs overlap between feeds."""
    files: dict[str, str | None] = {
        f"{feed}/notes.txt": "x",
        f"{feed}/2030-12-01/sport_12/games.csv": "x",
    }
    for kind, rows in zip(
        KINDS,
        _generate_source_rows(
            random, random.sample(range(30), random.randrange(5)), dirt=0.001
        ),
    ):
        for snapshot in sorted({row["snapshot"] for row in rows}):
            snapshot_rows = [row for row in rows if row["snapshot"] == snapshot]
            files[f"{feed}/{snapshot}/sport_1/{kind.file_name}"] = _generate_file_text(
                random, kind, snapshot_rows
            )
    return files


def _generate_file_text(random: Random, kind: FileKind, rows: list[Line]) -> str | None:
    if random.random() < 0.15:
        non_text_columns = [
            name for name, data_type in kind.columns.items() if data_type != TEXT
        ]
        random.choice(rows)[random.choice(non_text_columns)] = random.choice(
            MALFORMED_VALUES
        )
    header = list(kind.header)
    text = csv_text(kind, rows)
    variants = [
        None,
        "\r\n\n",
        "<html>\n",
        csv_text(kind, []),
        csv_text(kind, rows, header[:-1]),
        text + "," * len(header),
        csv_text(
            kind,
            rows,
            random.sample([*header, "note, in full", "gamepk"], len(header) + 2),
        ),
        "\ufeff\r\n" + text.replace("\n", "\r\n\r\n"),
        text[: text.rindex(",")],
    ]
    return random.choice(variants) if random.random() < 0.35 else text

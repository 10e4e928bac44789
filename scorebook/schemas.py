"""Schemas for the three kinds of source file and the three tables built from them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()

# Headers that are SQL keywords are renamed; all others are just lowercased.
RENAMED_HEADERS = {"start": "start_text", "end": "end_text"}


@dataclass(frozen=True, eq=False)
class FileKind:
    """A kind of CSV file in a snapshot, with its expected header names (in order) and their data types."""

    name: str
    header: Mapping[str, DataType]

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def columns(self) -> dict[str, DataType]:
        return {
            RENAMED_HEADERS.get(name, name.lower()): data_type
            for name, data_type in self.header.items()
        }

    @property
    def raw_schema(self) -> StructType:
        """The raw table schema: arrival sequence number and source snapshot, followed by the file's typed columns."""
        columns = {"src_seq": LONG, "snapshot": TEXT, **self.columns}
        return StructType(
            [StructField(name, data_type) for name, data_type in columns.items()]
        )


GAMES = FileKind(
    "games",
    {
        "gamePk": LONG,
        "gameDate": TIMESTAMP,
        "officialDate": DATE,
        "sportId": LONG,
        "gameType": TEXT,
        "codedGameState": TEXT,
        "detailedState": TEXT,
        "awayteamid": LONG,
        "awayteamname": TEXT,
        "awayteamscore": INT,
        "hometeamid": LONG,
        "hometeamname": TEXT,
        "hometeamscore": INT,
        "venueid": LONG,
        "venuename": TEXT,
        "scheduledInnings": INT,
    },
)

LINESCORES = FileKind(
    "linescores",
    {
        "gamePk": LONG,
        "inning": INT,
        "half": INT,
        "battingteamid": LONG,
        "runs": INT,
        "hits": INT,
        "errors": INT,
        "leftOnBase": INT,
    },
)

RUNNERS = FileKind(
    "runners",
    {
        "gamePk": LONG,
        "atBatIndex": INT,
        "playIndex": INT,
        "playId": TEXT,
        "runnerid": LONG,
        "runnerfullName": TEXT,
        "originBase": TEXT,
        "start": TEXT,
        "end": TEXT,
        "event": TEXT,
        "eventType": TEXT,
        "movementReason": TEXT,
        "isOut": BOOLEAN,
        "outBase": TEXT,
        "outNumber": INT,
        "isScoringEvent": BOOLEAN,
        "rbi": BOOLEAN,
        "earned": BOOLEAN,
        "teamUnearned": BOOLEAN,
        "responsiblepitcherid": LONG,
    },
)

KINDS = (GAMES, LINESCORES, RUNNERS)


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A stored table's schema and constraints, used for both table creation and validation."""

    name: str
    source: FileKind
    schema: StructType
    key: tuple[str, ...]
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    uuid_columns: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.schema if not column.nullable]

    def per_feed(self) -> TableSpec:
        """Return a copy with ``feed`` prepended to the schema and key, for feeds with independent game ids."""
        return replace(
            self,
            schema=StructType([_required("feed", TEXT), *self.schema]),
            key=("feed", *self.key),
        )


def _required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


GAME = TableSpec(
    name="game",
    source=GAMES,
    schema=StructType(
        [
            _required("gamepk", LONG),
            _required("gamedate", TIMESTAMP),
            _required("officialdate", DATE),
            _required("sportid", LONG),
            _required("gametype", TEXT),
            _required("codedgamestate", TEXT),
            _required("detailedstate", TEXT),
            _required("awayteamid", LONG),
            _required("awayteamname", TEXT),
            _optional("awayteamscore", INT),
            _required("hometeamid", LONG),
            _required("hometeamname", TEXT),
            _optional("hometeamscore", INT),
            _required("venueid", LONG),
            _required("venuename", TEXT),
            _required("scheduledinnings", INT),
        ]
    ),
    key=("gamepk",),
    max_lengths={
        "gametype": 1,
        "codedgamestate": 10,
        "detailedstate": 50,
        "awayteamname": 100,
        "hometeamname": 100,
        "venuename": 100,
    },
)

LINESCORE = TableSpec(
    name="linescore",
    source=LINESCORES,
    schema=StructType(
        [
            _required("gamepk", LONG),
            _required("inning", INT),
            _required("half", INT),
            _required("battingteamid", LONG),
            _optional("runs", INT),
            _optional("hits", INT),
            _optional("errors", INT),
            _optional("leftonbase", INT),
            _required("battingteam_score", LONG),
            _required("battingteam_score_diff", LONG),
        ]
    ),
    key=("gamepk", "inning", "half"),
)

RUNNER_PLAY = TableSpec(
    name="runner_play",
    source=RUNNERS,
    schema=StructType(
        [
            _required("gamepk", LONG),
            _required("atbatindex", INT),
            _required("playindex", INT),
            _required("runnerid", LONG),
            _optional("playid", TEXT),
            _required("runnerfullname", TEXT),
            _required("startbase", TEXT),
            _required("endbase", TEXT),
            _required("reachedbase", TEXT),
            _optional("is_out", BOOLEAN),
            _required("eventtype", TEXT),
            _optional("movementreason", TEXT),
            _required("is_risp", BOOLEAN),
            _required("is_firsttothird", BOOLEAN),
            _required("is_secondtohome", BOOLEAN),
        ]
    ),
    key=("gamepk", "atbatindex", "playindex", "runnerid"),
    max_lengths={
        "runnerfullname": 100,
        "startbase": 2,
        "endbase": 2,
        "reachedbase": 2,
        "eventtype": 50,
        "movementreason": 50,
    },
    uuid_columns=("playid",),
)

# In load order.
TABLES = (GAME, LINESCORE, RUNNER_PLAY)

# Lineage table stored alongside TABLES in a warehouse: ``(gamepk, snapshot)`` records each game's source snapshot.
GAME_SNAPSHOT = "game_snapshot"

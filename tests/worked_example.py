"""A small sample season whose expected tables and reports were calculated by hand."""

from tests.support import DAY_2, game, half, runner_movement

GAMES = [
    game(1, (10, 3), (20, 4)),
    game(2, (20, None), (30, None), detailedstate="Postponed"),
    game(3, (10, 1), (30, 1), gametype="S", detailedstate="Final: Tied"),
    game(2, (20, 2), (30, 0), snapshot=DAY_2),
    game(
        4,
        (30, 1),
        (10, 2),
        snapshot=DAY_2,
        gametype="W",
        detailedstate="Tie, then decided",
    ),
    game(5, (10, 1), (30, 0), snapshot=DAY_2),
    game(6, (10, None), (20, None), snapshot=DAY_2, detailedstate="Cancelled"),
]

HALF_INNINGS = [
    # Out of order, with an inning that would sort first as a string.
    half(1, 10, 1, 20, 3),
    half(1, 2, 0, 10, 3),
    half(1, 2, 1, 20, 1),
    half(1, 10, 0, 10, 0),
    # Superseded by the next day's snapshot.
    half(2, 2, 0, 20, 9),
    half(2, 2, 1, 30, 9),
    half(2, 1, 0, 20, 2, snapshot=DAY_2),
    half(2, 1, 1, 30, 0, snapshot=DAY_2),
    half(4, 1, 0, 30, 1, snapshot=DAY_2),
    half(4, 1, 1, 10, 2, snapshot=DAY_2),
    half(4, 2, 0, 30, 0, snapshot=DAY_2),
    half(4, 2, 1, 10, None, snapshot=DAY_2),
    # Only one team bats in game 5, and game 9 has no matching row in GAMES.
    half(5, 1, 0, 10, 1, snapshot=DAY_2),
    half(9, 1, 0, 10, 1, snapshot=DAY_2),
    half(9, 1, 1, 20, 1, snapshot=DAY_2),
]

_STEAL = {"event": "Steal", "movementreason": "r_stolen_base_2b"}

RUNNER_MOVEMENTS = [
    runner_movement(1, 0, 100, None, "1B"),
    runner_movement(1, 1, 100, "1B", "3B"),
    runner_movement(1, 2, 100, "1B", None, isout=True, outbase="3B"),
    runner_movement(1, 3, 100, "1B", None, isout=True, outbase="Home"),
    runner_movement(1, 4, 100, "2B", "score", event="Home Run"),
    runner_movement(
        1,
        5,
        100,
        "2B",
        None,
        isout=True,
        outbase="4B",
        movementreason="r_caught_stealing",
    ),
    runner_movement(1, 6, 50, "1B", "2B"),
    runner_movement(1, 6, 50, "2B", "3B"),
    runner_movement(1, 7, 50, "1B", "2B", **_STEAL),
    runner_movement(1, 8, 50, "1B", None, isout=True, outbase="2B", **_STEAL),
    runner_movement(1, 9, 50, "1B", None, isout=None, **_STEAL),
    runner_movement(
        4,
        0,
        50,
        "2B",
        "score",
        snapshot=DAY_2,
        event="Steal",
        movementreason="Stolen Base",
    ),
    runner_movement(4, 1, 50, "1B", "3B", snapshot=DAY_2, event="Double"),
    runner_movement(4, 2, 300, "1B", "score", snapshot=DAY_2, event="Double"),
]

SOURCE_ROWS = (GAMES, HALF_INNINGS, RUNNER_MOVEMENTS)

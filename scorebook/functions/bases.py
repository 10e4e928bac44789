"""Column expressions for a runner's start base, end base and last base reached safely."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base codes in base-running order: at bat, first, second, third and home.
BASE_ORDER = ("B", "1B", "2B", "3B", "HM")
BATTER, FIRST, SECOND, THIRD, HOME = BASE_ORDER

# Matches the values that feeds use for home plate.
HOME_PATTERN = "(?i)score|home"


def normalize_base(text: Column) -> Column:
    """Map a raw feed value (``1st``, ``2b``, ``SCORED``) to a base code. Unrecognized values are left unchanged."""
    return (
        F.when(text.isNull() | (text == ""), BATTER)
        .when(text.contains("1"), FIRST)
        .when(text.contains("2"), SECOND)
        .when(text.contains("3"), THIRD)
        .when(text.rlike(HOME_PATTERN), HOME)
        .otherwise(text)
    )


def out_flag(is_out: Column) -> Column:
    """Return whether the runner is out, treating null as false."""
    return is_out.eqNullSafe(True)


def end_base(end_text: Column, out_base_text: Column, is_out: Column) -> Column:
    """Return the base where the movement ended, whether the runner was safe or out."""
    return F.when(is_out, normalize_base(out_base_text)).otherwise(
        normalize_base(end_text)
    )


def reached_base(endbase: Column, is_out: Column) -> Column:
    """Return the last base reached safely. For a runner who was put out, this is the base before ``endbase``."""
    reached = F.when(~out_flag(is_out), endbase)
    for previous_base, base in zip(BASE_ORDER, BASE_ORDER[1:]):
        reached = reached.when(endbase == base, previous_base)
    return reached.otherwise(BATTER)


def is_risp(startbase: Column) -> Column:
    """Return whether the runner started in scoring position."""
    return startbase.isin(SECOND, THIRD)


def is_run(endbase: Column, is_out: Column) -> Column:
    """Return whether the movement scored a run."""
    return (endbase == HOME) & ~out_flag(is_out)

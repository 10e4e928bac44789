"""Predicates that classify base-running movements."""

from __future__ import annotations

from pyspark.sql import Column

from scorebook.functions.bases import FIRST, HOME, SECOND, THIRD

# Case-insensitive patterns for feed events and reasons. Reasons may use any single character as a separator.
HOME_RUN_PATTERN = "(?i)home ?run"
STOLEN_BASE_PATTERN = "(?is)stolen.base"
CAUGHT_STEALING_PATTERN = "(?is)caught.stealing"


def is_home_run(event: Column) -> Column:
    """Return whether the event is a home run; false if the event is null."""
    return event.isNotNull() & event.rlike(HOME_RUN_PATTERN)


def is_first_to_third(startbase: Column, endbase: Column, event: Column) -> Column:
    """Match first-to-third attempts, safe or out, excluding home runs."""
    return (startbase == FIRST) & (endbase == THIRD) & ~is_home_run(event)


def is_second_to_home(startbase: Column, endbase: Column, event: Column) -> Column:
    """Match second-to-home attempts, safe or out, excluding home runs."""
    return (startbase == SECOND) & (endbase == HOME) & ~is_home_run(event)


def is_stolen_base(reason: Column, is_out: Column) -> Column:
    """Match steals where the runner is known to be safe."""
    return reason.rlike(STOLEN_BASE_PATTERN) & ~is_out


def is_caught_stealing(reason: Column, is_out: Column) -> Column:
    """Match outs with a stolen-base reason, which is how the standard reports count failed steals."""
    return reason.rlike(STOLEN_BASE_PATTERN) & is_out


def is_steal_attempt(reason: Column, is_out: Column) -> Column:
    """Match steal attempts with a non-null outcome, including those with a caught-stealing reason."""
    return is_out.isNotNull() & (
        reason.rlike(STOLEN_BASE_PATTERN) | reason.rlike(CAUGHT_STEALING_PATTERN)
    )


def is_extra_base_on_single(
    event: Column, startbase: Column, reachedbase: Column
) -> Column:
    """Return whether a runner on base safely advanced two or more bases on a single."""
    from_first = (startbase == FIRST) & reachedbase.isin(THIRD, HOME)
    from_second = (startbase == SECOND) & (reachedbase == HOME)
    return (event == "Single") & (from_first | from_second)


def is_extra_base_on_double(
    event: Column, startbase: Column, reachedbase: Column
) -> Column:
    """Return whether a runner scored from first on a double."""
    return (event == "Double") & (startbase == FIRST) & (reachedbase == HOME)

"""Per-table checks for the constraint violations that would fail a strict load of a season."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorebook.functions.keys import all_not_null, key_text
from scorebook.operators.constraints import (
    check_not_null,
    check_primary_key,
    check_types,
)
from scorebook.operators.frames import concat_labelled
from scorebook.plans.builders import two_team_snapshots
from scorebook.plans.season import Season
from scorebook.schemas import LINESCORES, RUNNERS, TABLES, TableSpec


def find_key_violations(season: Season, spec: TableSpec) -> DataFrame:
    """Return the duplicate or incomplete keys in a table's source rows, which its builder skips."""
    violations = _invalid_keys(season, spec).join(season.latest, season.latest.columns)
    return violations.select(*spec.key, "problem", "row_count")


def check_primary_keys(season: Season) -> DataFrame:
    """Return ``(table_name, key_text, problem, row_count)`` for each primary key violation in the three tables."""
    violations = {
        spec.name: _invalid_keys(season, spec).withColumn(
            "key_text", key_text(spec.key)
        )
        for spec in TABLES
    }
    latest_violations = concat_labelled("table_name", violations).join(
        season.latest, season.latest.columns
    )
    return latest_violations.select("table_name", "key_text", "problem", "row_count")


def check_required_columns(season: Season) -> DataFrame:
    """Count the nulls in each required column of the three tables."""
    return concat_labelled(
        "table_name",
        {spec.name: check_not_null(season.table(spec), spec) for spec in TABLES},
    )


def check_value_limits(season: Season) -> DataFrame:
    """Count max-length violations and malformed UUIDs in each column with either constraint."""
    constrained_specs = (
        spec for spec in TABLES if spec.max_lengths or spec.uuid_columns
    )
    return concat_labelled(
        "table_name",
        {
            spec.name: check_types(season.table(spec), spec)
            for spec in constrained_specs
        },
    )


def _invalid_keys(season: Season, spec: TableSpec) -> DataFrame:
    """Return key violations in all snapshots. Aggregates first so only the few invalid keys are joined to games."""
    raw_df = season.raw(spec.source)
    if spec.source is RUNNERS:
        # Duplicate keys are expected here: a multi-leg runner movement has one row per leg.
        raw_df = raw_df.where(~all_not_null(spec.key))
    violations = check_primary_key(raw_df, [*spec.key, "snapshot"])
    if spec.source is LINESCORES:
        return violations.join(
            two_team_snapshots(raw_df, season.game_key), season.latest.columns
        )
    return violations

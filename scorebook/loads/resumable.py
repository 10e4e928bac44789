"""A checkpointed load that can resume after a planned stop or a failure at any point."""

from __future__ import annotations

import logging

from scorebook.plans.season import Season
from scorebook.schemas import GAME, GAME_SNAPSHOT, TABLES, FileKind
from scorebook.session import MAX_OPEN_FILES
from scorebook.sources.partitions import hash_partition
from scorebook.sources.warehouse import (
    PARTITION_COLUMN,
    Append,
    Change,
    Overwrite,
    Rename,
    Warehouse,
)

log = logging.getLogger(__name__)

_PROGRESS_KEY = "resumable_load"


def resume_load(
    season: Season, warehouse: Warehouse, slices: int = 8, max_slices: int | None = None
) -> int:
    """Start or resume loading the three tables and return the number of slices written by this run.

    Each raw source is read once and staged in ``slices`` partitions by a hash of ``gamepk``. Its table is then built
    slice by slice under a temporary name, with each slice and its checkpoint written in one commit. The last slice's
    commit also renames the table. ``max_slices`` ends a run early, for example to fit a maintenance window.
    """
    initial_progress = {
        "slices": slices,
        "slices_done": 0,
        "staged": [],
        "runs": 0,
        "completed_in_run": {},
    }
    progress = warehouse.progress.get(_PROGRESS_KEY, initial_progress)
    slices = progress["slices"]
    all_slices = [
        (spec, slice_index) for spec in TABLES for slice_index in range(slices)
    ]
    pending_slices = all_slices[progress["slices_done"] :][:max_slices]
    progress["runs"] += 1
    for spec, slice_index in pending_slices:
        if spec.name not in progress["staged"]:
            partitioned_df = season.raw(spec.source).withColumn(
                PARTITION_COLUMN, hash_partition("gamepk", buckets=slices)
            )
            progress["staged"].append(spec.name)
            staging_write = Overwrite(
                _staged_table(spec.source),
                partitioned_df,
                clustered=slices < MAX_OPEN_FILES,
            )
            warehouse.commit(staging_write, progress={_PROGRESS_KEY: progress})

        season_slice = _staged_slice(warehouse, slice_index)
        outputs = {spec.name: season_slice.table(spec)} | (
            {GAME_SNAPSHOT: season_slice.latest} if spec is GAME else {}
        )
        # Overwrite on the first slice, since an abandoned load may have left rows in the temporary tables.
        write_op = Append if slice_index else Overwrite
        changes: list[Change] = [
            write_op(f"{table}_loading", df) for table, df in outputs.items()
        ]
        if slice_index == slices - 1:
            changes += [Rename(f"{table}_loading", table) for table in outputs]
            progress["completed_in_run"][spec.name] = progress["runs"]
        progress["slices_done"] += 1
        warehouse.commit(*changes, progress={_PROGRESS_KEY: progress})
        log.info("Loaded slice %d of %d of %s.", slice_index + 1, slices, spec.name)
    return len(pending_slices)


def completed_tables(warehouse: Warehouse) -> dict[str, int]:
    """Map each fully loaded table to the number of the run that completed it."""
    return warehouse.progress.get(_PROGRESS_KEY, {}).get("completed_in_run", {})


def _staged_table(kind: FileKind) -> str:
    return f"{kind.raw_table}_staged"


def _staged_slice(warehouse: Warehouse, slice_index: int) -> Season:
    return Season(
        lambda kind: warehouse.scan_partitions(
            _staged_table(kind), [str(slice_index)]
        ).drop(PARTITION_COLUMN)
    )

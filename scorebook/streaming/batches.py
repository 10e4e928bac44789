"""Exactly-once writes of streaming micro-batches to a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorebook.schemas import FileKind
from scorebook.sources.warehouse import Change, Warehouse
from scorebook.streaming.arrivals import StreamSource, Inputs

_LAST_BATCH = "last_batch"


@dataclass(frozen=True, eq=False)
class Batch:
    """A micro-batch and its target warehouse, with all previous batches applied."""

    rows: DataFrame
    warehouse: Warehouse
    cleanup: ExitStack

    def keep(self, df: DataFrame) -> DataFrame:
        """Persist a DataFrame that several steps reuse, and unpersist it when the batch ends."""
        self.cleanup.callback(df.unpersist)
        return df.persist()


Update = Callable[[Batch], Sequence[Change]]


@dataclass(frozen=True, eq=False)
class LiveTable:
    """A table maintained incrementally from streams of raw rows.

    ``inputs`` maps each file kind to the columns required in addition to ``src_seq``, ``snapshot`` and ``gamepk``.
    ``update`` receives the rows of all file kinds in one batch, labelled with a ``kind`` column.
    """

    name: str
    inputs: Inputs
    update: Update

    def columns(self, kind: FileKind) -> list[str]:
        """Return all raw columns to read for one file kind."""
        return ["src_seq", "snapshot", "gamepk", *self.inputs[kind]]

    def follow(
        self, source: StreamSource, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query that maintains this table; see :func:`start_stream`."""
        inputs = {kind: self.columns(kind) for kind in self.inputs}

        def update(batch: Batch) -> Sequence[Change]:
            raw_df = source.rows(batch.rows, inputs).where(F.col("gamepk").isNotNull())
            return self.update(replace(batch, rows=batch.keep(raw_df)))

        return start_stream(
            source.stream(inputs, warehouse), update, warehouse, interval
        )


def start_stream(
    df: DataFrame, update: Update, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start or resume a streaming query that writes to a dedicated warehouse.

    The query triggers every ``interval``, such as ``"5 minutes"``; without one it processes available data and stops.
    A batch's changes and its ID are committed atomically, so a batch that Spark replays after a failure is
    either skipped or applied to the same state as its first attempt.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.progress.get(_LAST_BATCH, -1) < batch_id:
            with ExitStack() as cleanup:
                warehouse.commit(
                    *update(Batch(batch_df, warehouse, cleanup)),
                    progress={_LAST_BATCH: batch_id},
                )

    writer = df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{warehouse.root}/offsets"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()

"""Filter out late-arriving raw rows using the delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.csv_text import convert
from scorebook.functions.dates import SECONDS_PER_DAY
from scorebook.operators.joins import split_by_key_match
from scorebook.plans.season import Season
from scorebook.schemas import DATE, FileKind


def filter_on_time_rows(
    season: Season, deliveries: DataFrame, within_days: int = 2
) -> Season:
    """Keep the rows that arrived within ``within_days`` of their snapshot's UTC midnight, as seen by a nightly load.

    Rows with no logged delivery, or whose snapshot is not a valid date, are treated as late.
    """
    deadline = (
        F.unix_date(convert("snapshot", DATE)).cast("long") + within_days
    ) * SECONDS_PER_DAY
    on_time_deliveries = deliveries.where(F.unix_seconds("arrived_at") < deadline)

    def read_on_time_rows(kind: FileKind) -> DataFrame:
        on_time_keys = (
            on_time_deliveries.where(F.col("kind") == kind.name)
            .select("gamepk", "snapshot")
            .dropna()
        )
        on_time_rows, _ = split_by_key_match(season.raw(kind), on_time_keys)
        return on_time_rows

    return Season(read_on_time_rows)

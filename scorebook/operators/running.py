"""Running totals over ordered groups.

:func:`running_score` and :func:`running_margin` are plain window expressions for inherently small groups, such
as the half-innings of one game. :func:`with_running_totals` and :func:`with_lookback` split each group into blocks,
for groups that can be as large as the table, such as the games of one team.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scorebook.workspace import materialize

BLOCK_ROWS = 1_000


def running_score(
    key: Sequence[str], team_column: str, order_by: Sequence[str], value_column: str
) -> Column:
    """Return the team's total before the current row: 0 initially, and null if any of its earlier values is null."""
    return _exclusive_running_sum(
        value_column, Window.partitionBy(*key, team_column).orderBy(*order_by)
    )


def running_margin(
    key: Sequence[str], team_column: str, order_by: Sequence[str], value_column: str
) -> Column:
    """Return the team's total minus its opponent's before the current row, or null if any earlier value is null."""
    combined_score = _exclusive_running_sum(
        value_column, Window.partitionBy(*key).orderBy(*order_by)
    )
    # Windows are evaluated in expression order. Putting the coarser partitioning first lets both share one shuffle.
    return -combined_score + 2 * running_score(key, team_column, order_by, value_column)


def with_running_totals(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
    blocks: int | None = None,
) -> DataFrame:
    """Add a cumulative sum per key, including the current row, for each named expression in ``measures``.

    Range partitioning splits the table into blocks of similar size, so a large group spans many tasks. Each block
    is summed independently and then offset by the totals of the group's preceding blocks. Keys and measures must not
    be null, and ``order_by`` must be unique within a key. With no key, the whole table is one group. Spark chooses
    the number of ``blocks`` by default.
    """
    partitioned = (
        df.repartitionByRange(blocks, *key, *order_by)
        if blocks
        else df.repartitionByRange(*key, *order_by)
    )
    # Range bounds are sampled, so materialize the blocks to give both reads below the same partitioning.
    helper_columns = {"_block": F.spark_partition_id(), "_whole_table": F.lit(True)}
    blocks_df = materialize(
        partitioned.withColumns({**measures, **helper_columns}), "blocks"
    )
    key = key or ["_whole_table"]

    offset_window = (
        Window.partitionBy(*key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        blocks_df.groupBy(*key, "_block")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *key,
            "_block",
            *(
                F.sum(name).over(offset_window).alias(f"_carried_{name}")
                for name in measures
            ),
        )
    )
    block_window = (
        Window.partitionBy(*key, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks_df.join(block_offsets, [*key, "_block"])
        .withColumns(
            {
                name: F.sum(name).over(block_window) + F.zeroifnull(f"_carried_{name}")
                for name in measures
            }
        )
        .select(*df.columns, *measures)
    )


def with_lookback(
    df: DataFrame,
    key: Sequence[str],
    position_column: str,
    max_lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add window columns that look back at most ``max_lookback`` rows.

    ``position_column`` must be a gapless, 1-based row number within each key. Groups are split into blocks of
    ``block_rows``, and each block gets a temporary copy of the previous block's trailing rows.
    """
    if max_lookback > block_rows:
        raise ValueError("A window can't reach further back than one block.")
    source_block = F.expr(f"({position_column} - 1) div {block_rows}")
    last_overlap_block = F.expr(
        f"({position_column} - 1 + {max_lookback}) div {block_rows}"
    )
    return (
        df.withColumn("_block", F.explode(F.sequence(source_block, last_overlap_block)))
        .withColumns(
            build_columns(Window.partitionBy(*key, "_block").orderBy(position_column))
        )
        .where(F.col("_block") == source_block)
        .drop("_block")
    )


def _exclusive_running_sum(value_column: str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    has_no_nulls = F.count_if(F.col(value_column).isNull()).over(preceding_rows) == 0
    return F.when(
        has_no_nulls, F.coalesce(F.sum(value_column).over(preceding_rows), F.lit(0))
    )

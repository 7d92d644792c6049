"""Skew-tolerant running totals over ordered groups of any size.

A window function sorts each group in a single task. Groups that are too large for that are
range-partitioned into consecutive blocks. Each block is windowed separately and then combined with
a carry-over from the preceding blocks, so the result matches that of a single window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashward.functions.expressions import named_columns
from cashward.plans.scratch import materialize
from cashward.plans.sizing import is_small, get_shuffle_partitions
from cashward.plans.skew import hot_keys

_ROWS_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_ROWS_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class RunningColumn:
    """A window aggregate: the sum or last non-null of ``value`` over the window ``frame``."""

    value: str
    frame: str
    is_sum: bool

    def in_block(self, window: str) -> str:
        """Return SQL for the partial result within a single block."""
        return self._over(self.value, window, self.frame)

    def block_summary(self, order: str) -> str:
        """Return SQL that aggregates a whole block to a single value."""
        if self.is_sum:
            return f"sum({self.value})"
        return (
            f"max_by({self.value}, if(({self.value}) IS NULL, NULL, struct({order})))"
        )

    def from_other_blocks(self, summary: str, window: str) -> str:
        """Return SQL for a block's carry-over from the summaries of its group's other blocks."""
        if self.frame == _ALL_ROWS:
            return f"{self._over(summary, window, _ALL_ROWS)} - coalesce({summary}, 0)"
        return self._over(summary, window, _ROWS_BEFORE_CURRENT)

    def combine(self, partial: str, carry: str) -> str:
        """Return SQL for the group-level result. ``carry`` is null if the group was not split."""
        return (
            f"{partial} + coalesce({carry}, 0)"
            if self.is_sum
            else f"coalesce({partial}, {carry})"
        )

    def _over(self, value: str, window: str, frame: str) -> str:
        over = f"OVER ({window} {frame})"
        return (
            f"coalesce(sum({value}) {over}, 0)"
            if self.is_sum
            else f"last({value}, true) {over}"
        )


def running_sum(value: str) -> RunningColumn:
    """Define the cumulative sum of ``value`` through the current row; nulls count as zero."""
    return RunningColumn(value, _ROWS_THROUGH_CURRENT, is_sum=True)


def group_sum(value: str) -> RunningColumn:
    """Define the sum of ``value`` over the whole group; nulls count as zero."""
    return RunningColumn(value, _ALL_ROWS, is_sum=True)


def previous_non_null(value: str) -> RunningColumn:
    """Define the last non-null ``value`` before the current row, or null if there is none."""
    return RunningColumn(value, _ROWS_BEFORE_CURRENT, is_sum=False)


def with_running(
    rows: DataFrame, group: list[str], order: list[str], **columns: RunningColumn
) -> DataFrame:
    """Add running columns. ``order`` must have no ties, and ``group`` must contain no nulls.

    Unless the input is small, this eagerly estimates group sizes and reads ``rows`` more than
    once, so pass a table scan or a materialized DataFrame.
    """
    hot_keys_df = find_skewed_groups(rows, group, order)
    if hot_keys_df is None:
        return in_windows(rows, group, order, **columns)
    return _compute_running_in_blocks(rows, hot_keys_df, group, order, columns)


def find_skewed_groups(
    rows: DataFrame, group: list[str], order: list[str]
) -> DataFrame | None:
    """Return the groups too large for one task, with a broadcast hint, or None if none are."""
    if is_small(rows):
        return None
    hot_keys_df = materialize(hot_keys(rows, group, ", ".join(order)))
    return None if hot_keys_df.isEmpty() else F.broadcast(hot_keys_df)


def in_windows(
    rows: DataFrame, group: list[str], order: list[str], **columns: RunningColumn
) -> DataFrame:
    """Add running columns like ``with_running``, assuming that each group fits in one task."""
    window = _window_spec_sql(group, order)
    window_exprs = (
        f"{column.in_block(window)} AS {name}" for name, column in columns.items()
    )
    return rows.selectExpr("*", *window_exprs)


def _compute_running_in_blocks(
    rows: DataFrame,
    hot_keys_df: DataFrame,
    group: list[str],
    order: list[str],
    columns: dict[str, RunningColumn],
) -> DataFrame:
    # Spark samples range bounds randomly. Materialize so that both consumers see the same blocks.
    blocks_df = materialize(
        rows.join(hot_keys_df, group, "left_semi")
        .repartitionByRange(get_shuffle_partitions(rows.sparkSession), *group, *order)
        .selectExpr("*", "spark_partition_id() AS _block")
    )
    unskewed_df = rows.join(hot_keys_df, group, "left_anti").selectExpr(
        "*", "0 AS _block"
    )
    block_key = [*group, "_block"]

    # Each range bound splits at most one group, so the row count is at most hot keys + partitions.
    carry_df = F.broadcast(_carried(blocks_df, group, order, columns))
    result_exprs = (
        f"{column.combine(name, f'_carried_{name}')} AS {name}"
        for name, column in columns.items()
    )
    return (
        in_windows(unskewed_df.unionByName(blocks_df), block_key, order, **columns)
        .join(carry_df, block_key, "left")
        .selectExpr(*rows.columns, *result_exprs)
    )


def _carried(
    blocks_df: DataFrame,
    group: list[str],
    order: list[str],
    columns: dict[str, RunningColumn],
) -> DataFrame:
    """Return one row per block with its carry-over from the other blocks in its group."""
    agg_exprs = {
        name: column.block_summary(", ".join(order)) for name, column in columns.items()
    }
    window = _window_spec_sql(group, ["_block"])
    carry_exprs = (
        f"{column.from_other_blocks(name, window)} AS _carried_{name}"
        for name, column in columns.items()
    )
    summary_df = blocks_df.groupBy(*group, "_block").agg(*named_columns(**agg_exprs))
    return summary_df.selectExpr(*group, "_block", *carry_exprs)


def _window_spec_sql(group: list[str], order: list[str]) -> str:
    return f"PARTITION BY {', '.join(group)} ORDER BY {', '.join(order)}"

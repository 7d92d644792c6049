"""Data skipping for reading a set of IDs from a stored table.

Parquet keeps min/max statistics for every row group and page. When a table is sorted by an ID, a
pushed-down predicate on literals can skip most of it, which a join cannot do.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashward.plans.sizing import is_small

PruningFilter = Callable[[DataFrame], DataFrame]

# These limit the data collected to the driver and the size of the predicate pushed to each scan.
_MAX_LISTED_IDS = 1000
_MAX_RANGES = 64


def cluster_by_range(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort so that each file and page covers one range of ``sort_columns``."""
    return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


def build_pruning_filter(keys_df: DataFrame, column: str) -> PruningFilter:
    """Return a function that prunes a table to rows whose ``column`` may occur in ``keys_df``.

    All matching rows are kept, possibly with false positives. ``keys_df`` is not read until the
    function is applied to a large table.
    """
    get_predicate = cache(lambda: build_covering_predicate(keys_df, column))
    return lambda df: df if is_small(df) else df.filter(get_predicate())


def build_covering_predicate(keys_df: DataFrame, column: str) -> str:
    """Build a SQL predicate of bounded size matching every non-null value of an integer column.

    A few values produce an IN list. Otherwise the values are split into equal-width bins, and the
    predicate covers the min/max range of each bin.
    """
    ids_df = keys_df.selectExpr(f"bigint({column}) AS id").filter("id IS NOT NULL")
    ids = sorted(row.id for row in ids_df.distinct().take(_MAX_LISTED_IDS + 1))
    if not ids:
        return "false"
    if len(ids) <= _MAX_LISTED_IDS:
        return f"{column} IN ({', '.join(f'{value}L' for value in ids)})"
    return _build_balanced_or(
        [
            f"{column} >= {low}L AND {column} <= {high}L"
            for low, high in _compute_id_ranges(ids_df)
        ]
    )


def _compute_id_ranges(ids_df: DataFrame) -> list[tuple[int, int]]:
    min_max_exprs = (F.min("id"), F.max("id"))
    min_id, max_id = ids_df.agg(*min_max_exprs).first()
    bin_width = (max_id - min_id) // (_MAX_RANGES - 1) + 1
    bins_df = ids_df.groupBy(F.expr(f"id DIV {bin_width}L")).agg(*min_max_exprs)
    return sorted((low, high) for _, low, high in bins_df.collect())


def _build_balanced_or(conditions: Sequence[str]) -> str:
    """Build a balanced OR tree, since Spark and Parquet both traverse predicates recursively."""
    if len(conditions) == 1:
        return f"({conditions[0]})"
    mid = len(conditions) // 2
    return f"({_build_balanced_or(conditions[:mid])} OR {_build_balanced_or(conditions[mid:])})"

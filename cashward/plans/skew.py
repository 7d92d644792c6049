"""Joins for skewed data, where one key (such as a book or item) has a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashward.functions.expressions import named_columns
from cashward.plans.scratch import persist_for_reuse
from cashward.plans.sizing import (
    fits_broadcast,
    has_few_rows,
    is_bucketed,
    is_small,
    rows_per_task,
    get_shuffle_partitions,
)

# Caps the broadcast list of hot keys. A key beyond the cap is still fully processed: it has fewer
# rows than 10,000 other keys, so it sends less than 1/10,000 of the table to its task.
MAX_HOT_KEYS = 10_000

# Rows sampled per task-sized set of rows, which estimates key counts to within about 10%.
_SAMPLES_PER_TASK = 100


def build_skew_sample(df: DataFrame, *id_columns: str) -> DataFrame:
    """Return a small reusable sample of ``df`` to pass as the ``origin`` of several joins.

    The table is then scanned once to detect hot keys for all of them, whatever their join keys.
    """
    return persist_for_reuse(_sample_by_hash(df, *id_columns))


def hot_keys(df: DataFrame, keys: list[str], row_id: str) -> DataFrame:
    """Return the keys with too many rows for one task, with each key's task count in ``_tasks``.

    The result affects only partitioning, never correctness, so an estimate is enough and avoids
    shuffling the full table. ``df`` may be derived from ``build_skew_sample``.
    """
    spark = df.sparkSession
    limit = rows_per_task(spark)
    return (
        (df if "_stands_for" in df.columns else _sample_by_hash(df, *keys, row_id))
        .groupBy(*keys)
        .agg(*named_columns(_rows="sum(_stands_for)"))
        .filter(f"_rows > {limit}")
        .orderBy(F.desc("_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            *keys,
            f"least(ceil(_rows / {limit}), {get_shuffle_partitions(spark)}) AS _tasks",
        )
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    row_id: str,
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key; ``how`` must be inner or left.

    The lookup is broadcast if it is small enough. Otherwise, the rows of each hot key are salted
    with a hash of ``row_id``, and only the lookup rows for those keys are replicated.

    Hot key detection scans the key columns a second time. If ``df`` is the result of a large
    join, pass its source scan, or a ``build_skew_sample`` of it, as ``origin`` to read instead.
    """
    if fits_broadcast(lookup_df):
        if has_few_rows(lookup_df):
            return df.join(F.broadcast(lookup_df), keys, how)
    elif is_small(df):
        return df.join(lookup_df, keys, how)

    hot_keys_df = hot_keys(df if origin is None else origin, keys, row_id)
    salted_df, replicated_df = _salt_hot_keys(
        df, lookup_df, hot_keys_df, keys, row_id, "_salt"
    )
    # Without the hint, Spark could still broadcast the lookup based on its compressed file size.
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def bucketed_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    row_id: str,
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join like ``lookup_join``, but without shuffling a bucketed lookup with one row per key.

    Salting would force that shuffle. Instead, the lookup rows for hot keys (at most
    ``MAX_HOT_KEYS``) are broadcast, and their matching rows are spread across arbitrary buckets.
    The last column in ``keys`` must be a long.
    """
    if not is_bucketed(lookup_df) or fits_broadcast(lookup_df) or is_small(df):
        return lookup_join(df, lookup_df, keys, row_id, how, origin)

    def prefix_columns(prefix: str) -> list[str]:
        return [f"{name} AS {prefix}{name}" for name in lookup_df.columns]

    *leading_keys, last_key = keys
    hot_keys_df = F.broadcast(hot_keys(df if origin is None else origin, keys, row_id))
    hot_lookup_df = lookup_df.join(hot_keys_df, keys, "left_semi").selectExpr(
        *keys, *prefix_columns("_hot_")
    )
    join_conditions = [
        *(f"{key} = _own_{key}" for key in leading_keys),
        f"_route = _own_{last_key}",
        "_is_asking",
    ]
    value_columns = [name for name in lookup_df.columns if name not in keys]
    return (
        df.join(hot_keys_df, keys, "left")
        .join(F.broadcast(hot_lookup_df), keys, "left")
        .selectExpr("*", f"_tasks IS NULL AND {last_key} IS NOT NULL AS _is_asking")
        .selectExpr("*", f"if(_is_asking, {last_key}, xxhash64({row_id})) AS _route")
        .join(
            lookup_df.selectExpr(*prefix_columns("_own_")),
            F.expr(" AND ".join(join_conditions)),
            "left",
        )
        .filter(
            "true"
            if how == "left"
            else f"coalesce(_hot_{last_key}, _own_{last_key}) IS NOT NULL"
        )
        .selectExpr(
            *df.columns,
            *(f"coalesce(_hot_{c}, _own_{c}) AS {c}" for c in value_columns),
        )
    )


def pair_join(
    left: DataFrame, right: DataFrame, keys: list[str], left_id: str, right_id: str
) -> DataFrame:
    """Perform a many-to-many inner join on ``keys``, where either or both sides may be skewed.

    Each hot key is split over a grid of tasks: each side is salted along one axis and replicated
    along the other. Both sides are read twice, so pass table scans or materialized DataFrames.
    """
    if is_small(left) and is_small(right):
        return left.join(right, keys)
    left_hot_df = hot_keys(left, keys, left_id)
    right_hot_df = hot_keys(right, keys, right_id)
    left, right = _salt_hot_keys(left, right, left_hot_df, keys, left_id, "_row")
    right, left = _salt_hot_keys(right, left, right_hot_df, keys, right_id, "_column")
    return left.join(right, [*keys, "_row", "_column"]).drop("_row", "_column")


def _sample_by_hash(df: DataFrame, *id_columns: str) -> DataFrame:
    """Sample rows by hash, so retries are deterministic, with the weight in ``_stands_for``."""
    weight = max(1, rows_per_task(df.sparkSession) // _SAMPLES_PER_TASK)
    sample_df = df.filter(f"pmod(hash({', '.join(id_columns)}), {weight}) = 0")
    return sample_df.selectExpr("*", f"{weight} AS _stands_for")


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    hot_keys_df: DataFrame,
    keys: list[str],
    row_id: str,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign each ``skewed_df`` row one salt, and replicate ``other_df`` rows across all salts."""

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(F.broadcast(hot_keys_df), keys, "left")
        return joined_df.selectExpr("*", f"{salt_expr} AS {salt_column}").drop("_tasks")

    # Null join keys never match, so those rows can be sent to any task.
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    row_hash = f"xxhash64({row_id})"
    num_salts = "coalesce(_tasks, 1)"
    return (
        with_salt(
            skewed_df, f"if({has_null_key}, {row_hash}, pmod({row_hash}, {num_salts}))"
        ),
        with_salt(other_df, f"explode(sequence(0L, {num_salts} - 1))"),
    )

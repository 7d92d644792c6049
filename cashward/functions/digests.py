"""Row-set checksums that cover every value and are independent of row order and file layout."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from cashward.functions.money import cast_money

_HASH_SEEDS = (1, 2)
_MONEY_TYPE_PATTERN = re.compile(r"decimal\(\d+,2\)")

# Spark stores this decimal type in a long. Wider decimals allocate several objects per value.
_COMPACT_MONEY_TYPE = "decimal(18,2)"


def row_hashes(df: DataFrame) -> list[str]:
    """Build two independent hash expressions over all columns, for use with ``ROWS_DIGEST``.

    Money columns may have any precision. Spark's hash functions skip nulls, so they would not
    detect a value moving to an adjacent null column. Each value is therefore hashed together
    with its null flag.
    """
    hash_inputs = ", ".join(
        f"isnull({col_name}), {_hash_input_expr(col_name, dtype)}"
        for col_name, dtype in df.dtypes
    )
    return [f"xxhash64({seed}, {hash_inputs}) AS _hash{seed}" for seed in _HASH_SEEDS]


def _hash_input_expr(col_name: str, dtype: str) -> str:
    """Build a column's hash input, casting money to the compact type whenever the value fits."""
    if dtype == _COMPACT_MONEY_TYPE or not _MONEY_TYPE_PATTERN.fullmatch(dtype):
        return col_name
    compact_expr = f"try_cast({col_name} AS {_COMPACT_MONEY_TYPE})"
    return f"{compact_expr}, if({compact_expr} IS NULL, {cast_money(col_name)}, NULL)"


# Aggregate with sum rather than XOR, where duplicate rows would cancel out. Each hash is summed as
# two signed 32-bit halves, so a long can hold over four billion copies of a row without overflow.
_HASH_HALVES = {
    **{f"_high{seed}": f"shiftright(_hash{seed}, 32)" for seed in _HASH_SEEDS},
    **{
        f"_low{seed}": f"shiftright(shiftleft(_hash{seed}, 32), 32)"
        for seed in _HASH_SEEDS
    },
}
DIGEST_SUMS = {
    "_rows": "count(*)",
    **{name: f"sum({half})" for name, half in _HASH_HALVES.items()},
}
ROWS_DIGEST = f"concat_ws('/', {', '.join(DIGEST_SUMS.values())})"


def rows_digest_where(condition: str) -> str:
    """Build the ``ROWS_DIGEST`` aggregate over only the rows that match ``condition``."""
    sums = (f"sum(if({condition}, {half}, NULL))" for half in _HASH_HALVES.values())
    return f"concat_ws('/', count_if({condition}), {', '.join(sums)})"

"""Detect changes between two snapshots of the ledger tables without shuffling unchanged rows.

A *block* is the rows of one book and exported table whose ids fall in the same range of 64. Digests
are partially aggregated map-side, so only digests are shuffled to find the changed blocks.

Items are hash-bucketed, which would spread an id range across buckets and yield nearly one digest
per row. All items of an exported table therefore form one block and are compared bucket by bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from cashward.functions.digests import DIGEST_SUMS, row_hashes
from cashward.functions.expressions import named_columns
from cashward.plans.frames import union_by_name
from cashward.plans.sieve import sieve
from cashward.plans.sizing import is_small
from cashward.sources.fingerprints import EMPTY_FINGERPRINT
from cashward.sources.schemas import (
    export_name_expr,
    get_key_columns,
    get_layouts,
    may_have_duplicates,
)

_BLOCK_BITS = 6


def compute_block_digests(
    tables: Mapping[str, DataFrame], as_loaded: bool = False
) -> DataFrame:
    """Return one row per block of the given ledger tables, with its ``table_name`` and digest.

    With ``as_loaded``, duplicate rows count once. Deduplication shuffles only the row hashes.
    """

    def compute_table_digests(name: str, df: DataFrame) -> DataFrame:
        side_columns = ["side"] if "side" in df.columns else []
        hashed = df.selectExpr(*side_columns, _block_id_expr(name), *row_hashes(df))
        if as_loaded and may_have_duplicates(name):
            hashed = hashed.repartition("_block").distinct()
        block_sums = hashed.groupBy(*side_columns, "_block").agg(
            *named_columns(**DIGEST_SUMS)
        )
        label_exprs = (f"'{name}' AS table_name", f"{export_name_expr(name)} AS export")
        return block_sums.selectExpr(*label_exprs, "_block", *DIGEST_SUMS)

    return union_by_name(
        *(compute_table_digests(name, df) for name, df in tables.items())
    )


def fingerprints_from_digests(
    digests: DataFrame, table_names: Iterable[str]
) -> dict[str, str]:
    """Derive the tables' ``content_fingerprints`` from ``compute_block_digests`` output alone."""
    sum_exprs = ", ".join(f"sum({name})" for name in DIGEST_SUMS)
    export_digests = digests.groupBy("export").agg(
        *named_columns(digest=f"concat_ws('/', {sum_exprs})")
    )
    defaults = {
        layout.name: EMPTY_FINGERPRINT
        for name in table_names
        for layout in get_layouts(name)
    }
    return defaults | dict(export_digests.collect())


def find_changed_blocks(old_digests: DataFrame, new_digests: DataFrame) -> DataFrame:
    """Return the blocks that differ between two ``compute_block_digests`` results, by table."""
    unmatched = (
        union_by_name(old_digests, new_digests)
        .groupBy(*new_digests.columns)
        .count()
        .filter("count = 1")
    )
    return unmatched.select("table_name", "_block")


def prune_to_blocks(
    table_name: str, blocks: DataFrame, *snapshots: DataFrame
) -> list[DataFrame]:
    """Filter every snapshot of a table to the same superset of ``blocks``."""
    # ``sieve`` skips small tables, whose extra rows would look unmatched against a pruned snapshot.
    if any(map(is_small, snapshots)):
        return list(snapshots)
    with_block_ids = (
        df.selectExpr("*", _block_id_expr(table_name)) for df in snapshots
    )
    return [sieve(df, blocks, ["_block"]).drop("_block") for df in with_block_ids]


def _block_id_expr(table: str) -> str:
    """Build the block id SQL. Settings have no id, so get one block per book. Collisions merge."""
    if table == "items":
        return f"xxhash64({export_name_expr(table)}) AS _block"
    id_columns = [
        name
        for name in get_key_columns(table)
        if name.endswith("_id") and name != "book_id"
    ]
    book_exprs = ["bigint(book_id)"] if "book_id" in get_key_columns(table) else []
    range_exprs = [f"shiftright(bigint({name}), {_BLOCK_BITS})" for name in id_columns]
    return f"xxhash64({export_name_expr(table)}, {', '.join(book_exprs + range_exprs)}) AS _block"

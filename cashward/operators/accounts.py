"""Join ledger lines to the chart of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cashward.plans.skew import lookup_join


def with_accounts(
    lines_df: DataFrame,
    accounts_df: DataFrame,
    how: str = "inner",
    row_id: str = "line_id",
) -> DataFrame:
    """Add ``account_type``, ``account_role`` and ``is_known_account`` (true or null)."""
    account_lookup_df = accounts_df.selectExpr(
        "account_id", "account_type", "account_role", "true AS is_known_account"
    )
    return lookup_join(lines_df, account_lookup_df, ["account_id"], row_id, how)

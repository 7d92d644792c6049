"""SQL expressions for exact money arithmetic. Amounts are always decimals, never doubles."""

from __future__ import annotations


def cast_money(amount: str) -> str:
    """Cast an amount to the decimal type used for all computed money, wide enough for any total."""
    return f"CAST({amount} AS DECIMAL(38, 2))"


def coalesce_zero(amount: str) -> str:
    """Replace a null amount with zero and cast to the money type."""
    return cast_money(f"coalesce({amount}, 0)")


def total(amount: str, where: str | None = None) -> str:
    """Sum an amount over the rows that match ``where``, returning zero instead of null."""
    filtered_amount = amount if where is None else f"if({where}, {amount}, NULL)"
    return coalesce_zero(f"sum({filtered_amount})")


def format_money(amount: str) -> str:
    """Format an amount for audit text, such as ``-1,234.50``."""
    return f"format_number({amount}, 2)"


CREDIT_TOTAL = total("amount", where="amount > 0")

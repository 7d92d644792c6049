"""Helpers for building the SQL expressions used throughout the library."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Convert ``name="SQL"`` pairs to aliased columns for ``agg``."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def date_literal(value: date) -> str:
    """Format a Python date as a SQL literal."""
    return f"DATE '{value.isoformat()}'"


def first_matching_label(rules: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE for the first matching label in ``{label: condition}``, else ``otherwise``."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in rules.items()
    )
    fallback = "NULL" if otherwise is None else f"'{otherwise}'"
    return f"CASE {branches} ELSE {fallback} END"


def explode_matching_labels(rules: Mapping[str, str]) -> str:
    """Generate one row for each label in ``{label: condition}`` whose condition is true."""
    labels = ", ".join(
        f"if({condition}, '{label}', NULL)" for label, condition in rules.items()
    )
    return f"explode(array_compact(array({labels})))"


def ascii_upper(text: str) -> str:
    """Upper-case ASCII letters only; ``upper`` would also convert letters such as ß."""
    translated = f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"
    return f"if({text} RLIKE '[a-z]', {translated}, {text})"

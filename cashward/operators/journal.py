"""Build the journal lines for adjustment entries and their reversals."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from cashward.functions.documents import is_unset
from cashward.functions.money import cast_money
from cashward.ledger import BOOK_KEY, YEAR_KEY
from cashward.operators.components import COMPONENT_TOTALS
from cashward.operators.policy import ACCOUNT_SETTINGS
from cashward.operators.series import join_series_lines


class LineRule(NamedTuple):
    """Definition of one entry line. A credit uses the component's amount; a debit negates it."""

    line_no: int
    component: str
    account: str
    is_credit: bool
    label: str
    reason: str


# The eight lines of a full entry and their note text. Line numbers stay fixed even when
# zero-amount components are omitted.
_SETTLED_REASON = "Open Last Year/Closed This Year"
LINE_RULES = (
    LineRule(1, "AR_OPEN", "ar_account_id", True, "AR", "AR reversal"),
    LineRule(2, "AR_OPEN", "revenue_account_id", False, "Rev.", "AR reversal"),
    LineRule(3, "AR_SETTLED", "ar_account_id", False, "AR", _SETTLED_REASON),
    LineRule(4, "AR_SETTLED", "revenue_account_id", True, "Rev.", _SETTLED_REASON),
    LineRule(5, "AP_OPEN", "ap_account_id", False, "AP", "AP reversal"),
    LineRule(6, "AP_OPEN", "expense_account_id", True, "Exp.", "AP reversal"),
    LineRule(7, "AP_SETTLED", "ap_account_id", True, "AP", _SETTLED_REASON),
    LineRule(8, "AP_SETTLED", "expense_account_id", False, "Exp.", _SETTLED_REASON),
)
_ENTRY_NOTE = (
    "'Year Ending ' || end_date || ' {label} Cash Accounting Adjustment; {reason}'"
)
_REVERSAL_NOTE = "'Reversing Cash Accounting Entries: ' || doc_number"
_ENTRY_SOURCE, _ENTRY_DOC_TYPE = "G/L", "JE"


def _line_struct_sql(rule: LineRule) -> str:
    amount = f"{'' if rule.is_credit else '-'}{rule.component.lower()}"
    notes = _ENTRY_NOTE.format(label=rule.label, reason=rule.reason)
    return (
        f"struct({rule.line_no} AS line_no, '{rule.component}' AS component,"
        f" {rule.account} AS account_id, {amount} AS amount, {notes} AS notes)"
    )


_EXPLODE_LINES = f"inline(array({', '.join(map(_line_struct_sql, LINE_RULES))}))"

# The inputs for a year's lines: its four component amounts and its book's four accounts.
ENTRY_STRUCT = f"struct({', '.join([*COMPONENT_TOTALS, *ACCOUNT_SETTINGS])})"


def _count_lines_sql(condition: Callable[[LineRule], str]) -> str:
    """Return SQL that counts the nonzero lines of ``entry`` matching ``condition``."""
    return " + ".join(
        f"int((entry.{rule.component.lower()} != 0 AND {condition(rule)}) IS TRUE)"
        for rule in LINE_RULES
    )


LINE_COUNT = _count_lines_sql(lambda rule: "true")
MISSING_ACCOUNT_COUNT = _count_lines_sql(lambda rule: is_unset(f"entry.{rule.account}"))

_HEADER_COLUMNS = (*YEAR_KEY, "doc_number", "end_date AS dist_date", "last_line_id")


def build_journal_lines(
    amounts: DataFrame, years: DataFrame, policy: DataFrame
) -> DataFrame:
    """Expand each nonzero amount from ``compute_year_amounts`` into two offsetting year-end lines.

    Components are never netted against each other, and negative amounts get no special handling.
    """
    return (
        amounts.join(years.selectExpr(*YEAR_KEY, "end_date"), YEAR_KEY)
        .join(policy, BOOK_KEY)
        .selectExpr(*YEAR_KEY, "end_date AS dist_date", _EXPLODE_LINES)
        .filter("amount != 0")
        .selectExpr(
            *YEAR_KEY,
            "line_no",
            "component",
            "account_id",
            "amount",
            "dist_date",
            "notes",
        )
    )


def entry_lines(decisions: DataFrame) -> DataFrame:
    """Build the lines to post for decisions that have an ``entry``, negated for reversals."""
    is_reversal = "status = 'REVERSED'"
    return (
        decisions.filter("sequence IS NOT NULL")
        .selectExpr("*", "entry.*")
        .selectExpr("*", _EXPLODE_LINES)
        .filter("amount != 0")
        .selectExpr(
            *_HEADER_COLUMNS,
            "sequence",
            "bigint(line_no) AS position",
            "line_no",
            "component",
            f"'{_ENTRY_SOURCE}' AS source",
            f"'{_ENTRY_DOC_TYPE}' AS doc_type",
            "account_id",
            f"if({is_reversal}, -amount, amount) AS amount",
            f"if({is_reversal}, {_REVERSAL_NOTE}, notes) AS notes",
        )
    )


def build_reversal_lines(decisions: DataFrame, gl_lines: DataFrame) -> DataFrame:
    """Build an offsetting line for every posted line of the series being reversed.

    An invalid series is reversed exactly as posted, since only that cancels it on every account.
    """
    reversed_series = decisions.selectExpr(
        *_HEADER_COLUMNS, "sequence AS new_sequence", "reversed_sequence AS sequence"
    )
    posted_lines = join_series_lines(
        reversed_series, gl_lines, "source", "doc_type", "account_id", "amount"
    )
    return posted_lines.selectExpr(
        "* EXCEPT (sequence, new_sequence, line_id, amount)",
        "new_sequence AS sequence",
        "line_id AS position",
        "line_id AS reversed_line_id",
        f"{cast_money('-amount')} AS amount",
        f"{_REVERSAL_NOTE} AS notes",
    )

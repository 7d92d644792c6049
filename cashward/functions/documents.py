"""Rules for how each type of receivable, payable and payment affects cash-basis income.

Document type codes, matched exactly: I invoice (receivables only), V voucher (payables only),
D debit memo, C credit memo, R deposit or advance, K cash.
"""

from __future__ import annotations

SIDES = ("AR", "AP")

IS_INVOICE = "(doc_type = if(side = 'AR', 'I', 'V'))"
IS_BILL = f"({IS_INVOICE} OR doc_type = 'D')"
IS_CREDIT = "(doc_type IN ('C', 'R'))"


def signed_amount(amount: str) -> str:
    """Return an item's signed amount: positive for a bill, negative for a credit memo.

    Other document types return null. Deposits are not yet income, so they need no adjustment.
    """
    return f"CASE WHEN {IS_BILL} THEN {amount} WHEN doc_type = 'C' THEN -({amount}) END"


OPEN_BALANCE = signed_amount("amount - paid")

# Vendor payments have no distribution date, so they use the posting date.
APPLIED_DATE = "if(side = 'AR', dist_date, post_date)"

# A customer deposit is recognized as revenue when applied. A vendor advance is not
# recognized as expense.
IS_CASH_SOURCE = "(source_doc_type = 'K' OR source_doc_type = 'R' AND side = 'AR')"

# The note that the accounting system writes on an item created from a cash receipt.
UNAPPLIED_PREFIX = "Unapplied from "
RECEIPT_NOTE = f"concat('{UNAPPLIED_PREFIX}', funds_type, '-', doc_number)"
MATCHES_RECEIPT_NOTE_PATTERN = (
    rf"(notes RLIKE r'(?is)^[ \t\r\n]*{UNAPPLIED_PREFIX}.*-')"
)

# Sentinel id for an account that has not been configured.
UNSET_ACCOUNT = -1


def is_unset(account_id: str) -> str:
    """Check whether an account id is null or ``UNSET_ACCOUNT``."""
    return f"(coalesce({account_id}, {UNSET_ACCOUNT}) = {UNSET_ACCOUNT})"


IS_INCOME_ACCOUNT = "(account_type IN ('R', 'E'))"

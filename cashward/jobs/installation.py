"""Configure books for cash-basis reporting."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from cashward.ledger import BOOK_KEY, Ledger
from cashward.operators.policy import ENABLED_SETTING, plan_installation
from cashward.sources.store import LedgerStore


@dataclass(frozen=True)
class InstallationResult:
    """The outcome for each setting, the rejected books with reasons, and the updated ledger."""

    outcomes: DataFrame
    refused_books: DataFrame
    ledger: Ledger


def install_defaults(
    ledger: Ledger, as_of: date, output: str, run_id: str
) -> InstallationResult:
    """Fill in missing settings with defaults for every book that meets the prerequisites.

    Existing values are never overwritten, and rejected books are left unchanged.
    """
    store = LedgerStore(ledger, output)
    with store.run("install", run_id, as_of=as_of) as run:
        current_ledger = store.ledger()
        plan = store.decisions("install").append_once(
            run,
            lambda: plan_installation(
                current_ledger.settings, current_ledger.years, as_of
            ),
        )
        changes = plan.filter("action IN ('FILLED', 'INSERTED')").drop(
            "action", "refusal"
        )
        store.table("settings").append_once(run, lambda: changes)

    is_enabled_setting = f"name = '{ENABLED_SETTING}'"
    outcomes = plan.selectExpr(
        *BOOK_KEY,
        "name",
        "action",
        f"if({is_enabled_setting}, flag, NULL) AS flag",
        f"if({is_enabled_setting}, NULL, number) AS number",
    )
    refused_books = plan.filter(
        f"action = 'REFUSED' AND {is_enabled_setting}"
    ).selectExpr(*BOOK_KEY, "refusal")
    return InstallationResult(outcomes, refused_books, store.ledger())

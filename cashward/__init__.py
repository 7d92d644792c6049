"""Convert accrual-basis ledgers to cash basis on Spark, for any number of books and years."""

from cashward.jobs.closing import (
    adjust_years,
    close_years,
    posted_note_pages,
    posted_oversized_notes,
    reclose_years,
    reopen_years,
    replay_requests,
    reverse_adjustments,
)
from cashward.jobs.handback import hand_back, ready_deliveries
from cashward.jobs.installation import install_defaults
from cashward.jobs.loading import import_text, load_ledger
from cashward.jobs.long_notes import set_aside_notes
from cashward.jobs.posting import post_staged_series
from cashward.jobs.recovery import abandon_run
from cashward.jobs.refresh import apply_correction, refresh_loaded
from cashward.ledger import Ledger
from cashward.session import build_session
from cashward.sources.claims import ChangedInputError, ReuseError
from cashward.sources.exports import open_export, open_tables, stream_export
from cashward.sources.loaded import LoadedLedger, open_ledger, open_loaded
from cashward.sources.store import LedgerStore

__all__ = [
    "ChangedInputError",
    "Ledger",
    "LedgerStore",
    "LoadedLedger",
    "ReuseError",
    "abandon_run",
    "adjust_years",
    "apply_correction",
    "build_session",
    "close_years",
    "hand_back",
    "import_text",
    "install_defaults",
    "load_ledger",
    "open_export",
    "open_ledger",
    "open_loaded",
    "open_tables",
    "post_staged_series",
    "posted_note_pages",
    "posted_oversized_notes",
    "ready_deliveries",
    "reclose_years",
    "refresh_loaded",
    "reopen_years",
    "replay_requests",
    "reverse_adjustments",
    "set_aside_notes",
    "stream_export",
]

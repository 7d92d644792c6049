"""SQL expressions for adjustment entry document numbers: ``CSHACC-<YYYY>-<NNN>``.

YYYY is the calendar year in which the fiscal year ends, and NNN is a counter per book and
calendar year. Numbers can also be entered manually, so they are not assumed to be well formed.
"""

from __future__ import annotations

ADJUSTMENT_PREFIX = "CSHACC-"
COUNTER_MODULUS = 1000

# Java's (?i) case-folds only ASCII letters, so Unicode look-alikes do not match the prefix.
# The first-letter check skips the regex for most rows and is pushed down to the file scan.
HAS_PREFIX_IN_ANY_CASE = f"((doc_number LIKE 'C%' OR doc_number LIKE 'c%') AND doc_number RLIKE '(?i)^{ADJUSTMENT_PREFIX}')"
HAS_EXACT_PREFIX = f"startswith(doc_number, '{ADJUSTMENT_PREFIX}')"
IS_ADJUSTMENT = f"({HAS_PREFIX_IN_ANY_CASE} IS TRUE)"
IS_WELL_FORMED = rf"(doc_number RLIKE r'^{ADJUSTMENT_PREFIX}[0-9]{{4}}-[0-9]{{3}}\z')"

YEAR_IN_NUMBER = f"substring(doc_number, {len(ADJUSTMENT_PREFIX) + 1}, 4)"
END_YEAR = "lpad(CAST(year(end_date) AS STRING), 4, '0')"
SUFFIX = "right(doc_number, 3)"


def format_entry_number(end_year: str, suffix: str) -> str:
    """Build a document number from a four-character year and a three-character suffix."""
    return f"concat('{ADJUSTMENT_PREFIX}', {end_year}, '-', {suffix})"


def format_counter_suffix(counter: str) -> str:
    """Format a counter from 0 to 999 as a zero-padded three-digit suffix."""
    return f"lpad(CAST({counter} AS STRING), 3, '0')"


def next_counter(doc_number: str) -> str:
    """Return the next counter, or 1 if the number is null or has no numeric suffix.

    The counter wraps to 0 after 999.
    """
    digits = rf"regexp_extract({doc_number}, r'-([0-9]+)\z', 1)"
    return (
        f"pmod(coalesce(try_cast(right({digits}, 3) AS INT), 0) + 1, {COUNTER_MODULUS})"
    )


# True if the document number is exactly the prefix, a year, a hyphen and a three-character suffix.
IS_PLAIN_NUMBER = f"(doc_number = {format_entry_number(YEAR_IN_NUMBER, SUFFIX)})"

"""Look up used document numbers, sequences and line ids, and allocate new ones.

The general ledger is aggregated to one row per book, or per book and calendar year, before any
join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cashward.functions import entry_numbers as numbers
from cashward.functions.expressions import named_columns
from cashward.ledger import BOOK_KEY, SERIES_KEY, YEAR_KEY, Ledger
from cashward.plans.frames import union_by_name
from cashward.plans.running import running_sum, with_running

# Fiscal years of one book that end in the same calendar year share a counter.
COUNTER_KEY = [*BOOK_KEY, "end_year"]

# Expressions over the columns that ``with_counters`` adds.
NEXT_COUNTER = numbers.next_counter("last_doc_number")
NEXT_DOC_NUMBER = numbers.format_entry_number(
    "end_year", numbers.format_counter_suffix(NEXT_COUNTER)
)
TOP_DOC_NUMBER = numbers.format_entry_number("end_year", "top_suffix")
# A reversal reuses the number under a new sequence, so a number with one series is still active.
IS_ACTIVE = "(top_series <=> 1)"


def with_counters(years: DataFrame, gl_lines: DataFrame) -> DataFrame:
    """Add each year's counter state, which is null if the book has not used the counter.

    ``last_doc_number`` is the maximum number in any letter case and determines the next one.
    ``top_suffix`` is the maximum suffix among upper-case numbers and identifies the entry that
    could be reversed. ``top_series`` is that entry's series count (0, 1, or 2 for several), and
    ``top_sequence`` is its highest sequence.
    """
    # Structs compare by suffix first, and ~ reverses the sort order of the sequences, so a single
    # pass finds both the highest and the lowest sequence of the maximum suffix.
    counter_aggregates = named_columns(
        last_doc_number="max(doc_number)",
        highest="max(struct(suffix, sequence))",
        lowest="max_by(sequence, struct(suffix, ~sequence))",
    )
    counters = (
        _select_adjustment_lines(gl_lines)
        .groupBy(*COUNTER_KEY)
        .agg(*counter_aggregates)
        .selectExpr(
            *COUNTER_KEY,
            "last_doc_number",
            "highest.suffix AS top_suffix",
            "highest.sequence AS top_sequence",
            "CASE WHEN lowest IS NULL THEN 0 WHEN lowest = highest.sequence THEN 1 ELSE 2 END"
            " AS top_series",
        )
    )
    return years.selectExpr("*", f"{numbers.END_YEAR} AS end_year").join(
        counters, COUNTER_KEY, "left"
    )


def next_doc_number(gl_lines: DataFrame, years: DataFrame) -> DataFrame:
    """Return each year's highest used adjustment number and the next number to use."""
    return with_counters(years, gl_lines).selectExpr(
        *YEAR_KEY, "last_doc_number", f"{NEXT_DOC_NUMBER} AS doc_number"
    )


def active_adjustment(gl_lines: DataFrame, years: DataFrame) -> DataFrame:
    """Return years whose latest entry is not reversed, with its ``doc_number`` and ``sequence``."""
    return (
        with_counters(years, gl_lines)
        .filter(IS_ACTIVE)
        .selectExpr(
            *years.columns,
            f"{TOP_DOC_NUMBER} AS doc_number",
            "top_sequence AS sequence",
        )
    )


def get_reserved_ids(ledger: Ledger) -> DataFrame:
    """Return the sequences and line ids that new entries must be numbered after.

    Use this instead of the posted lines alone: a staged series keeps its sequence when it is
    posted, so that sequence must not be allocated to another entry in the meantime.
    """
    posted_ids = ledger.gl_lines.select(*SERIES_KEY, "line_id", "doc_number")
    if not ledger.has("staged_lines"):
        return posted_ids
    return union_by_name(posted_ids, ledger.staged_lines.select(*SERIES_KEY))


def build_numbering_summary(ledger: Ledger) -> DataFrame:
    """Reduce the general ledger to a few rows per book with the same counters and high-water marks.

    Needs a single scan. Each series with an adjustment number keeps its own row, and the book's
    other series are aggregated into one.
    """
    doc_number_expr = (
        f"if({numbers.HAS_PREFIX_IN_ANY_CASE}, doc_number, NULL) AS doc_number"
    )
    return (
        get_reserved_ids(ledger)
        .selectExpr(*SERIES_KEY, "line_id", doc_number_expr)
        .selectExpr("*", "if(doc_number IS NULL, NULL, sequence) AS entry_sequence")
        .groupBy(*BOOK_KEY, "doc_number", "entry_sequence")
        .agg(*named_columns(sequence="max(sequence)", line_id="max(line_id)"))
        .select(*SERIES_KEY, "doc_number", "line_id")
    )


def get_high_water_marks(gl_lines: DataFrame) -> DataFrame:
    """Return each book's highest sequence and line id, after which new postings are numbered."""
    return gl_lines.groupBy(*BOOK_KEY).agg(
        *named_columns(last_sequence="max(sequence)", last_line_id="max(line_id)")
    )


def assign_series(
    years: DataFrame, gl_lines: DataFrame, should_post: str = "true"
) -> DataFrame:
    """Assign a new ``sequence`` to each year that satisfies the SQL condition ``should_post``.

    New sequences continue from the book's highest one without gaps, ordered by year id. The
    window partition holds one row per year, so it stays small even for the largest book.
    """
    offset = f"count_if({should_post}) OVER (PARTITION BY book_id ORDER BY year_id)"
    return years.join(get_high_water_marks(gl_lines), BOOK_KEY, "left").selectExpr(
        "*",
        f"if({should_post}, coalesce(last_sequence, 0) + {offset}, NULL) AS sequence",
    )


def assign_line_ids(lines: DataFrame) -> DataFrame:
    """Assign line ids after the book's ``last_line_id``, by ``sequence`` and ``position``."""
    numbered = with_running(
        lines, BOOK_KEY, ["sequence", "position"], place=running_sum("1")
    )
    return numbered.selectExpr(
        "* EXCEPT (last_line_id, place)", "coalesce(last_line_id, 0) + place AS line_id"
    )


def _select_adjustment_lines(gl_lines: DataFrame) -> DataFrame:
    """Select adjustment lines by counter key; only plain upper-case numbers keep ``sequence``."""
    return gl_lines.filter(numbers.HAS_PREFIX_IN_ANY_CASE).selectExpr(
        *BOOK_KEY,
        "doc_number",
        f"{numbers.YEAR_IN_NUMBER} AS end_year",
        f"if({numbers.HAS_EXACT_PREFIX}, {numbers.SUFFIX}, NULL) AS suffix",
        f"if({numbers.IS_PLAIN_NUMBER}, sequence, NULL) AS sequence",
    )

"""Format the audit notes that list each amount's supporting documents, and parse them into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cashward.functions.entry_numbers import HAS_EXACT_PREFIX
from cashward.functions.expressions import named_columns
from cashward.functions.money import format_money
from cashward.operators.components import (
    COMPONENT_KEY,
    IS_CURRENT_MEMO,
    select_open_items,
    select_settlements,
)
from cashward.plans.frames import union_by_name
from cashward.plans.sizing import INLINE_NOTE_BYTES, get_setting
from cashward.plans.skew import lookup_join

# Consumers of posted entries depend on this exact wording.
HEADING = "\n\nDocument Details:\n---------------------------------------------\n"
_TITLE = "Document Details:"
_APPLIED_TO = " applied to "
_OVERSIZED_NOTE_TEMPLATE = (
    r"%d lines of %d bytes in all are too long to stand here; read the note pages.\n"
)

# A page covers 2**_PAGE_BITS consecutive record ids, which bounds its line count.
_PAGE_BITS = 12

_DETAIL_PATTERN = (
    r"(?s)^(.*?) / ([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r" / (-?[0-9]{1,3}(?:,[0-9]{3}){0,4}\.[0-9]{2})"
    rf"({_APPLIED_TO}.*)?\z"
)


def format_open_item_lines(items: DataFrame, years: DataFrame) -> DataFrame:
    """Format a note ``line`` for each open item.

    The line is empty if the item contributes nothing, and null if a required field is missing.
    """
    line_expr = _format_document_sql(
        "doc_type", "doc_number", "doc_date", format_money("value")
    )
    return select_open_items(items, years).selectExpr(
        *COMPONENT_KEY,
        "item_id AS record_id",
        rf"if(value != 0, concat({line_expr}, '\n'), '') AS line",
    )


def format_settlement_lines(
    applications: DataFrame, items: DataFrame, years: DataFrame
) -> DataFrame:
    """Format a note ``line`` for each settlement, empty or null as for open items.

    Vendor advances are listed even though they do not contribute to the amount.
    """
    is_payment = "source_doc_type IN ('K', 'R')"
    source_date = (
        f"coalesce(if(source_in_span, source_item_doc_date, NULL),"
        f" if({is_payment}, post_date, NULL))"
    )
    source = _format_document_sql(
        "source_doc_type", "source_doc_number", source_date, format_money("target_paid")
    )
    target = _format_document_sql(
        "target_doc_type", "target_doc_number", "target_item_doc_date"
    )
    line_expr = (
        rf"concat({source}, '{_APPLIED_TO}', {target}, ' on ', string(post_date), '\n')"
    )
    is_listed = f"target_paid != 0 AND ({is_payment} OR {IS_CURRENT_MEMO})"
    return select_settlements(applications, items, years).selectExpr(
        *COMPONENT_KEY,
        "application_id AS record_id",
        f"if({is_listed}, {line_expr}, '') AS line",
    )


def format_detail_lines(
    items: DataFrame, applications: DataFrame, years: DataFrame
) -> DataFrame:
    """Format the note lines for all four components."""
    return format_open_item_lines(items, years).unionByName(
        format_settlement_lines(applications, items, years)
    )


def paginate_notes(lines: DataFrame) -> DataFrame:
    """Concatenate lines into pages of bounded size, so even a single year is built in parallel.

    Page numbers follow record order and may have gaps. A page whose lines are all null has a
    null ``text``.
    """
    return (
        lines.selectExpr("*", f"shiftright(record_id, {_PAGE_BITS}) AS page")
        .groupBy(*COMPONENT_KEY, "page")
        .agg(
            *named_columns(
                text="listagg(line) WITHIN GROUP (ORDER BY record_id)",
                line_count="count_if(line != '')",
            )
        )
    )


def compute_note_sizes(pages: DataFrame) -> DataFrame:
    """Compute ``note_bytes`` (including the heading) and ``is_oversized`` for each component.

    Page sizes are measured before the shuffle, so no text is shuffled. Null text counts as 0 bytes.
    """
    max_bytes = get_setting(pages.sparkSession, INLINE_NOTE_BYTES)
    agg_exprs = named_columns(
        note_bytes=f"coalesce({len(HEADING)} + sum(octet_length(text)), 0)",
        line_count="sum(line_count)",
        page_count="count_if(line_count > 0)",
    )
    sizes = pages.groupBy(*COMPONENT_KEY).agg(*agg_exprs)
    return sizes.selectExpr("*", f"note_bytes > {max_bytes} AS is_oversized")


def oversized_notes(pages: DataFrame) -> DataFrame:
    """Return the ``compute_note_sizes`` rows for components that exceed the inline size limit."""
    return compute_note_sizes(pages).filter("is_oversized").drop("is_oversized")


def whole_notes(pages: DataFrame, oversized: DataFrame | None = None) -> DataFrame:
    """Concatenate each component's pages into one ``details`` value; null if every line is null.

    Pages of the stored ``oversized`` notes are never concatenated. Their ``details`` is a
    placeholder that gives the size and refers the reader to the pages.
    """
    prepared_pages, details_expr = _prepare_page_concat(pages, oversized)
    return prepared_pages.groupBy(*COMPONENT_KEY).agg(
        *named_columns(details=details_expr, line_count="sum(line_count)")
    )


def with_details(
    lines: DataFrame, pages: DataFrame, oversized: DataFrame | None
) -> DataFrame:
    """Append each component's ``details`` to the ``notes`` of its two journal lines.

    Lines are unioned and aggregated with the pages, since a later join would copy long text
    several times.
    """
    prepared_pages, details_expr = _prepare_page_concat(pages, oversized)
    return (
        union_by_name(
            prepared_pages, lines.selectExpr(*COMPONENT_KEY, "struct(*) AS line")
        )
        .groupBy(*COMPONENT_KEY)
        .agg(*named_columns(details=details_expr, lines="collect_list(line)"))
        .selectExpr("details", "inline(lines)")
        .selectExpr("* EXCEPT (notes, details)", "concat(notes, details) AS notes")
    )


def parse_posted_note_details(gl_lines: DataFrame) -> DataFrame:
    """Parse the audit text of posted adjustment lines into one row per listed document."""
    pattern = f"r'{_DETAIL_PATTERN}'"
    details_expr = rf"filter(split(notes, '\n'), piece -> piece RLIKE {pattern})"
    # A detail line has no newlines, so one regex match can emit all four fields newline-delimited.
    fields_expr = rf"split(regexp_replace(detail, {pattern}, '$1\n$2\n$3\n$4'), '\n')"
    return (
        gl_lines.filter(f"{HAS_EXACT_PREFIX} AND contains(notes, '{_TITLE}')")
        .selectExpr(
            "book_id", "line_id", f"posexplode({details_expr}) AS (offset, detail)"
        )
        .selectExpr(
            "book_id", "line_id", "offset + 1 AS position", f"{fields_expr} AS fields"
        )
        .selectExpr(
            "book_id",
            "line_id",
            "position",
            "fields[0] AS document",
            "fields[1] AS doc_date",
            "CAST(replace(fields[2], ',') AS DECIMAL(18, 2)) AS amount",
            f"if(fields[3] = '', NULL, substring(fields[3], {len(_APPLIED_TO) + 1})) AS applied_to",
        )
    )


def _prepare_page_concat(
    pages: DataFrame, oversized: DataFrame | None
) -> tuple[DataFrame, str]:
    """Return the pages with oversized notes' text nulled out, and the ``details`` aggregate SQL."""
    text_expr = "listagg(text) WITHIN GROUP (ORDER BY page)"
    if oversized is not None:
        sizes = oversized.select(*COMPONENT_KEY, "note_bytes")
        pages = lookup_join(pages, sizes, COMPONENT_KEY, "page", "left").selectExpr(
            "* EXCEPT (text)", "if(note_bytes IS NULL, text, NULL) AS text"
        )
        placeholder = f"format_string('{_OVERSIZED_NOTE_TEMPLATE}', sum(line_count), max(note_bytes))"
        text_expr = f"if(max(note_bytes) IS NULL, {text_expr}, {placeholder})"
    return pages, f"concat('{HEADING}', {text_expr})"


def _format_document_sql(
    doc_type: str, doc_number: str, doc_date: str, amount: str | None = None
) -> str:
    """Return SQL for ``<type>-<number> / <date>[ / <amount>]``; null if any part is null."""
    amount_suffix = f", ' / ', {amount}" if amount else ""
    return f"concat({doc_type}, '-', {doc_number}, ' / ', string({doc_date}){amount_suffix})"

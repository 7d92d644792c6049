"""Reconcile the entries, flags and settings stored by jobs with a newer export.

The accounting system is unaware of these records. It may have assigned their sequences and line
ids to other postings, or imported them under its own numbering. Each stored series gets a
disposition in the ``fate`` column:

``EXPORTED``  the export now contains it, so the stored copy is dropped;
``MOVED``     its sequence conflicts, so it gets one that no posted or staged series uses;
``KEPT``      it is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashward.functions.bitsets import is_bit_set
from cashward.functions.digests import ROWS_DIGEST, row_hashes
from cashward.functions.expressions import first_matching_label, named_columns
from cashward.ledger import BOOK_KEY, SERIES_KEY, SETTING_KEY, YEAR_KEY, Ledger
from cashward.operators.policy import ENABLED_SETTING
from cashward.operators.series import (
    SEQUENCE_WORD,
    join_series_lines,
    build_sequence_bitmaps,
)
from cashward.plans.frames import union_by_name
from cashward.plans.running import running_sum, with_running
from cashward.plans.scratch import materialize, persist_for_reuse
from cashward.plans.sieve import sieve
from cashward.plans.skew import lookup_join

# Two series in a book are the same entry if their lines match on all of these columns.
_CONTENT_COLUMNS = ("doc_number", "account_id", "amount", "dist_date")
_CONTENT_KEY = [*BOOK_KEY, "content"]
_DOC_NUMBER_KEY = [*BOOK_KEY, "doc_number"]

NOTE_KEY = [*SERIES_KEY, "component"]

# A series posted from staging got its sequence from the accounting system, so a matching sequence
# in the export is the same series. A reversal is renumbered with its entry so it still sorts after it.
_IS_EXPORTED = "(twin IS NOT NULL OR was_staged AND is_posted)"
_HAS_SEQUENCE_CONFLICT = (
    f"NOT was_staged AND NOT {_IS_EXPORTED} AND (is_posted OR is_staged)"
)
_DOC_NUMBER_WINDOW = (
    "PARTITION BY book_id, doc_number, if(was_staged, sequence, NULL) ORDER BY sequence"
)
_DISPOSITION = first_matching_label(
    {
        "EXPORTED": _IS_EXPORTED,
        "MOVED": f"bool_or({_HAS_SEQUENCE_CONFLICT}) OVER ({_DOC_NUMBER_WINDOW})",
    },
    otherwise="KEPT",
)


def resolve_series_dispositions(
    stored_lines: DataFrame, export: Ledger, new_lines: DataFrame
) -> DataFrame:
    """Return ``doc_number``, ``fate``, ``new_sequence`` and ``line_shift`` for each stored series.

    Only series with a line in ``new_lines`` (lines that are new in the export) can match a stored
    series by content. ``line_shift`` offsets a book's stored line ids past its exported ones.

    ``is_contested`` marks an entry that is retained although a different new series has the same
    document number, e.g. when the year was closed in both systems. Both entries then count and
    need manual review.
    """
    stored_series = materialize(
        _hash_series_content(stored_lines, was_staged="count(staged_line_id) > 0")
    )
    used_ids = materialize(_collect_used_ids(export))
    checked = _with_sequence_conflicts(
        _with_exported_matches(stored_series, export.gl_lines, new_lines), used_ids
    )
    classified = checked.selectExpr("*", f"{_DISPOSITION} AS fate")
    offsets = _compute_book_offsets(stored_lines, used_ids)
    with_offsets = materialize(
        lookup_join(classified, offsets, BOOK_KEY, "sequence", origin=stored_series)
    )
    ranked = with_running(
        with_offsets, BOOK_KEY, ["sequence"], place=running_sum("int(fate = 'MOVED')")
    )
    return ranked.selectExpr(
        *SERIES_KEY,
        "doc_number",
        "fate",
        "if(fate = 'MOVED', last_sequence + place, coalesce(twin, sequence)) AS new_sequence",
        "has_rival IS TRUE AND NOT was_staged AND fate != 'EXPORTED' AS is_contested",
        "line_shift",
    )


def carry_over_lines(stored_lines: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Return stored lines missing from the export, remapped to unused sequences and line ids."""
    unexported = dispositions.filter("fate != 'EXPORTED'").select(
        *SERIES_KEY, "new_sequence", "line_shift"
    )
    shifted_ids = {
        name: F.expr(f"{name} + if({name} < line_shift.start, 0, line_shift.size)")
        for name in ("line_id", "reversed_line_id")
    }
    return (
        lookup_join(stored_lines, unexported, SERIES_KEY, "line_id")
        .withColumns({"sequence": F.col("new_sequence"), **shifted_ids})
        .select(*stored_lines.columns)
    )


def remap_sequences(
    df: DataFrame, dispositions: DataFrame, row_id_col: str
) -> DataFrame:
    """Update each row's ``sequence`` to its series' current value and add the series' ``fate``.

    ``fate`` is null for a series that an earlier export already included.
    """
    sequence_mapping = dispositions.select(*SERIES_KEY, "fate", "new_sequence")
    return (
        lookup_join(df, sequence_mapping, SERIES_KEY, row_id_col, "left")
        .withColumn("sequence", F.coalesce("new_sequence", "sequence"))
        .select(*df.columns, "fate")
    )


def carry_over_pages(
    pages: DataFrame, dispositions: DataFrame, oversized: DataFrame | None
) -> DataFrame:
    """Return the note pages still needed. Exported lines contain every note except oversized ones."""
    if oversized is None:
        flagged = pages.selectExpr("*", "false AS is_only_copy")
    else:
        oversized_keys = oversized.selectExpr(*NOTE_KEY, "true AS is_only_copy")
        flagged = lookup_join(pages, oversized_keys, NOTE_KEY, "page", "left")
    remapped = remap_sequences(flagged, dispositions, "page")
    return remapped.filter("fate != 'EXPORTED' OR is_only_copy").select(*pages.columns)


def carry_over_flags(
    flags: DataFrame, years: DataFrame, pending_flags: DataFrame | None
) -> DataFrame:
    """Return the stored flags that still override the export.

    A flag that matches the export is dropped so later exports can change it, unless its year has
    a previously sent flag in ``pending_flags`` that the export does not reflect yet.
    """
    mismatched = find_mismatched_flags(flags, years)
    if pending_flags is None:
        return mismatched
    return mismatched.unionByName(
        flags.join(pending_flags, YEAR_KEY, "left_semi")
    ).distinct()


def find_mismatched_flags(flags: DataFrame, years: DataFrame) -> DataFrame:
    """Return the ``flags`` that differ from ``years``, where a null ``is_closed`` means open."""
    year_states = years.selectExpr(*YEAR_KEY, "is_closed IS TRUE AS was_closed")
    return (
        flags.join(year_states, YEAR_KEY)
        .filter("is_closed != was_closed")
        .select(*flags.columns)
    )


def find_missing_settings(
    settings: DataFrame, exported_settings: DataFrame
) -> DataFrame:
    """Return stored defaults that have no value in the export. Exported values take precedence."""
    has_value = f"if(name = '{ENABLED_SETTING}', flag IS NOT NULL, number IS NOT NULL)"
    return settings.join(exported_settings.filter(has_value), SETTING_KEY, "left_anti")


def _hash_series_content(lines: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return one row per series with its ``content`` digest and any ``extra_aggs``."""
    hashed = lines.selectExpr("*", *row_hashes(lines.select(*_CONTENT_COLUMNS)))
    agg_exprs = named_columns(
        content=ROWS_DIGEST, doc_number="max(doc_number)", **extra_aggs
    )
    return hashed.groupBy(*SERIES_KEY).agg(*agg_exprs)


def _with_exported_matches(
    stored_series: DataFrame, gl_lines: DataFrame, new_lines: DataFrame
) -> DataFrame:
    """Add ``twin``, the sequence of a newly exported series with the same content, or null.

    Identical series are matched one-to-one in sequence order. An unmatched exported series sets
    ``has_rival`` on the stored series with the same document number.
    """
    candidate_lines = sieve(new_lines, stored_series, _DOC_NUMBER_KEY)
    candidate_keys = persist_for_reuse(candidate_lines.select(*SERIES_KEY).distinct())
    exported_series = materialize(
        _hash_series_content(
            join_series_lines(candidate_keys, gl_lines, *_CONTENT_COLUMNS)
        )
    )

    def rank_duplicates(series: DataFrame) -> DataFrame:
        return with_running(series, _CONTENT_KEY, ["sequence"], turn=running_sum("1"))

    stored = rank_duplicates(stored_series)
    exported = rank_duplicates(exported_series)
    join_key = [*_CONTENT_KEY, "turn"]
    unmatched = exported.join(stored, join_key, "left_anti").selectExpr(
        *_DOC_NUMBER_KEY, "true AS has_rival"
    )
    with_matches = stored.join(
        exported.selectExpr(*join_key, "sequence AS twin"), join_key, "left"
    )
    return lookup_join(
        with_matches,
        unmatched.distinct(),
        _DOC_NUMBER_KEY,
        "sequence",
        "left",
        origin=stored_series,
    )


def _collect_used_ids(export: Ledger) -> DataFrame:
    """Build the export's sequence bitmaps, with each word's max sequence and max posted line id."""
    max_id_aggs = {
        "sequence": "max(sequence)",
        "line_id": "max(if(posted IS NULL, NULL, line_id))",
    }
    return build_sequence_bitmaps(
        max_id_aggs, posted=export.gl_lines, staged=_get_staged_lines(export)
    )


def _with_sequence_conflicts(series: DataFrame, used_ids: DataFrame) -> DataFrame:
    """Add ``is_posted`` and ``is_staged``, indicating whether the export uses each sequence."""
    bitmaps = used_ids.select(*BOOK_KEY, "word", "posted", "staged").hint("merge")
    flag_exprs = (
        f"{is_bit_set(kind, 'sequence')} IS TRUE AS is_{kind}"
        for kind in ("posted", "staged")
    )
    return (
        series.selectExpr("*", SEQUENCE_WORD)
        .join(bitmaps, [*BOOK_KEY, "word"], "left")
        .selectExpr(*series.columns, *flag_exprs)
    )


def _compute_book_offsets(stored_lines: DataFrame, used_ids: DataFrame) -> DataFrame:
    """Compute each book's ``last_sequence`` in use and the ``line_shift`` for its stored lines."""
    all_ids = union_by_name(
        stored_lines.selectExpr(*SERIES_KEY, "line_id AS own_id"),
        used_ids.select(*SERIES_KEY, "line_id"),
    )
    shift_expr = "struct(min(own_id) AS start, greatest(max(line_id) - min(own_id) + 1, 0) AS size)"
    return all_ids.groupBy(*BOOK_KEY).agg(
        *named_columns(last_sequence="max(sequence)", line_shift=shift_expr)
    )


def _get_staged_lines(export: Ledger) -> DataFrame:
    return (
        export.staged_lines
        if export.has("staged_lines")
        else export.gl_lines.filter("false")
    )

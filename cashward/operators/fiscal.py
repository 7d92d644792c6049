"""Fiscal calendar operations: assign dated rows to years or periods and find each year's last period."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cashward.functions.documents import APPLIED_DATE
from cashward.functions.expressions import first_matching_label
from cashward.ledger import BOOK_KEY, YEAR_KEY, Ledger
from cashward.operators.policy import filter_eligible_years, get_stored_policy
from cashward.plans.frames import union_by_name
from cashward.plans.skew import lookup_join
from cashward.sources.schemas import export_name_expr

# The range join is bucketed by calendar year modulo this value, so that an open-ended span
# (e.g. one ending 9999-12-31) is replicated at most this many times.
_YEAR_SLOTS = 8


def join_to_date_spans(
    df: DataFrame,
    spans: DataFrame,
    date_col: str,
    row_id_col: str,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join each row to every span in its book that contains ``date_col``, bounds inclusive.

    ``spans`` are years or periods with ``book_id``, ``start_date``, ``end_date`` and any other
    columns, all of which appear in the result. Rows with no date or no matching span are dropped.
    ``row_id_col`` is any column that distinguishes rows, used to spread a skewed book across
    tasks. See ``lookup_join`` for details on this and on ``origin``.
    """
    last_year = f"least(year(end_date), year(start_date) + {_YEAR_SLOTS - 1})"
    bucketed_spans = (
        spans.filter("start_date <= end_date")
        .selectExpr("*", f"explode(sequence(year(start_date), {last_year})) AS _year")
        .selectExpr("* EXCEPT (_year)", f"pmod(_year, {_YEAR_SLOTS}) AS _slot")
    )
    bucket_expr = f"pmod(year({date_col}), {_YEAR_SLOTS}) AS _slot"
    bucketed_rows = df.selectExpr("*", bucket_expr)
    origin = None if origin is None else origin.selectExpr("*", bucket_expr)
    return (
        lookup_join(
            bucketed_rows,
            bucketed_spans,
            [*BOOK_KEY, "_slot"],
            row_id_col,
            origin=origin,
        )
        .filter(f"{date_col} >= start_date AND {date_col} <= end_date")
        .drop("_slot")
    )


def get_cash_basis_years(ledger: Ledger) -> DataFrame:
    """Return the years that are on a cash basis according to the ledger's stored settings."""
    return filter_eligible_years(ledger.years, get_stored_policy(ledger.settings))


def assign_fiscal_year(
    items: DataFrame, applications: DataFrame, years: DataFrame
) -> DataFrame:
    """Return one row per item or application and each fiscal year of its book that it falls in."""

    def select_records(
        df: DataFrame, table: str, record_id_col: str, date_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            *BOOK_KEY,
            f"{export_name_expr(table)} AS table_name",
            f"{record_id_col} AS record_id",
            f"{date_expr} AS record_date",
        )

    records = union_by_name(
        select_records(items, "items", "item_id", "dist_date"),
        select_records(applications, "applications", "application_id", APPLIED_DATE),
    )
    return join_to_date_spans(records, years, "record_date", "record_id").selectExpr(
        *BOOK_KEY,
        "table_name",
        "record_id",
        "year_id",
        "record_date",
        "start_date",
        "end_date",
    )


def last_period(periods: DataFrame) -> DataFrame:
    """Return the period each year's entry posts to: the latest end date, then the highest id.

    A period with a null end date has not ended yet, so it counts as the latest.
    """
    row_number_expr = (
        "row_number() OVER"
        " (PARTITION BY book_id, year_id ORDER BY end_date DESC NULLS FIRST, period_id DESC)"
    )
    return (
        periods.filter("year_id IS NOT NULL")
        .selectExpr("*", f"{row_number_expr} AS place")
        .filter("place = 1")
        .selectExpr(*YEAR_KEY, "period_id", "end_date", "is_closed")
    )


def period_transitions(periods: DataFrame, years: DataFrame) -> DataFrame:
    """Return the action required on each year's last period in order to post to it.

    A closed period accepts the entry and remains closed (REOPEN_AND_CLOSE). A closed year, or
    one without periods, cannot accept an entry (ERROR).
    """
    last_periods = last_period(periods).selectExpr(
        *YEAR_KEY, "period_id", "is_closed AS period_closed"
    )
    action = first_matching_label(
        {
            "ERROR": "period_id IS NULL OR is_closed",
            "REOPEN_AND_CLOSE": "period_closed",
        },
        otherwise="ALREADY_OPEN",
    )
    return years.join(last_periods, YEAR_KEY, "left").selectExpr(
        *YEAR_KEY, "period_id", f"{action} AS action"
    )


def with_period_flag(years: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``has_period``: true if the year has a period to post into, else null."""
    years_with_periods = (
        periods.selectExpr(*YEAR_KEY).distinct().selectExpr("*", "true AS has_period")
    )
    return years.join(years_with_periods, YEAR_KEY, "left")


def explode_sides(years: DataFrame) -> DataFrame:
    """Explode each year into an AR and an AP row, so a ``side`` with no documents still appears."""
    return years.selectExpr("*", "explode(array('AR', 'AP')) AS side")

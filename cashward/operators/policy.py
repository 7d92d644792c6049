"""Read each book's cash-basis settings, apply defaults, and determine the eligible years."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from cashward.functions.documents import UNSET_ACCOUNT
from cashward.functions.expressions import (
    date_literal,
    first_matching_label,
    named_columns,
)
from cashward.ledger import BOOK_KEY, YEAR_KEY
from cashward.plans.frames import union_by_name

# Keys of the six adjustment settings in the settings table.
ENABLED_SETTING = "isCashAccEnabled"
FIRST_YEAR_SETTING = "cashAccFirstYearPeriodId"
ACCOUNT_SETTINGS = {
    "ar_account_id": "arCashAdjAccntId",
    "revenue_account_id": "revCashAdjAccntId",
    "ap_account_id": "apCashAdjAccntId",
    "expense_account_id": "expCashAdjAccntId",
}

# Accounting system settings that the adjustment requires, each with a regex for its valid values:
# customer deposits enabled, direct posting to the ledger, and no multi-company consolidation.
PREREQUISITES = {
    "EnableCustomerDeposits": r"^[tT]",
    "UseJournals": r"^[fF]",
    "MultiCompanyFinancialConsolidation": r"^\s*[+-]?0+\s*\z",
}

_NUMERIC_SETTINGS = {"first_year_id": FIRST_YEAR_SETTING, **ACCOUNT_SETTINGS}


def _setting_value_sql(name: str, value_column: str) -> str:
    return f"max(if(name = '{name}', {value_column}, NULL))"


def _prerequisite_check_sql(name: str) -> str:
    return (
        f"bool_or((name = '{name}' AND value RLIKE r'{PREREQUISITES[name]}') IS TRUE)"
    )


_STORED_POLICY_AGGREGATES = {
    "enabled": _setting_value_sql(ENABLED_SETTING, "flag"),
    **{
        column: _setting_value_sql(name, "number")
        for column, name in _NUMERIC_SETTINGS.items()
    },
}


def get_stored_policy(settings: DataFrame) -> DataFrame:
    """Pivot the six stored settings to one row per book, with nulls for missing settings.

    The adjustment uses these values and never the defaults, so unconfigured books are skipped.
    """
    return settings.groupBy(*BOOK_KEY).agg(*named_columns(**_STORED_POLICY_AGGREGATES))


def resolve_policy(settings: DataFrame, years: DataFrame, as_of: date) -> DataFrame:
    """Return one policy row per book, filling missing settings with defaults.

    By default a book is enabled, has its accounts unset, and starts with the open year that
    contains ``as_of``. It is ``ambiguous`` if it needs that default and several years qualify.
    """
    return _resolve_policy_with_aggregates(settings, years, as_of, extra={})


def audit_books(settings: DataFrame, years: DataFrame) -> DataFrame:
    """Check the three prerequisites, returning the value and result per book and check."""
    checks = ", ".join(
        f"struct('{name}' AS check_name, {_setting_value_sql(name, 'value')} AS value,"
        f" {_prerequisite_check_sql(name)} AS passed)"
        for name in PREREQUISITES
    )
    return (
        union_by_name(settings, years.select(*BOOK_KEY))
        .groupBy(*BOOK_KEY)
        .agg(*named_columns(checks=f"array({checks})"))
        .selectExpr(*BOOK_KEY, "inline(checks)")
    )


def plan_installation(settings: DataFrame, years: DataFrame, as_of: date) -> DataFrame:
    """Determine the installation action for each book and each of the six settings.

    ``action`` is REFUSED, KEPT, FILLED or INSERTED; ``value``, ``flag`` and ``number`` hold the
    resulting settings row; ``refusal`` is the reason a book cannot be set up.
    """
    failures = ", ".join(
        f"if({_prerequisite_check_sql(name)}, NULL, '{name} fails')"
        for name in PREREQUISITES
    )
    policies = _resolve_policy_with_aggregates(
        settings, years, as_of, extra={"failures": f"array({failures})"}
    )
    stack_args = ", ".join(
        [f"'{ENABLED_SETTING}', enabled, CAST(NULL AS BIGINT)"]
        + [f"'{name}', NULL, {column}" for column, name in _NUMERIC_SETTINGS.items()]
    )
    target_settings = policies.selectExpr(
        *BOOK_KEY,
        "nullif(concat_ws('; ', failures, if(ambiguous, 'the first year is ambiguous', NULL)), '')"
        " AS refusal",
        f"stack({1 + len(_NUMERIC_SETTINGS)}, {stack_args}) AS (name, new_flag, new_number)",
    )
    action = first_matching_label(
        {
            "REFUSED": "refusal IS NOT NULL",
            "KEPT": f"if(name = '{ENABLED_SETTING}', flag IS NOT NULL, number IS NOT NULL)",
            "FILLED": "is_stored",
        },
        otherwise="INSERTED",
    )
    stored_settings = settings.selectExpr("*", "true AS is_stored")
    return target_settings.join(
        stored_settings, [*BOOK_KEY, "name"], "left"
    ).selectExpr(
        *BOOK_KEY,
        "name",
        f"{action} AS action",
        "value",
        "coalesce(flag, if(refusal IS NULL, new_flag, NULL)) AS flag",
        "coalesce(number, if(refusal IS NULL, new_number, NULL)) AS number",
        "refusal",
    )


def join_year_policies(years: DataFrame, policy: DataFrame) -> DataFrame:
    """Join each year to its book's policy and add ``first_start`` and ``is_eligible``.

    ``first_start`` is the start date of the first cash-basis year. Year ids are not in date
    order, so only start dates are compared.
    """
    first_start = (
        "max(if(year_id = first_year_id, start_date, NULL)) OVER (PARTITION BY book_id)"
    )
    # Even a large book has few years. The join and the window share one shuffle by book.
    return (
        years.join(policy.hint("merge"), BOOK_KEY, "left")
        .selectExpr("*", f"{first_start} AS first_start")
        .selectExpr(
            "*", "(enabled AND start_date >= first_start) IS TRUE AS is_eligible"
        )
    )


def filter_eligible_years(years: DataFrame, policy: DataFrame) -> DataFrame:
    """Return the years of enabled books, from each book's first cash-basis year onwards."""
    return (
        join_year_policies(years, policy)
        .filter("is_eligible")
        .selectExpr(*YEAR_KEY, "start_date", "end_date", "is_closed", "first_start")
    )


def _resolve_policy_with_aggregates(
    settings: DataFrame, years: DataFrame, as_of: date, extra: dict[str, str]
) -> DataFrame:
    """Return the resolved policy plus the ``extra`` aggregates over each book's settings."""
    is_current = (
        f"NOT is_closed AND {date_literal(as_of)} BETWEEN start_date AND end_date"
    )
    current_years = years.selectExpr(
        *BOOK_KEY, f"if({is_current}, year_id, NULL) AS current_year_id"
    )
    year_aggregates = {
        "current_years": "count(current_year_id)",
        "current_id": "max(current_year_id)",
    }
    return (
        union_by_name(settings, current_years)
        .groupBy(*BOOK_KEY)
        .agg(*named_columns(**_STORED_POLICY_AGGREGATES, **year_aggregates, **extra))
        .selectExpr(
            *BOOK_KEY,
            "coalesce(enabled, true) AS enabled",
            "coalesce(first_year_id, if(current_years = 1, current_id, NULL)) AS first_year_id",
            *(
                f"coalesce({column}, {UNSET_ACCOUNT}) AS {column}"
                for column in ACCOUNT_SETTINGS
            ),
            "first_year_id IS NULL AND current_years > 1 AS ambiguous",
            *extra,
        )
    )

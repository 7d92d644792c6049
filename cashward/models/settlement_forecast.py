"""Forecast how much of the balance outstanding on a given date will be settled within a year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from cashward.functions.expressions import date_literal, named_columns
from cashward.functions.money import cast_money, total
from cashward.ledger import SIDE_KEY
from cashward.models.invoices import (
    INVOICE_COLUMNS,
    aggregate_daily_payments,
    clamped_ratio_sql,
    subtract_years,
)
from cashward.models.logistic import ModelResult, fit_logistic_regression
from cashward.plans.scratch import materialize

_LOG_AGE = "ln((age + 30) / 180)"
_IS_PARTLY_PAID = "int(remainder < amount)"
_FEATURES = [
    _LOG_AGE,
    f"pow({_LOG_AGE}, 2)",
    _IS_PARTLY_PAID,
    f"{_IS_PARTLY_PAID} * {_LOG_AGE}",
    "int(side = 'AR')",
]

# Just under 1 so that rounding to a double cannot push a forecast above the outstanding balance.
_MAX_SHARE = 0.999999


def forecast_settlement(
    items_df: DataFrame, applications_df: DataFrame, cutoff: date
) -> ModelResult:
    """Return ``outstanding`` at ``cutoff``, ``forecast`` and ``actual`` per book and side.

    The model trains on snapshots at every earlier anniversary of the cutoff, back to the oldest
    invoice. It predicts settlement probability from an invoice's age, side and partial payment.
    """
    snapshots_df = materialize(
        build_anniversary_snapshots(items_df, applications_df, cutoff)
    )
    training_df = snapshots_df.filter("years_back > 0")
    probability_sql = fit_logistic_regression(
        training_df, _FEATURES, label=clamped_ratio_sql("settled", "remainder")
    )

    # Invoices mostly settle in full or not at all, so a book's total is a skewed sum of a few
    # Bernoulli trials. Its median, about mean - third moment / (6 variance), minimizes absolute error.
    median_sql = "mean - coalesce(try_divide(third_moment, 6 * variance), 0)"
    forecast_df = materialize(
        snapshots_df.filter("years_back = 0")
        .selectExpr("*", f"{probability_sql} AS chance", "double(remainder) AS stake")
        .groupBy(*SIDE_KEY)
        .agg(
            *named_columns(
                outstanding=total("remainder"),
                actual=total("settled"),
                mean="sum(stake * chance)",
                variance="sum(pow(stake, 2) * chance * (1 - chance))",
                third_moment="sum(pow(stake, 3) * chance * (1 - chance) * (1 - 2 * chance))",
            )
        )
        .selectExpr(
            *SIDE_KEY,
            "outstanding",
            "actual",
            f"least(greatest({median_sql}, 0), double(outstanding) * {_MAX_SHARE}D) AS forecast",
        )
    )
    return ModelResult(forecast_df, _compute_error_metrics(forecast_df))


def build_anniversary_snapshots(
    items_df: DataFrame, applications_df: DataFrame, cutoff: date
) -> DataFrame:
    """Snapshot unpaid invoices at each anniversary: ``remainder`` and the next year's ``settled``.

    Each invoice is exploded over its own age only, so a mistyped date adds no rows for the others.
    """
    cutoff_sql = date_literal(subtract_years(cutoff, 0))

    def anniversary_sql(years_back: str) -> str:
        return f"add_months({cutoff_sql}, -12 * ({years_back}))"

    def years_back_sql(date_column: str) -> str:
        """Return SQL for the years from the first anniversary on or after a date to the cutoff."""
        year_diff = f"{cutoff.year} - year({date_column})"
        return f"({year_diff} - int({date_column} > {anniversary_sql(year_diff)}))"

    def sum_payments_sql(year_condition: str) -> str:
        merge_sql = cast_money(
            f"so_far + if(payment.by_year {year_condition}, payment.applied, 0)"
        )
        return (
            f"aggregate(payments, {cast_money('0')}, (so_far, payment) -> {merge_sql})"
        )

    return (
        aggregate_daily_payments(items_df, applications_df)
        .filter(f"dist_date <= {cutoff_sql}")
        .groupBy(
            *INVOICE_COLUMNS, *named_columns(by_year=years_back_sql("applied_date"))
        )
        .agg(*named_columns(applied=total("applied")))
        .groupBy(*INVOICE_COLUMNS)
        .agg(*named_columns(payments="collect_list(struct(by_year, applied))"))
        .selectExpr(
            "*", f"explode(sequence(0, {years_back_sql('dist_date')})) AS years_back"
        )
        .selectExpr(
            *SIDE_KEY,
            "amount",
            "years_back",
            f"datediff({anniversary_sql('years_back')}, dist_date) AS age",
            f"amount - {sum_payments_sql('>= years_back')} AS remainder",
            f"{sum_payments_sql('= years_back - 1')} AS settled",
        )
        .filter("remainder > 0")
    )


def _compute_error_metrics(forecast_df: DataFrame) -> dict[str, float | None]:
    """Return the settled ratio's mean absolute error for the model and the best constant baseline."""
    ratios_df = forecast_df.selectExpr(
        "double(actual) / double(outstanding) AS actual",
        "forecast / double(outstanding) AS forecast",
    )
    [baseline_ratio] = ratios_df.selectExpr(
        "coalesce(percentile_approx(actual, 0.5), 0)"
    ).first()
    error_columns = named_columns(
        mean_error="avg(abs(forecast - actual))",
        fixed_share_error=f"avg(abs({baseline_ratio!r}D - actual))",
    )
    return ratios_df.agg(*error_columns).first().asDict()

"""Query entry points that run the models on an export or a loaded ledger.

Supervised models train on history up to a year before ``as_of`` and are evaluated on the final
year. ``cashward.models.logistic.get_quality_metrics`` reads the metrics from a result, including
a saved one.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashward.ledger import DEFAULT_AS_OF
from cashward.models import (
    cash_memos,
    settlement_forecast,
    slow_payment,
    unusual_entries,
)
from cashward.models.invoices import subtract_years
from cashward.models.logistic import ModelResult
from cashward.sources.loaded import open_ledger

_log = logging.getLogger(__name__)


def predict_slow_payment(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Predict the probability that each invoice from the last year is unpaid after 90 days."""
    ledger = open_ledger(spark, data_dir, store)
    cutoff = subtract_years(as_of, 1)
    result = slow_payment.predict_slow_payment(
        ledger.items, ledger.applications, cutoff, as_of
    )
    return _report_metrics("slow payment model", result)


def forecast_next_year_settlement(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Return forecast and actual settlement of the balances outstanding a year before ``as_of``."""
    ledger = open_ledger(spark, data_dir, store)
    cutoff = subtract_years(as_of, 1)
    result = settlement_forecast.forecast_settlement(
        ledger.items, ledger.applications, cutoff
    )
    return _report_metrics("settlement forecast", result)


def classify_cash_memos(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Predict the probability that each open credit memo without a receipt note represents cash."""
    ledger = open_ledger(spark, data_dir, store, sides=["AR"])
    result = cash_memos.classify_cash_memos(ledger, cutoff=subtract_years(as_of, 1))
    return _report_metrics("cash memo model", result)


def unusual_journal_entries(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the ten most anomalous journal entries around each year end of each book."""
    return unusual_entries.unusual_journal_entries(open_ledger(spark, data_dir, store))


def _report_metrics(model: str, result: ModelResult) -> DataFrame:
    _log.info("Held-out quality of the %s: %s", model, result.quality)
    return result.rows_with_quality

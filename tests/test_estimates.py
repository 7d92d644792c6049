"""Sketches stay within their error bounds, and models beat their baselines without data leakage."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from functools import partial
from random import Random
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from cashward import open_export
from cashward.cli import get_commands
from cashward.models.cash_memos import classify_cash_memos
from cashward.models.logistic import get_quality_metrics
from cashward.models.settlement_forecast import (
    forecast_settlement,
    build_anniversary_snapshots,
)
from cashward.models.slow_payment import predict_slow_payment
from tests.support.books import Books
from tests.support.compare import (
    run_sql_definition,
    collect_row_counts,
    run_concurrently,
)
from tests.support.example import AP, AR, EXPENSE, REVENUE, Y2018, example_books

CUTOFF = date(2024, 6, 30)
AS_OF = date(2025, 6, 30)
MODEL_QUERIES = [
    "predict_slow_payment",
    "forecast_next_year_settlement",
    "classify_cash_memos",
]


def _ledger_as_of(ledger, as_of):
    """Return items through ``as_of`` without paid amounts or open flags, and applications before it."""
    items_df = ledger.items.filter(F.col("dist_date") <= as_of).drop("paid", "is_open")
    applied_date = F.expr("if(side = 'AR', dist_date, post_date)")
    return items_df, ledger.applications.filter(applied_date < as_of)


def _without_recent_notes(ledger):
    notes = F.when(F.col("dist_date") <= CUTOFF, F.col("notes"))
    return ledger.replace(items=ledger.items.withColumn("notes", notes))


@pytest.fixture(scope="module")
def fitted(spark, sample_dir, tmp_path_factory):
    ledger = open_export(spark, sample_dir)
    full_history = ledger.items, ledger.applications
    october_snapshot = _ledger_as_of(ledger, date(2024, 10, 15))
    cutoff_snapshot = _ledger_as_of(ledger, CUTOFF + timedelta(days=1))
    empty_dir = Books().write(tmp_path_factory.mktemp("empty"))
    return run_concurrently(
        {
            "slow": lambda: predict_slow_payment(*full_history, CUTOFF, AS_OF),
            "slow, earlier": lambda: predict_slow_payment(
                *october_snapshot, CUTOFF, AS_OF
            ),
            "forecast": lambda: forecast_settlement(*full_history, CUTOFF),
            "forecast, earlier": lambda: forecast_settlement(*cutoff_snapshot, CUTOFF),
            "memos": lambda: classify_cash_memos(_without_recent_notes(ledger), CUTOFF),
            **{
                query: partial(get_commands()[query], spark, empty_dir)
                for query in MODEL_QUERIES
            },
        }
    )


def _last_column_by_key(scored, *columns):
    return {row[:-1]: row[-1] for row in collect_row_counts(scored.rows, *columns)}


def test_slow_payment_meets_auc_threshold_on_holdout_invoices(fitted, sample_dir):
    scored = fitted["slow"].result()
    rows = scored.rows.collect()
    assert Counter(row[:4] for row in rows) == Counter(
        run_sql_definition("slow_invoices", sample_dir)[1]
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    positive_scores = [row.probability for row in rows if row.is_slow]
    negative_scores = [row.probability for row in rows if row.is_slow is False]
    auc = mean(pos > neg for pos in positive_scores for neg in negative_scores)
    assert auc >= 0.62
    assert scored.quality["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_slow_payment_has_no_data_leakage(fitted):
    columns = "book_id", "side", "item_id", "probability"
    full_scores = _last_column_by_key(fitted["slow"].result(), *columns)
    snapshot_scores = _last_column_by_key(fitted["slow, earlier"].result(), *columns)
    assert len(snapshot_scores) > 100
    assert snapshot_scores == pytest.approx(
        {key: full_scores[key] for key in snapshot_scores}, abs=1e-6
    )


def test_forecast_beats_best_constant_baseline(fitted, sample_dir):
    scored = fitted["forecast"].result()
    rows = scored.rows.collect()
    assert Counter(row[:4] for row in rows) == Counter(
        run_sql_definition("settled_next_year", sample_dir)[1]
    )
    assert all(0 <= row.forecast <= row.outstanding for row in rows)
    settled_ratios = [float(row.actual / row.outstanding) for row in rows]
    mae = mean(
        abs(row.forecast - float(row.actual)) / float(row.outstanding) for row in rows
    )
    assert mae < 0.8 * mean(
        abs(ratio - median(settled_ratios)) for ratio in settled_ratios
    )
    assert scored.quality["mean_error"] == pytest.approx(mae)


def test_forecast_has_no_data_leakage(fitted):
    columns = "book_id", "side", "forecast"
    snapshot_forecasts = _last_column_by_key(
        fitted["forecast, earlier"].result(), *columns
    )
    assert snapshot_forecasts == pytest.approx(
        _last_column_by_key(fitted["forecast"].result(), *columns)
    )


def test_training_examples_include_outcomes_of_any_age(spark, tmp_path):
    books = example_books(1)
    voucher = {"item_id": 9, "doc_type": "V", "amount": 7}
    books.add("items", book_id=1, side="AP", **voucher, dist_date="1999-06-30")
    payment = {
        "application_id": 9,
        "target_item_id": 9,
        "target_paid": 7,
        "is_reversed": False,
    }
    books.add("applications", book_id=1, side="AP", **payment, post_date="2000-07-01")
    ledger = open_export(spark, books.write(tmp_path))
    oldest_item_df = ledger.items.filter("item_id = 9")
    examples_df = build_anniversary_snapshots(
        oldest_item_df, ledger.applications, CUTOFF
    )
    assert sorted(
        collect_row_counts(examples_df, "years_back", "age", "remainder", "settled")
    ) == [
        (24, 366, 7, 7),
        (25, 0, 7, 0),
    ]


@pytest.mark.parametrize("model", ["slow", "forecast"])
def test_quality_metrics_survive_parquet_round_trip(spark, fitted, output, model):
    scored = fitted[model].result()
    scored.rows_with_quality.write.parquet(output)
    assert get_quality_metrics(spark.read.parquet(output)) == scored.quality


def test_classifies_cash_memos_with_notes_masked(spark, fitted, sample_dir):
    receivables_df = open_export(spark, sample_dir, sides=["AR"]).items
    cash_memo_keys = collect_row_counts(
        receivables_df.filter("notes ILIKE '%unapplied from _%'"), "book_id", "item_id"
    )
    holdout_rows = (
        fitted["memos"].result().rows.filter(F.col("dist_date") > CUTOFF).collect()
    )
    confusion_matrix = Counter(
        (row.likely_cash, (row.book_id, row.item_id) in cash_memo_keys)
        for row in holdout_rows
    )
    assert confusion_matrix[True, True] > 3 * confusion_matrix[False, True]
    assert confusion_matrix[True, True] > 5 * confusion_matrix[True, False]


def test_exact_cash_match_sets_all_partial_match_features(fitted):
    exact_matches_df = fitted["memos"].result().rows.filter("same_cash")
    partial_match_features = (
        "same_customer_and_day",
        "same_day_and_amount",
        "same_amount_days_apart",
    )
    assert set(collect_row_counts(exact_matches_df, *partial_match_features)) == {
        (True, True, True)
    }


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_models_handle_empty_input(fitted, query):
    assert fitted[query].result().isEmpty()
    assert set(get_quality_metrics(fitted[query].result()).values()) == {None}


def test_injected_anomalies_rank_highest_with_expected_reason(spark, tmp_path):
    books, rng = example_books(1), Random(3)

    def post_entry(
        sequence,
        day,
        debit=AR,
        credit=REVENUE,
        amount=None,
        days_late=0,
        hour=9,
        imbalance=0,
    ):
        amount = amount or rng.randint(50, 200)
        created_at = f"{day + timedelta(days=days_late)} {hour:02d}:00"
        for account_id, signed_amount in (
            (debit, -amount),
            (credit, amount + imbalance),
        ):
            line = {
                "book_id": 1,
                "line_id": len(books.tables["gl_lines"]),
                "sequence": sequence,
            }
            dates = {"dist_date": day, "created_at": created_at}
            books.add(
                "gl_lines", **line, **dates, account_id=account_id, amount=signed_amount
            )

    for sequence in range(365):
        post_entry(sequence, date(2018, 1, 1) + timedelta(days=sequence))
    post_entry(1001, date(2018, 12, 30), amount=90_000)
    post_entry(1002, date(2018, 12, 31), debit=AP, credit=EXPENSE)
    post_entry(1003, date(2018, 12, 29), days_late=200)
    post_entry(1004, date(2019, 1, 2), imbalance=1)
    post_entry(1005, date(2018, 12, 28), hour=3)
    post_entry(1006, date(2018, 6, 1), debit=EXPENSE, credit=AP)

    ranked_df = get_commands()["unusual_journal_entries"](spark, books.write(tmp_path))
    top_df = ranked_df.filter(f"year_id = {Y2018} AND position <= 5")
    assert dict(top_df.select("sequence", "reason").collect()) == {
        1001: "UNUSUAL_AMOUNT",
        1002: "RARE_ACCOUNTS",
        1003: "ENTERED_LATE",
        1004: "FAULTY",
        1005: "ENTERED_AT_NIGHT",
    }


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write an export with enough parties and payments to force the sketches to approximate."""
    books, rng = example_books(1, 2), Random(5)
    for item_id in range(100, 60_100):
        invoice_date = date(2017, 1, 1) + timedelta(days=rng.randrange(730))
        invoice = {"book_id": 1, "side": "AR", "item_id": item_id, "doc_type": "I"}
        balance_fields = {"amount": 10, "paid": 1, "is_open": True}
        books.add(
            "items",
            **invoice,
            **balance_fields,
            party_id=rng.randrange(40_000),
            dist_date=invoice_date,
        )
        payment = {
            "book_id": 1,
            "side": "AR",
            "application_id": item_id,
            "is_reversed": False,
        }
        payment_date = invoice_date + timedelta(days=int(rng.expovariate(1 / 300)) - 5)
        cash_fields = {
            "source_doc_type": "K",
            "target_item_id": item_id,
            "target_paid": 1,
        }
        books.add("applications", **payment, **cash_fields, dist_date=payment_date)
    return books.write(tmp_path_factory.mktemp("crowded"))


@pytest.mark.parametrize("data", ["messy_dir", "crowded_dir"])
def test_approx_party_counts_within_tolerance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    exact_counts = {
        row[:4]: row[4]
        for row in run_sql_definition("exact_affected_parties", data_dir)[1]
    }
    rows = collect_row_counts(
        get_commands()["approx_affected_parties"](spark, data_dir)
    )
    assert {row[:4]: row[4] for row in rows} == pytest.approx(exact_counts, rel=0.03)


@pytest.mark.parametrize("data", ["messy_dir", "crowded_dir"])
def test_approx_quantiles_within_rank_error_bound(request, spark, data):
    data_dir = request.getfixturevalue(data)
    exact_delays = {
        row[:2]: row[2]
        for row in run_sql_definition("exact_days_to_settle", data_dir)[1]
    }
    rows = get_commands()["approx_days_to_settle"](spark, data_dir).collect()
    assert {row[:2]: row.payment_count for row in rows} == {
        k: len(v) for k, v in exact_delays.items()
    }
    for row in rows:
        delays = exact_delays[row[:2]]
        for quantile, days in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            ranks = (
                rank for rank, delay in enumerate(delays, start=1) if delay == days
            )
            rank_error = min(abs(rank - quantile * len(delays)) for rank in ranks)
            assert rank_error <= len(delays) / 100 + 1

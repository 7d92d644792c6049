"""Invariants that must hold for any ledger, checked against the messy dataset."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cashward import Ledger, open_export
from cashward.operators import queries
from cashward.operators.decisions import decide_adjustments
from cashward.reports import queries as reports
from tests.support.compare import collect_row_counts, run_concurrently
from tests.support.messy import generate_messy_books

BOOK_ID_SUBSET = range(5, 25)


@pytest.fixture(scope="module")
def found(spark, spark_at_scale, messy_dir):
    ledger = open_export(spark, messy_dir)
    shuffled_ledger = Ledger(
        spark, lambda name: ledger.table(name).repartition(3, F.rand(1))
    )
    ledger_at_scale = open_export(spark_at_scale, messy_dir)
    years_2022_df = ledger_at_scale.years.filter("year(end_date) = 2022")
    return run_concurrently(
        {
            "all": lambda: collect_row_counts(decide_adjustments(ledger)),
            "shuffled": lambda: collect_row_counts(decide_adjustments(shuffled_ledger)),
            "some books": lambda: collect_row_counts(
                decide_adjustments(ledger.for_books(BOOK_ID_SUBSET))
            ),
            "one year": lambda: collect_row_counts(
                decide_adjustments(ledger_at_scale, years_2022_df)
            ),
            "lines": lambda: queries.journal_lines(spark, messy_dir).collect(),
            "trail": lambda: queries.adjustment_audit_trail(spark, messy_dir).collect(),
        }
    )


def test_results_are_independent_of_row_order_and_partitioning(found):
    assert found["shuffled"].result() == found["all"].result()


def test_books_do_not_affect_each_other(found):
    expected = Counter(row for row in found["all"].result() if row[0] in BOOK_ID_SUBSET)
    assert found["some books"].result() == expected


def test_single_year_result_matches_batch_result(found):
    single_year_rows = found["one year"].result()
    assert any("CREATED" in row for row in single_year_rows)
    assert single_year_rows <= found["all"].result()


def test_each_component_has_two_offsetting_lines_matching_audit_trail(found):
    line_amounts = defaultdict(list)
    audit_totals = defaultdict(int)
    for line in found["lines"].result():
        line_amounts[line.book_id, line.year_id, line.component].append(line.amount)
    for record in found["trail"].result():
        audit_totals[record.book_id, record.year_id, record.component] += record.amount
    assert {
        component: sorted(amounts) for component, amounts in line_amounts.items()
    } == {
        component: [-abs(amount), abs(amount)]
        for component, amount in audit_totals.items()
        if amount
    }


def test_reclassifying_blocking_memos_changes_income_as_predicted(spark, tmp_path):
    books = generate_messy_books(seed=7)
    before_dir = books.write(tmp_path / "before")
    for memo in queries.unapplied_receipt_memos(spark, before_dir).collect():
        ar_filter = {"book_id": memo.book_id, "side": "AR"}
        books.find("items", **ar_filter, item_id=memo.item_id)[0].doc_type = "R"
        applications = books.find(
            "applications",
            **ar_filter,
            source_item_id=memo.item_id,
            source_doc_type="C",
        )
        for application in applications:
            application.source_doc_type = "R"
    after_dir = books.write(tmp_path / "after")

    income_changes = Counter()
    for data_dir, sign in ((after_dir, 1), (before_dir, -1)):
        for year in reports.accrual_to_cash_income(spark, data_dir).collect():
            income_changes[year.book_id, year.year_id] += sign * year.cash_income
    predicted = reports.unblocking_effect(spark, before_dir).collect()
    assert any(income_changes.values())
    assert income_changes == Counter(
        {(year.book_id, year.year_id): year.income_change for year in predicted}
    )

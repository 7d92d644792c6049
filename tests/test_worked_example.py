"""Check reports and controls on two small synthetic books against hand-calculated values.

Book 1 is the shared example with a general ledger added; its year ids 10 and 20 are 2017 and 2018.
Book 2 has an invalid fiscal calendar and invalid items. A dash represents null.
"""

from __future__ import annotations

from decimal import Decimal
from functools import partial

import pytest

from cashward.cli import get_commands
from tests.support.books import Books
from tests.support.compare import run_concurrently
from tests.support.example import AR, REVENUE, example_books

EXPECTED = {
    "last_period": """
        1 30 201612 2016-12-31 True
        1 10 201712 2017-12-31 True
        1 20 201812 2018-12-31 True
        2 1 1 2020-06-30 False
        2 2 9 2020-12-31 True
        2 3 20 - -
        2 99 30 2030-01-31 False""",
    "period_transitions": """
        1 30 201612 REOPEN_AND_CLOSE
        1 10 201712 REOPEN_AND_CLOSE
        1 20 201812 REOPEN_AND_CLOSE
        2 1 1 ERROR
        2 2 9 REOPEN_AND_CLOSE
        2 3 20 ALREADY_OPEN
        2 4 - ERROR""",
    "calendar_audit": """
        2 1 OVERLAP 2020-01-01 2020-06-30
        2 1 SHARED_NUMBER 2020-01-01 2020-06-30
        2 2 OVERLAP 2020-06-30 2020-12-31
        2 2 SHARED_NUMBER 2020-06-30 2020-12-31
        2 3 GAP_BEFORE 2022-01-01 2022-12-31
        2 3 LAST_PERIOD_OFF 2022-01-01 2022-12-31
        2 4 NO_PERIODS 2023-01-01 2023-12-31""",
    "close_readiness": """
        1 0 0 0 2 0 True
        2 3 4 0 0 0 False""",
    "adjustment_register": """
        1 CSHACC-2017-001 True 2 3 4 0 REVERSED
        1 CSHACC-2018-001 True 1 7 7 200 STANDING""",
    "year_entry_consistency": """
        1 10 False 0 OK
        1 20 False 1 LEFT_STANDING""",
    "adjustment_drift": """
        1 20 1190 CSHACC-2018-001 100 644.5 544.5
        1 20 4990 CSHACC-2018-001 -100 -644.5 -544.5
        1 20 2190 CSHACC-2018-001 0 -200 -200
        1 20 6990 CSHACC-2018-001 0 200 200""",
    "late_postings": "1 20 CSHACC-2018-001 2 1 2000",
    "unbalanced_series": "1 10000000000 1 0.01 0 1 2019-03-01",
    "sequence_gaps": """
        1 5 6 2 1
        1 9 9999999999 9999999991 1""",
    "application_exceptions": "1 AP 3 MISSING_SOURCE 30",
    "cutoff_exceptions": """
        1 20 arapply 2 IN 2018-01-01 2017-12-31 400
        1 10 arapply 2 OUT 2018-01-01 2017-12-31 400""",
    "near_miss_receipt_memos": "1 5 3 False True True False False",
    "duplicate_documents": "2 AR 2 1 7 AB1 10 6",
    "item_paid_reconciliation": """
        2 AR 2 10 4 True 0 True False
        2 AR 3 10 0 False 0 False True""",
    "receipt_reconciliation": """
        1 1 2018-01-01 502 450 400 UNDER_APPLIED
        1 1 2018-03-01 77 199 0 UNAPPLIED
        1 1 2018-07-01 504 0 765.5 NO_RECEIPT""",
    "subledger_gl_reconciliation": """
        1 AR 1649.5 3000 -1350.5
        1 AP 870 900 -30
        2 AR 16 0 16
        2 AP 0 0 0""",
    "year_end_open_balances": """
        1 10 AR 975 440 535
        1 10 AP 700 0 700
        1 20 AR 1164.5 1164.5 0
        1 20 AP 870 870 0""",
    "direct_cash_crosscheck": """
        1 10 AR 975 835 300 535
        1 10 AP 700 700 0 700
        1 20 AR 1835 1190.5 1205.5 -15
        1 20 AP 810 610 610 0""",
    "adjustment_rollup WHERE level != 'DOC_TYPE' OR component = 'AR_OPEN'": """
        1 DOC_TYPE 10 AR_OPEN I 1 -440
        1 DOC_TYPE 20 AR_OPEN I 1 -1234.5
        1 DOC_TYPE 20 AR_OPEN D 1 -50
        1 DOC_TYPE 20 AR_OPEN C 1 120
        1 COMPONENT 10 AR_OPEN - 1 -440
        1 COMPONENT 10 AR_SETTLED - 1 300
        1 COMPONENT 10 AP_OPEN - 2 0
        1 COMPONENT 20 AR_OPEN - 3 -1164.5
        1 COMPONENT 20 AR_SETTLED - 3 520
        1 COMPONENT 20 AP_OPEN - 3 870
        1 COMPONENT 20 AP_SETTLED - 2 -670
        1 YEAR 10 - - 4 -140
        1 YEAR 20 - - 11 -444.5
        1 BOOK - - - 15 -584.5""",
    "adjustment_by_account": """
        1 10 AR 4000 1 440 0
        1 10 AR -1 1 0 300
        1 10 AP -1 2 0 0
        1 20 AR 4000 4 1234.5 520
        1 20 AR -1 2 -70 0
        1 20 AP 6000 1 900 0
        1 20 AP -1 4 -30 670""",
    "top_parties_by_component": """
        1 10 AR_OPEN 1 1 440 1 440
        1 10 AR_SETTLED 1 1 300 1 300
        1 20 AR_OPEN 1 1 1114.5 2 1164.5
        1 20 AR_OPEN 2 2 50 1 1164.5
        1 20 AR_SETTLED 1 1 520 3 520
        1 20 AP_OPEN 1 1 860 2 870
        1 20 AP_SETTLED 1 1 670 2 670""",
    "settlement_vintages": """
        1 10 AR_SETTLED 30 True 1 300
        1 20 AR_SETTLED 10 False 3 520
        1 20 AP_SETTLED 10 False 2 670""",
    "uncounted_settlements": """
        1 20 AR MEMO_NOT_OF_YEAR 1 25
        1 20 AR MEMO_ID_NOT_POSITIVE 1 15
        1 20 AP AP_DEPOSIT 1 30""",
    "accrual_to_cash_income": """
        1 10 1000 440 300 860 0 0 0 0 860
        1 20 2000 1164.5 520 1355.5 900 870 670 700 655.5""",
    "period_cash_adjustment WHERE income_effect != 0 OR period_id = 201705": """
        1 201701 10 0 300 0 0 300
        1 201705 10 0 0 0 0 0
        1 201712 10 440 0 0 0 -440
        1 201801 20 1234.5 400 0 610 -1444.5
        1 201803 20 -120 80 0 0 200
        1 201804 20 0 40 0 0 40
        1 201806 20 0 0 900 0 900
        1 201807 20 0 765.5 -40 60 665.5
        1 201808 20 0 0 10 0 10
        1 201812 20 50 0 0 0 -50""",
    "contra_account_rollforward": """
        1 10 AR 0 440 300 140 False
        1 20 AR 140 1164.5 520 784.5 False
        1 10 AP 0 0 0 0 False
        1 20 AP 0 870 670 200 False""",
    "cash_basis_trial_balance": """
        1 10 1100 A 0 -1000 0 -1000
        1 10 1190 A 0 0 0 0
        1 10 4000 R 0 700 0 700
        1 10 4100 R 0 300 0 300
        1 10 4990 R 0 0 0 0
        1 20 1100 A -1000 -2000 0 -3000
        1 20 1190 A 0 0 100 100
        1 20 2100 L 0 900 0 900
        1 20 4000 R 700 2000 0 2700
        1 20 4100 R 300 0 0 300
        1 20 4990 R 0 0 -100 -100
        1 20 6000 E 0 -900 0 -900""",
    "account_running_balance WHERE account_id IN (1190, 4000)": """
        1 30 1190 2017-12-31 50 0 50
        1 40 1190 2017-12-31 -50 0 0
        1 70 1190 2018-12-31 100 0 100
        1 11 4000 2017-12-31 700 700 700
        1 81 4000 2018-01-01 2000 2700 2700""",
    "credit_application_plan": """
        1 AR 5 8 1 45
        1 AR 5 2 1 75
        1 AR 6 2 1 365
        1 AR 6 3 1 95
        1 AP 6 5 1 70
        1 AP 3 2 1 40""",
    "settlement_clusters": """
        1 AR 0 0 5 2017-06-01 2018-04-01
        1 AR 2 0 5 2017-06-01 2018-04-01
        1 AR 5 0 5 2017-06-01 2018-04-01
        1 AR 6 0 5 2017-06-01 2018-04-01
        1 AR 7 0 5 2017-06-01 2018-04-01
        1 AP 1 1 2 2017-10-01 2018-07-01
        1 AP 3 1 2 2017-10-01 2018-07-01""",
    "year_end_journal_lines WHERE year_id = 10 AND line_no = 1": """
        1 10 1 AR_OPEN 1190 975 2017-12-31 Year Ending 2017-12-31 AR Cash Accounting \
Adjustment; AR reversal""",
    # Sampling points are at 44, 132, ... of 880.00 and at 177.23, 531.68, ... of 3,544.50.
    "adjustment_audit_sample": """
        1 10 AP_OPEN 5 70 1
        1 10 AP_OPEN 6 -70 1
        1 10 AR_OPEN 2 440 5
        1 10 AR_SETTLED 1 300 3
        1 20 AP_OPEN 2 900 3
        1 20 AP_SETTLED 1 610 1
        1 20 AP_SETTLED 2 60 1
        1 20 AR_OPEN 3 1234.5 3
        1 20 AR_OPEN 5 -120 1
        1 20 AR_SETTLED 2 400 1""",
}

# Each tuple is (sequence, source, doc_number, dist_date, created_at, amounts by account).
_SERIES = [
    (1, "A/R", "101", "2017-12-31", "2017-12-31", {1100: -1000, 4000: 700, 4100: 300}),
    (2, "A/P", "201", "2018-06-01", "2018-06-01", {6000: -900, 2100: 900}),
    (3, "G/L", "CSHACC-2017-001", "2017-12-31", "2018-07-01", {AR: 50, REVENUE: -50}),
    (4, "G/L", "CSHACC-2017-001", "2017-12-31", "2018-08-01", {AR: -50, REVENUE: 50}),
    (7, "G/L", "CSHACC-2018-001", "2018-12-31", "2019-01-10", {AR: 100, REVENUE: -100}),
    (8, "A/R", "102", "2018-01-01", "2019-02-01", {1100: -2000, 4000: 2000}),
    (10**10, "G/L", None, "2019-03-01", "2019-03-01", {9: "0.01"}),
]


def _complete_first_book(books: Books) -> None:
    add = partial(books.add, book_id=1)
    for account_id, account_type in {
        1100: "A",
        2100: "L",
        4000: "R",
        4100: "R",
        6000: "E",
    }.items():
        role = {1100: "ar", 2100: "ap"}.get(account_id)
        books.add(
            "accounts",
            account_id=account_id,
            account_type=account_type,
            account_role=role,
        )
    add("settings", name="EnableCustomerDeposits", value="t")
    add("settings", name="UseJournals", value="f")
    add("settings", name="MultiCompanyFinancialConsolidation", value="0")
    for sequence, source, doc_number, dist_date, created_at, amounts in _SERIES:
        header = {
            "sequence": sequence,
            "source": source,
            "doc_number": doc_number,
            "dist_date": dist_date,
        }
        for line_id, (account_id, amount) in enumerate(
            amounts.items(), start=10 * sequence
        ):
            line = {"line_id": line_id, "account_id": account_id, "amount": amount}
            add("gl_lines", **header, **line, created_at=created_at)
    for line_id, sequence in enumerate([5, 5, 8, 100]):
        add("staged_lines", line_id=line_id, sequence=sequence)
    receipts = [
        ("2017-01-20", "501", 300),
        ("2018-01-01", "502", 450),
        ("2018-03-01", "77", 199),
    ]
    for receipt_id, (dist_date, doc_number, amount) in enumerate(receipts, start=1):
        receipt = {
            "receipt_id": receipt_id,
            "dist_date": dist_date,
            "doc_number": doc_number,
        }
        add(
            "receipts",
            **receipt,
            party_id=1,
            funds_type="C",
            amount=amount,
            is_void=False,
        )
    books.find("items", side="AR", item_id=5)[0].notes = " unapplied from c-77\n"
    books.find("items", side="AR", item_id=4)[0].party_id = 2
    books.find("items", side="AP", item_id=4)[0].party_id = None


def _add_faulty_book(books: Books) -> None:
    add = partial(books.add, book_id=2)
    add(
        "years",
        year_id=1,
        start_date="2020-01-01",
        end_date="2020-06-30",
        is_closed=True,
    )
    add("years", year_id=2, start_date="2020-06-30", end_date="2020-12-31")
    add(
        "years",
        year_id=3,
        start_date="2022-01-01",
        end_date="2022-12-31",
        is_closed=False,
    )
    add(
        "years",
        year_id=4,
        start_date="2023-01-01",
        end_date="2023-12-31",
        is_closed=False,
    )
    add("periods", year_id=1, period_id=1, end_date="2020-06-30", is_closed=False)
    add("periods", year_id=2, period_id=9, end_date="2020-12-31", is_closed=True)
    add("periods", year_id=2, period_id=5, end_date="2020-12-31", is_closed=False)
    add("periods", year_id=2, period_id=11, end_date="2020-09-30", is_closed=False)
    add("periods", year_id=3, period_id=20)
    add("periods", year_id=3, period_id=21, end_date="2022-12-31", is_closed=True)
    add("periods", year_id=99, period_id=30, end_date="2030-01-31", is_closed=False)
    add("periods", period_id=31, end_date="2030-02-28")
    add_invoice = partial(add, "items", side="AR", doc_type="I", amount=10)
    add_invoice(item_id=1, party_id=7, doc_number=" ab1", paid=0, is_open=True)
    add_invoice(item_id=2, party_id=7, doc_number="AB1 ", paid=4, is_open=True)
    add_invoice(item_id=3, party_id=8, doc_number="AB1", paid=0, is_open=False)


def _format_value(value: object) -> str:
    if isinstance(value, Decimal):
        return format(value.normalize(), "f")
    return "-" if value is None else str(value)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    books = example_books(1)
    _complete_first_book(books)
    _add_faulty_book(books)
    data_dir = books.write(tmp_path_factory.mktemp("worked"))

    def run_case(case: str) -> list[str]:
        query, _, condition = case.partition(" WHERE ")
        rows = (
            get_commands()[query](spark, data_dir).filter(condition or "true").collect()
        )
        return sorted(" ".join(map(_format_value, row)) for row in rows)

    return run_concurrently({case: partial(run_case, case) for case in EXPECTED})


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.split()[0])
def test_results_match_hand_calculated_values(results, case):
    assert results[case].result() == sorted(
        map(str.strip, EXPECTED[case].strip().splitlines())
    )

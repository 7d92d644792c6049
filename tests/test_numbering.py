"""Tests for the next document number and active adjustment across posting histories."""

from __future__ import annotations

import pytest

from cashward.operators import queries
from tests.support.example import Y2018, add_series, example_books

# Each case lists the document numbers already posted under sequences 7, 8 and 9, then the expected
# next suffix and active sequence for a year ending in 2018. The malformed numbers are synthetic.
CASES = [
    ([], "001", None),
    (["CSHACC-2017-005"], "001", None),
    (["CSHACC-2018-001"], "002", 7),
    (["CSHACC-2018-001", "CSHACC-2018-001"], "002", None),
    (["CSHACC-2018-001", "CSHACC-2018-001", "CSHACC-2018-002"], "003", 9),
    (["CSHACC-2018-001", "CSHACC-2018-002", "CSHACC-2018-002"], "003", None),
    (["cshacc-2018-004"], "005", None),
    (["CSHACC-2018-001", "cshacc-2018-004"], "005", 7),
    (["CſHACC-2018-004", " CSHACC-2018-005"], "001", None),
    (["CSHACC-2018-999"], "000", 7),
    (["CSHACC-2018-999", "CSHACC-2018-999", "CSHACC-2018-000"], "000", None),
    (["CSHACC-2018-003", "CSHACC-2018-ABC"], "001", 8),
    (["CSHACC-2018"], "019", None),
    (["CSHACC-2018-005\n"], "001", None),
    (["CSHACC-2018-001", "CSHACC-2018-1001"], "002", 7),
    (["CSHACC-2018-" + "7" * 40], "778", None),
]


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    books = example_books(*range(len(CASES)))
    for book_id, (history, _, _) in enumerate(CASES):
        for sequence, doc_number in enumerate(history, start=7):
            add_series(books, book_id, sequence, doc_number)
    data_dir = books.write(tmp_path_factory.mktemp("histories"))

    def collect_by_book(query, column):
        df = (
            query(spark, data_dir)
            .filter(f"year_id = {Y2018}")
            .select("book_id", column)
        )
        return dict(df.collect())

    return {
        "next": collect_by_book(queries.next_doc_number, "doc_number"),
        "standing": collect_by_book(queries.active_adjustment, "sequence"),
    }


@pytest.mark.parametrize("book_id", range(len(CASES)))
def test_next_doc_number_and_active_adjustment(found, book_id):
    _, suffix, sequence = CASES[book_id]
    assert found["next"][book_id] == f"CSHACC-2018-{suffix}"
    assert found["standing"].get(book_id) == sequence

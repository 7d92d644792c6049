"""Results are unchanged when Spark loses shuffle output and recomputes it."""

from __future__ import annotations

from collections import Counter
from functools import partial

import pytest

from cashward.cli import get_commands
from tests.support.compare import (
    run_sql_definition,
    collect_row_counts,
    run_concurrently,
)
from tests.support.faults import losing_shuffle_output

QUERIES = [
    "cash_adjustment",
    "post_journal",
    "account_running_balance",
    "credit_application_plan",
]


@pytest.fixture(scope="module")
def results(spark_at_scale, messy_dir):
    def run_query(query):
        return collect_row_counts(get_commands()[query](spark_at_scale, messy_dir))

    with losing_shuffle_output(spark_at_scale, times=10, every_seconds=1.5):
        return run_concurrently({query: partial(run_query, query) for query in QUERIES})


@pytest.mark.parametrize("query", QUERIES)
def test_recomputed_stages_return_same_rows(results, messy_dir, query):
    assert results[query].result() == Counter(run_sql_definition(query, messy_dir)[1])

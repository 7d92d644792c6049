"""Every query with a reference SQL definition returns the same columns and rows as that SQL."""

from __future__ import annotations

from collections import Counter
from functools import partial

import pytest

from cashward.cli import get_commands
from cashward.definitions import list_definition_names
from tests.support.compare import (
    run_sql_definition,
    collect_row_counts,
    run_concurrently,
)

QUERY_NAMES = sorted(set(get_commands()) & set(list_definition_names()))


def _run_all_queries(spark, data_dir):
    def run_query(name):
        result_df = get_commands()[name](spark, data_dir)
        return result_df.columns, collect_row_counts(result_df)

    return run_concurrently({name: partial(run_query, name) for name in QUERY_NAMES})


def _assert_matches_definition(results, name, data_dir):
    columns, rows = results[name].result()
    expected_columns, expected_rows = run_sql_definition(name, data_dir)
    assert expected_rows, "the data does not exercise this query"
    assert columns == expected_columns
    assert rows == Counter(expected_rows)


@pytest.fixture(scope="module")
def sample_results(spark, sample_dir):
    return _run_all_queries(spark, sample_dir)


@pytest.fixture(scope="module")
def messy_results(spark_at_scale, messy_dir):
    return _run_all_queries(spark_at_scale, messy_dir)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_matches_definition_on_sample_ledger(sample_results, sample_dir, name):
    _assert_matches_definition(sample_results, name, sample_dir)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_matches_definition_on_messy_ledger_with_all_keys_split(
    messy_results, messy_dir, name
):
    _assert_matches_definition(messy_results, name, messy_dir)

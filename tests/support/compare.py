"""Helpers for comparing Spark results with expected rows and with the SQL definitions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
from pyspark.sql import DataFrame

from cashward.definitions import build_definition_sql
from cashward.sources.schemas import LAYOUTS


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, ignoring order but counting duplicates."""
    return Counter(map(tuple, (df.selectExpr(*columns) if columns else df).collect()))


def run_sql_definition(name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a named SQL definition on the exported tables and return its column names and rows."""
    return run_sql(build_definition_sql(name), data_dir)


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a statement in DuckDB on the exported tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in LAYOUTS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def run_concurrently(
    tasks: Mapping[object, Callable[[], object]],
) -> dict[object, Future]:
    """Run independent Spark jobs concurrently. Exceptions are raised by ``Future.result()``."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(task) for name, task in tasks.items()}

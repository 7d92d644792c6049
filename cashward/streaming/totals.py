"""Additive running totals: open balances, settlements and backdated postings.

Each micro-batch is aggregated by the batch operators, reusing their skew handling for very large
books, and added to the stored totals. The stored table is the only state these jobs need.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cashward.functions.entry_numbers import IS_ADJUSTMENT
from cashward.functions.expressions import named_columns
from cashward.functions.money import CREDIT_TOTAL
from cashward.ledger import ITEM_KEY, SIDE_KEY
from cashward.operators.applications import unpivot_applications
from cashward.operators.components import (
    aggregate_components,
    select_open_items,
    compute_settled_totals,
)
from cashward.operators.fiscal import join_to_date_spans
from cashward.plans.scratch import scratch_scope
from cashward.plans.sieve import sieve
from cashward.streaming.job import StreamJob
from cashward.streaming.lookups import StaticLookupTable
from cashward.streaming.upserts import UpsertTable

_YEAR_KEY = {"book_id": "BIGINT", "year_id": "BIGINT"}
_COMPONENT_KEY = _YEAR_KEY | {"component": "STRING"}

_ID_LOCALITY_RANGE = 65_536


def track_open_balances(items: DataFrame, years: DataFrame, output: str) -> StreamJob:
    """Maintain each year's unpaid amounts as new documents arrive on the ``items`` stream."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return aggregate_components(
            select_open_items(batch_df, years), item_count="count(*)"
        )

    values = {"amount": "DECIMAL(38, 2)", "item_count": "BIGINT"}
    return _build_running_totals_job(
        items, aggregate_batch, f"{output}/open_balances", _COMPONENT_KEY, values
    )


def track_settlements(
    applications: DataFrame, items: DataFrame, years: DataFrame, output: str
) -> StreamJob:
    """Maintain each year's settled amounts as payments arrive on the ``applications`` stream."""
    # Payments mostly reference recent items, whose IDs are close together, so bucket by ID range.
    bucket_exprs = (*SIDE_KEY, f"item_id DIV {_ID_LOCALITY_RANGE}")
    item_dates = StaticLookupTable(
        f"{output}/settlements/items",
        bucket_exprs,
        [items],
        lambda: items.select(*ITEM_KEY, "dist_date"),
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        item_refs = unpivot_applications(batch_df)
        return compute_settled_totals(
            batch_df, sieve(item_dates.near(item_refs), item_refs, ITEM_KEY), years
        )

    values = {"amount": "DECIMAL(38, 2)", "application_count": "BIGINT"}
    return _build_running_totals_job(
        applications, aggregate_batch, f"{output}/settlements", _COMPONENT_KEY, values
    )


def track_backdated_postings(
    gl_lines: DataFrame, years: DataFrame, output: str
) -> StreamJob:
    """Count, per entry day, the streamed lines backdated into a year that had already ended."""
    key = _YEAR_KEY | {"entry_day": "DATE", "days_late": "INT"}

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return (
            join_to_date_spans(batch_df, years, "dist_date", "line_id")
            .selectExpr("*", "datediff(entry_day, end_date) AS days_late")
            .filter("days_late > 0")
            .groupBy(*key)
            .agg(*named_columns(line_count="count(*)", credit_total=CREDIT_TOTAL))
        )

    # Most lines are entered on their distribution date, so filter them out before the calendar join.
    backdated_lines = gl_lines.selectExpr("*", "date(created_at) AS entry_day").filter(
        f"entry_day > dist_date AND NOT {IS_ADJUSTMENT}"
    )
    stream_df = backdated_lines.select(
        "book_id", "line_id", "dist_date", "entry_day", "amount"
    )
    values = {"line_count": "BIGINT", "credit_total": "DECIMAL(38, 2)"}
    return _build_running_totals_job(
        stream_df, aggregate_batch, f"{output}/backdated_postings", key, values
    )


def _build_running_totals_job(
    stream_df: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    job_dir: str,
    key: dict[str, str],
    values: dict[str, str],
) -> StreamJob:
    table = UpsertTable(stream_df.sparkSession, f"{job_dir}/table", key, values)
    sum_aggs = {name: f"sum({name})" for name in values}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            table.merge(batch_id, aggregate_batch(batch_df), **sum_aggs)

    # Column pruning does not cross ``foreachBatch``, so drop the large notes column beforehand.
    writer = stream_df.drop("notes").writeStream.foreachBatch(process_batch)
    return StreamJob(writer, f"{job_dir}/checkpoint", table.read)

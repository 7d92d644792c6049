"""Stateful streaming monitors for blocking memos, staged series and active adjustment entries.

State never expires. Series and entries use Spark's state store, with one small row per key, which
``build_session`` configures to use RocksDB. The receipt guard has to retain every receipt, so it
stores them in a Parquet table, which uses no memory regardless of the session configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cashward.functions import entry_numbers as numbers
from cashward.functions.expressions import named_columns
from cashward.ledger import BOOK_KEY
from cashward.operators.numbering import COUNTER_KEY
from cashward.operators.receipts import (
    MATCH_KEY,
    filter_receipt_memos,
    filter_open_customer_memos,
    filter_valid_receipts,
)
from cashward.operators.series import (
    SEQUENCE_WORD,
    deduplicate_staged_lines,
    judge_series,
    compute_series_metrics,
    build_sequence_bitmaps,
)
from cashward.plans.frames import conform_to_schema, create_empty_frame, union_by_name
from cashward.plans.scratch import persist_for_reuse, scratch_scope
from cashward.plans.sieve import sieve
from cashward.plans.skew import pair_join
from cashward.plans.skipping import cluster_by_range, build_pruning_filter
from cashward.sources import files
from cashward.sources.claims import ReuseError
from cashward.sources.run_table import RunTable
from cashward.streaming.job import StreamJob, for_each_stateful_batch
from cashward.streaming.lookups import StaticLookupTable
from cashward.streaming.upserts import UpsertTable

_ALERT_COLUMNS = {
    "book_id": "BIGINT",
    "item_id": "BIGINT",
    "receipt_id": "BIGINT",
    "party_id": "BIGINT",
    "dist_date": "DATE",
    "amount": "DECIMAL(18, 2)",
}

# Staged series are usually a book's newest, so co-locate this many consecutive bitmap words.
_WORD_LOCALITY_RANGE = 1024


def guard_receipts(items: DataFrame, receipts: DataFrame, output: str) -> StreamJob:
    """Write an alert for each matching pair of open memo and receipt, regardless of arrival order.

    Each micro-batch appends its memos and receipts sorted by book, then joins them to each other
    and to previously stored rows for the same books.
    """
    spark = items.sparkSession
    job_dir = f"{output}/receipt_alerts"
    if files.exists(spark, f"{job_dir}/ways"):
        raise ReuseError(
            f"{job_dir} holds its receipts as stream state; use a new folder."
        )
    seen_table = RunTable(spark, f"{job_dir}/seen")
    alerts_table = RunTable(spark, f"{job_dir}/alerts")

    def find_matches(memos_df: DataFrame, receipts_df: DataFrame) -> DataFrame:
        return conform_to_schema(
            match_receipts(memos_df, receipts_df.select(*receipts.columns)),
            _ALERT_COLUMNS,
        )

    def find_new_alerts(new_df: DataFrame) -> DataFrame:
        if (existing_alerts := alerts_table.read()) is None:
            return find_matches(new_df, new_df).distinct()
        prune = build_pruning_filter(new_df, "book_id")
        seen_df = prune(seen_table.read())
        previous_df = seen_df.filter(f"version < {seen_table.last_version()}")
        pairs = union_by_name(
            find_matches(new_df, seen_df), find_matches(previous_df, new_df)
        )
        return pairs.subtract(prune(existing_alerts).drop("version"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = seen_table.append_batch(
            batch_id, lambda: batch_df.sortWithinPartitions(*BOOK_KEY)
        )
        with scratch_scope():
            alerts_table.append_batch(
                batch_id,
                lambda: find_new_alerts(new_df).sortWithinPartitions(*BOOK_KEY),
            )
        for table in (seen_table, alerts_table):
            table.snapshot(
                table.last_version(), lambda df: cluster_by_range(df, BOOK_KEY)
            )

    def read_alerts() -> DataFrame:
        df = alerts_table.read()
        return (
            create_empty_frame(spark, _ALERT_COLUMNS)
            if df is None
            else df.drop("version")
        )

    stream_df = union_by_name(
        filter_open_customer_memos(items), receipts.filter("NOT is_void")
    )
    return StreamJob(
        stream_df.writeStream.foreachBatch(process_batch),
        f"{job_dir}/checkpoint",
        read_alerts,
    )


def match_receipts(items: DataFrame, receipts: DataFrame) -> DataFrame:
    """Join each open memo to every receipt it references.

    Few receipts are referenced at all, so most are filtered out during the scan. Only rows with a
    skewed join key are replicated, to spread that key's pairs across tasks.
    """
    memos = persist_for_reuse(filter_receipt_memos(items).select(*MATCH_KEY, "item_id"))
    candidate_receipts = persist_for_reuse(
        sieve(filter_valid_receipts(receipts), memos, MATCH_KEY).distinct()
    )
    return pair_join(memos, candidate_receipts, MATCH_KEY, "item_id", "receipt_id")


def validate_series(
    staged_lines: DataFrame, gl_lines: DataFrame, output: str
) -> StreamJob:
    """Maintain each staged series' validation status, handling late and duplicate lines."""
    job_dir = f"{output}/series_status"
    table = UpsertTable(
        staged_lines.sparkSession,
        f"{job_dir}/table",
        key={"book_id": "BIGINT", "sequence": "BIGINT"},
        values={
            "status": "STRING",
            "line_count": "BIGINT",
            "imbalance": "DECIMAL(38, 2)",
        },
    )
    bucket_exprs = (*BOOK_KEY, f"word DIV {_WORD_LOCALITY_RANGE}")
    posted_lookup = StaticLookupTable(
        f"{job_dir}/posted",
        bucket_exprs,
        [gl_lines],
        lambda: build_sequence_bitmaps(posted=gl_lines),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        posted_bitmaps = posted_lookup.near(
            batch_df.selectExpr(*BOOK_KEY, SEQUENCE_WORD)
        )
        table.upsert(batch_id, judge_series(batch_df, posted_bitmaps, sound="READY"))

    series_metrics = compute_series_metrics(deduplicate_staged_lines(staged_lines))
    writer = for_each_stateful_batch(series_metrics, process_batch).outputMode("update")
    return StreamJob(writer, f"{job_dir}/checkpoint", table.read)


def track_adjustments(gl_lines: DataFrame, output: str) -> StreamJob:
    """Track each counter's highest entry number, and its sequence until the entry is reversed.

    The state holds a series count per entry number. Numbers and counts only increase, so storing
    the maximum seen is correct in whatever order entries and reversals arrive.
    """
    job_dir = f"{output}/latest_adjustments"
    values = {
        "doc_number": "STRING",
        "series_count": "BIGINT",
        "active_sequence": "BIGINT",
    }
    key = {"book_id": "BIGINT", "end_year": "INT"}
    table = UpsertTable(gl_lines.sparkSession, f"{job_dir}/table", key, values)
    max_aggs = {
        name: f"max_by({name}, struct(doc_number, series_count))" for name in values
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, batch_df, **max_aggs)

    entries = (
        gl_lines.filter(numbers.HAS_EXACT_PREFIX)
        .filter(f"{numbers.YEAR_IN_NUMBER} RLIKE '[0-9]{{4}}'")
        .selectExpr(
            *BOOK_KEY,
            f"{numbers.YEAR_IN_NUMBER} AS end_year",
            f"{numbers.format_entry_number(numbers.YEAR_IN_NUMBER, numbers.SUFFIX)} AS doc_number",
            f"if({numbers.IS_PLAIN_NUMBER}, sequence, NULL) AS sequence",
        )
        .distinct()
        .groupBy(*COUNTER_KEY, "doc_number")
        .agg(*named_columns(series_count="count(sequence)", sequence="max(sequence)"))
        .selectExpr("*", "if(series_count = 1, sequence, NULL) AS active_sequence")
    )
    writer = for_each_stateful_batch(entries, process_batch).outputMode("update")
    return StreamJob(writer, f"{job_dir}/checkpoint", table.read)

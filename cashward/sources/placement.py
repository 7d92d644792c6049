"""Physical layout of a loaded ledger's large tables, chosen to prune reads and avoid shuffles.

Items are stored as a Spark table bucketed by their key, so a join with applications shuffles only
the applications and not the full item history. Ledger lines, applications and receipts are
partitioned by *book bucket*, so a job on a subset of books reads only the matching partitions.
Adjacent buckets share a partition, so the file count scales with rows rather than with books.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cashward.functions.documents import APPLIED_DATE
from cashward.ledger import BOOK_KEY, ITEM_KEY
from cashward.plans.scratch import materialize, scratch_scope
from cashward.plans.sizing import (
    LOOKUP_BUCKET_BYTES,
    is_small,
    rows_per_task,
    get_setting,
)
from cashward.sources.schemas import (
    export_name_expr,
    get_key_columns,
    may_have_duplicates,
    deduplicate,
)

# The effective date column or expression of each large table.
DATE_COLUMNS = {
    "items": "dist_date",
    "applications": APPLIED_DATE,
    "receipts": "dist_date",
    "gl_lines": "dist_date",
}

# Ranges of 64 consecutive books are assigned round-robin to 4,096 buckets. Changing either number
# breaks existing stored ledgers.
BOOK_BUCKET = "book_bucket"
_NUM_BOOK_BUCKETS = 4096
_BOOK_RANGE_EXPR = "shiftright(bigint(book_id), 6)"
_BOOK_BUCKET_EXPR = f"int(pmod({_BOOK_RANGE_EXPR}, {_NUM_BOOK_BUCKETS}))"

# The name of a table's partition column encodes the number of buckets per partition.
_PARTITION_WIDTHS = {BOOK_BUCKET: 1} | {
    f"{BOOK_BUCKET}s_{1 << bits}": 1 << bits
    for bits in range(1, _NUM_BOOK_BUCKETS.bit_length())
}

# Target partition size as a multiple of ``rows_per_task``; roughly 10 MB by default.
_TASKS_PER_PARTITION = 4

# Input sorted by book produces one file per task plus one per partition boundary. A shuffle is
# worthwhile once the file count exceeds that baseline by this factor.
_FILE_MARGIN = 2

# A task that reads several book ranges writes more files. Allow this many per ``rows_per_task``.
_FILES_PER_TASK = 4

# In-memory size of an item during a sort, excluding strings. On disk it is about a tenth of this.
_ITEM_BYTES = 160

# Spark's default limit on the number of buckets.
_MAX_ITEM_BUCKETS = 100_000


def cluster_by_book(
    table_name: str,
    df: DataFrame,
    observe: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Cluster and sort rows so that book and date filters can skip files and row groups.

    Large tables gain a column to partition by; see ``get_partition_column``. Range partitioning
    co-locates duplicate rows, so deduplication needs no extra shuffle. ``observe`` is applied to
    the deduplicated rows, after the last shuffle and before the sort.
    """
    if "book_id" not in df.columns:
        return observe(df)
    sort_cols = [
        *BOOK_KEY,
        *([F.expr(DATE_COLUMNS[table_name])] if table_name in DATE_COLUMNS else []),
        *get_key_columns(table_name),
    ]
    if is_small(df):
        clustered_df = df
    # Leave empty tables unpartitioned, or there would be no file to infer the schema from.
    elif (
        table_name in DATE_COLUMNS
        and (clustered_df := _assign_partitions(table_name, df, sort_cols)) is not None
    ):
        sort_cols = [get_partition_column(clustered_df), *sort_cols]
    else:
        clustered_df = df.repartitionByRange(*sort_cols)
    return observe(deduplicate(table_name, clustered_df)).sortWithinPartitions(
        *sort_cols
    )


def get_partition_column(df: DataFrame) -> str | None:
    """Return the table's partition column, or None if it is not partitioned."""
    return next((name for name in df.columns if name in _PARTITION_WIDTHS), None)


def get_book_buckets(books_df: DataFrame) -> DataFrame:
    """Return the distinct buckets of the ``book_id`` values, at most a few thousand rows."""
    return books_df.selectExpr(f"{_BOOK_BUCKET_EXPR} AS {BOOK_BUCKET}").distinct()


def prune_to_buckets(partitioned_df: DataFrame, buckets: DataFrame) -> DataFrame:
    """Keep the partitions that contain ``buckets``, using dynamic partition pruning.

    ``buckets`` is the output of ``get_book_buckets``.
    """
    partition_col = get_partition_column(partitioned_df)
    # Dynamic partition pruning only applies if this side of the join has a filter.
    partitions_df = buckets.filter(f"{BOOK_BUCKET} >= 0").selectExpr(
        _partition_expr(BOOK_BUCKET, partition_col)
    )
    return partitioned_df.join(F.broadcast(partitions_df), partition_col, "left_semi")


def needs_bucketing(table_name: str, df: DataFrame) -> bool:
    """Return whether the table should be bucketed if non-empty. Only large item tables are."""
    return table_name == "items" and not is_small(df)


def choose_item_bucket_count(
    items_df: DataFrame, previous_count: int | None = None
) -> int | None:
    """Return a bucket count that lets a task sort each bucket in memory, or None without items.

    ``previous_count`` is reused until it has to double, so most copies share the same bucketing.
    """
    spark = items_df.sparkSession
    string_cols = [name for name, dtype in items_df.dtypes if dtype == "string"]
    string_bytes_expr = f"octet_length(concat_ws('', {', '.join(string_cols)}))"
    [total_bytes] = items_df.selectExpr(
        f"sum({_ITEM_BYTES}L + {string_bytes_expr})"
    ).first()
    if total_bytes is None:
        return None
    num_buckets = previous_count or spark.sparkContext.defaultParallelism
    while (
        num_buckets < _MAX_ITEM_BUCKETS
        and num_buckets * get_setting(spark, LOOKUP_BUCKET_BYTES) < total_bytes
    ):
        num_buckets *= 2
    return min(num_buckets, _MAX_ITEM_BUCKETS)


def save_bucketed(
    spark: SparkSession, buckets: int, writer: DataFrameWriter, path: str
) -> None:
    """Write items to a new directory as bucketed Parquet files."""
    with _temp_table_name(spark) as table_name:
        writer.bucketBy(buckets, *ITEM_KEY).sortBy(*ITEM_KEY).saveAsTable(
            table_name, "parquet", path=path
        )


def read_bucketed(spark: SparkSession, buckets: int, path: str) -> DataFrame:
    """Read a table written by ``save_bucketed`` in this or any other session."""
    schema_ddl = spark.read.parquet(path).schema.toDDL()
    key_cols = ", ".join(ITEM_KEY)
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet"
            f" CLUSTERED BY ({key_cols}) SORTED BY ({key_cols}) INTO {buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


def _assign_partitions(
    table_name: str, df: DataFrame, sort_cols: list[Column | str]
) -> DataFrame | None:
    """Add the narrowest partition column that reaches the target size, or return None if empty.

    The width is based on the average bucket size. Input already clustered by book across several
    tasks is not shuffled, unless it may contain duplicates. Other input is range-partitioned;
    otherwise one task would write everything, or every task would write to every partition.
    """
    book_range_expr = (
        f"xxhash64({export_name_expr(table_name)}, {_BOOK_RANGE_EXPR}) AS run"
    )
    locations_df = df.selectExpr(
        "spark_partition_id() AS task",
        book_range_expr,
        f"{_BOOK_BUCKET_EXPR} AS bucket",
    )
    with scratch_scope():
        counts_df = materialize(locations_df.groupBy(*locations_df.columns).count())
        [avg_bucket_rows] = counts_df.selectExpr(
            "try_divide(sum(count), count(DISTINCT bucket))"
        ).first()
        if avg_bucket_rows is None:
            return None
        min_width = min(
            _TASKS_PER_PARTITION * rows_per_task(df.sparkSession) / avg_bucket_rows,
            _NUM_BOOK_BUCKETS,
        )
        partition_col = next(
            column for column, width in _PARTITION_WIDTHS.items() if width >= min_width
        )
        skip_shuffle = not may_have_duplicates(table_name) and _is_well_clustered(
            counts_df, partition_col
        )
    partitioned_df = df.selectExpr(
        "*", _partition_expr(_BOOK_BUCKET_EXPR, partition_col)
    )
    return (
        partitioned_df
        if skip_shuffle
        else partitioned_df.repartitionByRange(partition_col, *sort_cols)
    )


def _is_well_clustered(counts_df: DataFrame, partition_col: str) -> bool:
    """Return whether the current tasks would write few enough, or large enough, files.

    Spark assigns input files to tasks by size, so even with a sorted export a task can read
    non-contiguous book ranges.
    """
    num_tasks = "count(DISTINCT task)"
    num_files = f"count(DISTINCT task, {partition_col})"
    has_few_files = f"{num_files} <= {_FILE_MARGIN} * ({num_tasks} + count(DISTINCT {partition_col}))"
    has_intact_ranges = (
        f"count(*) <= {_FILE_MARGIN} * ({num_tasks} + count(DISTINCT run))"
    )
    has_large_files = f"{num_files} * {rows_per_task(counts_df.sparkSession)} <= {_FILES_PER_TASK} * sum(count)"
    is_clustered = f"{num_tasks} > 1 AND ({has_few_files} OR ({has_intact_ranges} AND {has_large_files}))"
    return (
        counts_df.selectExpr("*", _partition_expr("bucket", partition_col))
        .selectExpr(is_clustered)
        .first()[0]
    )


def _partition_expr(bucket_expr: str, partition_col: str) -> str:
    return (
        f"int({bucket_expr} DIV {_PARTITION_WIDTHS[partition_col]}) AS {partition_col}"
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark keeps bucketing metadata only in the catalog. Dropping an external table keeps its files.
    """
    table_name = f"spark_catalog.default.cashward_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

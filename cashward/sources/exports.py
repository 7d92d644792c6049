"""Open the accounting system's exported tables as a ledger, in batch or as streams."""

from __future__ import annotations

from collections.abc import Callable, Collection
from contextlib import suppress
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cashward.functions.documents import SIDES
from cashward.ledger import Ledger
from cashward.plans.frames import conform_to_schema, union_by_name
from cashward.sources import files
from cashward.sources.schemas import Layout, MissingTableError, get_layouts
from cashward.sources.text import read_text_strictly

# Caps the input size of one micro-batch. Later batches process any remaining backlog.
DEFAULT_BYTES_PER_BATCH = 64 * 1024**3

# By default, Spark ignores files more than a week older than the newest file.
_UNLIMITED_FILE_AGE = "36500d"


def open_export(
    spark: SparkSession,
    folder: str,
    file_format: str = "parquet",
    sides: Collection[str] = SIDES,
) -> Ledger:
    """Open a folder that contains one file or subfolder ``<table>.<format>`` per exported table.

    Parquet and ORC tables are validated against their declared schema on first use. CSV and
    JSON tables fail the job on the first malformed record. Use ``sides`` to read only the
    receivables or only the payables tables.
    """

    def read(layout: Layout) -> DataFrame:
        path = export_path(folder, layout, file_format)
        if file_format in ("csv", "json"):
            return read_text_strictly(spark, path, layout, file_format)
        _validate_file_schema(
            spark, path, files.get_modification_time(spark, path), layout, file_format
        )
        return spark.read.load(path, file_format, layout.schema)

    return Ledger(spark, lambda table: union_sides(table, read, sides))


def open_tables(spark: SparkSession, read_table: Callable[[str], DataFrame]) -> Ledger:
    """Open exported tables from any other source, such as a catalog or a JDBC reader.

    ``read_table`` receives the exported table name: ``lambda name: spark.table(f"erp.{name}")``.
    """

    def read(layout: Layout) -> DataFrame:
        try:
            export_df = read_table(layout.name)
        except AnalysisException as error:
            if error.getCondition() in ("TABLE_OR_VIEW_NOT_FOUND", "PATH_NOT_FOUND"):
                raise MissingTableError(f"Table {layout.name} is missing.") from error
            raise
        layout.check(export_df.schema)
        return conform_to_schema(export_df, layout.sql_types)

    return Ledger(spark, lambda table: union_sides(table, read))


def stream_export(
    spark: SparkSession,
    folder: str,
    table: str,
    sides: Collection[str] = SIDES,
    bytes_per_batch: int = DEFAULT_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a ledger table as a stream, ingesting Parquet files as they land in its export."""

    def read(layout: Layout) -> DataFrame:
        path = export_path(folder, layout, "parquet")
        # An empty folder has no schema to validate yet.
        with suppress(AnalysisException):
            _validate_file_schema(
                spark, path, files.get_modification_time(spark, path), layout, "parquet"
            )
        if files.is_file(spark, path):
            # The file stream source requires a folder or a glob, so match a single file by glob.
            path = f"{folder}/{{{layout.name}}}.parquet"
        options = {
            "maxBytesPerTrigger": bytes_per_batch,
            "maxFileAge": _UNLIMITED_FILE_AGE,
        }
        return spark.readStream.load(path, "parquet", layout.schema, **options)

    return union_sides(table, read, sides)


def export_path(folder: str, layout: Layout, file_format: str) -> str:
    """Return the path of an exported table within ``folder``."""
    return f"{folder}/{layout.name}.{file_format}"


def union_sides(
    table: str, read: Callable[[Layout], DataFrame], sides: Collection[str] = SIDES
) -> DataFrame:
    """Read a ledger table's source exports and union the receivables and payables sides."""
    export_dfs = [
        layout.to_ledger(read(layout))
        for layout in get_layouts(table)
        if layout.side is None or layout.side in sides
    ]
    unioned_df = union_by_name(*export_dfs)
    if table == "applications" and "AR" not in sides:
        return unioned_df.selectExpr("*", "CAST(NULL AS DATE) AS dist_date")
    return unioned_df


@lru_cache(maxsize=256)
def _validate_file_schema(
    spark: SparkSession,
    path: str,
    modified_at: int | None,
    layout: Layout,
    file_format: str,
) -> None:
    """Validate a table's file schema against its layout, cached per modification time.

    Reading with an explicit schema is not enough: a column missing from the files would be read
    as null, and every amount derived from it would be zero.
    """
    if modified_at is None:
        raise MissingTableError(f"Table {layout.name} is missing: there is no {path}.")
    layout.check(spark.read.load(path, file_format).schema)

"""Intermediate tables materialized to shared storage, where they survive executor loss."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from cashward.plans.sizing import is_small
from cashward.sources.files import resolve_hadoop_path

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing has used before."""
    return f"{_get_scratch_dir(spark).rstrip('/')}/cashward-{label}-{uuid.uuid4().hex}"


def resolve_output_path(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path for a trial run."""
    return output_dir or new_scratch_path(spark, "trial")


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet directory and return a DataFrame that reads it back.

    The directory is deleted when the enclosing ``scratch_scope`` exits, or on application exit if
    there is no scope.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    df.write.parquet(path, compression=compression)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if scope := _current_scope.get():
        scope.callback(file_system.delete, hadoop_path, True)
    else:
        file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory on shared storage and delete it when the context exits."""
    path = new_scratch_path(spark, "scratch")
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def persist_for_reuse(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless it is cheap to recompute."""
    return df if is_small(df) else materialize(df)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this context's intermediate tables on exit; write results elsewhere before then."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def _get_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    # In local mode all tasks share one process, so the application's local directory is enough.
    return SparkFiles.getRootDirectory()

"""File utilities built on the Hadoop FileSystem API, for any storage that Spark can read."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a regular file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return the modification time of ``path`` in epoch milliseconds, or None if it is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def get_file_statuses(
    spark: SparkSession, uris: Iterable[str]
) -> Iterator[tuple[str, int, int]]:
    """Yield each file's name, size and modification time, using one listing per folder."""
    names_by_folder = defaultdict(set)
    for uri in uris:
        folder, _, name = unquote(uri).rpartition("/")
        names_by_folder[folder].add(name)
    for folder, names in names_by_folder.items():
        # List a single file directly, since its folder usually holds other tables' files too.
        path = folder if len(names) > 1 else f"{folder}/{min(names)}"
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        for status in file_system.listStatus(hadoop_path):
            if (name := status.getPath().getName()) in names:
                yield name, status.getLen(), status.getModificationTime()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def list_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the entry names in ``folder``, or an empty set if it does not exist."""
    return {path.rpartition("/")[2] for path in matching(spark, f"{folder}/*")}


def find_last_folder_number(
    folder_exists: Callable[[int], object], last_known: int = 0
) -> int:
    """Find the last of the folders numbered 1, 2, 3, ... by exponential search, without listing."""
    step = 1
    while folder_exists(last_known + step):
        last_known, step = last_known + step, 2 * step
    while step := step // 2:
        last_known += step if folder_exists(last_known + step) else 0
    return last_known


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def get_or_create_folder_id(spark: SparkSession, folder: str) -> str:
    """Return the unique id stored as a marker file in ``folder``, generating one if missing."""
    if not list_names(spark, folder):
        touch(spark, f"{folder}/{uuid.uuid4().hex}")
    return min(list_names(spark, folder))

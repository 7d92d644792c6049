"""Marker files that bind a folder or run id to its first input, to distinguish reuse from retry."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import SparkSession

from cashward.sources import files


class ReuseError(ValueError):
    """A folder or run id was already used for different input and would return stale results."""


class ChangedInputError(ReuseError):
    """A retry's input differs from the first attempt's. ``tables`` lists the changed tables."""

    def __init__(self, subject: str, tables: list[str], remedy: str):
        self.tables = sorted(tables)
        table_names = ", ".join(self.tables)
        super().__init__(
            f"{subject} was started on another export of {table_names}; {remedy}."
        )


def claim_folder(
    spark: SparkSession,
    folder: str,
    claim_key: object,
    error_message: str,
    record: bool = True,
) -> None:
    """Raise if ``folder`` is claimed under another key; otherwise write a marker if ``record``."""
    if _has_conflicting_claim(spark, folder, claim_key):
        raise ReuseError(error_message)
    if record:
        files.touch(spark, f"{folder}/{make_marker_name(claim_key)}")


def claim_folder_for_tables(
    spark: SparkSession,
    folder: str,
    fingerprints: Mapping[str, str],
    subject: str | None = None,
    remedy: str = "use a new folder",
    record: bool = True,
) -> None:
    """Bind ``folder`` to the given table fingerprints, or raise listing every changed table."""
    changed_tables = [
        name
        for name, fingerprint in fingerprints.items()
        if _has_conflicting_claim(spark, f"{folder}/sources/{name}", fingerprint)
    ]
    if changed_tables:
        raise ChangedInputError(subject or folder, changed_tables, remedy)
    if record:
        for name, fingerprint in fingerprints.items():
            files.touch(
                spark, f"{folder}/sources/{name}/{make_marker_name(fingerprint)}"
            )


def make_marker_name(value: object) -> str:
    """Hash a value into a short marker file name. The value must have a stable ``repr``."""
    return hashlib.sha256(repr(value).encode()).hexdigest()[:16]


def _has_conflicting_claim(spark: SparkSession, folder: str, claim_key: object) -> bool:
    return bool(files.list_names(spark, folder) - {make_marker_name(claim_key)})

"""Spill notes that are too long for a single value to external storage, and warn the caller."""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cashward.operators.components import COMPONENT_KEY
from cashward.operators.notes import (
    HEADING,
    paginate_notes,
    oversized_notes,
    whole_notes,
)
from cashward.plans.frames import union_by_name
from cashward.plans.scratch import materialize, resolve_output_path
from cashward.plans.skew import lookup_join

_SPILL_PATH_KEY = "set_aside_in"


class OversizedNoteWarning(UserWarning):
    """Some notes in a result contain a reference to their pages instead of the full text."""


@dataclass(frozen=True)
class SpilledNotes:
    """The oversized ``notes``, their ``pages``, and the path to their text files (``texts``)."""

    notes: DataFrame
    pages: DataFrame
    texts: str


def assemble_notes(lines: DataFrame, output: str | None = None) -> DataFrame:
    """Concatenate each component's lines into its ``details`` column.

    Oversized notes are written in full under ``output``, which must be a new folder, or by default
    under ``spark.checkpoint.dir``. This emits a warning; use ``set_aside_notes`` to read them back.
    """
    spark = lines.sparkSession
    pages = materialize(paginate_notes(lines))
    if oversized_notes(pages).isEmpty():
        return whole_notes(pages)
    folder = resolve_output_path(spark, output)
    oversized_notes(pages).write.parquet(f"{folder}/notes")
    oversized = spark.read.parquet(f"{folder}/notes")
    oversized_pages = lookup_join(
        pages, oversized.select(*COMPONENT_KEY), COMPONENT_KEY, "page"
    )
    oversized_pages.write.parquet(f"{folder}/pages")
    write_note_texts(
        spark.read.parquet(f"{folder}/pages"), COMPONENT_KEY, f"{folder}/texts"
    )
    message = f"{oversized.count()} notes are too long for one value, and are whole in {folder}."
    warnings.warn(message, OversizedNoteWarning, stacklevel=2)
    return whole_notes(pages, oversized).withMetadata(
        "details", {_SPILL_PATH_KEY: folder}
    )


def set_aside_notes(notes: DataFrame) -> SpilledNotes | None:
    """Read the notes spilled by ``assemble_notes``, or return None if none were spilled."""
    folder = notes.schema["details"].metadata.get(_SPILL_PATH_KEY)
    if folder is None:
        return None
    read_parquet = notes.sparkSession.read.parquet
    return SpilledNotes(
        read_parquet(f"{folder}/notes"),
        read_parquet(f"{folder}/pages"),
        f"{folder}/texts",
    )


def write_note_texts(pages: DataFrame, note_key: list[str], path: str) -> None:
    """Write notes of any length as plain text, partitioned by the ``note_key`` columns.

    A long note is split across tasks. Concatenating its files in name order gives its exact text.
    """
    non_null_pages = pages.filter("text IS NOT NULL")
    headings = non_null_pages.selectExpr(*note_key, f"'{HEADING}' AS text").distinct()
    sorted_pages = (
        union_by_name(
            headings,
            non_null_pages.filter("text != ''").select(*note_key, "text", "page"),
        )
        .repartitionByRange(*note_key, "page")
        .sortWithinPartitions(*note_key, "page")
    )
    # Strip the trailing newline, since the text writer appends one to each row.
    sorted_pages.selectExpr(
        *note_key, "left(text, length(text) - 1)"
    ).write.partitionBy(*note_key).text(path)

"""Append-only Parquet tables with one directory per run, which makes retries idempotent.

Each attempt writes to its own directory, ``<version>/<attempt>-<run>``, which is committed only
once Spark writes its ``_SUCCESS`` marker. Nothing is overwritten, renamed or deleted, so the layout
is safe on object stores. A table supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from cashward.sources import files

_RUN_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")

# Writer options that force the ``_SUCCESS`` marker even if the cluster has disabled it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Writer options for arbitrarily long ``notes``. By default Parquet buffers 100 rows before checking
# their size, but neither a page nor a reader batch can exceed 2 GB. Dictionary encoding and
# statistics would also copy each value, and Snappy would compress it as a single buffer.
LONG_NOTE_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.block.size": str(2 << 20),
    "parquet.enable.dictionary#notes": "false",
    "parquet.column.statistics.enabled#notes": "false",
    "compression": "zstd",
}

SaveFunction = Callable[[DataFrameWriter, str], None]

# Separates a run name from a step name, so it is not allowed in a run ID.
STEP_SEPARATOR = "~"

# Used in place of a run name to mark a full snapshot of the table.
_SNAPSHOT_SUFFIX = f"{STEP_SEPARATOR}snapshot"

# Snapshot interval in versions. Caps the number of directories read for a streaming table.
SNAPSHOT_EVERY = 32


class Part(NamedTuple):
    """The data appended by one run. Later parts have higher versions."""

    version: int
    run_id: str
    path: str

    @property
    def run(self) -> str:
        """The run name without the step suffix."""
        return self.run_id.partition(STEP_SEPARATOR)[0]

    @property
    def step(self) -> str:
        """The step that wrote this part, or an empty string for a single-step run."""
        return self.run_id.partition(STEP_SEPARATOR)[2]


def validate_run_id(run_id: str) -> None:
    """Raise ValueError if the run ID cannot be used in a directory name."""
    if not _RUN_ID_PATTERN.fullmatch(run_id):
        raise ValueError(
            f"A run id is letters and digits, with '.', '_' or '-'; not {run_id!r}."
        )


def get_latest_records(rows: DataFrame, key: list[str]) -> DataFrame:
    """Return the row with the highest version for each key."""
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY version DESC)"
    )
    return (
        rows.selectExpr("*", f"{row_number_expr} AS _age")
        .filter("_age = 1")
        .drop("_age")
    )


class RunTable:
    """An append-only table in which each row records the ``version`` of its part.

    Parts from runs for which ``is_void`` returns True are ignored. ``options`` are passed to the
    Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        is_void: Callable[[str], bool] = lambda run: False,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._is_void = is_void
        self._options = {**SUCCESS_MARKER_OPTIONS, **(options or {})}
        self._schema: StructType | None = None
        self._listed: dict[int, list[Part]] = {}
        self._last_version = 0

    def last_version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        self._last_version = files.find_last_folder_number(self._at, self._last_version)
        return self._last_version

    def parts(self, since: int = 1) -> Iterator[Part]:
        """Lazily yield the committed run parts from version ``since`` onward, newest first."""
        for version in range(self.last_version(), max(since, 1) - 1, -1):
            yield from self._runs_at(version)

    def read(self, parts: Sequence[Part] | None = None) -> DataFrame | None:
        """Read the given parts, by default all committed ones. Return None if there are none."""
        parts = self._since_snapshot(self.last_version()) if parts is None else parts
        if not parts:
            return None
        df = self.spark.read.load(
            [part.path for part in parts], "parquet", self._schema
        )
        self._schema = self._schema or df.schema
        return df

    def append_once(
        self,
        run_id: str,
        build_df: Callable[[], DataFrame],
        since: int = 1,
        save: SaveFunction = DataFrameWriter.parquet,
    ) -> DataFrame:
        """Append ``build_df()`` unless the run already has a part, and return the stored rows."""
        validate_run_id(run_id.replace(STEP_SEPARATOR, "."))
        part = next((part for part in self.parts(since) if part.run_id == run_id), None)
        if part is None:
            version = self._last_version + 1
            df = build_df().selectExpr("*", f"{version}L AS version")
            part = self._write(df, version, run_id, save)
        return self.read([part]).drop("version")

    def append_batch(
        self, batch_id: int, build_df: Callable[[], DataFrame]
    ) -> DataFrame:
        """Append a micro-batch idempotently. A stream can only replay its last stored batch."""
        return self.append_once(
            f"batch.{batch_id}", build_df, since=self.last_version()
        )

    def snapshot(
        self, version: int, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Periodically compact a streaming table, up to ``version``, into one snapshot directory."""
        if (
            version % SNAPSHOT_EVERY == 0
            and len(parts := self._since_snapshot(version)) > 1
        ):
            df = self.read(parts)
            self._write(transform(df) if transform else df, version, _SNAPSHOT_SUFFIX)

    def _since_snapshot(self, last: int) -> list[Part]:
        parts = []
        for version in range(last, 0, -1):
            if snapshots := [
                part for part in self._at(version) if part.run_id == _SNAPSHOT_SUFFIX
            ]:
                return parts + snapshots
            parts += self._runs_at(version)
        return parts

    def _runs_at(self, version: int) -> list[Part]:
        return [
            part
            for part in self._at(version)
            if part.run and not self._is_void(part.run)
        ]

    def _at(self, version: int) -> list[Part]:
        """List a version's committed parts, keeping one per run if several attempts committed."""
        if not self._listed.get(version):
            parts_by_run: dict[str, Part] = {}
            for marker_path in files.matching(
                self.spark, f"{self.path}/{version:010d}/*/_SUCCESS"
            ):
                part_dir = marker_path.rpartition("/")[0]
                run_id = part_dir.rpartition("/")[2].partition("-")[2]
                parts_by_run.setdefault(run_id, Part(version, run_id, part_dir))
            self._listed[version] = list(parts_by_run.values())
        return self._listed[version]

    def _write(
        self,
        rows: DataFrame,
        version: int,
        name: str,
        save: SaveFunction = DataFrameWriter.parquet,
    ) -> Part:
        part = Part(
            version, name, f"{self.path}/{version:010d}/{uuid.uuid4().hex[:12]}-{name}"
        )
        save(rows.write.options(**self._options), part.path)
        self._listed.setdefault(version, []).append(part)
        self._schema = rows.schema
        return part

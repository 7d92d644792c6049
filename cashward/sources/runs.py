"""Run state and write locking for a store, using numbered lock generations of empty marker files."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

from cashward.sources import files
from cashward.sources.claims import ReuseError, claim_folder, claim_folder_for_tables

FINISHED, ABANDONED = "finished", "abandoned"


class UnfinishedRunError(RuntimeError):
    """Another run is in progress or was interrupted, and must be completed or abandoned first."""


class RunLog:
    """Tracks the state of a store's runs and which run holds the write lock.

    Only the latest lock generation can be unfinished, so starting a run never lists older ones.
    """

    def __init__(self, spark: SparkSession, store: str):
        self._spark = spark
        self._path = f"{store}/runs"
        self._turn = 0
        self._endings: dict[str, str] = {}

    def ending(self, run_name: str) -> str | None:
        """Return the run's terminal state, FINISHED or ABANDONED, or None if it has none."""
        for state in (ABANDONED, FINISHED):
            if run_name not in self._endings and files.exists(
                self._spark, self._marker(state, run_name)
            ):
                self._endings[run_name] = state
        return self._endings.get(run_name)

    def finished(self, job: str) -> set[str]:
        """Return the names of all finished runs of a job."""
        markers = files.matching(self._spark, self._marker(FINISHED, f"{job}.*"))
        return {marker.rpartition("/")[2] for marker in markers}

    def unfinished(self) -> set[str]:
        """Return the unfinished runs that hold the lock: at most one, except during a race."""
        self._turn = files.find_last_folder_number(self._attempts, self._turn)
        return self._holders(self._turn)

    def start(
        self,
        run_name: str,
        request: object,
        fingerprints: Mapping[str, str] | None = None,
    ) -> None:
        """Start a run, or resume one with the same ``request`` and input table ``fingerprints``."""
        if self.ending(run_name) == ABANDONED:
            raise ReuseError(f"Run {run_name} was abandoned; use a new run id.")
        is_finished = self.ending(run_name) == FINISHED
        lock_holders = set() if is_finished else self.unfinished()
        _require_no_unfinished_runs(lock_holders - {run_name})
        error_message = (
            f"Run {run_name} was started with other options; use a new run id."
        )
        claim_folder(
            self._spark, self._marker("requests", run_name), request, error_message
        )
        inputs_path = self._marker("inputs", run_name)
        claim_folder_for_tables(
            self._spark,
            inputs_path,
            fingerprints or {},
            f"Run {run_name}",
            "use a new run id",
        )
        if not is_finished and not lock_holders:
            self._take_turn(run_name)

    def finish(self, run_name: str) -> None:
        """Mark the run as finished, releasing the lock for the next run."""
        if self.ending(run_name) == ABANDONED:
            raise ReuseError(
                f"Run {run_name} was abandoned while it ran; nothing of it counts."
            )
        files.touch(self._spark, self._marker(FINISHED, run_name))

    def abandon(self, run_name: str) -> None:
        """Invalidate everything an unfinished run has written, in one atomic, idempotent step."""
        if self.ending(run_name) == FINISHED:
            raise ValueError(
                f"Run {run_name} has finished; reverse its entries instead."
            )
        if self.ending(run_name) is None and run_name not in self.unfinished():
            raise ValueError(f"There is no unfinished run {run_name}.")
        files.touch(self._spark, self._marker(ABANDONED, run_name))

    def _take_turn(self, run_name: str) -> None:
        generation = self._turn + 1
        attempt_id = f"{run_name}@{uuid.uuid4().hex[:12]}"
        files.touch(self._spark, self._marker(f"turns/{generation}", attempt_id))
        # Check again after writing the marker to detect a run that started concurrently.
        conflicting_runs = self._holders(generation) - {run_name}
        if conflicting_runs:
            files.touch(self._spark, self._marker("withdrawn", attempt_id))
        _require_no_unfinished_runs(conflicting_runs)

    def _holders(self, generation: int) -> set[str]:
        candidate_runs = (
            attempt_id.partition("@")[0]
            for attempt_id in self._attempts(generation)
            if not files.exists(self._spark, self._marker("withdrawn", attempt_id))
        )
        return {
            run_name for run_name in candidate_runs if self.ending(run_name) is None
        }

    def _attempts(self, generation: int) -> set[str]:
        return files.list_names(self._spark, f"{self._path}/turns/{generation}")

    def _marker(self, marker_type: str, name: str) -> str:
        return f"{self._path}/{marker_type}/{name}"


def _require_no_unfinished_runs(other_runs: set[str]) -> None:
    if other_runs:
        raise UnfinishedRunError(
            f"Wait for {min(other_runs)}; if it stopped, submit or abandon it."
        )

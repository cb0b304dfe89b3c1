"""The append-only log of stage attempts."""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from cupel.errors import summarize_error
from cupel.storage.location import Location, JsonRecordFile

STAGES = ("bronze", "silver", "gold")
SUCCESS = "SUCCESS"
FAILED = "FAILED"
MAX_RETRIES = 2

_SCHEMA = (
    "run_id string, attempt_no int, stage string, status string, started_at timestamp, "
    "finished_at timestamp, duration_seconds double, datasets array<string>, error string"
)


def new_run_id() -> str:
    """Generate a unique run ID."""
    return str(uuid.uuid4())


@dataclass(frozen=True)
class Attempt:
    """A single attempt at a stage. ``attempt_no`` starts at 1 and increments across all stages of the run."""

    run_id: str
    attempt_no: int
    stage: str
    status: str
    started_at: str
    finished_at: str
    duration_seconds: float
    datasets: list[str]
    error: str | None


class RunLog:
    """Stores one JSON record per attempt, so failures can be logged even when Spark jobs cannot run."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder

    def attempts(self, run_id: str) -> list[Attempt]:
        """Return the attempts of one run, oldest first."""
        return [
            Attempt(**JsonRecordFile(file).read())
            for file in self._folder_of(run_id).matches("*.json")
        ]

    @contextmanager
    def attempt(
        self, run_id: str, stage: str, datasets: Sequence[str] = ()
    ) -> Iterator[None]:
        """Time the enclosed block and log its outcome. Exceptions are logged and re-raised."""
        started_at = datetime.now(UTC)
        timer_start = time.monotonic()
        error = None
        try:
            yield
        except BaseException as exc:
            error = f"{type(exc).__name__}: {summarize_error(exc)}"
            raise
        finally:
            folder = self._folder_of(run_id)
            attempt = Attempt(
                run_id=run_id,
                attempt_no=len(folder.matches("*.json")) + 1,
                stage=stage,
                status=FAILED if error else SUCCESS,
                started_at=started_at.isoformat(),
                finished_at=datetime.now(UTC).isoformat(),
                duration_seconds=time.monotonic() - timer_start,
                datasets=list(datasets),
                error=error,
            )
            JsonRecordFile(folder / f"{attempt.attempt_no:010d}.json").write(
                asdict(attempt)
            )

    def read(self) -> DataFrame:
        """Read the attempts of all runs."""
        paths = [self._folder.path] if self._folder.exists() else []
        return (
            self._folder.spark.read.schema(_SCHEMA)
            .option("recursiveFileLookup", True)
            .json(paths)
        )

    def _folder_of(self, run_id: str) -> Location:
        # Run IDs are free text, so hash them to get a safe folder name.
        return self._folder / hashlib.sha256(run_id.encode()).hexdigest()[:32]

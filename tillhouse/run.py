"""The ID and timestamp of a pipeline run. Operators never read the wall clock, so every run is reproducible."""

from dataclasses import dataclass
from datetime import date, datetime, timezone

JOB_NAME = "warehouse_load"


@dataclass(frozen=True)
class Run:
    """Metadata for one pipeline run. A retry must use the same ``id`` and ``time`` as the attempt it resumes."""

    id: int
    time: datetime
    job_name: str = JOB_NAME

    def __post_init__(self) -> None:
        if self.time.tzinfo is None:
            raise ValueError("A run time needs a time zone")

    @classmethod
    def at(cls, time: datetime, job_name: str = JOB_NAME) -> "Run":
        """Create a run whose ID is ``time`` in milliseconds since the epoch."""
        return cls(round(time.timestamp() * 1000), time, job_name)

    @classmethod
    def now(cls) -> "Run":
        """Create a run at the current UTC time."""
        return cls.at(datetime.now(timezone.utc))

    @property
    def label(self) -> str:
        """The name of this run's batch in the logs."""
        return f"run-{self.id}"

    @property
    def date(self) -> date:
        return self.time.astimezone(timezone.utc).date()


# Default run for the built-in queries, which report on the warehouse as of the end of 2025.
YEAR_END_RUN = Run.at(datetime(2026, 1, 1, tzinfo=timezone.utc))

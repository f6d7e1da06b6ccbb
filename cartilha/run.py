"""Metadata that identifies a job run."""

from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta, timezone


@dataclass(frozen=True)
class Run:
    """A job name and the run timestamp shared by all rows the run writes.

    Naive datetimes are treated as UTC.
    """

    job_name: str
    time: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def __post_init__(self) -> None:
        aware_time = (
            self.time if self.time.tzinfo else self.time.replace(tzinfo=timezone.utc)
        )
        object.__setattr__(self, "time", aware_time.astimezone(timezone.utc))

    @property
    def stamp(self) -> str:
        """The run timestamp as stored in rows, such as 20270104_093000."""
        return self.time.strftime("%Y%m%d_%H%M%S")

    @property
    def date(self) -> str:
        """The run date as stored in rows, such as 2027-01-04."""
        return self.time.strftime("%Y-%m-%d")

    @property
    def day(self) -> str:
        """The run date as a quarantine partition value, such as 20270104."""
        return self.time.strftime("%Y%m%d")

    def later(self, delay: timedelta = timedelta(minutes=1)) -> "Run":
        """Return a new run of the same job with its timestamp advanced by `delay`."""
        return replace(self, time=self.time + delay)

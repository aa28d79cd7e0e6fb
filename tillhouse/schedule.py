"""Warehouse run schedule and reporting calendar.

No model reads the system clock. All time-dependent logic takes its timestamp from a :class:`Run`,
so reruns and replays are deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime


@dataclass(frozen=True)
class Run:
    """Parameters for a single warehouse run.

    ``at`` is the load timestamp and the reference date for ages and overdue deliveries. The run
    reads files that landed before ``landed_before``, or all files if that is ``None``.

    ``only_new`` loads bronze incrementally from the last run, instead of merging and timestamping
    the entire landing log again. ``full_refresh`` rebuilds the product history from all files.
    """

    at: datetime
    landed_before: datetime | None = None
    only_new: bool = False
    full_refresh: bool = False

    @classmethod
    def replay(cls, at: datetime) -> Run:
        """Create a point-in-time run that reads only files that landed before ``at``."""
        return cls(at, landed_before=at)

    @property
    def id(self) -> str:
        return f"run-{self.at:%Y%m%dT%H%M%S}"

    @property
    def day(self) -> date:
        return self.at.date()


@dataclass(frozen=True)
class Calendar:
    """An inclusive reporting date range and its public holidays."""

    first_day: date
    last_day: date
    holidays: tuple[date, ...] = ()


# Default runs, used by jobs unless overridden.
FIRST_RUN = Run.replay(datetime(2024, 6, 1))
PREVIOUS_RUN = Run.replay(datetime(2024, 8, 1))
LATEST_RUN = Run(datetime(2024, 10, 1))
SCHEDULED_RUNS = (FIRST_RUN, PREVIOUS_RUN, LATEST_RUN)

REPORTING_CALENDAR = Calendar(
    first_day=date(2024, 4, 1),
    last_day=date(2024, 9, 27),
    # US federal holidays in the reporting period.
    holidays=(date(2024, 5, 27), date(2024, 6, 19), date(2024, 7, 4), date(2024, 9, 2)),
)

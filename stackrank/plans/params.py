"""Parameter objects shared by the jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class FactWindow:
    """Processing date P with look-back S and end offset E.

    Sessions are kept when they start in [P - S, P - E]; raw partitions are
    scanned one day further, to P - E + 1, so sessions crossing midnight stay whole.
    """

    processing_date: dt.date
    back_start: int
    back_end: int = 1

    @property
    def first(self) -> dt.date:
        return self.processing_date - dt.timedelta(days=self.back_start)

    @property
    def last(self) -> dt.date:
        return self.processing_date - dt.timedelta(days=self.back_end)

    @property
    def scan_last(self) -> dt.date:
        return self.last + dt.timedelta(days=1)

    @property
    def key(self) -> str:
        return f"{self.processing_date.isoformat()}_{self.back_start}_{self.back_end}"

    @classmethod
    def between(cls, first: dt.date, last: dt.date) -> "FactWindow":
        """The window whose sessions start from ``first`` to ``last`` inclusive."""
        return cls(last + dt.timedelta(days=1), (last - first).days + 1, 1)


@dataclass(frozen=True)
class Thresholds:
    """Session thresholds: a cohort's kept bidders together, and one bidder alone."""

    min_all: int = 100_000
    min_one: int = 1_000

    @property
    def key(self) -> str:
        return f"{self.min_all}_{self.min_one}"


# Thresholds used to learn configs, and the lower pair used to build evaluation profiles.
CONFIG_THRESHOLDS = Thresholds(100_000, 1_000)
EVAL_THRESHOLDS = Thresholds(10_000, 200)
DEFAULT_BIDDER_COUNT = 10
DEFAULT_SMOOTHING = (1, 7)
DEFAULT_LAGS = (0, 1, 2, 7)

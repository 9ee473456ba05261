"""Report parameters.

Every date, code list and threshold the reports depend on lives here, in frozen
dataclasses, so one report definition can be run for any period or scope.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass, field
from datetime import date, timedelta

# Month names as the reports write them.
MONTHS = (
    "ЯНВАРЬ", "ФЕВРАЛЬ", "МАРТ", "АПРЕЛЬ", "МАЙ", "ИЮНЬ",
    "ИЮЛЬ", "АВГУСТ", "СЕНТЯБРЬ", "ОКТЯБРЬ", "НОЯБРЬ", "ДЕКАБРЬ",
)


def month_end(day: date) -> date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


@dataclass(frozen=True)
class Scope:
    """Which snapshot rows the delinquency reports cover."""

    deal_types: tuple[int, ...] = (355, 356)
    excluded_branches: tuple[int, ...] = (1,)
    # Commercial-type text that marks a collateral sale; matched exactly
    # (case and spaces) inside the "<id>-<description>" label.
    excluded_text: str = "Реализация залога"


@dataclass(frozen=True)
class Period:
    """A named, inclusive date range used to tag panel rows."""

    name: str
    start: date
    end: date


# Delinquency thresholds in days past due; each opens a 30-day bucket.
DEFAULT_THRESHOLDS: tuple[int, ...] = (1, 31, 61, 91, 121, 151, 181)


@dataclass(frozen=True)
class MigrationConfig:
    """Parameters of the loan-level bucket migration report."""

    start: date = date(2026, 4, 1)
    end: date = date(2026, 5, 26)
    seed_date: date = date(2026, 3, 31)
    # First day on which balances come from the snapshot formula instead of
    # the older system.
    cutover: date = date(2026, 4, 15)
    thresholds: tuple[int, ...] = DEFAULT_THRESHOLDS
    step: int = 30
    periods: tuple[Period, ...] = (
        Period("april", date(2026, 4, 1), date(2026, 4, 30)),
        Period("may", date(2026, 5, 1), date(2026, 5, 26)),
    )
    scope: Scope = field(default_factory=Scope)

    @classmethod
    def for_month(cls, month: date, end: date | None = None) -> MigrationConfig:
        """Migration from the month before ``month`` into it, up to ``end`` (by default the month's last day).

        The periods, and so the report's columns, bear the English names of the two months.
        """
        second = month.replace(day=1)
        first_end = second - timedelta(days=1)
        first = first_end.replace(day=1)
        spans = ((first, first_end), (second, end or month_end(second)))
        return cls(
            start=first,
            end=spans[1][1],
            seed_date=first - timedelta(days=1),
            periods=tuple(Period(calendar.month_name[a.month].lower(), a, b) for a, b in spans),
        )

    def __post_init__(self) -> None:
        if not self.seed_date < self.start <= self.end:
            raise ValueError("expected seed_date < start <= end")
        if list(self.thresholds) != sorted(set(self.thresholds)):
            raise ValueError("thresholds must be strictly increasing")
        if len(self.periods) < 1:
            raise ValueError("at least one period is needed")


@dataclass(frozen=True)
class InflowConfig:
    """Parameters of the current-to-overdue inflow report."""

    base_date: date = date(2026, 4, 30)
    start: date = date(2026, 5, 1)
    end: date = date(2026, 5, 31)
    min_dpd: int = 1
    # Sites whose days past due come from the facts mart rather than the
    # snapshot (their snapshots are not daily).
    fact_sites: tuple[int, ...] = (1158,)
    # Exchange-rate date for all valuations; defaults to the base date.
    fx_date: date | None = None
    scope: Scope = field(default_factory=Scope)
    # Captions written on the total row.
    total_caption: str = "★ ИТОГО INFLOW RATE"
    # By default the window and the deal types.
    total_subcaption: str | None = None

    @classmethod
    def for_month(cls, month: date, end: date | None = None) -> InflowConfig:
        """Inflow during ``month``, up to ``end`` (by default its last day), from loans current the day before it."""
        start = month.replace(day=1)
        return cls(base_date=start - timedelta(days=1), start=start, end=end or month_end(start))

    @property
    def period_caption(self) -> str:
        if self.total_subcaption is not None:
            return self.total_subcaption
        if month_end(self.start) == month_end(self.end):
            period = f"{MONTHS[self.start.month - 1]} {self.start.year}"
        else:
            period = f"{self.start:%d.%m.%Y}–{self.end:%d.%m.%Y}"
        return f"{period} ({'+'.join(map(str, self.scope.deal_types))})"

    @property
    def rate_date(self) -> date:
        return self.fx_date or self.base_date

    def __post_init__(self) -> None:
        if not self.base_date < self.start <= self.end:
            raise ValueError("expected base_date < start <= end")

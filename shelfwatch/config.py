"""Run configuration shared by all pipeline stages."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

BUSINESS_ZONE = "Europe/Bucharest"
STOCK_ZONE = "Europe/Amsterdam"


def subtract_months(day: date, months: int) -> date:
    """Subtract calendar months from a date, clamping to the last day of the target month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 - months, 12)
    days_in_month = calendar.monthrange(year, month_index + 1)[1]
    return date(year, month_index + 1, min(day.day, days_in_month))


def business_today() -> date:
    """Return the current date in the head office time zone, used as the run date of scheduled runs."""
    return datetime.now(ZoneInfo(BUSINESS_ZONE)).date()


@dataclass(frozen=True)
class Run:
    """Configuration for a pipeline run.

    Jobs never read the system clock, so stages stay consistent even if a run crosses midnight.

    Attributes:
        run_date: The date of the run. Reporting ends on the previous day.
        countries: The countries to process, or ``None`` for all of them.
        history_months: The length of the reporting window.
        business_zone: The time zone in which a business day starts at midnight.
        stock_zone: The time zone in which the checked workflow reads the stock log.
    """

    run_date: date
    countries: tuple[str, ...] | None = None
    history_months: int = 12
    business_zone: str = BUSINESS_ZONE
    stock_zone: str = STOCK_ZONE

    @property
    def first_day(self) -> date:
        """The first day of the reporting window."""
        return subtract_months(self.run_date, self.history_months)

    @property
    def last_day(self) -> date:
        """The last day of the reporting window."""
        return self.run_date - timedelta(days=1)

    @property
    def partitions(self) -> list[tuple[str]] | None:
        """The partitions this run writes in a table partitioned by country, or ``None`` for all."""
        return (
            None
            if self.countries is None
            else [(country,) for country in self.countries]
        )

    @property
    def last_old_date(self) -> date:
        """The inclusive cutoff date for *old* lots, whose lifecycle should be complete by the run date."""
        return self.run_date - timedelta(days=3)


# The default run uses a fixed date so that results are reproducible.
DEFAULT_RUN = Run(date(2025, 3, 15))

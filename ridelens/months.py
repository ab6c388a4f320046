"""Calendar months, the granularity at which telemetry is stored and reported."""

import calendar
import re
from dataclasses import dataclass
from datetime import date, timedelta

# Locale-independent month abbreviations used in store and report file names.
MONTH_ABBREVIATIONS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)


@dataclass(frozen=True, order=True)
class Month:
    year: int
    number: int

    def __post_init__(self) -> None:
        if not 1 <= self.number <= 12:
            raise ValueError(f"month must lie between 01 and 12, not {self.number:02d}")

    @classmethod
    def parse(cls, year: str, month: str) -> "Month":
        """Parse two-digit year and month job arguments, such as "26" and "05"."""
        return cls(full_year(year), _two_digits("month", month))

    @classmethod
    def from_iso(cls, text: str) -> "Month":
        """Parse a month in YYYY-MM format, such as 2026-03."""
        return cls.of(date.fromisoformat(f"{text}-01"))

    @classmethod
    def from_label(cls, label: str) -> "Month":
        year, abbreviation = label.split("-")
        return cls(int(year), MONTH_ABBREVIATIONS.index(abbreviation) + 1)

    @classmethod
    def of(cls, day: date) -> "Month":
        return cls(day.year, day.month)

    @property
    def first_day(self) -> date:
        return date(self.year, self.number, 1)

    @property
    def last_day(self) -> date:
        return date(
            self.year, self.number, calendar.monthrange(self.year, self.number)[1]
        )

    @property
    def days(self) -> list[date]:
        return [
            self.first_day + timedelta(days=offset)
            for offset in range(self.last_day.day)
        ]

    @property
    def two_digit(self) -> tuple[str, str]:
        """The year and month as two-digit strings, in the format accepted by ``parse``."""
        return f"{self.year - 2000:02d}", f"{self.number:02d}"

    @property
    def abbreviation(self) -> str:
        return MONTH_ABBREVIATIONS[self.number - 1]

    @property
    def label(self) -> str:
        """The label used in CSV output names, such as 2026-MAR."""
        return f"{self.year}-{self.abbreviation}"

    def __str__(self) -> str:
        """Format the month as a ``year_month`` column value, such as 2026-03."""
        return f"{self.year}-{self.number:02d}"

    def through(self, last: "Month") -> list["Month"]:
        """Return all months from this one to ``last``, inclusive."""
        if last < self:
            raise ValueError(f"the last month, {last}, comes before the first, {self}")
        months = [self]
        while months[-1] < last:
            months.append(Month.of(months[-1].last_day + timedelta(days=1)))
        return months


def months_of(year: int) -> list[Month]:
    return Month(year, 1).through(Month(year, 12))


def full_year(year: str) -> int:
    """Convert a two-digit year string to a year between 2000 and 2099."""
    return 2000 + _two_digits("year", year)


def _two_digits(name: str, text: str) -> int:
    if not (isinstance(text, str) and re.fullmatch("[0-9]{2}", text)):
        raise ValueError(
            f"the {name} must be given as exactly two digits, not {text!r}"
        )
    return int(text)

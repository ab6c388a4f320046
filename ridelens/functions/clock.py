"""Date and time expressions independent of the session time zone. ``clock`` values are seconds since midnight."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    lit,
    lpad,
    pmod,
    substring,
    timestamp_add,
    weekday,
    when,
    year,
)

from ridelens.functions.literals import string_array_literal
from ridelens.months import MONTH_ABBREVIATIONS, Month

MINUTE = 60
HALF_HOUR = 30 * MINUTE
HOUR = 60 * MINUTE
DAYPART = 6 * HOUR
DAY = 24 * HOUR

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def at(hour: int, minute: int = 0, second: int = 0) -> int:
    """Convert a time of day to seconds since midnight."""
    return hour * HOUR + minute * MINUTE + second


@dataclass(frozen=True)
class TimeWindow:
    """A time-of-day interval. ``closed`` specifies which endpoints are inclusive."""

    start: int
    end: int
    closed: Literal["left", "right", "both"] = "left"

    def __post_init__(self) -> None:
        if self.closed not in ("left", "right", "both"):
            raise ValueError(
                f"closed must be 'left', 'right' or 'both', not {self.closed!r}"
            )
        if self.end < self.start:
            raise ValueError("a window cannot end before it starts")

    def holds(self, clock: Column) -> Column:
        lower_bound = self.start + 1 if self.closed == "right" else self.start
        upper_bound = self.end - 1 if self.closed == "left" else self.end
        return clock.between(lower_bound, upper_bound)


def is_duration_in_range(seconds: Column, valid_range: range) -> Column:
    """Check whether a duration falls within a range of integer seconds."""
    return (seconds >= valid_range.start) & (seconds < valid_range.stop)


def time_slot(clock: Column, width: int) -> Column:
    """Return the index of the ``width``-second bucket containing ``clock``, starting from 0 at midnight."""
    return (clock / width).cast("int")


def hour_of_day(clock: Column) -> Column:
    return time_slot(clock, HOUR)


def bucket_of(clock: Column, width: int = HALF_HOUR) -> Column:
    """Return the start of the ``width``-second bucket containing ``clock`` as ``HH:mm``, which sorts by time."""
    labels = [
        f"{start // HOUR:02d}:{start % HOUR // MINUTE:02d}"
        for start in range(0, DAY, width)
    ]
    return _lookup_label(labels, time_slot(clock, width))


def format_clock(clock: Column) -> Column:
    """Format ``clock`` as ``HH:mm:ss`` using arithmetic, which is cheaper per row than formatting a timestamp."""
    second_of_day = pmod(clock, lit(DAY))
    parts = (
        hour_of_day(second_of_day),
        time_slot(second_of_day % HOUR, MINUTE),
        second_of_day % MINUTE,
    )
    return when(
        clock.isNotNull(),
        concat_ws(":", *(lpad(part.cast("string"), 2, "0") for part in parts)),
    )


def timestamp_at(day: Column, clock: Column) -> Column:
    """Combine a date and seconds since midnight into a ``timestamp_ntz``."""
    return timestamp_add("SECOND", clock, day.cast("timestamp_ntz"))


def year_month(day: Column) -> Column:
    """Format a date as year and month, e.g. ``2026-03``."""
    return substring(day.cast("string"), 1, 7)


def month_label(day: Column) -> Column:
    """Format a date as year and abbreviated month name, e.g. ``2026-MAR``."""
    return concat(
        year(day).cast("string"),
        lit("-"),
        _lookup_label(MONTH_ABBREVIATIONS, F.month(day) - 1),
    )


def in_months(day: Column, months: Iterable[Month]) -> Column:
    """Check whether the date is in any of the months, using range filters to allow Parquet predicate pushdown."""
    return reduce(
        or_,
        (day.between(month.first_day, month.last_day) for month in months),
        lit(False),
    )


def is_weekday(day: Column) -> Column:
    return weekday(day) < WEEKDAY_NAMES.index("Saturday")


def weekday_name(day: Column) -> Column:
    return _lookup_label(WEEKDAY_NAMES, weekday(day))


def _lookup_label(labels: Sequence[str], index: Column) -> Column:
    """Look up a label in an array literal, which is much cheaper per row than string formatting."""
    return get(string_array_literal(labels), index)

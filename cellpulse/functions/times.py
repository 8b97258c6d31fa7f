"""UTC periods and sliding windows, computed on epoch microseconds."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    struct,
    timestamp_micros,
    unix_micros,
    window,
)

from cellpulse.functions.numbers import floor_div, floor_to

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# The Unix epoch (1970-01-01) was a Thursday.
_EPOCH_TO_MONDAY = timedelta(days=4)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift `timestamp` by an exact duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and `timestamp`."""
    return floor_div(unix_micros(timestamp), to_micros(period))


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate `timestamp` to an epoch-aligned period, such as the UTC hour or day."""
    return timestamp_micros(floor_to(unix_micros(timestamp), to_micros(period)))


def week_start(timestamp: Column | str) -> Column:
    """Return Monday 00:00 UTC of the week containing `timestamp`."""
    return shift_timestamp(
        period_start(shift_timestamp(timestamp, -_EPOCH_TO_MONDAY), WEEK),
        _EPOCH_TO_MONDAY,
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


@dataclass(frozen=True)
class SlidingWindow:
    """Windows [end - length, end) ending at epoch multiples of `slide`, offset by `phase`."""

    length: timedelta
    slide: timedelta
    phase: timedelta = timedelta(0)

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.length:
            raise ValueError("a window's slide must be positive and at most its length")

    def over(self, timestamp: Column | str) -> Column:
        """Return the `window` struct column, yielding one row per window containing `timestamp`."""
        offset = (self.phase - self.length) % self.slide
        return window(
            timestamp,
            to_interval_string(self.length),
            to_interval_string(self.slide),
            to_interval_string(offset),
        )

    def numbers_holding(self, timestamp: Column | str) -> tuple[Column, Column]:
        """Return the first and last window containing `timestamp`, in slides since the epoch."""
        time_micros = unix_micros(timestamp) - to_micros(self.phase)
        slide_micros = to_micros(self.slide)
        return floor_div(time_micros, slide_micros) + 1, floor_div(
            time_micros + to_micros(self.length), slide_micros
        )

    def bounds(self, window_number: Column) -> Column:
        """Return the `start` and `end` of the given window as a struct."""
        end = timestamp_micros(
            window_number * to_micros(self.slide) + to_micros(self.phase)
        )
        return struct(
            shift_timestamp(end, -self.length).alias("start"), end.alias("end")
        )

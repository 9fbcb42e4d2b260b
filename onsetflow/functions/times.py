"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert these timestamps through the
session time zone, which shifts them around daylight saving transitions. Timestamp subtraction and
interval addition do not, so this module is built on those two operations.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    least,
    lit,
    pmod,
    shiftright,
    substring,
    window,
)

from onsetflow.functions import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)


def _timestamp_literal(time: datetime) -> Column:
    return expr(f"TIMESTAMP_NTZ '{time.isoformat()}'")


def _whole_seconds(duration: timedelta) -> int:
    if duration < SECOND or duration % SECOND:
        raise ValueError(
            f"a bin must last a positive whole number of seconds, not {duration}"
        )
    return duration // SECOND


def interval(duration: timedelta) -> Column:
    """Return an interval literal that can be added to or subtracted from a timestamp."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as a string for Spark windows and watermarks."""
    return f"{_whole_seconds(duration)} seconds"


def shift(time: ColumnOrName, offset: timedelta) -> Column:
    """Shift ``time`` forward by ``offset``, or backward if ``offset`` is negative."""
    return as_column(time) + interval(offset) if offset else as_column(time)


def epoch_seconds(time: ColumnOrName) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    # The cast truncates towards zero, so count from year 1 to floor pre-epoch timestamps correctly.
    since_year_one = (as_column(time) - _timestamp_literal(datetime.min)).cast("long")
    return since_year_one - (_EPOCH - datetime.min) // SECOND


def bin_index(time: ColumnOrName, bin_size: timedelta) -> Column:
    """Return the index of the bin containing ``time``. Bin 0 starts at the Unix epoch."""
    return floor(epoch_seconds(time) / _whole_seconds(bin_size))


def bin_start(index: ColumnOrName, bin_size: timedelta) -> Column:
    """Return the start timestamp of a bin; the inverse of :func:`bin_index`."""
    return _timestamp_literal(_EPOCH) + interval(bin_size) * as_column(index)


def floor_time(time: ColumnOrName, bin_size: timedelta) -> Column:
    """Floor ``time`` to the start of its bin. Bin sizes that divide a day align with midnight."""
    return bin_start(bin_index(time, bin_size), bin_size)


def window_start(
    time: ColumnOrName, size: timedelta, slide: timedelta | None = None
) -> Column:
    """Like :func:`floor_time`, but uses Spark's ``window``, several times cheaper on large scans.

    Rows with a null timestamp are dropped, and only one window is allowed per projection. With
    ``slide``, windows overlap and a row is repeated for each window that contains it.
    """
    return window(time, format_duration(size), format_duration(slide or size))["start"]


def floor_within_hour(time: ColumnOrName, bin_size: timedelta) -> Column:
    """Like :func:`floor_time`, but bins restart every hour: 25 minutes gives :00, :25 and :50."""
    seconds = epoch_seconds(time)
    offset_in_bin = pmod(seconds, HOUR // SECOND) % _whole_seconds(bin_size)
    return bin_start(seconds - offset_in_bin, SECOND)


def bin_end_within_hour(start: ColumnOrName, bin_size: timedelta) -> Column:
    """Return the exclusive end of a :func:`floor_within_hour` bin, capped at the next hour."""
    return least(shift(start, bin_size), shift(floor_time(start, HOUR), HOUR))


def elapsed_microseconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    duration = as_column(end) - as_column(start)
    seconds = duration.cast("long")
    micros_per_second = SECOND // MICROSECOND
    remainder = ((duration - interval(SECOND) * seconds) * micros_per_second).cast(
        "long"
    )
    return seconds * micros_per_second + remainder


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` in fractional units."""
    return elapsed_microseconds(start, end) / (unit // MICROSECOND)


def elapsed_whole(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Count complete units from ``start`` to ``end``: 10:00:59 to 10:01:01 is 0 minutes."""
    seconds = (as_column(end) - as_column(start)).cast("long")
    return (seconds / _whole_seconds(unit)).cast("long")


def boundaries_crossed(
    start: ColumnOrName, end: ColumnOrName, unit: timedelta
) -> Column:
    """Count unit boundaries from ``start`` to ``end``: 10:00:59 to 10:01:01 is 1 minute."""
    return bin_index(end, unit) - bin_index(start, unit)


def midpoint(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the timestamp halfway between ``start`` and ``end``, floored to the microsecond."""
    return as_column(start) + interval(MICROSECOND) * shiftright(
        elapsed_microseconds(start, end), 1
    )


def month_label(time: ColumnOrName) -> Column:
    """Format ``time`` as ``yyyy-MM``."""
    return substring(as_column(time).cast("date").cast("string"), 1, 7)


def arrived_late(
    time: ColumnOrName, arrival: ColumnOrName, allowed_lateness: timedelta
) -> Column:
    """Check whether a row arrived more than ``allowed_lateness`` after its event time.

    Rows with a null arrival time are treated as on time.
    """
    return coalesce(as_column(arrival) > shift(time, allowed_lateness), lit(False))

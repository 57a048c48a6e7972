"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

`timestampdiff`, `date_trunc` and `date_format` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. Plain subtraction does not, so all helpers here
use it instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY
DAYS_PER_YEAR = 365.242


def _unix_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds from `start` to `end`; negative if `end` is earlier."""
    return (end - start).cast("long")


def days_between(start: Column, end: Column) -> Column:
    """Return fractional days from `start` to `end`."""
    return seconds_between(start, end) / DAY


def years_between(start: Column, end: Column) -> Column:
    """Return fractional mean solar years from `start` to `end`."""
    return days_between(start, end) / DAYS_PER_YEAR


def time_bucket(time: Column, bucket_seconds: int, shift: int = 0) -> Column:
    """Return the index of the epoch-aligned bucket that contains `time` plus `shift` seconds."""
    return F.floor((seconds_between(_unix_epoch(), time) + shift) / bucket_seconds)


def start_of_hour(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return _unix_epoch() + time_bucket(time, HOUR) * F.expr("INTERVAL 1 HOUR")

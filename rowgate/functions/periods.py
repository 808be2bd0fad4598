"""Calendar period helpers for dates and timezone-naive timestamps."""

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    hour,
    left,
    length,
    lit,
    minute,
    second,
    to_date,
    trunc,
    unix_date,
)

UNKNOWN_MONTH = "unknown"


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def month_start(moment: Column | str) -> Column:
    """Return the first day of the month, which is cheaper to group by than its label."""
    return trunc(to_date(moment), "month")


def month_label(moment: Column | str) -> Column:
    """Return the month as ``yyyy-MM``, or ``unknown`` for null input."""
    date_str = to_date(moment).cast("string")
    return coalesce(left(date_str, length(date_str) - len("-dd")), lit(UNKNOWN_MONTH))


def seconds_since_epoch(moment: Column) -> Column:
    """Return the wall-clock time as whole epoch seconds, independent of the session time zone."""
    hours = unix_date(to_date(moment)).cast("long") * 24 + hour(moment)
    return (hours * 60 + minute(moment)) * 60 + second(moment)


def time_bucket(moment: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return floor(seconds_since_epoch(moment) / bucket_seconds)


def month_range(first_month: str, last_month: str) -> list[str]:
    """List the ``yyyy-MM`` labels from ``first_month`` to ``last_month``, inclusive."""
    start = _month_number(first_month)
    end = _month_number(last_month)
    if start > end:
        raise ValueError(f"{first_month} is after {last_month}.")
    return [
        f"{index // 12:04d}-{index % 12 + 1:02d}" for index in range(start, end + 1)
    ]


def _month_number(label: str) -> int:
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", label):
        raise ValueError(f"{label!r} is not a month of the form yyyy-MM.")
    return int(label[:4]) * 12 + int(label[5:]) - 1

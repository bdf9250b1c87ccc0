"""Time bucket expressions.

A bucket is a transaction time with its minutes floored to a multiple of the
bucket width *within its hour* and its seconds and fractions dropped. Every
expression here stays in wall-clock ``TIMESTAMP_NTZ``: no session time zone
is ever applied.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from atmpulse.config import BUCKET_MINUTES

LABEL_FORMAT = "yyyy-MM-dd HH:mm:ss"


def check_width(width: int) -> int:
    """Return ``width`` if it is a valid bucket width (a divisor of 60)."""
    width = int(width)
    if width < 1 or 60 % width != 0:
        raise ValueError(f"bucket width must divide 60 minutes, got {width}")
    return width


def floor_to_bucket(ts: Column | str, width: int = BUCKET_MINUTES) -> Column:
    """Floor a ``TIMESTAMP_NTZ`` column to its bucket start (NULL stays NULL)."""
    width = check_width(width)
    ts = F.col(ts) if isinstance(ts, str) else ts
    minute = F.minute(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
        minute - minute % F.lit(width), F.lit(0),
    )


def bucket_label(bucket: Column | str) -> Column:
    """Render a bucket as the ``yyyy-MM-dd HH:mm:ss`` text the summaries use."""
    bucket = F.col(bucket) if isinstance(bucket, str) else bucket
    return F.date_format(bucket, LABEL_FORMAT)


def ntz_literal(value: str | _dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from text or a naive datetime."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def date_literal(value: str | _dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def parse_time(value: str | _dt.datetime) -> _dt.datetime:
    """Parse a run time given as text (``yyyy-MM-dd HH:mm:ss[.ffffff]``)."""
    if isinstance(value, _dt.datetime):
        return value
    text = str(value).strip().replace("T", " ")
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return _dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"cannot read time {value!r}")


def parse_day(value: str | _dt.date) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.datetime.strptime(str(value).strip(), "%Y-%m-%d").date()


class RunWindow:
    """The time bounds of one run at ``as_of``.

    ``cutoff`` is ``as_of`` floored to its bucket, ``day_start`` its midnight,
    ``previous_day`` the midnight before, and ``grid_end`` the bucket after
    the cutoff, the last point a forecast covers.
    """

    def __init__(self, as_of: str | _dt.datetime, width: int = BUCKET_MINUTES):
        self.width = check_width(width)
        self.as_of = parse_time(as_of)
        minute = self.as_of.minute - self.as_of.minute % self.width
        self.cutoff = self.as_of.replace(minute=minute, second=0, microsecond=0)
        self.day_start = self.as_of.replace(hour=0, minute=0, second=0, microsecond=0)
        self.previous_day = self.day_start - _dt.timedelta(days=1)
        self.grid_end = self.cutoff + _dt.timedelta(minutes=self.width)

    @staticmethod
    def text(value: _dt.datetime) -> str:
        return value.strftime("%Y-%m-%d %H:%M:%S")

    def grid_points(self) -> int:
        """Number of forecast grid points, midnight to ``grid_end`` inclusive."""
        span = self.grid_end - self.day_start
        return int(span.total_seconds() // (self.width * 60)) + 1

    def __repr__(self) -> str:
        return (f"RunWindow(as_of={self.as_of}, day_start={self.day_start}, "
                f"cutoff={self.cutoff}, grid_end={self.grid_end})")

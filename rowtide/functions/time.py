"""Wall-clock presentation of stored instants.

Lake timestamps are instants.  These expressions turn them into zone-less
wall-clock values of a named zone from the instant's epoch microseconds, so
the result never depends on the session time zone, and the repeated autumn
hour maps both instants onto the same wall time.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

LAKE_ZONE = "Europe/Warsaw"
_HOUR_US = 3_600_000_000
_DAY_US = 24 * _HOUR_US


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wall_micros(ts, zone: str = LAKE_ZONE) -> Column:
    """Microseconds since 1970-01-01 00:00 of the wall clock in ``zone``."""
    return F.unix_micros(F.from_utc_timestamp(_c(ts), zone))


def _ntz_from_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.expr("timestamp_ntz'1970-01-01 00:00:00'"))


def local_time(ts, zone: str = LAKE_ZONE) -> Column:
    """Wall-clock time of instant ``ts`` in ``zone`` as TIMESTAMP_NTZ."""
    return _ntz_from_micros(wall_micros(ts, zone))


def local_date(ts, zone: str = LAKE_ZONE) -> Column:
    """Calendar date of instant ``ts`` in ``zone``."""
    return F.date_from_unix_date(F.floor(wall_micros(ts, zone) / F.lit(_DAY_US)).cast("int"))


def local_hour(ts, zone: str = LAKE_ZONE) -> Column:
    """Start of the wall-clock hour of ``ts`` in ``zone``, as TIMESTAMP_NTZ."""
    m = wall_micros(ts, zone)
    return _ntz_from_micros(m - F.pmod(m, F.lit(_HOUR_US)))


def utc_date_of_millis(ms) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(_c(ms) / F.lit(86_400_000)).cast("int"))


def utc_date(ts) -> Column:
    """UTC calendar date of instant ``ts``, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(_DAY_US)).cast("int"))


def local_day_bounds(day: _dt.date, zone: str = LAKE_ZONE):
    """Half-open UTC instant range [start, end) of calendar ``day`` in ``zone``.

    A day with a daylight-saving change has 23 or 25 hours.
    """
    tz = ZoneInfo(zone)
    start = _dt.datetime.combine(day, _dt.time(0), tz).astimezone(_dt.timezone.utc)
    end = _dt.datetime.combine(day + _dt.timedelta(days=1), _dt.time(0), tz).astimezone(_dt.timezone.utc)
    return start, end


def local_instant(wall: _dt.datetime, zone: str = LAKE_ZONE) -> _dt.datetime:
    """UTC instant of a wall-clock time in ``zone``."""
    return wall.replace(tzinfo=ZoneInfo(zone)).astimezone(_dt.timezone.utc)

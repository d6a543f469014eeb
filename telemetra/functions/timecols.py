"""Time arithmetic that never depends on the session time zone.

Broker times are TIMESTAMP (an instant); board times are TIMESTAMP_NTZ (a wall
clock with no zone). ``to_date``/``date_trunc`` on an instant use the session
zone, and ``date_trunc`` on a wall clock returns an instant, which shifts it
across daylight-saving changes. These helpers work on epoch microseconds or
on the wall-clock fields instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_floor(ts: Column, micros: int) -> Column:
    """An instant truncated to a multiple of ``micros`` since the epoch (UTC)."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(micros)) * F.lit(micros))


def utc_hour(ts: Column) -> Column:
    return utc_floor(ts, MICROS_PER_HOUR)


def wall_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zoneless time.

    Built from the wall-clock fields read as UTC: ``timestampdiff`` on
    TIMESTAMP_NTZ goes through the session zone and moves times that fall in
    a daylight-saving gap of that zone by an hour.
    """
    t = ts.cast("timestamp_ntz")
    seconds = F.date_part(F.lit("SECOND"), t)
    utc = F.make_timestamp(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), seconds, F.lit("UTC"))
    return F.unix_micros(utc)


def wall_seconds(ts: Column) -> Column:
    """Seconds (with fraction) from 1970-01-01 00:00:00 to a zoneless time."""
    return wall_micros(ts) / F.lit(float(MICROS_PER_SECOND))


def wall_from_micros(micros: Column) -> Column:
    """The zoneless time ``micros`` after 1970-01-01 00:00:00."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_NTZ_EPOCH))


def wall_floor(ts: Column, micros: int) -> Column:
    """A zoneless time truncated to a multiple of ``micros``."""
    m = wall_micros(ts)
    return wall_from_micros(F.floor(m / F.lit(micros)) * F.lit(micros))


def wall_hour(ts: Column) -> Column:
    return wall_floor(ts, MICROS_PER_HOUR)


def wall_minute(ts: Column) -> Column:
    return wall_floor(ts, 60 * MICROS_PER_SECOND)


def wall_date(ts: Column) -> Column:
    """Calendar date of a zoneless time (no zone applied)."""
    return F.to_date(ts.cast("timestamp_ntz"))

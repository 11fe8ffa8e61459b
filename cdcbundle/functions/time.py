"""Calendar helpers that do not depend on the session time zone.

Hours and days are computed from epoch microseconds, so a job gives the same
UTC hours and days whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000
# Epoch milliseconds whose microseconds, and windows around them, a timestamp can hold.
MOST_MILLIS = 9_223_372_000_000_000


def held_millis(ms: Column) -> Column:
    """``ms`` if a timestamp can hold that many epoch milliseconds, else null: senders put any number there."""
    return F.when(ms.between(-MOST_MILLIS, MOST_MILLIS), ms)


def millis_time(ms: Column) -> Column:
    """The timestamp of epoch milliseconds, null where none can hold them."""
    return F.timestamp_millis(held_millis(ms))


def floor_to(ts: Column, micros: int) -> Column:
    """``ts`` rounded down to a multiple of ``micros`` since the epoch."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return floor_to(ts, MICROS_PER_HOUR)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    us = F.unix_micros(ts)
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def local_day(ts: Column, zone: Column) -> Column:
    """Calendar date of ``ts`` in the IANA time zone ``zone``."""
    return utc_day(F.from_utc_timestamp(ts, zone))


def utc_text(ts: Column, pattern: str) -> Column:
    """``ts`` formatted in UTC with ``pattern``."""
    return F.to_csv(F.struct(ts.alias("t")), {"timestampFormat": pattern, "timeZone": "UTC"})

"""Epoch and calendar arithmetic that does not depend on the session time zone.

Spark's ``date_trunc`` and ``timestamp_seconds`` follow the session zone, so the hourly
and daily buckets here are computed on epoch numbers and turned into zone-less
(``TIMESTAMP_NTZ``) wall-clock values only at the end.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC: the usable time range.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def usable_epoch(seconds: Column) -> Column:
    """True when ``seconds`` is not null and names an instant in years 1 to 9999."""
    return seconds.isNotNull() & seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def epoch_to_ntz(seconds: Column) -> Column:
    """Epoch seconds as UTC wall-clock time without zone; null outside years 1 to 9999."""
    return F.when(usable_epoch(seconds), F.timestamp_add("SECOND", seconds, _epoch_ntz()))


def floor_epoch(seconds: Column, width: int) -> Column:
    """Start of the ``width``-second bucket holding ``seconds`` (floor, also before 1970)."""
    return seconds - F.pmod(seconds, F.lit(width))


def epoch_hour(seconds: Column) -> Column:
    """UTC hour holding ``seconds``, as a zone-less timestamp."""
    return epoch_to_ntz(floor_epoch(seconds, 3600))


def epoch_date(seconds: Column) -> Column:
    """UTC calendar date holding ``seconds``; null outside years 1 to 9999."""
    days = F.floor(seconds / F.lit(86400)).cast("int")
    return F.when(usable_epoch(seconds), F.date_from_unix_date(days))


def ntz_to_epoch(ts: Column) -> Column:
    """Seconds since 1970 of a zone-less timestamp read as UTC."""
    # From calendar fields: ``timestampdiff`` on zone-less values goes through the session
    # zone and is an hour off inside a daylight-saving gap.
    days = F.unix_date(ts.cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def ntz_plus_hours(ts: Column, hours) -> Column:
    """A zone-less timestamp moved by a whole number of hours, through epoch seconds."""
    n = hours if isinstance(hours, Column) else F.lit(hours)
    return epoch_to_ntz(ntz_to_epoch(ts) + n * F.lit(3600))


def ntz_hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end`` (zone-less timestamps on whole hours)."""
    return F.floor((ntz_to_epoch(end) - ntz_to_epoch(start)) / F.lit(3600)).cast("long")


def seconds_since(stamp: Column, ts: Column) -> Column:
    """Seconds from epoch ``stamp`` to instant ``ts``; the greatest long where they exceed it."""
    return F.when(stamp.isNotNull(), F.coalesce(F.try_subtract(F.unix_seconds(ts), stamp), F.lit(2**63 - 1)))


def instant_hour(ts: Column) -> Column:
    """A zoned timestamp (an instant) rounded down to its UTC hour, still zoned."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def instant_utc_hour(ts: Column) -> Column:
    """The UTC hour of an instant as a zone-less timestamp."""
    return epoch_hour(F.unix_seconds(ts))


def instant_utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return epoch_date(F.unix_seconds(ts))


def hour_grid(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per whole hour h with start <= h < end, as zone-less column ``trend_hour``.

    Built with ``spark.range`` so the grid is generated in parallel, a slice per task,
    instead of being materialised on the driver.
    """
    lo = int(datetime.fromisoformat(start).replace(tzinfo=timezone.utc).timestamp())
    hi = int(datetime.fromisoformat(end).replace(tzinfo=timezone.utc).timestamp())
    first = lo + (-lo) % 3600  # a period not starting on a whole hour begins at the next one
    hours = max(math.ceil((hi - first) / 3600), 0)
    return spark.range(hours).select(
        epoch_to_ntz(F.lit(first) + F.col("id") * F.lit(3600)).alias("trend_hour")
    )

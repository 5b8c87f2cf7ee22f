"""Time handling. Every result is independent of the session time zone:
dates are computed from epoch microseconds, bounds are built as UTC instants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# ISO-8601 instant: date, 'T', time with an optional fraction of up to six
# digits, then 'Z' or a +hh:mm / -hh:mm offset.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_played_at(text: Column | str) -> Column:
    """The instant an ISO-8601 text names, or NULL for missing, empty or other text.

    The shape is checked first so that zone-less or loosely formatted text is
    not read in some local zone; the parse itself never raises.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT), F.try_to_timestamp(t))


def bad_played_at(text: Column | str) -> Column:
    """True when a played_at text is present but does not name an instant."""
    t = _col(text)
    return t.isNotNull() & parse_played_at(t).isNull()


def _days(micros: Column) -> Column:
    """Whole days since the epoch (floor), exactly: the remainder is taken off first."""
    day = F.lit(MICROS_PER_DAY)
    return ((micros - F.pmod(micros, day)) / day).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(_days(F.unix_micros(_col(ts))))


def week_end_of(ts: Column | str) -> Column:
    """The Sunday d whose recap week (d - 7 days, d], at UTC midnights, holds ts.

    A play exactly at Sunday midnight closes the week ending that Sunday, so the
    day is taken one microsecond earlier and the next Sunday after it is the end.
    """
    before = _days(F.unix_micros(_col(ts)) - F.lit(1))
    return F.next_day(F.date_from_unix_date(before), "Sunday")


def day_start(day: dt.date | str) -> dt.datetime:
    """UTC midnight at the start of a calendar day."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def week_bounds(as_of: dt.date | str, days: int = 7) -> tuple[dt.datetime, dt.datetime]:
    """(start, end) instants of the recap period (as_of - days, as_of] at UTC midnight."""
    end = day_start(as_of)
    return end - dt.timedelta(days=days), end


def cursor_grid(
    spark: SparkSession, as_of: dt.datetime | str, slots: int = 12, step_ms: int = 7200
) -> DataFrame:
    """The look-back request cursors of one fetch run: slot, cursor_ms.

    Slot 0 is the run's start time in epoch milliseconds; each later slot steps
    back ``step_ms``. The grid has ``slots`` rows whatever the data size.
    """
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    start_ms = int(as_of.timestamp() * 1000)
    return (
        spark.range(slots)
        .select(F.col("id").cast("int").alias("slot"))
        .withColumn("cursor_ms", F.lit(start_ms) - F.col("slot").cast("bigint") * F.lit(step_ms))
    )

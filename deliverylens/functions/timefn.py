"""Time helpers: report dates, relative windows, week buckets, durations.

Dates are derived from epoch arithmetic on the UTC instant, so results do
not depend on the session time zone. Window bounds are Python literals, so
a filter on a timestamp column is pushed down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

UTC = dt.timezone.utc
MICROS_PER_DAY = 86_400_000_000

# Report date used by the packaged jobs when none is given: the session
# setting ``deliverylens.asOf`` when present, otherwise this instant.
DEFAULT_AS_OF = "2026-01-01T00:00:00Z"
AS_OF_CONF = "deliverylens.asOf"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(value) -> dt.datetime:
    """A timezone-aware UTC datetime from text, a date or a datetime."""
    if value is None:
        raise ValueError("an instant is required")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    text = str(value).strip().replace("Z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    return parsed.replace(tzinfo=UTC) if parsed.tzinfo is None else parsed.astimezone(UTC)


def report_as_of(spark: SparkSession | None = None, as_of=None) -> dt.datetime:
    """The instant a report is computed at."""
    if as_of is not None:
        return parse_instant(as_of)
    if spark is not None:
        configured = spark.conf.get(AS_OF_CONF, None)
        if configured:
            return parse_instant(configured)
    return parse_instant(DEFAULT_AS_OF)


def utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


def last_days_window(as_of, days: int = 30, include_today: bool = True) -> tuple[dt.datetime, dt.datetime]:
    """Half-open bounds of a relative day window.

    With today's date ``d`` (UTC date of ``as_of``): ``[d - days, d + 1)`` with
    the current day, ``[d - days, d)`` without it.
    """
    today = parse_instant(as_of).date()
    lo = utc_midnight(today - dt.timedelta(days=days))
    hi = utc_midnight(today + dt.timedelta(days=1 if include_today else 0))
    return lo, hi


def in_range(col, bounds) -> Column:
    """``lo <= col < hi``; an open end is ``None``. NULL never matches."""
    c = _col(col)
    lo, hi = bounds
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= F.lit(parse_instant(lo)))
    if hi is not None:
        cond = cond & (c < F.lit(parse_instant(hi)))
    return cond


def utc_date(col) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(col)) / F.lit(MICROS_PER_DAY)).cast("int"))


def sunday_week(col) -> Column:
    """The Sunday on or before the UTC date of a timestamp."""
    d = utc_date(col)
    return F.date_sub(d, F.dayofweek(d) - 1)


def monday_week(col) -> Column:
    """The Monday on or before the UTC date of a timestamp."""
    d = utc_date(col)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def month_start(col) -> Column:
    """First day of the UTC month of a timestamp."""
    d = utc_date(col)
    return F.make_date(F.year(d), F.month(d), F.lit(1))


#: Epoch milliseconds of the first and the last instant with a four-digit year.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def instant_from_millis(millis) -> Column:
    """A timestamp from epoch milliseconds, given as a number or as digits; NULL outside the years 1 to 9999."""
    number = _col(millis).try_cast("decimal(38,0)")
    return F.when(number.between(FIRST_MILLIS, LAST_MILLIS), F.timestamp_millis(number.try_cast("long")))


def instant_from_text(text) -> Column:
    """A timestamp from ISO text; NULL unless the text has a full date."""
    return F.when(_col(text).rlike(r"^\s*[0-9]{4,6}-[0-9]{1,2}-[0-9]{1,2}"), F.try_to_timestamp(_col(text)))


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds with microsecond precision (may be negative)."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def minutes_between(start, end) -> Column:
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(60_000_000.0)


def humanize_seconds(seconds) -> Column:
    """Print a duration as its non-zero parts, largest first.

    Years are 360 days and months 30 days; what remains below a minute is
    rounded to seconds, half away from zero, so 59.7 seconds give '60 seconds'; units are always plural; NULL gives the empty text.
    Example: 31 days and 90 seconds gives '1 months 1 days 1 minutes 30 seconds'.
    """
    total = F.round(_col(seconds) * 1_000_000, 0).cast("long")
    parts = []
    remaining = total
    for unit, size in (("years", 360 * 86400), ("months", 30 * 86400), ("days", 86400),
                       ("hours", 3600), ("minutes", 60), ("seconds", 1)):
        size *= 1_000_000
        n = (F.floor if unit != "seconds" else F.round)(remaining / F.lit(size)).cast("long")
        parts.append(F.when(n != 0, F.concat(n.cast("string"), F.lit(f" {unit}"))))
        remaining = remaining - n * F.lit(size)
    text = F.concat_ws(" ", *parts)
    return F.when(total.isNull(), F.lit("")).otherwise(text)

"""Column helpers shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Time buckets are computed from epoch microseconds, which makes
day and hour buckets UTC whatever the session time zone is.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Mean radius of the Earth used for great-circle distances, in metres.
EARTH_RADIUS_M = 6_371_008.8


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(value: str | dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime from ``YYYY-MM-DD[ HH:MM:SS]`` text (UTC)."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    text = value.strip().replace("T", " ").removesuffix("Z").removesuffix(" UTC")
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def parse_day(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value.strip())


def instant_micros(value: str | dt.datetime) -> int:
    """Epoch microseconds of a UTC instant, computed exactly in Python."""
    delta = parse_instant(value) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC instant, independent of the session zone."""
    return F.timestamp_micros(F.lit(instant_micros(value)))


def day_start_lit(day: str | dt.date) -> Column:
    """The timestamp of 00:00 UTC on ``day``."""
    d = parse_day(day)
    return F.timestamp_micros(F.lit((d - dt.date(1970, 1, 1)).days * MICROS_PER_DAY))


def date_lit(day: str | dt.date) -> Column:
    return F.lit(parse_day(day)).cast("date")


def micros(c: str | Column) -> Column:
    return F.unix_micros(col(c))


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC.

    Epoch microseconds of any date before the year 2200 are below 2**53, so the
    double quotient is exact enough for ``floor`` to land on the right day.
    """
    return F.date_from_unix_date(F.floor(micros(c) / F.lit(float(MICROS_PER_DAY))).cast("int"))


def utc_hour(c: str | Column) -> Column:
    """Hour of day (0 to 23) of a timestamp in UTC."""
    return F.floor(F.pmod(micros(c), F.lit(MICROS_PER_DAY)) / F.lit(float(MICROS_PER_HOUR))).cast("int")


def utc_hour_start(c: str | Column) -> Column:
    m = micros(c)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def iso_weekday(day: Column) -> Column:
    """ISO day of week of a date: 1 Monday to 7 Sunday."""
    return F.weekday(day) + 1


def span_micros(end: str | Column, start: str | Column) -> Column:
    """``end - start`` in microseconds; null when either side is null."""
    return micros(end) - micros(start)


def minutes_between(end: str | Column, start: str | Column) -> Column:
    """``end - start`` in signed fractional minutes."""
    return span_micros(end, start) / F.lit(float(MICROS_PER_MINUTE))


def hours_between(end: str | Column, start: str | Column) -> Column:
    return span_micros(end, start) / F.lit(float(MICROS_PER_HOUR))


def days_between(end: str | Column, start: str | Column) -> Column:
    return span_micros(end, start) / F.lit(float(MICROS_PER_DAY))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` in double; null when the divisor is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def percent(num: Column, den: Column) -> Column:
    return ratio(num, den) * F.lit(100.0)


def floor_div(a: Column, b: Column) -> Column:
    """Exact integer ``floor(a / b)`` for bigint columns with ``b > 0``."""
    a, b = a.cast("long"), b.cast("long")
    exact = (a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")
    return exact.cast("long")


def round_div_half_away(num_scaled: Column, den: Column) -> Column:
    """Exact ``round(num / den)``, halves away from zero, in integer arithmetic.

    ``num_scaled`` and ``den`` are integer columns with ``den > 0``; the result
    is a bigint.
    """
    n = num_scaled.cast("long")
    d = den.cast("long")
    return F.signum(n).cast("long") * floor_div(F.abs(n) * 2 + d, d * 2)


def mean_money(total: Column, count: Column) -> Column:
    """Mean of money values, rounded to cents, halves away from zero, exactly."""
    cents = (total * F.lit(100)).cast("decimal(38,0)").cast("long")
    return (round_div_half_away(cents, count).cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres between two lon/lat points in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Unit vector on the sphere for a lon/lat point in degrees."""
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def stable_id(namespace: str, *parts: Column) -> Column:
    """A UUID-shaped id that is the same on every rerun for the same parts."""
    h = F.md5(F.concat_ws("\u001f", F.lit(namespace), *[p.cast("string") for p in parts]))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def dec(value: str) -> Column:
    """An exact decimal literal."""
    d = Decimal(value)
    digits = max(1, len(d.as_tuple().digits))
    scale = max(0, -d.as_tuple().exponent)
    return F.lit(d).cast(f"decimal({max(digits, scale + 1)},{scale})")

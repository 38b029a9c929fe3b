"""Date parsing and calendar arithmetic as native column expressions.

All helpers are time-zone independent: dates are plain calendar days and
timestamps are turned into UTC days through their epoch microseconds, so the
session time zone never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A one- or two-digit day and month and a four-digit year, nothing else.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c: Column | str) -> Column:
    """Parse ``d/M/yyyy`` text; anything else, or an impossible date, gives null."""
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def is_blank(c: Column | str) -> Column:
    """Null, empty or whitespace-only text."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^\s*$")


def floor_div(a: Column, b: int) -> Column:
    """Exact integer floor division of a long column by a positive constant."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int"))


def utc_month_start(ts: Column | str) -> Column:
    return F.trunc(utc_day(ts), "month")


def day_of_week(d: Column | str) -> Column:
    """0 for Monday up to 6 for Sunday."""
    return F.pmod(F.unix_date(_col(d)) + F.lit(3), F.lit(7))


def is_weekday(d: Column | str) -> Column:
    return day_of_week(d) < F.lit(5)


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _col(d)
    return F.date_sub(d, day_of_week(d).cast("int"))


# UTC instants written as text: date, time and six fractional digits.
UTC_TEXT_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\.([0-9]{6})$"


def format_utc_timestamp(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` text of an instant in UTC, whatever the session zone."""
    micros = F.unix_micros(_col(ts))
    day = floor_div(micros, MICROS_PER_DAY)
    rest = micros - day * F.lit(MICROS_PER_DAY)

    def part(value: Column, width: int) -> Column:
        return F.lpad(value.cast("string"), width, "0")

    return F.concat(
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
        F.lit(" "),
        part(floor_div(rest, 3_600_000_000), 2),
        F.lit(":"),
        part(F.pmod(floor_div(rest, 60_000_000), F.lit(60)), 2),
        F.lit(":"),
        part(F.pmod(floor_div(rest, 1_000_000), F.lit(60)), 2),
        F.lit("."),
        part(F.pmod(rest, F.lit(1_000_000)), 6),
    )


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss.SSSSSS`` UTC text into an instant; other text gives null."""
    t = _col(text)

    def grp(i: int) -> Column:
        return F.regexp_extract(t, UTC_TEXT_PATTERN, i)

    day = F.try_to_date(grp(1), "yyyy-MM-dd")
    hours, minutes, seconds = grp(2).try_cast("long"), grp(3).try_cast("long"), grp(4).try_cast("long")
    valid = t.rlike(UTC_TEXT_PATTERN) & day.isNotNull() & (hours < 24) & (minutes < 60) & (seconds < 60)
    micros = (
        F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)
        + hours * F.lit(3_600_000_000)
        + minutes * F.lit(60_000_000)
        + seconds * F.lit(1_000_000)
        + grp(5).try_cast("long")
    )
    return F.when(valid, F.timestamp_micros(micros))

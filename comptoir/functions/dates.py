"""Calendar expressions that do not depend on the session time zone.

Instants are turned into UTC calendar days through epoch arithmetic, and epoch seconds of a
day are counted from its UTC midnight, so results stay the same whatever
``spark.sql.session.timeZone`` the caller's session uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
TIME_OF_DAY = r"(\s+([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]+)?)?)?\s*\z"
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}" + TIME_OF_DAY
ISO_SECOND = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

US_MINUTE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} ([01]?[0-9]|2[0-3]):[0-5][0-9]\z"


def parse_iso_date(text: Column) -> Column:
    """Calendar day of text written 'yyyy-MM-dd', optionally followed by a time; else null."""
    return F.when(text.rlike(ISO_DAY), F.substring(text, 1, 10).try_cast("date"))


def parse_us_date(text: Column) -> Column:
    """Calendar day of text written 'M/d/yyyy', optionally followed by a time; else null."""
    return F.when(
        text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}" + TIME_OF_DAY),
        F.try_to_date(F.substring_index(text, " ", 1), "M/d/yyyy"),
    )


def parse_any_day(text: Column) -> Column:
    """Calendar day of text in either delivered form: ISO 'yyyy-MM-dd' or US 'M/d/yyyy'."""
    return F.coalesce(parse_iso_date(text), parse_us_date(text))


def parse_utc_timestamp(text: Column) -> Column:
    """Instant of text written 'yyyy-MM-dd HH:mm:ss' in UTC; anything else gives null.

    Once the shape and the ranges of hours, minutes and seconds are checked by the pattern,
    the instant is counted directly from the day and the three fields, which is cheaper than
    a formatter and independent of the session time zone. An impossible day gives null.
    """
    day = F.substring(text, 1, 10).try_cast("date")
    seconds = (
        F.unix_date(day).cast("bigint") * SECONDS_PER_DAY
        + F.substring(text, 12, 2).cast("int") * 3600
        + F.substring(text, 15, 2).cast("int") * 60
        + F.substring(text, 18, 2).cast("int")
    )
    return F.when(text.rlike(ISO_SECOND), F.timestamp_seconds(seconds))


def parse_us_timestamp(text: Column) -> Column:
    """Instant of text written 'M/d/yyyy H:mm' in UTC; anything else, an impossible day too, gives null."""
    day = F.try_to_date(F.substring_index(text, " ", 1), "M/d/yyyy")
    hour, minute = (F.element_at(F.split(F.substring_index(text, " ", -1), ":"), i).try_cast("int") for i in (1, 2))
    seconds = F.unix_date(day).cast("bigint") * SECONDS_PER_DAY + hour * 3600 + minute * 60
    return F.when(text.rlike(US_MINUTE), F.timestamp_seconds(seconds))


def parse_any_timestamp(text: Column) -> Column:
    """Instant of text in either delivered form, 'yyyy-MM-dd HH:mm:ss' or 'M/d/yyyy H:mm'."""
    return F.coalesce(parse_utc_timestamp(text), parse_us_timestamp(text))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def shift_months(day: Column, months: int = 2) -> Column:
    """Add calendar months, clipping the day to the length of the target month."""
    return F.add_months(day, months)


def shift_days(day: Column, days: int = 30) -> Column:
    """Move a day by ``days`` (negative moves it earlier)."""
    return F.date_add(day, days)


def as_day(value: dt.date | str | Column | None) -> Column:
    """A day given as a date, ISO text or column; ``None`` means the UTC day of the run."""
    if value is None:
        return utc_day(F.current_timestamp())
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("date")


def as_instant(value: dt.datetime | Column | None) -> Column:
    """An instant given as a datetime or column; ``None`` means the start time of the run."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, Column):
        return value
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(value.timestamp() * 1_000_000)))


def age_in_days(day: Column, today: dt.date | str | Column | None = None) -> Column:
    """Days from ``day`` to ``today``."""
    return F.datediff(as_day(today), day)


def calendar_quarter(day: Column) -> Column:
    """Quarter of the year, 1 to 4."""
    return F.quarter(day)


def epoch_seconds(day: Column) -> Column:
    """Epoch seconds of the day's midnight, UTC."""
    return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY


def format_day(day: Column, pattern: str = "dd-MM-yyyy") -> Column:
    """A day written with a datetime pattern."""
    return F.date_format(day, pattern)


def time_bucket(ts: Column, size: str = "10 minutes") -> Column:
    """Epoch-aligned ``[start, end)`` bucket of an instant, as a struct; null for a null instant."""
    return F.window(ts, size)

"""Column expressions for dates and local time keys.

Epoch values are converted to wall-clock time in an explicit zone, so no result
depends on the JVM's zone or locale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone of the app-usage counters.
USAGE_ZONE = "Asia/Shanghai"

# Accepted layouts of a day written as text, tried in this order, each with the
# digit pattern it must match exactly.
DAY_FORMATS = (
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ("yyyy/MM/dd", r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"),
    ("yyyyMMdd", r"^[0-9]{8}$"),
)


def parse_day_strict(raw: Column) -> Column:
    """A date from text in one of ``DAY_FORMATS``; null when none fits a real date."""
    out = None
    for fmt, pattern in DAY_FORMATS:
        attempt = F.when(raw.rlike(pattern), F.try_to_date(raw, fmt))
        out = attempt if out is None else F.coalesce(out, attempt)
    return out


def local_time_from_millis(ms: Column, zone: str = USAGE_ZONE) -> Column:
    """Wall-clock ``timestamp_ntz`` in ``zone`` of an epoch-millisecond instant."""
    # The cast to timestamp_ntz renders the instant in the session zone, and
    # convert_timezone moves that wall-clock time from the session zone to ``zone``.
    return F.convert_timezone(None, F.lit(zone), F.timestamp_millis(ms).cast("timestamp_ntz"))


def local_keys(local: Column) -> dict[str, Column]:
    """The text keys of a local wall-clock time: hour, day, month and their parts."""
    return {
        "hour": F.date_format(local, "yyyyMMddHH"),
        "day": F.date_format(local, "yyyyMMdd"),
        "month": F.date_format(local, "yyyyMM"),
        "day_of_month": F.date_format(local, "dd"),
        "hour_of_day": F.date_format(local, "HH"),
        "minute": F.date_format(local, "mm"),
    }


def day_of_hour_key(hour_key: Column) -> Column:
    """The date of a ``yyyyMMddHH`` key."""
    return F.to_date(F.substring(hour_key, 1, 8), "yyyyMMdd")


def week_bounds(day: Column) -> tuple[Column, Column]:
    """Monday and Sunday of the Monday-to-Sunday week holding ``day``."""
    monday = F.date_trunc("week", day).cast("date")
    return monday, F.date_add(monday, 6)


def week_label(day: Column) -> Column:
    """``yyyy_ww`` of the week holding ``day``.

    With s the week's Sunday, the year is year(s) and the number is
    (day of year of s + 6) div 7, two digits: the week holding 1 January is week 1.
    """
    _, sunday = week_bounds(day)
    number = F.floor((F.dayofyear(sunday) + 6) / 7).cast("int")
    return F.concat(F.year(sunday).cast("string"), F.lit("_"), F.lpad(number.cast("string"), 2, "0"))


_TIME = "(?:[01][0-9]|2[0-3])", "[0-5][0-9]"
# Day, optionally with a time and milliseconds; or the digits alone of a day, hour or second.
EVENT_TIME_LAYOUTS = (
    rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?: {_TIME[0]}:{_TIME[1]}:{_TIME[1]}(?:[. ][0-9]{{3}})?)?\z"
    rf"|^[0-9]{{8}}(?:{_TIME[0]}(?:{_TIME[1]}{_TIME[1]})?)?\z")


def event_time_text(raw: Column) -> Column:
    """A text time in any of the ``EVENT_TIME_LAYOUTS`` as ``yyyy-MM-dd HH:mm:ss``, otherwise null.

    Missing parts are 00 and milliseconds are cut off. The value stays a text without a
    zone, so no clock change shifts it; days that the calendar lacks give null.
    """
    digits = F.rpad(F.substring(F.regexp_replace(raw, "[^0-9]", ""), 1, 14), 14, "0")

    def parts(mark: str, *places: tuple[int, int]) -> Column:
        return F.concat_ws(mark, *[F.substring(digits, start, length) for start, length in places])
    day, time = parts("-", (1, 4), (5, 2), (7, 2)), parts(":", (9, 2), (11, 2), (13, 2))
    real = raw.rlike(EVENT_TIME_LAYOUTS) & ~day.startswith("0000") & day.try_cast("date").isNotNull()
    return F.when(real, F.concat_ws(" ", day, time))

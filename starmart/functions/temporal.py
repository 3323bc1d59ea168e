"""Date and time expressions.

Feed timestamps are 12-hour text such as ``03/20/2023 07:05:40 AM`` with no
time zone.  They are parsed into ``timestamp_ntz`` values (wall-clock time), so
results never depend on the session time zone: a local time that a daylight
saving change skips is kept as written instead of being moved an hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of every date-time text in the feeds: month first, 12-hour clock.
DEFAULT_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"

# First and last day of the calendar dimension; dates outside get no date key.
CALENDAR_START = "1991-01-01"
CALENDAR_END = "2024-12-31"

# Strict shape of DEFAULT_TIME_FORMAT: two-digit month, day, hour, minute and
# second, four-digit year, AM or PM (either case, as Spark's parser accepts).
_STRICT_12H = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) ([AaPp][Mm])$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The parser as one SQL expression over column {c}: after the strict shape
# check every field sits at a fixed position, so plain substrings suffice.
_STRICT_12H_SQL = (
    "CASE WHEN {c} RLIKE '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [AaPp][Mm]$' "
    "AND try_cast(substr({c}, 12, 2) AS INT) BETWEEN 1 AND 12 "
    "THEN try_make_timestamp_ntz(try_cast(substr({c}, 7, 4) AS INT), try_cast(substr({c}, 1, 2) AS INT), "
    "try_cast(substr({c}, 4, 2) AS INT), "
    "try_cast(substr({c}, 12, 2) AS INT) % 12 + CASE WHEN upper(substr({c}, 21, 2)) = 'PM' THEN 12 ELSE 0 END, "
    "try_cast(substr({c}, 15, 2) AS INT), try_cast(substr({c}, 18, 2) AS INT)) END"
)


def parse_timestamp(c, fmt: str = DEFAULT_TIME_FORMAT) -> Column:
    """Parse text into a wall-clock ``timestamp_ntz``; NULL when it does not fit.

    For the feed format the text must match the pattern exactly (two-digit
    fields, hour 01-12, AM or PM); the fields are assembled with
    ``try_make_timestamp_ntz``, so no time zone takes part ('12 AM' is hour
    0, '12 PM' hour 12) and impossible dates such as 02/30 give NULL instead
    of an error.  Other patterns fall back to ``try_to_timestamp`` read as
    local wall-clock time.
    """
    if fmt != DEFAULT_TIME_FORMAT:
        return F.try_to_timestamp(_col(c), F.lit(fmt)).cast("timestamp_ntz")
    if isinstance(c, str):
        return F.expr(_STRICT_12H_SQL.format(c=f"`{c}`"))
    return _parse_column(c)


def _parse_column(c: Column) -> Column:
    """``parse_timestamp`` for an arbitrary column expression."""

    def part(i):
        return F.regexp_extract(c, _STRICT_12H, i).try_cast("int")

    ok = c.rlike(_STRICT_12H)
    hour12 = part(4)
    pm = F.upper(F.regexp_extract(c, _STRICT_12H, 7)) == "PM"
    hour24 = (hour12 % 12) + F.when(pm, 12).otherwise(0)
    built = F.try_make_timestamp_ntz(part(3), part(1), part(2), hour24, part(5), part(6))
    return F.when(ok & hour12.between(1, 12), built)


def date_parts(d) -> tuple[Column, Column, Column]:
    """Year, month and day of month as integers."""
    d = _col(d)
    return (
        F.year(d).cast("int"),
        F.month(d).cast("int"),
        F.dayofmonth(d).cast("int"),
    )


def time_parts(ts) -> tuple[Column, Column]:
    """Hour (0-23) and minute of a timestamp; seconds are dropped."""
    ts = _col(ts)
    return F.hour(ts).cast("int"), F.minute(ts).cast("int")


def season(d) -> Column:
    """Spanish season label of a date, by month and day (ends inclusive).

    primavera 20 Mar - 20 Jun, verano 21 Jun - 21 Sep, otoño 22 Sep - 20 Dec,
    invierno otherwise.
    """
    d = _col(d)
    md = F.month(d) * 100 + F.dayofmonth(d)
    return (
        F.when(md.between(320, 620), F.lit("primavera"))
        .when(md.between(621, 921), F.lit("verano"))
        .when(md.between(922, 1220), F.lit("otoño"))
        .otherwise(F.lit("invierno"))
    )


def format_clock(hour, minute) -> Column:
    """``HH:mm`` label of an hour and minute."""
    return F.format_string("%02d:%02d", _col(hour), _col(minute))


def format_date(d) -> Column:
    """Day-first ``dd/MM/yyyy`` label of a date."""
    return F.date_format(_col(d), "dd/MM/yyyy")


def timestamp_from_parts(y, mo, d, h, mi) -> Column:
    """Minute-precision wall-clock timestamp; NULL when any part is missing."""
    return F.try_make_timestamp_ntz(_col(y), _col(mo), _col(d), _col(h), _col(mi), F.lit(0))


def date_from_key(date_key, start: str = CALENDAR_START) -> Column:
    """The calendar day of a date key (days since ``start``)."""
    return F.date_add(F.lit(start).cast("date"), _col(date_key).cast("int"))


def date_to_key(d, start: str = CALENDAR_START, end: str = CALENDAR_END) -> Column:
    """Days since ``start`` for a date inside [start, end], else NULL."""
    day = _col(d).cast("date")
    inside = day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return F.when(inside, F.datediff(day, F.lit(start).cast("date")).cast("bigint"))


def crime_minute(time_key, date_key, start: str = CALENDAR_START) -> Column:
    """Rebuild the crime's wall-clock minute from its time and date keys."""
    day = date_from_key(date_key, start).cast("timestamp_ntz")
    return F.when(
        _col(time_key).isNotNull() & _col(date_key).isNotNull(),
        F.timestamp_add("MINUTE", _col(time_key), day),
    )


def local_to_utc(ts, tz: str) -> Column:
    """Read a wall-clock ``timestamp_ntz`` as local time in ``tz``; return UTC.

    A local time skipped by a spring change moves one hour later; a repeated
    autumn time takes its first occurrence (the rules of ``java.time``).
    """
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), _col(ts))


def minutes_between(start, end, tz: str | None = None) -> Column:
    """Signed, fractional minutes from ``start`` to ``end``.

    Without ``tz`` the difference is wall-clock time.  With ``tz`` both ends are
    read as local times in that zone and the elapsed real time is returned.
    """
    s, e = _col(start), _col(end)
    if tz is not None:
        s, e = local_to_utc(s, tz), local_to_utc(e, tz)
    return F.timestamp_diff("SECOND", s, e) / F.lit(60.0)


def convert_epoch(c, to: str) -> Column:
    """Convert between timestamps and epoch seconds or ISO text.

    ``to`` is one of ``seconds`` (timestamp -> epoch seconds), ``timestamp``
    (epoch seconds -> timestamp) or ``iso`` (timestamp -> ISO-8601 text).
    """
    c = _col(c)
    if to == "seconds":
        return F.unix_seconds(c.cast("timestamp"))
    if to == "timestamp":
        return F.timestamp_seconds(c)
    if to == "iso":
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    raise ValueError(f"unknown target {to!r}")

"""Date and time expressions.

Source timestamps are wall-clock values without a zone (``timestamp_ntz``).
Every expression here works on the stored wall time and gives the same answer
whatever the session time zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Indonesian short month labels, January to December.
MONTH_LABELS = ("Jan", "Feb", "Mar", "Apr", "Mei", "Jun", "Jul", "Agu", "Sep", "Okt", "Nov", "Des")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(c) -> Column:
    """Indonesian label of the month of ``c``; null for a null date."""
    return F.try_element_at(F.array(*[F.lit(m) for m in MONTH_LABELS]), F.month(_col(c)))


def day_start(c) -> Column:
    """The wall-clock midnight that starts the day of ``c`` (timestamp_ntz)."""
    return F.to_date(_col(c)).cast("timestamp_ntz")


def hour_start(c) -> Column:
    """The wall-clock start of the hour of ``c`` (timestamp_ntz)."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def timestamp_text(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of the stored wall time, fraction cut.

    A cast to text never consults the session zone for ``timestamp_ntz``,
    unlike ``date_format``; the first 19 characters drop the fraction
    without rounding.
    """
    return F.substring(_col(c).cast("string"), 1, 19)


def month_index(c) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    c = _col(c)
    return F.year(c) * 12 + F.month(c) - 1


def clock_seconds(c) -> Column:
    """Seconds of an ``HH:MM:SS`` duration text; hours may pass 24.

    Null for null or malformed text.
    """
    parts = F.split(F.trim(_col(c)), ":")
    h, m, s = (F.try_element_at(parts, F.lit(i)).try_cast("bigint") for i in (1, 2, 3))
    ok = (F.size(parts) == 3) & h.isNotNull() & m.isNotNull() & s.isNotNull() & (h >= 0) & \
        m.between(0, 59) & s.between(0, 59)
    return F.when(ok, h * 3600 + m * 60 + s)


def seconds_text(secs) -> Column:
    """Whole seconds as ``D days HH:MM:SS`` text; null stays null."""
    secs = _col(secs)

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")
    return F.concat(F.floor(secs / 86400).cast("string"), F.lit(" days "),
                    two(F.floor((secs % 86400) / 3600)), F.lit(":"),
                    two(F.floor((secs % 3600) / 60)), F.lit(":"), two(secs % 60))


def duration_text(c) -> Column:
    """An ``HH:MM:SS`` duration as ``D days HH:MM:SS`` text.

    ``08:30:00`` gives ``0 days 08:30:00`` and ``25:00:05`` gives
    ``1 days 01:00:05``; null or malformed input gives null.  Where a plan
    can, compute ``clock_seconds`` once as a column and apply
    ``seconds_text`` to it.
    """
    secs = clock_seconds(c)
    return F.when(secs.isNotNull(), seconds_text(secs))


def wall_time_instant(c) -> Column:
    """The wall time ``c`` read as UTC, as a zoned ``timestamp``.

    Streaming watermarks need a zoned timestamp; building it from the date
    parts with an explicit zone keeps distances between times equal to
    their wall-clock distances whatever the session zone is.
    """
    c = _col(c)
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            F.date_part(F.lit("SECOND"), c), F.lit("UTC"))


def wall_time_literal(value: dt.datetime) -> Column:
    """A Python wall time as ``timestamp_ntz``, the same in every time zone.

    ``F.lit`` would make it an instant in the session's zone, which a
    comparison with a zone-less column then shifts.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_timestamp(c, strict: bool = True) -> Column:
    """Text to a wall-clock ``timestamp_ntz``.

    Strict parsing fails the query on a value that is not a date or
    date-time; lenient parsing gives null instead.  Either way a value must
    start with ``yyyy-MM-dd``, so a time of day or a bare number never turns
    into a date.
    """
    c = _col(c)
    shaped = c.rlike(_DATE_PREFIX)
    if strict:
        bad = F.raise_error(F.concat(F.lit("not a date or date-time: "), c))
        return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).when(
            shaped, c.cast("timestamp_ntz")).otherwise(bad.cast("timestamp_ntz"))
    return F.when(shaped, c.try_cast("timestamp_ntz"))

"""Time conversions for epoch-millisecond event times.

Every result is computed in UTC from the epoch value itself, so it does not
depend on the session time zone: calendar parts come from a DATE built from
the day number, hours from integer arithmetic, and timestamp text from a
zone-less timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts_ms) -> Column:
    """Whole epoch seconds of an epoch-millisecond value (milliseconds dropped)."""
    return F.floor(_col(ts_ms).cast("long") / F.lit(1000)).cast("long")


def epoch_ms_to_timestamp(ts_ms) -> Column:
    """UTC timestamp of ``ts div 1000`` whole seconds."""
    return F.timestamp_seconds(epoch_seconds(ts_ms))


def epoch_ms_to_timestamp_ms(ts_ms) -> Column:
    """UTC timestamp of an epoch-millisecond value, milliseconds kept."""
    return F.timestamp_millis(_col(ts_ms).cast("long"))


def epoch_ms_to_seconds_text(ts_ms) -> Column:
    """Whole epoch seconds written as decimal digits."""
    return epoch_seconds(ts_ms).cast("string")


def utc_date(ts_ms) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(ts_ms).cast("long") / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour(ts_ms) -> Column:
    """UTC hour of day, 0-23, of an epoch-millisecond value."""
    return F.pmod(F.floor(_col(ts_ms).cast("long") / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int")


def utc_hour_start(ts_ms) -> Column:
    """Start of the UTC hour holding an epoch-millisecond value."""
    hour_no = F.floor(_col(ts_ms).cast("long") / F.lit(MS_PER_HOUR))
    return F.timestamp_seconds(hour_no * 3600)


def weekday_number(date_col) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(_col(date_col)) - 1).cast("int")


def calendar_parts(ts_ms) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, year and weekday (Sunday = 0), all UTC."""
    d = utc_date(ts_ms)
    return {
        "hour": utc_hour(ts_ms),
        "day": F.dayofmonth(d).cast("int"),
        "week": F.weekofyear(d).cast("int"),
        "month": F.month(d).cast("int"),
        "year": F.year(d).cast("int"),
        "weekday": weekday_number(d),
    }


def utc_text(ts_ms, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """UTC date-time text of the whole second of an epoch-millisecond value."""
    secs = epoch_seconds(ts_ms)
    local = F.timestamp_add("SECOND", secs, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.date_format(local, pattern)


def format_parse_timestamp(t, pattern: str) -> Column:
    """Format a timestamp with ``pattern`` and parse it back, dropping what the
    pattern leaves out (a lossy pattern loses those fields)."""
    return F.to_timestamp(F.date_format(_col(t), pattern), pattern)


def epoch_ms_to_datetime_text(ts_ms) -> Column:
    """UTC date-time text of an epoch-millisecond value with six fraction
    digits, or none when it falls on a whole second (NULL in, NULL out)."""
    c = _col(ts_ms).cast("long")
    local = F.timestamp_add("MILLISECOND", c, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.when(c.isNull(), F.lit(None)) \
        .when(F.pmod(c, F.lit(1000)) == 0, F.date_format(local, "yyyy-MM-dd HH:mm:ss")) \
        .otherwise(F.date_format(local, "yyyy-MM-dd HH:mm:ss.SSSSSS"))

"""Key, cast and flag expressions shared by the star-schema builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.functions.timefuncs import utc_text

# Placeholder values the hash-keyed fact uses for a play without a listener.
NO_USER_ID = -9999
NO_USER_TEXT = "-NOUSER-"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def user_id_int(user_id_text) -> Column:
    """Listener id text as an integer; '' and NULL give NULL, text that is not a
    number gives NULL rather than failing the job."""
    c = _col(user_id_text)
    return F.when(c == "", F.lit(None)).otherwise(c.try_cast("int")).cast("int")


def has_user(user_id_text) -> Column:
    """True when the listener id is neither NULL nor ''."""
    c = _col(user_id_text)
    return c.isNotNull() & (c != "")


def fill_default(col, value) -> Column:
    """Replace NULL with a fixed default value."""
    return F.coalesce(_col(col), F.lit(value))


def whole_seconds(seconds) -> Column:
    """Seconds truncated to a whole number (fraction dropped, towards zero)."""
    return _col(seconds).try_cast("long")


def whole_number_decimal(col, rounding: str = "trunc") -> Column:
    """Coerce a number to scale 0, truncating (default) or rounding half up."""
    c = _col(col)
    if rounding == "trunc":
        return c.try_cast("long").cast("decimal(18,0)")
    if rounding == "half_up":
        return F.round(c, 0).cast("decimal(18,0)")
    raise ValueError(f"unknown rounding {rounding!r}")


def songplay_hash(song_id, ts_ms, user_id_text) -> Column:
    """Hash key of a play: lowercase hex MD5 of the song id, the start second as
    ``yyyy-MM-dd HH:mm:ss`` (UTC) and the listener id text (``-NOUSER-`` when
    absent), joined with no separator.  A NULL song id gives NULL."""
    uid = _col(user_id_text)
    user_text = F.when(uid.isNull() | (uid == ""), F.lit(NO_USER_TEXT)).otherwise(uid)
    return F.md5(F.concat(_col(song_id), utc_text(ts_ms), user_text))


def case_flag(condition: Column) -> Column:
    """1 when a condition holds, else 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def cast_columns(df, types: dict[str, str], lenient: bool = True):
    """Cast columns to the given types; blank text becomes NULL first.

    With ``lenient`` a value that does not convert gives NULL instead of
    failing the job.
    """
    out = {}
    for name, type_name in types.items():
        c = F.col(name)
        src_type = dict(df.dtypes)[name]
        if src_type == "string" and type_name != "string":
            c = F.when(F.trim(c) == "", F.lit(None)).otherwise(c)
        out[name] = c.try_cast(type_name) if lenient else c.cast(type_name)
    return df.withColumns(out)


def typed_text(text: Column, kind: T.DataType) -> Column:
    """Text as a value of ``kind``; what does not convert gives NULL.  Whole-number
    columns take the integer part of a number with a fraction or exponent."""
    if isinstance(kind, (T.IntegerType, T.LongType)):
        return F.when(text.rlike(r"^-?\d+$"), text.try_cast(kind)).otherwise(text.try_cast("double").try_cast(kind))
    return text if isinstance(kind, T.StringType) else text.try_cast(kind)

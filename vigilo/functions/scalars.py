"""Scalar column expressions shared by every operator.

All helpers return ``pyspark.sql.Column`` objects built from built-in functions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
# 1970-01-01 was a Thursday; weeks start on Monday 1970-01-05.
MONDAY_OFFSET_MICROS = 4 * MICROS_PER_DAY

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_double(c: str | Column) -> Column:
    """True when a double is neither NULL, NaN nor +/-infinity."""
    x = col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def valid_double(c: str | Column) -> Column:
    """The value when valid, else NULL: NaN and infinities count as missing."""
    x = col(c)
    return F.when(is_valid_double(x), x)


def valid_value(c: str, dtype: T.DataType) -> Column:
    """Valid form of any column: doubles lose NaN and infinities, other types only NULL."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return valid_double(F.col(c).cast("double"))
    return F.col(c)


def safe_div(num: Column, den: Column) -> Column:
    """Division that gives NULL on a zero or NULL denominator."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def keyed_uniform(key: str | Column, salt: str) -> Column:
    """Deterministic uniform draw in [0, 1) keyed on a row key.

    The first 8 hex digits of md5(salt + key), read as an unsigned integer and divided by
    2^32. The same key always gives the same draw, whatever the partitioning, so planted
    faults are reproducible and repeats of a row get the same value.
    """
    digest = F.md5(F.concat(F.lit(salt), col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def seeded_salt(name: str, seed: int | None) -> str:
    """Salt text for a named draw: ``name:seed:`` (or ``name:`` without a seed)."""
    return f"{name}:{seed}:" if seed is not None else f"{name}:"


_GRAIN = re.compile(r"^\s*(\d+)\s+(minute|hour|day|week|month)s?\s*$", re.IGNORECASE)
_UNIT_MICROS = {
    "minute": 60 * MICROS_PER_SECOND,
    "hour": 3600 * MICROS_PER_SECOND,
    "day": MICROS_PER_DAY,
    "week": 7 * MICROS_PER_DAY,
}


def parse_granularity(text: str) -> tuple[int, str]:
    """Split a granularity such as ``'1 day'`` into (count, unit); raises on bad text."""
    m = _GRAIN.match(text or "")
    if not m or int(m.group(1)) <= 0:
        raise ValueError(f"unsupported granularity: {text!r}")
    return int(m.group(1)), m.group(2).lower()


def window_bounds(ts: str | Column, granularity: str) -> tuple[Column, Column]:
    """Start and end of the half-open tumbling window holding ``ts``, aligned in UTC.

    Minutes, hours and days align to the Unix epoch and weeks to Monday 00:00 UTC. The
    arithmetic is done on epoch microseconds, so the session time zone does not matter.
    Months run from the first day of a UTC calendar month to the next.
    """
    n, unit = parse_granularity(granularity)
    micros = F.unix_micros(col(ts).cast("timestamp"))
    if unit == "month":
        day = F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))
        month_index = F.year(day) * 12 + F.month(day) - 1
        start_index = month_index - F.pmod(month_index, F.lit(n))

        def month_start(idx: Column) -> Column:
            d = F.make_date(F.floor(idx / 12).cast("int"), (F.pmod(idx, F.lit(12)) + 1).cast("int"), F.lit(1))
            return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY))

        return month_start(start_index), month_start(start_index + n)
    width = n * _UNIT_MICROS[unit]
    offset = MONDAY_OFFSET_MICROS if unit == "week" else 0
    start = micros - F.pmod(micros - F.lit(offset), F.lit(width))
    return F.timestamp_micros(start), F.timestamp_micros(start + F.lit(width))


def utc_day(ts: str | Column) -> Column:
    """Timestamp truncated to its UTC day, independent of the session time zone."""
    return window_bounds(ts, "1 day")[0]


def utc_instant(text: str) -> Column:
    """A timestamp literal read as UTC whatever the session time zone (``'YYYY-MM-DD hh:mm:ss'``)."""
    return F.lit(text.strip().replace(" ", "T") + "Z").cast("timestamp")

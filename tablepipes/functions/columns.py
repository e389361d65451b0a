"""Scalar column expressions shared by the jobs.

All of them compile to JVM expressions, so they stay inside whole-stage code
generation; none of them is a Python UDF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole minutes, truncated toward zero (59 s -> 0, -90 s -> -1)."""
    return F.timestamp_diff("MINUTE", F.col(start) if isinstance(start, str) else start,
                            F.col(end) if isinstance(end, str) else end)


def whole_seconds(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole seconds, truncated toward zero."""
    return F.timestamp_diff("SECOND", F.col(start) if isinstance(start, str) else start,
                            F.col(end) if isinstance(end, str) else end)


def duration_text(start: Column, end: Column) -> Column:
    """A non-negative duration written ``'<m>m <s>s'``.

    Minutes never roll into hours (``'75m 3s'``) and fractions of a second are
    dropped.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    minutes = F.floor(micros / F.lit(MICROS_PER_MINUTE)).cast("long")
    seconds = F.floor(F.pmod(micros, F.lit(MICROS_PER_MINUTE)) / F.lit(MICROS_PER_SECOND)).cast("long")
    return F.concat(minutes.cast("string"), F.lit("m "), seconds.cast("string"), F.lit("s"))


def round_sig_figs(x: Column, digits: int) -> Column:
    """Round to ``digits`` significant figures (not decimal places); 0 and null pass through."""
    scale = F.pow(F.lit(10.0), F.lit(digits - 1) - F.floor(F.log10(F.abs(x))))
    return F.when(x.isNull(), F.lit(None).cast("double")) \
        .when(x == 0, F.lit(0.0)) \
        .otherwise(F.round(x * scale) / scale)


def mask_characters(x: Column) -> Column:
    """Replace every code point except the line feed with ``*``; null stays null."""
    return F.regexp_replace(x.cast("string"), r"[^\n]", "*")


def parse_flag(x: Column) -> Column:
    """``TRUE``/``FALSE`` text (any case) as a boolean; anything else is null."""
    upper = F.upper(x)
    return F.when(upper == "TRUE", F.lit(True)).when(upper == "FALSE", F.lit(False)) \
        .otherwise(F.lit(None).cast("boolean"))


_EPOCH = "1970-01-01 00:00:00"


def utc_instant(text: Column) -> Column:
    """ISO-8601 text with ``Z`` or an offset, as a UTC ``timestamp_ntz``.

    The text is read as an instant (so ``10:00+01:00`` is ``09:00Z``) and its
    microseconds since the epoch are added to the ``timestamp_ntz`` epoch.
    That is exact arithmetic, so the result does not depend on the session
    time zone.  Unreadable text gives null.
    """
    return utc_wall_time(F.try_to_timestamp(text))


def utc_wall_time(instant: Column) -> Column:
    """A ``timestamp`` instant as its UTC wall time (``timestamp_ntz``), whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(_EPOCH).cast("timestamp_ntz"))


def micros_since_epoch(ntz: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz`` wall time, whatever the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ntz)


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a naive ``datetime`` (wall time kept as written), or null."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def calendar_date(text: Column) -> Column:
    """Text written ``YYYY-MM-DD`` as a date; null for other text and for days that do not exist."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def any_differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, null-safely (null vs value differs, null vs null does not)."""
    return reduce(lambda a, b: a | b, [~l.eqNullSafe(r) for l, r in zip(left, right)])

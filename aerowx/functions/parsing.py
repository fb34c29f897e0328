"""Column parsers for the feed's text forms. All are JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp text layout of surrogate keys, e.g. 20250101T005600.
KEY_TIME_FORMAT = "yyyyMMdd'T'HHmmss"
# How a full instant begins.
DATE_AND_TIME = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"
# Epoch seconds beyond this overflow a timestamp's microseconds.
MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def instant(col: Column | str) -> Column:
    """ISO-8601 text (``2025-01-01T00:56:00.000Z``) to a UTC timestamp.

    Unparsable, empty or NULL text gives NULL instead of failing the job, and
    so does text without both a date and a time: a cast alone would take
    ``12:30`` for half past twelve today.
    """
    c = _c(col)
    return F.when(c.rlike(DATE_AND_TIME), c.try_cast("timestamp"))


def rounded_int(col: Column | str) -> Column:
    """A number, or text holding one, rounded half away from zero to int.

    ``'7.6'`` gives 8, ``'270'`` 270; ``'VRB'`` or other text gives NULL.
    """
    return F.round(_c(col).try_cast("double")).try_cast("int")


def as_double(col: Column | str) -> Column:
    return _c(col).try_cast("double")


def observed_visibility(col: Column | str) -> Column:
    """Observation visibility text to statute miles.

    Exactly ``10+`` is 10.0; other numeric text is its value with no cap
    (15 stays 15); anything else (``6+``, ``1/2``, ``P6``) is NULL.
    """
    c = _c(col)
    return F.when(c == F.lit("10+"), F.lit(10.0)).otherwise(c.try_cast("double"))


def forecast_visibility(col: Column | str) -> Column:
    """Forecast visibility text to miles: any value containing ``+`` is 10.0."""
    c = _c(col)
    return F.when(c.contains("+"), F.lit(10.0)).otherwise(c.try_cast("double"))


def epoch_timestamp(col: Column | str) -> Column:
    """Epoch seconds to a timestamp; NULL if they are NULL or out of range."""
    c = _c(col)
    return F.when(F.abs(c) <= F.lit(MAX_EPOCH_SECONDS), F.timestamp_seconds(c))


def is_json_array_text(col: Column | str) -> Column:
    """True when the text's first non-blank character opens a JSON array.

    ``from_json`` with an array schema wraps a lone object into a one-element
    array, so array-ness has to be decided on the text itself.
    """
    return F.coalesce(_c(col).rlike(r"^\s*\["), F.lit(False))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end`` (microsecond exact)."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(3_600_000_000.0)


def key_time(col: Column | str) -> Column:
    """Timestamp rendered for surrogate keys (``yyyyMMdd'T'HHmmss``)."""
    return F.date_format(_c(col), KEY_TIME_FORMAT)

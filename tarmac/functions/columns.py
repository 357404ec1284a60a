"""Column helpers: exact means, UTC calendar buckets, whitespace and labels.

Calendar buckets are computed from epoch microseconds, so they are UTC whatever
the session time zone is, and they stay plain integer arithmetic inside
whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Characters Python's str.strip() removes that matter in feeds: spaces, tabs, line breaks.
_EDGE_SPACE = r"^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim spaces, tabs and line breaks from both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def ratio(num, den) -> Column:
    """num / den as double, NULL when the denominator is zero or NULL."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def exact_mean(c) -> Column:
    """Mean of the non-NULL values as double, from an exact sum.

    ``avg`` over a decimal keeps a fixed number of digits; summing exactly and
    dividing once gives the double a database would return.
    """
    return ratio(F.sum(col_(c)), F.count(col_(c)))


def utc_hour(ts) -> Column:
    """Hour bucket of a timestamp as whole hours since the epoch (UTC)."""
    return F.floor(F.unix_micros(col_(ts)) / MICROS_PER_HOUR)


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / MICROS_PER_DAY).cast("int"))


def utc_text(ts, pattern: str) -> Column:
    """Format a timestamp's UTC wall-clock time; ``pattern`` may use yyyy, MM, dd, HH, mm and ss.

    The text is taken from a timestamp without a zone: one shifted within the session's zone would
    fall into the hour that daylight saving skips.
    """
    micros = F.unix_micros(col_(ts))
    day = F.floor(micros / MICROS_PER_DAY).cast("int")
    second = ((micros - day.cast("long") * MICROS_PER_DAY) / MICROS_PER_SECOND).cast("decimal(18,6)")
    text = (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(day, secs=second)).cast("string")
    places = {"yyyy": (1, 4), "MM": (6, 2), "dd": (9, 2), "HH": (12, 2), "mm": (15, 2), "ss": (18, 2)}
    parts = re.findall("yyyy|MM|dd|HH|mm|ss|.", pattern.replace("'", ""))
    return F.concat(*[F.substring(text, *places[x]) if x in places else F.lit(x) for x in parts])


def epoch_seconds(ts) -> Column:
    """Unix time in seconds, as double with microsecond precision."""
    return F.unix_micros(col_(ts)) / float(MICROS_PER_SECOND)


def label_key(labels) -> Column:
    """A groupable, order-independent key for a label map (maps cannot be grouped)."""
    return F.array_sort(F.map_entries(col_(labels)))


def label_map(key) -> Column:
    """Turn a key built by :func:`label_key` back into a map."""
    return F.map_from_entries(col_(key))


def label(labels, name: str) -> Column:
    """Value of one label, the empty text when it is missing."""
    return F.coalesce(F.try_element_at(col_(labels), F.lit(name)), F.lit(""))

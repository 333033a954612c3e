"""Timestamp parsing for the blog's text dates.

A valid value is ``yyyy-MM-dd`` (midnight), ``yyyy-MM-dd HH:mm:ss`` or
``yyyy-MM-ddTHH:mm:ss``, optionally with fractional seconds, naming a real
calendar date and time.  Values are wall-clock time with no zone, so the
result type is ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes; year 0000 does not exist in the Gregorian calendar.
TIMESTAMP_SHAPE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"


def parse_timestamp(text: Column | str) -> Column:
    """Lenient parse: NULL, '' and every invalid value give NULL.

    The shape test keeps Spark's own, wider cast grammar (trimming, zones,
    short years) out; the cast then rejects impossible dates such as Feb 30.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(TIMESTAMP_SHAPE), text.try_cast("timestamp_ntz"))


def timestamp_outcome(text: Column | str) -> Column:
    """'null' for NULL or '', 'ok' for a valid timestamp, 'error' otherwise."""
    text = F.col(text) if isinstance(text, str) else text
    return (F.when(text.isNull() | (text == ""), F.lit("null"))
            .when(parse_timestamp(text).isNotNull(), F.lit("ok"))
            .otherwise(F.lit("error")))


def is_unparseable(text: Column | str) -> Column:
    """True for a value that strict parsing rejects (neither NULL, '' nor valid)."""
    return timestamp_outcome(text) == "error"


def date_parts(ts: Column, prefix: str) -> dict[str, Column]:
    """``<prefix>_year``, ``_month`` and ``_day`` as bigint, NULL with the timestamp."""
    return {
        f"{prefix}_year": F.year(ts).cast("bigint"),
        f"{prefix}_month": F.month(ts).cast("bigint"),
        f"{prefix}_day": F.dayofmonth(ts).cast("bigint"),
    }

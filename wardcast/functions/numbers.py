"""Lenient number parsing and counting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardcast.functions.text import strip_ws


# A decimal number; the cast alone would also take type suffixes and the names of special values.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9][0-9]?)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_number(c) -> Column:
    """Read decimal text as a double; anything else, such as ``50d`` or ``NaN``, gives null."""
    text = strip_ws(_col(c))
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def year_from_period(c) -> Column:
    """Year from the first four digits of a YYYYMM stamp."""
    return F.substring(_col(c).cast("string"), 1, 4).try_cast("int")


def age_band_floor(c, over_label: str = "Más de 99 años", over_value: int = 99) -> Column:
    """Lower bound of an insurer age band such as ``'05 a 09 años'``.

    The open top band gives ``over_value``; unknown labels (``'S.I.'``,
    ``'Sin información'``) have no leading number and give null.
    """
    text = strip_ws(_col(c))
    lead = F.regexp_extract(text, r"^(\d+)", 1)
    return (
        F.when(text == F.lit(over_label), F.lit(over_value))
        .otherwise(F.nullif(lead, F.lit("")).try_cast("int"))
    )


def duration_hours(c) -> Column:
    """Hours from the token after the days, ``HH:MM:SS``, of a ``'0 days HH:MM:SS'`` duration text.

    Hours may exceed 23 and seconds may carry a fraction; the day count in
    front is not added.  A null text, or one without such a token, gives null.
    """
    pattern = r"^(\d+):([0-5]\d):([0-5]\d(?:\.\d+)?)$"
    text = F.get(F.split(_col(c), " "), F.lit(2))
    h = F.regexp_extract(text, pattern, 1)
    m = F.regexp_extract(text, pattern, 2)
    s = F.regexp_extract(text, pattern, 3)
    return F.when(
        text.isNotNull() & text.rlike(pattern),
        h.cast("double") + m.cast("double") / 60.0 + s.cast("double") / 3600.0,
    )


def distinct_with_null(c) -> Column:
    """Distinct values of ``c``, counting a null as one more value when present."""
    return F.count_distinct(_col(c)) + F.max(F.when(_col(c).isNull(), 1).otherwise(0))

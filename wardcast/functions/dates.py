"""Date expressions independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _session_tz() -> str:
    spark = SparkSession.getActiveSession()
    if spark is None:
        return "UTC"
    return spark.conf.get("spark.sql.session.timeZone", "UTC")


def utc_date(c) -> Column:
    """Calendar date of an instant, read in UTC whatever the session zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.to_date(F.to_utc_timestamp(col, _session_tz()))


def iso_date(c) -> Column:
    """Parse ``YYYY-MM-DD`` text; anything else, or an impossible date, is null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}$"), col.try_cast("date"))

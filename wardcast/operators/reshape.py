"""Reshaping: wide year columns to long rows, list items, year pivots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions.text import strip_ws


def unpivot_years(df: DataFrame, ids: list[str], prefix: str, years: list[int],
                  value_name: str = "value") -> DataFrame:
    """Melt ``<prefix><year>`` columns into ``(ids..., year, value)`` rows."""
    cols = [f"{prefix}{y}" for y in years if f"{prefix}{y}" in df.columns]
    long = df.unpivot(ids, cols, "year_label", value_name)
    return long.select(
        *ids,
        F.substring(F.col("year_label"), len(prefix) + 1, 4).cast("int").alias("year"),
        F.col(value_name),
    )


def unpivot_labels(df: DataFrame, ids: list[str], cells: str, pattern: str, parts: list[str],
                   value_name: str = "value") -> DataFrame:
    """One row per non-null cell whose column label matches ``pattern`` as a whole.

    ``cells`` is a map from column label to text.  Each group of the pattern
    becomes a text column named in ``parts``, such as sex and year from
    ``'HOMBRES 2017'``.
    """
    whole = f"^(?:{pattern})$"
    rows = df.select(*ids, F.explode(cells).alias("_label", value_name)).where(F.col("_label").rlike(whole) & F.col(value_name).isNotNull())
    return rows.select(*ids, *(F.regexp_extract("_label", whole, i).alias(name) for i, name in enumerate(parts, 1)), value_name)


def split_items(c, sep: str = ",") -> Column:
    """Split a list text on ``sep`` and trim each item, dropping empty items."""
    col = F.col(c) if isinstance(c, str) else c
    return F.filter(F.transform(F.split(col, sep), lambda x: strip_ws(x)), lambda x: x != "")


def pivot_years(df: DataFrame, keys: list[str], value: str, years: list[int],
                prefix: str) -> DataFrame:
    """Pivot ``value`` by year with explicit year values (no discovery job).

    Meant for tables with one row per key and year; a missing year is null.
    """
    return (
        df.groupBy(*keys)
        .pivot("year", years)
        .agg(F.max(value))
        .select(*keys, *[F.col(str(y)).alias(f"{prefix}{y}") for y in years])
    )


def year_grid(spark, years: list[int]) -> DataFrame:
    """A one-column table of years."""
    return spark.range(min(years), max(years) + 1).select(F.col("id").cast("int").alias("year")).where(
        F.col("year").isin(years)
    )

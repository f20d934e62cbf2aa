"""Operators that look across rows of a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_positive_at_year(df: DataFrame, keys: list[str], value: str, year: int,
                          year_col: str = "year") -> DataFrame:
    """Keep a whole series only if its value in ``year`` is above 0."""
    w = Window.partitionBy(*keys)
    at = F.max(F.when(F.col(year_col) == year, F.col(value))).over(w)
    return df.withColumn("_at_year", at).where(F.coalesce(F.col("_at_year") > 0, F.lit(False))).drop("_at_year")


def with_total(df: DataFrame, label_col: str, label: str, group_cols: list[str],
               sums: list[str], nulls: list[str] | None = None) -> DataFrame:
    """Append one total row per ``group_cols`` holding the sums of ``sums``."""
    totals = df.groupBy(*group_cols).agg(*[F.sum(c).alias(c) for c in sums])
    totals = totals.withColumn(label_col, F.lit(label))
    for c in nulls or []:
        totals = totals.withColumn(c, F.lit(None).cast(df.schema[c].dataType))
    return df.unionByName(totals, allowMissingColumns=True).select(*df.columns)


def forward_fill(df: DataFrame, keys: list[str], order: str, columns: list[str], block_rows: int = 100_000) -> DataFrame:
    """Replace nulls in ``columns`` by the last value above them, in the order of the row number ``order``.

    Rows are filled within blocks of ``block_rows`` numbers.  What a block takes
    over from those before it comes from one row per block, so a long series is
    spread over many tasks.  Nulls before the first value stay.
    """
    blocks = df.withColumn("_block", F.floor(F.col(order) / block_rows))
    above = Window.partitionBy(*keys, "_block").orderBy(order)
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    last = blocks.groupBy(*keys, "_block").agg(*(F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in columns))
    carried = last.select(*(F.col(k).alias(f"_key_{k}") for k in keys), F.col("_block").alias("_of_block"),
                          *(F.last(c, ignorenulls=True).over(before).alias(f"_carried_{c}") for c in columns))
    same = F.col("_block") == F.col("_of_block")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    filled = {c: F.coalesce(F.last(c, ignorenulls=True).over(above), F.col(f"_carried_{c}")) for c in columns}
    return blocks.join(carried, same).select(*(filled[c].alias(c) if c in filled else F.col(c) for c in df.columns))

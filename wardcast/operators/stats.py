"""Descriptive statistics as native aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def describe(value: str, count_name: str = "n", quantiles=(0.25, 0.5, 0.75),
             with_min: bool = True, with_mean: bool = True, with_std: bool = True,
             with_max: bool = True, integral: bool = False) -> list[Column]:
    """count, mean, sample std, min, linear-interpolated quantiles and max.

    Quantiles use the exact ``percentile`` aggregate, which interpolates
    between order statistics (values 1, 2, 3, 10 give 4.75 at 0.75) and keeps
    one counter per distinct value of the group, so it stays small for counts.
    """
    v = F.col(value)
    out = [F.count(v).alias(count_name)]
    if with_mean:
        out.append(F.avg(v).cast("double").alias("mean"))
    if with_std:
        out.append(F.stddev_samp(v).alias("std"))
    if with_min:
        out.append((F.min(v).cast("bigint") if integral else F.min(v).cast("double")).alias("min"))
    for q in quantiles:
        out.append(F.percentile(v, q).cast("double").alias(f"p{int(round(q * 100))}"))
    if with_max:
        out.append((F.max(v).cast("bigint") if integral else F.max(v).cast("double")).alias("max"))
    return out

"""Quick sizing of the history: approximate distinct patients, quantiles, top items, lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.dates import utc_date

# Patient-level sources and the column holding each one's year.
PATIENT_SOURCES: tuple[tuple[str, str], ...] = (
    ("discharges", "discharge_year"),
    ("surgeries", "surgery_year"),
    ("visits", "visit_year"),
    ("exams", "exam_year"),
    ("emergency_visits", "visit_year"),
)


def approx_distinct_patients(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct patients and exact rows per source and year."""
    frames = []
    for name, year_col in PATIENT_SOURCES:
        df = tables[name]
        frames.append(df.select(F.lit(name).alias("source"), F.col(year_col).alias("year"), "patient_id"))
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    agg = rows.groupBy("source", "year").agg(
        F.approx_count_distinct("patient_id", rsd).alias("est"),
        F.count(F.lit(1)).alias("rows"),
        F.count("patient_id").alias("_ids"),
    )
    patients = F.when(F.col("_ids") > 0, F.greatest(F.col("est"), F.lit(1))).otherwise(F.lit(0))
    return agg.select("source", F.col("year").cast("int"), patients.cast("bigint").alias("patients"),
                      F.col("rows").cast("bigint"))


def approx_exam_quantiles(per_user: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p75 of exams per user (an observed value) with exact user counts."""
    return per_user.groupBy("feed", "item", "setting", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
        F.percentile_approx("exams", 0.75, accuracy).cast("double").alias("p75"),
    )


def top_exam_items(exams: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` items with the most rows; counts are exact (a partial aggregate per item)."""
    counts = exams.groupBy("item").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("item").asc_nulls_last()).limit(k)
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("rows").desc(), F.col("item").asc_nulls_last())
    return top.select(F.row_number().over(w).alias("rank"), "item", F.col("rows").cast("bigint"))


def late_record_report(visits: DataFrame, er: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Rows, late rows and the longest lag per source and event month."""
    v = visits.select(F.lit("visits").alias("source"), F.col("visit_date").alias("event_date"), "recorded_at")
    e = er.select(F.lit("emergency_visits").alias("source"), utc_date("arrived_at").alias("event_date"), "recorded_at")
    rows = v.unionByName(e).withColumn("lag", F.datediff(utc_date("recorded_at"), F.col("event_date")))
    return rows.groupBy("source", F.trunc("event_date", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("lag") > late_after_days).cast("bigint").alias("late_rows"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )

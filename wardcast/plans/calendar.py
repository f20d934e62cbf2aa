"""Working calendar: working days and hours per year, less public holidays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.params import PlanningParams


def working_days(holidays: DataFrame, p: PlanningParams) -> DataFrame:
    """Weekdays and Saturdays per year that are not public holidays.

    Dates come from ``sequence`` over each year (1 January to 31 December);
    holidays are removed with an anti-join, so a date listed twice counts once.
    """
    spark = holidays.sparkSession
    years = spark.range(p.first_year, p.last_year + 1).select(F.col("id").cast("int").alias("year"))
    days = years.select(
        "year",
        F.explode(F.sequence(F.make_date("year", F.lit(1), F.lit(1)), F.make_date("year", F.lit(12), F.lit(31)))).alias("d"),
    )
    off = holidays.select(F.col("holiday_date").alias("d")).where(F.col("d").isNotNull()).distinct()
    work = days.join(off, "d", "left_anti")
    wd = F.weekday("d")
    agg = work.groupBy("year").agg(
        F.count_if(wd < 5).cast("int").alias("weekdays"), F.count_if(wd == 5).cast("int").alias("saturdays")
    )
    return years.join(agg, "year", "left").select(
        "year", F.coalesce("weekdays", F.lit(0)).alias("weekdays"), F.coalesce("saturdays", F.lit(0)).alias("saturdays")
    )


def working_hours(days: DataFrame, p: PlanningParams) -> DataFrame:
    """Yearly hours of a theatre (weekdays and Saturdays) and of a consultation room."""
    return days.select(
        "year",
        (F.lit(p.theatre_hours_weekday) * F.col("weekdays") + F.lit(p.theatre_hours_saturday) * F.col("saturdays"))
        .cast("double").alias("theatre_hours"),
        (F.lit(p.room_hours_weekday) * F.col("weekdays")).cast("double").alias("room_hours"),
    )

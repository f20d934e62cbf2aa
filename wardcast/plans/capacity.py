"""The whole hospital in one table: what every kind of resource needs in the planning years."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.params import PlanningParams
from wardcast.plans.cases import INPATIENT, SURGICAL


def beds_from_metrics(pathways: DataFrame, metrics: DataFrame, p: PlanningParams) -> DataFrame:
    """Beds per tracer and planning year from completed tracer metrics; null where a metric is missing."""
    cases = pathways.where((F.col("pathway") == INPATIENT) & F.col("year").isin(*p.planning_years)).select("tracer_code", "year", "cases")
    bed_days = F.col("cases") * F.col("per_patient") * F.col("mean_stay")
    return cases.join(metrics, "tracer_code", "left").select(
        "tracer_code", "year", "cases", "per_patient", "mean_stay", (bed_days / p.days_per_year * p.occupancy_gross_up).alias("beds"))


def theatres_from_metrics(pathways: DataFrame, metrics: DataFrame, hours: DataFrame, p: PlanningParams) -> DataFrame:
    """Theatres per tracer and planning year, with room for demand outside the tracers; null where a metric is missing."""
    cases = pathways.where((F.col("pathway") == SURGICAL) & F.col("year").isin(*p.planning_years)).select("tracer_code", "year", "cases")
    used = F.col("cases") * F.col("ops_per_patient") * F.col("hours_per_operation")
    return cases.join(metrics, "tracer_code", "left").join(hours.select("year", "theatre_hours"), "year", "left").select(
        "tracer_code", "year", "cases", "ops_per_patient", "hours_per_operation", (F.try_divide(used, F.col("theatre_hours")) / p.theatre_coverage).alias("theatres"))


def capacity_plan(amounts: dict[str, DataFrame], p: PlanningParams) -> DataFrame:
    """Sum each resource's rows (``year``, ``amount``) per planning year; 0 where there is nothing to sum."""
    named = [rows.select(F.lit(name).alias("resource"), F.col("year").cast("int").alias("year"), F.col("amount").cast("double").alias("amount")) for name, rows in amounts.items()]
    rows = reduce(DataFrame.unionByName, named)
    none = rows.sparkSession.createDataFrame([(name, year, 0.0) for name in amounts for year in p.planning_years], rows.schema)
    return rows.where(F.col("year").isin(*p.planning_years)).unionByName(none).groupBy("resource", "year").agg(F.sum("amount").alias("amount"))

"""Checks of the history tables before anything is planned with them.

Every table is reduced to its different rows, each with its number of copies;
the rows that fail a check are saved with the names of those checks, and
counted per year beside all rows of the year.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.dates import iso_date
from wardcast.functions.numbers import duration_hours
from wardcast.params import PlanningParams
from wardcast.plans.emergency import triage_category
from wardcast.plans.outpatient import clinic_key, specialty_lookup
from wardcast.plans.support import exam_setting, has_item

YEAR_COLUMNS = {"discharges": "discharge_year", "surgeries": "surgery_year", "visits": "visit_year", "exams": "exam_year", "emergency_visits": "visit_year"}
# All checks of each table, in the order in which a faulty row names them.
CHECKS = {
    "discharges": ("repeated", "no_patient", "no_diagnosis", "ends_early", "stay_differs"),
    "surgeries": ("repeated", "no_patient", "no_date", "no_duration"),
    "visits": ("repeated", "no_patient", "unknown_clinic"),
    "exams": ("repeated", "no_patient", "no_setting", "unknown_patient"),
    "emergency_visits": ("repeated", "no_patient", "no_triage"),
}


def _different_rows(table: DataFrame) -> DataFrame:
    """Each different row once, with its ``copies`` and how many of them repeat an id (the first column).

    Both are found in one order of the rows of an id, so whole rows are shuffled and sorted once.
    """
    row_id, *others = table.columns
    same_id = Window.partitionBy(row_id).orderBy(*others)
    copies = F.count("*").over(same_id.rangeBetween(Window.currentRow, Window.currentRow))
    rows = table.select("*", copies.alias("copies"), F.rank().over(same_id).alias("_rank"), F.row_number().over(same_id).alias("_number"))
    repeats = F.col("copies") - F.when(F.col("_rank") == 1, 1).otherwise(0)
    return rows.where("_number = _rank").select(*table.columns, "copies", repeats.alias("repeats"))


def _conditions(source: str, p: PlanningParams) -> dict[str, Column]:
    stay = F.date_diff("discharge_date", "admit_date")
    return {
        "discharges": {"no_diagnosis": F.col("dx").isNull(), "ends_early": stay < 0, "stay_differs": ~F.col("los_days").eqNullSafe(stay)},
        "surgeries": {"no_date": iso_date("op_date").isNull(), "no_duration": duration_hours("total_time").isNull()},
        "visits": {"unknown_clinic": (F.col("kind") == "medical") & F.col("_found").isNull()},
        "exams": {"no_setting": has_item() & exam_setting().isNull(), "unknown_patient": F.col("patient_id").isNotNull() & F.col("_found").isNull()},
        "emergency_visits": {"no_triage": triage_category(p) == p.uncategorised},
    }[source] | {"repeated": F.col("repeats") > 0, "no_patient": F.col("patient_id").isNull()}


def faulty_rows(tables: Mapping[str, DataFrame], portfolio: DataFrame, p: PlanningParams) -> dict[str, DataFrame]:
    """The faulty rows of each history table, with ``copies``, ``repeats`` and the ``faults`` they have."""
    others = [df.select("patient_id") for name, df in tables.items() if name != "exams"]
    patients = reduce(DataFrame.unionByName, others).where("patient_id is not null").distinct()
    found = {
        "visits": (specialty_lookup(portfolio, "medical").select(F.col("_key").alias("_found")), clinic_key("unit_desc")),
        "exams": (patients.select(F.col("patient_id").alias("_found")), F.col("patient_id")),
    }
    result = {}
    for source, table in tables.items():
        rows = _different_rows(table)
        if source in found:
            known, key = found[source]
            rows = rows.withColumn("_key", key).join(known, F.col("_key") == F.col("_found"), "left")
        conditions = _conditions(source, p)
        faults = F.array_compact(F.array(*(F.when(conditions[check], F.lit(check)) for check in CHECKS[source])))
        result[source] = rows.withColumn("faults", faults).where(F.size("faults") > 0).select(*table.columns, "copies", "repeats", "faults")
    return result


def count_faults(tables: Mapping[str, DataFrame], faulty: Mapping[str, DataFrame]) -> DataFrame:
    """Faulty and all rows per table, check and year; 0 where no row of the year fails."""
    counts = []
    for source, table in tables.items():
        year = F.col(YEAR_COLUMNS[source]).alias("year")
        total = table.groupBy(year).agg(F.count("*").alias("total")).withColumn("check", F.explode(F.array(*map(F.lit, CHECKS[source]))))
        found = faulty[source].select(year, "copies", "repeats", F.explode("faults").alias("check")).groupBy("year", "check").agg(
            F.sum(F.when(F.col("check") == "repeated", F.col("repeats")).otherwise(F.col("copies"))).alias("faulty"))
        counts.append(total.join(found, ["year", "check"], "left").select(
            F.lit(source).alias("source"), "check", "year", F.coalesce("faulty", F.lit(0).cast("bigint")).alias("faulty"), "total"))
    return reduce(DataFrame.unionByName, counts)

"""What the hospital's own history says about each tracer: planning metrics, and cases that past years really had."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.params import PlanningParams
from wardcast.plans.cases import INPATIENT


def tracer_metrics(rates: DataFrame, summary: DataFrame, per_patient: DataFrame, durations: DataFrame, p: PlanningParams) -> DataFrame:
    """Bed and theatre metrics per tracer, with expert values and those borrowed from a similar diagnosis.

    Expert operations per patient replace measured ones.  A tracer with a donor
    then takes all metrics of it, which aren't passed on.
    """
    stays = summary.where("period = 'total'").select(F.col("group_code").alias("tracer_code"), "per_patient", "mean_stay")
    operations = per_patient.where(F.col("year") == p.operations_reference_year).select(F.col("group_code").alias("tracer_code"), F.col("p75").alias("measured"))
    hours = durations.select(F.col("group_code").alias("tracer_code"), F.col("p75_hours").alias("hours_per_operation"))
    expert, donor = F.lit(None).cast("double"), F.lit(None).cast("string")
    for code, value in p.expert_operations:
        expert = F.when(F.col("tracer_code") == code, F.lit(float(value))).otherwise(expert)
    for code, source in p.metric_donors:
        donor = F.when(F.col("tracer_code") == code, F.lit(source)).otherwise(donor)
    own = rates.select("tracer_code").distinct().join(stays, "tracer_code", "left").join(operations, "tracer_code", "left").join(hours, "tracer_code", "left")
    own = own.select("tracer_code", F.struct("per_patient", "mean_stay", F.coalesce(expert, "measured").alias("ops_per_patient"), "hours_per_operation",
                                             expert.isNotNull().alias("is_expert")).alias("own"))
    donors = own.select(F.col("tracer_code").alias("donor"), F.col("own").alias("borrowed")).where(F.col("donor").isin([source for _, source in p.metric_donors]))
    chosen = own.withColumn("wanted", donor).join(donors, F.col("wanted") == F.col("donor"), "left").withColumn("used", F.coalesce("borrowed", "own"))
    return chosen.select("tracer_code", "used.per_patient", "used.mean_stay", "used.ops_per_patient", "used.hours_per_operation", "donor", "used.is_expert")


def backtest_cases(pathways: DataFrame, metrics: DataFrame, p: PlanningParams) -> DataFrame:
    """Projected inpatient cases beside the patients really discharged, per tracer and past year.

    A tracer with either in any of these years has a row for each year.
    """
    none = F.lit(0).cast("bigint")
    projected = pathways.where(F.col("pathway") == INPATIENT).select("tracer_code", "year", "cases", none.alias("patients"), none.alias("discharges"))
    seen = metrics.select(F.col("group_code").alias("tracer_code"), "year", F.lit(0.0).alias("cases"), "patients", "discharges")
    both = projected.unionByName(seen).where(F.col("year").isin(*p.backtest_years)).groupBy("tracer_code", "year").agg(
        *(F.sum(c).alias(c) for c in ("cases", "patients", "discharges")))
    values = F.struct("cases", "patients", "discharges")
    by_year = both.groupBy("tracer_code").agg(*(F.max(F.when(F.col("year") == y, values)).alias(f"y{y}") for y in p.backtest_years))
    filled = [F.struct(F.lit(y).alias("year"), F.coalesce(f"y{y}.cases", F.lit(0.0)).alias("cases"),
                       *(F.coalesce(f"y{y}.{c}", none).alias(c) for c in ("patients", "discharges"))) for y in p.backtest_years]
    rows = by_year.select("tracer_code", F.inline(F.array(*filled)))
    return rows.withColumn("ratio", F.try_divide(F.col("patients").cast("double"), F.col("cases")))

"""Emergency stage: visit history and insured children to projected visits.

history -> visits per year and triage category -> shares of each year
visits per insured child per year -> peak year (highest rate, excluded years skipped)
projected insured children x user share x visits each -> visits per cohort
visits x the peak year's category shares -> visits per cohort and category
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.text import strip_ws
from wardcast.params import PlanningParams

TOTAL = "Total"


def triage_category(p: PlanningParams) -> F.Column:
    cat = strip_ws("triage")
    return F.when(cat.isin(list(p.triage_categories)), cat).otherwise(F.lit(p.uncategorised))


def triage_history(er: DataFrame, p: PlanningParams) -> DataFrame:
    """Visits per year and category plus a yearly total row (one rollup)."""
    rows = er.select(F.col("visit_year").alias("year"), triage_category(p).alias("category"))
    agg = rows.rollup("year", "category").agg(F.count(F.lit(1)).alias("visits"), F.grouping_id().alias("_gid"))
    return agg.where(F.col("_gid") < 3).select(
        "year", F.when(F.col("_gid") == 1, F.lit(TOTAL)).otherwise(F.col("category")).alias("category"), "visits"
    )


def triage_shares(history: DataFrame) -> DataFrame:
    """Each category's share of its year's total."""
    total = history.where(F.col("category") == TOTAL).select("year", F.col("visits").alias("_total"))
    cats = history.where(F.col("category") != TOTAL)
    return cats.join(total, "year").select(
        "year", "category", F.try_divide(F.col("visits").cast("double"), F.col("_total").cast("double")).alias("share")
    )


def triage_band_totals(history: DataFrame, p: PlanningParams) -> DataFrame:
    """Yearly visits in the high- and low-acuity bands and in total."""
    return history.groupBy("year").agg(
        F.coalesce(F.sum(F.when(F.col("category").isin(list(p.high_acuity)), F.col("visits"))), F.lit(0)).cast("bigint").alias("c1_c3"),
        F.coalesce(F.sum(F.when(F.col("category").isin(list(p.low_acuity)), F.col("visits"))), F.lit(0)).cast("bigint").alias("c4_c5"),
        F.coalesce(F.sum(F.when(F.col("category") == TOTAL, F.col("visits"))), F.lit(0)).cast("bigint").alias("total"),
    )


def peak_year(er: DataFrame, insured_cohort: DataFrame, p: PlanningParams) -> DataFrame:
    """The history year with the most visits per insured child; earliest wins a tie."""
    visits = er.groupBy(F.col("visit_year").alias("year")).agg(F.count(F.lit(1)).alias("visits"))
    ins = insured_cohort.where(
        (F.col("cohort") == p.emergency_history_cohort) & (F.col("stratum") == p.emergency_stratum)
    ).select("year", F.col("persons").alias("insured"))
    j = visits.join(ins, "year").where(
        (F.col("insured") > 0) & ~F.col("year").isin(list(p.emergency_excluded_years))
    )
    j = j.withColumn("rate", F.col("visits").cast("double") / F.col("insured").cast("double"))
    best = j.agg(
        F.max_by(F.struct("year", "visits", "insured", "rate"), F.struct(F.col("rate"), -F.col("year"))).alias("b")
    )
    return best.where(F.col("b").isNotNull()).select(
        F.col("b.year").cast("int").alias("year"), F.col("b.visits").cast("bigint").alias("visits"),
        F.col("b.insured").cast("bigint").alias("insured"), F.col("b.rate").alias("rate"),
    )


def emergency_demand(projected: DataFrame, peak: DataFrame, p: PlanningParams) -> DataFrame:
    """Projected patients and visits per child cohort and planning year."""
    spark = projected.sparkSession
    factors = spark.createDataFrame(
        list(p.emergency_cohorts), "cohort string, uses_rate boolean, fixed_share double, visits_each double"
    ).withColumn("year", F.explode(F.array(*[F.lit(y) for y in p.planning_years])))
    pop = projected.where(
        (F.col("stratum") == p.emergency_stratum) & F.col("year").isin(list(p.planning_years))
    ).select("cohort", "year", F.col("insured_persons").alias("population"))
    peak_rate = peak.agg(F.max("rate")).scalar()
    j = factors.join(pop, ["cohort", "year"], "left")
    share = F.when(F.col("uses_rate"), peak_rate).otherwise(F.col("fixed_share"))
    patients = F.col("population") * F.col("user_share")
    return j.withColumn("user_share", share).select(
        "cohort", "year", "population", "user_share", "visits_each",
        patients.alias("patients"), (patients * F.col("visits_each")).alias("visits"),
    )


def emergency_audit(demand: DataFrame, projected: DataFrame, peak: DataFrame, p: PlanningParams) -> DataFrame:
    """Target-year audit per child cohort: census and insured children, the factors and where they come from, visits.

    ``criterion`` is ``peak_year`` where the share of users is the peak year's visits per
    insured child, else ``expert``.  Cohorts without a population or share are left out.
    """
    by_peak = F.col("cohort").isin([cohort for cohort, uses_rate, _, _ in p.emergency_cohorts if uses_rate])
    children = projected.where(F.col("stratum") == p.emergency_stratum).select("cohort", "year", "census_persons", F.col("pooled_share").alias("insured_share"))
    chosen = peak.agg(F.first(F.struct("year", "visits", "insured"))).scalar()
    rows = demand.where((F.col("year") == p.target_year) & F.col("population").isNotNull() & F.col("user_share").isNotNull()).join(children, ["cohort", "year"])
    rows = rows.withColumn("peak", F.when(by_peak, chosen))
    return rows.select(
        "cohort", "census_persons", "insured_share", "population", F.when(by_peak, "peak_year").otherwise("expert").alias("criterion"),
        F.col("peak.year").alias("peak_year"), F.col("peak.visits").alias("peak_visits"), F.col("peak.insured").alias("peak_insured"),
        "user_share", "patients", "visits_each", "visits")


def peak_shares(shares: DataFrame, peak: DataFrame) -> DataFrame:
    """Category shares of the peak year."""
    return shares.join(peak.select("year"), "year").select("category", "share")


def peak_share_list(shares: DataFrame, peak: DataFrame):
    """The peak year's (category, share) pairs as one array value.

    At most one entry per triage category, so the array is a handful of
    entries whatever the history size; each projected row is fanned out over
    it with ``inline`` instead of joining two tables without a key.
    """
    return peak_shares(shares, peak).agg(F.collect_list(F.struct("category", "share"))).scalar()


def triage_allocation(demand: DataFrame, shares: DataFrame, peak: DataFrame) -> DataFrame:
    """Total projected visits per year split by the peak year's category shares."""
    total = demand.groupBy("year").agg(F.sum("visits").alias("total_visits"))
    return total.select("year", "total_visits", F.inline(peak_share_list(shares, peak))).select(
        "year", "category", "total_visits", (F.col("total_visits") * F.col("share")).alias("visits")
    )


def plan_emergency(demand: DataFrame, shares: DataFrame, peak: DataFrame) -> DataFrame:
    """Projected visits per cohort, triage category and planning year."""
    fanned = demand.select("cohort", "year", F.col("visits").alias("_v"), F.inline(peak_share_list(shares, peak)))
    return fanned.select("cohort", "category", "year", (F.col("_v") * F.col("share")).alias("visits"))

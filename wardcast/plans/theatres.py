"""Theatre stage: operations history and surgical cases to operating theatres.

theatre log -> durations in hours, day cases flagged, codes regrouped onto tracers
           -> operations per patient (2024 75th percentile) and hours per operation (75th percentile)
surgical cases x operations per patient x hours / yearly theatre hours -> theatres, then / 0.75
cath-lab and day-surgery cases x assumed hours per case / theatre hours -> rooms
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.dates import iso_date
from wardcast.functions.numbers import duration_hours
from wardcast.functions.text import strip_ws, text_matches
from wardcast.operators.stats import describe
from wardcast.params import PlanningParams
from wardcast.plans.cases import CATHLAB, DAY_SURGERY, SURGICAL


def surgery_durations(surgeries: DataFrame) -> DataFrame:
    """Per logged operation: parsed date, theatre hours and the day-case flag."""
    return surgeries.select(
        "surgery_id", "surgery_year", iso_date("op_date").alias("op_date"),
        duration_hours("total_time").alias("hours"),
        (strip_ws("surgery_type") == F.lit("AMBULATORIA")).alias("is_day_case"),
    )


def _tracer_operations(surgeries: DataFrame, groups: DataFrame) -> DataFrame:
    """Non-day-case operations whose diagnosis regroups to a tracer."""
    s = surgeries.select(
        "surgery_year", "patient_id", "dx",
        iso_date("op_date").alias("op_date"),
        duration_hours("total_time").alias("hours"),
        (strip_ws("surgery_type") == F.lit("AMBULATORIA")).alias("is_day_case"),
    ).where(~F.col("is_day_case"))
    g = groups.where(F.col("is_tracer")).select(F.col("code").alias("_code"), "group_code")
    return s.join(g, F.upper(strip_ws(s["dx"])) == g["_code"]).drop("_code")


def operations_per_patient(surgeries: DataFrame, groups: DataFrame) -> DataFrame:
    """Describe operations per patient by year and tracer group."""
    ops = _tracer_operations(surgeries, groups).where(F.col("op_date").isNotNull() & F.col("patient_id").isNotNull())
    per = ops.groupBy("surgery_year", "group_code", "patient_id").agg(F.count(F.lit(1)).alias("ops"))
    stats = per.groupBy(F.col("surgery_year").alias("year"), "group_code").agg(
        *describe("ops", "n_patients", integral=True)
    )
    return stats.select("year", "group_code", F.col("n_patients").cast("bigint"), "mean", "std", "min",
                        "p25", "p50", "p75", "max")


def duration_percentile(surgeries: DataFrame, groups: DataFrame) -> DataFrame:
    """75th percentile of theatre hours per tracer group over all years."""
    ops = _tracer_operations(surgeries, groups).where(F.col("hours").isNotNull())
    return ops.groupBy("group_code").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("hours", 0.75).cast("double").alias("p75_hours")
    )


def plan_theatres(pathways: DataFrame, per_patient: DataFrame, durations: DataFrame, hours: DataFrame,
                  p: PlanningParams) -> DataFrame:
    """Inpatient theatres per tracer and planning year, plus a grossed-up total row."""
    cases = pathways.where((F.col("pathway") == SURGICAL) & F.col("year").isin(list(p.planning_years))).select(
        "tracer_code", "year", "cases"
    )
    ops = per_patient.where(F.col("year") == p.operations_reference_year).select(
        F.col("group_code").alias("tracer_code"), F.col("p75").alias("ops_per_patient")
    )
    dur = durations.select(F.col("group_code").alias("tracer_code"), "p75_hours")
    j = (
        cases.join(ops, "tracer_code", "left")
        .join(dur, "tracer_code", "left")
        .join(F.broadcast(hours.select("year", "theatre_hours")), "year", "left")
    )
    operations = F.col("cases") * F.col("ops_per_patient")
    used = operations * F.col("p75_hours")
    rows = j.select(
        "tracer_code", "year", "cases", "ops_per_patient", "p75_hours",
        operations.alias("operations"), used.alias("hours"),
        F.try_divide(used, F.col("theatre_hours")).alias("theatres"),
    )
    total = rows.groupBy("year").agg((F.sum("theatres") / F.lit(p.theatre_coverage)).alias("theatres")).select(
        F.lit("Total").alias("tracer_code"), "year",
        *[F.lit(None).cast("double").alias(c) for c in ("cases", "ops_per_patient", "p75_hours", "operations", "hours")],
        "theatres",
    )
    return rows.unionByName(total)


def theatre_audit(demand: DataFrame, funnel: DataFrame, rates: DataFrame, hours: DataFrame, p: PlanningParams) -> DataFrame:
    """Target-year audit: each tracer's case funnel beside every factor behind its theatres.

    Two rows follow: the sum of the theatres, and that sum with room for demand outside the tracers.
    """
    factors = demand.where((F.col("year") == p.target_year) & (F.col("tracer_code") != "Total")).withColumnRenamed("p75_hours", "hours_per_operation")
    shares = rates.select("tracer_code", strip_ws("surgical_specialty").alias("surgical_specialty"), "surgical_share")
    available = hours.select("year", F.col("theatre_hours").cast("double").alias("working_hours"))
    rows = factors.join(funnel, "tracer_code", "left").join(shares, "tracer_code", "left").join(available, "year", "left").select(
        *funnel.columns, "surgical_specialty", "surgical_share", "cases", "ops_per_patient", "operations", "hours_per_operation", "hours",
        "working_hours", "theatres")
    total = F.sum("theatres")
    sums = rows.agg(F.array(F.struct(F.lit("Subtotal").alias("tracer_code"), total.alias("theatres")),
                            F.struct(F.lit("Total").alias("tracer_code"), (total / p.theatre_coverage).alias("theatres"))).alias("sums"))
    return rows.unionByName(sums.select(F.inline("sums")), allowMissingColumns=True)


def procedure_rooms(pathways: DataFrame, rates: DataFrame, hours: DataFrame, p: PlanningParams,
                    pathway: str, share_col: str, hours_col: str) -> DataFrame:
    """Rooms for a pathway with assumed hours per case (cath lab, day surgery)."""
    t = rates.where(F.col(share_col) > 0).select("tracer_code", F.col(hours_col).alias("per_case"))
    cases = pathways.where((F.col("pathway") == pathway) & F.col("year").isin(list(p.planning_years)))
    j = cases.select("tracer_code", "year", "cases").join(t, "tracer_code").join(
        F.broadcast(hours.select("year", "theatre_hours")), "year", "left"
    )
    used = F.col("cases") * F.col("per_case")
    rows = j.select("tracer_code", "year", "cases", used.alias("hours"),
                    F.try_divide(used, F.col("theatre_hours")).alias("rooms"))
    total = rows.groupBy("year").agg(F.sum("rooms").alias("rooms")).select(
        F.lit("Total").alias("tracer_code"), "year", F.lit(None).cast("double").alias("cases"),
        F.lit(None).cast("double").alias("hours"), "rooms",
    )
    return rows.unionByName(total)


def procedure_room_audit(cath_labs: DataFrame, day_surgery: DataFrame, funnel: DataFrame, rates: DataFrame, hours: DataFrame,
                         p: PlanningParams) -> DataFrame:
    """Target-year audit of cath labs and day-surgery theatres: each tracer's case funnel beside every factor."""
    available = hours.select("year", F.col("theatre_hours").cast("double").alias("working_hours"))

    def audit(rooms: DataFrame, service: str, prefix: str) -> DataFrame:
        factors = rates.select("tracer_code", F.col(f"{prefix}_share").alias("share"), F.col(f"{prefix}_hours").alias("hours_per_case"))
        rows = rooms.where((F.col("year") == p.target_year) & (F.col("tracer_code") != "Total"))
        return rows.join(funnel, "tracer_code", "left").join(factors, "tracer_code", "left").join(available, "year", "left").select(
            F.lit(service).alias("service"), *funnel.columns, "share", "cases", "hours_per_case", "hours", "working_hours", "rooms")

    return audit(cath_labs, "cath_lab", "cathlab").unionByName(audit(day_surgery, "day_surgery", "day_surgery"))


def link_operations_to_stays(surgeries: DataFrame, discharges: DataFrame) -> DataFrame:
    """Each operation with the hospital stay that it fell in: same patient, from admission to discharge.

    Of several stays the latest admission counts, then the smallest id.  Operations
    without a stay remain, with nulls.
    """
    operations = surgeries.select("surgery_id", "patient_id", iso_date("op_date").alias("op_date"), duration_hours("total_time").alias("hours")).distinct()
    stays = discharges.select("patient_id", "discharge_id", "admit_date", "discharge_date", F.upper(strip_ws("dx")).alias("stay_dx")).distinct()
    inside = (F.col("o.patient_id") == F.col("s.patient_id")) & F.col("op_date").between(F.col("admit_date"), F.col("discharge_date"))
    fitting = operations.alias("o").join(stays.alias("s"), inside, "left")
    best = F.max_by(F.struct("discharge_id", "admit_date", "discharge_date", "stay_dx"), F.struct("admit_date", -F.col("discharge_id")))
    linked = fitting.groupBy("surgery_id").agg(F.max("op_date").alias("op_date"), F.max("hours").alias("hours"), F.count("discharge_id").alias("stays"), best.alias("stay"))
    return linked.select("surgery_id", "op_date", "hours", "stays", "stay.*")


def plan_cath_labs(pathways: DataFrame, rates: DataFrame, hours: DataFrame, p: PlanningParams) -> DataFrame:
    """Cath-lab rooms per tracer and planning year, with a total row."""
    return procedure_rooms(pathways, rates, hours, p, CATHLAB, "cathlab_share", "cathlab_hours")


def plan_day_surgery(pathways: DataFrame, rates: DataFrame, hours: DataFrame, p: PlanningParams) -> DataFrame:
    """Day-surgery theatres per tracer and planning year, with a total row."""
    return procedure_rooms(pathways, rates, hours, p, DAY_SURGERY, "day_surgery_share", "day_surgery_hours")


def _matched(pattern: str):
    return text_matches("operation_name", pattern) | text_matches("dx2_text", pattern)


def occurrence_rates(surgeries: DataFrame, pattern: str) -> DataFrame:
    """Matches, totals and ratio by year and specialty, by specialty, and overall.

    One scan with a rollup; at the finest level a group without matches has a
    null ratio, at the coarser levels 0.
    """
    s = surgeries.select("specialty", "surgery_year", _matched(pattern).alias("m"))
    agg = s.rollup("specialty", "surgery_year").agg(
        F.count_if("m").alias("matches"), F.count(F.lit(1)).alias("total"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "year_specialty").when(F.col("_gid") == 1, "specialty").otherwise("overall")
    ratio = F.col("matches") / F.col("total")
    return agg.select(
        level.alias("level"), F.col("surgery_year").alias("year"), "specialty", "matches", "total",
        F.when((F.col("_gid") == 0) & (F.col("matches") == 0), F.lit(None).cast("double")).otherwise(ratio).alias("ratio"),
    )


def complication_search(surgeries: DataFrame, patterns: tuple[tuple[str, str], ...]) -> DataFrame:
    """Per named pattern: occurrence by specialty and p75 hours of all matching operations.

    The patterns become a column (one flag per pattern in a single scan); two
    grouping sets give the per-specialty counts and the per-pattern percentile.
    """
    flags = F.array(*[F.struct(F.lit(n).alias("pattern_name"), _matched(pat).alias("m")) for n, pat in patterns])
    s = surgeries.select("specialty", duration_hours("total_time").alias("hours"), F.inline(flags))
    agg = s.groupingSets([["pattern_name", "specialty"], ["pattern_name"]], "pattern_name", "specialty").agg(
        F.count_if("m").alias("matches"), F.count(F.lit(1)).alias("total"),
        F.percentile(F.when(F.col("m"), F.col("hours")), 0.75).cast("double").alias("p75_hours"),
        F.grouping_id().alias("_gid"),
    )
    per = agg.where(F.col("_gid") == 0).select(
        "pattern_name", "specialty", "matches", "total",
        F.when(F.col("total") > 0, F.col("matches") / F.col("total")).otherwise(F.lit(0.0)).alias("ratio"),
    )
    p75 = agg.where(F.col("_gid") == 1).select("pattern_name", "p75_hours")
    return per.join(p75, "pattern_name", "left")

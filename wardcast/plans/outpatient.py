"""Outpatient stage: portfolio, pathway cases and visit history to consultation rooms.

portfolio rows (specialty, group, pathway, diagnosis list, attend share)
  -> one item per diagnosis -> matched to pathway cases
  -> overlap removal when a diagnosis is listed under several pathways
  -> x attend share -> patients per specialty, group (and modality)
patients x 75th-percentile visits per patient x hours per visit / room hours -> rooms
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.text import fold_accents, strip_ws
from wardcast.operators.reshape import split_items
from wardcast.operators.stats import describe
from wardcast.params import PlanningParams


class OrphanDiagnosesError(ValueError):
    """Portfolio diagnoses have no projected cases under their pathway."""


def specialty_lookup(portfolio: DataFrame, kind: str) -> DataFrame:
    spec = strip_ws("specialty")
    return (
        portfolio.where(F.col("kind") == kind)
        .select(spec.alias("specialty"), fold_accents(spec).alias("_key"))
        .groupBy("_key")
        .agg(F.min("specialty").alias("specialty"))
    )


def clinic_key(c) -> F.Column:
    """Clinic name reduced to the specialty it serves: no accents, prefix or age suffix."""
    name = fold_accents(strip_ws(c))
    name = F.regexp_replace(name, r"^POLI ", "")
    return F.regexp_replace(name, r" (ADULTO|INFANTIL)$", "")


def clean_medical_visits(visits: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Medical visits with the clinic mapped onto a medical portfolio specialty."""
    v = visits.where(F.col("kind") == "medical").select(
        "visit_id", "patient_id", "visit_date", F.col("visit_year").alias("year"), clinic_key("unit_desc").alias("_name")
    )
    lookup = specialty_lookup(portfolio, "medical")
    j = v.join(lookup, v["_name"] == lookup["_key"], "left")
    return j.select("visit_id", "patient_id", "visit_date", "year", "specialty")


def clean_nonmedical_visits(visits: DataFrame) -> DataFrame:
    """Attended non-medical consultations and follow-ups, by profession."""
    v = visits.where(
        (F.col("kind") == "nonmedical")
        & (F.col("coverage").contains("CONSULTA") | F.col("coverage").contains("CONTROL"))
        & F.col("status").isin("ASISTENTE", "ASISTENTE S/RCE")
    )
    return v.select("visit_id", "patient_id", "visit_date", F.col("visit_year").alias("year"),
                    strip_ws("professional").alias("specialty"))


def visit_distribution(clean_visits: DataFrame) -> DataFrame:
    """Describe visits per patient per specialty, pooled over all years."""
    per = clean_visits.where(F.col("specialty").isNotNull()).groupBy("specialty", "patient_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("year").alias("first"), F.max("year").alias("last")
    )
    # Visits without a patient count in the totals only.
    stats = per.withColumn("visits", F.when(F.col("patient_id").isNotNull(), F.col("n"))).groupBy("specialty").agg(
        *describe("visits", "n_patients", integral=True), F.sum("n").alias("total_visits"),
        F.min("first").alias("first"), F.max("last").alias("last"),
    )
    specialties = Window.partitionBy(F.lit(0))  # one row each by now
    return stats.select(
        "specialty", "n_patients", "mean", "std", "min", "p25", "p50", "p75", "max", "total_visits",
        F.min("first").over(specialties).alias("first_year"), F.max("last").over(specialties).alias("last_year"),
    )


def portfolio_items(portfolio: DataFrame) -> DataFrame:
    """One row per portfolio diagnosis item, with trimmed names."""
    return portfolio.select(
        "kind", strip_ws("specialty").alias("specialty"), "patient_group", strip_ws("pathway").alias("pathway"),
        "attend_share", F.explode(split_items("dx_list")).alias("dx"),
    )


def specialty_patients(items: DataFrame, pathways: DataFrame) -> DataFrame:
    """Projected patients per specialty, group and year, without overlap removal."""
    pc = pathways.select("pathway", F.col("tracer_code").alias("dx"), "year", "cases")
    j = items.join(pc, ["pathway", "dx"])
    return j.groupBy("kind", "specialty", "patient_group", "year").agg(
        F.sum(F.col("cases") * F.col("attend_share")).alias("patients")
    )


def subtract_overlap(rows: DataFrame, group_keys: list[str], order_year: int) -> DataFrame:
    """Within a group of two or more pathways, first row becomes first - last.

    Pathways are ordered by their ``order_year`` cases descending, ties by
    pathway name; the same order applies to every year, so other years may go
    negative.  Groups of one are unchanged.
    """
    series = group_keys + ["pathway"]
    at = F.max(F.when(F.col("year") == order_year, F.col("cases"))).over(Window.partitionBy(*series))
    r = rows.withColumn("_order", at)
    w = Window.partitionBy(*group_keys, "year").orderBy(F.col("_order").desc_nulls_last(), F.col("pathway").asc())
    full = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    r = r.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(full).alias("_n"),
        F.last("cases").over(full).alias("_last"),
    )
    fixed = F.when((F.col("_n") >= 2) & (F.col("_rn") == 1), F.col("cases") - F.col("_last")).otherwise(F.col("cases"))
    return r.withColumn("cases", fixed).drop("_order", "_rn", "_n", "_last")


def remove_overlap(items: DataFrame, pathways: DataFrame, p: PlanningParams) -> DataFrame:
    """Overlap-corrected cases per (specialty, group, pathway, dx, year)."""
    distinct_items = items.select("specialty", "patient_group", "pathway", "dx").distinct()
    pc = pathways.select("pathway", F.col("tracer_code").alias("dx"), "year", "cases")
    rows = distinct_items.join(pc, ["pathway", "dx"])
    out = subtract_overlap(rows, ["specialty", "patient_group", "dx"], p.target_year)
    return out.select("specialty", "patient_group", "pathway", "dx", "year", "cases")


def check_orphans(items: DataFrame, pathways: DataFrame, p: PlanningParams) -> DataFrame:
    """Portfolio items with no target-year cases for their (pathway, dx)."""
    have = pathways.where(F.col("year") == p.target_year).select("pathway", F.col("tracer_code").alias("dx")).distinct()
    return (
        items.select("kind", "specialty", "patient_group", "pathway", "dx")
        .distinct()
        .join(have, ["pathway", "dx"], "left_anti")
        .select("kind", "specialty", "patient_group", "pathway", "dx")
    )


def require_no_orphans(orphans: DataFrame, saved_at: str) -> None:
    """Stop the calling job when any portfolio diagnosis has no cases; ``saved_at`` has the list."""
    if found := orphans.count():
        raise OrphanDiagnosesError(f"{found} portfolio diagnoses have no cases; they are listed in {saved_at}")


def find_duplicate_portfolio_entries(items: DataFrame) -> DataFrame:
    """Diagnoses listed more than once for the same specialty and patient group."""
    return (
        items.groupBy("kind", "specialty", "patient_group", "dx")
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("pathway")).alias("pathways"))
        .where(F.col("n") >= 2)
    )


def unassigned_tracers(rates: DataFrame, items: DataFrame) -> DataFrame:
    """Tracers that no portfolio row lists."""
    listed = items.select(F.col("dx").alias("tracer_code")).distinct()
    return rates.select("tracer_code").distinct().join(listed, "tracer_code", "left_anti")


def consultation_rooms(patients: DataFrame, distribution: DataFrame, hours: DataFrame, p: PlanningParams,
                       kind: str = "medical", groups: tuple[int, ...] | None = None,
                       hours_per_visit: dict[str, float] | None = None,
                       default_hours: float | None = None) -> DataFrame:
    """Rooms per specialty and planning year.

    visits = patients x p75 visits per patient (a specialty without history
    takes the default), hours = visits x hours per visit (a specialty without
    a duration is dropped), rooms = hours / the year's room hours.
    """
    spark = patients.sparkSession
    groups = groups or p.medical_groups
    sp = (
        patients.where((F.col("kind") == kind) & F.col("patient_group").isin(list(groups))
                       & F.col("year").isin(list(p.planning_years)))
        .groupBy("specialty", "year")
        .agg(F.sum("patients").alias("patients"))
    )
    vpp = distribution.select("specialty", F.col("p75").alias("_hist"))
    j = sp.join(vpp, "specialty", "left").withColumn(
        "visits_per_patient", F.coalesce(F.col("_hist"), F.lit(p.default_visits_per_patient))
    )
    mapping = dict(p.hours_per_visit)
    mapping.update(hours_per_visit or {})
    hpv = spark.createDataFrame(list(mapping.items()) or [("", 0.0)], "specialty string, _hpv double")
    if not mapping:
        hpv = hpv.limit(0)
    j = j.join(F.broadcast(hpv), "specialty", "left").withColumn(
        "hours_per_visit", F.coalesce(F.col("_hpv"), F.lit(default_hours).cast("double"))
    ).where(F.col("hours_per_visit").isNotNull())
    j = j.join(F.broadcast(hours.select("year", "room_hours")), "year", "left")
    visits = F.col("patients") * F.col("visits_per_patient")
    used = visits * F.col("hours_per_visit")
    return j.select(
        "specialty", "year", "patients", "visits_per_patient", visits.alias("visits"), used.alias("hours"),
        F.try_divide(used, F.col("room_hours")).alias("rooms"),
    )


def rooms_ranking(rooms: DataFrame, p: PlanningParams) -> DataFrame:
    """Specialties ranked by target-year rooms, most rooms first."""
    r = rooms.where(F.col("year") == p.target_year)
    w = Window.partitionBy("year").orderBy(F.col("rooms").desc_nulls_last(), F.col("specialty").asc())
    return r.select(F.row_number().over(w).alias("rank"), "specialty", "rooms")


def classify_modality(stratum: F.Column, in_person: tuple[str, ...]) -> F.Column:
    """In person for the listed strata, telemedicine elsewhere."""
    return F.when(stratum.isin(list(in_person)), "in_person").otherwise("telemedicine")


def modality_demand(items: DataFrame, stratum_pathways: DataFrame, p: PlanningParams) -> DataFrame:
    """Patients per specialty, patient group and year, in person or by telemedicine.

    Overlap is removed within each stratum: of all items that list one diagnosis
    for a specialty, the one with the most cases loses those of the one with the
    fewest.  Its order is that of the target year.
    """
    series = Window.partitionBy("pathway", "dx", "stratum")
    cases = stratum_pathways.select("pathway", F.col("tracer_code").alias("dx"), "stratum", "year", "cases").withColumn(
        "target_cases", F.max(F.when(F.col("year") == p.target_year, F.col("cases"))).over(series))
    order = [F.col("target_cases").desc_nulls_last(), "pathway", "patient_group", "attend_share"]
    ranked = Window.partitionBy("kind", "specialty", "dx", "stratum", "year").orderBy(*order)
    whole = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = items.join(cases, ["pathway", "dx"]).select("*", F.row_number().over(ranked).alias("place"), F.count("*").over(whole).alias("n"), F.last("cases").over(whole).alias("fewest"))
    corrected = F.col("cases") - F.when((F.col("place") == 1) & (F.col("n") > 1), F.col("fewest")).otherwise(0.0)
    return (
        rows.withColumn("cases", corrected).withColumn("modality", classify_modality(F.col("stratum"), p.in_person_strata))
        .groupBy("kind", "specialty", "patient_group", "modality", "year")
        .agg(F.sum("cases").alias("cases"), F.sum(F.col("cases") * F.col("attend_share")).alias("patients"))
    )


def rooms_by_modality(demand: DataFrame, medical_visits: DataFrame, nonmedical_visits: DataFrame, visit_hours: DataFrame,
                      room_hours: DataFrame, p: PlanningParams) -> DataFrame:
    """Rooms per specialty, patient group and modality in the planning years, with every factor.

    ``medical_visits`` and ``nonmedical_visits`` describe visits per patient; a
    specialty without any takes the default.  One without a visit length has null
    hours and rooms.
    """
    groups = F.when(F.col("kind") == "medical", F.col("patient_group").isin(*p.medical_groups)).otherwise(F.col("patient_group").isin(*p.nonmedical_groups))
    history = medical_visits.select(F.lit("medical").alias("kind"), "specialty", "p75").unionByName(nonmedical_visits.select(F.lit("nonmedical").alias("kind"), "specialty", "p75"))
    lengths = visit_hours.groupBy(strip_ws("specialty").alias("specialty")).agg(F.max("hours_per_visit").alias("hours_per_visit"))
    rows = demand.where(groups & F.col("year").isin(*p.planning_years)).join(history, ["kind", "specialty"], "left").join(lengths, "specialty", "left").join(room_hours.select("year", "room_hours"), "year", "left")
    rows = rows.withColumn("visits_per_patient", F.coalesce("p75", F.lit(p.default_visits_per_patient)))
    rows = rows.withColumn("visits", F.col("patients") * F.col("visits_per_patient")).withColumn("hours", F.col("visits") * F.col("hours_per_visit"))
    return rows.select("kind", "specialty", "patient_group", "modality", "year", "cases", "patients", "visits_per_patient", "visits", "hours_per_visit", "hours", F.try_divide("hours", "room_hours").alias("rooms"))


def consultation_room_audit(portfolio: DataFrame, rooms: DataFrame, room_hours: DataFrame, p: PlanningParams) -> DataFrame:
    """Target-year audit of rooms: each portfolio entry beside the factors of its specialty, patient group and modality.

    The factors belong to the whole specialty, group and modality and repeat on each
    of its entries, so they must not be summed.  Rows with a null are left out.
    """
    keys = ["kind", "specialty", "patient_group", "modality"]

    def in_year(column: str, year: int) -> Column:
        return F.max(F.when(F.col("year") == year, F.col(column))).alias(f"{column}_{year}")

    target = p.target_year
    hours = room_hours.where(F.col("year") == target).agg(F.max("room_hours")).scalar()
    factors = rooms.groupBy(*keys).agg(
        *(in_year("cases", y) for y in p.planning_years), in_year("patients", target), F.max("visits_per_patient").alias("visits_per_patient"),
        *(in_year("visits", y) for y in p.planning_years), F.max("hours_per_visit").alias("hours_per_visit"), in_year("hours", target), in_year("rooms", target))
    entries = portfolio.select("kind", strip_ws("specialty").alias("specialty"), "patient_group", "pathway", "dx_list", "attend_share", "explanation")
    rows = entries.join(factors, ["kind", "specialty", "patient_group"]).withColumn(f"room_hours_{target}", hours)
    described = ["pathway", "dx_list", "attend_share", "explanation"]
    measured = [c for c in factors.columns if c not in keys]
    return rows.select(*keys, *described, *measured[:-1], f"room_hours_{target}", measured[-1]).dropna()


def rooms_by_specialty(rooms: DataFrame, kind: str) -> DataFrame:
    """Sum :func:`rooms_by_modality` over patient groups and modalities."""
    return rooms.where(F.col("kind") == kind).groupBy("specialty", "year").agg(
        F.sum("patients").alias("patients"), F.max("visits_per_patient").alias("visits_per_patient"), *(F.sum(c).alias(c) for c in ("visits", "hours", "rooms")))


def specialty_demand(items: DataFrame, pathways: DataFrame, stratum_pathways: DataFrame,
                     p: PlanningParams) -> dict[str, DataFrame]:
    """Full outpatient demand: items, matches, orphans, duplicates, overlap, patients.

    ``by_modality`` is :func:`modality_demand`.
    """
    pc = pathways.select("pathway", F.col("tracer_code").alias("dx"), "year", "cases")
    matched = items.join(pc, ["pathway", "dx"])
    orphans = check_orphans(items, pathways, p)
    duplicates = find_duplicate_portfolio_entries(items)
    corrected = remove_overlap(items, pathways, p)
    shares = items.groupBy("kind", "specialty", "patient_group", "pathway", "dx").agg(
        F.sum("attend_share").alias("attend_share")
    )
    patients = (
        corrected.join(shares, ["specialty", "patient_group", "pathway", "dx"])
        .groupBy("kind", "specialty", "patient_group", "year")
        .agg(F.sum(F.col("cases") * F.col("attend_share")).alias("patients"))
    )
    by_modality = modality_demand(items, stratum_pathways, p)
    return {
        "items": items,
        "matched_cases": matched,
        "orphans": orphans,
        "duplicates": duplicates,
        "overlap_corrected": corrected,
        "patients": patients,
        "by_modality": by_modality,
    }

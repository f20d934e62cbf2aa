"""Every result of the planning model as a function of ``(spark, root)``.

``root`` is a folder holding the source tables (``census``, ``insured_rolls``,
``tracers``, ``portfolio``, ``metric_overrides``, ``holidays``, ``discharges``,
``surgeries``, ``visits``, ``exams``, ``emergency_visits``).  Each function
returns a DataFrame; shared stages may be written and read back while it is built.  Jobs that also save intermediate tables take an
``out_dir`` (default: a fresh folder under the session's checkpoint folder).
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.params import PlanningParams
from wardcast.plans import beds, calendar, capacity, cases, emergency, history_checks, outpatient, population, sizing, support, theatres, tracer_history
from wardcast.scenario import CASE_STAGES, Scenario
from wardcast.session import keep_table, run_folder
from wardcast.sources.sheets import read_sheets
from wardcast.sources.sinks import publish_bundle, read_bundle, read_published, write_bundle

log = logging.getLogger(__name__)


def _s(spark: SparkSession, root: str, params: PlanningParams | None = None, cases_dir: str | None = None) -> Scenario:
    s = Scenario(spark, root, params)
    return s.start_from(read_bundle(spark, cases_dir, CASE_STAGES)) if cases_dir else s


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or run_folder(spark, job)


def _save_stages(s: Scenario, names: Sequence[str], out: str, partition_by: Mapping[str, list[str]] | None = None) -> DataFrame:
    """Save stages in dependency order, so that each is computed once; returns the last one as saved."""
    return [s.save(name, f"{out.rstrip('/')}/{name}", (partition_by or {}).get(name)) for name in names][-1]


# -- history ------------------------------------------------------------------
def check_history(spark, root, params=None, out_dir=None) -> DataFrame:
    """Faults of the history tables per check and year; saves the faulty rows of each table with the checks they fail."""
    s = _s(spark, root, params)
    tables = {name: s.table(name) for name in history_checks.CHECKS}
    out = _out(spark, out_dir, "check_history")
    write_bundle(history_checks.faulty_rows(tables, s.table("portfolio"), s.p), out)
    return history_checks.count_faults(tables, read_bundle(spark, out, list(tables)))


# -- population ---------------------------------------------------------------
def clean_census(spark, root, params=None) -> DataFrame:
    s = _s(spark, root, params)
    return population.clean_census(s.table("census"), s.p)


def import_census_sheets(spark, paths: Sequence[str], params=None, title_rows: int = 6, footer_rows: int = 2, encoding: str = "UTF-8") -> DataFrame:
    """The clean census from text sheets as statistics offices export them."""
    p = params or PlanningParams()
    return population.census_from_sheets(keep_table(read_sheets(spark, list(paths), title_rows, footer_rows, encoding), "sheet_rows"), p)


def assign_strata(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).strata


def census_by_cohort(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).census_by_cohort


def clean_insured(spark, root, params=None) -> DataFrame:
    return population.clean_insured(_s(spark, root, params).table("insured_rolls"))


def count_insured_attributes(spark, root, params=None) -> DataFrame:
    return population.count_insured_attributes(_s(spark, root, params).table("insured_rolls"))


def insured_by_cohort(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).insured_by_cohort


def insured_share(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).insured_share


def project_insured(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).project_insured


def prepare_population_sources(spark, root, params=None, out_dir=None) -> DataFrame:
    """Clean census and insurer tables, saved, and the combined long population table."""
    s = _s(spark, root, params)
    res = population.prepare_population_sources(s.table("census"), s.table("insured_rolls"), s.p)
    written = write_bundle(res, _out(spark, out_dir, "prepare_population_sources"))
    return spark.read.parquet(written["population"])


def plan_population(spark, root, params=None, out_dir=None) -> DataFrame:
    """Whole population stage; fails on duplicate stratum names."""
    s = _s(spark, root, params)
    population.check_distinct_strata(s.strata)
    return _save_stages(s, ("census_by_cohort", "insured_by_cohort", "insured_share", "project_insured"), _out(spark, out_dir, "plan_population"))


def compare_census_editions(spark, root, params=None, out_dir=None) -> DataFrame:
    """Projected insured persons on both census editions; saves the communes that only one of them has."""
    s = _s(spark, root, params)
    communes = population.communes_of_one_edition(s.table("census_previous_edition"), population.census_communes(s.table("census")))
    write_bundle({"communes_of_one_edition": communes}, _out(spark, out_dir, "compare_census_editions"))
    return s.census_editions


# -- cases --------------------------------------------------------------------
def annual_rates(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).rates.select("tracer_code", "kind", "value", "rate", "fixed_cases")


def tracer_code_set(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).code_set


def expected_cases(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).expected_cases


def catchment_cases(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).catchment_cases


def supply_capped_cases(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).supply_capped_cases


def pathway_cases(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).pathway_cases


def case_funnel(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).case_funnel


def outpatient_only_cases(spark, root, params=None) -> DataFrame:
    s = _s(spark, root, params)
    return cases.outpatient_only_cases(s.pathway_cases, s.p)


def cases_by_specialty(spark, root, params=None) -> DataFrame:
    s = _s(spark, root, params)
    return cases.cases_by_specialty(s.pathway_cases, s.rates, s.p)


def plan_cases(spark, root, params=None, out_dir=None) -> DataFrame:
    """Whole case stage; pathway cases saved partitioned by pathway."""
    s = _s(spark, root, params)
    return _save_stages(s, CASE_STAGES, _out(spark, out_dir, "plan_cases"), {"pathway_cases": ["pathway"]})


# -- beds ---------------------------------------------------------------------
def clean_stays(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).clean_stays


def regroup_diagnoses(spark, root, params=None) -> DataFrame:
    s = _s(spark, root, params)
    return beds.regroup_diagnoses(s.table("discharges"), s.tracer_groups, s.code_set)


def discharge_metrics(spark, root, params=None) -> DataFrame:
    return beds.discharge_metrics(_s(spark, root, params).tracer_discharges)


def history_period_metrics(spark, root, params=None) -> DataFrame:
    """Discharge metrics per tracer group for every possible range of history years."""
    s = _s(spark, root, params)
    return beds.history_period_metrics(s.tracer_discharges, s.table("discharges"))


def bed_occupancy(spark, root, params=None, out_dir=None) -> DataFrame:
    """Beds really occupied per year and care level; saves those of each date."""
    s = _s(spark, root, params)
    written = write_bundle({"occupied_beds": beds.occupied_beds(s.table("discharges"))}, _out(spark, out_dir, "bed_occupancy"))
    return beds.bed_occupancy(spark.read.parquet(written["occupied_beds"]))


def readmissions(spark, root, params=None, days: int = 30) -> DataFrame:
    """Share of inpatient stays followed by another stay of the same patient within ``days`` days."""
    s = _s(spark, root, params)
    return beds.readmissions(s.table("discharges"), s.tracer_groups, days)


def discharge_period_summary(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).discharge_period_summary


def tracer_coverage(spark, root, params=None) -> DataFrame:
    s = _s(spark, root, params)
    return beds.tracer_coverage(s.table("discharges"), s.code_set)


def bed_demand(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).bed_demand


def bed_mix(spark, root, params=None) -> DataFrame:
    s = _s(spark, root, params)
    return beds.bed_mix(s.bed_demand, s.p)


def beds_year_matrix(spark, root, params=None) -> DataFrame:
    s = _s(spark, root, params)
    return beds.beds_year_matrix(s.bed_demand, s.p)


def deduplicate_discharges(spark, root, params=None) -> DataFrame:
    return beds.deduplicate_discharges(_s(spark, root, params).table("discharges"))


def plan_beds(spark, root, params=None, out_dir=None, cases_dir=None) -> DataFrame:
    """Whole bed job: saves the period summary, demand, care-level mix and audit.

    ``cases_dir``, here and in other jobs, is the ``out_dir`` of an earlier :func:`plan_cases` to start from.
    """
    s, out = _s(spark, root, params, cases_dir), _out(spark, out_dir, "plan_beds")
    demand = _save_stages(s, ("discharge_period_summary", "bed_demand"), out)
    write_bundle({"bed_mix": beds.bed_mix(demand, s.p), "bed_audit": beds.bed_audit(demand, s.case_funnel, s.p)}, out)
    return demand


def republish_plan(spark, root, params=None, out_dir=None) -> DataFrame:
    """Publish the bed plan of the previous census edition, replace it by that of the current one, and compare them.

    Each plan is the set ``pathway_cases`` and ``bed_demand``; :func:`read_published` finds the current one.
    """
    out, new = _out(spark, out_dir, "republish_plan"), _s(spark, root, params)
    editions = new.census_editions
    insured = editions.select("cohort", "stratum", "year", F.col("previous_persons").alias("census_persons"),
                              F.col("share").alias("pooled_share"), F.col("previous_insured").alias("insured_persons"))
    last_year = max(y for y in new.p.years if f"pop_{y}" in new.table("census_previous_edition").columns)
    old = _s(spark, root, replace(new.p, last_year=last_year)).start_from({
        "project_insured": new.stage(insured, "project_insured"), "rates": new.rates, "discharge_period_summary": keep_table(new.discharge_period_summary, "discharge_period_summary")})
    new.start_from({"discharge_period_summary": old.discharge_period_summary})
    plans = []
    for s in (old, new):
        publish_bundle({"pathway_cases": s.pathway_cases, "bed_demand": s.bed_demand}, out)
        plans.append(read_published(spark, out)["bed_demand"])
    return beds.compare_bed_plans(*plans)


def bed_audit(spark, root, params=None) -> DataFrame:
    """Target-year audit per tracer: the case funnel beside the bed factors and beds."""
    s = _s(spark, root, params)
    return beds.bed_audit(s.bed_demand, s.case_funnel, s.p)


# -- calendar and theatres -----------------------------------------------------
def working_days(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).working_days


def working_hours(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).working_hours


def surgery_durations(spark, root, params=None) -> DataFrame:
    return theatres.surgery_durations(_s(spark, root, params).table("surgeries"))


def operations_per_patient(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).operations_per_patient


def duration_percentile(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).duration_percentile


def plan_theatres(spark, root, params=None, out_dir=None, cases_dir=None) -> DataFrame:
    """Inpatient theatres; saves operations per patient, durations, the demand and its audit."""
    s, out = _s(spark, root, params, cases_dir), _out(spark, out_dir, "plan_theatres")
    demand = _save_stages(s, ("operations_per_patient", "duration_percentile", "plan_theatres"), out)
    write_bundle({"theatre_audit": theatres.theatre_audit(demand, s.case_funnel, s.rates, s.working_hours, s.p)}, out)
    return demand


def theatre_audit(spark, root, params=None) -> DataFrame:
    """Target-year audit per tracer: the case funnel beside every factor behind its theatres."""
    s = _s(spark, root, params)
    return theatres.theatre_audit(s.plan_theatres, s.case_funnel, s.rates, s.working_hours, s.p)


def procedure_room_audit(spark, root, params=None) -> DataFrame:
    """Target-year audit of cath labs and day-surgery theatres."""
    s = _s(spark, root, params)
    rooms = [plan(s.pathway_cases, s.rates, s.working_hours, s.p) for plan in (theatres.plan_cath_labs, theatres.plan_day_surgery)]
    return theatres.procedure_room_audit(*rooms, s.case_funnel, s.rates, s.working_hours, s.p)


def link_operations_to_stays(spark, root, params=None) -> DataFrame:
    """Theatre log joined to the discharge registry, so that theatre time carries the stay's diagnosis."""
    s = _s(spark, root, params)
    return theatres.link_operations_to_stays(s.table("surgeries"), s.table("discharges"))


def tracer_metrics(spark, root, params=None) -> DataFrame:
    """Bed and theatre metrics per tracer, expert and borrowed values filled in."""
    s = _s(spark, root, params)
    return tracer_history.tracer_metrics(s.rates, s.discharge_period_summary, s.operations_per_patient, s.duration_percentile, s.p)


def backtest_cases(spark, root, params=None) -> DataFrame:
    """Projected inpatient cases beside real ones, to judge rates and shares before planning with them."""
    s = _s(spark, root, params)
    return tracer_history.backtest_cases(s.pathway_cases, beds.discharge_metrics(s.tracer_discharges), s.p)


def plan_cath_labs(spark, root, params=None) -> DataFrame:
    s = _s(spark, root, params)
    return theatres.plan_cath_labs(s.pathway_cases, s.rates, s.working_hours, s.p)


def plan_day_surgery(spark, root, params=None) -> DataFrame:
    s = _s(spark, root, params)
    return theatres.plan_day_surgery(s.pathway_cases, s.rates, s.working_hours, s.p)


def occurrence_rates(spark, root, params=None, pattern: str | None = None) -> DataFrame:
    s = _s(spark, root, params)
    return theatres.occurrence_rates(s.table("surgeries"), pattern or s.p.occurrence_pattern)


def complication_search(spark, root, params=None, patterns=None) -> DataFrame:
    s = _s(spark, root, params)
    pats = tuple(patterns.items()) if isinstance(patterns, dict) else (patterns or s.p.complication_patterns)
    return theatres.complication_search(s.table("surgeries"), pats)


# -- outpatient -----------------------------------------------------------------
def clean_medical_visits(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).clean_medical_visits


def clean_nonmedical_visits(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).clean_nonmedical_visits


def visit_distribution(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).visit_distribution


def nonmedical_visit_distribution(spark, root, params=None) -> DataFrame:
    """Attended non-medical visits per patient described per profession over the whole history."""
    return _s(spark, root, params).nonmedical_distribution


def specialty_patients(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).specialty_patients


def remove_overlap(spark, root, params=None) -> DataFrame:
    s = _s(spark, root, params)
    return outpatient.remove_overlap(s.portfolio_items, s.pathway_cases, s.p)


def check_orphans(spark, root, params=None) -> DataFrame:
    s = _s(spark, root, params)
    return outpatient.check_orphans(s.portfolio_items, s.pathway_cases, s.p)


def find_duplicate_portfolio_entries(spark, root, params=None) -> DataFrame:
    return outpatient.find_duplicate_portfolio_entries(_s(spark, root, params).portfolio_items)


def unassigned_tracers(spark, root, params=None) -> DataFrame:
    s = _s(spark, root, params)
    return outpatient.unassigned_tracers(s.rates, s.portfolio_items)


def consultation_rooms(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).consultation_rooms


def rooms_ranking(spark, root, params=None) -> DataFrame:
    s = _s(spark, root, params)
    return outpatient.rooms_ranking(s.consultation_rooms, s.p)


def pathway_cases_by_stratum(spark, root, params=None) -> DataFrame:
    """Cases per tracer, care pathway, planning stratum and year."""
    return _s(spark, root, params).stratum_pathway_cases


def outpatient_modality_demand(spark, root, params=None) -> DataFrame:
    """Projected outpatients per specialty, patient group and year, in person and by telemedicine."""
    return _s(spark, root, params).outpatient_demand["by_modality"]


def _rooms_with_length(s: Scenario) -> DataFrame:
    """Rooms by modality; specialties that no visit length is known for are logged and left out."""
    rooms = s.rooms_by_modality
    missing = sorted(r.specialty for r in rooms.where("hours_per_visit is null").select("specialty").distinct().toLocalIterator())
    if missing:
        log.warning("no visit length, so no rooms, for %d specialties: %s", len(missing), ", ".join(missing))
    return rooms.where("hours_per_visit is not null")


def rooms_by_modality(spark, root, params=None) -> DataFrame:
    """Consultation rooms per specialty or profession, patient group and modality, with every factor."""
    return _rooms_with_length(_s(spark, root, params))


def consultation_room_audit(spark, root, params=None) -> DataFrame:
    """Target-year audit of consultation rooms: each portfolio entry beside the factors of its specialty."""
    s = _s(spark, root, params)
    return outpatient.consultation_room_audit(s.table("portfolio"), _rooms_with_length(s), s.working_hours, s.p)


def nonmedical_rooms(spark, root, params=None) -> DataFrame:
    """Consultation rooms per non-medical profession and planning year."""
    return outpatient.rooms_by_specialty(_rooms_with_length(_s(spark, root, params)), "nonmedical")


def _save_demand(s: Scenario, out: str, results: dict[str, Callable[[], DataFrame]]) -> dict[str, str]:
    """Save outpatient demand, then stop if the portfolio lists diagnoses without cases, else save ``results``."""
    written = write_bundle(s.outpatient_demand, out)
    if s.p.strict_orphans:
        outpatient.require_no_orphans(s.spark.read.parquet(written["orphans"]), written["orphans"])
    s.outpatient_demand["patients"] = s.spark.read.parquet(written["patients"])
    return written | write_bundle({name: make() for name, make in results.items()}, out)


def specialty_demand(spark, root, params=None, out_dir=None) -> DataFrame:
    """Seven outpatient demand outputs, saved; returns patients by modality."""
    written = _save_demand(_s(spark, root, params), _out(spark, out_dir, "specialty_demand"), {})
    return spark.read.parquet(written["by_modality"])


def plan_medical_rooms(spark, root, params=None, out_dir=None, cases_dir=None) -> DataFrame:
    """Medical rooms by specialty and planning year; saves demand, history and rooms."""
    s = _s(spark, root, params, cases_dir)
    written = _save_demand(s, _out(spark, out_dir, "plan_medical_rooms"), {
        "visit_distribution": lambda: s.visit_distribution, "working_hours": lambda: s.working_hours, "rooms": lambda: s.planned_rooms("medical")})
    return spark.read.parquet(written["rooms"])


def plan_nonmedical_rooms(spark, root, params=None, out_dir=None, cases_dir=None) -> DataFrame:
    """Non-medical rooms by profession (patient groups 1-3) and planning year; saves demand, history and rooms."""
    s = _s(spark, root, params, cases_dir)
    written = _save_demand(s, _out(spark, out_dir, "plan_nonmedical_rooms"), {
        "visit_distribution": lambda: s.nonmedical_distribution, "working_hours": lambda: s.working_hours, "rooms": lambda: s.planned_rooms("nonmedical")})
    return spark.read.parquet(written["rooms"])


# Portfolios under revision may list diagnoses that have no cases yet.  These
# variants save the list of them and plan the rest.
DRAFT_PORTFOLIO = PlanningParams(strict_orphans=False)


def draft_specialty_demand(spark, root) -> DataFrame:
    return specialty_demand(spark, root, DRAFT_PORTFOLIO)


def draft_medical_rooms(spark, root) -> DataFrame:
    return plan_medical_rooms(spark, root, DRAFT_PORTFOLIO)


def draft_nonmedical_rooms(spark, root) -> DataFrame:
    return plan_nonmedical_rooms(spark, root, DRAFT_PORTFOLIO)


# -- emergency ------------------------------------------------------------------
def triage_history(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).triage_history


def triage_shares(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).triage_shares


def triage_band_totals(spark, root, params=None) -> DataFrame:
    s = _s(spark, root, params)
    return emergency.triage_band_totals(s.triage_history, s.p)


def peak_year(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).peak_year


def emergency_demand(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).emergency_demand


def emergency_audit(spark, root, params=None) -> DataFrame:
    """Target-year audit of emergency visits per child cohort, from census children to visits."""
    s = _s(spark, root, params)
    return emergency.emergency_audit(s.emergency_demand, s.project_insured, s.peak_year, s.p)


def triage_allocation(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).triage_allocation


def plan_emergency(spark, root, params=None, out_dir=None) -> DataFrame:
    """Visits per cohort, category and year; saves history, peak, demand and allocation."""
    s = _s(spark, root, params)
    out = _out(spark, out_dir, "plan_emergency")
    _save_stages(s, ("triage_history", "peak_year", "emergency_demand", "triage_allocation"), out)
    written = write_bundle({"emergency_visits_by_category": emergency.plan_emergency(s.emergency_demand, s.triage_shares, s.peak_year)}, out)
    return spark.read.parquet(written["emergency_visits_by_category"])


# -- support services ------------------------------------------------------------
def clean_exams(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).clean_exams


def setting_base_patients(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).setting_base_patients


def exam_uptake(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).exam_uptake


def patient_overlap(spark, root, params=None) -> DataFrame:
    s = _s(spark, root, params)
    return support.patient_overlap(s.clean_exams, support.setting_base_pairs(s.setting_rows), s.setting_base_patients)


def intensity_ratio(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).intensity_ratio


def exams_per_patient(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).exams_per_patient


def select_metrics(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).select_metrics


def override_metrics(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).override_metrics


def current_production(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).current_production


def project_exams(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).project_exams


def lab_demand(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).lab_demand


def pharmacy_demand(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).pharmacy_demand


def growth_factor(spark, root, params=None) -> DataFrame:
    return _s(spark, root, params).growth_factor


def driver_summary(spark, root, params=None) -> DataFrame:
    s = _s(spark, root, params)
    return support.driver_summary(s.bed_demand, s.consultation_rooms, s.setting_patients, s.p)


def patient_year_totals(spark, root, params=None) -> DataFrame:
    s = _s(spark, root, params)
    return support.patient_year_totals(s.clean_stays, s.table("visits"), s.table("emergency_visits"), s.table("exams"))


def plan_exam_unit(spark, root, params=None, feed: str = "transfusion", out_dir=None) -> DataFrame:
    """One support unit's projected exams with setting totals; saves its metrics."""
    s = _s(spark, root, params)
    s.keep_feed(feed)
    keys = ("feed", "item", "setting", "year")
    projected = s.project_exams.groupBy("feed", "year").agg(F.sum("exams").alias("projected"))
    written = write_bundle(
        {
            "exam_uptake": s.exam_history.where("uptake is not null").select(*keys, "users", "uptake"),
            "exams_per_patient": s.exam_history.select(*keys, "n_users", "mean", "std", "p75", "max"),
            "override_metrics": s.override_metrics,
            "current_production": s.current_production,
            "growth_factor": support.growth_factor(projected, s.current_production, s.p),
            "projected_exams": support.plan_exam_unit(s.project_exams, s.setting_patients, feed),
        },
        _out(spark, out_dir, f"plan_exam_unit_{feed}"),
    )
    return spark.read.parquet(written["projected_exams"])


def plan_support(spark, root, params=None, out_dir=None) -> DataFrame:
    """All five support services: yearly projected volume per feed with growth factors."""
    s = _s(spark, root, params)
    out = _out(spark, out_dir, "plan_support")
    # Saved in dependency order: every later output reads the stages it shares.
    for name in ("bed_demand", "consultation_rooms", "setting_patients", "lab_demand", "pharmacy_demand",
                 "project_exams", "current_production", "growth_factor"):
        s.save(name, f"{out.rstrip('/')}/{name}")
    volumes = s.projected_volumes.join(s.growth_factor.select("feed", "mean_production", "factor"), "feed", "left")
    written = write_bundle(
        {
            "driver_summary": support.driver_summary(s.bed_demand, s.consultation_rooms, s.setting_patients, s.p),
            "volumes": volumes,
        },
        out,
    )
    return spark.read.parquet(written["volumes"])


# -- sizing -----------------------------------------------------------------------
def approx_distinct_patients(spark, root, params=None) -> DataFrame:
    s = _s(spark, root, params)
    return sizing.approx_distinct_patients({n: s.table(n) for n, _ in sizing.PATIENT_SOURCES})


def approx_exam_quantiles(spark, root, params=None) -> DataFrame:
    return sizing.approx_exam_quantiles(support.exams_per_user(_s(spark, root, params).clean_exams))


def top_exam_items(spark, root, params=None) -> DataFrame:
    return sizing.top_exam_items(_s(spark, root, params).table("exams"))


def late_record_report(spark, root, params=None) -> DataFrame:
    s = _s(spark, root, params)
    return sizing.late_record_report(s.table("visits"), s.table("emergency_visits"))


# -- ingestion and feeds ----------------------------------------------------------
def ingest_insured_rolls(spark, root, params=None, out_dir=None) -> DataFrame:
    """Load the insurer roll export into a validated table; bad rows go to quarantine."""
    from wardcast.sources.tables import table_path
    from wardcast.streaming.rolls_ingest import ingest_rolls

    out = _out(spark, out_dir, "ingest_insured_rolls")
    return ingest_rolls(spark, [table_path(root, "insured_rolls")], f"{out}/rolls", f"{out}/quarantine",
                        f"{out}/staging")


# -- whole hospital ---------------------------------------------------------------
def capacity_plan(spark, root, params=None, out_dir=None, cases_dir=None) -> DataFrame:
    """Beds, theatres, procedure rooms, consultation rooms and emergency visits in the planning years.

    Saves the case tables once and starts every resource from them, then saves each
    resource's detail.  Portfolio diagnoses without cases are saved as ``orphans``
    and don't stop the plan.
    """
    s, out = _s(spark, root, params, cases_dir), _out(spark, out_dir, "capacity_plan")
    if not cases_dir:
        _save_stages(s, CASE_STAGES, f"{out}/cases", {"pathway_cases": ["pathway"]})
    metrics = spark.read.parquet(write_bundle({"tracer_metrics": tracer_history.tracer_metrics(
        s.rates, s.discharge_period_summary, s.operations_per_patient, s.duration_percentile, s.p)}, out)["tracer_metrics"])
    written = write_bundle({
        "beds": capacity.beds_from_metrics(s.pathway_cases, metrics, s.p),
        "theatres": capacity.theatres_from_metrics(s.pathway_cases, metrics, s.working_hours, s.p),
        "cath_labs": theatres.plan_cath_labs(s.pathway_cases, s.rates, s.working_hours, s.p),
        "day_surgery_theatres": theatres.plan_day_surgery(s.pathway_cases, s.rates, s.working_hours, s.p),
        "rooms": _rooms_with_length(s),
        "emergency_visits": s.emergency_demand,
        "orphans": s.outpatient_demand["orphans"],
    }, out)
    saved = {name: spark.read.parquet(path) for name, path in written.items()}
    amount = lambda name, column, only="true": saved[name].where(only).select("year", F.col(column).alias("amount"))
    return capacity.capacity_plan({
        "beds": amount("beds", "beds"),
        "theatres": amount("theatres", "theatres"),
        "cath_labs": amount("cath_labs", "rooms", "tracer_code = 'Total'"),
        "day_surgery_theatres": amount("day_surgery_theatres", "rooms", "tracer_code = 'Total'"),
        "medical_rooms": amount("rooms", "rooms", "kind = 'medical'"),
        "nonmedical_rooms": amount("rooms", "rooms", "kind = 'nonmedical'"),
        "emergency_visits": amount("emergency_visits", "visits"),
    }, s.p)

"""Whole-stage jobs: their returned table agrees with the stage queries they combine."""

import pytest
from pyspark.sql import functions as F

from wardcast import queries
from wardcast.params import PlanningParams
from wardcast.plans import capacity
from wardcast.plans.outpatient import OrphanDiagnosesError, require_no_orphans
from wardcast.plans.population import DuplicateStratumError, check_distinct_strata
from wardcast.scenario import Scenario
from wardcast.sources.tables import schema_of
from wardcast.streaming.visit_load import append_batch, read_target


DRAFT = PlanningParams(strict_orphans=False)


def test_medical_rooms_follow_from_the_saved_demand(spark, data_dir, tmp_path):
    rooms = queries.plan_medical_rooms(spark, f"{data_dir}/sf0.001", DRAFT, str(tmp_path))
    saved = spark.read.parquet(f"{tmp_path}/patients").where("kind = 'medical' and patient_group in (1, 2)")
    expected = saved.groupBy("specialty", "year").agg(F.sum("patients").alias("expected"))
    joined = rooms.join(expected, ["specialty", "year"], "left")
    assert rooms.count() > 0 and joined.where("expected is null or abs(patients - expected) > 1e-9").count() == 0


def test_a_job_stops_on_orphans_after_saving_them(spark, data_dir, tmp_path):
    with pytest.raises(OrphanDiagnosesError, match="portfolio diagnoses have no cases"):
        queries.plan_nonmedical_rooms(spark, f"{data_dir}/sf0.001", out_dir=str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/orphans").count() > 0


def test_beds_from_saved_cases_equal_a_full_run(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    queries.plan_cases(spark, root, out_dir=str(tmp_path))
    started, full = queries.plan_beds(spark, root, cases_dir=str(tmp_path)), queries.plan_beds(spark, root)
    assert full.count() > 0 and started.exceptAll(full).count() == full.exceptAll(started).count() == 0


def test_exam_metrics_read_the_exams_once(spark, data_dir):
    s = Scenario(spark, f"{data_dir}/sf0.001", materialize=False)
    assert s.select_metrics.toPandas().shape[0] > 0
    plan = s.select_metrics._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("exam_year#") > 0 and sum("Relation" in line and "exam_id" in line for line in plan.splitlines()) == 1


def test_a_visit_batch_that_stops_midway_can_be_replayed(spark, tmp_path):
    # Made-up visits: one has two versions, one lacks its patient.
    rows = [(1, "a", "2020-01-01", "2020-01-02"), (1, "b", "2020-01-01", "2020-01-03"), (2, None, "2020-01-01", "2020-01-02")]
    made = spark.createDataFrame(rows, "visit_id long, patient_id string, visit_date string, recorded_at string")
    known = {f.name: F.col(f.name) for f in made.schema}
    batch = made.select(*(known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema_of("visits")))
    target, quarantine = f"{tmp_path}/target", f"{tmp_path}/quarantine"
    # The first attempt ends after part of its target rows.
    append_batch(batch.where("patient_id = 'a'"), target, quarantine)
    for _ in range(2):
        append_batch(batch, target, quarantine)
        assert [(r.visit_id, r.patient_id) for r in read_target(spark, target).collect()] == [(1, "b")]


def test_nonmedical_rooms_cover_attended_professions(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rooms = queries.plan_nonmedical_rooms(spark, root, DRAFT)
    assert rooms.columns == ["specialty", "year", "patients", "visits_per_patient", "visits", "hours", "rooms"]
    assert {r["year"] for r in rooms.select("year").distinct().collect()} <= {2025, 2030, 2040}
    # Non-medical visits take 0.75 hours by default.
    assert rooms.where(F.abs(F.col("hours") - F.col("visits") * 0.75) > 1e-9).count() == 0


def test_support_job_growth_matches_growth_factor(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    volumes = queries.plan_support(spark, root).where(F.col("year") == 2040)
    growth = queries.growth_factor(spark, root)
    joined = volumes.join(growth, "feed").collect()
    assert len(joined) == growth.count()
    for r in joined:
        assert r["projected"] == pytest.approx(r["projected_2040"])


def test_modality_split_has_target_year(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    by_mode = queries.specialty_demand(spark, root, DRAFT)
    assert set(r["modality"] for r in by_mode.select("modality").distinct().collect()) <= {"in_person", "telemedicine"}
    assert by_mode.where(F.col("year") == 2040).count() > 0


def test_orphans_stop_the_job(spark):
    # Made-up portfolio item with no cases.
    orphans = spark.createDataFrame([("medical", "Cardiología", 1, "hospitalizados", "Z99")],
                                    "kind string, specialty string, patient_group int, pathway string, dx string")
    with pytest.raises(OrphanDiagnosesError):
        require_no_orphans(orphans, "saved")
    require_no_orphans(orphans.limit(0), "saved")


def test_duplicate_stratum_names_are_an_error(spark):
    strata = spark.createDataFrame([(1, "Norte", "district"), (2, "Norte", "commune")],
                                   "commune_code int, stratum string, level string")
    with pytest.raises(DuplicateStratumError):
        check_distinct_strata(strata)


def test_capacity_plan_sums_its_resources_and_restarts_from_saved_cases(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    plan = {(r.resource, r.year): r.amount for r in queries.capacity_plan(spark, root, out_dir=f"{tmp_path}/first").collect()}
    again = {(r.resource, r.year): r.amount for r in queries.capacity_plan(spark, root, out_dir=f"{tmp_path}/again", cases_dir=f"{tmp_path}/first/cases").collect()}
    assert len(plan) == 21 and again == pytest.approx(plan)
    labs = {("cath_labs", r.year): r.rooms for r in queries.plan_cath_labs(spark, root).where("tracer_code = 'Total'").collect()}
    visits = {("emergency_visits", r.year): r.n for r in queries.emergency_demand(spark, root).groupBy("year").agg(F.sum("visits").alias("n")).collect()}
    for expected in (labs, visits):
        assert expected and {k: plan[k] for k in expected} == pytest.approx(expected)
    assert spark.read.parquet(f"{tmp_path}/first/orphans").count() > 0


def test_capacity_leaves_out_tracers_without_metrics(spark):
    p = PlanningParams(planning_years=(2030,))
    cases = spark.createDataFrame([("A", "hospitalizados", 2030, 365.25), ("B", "hospitalizados", 2030, 10.0), ("A", "quirurgicos", 2030, 30.0)],
                                  "tracer_code string, pathway string, year int, cases double")
    metrics = spark.createDataFrame([("A", 2.0, 4.0, 2.0, 5.0), ("B", 1.0, None, None, None)],
                                    "tracer_code string, per_patient double, mean_stay double, ops_per_patient double, hours_per_operation double")
    hours = spark.createDataFrame([(2030, 100.0)], "year int, theatre_hours double")
    amounts = {"beds": capacity.beds_from_metrics(cases, metrics, p).select("year", F.col("beds").alias("amount")),
               "theatres": capacity.theatres_from_metrics(cases, metrics, hours, p).select("year", F.col("theatres").alias("amount")),
               "empty": spark.createDataFrame([], "year int, amount double")}
    got = {r.resource: r.amount for r in capacity.capacity_plan(amounts, p).collect()}
    assert got == pytest.approx({"beds": 10.0, "theatres": 4.0, "empty": 0.0})

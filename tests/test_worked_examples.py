"""Hand-worked examples of the model's formulas, on small tables built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from wardcast.functions.numbers import age_band_floor, duration_hours
from wardcast.functions.text import title_case
from wardcast.params import Cohort, PlanningParams
from wardcast.plans import beds, calendar, cases, emergency, outpatient, population, support


def test_title_case_capitalises_after_any_non_letter(spark):
    df = spark.createDataFrame([("o'capama",), ("GUARENVACA-ÑANTE",), ("san vasal",), (None,)], "n string")
    got = [r[0] for r in df.select(title_case("n")).collect()]
    assert got == ["O'Capama", "Guarenvaca-Ñante", "San Vasal", None]


def test_age_band_floor_labels(spark):
    df = spark.createDataFrame([("05 a 09 años",), ("Más de 99 años",), ("S.I.",), ("Sin información",)], "b string")
    assert [r[0] for r in df.select(age_band_floor("b")).collect()] == [5, 99, None, None]


def test_duration_hours_reads_the_clock_token(spark):
    df = spark.createDataFrame([("0 days 01:27:01",), ("0 days 26:00:00",), ("sin dato",), (None,)], "t string")
    got = [r[0] for r in df.select(duration_hours("t")).collect()]
    assert math.isclose(got[0], 1 + 27 / 60 + 1 / 3600)
    assert got[1] == 26.0 and got[2] is None and got[3] is None


def _shares(spark, insured):
    p = PlanningParams(share_years=(2018, 2019), cohorts=(Cohort("todos", "true", "true"),))
    cbc = spark.createDataFrame([("todos", "X", 2018, 100), ("todos", "X", 2019, 300)],
                                "cohort string, stratum string, year int, persons bigint")
    ibc = spark.createDataFrame(insured, "cohort string, stratum string, year int, persons bigint")
    return population.insured_share(cbc, ibc, p).first()


def test_pooled_share_is_a_ratio_of_sums(spark):
    r = _shares(spark, [("todos", "X", 2018, 80), ("todos", "X", 2019, 150)])
    assert r["share_2018"] == 0.8 and r["share_2019"] == 0.5
    assert math.isclose(r["pooled_share"], 0.575)


def test_missing_insured_year_still_counts_in_the_denominator(spark):
    r = _shares(spark, [("todos", "X", 2018, 80)])
    assert r["share_2018"] == 0.8 and r["share_2019"] is None
    assert math.isclose(r["pooled_share"], 0.2)


def _tracer_rows(spark, rows):
    schema = ("tracer string, contained_codes string, pathway_label string, statistic string, cases_per_100k string, "
              "cohort string, catchment_formal string, catchment string, take_on_share double, inpatient_share double, "
              "surgical_share double, cathlab_share double, day_surgery_share double, surgical_specialty string, "
              "cathlab_hours double, day_surgery_hours double")
    return spark.createDataFrame(rows, schema)


def test_rates_cases_and_pathways(spark):
    p = PlanningParams(first_year=2025, last_year=2025, base_year=2025)
    tracers = _tracer_rows(spark, [
        ("A1 - inc", None, "x", "Incidencia", "50", "todos", None, "S", 0.5, 0.5, None, None, None, "CV", None, None),
        ("B1 - prev", None, "x", "Prevalencia", "50", "todos", None, "S", 0.5, None, None, None, None, None, None, None),
        ("C1 - cap", None, "x", "Acotado por oferta", "50", "todos", None, "S", 0.5, None, None, None, None, None, None, None),
        ("D1 - unknown", None, "x", "Incidencia", "s/i", "todos", None, "S", 0.5, None, None, None, None, None, None, None),
    ])
    rates = cases.annual_rates(tracers, p)
    projected = spark.createDataFrame([("todos", "S", 2025, 200000, 1.0, 200000.0)],
                                      "cohort string, stratum string, year int, census_persons bigint, "
                                      "pooled_share double, insured_persons double")
    expected = cases.expected_cases(rates, projected)
    catchment = cases.catchment_cases(rates, expected, p)
    taken = {r["tracer_code"]: r["taken_cases"] for r in catchment.collect()}
    assert math.isclose(taken["A1"], 50) and math.isclose(taken["B1"], 10) and taken["D1"] == 0.0
    capped = cases.supply_capped_cases(rates, p)
    assert [(r["tracer_code"], r["cases"]) for r in capped.collect()] == [("C1", 50.0)]
    pc = {(r["tracer_code"], r["pathway"]): r["cases"]
          for r in cases.pathway_cases(rates, catchment, capped, p).collect()}
    assert math.isclose(pc[("A1", "hospitalizados")], 25)
    assert math.isclose(pc[("A1", "UCI")], 25 * 0.21)
    assert ("A1", "quirurgicos") not in pc and ("B1", "hospitalizados") not in pc
    assert pc[("C1", "area_de_influencia")] == 50.0


def test_series_without_base_year_cases_is_dropped(spark):
    df = spark.createDataFrame([("T", "hospitalizados", 2025, 0.0), ("T", "hospitalizados", 2040, 9.0)],
                               "tracer_code string, pathway string, year int, cases double")
    from wardcast.operators.windows import keep_positive_at_year

    assert keep_positive_at_year(df, ["tracer_code", "pathway"], "cases", 2025).count() == 0


def test_discharge_metrics_count_a_null_patient_once(spark):
    df = spark.createDataFrame(
        [("G", 2020, "a", 2), ("G", 2020, "a", 4), ("G", 2020, "b", 6), ("G", 2020, None, 8)],
        "group_code string, discharge_year int, patient_id string, los_days int",
    )
    r = beds.discharge_metrics(df).first()
    assert (r["discharges"], r["patients"], r["bed_days"]) == (4, 3, 20)
    assert math.isclose(r["per_patient"], 4 / 3) and r["mean_stay"] == 5.0


def test_beds_and_care_level_rounding(spark):
    p = PlanningParams()
    pcs = spark.createDataFrame([("T", "hospitalizados", 2040, 1461.0)], "tracer_code string, pathway string, year int, cases double")
    summary = spark.createDataFrame([("T", "total", 2.0, 5.0)], "group_code string, period string, per_patient double, mean_stay double")
    demand = beds.bed_demand(pcs, summary, p)
    r = demand.first()
    assert r["bed_days"] == 14610.0 and math.isclose(r["beds"], 50.0)
    mix = {m["care_level"]: m["rounded"] for m in beds.bed_mix(demand, p).collect()}
    assert mix == {"UCI": 10, "UTI": 21, "medias": 18, "total": 50}


def test_regrouping_rules_follow_chains_and_stop_on_cycles(spark):
    code_set = spark.createDataFrame(
        [("B", "A", False), ("C", "B", False), ("C", "C", True), ("B", "B", True), ("X", "Y", False), ("Y", "X", False),
         ("X", "X", True), ("Y", "Y", True)],
        "tracer_code string, code string, is_own boolean",
    )
    groups = {r["code"]: (r["group_code"], r["steps_taken"]) for r in beds.tracer_groups(code_set).collect()}
    assert groups["A"] == ("C", 2) and groups["B"] == ("C", 1)
    assert groups["X"] == ("Y", 1) and groups["Y"] == ("X", 1)
    codes = spark.createDataFrame([("A",), ("B",), ("D",)], "code string")
    own = code_set.where("is_own").select("code")
    got = {r["code"]: r["group_code"] for r in beds.regroup_codes(codes, beds.tracer_groups(code_set), own).collect()}
    assert got == {"A": "C", "B": "C", "D": "D"}


def test_stay_days(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1), dt.date(2020, 1, 1), 1), (2, dt.date(2020, 1, 1), dt.date(2020, 1, 4), 1),
         (3, dt.date(2020, 1, 3), dt.date(2020, 1, 1), 1), (4, dt.date(2020, 1, 3), dt.date(2020, 1, 1), 2)],
        "discharge_id long, admit_date date, discharge_date date, activity_type int",
    ).withColumn("patient_id", F.lit("p"))
    got = sorted((r["discharge_id"], r["stay_days"]) for r in beds.clean_stays(df).collect())
    assert got == [(1, 1), (2, 3), (3, -2)]


def test_visit_distribution_quartiles(spark):
    rows = [("S", p, 2020) for p, n in (("a", 1), ("b", 2), ("c", 3), ("d", 10)) for _ in range(n)]
    df = spark.createDataFrame(rows, "specialty string, patient_id string, year int")
    r = outpatient.visit_distribution(df).first()
    assert r["mean"] == 4.0 and (r["p25"], r["p50"], r["p75"]) == (1.75, 2.5, 4.75) and r["total_visits"] == 16


def test_overlap_subtracts_the_last_row_from_the_first(spark):
    rows = [("S", 1, "p1", "D", 2040, 100.0), ("S", 1, "p2", "D", 2040, 40.0),
            ("S", 1, "p1", "E", 2040, 100.0), ("S", 1, "p2", "E", 2040, 40.0), ("S", 1, "p3", "E", 2040, 10.0),
            ("S", 1, "p1", "F", 2040, 7.0)]
    df = spark.createDataFrame(rows, "specialty string, patient_group int, pathway string, dx string, year int, cases double")
    got = {(r["dx"], r["pathway"]): r["cases"]
           for r in outpatient.subtract_overlap(df, ["specialty", "patient_group", "dx"], 2040).collect()}
    assert got == {("D", "p1"): 60.0, ("D", "p2"): 40.0, ("E", "p1"): 90.0, ("E", "p2"): 40.0, ("E", "p3"): 10.0,
                   ("F", "p1"): 7.0}


def test_overlap_order_comes_from_the_target_year(spark):
    rows = [("S", 1, "p1", "D", 2025, 5.0), ("S", 1, "p1", "D", 2040, 100.0),
            ("S", 1, "p2", "D", 2025, 8.0), ("S", 1, "p2", "D", 2040, 40.0)]
    df = spark.createDataFrame(rows, "specialty string, patient_group int, pathway string, dx string, year int, cases double")
    got = {(r["pathway"], r["year"]): r["cases"]
           for r in outpatient.subtract_overlap(df, ["specialty", "patient_group", "dx"], 2040).collect()}
    assert got == {("p1", 2025): -3.0, ("p1", 2040): 60.0, ("p2", 2025): 8.0, ("p2", 2040): 40.0}


def test_working_hours_with_a_test_calendar(spark):
    # A made-up holiday calendar used only by this test.
    days = [dt.date(2025, m, d) for m, d in ((1, 1), (5, 1), (9, 18), (9, 19), (12, 25))]
    holidays = spark.createDataFrame([(d, "x") for d in days + days[:1]], "holiday_date date, holiday_name string")
    p = PlanningParams(first_year=2025, last_year=2025)
    r = calendar.working_hours(calendar.working_days(holidays, p), p).first()
    assert r["room_hours"] == 3072.0 and r["theatre_hours"] == 3384.0


def test_uptake_counts_matching_patients_only(spark):
    clean = spark.createDataFrame([(1, "lab", p, 2020, "I", "inpatient", 1.0) for p in ("b", "d", "z")],
                                  "exam_id long, feed string, patient_id string, year int, item string, setting string, amount double")
    rows = spark.createDataFrame([("inpatient", 2020, p) for p in ("a", "b", "c", "d")], "setting string, year int, patient_id string")
    r = support.exam_uptake(clean, support.setting_base_pairs(rows), support.setting_base_patients(rows)).first()
    assert r["users"] == 2 and r["uptake"] == 0.5


def test_intensity_ratio_counts_non_users_as_zero(spark):
    stays = spark.createDataFrame([("a", 2020, 2), ("b", 2020, 4)], "patient_id string, year int, stay_days int")
    clean = spark.createDataFrame(
        [(i, "lab", p, 2020, "I", "inpatient", 1.0) for i, p in enumerate(["a"] * 6 + ["z"] * 9)],
        "exam_id long, feed string, patient_id string, year int, item string, setting string, amount double",
    )
    r = support.intensity_ratio(clean, stays).first()
    assert (r["n"], r["mean"], r["p75"], r["max"], r["exam_patients"]) == (2, 1.5, 2.25, 3.0, 2)


def test_emergency_demand_example(spark):
    p = PlanningParams(planning_years=(2025,))
    projected = spark.createDataFrame(
        [(c, "Distrito Norte", 2025, 0, 1.0, float(v)) for c, v in
         (("recien_nacidos_vivos", 100), ("entre_1_y_14", 900), ("entre_15_y_18", 200))],
        "cohort string, stratum string, year int, census_persons bigint, pooled_share double, insured_persons double",
    )
    peak = spark.createDataFrame([(2019, 1, 2, 0.5)], "year int, visits bigint, insured bigint, rate double")
    rows = emergency.emergency_demand(projected, peak, p).collect()
    assert math.isclose(sum(r["patients"] for r in rows), 700) and math.isclose(sum(r["visits"] for r in rows), 760)


@pytest.mark.parametrize("patients,uptake,per_user,expected", [(200.0, 0.25, 3.0, 150.0)])
def test_projected_exams(spark, patients, uptake, per_user, expected):
    m = spark.createDataFrame([("f", "i", "inpatient", uptake, per_user, None)],
                              "feed string, item string, setting string, uptake double, per_user double, note string")
    sp = spark.createDataFrame([("inpatient", 2025, patients)], "setting string, year int, patients double")
    assert support.project_exams(m, sp).first()["exams"] == expected

"""Hand-worked examples of history metrics and audits, on small tables built here."""

import datetime as dt

from pyspark.sql import functions as F

from wardcast import queries
from wardcast.params import PlanningParams
from wardcast.plans import beds, history_checks, support
from wardcast.sources.tables import schema_of

GROUPS = [("A", "T", 1, True)]


def test_patients_count_once_in_every_range_of_years(spark):
    rows = [("T", "a", 2019, 2), ("T", "b", 2019, 1), ("T", "b", 2020, 1), ("T", "c", 2020, 4), ("T", "a", 2022, 1), ("T", None, 2022, 3), ("T", None, 2019, 1)]
    tagged = spark.createDataFrame(rows, "group_code string, patient_id string, discharge_year int, los_days int")
    found = {(r.first_year, r.last_year): (r.discharges, r.patients, r.bed_days) for r in beds.history_period_metrics(tagged, tagged).collect()}
    assert found == {(2019, 2019): (3, 3, 4), (2020, 2020): (2, 2, 5), (2022, 2022): (2, 2, 4), (2019, 2020): (5, 4, 9), (2020, 2022): (4, 4, 9), (2019, 2022): (7, 4, 13)}


def test_readmissions_look_beyond_the_stretch_of_a_stay(spark):
    def stay(i, patient, start, end, dx="a "):
        return i, patient, dx, dt.date(2020, 1, 1) + dt.timedelta(start), dt.date(2020, 1, 1) + dt.timedelta(end), 1

    rows = [stay(1, "p", 0, 4), stay(2, "p", 4, 8), stay(3, "p", 19, 21), stay(3, "p", 19, 21), stay(4, "p", 60, 61), stay(5, "q", 5, 6), stay(6, "q", 36, 37, None), stay(7, None, 1, 2), stay(8, "r", 9, 8)]
    discharges = spark.createDataFrame(rows, "discharge_id int, patient_id string, dx string, admit_date date, discharge_date date, activity_type int")
    groups = spark.createDataFrame(GROUPS, "code string, group_code string, steps_taken int, is_tracer boolean")
    for span in (30, 37, 360):  # the result doesn't depend on how time is divided
        assert [tuple(r)[:4] for r in beds.readmissions(discharges, groups, 30, span).collect()] == [("T", 2020, 5, 3)]


def test_groups_without_a_known_patient_have_no_users(spark):
    clean = spark.createDataFrame(
        [("lab", "x", "inpatient", 2020, None, 1.0), ("lab", "y", "inpatient", 2020, "a", 1.0), ("lab", "y", "inpatient", 2021, None, 1.0)],
        "feed string, item string, setting string, year int, patient_id string, amount double")
    base = spark.createDataFrame([("inpatient", 2020, "a"), ("inpatient", 2020, "b"), ("inpatient", 2021, "a"), ("inpatient", 2021, "b")], "setting string, year int, patient_id string")
    sizes = support.setting_base_patients(base)
    uptake = {(r.item, r.year): (r.users, r.uptake) for r in support.exam_uptake(clean, base, sizes).collect()}
    assert uptake == {("x", 2020): (0, 0.0), ("y", 2020): (1, 0.5), ("y", 2021): (0, 0.0)}
    overlap = {r.year: (r.in_both, r.only_exams) for r in support.patient_overlap(clean, base, sizes).collect()}
    assert overlap == {2020: (1, 0), 2021: (0, 0)}
    selected = {r["item"]: (r.uptake, r.per_user) for r in support.select_metrics(support.exam_history(clean, base, sizes)).collect()}
    assert selected == {"x": (0.0, None), "y": (0.5, 1.0)}
    stays = base.withColumn("stay_days", F.lit(2))
    ratios = {(r.feed, r.year): (r.n, r["mean"], r.exam_patients) for r in support.intensity_ratio(clean, stays).collect()}
    assert ratios == {("lab", 2020): (2, 0.25, 1), ("lab", 2021): (2, 0.0, 0)}


def test_room_audit_repeats_the_factors_of_each_specialty(spark, data_dir):
    audit = queries.consultation_room_audit(spark, f"{data_dir}/sf0.001").toPandas()
    assert len(audit) and not audit.isna().any().any()
    product = audit.patients_2040 * audit.visits_per_patient * audit.hours_per_visit / audit.room_hours_2040
    assert (abs(product - audit.rooms_2040) < 1e-9).all()
    rooms = queries.rooms_by_modality(spark, f"{data_dir}/sf0.001").where("year = 2040").toPandas()
    keys = ["kind", "specialty", "patient_group", "modality"]
    joined = audit.merge(rooms, on=keys)
    assert len(joined) == len(audit) and (joined.rooms_2040 == joined.rooms).all()


def shuffles_of(df, column):
    """Shuffles in the plan that deal rows out by ``column``."""
    plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange hashpartitioning" in line and f"{column}#" in line.split("hashpartitioning")[1].split(")")[0] for line in plan.splitlines())


def test_faulty_rows_of_repeated_ids_shuffle_whole_rows_once(spark):
    # Made-up emergency visits: id 1 has two different rows, one of them twice; id 2 has copies; a null id occurs twice.
    rows = [(1, "a", "C1"), (1, "a", "C1"), (1, "b", "C1"), (2, None, "C2"), (2, None, "C2"), (3, "a", None), (4, "a", "C3"), (None, "a", "C1"), (None, "b", "C1")]
    tables = {name: spark.createDataFrame([], schema_of(name)) for name in history_checks.CHECKS}
    made = spark.createDataFrame(rows, "er_visit_id long, patient_id string, triage string")
    known = {f.name: F.col(f.name) for f in made.schema}
    tables["emergency_visits"] = made.select(*(known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema_of("emergency_visits")))
    faulty = history_checks.faulty_rows(tables, spark.createDataFrame([], schema_of("portfolio")), PlanningParams())["emergency_visits"]
    found = {(r.er_visit_id, r.patient_id): (r.copies, r.repeats, r.faults) for r in faulty.collect()}
    assert found == {(1, "a"): (2, 1, ["repeated"]), (1, "b"): (1, 1, ["repeated"]), (2, None): (2, 1, ["repeated", "no_patient"]),
                     (3, "a"): (1, 0, ["no_triage"]), (None, "b"): (1, 1, ["repeated"])}
    assert shuffles_of(faulty, "er_visit_id") == 1


def test_exam_history_deals_exams_out_once(spark):
    rows = [("x", "a", 1.0), ("x", "a", None), ("x", "a", 2.0), ("x", "b", 1.0), ("x", None, 5.0), ("x", None, 5.0), (None, "a", 1.0)]
    clean = spark.createDataFrame([("lab", "inpatient", 2020, *row) for row in rows], "feed string, setting string, year int, item string, patient_id string, amount double")
    users = {(r["item"], r.patient_id): r.exams for r in support.exams_per_user(clean).collect()}
    assert users == {("x", "a"): 3.0, ("x", "b"): 1.0, ("x", None): None, (None, "a"): 1.0}
    base = spark.createDataFrame([("inpatient", 2020, "a")], "setting string, year int, patient_id string")
    history = support.exam_history(clean, base, support.setting_base_patients(base))
    assert {r["item"]: (r.users, r.n_users, r.max) for r in history.collect()} == {"x": (1, 2, 3.0), None: (1, 1, 1.0)}
    # One shuffle of the exams and one of the patients they are joined with.
    assert shuffles_of(support.exams_per_user(clean).join(base, ["setting", "year", "patient_id"], "left"), "patient_id") == 2

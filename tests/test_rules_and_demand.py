"""Worked results: long rule chains, lenient parsing, CSV exports, and rooms by modality."""

import pytest
from pyspark.sql import functions as F

from wardcast.functions.numbers import coerce_number, duration_hours
from wardcast.functions.text import fold_accents
from wardcast.params import PlanningParams
from wardcast.plans.beds import resolve_rules
from wardcast.plans.outpatient import modality_demand, rooms_by_modality, rooms_by_specialty
from wardcast.sources.tables import read_csv_set


def test_rule_chains_have_no_longest_length(spark):
    rules = spark.createDataFrame([(f"C{i}", f"C{i + 1}") for i in range(110)], "src string, dst string")
    first = resolve_rules(rules).where("code = 'C0'").first()
    assert (first.group_code, first.steps_taken) == ("C110", 110)


def test_only_decimal_text_is_a_number(spark):
    texts = ["50", " 1.5 ", "-2e3", "50d", "5f", "NaN", "Infinity", "s/i", "", None]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(coerce_number("t")).collect()
    assert [r[0] for r in got] == [50.0, 1.5, -2000.0] + [None] * 7


def test_duration_follows_the_days(spark):
    texts = ["0 days 01:30:00", "1 days 25:00:36", "01:27:01", "0 days", "0 days x 01:00:00", None]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(duration_hours("t")).collect()
    assert [r[0] for r in got] == [1.5, 25.01, None, None, None, None]


def test_combining_accents_fold_like_ready_made_ones(spark):
    row = spark.createDataFrame([("Cardiologi\u0301a", "Cardiología")], "a string, b string").select(fold_accents("a"), fold_accents("b")).first()
    assert row[0] == row[1] == "CARDIOLOGIA"


def test_csv_exports_are_matched_by_name(spark, tmp_path):
    (tmp_path / "A.CSV").write_text("a, b\n1,x\n", encoding="latin-1")
    (tmp_path / "two.txt").write_text("b,other,a\nñ,9,2\nz,9,bad\n", encoding="latin-1")
    schema = spark.createDataFrame([], "a int, b string, c double").schema
    got = read_csv_set(spark, [str(tmp_path)], schema, encoding="ISO-8859-1")
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "x", None), (2, "ñ", None), (None, "z", None)]
    (tmp_path / "none").mkdir()
    with pytest.raises(FileNotFoundError):
        read_csv_set(spark, [str(tmp_path / "none")], schema)


def test_rooms_from_one_diagnosis_on_three_pathways(spark):
    p = PlanningParams()
    items = spark.createDataFrame([("medical", "Cardio", 1, path, "I21", 0.5) for path in "abc"], "kind string, specialty string, patient_group int, pathway string, dx string, attend_share double")
    cases = spark.createDataFrame([(path, "I21", p.in_person_strata[0], 2040, n) for path, n in (("a", 100.0), ("b", 40.0), ("c", 10.0))], "pathway string, tracer_code string, stratum string, year int, cases double")
    demand = modality_demand(items, cases, p)
    assert [tuple(r) for r in demand.collect()] == [("medical", "Cardio", 1, "in_person", 2040, 140.0, 70.0)]  # 90 + 40 + 10
    history = spark.createDataFrame([("Cardio", 2.0)], "specialty string, p75 double")
    lengths = spark.createDataFrame([("Cardio ", 0.5)], "specialty string, hours_per_visit double")
    hours = spark.createDataFrame([(2040, 35.0)], "year int, room_hours double")
    rooms = rooms_by_modality(demand, history, history.limit(0), lengths, hours, p)
    assert rooms.first().rooms == 2.0
    assert tuple(rooms_by_specialty(rooms, "medical").first()) == ("Cardio", 2040, 70.0, 2.0, 140.0, 70.0, 2.0)

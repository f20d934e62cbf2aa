"""Approximate sizing queries checked against exact brute-force answers."""

import pytest
from pyspark.sql import functions as F

from wardcast import queries
from wardcast.plans import sizing, support


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_patients_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {(r["source"], r["year"]): (r["patients"], r["rows"]) for r in queries.approx_distinct_patients(spark, root).collect()}
    exact = {}
    for name, year_col in sizing.PATIENT_SOURCES:
        df = spark.read.parquet(f"{root}/{name}.parquet")
        for r in df.groupBy(year_col).agg(F.count_distinct("patient_id").alias("p"), F.count(F.lit(1)).alias("n")).collect():
            exact[(name, r[year_col])] = (r["p"], r["n"])
    assert set(got) == set(exact)
    close = 0
    for key, (p, n) in exact.items():
        est, rows = got[key]
        assert rows == n
        if p > 0:
            assert est >= 1
        close += abs(est - p) <= 0.05 * p
    assert close >= 0.95 * len(exact)


def test_exam_quantile_is_an_observed_value_near_the_exact_rank(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = queries.approx_exam_quantiles(spark, root)
    per_user = support.exams_per_user(support.clean_exams(spark.read.parquet(f"{root}/exams.parquet")))
    keys = ["feed", "item", "setting", "year"]
    values = per_user.groupBy(*keys).agg(F.sort_array(F.collect_list("exams")).alias("v"))
    rows = got.join(values, keys).collect()
    assert len(rows) == got.count() == values.count()
    for r in rows:
        v = r["v"]
        assert r["n_users"] == len(v)
        assert r["p75"] in v
        lo = sum(1 for x in v if x < r["p75"])
        hi = sum(1 for x in v if x <= r["p75"])
        target = 0.75 * len(v)
        assert lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1


@pytest.mark.parametrize("query", [queries.exams_per_patient, queries.approx_exam_quantiles])
def test_users_of_an_input_split_are_not_held_in_memory(spark, data_dir, capsys, query):
    query(spark, f"{data_dir}/sf0.001").explain()
    plan = capsys.readouterr().out
    assert plan.rindex("Exchange") > plan.rindex("HashAggregate")  # inputs stand below


def test_top_items_hold_every_item_above_one_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = queries.top_exam_items(spark, root).collect()
    exams = spark.read.parquet(f"{root}/exams.parquet")
    total = exams.count()
    exact = {r["item"]: r["c"] for r in exams.groupBy("item").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert len(got) == min(20, len(exact))
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    listed = {r["item"]: r["rows"] for r in got}
    for item, c in exact.items():
        if c > 0.01 * total:
            assert item in listed
    for item, c in listed.items():
        assert abs(c - exact[item]) <= 0.001 * total

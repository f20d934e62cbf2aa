"""Compare a Spark result with a DuckDB result, row for row, floats approximately."""

from __future__ import annotations

import math

import duckdb

TABLES = [
    "census", "census_previous_edition", "insured_rolls", "tracers", "portfolio", "metric_overrides", "holidays", "hours_per_visit",
    "discharges", "surgeries", "visits", "exams", "emergency_visits",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(r) for r in res.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, list):
        return tuple(sorted(v))
    if hasattr(v, "tolist"):
        return tuple(sorted(v.tolist()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, cols: list[str], expected: list[tuple], rel: float = 1e-6) -> None:
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), f"{g} != {e}"
            else:
                assert a == b, f"{g} != {e}"

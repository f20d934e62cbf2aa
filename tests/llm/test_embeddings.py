"""Whitening and hard negatives against direct solutions on small tables made up for the tests."""

import numpy as np
import pytest

from wardcast.llm import hard_negatives, whitening
from wardcast.llm.hard_negatives import hilbert_keys


def test_whitened_vectors_follow_the_eigenvectors_of_their_covariance(spark):
    random = np.random.default_rng(1)
    x = (random.normal(size=(300, 6)) @ random.normal(size=(6, 6)) * 50).astype(int) + 10**6
    rows = [(i, v.tolist(), "other") for i, v in enumerate(x)] + [(900, None, "x"), (901, [1, 2], "x"), (0, x[0].tolist(), "repeated")]
    x = np.vstack([x, x[:1]])
    table = spark.createDataFrame(rows, "id bigint, vector array<bigint>, component string")
    found = whitening.whiten(table, "id", "vector", components=4).toPandas()
    assert len(found) == 301 * 4 and set(found.n) == {301}
    centred = x - x.sum(axis=0) / 301
    values, vectors = np.linalg.eigh(centred.T @ centred / 301)
    for component in range(1, 5):
        got = found[found.component == component].drop_duplicates("id").set_index("id").sort_index()
        want = centred[:300] @ vectors[:, -component] / np.sqrt(values[-component])
        assert np.allclose(np.abs(got.whitened), np.abs(want), atol=1e-9)
        assert got.explained.iloc[0] == pytest.approx(values[-component] / values.sum())
    exact = ((301 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert found[found.id == 5].deviation.iloc[0] == exact[5]
    assert found.identity_error.max() < 1e-10


def test_directions_without_variance_have_no_component(spark):
    rows = [(i, [i, 2 * i, 7]) for i in range(5)]
    found = whitening.whiten(spark.createDataFrame(rows, "id int, vector array<bigint>"), "id", "vector").toPandas()
    assert set(found.component) == {1} and len(found) == 5
    same = spark.createDataFrame([(1, [3, 3]), (2, [3, 3])], "id int, vector array<bigint>")
    assert whitening.whiten(same, "id", "vector").count() == 0
    assert whitening.whiten(same.where("id > 2"), "id", "vector").count() == 0


def test_incomplete_vectors_are_recognised(spark):
    rows = [([1.0, 2.0],), ([1.0, None],), ([float("nan"), 1.0],), ([float("-inf"), 1.0],), ([],), (None,)]
    table = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in table.select(whitening.complete("v")).collect()] == [True, False, False, False, False, False]
    assert table.limit(1).select(whitening.fixed_point("v", 64, 10)).first()[0] == [74, 138]


def test_the_curve_visits_neighbouring_cells_in_turn():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(np.array(hilbert_keys(cells, 3), dtype=object))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def by_hand(rows, anchors, positives, negatives, low, high):
    out = []
    for a, label, v in anchors:
        scored = sorted((-int(np.dot(v, w)), i, other) for i, other, w in rows if i != a)
        for p, positive, _ in [x for x in scored if x[2] == label][:positives]:
            fit = [(s, i) for s, i, other in scored if other != label and low * -p <= 100 * -s <= high * -p]
            out += [(a, positive, r, i, -p, -s) for r, (s, i) in enumerate(fit[:negatives], 1)]
    return sorted(out)


def test_negatives_equal_those_of_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    random = np.random.default_rng(2)
    rows = [(i, int(random.integers(3)), random.integers(-9, 10, 4).tolist()) for i in range(150)]
    rows += [(i, i % 3, [5, 5, 5, 5]) for i in range(150, 200)]  # ties
    odd = [(300, None, [1, 1, 1, 1]), (301, 1, None), (302, 1, [1, 2])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "id bigint, label int, vector array<bigint>, place string")
    found = hard_negatives.mine(table, table.where("id % 10 = 0"), positives=4, negatives=2, window=(50, 95))
    assert sorted(map(tuple, found.collect())) == by_hand(rows, [r for r in rows if r[0] % 10 == 0], 4, 2, 50, 95)
    assert hard_negatives.mine(table.where("id < 0"), table).count() == 0
    assert hard_negatives.mine(table, table.where("id < 0")).count() == 0

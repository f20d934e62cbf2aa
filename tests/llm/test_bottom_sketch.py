"""Groups of similar documents against a comparison of all pairs; the texts are made up for the tests."""

import random

import numpy as np

from wardcast.llm import bottom_sketch
from wardcast.llm.bottom_sketch import candidate_links, candidates_by_difference, differences, hub_links, inverted_lists, likely, near_duplicate_groups, parity, retained


def groups_by_hand(rows, size, similarity):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            union = sets[i] | sets[j]
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= similarity * len(union) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((rows[i][0], len(sets[i]), first[group[i]]) for i in range(len(rows)))


def test_groups_equal_those_of_all_pairs(spark):
    choice = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    passage = choice.choices(words, k=60)
    rows = []
    for length in [4, 5, 6, 7, 9, 12, 20, 50, 120, 300]:
        for _ in range(4):
            text = choice.choices(words, k=length) + (passage if length > 40 else [])
            rows.append(" ".join(text))
            for changes in range(1, 7):  # ever more different from the first text
                copy = list(text)
                for _ in range(max(1, changes * length // 60)):
                    copy[choice.randrange(length)] = choice.choice(words)
                rows.append(" ".join(copy))
    rows += [rows[0], rows[-1].upper(), "one", "one", "One two", "", " \n", None, "é é é", "word " * 30000]
    numbered = [(i, text) for i, text in enumerate(rows)]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in numbered], "doc_id bigint, text string, digest string, n int").repartition(5)
    found = near_duplicate_groups(docs, shingle_words=2, similarity=80)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect())) == groups_by_hand(numbered, 2, 80)


def test_similar_sets_share_a_key_wherever_they_differ():
    numbers, unknown = np.random.default_rng(5), (np.zeros(0, np.uint64), np.zeros(0, np.uint16))
    for similarity in [50, 66, 67, 80, 95]:
        for n in [*range(2, 40), 333]:
            union = np.unique(numbers.integers(0, 2**64, n, np.uint64))
            most = n * (100 - similarity) // 100
            for places in [np.arange(most), np.arange(most) * 2, np.arange(most) * 2 + 1, numbers.permutation(n)[:most]]:
                for one in [np.zeros(most, bool), np.arange(most) % 2 == 0]:  # which set lacks the shingle
                    places = places[places < n]
                    x, y = np.delete(union, places[one[: len(places)]]), np.delete(union, places[~one[: len(places)]])
                    assert set(retained(x, similarity, unknown)) & set(retained(y, similarity, unknown)), (similarity, n, places)


def test_different_texts_that_share_single_shingles_are_not_compared(spark, monkeypatch):
    choice = random.Random(8)
    rows = [(i, " ".join(f"w{choice.randrange(60)}" for _ in range(60))) for i in range(300)]
    rows += [(300 + i, text + " end") for i, (_, text) in enumerate(rows[:20])]
    compared = []
    monkeypatch.setattr(bottom_sketch, "common_shingles", lambda *_: (np.zeros(0, np.uint64), np.zeros(0, np.uint16)))  # as in a table so large that few are known
    monkeypatch.setattr(bottom_sketch, "likely", lambda links, *others: compared.append(links.count()) or likely(links, *others))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), shingle_words=2, similarity=80)
    assert sorted(map(tuple, found.collect())) == groups_by_hand(rows, 2, 80)
    assert sum(compared) < len(rows)  # over a thousand pairs share a single shingle early in the order


def test_all_members_of_a_long_list_are_compared_unless_connected(spark):
    classes = spark.range(120).selectExpr("id as class", "5L as n", "array(7L, 8L) as retained")
    known = spark.range(100).selectExpr("id as class", "0L as component")
    found = candidate_links(inverted_lists(classes), known, 80)
    assert sorted(map(tuple, found.collect())) == [(a, b) for a in range(120) for b in range(max(a + 1, 100), 120)]


def test_texts_at_the_edge_of_a_large_group_are_not_paired_with_all_of_it(spark, monkeypatch):
    choice = random.Random(4)
    first = [f"w{i}" for i in range(150)]

    def changed(text, changes):
        places = set(choice.sample(range(len(text)), changes))
        return [f"new{choice.randrange(10**9)}" if i in places else word for i, word in enumerate(text)]

    texts = [changed(first, choice.randint(3, 4)) for _ in range(150)] + [changed(first, choice.randint(7, 8)) for _ in range(100)]
    texts += [changed(text, 3) for text in texts[-20:]]
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    compared = []
    monkeypatch.setattr(bottom_sketch, "likely", lambda links, *others: compared.append(links.count()) or likely(links, *others))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), shingle_words=2, similarity=80)
    assert sorted(map(tuple, found.collect())) == groups_by_hand(rows, 2, 80)
    assert compared[-1] < 20 * len(rows)  # all pairs that share a list are about 70 a text


def test_differences_from_a_hub_find_every_similar_pair(spark):
    choice = random.Random(6)
    sets = [set(range(60))]
    for _ in range(160):
        near = choice.choice(sets[:40])
        lost, new = choice.randrange(12), choice.randrange(12)
        sets.append(near - set(choice.sample(sorted(near), min(lost, len(near) - 1))) | {choice.randrange(60, 160) for _ in range(new)})
    similar = {(i, j) for j in range(len(sets)) for i in range(j) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])}
    inside = {0} | {j for i, j in similar if i == 0 and j % 2}  # the others like the hub aren't connected yet
    around = spark.createDataFrame([(0, i, 0 if i in inside else i, i not in inside) for i in range(len(sets))], "hub bigint, class bigint, component bigint, outside boolean")
    members = differences(around, spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "class bigint, shingles array<bigint>"))
    near_hub = {tuple(r) for r in hub_links(members, 80).collect()}
    assert near_hub == {(i, j) for i, j in similar if i == 0 and j not in inside}
    connected = inside | {j for _, j in near_hub}
    apart = {(i, j) for i, j in similar if not {i, j} <= connected}
    assert len(apart) > 50
    assert apart <= {tuple(r) for r in candidates_by_difference(members, 80).collect()}


def test_lists_leave_out_members_of_too_different_sizes(spark):
    classes = spark.createDataFrame([(1, 10, [7]), (2, 100, [7]), (3, 124, [7]), (4, 200, [7])], "class bigint, n bigint, retained array<bigint>")
    assert sorted(r.x["class"] for r in inverted_lists(classes, 80).collect()) == [2, 3]


def test_parities_rule_out_different_sets_but_no_similar_ones(spark):
    numbers = np.random.default_rng(2)
    rows, similar, different = [], [], []
    for i, n in enumerate([1, 9, 85, 86, 100, 171, 700, 5500]):
        first = numbers.integers(0, 2**64, n, np.uint64)
        most = n // 4  # so many more make a set that is just similar
        grown, other = np.append(first, numbers.integers(0, 2**64, most, np.uint64)), numbers.integers(0, 2**64, n, np.uint64)
        rows += [(3 * i + j, len(s), parity(s).tolist()) for j, s in enumerate([first, grown, other])]
        similar.append((3 * i, 3 * i + 1))
        different.append((3 * i, 3 * i + 2))
    classes = spark.createDataFrame(rows, "class bigint, n bigint, parity array<bigint>")
    links = spark.createDataFrame(similar + different, "a bigint, b bigint")
    assert sorted(map(tuple, likely(links, classes, 80).collect())) == similar


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (None, "x y"), (4, None)], "doc_id bigint, text string")
    found = sorted(map(tuple, near_duplicate_groups(docs, 2, 80).collect()), key=str)
    assert found == sorted([(None, 3, 3), (3, 3, 3), (3, 3, 3), (None, 1, None), (4, 0, 4)], key=str)
    assert near_duplicate_groups(docs.where("doc_id > 9"), 2, 80).count() == 0

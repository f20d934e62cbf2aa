"""Operators against brute force, exact round trips and held-out answers, on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wardcast.llm import decontamination, languages, licenses, packing, quality_model, quality_rules, queries, simhash, token_count, token_ids, url_filter, warc
from wardcast.llm.components import components

# Made-up texts: nulls, no words, repeats, a very long one, and other alphabets.
rng = random.Random(3)
WORDS = "the of and to house river stone green über maison élan Ωmega 梦 x1 12".split()
TEXTS = [None, "", "  \t\n ", "one", "one two", "a a a a a a", "ONE two\nthree", "Ωmega élan"] + [" ".join(rng.choices(WORDS, k=rng.randint(1, 80))) for _ in range(60)] + [" ".join(rng.choices(WORDS, k=30_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "fr", None][i % 3], "clash") for i, t in enumerate([*TEXTS, *TEXTS[8:12]])]
    return spark.createDataFrame([*rows, (None, "no id", None, None)], "doc_id long, text string, lang string, fingerprint string")


def test_components_match_union_find(spark):
    pairs = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(i, i + 1) for i in range(300, 360)] + [(500, i) for i in range(501, 540)]
    root = {x: x for p in pairs for x in p}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    got = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {x: root[x] for p in pairs if p[0] != p[1] for x in p}


def test_links_within_two_bits_are_found():
    base = [rng.getrandbits(63) for _ in range(5)]
    values = np.array(sorted({b ^ sum(1 << k for k in rng.sample(range(63), rng.randint(0, 3))) for b in base for _ in range(60)}), np.int64)
    def groups(links):
        root = {int(v): int(v) for v in values}
        find = lambda x: x if root[x] == x else find(root[x])
        for a, b in links:
            root[find(a)] = find(b)
        return {frozenset(x for x in root if find(x) == r) for r in map(find, root)}
    brute = [(int(a), int(b)) for a in values for b in values if a < b and int(a ^ b).bit_count() <= 2]
    assert groups(simhash.spanning_links(values, 2)) == groups(brute)


def test_near_duplicate_groups(spark, docs):
    got = simhash.near_duplicate_groups(docs).collect()
    assert len(got) == docs.count()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got if r.doc_id is not None}
    group = {r.doc_id: r.component_id for r in got}
    assert prints[0] == prints[1] == prints[2] == 0 and group[2] == 0
    assert all(group[a] == group[b] for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert all(group[len(TEXTS) + i] <= 8 + i for i in range(4))


def test_leaks_match_brute_force_and_go_away(spark, docs):
    items = [("a", " ".join(TEXTS[20].split()[:14])), ("b", "One, TWO"), ("c", None), ("d", "!!"), (None, "three"), ("e", " ".join(TEXTS[-1].split()[500:530]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    phrases = {}
    for item, text in items:
        words = decontamination.words_of(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            phrases.setdefault(tuple(words[i : i + 10]), set()).update([item] if item else [])
    for block_bytes in (1 << 20, 1):
        for row in decontamination.find_leaks(docs, benchmark, 10, block_bytes).where("doc_id is not null").collect():
            words, hit, names = decontamination.words_of([*TEXTS, *TEXTS[8:12]][row.doc_id]), set(), set()
            for phrase, owners in phrases.items():
                for i in range(len(words) - len(phrase) + 1):
                    if words[i] == phrase[0] and tuple(words[i : i + len(phrase)]) == phrase:
                        hit.update(range(i, i + len(phrase)))
                        names |= owners
            assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names))
    cleaned = decontamination.remove_leaks(docs, benchmark)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    assert decontamination.find_leaks(cleaned, benchmark).where("n_hit > 0").count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_archives_return_every_page(spark, tmp_path):
    long = "é" * 80
    rows = [(1, "http://a.example/x y", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "\r\n\r\nWARC/1.1\r\n" * 9), (7, "u", long), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    got = {r.page_id: r for r in warc.read_archives(warc.archive_pages(pages, f"file:{tmp_path}/w")).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {2: 1, 7: 1, None: 1}
    # Of repeated rows one keeps the payload; rows without an id can't be referred to.
    repeated = spark.createDataFrame([(3, "u", long), (3, "u", long), (3, "v", long), (None, "u", long * 2), (None, "u", long * 2)], pages.drop("digest").schema)
    again = warc.read_archives(warc.archive_pages(repeated, f"file:{tmp_path}/r")).collect()
    assert Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in again) == {(3, "response", None, 160): 1, (3, "revisit", 3, 160): 2, (None, "response", None, 320): 2}
    assert warc.read_archives(warc.archive_pages(pages.limit(0), f"file:{tmp_path}/e")).count() == 0


def test_quality_counts_match_brute_force(docs):
    rows = quality_rules.judge_quality(docs).where("doc_id is not null").collect()
    for row in rows:
        text = [*TEXTS, *TEXTS[8:12]][row.doc_id] or ""
        words = text.split()
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words)) and not (row.kept and row.base_failed)


def test_token_counts_equal_the_library(spark, docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, transducer = sentencepiece.SentencePieceProcessor(model_file=path), token_count.CountingTransducer.load(path)
    odd = ["".join(rng.choices("abcthe ▁  \n\t.,é梦😀<s>/19", k=rng.randint(0, 50))) for _ in range(3000)] + [a + " " * n + b for n in range(36) for a in ("", "x") for b in ("", "the", "Ω")]
    for text in odd:
        assert transducer.count(text) == transducer.count(text, chunk_chars=5) == len(library.encode(text)), repr(text)
    # Texts without spaces: the state before a chunk matters only for its first characters.
    for letters in ("的一是不了人我在有他这中大来上国", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "a"):
        text = "".join(rng.choices(letters, k=4000))
        assert transducer.count(text) == transducer.count(text, chunk_chars=100) == len(library.encode(text))
        if len(letters) > 1:
            assert all(len(transducer.chunk_map(text[i : i + 100]).head) < 100 for i in range(0, 4000, 100))
    got = token_count.count_tokens(docs, path, 100).where("doc_id is not null").collect()
    for row in got:
        text = [*TEXTS, *TEXTS[8:12]][row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text))) and row.over_limit == (row.n_tokens > 100)


def test_languages_on_held_out_and_mixed_texts(spark):
    known = {"en": "the river and the old house of stone were there with that thing", "de": "der alte Fluss und das Haus aus Stein waren nicht mehr für die Leute", "ru": "старый дом и река были там где люди"}
    rows = [(f"{lang}{i}", " ".join(rng.choices(text.split(), k=20)), lang) for lang, text in known.items() for i in range(40)]
    docs = spark.createDataFrame([*rows, ("n", None, "en"), ("u", "some text", None)], "doc_id string, text string, lang string")
    model = languages.train(docs)
    mixed = f"{known['en']} {known['de']}"
    tests = spark.createDataFrame([(known["en"],), (known["de"],), (known["ru"],), (mixed,), (None,), ("12 !?",), ("«»",)], "text string")
    found = [r.x for r in tests.coalesce(1).select(languages.label_languages("text", model).alias("x")).collect()]
    assert [x.lang for x in found[:3]] == ["en", "de", "ru"] and [x.lang for x in found[4:]] == ["und"] * 3
    assert [s.lang for s in found[3].spans] == ["en", "de"] and all(0 <= x.score <= 1 for x in found)
    assert languages.train(docs.limit(0)).languages == []


def test_quality_model_on_held_out_texts(spark):
    good = [" ".join(rng.choices(WORDS[:9], k=60)) for _ in range(150)]
    bad = [" ".join([rng.choice(WORDS)] * 60) for _ in range(75)] + [x.upper().replace(" ", "!! ") for x in good[:75]]
    rows = spark.createDataFrame([(t, y) for texts, y in ((good, 1), (bad, 0)) for t in texts] + [(None, None)], "text string, label int").withColumn("statistics", quality_model.text_statistics("text"))
    held_out = F.crc32(F.coalesce("text", F.lit("")).cast("binary")) % 4 == 0
    model = quality_model.fit(rows.where(~held_out))
    scored = rows.where(held_out & F.col("label").isNotNull()).select("label", quality_model.quality_score("statistics", model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in scored]) > 0.9 and all(0 <= r.score <= 1 for r in scored)
    assert list(quality_model.isotonic(np.array([1.0, 0.0, 2.0]), np.ones(3))) == [0.5, 0.5, 2.0]
    assert quality_model.fit(rows.limit(0)).score(np.zeros((2, len(quality_model.STATISTICS)))).tolist() == [1, 1]


def test_quality_model_when_all_bad_texts_are_alike(spark):
    numbers = np.random.default_rng(4)  # the texts are made up for the test
    good = [" ".join(numbers.choice(["the", "cat", "saw", "a", "house", "near", "water"], 80)) + "." for _ in range(60)]
    rows = spark.createDataFrame([(t, 1) for t in good] + [("$$ ## " * 60, 0)] * 40, "text string, label int").withColumn("statistics", quality_model.text_statistics("text"))
    scored = rows.select("label", quality_model.quality_score("statistics", quality_model.fit(rows)).alias("score")).collect()
    assert all(abs(r.label - r.score) < 0.1 for r in scored)


def test_url_rules_and_terms(spark):
    cases = {
        "http://shop.example.com/en/1": ("example.com/en/", "block"), "https://WWW.example.com/en/?q": ("www.example.com/en/", "allow"), "http://a.com": (None, "allow"),
        "http://b.net/es/x#y": ("net/es/", "block"), "http://notcom/": (None, "allow"), "http://my-casino.org/": (None, "block"), "http://casinos.org/": (None, "allow"),
        "http://ads.org/ads": (None, "allow"), "http://ads.org/track": (None, "block"), "no url": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = url_filter.judge_urls(pages, allow=("com/", "www.example.com/en/"), block=("example.com/en/", "net/es/")).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == list(cases.values())
    assert (got[1].host, got[1].path) == ("www.example.com", "/en/") and (got[-1].host, got[-1].path) == ("", "")


def test_url_terms_match_a_plain_scan(spark):
    strict, soft = url_filter.terms_of(url_filter.STRICT_TERMS), url_filter.terms_of(url_filter.SOFT_TERMS)
    parts = [*strict[::4], *soft, "house", "s", "1", "é", "PORN"]
    urls = ["x://" + "".join(x for _ in range(rng.randint(1, 4)) for x in (rng.choice(parts), rng.choice(["", "-", "/", ".", "_", "ü"]))) for _ in range(2000)]
    found = lambda url, terms: {t for t in terms if re.search(f"(?<![a-z0-9]){re.escape(t)}(?![a-z0-9])", url.lower())}
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(rows).collect()}
    assert got == {i: "block" if found(u, strict) or len(found(u, soft)) >= 2 else "allow" for i, u in enumerate(urls)}


def test_packing_keeps_every_token_once(spark):
    sizes = [rng.randint(0, 300) for _ in range(500)] + [None, 0, 5000]
    docs = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, n long").coalesce(2)
    costs = {64: 64, 128: 130, 256: 280}
    rows = packing.pack(docs, F.col("n"), costs).collect()
    whole, filled = Counter(), {}
    for r in rows:
        whole[r.doc_id] += r.length
        filled.setdefault((r.sequence, r.capacity), []).append((r.offset, r.length))
    assert {i: n or 0 for i, n in enumerate(sizes)} == dict(whole)
    for (_, capacity), parts in filled.items():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and capacity == min(c for c in costs if c >= sum(n for _, n in parts))
    assert sum(sizes[:500]) + 5000 > 0.97 * sum(c for _, c in filled)
    assert packing.pack(docs.limit(0), F.col("n")).count() == 0


def test_licences_are_inherited_from_the_nearest_folder(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    files = [("LICENSE", mit), ("a/b/COPYING", apache), ("a/b/c/x.py", "code"), ("a/y.py", f"code\n# {licenses.TEMPLATES['GPL-3.0']}"), ("a/z.py", None), ("a/bc/w.py", ""), (None, "text")]
    got = {r.path: (r.license, r.source_path) for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"LICENSE": ("MIT", "LICENSE"), "a/b/COPYING": ("Apache-2.0", "a/b/COPYING"), "a/b/c/x.py": ("Apache-2.0", "a/b/COPYING"), "a/y.py": ("GPL-3.0", "a/y.py"),
                   "a/z.py": ("MIT", "LICENSE"), "a/bc/w.py": ("MIT", "LICENSE"), None: (None, None)}


def test_standard_licence_texts_headers_and_tags_are_known(spark):
    # Made-up owners and code around the real licence texts.
    gpl = "/* Copyright 2001 Jo Doe\n *\n * This program is free software; you can redistribute it and/or\n * modify it under the terms of the GNU General Public License as\n * published by the Free Software Foundation; either version {} of the\n * License, or (at your option) any later version.\n */\nint main() {{}}\n"
    full = {name: (licenses.TEXTS / f"{name}.txt").read_text() for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0")}
    files = {f"{name}/LICENSE": (name, f"Copyright (c) 2001 Jo Doe\n\n{text}") for name, text in full.items()} | {
        "x/a.c": ("GPL-2.0", gpl.format(2)), "x/b.c": ("GPL-3.0", gpl.format(3)), "x/c.py": ("MIT", "".join(f"# {x}\n" for x in full["MIT"].split("\n")) + "import os\n" * 50),
        "x/d.c": ("GPL-2.0-only OR MIT", "// SPDX-License-Identifier: GPL-2.0-only OR MIT\ncode"), "x/e.md": ("MIT", "Some words\n\nMIT License\n"), "x/f": (None, "GNU GENERAL PUBLIC LICENSE"), "MIT/g.c": ("MIT", "code"),
    }
    got = {r.path: r.license for r in licenses.scan_licenses(spark.createDataFrame([(p, t) for p, (_, t) in files.items()], "path string, text string")).collect()}
    assert got == {p: name for p, (name, _) in files.items()}


def test_packed_pieces_hold_the_tokens_of_the_texts(spark, docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=queries.vocabulary())
    costs, encode = {64: 64, 256: 280}, token_ids.encoder(queries.vocabulary())
    for packed in (corpus_pipeline.pack_sequences(spark, docs, ""), packing.pack(docs.coalesce(1), costs=costs, tokens=F.col("text"), encode=encode, group_tokens=1)):
        found = {}
        for r in packed.where("doc_id is not null").collect():
            assert len(r.tokens) == r.length
            found.setdefault(r.doc_id, []).append((r.start, r.tokens))
        for i, text in enumerate([*TEXTS, *TEXTS[8:12]]):
            assert [x for _, part in sorted(found[i]) for x in part] == [*library.encode(text or ""), library.eos_id()]


def test_long_texts_are_encoded_in_parts():
    library = token_ids.load(queries.vocabulary())
    for _ in range(2000):
        text = "".join(rng.choices(["a", "the", " ", " ", "▁", "\n", ".", "é", "梦"], k=rng.randint(0, 40)))
        parts = list(token_ids.chunks(text, 3))
        assert " ".join(parts) == text and [x for part in parts for x in library.encode(part)] == library.encode(text), repr(text)


def test_passages_are_cut_alike_however_the_benchmark_is_split(spark):
    words = [f"w{i}" for i in range(40)]
    # The second text has a phrase only once the passage in its middle is gone.
    texts = [" ".join(words[:20]), " ".join([*words[20:25], *words[:10], *words[25:30]]), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(words[a:b])) for i, (a, b) in enumerate([(0, 10), (5, 15), (20, 30)])], "item_id long, text string").coalesce(1)
    for block_bytes in (1 << 20, 1):
        got = {r.doc_id: r.text and r.text.split() for r in decontamination.remove_leaks(docs, benchmark, 10, block_bytes).collect()}
        assert got == {0: words[15:20], 1: words[20:30], 2: None}
        spans = decontamination.find_leaks(docs, benchmark, 10, block_bytes).where("doc_id = 0").first().spans
        assert [(s.start, s.stop) for s in spans] == [(0, 15)]


def test_a_shard_may_end_with_the_last_text(spark):
    text = "word " * decontamination.SHARD_WORDS + "the passage"
    rows = spark.createDataFrame([(1, text), (2, None), (3, text)], "doc_id long, text string").coalesce(1)
    found = decontamination.find_leaks(rows, spark.createDataFrame([(1, "the passage")], "item_id long, text string"))
    assert [(r.doc_id, r.n_hit) for r in found.orderBy("doc_id").collect()] == [(1, 2), (2, 0), (3, 2)]


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    # Repeated rows, rows without an id, and two texts under id 2, one of them a copy of text 1.
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (3, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter([(1, a), (2, b), (None, c), (3, d)])


def test_word_lists_fail_in_every_language(spark):
    # Made-up sentences and keyword lists; the common words are Polish, Italian and English.
    draw, rows = random.Random(5), []
    nouns = ["".join(draw.choices("abcdeilmnoprstu", k=7)) for _ in range(3000)]
    for lang, common in {"pl": "i w na z do nie", "it": "di che il per un non", "en": "the of and to in is"}.items():
        for i in range(40):
            rows.append((f"{lang}{i}", " ".join(draw.choice(common.split()) if draw.random() < 0.4 else draw.choice(nouns) for _ in range(300)), lang))
        rows.append((f"list-{lang}", " ".join(draw.sample(nouns, 300)), lang))
    got = {r.doc_id: r.kept for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id string, text string, lang string")).collect()}
    assert not any(got[f"list-{lang}"] for lang in ("pl", "it", "en")) and sum(got.values()) >= 110

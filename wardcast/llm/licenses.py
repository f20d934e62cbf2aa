"""Find the licence of each file: from its own text, or from the nearest directory above it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.session import keep_table

# Usual licence notices by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This library is licensed under the GNU Lesser General Public License, version 3",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC0-1.0": "Released into the public domain under CC0 1.0",
}
# Titles, short notices and the usual headers of source files.
_GNU = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public License as published by "
        "the Free Software Foundation, either version {2} of the License, or (at your option) any later version.")
_CC = ("Creative Commons {0} 4.0 International Public License", "This work is licensed under a Creative Commons {0} 4.0 International License", "{0} 4.0 International")
HEADERS = {
    "Apache-2.0": (
        "Apache License, Version 2.0", "License: Apache 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at '
        'http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    "MIT": ("MIT License", "The MIT License (MIT)", "Licensed under the MIT License", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file"),
    "ISC": ("ISC License", "Licensed under the ISC License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    "GPL-1.0": ("GNU General Public License Version 1, February 1989", _GNU.format("program", "", "1")),
    "GPL-2.0": ("GNU General Public License Version 2, June 1991", "GNU General Public License version 2", "GNU General Public License v2.0", "Licensed under the GPLv2",
                "This work is licensed under the GNU General Public License, version 2", _GNU.format("program", "", "2")),
    "GPL-3.0": ("GNU General Public License Version 3, 29 June 2007", "GNU General Public License version 3", "GNU General Public License v3.0", "Licensed under the GPLv3", _GNU.format("program", "", "3")),
    "LGPL-2.0": ("GNU Library General Public License Version 2, June 1991", _GNU.format("library", "Library ", "2")),
    "LGPL-2.1": ("GNU Lesser General Public License Version 2.1, February 1999", "GNU Lesser General Public License version 2.1",
                 "This library is licensed under the GNU Lesser General Public License, version 2.1", _GNU.format("library", "Lesser ", "2.1")),
    "LGPL-3.0": ("GNU Lesser General Public License Version 3, 29 June 2007", "GNU Lesser General Public License version 3", _GNU.format("library", "Lesser ", "3")),
    "AGPL-3.0": ("GNU Affero General Public License Version 3, 19 November 2007", "GNU Affero General Public License version 3",
                 "This work is licensed under the GNU Affero General Public License, version 3", _GNU.format("program", "Affero ", "3")),
    "MPL-1.1": ("Mozilla Public License Version 1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    "MPL-2.0": ("Mozilla Public License Version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "CC-BY-4.0": tuple(x.format("Attribution") for x in _CC),
    "CC-BY-SA-4.0": tuple(x.format("Attribution-ShareAlike") for x in _CC),
    "CC-BY-NC-4.0": tuple(x.format("Attribution-NonCommercial") for x in _CC),
    "CC-BY-ND-4.0": tuple(x.format("Attribution-NoDerivatives") for x in _CC),
    "CC-BY-NC-SA-4.0": tuple(x.format("Attribution-NonCommercial-ShareAlike") for x in _CC),
    "CC-BY-NC-ND-4.0": tuple(x.format("Attribution-NonCommercial-NoDerivatives") for x in _CC),
    "CC0-1.0": ("CC0 1.0 Universal",),
}
TEXTS = Path(__file__).parent / "license_texts"
# Templates with fewer different terms are notices, whose numbers are versions.
FULL_TEXT_TERMS = 80
TERM = re.compile(r"[a-z]+|\d+(?:\.\d+)?")
# A tag names its licence, or an expression of several, by SPDX identifiers.
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+()-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+()-]+)*)")
# Comments that run up to an end mark, and marks of single comment lines.
COMMENT_ENDS = {"/*": "*/", "<!--": "-->", '"""': '"""', "'''": "'''", "{-": "-}", "(*": "*)"}
COMMENT_LINE = re.compile(r"#|//|--|;|%|\*|!|\.\.\s|rem\s", re.IGNORECASE)
OWNER = re.compile(r"[\W_]*(?:copyright|\(c\)|©|all rights reserved)", re.IGNORECASE)
# Files that state the licence of the directory they lie in.
LICENSE_FILES = r"(?i)(^|/)(licen[cs]e|copying|notice)([.-][a-z0-9.]+)?$"


def standard_templates() -> dict[str, list[str]]:
    """Notices, headers and full texts of the usual licences by SPDX identifier."""
    found = {name: [text] for name, text in TEMPLATES.items()}
    for name, texts in HEADERS.items():
        found.setdefault(name, []).extend(texts)
    for file in sorted(TEXTS.glob("*.txt")):
        text = file.read_text(encoding="utf-8")
        # Of short licences, each longer paragraph is known by itself: comments often break between them.
        found.setdefault(file.stem, []).extend([text, *([text.split("\n\n")[1]] if file.stem in ("MIT", "ISC") else [])])
    return found


def terms_of(text: str) -> list[str]:
    return TERM.findall(text.lower())


def numbers_of(terms: Iterable[str]) -> set[str]:
    return {t.removesuffix(".0") for t in terms if t[0].isdigit()}


def passages(text: str) -> Iterator[list[str]]:
    """The lines of the whole text, of each comment, and of each paragraph inside and outside comments.

    Lines without a letter or digit part paragraphs.  Lines that only name the
    owner are left out.  Single lines aren't returned by themselves.
    """
    whole, comment, paragraph, end, inside = [], [], [], None, False
    for line in text.split("\n"):
        bare, was_inside = line.strip(), inside
        inside = end is not None or bool(COMMENT_LINE.match(bare))
        if end is None:
            opened = next((x for x in COMMENT_ENDS if bare.startswith(x)), None)
            if opened:
                inside = True
                end = None if COMMENT_ENDS[opened] in bare[len(opened):] else COMMENT_ENDS[opened]
        elif end in bare:
            end = None
        if inside != was_inside:
            yield from (x for x in (comment, paragraph) if len(x) > 1)
            comment, paragraph = [], []
        if not any(map(str.isalnum, bare)):
            if len(paragraph) > 1:
                yield paragraph
            paragraph = []
        elif not OWNER.match(bare):
            whole.append(line)
            paragraph.append(line)
            if inside:
                comment.append(line)
    yield from (x for x in (comment, paragraph, whole) if len(x) > 1)


def term_frequencies(files: DataFrame, templates: Mapping[str, Sequence[str]]) -> dict[str, int]:
    """In how many texts each term of the templates occurs, and under ``""`` the number of texts."""
    known = frozenset(t for texts in templates.values() for x in texts for t in terms_of(x))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(known.intersection(terms_of(text.as_py() or "")))
            counts[""] += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["term", "n"])

    counts = files.select("text").mapInArrow(found, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    return {r.term: r.n for r in counts.toLocalIterator()}


def nearest_template(text: str | Column, templates: Mapping[str, Sequence[str]], frequencies: Mapping[str, int], min_cosine: float) -> Column:
    """The licence whose template is most like the text or a part of it, with the cosine; null below ``min_cosine``.

    Parts are the :func:`passages` and single lines.  Vectors hold TF-IDF weights.
    Terms that no template has weigh as much as one that a single text has, so
    that a notice must fill its part, and the part must name the notice's version.
    An SPDX tag counts as stated, with cosine 1.  ``basis`` tells which of both the
    answer rests on, ``tag`` or ``text``.
    """
    n = max(1, frequencies.get("", 0))
    weight = {t: float(np.log((1 + n) / (1 + frequencies.get(t, 0))) + 1) for texts in templates.values() for x in texts for t in terms_of(x)}
    other = float(np.log((1 + n) / 2) + 1)
    names, versions, entries, telling = [], [], {}, set()
    for name, template in sorted((name, x) for name, texts in templates.items() for x in texts):
        vector = {t: c * weight[t] for t, c in Counter(terms_of(template)).items()}
        norm = sum(v * v for v in vector.values()) ** 0.5
        # A part without any of the rarest terms lacks too much of the template's weight.
        missing = 0.0
        for term, value in sorted(vector.items(), key=lambda x: (-weight[x[0]], x[0])):
            entries.setdefault(term, []).append((len(names), value / norm))
            if missing < 1 - min_cosine ** 2 + 1e-9:
                telling.add(term)
            missing += (value / norm) ** 2
        names.append(name)
        versions.append(numbers_of(vector) if len(vector) < FULL_TEXT_TERMS else set())

    def compare(terms: list[str]) -> tuple[float, str | None]:
        products, square = [0.0] * len(names), 0.0
        for term, count in Counter(terms).items():
            if term in weight:
                square += (count * weight[term]) ** 2
                for i, value in entries[term]:
                    products[i] += count * weight[term] * value
            else:
                square += count * other ** 2
        least, numbers, found = min_cosine * square ** 0.5, numbers_of(terms), (0.0, None)
        for i, product in enumerate(products):
            if product >= least > 0 and product / square ** 0.5 > found[0] + 1e-9 and versions[i] <= numbers:
                found = product / square ** 0.5, names[i]
        return found

    def best(text: str | None) -> dict:
        tag = TAG.search(text or "")
        if tag:
            return {"license": tag[1], "cosine": 1.0, "basis": "tag"}
        found = (0.0, None)
        if text and not telling.isdisjoint(terms_of(text)):
            for part in chain(([x] for x in text.split("\n")), passages(text)):
                terms = terms_of("\n".join(part))
                if not telling.isdisjoint(terms):
                    now = compare(terms)
                    found = now if now[0] > found[0] + 1e-9 else found
        return {"license": found[1], "cosine": min(1.0, found[0]), "basis": "text"} if found[0] >= min_cosine else {}

    @F.arrow_udf("struct<license: string, cosine: double, basis: string>")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([best(t.as_py()) for t in texts], pa.struct([("license", pa.string()), ("cosine", pa.float64()), ("basis", pa.string())]))

    return nearest(F.col(text) if isinstance(text, str) else text)


def scan_licenses(files: DataFrame, templates: Mapping[str, Sequence[str]] | None = None, min_cosine: float = 0.8) -> DataFrame:
    """The licence that holds for each file of ``files`` (``path``, ``text``).

    A file's own notice comes first.  Else the nearest directory at or above it
    whose licence file states one counts; of several such files the most similar,
    then one of them, always the same.  Returns for each input row ``path``, ``license``,
    ``cosine``, ``basis`` (``tag`` or ``text``) and ``source_path``, the file that
    states the licence; null where none does.  Null paths inherit nothing, null texts state nothing, and other
    columns are ignored.  ``templates`` are texts by licence, :func:`standard_templates` by default.
    """
    templates = standard_templates() if templates is None else templates
    own = files.select("path", nearest_template("text", templates, term_frequencies(files, templates), min_cosine).alias("own")).select("path", "own.*")
    own = keep_table(own, "licenses")
    folder = F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    stated = own.where(F.col("license").isNotNull() & F.rlike("path", F.lit(LICENSE_FILES))).groupBy(folder.alias("folder")).agg(
        F.max_by(F.struct("license", "cosine", "basis", F.col("path").alias("source_path")), F.struct("cosine", F.xxhash64("path"))).alias("stated"))
    parts = F.split("of", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    folders = own.where("license is null").select(folder.alias("of")).distinct().select("of", F.explode(F.array_distinct(above)).alias("folder"))
    inherited = folders.join(stated, "folder").groupBy("of").agg(F.max_by("stated", F.length("folder")).alias("stated"))
    joined = own.withColumn("of", F.when(F.col("license").isNull(), folder)).join(inherited, "of", "left")
    return joined.select("path", F.coalesce("license", "stated.license").alias("license"), F.coalesce("cosine", "stated.cosine").alias("cosine"), F.coalesce("basis", "stated.basis").alias("basis"),
                         F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("stated.source_path")).alias("source_path"))

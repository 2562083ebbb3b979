"""Addresses, licences, preference pairs, vectors and graphs made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from encore.llm import components, licenses, neighbours, preferences, url_filter

RULES = "rule_host string, rule_path string, decision string"


def test_rules_aliases_and_allow_precedence(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://A.example.net/de/1", None),
        (2, "https://a.example.net/en/1?x#y", ""),
        (3, "http://other.test/x", link.format("https://a.example.net/de/1")),
        (4, "http://both.test/x", link.format("http://a.example.net/de/1") + '<meta http-equiv="refresh" content="0; url=http://ok.org/fr/2">'),
        (5, None, None),
        (6, "no scheme", None),
        (7, "http://notexample.com/de/", None),
        (8, "http://example.com?/de/", None),
        (9, "http://ok.org/fr/2", None),
        (9, "http://ok.org/fr/2", None),
    ]
    rules = spark.createDataFrame(url_filter.RULES, RULES)
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, host string")
    rows = [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_filter.judged(table, rules).collect()]
    found = {r[0]: r[1:] for r in rows}
    assert len(rows) == len(pages)
    assert found[1] == ("a.example.net", "/de/1", "net/", "block")
    assert found[2] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[3][2:] == found[4][2:] == (None, "allow")  # one allow outweighs the group's block
    assert found[5] == found[6] == ("", "", None, "allow")
    assert found[7][2:] == found[8][2:] == (None, "allow")
    alone = url_filter.judged(table.where("page_id IN (1, 3)"), rules).collect()
    assert {r.page_id: r.verdict for r in alone} == {1: "block", 3: "block"}
    assert url_filter.judged(table.where("false"), rules).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_own_notice_before_nearest_folder(spark):
    files = [
        (1, "a/LICENSE", "Licensed under the Apache License, Version 2.0."),
        (2, "a/b/x.py", "no notice"),
        (3, "a/b/y.py", "Some words.\n# Released under the MIT License.\nmore"),
        (4, "a/b/c/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        (5, "a/b/c/d/z.py", None),
        (6, "ab/x.py", "the work under this version"),
        (7, None, ""),
    ]
    table = spark.createDataFrame([(*f, 1.0) for f in files], "file_id long, path string, text string, score double")
    found = {r.file_id: (r.licence, r.given_by) for r in licenses.licensed(table).collect()}
    assert found == {
        1: ("Apache-2.0", None), 2: ("Apache-2.0", "a/LICENSE"), 3: ("MIT", None), 4: ("GPL-3.0", None),
        5: ("GPL-3.0", "a/b/c/COPYING"), 6: (None, None), 7: (None, None),
    }
    assert licenses.licensed(table.where("false")).count() == 0


def test_headers_texts_and_tags_are_recognised_as_people_write_them(spark):
    wrapped = (
        "#!/bin/sh\n#\n# Frobnicate, made up for this test.\n#\n# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n#\n# This program is distributed in the hope that it will be useful,\n\nrun"
    )
    permission = (
        "Copyright 1999 Someone\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of\nthis software and associated documentation files (the \"Software\"), to deal in\n"
        "the Software without restriction, including without limitation the rights to\nuse, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of\nthe Software, and to permit persons to whom the Software is furnished to do so,\nsubject to the following conditions:\n\nMore."
    )
    texts = {
        "MIT": ["// SPDX-License-Identifier: MIT", "Distributed under the terms of the MIT license", permission, "x = 1\n/* Released under MIT License */"],
        "GPL-3.0": [wrapped, "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007"],
        "Apache-2.0": ["                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n\n   TERMS"],
        None: ["The licence of this car is void.", "He was released under a general amnesty", "public version of the software", "long text " * 20000],
    }
    rows = [(f"{licence} {i}", None, text) for licence, own in texts.items() for i, text in enumerate(own)]
    found = {r.file_id: r.licence for r in licenses.licensed(spark.createDataFrame(rows, "file_id string, path string, text string")).collect()}
    assert found == {i: None if i.startswith("None") else i.split()[0] for i, _, _ in rows}


def test_notices_equal_a_comparison_with_every_template(spark):
    """Lines are made up by dropping and adding words of templates."""
    rarity, vectors, other = licenses.weights(licenses.TEMPLATES)
    pick = random.Random(6)
    rows, want = [], {}
    for i in range(300):
        words = [w for w in pick.choice(licenses.TEMPLATES)[1].split() if pick.random() < 0.8] + pick.choices(["foo", "license", "version", "public"], k=pick.randrange(4))
        rows.append((i, None, " ".join(words)))
        counts = Counter(w for w in re.findall(licenses.WORD, rows[-1][2].lower()) if w not in licenses.COMMON)
        size = sum((n * rarity.get(w, other)) ** 2 for w, n in counts.items()) ** 0.5
        scores = [sum(n * rarity.get(w, other) * vector.get(w, 0) for w, n in counts.items()) / (size or 1) for vector in vectors]
        best = min((-round(score, 9), licence) for score, (licence, _) in zip(scores, licenses.TEMPLATES, strict=True))
        want[i] = best[1] if -best[0] >= licenses.SIMILARITY else None
    found = {r.file_id: r.licence for r in licenses.licensed(spark.createDataFrame(rows, "file_id int, path string, text string")).collect()}
    assert found == want
    assert None in want.values() and len(set(want.values())) > 5


def test_common_turns_are_the_prompt(spark):
    # These chat turns are made up for the test.
    turns = [
        (1, "chosen", 0, "user", "hi"), (1, "rejected", 0, "user", "hi"),
        (1, "chosen", 1, "assistant", "good"), (1, "rejected", 1, "assistant", "bad"),
        (1, "chosen", 2, "user", "same"), (1, "rejected", 2, "user", "same"),
        (2, "chosen", 0, None, None), (2, "rejected", 0, None, None), (2, "chosen", 1, "assistant", "more"),
        (None, "chosen", None, "user", "x"),
    ]
    # The same turn number thrice: {a, a, b} is not {c, c, b}, whatever the order.
    turns += [(3, side, 0, "user", text) for side, texts in (("chosen", "aab"), ("rejected", "ccb")) for text in texts]
    turns += [(4, side, 0, "user", text) for side, texts in (("chosen", "aab"), ("rejected", "aba")) for text in texts]
    table = spark.createDataFrame([(*t, "x") for t in turns], "pair_id long, side string, turn long, role string, text string, part string")
    rows = preferences.formatted(table).collect()
    found = sorted((r.pair_id or 0, r.part, r.turn, r.trained) for r in rows)
    assert found == [
        (0, "chosen", preferences.LAST, False), (1, "chosen", 1, True), (1, "chosen", 2, False), (1, "prompt", 0, False),
        (1, "rejected", 1, True), (1, "rejected", 2, False), (2, "chosen", 1, True), (2, "prompt", 0, False),
        *[(3, side, 0, False) for side in ("chosen", "rejected") for _ in range(3)], *[(4, "prompt", 0, False)] * 3,
    ]
    assert preferences.formatted(table.where("false")).count() == 0


def test_neighbours_match_comparing_all(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 16)))]
    vectors += [(400 + i, vectors[10][1]) for i in range(8)]
    odd = [(500, None), (501, []), (502, [0.0] * 16), (503, [float("nan")] * 16), (504, [None] * 16), (505, [1.0] * 3)]
    table = spark.createDataFrame([(*v, 1) for v in vectors + odd], "vec_id long, embedding array<double>, rank int")
    found: dict[int, list] = {}
    for r in sorted(neighbours.nearest(table, F.col("vec_id") % 10 == 0).collect(), key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.vec_id)
    ids = np.array([i for i, _ in vectors])
    units = neighbours.unit(np.array([v for _, v in vectors]))
    hits = 0
    for query, near in found.items():
        score = np.round(units @ units[ids == query][0], 12)
        score[ids == query] = -2
        hits += len({*ids[np.lexsort((ids, -score))[:5]].tolist()} & {*near})
    assert set(found) == {i for i, _ in vectors if i % 10 == 0}
    assert hits >= 0.9 * 5 * len(found)
    assert found[10] == [400, 401, 402, 403, 404]
    few = neighbours.nearest(table.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert len(few) == 2 and neighbours.nearest(table.where("false"), F.lit(True)).count() == 0

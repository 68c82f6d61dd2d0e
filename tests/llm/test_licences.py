import random
import re

from millistat.llm.licence_templates import TELLING, TEMPLATES
from millistat.llm.licences import find_embedded_licences, find_licences


def bigrams(text):
    w = [x for x in re.split(r"[\W_]+", text.lower()) if x]
    return set(zip(w, w[1:]))


def telling(name):
    return set().union(*map(bigrams, TELLING.get(name, ())))


def expected(rows, min_dice=0.8):
    out = []
    for i, text in rows:
        if text is None:
            continue
        parts = [("line", n, t) for n, t in enumerate(text.split("\n"), 1)]
        parts += [("paragraph", n, t) for n, t in enumerate(re.split(r"\n[ \t\r]*\n", text), 1) if "\n" in t.strip(" ")]
        for kind, n, t in parts:
            own = bigrams(t)
            best = max((2 * len(own & b) / (len(own) + len(b)), name) for name, b in
                       ((name, bigrams(x)) for name, x in TEMPLATES) if telling(name) & b <= own)
            if best[0] >= min_dice:
                out.append((i, kind, n, best[1], round(best[0], 9), t))
    return sorted(out, key=str)


def rows_of(df):
    return sorted(((r.doc_id, r.kind, r.position, r.licence, round(r.dice, 9), r.passage) for r in df.collect()), key=str)


def made_texts():
    """Licence wording with words dropped, added and wrapped, made up for the test."""
    r = random.Random(1)
    for _, text in TEMPLATES:
        w = text.split()
        yield text
        for n in (1, 2, 4):
            less = w.copy()
            for _ in range(n):
                less.insert(r.randrange(len(less) + 1), "other") if r.random() < 0.5 else less.pop(r.randrange(len(less)))
                less = less or ["x"]
            yield " ".join(less).upper()
            yield "intro\n\n" + "\n".join(" ".join(less[i:i + 7]) for i in range(0, len(less), 7)) + "\n \nend"


def test_matches_brute_force(spark):
    rows = list(enumerate(made_texts())) + [(900, None), (901, ""), (902, "License"), (903, "\n\n\n"), (None, "All rights reserved."),
                                            (904, "word " * 50_000), (905, "MIT license"), (905, "All rights reserved"), (905, "All rights reserved")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, passage string, own string")
    got = rows_of(find_licences(docs))
    assert got == expected(rows) and len(got) > 60
    assert rows_of(find_licences(docs, min_dice=0.5)) == expected(rows, 0.5)
    assert find_licences(docs.limit(0)).collect() == []


def test_tables(spark, data_root):
    for folder in ("sf0.001", "odd"):
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
        got = find_licences(docs)
        assert rows_of(got) == expected([(r.doc_id, r.text) for r in docs.collect()])
        assert "Python" not in got._jdf.queryExecution().toString()


def wrapped(text, mark, width=9):
    w = text.split()
    return [f"{mark} {' '.join(w[i:i + width])}" for i in range(0, len(w), width)]


def test_notices_next_to_other_text(spark):
    """Files made up for the test, with notices in comments, before clauses and within sentences."""
    notice = {(name, len(text) > 150): text for name, text in TEMPLATES}
    mit, gpl, bsd = notice["MIT", True], notice["GPL-3.0", True], notice["BSD", False]
    cases = [
        ("\n".join(["// Copyright 2021 Example", "//", *wrapped(mit, "//"), "//", "// The above copyright notice and this permission "
                    "notice shall be included in all copies or substantial portions of the Software.", "int x;"]), ["MIT"]),
        ("\n".join(["# example - a tool that does a thing", "# Copyright 2020 Example", "#", *wrapped(gpl, "#"), "#", "# This program "
                    "is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY", "import os"]), ["GPL-3.0"]),
        (bsd + "\n1. Redistributions of source code must retain the above notice, this list of conditions and the following "
         "disclaimer.\n2. Redistributions in binary form must reproduce it.", ["BSD"]),
        ("Copyright 2021 Example. Released under the MIT License.", ["MIT"]),
        ("Copyright 2024 Example Inc. All rights reserved.", ["all-rights-reserved"]),
        ("All rights reserved. Released under the MIT License. All rights reserved.", ["all-rights-reserved", "MIT", "all-rights-reserved"]),
        ("The software is of the kind that the license of this program may permit in the end.", []),
        (None, []), ("", []), ("license", []),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = find_embedded_licences(docs).orderBy("doc_id", "position").collect()
    assert [[r.licence for r in found if r.doc_id == i] for i in range(len(cases))] == [names for _, names in cases]
    assert [(r.position, r.dice, r.passage) for r in found if r.doc_id == 3] == [(4, 1.0, "released under the mit license")]


def test_every_template_is_found_within_text(spark):
    rows = [(i, f"some words {text} and more") for i, (_, text) in enumerate(TEMPLATES)]
    found = find_embedded_licences(spark.createDataFrame(rows, "doc_id long, text string")).where("dice = 1").collect()
    assert {(i, name) for i, (name, _) in enumerate(TEMPLATES)} <= {(r.doc_id, r.licence) for r in found}


def test_licences_with_nearly_the_same_wording(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published "
           "by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    cases = [
        (gnu.format("General Public License", 2), "GPL-2.0"), (gnu.format("General Public License", 3), "GPL-3.0"),
        (gnu.format("Lesser General Public License", "2.1"), "LGPL-2.1"), (gnu.format("Lesser General Public License", 3), "LGPL-3.0"),
        (gnu.format("Affero General Public License", 3), "AGPL-3.0"), (gnu.format("General Public License", 1), None),
        (gnu.format("Library General Public License", 2), None),
        ("This work is licensed under the GNU General Public License, version 1.", None),
        (cc.format(""), "CC-BY-4.0"), (cc.format("-NoDerivatives"), "CC-BY-ND-4.0"), (cc.format("-ShareAlike"), "CC-BY-SA-4.0"),
        (cc.format("-NonCommercial"), "CC-BY-NC-4.0"), (cc.format("-NonCommercial-NoDerivatives"), "CC-BY-NC-ND-4.0"),
        (cc.format("-NonCommercial-ShareAlike"), "CC-BY-NC-SA-4.0"),
        ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"), ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
        ("Released under the BSD 3-Clause License.", "BSD-3-Clause"), ("Released under the BSD 2-Clause License.", "BSD-2-Clause"),
        ("This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
         "which accompanies this distribution", "EPL-1.0"),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    wanted = {(i, name) for i, (_, name) in enumerate(cases) if name}
    for find in (find_licences, find_embedded_licences):
        assert {(r.doc_id, r.licence) for r in find(docs).collect()} == wanted


def test_embedded_notices_match_brute_force(spark):
    """The best window of any template in a text, compared with every window at every word."""
    rows = [(i, f"before it {text} after it") for i, text in enumerate(made_texts())]
    best = {}
    for i, text in rows:
        w = [x for x in re.split(r"[\W_]+", text.lower()) if x]
        for name, template in TEMPLATES:
            b, n = bigrams(template), len([x for x in re.split(r"[\W_]+", template) if x])
            for at in range(len(w) - 1):
                own = set(zip(w[at:at + n], w[at + 1:at + n]))
                if (w[at], w[at + 1]) in b and telling(name) & b <= own:
                    score = 2 * len(own & b) / (len(own) + len(b))
                    if score >= 0.8:
                        best[i] = max(best.get(i, 0), round(score, 9))
    got = find_embedded_licences(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: round(r.best, 9) for r in got.groupBy("doc_id").agg({"dice": "max"}).toDF("doc_id", "best").collect()} == best

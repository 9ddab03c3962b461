"""The text operators against plain versions on small rows made up here."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from wikisift.llm import (decontamination, fingerprints, jaccard_join, language_id, licenses, main_text, mixing,
                          personal_data, sharding, substring_dedup)
from wikisift.llm.common import likely_among

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"  # shard clashes


def _docs(spark, texts, lang="en", source="s"):
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, a shared passage, odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    own = [" ".join(rng.choices(words, k=rng.choice([1, 3, 5, 8, 40, 90, 200]))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=45))
    near = []
    for k in range(40):  # a large group whose members differ in a few words each
        copy = own[-1].split() + passage.split() + own[-2].split()
        for _ in range(k % 5):
            copy[rng.randrange(len(copy))] = "changed"
        near.append(" ".join(copy))
    shared = [f"{t} {passage} {t}" for t in own[:20]]
    return [None, "", "  \n", "é\0" * 150, "a " * 3000, *own, *near, *shared, own[3], own[4].upper(), None]


def test_repeated_passages_match_a_scan(spark, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(data[p:p + 100])
        kept = bytes(c for p, c in enumerate(data) if p not in gone)
        want[i] = (len(data), len(gone), sum(p - 1 not in gone for p in gone), hashlib.sha256(kept).hexdigest())
    got = substring_dedup.without_repeats(_docs(spark, texts).repartition(5))
    assert {r[0]: tuple(r[1:5]) for r in got.collect()} == want


def test_texts_that_share_an_id_lose_only_their_own_repeats(spark):
    rng = random.Random(4)
    first, second, third = ("".join(rng.choices("abcdefgh ", k=n)) for n in (300, 280, 400))
    rows = [(1, first), (5, first + second), (5, third), (5, third), (7, third + second)]
    got = substring_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r.doc_id, r.n_bytes, bytes(r.kept).decode()) for r in got)
    assert kept == [(1, 300, first), (5, 400, third), (5, 400, third), (5, 580, second), (7, 680, "")]


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in range(len(root))):
            break
    got = jaccard_join.near_duplicate_groups(_docs(spark, texts).repartition(5))
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_near_duplicates_of_a_repeated_id(spark):
    """Each row counts with its own text, also where two texts share an id."""
    rng = random.Random(9)
    first, second = (" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(100)) for _ in range(2))
    rows = [(1, first), (1, second), (1, second), (2, first + " more"), (3, second + " more"), (4, "something else")]
    got = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == [(1, 96, 1), (1, 96, 1), (1, 96, 1), (2, 97, 1), (3, 97, 1), (4, 1, 4)]


def test_likely_rows_hold_all_wanted_ones(spark):
    rows, keys = spark.range(2000).withColumnRenamed("id", "k"), spark.range(0, 4000, 40).withColumnRenamed("id", "k")
    for bits in (64, 1 << 26):
        got = {r.k for r in likely_among(rows, keys, "k", bits).collect()}
        assert got >= set(range(0, 2000, 40))
    assert len(got) < 60 and likely_among(rows, keys.limit(0), "k").count() == 0


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (3000, None, "a")], "doc_id long, text string, source string")
    got = mixing.mixture(docs).collect()
    assert len(got) == 3001 and all(r.taken <= 3 * r.size for r in got)
    by = {r.source: (r.target, r.source_size) for r in got}
    assert sum(t for t, _ in by.values()) == pytest.approx(sum(s for _, s in by.values()))
    for source, (target, _) in by.items():
        assert sum(r.taken for r in got if r.source == source) == pytest.approx(target, rel=0.01)
    assert mixing.mixture(docs.repartition(3)).exceptAll(mixing.mixture(docs)).count() == 0


def test_shards_are_balanced_and_gapless(spark, texts):
    docs = _docs(spark, texts * 5)
    got = sharding.sharded(docs, shards=4).withColumn("size", sharding.text_bytes()).collect()
    assert len(got) == len(texts) * 5
    total, largest = sum(r.size for r in got), max(r.size for r in got)
    for shard in range(4):
        own = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - total / 4) <= largest + 0.02 * total


def test_shards_of_one_repeated_text(spark):
    counts = sharding.sharded(_docs(spark, ["same"] * 400), shards=4).groupBy("shard").count().collect()
    assert sorted(r[1] for r in counts) == pytest.approx([100] * 4, abs=2)


def test_benchmark_items_with_edits(spark):
    item = "the quick brown fox jumps over the lazy dog while nine grey cats watch from a sunny wall"
    edited = item.replace("quick", "quikc").replace("sunny", "suny")
    docs = _docs(spark, [f"intro {item} outro", f"x {edited.upper()}!", "the quick brown fox jumps", None, ""])
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    assert {tuple(r) for r in decontamination.benchmark_leaks(docs, items).collect()} == {(0, 7, 0), (1, 7, 3)}
    assert decontamination.benchmark_leaks(docs, items, block_chars=20).count() == 2
    assert [r.doc_id for r in decontamination.without_leaks(docs, items).orderBy("doc_id").collect()] == [2, 3, 4]
    assert decontamination.benchmark_leaks(docs, items.limit(0)).count() == 0


def _fewest_edits(item, text):
    """Edits that turn item into the nearest substring of text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(last + (a != b), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_leaks_match_a_search_of_every_text(spark):
    rng = random.Random(9)
    items = [" ".join("".join(rng.choices("abcd", k=rng.randint(1, 5))) for _ in range(n)) for n in (1, 2, 8, 15, 25) for _ in range(4)]
    texts = ["party art", "an art.", None, "", *items]
    for item in items * 3:
        letters = list(f"{rng.choice(items)} {item} {rng.choice(items)}")
        for _ in range(rng.randint(0, 6)):
            letters[rng.randrange(len(letters))] = rng.choice(["a", "b ", ""])
        texts.append("".join(letters))
    items.append("art")
    want = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            edits = _fewest_edits(f" {item} ", f" {decontamination.plain(text or '')} ")
            if edits <= int(len(item) * 0.1):
                want[d, i] = edits
    docs = _docs(spark, texts)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for repeated, block in ((docs, 10**6), (docs.unionByName(docs), 10**6), (docs.unionByName(docs), 100)):
        got = decontamination.benchmark_leaks(repeated, benchmark, 0.1, block).collect()
        assert len(got) == len(want) and {(r.doc_id, r.item_id): r.edits for r in got} == want


def test_fingerprints_of_shifted_texts_and_repeated_ids(spark):
    rng = random.Random(4)
    text = "".join(rng.choices("abcdefgh", k=3000))  # without a space
    near = spark.createDataFrame([(text, "x" + text)], "a string, b string").select(
        fingerprints.likeness(fingerprints.winnowed("a"), fingerprints.winnowed("b"))).first()[0]
    assert near > 0.95
    rows = [(i % 40, f"t{i}") for i in range(43)]
    got = fingerprints.with_next(spark.createDataFrame(rows, "doc_id long, text string"), text=F.col("text")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted(rows)
    assert all(r.next_text in {t for i, t in rows if i == r.doc_id or i == (r.doc_id - 1) % 40} for r in got)


def test_shards_keep_all_columns(spark):
    names = ["doc_id", "text", "slice", "nth", "start", "size", "row", "text_key", "_id"]
    docs = spark.createDataFrame([(i, f"text {i}", *(f"{n}{i}" for n in names[2:])) for i in range(50)], names)
    got = sharding.sharded(docs, shards=4)
    assert got.columns == [*names, "shard", "slot"]
    assert got.select(names).exceptAll(docs).count() == 0 and got.count() == 50


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    def text(letters, n):
        return " ".join("".join(rng.choices(letters, k=4)) for _ in range(n))
    rows = [(i, text("aeiost", 30), "x") if i % 2 else (i, text("zkwyun", 30), "y") for i in range(80)]
    docs = spark.createDataFrame([*rows, (80, None, "x"), (81, "12 !?", "y"), (82, "λόγος", "y")], "doc_id long, text string, lang string")
    profiles = language_id.language_profiles(docs.where("doc_id < 40"))
    got = {r.doc_id: r for r in language_id.predict_language(docs, profiles).collect()}
    assert all(got[i].lang_pred == lang and 0 < got[i].score <= 1 for i, _, lang in rows)
    assert got[80][1:] == got[81][1:] == ("und", 0.0)
    assert got[82].lang_pred in ("x", "y") and got[82].score == 0
    assert language_id.identified(docs, profiles).count() == 80
    assert language_id.predict_language(docs, {}).where("lang_pred <> 'und'").count() == 0


def test_disguised_personal_data(spark):
    # made-up addresses and numbers
    texts = ["write jane.doe [at] example [dot] com now", "jаne@example.org", "plus four four two zero seven nine four six nine five eight",
             "meet me at example.com", "300.1.1.1 and 10.0.0.1", None,
             "john [dot] smith@example.com", "john [dot] q [dot] smith@example.com"]
    got = [r for r in personal_data.personal_data(_docs(spark, texts)).orderBy("doc_id").collect()]
    found = [[texts[i][int(a):int(b)] for _, a, b in (s.split(":") for s in r.spans.split(",") if s)] for i, r in enumerate(got)]
    assert found == [["jane.doe [at] example [dot] com"], ["jаne@example.org", "ne@example.org"],
                     [texts[2]], [], ["10.0.0.1"], [], [texts[6], "smith@example.com"], [texts[7], "smith@example.com"]]


def test_plain_personal_data_matches_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def right(kind, found):
        digits = [int(c) for c in found if c.isdigit()]
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in found.split(".")),
                "card": 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    rng = random.Random(8)
    for _ in range(20_000):  # made-up strings of the signs that the patterns know
        text = "".join(rng.choices(["a", "B", "@", ".", "+", "-", " ", "(", "1", "25", "0000", "4111 1111", "é", "\n"], k=rng.randint(1, 25)))
        want = [(kind, *m.span()) for kind, p in patterns.items() for m in re.finditer(p, text) if right(kind, m[0])]
        assert sorted(personal_data.plain_spans(text)) == sorted(want), text


@pytest.mark.parametrize("text", [" " * 100_000, "\n" * 100_000 + "at", " dot" * 30_000, "a." * 50_000 + "@", "@" * 100_000,
                                  "a@b.example one two three " * 10_000])
def test_long_texts_take_linear_time(text):
    start = time.process_time()
    assert personal_data.disguised_spans(text, personal_data.plain_spans(text)) == []
    assert time.process_time() - start < 3


def test_main_text(spark):
    def page(body, more="<div>Read all our news here each day of the week</div>"):
        return f"<html><title>t</title><body><nav>menu</nav>{more}{body}<div class='ad x'>buy</div><footer>f</footer></body>"
    rows = [(1, "http://h.org/a", page("<article><h1>A &amp; B</h1><p>one <b>two</b>\n three<p>four</article>")),
            (2, "http://h.org/b", page("<div>only here</div><script>var a='<p>no</p>'</script>")),
            (3, "http://other.org/", page("")), (4, None, None), (5, "http://h.org/c", "<nav>x</nav>")]
    got = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in got] == ["A & B\none two three\nfour", "only here",
                                     "Read all our news here each day of the week", "", ""]


def test_copied_pages_and_quotes_without_article_tags(spark):
    def words(name, n):
        return " ".join(f"{name}{i}" for i in range(n))
    menu, quote = words("menu", 12), words("quote", 10)
    bodies = [words("copied", 40), words("copied", 40), f"{words('left', 30)} {quote}", f"{quote} {words('right', 30)}"]
    rows = [(i, "http://h.org/", f"<div>{menu}</div><section><p>{b}</p></section><div>page {i}</div>") for i, b in enumerate(bodies)]
    rows += [(i, "http://copies.org/", f"<div>{words('short', 12)}</div>") for i in (4, 5)]
    got = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in got] == [*(f"{b}\npage {i}" for i, b in enumerate(bodies)), *[words("short", 12)] * 2]


@pytest.mark.parametrize("page, text", [
    ("<div class='layout has-sidebar'><article>a</article><div class='sidebar'>s</div></div>", "a"),
    ("<div class='no-sidebar'><p>a</div>", "a"), ("<div id=x class='with-nav'><main>a</main></div>", "a"),
    ("<div class='sidebar layout'><article>a</article><div class='ad'>s</div></div>", "a"),
    ("<article>a</article><div class='related'><article>other</article></div>", "a"),
    ("<div class='no-ads sidebar'>s</div>", ""),
    ("<article><h2 id='related-work'>a</h2><p data-id='share'>b</p><p>c <span class='notice'>d</span> <a title='a hidden lake'>e</a></p>"
     "<div class='share'>s</div><p hidden>h</p><p style='display: none'>h</p></article>", "a\nb\nc d e"),
    ("<article><p title=Joe's>a</p><p title='x > y'>b</p><p title=\"it's\">c</article>", "a\nb\nc")])
def test_wrappers_named_after_what_stands_beside_the_text(page, text):
    assert "\n".join(t for t, _ in main_text.page_blocks(page)) == text


def test_fingerprints_keep_the_lowest_hash_of_each_window(spark, texts):
    got = _docs(spark, texts).select("doc_id", "text", fingerprints.winnowed("text").alias("kept"),
                                     fingerprints.readable(fingerprints.winnowed("text")).alias("shown")).collect()
    by_text = {}
    for r in got:
        n = len(re.findall(fingerprints._TOKEN, r.text or ""))
        places = [int(x.split("@")[1]) for x in r.shown.split()]
        assert by_text.setdefault(r.text or "", r.kept) == r.kept
        assert len(places) == len(r.kept) and places == sorted(places)
        if n:  # no gap is longer than a window
            ends = [-1, *places, max(n - fingerprints.GRAM + 1, 1)]
            assert all(b - a <= fingerprints.WINDOW for a, b in zip(ends, ends[1:]))
    docs = spark.createDataFrame([(i * 7, i) for i in range(50)], "doc_id long, v long")
    after = {r.v: r.next_v for r in fingerprints.with_next(docs, v=F.col("v")).collect()}
    assert after == {i: (i - 1) % 50 for i in range(50)}


def test_licences_are_inherited_from_the_nearest_folder(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/x.c", "int main"), ("a/b/y.c", None),
            ("a/b/z.c", "All rights reserved.\nint x"), ("a/b/c/COPYING", "Licensed under the Apache License, Version 2.0."),
            ("a/b/c/d/e.c", ""), ("q/r.c", "x"), (None, "x")]
    files = spark.createDataFrame(rows, "path string, text string")
    got = {r.path: (r.license, r.found_in) for r in licenses.license_scan(files, licenses.templates(spark)).collect()}
    assert got == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/x.c": ("MIT", "a/LICENSE"), "a/b/y.c": ("MIT", "a/LICENSE"),
                   "a/b/z.c": ("Proprietary", "a/b/z.c"), "a/b/c/COPYING": ("Apache-2.0", "a/b/c/COPYING"),
                   "a/b/c/d/e.c": ("Apache-2.0", "a/b/c/COPYING"), "q/r.c": (None, None), None: (None, None)}


MIT_TEXT = """Copyright (c) 2020 Some Person

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
"""
BSD_TEXT = """Copyright (c) The Regents of the University of California.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED.  IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE.
"""
APACHE_HEADER = """/*
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 */
int main"""
LGPL_HEADER = """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version."""


def test_every_file_of_a_repeated_path_keeps_its_licence(spark):
    rows = [("a/x", "SPDX-License-Identifier: MIT"), ("a/x", "SPDX-License-Identifier: ISC"), ("a/x", "none"), ("a/x", "none"),
            (None, "SPDX-License-Identifier: MIT"), (None, None), (None, None), ("a/LICENSE", MIT_TEXT), ("a/LICENSE", MIT_TEXT)]
    got = licenses.license_scan(spark.createDataFrame(rows, "path string, text string"), licenses.templates(spark)).collect()
    assert sorted((str(r.path), str(r.license)) for r in got) == sorted([
        ("a/x", "MIT"), ("a/x", "ISC"), ("a/x", "MIT"), ("a/x", "MIT"), ("None", "MIT"), ("None", "None"), ("None", "None"),
        ("a/LICENSE", "MIT"), ("a/LICENSE", "MIT")])
    none = licenses.license_scan(spark.createDataFrame([], "path string, text string"), licenses.templates(spark))
    assert none.collect() == []


def test_licences_by_identifier_header_and_full_text(spark):
    full = {r.license: r.text for r in licenses.templates(spark).where("kind = 'text' AND length(text) > 5000").collect()}
    cases = [
        ("// SPDX-License-Identifier: MIT", "MIT"), ("# SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception", "Apache-2.0"),
        ("/* SPDX-License-Identifier: BSD-3-Clause */", "BSD-3-Clause"), ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
        ("SPDX-License-Identifier: (Zlib)", "Zlib"), ("SPDX-License-Identifier: MIT OR Apache-2.0+", "MIT OR Apache-2.0"),
        ("SPDX-License-Identifier: (GPL-2.0-only WITH x-exception or MIT) AND ISC", "(GPL-2.0 OR MIT) AND ISC"), ("SPDX-License-Identifier: NONE", None),
        (MIT_TEXT, "MIT"), (MIT_TEXT.split("\n\n")[1], "MIT"), (BSD_TEXT, "BSD-3-Clause"), (APACHE_HEADER, "Apache-2.0"),
        (LGPL_HEADER, "LGPL-2.1"), ("GNU GENERAL PUBLIC LICENSE", "GPL-3.0"),
        ("GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991", "GPL-2.0"),
        ("You need a licence to drive the car and to fish in the lake.", None), *((text, name) for name, text in full.items())]
    files = spark.createDataFrame([(f"{i}/x", text) for i, (text, _) in enumerate(cases)], "path string, text string")
    got = {r.path: r.license for r in licenses.license_scan(files, licenses.templates(spark)).collect()}
    assert [got[f"{i}/x"] for i in range(len(cases))] == [name for _, name in cases]


@pytest.mark.parametrize("operator", [
    substring_dedup.without_repeats, jaccard_join.near_duplicate_groups, mixing.mixture, mixing.mixed_documents,
    sharding.sharded, personal_data.personal_data])
def test_no_documents(spark, operator):
    assert operator(_docs(spark, ["x"]).where("doc_id < 0")).count() == 0

"""Find the licence of every file, with DataFrame functions only.

SPDX identifiers name a licence themselves. Whole texts are compared with titles,
standard headers and full licence texts by the runs of three words they share, so
that line breaks, comment signs and text around them do not matter. Single lines
that speak of licences are compared with short statements by the cosine of their
TF-IDF vectors. A file that states nothing takes the licence found in the licence
file of its nearest directory upwards."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from wikisift.llm.common import written

#: Single lines by which files name their licence. Who names a GNU licence
#: without a version leaves the choice, so the latest is given.
LINES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "GNU Lesser General Public License"),
    ("AGPL-3.0", "GNU Affero General Public License"),
    ("BSD-3-Clause", "Redistribution and use under the BSD 3-Clause License"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0 Creative Commons Attribution"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0 Creative Commons Attribution ShareAlike"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0 Creative Commons Attribution NonCommercial"),
    ("Proprietary", "All rights reserved."),
]
#: Titles that only the licence's own text bears. They tell apart licences whose
#: texts are nearly the same.
TITLES = [
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
]
_GNU = ("{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} Public License as "
        "published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version.")
_CC = "This work is licensed under a Creative Commons {} 4.0 International License"
#: What files of a licence say at their top.
HEADERS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at"),
    *((name, _GNU.format("This program", kind, version)) for name, kind, version in (
        ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
        ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"))),
    *((name, _CC.format(kind)) for name, kind in (
        ("CC-BY-4.0", "Attribution"), ("CC-BY-SA-4.0", "Attribution-ShareAlike"), ("CC-BY-NC-4.0", "Attribution-NonCommercial"))),
]
_SPEAKS = "(?i)licen[cs]|rights reserved|spdx|creative commons|permission is hereby|redistribution and use"
_LICENSE_FILE = "(?i)^(licen[cs]e|copying|notice)([._-].*)?$"
_SPDX = r"(?i)SPDX-License-Identifier:\s*(\(*[a-z0-9][a-z0-9.+-]*\)*(?:\s+(?:OR|AND|WITH)\s+\(*[a-z0-9][a-z0-9.+-]*\)*)*)"


def templates(spark: SparkSession) -> DataFrame:
    """(license, text, kind): the built-in templates; kind is line, title or text."""
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8"))
             for f in sorted(resources.files("wikisift.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name)]
    rows = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"), F.lit(kind).alias("kind"))
                     for kind, known in (("line", LINES), ("title", TITLES), ("text", HEADERS + texts)) for name, text in known))
    return spark.range(1).select(F.inline(rows))


def _tokens(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+(?:-[a-z]+)*|[0-9]+(?:\\.[0-9]+)*"), F.lit(0))


def _word_runs(text: str) -> Column:
    """The distinct hashes of all runs of three words."""
    return F.array_distinct(F.flatten(F.transform(F.array(_tokens(text)), lambda t: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(t) - 3, F.lit(0))),
        lambda i: F.xxhash64(F.get(t, i), F.get(t, i + 1), F.get(t, i + 2))))))


def text_licenses(files: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """(path, content, license, score, rank): the titles and texts of known that files hold.

    score is 1 for a title, and for a text the share of its word runs that stand in
    the file, at least `least`. A title ranks above texts, and of those the one
    that explains more of the file above others."""
    files = files.where(F.col("text").rlike(_SPEAKS))
    words = F.concat(F.lit(" "), F.array_join(_tokens("text"), " "), F.lit(" "))
    titles = known.where("kind = 'title'").select("license", words.alias("title"))
    titled = files.select("path", "content", words.alias("words")).join(F.broadcast(titles), F.expr("contains(words, title)")) \
        .select("path", "content", "license", F.lit(1.0).alias("score"), F.lit(1e6).alias("rank"))
    runs = known.where("kind = 'text'").select("license", F.xxhash64("text").alias("template"), _word_runs("text").alias("runs")) \
        .select("license", "template", F.size("runs").alias("n"), F.explode("runs").alias("run"))
    held = files.dropDuplicates(["path", "content"]).select("path", "content", F.explode(_word_runs("text")).alias("run"))
    share = F.col("found") / F.col("n")
    return held.join(F.broadcast(runs), "run").groupBy("path", "content", "template", "license", "n") \
        .agg(F.count(F.lit(1)).alias("found")).where(share >= least) \
        .select("path", "content", "license", share.alias("score"), (share * F.col("found")).alias("rank")).unionByName(titled)


def spdx_licenses(lines: DataFrame) -> DataFrame:
    """(path, content, license, score, rank) for the identifiers in rows (path, content,
    statement). Where AND or OR joins several licences, license is the whole expression."""
    license = F.regexp_extract("statement", _SPDX, 1)
    for part, instead in ((r"\s+WITH\s+[^\s()]+", ""), (r"(-only|-or-later|\+)(?=[\s()]|$)", ""),
                          (r"\s+OR\s+", " OR "), (r"\s+AND\s+", " AND "), (r"^\(+([^\s()]+)\)+$", "$1")):
        license = F.regexp_replace(license, "(?i)" + part, instead)
    return lines.where(F.col("statement").rlike(_SPDX)).select("path", "content", license.alias("license")) \
        .where("license <> '' AND upper(license) NOT IN ('NONE', 'NOASSERTION')") \
        .withColumns({"score": F.lit(1.0), "rank": F.lit(1e9)})


def statement_licenses(statements: DataFrame, known: DataFrame, threshold: float) -> DataFrame:
    """(statement, license, score): the line template nearest to each of some
    distinct statements, where the cosine reaches threshold; equal ones go by name."""
    known = known.where("kind = 'line'")
    texts = statements.select(F.col("statement").alias("text"), F.lit(None).cast("string").alias("license")) \
        .unionByName(known.select("text", "license"))
    terms = texts.select("text", "license", F.explode(_tokens("text")).alias("term")) \
        .groupBy("text", "license", "term").agg(F.count(F.lit(1)).alias("tf"))
    n = known.count()
    idf = terms.where("license IS NOT NULL").groupBy("term").agg(
        (F.log((1.0 + n) / (1.0 + F.count(F.lit(1)))) + 1.0).alias("idf"))
    # a term of no template weighs as much as the rarest, and only lengthens its statement's vector
    weighed = terms.join(idf, "term", "left").withColumn(
        "weight", F.col("tf") * F.coalesce("idf", F.lit(0.0) + F.log(F.lit(1.0 + n)) + 1.0))
    norms = weighed.groupBy(F.col("text").alias("_text"), F.col("license").alias("_license")) \
        .agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    weighed = weighed.join(norms, F.expr("text = _text AND license <=> _license")) \
        .select("text", "license", "term", (F.col("weight") / F.col("norm")).alias("weight"))
    a = weighed.where("license IS NULL").select(F.col("text").alias("statement"), "term", F.col("weight").alias("wa"))
    b = weighed.where("license IS NOT NULL").select("license", F.col("text").alias("template"), "term", F.col("weight").alias("wb"))
    scores = a.join(b, "term").groupBy("statement", "license", "template").agg(F.sum(F.col("wa") * F.col("wb")).alias("score"))
    best = F.row_number().over(Window.partitionBy("statement").orderBy(F.desc(F.round("score", 9)), "license", "template"))
    return scores.where(F.col("score") >= threshold).withColumn("nth", best).where("nth = 1").drop("nth", "template")


def license_scan(files: DataFrame, known: DataFrame, threshold: float = 0.6, least: float = 0.7) -> DataFrame:
    """(path, license, score, found_in) for every row of files(path, text).

    The whole text is read. An SPDX identifier counts before a title, a header or
    full text, and these before single lines, of which the best counts; found_in is
    then its own path. Otherwise found_in is the licence file in the nearest directory
    upwards (of several there, the first by name), and all three are null if there is
    none. Null texts state nothing; null paths lie in no directory. Rows that share a
    path are judged each by its own text, and every row given comes back. Each distinct
    statement and directory is looked up once."""
    files = files.select("path", "text", F.xxhash64("text").alias("content"))
    lines = F.filter(F.split("text", "[\r\n]+"), lambda line: line.rlike(_SPEAKS))
    stated = written(files.select("path", "content", F.posexplode_outer(F.transform(lines, F.trim)).alias("nth", "statement")), "license-lines")
    statements = stated.where("statement IS NOT NULL").select("statement").distinct()
    named = written(statement_licenses(statements, known, threshold), "licenses")
    best = F.max(F.struct("rank", "score", "license"))
    rank = F.when(F.col("license").isNotNull(), 0.0).alias("rank")
    one = F.when(F.coalesce("nth", F.lit(0)) == 0, 1).alias("copies")  # once for each file
    own = stated.join(named, "statement", "left").select("path", "content", "license", "score", rank, one) \
        .unionByName(spdx_licenses(stated), allowMissingColumns=True) \
        .unionByName(text_licenses(files, known, least), allowMissingColumns=True).groupBy("path", "content").agg(
        best.alias("best"), F.max(F.struct(F.col("license").isNotNull())).alias("any"), F.sum("copies").cast("int").alias("copies"))
    own = written(own.select("path", "content", "copies", F.when(F.col("any.col1"), F.col("best")).alias("best"),
                             F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("dir"),
                             F.regexp_extract("path", "([^/]*)$", 1).alias("name")), "own-licenses")
    texts = own.where(F.col("best").isNotNull() & F.col("name").rlike(_LICENSE_FILE)) \
        .groupBy(F.col("dir").alias("above")).agg(F.min_by(F.struct("best", "path"), F.struct("path", "content")).alias("given"))
    parts = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = own.where("best IS NULL AND path IS NOT NULL").select("dir").distinct() \
        .select("dir", F.explode(F.array_distinct(above)).alias("above")).join(texts, "above") \
        .groupBy("dir").agg(F.max_by("given", F.length("above")).alias("given"))
    score = F.coalesce("best.score", "given.best.score")
    return own.join(inherited, "dir", "left").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "path", F.coalesce("best.license", "given.best.license").alias("license"), score.alias("score"),
        F.when(F.col("best").isNotNull(), F.col("path")).otherwise(F.col("given.path")).alias("found_in"))

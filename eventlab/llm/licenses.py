"""Licences of source files.

The comment at the head of a file, and the whole text of a licence file, are
compared with full licence texts and usual headers by the cosine of their
TF-IDF vectors.  Where these tell nothing, each line is compared with short
notices.  A line that declares an SPDX identifier needs no comparison.  A
file without a notice of its own takes the licence of the licence
file in its nearest directory upwards.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlab.llm.tables import written

#: Usual notices of each licence.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("proprietary", "All rights reserved."),
]
#: The usual header of the GNU licences: licence, its name, its version, and what is licensed.
GNU_HEADERS = [
    ("GPL-2.0", "", "2", "program"), ("GPL-3.0", "", "3", "program"), ("AGPL-3.0", "Affero ", "3", "program"),
    ("LGPL-2.1", "Lesser ", "2.1", "library"), ("LGPL-3.0", "Lesser ", "3", "library"),
]
GNU_HEADER = """This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}General
Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name}General Public License for more details.
You should have received a copy of the GNU {name}General Public License along with this {what}. If not, see www.gnu.org/licenses."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License."""
#: Least cosine of a line and a notice.
SIMILAR = 0.7
#: Names of files whose licence holds for their directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|copyright|notice)([.-].*)?$"
#: Those that hold a licence even if it isn't recognised; the others may only name authors.
OWN_LICENCE = r"(?i)^(licen[cs]e|copying)([.-].*)?$"
#: The comment at the head of a file.
HEADER = r"^\s*+(?:/\*(?s:.*?)\*/|<!--(?s:.*?)-->|\"\"\"(?s:.*?)\"\"\")|^(?:\s*+(?:#|//|--|;|%)[^\n]*+\n?+)++"

#: A declared licence, as in "SPDX-License-Identifier: MIT OR Apache-2.0".
DECLARED = r"SPDX-License-Identifier:[ \t]*+\(?([A-Za-z0-9.+-]++(?: (?:AND|OR|WITH) [A-Za-z0-9.+-]++)*+)"

_GAPS = r"[^\p{L}\p{N}]+"


def _terms(text: str) -> list[str]:
    return [t for t in re.split(r"[^a-z0-9]+", text.lower()) if t]


@functools.cache
def _templates() -> list[tuple[str, str, bool]]:
    """Licence, text, and whether only whole headers and licence files are compared with it."""
    files = sorted((f.name, f.read_text("utf-8")) for f in resources.files("eventlab.llm").joinpath("licence_texts").iterdir())
    texts = {name.removesuffix(".txt"): text for name, text in files}
    # The Affero licence is GPL 3 under another name, with a section on use over a network.
    texts["AGPL-3.0"] = re.sub(r"(?i)GNU General", "GNU Affero General", texts["GPL-3.0"]) + " remote network interaction server source users" * 3
    headers = [(licence, GNU_HEADER.format(name=name, version=version, what=what)) for licence, name, version, what in GNU_HEADERS]
    return [(*n, False) for n in NOTICES] + [(*t, True) for t in [*texts.items(), *headers, ("Apache-2.0", APACHE_HEADER)]]


def _weights(counts: dict[str, int], documents: int) -> dict[str, float]:
    """How much each term of the templates tells: the rarer, the more."""
    return {t: math.log((1 + documents) / (1 + counts.get(t, 0))) + 1 for _, text, _ in _templates() for t in _terms(text)}


def _template_vectors(idf: dict[str, float]) -> list[dict[str, float]]:
    vectors = []
    for _, text, _ in _templates():
        raw = {t: n * idf[t] for t, n in Counter(_terms(text)).items()}
        length = math.sqrt(sum(w * w for w in raw.values()))
        vectors.append({t: w / length for t, w in raw.items()})
    return vectors


def _needed_terms(vectors: list[dict[str, float]], least: float) -> set[str]:
    """Terms of which every line that is similar enough to a notice has one:
    the others together can't reach the cosine ``least``."""
    needed = set()
    for vector in vectors:
        left = 1.0
        for term, weight in sorted(vector.items(), key=lambda x: (-x[1], x[0])):
            if left < least * least:
                break
            needed.add(term)
            left -= weight * weight
    return needed


def notices(files: DataFrame, least: float = SIMILAR) -> DataFrame:
    """``path``, ``licence`` and ``score`` of the best notice in each file that has one.

    ``files`` has ``path`` and ``text``.  A header or licence file that is
    similar to a template as a whole counts before single lines, and an SPDX
    identifier, the first if there are several, counts like an equal header.
    Its endings ``-only`` and ``-or-later`` are left out.  Reserved
    rights count only where nothing else is found, as most licences reserve some.
    Terms that no template has weigh as much as a term never seen.  If two
    templates are equally similar, the licence first in the alphabet counts.
    """
    spark = files.sparkSession
    vocabulary = F.array(*(F.lit(t) for t in sorted({t for _, text, _ in _templates() for t in _terms(text)})))
    found = F.array_intersect(F.split(F.lower("text"), _GAPS), vocabulary)
    counts = files.select(F.explode(found).alias("term")).groupBy("term").count().collect()
    documents = files.count()
    idf = _weights({r.term: r["count"] for r in counts}, documents)
    vectors = _template_vectors(idf)

    needed = "|".join(sorted(_needed_terms([v for v, t in zip(vectors, _templates()) if not t[2]], least)))
    telling = rf"(?i)(?<![\p{{L}}\p{{N}}])({needed})(?![\p{{L}}\p{{N}}])"
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    whole = F.when(name.rlike(LICENCE_FILE), F.col("text")).otherwise(F.regexp_extract("text", HEADER, 0))
    lines = F.filter(F.split("text", r"[\r\n]+"), lambda line: line.rlike(telling))
    passage = lambda text, is_whole: F.struct(text.alias("line"), F.lit(is_whole).alias("whole"))
    passages = F.concat(F.transform(lines, lambda line: passage(line, False)), F.filter(F.array(passage(whole, True)), lambda p: p["line"] != ""))
    lines = written(files.select("path", F.explode(passages).alias("own")).select("path", "own.*").distinct(), "notice-lines")

    # The same notice stands in many files; it is scored once.
    key = ["id", "whole"]
    terms = lines.select("line", "whole").distinct().withColumn("id", F.sha2("line", 256))
    lines = lines.select("path", "whole", F.sha2("line", 256).alias("id"))
    terms = terms.select(*key, F.explode(F.split(F.lower("line"), _GAPS)).alias("term")).where("term <> ''")
    table = spark.createDataFrame([(t, w) for t, w in idf.items()], "term string, idf double")
    weighed = terms.groupBy(*key, "term").count().join(F.broadcast(table), "term", "left")
    weighed = weighed.select(*key, "term", (F.col("count") * F.coalesce("idf", F.lit(math.log(1 + documents) + 1))).alias("weight"))
    lengths = weighed.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    # One row for each term and kind of passage, with the term's share in all templates.
    shares: dict[tuple[str, bool], list[tuple[int, float]]] = {}
    for i, (vector, (_, _, full)) in enumerate(zip(vectors, _templates())):
        for term, share in vector.items():
            for kind in {True, full}:
                shares.setdefault((term, kind), []).append((i, share))
    templates = spark.createDataFrame([(*k, v) for k, v in shares.items()], "term string, whole boolean, shares array<struct<template: int, share: double>>")
    dots = weighed.join(F.broadcast(templates), ["term", "whole"]).select(*key, "weight", F.explode("shares").alias("own"))
    dots = dots.groupBy(*key, "own.template").agg(F.sum(F.col("weight") * F.col("own.share")).alias("dot"))
    licence = F.array(*(F.lit(t[0]) for t in _templates()))[F.col("template")]
    cosines = dots.join(lengths, key).select(*key, licence.alias("licence"), F.round(F.col("dot") / F.col("length"), 6).alias("score"))
    order = F.struct((F.col("licence") == "proprietary").alias("reserved"), (~F.col("whole")).alias("single"), (-F.col("score")).alias("score"), "licence")
    scored = cosines.where(F.col("score") >= least).groupBy(key).agg(F.min(order).alias("best"))
    identifier = F.regexp_replace(F.regexp_extract("text", DECLARED, 1), r"-(only|or-later)\b", "")
    declared = files.where(F.col("text").contains("SPDX-License-Identifier:")).select("path", identifier.alias("licence")).where("licence <> ''")
    equal = F.struct(F.lit(False).alias("reserved"), F.lit(False).alias("single"), F.lit(-1.0).alias("score"), "licence")
    found = lines.join(scored, key).select("path", "best").unionByName(declared.select("path", equal.alias("best")))
    best = found.groupBy("path").agg(F.min("best").alias("best"))
    return best.select("path", "best.licence", (-F.col("best.score")).alias("score"))


def scan_licences(files: DataFrame) -> DataFrame:
    """The licence of each file: ``path``, ``licence``, ``score``, ``origin``.

    ``origin`` is the path of the file with the notice: the file itself, or
    the licence file that it inherits from.  ``licence``, ``score`` and
    ``origin`` are NULL if there is none.  A NULL text has no notice and a
    NULL path no directory.  Of several licence files in a directory, the first
    in the alphabet that is recognised counts.  If none is, the files below
    have an unknown licence and inherit nothing from further up.  Rows with the same path share its notices.
    """
    own = written(notices(files), "notices")
    paths = files.select("path", F.regexp_extract("path", r"^(.*)/", 1).alias("directory"))
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    held = files.select("path").where(name.rlike(LICENCE_FILE)).distinct().join(own, "path", "left")
    held = held.where(F.col("licence").isNotNull() | name.rlike(OWN_LICENCE))
    holder = F.struct(F.col("licence").isNull().alias("unknown"), "path", "licence", "score")
    holders = held.groupBy(F.regexp_extract("path", r"^(.*)/", 1).alias("above")).agg(F.min(holder).alias("holder"))
    parts = F.split("directory", "/")
    depths = F.sequence(F.lit(0), F.size(parts))
    above = F.explode(F.transform(depths, lambda n: F.array_join(F.slice(parts, 1, n), "/")))
    # Directories, not files, look upwards: a large directory looks once.
    nearest = paths.where("path is not null").select("directory").distinct().select("directory", above.alias("above")).join(holders, "above")
    nearest = nearest.groupBy("directory").agg(F.max_by("holder", F.length("above")).alias("holder"))
    found = paths.join(own, "path", "left").join(nearest, "directory", "left")
    return found.select(
        "path", F.coalesce("licence", "holder.licence").alias("licence"), F.coalesce("score", "holder.score").alias("score"),
        F.when(F.col("licence").isNotNull(), F.col("path")).when(~F.col("holder.unknown"), F.col("holder.path")).alias("origin"),
    )

"""Licences of text files, from their own statements or their directory's.

The lines, paragraphs and notices of a file are compared with statements,
titles and notices of known licences by the cosine of sparse TF-IDF vectors.
The weights come from the number of lines in the whole corpus that have a
word. A notice is a run of lines made mostly of words that notices have, so
names and descriptions around it do not count. Licence files are also compared
as a whole with full licence texts, and SPDX tags are read as they are. A file
takes its best licence; one without any inherits from the licence file in the
nearest directory above it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.session import cut_lineage

#: Usual short statements and the titles of licence texts: SPDX identifier, words.
STATEMENTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", "Released under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    *((f"CC-{code}-4.0", f"Creative Commons {name} 4.0 International Public License") for code, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))),
]
#: First lines that several licences share; they count where nothing else is found.
OPENINGS = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
]
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} "
        "as published by the Free Software Foundation, either version {1} of the License, or (at your option) "
        "any later version.",
        " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. "
        "You should have received a copy of the GNU {0} along with this program. If not, see "
        "<https://www.gnu.org/licenses/>.")
#: Notices at the head of files.
NOTICES = [
    *((licence, text.format(name, version)) for licence, name, version in (
        ("GPL-1.0", "General Public License", "1"), ("GPL-2.0", "General Public License", "2"),
        ("GPL-3.0", "General Public License", "3"), ("LGPL-2.0", "Library General Public License", "2"),
        ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
        ("AGPL-3.0", "Affero General Public License", "3")) for text in (_GNU[0], "".join(_GNU))),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
                   "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
                   "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
                   "specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]
#: Licence texts up to this many characters are used as notices, too.
NOTICE_CHARS = 2_000
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)(\.\w+)?$"
#: Lines of a notice may be this many lines apart, for blank lines and names.
NOTICE_GAP = 3
_SPDX_ID = r"\(*(?!NONE\b|NOASSERTION\b)[A-Za-z0-9][\w.+:-]*\)*"
SPDX_TAG = rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)"
_BEST = "struct<rank: int, similarity: double, order: int, licence: string>"


def licence_texts() -> list[tuple[str, str]]:
    """SPDX identifier and full text of known licences, without copyright lines."""
    folder = resources("wayfare.llm") / "licence_texts"
    texts = sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir())
    return [(name, "\n".join(x for x in text.split("\n") if not x.lower().startswith("copyright")))
            for name, text in texts]


def _terms(line: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), ""))


def _best(options: list[Column], similarity: float) -> Column:
    """The best of (rank, similarity, order, licence) that are similar enough."""
    return F.array_max(F.filter(F.array(*options), lambda o: o["similarity"] >= similarity)).cast(_BEST)


def _option(rank: int, similarity: Column, order: int, licence: str) -> Column:
    return F.struct(F.lit(rank).alias("rank"), similarity.alias("similarity"), F.lit(-order).alias("order"),
                    F.lit(licence).alias("licence"))


def _whole_texts(files: DataFrame, texts: list, similarity: float) -> DataFrame:
    """``path`` and ``best`` of files that are licence texts as a whole.

    A word weighs more the fewer licence texts have it.
    """
    spread = Counter(t for _, terms in texts for t in terms)

    def weight(n):
        return (1 + math.log(len(texts) / n)) ** 2

    def squares(terms):
        groups = defaultdict(list)
        for t in terms:
            groups[spread[t]].append(t)
        total = F.lit(0.0)
        for n, group in sorted(groups.items()):
            total += weight(n) * F.size(F.array_intersect("terms", F.split(F.lit(" ".join(group)), " ")))
        return total
    every = F.split(F.lit(" ".join(spread)), " ")
    sized = files.select("path", _terms(F.col("text")).alias("terms")).select("path", "terms", F.sqrt(
        squares(spread) + weight(1) * F.size(F.array_except("terms", every))).alias("norm"))
    return sized.select("path", _best([_option(
        1, F.try_divide(squares(terms), F.col("norm") * math.sqrt(sum(weight(spread[t]) for t in terms))), i, name)
        for i, (name, terms) in enumerate(texts)], similarity).alias("best"))


def scan_licences(files: DataFrame, similarity: float = 0.8, statements: list | None = None) -> DataFrame:
    """``path``, ``licence``, ``similarity`` and ``origin`` of every file.

    ``files`` has ``path`` and ``text``. ``origin`` is ``own`` for a licence
    that the file states, ``inherited`` for that of a licence file in the
    nearest directory above or beside it, else NULL, as are the licence and
    the similarity. An SPDX tag counts before all else, with its whole
    expression as the licence. Of equally similar statements the first by name
    counts; rows with equal paths are one file. NULL and empty texts have no
    statement, and a file without a path can only have its own.
    ``statements`` replaces the short statements.
    """
    spark = files.sparkSession
    full = licence_texts()
    templates = [(1, *s) for s in [*(statements or STATEMENTS), *NOTICES,
                                   *(t for t in full if len(t[1]) <= NOTICE_CHARS)]]
    templates += [(0, *s) for s in OPENINGS]
    split = (spark.createDataFrame([*templates, *((2, *t) for t in full)], "rank int, licence string, text string")
             .select("rank", "licence", _terms(F.col("text")).alias("terms")).orderBy("licence", "text").collect())
    full = [(r.licence, r.terms) for r in split if r.rank == 2]
    templates = [r for r in split if r.rank < 2]
    vocabulary = sorted({t for r in templates for t in r.terms})

    def known(terms):
        return F.filter(terms, lambda t: t.isin(vocabulary))

    # No word weighs more than an unknown one, so a text within reach has at least this share of known words.
    def near(known, n):
        return F.size(known) >= similarity ** 2 * n - 1e-6
    lines = F.transform(F.split("text", "\n"), _terms)
    spread = (files.select(F.explode_outer(F.transform(lines, known)).alias("known"))
              .select(F.explode_outer("known").alias("term")).groupBy("term").count())
    # One row for each word of the statements and one for lines without any.
    spread = {r.term: r["count"] for r in spread.collect()}
    total = sum(spread.values()) + 1

    rare = (1 + math.log(total)) ** 2
    weights = {t: (1 + math.log(total / (1 + n))) ** 2 for t, n in spread.items() if t is not None}
    squared = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) \
        if weights else F.lit(None).cast("map<string,double>")

    close = files.select("path", F.filter(
        F.transform(lines, lambda terms, i: F.struct(terms.alias("terms"), i.alias("at"))),
        lambda x: (F.size(x["terms"]) > 0) & near(known(x["terms"]), F.size(x["terms"]))).alias("close"))

    def starts(apart):
        return F.filter(F.transform("close", lambda x, i: F.when(
            (i == 0) | (x["at"] - F.get("close", i - 1)["at"] > apart), i)), lambda i: i.isNotNull())

    def runs(begin):
        return F.transform(begin, lambda b, i: F.array_distinct(F.flatten(F.slice(
            F.col("close.terms"), b + 1, F.coalesce(F.get(begin, i + 1), F.size("close")) - b))))
    pieces = (close.select("path", "close", starts(1).alias("paragraphs"), starts(NOTICE_GAP).alias("notices"))
              .select("path", F.explode_outer(F.array_distinct(F.concat(
                  F.col("close.terms"), runs("paragraphs"), runs("notices")))).alias("terms"))
              .select("path", F.size("terms").alias("n"), known("terms").alias("known")).where(F.size("known") >= 2))
    scored = pieces.select("path", "n", F.transform("known", lambda t: F.struct(
        t.alias("term"), F.coalesce(F.try_element_at(squared, t), F.lit(rare)).alias("square"))).alias("known"))

    def squares(words):
        return F.aggregate(words, F.lit(0.0), lambda a, w: a + w["square"])
    scored = scored.select("path", "known", F.sqrt(
        squares("known") + (F.col("n") - F.size("known")) * rare).alias("norm"))

    def shared(terms):
        return squares(F.filter("known", lambda w: w["term"].isin(terms)))
    options = [_option(r.rank, shared(r.terms) / (F.col("norm") * math.sqrt(
        sum(weights.get(t, rare) for t in r.terms))), i, r.licence)
               for i, r in enumerate(templates)]
    tags = files.where(F.col("text").contains("SPDX-License-Identifier:")).select(
        "path", F.regexp_extract("text", SPDX_TAG, 1).alias("tag")).where("tag != ''").select(
        "path", F.struct(F.lit(2), F.lit(1.0), F.lit(0), F.col("tag")).cast(_BEST).alias("best"))
    name = F.element_at(F.split("path", "/"), -1)
    own = cut_lineage(scored.select("path", _best(options, similarity).alias("best"))
                      .union(_whole_texts(files.where(name.rlike(LICENCE_FILE)), full, similarity)).union(tags)
                      .groupBy("path").agg(F.max("best").alias("best")).where("best is not null"))

    folder = F.substring("path", F.lit(1), F.length("path") - F.length(name))
    above = (own.where(name.rlike(LICENCE_FILE)).groupBy(folder.alias("folder"))
             .agg(F.max("best").alias("given")))
    paths = files.select("path").distinct()
    # The folders of a file: the text before each of its slashes, the root first.
    folders = (paths.select(folder.alias("own_folder")).distinct()
               .select("own_folder", F.split("own_folder", "/").alias("parts"))
               .select("own_folder", F.explode_outer(F.transform(
                   F.sequence(F.lit(0), F.size("parts") - 1),
                   lambda i: F.concat(F.array_join(F.slice("parts", 1, i), "/"), F.when(i > 0, "/").otherwise(""))))
                   .alias("folder")))
    nearest = (folders.join(above, "folder").groupBy("own_folder")
               .agg(F.max_by("given", F.length("folder")).alias("given")))
    own = own.select(F.col("path").alias("own_path"), "best")
    found = (paths.join(own, F.col("path").eqNullSafe(F.col("own_path")), "left")
             .withColumn("own_folder", folder).join(nearest, "own_folder", "left"))
    best = F.coalesce("best", "given")
    return found.select("path", best["licence"].alias("licence"), best["similarity"].alias("similarity"),
                        F.when(F.col("best").isNotNull(), "own").when(F.col("given").isNotNull(), "inherited")
                        .alias("origin"))

"""Own statements, inheritance from the nearest folder and odd rows."""

from __future__ import annotations

from wayfare.llm.licences import licence_texts, scan_licences


def test_own_and_inherited(spark):
    rows = [("a/LICENSE", "Released under the MIT License.\nmore"), ("a/x.txt", "some words"),
            ("a/b/x.txt", "text of the work\nLicensed under the Apache License, Version 2.0.\nend"),
            ("a/b/c/y.txt", None), ("a/b/c/COPYING.txt", "licensed under CC BY-NC 4.0"), ("z.txt", ""),
            ("ab/x.txt", "the license of this version is under general work"), (None, "x"), ("z.txt", "")]
    files = spark.createDataFrame([(*r, 1, 2) for r in rows], "path string, text string, folder int, best int")
    got = {r.path: (r.licence, r.origin) for r in scan_licences(files).collect()}
    assert got == {"a/LICENSE": ("MIT", "own"), "a/x.txt": ("MIT", "inherited"), "a/b/x.txt": ("Apache-2.0", "own"),
                   "a/b/c/y.txt": ("CC-BY-NC-4.0", "inherited"), "a/b/c/COPYING.txt": ("CC-BY-NC-4.0", "own"),
                   "z.txt": (None, None), "ab/x.txt": (None, None), None: (None, None)}
    assert scan_licences(files.limit(0)).count() == 0


GNU = """/* frob.c - turns knobs
 * Copyright (C) 2019 A. Nobody
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main() { return 0; }"""


def test_headers_tags_and_whole_texts(spark):
    texts = dict(licence_texts())
    bsd = "# Copyright 2020 Nobody\n#\n" + "\n".join("# " + x for x in texts["BSD-2-Clause"].split("\n")) + "\nimport os"
    title = "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007\n\n"
    body = texts["GPL-3.0"].split("\n", 3)[3]
    rows = [("a.c", GNU, "GPL-2.0"), ("b.py", bsd, "BSD-2-Clause"),
            ("c.h", "/* SPDX-License-Identifier: MIT */\nint x;", "MIT"),
            ("d.rs", "// SPDX-License-Identifier: (MIT OR Apache-2.0) AND ISC\n", "(MIT OR Apache-2.0) AND ISC"),
            ("e.txt", "SPDX-License-Identifier: NONE", None),
            ("agpl/LICENSE", title + body, "AGPL-3.0"), ("agpl/x/y.txt", "words", "AGPL-3.0"),
            ("untitled/COPYING", body, "GPL-3.0")]
    rows += [(f"{name}/LICENSE", text, name) for name, text in texts.items()]
    files = spark.createDataFrame([r[:2] for r in rows], "path string, text string")
    assert {r.path: r.licence for r in scan_licences(files).collect()} == {r[0]: r[2] for r in rows}

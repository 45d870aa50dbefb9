import math
import re

import pytest

from transit_spark.llm import license_scan as scan

FILES = [
    (1, "a/LICENSE", "Released under the MIT License."),
    (2, "a/b/one.py", "some code\nwithout a notice"),
    (3, "a/b/c/LICENSE.txt", "This work is licensed under\nthe GNU General Public License, version 3."),
    (4, "a/b/c/d/two.py", "the of a"),
    (5, "a/b/c/three.py", "text before\nLicensed under the Apache License, Version 2.0.\ntext behind"),
    (6, "other/four.py", "under the public work"),
    (7, "five.py", None),
    (8, None, "Licensed under CC BY-NC 4.0."),
    (9, "a/b/notes.txt", "Licensed under CC BY 4.0"),
    (10, "ab/six.py", ""),
    (11, "a/b/c/COPYING", "nothing that grants anything"),
]
NEAREST = {1: "MIT", 2: "MIT", 3: "GPL-3.0", 4: "GPL-3.0", 5: "Apache-2.0", 8: "CC-BY-NC-4.0", 9: "CC-BY-4.0", 11: "GPL-3.0"}


def words(text):
    return re.findall("[a-z0-9]+", (text or "").lower())


@pytest.fixture()
def files(spark):
    return spark.createDataFrame([(*f, "x") for f in FILES], "file_id long, path string, text string, license string")


def test_own_and_inherited_licences(files):
    got = {r.file_id: r for r in scan.scan_licences(files).collect()}
    assert {i: r.license for i, r in got.items()} == {i: NEAREST.get(i) for i, *_ in FILES}
    assert {i for i, r in got.items() if r.inherited} == {2, 4, 11}
    assert (got[2].from_folder, got[4].from_folder, got[5].from_folder) == ("a", "a/b/c", None)


def test_top_folder_speaks_for_all(spark):
    rows = [(1, "LICENSE", "Released under the MIT License"), (2, "x/y/z.py", "code"), (3, "w.py", "code")]
    got = scan.scan_licences(spark.createDataFrame(rows, "file_id long, path string, text string")).collect()
    assert sorted((r.file_id, r.license, r.inherited, r.from_folder) for r in got if r.file_id > 1) == [
        (2, "MIT", True, ""), (3, "MIT", True, "")
    ]


def test_cosines_match_all_pairs(files):
    """Every line against every template, without leaving out any line."""
    least = 0.3
    seen = [set(words(t)) for _, _, t in FILES]
    vocabulary = {w for _, t in scan.NOTICES for w in words(t)}

    def vector(text):
        n = len(FILES)
        rare = {w: math.log((n + 1) / ((sum(w in s for s in seen) if w in vocabulary else 0) + 1)) + 1 for w in words(text)}
        raw = {w: words(text).count(w) * rare[w] for w in rare}
        length = math.sqrt(sum(x * x for x in raw.values())) or 1
        return {w: x / length for w, x in raw.items()}

    wanted = {}
    for i, path, text in FILES:
        units = [*(text or "").split("\n"), *([text] if re.match(scan.LICENCE_FILE, (path or "").split("/")[-1]) else [])]
        best = max(sum(x * vector(t).get(w, 0) for w, x in vector(u).items()) for u in units for _, t in scan.NOTICES)
        if best >= least:
            wanted[i] = best
    got = {r.file_id: r.cosine for r in scan.own_licences(files, scan.NOTICES, least).collect()}
    assert got == pytest.approx(wanted, abs=1e-6)


def test_every_licence_is_nearest_to_itself(spark):
    rows = [(f"{n}/notice.py", name, f"# {text}") for n, (name, text) in enumerate(scan.NOTICES)]
    rows += [(f"{name}/LICENSE", name, f"Copyright (c) 2020 A. Writer. All rights reserved.\n\n{text}") for name, text in scan.TEXTS]
    rows += [(f"plain/{n}.txt", None, "the of and to this is in a work of the public") for n in range(300)]
    files = spark.createDataFrame([(n, p, t) for n, (p, _, t) in enumerate(rows)], "file_id long, path string, text string")
    got = {r.path: r.license for r in scan.scan_licences(files).collect()}
    assert got == {path: name for path, name, _ in rows}


def test_reserved_rights_stop_inheritance(spark):
    rows = [(1, "LICENSE", "MIT License"), (2, "a.py", "code\n# Copyright 2020 A. Writer, all rights reserved."), (3, "b.py", "code")]
    got = scan.scan_licences(spark.createDataFrame(rows, "file_id long, path string, text string")).collect()
    assert {r.file_id: (r.license, r.inherited) for r in got} == {1: ("MIT", False), 2: (scan.RESERVED, False), 3: ("MIT", True)}


def test_empty_table(files):
    assert scan.scan_licences(files.where("false")).count() == 0

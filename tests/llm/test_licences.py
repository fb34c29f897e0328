"""Licence notices and inheritance on a made-up source tree."""

import random

from aerowx.llm.licences import file_licences, heavy_terms, licence_texts
from tests.llm.cases import ODD, prose

APACHE = "Licensed under the Apache License, Version 2.0."
GPL = "This work is licensed under the GNU General Public License, version 3."


def test_notices_and_inheritance(spark):
    files = [
        ("LICENSE", "Released under the MIT License."),
        ("a/LICENSE.txt", f"{prose(1, 50)}\n{APACHE}\n{prose(2, 50)}"),
        ("a/b/c/plain.py", prose(3, 100)),
        ("a/own.py", f"# {GPL.upper()}\n{prose(4, 80)}"),
        ("a/header.py", f"# {GPL}"),
        ("ab/plain.py", None),
        ("top.py", "the license of the work is under version of the public"),
        ("a/b/COPYING", "All rights reserved."),
        ("/root/x/LICENSE", APACHE),
        ("/root/x/y/z.py", ""),
        (None, APACHE),
    ]
    table = spark.createDataFrame([(n, *f, "old") for n, f in enumerate(files)], "doc_id long, path string, text string, licence string")
    found = file_licences(table)
    assert found.columns == ["doc_id", "path", "licence", "licence_from", "licence_score"]
    got = {r.path: (r.licence, r.licence_from) for r in found.collect()}
    assert got == {
        "LICENSE": ("MIT", "LICENSE"),
        "a/LICENSE.txt": ("Apache-2.0", "a/LICENSE.txt"),
        "a/b/c/plain.py": ("proprietary", "a/b"),
        "a/own.py": ("GPL-3.0", "a/own.py"),
        "a/header.py": ("GPL-3.0", "a/header.py"),
        "ab/plain.py": ("MIT", ""),
        "top.py": ("MIT", ""),
        "a/b/COPYING": ("proprietary", "a/b/COPYING"),
        "/root/x/LICENSE": ("Apache-2.0", "/root/x/LICENSE"),
        "/root/x/y/z.py": ("Apache-2.0", "/root/x"),
        None: (None, None),
    }


def test_whole_licence_texts(spark):
    texts = {name: found[0] for name, found in licence_texts().items()}
    comment = lambda text: "".join(f"# {line}\n" for line in text.split("\n"))
    mit = texts["MIT"].removeprefix("MIT License").replace("<year> <copyright holders>", "2020 Some People")
    files = {f"{name}/LICENSE": (text, name) for name, text in texts.items()} | {
        "mit/LICENSE": (mit, "MIT"),
        "mit/plain.py": (prose(1, 50), "MIT"),
        # The line 'All rights reserved.' of a BSD text, or of a file beside it, doesn't make it proprietary.
        "bsd/LICENSE": (texts["BSD-3-Clause"], "BSD-3-Clause"),
        "bsd/NOTICE": ("Copyright Some People.\nAll rights reserved.", "proprietary"),
        "bsd/plain.py": (prose(2, 50), "BSD-3-Clause"),
        "bsd/isc.py": (f"#!/bin/python\n\n{comment(texts['ISC'])}\n{prose(3, 400)}", "ISC"),
        "bsd/two.c": (f"/*\n{texts['BSD-2-Clause']}\n*/\n/* {prose(4, 400)} */\nint x;", "BSD-2-Clause"),
        "bsd/lesser.py": (comment(licence_texts()["LGPL-3.0"][1]) + prose(5, 90), "LGPL-3.0"),
        "bsd/affero.py": (comment(licence_texts()["AGPL-3.0"][1]) + prose(6, 90), "AGPL-3.0"),
    }
    found = file_licences(spark.createDataFrame([(p, t) for p, (t, _) in files.items()], "path string, text string"))
    assert {r.path: r.licence for r in found.collect()} == {path: licence for path, (_, licence) in files.items()}


def test_odd_texts_repeated_rows_and_empty_table(spark):
    rows = [(f"d/{n}", t) for n, t in enumerate(ODD)] + [("d/LICENSE", APACHE)] * 2
    found = file_licences(spark.createDataFrame(rows, "path string, text string")).collect()
    assert len(found) == len(rows)
    assert {r.licence for r in found} == {"Apache-2.0"}
    assert file_licences(spark.createDataFrame([], "path string, text string")).collect() == []


def test_lines_without_heavy_terms_stay_below_the_cosine():
    weights = {"a": 0.8, "b": 0.5, "c": 0.3317}
    assert heavy_terms(weights, 0.7) == ["a"]
    assert heavy_terms(weights, 0.5) == ["a", "b"]


def test_inheritance_equals_a_walk_up_the_tree(spark):
    rng = random.Random(8)
    notices = {"MIT": "Released under the MIT License.", "Apache-2.0": APACHE, "GPL-3.0": GPL}
    directories = {"/".join(rng.choices("abc", k=rng.randrange(6))) for _ in range(150)}
    speaking = {d: rng.choice(list(notices)) for d in sorted(directories) if rng.random() < 0.25}
    path = lambda directory, name: f"{directory}/{name}".lstrip("/")
    files = [(path(d, f"{n}.py"), prose(n, 30)) for d in directories for n in range(2)]
    files += [(path(d, "LICENSE"), notices[name]) for d, name in speaking.items()]

    def by_walking(file):
        directory = file
        while directory:
            directory = directory.rpartition("/")[0]
            if directory in speaking:
                return speaking[directory], file if file.endswith("LICENSE") else directory
        return None, None

    found = file_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: (r.licence, r.licence_from) for r in found} == {file: by_walking(file) for file, _ in files}

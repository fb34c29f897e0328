"""The licence of every file of a source tree.

Licence files and the comments that open other files are compared as a whole
with the texts of licences, and each line with short licence notices, by the
cosine of their sparse TF-IDF vectors. A whole text says more than a line: the
line 'All rights reserved.' is part of many open licences. A file without a
licence of its own inherits that of the nearest directory above it that has a
licence file.

All of it is DataFrame work. A line can only come close to a template if it
holds one of the template's heavier terms, so a pattern of those picks the few
lines that are compared at all.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_COSINE = 0.7

# Usual wordings of notices, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "You can redistribute it under the terms of the GNU General Public License, version 3, or any later version.",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.", "SPDX-License-Identifier: GPL-2.0"),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.", "SPDX-License-Identifier: LGPL-3.0"),
    "LGPL-2.1": ("This work is licensed under the GNU Lesser General Public License, version 2.1.", "SPDX-License-Identifier: LGPL-2.1"),
    "AGPL-3.0": ("This work is licensed under the GNU Affero General Public License, version 3.", "SPDX-License-Identifier: AGPL-3.0"),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", "SPDX-License-Identifier: BSD-2-Clause"),
    "ISC": ("Licensed under the ISC License.", "SPDX-License-Identifier: ISC"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
    "proprietary": ("All rights reserved.",),
}

# What the GNU licences ask to put at the top of each source file.
GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.
You should have received a copy of the GNU {name} along with this program. If not, see https://www.gnu.org/licenses/.
"""
GNU_NAMES = {"GPL": "General Public License", "LGPL": "Lesser General Public License", "AGPL": "Affero General Public License"}

# Comments and blank lines at the top of a file, and the single comments there.
COMMENT_LINES = r"(?:[ \t]*+(?:#|//|--|;|%)[^\n]*+\n?+)++"
COMMENT = rf"{COMMENT_LINES}|(?s:/\*.*?\*/|<!--.*?-->|\"{{3}}.*?\"{{3}}|'{{3}}.*?'{{3}})"
HEADER = rf"^(?:{COMMENT}|\s)++"

TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"


def _terms(text: str) -> F.Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"({TERM})"), F.lit(1))


def heavy_terms(weights: dict[str, float], min_cosine: float) -> list[str]:
    """The terms without any of which no line comes within ``min_cosine``:
    what the other terms weigh bounds the cosine of a line that has only them."""
    rest = 1.0
    found = []
    for term in sorted(weights, key=lambda t: (-weights[t], t)):
        if rest < min_cosine**2:
            break
        found.append(term)
        rest -= weights[term] ** 2
    return found


def licence_texts() -> dict[str, tuple[str, ...]]:
    """Full texts of licences and their headers for source files, by SPDX identifier."""
    texts = {}
    for file in resources.files(__package__).joinpath("licence_texts").iterdir():
        name = file.name.removesuffix(".txt")
        family, _, version = name.partition("-")
        header = (GNU_HEADER.format(name=GNU_NAMES[family], version=version.removesuffix(".0")),) if family in GNU_NAMES else ()
        texts[name] = (file.read_text(encoding="utf-8"), *header)
    return texts


def _rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table that is part of the plan."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def _damped(n: int) -> float:
    """The weight of a term that occurs ``n`` times: without this, 'the' and 'of'
    alone would make any long English text look like a licence."""
    return 1 + math.log(n)


def _marked(texts: F.Column, whole: bool) -> F.Column:
    return F.transform(texts, lambda text: F.struct(F.lit(whole).alias("whole"), text.alias("part")))


def notices(
    files: DataFrame,
    templates: dict[str, tuple[str, ...]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
    texts: dict[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """The licence that each file states, if any: path, licence, whole, score.

    ``whole`` tells a match of a whole licence text (``texts``, by default those
    of ``licence_texts``) from one of a line with ``templates``. Whole texts come
    first, then the best score; ties go to the licence that sorts first.
    """
    known_texts = {False: templates, True: licence_texts() if texts is None else texts}
    wordings = [
        (name, whole, Counter(re.findall(TERM, text.lower()))) for whole, known in known_texts.items() for name in known for text in known[name]
    ]
    vocabulary = sorted({term for _, _, terms in wordings for term in terms})
    known = F.split(F.lit(" ".join(vocabulary)), " ")
    files = files.select("path", "text")
    held = files.select(F.explode(F.array_union(F.array_intersect(_terms("text"), known), F.array(F.lit("")))).alias("term"))
    # One row a term at most; the empty one is in every file with a text.
    counts = {r.term: r.n for r in held.groupBy("term").agg(F.count("*").alias("n")).collect()}
    total = counts.get("", 0)
    rarity = {term: math.log((1 + total) / (1 + counts.get(term, 0))) + 1 for term in vocabulary}
    unseen = math.log(1 + total) + 1

    weighed, heavy = [], set()
    for at, (name, whole, terms) in enumerate(wordings):
        norm = math.sqrt(sum((_damped(n) * rarity[t]) ** 2 for t, n in terms.items()))
        weights = {t: _damped(n) * rarity[t] / norm for t, n in terms.items()}
        if not whole:
            heavy.update(heavy_terms(weights, min_cosine))
        weighed += [{"term": t, "whole": whole, "wording": at, "licence": name, "weight": w} for t, w in weights.items()]
    spark = files.sparkSession
    weights = F.broadcast(_rows(spark, weighed, "term string, whole boolean, wording int, licence string, weight double"))
    rarities = F.broadcast(_rows(spark, [{"term": t, "rarity": r} for t, r in rarity.items()], "term string, rarity double"))

    pattern = rf"(?i)(^|[^a-z0-9])({'|'.join(map(re.escape, sorted(heavy)))})($|[^a-z0-9])"
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(pattern))
    header = F.regexp_extract("text", HEADER, 0)
    comments = F.array_append(F.regexp_extract_all(header, F.lit(COMMENT), F.lit(0)), header)
    wholes = F.when(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE), F.array_append(comments, F.col("text"))).otherwise(comments)
    wholes = F.filter(wholes, lambda text: F.lower(text).rlike("[a-z0-9]"))
    parts = F.concat(_marked(lines, False), _marked(wholes, True))
    parts = files.where("path is not null").select("path", F.inline(parts)).distinct()
    unit = ["path", "whole", "part"]
    terms = parts.select("path", "whole", F.xxhash64("part").alias("part"), F.explode(_terms("part")).alias("term"))
    terms = terms.groupBy(*unit, "term").agg((1 + F.log(F.count("*"))).alias("n"))
    terms = terms.join(rarities, "term", "left").withColumn("size", F.col("n") * F.coalesce("rarity", F.lit(unseen)))
    vectors = terms.groupBy(*unit).agg(
        F.sqrt(F.sum(F.col("size") * F.col("size"))).alias("norm"), F.collect_list(F.struct("term", "size")).alias("terms")
    )
    scores = (
        vectors.select(*unit, "norm", F.inline("terms"))
        .join(weights, ["term", "whole"])
        .groupBy(*unit, "wording", "licence")
        .agg((F.sum(F.col("size") * F.col("weight")) / F.first("norm")).alias("score"))
        .where(F.col("score") >= min_cosine)
    )
    best = scores.groupBy("path").agg(F.min(F.struct((~F.col("whole")).alias("line"), (-F.round("score", 9)).alias("rank"), "licence")).alias("best"))
    return best.select("path", "best.licence", (~F.col("best.line")).alias("whole"), (-F.col("best.rank")).alias("score"))


def file_licences(
    files: DataFrame,
    templates: dict[str, tuple[str, ...]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
    texts: dict[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """The licence of every row of ``files`` (path, text and other columns).

    Returns all columns but text, and in place of older ones: licence string
    (null if unknown), licence_from string (the file's own path, or the
    directory it inherits from) and licence_score double (the cosine, null if
    inherited). Files named LICENSE, COPYING or NOTICE speak for their
    directory and those below it, whole licence texts before single lines, then
    the clearest notice first. Null and empty
    texts have no notice. Rows with the same path count as one file; rows
    without a path have no licence. An empty table gives an empty result.
    """
    added = ("licence", "licence_from", "licence_score")
    columns = [c for c in files.columns if c.lower() not in (*added, "text")]
    own = notices(files, templates, min_cosine, texts)
    above = F.regexp_replace("path", "/?[^/]*$", "")
    speaking = own.where(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE)).groupBy(above.alias("top"))
    speaking = speaking.agg(F.min(F.struct((~F.col("whole")).alias("line"), (-F.col("score")).alias("rank"), "licence")).licence.alias("inherited"))
    parts = F.filter(F.split("directory", "/"), lambda part: part != "")
    directories = files.select(above.alias("directory")).where("directory is not null").distinct()
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("top")))
    absolute = F.when(F.col("directory").startswith("/"), "/").otherwise("")
    nearest = (
        directories.select("directory", F.inline(ancestors), absolute.alias("root"))
        .withColumn("top", F.when(F.col("depth") > 0, F.concat("root", "top")).otherwise(""))
        .join(speaking, "top")
        .groupBy("directory")
        .agg(F.max(F.struct("depth", "top", "inherited")).alias("nearest"))
        .select("directory", "nearest.top", "nearest.inherited")
    )
    rows = files.select(F.struct(*[files[c] for c in columns]).alias("row"), files["path"], above.alias("directory"))
    found = rows.join(own.drop("whole"), "path", "left").join(nearest, "directory", "left")
    found = found.select(
        "row",
        F.coalesce("licence", "inherited").alias("licence"),
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("top")).alias("licence_from"),
        F.col("score").alias("licence_score"),
    )
    return found.select("row.*", *added)

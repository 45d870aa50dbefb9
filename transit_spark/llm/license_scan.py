"""Which licence every file of a source tree is under, by its own notice or its folder's."""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_spark.operators.lineage import checkpointed

#: What stands for a reservation of all rights, which is no licence but keeps a folder's from applying.
RESERVED = "LicenseRef-All-Rights-Reserved"
_GNU = [("GPL", "General", "2.0 3.0"), ("LGPL", "Lesser General", "2.1 3.0"), ("AGPL", "Affero General", "3.0")]
_CREATIVE = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_TAGGED = ["Apache-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "CC0-1.0", "Unlicense"]
#: Short notices and headings by which licences are usually named, with their SPDX identifiers.
NOTICES = [
    (RESERVED, "All rights reserved."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("ISC", "Released under the ISC License"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *[(name, f"SPDX-License-Identifier: {name}") for name in _TAGGED],
]
for _short, _long, _versions in _GNU:
    for _version in _versions.split():
        _name, _plain = f"{_short}-{_version}", _version.removesuffix(".0")
        NOTICES += [
            (_name, f"This work is licensed under the GNU {_long} Public License, version {_plain}"),
            (_name, f"Licensed under the GNU {_long} Public License, version {_plain}"),
            (_name, f"GNU {_long} Public License version {_plain}"),
            *[(_name, f"SPDX-License-Identifier: {_name}{end}") for end in ("", "-only", "-or-later")],
        ]
for _terms in _CREATIVE:
    NOTICES += [(f"CC-{_terms}-4.0", f"{start} CC {_terms} 4.0") for start in ("Licensed under", "SPDX-License-Identifier:")]
#: Whole licences, with which licence files are compared.
TEXTS = [(path.name.removesuffix(".txt"), path.read_text()) for path in sorted((Path(__file__).parent / "licences").glob("*.txt"))]
#: The name, without its folders, of a file that speaks for its whole folder.
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([-._].*)?$"
#: Lines, and reservations within them: names and years around one do not count.
UNIT_ENDS = r"(?i)\n|(?=\ball rights reserved\b)|(?<=\ball rights reserved\b)"
LEAST_COSINE = 0.7


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _template_weights(spark: SparkSession, files: DataFrame, templates: list[tuple[str, str]]):
    """Inverse document frequencies of all template words, and each template's unit vector."""
    table = spark.createDataFrame([(n, t) for n, (_, t) in enumerate(templates)], "template int, text string")
    spelled = {r.template: r.words for r in table.select("template", _words(F.col("text")).alias("words")).collect()}
    vocabulary = sorted({w for words in spelled.values() for w in words})
    listed = F.array(*[F.lit(w) for w in vocabulary])
    total = files.count()
    shared = files.select(F.explode(F.array_intersect(_words(F.col("text")), listed)).alias("word"))
    found = {r.word: r["count"] for r in shared.groupBy("word").count().collect()}  # one row for each template word
    rarity = {w: math.log((total + 1) / (found.get(w, 0) + 1)) + 1 for w in vocabulary}
    unseen = math.log(total + 1) + 1
    vectors = {}
    for n, words in spelled.items():
        raw = {w: words.count(w) * rarity[w] for w in set(words)}
        length = math.sqrt(sum(x * x for x in raw.values()))
        vectors[n] = {w: x / length for w, x in raw.items()}
    return rarity, unseen, vectors


def _telling_words(vectors: dict[int, dict[str, float]], rarity: dict[str, float], least: float) -> list[str]:
    """Words of which a text must have at least one to come as close as ``least`` to any template.

    The most common words are left out as long as no template consists of them to that degree.
    """
    common: set[str] = set()
    for word in sorted(rarity, key=lambda w: (rarity[w], w)):
        grown = common | {word}
        if any(math.sqrt(sum(x * x for w, x in v.items() if w in grown)) >= least for v in vectors.values()):
            break
        common = grown
    return sorted(set(rarity) - common)


def own_licences(files: DataFrame, templates: list[tuple[str, str]], least: float = LEAST_COSINE) -> DataFrame:
    """The template nearest to a notice of each file of ``files (file_id, path, text)``.

    Notices are searched in every line, and a licence file is also compared as a whole.
    Returns ``file_id``, ``license`` and ``cosine`` for files that come as close as ``least``;
    of equally near templates the licence with the least name counts.  A reservation counts
    only where no licence is named, as many licences have one above them.
    """
    spark = files.sparkSession
    rarity, unseen, vectors = _template_weights(spark, files, templates)
    telling = F.array(*[F.lit(w) for w in _telling_words(vectors, rarity, least)])
    lines = F.split("text", UNIT_ENDS)
    units = F.when(_file_name(F.col("path")).rlike(LICENCE_FILE), F.concat(F.array("text"), lines)).otherwise(lines)
    near = (
        files.select("file_id", F.posexplode(units).alias("unit", "line"))
        .select("file_id", "unit", _words(F.col("line")).alias("words"))
        .where(F.arrays_overlap("words", telling))
    )
    terms = near.select("file_id", "unit", F.explode("words").alias("word")).groupBy("file_id", "unit", "word").count()
    rare = spark.createDataFrame(list(rarity.items()), "word string, rarity double")
    weights = [(w, n, templates[n][0], x) for n, v in vectors.items() for w, x in v.items()]
    weights = spark.createDataFrame(weights, "word string, template int, license string, weight double")
    # Both lists hold only words of the templates, however many files there are.
    terms = terms.join(F.broadcast(rare), "word", "left").withColumn("x", F.col("count") * F.coalesce("rarity", F.lit(unseen)))
    terms = checkpointed(terms.select("file_id", "unit", "word", "x"))
    lengths = terms.groupBy("file_id", "unit").agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("length"))
    products = terms.join(F.broadcast(weights), "word").groupBy("file_id", "unit", "template", "license")
    cosines = (
        products.agg(F.sum(F.col("x") * F.col("weight")).alias("product"))
        .join(lengths, ["file_id", "unit"])
        .select("file_id", "license", F.round(F.col("product") / F.col("length"), 9).alias("cosine"))
        .where(F.col("cosine") >= least)
    )
    return _nearest(cosines)


def _nearest(cosines: DataFrame) -> DataFrame:
    reserved = (F.col("license") == RESERVED).alias("reserved")
    best = F.min(F.struct(reserved, (-F.col("cosine")).alias("far"), "license")).alias("best")
    return cosines.groupBy("file_id").agg(best).select("file_id", "best.license", (-F.col("best.far")).alias("cosine"))


def _file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def _folder(path: Column) -> Column:
    """The path up to its last slash, without it; empty at the top."""
    return F.when(F.instr(path, "/") > 0, F.regexp_replace(path, "/[^/]*$", "")).otherwise("")


def scan_licences(files: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = LEAST_COSINE) -> DataFrame:
    """The licence of every file of ``files (file_id, path, text)``.

    A file's own notice comes first.  Without one, the licence file in the nearest folder
    above it counts; of several in one folder, the one with the least path.  Returns
    ``file_id``, ``path``, ``license``, ``cosine`` (of the own notice), ``from_folder`` (where
    an inherited licence lies, empty for the top folder) - NULL where nothing applies - and
    ``inherited``.  NULL texts have no notice, and a NULL path has no folder above it.  Rows
    that repeat a ``file_id`` share what was found for any of them.  Other columns are left out.
    """
    files = files.select("file_id", F.col("path").cast("string").alias("path"), F.col("text").cast("string").alias("text"))
    own = own_licences(files, NOTICES if templates is None else templates, least)
    if templates is None:
        whole = files.where(_file_name(F.col("path")).rlike(LICENCE_FILE))
        own = _nearest(own.union(own_licences(whole, TEXTS, least)))
    own = checkpointed(own)
    known = files.select("file_id", "path", _folder(F.col("path")).alias("folder")).join(own, "file_id", "left")
    speaking = F.col("license").isNotNull() & _file_name(F.col("path")).rlike(LICENCE_FILE)
    granted = known.where(speaking).groupBy("folder").agg(F.min_by("license", "path").alias("granted"))
    # Folders are far fewer than files: each looks for its nearest licence once.
    folders = known.select("folder").dropna().distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    steps = folders.select("folder", F.posexplode(above).alias("depth", "above"))
    nearest = (
        steps.join(granted.withColumnRenamed("folder", "above"), "above")
        .groupBy("folder")
        .agg(F.max(F.struct("depth", "above", "granted")).alias("near"))
        .select("folder", F.col("near.above").alias("from_folder"), F.col("near.granted").alias("granted"))
    )
    inherited = F.col("license").isNull() & F.col("granted").isNotNull()
    return known.join(nearest, "folder", "left").select(
        "file_id",
        "path",
        F.coalesce("license", "granted").alias("license"),
        "cosine",
        F.when(inherited, F.col("from_folder")).alias("from_folder"),
        inherited.alias("inherited"),
    )

"""Licence scanning: notices in files, and inheritance from licence files above them.

Lines of a file and whole licence files are compared with known notices by the cosine of
their sparse TF-IDF vectors. Document frequencies are counted over all files. A file without
a notice of its own takes the licence of the nearest directory above it that has one.
"""

from __future__ import annotations

from math import log, sqrt
from re import findall

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.storage import stored

#: Customary notices of common licences.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
}
SIMILARITY = 0.7
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice|unlicense)([._-].*)?$"

_TERM = "[a-z0-9]+"


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0))


def _template_vectors(files: DataFrame) -> tuple[dict[tuple[str, int], dict[str, float]], float, dict[str, float]]:
    """Unit vectors of the notices, the weight of unknown terms, and that of known ones."""
    notices = {(name, i): findall(_TERM, text.lower()) for name, texts in TEMPLATES.items() for i, text in enumerate(texts)}
    known = sorted({term for terms in notices.values() for term in terms})
    held = F.array_intersect(F.split(F.lower("text"), "[^a-z0-9]+"), F.array(*map(F.lit, known)))
    # As many rows as the notices have different terms.
    counts = dict(files.select(F.explode(held).alias("term")).groupBy("term").count().collect())
    total = files.count()
    weight = {term: log((total + 1) / (counts.get(term, 0) + 1)) + 1 for term in known}
    vectors = {}
    for key, terms in notices.items():
        vector = {term: terms.count(term) * weight[term] for term in set(terms)}
        length = sqrt(sum(w * w for w in vector.values()))
        vectors[key] = {term: w / length for term, w in vector.items()}
    return vectors, log(total + 1) + 1, weight


def _anchors(vectors: dict[tuple[str, int], dict[str, float]]) -> list[str]:
    """Terms of which every text similar enough to a notice holds at least one.

    The lightest terms of a notice are left out as long as they alone could not bring a text
    to the required similarity.
    """
    anchors: set[str] = set()
    for vector in vectors.values():
        rest = 0.0
        for term, weight in sorted(vector.items(), key=lambda item: (item[1], item[0])):
            rest += weight * weight
            if sqrt(rest) >= SIMILARITY:
                anchors.add(term)
    return sorted(anchors)


def _matches(segments: DataFrame, vectors: dict, unknown: float, weight: dict[str, float]) -> DataFrame:
    """Most similar licence of each different ``segment``, where similar enough."""
    spark = segments.sparkSession
    rows = [(name, i, term, w) for (name, i), vector in vectors.items() for term, w in vector.items()]
    notices = stored(spark.createDataFrame(rows, "license string, notice long, term string, share double"))
    weights = stored(spark.createDataFrame(list(weight.items()), "term string, known double"))
    terms = segments.select("segment", F.explode(_terms(F.col("segment"))).alias("term")).groupBy("segment", "term").count()
    weighted = stored(terms.join(weights, "term", "left").select("segment", "term", (F.col("count") * F.coalesce("known", F.lit(unknown))).alias("w")))
    lengths = weighted.groupBy("segment").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    dots = weighted.join(notices, "term").groupBy("segment", "license", "notice").agg(F.sum(F.col("w") * F.col("share")).alias("dot"))
    cosines = dots.join(lengths, "segment").withColumn("similarity", F.round(F.col("dot") / F.col("length"), 6)).where(F.col("similarity") >= SIMILARITY)
    best = F.max(F.struct("similarity", "license")).alias("best")
    return stored(cosines.groupBy("segment").agg(best).select("segment", "best.*"))


def _ancestors(folder: Column) -> Column:
    parts = F.split(folder, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))


def scan_licenses(files: DataFrame) -> DataFrame:
    """One row per path of ``files``: path, license, similarity and origin.

    ``files`` needs path and text; other columns are ignored. ``origin`` is "own" for a
    notice in the file itself, otherwise the directory whose licence file applies ("" is the
    top); all three are null where no licence is known. Among equally similar notices the
    last licence by name wins. Null texts are empty, rows without path are left out, and of
    rows with one path the best notice counts.
    """
    files = files.where("path is not null").select("path", F.coalesce("text", F.lit("")).alias("text"))
    vectors, unknown, weight = _template_vectors(files)
    anchor = rf"(?i)\b({'|'.join(_anchors(vectors))})\b"
    is_licence = F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(anchor))
    whole = F.when(is_licence, F.array("text")).otherwise(F.array().cast("array<string>"))
    segments = stored(files.select("path", F.explode(F.array_distinct(F.concat(lines, whole))).alias("segment")))
    matches = _matches(segments.select("segment").distinct(), vectors, unknown, weight)
    own = segments.join(matches, "segment").groupBy("path").agg(F.max(F.struct("similarity", "license")).alias("own"))

    folder = F.regexp_replace(F.regexp_extract("path", "^(.*/)?", 0), "/$", "")
    found = stored(files.select("path").distinct().join(own, "path", "left").select("path", folder.alias("folder"), "own.*"))
    granted = found.where(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE) & F.col("license").isNotNull())
    granted = stored(granted.groupBy(F.col("folder").alias("origin")).agg(F.max(F.struct("similarity", "license")).alias("given")))
    above = found.select("folder").distinct().select("folder", F.explode(F.array_distinct(_ancestors(F.col("folder")))).alias("origin"))
    nearest = above.join(granted, "origin").groupBy("folder").agg(F.max_by(F.struct("origin", "given"), F.length("origin")).alias("near"))
    joined = found.join(stored(nearest), "folder", "left")
    has_own = F.col("license").isNotNull()
    return joined.select(
        "path",
        F.coalesce("license", "near.given.license").alias("license"),
        F.coalesce("similarity", "near.given.similarity").alias("similarity"),
        F.when(has_own, "own").otherwise(F.col("near.origin")).alias("origin"),
    )

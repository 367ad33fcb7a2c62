"""Licences of source files: notices in the files, else the nearest licence file above.

Every line of a file is compared with licence templates by the cosine of TF-IDF
vectors.  A line can only reach the threshold if it holds one of a template's rarest
terms (the rest of its vector is too short), so other lines are skipped unread.  Files
without a notice inherit from the licence file of the nearest directory above them,
found by joining directories with their ancestors.  Everything is DataFrame functions.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletally.llm.common import staged

# Short notices as projects print them in headers and licence files.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)(\.[a-z]+)?$"
THRESHOLD = 0.8


def terms(text: str) -> list[str]:
    return [t for t in re.split("[^a-z0-9.]+", text.lower()) if t.strip(".")]


class TemplateVectors:
    """TF-IDF vectors of the templates, and the terms without which no line can reach the threshold."""

    def __init__(self, templates: dict[str, str], threshold: float):
        counts = {name: Counter(t.strip(".") for t in terms(text)) for name, text in templates.items()}
        seen = Counter(term for count in counts.values() for term in count)
        self.rare = log(1 + len(counts)) + 1
        self.idf = {term: log((1 + len(counts)) / (1 + n)) + 1 for term, n in seen.items()}
        self.vectors, self.needed = {}, set()
        for name, count in counts.items():
            length = sqrt(sum((n * self.idf[t]) ** 2 for t, n in count.items()))
            vector = self.vectors[name] = {t: n * self.idf[t] / length for t, n in count.items()}
            left = 1.0
            for term in sorted(vector, key=lambda t: (-vector[t], t)):
                if left < threshold**2 - 1e-9:
                    break
                self.needed.add(term)
                left -= vector[term] ** 2


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def best_notice(text: Column, templates: dict[str, str] = TEMPLATES, threshold: float = THRESHOLD) -> Column:
    """The template nearest to any line of a text, as struct<score, license>; null below the threshold.

    Words that no template has share the highest weight and are counted one by one.
    """
    vectors = TemplateVectors(templates, threshold)
    known = sorted(vectors.idf)
    pattern = "(?i)(^|[^a-z0-9])(" + "|".join(re.escape(t) for t in sorted(vectors.needed)) + ")([^a-z0-9]|$)"

    def weighted(counts: Column, weights: list[float]) -> Column:
        return F.zip_with(counts, F.array(*[F.lit(float(w)) for w in weights]), lambda n, w: n * w)

    def nearest(words: Column, counts: Column) -> Column:
        own = _sum(F.transform(weighted(counts, [vectors.idf[t] for t in known]), lambda w: w * w))
        others = F.size(words) - _sum(F.transform(counts, lambda n: n.cast("double")))
        length = F.sqrt(own + others * vectors.rare**2)
        return F.array_max(
            F.array(
                *[
                    F.struct(
                        (_sum(weighted(counts, [vectors.idf[t] * v.get(t, 0) for t in known])) / length).alias("score"),
                        F.lit(name).alias("license"),
                    )
                    for name, v in vectors.vectors.items()
                ]
            )
        )

    def score(line: Column) -> Column:
        words = F.transform(F.split(F.lower(line), "[^a-z0-9.]+"), lambda w: F.btrim(w, F.lit(".")))
        return _bind(F.filter(words, lambda w: w != ""), lambda words: _bind(count(words), lambda counts: nearest(words, counts)))

    def count(words: Column) -> Column:
        return F.transform(F.array(*[F.lit(t) for t in known]), lambda term: F.size(F.filter(words, lambda w: w == term)))

    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(pattern))
    return F.array_max(F.filter(F.transform(lines, score), lambda best: best["score"] >= threshold))


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text", templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Add license, score, basis (notice, inherited or none) and license_dir to every row of ``files``.

    The text itself is left out of the result.
    A null path belongs to the top directory.  If a directory has several licence files,
    the best match counts, then the last name.  Columns with the names of added ones are
    replaced.
    """
    added = ("license", "score", "basis", "license_dir")
    row = F.struct(*[F.col(f"`{c}`") for c in files.columns if c not in (text, *added)]).alias("row")
    place = F.regexp_replace(F.coalesce(F.col(path), F.lit("")), "[^/]*$", "")
    marked = staged(files.select(row, place.alias("dir"), best_notice(F.col(text), templates).alias("own")), "notices")
    licensed = marked.where(F.col(f"row.{path}").rlike(LICENSE_FILE) & F.col("own").isNotNull())
    licensed = licensed.groupBy(F.col("dir").alias("license_dir")).agg(F.max("own").alias("above"))
    parts = F.split("dir", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    ancestors = F.transform(ancestors, lambda a: F.when(a == "", a).otherwise(F.concat(a, F.lit("/"))))
    dirs = marked.select("dir").distinct().select("dir", F.explode(F.array_distinct(ancestors)).alias("license_dir"))
    nearest = dirs.join(licensed, "license_dir").groupBy("dir").agg(
        F.max(F.struct(F.length("license_dir").alias("depth"), "license_dir", "above")).alias("nearest")
    )
    found = marked.join(nearest, "dir", "left")
    chosen = F.coalesce("own", "nearest.above")
    basis = F.when(F.col("own").isNotNull(), "notice").when(F.col("nearest").isNotNull(), "inherited").otherwise("none")
    inherited_from = F.when(F.col("own").isNull(), F.col("nearest.license_dir"))
    return found.select("row.*", chosen["license"].alias("license"), chosen["score"].alias("score"), basis.alias("basis"), inherited_from.alias("license_dir"))

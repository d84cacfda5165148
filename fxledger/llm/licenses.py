"""Licences of the files of a source tree.

A text that is a licence is known by its likeness to the full licence texts in
`license_texts`: the cosine of their TF-IDF vectors, with document frequencies
of the words of the tree.  In any other text, stretches are compared with the
templates of headers in the same way: names of licences with their versions, and
sentences that only one licence has.  A file without either takes the licence of the nearest directory above it that holds a
licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SIMILARITY = 0.9
MIN_HEADER_SIMILARITY = 0.85
# Words in fewer than one of so many files weigh the same unless a template holds them, so the weights sent to the executors stay few.
RAREST = 1000
CUE = r"(?i)licen[cs]e|permission|redistribution and use|provided .as.is|\b(l?gpl|agpl|mpl|epl|cc0)|\bcc[ -]by|creative ?commons|attribution"
LICENSE_FILE = r"(?i)(^|/)(un)?(licen[cs]e|copying|notice)([^/]*)$"
TERM = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")

# What headers call each licence: (SPDX identifier, versions, identifier without a version, titles).  "{}" takes the version.
# The GNU licences let the reader choose any version when none is named.
TITLES = [
    ("Apache-{}", "1.0 1.1 2.0", "Apache-2.0", ["apache license", "apache software license", "apache public license"]),
    ("AGPL-{}", "1.0 3.0", "AGPL-3.0", ["gnu affero general public license", "affero general public license", "gnu agpl", "agpl"]),
    ("LGPL-{}", "2.0 2.1 3.0", "LGPL-2.0-or-later", ["gnu lesser general public license", "gnu library general public license",
                                                     "lesser general public license", "gnu lgpl", "lgpl"]),
    ("GPL-{}", "1.0 2.0 3.0", "GPL-1.0-or-later", ["gnu general public license", "gnu gpl", "gpl"]),
    ("GFDL-{}", "1.1 1.2 1.3", "GFDL-1.1-or-later", ["gnu free documentation license", "gnu fdl", "gfdl"]),
    ("MPL-{}", "1.0 1.1 2.0", "MPL-2.0", ["mozilla public license", "mpl"]),
    ("EPL-{}", "1.0 2.0", "EPL-2.0", ["eclipse public license", "epl"]),
    ("BSL-{}", "1.0", "BSL-1.0", ["boost software license"]),
    ("CC0-{}", "1.0", "CC0-1.0", ["cc0", "cc zero", "creative commons zero", "cc0 universal"]),
    ("BSD-2-Clause", "", "BSD-2-Clause", ["simplified bsd license", "free bsd license", "bsd 2 clause", "bsd two clause license"]),
    ("BSD-3-Clause", "", "BSD-3-Clause", ["bsd license", "bsd style license", "new bsd license", "modified bsd license",
                                          "revised bsd license", "bsd 3 clause", "bsd three clause license"]),
    ("MIT", "", "MIT", ["mit license", "expat license", "license identifier mit", "under mit", "under the mit"]),
    ("ISC", "", "ISC", ["isc license", "license identifier isc"]),
    ("Zlib", "", "Zlib", ["zlib license", "license identifier zlib"]),
    ("Unlicense", "", "Unlicense", ["unlicense"]),
]
# What the GNU licences' own headers say between title and version.
PUBLISHED = "as published by the free software foundation either"
# Further terms of the Creative Commons licences, in the order of their identifiers.
COMMONS = {"": "", "-NC": "noncommercial", "-ND": "noderivatives", "-SA": "sharealike",
           "-NC-ND": "noncommercial noderivatives", "-NC-SA": "noncommercial sharealike"}
COMMONS_VERSIONS = "1.0 2.0 2.5 3.0 4.0"
# Sentences that only one licence has.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "MIT",
    "redistribution and use in source and binary forms": "BSD-3-Clause",
    "may not use this file except in compliance with the license": "Apache-2.0",
    "permission to use copy modify and or distribute this software for any purpose": "ISC",
}
# Spellings of one word, brought together before headers are compared.
SPELLINGS = [(re.compile(spelling), word) for spelling, word in (
    (r"licen[cs]e[ds]?\b", "license"), (r"non[ -]commercial", "noncommercial"), (r"share[ -]alike", "sharealike"),
    (r"no[ -]?deriv(?:ative)?s?\b", "noderivatives"), (r"\b(cc|by)[ -](?=by\b|nc\b|nd\b|sa\b)", r"\1 "),
    (r"(?<=gpl)[ -]?v?(?=\d)|\b(?:version|ver\.?|v) ?(?=\d)", " "), (r"(?<![\d.])(\d)(?![\d.]*\d)(?! ?-?clause)", r"\1.0"))]
SHORT = {"noncommercial": "nc", "noderivatives": "nd", "sharealike": "sa"}
# A licence is granted where its name follows one of these closely, or opens the text.
GRANT = re.compile(r"\b(?:under|subject to|governed by|terms of|covered by|license|identifier)\b")
GRANT_REACH = 7


def terms(text: str) -> list[str]:
    return TERM.findall(text.lower())


def header_terms(text: str) -> list[str]:
    """Words of a text with one spelling for each word and version."""
    text = text.lower()
    for spelling, word in SPELLINGS:
        text = spelling.sub(word, text)
    return TERM.findall(text)


def header_templates() -> dict[str, str]:
    """What headers say, with the licence that is meant."""
    found = {}
    for name, versions, usual, titles in TITLES:
        for title in titles:
            found[title] = usual
            found |= {f"{title} {version}": name.format(version) for version in versions.split()}
        if titles[0].startswith("gnu"):
            found |= {f"{titles[0]} {PUBLISHED} {version}": name.format(version) for version in versions.split()}
    found |= {f"apache {version}": f"Apache-{version}" for version in ("1.1", "2.0")}
    for ending, more in COMMONS.items():
        short = " ".join(SHORT[word] for word in more.split())
        for title in (f"creative commons attribution {more}", f"creative commons by {short}", f"cc by {short}"):
            found[title.strip()] = f"CC-BY{ending}-4.0"
            found |= {f"{title.strip()} {version}": f"CC-BY{ending}-{version}" for version in COMMONS_VERSIONS.split()}
        found |= {f"attribution {more} {version} international": f"CC-BY{ending}-{version}" for version in COMMONS_VERSIONS.split()}
    return {" ".join(header_terms(title)): name for title, name in found.items()} | {
        " ".join(header_terms(sentence)): name for sentence, name in SENTENCES.items()}


class Header(NamedTuple):
    """A template as a vector of unit length, before that of length `size`."""
    license: str
    n_words: int
    vector: dict[str, float]
    size: float
    numbers: frozenset[str]
    needs_grant: bool


def _headers(weights: dict[str, float], rare: float) -> list[Header]:
    return [Header(name, len(title.split()), _vector(title.split(), weights, rare),
                   math.sqrt(sum((n * weights.get(t, rare)) ** 2 for t, n in Counter(title.split()).items())),
                   frozenset(t for t in title.split() if t[0].isdigit()), len(title.split()) < 8)
            for title, name in header_templates().items()]


def header_license(text: str, headers: list[Header], weights: dict[str, float], rare: float) -> tuple[str | None, float]:
    """Licence of the first stretch of a text that is like a header template, and their cosine.

    Stretches are as long as the template.  One counts if it also holds the
    template's version and stands where a licence is granted.  Where several
    templates are alike, the one that says most decides.
    """
    words = header_terms(text)
    present, squares, found = set(words), None, []
    for h in headers:
        # No stretch can be more alike than the template's words that the text has at all.
        if not h.numbers <= present or sum(v * v for t, v in h.vector.items() if t in present) < MIN_HEADER_SIMILARITY ** 2:
            continue
        if squares is None:
            own = np.array([weights.get(t, rare) for t in words])
            squares = np.concatenate([[0.0], np.cumsum(own ** 2)])
        n = min(h.n_words, len(words))
        dots = np.concatenate([[0.0], np.cumsum(own * np.array([h.vector.get(t, 0.0) for t in words]))])
        # A repeated word makes a stretch longer than this, so its cosine is no higher.
        bound = (dots[n:] - dots[:-n]) / np.sqrt(squares[n:] - squares[:-n])
        for i in np.flatnonzero(bound >= MIN_HEADER_SIMILARITY - 1e-9).tolist():
            stretch = words[i:i + n]
            similarity = sum(v * h.vector.get(t, 0.0) for t, v in _vector(stretch, weights, rare).items())
            if (similarity >= MIN_HEADER_SIMILARITY and h.numbers <= set(stretch)
                    and (not h.needs_grant or i == 0 or GRANT.search(" ".join(words[max(i - GRANT_REACH, 0):i + 1])))):
                found.append((i, i + n, similarity ** 2 * h.size, similarity, h.license))
    if not found:
        return None, 0.0
    end = min(found)[1]
    _, _, _, similarity, name = max((f for f in found if f[0] < end), key=lambda f: (f[2], -f[0], f[4]))
    return _clauses(name, " ".join(terms(text))), min(similarity, 1.0)


def _clauses(name: str | None, text: str) -> str | None:
    """Tell the BSD licences, alike but for one clause, apart where a text holds their clauses."""
    if name in ("BSD-2-Clause", "BSD-3-Clause") and "binary form must reproduce" in text:
        return "BSD-3-Clause" if "neither the name" in text or "names of its contributors" in text else "BSD-2-Clause"
    return name


def _vector(words: list[str], weights: dict[str, float], rare: float) -> dict[str, float]:
    scaled = {t: n * weights.get(t, rare) for t, n in Counter(words).items()}
    length = math.sqrt(sum(v * v for v in scaled.values())) or 1.0
    return {t: v / length for t, v in scaled.items()}


def _full_texts() -> dict[str, list[str]]:
    return {p.stem: terms(p.read_text("utf-8")) for p in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))}


def _match_batches(weights: dict[str, float], rare: float):
    full = [(name, _vector(words, weights, rare)) for name, words in _full_texts().items()]
    headers = _headers(weights, rare)

    def match(text: str | None) -> tuple[str | None, float, bool]:
        """Licence, similarity, and whether the text is the licence itself."""
        if not text:
            return None, 0.0, False
        words = terms(text)
        own = _vector(words, weights, rare)
        similarity, name = max((sum(v * vector.get(t, 0.0) for t, v in own.items()), name) for name, vector in full)
        if similarity >= MIN_SIMILARITY:
            return _clauses(name, " ".join(words)), similarity, True
        return *header_license(text, headers, weights, rare), False

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [match(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([f[i] for f in found], kind) for i, kind in enumerate(
                    (pa.string(), pa.float64(), pa.bool_())))], names=["path", "license", "similarity", "whole"])
    return run


def _word_weights(texts: DataFrame) -> tuple[dict[str, float], float]:
    """Inverse document frequency of frequent words and those of the templates, and the weight of the other ones."""
    total = texts.count()
    known = {t for words in [*_full_texts().values(), *map(str.split, header_templates())] for t in words}
    templates = texts.sparkSession.createDataFrame([(t, True) for t in sorted(known)], "term string, known boolean")
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM.pattern), F.lit(0)))
    counts = (texts.select(F.explode(words).alias("term")).groupBy("term").count().join(F.broadcast(templates), "term", "left")
              .where(F.col("known") | (F.col("count") > total / RAREST)).collect())
    seen = dict.fromkeys(known, 0) | {r["term"]: r["count"] for r in counts}
    return ({t: 1 + math.log((1 + total) / (1 + n)) for t, n in seen.items()},
            1 + math.log((1 + total) / (1 + total / RAREST)))


def _directory(path: Column) -> Column:
    """Directory of a path, "" for the top one."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def find_licenses(files: DataFrame, path_column: str = "path", text_column: str = "text") -> DataFrame:
    """Licence of every file, from its own text or the nearest licence file above.

    Returns one row per row of `files`: path, license (SPDX identifier, NULL
    for none), similarity (cosine with the full licence text or the header
    template that decided, 0 for none), and inherited_from (the licence file's path,
    NULL for own licences).  Of several licence files in a directory full texts
    come before headers, then the most similar one decides, then the first by
    path.  A NULL or empty text has no licence.  Other columns are ignored;
    paths are not NULL.
    """
    texts = files.select(F.col(path_column).alias("path"), F.col(text_column).alias("text"))
    own = (texts.select("path", F.when(F.col("text").rlike(CUE), F.col("text")).alias("text"))
           .mapInArrow(_match_batches(*_word_weights(texts)), "path string, license string, similarity double, whole boolean")
           .checkpoint())  # read three times below

    granted = (own.where(F.col("license").isNotNull() & F.col("path").rlike(LICENSE_FILE))
               .groupBy(_directory(F.col("path")).alias("directory"))
               .agg(F.min_by(F.struct("license", "path"), F.struct(~F.col("whole"), -F.col("similarity"), F.col("path"))).alias("grant")))
    # Every directory that holds a file meets the licence files of all directories above it.
    # The top one would meet them all, so its one licence is added apart.
    top = granted.where("directory = ''").select(F.col("grant").alias("top"))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("above")))
    nearest = (own.select(_directory(F.col("path")).alias("directory")).distinct()
               .select("directory", F.explode(above).alias("a")).select("directory", "a.*")
               .join(granted.withColumnRenamed("directory", "above"), "above")
               .groupBy("directory").agg(F.max_by("grant", "depth").alias("grant")))
    inherited = F.coalesce("grant", "top")
    return (own.withColumn("directory", _directory(F.col("path"))).join(nearest, "directory", "left")
            .join(F.broadcast(top), F.lit(True), "left")
            .select(F.col("path").alias(path_column), F.coalesce("license", inherited["license"]).alias("license"), "similarity",
                    F.when(F.col("license").isNull(), inherited["path"]).alias("inherited_from")))

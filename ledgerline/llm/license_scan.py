"""Finding license notices in texts.

Templates are indexed by winnowed fingerprints: of every few neighbouring word-run hashes the least
is kept.  Fingerprints that a text shares with a template say where to align the two, and a banded
alignment around that place gives the matched words and their span.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from functools import lru_cache
from itertools import product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerline.llm.common import as_bytes, caseless, read_table, shipped_text, word_characters
from ledgerline.llm.decontamination import window_hashes

#: A common run of RUN + WINDOW - 1 words always shares a fingerprint.
RUN, WINDOW = 3, 2
#: Words that may be missing or added before a match leaves the band of the alignment.
BAND = 8
MIN_COVERAGE = 0.8

#: A long template is aligned only where one fingerprint per so many of its words lines up; a covered one has more.
WORDS_PER_HIT = 20

#: Licenses whose whole text is in ``data/licenses``.
FULL_TEXTS = (
    "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-SA-4.0", "CC0-1.0", "EPL-1.0", "GFDL-1.2", "GFDL-1.3", "GPL-1", "GPL-2",
    "GPL-3", "ISC", "LGPL-2", "LGPL-2.1", "LGPL-3", "MIT", "MPL-1.1", "MPL-2.0", "OFL-1.1", "Unlicense",
)
#: Short notices by which works name their license, and the opening grants of two licenses.
SHORT_NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "BSD": [
        "Released under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "MPL-2.0": ["Licensed under the Mozilla Public License, Version 2.0"],
}
_GNU = (("GPL", "", ("2", "3")), ("LGPL", "Lesser ", ("2", "2.1", "3")), ("AGPL", "Affero ", ("2", "3")))
_GNU_HEADERS = (
    "under the terms of the GNU {0}General Public License as published by the Free Software Foundation, either version {1} "
    "of the License, or (at your option) any later version",
    "under the terms of the GNU {0}General Public License version {1} as published by the Free Software Foundation",
    "under the terms of the GNU {0}General Public License as published by the Free Software Foundation, version {1} of the License",
)
_GNU_WARRANTY = (
    ". This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License for more details."
)
_CC_TERMS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-{}", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-{}",
}


@lru_cache(maxsize=1)
def license_templates() -> dict[str, list[str]]:
    """Whole texts of licenses, the standard notices in files, and short ones, by license."""
    found = defaultdict(list, {name: [*texts] for name, texts in SHORT_NOTICES.items()})
    for name, prefix, versions in _GNU:
        for version in versions:
            headers = [h + w for h in _GNU_HEADERS for w in ("", _GNU_WARRANTY)]
            short = "licensed under the GNU {0}General Public License, version {1}"
            found[f"{name}-{version}"] += [t.format(prefix, version) for t in (short, *headers)]
    for (terms, title), (version, no_changes, port) in product(
        _CC_TERMS.items(), (("3.0", "NoDerivs", "Unported"), ("4.0", "NoDerivatives", "International"))
    ):
        title = f"Creative Commons {title.format(no_changes)} {version} {port}"
        found[f"CC-{terms}-{version}"] += [f"licensed under CC {terms} {version}", f"licensed under a {title} License", f"{title} Public License"]
    for notice in shipped_text("notices.txt").split("\n\n"):
        name, text = notice.strip().split("\n", 1)
        found[name].append(text)
    for name in FULL_TEXTS:
        found[name].append(shipped_text(f"licenses/{name}.txt"))
    return dict(found)


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the least hash of every ``window`` neighbours (the last one among equals)."""
    if len(hashes) <= window:
        return np.array([len(hashes) - 1 - int(hashes[::-1].argmin())]) if len(hashes) else np.zeros(0, int)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)[:, ::-1]
    return np.unique(np.arange(len(views)) + window - 1 - views.argmin(axis=1))


def align(template: list[int], text: list[int], shift: int, band: int) -> tuple[int, int, int]:
    """Best local alignment of ``template`` with ``text`` near the diagonal ``shift`` (text minus template).

    A match scores 2; a changed, missing or added word costs 1.  Returns the matched words and the
    span of the text; time and memory are those of the band.
    """
    best, row = (0, 0, 0, 0), {}
    for i, word in enumerate(template):
        before, row = row, {}
        for j in range(max(0, i + shift - band), min(len(text), i + shift + band + 1)):
            # cells hold score, matched words and the start of the text
            score, matched, start = before.get(j - 1, (0, 0, j))
            same = text[j] == word
            cell = (score + 2, matched + 1, start) if same else (score - 1, matched, start)
            for other in (before.get(j), row.get(j - 1)):
                if other and other[0] - 1 > cell[0]:
                    cell = (other[0] - 1, other[1], other[2])
            if cell[0] > 0:
                row[j] = cell
                if cell[0] > best[0]:
                    best = (*cell, j + 1)
    return best[1], best[2], best[3]


class TemplateIndex:
    """Inverted index from fingerprints to templates and places in them."""

    def __init__(self, templates: dict[str, list[str]], min_coverage: float):
        self.min_coverage = min_coverage
        self.numbers: dict[bytes, int] = {}
        self.templates: list[tuple[str, list[int]]] = []
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for name, texts in templates.items():
            for text in texts:
                words = [self.numbers.setdefault(w, len(self.numbers)) for w in caseless(text.encode()).split()]
                hashes = window_hashes(np.array(words), RUN)
                for at in winnow(hashes, WINDOW).tolist():
                    self.places[int(hashes[at])].append((len(self.templates), at))
                self.templates.append((name, words))
        self.known = np.array(sorted(self.places), np.uint64)

    def scan(self, data: bytes | None) -> list[dict]:
        """Notices in a text, by place; of overlapping ones that with most matched words less missing ones."""
        words = caseless(data or b"").split()
        if len(words) < RUN or not len(self.known):
            return []
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        hashes = window_hashes(numbers, RUN)
        unknown = np.convolve(numbers < 0, np.ones(RUN, int), "valid") > 0
        hashes[unknown] = np.iinfo(np.uint64).max  # never the least beside a run of template words
        if unknown.all():
            return []
        picked = winnow(hashes, WINDOW)
        at = np.minimum(np.searchsorted(self.known, hashes[picked]), len(self.known) - 1)
        picked = picked[self.known[at] == hashes[picked]]
        hits = [(t, at - place) for at in picked.tolist() for t, place in self.places[int(hashes[at])]]
        shifts = defaultdict(list)
        for t, shift in sorted(hits):
            shifts[t].append(shift)
        found, tried = [], set()
        for t, shift in hits:
            near = bisect_right(shifts[t], shift + BAND) - bisect_left(shifts[t], shift - BAND)
            if near < len(self.templates[t][1]) // WORDS_PER_HIT:
                continue
            if any((t, near) in tried for near in range(shift - BAND // 2, shift + BAND // 2 + 1)):
                continue
            tried.add((t, shift))
            name, template = self.templates[t]
            low = max(0, shift - BAND)
            around = numbers[low : shift + len(template) + BAND].tolist()
            matched, start, end = align(template, around, shift - low, BAND)
            if matched >= self.min_coverage * len(template):
                found.append((len(template) - 2 * matched, -matched / len(template), low + start, low + end, name, matched))
        chosen: list[tuple] = []
        for one in sorted(found):
            if all(one[3] <= c[2] or c[3] <= one[2] for c in chosen):
                chosen.append(one)
        if not chosen:
            return []
        codes = np.frombuffer(data.decode("utf-8", "replace").encode("utf-32-le"), "<u4")
        edges = np.flatnonzero(np.diff(np.concatenate(([False], word_characters()[codes], [False]))))  # of words, in turn
        return [
            {
                "license": name, "coverage": -coverage, "matched_words": matched,
                "start": int(edges[2 * first]), "end": int(edges[2 * last - 1]),
            }
            for _, coverage, first, last, name, matched in sorted(chosen, key=lambda c: c[2])
        ]


_KIND = pa.struct(
    [("license", pa.string()), ("coverage", pa.float64()), ("matched_words", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]
)


def _scan_udf(index: TemplateIndex):
    @arrow_udf("array<struct<license:string,coverage:double,matched_words:long,start:long,end:long>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([index.scan(t) for t in as_bytes(texts)], pa.list_(_KIND))

    return scan


def find_licenses(
    docs: DataFrame,
    templates: dict[str, list[str]] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """``<id_col>, license, coverage, matched_words, start, end`` for each notice found.

    ``coverage`` is the share of the template's words that match; the span counts characters.  Words
    are compared without case and punctuation.  ``templates`` are those of :func:`license_templates`
    unless given.  A text may have several notices or none (null and empty ones have none); templates of fewer than three words cannot be found.  The index is built
    from ``templates`` alone, so its size does not depend on the corpus.
    """
    found = _scan_udf(TemplateIndex(license_templates() if templates is None else templates, min_coverage))(F.col(text_col).cast("string"))
    return docs.select(F.col(id_col), F.inline(found))


def document_licenses(spark: SparkSession, path: str) -> DataFrame:
    """License notices of all documents."""
    return find_licenses(read_table(spark, path, "documents").select("doc_id", "text"))

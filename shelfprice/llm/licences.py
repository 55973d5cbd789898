"""Licence notices in texts: winnowed template fingerprints, then banded alignment."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.words import ALPHANUMERIC, Words, each_words, grams

GRAM = (0, 1, 2)
WINNOW = 2  # of this many neighbouring fingerprints the smallest is kept
BAND = 4  # words, at the most, that a notice may be ahead of or behind its template
LEAST_COVERAGE = 0.8

_GNU_NOTICE = "it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
_GNU_ONLY = "it under the terms of the GNU {} version {} as published by the Free Software Foundation"
_GNU = {  # name, version and the date in the licence's title
    "GPL-1.0": ("General Public License", "1", "February 1989"),
    "GPL-2.0": ("General Public License", "2", "June 1991"),
    "GPL-3.0": ("General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General Public License", "3", "19 November 2007"),
}
_CC = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
_AS_IS = "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."

# Notices of common licences and the titles or opening passages of their texts, by SPDX identifier where there is one.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "MIT": (
        "Released under the MIT License", "Licensed under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies "
        "or substantial portions of the Software. " + _AS_IS + " IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
        "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    **{
        name: (f"This work is licensed under the GNU {title}, version {version}", _GNU_ONLY.format(title, version), f"GNU {title} Version {version}, {date}")
        for name, (title, version, date) in _GNU.items()
    },
    **{f"{name}-or-later": (_GNU_NOTICE.format(title, version),) for name, (title, version, _) in _GNU.items()},
    "GFDL": ("Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License", "GNU Free Documentation License Version"),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "Licensed under the BSD License", "Released under the BSD License"),
    "ISC": (
        "Licensed under the ISC License", "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "0BSD": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED AS IS",),
    "Zlib": ("Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    ),
    "MPL-1.1": ("The contents of this file are subject to the Mozilla Public License Version 1.1", "Mozilla Public License Version 1.1 1. Definitions"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    "EPL-1.0": ("made available under the terms of the Eclipse Public License v1.0", "Eclipse Public License - v 1.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE"),
    "EPL-2.0": ("made available under the terms of the Eclipse Public License 2.0", "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE"),
    "Artistic-1.0": ("The intent of this document is to state the conditions under which a Package may be copied, such that the Copyright Holder maintains some semblance of artistic control",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means",
    ),
    "CC0-1.0": (
        "Creative Commons Legal Code CC0 1.0 Universal", "Licensed under CC0 1.0", "This work is licensed under a Creative Commons CC0 1.0 Universal License",
        "has waived all copyright and related or neighboring rights to", "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law",
    ),
    **{
        f"CC-{code}-{version}": (
            f"Licensed under CC {code} {version}", f"This work is licensed under a Creative Commons {title} {version} {scope} License",
            f"the terms and conditions of this Creative Commons {title} {version} {scope} Public License",
        )
        for code, title in _CC.items() for version, scope in _CC_VERSIONS.items()
    },
    "all-rights-reserved": ("All rights reserved",),
}


class Template(NamedTuple):
    licence: str
    hashes: np.ndarray


class Match(NamedTuple):
    licence: str
    coverage: float
    first: int  # words of the text
    last: int
    score: int  # matched words less those inserted, missing or different


def _templates(texts: dict[str, tuple[str, ...]]) -> list[Template]:
    return [Template(name, next(each_words(pa.array([text]), ALPHANUMERIC)).hashes) for name, all_texts in texts.items() for text in all_texts]


def fingerprints(templates: list[Template]) -> dict[int, list[tuple[int, int]]]:
    """Inverted index: fingerprint -> (template number, position) of the winnowed word grams."""
    index: dict[int, list[tuple[int, int]]] = {}
    for number, template in enumerate(templates):
        marks = grams(template.hashes, GRAM)
        kept = {a + int(np.argmin(marks[a : a + WINNOW])) for a in range(max(1, len(marks) - WINNOW + 1))}
        for at in kept:
            index.setdefault(int(marks[at]), []).append((number, at))
    return index


def align(text: np.ndarray, template: np.ndarray, band: int) -> tuple[int, int, int, int]:
    """Best local alignment within ``band`` words of the diagonal: (matched words, first and end word of text, score).

    text is the stretch that lies under the template, with ``band`` words more
    on each side. A match scores 1; a gap or a different word costs 1.
    """
    best = (0, 0, 0, 0)
    above: dict[int, tuple[int, int, int]] = {}  # column -> score, matches, first word
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, i), min(len(text), i + 2 * band + 1)):
            score, matched, first = above.get(j - 1, (0, 0, j))
            options = [(score + 1, matched + 1, first) if text[j] == word else (score - 1, matched, first)]
            options += [(s - 1, m, f) for s, m, f in (above.get(j, (0, 0, j)), row.get(j - 1, (0, 0, j)))]
            row[j] = max(options, key=lambda o: o[:2])
            if row[j][0] <= 0:
                row[j] = (0, 0, j + 1)
            if row[j][:2] > best[:2]:
                best = (*row[j], j + 1)
        above = row
    return best[1], best[2], best[3], best[0]


def matches(hashes: np.ndarray, marks: np.ndarray, hits: np.ndarray, templates: list[Template], index: dict[int, list[tuple[int, int]]],
            least: float) -> list[Match]:
    """The notices in one text, best first where they overlap."""
    starts = {(number, int(at) - place) for at in hits for number, place in index[int(marks[at])]}
    found, seen = [], {}
    for number, start in sorted(starts):
        template = templates[number].hashes
        band = min(BAND, len(template) // 2)
        if number in seen and start - seen[number] <= band:
            continue  # the same notice, a few words on
        seen[number] = start
        low = start - band
        piece = hashes[max(0, low) : start + len(template) + band]
        if low < 0:  # keep the diagonal where it is
            piece = np.concatenate([np.zeros(-low, dtype=np.uint64), piece])
        if np.isin(template, piece).sum() < least * len(template):
            continue  # too few of its words are there in any order
        matched, first, end, score = align(piece, template, band)
        if matched >= least * len(template):
            found.append(Match(templates[number].licence, matched / len(template), low + first, low + end, score))
    found.sort(key=lambda m: (-m.score, m.first, m.licence))
    kept: list[Match] = []
    for match in found:
        if all(match.last <= k.first or match.first >= k.last for k in kept):
            kept.append(match)
    return sorted(kept, key=lambda m: m.first)


def find_licences(documents: DataFrame, texts: dict[str, tuple[str, ...]] = TEMPLATES, least: float = LEAST_COVERAGE) -> DataFrame:
    """(doc_id, licence, coverage, first_word, n_words, notice) for every notice in documents (doc_id, text).

    Words are runs of letters and digits in any case. A notice matches when at
    least the share ``least`` of a template's words align with it; of
    overlapping matches that with the most words stays, where each word that is
    inserted, missing or different takes one off. Null and empty texts have none.
    Other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = _templates(texts)
        index = fingerprints(templates)
        known = np.array(sorted(index), dtype=np.uint64)
        for batch in batches:
            ids, rows = batch.column(0), []
            for words in each_words(batch.column(1), ALPHANUMERIC):
                rows += [(ids[words.first + text].as_py(), *found) for text, *found in _notices(words, templates, index, known, least)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [[]] * 6, (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string()))],
                ["doc_id", "licence", "coverage", "first_word", "n_words", "notice"],
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, licence string, coverage double, first_word long, n_words long, notice string",
    )


def _notices(words: Words, templates: list[Template], index: dict, known: np.ndarray, least: float) -> Iterator[tuple]:
    marks = grams(words.hashes, GRAM)
    place = np.minimum(np.searchsorted(known, marks), len(known) - 1)
    hits = np.flatnonzero(known[place] == marks)
    limits = np.concatenate(([0], np.cumsum(words.counts)))
    for text in np.unique(np.searchsorted(limits, hits, side="right") - 1).tolist():
        a, b = int(limits[text]), int(limits[text + 1])
        own = hits[(hits >= a) & (hits + GRAM[-1] < b)]
        for m in matches(words.hashes[a:b], marks[a:b], own - a, templates, index, least):
            first, last = max(0, m.first), min(b - a, m.last)
            notice = words.data[words.starts[a + first] : words.ends[a + last - 1]].tobytes().decode("utf-8", "replace")
            yield text, m.licence, m.coverage, first, last - first, notice

"""License notices in documents: which one, how much of it, and where.

Every notice is known by winnowed fingerprints of its words in an inverted index. Fingerprints that a
document shares with a notice place the notice on it, and an alignment within a narrow band around
that place tells how many of the notice's words stand there in order. Whole license texts are templates
like short notices; only more of their fingerprints must meet before they are aligned.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Templates as the licenses word them, in short and in full. The first word of a name is the license;
#: it is "BSD" where a template doesn't tell how many clauses follow.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "MIT": "Released under the MIT License",
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction'
    ),
    "BSD-2-Clause": "Released under the BSD 2-Clause License",
    "BSD-3-Clause": "Released under the BSD 3-Clause License",
    "BSD conditions": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met"
    ),
    "ISC": "Released under the ISC License",
    "ISC permission": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MPL-1.1": "Licensed under the Mozilla Public License, version 1.1",
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0",
    "MPL-2.0 header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "MPL-2.0 title": "Mozilla Public License 2.0",
    "CC0-1.0": "Licensed under CC0 1.0",
}
for _name, _title, _versions in (
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
):
    for _version in _versions:
        _id = f"{_name}-{_version if '.' in _version else _version + '.0'}"
        NOTICES[_id] = f"This work is licensed under the {_title}, version {_version}"
        NOTICES[f"{_id} header"] = (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {_title} as published "
            f"by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version."
        )
for _kind, _title in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NOTICES[f"CC-{_kind}-{_version}"] = f"Licensed under CC {_kind} {_version}"
        NOTICES[f"CC-{_kind}-{_version} title"] = f"licensed under a Creative Commons {_title} {_version}"
for _id in sorted({_name.split()[0] for _name in NOTICES}):
    NOTICES[f"{_id} tag"] = f"SPDX-License-Identifier: {_id}"
#: Words that tell licenses, versions and variants apart: a notice and its place must agree in them.
TELLING = re.compile(
    r"\d|apache|mit|isc|bsd|mozilla|mpl|gpl|lgpl|agpl|cc0|lesser|library|affero|sa|nc|nd|sharealike|noncommercial|noderivatives|noderivs"
)
#: Templates of more words are whole texts: they hold numbers of their own, and a few shared runs don't place them.
LONG = 150
#: Words of a fingerprint, and fingerprints in a window of which the least is kept.
GRAM, WINDOW = 3, 2
#: Words by which an alignment may leave its place.
BAND = 6
RESULT = "array<struct<license: string, template: string, coverage: double, start: int, end: int>>"
_WORD = re.compile(r"[^\W_]+")


def hashed(words: list[str]) -> np.ndarray:
    """A hash of each word, never 0."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).clip(min=1)


def runs(hashes: np.ndarray) -> np.ndarray:
    """A hash of each run of three words."""
    n = len(hashes) - GRAM + 1
    grams = np.zeros(max(0, n), np.uint64)
    if n > 0:
        for i in range(GRAM):
            grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    return grams


def fingerprints(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed hashes of the runs of three words, and the places of those runs."""
    grams = runs(hashes)
    n = len(grams)
    if n < WINDOW:
        return grams, np.arange(n)
    windows = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)
    places = np.unique(np.arange(len(windows)) + windows.argmin(1))
    return grams[places], places


def _telling(words: list[str]) -> set[str]:
    return set(filter(TELLING.fullmatch, words))


def align(notice: np.ndarray, words: np.ndarray, place: int, band: int = BAND) -> tuple[int, int, int]:
    """Most words of ``notice`` found in order near ``place``, and the span of words they take.

    Both are hashes of words. The notice's word i is compared with the words from ``place + i - band``
    to ``place + i + band``. Of alignments with as many words the shortest span is taken, and of
    such the one that starts nearest to ``place``.
    """
    width, low = 2 * band + 1, place - band
    near = np.zeros(len(notice) + width, np.uint64)  # 0 lies outside the document
    first, end = max(0, low), max(0, min(len(words), low + len(near)))
    near[first - low : max(first, end) - low] = words[first:end]
    # An alignment up to a word is one number, of which the greatest is best: words found, start, and
    # end from behind. So of those with as many words the one that starts last goes on.
    bits, last = 21, (1 << 21) - 1
    best = np.zeros(width + 1, np.int64)
    for i, word in enumerate(notice):
        met = np.flatnonzero(near[i : i + width] == word)
        before = best[met]
        best[:-1] = best[1:]  # this word of the notice is missing
        if len(met):
            start = np.where(before > 0, (before >> bits) & last, i + met)
            longer = ((before >> 2 * bits) + 1 << 2 * bits) | (start << bits) | (last - i - met)
            best[met] = np.maximum(best[met], longer)
        np.maximum.accumulate(best[:-1], out=best[:-1])  # words of the document are extra
        best[-1] = 0
    most = int(best.max()) >> 2 * bits
    full = best[best >> 2 * bits == most]
    start, end = full >> bits & last, last - (full & last) + 1
    chosen = np.lexsort((abs(start - band), end - start))[0]
    return most, low + int(start[chosen]), low + int(end[chosen])


def license_texts() -> dict[str, str]:
    """The whole texts of common licenses by name."""
    return {f"{path.stem} text": path.read_text("utf-8") for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}


class NoticeIndex:
    """Inverted index from fingerprints to notices and their places in them."""

    def __init__(self, notices: dict[str, str]):
        words = {name: _WORD.findall(text.lower()) for name, text in notices.items()}
        self.telling = {name: _telling(own) for name, own in words.items()}
        self.words = {name: hashed(own) for name, own in words.items()}
        self.places: dict[int, list[tuple[str, int]]] = defaultdict(list)
        for name, words in self.words.items():
            # All runs are indexed, so a notice is met whichever of them a document keeps.
            for place, found in enumerate(runs(words).tolist()):
                self.places[found].append((name, place))
        self.known = np.array(sorted(self.places), np.uint64)

    def _whole(self, name: str, starts: list[int]) -> Iterator[tuple[int, int]]:
        """Where whole copies of a long template may start, and how far words may shift in them.

        ``starts`` are the starts that shared fingerprints point to. Those of one copy agree, but for
        words that were added or lost before them.
        """
        size = len(self.words[name])
        slack = size // 10
        i = 0
        while i < len(starts):
            end = bisect_right(starts, starts[i] + slack)
            if end - i < size / 20:
                i += 1
                continue
            yield starts[i], slack + BAND
            i = end

    def find(self, text: str, least: float) -> list[dict]:
        """Notices of which the share ``least`` or more stands in the text; of overlapping ones the longest."""
        words = _WORD.findall(text.lower())
        own = hashed(words)
        hashes, places = fingerprints(own)
        nearest = np.searchsorted(self.known, hashes).clip(max=len(self.known) - 1)
        hits = np.flatnonzero(self.known[nearest] == hashes) if len(self.known) else ()
        starts: dict[str, list[int]] = defaultdict(list)
        for i in hits:
            for name, place in self.places[int(hashes[i])]:
                starts[name].append(int(places[i]) - place)
        found = []
        for name, met in starts.items():
            notice, reached = self.words[name], None
            whole = len(notice) > LONG
            for start, band in self._whole(name, sorted(met)) if whole else ((start, BAND) for start in sorted(set(met))):
                if not whole and reached is not None and start - reached <= BAND // 2:
                    continue  # the band of the place before covers this one
                reached = start
                n, first, end = align(notice, own, start, band)
                if n >= least * len(notice) and (whole or self.telling[name] == _telling(words[first:end])):
                    found.append((n, n / len(notice), name, first, end))
        taken, chosen = [], []
        for n, coverage, name, first, end in sorted(found, key=lambda x: (-x[0], -x[1], x[2], x[3])):
            if all(end <= a or first >= b for a, b in taken):
                taken.append((first, end))
                chosen.append((first, end, name, coverage))
        if not chosen:
            return []
        spans = [m.span() for m in _WORD.finditer(text.lower())]
        return [{"license": name.split()[0], "template": name, "coverage": coverage, "start": spans[a][0], "end": spans[b - 1][1]} for a, b, name, coverage in sorted(chosen)]


def licenses_of(text: Column, notices: dict[str, str] | None = None, least: float = 0.8) -> Column:
    """Array of license, template, coverage, start and end (characters) for each whole text, in order of place.

    Null and empty texts have none. A notice of fewer than three words can't be found.
    """
    chosen = NOTICES | license_texts() if notices is None else notices

    @F.pandas_udf(RESULT)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = NoticeIndex(chosen)
        for batch in batches:
            yield pd.Series([index.find(x, least) for x in batch], dtype=object)

    return found(F.coalesce(text, F.lit("")))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every license notice in every document; a document without one has a row of nulls."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.select("doc_id", F.explode_outer(licenses_of(F.col("text"))).alias("found")).select("doc_id", "found.*")

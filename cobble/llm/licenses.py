"""License notices in texts: MinHash finds where a template may stand, exact shingles confirm it.

Texts are cut into overlapping windows of five-word shingles, in lengths that
double, each starting a quarter of its length after the last.  A window whose
minimum under any of the hash functions equals a template's retrieves that
template.  A notice that holds 80 % of its template shares over a third of the
shingles of some window of its length, so each of the 16 one-row bands meets it
with a chance above 1/3 and all together with more than 99.8 %.

A retrieved template is then looked up exactly in the whole text: it is reported
where at least 80 % of its distinct shingles stand close together, and the words in
brackets (license and version) exactly.  Short notices put a license's name after
words like "released under the"; they are looked up name by name.  Words are runs of
letters and digits without regard to ASCII case.  Null and empty texts hold none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .columns import text_last
from .words import WordHasher, mixed, shingles, utf8_slices

SHINGLE, CONTAINED, BANDS = 5, 0.8, 16

#: Notices as authors put them in files, by SPDX identifier; long ones by their first paragraph.
TEMPLATES = {
    "MIT": ("Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    "GPL-3.0": ("licensed under the [GNU General Public License, version 3]",
                "it under the terms of the [GNU General Public License] as published by the Free Software Foundation, either [version 3]"),
    "GPL-2.0": ("it under the terms of the [GNU General Public License] as published by the Free Software Foundation; either [version 2]",),
    "LGPL-3.0": ("it under the terms of the [GNU Lesser General Public License] as published by the Free Software Foundation, either [version 3]",),
    "LGPL-2.1": ("it under the terms of the [GNU Lesser General Public License] as published by the Free Software Foundation; either [version 2.1]",),
    "LGPL-2.0": ("it under the terms of the [GNU Library General Public License] as published by the Free Software Foundation; either [version 2]",),
    "AGPL-3.0": ("it under the terms of the [GNU Affero General Public License] as published by the Free Software Foundation, either [version 3]",),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met",),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
}


def license_names() -> dict[str, str]:
    """SPDX identifier by name, in the usual spellings; without a version, that of the family."""
    names = {"MIT": "MIT", "MIT License": "MIT", "MIT License MIT": "MIT", "Expat License": "MIT", "ISC": "ISC", "ISC License": "ISC",
             "Unlicense": "Unlicense", "zlib License": "Zlib", "zlib": "Zlib", "WTFPL": "WTFPL", "0BSD": "0BSD",
             "CC0": "CC0-1.0", "CC0 1.0": "CC0-1.0", "Creative Commons Zero": "CC0-1.0", "BSD": "BSD", "BSD License": "BSD"}
    for clauses, words in (("2", ("Simplified", "FreeBSD")), ("3", ("New", "Modified", "Revised")), ("4", ("Original",))):
        for name in (f"BSD {clauses} Clause", f"{clauses} Clause BSD", *[f"{word} BSD" for word in words]):
            names |= dict.fromkeys((name, f"{name} License"), f"BSD-{clauses}-Clause")
    families = {
        "GPL": (("GNU General Public License", "GNU GPL", "GPL", "GNU General Public License GPL", "GNU Public License"), ("1.0", "2.0", "3.0")),
        "LGPL": (("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL", "GNU Lesser General Public License LGPL"), ("2.0", "2.1", "3.0")),
        "AGPL": (("GNU Affero General Public License", "GNU AGPL", "AGPL", "GNU Affero General Public License AGPL"), ("1.0", "3.0")),
        "GFDL": (("GNU Free Documentation License", "GNU FDL", "GFDL"), ("1.1", "1.2", "1.3")),
        "Apache": (("Apache License", "Apache Software License", "Apache"), ("1.0", "1.1", "2.0")),
        "MPL": (("Mozilla Public License", "MPL"), ("1.0", "1.1", "2.0")),
        "EPL": (("Eclipse Public License", "EPL"), ("1.0", "2.0")),
        "EUPL": (("European Union Public Licence", "European Union Public License", "EUPL"), ("1.1", "1.2")),
        "CDDL": (("Common Development and Distribution License", "CDDL"), ("1.0", "1.1")),
        "BSL": (("Boost Software License", "BSL"), ("1.0",)),
        "Artistic": (("Artistic License", "Artistic"), ("1.0", "2.0")),
        "OFL": (("SIL Open Font License", "Open Font License", "OFL"), ("1.0", "1.1")),
    }
    terms = {"BY": ("Attribution",), "NC": ("NonCommercial", "Non Commercial"), "ND": ("NoDerivatives", "NoDerivs", "No Derivatives"), "SA": ("ShareAlike", "Share Alike")}
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        spelled = [" ".join(words) for words in product(*[terms[term] for term in kind.split("-")])]
        families[f"CC-{kind}"] = (f"CC {kind}", *[f"Creative Commons {words}" for words in spelled]), ("1.0", "2.0", "2.5", "3.0", "4.0")
    for family, (spellings, versions) in families.items():
        for name in spellings:
            if name != "Apache" and name != "Artistic":
                names[name] = family
            for version in versions:
                for number in {version, version.removesuffix(".0")}:
                    for text in (f"{name} {number}", f"{name} v{number}", f"{name} v {number}", f"{name} version {number}",
                                 f"{name}v{number}", f"version {number} of the {name}"):
                        names[text] = f"{family}-{version}"
    return names


class ShortNotices:
    """Finds license names that stand where a notice puts them, so that a mere mention is none."""

    GRANTS = "licensed licenced released distributed available published provided covered offered shared redistributed"
    BETWEEN = "the a an terms and conditions of following permissive free open source"
    LABELS = "license licence identifier licenses"
    JOINED = "or and only later the license with"

    def __init__(self, hasher: WordHasher, names: Mapping[str, str]):
        self.hasher = hasher
        self.names: dict[bytes, tuple[str, bool]] = {}
        self.lengths: dict[int, set[int]] = {}
        self.first = np.zeros(1 << 22, bool)
        self.pair = np.zeros(1 << 22, bool)
        self.grants, self.between, self.labels, self.joined, self.under, self.after, self.copyright, self.licenses = (
            set(self.hashes(words).tolist()) for words in (self.GRANTS, self.BETWEEN, self.LABELS, self.JOINED, "under", "licensed licenced", "copyright", "license licence"))
        for name, license_id in names.items():
            words = self.hashes(name)
            self.names[words.tobytes()] = license_id, bool(self.licenses & set(words.tolist()))
            self.lengths.setdefault(int(words[0]), set()).add(len(words))
            if len(words) == 1:
                self.first[words >> np.uint64(42)] = True
            else:
                self.pair[self.pairs(words[:2])] = True

    def hashes(self, text: str) -> np.ndarray:
        data = np.frombuffer(text.encode(), np.uint8)
        return self.hasher.words(data, np.array([0, len(data)]))[0]

    @staticmethod
    def pairs(words: np.ndarray) -> np.ndarray:
        return mixed(words[:-1] * np.uint64(3) + words[1:]) >> np.uint64(42)

    def search(self, words: np.ndarray, ranges: np.ndarray) -> Iterator[tuple[int, str, int, int, float]]:
        """(text, license, first word, end word, 1.0) of every short notice, in order."""
        near = self.first[words >> np.uint64(42)]
        near[:-1] |= self.pair[self.pairs(words)]
        last, done = -1, 0
        for at in np.flatnonzero(near).tolist():
            text = int(np.searchsorted(ranges, at, "right")) - 1
            low, high = int(ranges[text]), int(ranges[text + 1])
            if text != last:
                last, done, end_of_notice = text, low, -1
            if at < done:
                continue
            for length in sorted(self.lengths.get(int(words[at]), ()), reverse=True):
                found = self.names.get(words[at:at + length].tobytes()) if at + length <= high else None
                if found:
                    break
            else:
                continue
            end = at + length
            start = self.start(words, low, at, end, high, end_of_notice, found[1])
            if start is not None:
                yield text, found[0], start - low, end - low, 1.0
                done = end_of_notice = end

    def start(self, words: np.ndarray, low: int, at: int, end: int, high: int, previous: int, full: bool) -> int | None:
        """Where the notice with the name from ``at`` to ``end`` starts, or None if it is a mention."""
        before = words[max(low, at - 10):at].tolist()[::-1]
        after = int(words[end]) if end < high else None
        if previous >= 0 and at - previous <= 5 and set(words[previous:at].tolist()) <= self.joined:
            return at
        if before and before[0] in self.labels:
            return at - 1
        skipped = next((i for i, word in enumerate(before) if word not in self.between), len(before))
        if skipped < len(before) and before[skipped] in self.under:
            granted = skipped + 1 < len(before) and before[skipped + 1] in self.grants
            if granted or full or after in self.licenses:
                return at - skipped - 1 - granted
        return at if after in self.after or full and after in self.copyright else None


def best_of_overlapping(notices: list[tuple[int, str, int, int, float]]) -> Iterator[tuple[int, str, int, int, float]]:
    """Of notices that overlap in one text, the most complete one (licenses share phrases)."""
    best, upto = None, 0
    for notice in sorted(notices, key=lambda n: (n[0], n[2])):
        if best and (notice[0] != best[0] or notice[2] >= upto):
            yield best
            best = None
        upto = max(notice[3], upto) if best else notice[3]
        best = notice if best is None or notice[4] > best[4] else best
    if best:
        yield best


class TemplateIndex:
    """MinHash values of all templates by window length, and their exact shingles."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]]):
        self.hasher = WordHasher.letters_and_digits()
        self.names = [name for name, texts in templates.items() for _ in texts]
        texts = pa.array([text for own in templates.values() for text in own], pa.string())
        self.short = ShortNotices(self.hasher, license_names())
        self.exact = [[self.short.hashes(words) for words in re.findall(r"\[(.*?)\]", text)] for text in texts.to_pylist()]
        self.sets = []
        for _, _, data, offsets in utf8_slices(texts):
            hashes, ranges = shingles(*self.hasher.words(data, offsets), SHINGLE)
            self.sets += [np.unique(hashes[a:b]) for a, b in zip(ranges[:-1], ranges[1:], strict=True)]
        self.factors = mixed(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)
        self.doublings = [int(np.ceil(np.log2(max(1, len(s))))) for s in self.sets]
        self.minima = np.array([[(s * f).min(initial=2**64 - 1) for f in self.factors] for s in self.sets], np.uint64).reshape(-1, BANDS)

    def retrieve(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(template, starts, ends) of the windows that share a minimum with a template."""
        for band, factor in enumerate(self.factors):
            minima, stride = hashes * factor, 1
            for doubling in range(max(self.doublings, default=-1) + 1):
                if doubling:  # windows of twice the length, from two of the last that follow each other
                    half = (1 << (doubling - 1)) // stride
                    follow = np.append(minima[half:], np.full(min(half, len(minima)), 2**64 - 1, np.uint64))
                    minima = np.minimum(minima, follow)
                    if (1 << doubling) // 4 > stride:
                        minima, stride = minima[::2], stride * 2
                own = [t for t, d in enumerate(self.doublings) if d == doubling and len(self.sets[t])]
                if own:
                    marked = np.zeros(1 << 16, bool)
                    marked[self.minima[own, band] >> np.uint64(48)] = True
                    near = np.flatnonzero(marked[minima >> np.uint64(48)])
                    for t in own:
                        start = near[minima[near] == self.minima[t, band]] * stride
                        if len(start):
                            yield t, start, np.minimum(start + (1 << doubling), len(hashes)) - 1

    def search(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int, float]]:
        """(row, license, first word, end word, share of the template) of every notice."""
        for first, _, data, offsets in utf8_slices(texts):
            words, bounds = self.hasher.words(data, offsets)
            hashes, ranges = shingles(words, bounds, SHINGLE)
            pairs = set()
            for t, start, end in self.retrieve(hashes):
                low, high = (np.searchsorted(ranges, x, "right") - 1 for x in (start, end))
                for a, b in set(zip(low.tolist(), high.tolist(), strict=True)):
                    pairs.update((text, t) for text in range(a, b + 1))
            notices = []
            for text, t in sorted(pairs):
                own, size = hashes[ranges[text]:ranges[text + 1]], len(self.sets[t])
                at = np.flatnonzero(np.isin(own, self.sets[t]))
                for part in np.split(at, np.flatnonzero(np.diff(at) > size) + 1) if len(at) else ():
                    share = len(np.unique(own[part])) / size
                    if share >= CONTAINED and self.has_exact(t, words[bounds[text]:bounds[text + 1]], int(part[0]), int(part[-1]) + SHINGLE):
                        notices.append((first + text, self.names[t], int(part[0]), int(part[-1]) + SHINGLE, share))
            whole = list(best_of_overlapping(notices))
            taken: dict[int, list[tuple[int, int]]] = {}
            for text, _, start, end, _ in whole:
                taken.setdefault(text, []).append((start, end))
            short = [(first + text, *notice) for text, *notice in self.short.search(words, bounds)]
            yield from sorted(whole + [n for n in short if all(n[3] <= start or n[2] >= end for start, end in taken.get(n[0], ()))], key=lambda n: (n[0], n[2]))

    def has_exact(self, template: int, words: np.ndarray, start: int, end: int) -> bool:
        """Whether the words that a template has in brackets stand in this stretch, or just beside it."""
        beside = min(SHINGLE, len(self.sets[template]) // 4)
        stretch = words[max(0, start - beside):end + beside]
        return all(any((stretch[i:i + len(own)] == own).all() for i in range(len(stretch) - len(own) + 1)) for own in self.exact[template])


def scan_licenses(docs: DataFrame, text: str = "text", templates: Mapping[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """``docs`` with ``notices`` (license, first word, end word, share of the template found) in place of the text."""
    kept, rest = text_last(docs, text, "notices")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates)
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for row, name, start, end, share in index.search(batch.column(text)):
                found[row].append({"license": name, "start": start, "end": end, "share": share})
            notices = pa.array(found, pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())])))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in rest], notices], [*rest, "notices"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.drop(text).schema)
    notice = "notices array<struct<license: string, start: bigint, end: bigint, share: double>>"
    return kept.mapInArrow(scan, f"{fields}, {notice}" if fields else notice)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices of every document, with the distinct licenses by name."""
    found = scan_licenses(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.array_join(F.array_sort(F.array_distinct("notices.license")), ",").alias("licenses"),
                        F.size("notices").cast("long").alias("n_notices"), "notices")

"""Licence notices in texts: candidates from winnowed fingerprints, confirmed by alignment.

Each template, a short notice, a standard header or a whole licence, is cut into runs of three
words, and winnowing keeps some of their hashes in an inverted index. Runs of a text that the index
knows point to a template and a place in it. Chains of such places are joined by banded alignments,
which tell how much of the template is present and where it lies.
"""

from __future__ import annotations

from collections import defaultdict
from importlib.resources import files

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table


def _gnu_header(licence: str, version: str) -> str:
    return (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {licence} as published by "
        f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This program is "
        "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or "
        f"FITNESS FOR A PARTICULAR PURPOSE. See the GNU {licence} for more details. You should have received a copy of the GNU {licence} "
        "along with this program. If not, see https://www.gnu.org/licenses/"
    )


def _gnu_notices(licence: str, version: str) -> list[str]:
    return [f"licensed under the GNU {licence}, version {version}", _gnu_header(licence, version)]


#: Short notices and standard headers. The whole texts of licences lie in the folder ``licences``.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may "
        "obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or "
        "implied. See the License for the specific language governing permissions and limitations under the License.",
    ],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License"],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "AGPL-3.0": _gnu_notices("Affero General Public License", "3"),
    "GPL-2.0": _gnu_notices("General Public License", "2"),
    "GPL-3.0": _gnu_notices("General Public License", "3"),
    "LGPL-2.1": _gnu_notices("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_notices("Lesser General Public License", "3"),
    "ISC": ["Released under the ISC License", "Licensed under the ISC License"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License"],
    "MPL-2.0": [
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "Unlicense": ["Released under the Unlicense", "This is free and unencumbered software released into the public domain"],
    "All-Rights-Reserved": ["All rights reserved"],
}
#: Words in a fingerprinted run, and runs of which at least one is kept.
RUN_WORDS = 3
WINNOW = 2
#: Runs that start with one of these words are not kept if the template has others: most texts have such words.
COMMON_WORDS = frozenset("a an and any are as at be by for from if in is it not of on or such that the this to with you your 1 2 3 4".split())
#: Words that may be missing or added between two known runs, as seen from one side of the alignment.
BAND = 4
#: Words of a text between two known runs of the same notice.
MAX_GAP = 32
#: Share of a template's words that must be present ...
MIN_COVERAGE = 0.85
#: ... unless so many are, and make up that share of the words where they lie: part of a longer text.
PART_WORDS = 18

_WORD = regex.compile(r"[^\W_]+")
_EDGE = 16


def licence_templates() -> dict[str, list[str]]:
    """All notices, headers and whole texts by licence."""
    templates = {name: list(texts) for name, texts in NOTICES.items()}
    for file in sorted(files("quarry.llm").joinpath("licences").iterdir(), key=lambda f: f.name):
        templates.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return templates


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def fingerprint_index(templates: dict[str, list[str]]) -> tuple[list[tuple[str, list[str]]], dict[tuple[str, ...], list[tuple[int, int]]]]:
    """The templates as words, and where each winnowed run of words stands in them."""
    known = [(name, _words(text)) for name, texts in templates.items() for text in texts]
    index: dict[tuple[str, ...], set[tuple[int, int]]] = defaultdict(set)
    for number, (_, words) in enumerate(known):
        runs = [(tuple(words[i : i + RUN_WORDS]), i) for i in range(len(words) - RUN_WORDS + 1)]
        runs = [(run, i) for run, i in runs if run[0] not in COMMON_WORDS] or runs
        for i in range(max(1, len(runs) - WINNOW + 1)):
            run, place = min(runs[i : i + WINNOW])
            index[run].add((number, place))
    return known, {run: sorted(places) for run, places in index.items()}


def aligned(template: list[str], words: list[str], start: int) -> tuple[int, int, int]:
    """Words of the template found in order near ``start``: their number, the first and the last position."""
    best = {j: (0, -1, -1) for j in range(-BAND - 1, BAND + 1)}
    for i, expected in enumerate(template):
        row = {-BAND - 1: (0, -1, -1)}
        for shift in range(-BAND, BAND + 1):
            at = start + i + shift
            count, first, last = best.get(shift, (0, -1, -1))
            if 0 <= at < len(words) and words[at] == expected:
                found = (count + 1, at if first < 0 else first, at)
            else:
                found = (count, first, last)
            row[shift] = max(found, row[shift - 1], best.get(shift + 1, (0, -1, -1)), key=lambda x: (x[0], x[1] - x[2]))
        best = row
    return max(best.values(), key=lambda x: (x[0], x[1] - x[2]))


def _chains(places: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Known runs of one template, as positions in the text and the template, dealt to the notices they belong to.

    Runs of a notice follow each other in both. Each is joined to the run before it that gives the
    longest chain, less a cost for words missing or added between them.
    """
    scores: list[float] = []
    before: list[int] = []
    for k, (i, at) in enumerate(places):
        best, link = 0.0, -1
        for j in range(k - 1, -1, -1):
            i0, at0 = places[j]
            if i - i0 > MAX_GAP:
                break
            if i0 < i and at0 < at:
                drift = abs(i - i0 - at + at0)
                score = scores[j] - (min(4.0, 0.5 + drift / 16) if drift else 0)
                if score > best:
                    best, link = score, j
        scores.append(best + 1)
        before.append(link)
    used: set[int] = set()
    chains = []
    for k in sorted(range(len(places)), key=lambda k: -scores[k]):
        chain = []
        while k >= 0 and k not in used:
            used.add(k)
            chain.append(places[k])
            k = before[k]
        if chain:
            chains.append(chain[::-1])
    return chains


def _chain_aligned(template: list[str], words: list[str], chain: list[tuple[int, int]]) -> tuple[int, int, int]:
    """Words of the template found along a chain and shortly before and after it: their number, the first and the last position."""
    (i, at), (j, to) = chain[0], chain[-1]
    edge = min(at, _EDGE)
    low = max(0, i - edge - BAND)
    pieces = [(template[at - edge : at], low, i, i - edge - low)]
    pieces += [(template[a:b], k, m, 0) for (k, a), (m, b) in zip(chain, chain[1:])]
    pieces.append((template[to : to + RUN_WORDS + _EDGE], j, j + RUN_WORDS + _EDGE + BAND, 0))
    total, first, last = 0, i, i
    # Most chance finds share too few words with the template, in any order, to be a notice.
    most = sum(sum(map(set(words[begin:end]).__contains__, piece)) for piece, begin, end, _ in pieces)
    if most < min(PART_WORDS, MIN_COVERAGE * len(template)):
        return 0, i, i
    for piece, begin, end, start in pieces:
        if piece == words[begin + start : begin + start + len(piece)]:
            count, a, b = len(piece), start, start + len(piece) - 1
        else:
            count, a, b = aligned(piece, words[begin:end], start)
        if count:
            total, first, last = total + count, min(first, begin + a), max(last, begin + b)
    return total, first, last


def _notices(text: str, known, index, openings: frozenset[str]) -> list[dict]:
    """Notices by position; where several templates fit the same words, the one with most words and coverage."""
    words = [word.lower() for word in _WORD.findall(text)]
    if openings.isdisjoint(words):
        return []
    candidates: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for i, word in enumerate(words):
        if word in openings:
            for number, at in index.get(tuple(words[i : i + RUN_WORDS]), ()):
                candidates[number].append((i, at))
    found = []
    for number, runs in candidates.items():
        name, template = known[number]
        for chain in _chains(runs):
            count, first, last = _chain_aligned(template, words, chain)
            if count >= MIN_COVERAGE * len(template) or count >= max(PART_WORDS, MIN_COVERAGE * (last - first + 1)):
                found.append((-count, -count / len(template), first, last, name))
    if not found:
        return []
    places = [m.span() for m in _WORD.finditer(text)]
    taken: list[tuple[int, int]] = []
    out = []
    for count, coverage, first, last, name in sorted(found):
        if all(last < a or first > b for a, b in taken):
            taken.append((first, last))
            out.append({"licence": name, "coverage": -coverage, "start": places[first][0], "end": places[last][1]})
    return sorted(out, key=lambda n: n["start"])


def licence_notices(text: Column, templates: dict[str, list[str]] | None = None) -> Column:
    """A list of the notices in a text: ``licence``, ``coverage`` of the template, ``start`` and ``end``.

    Offsets count code points, the end exclusive. Case, punctuation and line breaks between words
    don't matter. Null and empty texts have no notices; repeated notices are all listed. Part of a
    header or licence is listed with the share of it that is there.
    """
    known, index = fingerprint_index(templates or licence_templates())
    #: A text without any word that starts an indexed run has no candidates.
    openings = frozenset(run[0] for run in index)

    def found(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct({"licence": pa.string(), "coverage": pa.float64(), "start": pa.int32(), "end": pa.int32()}))
        return pa.array([_notices(text or "", known, index, openings) for text in texts.to_pylist()], kind)

    return F.arrow_udf(found, "array<struct<licence:string, coverage:double, start:int, end:int>>")(text)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document with its licence notices and the distinct licences they name."""
    found = read_table(spark, folder, "documents").select("doc_id", licence_notices(F.col("text")).alias("notices"))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.licence")).alias("licences"), "notices")

"""Licence statements in documents, by Dice coefficient over word bigrams.

Text and templates are normalised to words of letters and digits, lower-cased.
A template is compared with every passage of its own length. Templates of whose
bigrams a text holds too few to reach the threshold are left out before any
passage is looked at. Licences share wording, so of overlapping passages only the
one closest to its template names a licence. Version numbers must agree exactly,
however similar the rest is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorlake.llm.grams import ALPHANUMERIC, runs, words

THRESHOLD = 0.8

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met")
_BSD_TERMS = (
    f"{_BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_NAMES = (" 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
              "derived from this software without specific prior written permission.")
_BSD_ADVERTS = (" 3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
                "This product includes software developed by the organization.")
_BSD_END = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, "
    "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT "
    "SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
    "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
    "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE "
    "OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_TERMS = f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies."
_ISC_END = (
    " THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED "
    "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
    "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
    "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction")
_MIT_RIGHTS = (", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
               "of the Software, and to permit persons to whom the Software is furnished to do so")
_MIT_NOTICE = (", subject to the following conditions: The above copyright notice and this permission notice shall be included in all "
               "copies or substantial portions of the Software")
_MIT_END = (
    ". THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES "
    "OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE "
    "LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
    "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
#: GNU licences: identifier, name and version.
_GNU = [("GPL-1.0", "", "1"), ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library ", "2"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")]
_CREATIVE_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                     ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
_CREATIVE_COMMONS_VERSIONS = [("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")]

#: Public wordings of common licence statements, by SPDX identifier. A sentence that
#: two licences share names both; their longer texts tell them apart. MIT-0 is rare, so
#: only its whole text, which lacks MIT's condition, names it.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", _MIT),
    ("MIT", _MIT + _MIT_RIGHTS + _MIT_NOTICE + _MIT_END),
    ("MIT-0", _MIT + _MIT_RIGHTS + _MIT_END),
    ("BSD-2-Clause OR BSD-3-Clause", _BSD),
    ("BSD-2-Clause", _BSD_TERMS),
    ("BSD-2-Clause", _BSD_TERMS + _BSD_END),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", _BSD_TERMS + _BSD_NAMES),
    ("BSD-3-Clause", _BSD_TERMS + _BSD_NAMES + _BSD_END),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-4-Clause", _BSD_TERMS + _BSD_ADVERTS + _BSD_NAMES.replace("3", "4")),
    ("BSD-4-Clause", _BSD_TERMS + _BSD_ADVERTS + _BSD_NAMES.replace("3", "4") + _BSD_END),
    ("BSD-4-Clause", "Licensed under the BSD 4-Clause License"),
    ("0BSD OR ISC", _ISC),
    ("0BSD", _ISC + _ISC_END),
    ("ISC", _ISC_TERMS),
    ("ISC", _ISC_TERMS + _ISC_END),
    *((licence, f"This work is licensed under the GNU {name}General Public License, version {version}") for licence, name, version in _GNU),
    *((licence, f"under the terms of the GNU {name}General Public License as published by the Free Software Foundation, "
                f"either version {version} of the License, or (at your option) any later version") for licence, name, version in _GNU),
    *((licence, f"under the terms of the GNU {name}General Public License version {version} as published by the Free Software Foundation")
      for licence, name, version in _GNU),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    *((f"CC-{short}-{version}", f"Licensed under CC {short} {version}")
      for version, _ in _CREATIVE_COMMONS_VERSIONS for short, _ in _CREATIVE_COMMONS),
    *((f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {name} {version} {scope} License")
      for version, scope in _CREATIVE_COMMONS_VERSIONS for short, name in _CREATIVE_COMMONS),
]

FOUND = "doc_id long, licences array<struct<licence:string,dice:double,first_word:long>>"


def _bigrams(text: str) -> np.ndarray:
    return runs(next(words(pa.array([text]), ALPHANUMERIC)).hashes, 2)


#: A version, or a number of clauses, and the word before it. Numbers of list items are neither.
_VERSION = re.compile(r"(\w+)\W+(\d+(?:\.\d+)+|(?<=version )\d+|\d+(?=-clause))", re.IGNORECASE)


def version_bigrams(template: str) -> tuple[np.ndarray, np.ndarray]:
    """Bigrams that a passage must hold to be of the template's version, and those of later
    minor versions, which it must not hold (2.0 is version 2, but 2.1 is not)."""
    found = _VERSION.findall(template)
    needed = [_bigrams(f"{word} {number}") for word, number in found]
    barred = [_bigrams(f"{number} {minor}") for _, number in found if "." not in number for minor in range(1, 10)]
    return tuple(np.unique(np.concatenate([_bigrams(""), *grams])) for grams in (needed, barred))


def passages(text: np.ndarray, template: np.ndarray, version: tuple[np.ndarray, np.ndarray],
             threshold: float) -> Iterator[tuple[int, float, int, int, int]]:
    """Every passage of the right version, with as many bigrams as the template, that reaches the threshold.

    Given are the shared bigrams less those only one side has, the Dice coefficient,
    the first word, and the words from the first to behind the last shared bigram.
    """
    size, held = len(template), np.unique(template)
    hits = np.isin(text, held)
    total = np.concatenate([[0], np.cumsum(hits)])
    last = max(0, len(text) - size)
    common = total[np.minimum(np.arange(last + 1) + size, len(text))] - total[:last + 1]
    order = np.argsort(text, kind="stable")
    again = text[order[1:]] == text[order[:-1]]
    before = np.full(len(text), -1)
    before[order[1:][again]] = order[:-1][again]
    for at in np.flatnonzero((2 - threshold) * common >= threshold * len(held) - 1e-9).tolist():
        new, hit = before[at:at + size] < at, hits[at:at + size]
        shared, both = int((new & hit).sum()), int(new.sum()) + len(held)
        if 2 * shared / both >= threshold and np.isin(version[0], text[at:at + size]).all() and not np.isin(version[1], text[at:at + size + 1]).any():
            places = np.flatnonzero(hit)
            yield 3 * shared - both, 2 * shared / both, at, at + int(places[0]), at + int(places[-1]) + 2


def closest(text: np.ndarray, templates: list[tuple[str, np.ndarray, tuple]], threshold: float) -> dict[str, tuple[float, int]]:
    """Dice coefficient and first word of each licence; words that a closer one of another licence covers do not count."""
    every = [(*found, name) for name, template, version in templates for found in passages(text, template, version, threshold)]
    names = sorted({name for *_, name in every})
    owner, best = np.full(len(text) + 1, -1), {}
    for _, dice, at, start, stop, name in sorted(every, key=lambda x: (-x[0], -x[1], x[2], x[5])):
        part, own = owner[start:stop], names.index(name)
        if ((part == -1) | (part == own)).all():
            part[:] = own
            best[name] = max(best.get(name, (0.0, 0)), (dice, -at))
    return {name: (dice, -at) for name, (dice, at) in best.items()}


def licence_statements(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                       threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id`` and ``licences`` (name, Dice coefficient, first word) for every row of ``documents``.

    Each licence is listed once, at its best passage, the closest first and ties
    by name. Where passages of several licences overlap, the one that shares most
    with its template counts. Null, empty and one-word texts have none; repeated rows are listed
    alike; other columns are not read. ``templates`` are at least two words long.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [(name, _bigrams(text), version_bigrams(text)) for name, text in templates]
        every = np.unique(np.concatenate([grams for _, grams, _ in known]))
        held = np.array([np.isin(every, grams) for _, grams, _ in known])
        least = threshold * held.sum(axis=1) / (2 - threshold) - 1e-9
        for batch in batches:
            rows = []
            for part in words(batch.column("text"), ALPHANUMERIC):
                grams = runs(part.hashes, 2)
                place = np.minimum(np.searchsorted(every, grams), len(every) - 1)
                seen = np.flatnonzero(every[place] == grams)
                for a, b in zip(part.first[:-1], part.first[1:]):
                    i, j = np.searchsorted(seen, [a, b - 1])
                    near = np.flatnonzero(held[:, place[seen[i:j]]].sum(axis=1) >= least) if j > i else ()
                    found = closest(grams[a:b - 1], [known[k] for k in near], threshold) if len(near) else {}
                    rows.append([{"licence": n, "dice": d, "first_word": at} for n, (d, at) in
                                 sorted(found.items(), key=lambda x: (-x[1][0], x[0]))])
            kind = pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64()), ("first_word", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], names=["doc_id", "licences"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(scan, FOUND)

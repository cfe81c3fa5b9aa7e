"""Find licences in documents by comparing word bigrams with licence templates.

A licence may be the whole text, a few paragraphs of it or one sentence in a footer. So each template is compared
with every stretch of the text that has the template's length, by the Dice coefficient of their word bigrams.
Texts much shorter than a template, or with too few of its bigrams, cannot reach the coefficient and are not
compared with it. Documents are scanned one by one where they lie; nothing is shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read

WORD = re.compile(r"[^\W_]+")

# Names under which notices mention a licence.
LICENSE_NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "MIT": ["the MIT License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
}
NOTICES = ["Licensed under {}", "Released under {}", "Distributed under {}", "Available under {}"]

# What the GNU licences and the Mozilla licence ask authors to write at the top of their files.
_GNU = "redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
STANDARD_NOTICES = [
    ("GPL-2.0", _GNU.format("General Public License", "2")),
    ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]

# Short licences; the terms of the longer ones are in the folder license_texts.
LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED
"AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is
not required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software. 3. This notice may not be removed or altered from any source distribution.""",
}


def default_templates() -> list[tuple[str, str]]:
    """(licence, text) of every notice and every licence's terms."""
    notices = [(name, form.format(title)) for name, titles in LICENSE_NAMES.items() for title in titles for form in NOTICES]
    texts = sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files("tillroll.llm").joinpath("license_texts").iterdir())
    return notices + STANDARD_NOTICES + list(LICENSE_TEXTS.items()) + texts


def normalised_words(text: str) -> list[str]:
    """Lower-cased words; punctuation, quotes and line breaks do not matter."""
    return [w.lower() for w in WORD.findall(text)]


class LicenseTemplates:
    """Bigrams of all templates, and which templates have each."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.bigrams = [Counter(zip(w, w[1:], strict=False)) for w in (normalised_words(text) for _, text in templates)]
        self.sizes = [b.total() for b in self.bigrams]
        self.having: dict[tuple[str, str], list[int]] = defaultdict(list)
        for t, bigrams in enumerate(self.bigrams):
            for pair in bigrams:
                self.having[pair].append(t)

    def _stretches(self, t: int, places: list[tuple[int, tuple[str, str]]], n: int, least: float) -> Iterator[tuple[float, int, int]]:
        """(coefficient, first bigram, last bigram) of stretches as long as template ``t`` that reach ``least``."""
        wanted, size = self.bigrams[t], self.sizes[t]
        inside: Counter[tuple[str, str]] = Counter()
        common = first = 0
        for i, pair in places:
            inside[pair] += 1
            common += inside[pair] <= wanted[pair]
            while places[first][0] <= i - size:
                old = places[first][1]
                common -= inside[old] <= wanted[old]
                inside[old] -= 1
                first += 1
            dice = 2 * common / (min(n, size) + size)
            if dice >= least:
                yield dice, places[first][0], i

    def find(self, text: str, least: float) -> list[tuple[str, float, int, int]]:
        """(licence, coefficient, start, end) of the licences in ``text``, in characters; where several overlap, the
        closest match counts, then the longer template."""
        words = normalised_words(text)
        n = len(words) - 1
        places: dict[int, list[tuple[int, tuple[str, str]]]] = defaultdict(list)
        for i, pair in enumerate(zip(words, words[1:], strict=False)):
            if pair in self.having:
                for t in self.having[pair]:
                    places[t].append((i, pair))
        matches = []
        for t, at in places.items():
            if 2 * min(n, len(at)) >= least * (min(n, self.sizes[t]) + self.sizes[t]):
                matches += [(-dice, -self.sizes[t], s, e, t) for dice, s, e in self._stretches(t, at, n, least)]
        if not matches:
            return []
        taken: list[tuple[int, int, int, float]] = []
        for dice, _, s, e, t in sorted(matches):
            k = bisect_left(taken, (s,))
            if (k == 0 or taken[k - 1][1] < s) and (k == len(taken) or taken[k][0] > e):
                insort(taken, (s, e, t, -dice))
        spans = [m.span() for m in WORD.finditer(text)]
        return [(self.names[t], dice, spans[s][0], spans[e + 1][1]) for s, e, t, dice in taken]


def find_licenses(docs: DataFrame, min_dice: float = 0.8, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """(doc_id, license, dice, start, end) of every licence found in the texts of ``docs``.

    ``start`` and ``end`` count characters from 0. NULL, empty and one-word texts hold no licence; very long texts are
    scanned whole; repeated rows each give their rows. Of licences that match a passage equally well, the longer
    template wins, then the one listed first. Columns other than ``doc_id`` and ``text`` are not read.
    """
    known = default_templates() if templates is None else templates

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseTemplates(known)
        shape = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("dice", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            ids = batch.column(0).to_pylist()
            rows = [(i, *found) for i, text in zip(ids, batch.column(1), strict=True) for found in scanner.find(text.as_py() or "", min_dice)]
            yield pa.RecordBatch.from_pylist([dict(zip(shape.names, row, strict=True)) for row in rows], shape)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, license string, dice double, start long, end long")


def licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence named or pasted in a document of the corpus."""
    return find_licenses(read(spark, tables_dir, "documents"))

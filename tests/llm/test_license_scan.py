"""Licence scanning against a comparison of every stretch with every template."""

import random
from collections import Counter

from tillroll.llm.license_scan import LICENSE_TEXTS, LicenseTemplates, default_templates, find_licenses, normalised_words


def best_by_hand(text, template):
    words, wanted = normalised_words(text), normalised_words(template)
    pairs, goal = list(zip(words, words[1:], strict=False)), Counter(zip(wanted, wanted[1:], strict=False))
    size = goal.total()
    width = min(len(pairs), size)
    return max((2 * (Counter(pairs[i : i + width]) & goal).total() / (width + size) for i in range(len(pairs) - width + 1)), default=0)


def test_best_stretch_equals_brute_force():
    r = random.Random(7)
    templates = [("a", "x y z x y x"), ("b", "y y x"), ("c", "z z z z y x z x y")]
    for _ in range(400):
        text = " ".join(r.choices("xyzw", k=r.randrange(14)))
        best = max(best_by_hand(text, t) for _, t in templates)
        found = LicenseTemplates(templates).find(text, 0.7)
        assert max((dice for _, dice, _, _ in found), default=0) == (best if best >= 0.7 else 0)


def test_notices_and_pasted_licences_are_found(spark):
    # Made-up documents around real licence wording.
    mit = LICENSE_TEXTS["MIT"].replace("THE AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE LTD").replace(" to ", "\n to ")
    texts = {
        1: "A story.\nThis work is licensed under the GNU General Public License, version 3.\nMore of the story.",
        2: f"Before the text. {mit} After it. Licensed under CC BY-NC 4.0.",
        3: "Drivers are licensed under the road act, and the software of the car is free.",
        4: None, 5: "", 6: "word", 7: "Released under the MIT License. " * 3, 8: "of the " * 50_000,
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in [*texts.items(), (1, texts[1])]], "doc_id long, text string, license string")
    found = find_licenses(docs).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [
        (1, "GPL-3.0"), (1, "GPL-3.0"), (2, "CC-BY-NC-4.0"), (2, "MIT"), (7, "MIT"), (7, "MIT"), (7, "MIT"),
    ]
    spans = {texts[r.doc_id][r.start : r.end] for r in found if r.doc_id != 2}
    assert spans == {"licensed under the GNU General Public License, version 3", "Released under the MIT License"}
    assert find_licenses(docs.limit(0)).count() == 0


def test_templates_name_themselves():
    scanner = LicenseTemplates(default_templates())
    for name, text in default_templates():
        assert [f[:2] for f in scanner.find(text, 0.8)] == [(name, 1.0)]


def test_licences_pasted_into_longer_documents():
    scanner = LicenseTemplates(default_templates())
    story = "It was a quiet morning and nobody had opened the shop yet. " * 40
    names = {"Apache-2.0", "MPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "BSD-2-Clause", "BSD-3-Clause"}
    texts = [(n, t) for n, t in default_templates() if n in names and len(t) > 1000]
    assert {n for n, _ in texts} == names
    for name, text in texts:
        assert [f[0] for f in scanner.find(f"{story}{text} {story}", 0.8)] == [name]
    notice = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
    Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""
    assert [f[0] for f in scanner.find(story + notice + story, 0.8)] == ["GPL-3.0"]

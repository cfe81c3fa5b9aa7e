"""Lexical search against scores worked out for every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tillroll.llm.posting_blocks import BlockedPostings, best_documents

SCHEMA = "doc_id long, text string, item_id string, score double"


def split(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found]


def brute_force(docs, items, k):
    counted = [(i, c, c.total()) for i, c in ((i, Counter(split(t))) for i, t in docs) if c]
    n_docs, total = len(counted), sum(n for _, _, n in counted)
    holding = Counter(w for _, c, _ in counted for w in c)
    rarity = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for w, df in holding.items()}
    out = Counter()
    for item_id, text in {i for i in items if i[1]}:
        scored = []
        for doc_id, c, n in counted:
            m = 75 + 25 * n * n_docs // total
            score = sum(rarity[w] * (1_000_000_000 * c[w] // (1000 * c[w] + 12 * m)) for w in split(text) if w in c)
            if score:
                scored.append((-score, doc_id is None, doc_id))
        scored.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        out.update((item_id, rank, d, -s) for rank, (s, _, d) in enumerate(scored[:k], 1))
    return out


@pytest.fixture(scope="module")
def tables():
    r = random.Random(11)
    words = ["".join(r.choice("abéÉB7") for _ in range(r.randrange(1, 4))) for _ in range(90)]
    prose = lambda n: r.choice([" ", "-", "\n"]).join(r.choice(words[: r.choice([5, 90])]) for _ in range(n))
    docs = [(i, prose(r.randrange(0, 60))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "... --"), (403, "a " * 4000), (None, prose(9)), docs[5], docs[5], (404, docs[5][1])]
    items = [(i, prose(r.randrange(1, 12))) for i in range(25)]
    items += [(25, None), (26, ""), (27, "absent-everywhere"), (28, "a a a B"), items[3], (None, prose(5)), (3, "b7 a"), (29, prose(300))]
    return docs, items


@pytest.mark.parametrize("group_chars", [20_000_000, 500])
def test_best_documents_are_exact(spark, tables, group_chars):
    docs, items = tables
    d = spark.createDataFrame([(i, t, "x", 1.0) for i, t in docs], SCHEMA).repartition(3)
    i = spark.createDataFrame([(i, t, 1, 2.0) for i, t in items], "item_id long, text string, doc_id int, score double")
    assert Counter(tuple(r) for r in best_documents(d, i, k=7, group_chars=group_chars).collect()) == brute_force(docs, items, 7)


def test_empty_tables(spark, tables):
    some = spark.createDataFrame(tables[0], "doc_id long, text string")
    none = some.limit(0)
    items = some.withColumnRenamed("doc_id", "item_id")
    assert best_documents(none, items).count() == best_documents(some, items.limit(0)).count() == 0


def test_summaries_bound_their_documents():
    r = np.random.default_rng(2)
    rows = [np.sort(r.choice(40, r.integers(1, 12), replace=False)) for _ in range(600)]
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in rows])))
    terms = np.concatenate(rows)
    weights = r.integers(1, 1000, len(terms))
    asked, times = np.array([1, 5, 9]), np.array([1, 3, 2])
    index = BlockedPostings(terms, weights, offsets, 40, [asked], block=8)
    dense = np.zeros((600, 40), np.int64)
    dense[np.repeat(np.arange(600), np.diff(offsets)), terms] = weights
    exact = dense[:, asked] @ times
    for t in asked.tolist():
        members, edges, keys, largest = index.blocks(t)
        assert sorted(members) == np.flatnonzero(dense[:, t]).tolist()
        limits = index._products(keys, largest, np.arange(len(edges) - 1), asked, times)
        assert all(limit == dense[members[s:e]][:, asked].max(0) @ times for limit, s, e in zip(limits, edges, edges[1:]))
    found, scores = index.search(asked, times, 10, 1)
    best = np.sort(exact)[-10]
    assert set(np.flatnonzero(exact >= best)) == set(found.tolist()) and (exact[found] == scores).all()
    assert len(index.search(asked, times, 10, int(exact.max()) + 1)[0]) == 0

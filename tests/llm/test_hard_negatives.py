"""Hard negatives against all inner products."""

import math
from collections import Counter

import numpy as np
import pytest

from tillroll.llm.hard_negatives import LOWEST, BoxTree, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id string, score int"


def brute_force(rows, anchors):
    real = {}
    for vec_id, v, label, *_ in rows:
        if None not in (vec_id, v, label) and all(x is not None and math.isfinite(x) for x in v):
            whole = (label, [math.floor(256 * x) for x in v])
            real[vec_id] = min(real.get(vec_id, whole), whole)
    score = lambda a, b: sum(x * y for x, y in zip(real[a][1], real[b][1], strict=False))
    out = Counter()
    for a in {a for a in anchors if a in real}:
        order = sorted((-score(a, b), b) for b in real if b != a)
        for s, p in [x for x in order if real[x[1]][0] == real[a][0]][:5]:
            hard = [(t, b) for t, b in order if real[b][0] != real[a][0] and 50 * -s <= 100 * -t <= 95 * -s][:3]
            out.update((a, p, rank, b, -s, -t) for rank, (t, b) in enumerate(hard, 1))
    return out


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(7)
    centres = r.normal(size=(12, 6))
    v = (centres[r.integers(0, 12, 700)] + r.normal(scale=0.3, size=(700, 6))).round(2).tolist()
    made = [(i, x, int(r.integers(0, 3)) if i % 3 else 0, "x", 1) for i, x in enumerate(v)]
    # Many copies of one vector, with and without the same label, then rows that cannot take part.
    made += [(1000 + i, v[0], i % 2, None, None) for i in range(60)]
    made += [(2000, None, 1, None, 1), (2001, v[1], None, None, 1), (None, v[1], 1, None, 1), (2002, [1.0, None], 1, None, 1)]
    made += [(2003, [float("nan")] * 6, 1, None, 1), (2004, [float("inf")] + [0.0] * 5, 1, None, 1), (2005, [0.0] * 6, 1, None, 1)]
    return made + [(2006, v[2][:4], 1, None, 1), (2007, [], 2, None, 1), (2008, v[3], 9, None, 1), made[5], (6, v[8], 2, None, 1)]


def test_hard_negatives_are_exact(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    anchors = [r[0] for r in rows if r[0] is None or r[0] % 20 == 0 or r[0] > 1990 or r[0] == 6]
    asked = spark.createDataFrame([(a, "y") for a in [*anchors, 99999]], "vec_id long, label string")
    got = Counter(tuple(r) for r in hard_negatives(vectors, asked, shard_rows=150).collect())
    assert got == brute_force(rows, anchors) and got


def test_large_components_stay_exact(spark, rows):
    large = [(i, v and [x and x * 1e5 for x in v], *rest) for i, v, *rest in rows[:300]]
    vectors = spark.createDataFrame(large, SCHEMA)
    assert Counter(tuple(r) for r in hard_negatives(vectors, vectors.filter("vec_id % 9 = 0")).collect()) == brute_force(large, range(0, 300, 9))


def test_no_vectors(spark, rows):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(none, none).collect() == []


def test_boxes_hold_one_label_and_all_their_vectors():
    r = np.random.default_rng(1)
    points, labels = r.integers(-50, 50, (3000, 3)), r.integers(0, 4, 3000)
    tree = BoxTree(np.arange(3000), labels, points, leaf=16, fan=4)
    assert len(tree.levels) > 2 and sorted(np.concatenate(tree.leaves)) == list(range(3000))
    for tile, low, high in zip(tree.leaves, *tree.levels[0][:2], strict=True):
        assert len(set(labels[tile])) == 1 and (points[tile] >= low).all() and (points[tile] <= high).all()
    low, high = np.array([[100, 500]]), np.array([[900, 600]])
    _, scores = tree.best(points[:1], labels[:1], False, low, high, 4, np.array([0]))
    exact = (points @ points[0])[labels != labels[0]]
    for w in range(2):
        inside = np.sort(exact[(exact >= low[0, w]) & (exact <= high[0, w])])[::-1][:4]
        assert [s for s in scores[0, w] if s > LOWEST] == inside.tolist()

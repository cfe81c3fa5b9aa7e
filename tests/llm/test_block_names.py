"""Exact duplicate groups against a dictionary of normalised texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tillroll.llm.block_names import exact_groups

SCHEMA = "doc_id long, text string, name string, row long, part string"


def brute_force(rows):
    texts = [re.sub(r"[\x20\x09-\x0D]", "", r[1] or "") for r in rows]
    groups = defaultdict(list)
    for (doc_id, text, *_), key in zip(rows, texts, strict=True):
        groups[key].append((-len(text or ""), doc_id is None, doc_id))
    out = Counter()
    for (doc_id, *_), key in zip(rows, texts, strict=True):
        keep = min(groups[key])[2]
        out[doc_id, keep, len(groups[key]), doc_id == keep, hashlib.sha256(key.encode()).hexdigest()] += 1
    return out


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    # Few letters, so that blocks, pairs of blocks and whole texts repeat; made up for the test.
    texts = ["".join(r.choice("ab é") for _ in range(r.choice([0, 1, 7, 8, 9, 16, 17, 40]))) for _ in range(150)]
    long = "".join(r.choice("abcdé \n") for _ in range(5000))
    texts += [None, "", " \t\n\x0b\x0c\r", " ", long, long.replace(" ", ""), long + "x", "x" + long, long[:-1]]
    texts += ["abab" * 4, "abab" * 8, "abab" * 16, "same text"] + ["same  text"] * 60
    made = [(i, t, "n", None, "p") for i, t in enumerate(texts)]
    return made + [made[3], made[3], (None, "same text", None, 1, None)]


def test_equal_texts_share_a_group(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = brute_force(rows)
    for size in (8, 4096):
        assert Counter(tuple(r) for r in exact_groups(docs, block_bytes=size).collect()) == want


def test_no_documents(spark):
    assert exact_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_runs_without_python_workers(spark, rows):
    plan = exact_groups(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan and "InPandas" not in plan

"""Exact BM25 search over posting lists that are cut into blocks of similar documents.

Documents are indexed as they are read, a few thousand at a time. A term's posting list is clustered by the
similarity of its documents, and each block stores the largest weight that any of its documents has in each term
that a question asks for together with the list's own.
The product of a question with that summary bounds every score in the block, so a block is skipped only if none of
its documents can enter the best found so far.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import read, stored

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TERM_BYTES).split()


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


class BlockedPostings:
    """Documents as sparse rows of term weights, and a posting list of blocks for each term that is asked for.

    ``terms``, ``weights`` and ``offsets`` hold the rows one after the other, terms ascending within each;
    ``questions`` are the terms of each question that may be searched.
    """

    def __init__(
        self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray, vocabulary: int, questions: list[np.ndarray], block: int = 64
    ):
        self.terms, self.weights, self.offsets, self.width, self.block = terms, weights, offsets, vocabulary, block
        self.sizes = np.diff(offsets)
        self.document = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.keys = self.document * vocabulary + terms
        by_term = np.argsort(terms, kind="stable")
        self.postings, self.heads = self.document[by_term], np.searchsorted(terms[by_term], np.arange(vocabulary + 1))
        # Documents are compared in 32 dimensions, onto which the terms are dealt.
        self.sketch = np.zeros((len(self.sizes), 32), np.float32)
        np.add.at(self.sketch, (self.document, terms * 2654435761 % 4294967296 >> 27), weights)
        self.sketch /= np.maximum(np.linalg.norm(self.sketch, axis=1, keepdims=True), 1e-9)
        largest = np.zeros(vocabulary, np.int64)
        np.maximum.at(largest, terms, weights)
        self.largest = largest
        self.questions, self.useful = questions, np.zeros(vocabulary, bool)
        self.asking: dict[int, list[int]] = defaultdict(list)
        for i, asked in enumerate(questions):
            for t in asked.tolist():
                self.asking[t].append(i)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(documents by block, block offsets, summary keys, summary weights) of a term's posting list."""
        if term not in self.lists:
            members = self.postings[self.heads[term] : self.heads[term + 1]]
            centres = self.sketch[members[:: self.block]]
            nearest = (self.sketch[members] @ centres.T).argmax(1)
            order = np.argsort(nearest, kind="stable")
            members, cluster = members[order], nearest[order]
            # A cluster larger than a block is cut.
            place = np.arange(len(members)) - np.searchsorted(cluster, cluster)
            edges = np.flatnonzero(place % self.block == 0)
            number = np.repeat(np.arange(len(edges)), np.diff(np.append(edges, len(members))))
            rows = _ranges(self.offsets[members], self.sizes[members])
            partners = np.concatenate([self.questions[q] for q in self.asking[term]])
            self.useful[partners] = True
            chosen = self.useful[self.terms[rows]]
            self.useful[partners] = False
            rows, keys = rows[chosen], np.repeat(number, self.sizes[members])[chosen] * self.width
            keys += self.terms[rows]
            by_key = np.argsort(keys, kind="stable")
            keys = keys[by_key]
            first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            self.lists[term] = members, np.append(edges, len(members)), keys[first], np.maximum.reduceat(self.weights[rows][by_key], first)
        return self.lists[term]

    def _products(self, keys: np.ndarray, weights: np.ndarray, rows: np.ndarray, asked: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Inner product of each sparse row with a question's ``asked`` terms."""
        out, step = np.zeros(len(rows), np.int64), max(2_000_000 // len(asked), 1)
        for s in range(0, len(rows), step):
            wanted = rows[s : s + step, None] * self.width + asked
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            out[s : s + step] = (np.where(keys[at] == wanted, weights[at], 0) * times).sum(1)
        return out

    def search(self, asked: np.ndarray, times: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) with every document that is among the ``k`` best here and scores ``least`` or more.

        Lists are read from the one that can add most. Documents that occur only in the lists still unread score
        at most the sum of what these can add, so reading ends when that sum is too small.
        """
        most = self.largest[asked] * times
        order = np.argsort(-most, kind="stable")
        rest = np.cumsum(most[order][::-1])[::-1]
        seen = np.zeros(len(self.sizes), bool)
        found, scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for term, bound in zip(asked[order].tolist(), rest.tolist(), strict=True):
            if bound < least:
                break
            members, edges, keys, weights = self.blocks(term)
            limits = self._products(keys, weights, np.arange(len(edges) - 1), asked, times)
            opened = np.flatnonzero(limits >= least)
            new = members[_ranges(edges[opened], np.diff(edges)[opened])]
            new = new[~seen[new]]
            if not len(new):
                continue
            seen[new] = True
            found.append(new)
            scores.append(self._products(self.keys, self.weights, new, asked, times))
            all_scores = np.concatenate(scores)
            if len(all_scores) >= k:
                least = max(least, int(np.partition(all_scores, -k)[-k]))
        found, scores = np.concatenate(found), np.concatenate(scores)
        return found[scores >= least], scores[scores >= least]


def _search_items(counted: DataFrame, items: list[tuple[int, bytes]], number: dict[bytes, int], documents: int, total: int, k: int) -> DataFrame:
    """The ``k`` best documents of each item in each partition of ``counted``."""
    holding = dict(counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    rarity = np.zeros(len(number), np.int64)
    for t, df in holding.items():
        rarity[t] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    questions = []
    for i, text in items:
        times = Counter(number[t] for t in terms(text))
        asked = np.array(sorted(t for t in times if rarity[t]), np.int64)
        if len(asked):
            questions.append((i, asked, np.array([times[t] for t in asked.tolist()]) * rarity[asked]))
    shared = counted.sparkSession.sparkContext.broadcast(questions)
    width = len(number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked_terms = [asked for _, asked, _ in shared.value]
        best: list[list[tuple[int, int]]] = [[] for _ in asked_terms]
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, length = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            rows, times = batch.column(2), batch.column(3).flatten().to_numpy().astype(np.int64)
            offsets = np.concatenate(([0], np.cumsum(rows.value_lengths().to_numpy()))).astype(np.int64)
            m = np.repeat(np.array([75 + 25 * n * documents // total for n in length], np.int64), np.diff(offsets))
            index = BlockedPostings(rows.flatten().to_numpy().astype(np.int64), 1_000_000_000 * times // (1000 * times + 12 * m), offsets, width, asked_terms)
            for q, (_, asked, weight) in enumerate(shared.value):
                least = -best[q][k - 1][0] if len(best[q]) >= k else 1
                found, scores = index.search(asked, weight, k, least)
                if len(found):
                    best[q] = sorted([*best[q], *((-s, ids[d]) for d, s in zip(found.tolist(), scores.tolist(), strict=True))], key=_by_score)[:k]
        rows = [(shared.value[q][0], d, -s) for q, hits in enumerate(best) for s, d in hits]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["item_id", "doc_id", "score"])

    return counted.mapInArrow(run, "item long, doc_id long, score long")


def _by_score(hit: tuple[int, int | None]) -> tuple[int, bool, int]:
    """Best first, ties by id with NULL last."""
    return hit[0], hit[1] is None, hit[1] or 0


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, group_chars: int = 20_000_000) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents of ``docs`` with the highest BM25 scores per row of ``items``.

    Scores are whole numbers, and the result is exact. Equal scores are ordered by ``doc_id``; NULL ids come last.
    NULL and empty texts have no terms: such documents are never found, and such items find none. Of items repeated
    with the same ``item_id`` and text one counts; rows repeating a document are ranked each. Only the ids and
    ``text`` are read from either table, and an empty one gives an empty result.

    Items are searched in groups of about ``group_chars`` characters, which bounds what each task holds beside its
    documents; every group reads all documents.
    """
    spark = docs.sparkSession
    asked = items.select(F.col("item_id"), F.col("text").cast("string").alias("text")).filter("text is not null").distinct()
    groups = -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // group_chars)
    results = []
    for group in range(groups):
        mine = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).orderBy("item_id", "text").collect()
        texts = [(i, r["text"].encode()) for i, r in enumerate(mine)]
        number = {t: i for i, t in enumerate(sorted({t for _, text in texts for t in terms(text)}))}
        if not number:
            continue
        counted = stored(_count_terms(docs, number), "term-counts")
        documents, total = counted.agg(F.count("*"), F.sum("n_terms")).first()
        if not documents:
            continue
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(mine)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        results.append(_search_items(counted, texts, number, documents, total, k).join(names, "item").select("item", "item_id", "doc_id", "score", F.lit(group).alias("group")))
    if not results:
        return spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    rank = F.row_number().over(Window.partitionBy("group", "item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").filter(F.col("rank") <= k)


def _count_terms(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, terms, times) of each document with a term; ``terms`` are those that ``number`` holds."""
    shared = docs.sparkSession.sparkContext.broadcast(number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.get
        for batch in batches:
            ids, length, found, times, sizes = [], [], [], [], [0]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                words = terms(text.as_py())
                if not words:
                    continue
                numbers = np.fromiter((known(w, -1) for w in words), np.int64, len(words))
                which, often = np.unique(numbers[numbers >= 0], return_counts=True)
                ids.append(doc_id)
                length.append(len(words))
                found.append(which)
                times.append(often)
                sizes.append(sizes[-1] + len(which))
            lists = [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *a]), pa.int64())) for a in (found, times)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(length, pa.int64()), *lists], ["doc_id", "n_terms", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_terms long, terms array<long>, times array<long>")


def lexical_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return best_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), k=20)

"""Pack documents into fixed windows of tokens, next to documents that use the same vocabulary.

Documents are encoded once and then sorted, over the whole corpus, by their most telling tokens, so that those on one
subject lie together wherever they were stored. The sorted documents are read in shards of about 250,000 tokens. Each
shard has a BM25 inverted index; the document that opens a window is its query, and the best neighbours not yet
used fill the rest of the window. A document that does not fit is cut and its rest opens the next window, so windows
are full.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import load_tokens, text_slices
from tillroll.llm.common import read, stored

END_OF_DOCUMENT = 1
SHARD_TOKENS = 250_000
# Where the vocabulary's byte-level pre-tokeniser cuts a text: contractions, words, numbers, marks, white space.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def special_tokens(path: str) -> dict[str, int]:
    """Names and ids of the tokens that a ``tokenizers`` JSON file finds in a text before all others."""
    with open(path, encoding="utf-8") as f:
        return {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}


def telling_tokens(ids: np.ndarray, n: int = 3) -> list[int]:
    """The ``n`` tokens that say most about a document's subject, best first; -1 where there are fewer.

    Tokens have ids by their rank in general text, so by Zipf's law the logarithm of an id stands for its rarity.
    """
    tokens, times = np.unique(ids, return_counts=True)
    weight = (1 + np.log(times)) * np.log(np.maximum(tokens / 256, 1))
    best = tokens[np.argsort(-weight, kind="stable")[:n]].tolist()
    return best + [-1] * (n - len(best))


class LexicalIndex:
    """BM25 postings of one shard. Terms in over half of its documents say nothing and have no postings."""

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, k1: float = 1.2, b: float = 0.75):
        sizes = np.diff(offsets)
        self.documents = n = len(sizes)
        keys = ids.astype(np.int64) * n + np.repeat(np.arange(n), sizes)
        keys.sort()
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
        often = np.diff(np.append(first, len(keys)))
        term, self.document = np.divmod(keys[first], n)
        heads = np.flatnonzero(np.concatenate(([True], term[1:] != term[:-1]))) if len(term) else first
        spread = np.diff(np.append(heads, len(term)))
        rarity = np.repeat(np.log((n - spread + 0.5) / (spread + 0.5)), spread)
        norm = k1 * (1 - b + b * sizes / max(sizes.mean(), 1))
        self.weight = rarity * often * (k1 + 1) / (often + norm[self.document])
        useful = np.flatnonzero((2 * spread < n) & (spread > 1))
        self.starts, self.ends = heads[useful], heads[useful] + spread[useful]
        which = np.repeat(np.arange(len(useful)), spread[useful])
        at = np.concatenate([np.arange(s, e) for s, e in zip(self.starts, self.ends, strict=True)] or [np.empty(0, np.int64)])
        order = np.argsort(self.document[at], kind="stable")
        self.terms = which[order]
        self.term_offsets = np.searchsorted(self.document[at][order], np.arange(n + 1))

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every document for the terms of document ``seed``."""
        terms = self.terms[self.term_offsets[seed] : self.term_offsets[seed + 1]]
        if not len(terms):
            return np.zeros(self.documents)
        spans = list(zip(self.starts[terms].tolist(), self.ends[terms].tolist(), strict=True))
        documents = np.concatenate([self.document[s:e] for s, e in spans])
        return np.bincount(documents, np.concatenate([self.weight[s:e] for s, e in spans]), self.documents)


def pack_shard(sizes: np.ndarray, index: LexicalIndex, window: int) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of each piece.

    Neighbours are placed whole while they fit, best first; the best of the others is then cut to fill up. When
    the shard is used up, the last, partly filled window is split into sequences whose lengths are powers of two.
    """
    left, unused = sizes.astype(np.int64), np.ones(len(sizes), bool)
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence = filled = following = 0
    waiting: int | None = None

    def place(d: int) -> None:
        nonlocal filled
        length = min(int(left[d]), window - filled)
        pieces.append((d, int(sizes[d] - left[d]), length, sequence, filled))
        left[d] -= length
        filled += length
        unused[d] = False

    while True:
        while waiting is None and following < len(left):
            if unused[following]:
                waiting = following
            following += 1
        if waiting is None:
            break
        seed, waiting = waiting, None
        place(seed)
        if filled < window and unused.any():
            free = np.flatnonzero(unused)
            ranked = free[np.argsort(-index.scores(seed)[free], kind="stable")]
            at = 0
            while len(fits := np.flatnonzero(left[ranked[at:]] <= window - filled)) and filled < window:
                at += int(fits[0]) + 1
                place(int(ranked[at - 1]))
            rest = ranked[unused[ranked]]
            if filled < window and len(rest):
                seed = int(rest[0])
                place(seed)
        if filled == window:
            sequence, filled = sequence + 1, 0
            waiting = seed if left[seed] else None
    if not filled:
        return pieces

    last = [p for p in pieces if p[3] == sequence]
    pieces = pieces[: len(pieces) - len(last)]
    room = offset = 0
    for d, start, length, _, _ in last:
        while length:
            if not room:
                sequence, offset = sequence + (offset > 0), 0
                room = 1 << (filled.bit_length() - 1)
                filled -= room
            part = min(length, room)
            pieces.append((d, start, part, sequence, offset))
            start, length, room, offset = start + part, length - part, room - part, offset + part
    return pieces


def encoded_documents(docs: DataFrame, tokens: list[bytes], special: dict[str, int], width: str) -> DataFrame:
    """(doc_id, ids, first, second, third) per row of ``docs``: its ids as numbers of type ``width`` and its most
    telling tokens."""
    shared = docs.sparkSession.sparkContext.broadcast((tokens, special))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, special = shared.value
        encoding = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens=special)
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for s, e in text_slices(texts):
                ids = [encoding.encode_to_numpy(t, allowed_special="all") for t in texts[s:e]]
                keys = np.array([telling_tokens(x) for x in ids], np.int32).T
                columns = [batch.column(0)[s:e], pa.array([x.astype(width).tobytes() for x in ids], pa.binary()), *map(pa.array, keys)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "first", "second", "third"])

    return docs.selectExpr("cast(doc_id as long)", "cast(text as string)").mapInArrow(run, "doc_id long, ids binary, first int, second int, third int")


def pack_documents(docs: DataFrame, window: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset) per piece of a document of ``docs``.

    Every document's ids, followed by the end-of-document id, lie in exactly one piece each; ``ids`` are
    little-endian unsigned 32-bit integers. Sequences hold ``window`` ids, but for the last few of each shard,
    whose lengths are powers of two. NULL and empty texts consist of the end-of-document id. Repeated rows are
    packed as often as they occur, and equal scores fill windows in reading order. The name of a special token in a text
    gives that token's id. Columns other than ``doc_id`` and ``text`` are not read. ``vocabulary`` is a ``tokenizers``
    file and defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.

    Documents with the same telling tokens are told apart by id and length, so that many of them spread over
    several tasks.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens, special = load_tokens(path), special_tokens(path)
    width, size = ("<u2", 2) if max(len(tokens) - 1, *special.values()) < 1 << 16 else ("<u4", 4)
    encoded = stored(encoded_documents(docs, tokens, special, width), "encoded")
    order = ["first", "second", "third", F.octet_length("ids"), "doc_id"]
    together = encoded.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids")
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        for batch in batches:
            texts = [x or b"" for x in batch.column(1).to_pylist()]
            for s, e in text_slices(texts, size * SHARD_TOKENS):
                ids = np.frombuffer(b"".join(texts[s:e]), width)
                offsets = np.concatenate(([0], np.cumsum([len(x) // size for x in texts[s:e]])))
                index = LexicalIndex(ids, offsets)
                ids = np.insert(ids, offsets[1:], END_OF_DOCUMENT)
                offsets = offsets + np.arange(len(offsets))
                sizes = np.diff(offsets)
                d, start, length, at, offset = np.array(pack_shard(sizes, index, window), np.int64).reshape(-1, 5).T
                raw, begin = ids.astype("<u4").tobytes(), 4 * (offsets[d] + start)
                parts = [raw[a:b] for a, b in zip(begin.tolist(), (begin + 4 * length).tolist(), strict=True)]
                columns = [batch.column(0)[s:e].take(pa.array(d)), start, length, pa.array(parts, pa.binary()), sizes[d], at + sequence, offset]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)
                sequence += int(at.max()) + 1

    shape = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return together.mapInArrow(run, shape)


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed corpus, with a checksum of its ids."""
    packed = pack_documents(read(spark, tables_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

"""Byte-level BPE encoding and decoding in whole batches of texts.

A text is first cut into pieces (contractions, words, numbers, marks, white space). The cuts come from a small
automaton run over arrays of codepoint classes: each character is a transition function, functions compose
associatively, so the states of all characters follow from a blocked scan over a composition table, without a
regular expression. Pieces are then merged by rank; merged pieces are cached, since most pieces repeat.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

# Classes of characters as the automaton reads them. White space is told apart by what follows it.
LETTER, NUMBER, MARK, QUOTE_1, QUOTE_2, BLANKS, JOINER, LONE_BLANK, START = range(9)
# States after a character: inside a run of one class, after a blank that joins the next piece, inside white
# space, after a finished piece, and with one or two letters of a contraction still to come.
IN_LETTERS, IN_NUMBERS, IN_MARKS, JOINING, IN_BLANKS, DONE, ONE_MORE, TWO_MORE = range(8)


def _step(state: int, kind: int) -> tuple[int, bool]:
    """(next state, whether the character begins a piece)."""
    runs = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, MARK: IN_MARKS, QUOTE_1: IN_MARKS, QUOTE_2: IN_MARKS, BLANKS: IN_BLANKS}
    if kind == LETTER and state in (ONE_MORE, TWO_MORE):
        return (DONE if state == ONE_MORE else ONE_MORE), False
    if kind in runs and (state == runs[kind] or (state == JOINING and kind != BLANKS)):
        return runs[kind], False
    after = {QUOTE_1: ONE_MORE, QUOTE_2: TWO_MORE, JOINER: JOINING, LONE_BLANK: DONE, START: DONE}
    return after.get(kind, runs.get(kind, DONE)), True


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Composition table of all transition functions that can arise, their values, and where pieces begin."""
    basic = [tuple(_step(s, k)[0] for s in range(8)) for k in range(9)]
    known = list(dict.fromkeys(basic))
    ids = {f: i for i, f in enumerate(known)}
    for f in known:
        for g in basic:
            both = tuple(g[x] for x in f)
            if both not in ids:
                ids[both] = len(known)
                known.append(both)
    compose = np.array([[ids[tuple(g[x] for x in f)] for g in known] for f in known], np.uint8)
    begins = np.array([[_step(s, k)[1] for k in range(9)] for s in range(8)])
    return compose, np.array(known, np.uint8), begins


@cache
def _function_of_class() -> np.ndarray:
    known = [tuple(f) for f in _automaton()[1].tolist()]
    return np.array([known.index(tuple(_step(s, k)[0] for s in range(8))) for k in range(9)], np.uint8)


@cache
def _codepoint_classes() -> np.ndarray:
    """LETTER, NUMBER, BLANKS or MARK for every codepoint, in the Unicode version that tiktoken knows."""
    table = np.full(0x110000, MARK, np.uint8)
    single = {bytes([i]): i for i in range(256)}
    patterns = ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", BLANKS))
    classes = [(tiktoken.Encoding("class", pat_str=p, mergeable_ranks=single, special_tokens={}), kind) for p, kind in patterns]
    # A few thousand at a time; surrogates are no characters, and ranges beginning with them end with them.
    for start in range(0, 0x110000, 0x800):
        if start == 0xD800:
            continue
        some = "".join(map(chr, range(start, start + 0x800)))
        for members, kind in classes:
            table[np.frombuffer(members.decode(members.encode_ordinary(some)).encode("utf-32-le"), np.uint32)] = kind
    return table


def _scan(functions: np.ndarray, block: int = 512) -> np.ndarray:
    """The automaton's state after each character, starting from DONE."""
    compose, values, _ = _automaton()
    n, size = len(functions), len(compose)
    flat = compose.ravel()
    rows = -(-n // block)
    padded = np.zeros(rows * block, np.uint8)
    padded[:n] = functions
    steps = padded.reshape(rows, block).T.copy()
    for k in range(1, block):
        steps[k] = flat[steps[k - 1].astype(np.intp) * size + steps[k]]
    whole, reach = steps[-1].copy(), 1
    while reach < rows:
        whole[reach:] = flat[whole[:-reach].astype(np.intp) * size + whole[reach:]]
        reach *= 2
    entry = np.full(rows, DONE, np.intp)
    entry[1:] = values[whole[:-1], DONE]
    return values.ravel()[steps.astype(np.intp) * 8 + entry].T.ravel()[:n]


def piece_starts(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts joined, the index where each piece begins, and the index where each text begins."""
    joined = "".join(texts)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    if not joined:
        return joined, np.empty(0, np.int64), bounds
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _codepoint_classes()[points]
    last = np.zeros(len(points) + 1, bool)
    last[bounds[1:]] = True
    followed = np.empty(len(points), bool)
    followed[:-1] = kind[1:] != BLANKS
    followed[-1] = False
    followed &= ~last[1:]
    ends_run = np.flatnonzero((kind == BLANKS) & followed)
    quotes = np.flatnonzero(points == ord("'"))
    for width, endings in ((1, ("s", "t", "m", "d")), (2, ("re", "ve", "ll"))):
        at = quotes[quotes + width < len(points)]
        hit = np.zeros(len(at), bool)
        for e in endings:
            hit |= np.all([points[at + 1 + i] == ord(c) for i, c in enumerate(e)], axis=0)
        hit &= ~np.any([last[at + 1 + i] for i in range(width)], axis=0)
        kind[at[hit]] = QUOTE_1 if width == 1 else QUOTE_2
    kind[ends_run] = np.where(points[ends_run] == 32, JOINER, LONE_BLANK)

    # A text's first character must not continue the text before it, so each text gets a START of its own.
    filled = bounds[:-1][lengths > 0]
    with_starts = np.insert(kind, filled, START)
    states = _scan(_function_of_class()[with_starts])
    begins = np.ones(len(states), bool)
    begins[1:] = _automaton()[2][states[:-1], with_starts[1:]]
    return joined, np.flatnonzero(begins[with_starts != START]), bounds


class ByteBPE:
    """Encoder for one vocabulary, given as the list of token bytes in rank order."""

    def __init__(self, tokens: list[bytes], max_cached: int = 150_000):
        self.ranks = {t: i for i, t in enumerate(tokens)}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.none = len(tokens)
        self.pairs = {
            (self.ranks[t[:k]], self.ranks[t[k:]]): i
            for i, t in enumerate(tokens) for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks
        }
        self._tables = self._hash_pairs()
        self.cached: dict[str, bytes] = {}
        self.max_cached = max_cached

    def _hash_pairs(self) -> list[tuple[np.ndarray, np.ndarray, int]]:
        """Tables from hashed pair to merged token; pairs that collide in one table go to the next."""
        keys = np.array([a * self.none + b for a, b in self.pairs], np.uint64)
        merged = np.fromiter(self.pairs.values(), np.int64, len(self.pairs))
        tables, bits = [], 20
        while len(keys):
            slots = self._slots(keys, bits)
            table_keys, table_values = np.full(1 << bits, -1, np.int64).view(np.uint64), np.full(1 << bits, self.none, np.int64)
            table_keys[slots], table_values[slots] = keys, merged
            tables.append((table_keys, table_values, bits))
            left = table_keys[slots] != keys
            keys, merged, bits = keys[left], merged[left], max(bits - 3, 8)
        return tables

    @staticmethod
    def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.intp)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Token that each pair merges to, or ``none``; a token's id is also its rank."""
        keys = (left * self.none + right).view(np.uint64)
        out = np.full(len(keys), self.none, np.int64)
        for table_keys, values, bits in self._tables:
            slots = self._slots(keys, bits)
            np.copyto(out, values[slots], where=table_keys[slots] == keys)
        return out

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge one long piece with a heap of candidate pairs, lowest rank and then leftmost first."""
        ids: list[int] = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        n = len(ids)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(m, i, ids[i], ids[i + 1]) for i in range(n - 1) if (m := self.pairs.get((ids[i], ids[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            m, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = m, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n and (found := self.pairs.get((ids[x], ids[y]))) is not None:
                    heapq.heappush(heap, (found, x, ids[x], ids[y]))
        return [x for x in ids if x >= 0]

    def _merge_many(self, pieces: list[bytes]) -> list[bytes]:
        """Merge many pieces at once: each round applies every piece's lowest-ranked, leftmost pair."""
        done: list[bytes] = [b""] * len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), sizes)
        while len(ids):
            merged = np.full(len(ids), self.none, np.int64)
            inside = np.flatnonzero(piece[:-1] == piece[1:])
            merged[inside] = self._merged(ids[inside], ids[inside + 1])
            heads = np.flatnonzero(np.concatenate(([True], piece[1:] != piece[:-1])))
            least = np.minimum.reduceat(merged, heads)
            counts = np.diff(np.append(heads, len(ids)))
            finished = np.repeat(least == self.none, counts)
            if finished.any():
                out = ids[finished].astype("<u4").tobytes()
                over = np.flatnonzero(least == self.none)
                ends = 4 * np.cumsum(counts[over])
                for p, s, e in zip(piece[heads[over]].tolist(), (ends - 4 * counts[over]).tolist(), ends.tolist(), strict=True):
                    done[p] = out[s:e]
            at = np.flatnonzero((merged == np.repeat(least, counts)) & ~finished)
            at = at[np.concatenate(([True], piece[at[1:]] != piece[at[:-1]]))] if len(at) else at
            ids[at] = merged[at]
            stay = ~finished
            stay[at + 1] = False
            ids, piece = ids[stay], piece[stay]
        return done

    def _learn(self, new: list[str]) -> None:
        raw = [p.encode("utf-8", "replace") for p in new]
        short = []
        for text, piece in zip(new, raw, strict=True):
            if (whole := self.ranks.get(piece)) is not None:
                self.cached[text] = whole.to_bytes(4, "little")
            elif len(piece) > 64:
                self.cached[text] = np.array(self._merge_long(piece), "<u4").tobytes()
            else:
                short.append((text, piece))
        for part in range(0, len(short), 100_000):
            some = short[part : part + 100_000]
            self.cached.update(zip([t for t, _ in some], self._merge_many([p for _, p in some]), strict=True))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and the offsets where each text's ids begin (one more than texts)."""
        joined, starts, bounds = piece_starts(texts)
        cuts = starts.tolist()
        pieces = [joined[s:e] for s, e in zip(cuts, [*cuts[1:], len(joined)], strict=True)] if cuts else []
        new = set(pieces).difference(self.cached)
        if len(self.cached) + len(new) > self.max_cached:
            self.cached, new = {}, set(pieces)
        self._learn(list(new))
        encoded = list(map(self.cached.__getitem__, pieces))
        ids = np.frombuffer(b"".join(encoded), "<u4")
        ends = np.concatenate(([0], np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded))) // 4))
        return ids, ends[np.searchsorted(starts, bounds)]


def decode(tokens: list[bytes], ids: np.ndarray, part: int = 100_000) -> bytes:
    """The bytes that ``ids`` stand for, given the token bytes in rank order."""
    return b"".join([b"".join([tokens[i] for i in ids[s : s + part].tolist()]) for s in range(0, len(ids), part)])


def load_tokens(path: str) -> list[bytes]:
    """Token bytes in rank order from a ``.tiktoken`` rank file or a byte-level ``tokenizers`` JSON file."""
    if path.endswith(".json"):
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        # Printable bytes stand for themselves there, the others for characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ordered = sorted(vocabulary, key=vocabulary.get)
        return [bytes(byte_of[c] for c in t) for t in ordered if all(c in byte_of for c in t) and t != "<|endoftext|>"]
    with open(path, "rb") as f:
        lines = [line.split() for line in f if line.strip()]
    return [base64.b64decode(token) for token, _ in sorted(lines, key=lambda x: int(x[1]))]


_WORKER: dict[int, ByteBPE] = {}


def worker_encoder(tokens: list[bytes]) -> ByteBPE:
    """One encoder per Python worker, so that its cache lasts from task to task."""
    key = hash(tuple(tokens))
    if key not in _WORKER:
        _WORKER.clear()
        _WORKER[key] = ByteBPE(tokens)
    return _WORKER[key]


def text_slices(texts: list[str] | list[bytes], limit: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` characters or bytes in all, at least one text each."""
    first = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > limit:
            yield first, i
            first, size = i, 0
        size += len(t)
    if first < len(texts):
        yield first, len(texts)


def shared_tokens(spark: SparkSession, vocabulary: str | None = None) -> Broadcast[list[bytes]]:
    """The vocabulary, read where the job is submitted and sent to the tasks; a file of about a megabyte.

    ``vocabulary`` is a path; unless given, ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``.
    """
    return spark.sparkContext.broadcast(load_tokens(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, ids) per row of ``docs``, the ids as little-endian unsigned 32-bit integers in one binary value.

    NULL texts count as empty and give no ids. Texts are encoded whole, as ordinary text: the name of a special
    token in a text is not one. Columns other than ``doc_id`` and ``text`` are not read.
    """
    tokens = shared_tokens(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokens.value)
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for s, e in text_slices(texts):
                ids, offsets = encoder.encode(texts[s:e])
                raw, at = ids.tobytes(), (4 * offsets).tolist()
                each = pa.array([raw[a:b] for a, b in zip(at, at[1:], strict=False)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0)[s:e], each], ["doc_id", "ids"])

    return docs.selectExpr("cast(doc_id as long)", "cast(text as string)").mapInArrow(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) per row of (doc_id, ids): the bytes that the ids stand for."""
    tokens = shared_tokens(encoded.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            decoded = [decode(tokens.value, np.frombuffer(x or b"", "<u4")) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")

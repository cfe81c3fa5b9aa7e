"""Remove every byte that lies in a long string occurring more than once in the corpus.

Equal strings must meet before they can be sorted next to each other, and moving every suffix would move the
corpus hundreds of times over. So each window of ``length`` bytes names one anchor, its gram with the smallest
hash: equal windows name equal anchors at the same place. Only anchors are exchanged. Where the whole
surroundings of an anchor repeat, all its windows do. Where they repeat in part, the suffixes that begin at the
anchors, and the reversed text before them, are put in order by deep-shallow sorting, and the common prefixes
of neighbours tell exactly which windows are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read, stored
from tillroll.llm.deep_shallow import deep_shallow_sort

# Texts are hashed in parts of this many bytes, which bounds a task's memory whatever a text's length.
PART = 200_000


def _gram(length: int) -> int:
    """Bytes of the grams by which windows of ``length`` bytes are found."""
    return length // 2


@cache
def _hash_tables(seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random odd values of bytes, powers of an odd base and powers of its inverse, modulo 2^64."""
    rng = np.random.default_rng(seed)
    base = int(rng.integers(1 << 40, 1 << 60)) * 8 + 5
    size = 2 * PART + 8192

    def powers(of: int) -> np.ndarray:
        out = np.full(size, of, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    values = rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return values, powers(base), powers(pow(base, -1, 1 << 64))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """Hash of data[start:end] for each pair, from one running sum."""
    values, powers, inverse = _hash_tables(seed)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[: len(data)], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverse[starts]


def find_anchors(texts: list[bytes], first: np.ndarray, windows: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, position, gram hash, hash of surroundings, bytes before, bytes after) of all anchors.

    Windows of ``length`` bytes begin at ``first`` to ``first + windows - 1`` in each text. The surroundings are
    all bytes of windows that could name the anchor, cut off at the ends of the text.
    """
    gram_size = _gram(length)
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    begins = ends - sizes
    span = length - gram_size + 1
    count = len(data) - length + 1
    if count <= 0 or not (windows > 0).any():
        return tuple(np.empty(0, np.int64) for _ in range(6))
    at = np.arange(count + span - 1)
    grams = _hashes(data, at, at + gram_size, 1)
    # The position in the low bits finds the smallest hash's place and lets the leftmost win a tie.
    keys = ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(24) << np.uint64(24)) | at.astype(np.uint64)
    rows = np.full((-(-len(keys) // span), span), np.iinfo(np.uint64).max)
    rows.ravel()[: len(keys)] = keys
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()[:count]
    behind = np.minimum.accumulate(rows, axis=1).ravel()[span - 1 : span - 1 + count]
    named = (np.minimum(ahead, behind) & np.uint64((1 << 24) - 1)).astype(np.int64)

    change = np.zeros(count + 1, np.int64)
    some = windows > 0
    np.add.at(change, (begins + first)[some], 1)
    np.add.at(change, (begins + first + windows)[some], -1)
    named = named[np.cumsum(change[:-1]) > 0]
    p = named[np.concatenate(([True], named[1:] != named[:-1]))]
    text = np.searchsorted(ends, p, side="right")
    before = np.minimum(p - begins[text], length - gram_size)
    after = np.minimum(ends[text] - p, length)
    around = _hashes(data, p - before, p + after, 2) ^ (before * 1_000_003 + after).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return text, p - begins[text], grams[p].view(np.int64), around.view(np.int64), before, after


def _parts(texts: list[bytes], length: int) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Batches of whole texts and of overlapping parts of long texts: data, text, offset, first window, windows."""
    batch: list[tuple[bytes, int, int, int, int]] = []
    size = 0
    for i, raw in enumerate(texts):
        for start in range(0, max(len(raw) - length + 1, 0), PART):
            low, stop = max(start - length, 0), min(start + PART, len(raw) - length + 1)
            part = raw[low : stop + 2 * length]
            if size + len(part) > 2 * PART:
                yield _columns(batch)
                batch, size = [], 0
            batch.append((part, i, low, start - low, stop - start))
            size += len(part)
    if batch:
        yield _columns(batch)


def _columns(batch: list[tuple[bytes, int, int, int, int]]) -> tuple:
    return [b[0] for b in batch], *(np.array([b[k] for b in batch], np.int64) for k in range(1, 5))


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """Anchors of all texts; a row of ``docs`` is known by its ``id`` and a hash ``mark`` of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = batch.column(0), batch.column(1)
            last: dict[int, int] = {}
            for data, texts, offsets, first, windows in _parts([t or b"" for t in batch.column(2).to_pylist()], length):
                part, p, gram, around, before, after = find_anchors(data, first, windows, length)
                text, p = texts[part], p + offsets[part]
                fresh = np.ones(len(p), bool)
                for i in np.flatnonzero((windows == PART) | (offsets > 0)).tolist():
                    # Neighbouring parts of a long text may both name the anchor at their border.
                    mine, long_text = np.flatnonzero(part == i), int(texts[i])
                    fresh[mine] = p[mine] > last.get(long_text, -1)
                    last[long_text] = int(p[mine[-1]])
                text = pa.array(text[fresh])
                columns = [ids.take(text), marks.take(text), *(pa.array(c[fresh]) for c in (p, gram, around))]
                columns += [pa.array(c[fresh].astype(np.int32)) for c in (before, after)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "mark", "p", "gram", "around", "before", "after"])

    shape = "id long, mark int, p long, gram long, around long, before int, after int"
    return docs.select("id", "mark", F.col("text").cast("binary")).mapInArrow(run, shape)


def equal_windows(grams: np.ndarray, before: list[bytes], after: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each anchor, the runs of windows that another anchor of the same gram has too.

    ``grams`` come in groups. ``before`` are the reversed bytes before each anchor, ``after`` those behind its
    gram. A run (a, b) stands for windows beginning a to b bytes before the anchor. A window reaching ``a`` bytes
    back is shared by anchors that agree on ``a`` bytes before and ``length - a`` from the anchor on, so both
    orders are cut where neighbours agree on less, and the anchors counted that lie in the same pieces of both.
    """
    n, reach = len(grams), length - _gram(length)
    heads = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1]))).tolist() if n else []
    order, prefix = np.empty((2, n), np.int64), np.empty((2, n), np.int64)
    for side, texts in enumerate((before, after)):
        for s, e in zip(heads, [*heads[1:], n], strict=True):
            place, agreed = zip(*deep_shallow_sort(texts[s:e]), strict=True)
            order[side, s:e], prefix[side, s:e] = place, agreed
            order[side, s:e] += s
            prefix[side, s] = -1
    sizes = [np.fromiter(map(len, texts), np.int64, n) for texts in (before, after)]
    shared = np.zeros((n, reach + 2), bool)
    piece = np.empty((2, n), np.int64)
    for a in range(reach + 1):
        for side, needed in ((0, a), (1, reach - a)):
            piece[side, order[side]] = np.cumsum(prefix[side] < needed)
        fits = np.flatnonzero((sizes[0] >= a) & (sizes[1] >= reach - a))
        both = piece[0, fits] * (n + 1) + piece[1, fits]
        by = np.argsort(both)
        equal = both[by[1:]] == both[by[:-1]]
        shared[fits[by[1:][equal]], a] = True
        shared[fits[by[:-1][equal]], a] = True
    edges = np.diff(np.pad(shared, ((0, 0), (1, 0))).astype(np.int8), axis=1)
    rows, starts = np.nonzero(edges == 1)
    stops = np.nonzero(edges == -1)[1] - 1
    runs: list[list[tuple[int, int]]] = [[] for _ in range(n)]
    for r, a, b in zip(rows.tolist(), starts.tolist(), stops.tolist(), strict=True):
        runs[r].append((a, b))
    return runs


SPANS = "id long, mark int, start long, end long"


def _sorted_spans(edges: DataFrame, length: int, together: int = 20_000) -> DataFrame:
    """Repeated spans at anchors whose surroundings repeat in part.

    All anchors of a gram reach one task in a row, which sorts about ``together`` anchors of whole grams at a time.
    """

    def solve(parts: list[pd.DataFrame]) -> pd.DataFrame:
        f = pd.concat(parts).drop_duplicates(["gram", "around"])
        runs = equal_windows(f["gram"].to_numpy(), f["head"].tolist(), f["tail"].tolist(), length)
        rows = zip(f["id"], f["mark"], f["p"], f["times"] == 1, runs, strict=True)
        out = [(i, m, p - b, p - a + length) for i, m, p, single, mine in rows if single for a, b in mine]
        return pd.DataFrame(out, columns=["id", "mark", "start", "end"])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        rows = 0
        for f in frames:
            if not len(f):
                continue
            grams = f["gram"].to_numpy()
            last = int(np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))[-1])
            if last or (waiting and waiting[-1]["gram"].iloc[-1] != grams[0]):
                waiting, rows = [*waiting, f.iloc[:last]], rows + last
                if rows >= together:
                    yield solve(waiting)
                    waiting, rows = [], 0
            waiting, rows = [*waiting, f.iloc[last:]], rows + len(f) - last
        if waiting:
            yield solve(waiting)

    return edges.repartition("gram").sortWithinPartitions("gram").mapInPandas(run, SPANS)


def _counted_spans(edges: DataFrame, length: int) -> DataFrame:
    """The same for grams with too many surroundings to sort in one task: count every window by its 128-bit hash."""

    gram_size = _gram(length)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for i, m, p, gram, head, tail in zip(f["id"], f["mark"], f["p"], f["gram"], f["head"], f["tail"], strict=True):
                backs = range(max(length - gram_size - len(tail), 0), len(head) + 1)
                before = head[::-1]
                keys = [
                    xxhash.xxh3_128_digest(b"%d %d " % (gram, a) + before[len(before) - a :] + b"|" + tail[: length - gram_size - a]) for a in backs
                ]
                yield pd.DataFrame({"id": i, "mark": m, "start": [p - a for a in backs], "window": keys})

    windows = edges.dropDuplicates(["gram", "around"]).mapInPandas(run, "id long, mark int, start long, window binary")
    often = windows.groupBy("window").count().filter("count > 1").select("window")
    return windows.join(often, "window").select("id", "mark", "start", (F.col("start") + length).alias("end"))


def _packed(text: Column) -> Column:
    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        packer = zstandard.ZstdCompressor(level=1)
        return pd.Series([None if t is None else packer.compress(t.encode()) for t in texts], dtype=object)

    return pack(text)


def _unpacked(packed: bytes | None) -> bytes:
    return b"" if packed is None else zstandard.ZstdDecompressor().decompress(packed)


def repeated_spans(docs: DataFrame, length: int = 400, most_sorted: int = 50_000) -> DataFrame:
    """(id, mark, start, end) of spans made of repeated windows; spans of a text may overlap.

    ``docs`` has ``id``, ``mark``, ``text`` and the compressed text ``packed``.
    """
    anchors = stored(_anchors(docs, length), "anchors")
    often = anchors.groupBy("gram").count().filter("count > 1").select("gram")
    shared = stored(anchors.join(often, "gram"), "shared-anchors")
    around = shared.groupBy("gram", "around").agg(F.count("*").alias("times"), F.min(F.struct("id", "mark", "p", "before", "after")).alias("at"))
    around = stored(around, "surroundings")
    whole = (
        shared.join(around.filter("times > 1").select("gram", "around"), ["gram", "around"])
        .filter(F.col("before") + F.col("after") >= length)
        .select("id", "mark", (F.col("p") - F.col("before")).alias("start"), (F.col("p") + F.col("after")).alias("end"))
    )

    partly = around.groupBy("gram").agg(F.count("*").alias("different")).filter("different > 1")
    wanted = around.join(partly, "gram").groupBy("at.id", "at.mark").agg(
        F.collect_list(F.struct("gram", "around", "times", "different", "at.p", "at.before", "at.after")).alias("anchors")
    )

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            rows = []
            for i, m, packed, at in zip(f["id"], f["mark"], f["packed"], f["anchors"], strict=True):
                raw = _unpacked(packed)
                for a in at:
                    p = a["p"]
                    head, tail = raw[p - a["before"] : p][::-1], raw[p + _gram(length) : p + a["after"]]
                    rows.append((i, m, p, a["gram"], a["around"], a["times"], a["different"], head, tail))
            yield pd.DataFrame(rows, columns=["id", "mark", "p", "gram", "around", "times", "different", "head", "tail"])

    shape = "id long, mark int, p long, gram long, around long, times long, different long, head binary, tail binary"
    edges = stored(docs.select("id", "mark", "packed").join(wanted, ["id", "mark"]).mapInPandas(cut, shape), "edges")
    few = _sorted_spans(edges.filter(F.col("different") <= most_sorted), length)
    many = _counted_spans(edges.filter(F.col("different") > most_sorted), length)
    return whole.union(few).union(many)


def remove_repeats(docs: DataFrame, length: int = 400, *, whole_characters: bool = False) -> DataFrame:
    """Rows (doc, kept, n_bytes, n_removed, n_spans) for the rows of ``docs``.

    ``doc`` has the row's columns except ``text``; ``kept`` are the text's UTF-8 bytes without those covered by a
    string of ``length`` bytes that begins anywhere else too, in the same text included. All copies go, and
    strings are judged on the input. ``n_spans`` counts the maximal removed runs. NULL texts count as empty;
    texts shorter than ``length`` stay whole; repeated rows are copies like any others. With ``whole_characters``,
    what a cut leaves of a character is dropped from ``kept`` as well, but counted nowhere.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(
        F.struct(*others).alias("doc"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"),
        F.hash("text").alias("mark"), F.col("text").cast("string").alias("text"),
    ).withColumn("packed", _packed(F.col("text")))
    spans = repeated_spans(rows, length).groupBy("id", "mark").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def keep(packed: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, of in zip(packed, spans, strict=True):
            raw = _unpacked(text)
            kept, end, runs = [], 0, 0
            for s, e in sorted((x["start"], x["end"]) for x in of) if of is not None else ():
                if s > end or not runs:
                    kept.append(raw[end:s])
                    runs += 1
                end = max(end, e)
            rest = b"".join([*kept, raw[end:]])
            readable = rest.decode("utf-8", "ignore").encode() if whole_characters else rest
            out.append((readable, len(raw), len(raw) - len(rest), runs))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    # Spark would compute a deterministic function once more for each later filter, in Python workers of its own.
    keep = keep.asNondeterministic()
    joined = rows.select("doc", "id", "mark", "packed").join(spans, ["id", "mark"], "left")
    return joined.select("doc", keep("packed", "spans").alias("cut")).select("doc", "cut.*")


def repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document once strings of 400 bytes that occur twice are gone, as a digest."""
    cut = remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"), length=400)
    return cut.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""A hierarchical Pitman-Yor language model, seated by the Chinese restaurant process.

Every word has a restaurant for the words that follow it. Its parent is the restaurant of words without context,
whose customers are the tables of all the former; the parent of that one is a spelling model, whose restaurants are
contexts of up to three bytes that share parents: the context without its first byte. So a word is judged by the one
before it, and words never seen in training still get a fair probability from how they are spelled. The text's
edges count as a word. Pairs of words are counted over all training documents before they are seated. Words and pairs
travel as packed blocks, one per chunk of texts and bucket of words, as single rows would fill several times the disk.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read, stored

END = 256
EDGE = b"\n"  # stands before and after a text; no word has white space
ORDER = 3
DISCOUNT, STRENGTH = 0.5, 1.0


def sample_tables(
    customers: np.ndarray, base: np.ndarray, tables: np.ndarray | float, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Tables of each dish after seating its customers anew, given ``tables`` in its restaurant and its base probability.

    The first 32 customers sit down one by one, later ones in groups that grow with the number already seated.
    """
    seats = np.minimum(customers, 1).astype(float)
    weight = (strength + discount * np.asarray(tables, float)) * base * np.ones(len(customers))
    seated, live = 1, np.flatnonzero(customers > 1)
    while len(live):
        group = np.minimum(customers[live] - seated, max(1, seated // 8 if seated >= 32 else 1)).astype(np.int64)
        fresh = weight[live] / (weight[live] + np.maximum(seated - discount * seats[live], 1e-9))
        seats[live] += rng.binomial(group, np.clip(fresh, 0, 1))
        seated += max(1, seated // 8 if seated >= 32 else 1)
        live = live[customers[live] > seated]
    return np.minimum(seats, customers)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


class Spelling:
    """Averaged predictive probabilities of the next byte after each context.

    A context of ``k`` symbols is one number with nine bits per symbol; 257 stands before a word.
    """

    def __init__(self, cells: np.ndarray, counts: np.ndarray, sweeps: int = 4, kept: int = 2, seed: int = 3):
        """``cells`` hold context and symbol of full order as one number, ``counts`` their customers."""
        rng = np.random.default_rng(seed)
        keys = [np.empty(0, np.int64)] * (ORDER + 1)
        ups = [np.empty(0, np.int64)] * (ORDER + 1)
        keys[ORDER] = cells
        for k in range(ORDER, 0, -1):
            keys[k - 1], ups[k] = np.unique(keys[k] & ((1 << 9 * k) - 1), return_inverse=True)
        contexts, of = zip(*[np.unique(x >> 9, return_inverse=True) for x in keys], strict=True)
        tables = [np.ones(len(x)) for x in keys]
        total = [np.zeros((len(x), kept)) for x in keys]
        back = [np.zeros((len(x), kept)) for x in contexts]
        for sweep in range(sweeps):
            customers = [np.zeros(len(x)) for x in keys]
            customers[ORDER] = counts.astype(float)
            for k in range(ORDER, 0, -1):
                tables[k] = np.minimum(tables[k], customers[k]) if sweep else np.minimum(customers[k], 1)
                customers[k - 1] = np.bincount(ups[k], tables[k], len(keys[k - 1]))
            tables[0] = np.minimum(np.maximum(tables[0], 1), customers[0])
            parent = np.full(len(keys[0]), 1 / (END + 1))
            for k in range(ORDER + 1):
                n = np.bincount(of[k], customers[k], len(contexts[k]))
                t = np.bincount(of[k], tables[k], len(contexts[k]))
                share = (STRENGTH + DISCOUNT * t) / (STRENGTH + n)
                here = (customers[k] - DISCOUNT * tables[k]) / (STRENGTH + n[of[k]]) + share[of[k]] * parent
                if sweep >= sweeps - kept:
                    total[k][:, sweep - sweeps], back[k][:, sweep - sweeps] = here, share
                tables[k] = sample_tables(customers[k], parent, t[of[k]], DISCOUNT, STRENGTH, rng)
                if k < ORDER:
                    parent = here[ups[k + 1]]
        self.keys, self.contexts, self.probability, self.back = keys, contexts, total, back

    def _predict(self, level: int, cells: np.ndarray) -> np.ndarray:
        """Probability per kept sweep of the symbol in each cell."""
        if level < 0:
            return np.full((len(cells), self.back[0].shape[1]), 1 / (END + 1))
        at, known = _find(self.keys[level], cells)
        out = np.empty((len(cells), self.back[0].shape[1]))
        out[known] = self.probability[level][at[known]]
        if not known.all():
            rest = cells[~known]
            lower = self._predict(level - 1, rest & ((1 << 9 * level) - 1) if level else rest)
            place, seen = _find(self.contexts[level], rest >> 9)
            lower[seen] *= self.back[level][place[seen]]
            out[~known] = lower
        return out

    def log10(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of the spelling of each word, its end included."""
        cells, heads = spelled(words)
        return np.add.reduceat(np.log10(self._predict(ORDER, cells).mean(1)), heads) if len(words) else np.empty(0)


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all bytes of the words and of their ends, and where each word begins."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    heads = np.cumsum(sizes) - sizes
    symbols = np.frombuffer(b"\0".join([*words, b""]), np.uint8).astype(np.int64)
    symbols[heads + sizes - 1] = END
    place = np.arange(len(symbols)) - np.repeat(heads, sizes)
    cells = symbols.copy()
    for back in range(1, ORDER + 1):
        before = np.full(len(symbols), END + 1)
        before[back:] = np.where(place[back:] >= back, symbols[:-back], END + 1)
        cells |= before << 9 * back
    return cells, heads


BLOCKS = "home long, source long, kind string, data array<binary>"


def packed(*columns: np.ndarray) -> list[bytes]:
    """Arrays of 64-bit numbers as compressed planes of bytes, so that small numbers take little room."""
    packer = zstandard.ZstdCompressor(level=3)
    return [packer.compress(np.ascontiguousarray(c, c.dtype if c.dtype == float else np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()) for c in columns]


def unpacked(data: Iterable[bytes], kind: type = np.int64) -> list[np.ndarray]:
    reader = zstandard.ZstdDecompressor()
    return [np.frombuffer(reader.decompress(d), np.uint8).reshape(8, -1).T.ravel().view(kind) for d in data]


def _joined(words: list[bytes]) -> bytes:
    """Words as one compressed string; no word has a blank."""
    return zstandard.ZstdCompressor(level=3).compress(b" ".join(words))


def _parted(joined: bytes) -> list[bytes]:
    return zstandard.ZstdDecompressor().decompress(joined).split(b" ")


def _ids(words: list[bytes]) -> np.ndarray:
    """63-bit hashes of the words."""
    return (np.frombuffer(b"".join(hashlib.blake2b(w, digest_size=8).digest() for w in words), np.uint64) >> 1).astype(np.int64)


def _contexts(ids: np.ndarray) -> np.ndarray:
    """The first 48 bits of the ids, by which first words of pairs are told apart."""
    return ids >> 15


def _homes(contexts: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each word; words in the order of their ids have their buckets in order."""
    return (contexts >> 16) * buckets >> 32


def _steps(ordered: np.ndarray) -> np.ndarray:
    """Differences of ordered numbers, which pack well; a running sum gives the numbers again."""
    return np.diff(ordered, prepend=0)


def _concat(arrays: Iterable[np.ndarray], kind: type = np.int64) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *arrays])


def _rows(f: pd.DataFrame, kind: str) -> pd.DataFrame:
    return f[f["kind"] == kind].sort_values("source")


def _blocks(rows: list[tuple[int, int, str, list[bytes]]]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["home", "source", "kind", "data"])


def _links(tokens: np.ndarray, ranks: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of neighbours by the bucket of the second word, and the place of each token's pair.

    ``ranks`` has the place of each of the chunk's words in the order of ids, ``sizes`` the number of words in each
    bucket. All texts end with the edge, so the word before a text is the edge as well.
    """
    both = ranks[tokens]
    before = np.roll(both, 1)
    before <<= 32
    both |= before
    del before
    # Like np.unique with the inverse, with less memory.
    by = np.argsort(both)
    both = both[by]
    fresh = np.concatenate(([True], both[1:] != both[:-1]))
    pairs = both[fresh]
    del both
    at = np.empty(len(by), np.int32)
    at[by] = np.cumsum(fresh, dtype=np.int32) - 1
    del by
    order = np.argsort(np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[pairs & 0xFFFFFFFF], kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    pairs = pairs[order]
    del order
    return pairs >> 32, pairs & 0xFFFFFFFF, place[at]


def _chunks(docs: DataFrame, holdout: int, tokens: int, buckets: int) -> DataFrame:
    """Texts in chunks of about ``tokens`` words, and per chunk and bucket the words and pairs that belong there.

    A text block has all words of the chunk as numbers of their own, its documents, the rank of each number by the
    word's id and the number of words per bucket. A word block has the words of one bucket, their count in training
    documents, and the pairs that end with them: the first words, how many pairs each begins, the second words and the
    pairs' counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        slots: defaultdict[bytes, int] = defaultdict()
        slots.default_factory = slots.__len__
        parts: list[np.ndarray] = []
        about: list[tuple[int, int]] = []
        size = 0

        def block(home: int, source: int, kind: str, data: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([home], pa.int64()), pa.array([source], pa.int64()), pa.array([kind]), pa.array([data], pa.list_(pa.binary()))], ["home", "source", "kind", "data"]
            )

        def finished() -> Iterator[pa.RecordBatch]:
            known, mine = list(slots), np.concatenate(parts)
            lengths = np.fromiter(map(len, parts), np.int64, len(parts))
            slots.clear()
            parts.clear()
            ids = _ids(known)
            order = np.argsort(ids, kind="stable")
            ranks = np.empty(len(order), np.int64)
            ranks[order] = np.arange(len(order))
            contexts = _contexts(ids[order])
            edges = np.searchsorted(_homes(contexts, buckets), np.arange(buckets + 1))
            doc_ids, flags = np.array(about, np.int64).T
            yield block(chunk, chunk, "text", packed(mine, lengths, doc_ids, flags, ranks, np.diff(edges)))
            taught = np.repeat(flags & 1 == 0, lengths)
            before, after, at = _links(mine, ranks, np.diff(edges))
            times = np.bincount(at, taught, len(before)).astype(np.int64)
            counts = np.bincount(mine, taught, len(known)).astype(np.int64)[order]
            ends = np.searchsorted(np.searchsorted(edges, after, "right") - 1, np.arange(buckets + 1))
            for b, (start, end) in enumerate(pairwise(edges)):
                if end > start:
                    pairs = slice(ends[b], ends[b + 1])
                    firsts, runs = np.unique(before[pairs], return_counts=True)
                    columns = counts[start:end], _steps(contexts[firsts]), runs, after[pairs] - start, times[pairs]
                    yield block(b, chunk, "words", [_joined([known[i] for i in order[start:end]]), *packed(*columns)])

        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held = zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % holdout == 0
                words = [*(text or "").encode().lower().split(), EDGE]
                parts.append(np.fromiter(map(slots.__getitem__, words), np.int32, len(words)))
                about.append((doc_id or 0, held | (doc_id is None) << 1))
                size += len(words)
                if size >= tokens:
                    yield from finished()
                    about.clear()
                    size, chunk = 0, chunk + 1
        if parts:
            yield from finished()

    return docs.selectExpr("cast(doc_id as long)", "cast(text as string)").mapInArrow(run, BLOCKS)


def _counted(f: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """Add up the word blocks of one bucket.

    Gives the bucket's vocabulary (words, counts and number of different words before them), its repeated pairs, what
    each chunk's words and pairs are here, and for the buckets of the first words how many pairs they begin.
    """
    home, f = int(f["home"].iloc[0]), f.sort_values("source")
    words = [_parted(d[0]) for d in f["data"]]
    counts, firsts, runs, seconds, times = (list(x) for x in zip(*(unpacked(d[1:]) for d in f["data"]), strict=True))
    flat = [w for part in words for w in part]
    ids, one, number = np.unique(_ids(flat), return_index=True, return_inverse=True)
    c = np.bincount(number, _concat(counts), len(ids)).astype(np.int64)
    starts = np.cumsum([0, *map(len, words)])
    contexts, context = np.unique(_concat(map(np.cumsum, firsts)), return_inverse=True)
    after = number[_concat(s + at for s, at in zip(seconds, starts, strict=False))]
    pairs, at = np.unique(np.repeat(context, _concat(runs)) << 32 | after, return_inverse=True)
    n = np.bincount(at, _concat(times), len(pairs)).astype(np.int64)
    before, after = pairs >> 32, pairs & 0xFFFFFFFF
    k = np.bincount(after[n > 0], minlength=len(ids))
    again = np.flatnonzero(n > 1)
    code = np.minimum(n, 1)
    code[again] = 2 + np.arange(len(again))
    begun = np.bincount(before[n > 0], minlength=len(contexts))
    asked = np.zeros(len(contexts), np.int64)
    asked[before[again]] = 1
    rows = [
        (home, home, "vocabulary", [_joined([flat[i] for i in one]), *packed(c, k)]),
        (home, home, "pairs", packed((np.cumsum(asked) - 1)[before[again]], after[again], n[again])),
        (home, home, "sums", packed(np.array([c.sum(), (c > 0).sum(), (n == 1).sum(), (n == 2).sum(), k.sum(), (k == 1).sum(), (k == 2).sum()], float))),
    ]
    ends = np.cumsum([0, *map(len, seconds)])
    for i, chunk in enumerate(f["source"]):
        rows.append((home, int(chunk), "asked", packed(number[starts[i] : starts[i + 1]], code[at[ends[i] : ends[i + 1]]])))
    live = np.flatnonzero(begun)
    return _blocks(rows + _dealt(home, buckets, contexts[live], begun[live], asked[live]))


def _dealt(source: int, buckets: int, contexts: np.ndarray, *columns: np.ndarray) -> list[tuple[int, int, str, list[bytes]]]:
    """Rows about ``contexts``, which are in order, for the bucket of each."""
    edges = np.searchsorted(_homes(contexts, buckets), np.arange(buckets + 1))
    return [(b, source, "tables", packed(_steps(contexts[s:e]), *(c[s:e] for c in columns))) for b, (s, e) in enumerate(pairwise(edges)) if e > s]


def _followers(f: pd.DataFrame) -> pd.DataFrame:
    """Tell every bucket that has repeated pairs how many different words follow the first words of these."""
    told = [unpacked(d) for d in f["data"]]
    contexts, at = np.unique(_concat(np.cumsum(t[0]) for t in told), return_inverse=True)
    total = np.bincount(at, _concat(t[1] for t in told), len(contexts)).astype(np.int64)
    home, rows = int(f["home"].iloc[0]), []
    for to, (_, _, asked), here in zip(f["source"], told, np.split(at, np.cumsum([len(t[0]) for t in told])[:-1]), strict=True):
        here = here[asked > 0]
        rows.append((int(to), home, "followers", packed(_steps(contexts[here]), total[here])))
    return _blocks(rows)


def _spelling_model(vocabulary: DataFrame, restaurants: int) -> Spelling:
    """Seat the distinct training words' spellings.

    Only the ``restaurants`` busiest contexts of full order get one of their own, which bounds the model; words
    in other contexts are seated with the shorter context.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for joined, c, _ in f["data"]:
                words = [w for w, n in zip(_parted(joined), *unpacked([c]), strict=True) if n and w != EDGE]
                cells, times = np.unique(spelled(words)[0], return_counts=True)
                yield pd.DataFrame({"cell": cells, "n": times})

    cells = stored(vocabulary.mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")), "cells", free_shuffles=True)
    context = F.shiftright("cell", 9).alias("context")
    busy = cells.groupBy(context).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "context").limit(restaurants).select("context")
    of = cells.withColumn("context", context).join(busy.withColumn("own", F.lit(True)), "context", "left")
    # 511 in place of the earliest symbol marks all contexts that share a shorter one.
    shared = F.col("cell").bitwiseAND((1 << 9 * ORDER) - 1).bitwiseOR(F.lit(511 << 9 * ORDER))
    seated = of.groupBy(F.when(F.col("own"), F.col("cell")).otherwise(shared).alias("cell")).agg(F.sum("n").alias("n")).orderBy("cell").toPandas()
    return Spelling(seated["cell"].to_numpy(np.int64), seated["n"].to_numpy(np.int64))


def _discount(once: float, twice: float) -> float:
    return min(max(once / max(once + 2 * twice, 1), 0.1), 0.95)


def _sums(blocks: DataFrame, size: int) -> np.ndarray:
    """Totals over all buckets; each has one short row."""
    return sum((unpacked(r.data, float)[0] for r in blocks.filter("kind = 'sums'").select("data").toLocalIterator()), np.zeros(size))


def score_documents(docs: DataFrame, *, holdout: int = 10, chunk_tokens: int = 2_000_000, restaurants: int = 40_000, bucket_bytes: int = 16_000_000) -> DataFrame:
    """Per row of ``docs``: counts of its tokens and log10 probabilities of its text.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score. Tokens are the words, A-Z in
    lower case, and one end. Documents whose CRC-32 of the id is divisible by ``holdout`` are not learned from.
    ``base_score`` is a unigram model with 0.1 added to all counts and to one event for all unseen words, ``score``
    this module's model, which spells unseen words out. NULL and wordless texts consist of their end. Repeated rows
    count and are scored as often as they occur. Without training documents every word is an unseen one.

    Words are dealt to buckets, one per ``bucket_bytes`` of text. Scores do not depend on how ``docs`` is partitioned.
    """
    buckets = 1 + (docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0) // bucket_bytes
    chunks = stored(_chunks(docs, holdout, chunk_tokens, buckets), "chunks", free_shuffles=True, compression="none")
    counted = stored(chunks.filter("kind = 'words'").groupBy("home").applyInPandas(lambda f: _counted(f, buckets), BLOCKS), "counted", free_shuffles=True, compression="none")
    total, distinct, *pairs_seen, n, once, twice = _sums(counted, 7)
    discount, word_discount = _discount(*pairs_seen), _discount(once, twice)
    spelling = docs.sparkSession.sparkContext.broadcast(_spelling_model(counted.filter("kind = 'vocabulary'"), restaurants))

    def probability(k: np.ndarray, tables: np.ndarray | float, base: np.ndarray, all_tables: float, everyone: float) -> np.ndarray:
        return (np.maximum(k - word_discount * tables, 0) + (STRENGTH + word_discount * all_tables) * base) / (everyone + STRENGTH)

    def seat(f: pd.DataFrame) -> pd.DataFrame:
        """Seat the repeated pairs of one bucket, then its words; a pair that occurs once has one table."""
        home = int(f["home"].iloc[0])
        (joined, *rest), (pairs,) = _rows(f, "vocabulary")["data"].iloc[0], _rows(f, "pairs")["data"]
        words, (c, k), (context, after, times) = _parted(joined), unpacked(rest), unpacked(pairs)
        told = [unpacked(d) for d in _rows(f, "followers")["data"]]
        contexts, followers = _concat(np.cumsum(t[0]) for t in told), _concat(t[1] for t in told)
        # The end of a text has one share of END + 1 and spelled words the others.
        base = np.array([w == EDGE for w in words]) / (END + 1)
        plain = np.flatnonzero(base == 0)
        base[plain] = END * 10 ** spelling.value.log10([words[i] for i in plain]) / (END + 1)
        rng = np.random.default_rng(home)
        first = probability(k, 1.0, base, distinct, n)
        tables = sample_tables(times, first[after], followers[context], discount, STRENGTH, rng).astype(np.int64)
        k = k + np.bincount(after, tables - 1, len(k))
        own = np.mean([sample_tables(k, base, distinct, word_discount, STRENGTH, rng) for _ in range(3)], axis=0)
        more = np.bincount(context, tables - 1, len(contexts)).astype(np.int64)
        return _blocks([
            (home, home, "seats", packed(c, _steps(_contexts(_ids(words))), times, tables, k, own, base)),
            (home, home, "sums", packed(np.array([k.sum(), own.sum()]))),
            *_dealt(home, buckets, contexts[more > 0], more[more > 0]),
        ])

    followers = counted.filter("kind = 'tables'").groupBy("home").applyInPandas(_followers, BLOCKS)
    seated = stored(counted.filter("kind in ('vocabulary', 'pairs')").union(followers).groupBy("home").applyInPandas(seat, BLOCKS), "seats", free_shuffles=True, compression="none")
    everyone, all_tables = _sums(seated, 2)

    def tell(f: pd.DataFrame) -> pd.DataFrame:
        """What the words and pairs of each chunk are worth."""
        (data,) = _rows(f, "seats")["data"]
        (c, steps, times, tables), (k, own, base) = unpacked(data[:4]), unpacked(data[4:], float)
        told = [unpacked(d[:2]) for d in _rows(f, "tables")["data"]]
        contexts, at = np.unique(_concat(np.cumsum(t[0]) for t in told), return_inverse=True)
        place, seen = _find(contexts, np.cumsum(steps))
        begun = np.zeros(len(c), np.int64)
        begun[seen] = np.bincount(at, _concat(t[1] for t in told), len(contexts))[place[seen]]
        p = probability(k, own, base, all_tables, everyone)
        times, tables = np.concatenate([[0, 1], times]), np.concatenate([[0, 1], tables])
        asked = _rows(f, "asked")
        answers = []
        for chunk, (words, pairs) in zip(asked["source"], map(unpacked, asked["data"]), strict=True):
            answers.append((int(chunk), int(f["home"].iloc[0]), "worth", [*packed(c[words], begun[words], times[pairs], tables[pairs]), np.log10(p[words]).astype(np.float32).tobytes()]))
        return _blocks(answers)

    floor = total + 0.1 * (distinct + 1)

    def score(f: pd.DataFrame) -> pd.DataFrame:
        (text,) = _rows(f, "text")["data"]
        tokens, lengths, doc_ids, flags, ranks, sizes = unpacked(text)
        worth = _rows(f, "worth")["data"]
        c, begun, times, tables = (_concat(unpacked([d[i]])[0] for d in worth) for i in range(4))
        p = 10 ** np.concatenate([np.frombuffer(d[4], np.float32) for d in worth]).astype(float)
        before, after, at = _links(tokens, ranks, sizes)
        chained = np.log10(((STRENGTH + discount * begun[before]) * p[after] + times - discount * tables) / (STRENGTH + c[before]))
        heads, known = np.cumsum(lengths) - lengths, c[ranks]
        return pd.DataFrame({
            "doc_id": pd.arrays.IntegerArray(doc_ids.copy(), flags & 2 > 0),
            "held_out": flags & 1 == 1, "n_tokens": lengths, "n_known": np.add.reduceat((known > 0).astype(np.int64)[tokens], heads), "train_tokens": int(total),
            "base_score": np.add.reduceat(np.log10((known + 0.1) / floor)[tokens], heads), "score": np.add.reduceat(chained[at], heads),
        })

    shape = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    worth = seated.filter("kind in ('seats', 'tables')").union(counted.filter("kind in ('asked', 'tables')")).groupBy("home").applyInPandas(tell, BLOCKS)
    return chunks.filter("kind = 'text'").union(worth).groupBy("home").applyInPandas(score, shape)


def language_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    return score_documents(read(spark, tables_dir, "documents"))

"""Near-duplicate documents by SimHash: fingerprints, pigeonhole blocks, Hamming check, connected groups."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read, stored
from tillroll.llm.components import components

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the hashes of the text's word shingles.

    A-Z are lower-cased and words split at ASCII white space, which is what ``bytes`` methods do. A text with
    fewer words than a shingle counts as one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[: len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1 :].tolist(), strict=True)
    digest, seed = xxhash.xxh64_digest, SEED
    hashes = np.frombuffer(b"".join([digest(joined[s:e], seed) for s, e in spans]), np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part : part + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint as signed 64-bit integer) of each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fingerprint long")


def _block_keys(max_distance: int, blocks: int) -> list[tuple[int, int]]:
    """(mask, its complement) for every choice of blocks that a close pair may have in common."""
    edges = np.linspace(0, BITS, blocks + 1).astype(int)
    of_block = [((1 << int(hi - lo)) - 1) << int(lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    whole = (1 << BITS) - 1
    masks = [sum(c) for c in combinations(of_block, blocks - max_distance)]
    return [(m, whole ^ m) for m in masks]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def close_links(prints: DataFrame, max_distance: int, blocks: int = 6, small: int = 64) -> DataFrame:
    """Links (a, b) that connect every two distinct fingerprints differing in at most ``max_distance`` bits.

    Of ``blocks`` equal parts of a fingerprint, a close pair differs in at most ``max_distance`` and so agrees
    on all the others; each choice of those is a key. Fingerprints that share a key meet in a join and are
    verified by Hamming distance. Where more than ``small`` distinct fingerprints share one key, pairs are not
    formed: the bits outside the key are masked ``max_distance`` at a time instead. Fingerprints equal under
    such a mask are close by construction, and hanging all of them on the smallest connects the same group with
    one link per fingerprint.
    """
    keys = _block_keys(max_distance, blocks)
    masks = F.array(*[F.struct(F.lit(k).alias("block"), F.lit(_signed(m)).alias("mask")) for k, (m, _) in enumerate(keys)])
    keyed = prints.select("fingerprint", F.explode(masks).alias("k")).select(
        F.col("k.block").alias("block"), F.col("fingerprint").bitwiseAND(F.col("k.mask")).alias("part"), "fingerprint"
    )
    sizes = keyed.groupBy("block", "part").agg(F.count("*").alias("members")).filter("members > 1")
    shared = stored(keyed.join(sizes, ["block", "part"]), "blocks")

    few = shared.filter(F.col("members") <= small)
    other = few.select("block", "part", F.col("fingerprint").alias("b"))
    pairs = (
        few.withColumnRenamed("fingerprint", "a")
        .join(other, ["block", "part"])
        .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
        .select("a", "b")
    )

    def choices(rest: int) -> list[int]:
        bits = [1 << i for i in range(BITS) if rest >> i & 1]
        return [_signed(((1 << BITS) - 1) ^ sum(c)) for c in combinations(bits, max_distance)]

    drops = F.lit(None)
    for k, (_, rest) in enumerate(keys):
        drops = F.when(F.col("block") == k, F.array(*[F.lit(m) for m in choices(rest)])).otherwise(drops)
    masked = (
        shared.filter(F.col("members") > small)
        .select("fingerprint", F.explode(drops).alias("mask"))
        .select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("part"), "fingerprint")
        .distinct()
    )
    heads = masked.groupBy("mask", "part").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).filter("n > 1")
    stars = masked.join(heads, ["mask", "part"]).filter("fingerprint <> b").select(F.col("fingerprint").alias("a"), "b")
    return pairs.union(stars).distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``; close fingerprints share a component.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, the row's own included. NULL
    and wordless texts have fingerprint zero and link to each other like any others. Equal fingerprints are
    first reduced to one row, so thousands of copies cost no more than one. Repeated rows each get their row
    back; rows with a NULL ``doc_id`` are grouped too but never name a component unless they are alone. Only
    ``doc_id`` and ``text`` are read from ``docs``. An empty table gives an empty result.
    """
    prints = stored(with_fingerprints(docs, shingle_words), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    member = components(close_links(first.select("fingerprint"), max_distance))
    linked = first.join(member, first.fingerprint == member.node).select("fingerprint", "component", "first_id")
    least = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    grouped = linked.join(least, "component").select("fingerprint", "component_id")
    names = first.join(grouped, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return prints.join(names, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    Of rows repeating that ``doc_id``, one stays; rows without a ``doc_id`` cannot be told apart and go.
    """
    groups = simhash_groups(docs, shingle_words, max_distance)
    heads = groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return docs.join(heads, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    return simhash_groups(read(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)

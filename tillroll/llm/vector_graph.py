"""Nearest neighbours by inner product over graphs with robustly pruned edges.

Vectors are dealt into shards of bounded size. In each shard a directed graph is built: greedy searches propose
a vertex's neighbours, and of those an edge is dropped if a kept neighbour is clearly closer to its target.
Blocks of queries then run a beam search in every shard, and the best of all shards are merged.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import read, stored


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, entry: int, beam: int, widen: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vertices met on the way from ``entry``, and their squared distances, per query.

    All queries move at once; each step opens the ``widen`` nearest vertices that a query has not opened yet.
    Missing vertices are -1 at infinite distance.
    """
    n, found = len(queries), np.full((len(queries), beam), -1)
    far = np.full((n, beam), np.inf, np.float32)
    opened, seen = np.ones((n, beam), bool), np.zeros((n, len(points)), bool)
    found[:, 0], far[:, 0], opened[:, 0], seen[:, entry] = entry, ((queries - points[entry]) ** 2).sum(1), False, True
    active = np.arange(n)
    while len(active):
        rank = np.where(opened[active], np.inf, far[active])
        pick = np.argpartition(rank, widen, axis=1)[:, :widen]
        valid = np.isfinite(np.take_along_axis(rank, pick, 1))
        going = valid.any(1)
        active, pick, valid = active[going], pick[going], valid[going]
        if not len(active):
            break
        opened[active[:, None], pick] |= valid
        near = np.where(valid[:, :, None], edges[np.where(valid, found[active[:, None], pick], 0)], -1).reshape(len(active), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[active[:, None], near] & (near >= 0)] = -1
        row, _ = new = np.nonzero(near >= 0)
        seen[active[row], near[new]] = True
        distance = np.full(near.shape, np.inf, np.float32)
        distance[new] = ((points[near[new]] - queries[active[row]]) ** 2).sum(1)
        all_far, all_found = np.hstack([far[active], distance]), np.hstack([found[active], near])
        all_opened = np.hstack([opened[active], np.zeros(near.shape, bool)])
        best = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
        far[active], found[active] = np.take_along_axis(all_far, best, 1), np.take_along_axis(all_found, best, 1)
        opened[active] = np.take_along_axis(all_opened, best, 1)
    order = np.argsort(far, axis=1, kind="stable")
    return np.take_along_axis(found, order, 1), np.take_along_axis(far, order, 1)


def robust_prune(points: np.ndarray, vertices: np.ndarray, candidates: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours per vertex from rows of candidates (-1: none).

    The nearest candidate is kept, and those go that lie nearer to it, by the factor ``relax``, than to the vertex.
    """
    candidates = np.sort(np.where(candidates == vertices[:, None], -1, candidates), axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    there = points[candidates].astype(float)
    own = np.where(candidates >= 0, ((there - points[vertices][:, None]) ** 2).sum(2), np.inf)
    squares = (there**2).sum(2)
    between = squares[:, :, None] + squares[:, None, :] - 2 * there @ there.transpose(0, 2, 1)
    kept, rows = np.full((len(vertices), degree), -1), np.arange(len(vertices))
    for k in range(degree):
        nearest = own.argmin(1)
        alive = np.isfinite(own[rows, nearest])
        if not alive.any():
            break
        kept[alive, k] = candidates[rows, nearest][alive]
        own[relax**2 * between[rows, nearest] <= own] = np.inf
        own[rows, nearest] = np.inf
    return kept


def build_graph(points: np.ndarray, degree: int = 24, beam: int = 48, relax: float = 1.2, block: int = 256, seed: int = 1) -> tuple[np.ndarray, int]:
    """(edges, entry): up to ``degree`` edges per vertex, and the vertex nearest to the centre."""
    n, rng = len(points), np.random.default_rng(seed)
    entry = int(((points - points.mean(0)) ** 2).sum(1).argmin())
    if n <= degree:
        return np.array([[j if j != i else -1 for j in range(n)] for i in range(n)]).reshape(n, n), entry
    edges = rng.integers(0, n, (n, degree))
    for factor in (1.0, relax):
        order = rng.permutation(n)
        for part in np.array_split(order, -(-n // block)):
            met, _ = beam_search(points, edges, points[part], entry, beam)
            edges[part] = robust_prune(points, part, np.hstack([met, edges[part]]), degree, factor)
            # Edges go back as well; a vertex with too many is pruned again.
            targets, sources = edges[part].ravel(), np.repeat(part, degree)
            targets, sources = targets[(real := targets >= 0)], sources[real]
            by = np.argsort(targets, kind="stable")
            targets, sources = targets[by], sources[by]
            vertex, first, times = np.unique(targets, return_index=True, return_counts=True)
            back = np.full((len(vertex), min(int(times.max()), 2 * degree)), -1)
            place = np.arange(len(targets)) - np.repeat(first, times)
            fits = place < back.shape[1]
            back[np.repeat(np.arange(len(vertex)), times)[fits], place[fits]] = sources[fits]
            edges[vertex] = robust_prune(points, vertex, np.hstack([edges[vertex], back]), degree, factor)
    return edges, entry


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_by_inner_product(
    vectors: DataFrame, queries: DataFrame, k: int = 20, *, shard_rows: int = 5000, block_rows: int = 2000, beam: int = 128
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` with the largest inner products per query.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Vectors that are NULL, zero, hold
    NULLs or non-finite numbers, or have another length than most, take no part. A query never finds rows with
    its own id; of queries repeating an id, one counts. Equal vectors are one vertex, so thousands of copies
    cannot crowd out others, and ties go to the smaller id. Scores are exact, in double precision, on the
    original vectors; which rows are found is approximate. Every row is in the graph of its shard.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).filter(_usable(F.col("v")) & F.col("vec_id").isNotNull())
    lengths = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)).alias("square"))
    common = lengths.orderBy(F.desc("n"), "size").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, shards, radius = common["size"], -(-common["n"] // shard_rows), common["square"]

    def build(f: pd.DataFrame) -> pd.DataFrame:
        values = np.array(f["v"].tolist())
        distinct, which = np.unique(values, axis=0, return_inverse=True)
        ids = f["vec_id"].to_numpy()
        order = np.lexsort((ids, which.ravel()))
        heads = np.searchsorted(which.ravel()[order], np.arange(len(distinct) + 1))
        members = [np.unique(ids[order[s:e]])[: k + 1] for s, e in zip(heads, heads[1:], strict=False)]
        # One more coordinate puts all points on a sphere, where the largest inner product is the nearest point.
        points = np.hstack([distinct, np.sqrt(np.maximum(radius - (distinct**2).sum(1), 0))[:, None]]).astype(np.float32)
        return pd.DataFrame({"shard": f["shard"][:1], "graph": [pickle.dumps((distinct, points, members, *build_graph(points)))]})

    def search(f: pd.DataFrame) -> pd.DataFrame:
        distinct, points, members, edges, entry = pickle.loads(f["graph"].iloc[0])
        asked = np.array(f["queries"].iloc[0].tolist())
        ids, out = f["ids"].iloc[0], []
        for s in range(0, len(ids), 500):
            wanted = asked[s : s + 500]
            found, _ = beam_search(points, edges, np.pad(wanted, ((0, 0), (0, 1))).astype(np.float32), entry, min(beam, max(len(points), 5)))
            for i, q, at in zip(ids[s : s + 500], wanted, found, strict=True):
                at = at[at >= 0][: 2 * k]
                scores, own = distinct[at] @ q, [members[a] for a in at]
                all_ids, all_scores = np.concatenate(own), np.repeat(scores, [len(m) for m in own])
                other = all_ids != i
                all_ids, all_scores = all_ids[other], all_scores[other]
                best = np.lexsort((all_ids, -all_scores))[:k]
                out.append(pd.DataFrame({"query_id": i, "vec_id": all_ids[best], "score": all_scores[best]}))
        return pd.concat(out)

    rows = rows.filter(F.size("v") == size)
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).repartition(shards, "shard")
    graphs = stored(dealt.groupBy("shard").applyInPandas(build, "shard int, graph binary"), "graphs")

    asked = queries.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).filter(_usable(F.col("v")) & (F.size("v") == size))
    asked = asked.filter("vec_id is not null").dropDuplicates(["vec_id"])
    blocks = -(-asked.count() // block_rows)
    asked = asked.groupBy(F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(max(blocks, 1))).alias("block")).agg(F.collect_list(F.struct("vec_id", "v")).alias("q"))
    everywhere = asked.select("block", F.col("q.vec_id").alias("ids"), F.col("q.v").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    found = (
        everywhere.join(graphs, "shard").repartition(shards, "shard", "block").groupBy("shard", "block")
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth vector."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest_by_inner_product(vectors, vectors.filter("vec_id % 20 = 0"), k=20)

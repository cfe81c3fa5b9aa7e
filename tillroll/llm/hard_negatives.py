"""Hard negatives: vectors of another label that score almost as high with an anchor as its own label's best.

Vectors are dealt into shards, each packed into an R-tree by sorting and tiling one coordinate after the other.
A box bounds the inner product with an anchor from both sides, coordinate by coordinate. Boxes are opened in the
order of what they can still hold, and those go whose bounds lie outside the wanted scores or below the best found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import stored

LOWEST = -np.iinfo(np.int64).max


class BoxTree:
    """An R-tree over whole-number vectors, packed tile by tile; every leaf holds vectors of one label."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, leaf: int = 64, fan: int = 16):
        order = np.lexsort((ids, labels))
        cuts = np.flatnonzero(np.diff(labels[order])) + 1
        leaves = [tile for same in np.split(order, cuts) for tile in _tiles(points, same, leaf, 0)]
        self.ids, self.labels, self.points, self.leaves = ids, labels, points, leaves
        low, high = (np.array([side(points[tile], axis=0) for tile in leaves]) for side in (np.min, np.max))
        own = np.array([labels[tile[0]] for tile in leaves])
        # Nodes above hold up to ``fan`` boxes each; a node of several labels has none of its own.
        self.levels = [(low, high, own, own)]
        while len(low) > fan:
            heads = np.arange(0, len(low), fan)
            low, high = np.minimum.reduceat(low, heads), np.maximum.reduceat(high, heads)
            self.levels.append((low, high, np.minimum.reduceat(self.levels[-1][2], heads), np.maximum.reduceat(self.levels[-1][3], heads)))
        self.fan = fan

    def best(self, anchors: np.ndarray, labels: np.ndarray, same: bool, low: np.ndarray, high: np.ndarray, k: int, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` best vectors for each anchor and window of scores ``low`` to ``high``.

        ``low`` and ``high`` have a row per anchor and a column per window. Only vectors of the anchor's label are
        wanted if ``same``, else only those of others; never the one with the id ``skip``. Missing ones score LOWEST.
        """
        found = np.full((*low.shape, k), -1)
        scores = np.full((*low.shape, k), LOWEST)
        positive, negative = np.maximum(anchors, 0), np.minimum(anchors, 0)
        queue: list[tuple[float, int, int, np.ndarray]] = []

        def wanted(rows: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
            floor = np.maximum(low[rows], scores[rows, :, -1])
            return ((most[:, None] >= floor) & (least[:, None] <= high[rows])).any(1)

        def enter(level: int, start: int, end: int, rows: np.ndarray) -> None:
            """Put the boxes ``start`` to ``end`` of a level on the queue, each for the anchors that may want it."""
            lower, upper, first, last = (side[start:end] for side in self.levels[level])
            most = positive[rows] @ upper.T + negative[rows] @ lower.T
            least = positive[rows] @ lower.T + negative[rows] @ upper.T
            for i in range(end - start):
                mine = labels[rows]
                fits = (first[i] <= mine) & (mine <= last[i]) if same else (first[i] != mine) | (last[i] != mine)
                fits &= wanted(rows, least[:, i], most[:, i])
                if fits.any():
                    heapq.heappush(queue, (-float(most[fits, i].max()), level, start + i, np.stack([rows[fits], least[fits, i], most[fits, i]])))

        enter(len(self.levels) - 1, 0, len(self.levels[-1][0]), np.arange(len(anchors)))
        while queue:
            _, level, box, (rows, least, most) = heapq.heappop(queue)
            rows = rows.astype(np.int64)
            rows = rows[wanted(rows, least, most)]
            if not len(rows):
                continue
            if level:
                enter(level - 1, box * self.fan, min((box + 1) * self.fan, len(self.levels[level - 1][0])), rows)
                continue
            members = self.leaves[box]
            met = (anchors[rows] @ self.points[members].T).astype(np.int64)
            met[self.ids[members] == skip[rows, None]] = LOWEST
            for w in range(low.shape[1]):
                inside = np.where((met >= low[rows, w, None]) & (met <= high[rows, w, None]), met, LOWEST)
                better = inside.max(1) >= np.maximum(scores[rows, w, -1], LOWEST + 1)
                at = rows[better]
                all_scores = np.hstack([scores[at, w], inside[better]])
                all_ids = np.hstack([found[at, w], np.broadcast_to(self.ids[members], (len(at), len(members)))])
                top = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
                scores[at, w], found[at, w] = np.take_along_axis(all_scores, top, 1), np.take_along_axis(all_ids, top, 1)
        return found, scores


def _tiles(points: np.ndarray, rows: np.ndarray, leaf: int, axis: int) -> list[np.ndarray]:
    """``rows`` sorted by one coordinate and cut into slabs, these by the next one, until ``leaf`` rows are left."""
    if len(rows) <= leaf:
        return [rows]
    tiles = -(-len(rows) // leaf)
    slabs = min(tiles, 4) if axis + 1 < points.shape[1] else tiles
    size = -(-tiles // slabs) * leaf
    rows = rows[np.argsort(points[rows, axis], kind="stable")]
    return [t for s in range(0, len(rows), size) for t in _tiles(points, rows[s : s + size], leaf, min(axis + 1, points.shape[1] - 1))]


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Lists of whole numbers as rows; short ones end in zeros, and what is beyond ``width`` goes."""
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if len(sizes) and (sizes == sizes[0]).all():
        out = values.reshape(len(sizes), -1)
    else:
        out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
        out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out if width is None else np.pad(out[:, :width], ((0, 0), (0, max(width - out.shape[1], 0))))


class _Search:
    """Answers the anchors that stream by from the shard whose rows came before them."""

    def __init__(self, k: int, kind: str, shares: tuple[int, int] | None):
        self.k, self.kind, self.shares = k, kind, shares

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, tree = None, [], None
        for batch in batches:
            at, asking = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero((np.diff(at) != 0) | (asking[1:] != asking[:-1])) + 1).tolist(), batch.num_rows]
            for s, e in zip(edges, edges[1:], strict=False):
                if s == e:
                    continue
                if at[s] != shard:
                    shard, held, tree = at[s], [], None
                if not asking[s]:
                    held.append(batch.slice(s, e - s))
                elif held or tree:
                    if tree is None:
                        rows = pa.Table.from_batches(held).combine_chunks()
                        points = _matrix(rows["v"].combine_chunks()).astype(self.kind)
                        tree, held = BoxTree(rows["id"].to_numpy(), rows["label"].to_numpy(), points), []
                    for b in range(s, e, 512):
                        yield self.answer(tree, batch.slice(b, min(512, e - b)))

    def answer(self, tree: BoxTree, asked: pa.RecordBatch) -> pa.RecordBatch:
        ids, labels = asked.column(2).to_numpy(), asked.column(3).to_numpy()
        anchors = _matrix(asked.column(4), tree.points.shape[1]).astype(self.kind)
        if self.shares is None:
            positives = np.full((len(ids), 1), -1)
            low, high = np.full_like(positives, LOWEST + 1), np.full_like(positives, np.iinfo(np.int64).max)
        else:
            positives, reached = _matrix(asked.column(5)), _matrix(asked.column(6))
            low, high = -(-self.shares[0] * reached // 100), self.shares[1] * reached // 100
            high[np.arange(high.shape[1]) >= asked.column(5).value_lengths().to_numpy()[:, None]] = LOWEST
        found, scores = tree.best(anchors, labels, self.shares is None, low, high, self.k, ids)
        a, w, j = np.nonzero(scores > LOWEST)
        columns = [ids[a], positives[a, w], found[a, w, j], scores[a, w, j]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "positive", "id", "score"])


def _search_shards(rows: DataFrame, anchors: DataFrame, shards: int, search: _Search) -> DataFrame:
    """(anchor, positive, id, score): what ``search`` finds in every shard. Each shard's rows are moved once."""
    columns = ["shard", "asking", "id", "label", "v", "positives", "reached"]
    none = F.lit(None).cast("array<long>")
    dealt = rows.withColumns({"shard": F.pmod(F.xxhash64("id"), F.lit(shards)), "asking": F.lit(False), "positives": none, "reached": none})
    every = anchors.withColumns({"shard": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))), "asking": F.lit(True)})
    met = dealt.select(columns).union(every.select(columns)).repartition(shards, "shard").sortWithinPartitions("shard", "asking")
    return met.mapInArrow(search, "anchor long, positive long, id long, score long")


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, shares: tuple[int, int] = (50, 95), scale: int = 256, shard_rows: int = 50_000
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every row of ``anchors``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; of ``anchors`` only ``vec_id`` is read, and those that
    are not usable rows of ``vectors`` get no result. Components x count as floor(scale * x), so that scores are
    whole numbers and exact, as long as they fit 64 bits. An anchor's positives are the ``positives`` best other
    rows of its label. For each, the ``negatives`` best rows of other labels are returned whose score is at least
    ``shares[0]`` and at most ``shares[1]`` percent of the positive's. Equal scores are ordered by ``vec_id``. Where
    there are fewer rows, all are returned; anchors alone with their label have none.

    Rows with a NULL id, label or vector, or with a NULL or non-finite component, take no part. Of rows repeating a
    ``vec_id`` the one with the smallest label and vector counts. Short vectors count as ending in zeros. An empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x * scale)))
    usable = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("v"))
    usable = usable.filter("id is not null and label is not null and v is not null and forall(v, x -> x is not null)")
    one = usable.groupBy("id").agg(F.min(F.struct("label", "v")).alias("r")).select("id", "r.label", "r.v")
    # Of equal vectors with one label, only those with the smallest ids can be returned.
    copy = F.row_number().over(Window.partitionBy("label", "v").orderBy("id"))
    one = stored(one, "vectors")
    rows = stored(one.withColumn("copy", copy).filter(F.col("copy") <= max(positives + 1, negatives)).drop("copy"), "distinct-vectors")
    n, largest, width = rows.agg(F.count("*"), F.max(F.array_max(F.transform("v", lambda x: F.abs(x.cast("double"))))), F.max(F.size("v"))).first()
    product = (largest or 0) ** 2 * (width or 0)
    kind = "float32" if product < 2**24 else "float64" if product < 2**53 else "int64"
    # Small tables are spread over all cores.
    shards = max(-(-n // shard_rows), min(spark.sparkContext.defaultParallelism, -(-n // 2000)), 1)

    none = F.lit(None).cast("array<long>")
    asked = one.join(anchors.select(F.col("vec_id").cast("long").alias("id")).distinct(), "id").withColumns({"positives": none, "reached": none})
    near = _search_shards(rows, asked, shards, _Search(positives, kind, None))
    best = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    near = near.withColumn("place", best).filter(F.col("place") <= positives)
    near = near.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("id", "score"))).alias("p"))
    asked = stored(asked.select("id", "label", "v").join(near.select("id", F.col("p.id").alias("positives"), F.col("p.score").alias("reached")), "id"), "anchors")

    far = _search_shards(rows, asked, shards, _Search(negatives, kind, shares))
    rank = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id"))
    far = far.withColumn("rank", rank).filter(F.col("rank") <= negatives)
    reached = asked.select(F.col("id").alias("anchor"), F.explode(F.arrays_zip("positives", "reached")).alias("p")).select("anchor", F.col("p.positives").alias("positive"), "p.reached")
    return far.join(reached, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("reached").alias("positive_score"), F.col("score").alias("negative_score"),
    )

"""A quality classifier over document statistics.

Random Fourier features approximate a Gaussian kernel; ridge regression on them is solved from normal
equations that Spark sums over all labelled rows, and isotonic regression turns raw scores into the share of
good documents seen at that score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read, stored

STATISTICS = (
    "log words", "log characters", "bytes per word", "spread of word length", "distinct words", "most frequent word",
    "short words", "capitals", "digits", "white space", "sentence marks", "other marks", "bytes above ASCII",
    "log lines", "distinct lines", "words per line", "capitalised words", "words ending in a mark", "entropy of bytes",
)

_BYTE = np.arange(256)
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_LOWER = (_BYTE >= 97) & (_BYTE <= 122)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
_STOPS = np.isin(_BYTE, list(b".,;:!?'\"()-"))
_HIGH = _BYTE >= 128
_MARKS = ~(_UPPER | _LOWER | _DIGIT | _SPACE | _STOPS | _HIGH)


def statistics(text: str | None) -> list[float]:
    """The values named in ``STATISTICS`` for one whole text; a NULL text counts as empty."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(raw)
    of = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    share = of[of > 0] / size
    lengths = np.fromiter(map(len, words), np.int64, n)
    kinds = Counter(words)
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    return [
        np.log1p(n), np.log1p(size), lengths.mean(), lengths.std(), len(kinds) / n,
        max(kinds.values()) / n,
        np.count_nonzero(lengths <= 3) / n,
        *[float(of[k].sum()) / size for k in (_UPPER, _DIGIT, _SPACE, _STOPS, _MARKS, _HIGH)],
        np.log1p(len(lines)), len(set(lines)) / len(lines), np.log1p(n / len(lines)),
        sum(map(bytes.istitle, words)) / n, 1 - sum(map(bytes.isalnum, words)) / n, float(-(share * np.log2(share)).sum()),
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, x) per row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [statistics(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(x, pa.list_(pa.float64()))], ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, x array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Everything needed to score statistics; its size depends on the number of features alone."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw_steps: np.ndarray
    shares: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -6, 6) @ self.directions + self.phases
        return np.hstack([np.cos(z) * np.sqrt(2 / len(self.phases)), np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.raw_steps, self.shares)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=float).reshape(len(column), len(STATISTICS))


def _normal_equations(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Sums over all rows of z z' and z y, added up per task and then by matrix row across tasks."""
    width = len(model.phases) + 1

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width + 1))
        for f in frames:
            z = model.features(_matrix(f["x"]))
            total += z.T @ np.hstack([z, f["good"].to_numpy(float)[:, None]])
        if total[-1, -2] > 0:
            yield pd.DataFrame({"row": range(width), "sums": list(total)})

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": frame["row"][:1], "sums": [np.sum(frame["sums"].tolist(), axis=0)]})

    shape = "row int, sums array<double>"
    sums = rows.mapInPandas(partial, shape).groupBy("row").applyInPandas(add, shape).collect()
    if not sums:
        return np.zeros((width, width)), np.zeros(width)
    total = np.array([r.sums for r in sorted(sums)])
    return total[:, :-1], total[:, -1]


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted least squares (pool adjacent violators)."""
    pools: list[list[float]] = []
    for v, w in zip(values, weights, strict=True):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v2, w2, n2 = pools.pop()
            v1, w1, n1 = pools.pop()
            pools.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.concatenate([np.full(int(n), v) for v, _, n in pools]) if pools else np.empty(0)


def fit_quality(labelled: DataFrame, *, features: int = 256, width: float = 4.0, ridge: float = 1e-4, bins: int = 512, seed: int = 7) -> QualityModel:
    """Fit on all rows of ``labelled`` (doc_id, x, good 0/1).

    Four fifths of the documents, chosen by a hash of their id, give the regression and one fifth the
    calibration, on up to ``bins`` equal steps of the raw score. Without rows every score is 0.5.
    """
    stats = labelled.select(F.posexplode("x")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).collect()
    mean, scale = np.zeros(len(STATISTICS)), np.ones(len(STATISTICS))
    for pos, m, s in stats:
        mean[pos], scale[pos] = m, s if s > 1e-9 else 1.0
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((len(STATISTICS), features)) / width
    start = QualityModel(mean, scale, directions, rng.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.zeros(1), np.full(1, 0.5))

    fold = F.pmod(F.xxhash64("doc_id"), F.lit(5))
    a, b = _normal_equations(labelled.filter(fold != 0), start)
    if not a[-1, -1]:
        return start
    weights = np.linalg.solve(a + ridge * a[-1, -1] * np.eye(len(a)), b)
    fitted = QualityModel(**{**start.__dict__, "weights": weights})

    def binned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            at = np.clip(fitted.raw(_matrix(f["x"])), -0.5, 1.5)
            yield pd.DataFrame({"bin": np.floor((at + 0.5) / 2 * (bins - 1)).astype(int), "at": at, "good": f["good"].astype(float)})

    steps = (
        labelled.filter(fold == 0).mapInPandas(binned, "bin int, at double, good double")
        .groupBy("bin").agg(F.avg("at").alias("at"), F.avg("good").alias("good"), F.count("*").alias("n")).orderBy("bin").collect()
    )
    if not steps:
        return QualityModel(**{**fitted.__dict__, "raw_steps": np.array([0.0, 1.0]), "shares": np.array([0.0, 1.0])})
    shares = isotonic(np.array([s.good for s in steps]), np.array([s.n for s in steps], float))
    return QualityModel(**{**fitted.__dict__, "raw_steps": np.array([s["at"] for s in steps]), "shares": shares})


def score_quality(docs: DataFrame, labels: DataFrame, *, holdout: int = 5, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; others and NULLs teach nothing). Documents whose
    CRC-32 of the id is divisible by ``holdout`` are never learned from. Only the text is ever an input of a
    score. NULL and empty texts are scored like any other, from statistics that are all zero. Repeated rows get
    the same score; a repeated label counts as often as it is given.
    """
    rows = stored(with_statistics(docs), "statistics")
    held = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(holdout)) == 0
    taught = labels.filter("quality in (0, 1)").select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("good"))
    model = fit_quality(stored(rows.filter(~held).join(taught, "doc_id"), "labelled"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.asarray(batch.column(1).flatten()).reshape(-1, len(STATISTICS))
            score = np.clip(model.score(x), 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    scored = rows.mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return score_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))

"""A quality score for documents, learned from labels over statistics of the whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved, text_slices, without

BINS = 2000
_DIGITS, _UPPER, _LOWER = slice(48, 58), slice(65, 91), slice(97, 123)


def statistics(text: bytes) -> list[float]:
    """Length, character, word and line statistics of a whole text; an empty text gives zeros."""
    if not text:
        return [0.0] * 16
    counts, size = np.bincount(np.frombuffer(text, np.uint8), minlength=256), len(text)
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1, np.int64)
    letters = counts[_UPPER].sum() + counts[_LOWER].sum() + counts[128:].sum()
    marks = size - letters - counts[_DIGITS].sum() - counts[32] - counts[9:14].sum()
    stops = counts[33] + counts[46] + counts[63]
    repeats = sum(map(bytes.__eq__, words, words[1:])) if len(words) > 1 else 0
    return [
        np.log1p(size), np.log1p(len(words)), lengths.mean() / 10, lengths.std() / 10, lengths.max() / size,
        letters / size, counts[_UPPER].sum() / size, counts[_DIGITS].sum() / size, marks / size,
        (marks - stops - counts[44]) / n, stops / n, counts[44] / n, counts[9:14].sum() / n,
        len(set(words)) / n, repeats / n, 1 - len(set(lines)) / len(lines),
    ]


def document_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``stats`` (an array) of every whole text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "_text"):
            stats = pa.array([statistics(t) for t in texts], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column(0), stats], [key, "stats"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text).cast("string").alias("_text")).mapInArrow(run, f"`{key}` {kind}, stats array<double>")


class QualityModel:
    """Ridge regression on random Fourier features of a Gaussian kernel, with a monotone calibration.

    ``cos(w.x + b)`` with normal ``w`` and uniform ``b`` has the Gaussian kernel as
    its mean product, so a linear fit on such features approximates kernel ridge
    regression at a cost that is linear in the rows.
    """

    def __init__(self, features: int, width: float, seed: int):
        self.features, self.width, self.seed = features, width, seed
        self.mean = self.spread = self.weights = None
        self.knots, self.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])

    def project(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of standardised statistics, and a constant."""
        x = np.clip((stats - self.mean) / self.spread, -8, 8)
        random = np.random.default_rng(self.seed)
        turns = random.normal(0, 1 / self.width, (x.shape[1], self.features))
        phase = random.uniform(0, 2 * np.pi, self.features)
        waves = np.cos(x @ turns + phase) * np.sqrt(2 / self.features)
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.project(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1."""
        return np.interp(self.raw(stats), self.knots, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Non-decreasing weighted least-squares fit, by pooling neighbours that are out of order."""
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            u = pools[-1]
            pools[-1] = [(u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit_quality(
    labelled: DataFrame, features: int = 256, width: float = 4.0, ridge: float = 1e-3, seed: int = 7
) -> QualityModel | None:
    """Fit a model on ``stats`` and ``label`` (0 or 1); None if there are no labelled rows.

    Every partition adds up its part of the normal equations; only sums of a
    fixed size reach the driver.  Three quarters of the rows fit the scores and
    the rest calibrates them, split by a hash of the statistics.
    """
    model = QualityModel(features, width, seed)
    rows = labelled.where("label in (0, 1) and stats is not null").select(
        "stats", F.col("label").cast("double").alias("label"), (F.pmod(F.xxhash64("stats"), F.lit(4)) == 0).alias("held")
    )
    rows = saved(rows)
    sums = rows.select(F.posexplode("stats").alias("i", "x")).groupBy("i").agg(F.avg("x"), F.stddev_pop("x")).orderBy("i").collect()
    if not sums:
        return None
    model.mean = np.array([r[1] for r in sums])
    model.spread = np.array([r[2] or 1.0 for r in sums])

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            z = model.project(np.vstack(batch["stats"]))
            total += z.T @ np.column_stack([z, batch["label"]])
        yield pd.DataFrame({"i": range(features + 1), "sums": list(total)})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": group["i"][:1], "sums": [np.sum(np.vstack(group["sums"]), axis=0)]})

    shape = "i int, sums array<double>"
    fit = rows.where("not held") if rows.where("not held").take(1) else rows
    parts = fit.select("stats", "label").mapInPandas(add_up, shape).groupBy("i").applyInPandas(add, shape)
    normal = np.vstack([r["sums"] for r in sorted(parts.collect(), key=lambda r: r["i"])])
    count = normal[-1, features]
    model.weights = np.linalg.solve(normal[:, :-1] + ridge * count / features * np.eye(features + 1), normal[:, -1])

    def bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = model.raw(np.vstack(batch["stats"]))
            yield pd.DataFrame({"bin": np.clip((raw + 0.5) / 2 * BINS, 0, BINS - 1).astype(int), "label": batch["label"]})

    held = rows.where("held").select("stats", "label").mapInPandas(bins, "bin int, label double")
    table = held.groupBy("bin").agg(F.avg("label"), F.count("*")).orderBy("bin").collect()
    if table:
        at, level, weight = (np.array(c, float) for c in zip(*table, strict=True))
        # One row of each label, spread over the bins, keeps the ends off 0 and 1.
        model.knots = (at + 0.5) / BINS * 2 - 0.5
        model.levels = isotonic((level * weight + 1 / len(at)) / (weight + 2 / len(at)), weight)
    return model


def score_quality(stats: DataFrame, model: QualityModel | None, key: str = "doc_id") -> DataFrame:
    """``key, score, predicted`` per row of ``stats``; without a model every score is 0.5."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            score = np.clip(model.score(values), 0, 1) if model and len(values) else np.full(len(values), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], [key, "score", "predicted"])

    kind = stats.schema[key].dataType.simpleString()
    return stats.select(key, "stats").mapInArrow(run, f"`{key}` {kind}, score double, predicted int")


def classify_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """``key, score, predicted`` for every document, learned from the labelled ones.

    The score (0 to 1) depends on the text alone.  Null and empty texts are
    scored like any other; repeated rows get equal scores; other columns of
    either table are ignored.  ``labels`` holds ``key`` and ``label``; rows with
    a null key or a label other than 0 and 1 teach nothing.
    """
    stats = saved(document_statistics(docs, key, text))
    known = labels.select(F.col(key), F.col(label).alias("label"))
    return score_quality(stats, fit_quality(stats.join(known, key).select("stats", "label")), key)


def drop_low_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents that the classifier accepts, with all their columns."""
    return without(docs, classify_quality(docs, labels, key, **options).where("predicted = 0"), key)

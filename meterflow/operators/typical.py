"""Typical customers: real meters whose daily load shape stands for many others."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.clustering import load_shapes

#: Meters on which exchanges are judged before the best are counted over all meters.
SAMPLE = 2048
#: Exchanges that are counted over all meters at once.
TRIED = 64
#: Shapes nearer than this are the same but for rounding.
SAME = 1e-9


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of ``a`` to all rows of ``b``, exact for equal rows."""
    return np.stack([np.sqrt(((a - row) ** 2).sum(axis=1)) for row in b], axis=1)


def _exchange_costs(to_chosen: np.ndarray, to_new: np.ndarray) -> np.ndarray:
    """Sum of distances after putting each new point in the place of each chosen one."""
    rest = [np.delete(to_chosen, i, axis=1).min(axis=1, initial=np.inf) for i in range(to_chosen.shape[1])]
    return np.stack([np.minimum(r[:, None], to_new).sum(axis=0) for r in rest], axis=1)


def _first_choice(shapes: np.ndarray, k: int) -> list[int]:
    """Greedy start: each next point lowers the sum of distances the most."""
    between = _distances(shapes, shapes)
    chosen, nearest = [], np.full(len(shapes), np.inf)
    while len(chosen) < k:
        best = int(np.minimum(nearest[:, None], between).sum(axis=0).argmin())
        if chosen and between[best, chosen].min() < SAME:
            apart = np.flatnonzero(nearest >= SAME)
            if not len(apart):
                break
            best = int(apart[0])
        chosen.append(best)
        nearest = np.minimum(nearest, between[:, best])
    return chosen


def _promising(shapes: DataFrame, sample: np.ndarray, chosen: np.ndarray) -> list:
    """The meters that would lower the sum of distances most, judged on the sample."""
    to_chosen = _distances(sample, chosen)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column("shape"))
            costs = _exchange_costs(to_chosen, _distances(sample, own)).min(axis=1)
            costs[_distances(own, chosen).min(axis=1) < SAME] = np.inf
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("shape"), pa.array(costs)], ["id", "shape", "cost"])

    judged = shapes.mapInArrow(judge, "id string, shape array<double>, cost double")
    return judged.where("cost < double('infinity')").orderBy("cost", "id").limit(TRIED).collect()


def _total_costs(shapes: DataFrame, chosen: np.ndarray, new: np.ndarray) -> tuple[float, np.ndarray]:
    """Sum of distances over all meters now, and after each exchange."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column("shape"))
            to_chosen = _distances(own, chosen)
            sums = [to_chosen.min(axis=1).sum(), *_exchange_costs(to_chosen, _distances(own, new)).ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums))), pa.array(sums)], ["at", "part"])

    sums = shapes.mapInArrow(add, "at long, part double").groupBy("at").agg(F.sum("part").alias("total")).orderBy("at")
    now, *then = [r.total for r in sums.collect()]
    return now, np.array(then).reshape(len(new), -1)


def choose_typical(shapes: DataFrame, k: int = 3) -> list[tuple[str, list[float]]]:
    """``k`` meters of ``id, shape`` with different shapes that lie near all others.

    Starts from a good choice in a fixed sample of ``SAMPLE`` meters, which is all
    of a smaller table, and exchanges one meter at a time while that lowers the
    sum of distances over all meters.  Candidates are all meters, judged on the
    sample; the ``TRIED`` best of each round are counted exactly.
    """
    drawn = shapes.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    if not drawn:
        return []
    sample = np.array([r["shape"] for r in drawn])
    chosen = [(drawn[i]["id"], drawn[i]["shape"]) for i in _first_choice(sample, k)]
    while True:
        points = np.array([s for _, s in chosen])
        new = _promising(shapes, sample, points)
        if not new:
            return chosen
        now, then = _total_costs(shapes, points, np.array([r["shape"] for r in new]))
        best, out = np.unravel_index(then.argmin(), then.shape)
        if then[best, out] >= now * (1 - 1e-9):
            return chosen
        chosen[out] = (new[best]["id"], new[best]["shape"])


def typical_customers(canonical: DataFrame, k: int = 3) -> DataFrame:
    """``id, typical_id, distance``: the typical meter that each meter resembles most.

    Shapes are mean daily curves divided by their total, so a meter's size does
    not matter; meters without any usage have none and are left out.
    """
    shapes = load_shapes(canonical).persist()
    chosen = sorted(choose_typical(shapes, k))
    if not chosen:
        shapes.unpersist()
        return shapes.select("id", F.col("id").alias("typical_id"), F.lit(0.0).alias("distance"))

    def distance(typical: list[float]) -> F.Column:
        squares = F.zip_with("shape", F.lit(typical), lambda a, b: (a - b) * (a - b))
        return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda x, y: x + y))

    near = F.array(*(F.struct(distance(shape).alias("distance"), F.lit(meter).alias("typical_id")) for meter, shape in chosen))
    return shapes.select("id", F.array_min(near).alias("_n")).select("id", "_n.typical_id", "_n.distance")

"""Shared helpers: whole-text batches, lineage cuts and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import saved, use_scratch

SLICE_BYTES = 2 << 20


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into slices of a few megabytes, with their texts as UTF-8 bytes.

    A null text becomes empty bytes.  A single text longer than the slice size
    forms a slice of its own, so memory follows the longest text, not the batch.
    """
    for batch in batches:
        lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0))
        ends = np.cumsum(lengths)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + SLICE_BYTES, side="right")))
            part = batch.slice(start, stop - start)
            start = stop
            yield part, [t or b"" for t in part.column(text).cast(pa.binary()).to_pylist()]


def if_small(df: DataFrame, rows: int) -> DataFrame:
    """Mark a saved table for broadcast if it has at most ``rows`` rows; a larger one is joined by a shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def without(docs: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs`` whose key is not in ``dropped``, with all their columns.

    Rows that share a key stay or go together; a null key counts as a value.
    """
    gone = if_small(saved(dropped.select(F.col(key).alias("_gone")).distinct()), 500_000)
    return docs.join(gone, docs[key].eqNullSafe(gone["_gone"]), "left_anti")


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest node index reachable from each of ``n`` nodes over the links ``a[i]``-``b[i]``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected edge table ``(a, b)`` with its smallest reachable node.

    Alternating star contraction: every node links its larger neighbours, then
    its smaller ones, to the smallest neighbour it knows, until nothing moves.
    The rounds grow with the logarithm of the longest path.  Each round counts
    minima before the shuffle, so a node with very many neighbours costs one
    row per task.  Returns ``(node, component)`` for nodes with a link; self
    links and repeated edges are ignored.
    """
    edges = saved(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        stars = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stars.where("a <> b").distinct()
        low = stars.groupBy("a").agg(F.min("b").alias("low"))
        edges = saved(
            stars.join(low, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*")
            .where("a <> b")
            .distinct()
        )

"""Near-duplicate embeddings by cosine similarity, found in quantised tiles."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import connected_components, if_small, local_roots, saved

ROWS = 512
PAIRS = 1 << 16


class Tile:
    """Unit vectors rounded to int8 steps, with the exact length of each rounding error.

    For unit vectors x, y with roundings x', y' and errors e = |x - x'|, f = |y - y'|:
    |x.y - x'.y'| <= e + (1 + e) f.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        unit = vectors / self.norms[:, None]
        self.scale = np.abs(unit).max(axis=1) / 127
        steps = np.rint(unit / self.scale[:, None])
        self.error = np.sqrt(((unit - steps * self.scale[:, None]) ** 2).sum(axis=1))
        # Products of int8 steps add up exactly in float32 below 2**24.
        self.steps = steps.astype(np.float32 if 127 * 127 * vectors.shape[1] < 1 << 24 else np.float64)


def tile_links(a: Tile, b: Tile, threshold: float, same: bool):
    """Yield ``(i, j)`` index arrays of the pairs with cosine of at least ``threshold``.

    The int8 product plus its error bound rules out most pairs; the others are
    computed again in double precision.  ``same`` tiles give each pair once.
    """
    spread = b.error * (1 + a.error.max(initial=0)) + 1e-5
    for top in range(0, len(a.norms), ROWS):
        rows = slice(top, top + ROWS)
        close = a.steps[rows] @ b.steps.T
        close *= b.scale.astype(close.dtype)
        close *= a.scale[rows, None].astype(close.dtype)
        close += spread.astype(close.dtype)
        i, j = np.nonzero(close >= (threshold - a.error[rows, None]).astype(close.dtype))
        i += top
        if same:
            i, j = i[i < j], j[i < j]
        kept = [np.empty(0, bool)]
        for k in range(0, len(i), PAIRS):
            x, y = i[k : k + PAIRS], j[k : k + PAIRS]
            cosine = (a.vectors[x] * b.vectors[y]).sum(axis=1) / (a.norms[x] * b.norms[y])
            kept.append(cosine >= threshold)
        exact = np.concatenate(kept)
        yield i[exact], j[exact]


def link_embeddings(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95, tile: int = 4096
) -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``threshold``.

    Returns ``key, n_links, component_id, kept`` per row: the number of other
    rows linked directly, the smallest key reachable over links, and whether the
    row is that one.  Vectors that are null, empty or zero, or that hold null or
    non-finite components, link with nothing.  Vectors of different lengths do
    not link.  Rows that share a key count one by one.  A row without a key can link,
    but names a group only if none of its rows has a key; the group is null then.

    Equal vectors are merged first, so a group of copies is compared once and
    counts with its size.  Distinct vectors are dealt into tiles of about
    ``tile`` rows, and every two tiles meet in one task.  A task returns link
    counts and the links of a spanning forest, never all pairs.
    """
    rows = df.select(F.col(key).alias("_key"), F.col(vector).cast("array<double>").alias("_vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("_vector", finite) & F.exists("_vector", lambda x: x != 0), F.lit(False))
    valid = rows.where(usable)
    # Classes get numbers of their own, as keys may repeat or be null; a stored table keeps them.
    classes = saved(
        valid.groupBy("_vector").agg(F.min("_key").alias("_least"), F.count("*").alias("_copies"))
        .withColumn("_class", F.monotonically_increasing_id())
    )
    tiles = max(1, ceil(classes.count() / tile))
    own = F.pmod(F.xxhash64("_class"), F.lit(tiles)).cast("int")
    dealt = classes.withColumn("_tile", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    dealt = dealt.select(
        F.size("_vector").alias("_dim"), F.least("_tile", "_other").alias("_i"), F.greatest("_tile", "_other").alias("_j"),
        "_tile", "_class", "_copies", "_vector",
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        low, high, tile_no = (group.column(c).to_numpy() for c in ("_i", "_j", "_tile"))
        same = bool(low[0] == high[0])
        order = np.argsort(tile_no, kind="stable")
        n_a = len(order) if same else int((tile_no == low[0]).sum())
        flat = group.column("_vector").combine_chunks().flatten().to_numpy()
        vectors = flat.reshape(len(order), -1)[order]
        names, copies = group.column("_class").to_numpy()[order], group.column("_copies").to_numpy()[order]
        a, shift = Tile(vectors[:n_a]), 0 if same else n_a
        b = a if same else Tile(vectors[n_a:])
        links, near, far = np.zeros(len(order)), [], []
        for i, j in tile_links(a, b, threshold, same):
            j = j + shift
            links += np.bincount(i, copies[j], len(order)) + np.bincount(j, copies[i], len(order))
            root = local_roots(i, j, len(order)) if len(i) else np.arange(len(order))
            near.append(np.flatnonzero(root != np.arange(len(order))))
            far.append(root[near[-1]])
        near, far = (np.concatenate([np.empty(0, np.int64), *x]) for x in (near, far))
        root = local_roots(near, far, len(order)) if len(near) else np.arange(len(order))
        hit = np.flatnonzero(links)
        return pa.table({"_class": names[hit], "_links": links[hit].astype(np.int64), "_root": names[root[hit]]})

    found = saved(dealt.groupBy("_dim", "_i", "_j").applyInArrow(compare, "_class long, _links long, _root long"))
    degrees = found.groupBy("_class").agg(F.sum("_links").alias("_links"))
    groups = connected_components(found.select(F.col("_class").alias("a"), F.col("_root").alias("b")))
    members = saved(groups.join(classes.select(F.col("_class").alias("node"), "_least"), "node"))
    names = members.groupBy("component").agg(F.min("_least").alias("_name"))
    lowest = members.join(if_small(saved(names), 500_000), "component").select(F.col("node").alias("_class"), "_name")
    labels = classes.join(degrees, "_class", "left").join(lowest, "_class", "left").select(
        "_vector",
        (F.coalesce("_links", F.lit(0)) + F.col("_copies") - 1).alias("n_links"),
        F.coalesce("_name", "_least").alias("component_id"),
    )
    linked = valid.join(labels, "_vector").select("_key", "n_links", "component_id")
    alone = rows.where(~usable).select("_key", F.lit(0).cast("long"), "_key")
    return linked.union(alone).select(
        F.col("_key").alias(key), "n_links", "component_id", F.col("_key").eqNullSafe(F.col("component_id")).alias("kept")
    )

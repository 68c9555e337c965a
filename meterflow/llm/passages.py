"""Removal of word passages that an earlier place in the corpus already holds."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import saved, text_slices
from .suffixes import PrefixHashes, mixed

#: Every difference modulo 13 lies between two of these places: whatever the
#: distance of two equal passages, some place among 13 is covered in both.
PERIOD, COVER = 13, (0, 1, 3, 9)
CUT = 16
#: Sums over longer words may cancel out for certain repeating letters.
SUMMED = 32


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of a text, which ASCII white space separates."""
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate(([False], (data != 32) & ((data < 9) | (data > 13)), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    hashes = mixed(PrefixHashes(data).of(start, end - start)) ^ (end - start).astype(np.uint64)
    for i in np.flatnonzero(end - start > SUMMED).tolist():
        hashes[i] = int.from_bytes(hashlib.blake2b(text[start[i] : end[i]], digest_size=8).digest())
    return hashes


def cover_anchors(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Covered places of a text and the hashes of the words that follow.

    An anchor is so short that a passage of ``length`` words holds one at each
    of 13 consecutive places.
    """
    size = length - PERIOD + 1
    if len(words) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    places = np.arange(len(words) - size + 1)
    places = places[np.isin(places % PERIOD, COVER)]
    return places, mixed(PrefixHashes(words).of(places, size))


def marks_of(values: np.ndarray, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """32 more bits for the hashes of substrings: sums over other values of the same words."""
    return (mixed(PrefixHashes(mixed(~values)).of(start, length)) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def passage_chunks(words: np.ndarray, repeated: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int, np.ndarray, np.ndarray]]:
    """Windows of ``length`` words around repeated anchors: start, size, hash and mark of each chunk, and those of its windows.

    ``repeated`` has the first place of every repeated anchor of the text.  Hash
    and mark together have 96 bits, so that chance never makes two passages equal,
    however large the corpus.

    An anchor extends to all windows that hold it at one of 13 places.
    Neighbouring windows form chunks that end where a window's hash says so, so
    copies of a long passage have equal chunks inside.  A chunk that its own text
    already holds earlier comes without window hashes and with a hash of its own.
    """
    last = len(words) - length
    if last < 0:
        return
    places, hashes = cover_anchors(words, length)
    anchors = places[np.isin(hashes, hashes[np.isin(places, repeated)])]
    near = np.zeros(last + 2, np.int64)
    np.add.at(near, np.clip(anchors - PERIOD + 1, 0, last + 1), 1)
    np.add.at(near, np.clip(anchors + 1, 0, last + 1), -1)
    starts = np.flatnonzero(np.cumsum(near)[: last + 1] > 0)
    if not len(starts):
        return
    windows, marks = mixed(PrefixHashes(words).of(starts, length)), marks_of(words, starts, length)
    new = np.concatenate(([True], (np.diff(starts) > 1) | (windows[1:] % np.uint64(CUT) == 0)))
    heads = np.flatnonzero(new)
    sizes = np.diff(np.append(heads, len(starts)))
    chunks = mixed(PrefixHashes(windows).of(heads, sizes)) ^ sizes.astype(np.uint64)
    chunk_marks = marks_of(windows ^ marks.view(np.uint32), heads, sizes)
    first = np.zeros(len(heads), bool)
    first[np.unique(chunks, return_index=True)[1]] = True
    # Neighbouring chunks that are known to be repeated need one row only.
    joined = ~first & np.concatenate(([False], ~first[:-1] & (starts[heads[1:] - 1] + 1 == starts[heads[1:]])))
    groups = np.flatnonzero(~joined)
    sizes = np.add.reduceat(sizes, groups)
    own = mixed(chunks + starts[heads].astype(np.uint64))
    for i, size in zip(groups.tolist(), sizes.tolist(), strict=True):
        head, end = heads[i], heads[i] + size * first[i]
        chunk = int((chunks if first[i] else own)[i].view(np.int64))
        yield int(starts[head]), size, chunk, int(chunk_marks[i]), windows[head:end].view(np.int64), marks[head:end]


def remove_later_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 20) -> DataFrame:
    """Remove every word covered by a passage of ``length`` words that also starts earlier.

    Earlier means a smaller key, or the same document and a smaller start;
    passages are judged on the input.  Returns ``key, n_words, n_removed, kept,
    kept_sha256``: the kept words joined by one space, and the SHA-256 of that.

    Null and empty texts have no words, shorter texts stay whole, and other
    columns are ignored.  Rows that repeat key and text count as one document;
    a null key sorts first.  Different texts under one key share what is removed,
    so their keys should differ.

    Anchors are hashed only at the places of a difference cover, and those that
    occur once are dropped.  Around the others windows are compared, first in
    chunks and then, for the earliest copy of each chunk, one by one.
    """
    if length < PERIOD:
        raise ValueError(f"passages need at least {PERIOD} words")
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("doc"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            found = []
            for t in texts:
                places, hashes = cover_anchors(word_hashes(t), length)
                distinct, first, times = np.unique(hashes, return_index=True, return_counts=True)
                found.append((places[first], distinct, times))
            owner = np.repeat(np.arange(len(texts)), [len(f[0]) for f in found])
            places, hashes, times = (np.concatenate(x) for x in zip(*found, strict=True))
            columns = [pa.array(c) for c in (places.astype(np.int32), hashes.view(np.int64), times.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([part.column("doc").take(pa.array(owner)), *columns], ["doc", "place", "anchor", "times"])

    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            lists = part.column("places").to_pylist()
            found = [(i, *c) for i, (t, a) in enumerate(zip(texts, lists, strict=True)) for c in passage_chunks(word_hashes(t), np.array(a), length)]
            if found:
                owner, *values = zip(*found, strict=True)
                columns = [pa.array(v, kind) for v, kind in zip(values, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc").take(pa.array(owner)), *columns], names)

    names = ["doc", "start", "n", "chunk", "mark", "windows", "marks"]
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32())]

    anchors = rows.mapInArrow(anchor, f"doc {kind}, place int, anchor long, times int")
    repeated = anchors.withColumn("n", F.sum("times").over(Window.partitionBy("anchor"))).where("n > 1")
    places = saved(repeated.groupBy("doc").agg(F.collect_set("place").alias("places")))
    near = rows.join(places.withColumnRenamed("doc", "_doc"), F.col("doc").eqNullSafe(F.col("_doc"))).drop("_doc")
    chunks = near.mapInArrow(chunk, f"doc {kind}, start int, n int, chunk long, mark int, windows array<long>, marks array<int>")
    place = F.struct("doc", "start")
    chunks = chunks.withColumn("first", F.min(place).over(Window.partitionBy("chunk", "mark")) == place)
    # Both uses of the chunks read the same columns, so that Spark finds and shuffles them once.
    later = chunks.where("not first or size(windows) = 0 or size(marks) = 0").select("doc", "start", "n")
    single = chunks.where("first").select("doc", "start", "n", "marks", F.posexplode("windows").alias("k", "window")).where("k < n")
    single = single.select("doc", (F.col("start") + F.col("k")).alias("start"), "window", F.col("marks")[F.col("k")].alias("mark"))
    single = single.withColumn("first", F.min(place).over(Window.partitionBy("window", "mark")) == place)
    spans = later.union(single.where("not first").select("doc", "start", F.lit(1)))
    per_doc = spans.groupBy(F.col("doc").alias("_doc")).agg(F.collect_set(F.struct("start", "n")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            lists = part.column("spans")
            flat, ends = lists.flatten(), np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
            starts, counts = flat.field("start").to_numpy(), flat.field("n").to_numpy()
            out = []
            for t, a, b in zip(texts, [0, *ends[:-1]], ends, strict=True):
                words = t.split()
                cover = np.zeros(len(words) + 1, np.int64)
                np.add.at(cover, np.minimum(starts[a:b], len(words)), 1)
                np.add.at(cover, np.minimum(starts[a:b] + counts[a:b] - 1 + length, len(words)), -1)
                gone = np.cumsum(cover)[:-1] > 0
                kept = b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g)
                out.append((len(words), int(gone.sum()), kept.decode(), hashlib.sha256(kept).hexdigest()))
            columns = [pa.array(c) for c in zip(*out, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc"), *columns], [key, "n_words", "n_removed", "kept", "kept_sha256"])

    joined = rows.join(per_doc, F.col("doc").eqNullSafe(F.col("_doc")), "left").drop("_doc")
    return joined.mapInArrow(remove, f"`{key}` {kind}, n_words long, n_removed long, kept string, kept_sha256 string")

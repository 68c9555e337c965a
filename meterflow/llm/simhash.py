"""Near-duplicate documents by similar SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from math import floor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import connected_components, if_small, saved, text_slices, without

BITS = 64
SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text: a bit is set if more than half of its shingle hashes set it.

    Words are separated by ASCII white space and lower-cased for A-Z.  A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    starts = np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)))
    size = min(shingle, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), (starts[size:] - 1).tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``key`` and the 64-bit ``fingerprint`` (a signed long) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "_text"):
            values = pa.array([fingerprint(t, shingle) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0), values], [key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("_text"))
    return rows.mapInArrow(run, f"`{key}` {kind}, fingerprint long")


def near_fingerprints(prints: DataFrame, distance: int = 3, segments: int = 8) -> DataFrame:
    """Pairs ``(a, b)`` of different fingerprints that differ in at most ``distance`` bits.

    The bits form a ring of equal segments.  If two fingerprints differ in at
    most ``distance`` bits, some chain of consecutive segments stays within its
    proportional budget at every length: after l segments it has at most
    ``l * distance / segments`` differing bits.  The leading segments, whose
    budget is 0, and all but one of the next, whose budget is 1, are therefore
    equal and serve as the join key.  Longer chains are checked next, and the
    full distance last.  ``prints`` has one distinct ``fingerprint`` per row, so
    the partners of one are limited by the distance, not by the corpus.
    """
    width = BITS // segments
    if width * segments != BITS or not 0 < distance < segments:
        raise ValueError("segments must divide 64 and exceed a positive distance")
    budget = [floor(length * distance / segments) for length in range(1, segments + 1)]
    exact, loose = budget.count(0), budget.count(1)
    rotated = lambda turn: F.col("fingerprint") if not turn else F.shiftleft("fingerprint", turn).bitwiseOR(F.shiftrightunsigned("fingerprint", BITS - turn))
    keys = []
    for start in range(segments):
        for free in range(loose):
            kept = sum(((1 << width) - 1) << (BITS - width * (s + 1)) for s in range(exact + loose) if s != exact + free)
            mask = kept - (1 << BITS) if kept >> (BITS - 1) else kept
            ring = rotated(width * start)
            keys.append(F.struct(F.lit(start * loose + free).alias("chain"), ring.bitwiseAND(F.lit(mask)).alias("part"), ring.alias("ring")))
    rows = prints.select("fingerprint", F.explode(F.array(*keys)).alias("k")).select("fingerprint", "k.*")
    a, b = rows.alias("a"), rows.alias("b")
    differing = F.col("a.ring").bitwiseXOR(F.col("b.ring"))
    near = F.bit_count(differing) <= distance
    for length in range(exact + loose, segments):
        near = (F.bit_count(F.shiftrightunsigned(differing, BITS - width * length)) <= budget[length - 1]) & near
    same_key = (F.col("a.chain") == F.col("b.chain")) & (F.col("a.part") == F.col("b.part"))
    pairs = a.join(b, same_key & (F.col("a.fingerprint") < F.col("b.fingerprint")) & near)
    return pairs.select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def simhash_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """``key, fingerprint, component_id`` for every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest key reachable over links.  Texts that are
    null or hold no words have fingerprint 0 and link like any other.  Equal
    fingerprints are merged before the search, so copies cost one row.  Repeated
    keys keep one row each; a null key joins no component id of others.
    """
    marked = saved(fingerprints(docs, key, text, shingle))
    distinct = marked.groupBy("fingerprint").agg(F.min(key).alias("_first"))
    parts = connected_components(near_fingerprints(distinct.select("fingerprint"), distance))
    labelled = distinct.join(parts, distinct["fingerprint"] == parts["node"], "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_part")
    )
    smallest = labelled.groupBy("_part").agg(F.min("_first").alias("component_id"))
    groups = labelled.join(smallest, "_part").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest key, with all its columns.

    Rows are told apart by key and text, so different texts under one key are
    judged separately.  Of rows that repeat both, one stays; null keys come last.
    """
    row = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.xxhash64(F.col(text).cast("string")).alias("text"))
    marked = docs.select(row.alias("_row"), F.struct(*docs.columns).alias("_doc"))
    groups = saved(simhash_groups(docs.select(row.alias("_row"), text), "_row", text, **options))
    first = F.col("_row").eqNullSafe(F.col("component_id"))
    repeated = saved(groups.where(first).groupBy("_row").count().where("count > 1").select(F.col("_row").alias("_again")))
    single = without(marked, groups.where(~first).select("_row").union(repeated), "_row")
    again = marked.join(if_small(repeated, 500_000), F.col("_row").eqNullSafe(F.col("_again")), "left_semi")
    return single.union(again.dropDuplicates(["_row"])).select("_doc.*")

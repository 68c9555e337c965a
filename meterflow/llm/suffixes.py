"""Removal of byte strings that occur more than once in a corpus, by sorting suffixes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import if_small, saved, text_slices

ANCHOR = 32
BLOCK = 1 << 17
GROUP_BYTES = 1 << 19
#: Runs at one anchor that a single task may sort, about 1 MB of text.
CROWD = 4096

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class PrefixHashes:
    """Polynomial hashes of all prefixes of an array of bytes or 64-bit values, modulo 2**64.

    The base is odd and so has an inverse: the hash of any substring follows
    from two prefixes, whatever its place.
    """

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        self.back = np.cumprod(down, dtype=np.uint64)
        self.prefix = np.zeros(n, np.uint64)
        values = _BYTES[data] if data.dtype == np.uint8 else data
        np.cumsum(values * np.cumprod(up, dtype=np.uint64)[:-1], out=self.prefix[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hashes of the substrings of the given lengths at ``start``."""
        return (self.prefix[start + length] - self.prefix[start]) * self.back[start]

    def every(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length."""
        return (self.prefix[length:] - self.prefix[:-length]) * self.back[:-length]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread hash values evenly, so that their order is random."""
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def anchored_runs(pieces: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Group the windows of ``length`` bytes by the anchor that each contains.

    The anchor of a window is its short substring with the smallest hash, the
    leftmost if there are several; equal windows have equal anchors at equal
    places.  Neighbouring windows mostly share one, and form a run.  Returns for
    each run its piece, first window, number of windows, anchor hash, distance
    from the first window to the anchor, and a hash of all its bytes.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    begin = np.cumsum(sizes) - sizes
    anchor = min(ANCHOR, length)
    hashes = PrefixHashes(data)
    every = mixed(hashes.every(anchor))
    place = np.uint64((1 << 21) - 1)
    least, span, width = (every & ~place) | np.arange(len(every), dtype=np.uint64), 1, length - anchor + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    at = (least & place).astype(np.int64)
    owner = np.repeat(np.arange(len(pieces)), sizes)[: len(at)]
    whole = np.arange(len(at)) + length <= (begin + sizes)[owner]
    change = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (whole[1:] != whole[:-1]) | (owner[1:] != owner[:-1]), [True])))
    first, count = change[:-1], np.diff(change)
    first, count = first[whole[first]], count[whole[first]]
    return owner[first], first - begin[owner[first]], count, every[at[first]], at[first] - first, hashes.of(first, count - 1 + length)


def compare_suffixes(hashes: PrefixHashes, data: np.ndarray, x: np.ndarray, y: np.ndarray, length: int) -> np.ndarray:
    """-1, 0 or 1 for the order of the suffixes at ``x`` and ``y``, judged on ``length`` bytes.

    A binary search over prefix hashes finds their common extension, so a
    comparison takes a logarithmic number of steps.
    """
    result = np.zeros(len(x), np.int8)
    differ = np.flatnonzero(hashes.of(x, length) != hashes.of(y, length))
    x, y = x[differ], y[differ]
    low, high = np.zeros(len(x), np.int64), np.full(len(x), length - 1)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.of(x, middle) == hashes.of(y, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    result[differ] = np.where(data[x + low] < data[y + low], -1, 1)
    return result


def sort_suffixes(hashes: PrefixHashes, data: np.ndarray, order: np.ndarray, first: np.ndarray, size: np.ndarray, length: int) -> np.ndarray:
    """Merge-sort many groups of suffixes at once.

    ``order`` holds suffix positions, group by group; ``first`` and ``size`` give
    each entry's group.  In every pass each suffix finds its rank in the
    neighbouring run by binary search, which is its place in the merged run.
    """
    width = 1
    while width < size.max(initial=1):
        index = np.flatnonzero(size > width)
        local, start, item = index - first[index], first[index], order[index]
        block = local // width
        other = (block ^ 1) * width
        low, high = np.zeros(len(index), np.int64), np.clip(size[index] - other, 0, width)
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            rival = order[start[open_] + other[open_] + middle]
            before = compare_suffixes(hashes, data, rival, item[open_], length)
            lower = (before < 0) | ((before == 0) & (block[open_] % 2 == 1))
            low[open_] = np.where(lower, middle + 1, low[open_])
            high[open_] = np.where(lower, high[open_], middle)
        merged = order.copy()
        merged[start + block // 2 * 2 * width + local % width + low] = item
        order, width = merged, 2 * width
    return order


def repeated_reach(texts: list[bytes], counts: np.ndarray, anchors: np.ndarray, leads: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each run that also stands in another run; -1 if none.

    Windows can only be equal if they have the same anchor at the same distance,
    so the suffixes are sorted within such groups, and equal ones are neighbours.
    All windows of a run share its anchor: together they cover one stretch, for
    which the outermost two are enough.  Those two are compared byte by byte.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begin = np.cumsum(sizes) - sizes
    hashes = PrefixHashes(data)
    run = np.repeat(np.arange(len(texts)), counts)
    step = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    group = mixed(anchors[run] + (leads[run] - step).astype(np.uint64) * np.uint64(_BASE))
    by_group = np.argsort(group, kind="stable")
    change = np.flatnonzero(np.concatenate(([True], group[by_group][1:] != group[by_group][:-1], [True])))
    sizes_of_groups = np.diff(change)
    sizes_of_groups = sizes_of_groups[sizes_of_groups > 1]
    size = np.repeat(np.diff(change), np.diff(change))
    by_group, size = by_group[size > 1], size[size > 1]
    first_reach, last_reach = np.full(len(texts), -1), np.full(len(texts), -1)
    if not len(by_group):
        return first_reach, last_reach
    suffix = begin[run] + step
    owner = np.full(len(data), -1)
    owner[suffix] = run
    first = np.repeat(np.cumsum(sizes_of_groups) - sizes_of_groups, sizes_of_groups)
    order = sort_suffixes(hashes, data, suffix[by_group], first, size, length)
    x, y = order[:-1], order[1:]
    twins = np.flatnonzero((first[1:] == first[:-1]) & (hashes.of(x, length) == hashes.of(y, length)))
    a, b = np.concatenate([x[twins], y[twins]]), np.concatenate([y[twins], x[twins]])
    window = np.arange(length)
    while len(a):
        runs, steps = owner[a], a - begin[owner[a]]
        low, high = np.full(len(texts), len(data)), np.full(len(texts), -1)
        np.minimum.at(low, runs, steps)
        np.maximum.at(high, runs, steps)
        outer = np.flatnonzero((steps == low[runs]) | (steps == high[runs]))
        wrong = np.concatenate([np.empty(0, np.int64), *(
            part[(data[a[part, None] + window] != data[b[part, None] + window]).any(axis=1)]
            for part in np.array_split(outer, 1 + len(outer) // 20_000)
        )])
        if not len(wrong):
            found = high >= 0
            first_reach[found], last_reach[found] = low[found], high[found]
            break
        a, b = np.delete(a, wrong), np.delete(b, wrong)
    return first_reach, last_reach


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """One row per run of windows that share an anchor, for every whole text.

    Where a text repeats a short pattern, equal runs follow each other; they
    form one row, and ``times`` counts them.
    """
    names = ["doc", "start", "windows", "anchor", "lead", "content", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            ids = part.column("doc").to_numpy()
            held, size = [], 0
            cuts = ((i, at, t[at : at + BLOCK + length - 1]) for i, t in enumerate(texts) for at in range(0, len(t) - length + 1, BLOCK))
            for cut in cuts:
                if size + len(cut[2]) > 2 * BLOCK:
                    yield emit(ids, held)
                    held, size = [], 0
                held.append(cut)
                size += len(cut[2])
            if held:
                yield emit(ids, held)

    def emit(ids: np.ndarray, held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        rows, offsets = np.array([h[0] for h in held]), np.array([h[1] for h in held])
        piece, start, count, anchor, lead, content = anchored_runs([h[2] for h in held], length)
        follows = np.zeros(len(piece), bool)
        follows[1:] = (piece[1:] == piece[:-1]) & (start[1:] == start[:-1] + count[:-1]) & (content[1:] == content[:-1]) & (anchor[1:] == anchor[:-1]) & (lead[1:] == lead[:-1]) & (count[1:] == count[:-1])
        head = np.flatnonzero(~follows)
        times = np.diff(np.append(head, len(piece)))
        piece, start, count, anchor, lead, content = (c[head] for c in (piece, start, count, anchor, lead, content))
        columns = [
            ids[rows[piece]], start + offsets[piece], count.astype(np.int32), anchor.view(np.int64), lead.astype(np.int32),
            content.view(np.int64), times.astype(np.int32),
        ]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return docs.select("doc", "text").mapInArrow(run, "doc long, start long, windows int, anchor long, lead int, content long, times int")


def _run_texts(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted runs, cut out of their documents."""
    per_doc = wanted.groupBy("doc").agg(F.collect_list(F.struct("start", "windows", "anchor", "lead", "content")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            lists = part.column("runs")
            rows = lists.flatten()
            owner = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
            starts, counts = rows.field("start").to_numpy(), rows.field("windows").to_numpy()
            cuts = [texts[i][a : a + n - 1 + length] for i, a, n in zip(owner.tolist(), starts.tolist(), counts.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(rows.field(c) for c in ("windows", "anchor", "lead", "content")), pa.array(cuts, pa.binary())], names)

    names = ["windows", "anchor", "lead", "content", "bytes"]
    return docs.join(per_doc, "doc").mapInArrow(cut, "windows int, anchor long, lead int, content long, bytes binary")


def _reaches(texts: DataFrame, length: int) -> DataFrame:
    """For each run with different neighbours in its group, the repeated windows' first and last place.

    ``first`` counts the windows of the whole run before those given.
    """

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, enough = [], GROUP_BYTES
        for batch in batches:
            rows = max(1, batch.num_rows * GROUP_BYTES // max(1, batch.nbytes))
            for at in range(0, batch.num_rows, rows):
                held.append(batch.slice(at, rows))
                if sum(b.nbytes for b in held) < enough:
                    continue
                table = pa.Table.from_batches(held).combine_chunks()
                groups = table.column("group").to_numpy()
                # The last group may go on in the next slice.
                full = int(np.searchsorted(groups, groups[-1]))
                held = table.slice(full).to_batches()
                enough = GROUP_BYTES if full else 2 * enough
                if full:
                    yield solved(table.slice(0, full))
        if held:
            yield solved(pa.Table.from_batches(held))

    def solved(table: pa.Table) -> pa.RecordBatch:
        values = {c: table.column(c).to_numpy() for c in ("windows", "anchor", "lead", "content", "group", "first")}
        low, high = repeated_reach(table.column("bytes").to_pylist(), values["windows"], values["group"].view(np.uint64), values["lead"], length)
        kept = low >= 0
        columns = [values["anchor"][kept], values["content"][kept], (low + values["first"])[kept], (high + values["first"])[kept]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "content", "low", "high"])

    dealt = texts.repartition("group").sortWithinPartitions("group")
    return dealt.mapInArrow(resolve, "anchor long, content long, low long, high long")


def _cut_runs(texts: DataFrame, width: int, length: int) -> DataFrame:
    """Cut runs where the distance from a window to its anchor passes a multiple of ``width``.

    All windows of a part share ``length - width`` bytes and more around the
    anchor.  Equal windows stand at equal distances, so they meet in the same
    ``group`` of parts that share these bytes.
    """
    parts = texts.withColumn("part", F.explode(F.expr(f"sequence((lead - windows + 1) div {width}, lead div {width})"))).withColumns({
        "far": F.least("lead", (F.col("part") + 1) * width - 1), "near": F.greatest(F.col("lead") - F.col("windows") + 1, F.col("part") * width),
    })
    skipped, windows = F.col("lead") - F.col("far"), F.col("far") - F.col("near") + 1
    parts = parts.select(
        "anchor", "content", "part", (F.col("first") + skipped).cast("int").alias("first"), windows.cast("int").alias("windows"), F.col("far").cast("int").alias("lead"),
        F.substring("bytes", (skipped + 1).cast("int"), (windows - 1 + length).cast("int")).alias("bytes"),
    )
    furthest = F.least((F.col("part") + 1) * width - 1, F.lit(length - min(ANCHOR, length)))
    common = F.substring("bytes", (F.col("lead") - F.col("part") * width + 1).cast("int"), (length - furthest + F.col("part") * width).cast("int"))
    return parts.withColumn("group", F.xxhash64("anchor", "part", common)).drop("part")


def _crowded_reaches(texts: DataFrame, length: int, crowd: int) -> DataFrame:
    """Like `_reaches`, for anchors with more different neighbours than one task can hold.

    The runs are cut into parts whose windows share more bytes than the anchor.
    A part without a partner holds nothing repeated, equal parts are repeated
    whole, and small groups are sorted.  What is still crowded is cut again; in
    the end a part is a single window and equals all others of its group.
    """
    found, width = None, 64
    while True:
        parts = saved(_cut_runs(texts, width, length))
        kind = F.struct("lead", "bytes")
        groups = parts.groupBy("group").agg(F.count("*").alias("n"), (F.min(kind) == F.max(kind)).alias("equal")).where("n > 1")
        parts = saved(parts.join(if_small(saved(groups), 500_000), "group"))
        whole = parts.where("equal").select("anchor", "content", F.col("first").cast("long").alias("low"), (F.col("first") + F.col("windows") - 1).cast("long").alias("high"))
        crowded = (F.col("n") > crowd) & F.lit(width > 1)
        reaches = whole.union(_reaches(parts.where(~F.col("equal") & ~crowded), length))
        found = reaches if found is None else found.union(reaches)
        texts = parts.where(~F.col("equal") & crowded).drop("n", "equal", "group")
        if texts.isEmpty():
            return found
        width //= 2


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200, crowd: int = CROWD) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Returns all columns of ``docs`` with the remaining text in ``text``, and
    ``n_bytes, n_removed, n_spans, kept_sha256`` of its UTF-8 bytes.  Strings are
    judged on the input: all copies go, those inside one document included, and
    matches never cross documents.  Where a cut splits a character, the text
    drops its remaining bytes, while the digest covers them.

    Null texts count as empty and give an empty text; texts shorter than
    ``length`` stay; repeated rows are copies of each other.

    Windows are grouped into runs by an anchor that each contains.  Runs whose
    anchor stands alone hold nothing repeated, and runs with only equal copies
    are repeated whole.  The bytes of the others, one per distinct content, are
    compared by sorting their suffixes.  An anchor with more than ``crowd`` runs is
    first divided by the bytes around it, so that no task sorts more.
    """
    names = docs.columns
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.xxhash64(F.col(key), value).alias("doc"), value.alias("text"), F.struct(*(c for c in names if c != text)).alias("rest"))
    same_anchor = Window.partitionBy("anchor")
    runs = _runs(rows, length).withColumns({
        "copies": F.sum("times").over(same_anchor),
        "varied": F.min(F.struct("content", "lead")).over(same_anchor) != F.max(F.struct("content", "lead")).over(same_anchor),
    })
    shared = saved(runs.where("copies > 1").withColumn("crowded", F.col("copies") > crowd).drop("copies"))
    end = F.col("windows") * F.col("times") - 1
    whole = F.lit(0).cast("long").alias("low"), (F.col("windows") - 1).cast("long").alias("high")
    distinct = shared.where("varied").groupBy("anchor", "content", "windows", "lead", "crowded").agg(F.min(F.struct("doc", "start")).alias("home"), F.sum("times").alias("copies"))
    homes = distinct.select("home.*", "anchor", "content", "windows", "lead", "crowded")
    texts = _run_texts(rows, homes.where("not crowded"), length).withColumns({"group": F.col("anchor"), "first": F.lit(0)})
    reaches = _reaches(texts, length)
    if not shared.where("varied and crowded").isEmpty():
        texts = _run_texts(rows, homes.where("crowded"), length).withColumn("first", F.lit(0))
        reaches = reaches.union(_crowded_reaches(texts, length, crowd))
    copied = distinct.where("copies > 1").select("anchor", "content", *whole)
    reaches = reaches.union(copied).groupBy("anchor", "content").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    spans = shared.where("varied").join(reaches, ["anchor", "content"]).select(
        "doc", "start", "low", F.when(F.col("times") > 1, end).otherwise(F.col("high")).alias("high")
    )
    spans = spans.union(shared.where("not varied").select("doc", "start", whole[0], end))
    spans = spans.select("doc", F.struct((F.col("start") + F.col("low")).alias("a"), (F.col("start") + F.col("high") + length).alias("b")).alias("span"))
    per_doc = spans.groupBy("doc").agg(F.collect_set("span").alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            outcome = [cut_spans(t, s) for t, s in zip(texts, _span_arrays(part.column("spans")), strict=True)]
            columns = [pa.array(c, k) for c, k in zip(zip(*outcome, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("rest"), *columns], ["rest", "kept", *digest])

    digest = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    rest = rows.schema["rest"].dataType.simpleString()
    done = rows.join(per_doc, "doc", "left").mapInArrow(
        remove, f"rest {rest}, kept string, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
    return done.select(*(F.col("kept").alias(c) if c == text else F.col("rest")[c].alias(c) for c in names), *(c for c in digest if c not in names))


def _span_arrays(lists: pa.ListArray) -> Iterator[np.ndarray]:
    """The spans of each document, sorted, as an array of starts and ends."""
    flat = lists.flatten()
    both = np.column_stack([flat.field("a").to_numpy(), flat.field("b").to_numpy()])
    at = 0
    for n in pc.fill_null(pc.list_value_length(lists), 0).to_pylist():
        part = both[at : at + n]
        at += n
        yield part[np.argsort(part[:, 0], kind="stable")]


def cut_spans(text: bytes, spans: np.ndarray) -> tuple[str, int, int, int, str]:
    """Remaining text, bytes before, bytes removed, removed stretches, and SHA-256 of what is left."""
    kept, at, removed, stretches = [], 0, 0, 0
    for start, end in spans.tolist():
        if start > at or not stretches:
            kept.append(text[at:start])
            stretches += 1
            removed += end - start
            at = end
        elif end > at:
            removed += end - at
            at = end
    rest = b"".join([*kept, text[at:]])
    return rest.decode(errors="ignore"), len(text), removed, stretches, hashlib.sha256(rest).hexdigest()

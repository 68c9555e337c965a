"""Packing tokenised documents into training sequences of one length."""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import text_slices

#: Splits text before the byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that the pattern would try again from every place.
LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
END_OF_TEXT = "<|endoftext|>"
END_ID = 1


def load_encoding(ranks: bytes):
    """Byte-pair encoding from the content of a rank file; the end mark has the id after the last rank."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


def encode_text(encoding, text: str) -> np.ndarray:
    """Token ids of a whole text.

    A long stretch of white space is one piece for the byte pairs, without its last
    character if a word follows, so it is encoded apart with the same ids.
    """
    ids, at = [], 0
    for gap in LONG_GAP.finditer(text):
        end = gap.end()
        if end < len(text) and not text.startswith(END_OF_TEXT, end):
            end -= 1
        ids += [encoding.encode_to_numpy(text[at : gap.start()], allowed_special="all"), encoding._encode_single_piece(text[gap.start() : end])]
        at = end
    return np.concatenate([*ids, encoding.encode_to_numpy(text[at:], allowed_special="all")])


class FirstFit:
    """First-fit placement over bins of one capacity, by a tournament tree of free space.

    Each inner node holds the largest free space below it, so the first bin
    with enough room is found by one descent.
    """

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.capacity = capacity
        self.free = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put an item into the first bin that has room; returns the bin and the offset in it."""
        node = 1
        while node < self.leaves:
            node *= 2
            if self.free[node] < size:
                node += 1
        number, offset = node - self.leaves, self.capacity - self.free[node]
        self.free[node] -= size
        while node > 1:
            node //= 2
            self.free[node] = max(self.free[2 * node], self.free[2 * node + 1])
        return number, offset


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item, placing the largest first; equal sizes keep their order."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    tree = FirstFit(len(sizes), capacity)
    for i in np.argsort(-sizes, kind="stable").tolist():
        bins[i], offsets[i] = tree.place(int(sizes[i]))
    return bins, offsets


def token_pieces(
    docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text", length: int = 2048, with_ids: bool = False
) -> DataFrame:
    """Tokenise every whole text, end it with the end id, and cut it into pieces of at most ``length`` ids.

    Returns ``key, start, length, ids_crc32, doc_tokens`` per piece, and ``ids``
    (an array) if asked for.  A null or empty text is one piece of one id.
    """
    with open(rank_file, "rb") as file:
        ranks = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        for part, texts in text_slices(batches, "_text"):
            owners, starts, sizes, sums, totals, pieces = [], [], [], [], [], []
            for row, text_bytes in enumerate(texts):
                ids = np.append(encode_text(encoding, text_bytes.decode()), END_ID).astype("<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    owners.append(row)
                    starts.append(start)
                    sizes.append(len(piece))
                    sums.append(zlib.crc32(piece.tobytes()))
                    totals.append(len(ids))
                    if with_ids:
                        pieces.append(piece.astype(np.int32))
            columns = [part.column(0).take(pa.array(owners)), *(pa.array(c, pa.int64()) for c in (starts, sizes, sums, totals))]
            if with_ids:
                columns.append(pa.array(pieces, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [key, "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    kind = docs.schema[key].dataType.simpleString()
    types = f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return docs.select(F.col(key), F.col(text).cast("string").alias("_text")).mapInArrow(run, types)


def pack_pieces(pieces: DataFrame, key: str = "doc_id", length: int = 2048, group: int = 8192) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to token pieces, filling sequences of ``length`` ids.

    Pieces are dealt out in a random order that only their content decides, and
    every ``group`` consecutive ones are packed on their own, so a task holds
    one group at a time.  Inside a sequence the pieces lie without gaps.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= group:
                table = pa.Table.from_batches(held)
                rest = table.slice(group)
                held = rest.to_batches()
                out, first = packed(table.slice(0, group), first)
                yield from out
        if held:
            yield from packed(pa.Table.from_batches(held), first)[0]

    def packed(table: pa.Table, first: int) -> tuple[list[pa.RecordBatch], int]:
        bins, offsets = first_fit_decreasing(table.column("length").to_numpy(), length)
        table = table.drop_columns(["_order"]).append_column("sequence_id", pa.array(bins + first))
        return table.append_column("offset", pa.array(offsets)).to_batches(), first + int(bins.max()) + 1

    order = F.xxhash64(F.lit("deal"), key, "start", "ids_crc32")
    dealt = pieces.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order", key, "start")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return dealt.mapInArrow(pack, f"{fields}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text", length: int = 2048, with_ids: bool = False
) -> DataFrame:
    """Training sequences of at most ``length`` ids from every whole text, one row per piece.

    Returns ``key, start, length, ids_crc32, doc_tokens, [ids,] sequence_id,
    offset``.  Every id lies in exactly one piece.  Repeated rows are packed once
    each, null keys are kept, and an empty table gives no sequences.
    """
    return pack_pieces(token_pieces(docs, rank_file, key, text, length, with_ids), key, length)

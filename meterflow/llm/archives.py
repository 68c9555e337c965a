"""Web archives in the WARC format, and a capture index merged over all of them."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import if_small, saved

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "urn:page:"
#: Captures that one task merges, about 200 MB.
RANGE = 200_000
ENTRY = pa.schema([
    ("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
    ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
    ("archive", pa.string()), ("position", pa.int64()),
])
RUN = ENTRY.append(pa.field("place", pa.int64()))
INDEX = ENTRY.append(pa.field("index_range", pa.int64())).append(pa.field("index_position", pa.int64()))
ENTRY_DDL = (
    "url_key string, captured_at string, page_id long, url string, record_type string, payload_bytes long, "
    "payload_digest string, refers_to long, archive string, position long"
)


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: every five hex digits are four base32 digits."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    captured_at: str | None = None,
    least_bytes: int = 0,
) -> None:
    """Write one WARC 1.1 record per page into gzip files in ``folder``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest key is a response and the others are revisit records that refer
    to it.  Decompressed, each file is a plain sequence of WARC records; Spark's
    writer commits a file only when its task has succeeded.  Null payloads are
    empty; line breaks in a URL are dropped and a null URL is left empty.
    ``captured_at`` names a timestamp column; a page without a time is dated 1970.
    A page without a key gets a record without a number, which nothing refers to.
    """
    time = F.col(captured_at).cast("timestamp") if captured_at else F.lit(None).cast("timestamp")
    time = F.date_format(F.to_utc_timestamp(F.coalesce(time, F.timestamp_seconds(F.lit(0))), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(key).cast("long").alias("id"),
        F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\r\n]", "").alias("url"),
        time.alias("time"), payload.alias("payload"), F.octet_length(payload).alias("size"), base32_sha1(payload.cast("binary")).alias("digest"),
    )
    shared = saved(rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("id").alias("first")))
    # A small table leaves the pages where they are; with a stored one Spark can also split a payload that very many share.
    rows = rows.join(if_small(shared, 500_000), "digest", "left")
    again = (F.col("size") >= least_bytes) & F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), "size", F.lit(END))
    block = F.concat(http, F.when(again, "").otherwise(F.col("payload")))
    referral = F.concat(F.lit(f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: <{RECORD}"), "first", F.lit(">\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{RECORD}"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">\r\nWARC-Date: "), "time", F.lit("\r\nWARC-Target-URI: "), "url",
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest", F.lit("\r\n"), F.when(again, referral).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit(END), block,
    )
    rows.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(folder)


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the top domain down, then path and query, in lower case."""
    try:
        parts = urlsplit(url.strip().lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url.strip().lower()
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def parse_records(chunks: Iterator[str]) -> Iterator[tuple[dict[str, str], bytes, int]]:
    """Headers, block and position of each record of one archive, from its pieces between empty lines.

    Lengths decide where a record ends, so payloads may hold empty lines.
    """
    end, held, size, position = END.encode(), [], 0, 0
    headers: dict[str, str] | None = None
    for chunk in chunks:
        held.append(chunk.encode() + end)
        size += len(held[-1])
        while True:
            if headers is None:
                data = b"".join(held)
                stop = data.find(end)
                if stop < 0 or data == end:
                    held, size = [data], len(data)
                    break
                first, *fields = data[:stop].decode().split("\r\n")
                if not first.startswith("WARC/"):
                    raise ValueError(f"no WARC record at byte {position}")
                headers = dict(f.split(": ", 1) if ": " in f else (f.rstrip(":"), "") for f in fields)
                held, size, start = [data[stop + len(end) :]], len(data) - stop - len(end), stop + len(end)
            length = int(headers["Content-Length"])
            if size < length + len(end):
                break
            data = b"".join(held)
            yield headers, data[:length], position
            position += start + length + len(end)
            headers, held = None, [data[length + len(end) :]]
            size = len(held[0])
            if not size:
                break
    # The last piece has no empty line after it if its payload ended in a line break.
    if headers is not None or size and b"".join(held) != end:
        raise ValueError("an archive ends inside a record")


def index_entry(headers: dict[str, str], block: bytes, archive: str, position: int) -> tuple:
    """Capture index entry of a record; a response whose payload doesn't match its digest is an error."""
    http, _, payload = block.partition(END.encode())
    digest, revisit = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload digest of {headers['WARC-Record-ID']} doesn't match")
    number = lambda name: int(n) if (n := headers.get(name, "").strip("<>").removeprefix(RECORD)) else None
    size = int(http.decode().rpartition("Content-Length: ")[2])
    url = headers["WARC-Target-URI"]
    return (
        url_key(url), headers["WARC-Date"], number("WARC-Record-ID"), url, headers["WARC-Type"], size, digest,
        number("WARC-Refers-To"), archive, position,
    )


def capture_order(entry: tuple) -> tuple:
    """Place of an index entry: by URL key, time and page, those without a page number first."""
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0, *entry[8:10]


class LoserTree:
    """Merge of runs sorted by ``key``; each inner node keeps the loser of its match, so a new head replays one path."""

    def __init__(self, runs: list[Iterator[tuple]], key: Callable[[tuple], tuple] = lambda head: head):
        self.runs, self.key = runs, key
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * max(1, len(runs))
        for run in range(len(runs)):
            self._replay(run)

    def _beats(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return x is not None and (y is None or self.key(x) < self.key(y))

    def _replay(self, run: int) -> None:
        node, winner = (run + len(self.runs)) // 2, run
        while node:
            if self.losers[node] < 0:
                self.losers[node] = winner
                return
            if self._beats(self.losers[node], winner):
                winner, self.losers[node] = self.losers[node], winner
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (head := self.heads[self.losers[0]]) is not None:
            yield head
            run = self.losers[0]
            self.heads[run] = next(self.runs[run], None)
            self._replay(run)


def archive_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Index entries of every archive in ``folder``: one run per archive, sorted by URL key, time and page.

    Archives are read as streams of records; only their index entries are held.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True))
        for name, group in groupby(rows, itemgetter(0)):
            entries = sorted((index_entry(h, b, name, at) for h, b, at in parse_records(v for _, v in group)), key=capture_order)
            columns = [*zip(*entries, strict=True), range(len(entries))]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RUN, strict=True)], schema=RUN)

    lines = spark.read.option("lineSep", END).text(folder).select("_metadata.file_name", "value")
    return lines.mapInArrow(run, f"{ENTRY_DDL}, place long")


def merge_captures(runs: DataFrame) -> DataFrame:
    """One globally ordered capture index from sorted runs.

    Every task takes one range of URL keys, times and pages from all runs, and
    merges them by a loser tree.  There are so many ranges that each has about
    ``RANGE`` captures at most, which a task can hold.  ``index_range`` and
    ``index_position`` give the global order; the captures of one URL follow each
    other by time.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns[:-1]), strict=True))
        lists = [list(group) for _, group in groupby(rows, itemgetter(ENTRY.names.index("archive")))]
        merged = list(LoserTree([iter(x) for x in lists], capture_order))
        task = TaskContext.get().partitionId()
        for at in range(0, len(merged), 10_000):
            part = merged[at : at + 10_000]
            columns = [*zip(*part, strict=True), [task] * len(part), range(at, at + len(part))]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, INDEX, strict=True)], schema=INDEX)

    runs, order = saved(runs), ["url_key", "captured_at", "page_id"]
    ranges = runs.count() // RANGE + 1
    enough = ranges <= int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = runs.repartitionByRange(*order) if enough else runs.repartitionByRange(ranges, *order)
    dealt = dealt.sortWithinPartitions("archive", "place")
    return dealt.mapInArrow(merge, f"{ENTRY_DDL}, index_range long, index_position long")


def archive_pages(pages: DataFrame, folder: str, **options) -> DataFrame:
    """Write ``pages`` as archives into the new ``folder``, read them back, and return their capture index.

    One row per page with ``page_id, url, record_type, payload_bytes,
    payload_digest, refers_to`` and the place of its record.  Repeated rows and
    pages without a key become records of their own; an empty table gives none.
    """
    write_archives(pages, folder, **options)
    return merge_captures(archive_runs(pages.sparkSession, folder))

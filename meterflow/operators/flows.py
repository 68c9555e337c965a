"""Traffic between network endpoints, from a text packet capture.

Every capture line is reduced to its (source, destination) endpoint pair with
one regular-expression scan; all counting is partial aggregation, so the one
gateway or unmatched bucket that dominates a capture costs one row per task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import capture_time, endpoint_host, endpoint_pair, mask_endpoint, prefix_mask
from meterflow.sources.tables import saved


def extract_endpoints(lines: DataFrame, col: str = "value") -> DataFrame:
    """``src, dst`` of each line; ``('-', '-')`` when it has no IPv4 pair."""
    src, dst = endpoint_pair(col)
    return lines.select(src.alias("src"), dst.alias("dst"))


def flow_counts(pairs: DataFrame) -> DataFrame:
    """``src, dst, packets``: lines per directed pair."""
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("packets"))


def rank_flows(flows: DataFrame, limit: int | None = None) -> DataFrame:
    """Busiest pairs first, then by source and destination."""
    ordered = flows.orderBy(F.col("packets").desc(), F.col("src").asc(), F.col("dst").asc())
    return ordered.limit(limit) if limit is not None else ordered


def flow_report(lines: DataFrame, limit: int | None = None) -> DataFrame:
    """``IN, OUT, count`` per pair, busiest first: the packet-log report."""
    flows = flow_counts(extract_endpoints(lines))
    ranked = rank_flows(flows, limit)
    return ranked.select(F.col("src").alias("IN"), F.col("dst").alias("OUT"), F.col("packets").alias("count"))


def heavy_flows(flows: DataFrame, threshold: int = 1000) -> DataFrame:
    """Pairs with strictly more than ``threshold`` lines."""
    return flows.where(F.col("packets") > threshold)


def mask_ports(flows: DataFrame) -> DataFrame:
    """Adds ``src_masked, dst_masked``: ports and services become ``*``."""
    return flows.withColumn("src_masked", mask_endpoint("src")).withColumn("dst_masked", mask_endpoint("dst"))


def fuse_flows(flows: DataFrame, threshold: int = 1000) -> DataFrame:
    """Heavy port-level pairs fused into host pairs:
    ``src, dst, n_flows, packets``."""
    heavy = mask_ports(heavy_flows(flows, threshold))
    return heavy.groupBy(F.col("src_masked").alias("src"), F.col("dst_masked").alias("dst")).agg(
        F.count(F.lit(1)).alias("n_flows"), F.sum("packets").alias("packets")
    )


def flow_prefix_rollup(flows: DataFrame, threshold: int = 1000, levels: int = 5) -> DataFrame:
    """Heavy pairs rolled up an address-prefix ladder in one aggregation.

    Each heavy pair is repeated once per level (``explode`` of a sequence) and
    masked at that level; one ``groupBy`` then counts every level.
    """
    heavy = heavy_flows(flows, threshold)
    laddered = heavy.select("src", "dst", "packets", F.explode(F.sequence(F.lit(1), F.lit(levels))).alias("level"))
    return laddered.groupBy(
        F.col("level").cast("int").alias("level"),
        prefix_mask("src", "level").alias("src"),
        prefix_mask("dst", "level").alias("dst"),
    ).agg(F.count(F.lit(1)).alias("n_flows"), F.sum("packets").alias("packets"))


def timed_pairs(lines: DataFrame, col: str = "value") -> DataFrame:
    """``hour, src, dst`` of lines that start with a valid capture time."""
    src, dst = endpoint_pair(col)
    t = capture_time(col)
    return lines.select(F.date_trunc("hour", t).alias("hour"), src.alias("src"), dst.alias("dst")).where(
        F.col("hour").isNotNull()
    )


def flow_counts_by_hour(lines: DataFrame) -> DataFrame:
    """``hour, IN, OUT, count``: late lines count in their own hour."""
    return (
        timed_pairs(lines)
        .groupBy("hour", "src", "dst")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("hour", F.col("src").alias("IN"), F.col("dst").alias("OUT"), "count")
    )


def distinct_pairs_by_hour(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``hour, n_lines, est_pairs`` with a HyperLogLog++ estimate per hour.

    Each hour keeps one fixed-size sketch per task, whatever the number of
    pairs; ``rsd`` is the sketch's relative standard deviation.
    """
    tp = timed_pairs(lines)
    real_pair = F.when(~((F.col("src") == "-") & (F.col("dst") == "-")), F.concat_ws(" > ", "src", "dst"))
    return tp.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct(real_pair, rsd).cast("bigint").alias("est_pairs"),
    )


def _frequent_items(capacity: int):
    """Per-partition Misra-Gries summary of the ``host`` column.

    Keeps at most ``capacity`` counters whatever the number of distinct
    hosts; every kept count undercounts its host by at most
    rows_in_partition / (capacity + 1), and a host missing from the summary
    has at most that many rows in the partition.
    """

    def summarize(batches):
        import pandas as pd

        counts: dict[str, int] = {}
        for pdf in batches:
            for host, n in pdf["host"].value_counts().items():
                counts[host] = counts.get(host, 0) + int(n)
            if len(counts) > capacity:
                cut = sorted(counts.values(), reverse=True)[capacity]
                counts = {h: c - cut for h, c in counts.items() if c > cut}
        yield pd.DataFrame({"host": list(counts), "n": list(counts.values())}, columns=["host", "n"])

    return summarize


def top_sources(lines: DataFrame, k: int = 20, capacity: int = 2000) -> DataFrame:
    """The ``k`` busiest source hosts: ``host, est_lines``, in bounded memory.

    Each partition reduces its hosts to a Misra-Gries summary of ``capacity``
    counters (``mapInPandas`` over Arrow batches), and the summaries are
    merged by summing per host.  Estimates never exceed the true count and
    fall short by at most N / (capacity + 1) for N counted lines; with the
    default capacity that is 0.05% of the lines.  A hot host (a NAT gateway)
    is one counter per partition, so skew costs nothing.
    """
    src, _ = endpoint_pair("value")
    hosts = lines.select(src.alias("src")).where(F.col("src") != "-").select(endpoint_host("src").alias("host"))
    summaries = hosts.mapInPandas(_frequent_items(capacity), "host string, n long")
    merged = summaries.groupBy("host").agg(F.sum("n").alias("est_lines"))
    return merged.orderBy(F.col("est_lines").desc(), F.col("host").asc()).limit(k)


def _merge_sessions(parts: DataFrame, keys: list[str], idle: int) -> DataFrame:
    """Join stretches of traffic whose pause is at most ``idle`` seconds."""
    w = Window.partitionBy(*keys).orderBy("start_ts")
    pause = F.timestamp_diff("SECOND", F.lag("end_ts").over(w), F.col("start_ts"))
    opened = parts.withColumn("_new", F.when(pause <= idle, 0).otherwise(1))
    return opened.withColumn("_session", F.sum("_new").over(w)).groupBy(*keys, "_session").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("n_lines").alias("n_lines")
    )


def flow_sessions(lines: DataFrame, idle: int = 1800) -> DataFrame:
    """``IN, OUT, start_ts, end_ts, n_lines``: the lines of each directed pair,
    split where the pair was silent for more than ``idle`` seconds.

    Lines without a valid capture time or endpoint pair are left out.  Lines are
    counted per second before the shuffle, and sessions are formed per day
    first and then joined across midnight, so the busiest pair is spread over
    as many tasks as the capture has days.
    """
    src, dst = endpoint_pair("value")
    timed = lines.select(src.alias("IN"), dst.alias("OUT"), capture_time("value").alias("start_ts")).where(
        F.col("start_ts").isNotNull() & (F.col("IN") != "-")
    )
    seconds = timed.groupBy("IN", "OUT", "start_ts").agg(F.count(F.lit(1)).alias("n_lines"))
    seconds = seconds.withColumns({"end_ts": F.col("start_ts"), "_day": F.to_date("start_ts")})
    daily = _merge_sessions(seconds, ["IN", "OUT", "_day"], idle)
    return _merge_sessions(daily.drop("_session"), ["IN", "OUT"], idle).drop("_session")


def heavy_prefixes(flows: DataFrame, threshold: int = 1000, levels: int = 5) -> DataFrame:
    """``level, src, dst, lines, total``: the most specific heavy prefixes.

    From single pairs (level 0) up the address-prefix ladder, a group is reported
    once its ``lines`` exceed ``threshold``, and what it reports no longer counts
    above it.  The last level takes whatever is left.  ``total`` counts all lines.
    """
    groups = flows.where("src <> '-'").select(F.lit(0).alias("level"), "src", "dst", F.col("packets").alias("lines"), F.col("packets").alias("total"))
    reported = None
    for level in range(levels + 1):
        if level:
            left = F.when(F.col("lines") > threshold, 0).otherwise(F.col("lines"))
            groups = groups.groupBy(prefix_mask("src", F.lit(level)).alias("src"), prefix_mask("dst", F.lit(level)).alias("dst")).agg(
                F.sum(left).alias("lines"), F.sum("total").alias("total")
            ).select(F.lit(level).alias("level"), "src", "dst", "lines", "total")
        heavy = groups.where(F.col("lines") > threshold) if level < levels else groups
        reported = heavy if reported is None else reported.union(heavy)
    return reported


def host_traffic(flows: DataFrame) -> DataFrame:
    """``a, b, lines``: lines from host to host, ports and services left out."""
    return flows.where("src <> '-'").groupBy(endpoint_host("src").alias("a"), endpoint_host("dst").alias("b")).agg(F.sum("packets").alias("lines"))


def host_ranks(flows: DataFrame, damping: float = 0.85, error: float = 1e-6, steps: int = 6) -> DataFrame:
    """``host, rank, sent, received``: how central each host is in the traffic.

    The rank is the share of time that a walk along the traffic spends at a host,
    when it starts anew at any host with probability ``1 - damping``, and always
    after a host that sends nothing.  The latter only scales all ranks, so they
    are found without it and scaled at the end.  A job takes ``steps`` steps, and
    jobs follow until none changes a rank by more than ``error`` of itself.
    """
    traffic = saved(host_traffic(flows))
    none = F.lit(0).cast("bigint")
    sent = traffic.select(F.col("a").alias("host"), F.col("lines").alias("sent"), none.alias("received"))
    received = traffic.select(F.col("b").alias("host"), none.alias("sent"), F.col("lines").alias("received"))
    hosts = saved(sent.union(received).groupBy("host").agg(F.sum("sent").alias("sent"), F.sum("received").alias("received")))
    totals = hosts.select(F.col("host").alias("a"), "sent")
    shares = saved(traffic.join(totals, "a").select("a", F.col("b").alias("host"), (damping * F.col("lines") / F.col("sent")).alias("share")))
    ranks = saved(hosts.select("host", F.lit(1.0).alias("rank")))
    while True:
        before = ranks.select("host", F.col("rank").alias("last"))
        for _ in range(steps):
            arrived = shares.join(ranks.select(F.col("host").alias("a"), "rank"), "a").groupBy("host").agg(F.sum(F.col("share") * F.col("rank")).alias("arrived"))
            ranks = hosts.select("host").join(arrived, "host", "left").select("host", (1 + F.coalesce("arrived", F.lit(0.0))).alias("rank"))
        ranks = saved(ranks)
        moved, total = ranks.join(before, "host").agg(F.max(F.abs(F.col("rank") - F.col("last")) / F.col("rank")), F.sum("rank")).first()
        if moved is None or moved <= error:
            return hosts.join(ranks, "host").select("host", (F.col("rank") / F.lit(total)).alias("rank"), "sent", "received")

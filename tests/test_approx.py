"""Bounded-memory estimates against brute-force exact answers."""

import math

from pyspark.sql import functions as F

from meterflow.operators import flows as FL
from meterflow.operators import readings as R
from meterflow.plans import queries as Q
from meterflow.sources import read_table


def within(est, exact):
    return abs(est - exact) <= max(0.05 * exact, 2)


def test_distinct_pairs_per_hour(spark, data_root):
    lines = read_table(spark, f"{data_root}/sf0.1", "packet_log")
    est = {r["hour"]: (r["n_lines"], r["est_pairs"]) for r in FL.distinct_pairs_by_hour(lines).collect()}
    tp = FL.timed_pairs(lines)
    exact = tp.groupBy("hour").agg(
        F.count("*").alias("n"),
        F.count_distinct(F.when(~((F.col("src") == "-") & (F.col("dst") == "-")), F.concat_ws(" > ", "src", "dst"))).alias("d"),
    )
    for r in exact.collect():
        n, e = est[r["hour"]]
        assert n == r["n"] and within(e, r["d"])


def test_distinct_meters_per_day(spark, data_root):
    valid = R.valid_readings(read_table(spark, f"{data_root}/sf0.1", "meter_readings"))
    est = {r["date"]: r for r in R.distinct_meters_per_day(valid).collect()}
    exact = valid.groupBy(F.to_date("read_ts").alias("date")).agg(F.count("*").alias("n"), F.count_distinct("meter").alias("d"))
    for r in exact.collect():
        assert est[r["date"]]["n_rows"] == r["n"] and within(est[r["date"]]["est_meters"], r["d"])


def test_top_sources(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {r["host"]: r["est_lines"] for r in Q.top_sources_approx(spark, folder).collect()}
    src, _ = FL.endpoint_pair("value")
    hosts = read_table(spark, folder, "packet_log").select(src.alias("s")).where("s != '-'")
    true = {r["h"]: r["n"] for r in hosts.groupBy(F.substring_index("s", ".", 4).alias("h")).agg(F.count("*").alias("n")).collect()}
    total = sum(true.values())
    assert len(got) == min(20, len(true))
    for h, e in got.items():
        assert abs(e - true[h]) <= 0.001 * total
    twentieth = sorted(true.values(), reverse=True)[min(20, len(true)) - 1]
    for h, n in true.items():
        if n > twentieth + 0.002 * total:
            assert h in got


def rank_ok(values, estimate, q, slack):
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == estimate]
    return ranks and any(abs(r - target) <= slack * n for r in ranks)


def test_usage_quantiles_by_community(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {r["community_id"]: r for r in Q.usage_quantiles_by_community_approx(spark, folder).collect()}
    from meterflow.plans.queries import _communities, _daily

    joined = _daily(spark, folder).join(_communities(spark, folder), "id")
    vals = {}
    for r in joined.select("community_id", "usage").collect():
        vals.setdefault(r["community_id"], []).append(r["usage"])
    assert set(got) == set(vals)
    for c, vs in vals.items():
        assert got[c]["n_days"] == len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert rank_ok(vs, got[c][col], q, 0.01), (c, col)


def test_typical_profile_approx(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {(r["community_id"], r["slot"]): r for r in Q.typical_profile_approx(spark, folder).collect()}
    from meterflow.plans.queries import _canonical, _communities

    rows = _canonical(spark, folder).join(_communities(spark, folder), "id").select(
        "community_id", F.col("slots_dec").cast("array<double>").alias("s")
    ).collect()
    vals = {}
    for r in rows:
        for i, v in enumerate(r["s"]):
            vals.setdefault((r["community_id"], i + 1), []).append(v)
    assert set(got) == set(vals)
    for key, vs in vals.items():
        assert got[key]["n_curves"] == len(vs)
        assert rank_ok(vs, got[key]["typical"], 0.5, 0.01), key


def test_frequent_items_bound_with_tiny_capacity(spark):
    import random

    rnd = random.Random(11)
    # Made-up capture lines: one hot host and a long tail of rare ones.
    hosts = ["10.0.0.1"] * 3000 + [f"10.1.{rnd.randrange(200)}.{rnd.randrange(200)}" for _ in range(7000)]
    rnd.shuffle(hosts)
    lines = spark.createDataFrame([(f"IP {h}.5 > 10.9.9.9.80: x",) for h in hosts], "value string").repartition(4)
    got = {r["host"]: r["est_lines"] for r in FL.top_sources(lines, k=5, capacity=50).collect()}
    n = len(hosts)
    true = {}
    for h in hosts:
        true[h] = true.get(h, 0) + 1
    assert "10.0.0.1" in got
    for h, e in got.items():
        assert true[h] - n / 51 <= e <= true[h]

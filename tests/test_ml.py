"""Invariants of the clustering, regression and forecast analyses."""

import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import normalize, spark_rows
from meterflow.operators import clustering as K
from meterflow.operators import curves as C
from meterflow.operators import regression as G
from meterflow.operators import usage as U
from meterflow.plans import queries as Q
from meterflow.sources import read_table, work_dir


def check_local_optimum(points: np.ndarray, labels: np.ndarray, centers: np.ndarray, order_key):
    k = len(centers)
    assert sorted(set(labels.tolist())) == list(range(k)), "clusters numbered 0..k-1, none empty"
    assert k == min(3, len({tuple(p) for p in points.tolist()}))
    d = ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    best = d.min(axis=1)
    assert np.all(d[np.arange(len(points)), labels] <= best + 1e-9 * (1 + best))
    for j in range(k):
        mean = points[labels == j].mean(axis=0)
        assert np.allclose(centers[j], mean, rtol=1e-3, atol=1e-9)
    keys = [order_key(list(c)) for c in centers]
    assert keys == sorted(keys)


def test_cluster_table_is_local_optimum(spark, data_root):
    canonical = C.canonical_curves(read_table(spark, f"{data_root}/sf0.01", "load_curves"))
    points = C.present_curves(canonical).select("id", "date", "slots")
    fit = K.kmeans_fit(points, "slots")
    rows = fit.assign(points).collect()
    pts = np.array([r["slots"] for r in rows])
    labels = np.array([r["prediction"] for r in rows])
    check_local_optimum(pts, labels, np.array(fit.centers), K.order_by_sum)
    assert sum(fit.sizes) == len(rows)


def test_planted_groups_come_out_whole(spark):
    rnd = random.Random(3)
    rows = []
    for g, base in enumerate([0.0, 100.0, 1000.0]):
        for i in range(40):
            rows.append((f"{g}-{i}", [base + rnd.random() for _ in range(4)]))
    df = spark.createDataFrame(rows, "name string, features array<double>")
    got = {r["name"]: r["prediction"] for r in K.cluster_rows(df)[0].collect()}
    for g in range(3):
        assert {got[f"{g}-{i}"] for i in range(40)} == {g}


def test_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([([1.0, 1.0],), ([1.0, 1.0],), ([5.0, 5.0],)], "features array<double>")
    assigned, centres = K.cluster_rows(df)
    assert centres.count() == 2
    assert sorted(r["prediction"] for r in assigned.collect()) == [0, 0, 1]


def test_kmeans_on_counts_intervals(spark, data_root):
    for name, key in (("kmeans_on_date_counts", "date"), ("kmeans_on_meter_counts", "id")):
        rows = getattr(Q, name)(spark, f"{data_root}/sf0.01").collect()
        by_cluster = {}
        for r in rows:
            by_cluster.setdefault(r["prediction"], []).append(r["n"])
        spans = sorted((min(v), max(v), c) for c, v in by_cluster.items())
        assert [c for *_, c in spans] == sorted(by_cluster), "numbered by ascending centre"
        for (lo1, hi1, _), (lo2, hi2, _) in zip(spans, spans[1:]):
            assert hi1 < lo2, "clusters cover disjoint intervals of n"


def test_shape_clusters_scale_invariant(spark):
    rnd = random.Random(5)
    rows = []
    for m in range(30):
        peak = m % 3
        slots = [Decimal(str(round(1 + (8 if s // 32 == peak else 0) + rnd.random() / 10, 4))) for s in range(96)]
        rows.append((f"m{m}", slots))
    scaled = [(i, [x * 1000 for x in s]) if i == "m4" else (i, s) for i, s in rows]

    def clusters(data):
        df = spark.createDataFrame(data, "id string, slots_dec array<decimal(18,6)>")
        return {r["id"]: r["prediction"] for r in K.customer_shape_clusters(df).collect()}

    a, b = clusters(rows), clusters(scaled)
    assert a == b
    assert {a[f"m{m}"] for m in range(30) if m % 3 == 0} == {0}


def test_train_regressor_law_and_tree_dump(spark, data_root):
    points = G.parse_libsvm_lines(read_table(spark, f"{data_root}/sf0.1", "train_points"))
    run = G.train_regressor(points)
    scored = run.scored.select("prediction", "label").collect()
    labels = np.array([r["label"] for r in scored])
    preds = np.array([r["prediction"] for r in scored])
    assert 0.2 < len(scored) / points.count() < 0.4
    assert math.sqrt(np.mean((preds - labels) ** 2)) <= 0.5 * labels.std()
    saved = G.tree_nodes(spark, run.model, work_dir(spark, "tree-test"))
    walked = G.tree_nodes(spark, run.model)
    assert saved.count() == walked.count() == run.model.totalNumNodes
    assert walked.select("tree").distinct().count() == 10
    assert normalize(spark_rows(saved)) == normalize(spark_rows(walked))


def test_libsvm_parsing_skips_comments_and_blank_lines(spark):
    lines = spark.createDataFrame([("1.5 1:2 3:4",), ("",), ("# note",), ("  2.0 2:1  ",)], "line string")
    got = [(r["label"], r["features"]) for r in G.parse_libsvm_lines(lines).orderBy("label").collect()]
    assert got == [(1.5, [2.0, 0.0, 4.0]), (2.0, [0.0, 1.0, 0.0])]


def test_forecast_backtest_law(spark, data_root):
    daily = U.daily_usage(C.canonical_curves(read_table(spark, f"{data_root}/sf0.1", "load_curves")))
    rows = G.forecast_backtest(daily).collect()
    assert rows
    err = np.mean([abs(r["forecast"] - r["usage"]) for r in rows])
    naive = np.mean([abs(r["naive"] - r["usage"]) for r in rows])
    last = daily.agg(F.max("date")).first()[0]
    train = daily.where(F.col("date") <= F.date_sub(F.lit(last), 14))
    median = np.median([r["usage"] for r in train.collect()])
    const = np.mean([abs(median - r["usage"]) for r in rows])
    assert err <= 1.5 * naive
    assert err < const


def test_forecast_features_use_only_the_past(spark):
    import datetime as dt

    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in (0, 1, 2, 5, 9)]
    daily = spark.createDataFrame([("a", d, float(i + 1)) for i, d in enumerate(days)], "id string, date date, usage double")
    f = {r["date"]: r for r in G.forecast_features(daily).collect()}
    assert f[days[0]]["prev_usage"] is None
    assert f[days[3]]["prev_usage"] == 3.0 and f[days[3]]["mean7"] == 2.0
    assert f[days[4]]["mean7"] == 3.5 and f[days[4]]["next_mean7"] == 4.5


def test_usage_advice_follows_rule(spark, data_root):
    rows = Q.usage_advice(spark, f"{data_root}/sf0.01").collect()
    assert rows
    for r in rows:
        want = "reduce" if r["forecast"] > r["mean_usage"] * 1.1 else ("shift" if r["top_band"] == "evening" else "keep")
        assert r["advice"] == want


def test_forecast_usage_rows(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r["id"]: r["date"] for r in Q.forecast_usage(spark, folder).collect()}
    daily = Q.daily_usage(spark, folder)
    want = {
        r["id"]: r["d"]
        for r in daily.groupBy("id").agg(F.date_add(F.max("date"), 1).alias("d"), F.count("*").alias("n")).where("n >= 8").collect()
    }
    assert got == want


def test_index_features_numbering(spark):
    rows = [(-1.0, 1.0), (0.0, 2.0), (2.0, 3.0), (5.0, 4.0), (0.0, 5.0)]
    df = spark.createDataFrame([([a, b],) for a, b in rows], "features array<double>")
    model = G.index_features(df)
    assert set(model.categoryMaps) == {0}
    assert model.categoryMaps[0] == {-1.0: 1, 0.0: 0, 2.0: 2, 5.0: 3}


def test_train_test_split_keyed_and_random(spark):
    df = spark.range(2000).withColumn("k", F.col("id").cast("string"))
    a, b = G.train_test_split(df, key="k")
    a2, _ = G.train_test_split(df.repartition(7), key="k")
    assert sorted(r["id"] for r in a.collect()) == sorted(r["id"] for r in a2.collect())
    assert 0.65 < a.count() / 2000 < 0.75 and a.count() + b.count() == 2000
    r1, r2 = G.train_test_split(df)
    assert r1.count() + r2.count() == 2000


def test_kmeans_assign_and_centers(spark):
    df = spark.createDataFrame([([0.0],), ([1.0],), ([10.0],), ([11.0],), ([100.0],)], "features array<double>")
    model = K.kmeans_fit(df)
    centres = [(r["prediction"], r["size"], r["center"]) for r in K.kmeans_centers(model, spark).orderBy("prediction").collect()]
    assert centres == [(0, 2, [0.5]), (1, 2, [10.5]), (2, 1, [100.0])]
    assert [r["prediction"] for r in K.kmeans_assign(model, df).collect()] == [0, 0, 1, 1, 2]

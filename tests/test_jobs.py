"""File round trips of the end-to-end jobs."""

import json
import os

import pytest
from pyspark.sql import functions as F

from compare import normalize, spark_rows
from meterflow.operators import curves as C
from meterflow.operators import flows as FL
from meterflow.plans import jobs
from meterflow.plans import queries as Q
from meterflow.sources import read_table, work_dir, write_table


@pytest.fixture()
def scratch(spark):
    return work_dir(spark, "jobs-test")


def test_flow_report_job_round_trip(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    read_table(spark, folder, "packet_log").write.text(f"{scratch}/capture")
    out = f"{scratch}/report"
    jobs.flow_report_job(spark, f"{scratch}/capture", out)
    back = spark.read.json(out).select("IN", "OUT", "count")
    assert normalize(spark_rows(back)) == normalize(spark_rows(Q.flow_report(spark, folder)))
    with pytest.raises(FileExistsError):
        jobs.flow_report_job(spark, f"{scratch}/capture", out)
    assert not [p for p in os.listdir(scratch) if "staging" in p]


def test_consumption_trend_job_reads_ctrl_a_text(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    feed = read_table(spark, folder, "meter_readings")
    text = feed.select(F.concat_ws("\x01", F.coalesce("meter_id", F.lit("")), F.coalesce("reading", F.lit("")), F.coalesce("read_time", F.lit(""))))
    text.write.text(f"{scratch}/feed")
    out = f"{scratch}/trend"
    jobs.consumption_trend_job(spark, f"{scratch}/feed", out)
    lines = [json.loads(x) for x in spark.read.text(out).toPandas()["value"]]
    got = sorted((d["date"], round(d["delta"], 9), d["flag"]) for d in lines)
    want = sorted((str(r["date"]), round(r["delta"], 9), r["flag"]) for r in Q.consumption_trend(spark, folder).collect())
    assert got == want


def test_prepare_and_cluster_jobs(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    read_table(spark, folder, "load_curves").write.option("header", True).csv(f"{scratch}/export")
    prepared = jobs.prepare_curves_job(spark, f"{scratch}/export", f"{scratch}/prepared")
    back = spark.read.csv(f"{scratch}/prepared", schema="key long, id string, date date, features string")
    assert back.count() == prepared.count() == Q.prepare_curves(spark, folder).count()
    first = back.orderBy("key").first()
    assert len(json.loads(first["features"])) == 96
    jobs.cluster_curves_job(spark, f"{scratch}/export", f"{scratch}/clusters")
    assert spark.read.json(f"{scratch}/clusters").count() == back.count()
    assert spark.read.json(f"{scratch}/clusters_center").count() == 3


def test_cluster_table_job(spark, scratch):
    rows = ["1,1,1", "1.2,1,1", "50,50,50", "51,50,50", "900,900,900", "x,1,1"]
    spark.createDataFrame([(r,) for r in rows], "value string").coalesce(1).write.text(f"{scratch}/table")
    jobs.cluster_table_job(spark, f"{scratch}/table", f"{scratch}/out")
    assigned = spark.read.json(f"{scratch}/out")
    centres = spark.read.json(f"{scratch}/out_center").orderBy("prediction").collect()
    assert assigned.count() == 5
    assert [round(sum(c["center"]), 3) for c in centres] == [3.1, 150.5, 2700.0]


def test_train_regressor_job_outputs(spark, data_root, scratch):
    read_table(spark, f"{data_root}/sf0.01", "train_points").write.text(f"{scratch}/points")
    out = f"{scratch}/model_out"
    scored = jobs.train_regressor_job(spark, f"{scratch}/points", out)
    rmse = spark.read.json(out + "_rmse").first()
    assert rmse["n"] == scored.count() and rmse["rmse"] > 0
    assert spark.read.json(out + "_nodes").where("is_leaf").count() > 0
    back = spark.read.csv(out, schema="prediction double, label double, features string")
    assert back.count() == rmse["n"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_curve_ingest_job_rerun_is_stable(spark, data_root, scratch, folder):
    export = read_table(spark, f"{data_root}/{folder}", "load_curves")
    export.write.option("header", True).csv(f"{scratch}/export")
    for _ in range(2):
        jobs.curve_ingest_job(spark, f"{scratch}/export", f"{scratch}/curves", f"{scratch}/quarantine")
    stored = jobs.read_curve_table(spark, f"{scratch}/curves")
    direct = C.canonical_curves(export)
    assert normalize(spark_rows(stored)) == normalize(spark_rows(direct))
    n_rejected = C.parse_export(export).where("reason is not null").count()
    assert spark.read.parquet(f"{scratch}/quarantine").where("reason != 'ambiguous_day'").count() == n_rejected


def test_upsert_replaces_and_is_idempotent(spark, data_root, scratch):
    export = read_table(spark, f"{data_root}/sf0.01", "load_curves")
    from meterflow.functions import parse_day

    day = parse_day("DATA_DATE")
    target, _ = C.curve_ingest(export.where(day <= F.lit("2024-03-31").cast("date")))
    table = f"{scratch}/curves"
    jobs.write_curve_table(target, table)
    batch = export.where(day >= F.lit("2024-03-01").cast("date"))
    once = normalize(spark_rows(jobs.upsert_curve_table(spark, table, batch, f"{scratch}/q")))
    twice = normalize(spark_rows(jobs.upsert_curve_table(spark, table, batch, f"{scratch}/q")))
    assert once == twice
    assert once == normalize(spark_rows(C.canonical_curves(export.where(day.isNotNull()))))


def test_a_stopped_rewrite_leaves_the_old_table(spark, scratch):
    table = f"{scratch}/t"
    write_table(spark.range(3), table)
    with pytest.raises(Exception, match="stopped"):
        write_table(spark.range(9).withColumn("id", F.when(F.col("id") == 8, F.raise_error(F.lit("stopped"))).otherwise(F.col("id"))), table)
    assert spark.read.parquet(table).count() == 3
    write_table(spark.read.parquet(table).withColumn("id", F.col("id") + 5), table)
    assert sorted(r.id for r in spark.read.parquet(table).collect()) == [5, 6, 7]
    assert len([p for p in os.listdir(scratch) if p.startswith(".replaced-t-")]) == 1

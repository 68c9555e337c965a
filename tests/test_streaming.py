"""Streams resume after a stop without losing or double-counting input."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import normalize, spark_rows
from meterflow import streaming as S
from meterflow.operators import curves as C
from meterflow.operators import flows as FL
from meterflow.operators import readings as R
from meterflow.operators import trend as T
from meterflow.sources import read_table, work_dir
from meterflow.streaming.changelog import changelog_sink, current_folders


def split_files(df, n):
    """Split ``df`` into ``n`` frames of consecutive rows."""
    tagged = df.withColumn("_part", F.ntile(n).over(Window.orderBy(F.monotonically_increasing_id())))
    return [tagged.where(F.col("_part") == i + 1).drop("_part") for i in range(n)]


def test_flow_counts_stream_resumes(spark, data_root):
    lines = read_table(spark, f"{data_root}/sf0.01", "packet_log")
    base = work_dir(spark, "flow-stream-test")
    parts = split_files(lines, 4)
    for i, p in enumerate(parts[:2]):
        p.write.parquet(f"{base}/landing/f{i}")
    S.start_flow_counts_stream(spark, f"{base}/landing/*", f"{base}/result", f"{base}/ckpt", source_format="parquet").awaitTermination()
    first = S.flow_counts_result(spark, f"{base}/result").agg(F.sum("count")).first()[0]
    assert first == parts[0].count() + parts[1].count()
    for i, p in enumerate(parts[2:], start=2):
        p.write.parquet(f"{base}/landing/f{i}")
    S.start_flow_counts_stream(spark, f"{base}/landing/*", f"{base}/result", f"{base}/ckpt", source_format="parquet").awaitTermination()
    got = normalize(spark_rows(S.flow_counts_result(spark, f"{base}/result")))
    want = normalize(spark_rows(FL.flow_report(lines)))
    assert got == want


def test_readings_streams_equal_batch(spark, data_root):
    feed = read_table(spark, f"{data_root}/odd", "meter_readings")
    base = work_dir(spark, "readings-stream-test")
    for i, p in enumerate(split_files(feed.orderBy("recv_ts"), 3)):
        p.write.parquet(f"{base}/landing/f{i}")
    schema = feed.schema
    S.start_daily_mean_stream(spark, f"{base}/landing/*", schema, f"{base}/mean", f"{base}/ckpt-mean").awaitTermination()
    got = normalize(spark_rows(S.daily_mean_result(spark, f"{base}/mean")))
    want = normalize(spark_rows(T.daily_mean(T.project_readings(feed, "read_time", "reading"))))
    assert got == want
    for q in S.start_daily_usage_stream(spark, f"{base}/landing/*", schema, f"{base}/usage", f"{base}/quar", f"{base}/ckpt-usage"):
        q.awaitTermination()
    got = normalize(spark_rows(S.daily_usage_result(spark, f"{base}/usage")))
    want = normalize(spark_rows(R.readings_daily_usage(R.readings_dedupe(R.valid_readings(feed)))))
    assert got == want
    n_bad = R.parse_feed(feed).where("reason is not null").count()
    assert spark.read.parquet(f"{base}/quar").count() == n_bad


def test_curve_stream_equals_batch(spark, data_root):
    export = read_table(spark, f"{data_root}/odd", "load_curves")
    base = work_dir(spark, "curve-stream-test")
    for i, p in enumerate(split_files(export, 3)):
        p.write.parquet(f"{base}/landing/f{i}")
    for q in S.start_curve_stream(spark, f"{base}/landing/*", export.schema, f"{base}/t", f"{base}/q", f"{base}/ckpt"):
        q.awaitTermination()
    got = normalize(spark_rows(S.curve_stream_result(spark, f"{base}/t")))
    want = normalize(spark_rows(C.present_curves(C.canonical_curves(export))))
    assert got == want


def test_folded_changelog_keeps_the_newest_rows(spark):
    """Each epoch changes its own key and a shared one; a replayed epoch changes nothing."""
    table = f"{work_dir(spark, 'changelog-test')}/t"
    write = changelog_sink(table, ["k"])
    for epoch in [*range(12), 9, 10, 11]:
        write(spark.createDataFrame([(epoch, epoch), (-1, epoch), (None, epoch)], "k int, v int").coalesce(1), epoch)
    folders = [f.removeprefix(table) for f in current_folders(spark, table)]
    assert folders == ["/level=0/batch_id=11", "/level=0/batch_id=10", "/level=1/batch_id=9"]
    got = {r.k: r.v for r in S.read_latest(spark, table, ["k"]).collect()}
    assert got == {None: 11, -1: 11, **{e: e for e in range(12)}}


def test_daily_usage_stream_merges_batches_without_state(spark, tmp_path):
    """Made-up readings: each file repeats the same reading, received earlier than in the file before."""
    base = str(tmp_path)
    for i in range(12):
        rows = [("m", str(i), "2024-01-01 00:15:00", f"2024-01-02 00:00:{30 - i}"), (f"m{i}", "5", "2024-01-01 00:30:00", "2024-01-02 00:00:00")]
        feed = spark.createDataFrame(rows, "meter_id string, reading string, read_time string, recv_ts string")
        feed.withColumn("recv_ts", F.col("recv_ts").cast("timestamp_ntz")).coalesce(1).write.parquet(f"{base}/landing/f{i:02}")
    schema = spark.read.parquet(f"{base}/landing/f00").schema
    for q in S.start_daily_usage_stream(spark, f"{base}/landing/*", schema, f"{base}/t", f"{base}/q", f"{base}/ckpt", files_per_batch=1):
        q.awaitTermination()
    got = {r.meter: (r.n_readings, r.sum_value) for r in S.daily_usage_result(spark, f"{base}/t").collect()}
    assert got == {"m": (1, 11.0), **{f"m{i}": (1, 5.0) for i in range(12)}}
    assert not (tmp_path / "ckpt" / "usage" / "state").exists()

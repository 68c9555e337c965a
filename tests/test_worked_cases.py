"""Small inputs with the expected rows written out."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import normalize, spark_rows
from meterflow import streaming as S
from meterflow.operators import curves as C
from meterflow.operators import occupancy as O
from meterflow.operators import readings as R
from meterflow.operators import trend as T
from meterflow.plans import jobs
from meterflow.sources import read_table, work_dir

D = dt.date


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def feed(spark, data):
    """Made-up readings: meter, value, reading time and receipt time."""
    return spark.createDataFrame(data, "meter_id string, reading string, read_time string, recv_ts timestamp_ntz")


@pytest.fixture
def two_days(spark):
    at = dt.datetime(2024, 5, 2, 8)
    return R.readings_dedupe(R.valid_readings(feed(spark, [
        ("a", "1.5", "2024/05/01 00:00", at),
        ("a", "9", "2024/05/01 00:00", at + dt.timedelta(hours=1)),
        ("a", "1.2", "2024/5/1 0:00", at),
        ("a", "2", "2024/05/01 00:45", at),
        ("a", "3", "2024/05/01 00:50", at),
        ("b", "-1", "2024/05/01 00:00", at),
        ("b", "4", "2024/05/02 23:45", at),
    ])))


def test_first_received_then_smallest_copy_stays(two_days):
    got = rows(two_days.where("meter = 'a'").select(F.date_format("read_ts", "HH:mm"), "value", "copies"))
    assert got == [("00:00", 1.2, 3), ("00:45", 2.0, 1), ("00:50", 3.0, 1)]


def test_completeness_gap_runs_and_daily_totals(two_days):
    day1, day2 = D(2024, 5, 1), D(2024, 5, 2)
    assert rows(R.readings_completeness(two_days)) == [("a", day1, 2, 2 / 96, 2), ("b", day2, 1, 1 / 96, 1)]
    assert rows(R.reading_gap_runs(R.readings_to_curves(two_days))) == [
        ("a", day1, 2, 3, 2), ("a", day1, 5, 96, 92), ("b", day2, 1, 95, 95)
    ]
    assert rows(R.readings_daily_usage(two_days).select("meter", "n_readings", "sum_value")) == [("a", 3, 6.2), ("b", 1, 4.0)]


def test_daily_views_reuse_the_shuffle_of_the_readings(two_days):
    for view in (R.readings_to_curves, R.readings_completeness, R.readings_daily_usage):
        plan = view(two_days)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1, plan


def test_readings_without_meter_or_time_collapse_like_others(spark):
    early, late, mark = dt.datetime(2024, 5, 2), dt.datetime(2024, 5, 3), dt.datetime(2024, 5, 1)
    data = [(m, t, Decimal(v), at) for m in ("a", None) for t in (mark, None) for v, at in ((2, late), (3, early), (1, early))]
    readings = spark.createDataFrame(data, "meter string, read_ts timestamp_ntz, value_dec decimal(28,10), recv_ts timestamp_ntz")
    want = [(m, t, 1.0, early, 3) for m in ("a", None) for t in (mark, None)]
    assert rows(R.readings_dedupe(readings).drop("value_dec")) == sorted(want, key=repr)
    assert R.readings_to_curves(R.readings_dedupe(readings.limit(0))).count() == 0


def export(spark, data):
    """Made-up export rows: id, day, completeness flag, and the slot from which all values are 0."""
    names = ["ID", "DATA_DATE", "DATA_WHOLE_FLAGS", *(f"P{k}" for k in range(1, 97))]
    cells = [(*row[:3], *("1" if k < row[3] else "0" for k in range(1, 97))) for row in data]
    return spark.createDataFrame(cells, ", ".join(f"{n} string" for n in names))


def test_curves_meet_readings_where_they_are(spark, two_days):
    raw = export(spark, [("a", "2024/05/01", "1", 97), ("a", "2024/05/02", "1", 97), (None, "2024/05/01", "1", 97)])
    got = R.curves_readings_reconcile(C.canonical_curves(raw.union(raw)), R.readings_to_curves(two_days))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2 and "BroadcastExchange" not in plan
    assert rows(got) == [("a", D(2024, 5, 1), 2, 2, 2.0, 3.2)]


def test_cut_curves_gaps_and_quality(spark):
    raw = export(spark, [
        ("a", "2024/05/01", "0", 41), ("a", "2024/05/01", "1", 97), ("a", "2024/05/05", "1", 97),
        ("a", "2024/05/05", "1", 97), ("b", "2024/05/01", "1", 10), ("b", "junk", None, 97),
    ])
    day = D(2024, 5, 1)
    assert rows(C.incomplete_curves(raw)) == [("a", day, 41, False, True), ("b", day, 10, True, False)]
    assert rows(C.meter_gaps(C.canonical_curves(raw))) == [("a", D(2024, 5, 2), D(2024, 5, 4), 3)]
    report = C.curve_quality_report(raw).select("id", "n_rows", "n_bad_date", "n_bad_cells", "n_repeats", "n_incomplete", "n_days")
    assert rows(report) == [("a", 4, 0, 0, 1, 1, 2), ("b", 2, 1, 0, 0, 1, 1)]


def test_wait_for_a_complete_export(spark):
    at = dt.datetime(2024, 5, 2, 6)
    exports = spark.createDataFrame([
        ("a", "2024/05/01", "0", at), ("a", "2024/05/01", "1", at + dt.timedelta(hours=30)),
        ("a", "2024/05/01", "1", at + dt.timedelta(hours=40)), ("b", "2024/05/01", None, at),
        ("c", "2024/05/01", "0", at), ("c", "2024/05/01", "1", at), ("c", "junk", "1", at), (" ", "2024/05/01", "1", at),
    ], "ID string, DATA_DATE string, DATA_WHOLE_FLAGS string, exported_at timestamp_ntz")
    assert rows(C.export_latency(exports)) == [(D(2024, 5, 2), 3, 1, 1, 30.0)]


def test_days_in_order_have_positions_without_gaps(spark):
    means = spark.createDataFrame([(D(2024, 5, 9), 3.0), (D(2024, 5, 1), 1.0), (D(2024, 5, 2), 2.0)], "date date, mean_value double")
    assert [tuple(r) for r in T.order_by_date(means).collect()] == [(1, D(2024, 5, 1), 1.0), (2, D(2024, 5, 2), 2.0), (3, D(2024, 5, 9), 3.0)]
    assert T.order_by_date(means, 2).count() == 2


def usage(spark, data):
    return spark.createDataFrame([(i, d, Decimal(u)) for i, d, u in data], "id string, date date, usage_dec decimal(37,10)")


def communities(spark, *ids):
    return spark.createDataFrame([(i, "c") for i in ids], "id string, community_id string")


def test_long_vacancy_needs_consecutive_months(spark):
    daily = usage(spark, [
        ("long", D(2023, 12, 5), "0"), ("long", D(2024, 1, 5), "1"), ("long", D(2024, 2, 5), "9"),
        ("short", D(2024, 1, 5), "0"), ("short", D(2024, 3, 5), "0"),
        ("lived", D(2024, 1, 5), "9"), ("lived", D(2024, 2, 5), "9"),
        ("elsewhere", D(2024, 1, 5), "0"),
    ])
    assert rows(O.vacancy_persistence(daily, communities(spark, "long", "short", "lived"))) == [("c", 3, 1, 1, 2)]


def test_earliest_peak_wins_and_zero_load_has_no_factor(spark):
    flat, late = [Decimal(1)] * 96, [Decimal(0)] * 95 + [Decimal(2)]
    curves = spark.createDataFrame(
        [("a", D(2024, 5, 1), flat), ("a", D(2024, 5, 2), late), ("b", D(2024, 5, 1), flat), ("a", D(2024, 6, 1), [Decimal(0)] * 96)],
        "id string, date date, slots_dec array<decimal(28,10)>",
    )
    assert rows(O.community_peak_load(curves, communities(spark, "a", "b"))) == [
        ("c", D(2024, 5, 1), 2.0, dt.datetime(2024, 5, 1), 2, pytest.approx((2 * 96 + 2) / 192 / 2)),
        ("c", D(2024, 6, 1), 0.0, dt.datetime(2024, 6, 1), 1, None),
    ]


def test_typical_customer_is_the_median_of_its_type(spark):
    daily = usage(spark, [("a", D(2024, 5, 1), "2"), ("b", D(2024, 5, 1), "4"), ("c", D(2024, 5, 1), "9"), ("d", D(2024, 5, 1), "5")])
    types = spark.createDataFrame([("a", "home"), ("b", "home"), ("c", "home"), ("d", "shop")], "id string, user_type string")
    assert rows(O.peer_comparison(daily, types)) == [
        ("a", "home", 2.0, 4.0, 0.5), ("b", "home", 4.0, 4.0, 1.0), ("c", "home", 9.0, 4.0, 2.25), ("d", "shop", 5.0, 5.0, 1.0)
    ]


def test_stopped_merge_leaves_the_curve_table_as_it_was(spark):
    folder = work_dir(spark, "stopped-merge-test")
    table, rejected = f"{folder}/curves", f"{folder}/rejected"
    jobs.write_curve_table(C.canonical_curves(export(spark, [("a", "2024/05/01", "1", 97), ("a", "2024/06/01", "1", 97)])), table)
    before = normalize(spark_rows(jobs.read_curve_table(spark, table)))
    batch = export(spark, [("a", "2024/05/01", "1", 50), ("a", "2024/06/01", "1", 50), ("", "2024/06/01", "1", 50)])
    stop = batch.withColumn("P9", F.when(F.col("DATA_DATE") == "2024/06/01", F.raise_error(F.lit("stopped"))).otherwise(F.col("P9")))
    with pytest.raises(Exception, match="stopped"):
        jobs.upsert_curve_table(spark, table, stop, rejected)
    assert normalize(spark_rows(jobs.read_curve_table(spark, table))) == before
    for _ in range(2):
        merged = jobs.upsert_curve_table(spark, table, batch, rejected)
        assert [r[0] for r in merged.select(F.col("usage_dec").cast("int")).collect()] == [49, 49]
        assert spark.read.parquet(rejected).count() == 1


def test_stream_takes_a_meter_day_with_very_many_readings(spark):
    folder = work_dir(spark, "busy-meter-test")
    second = F.timestamp_seconds(F.lit(1714521600) + F.col("id") % 86400).cast("timestamp_ntz")
    busy = spark.range(100_000).select(
        F.lit("m").alias("meter_id"), F.lit("1").alias("reading"),
        F.date_format(second, "yyyy/MM/dd HH:mm:ss").alias("read_time"), second.alias("recv_ts"),
    )
    busy.write.parquet(f"{folder}/landing")
    for query in S.start_daily_usage_stream(spark, f"{folder}/landing", busy.schema, f"{folder}/t", f"{folder}/q", f"{folder}/c"):
        query.awaitTermination()
    assert rows(S.daily_usage_result(spark, f"{folder}/t")) == [("m", D(2024, 5, 1), 86400, 86400.0, 1.0)]

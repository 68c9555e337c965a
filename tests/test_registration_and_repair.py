"""Sessions, registration history, occupancy, repaired curves and labelled points on small made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterflow.operators import curves as C
from meterflow.operators import customers as M
from meterflow.operators import flows as FL
from meterflow.operators import occupancy as O
from meterflow.operators import regression as G
from meterflow.operators import usage as U
from meterflow.plans import jobs
from meterflow.sources import work_dir

D = dt.date


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_sessions_split_after_the_idle_time_and_join_over_midnight(spark):
    times = ["2024-06-24 23:40:00.5", "2024-06-25 00:10:00.1", "2024-06-25 00:10:00.7", "2024-06-25 00:40:01.0"]
    lines = [(f"{t} IP 10.0.0.1.80 > 10.0.0.2.90: x",) for t in reversed(times)]
    lines += [("2024-06-24 23:41:00.0 IP 10.0.0.2.90 > 10.0.0.1.80: y",), ("junk 10.0.0.1.80 > 10.0.0.2.90",), ("2024-06-24 23:41:00 ARP",), (None,)]
    a, b = "10.0.0.1.80", "10.0.0.2.90"
    assert rows(FL.flow_sessions(spark.createDataFrame(lines, "value string"))) == [
        (a, b, dt.datetime(2024, 6, 24, 23, 40), dt.datetime(2024, 6, 25, 0, 10), 3),
        (a, b, dt.datetime(2024, 6, 25, 0, 40, 1), dt.datetime(2024, 6, 25, 0, 40, 1), 1),
        (b, a, dt.datetime(2024, 6, 24, 23, 41), dt.datetime(2024, 6, 24, 23, 41), 1),
    ]


def test_history_keeps_unbroken_stays_and_rejects_with_a_reason(spark):
    at = dt.datetime(2024, 1, 1)
    log = spark.createDataFrame([
        ("u ", "OPEN", "c1", D(2020, 1, 1), at), ("u", "transfer", "c1", D(2020, 6, 1), at),
        ("u", "transfer", "c2", D(2021, 1, 1), at), ("u", "transfer", "c3", D(2021, 1, 1), at + dt.timedelta(days=1)),
        ("u", "close", None, D(2022, 1, 1), at), ("u", "close", None, D(2022, 2, 1), at), ("u", "open", "c3", D(2023, 1, 1), at),
        ("v", "close", "c1", D(2020, 1, 1), at), ("v", "open", None, D(2020, 1, 1), at), ("v", "rename", "c1", D(2020, 1, 1), at),
        ("v", "open", "c1", None, at), ("-", "open", "c1", D(2020, 1, 1), at),
    ], "user_id string, change string, community_id string, effective_on date, entered_at timestamp_ntz")
    periods, rejected = M.customer_history(log.union(log))
    assert rows(periods) == [
        ("u", D(2020, 1, 1), D(2021, 1, 1), "c1"), ("u", D(2021, 1, 1), D(2022, 1, 1), "c3"), ("u", D(2023, 1, 1), None, "c3"),
    ]
    assert rows(rejected.select("reason").distinct()) == [("empty_user_id",), ("no_community",), ("no_effective_day",), ("unknown_change",)]


def usage(spark, data):
    return spark.createDataFrame([(i, d, float(u), Decimal(u)) for i, d, u in data], "id string, date date, usage double, usage_dec decimal(37,10)")


def test_occupancy_compares_with_typical_homes_and_the_past(spark):
    may, june = D(2024, 5, 1), D(2024, 6, 1)
    daily = usage(spark, [("a", may, "10"), ("b", may, "10"), ("c", may, "1"), ("d", may, "10"), ("a", june, "10"), ("b", june, "1"), ("c", june, "1"), ("d", june, "10"), ("s", june, "5")])
    master = spark.createDataFrame([(i, "x", "2") for i in "abcd"] + [("s", "y", "5"), ("t", "x", None)], "user_id string, community_id string, user_type string")
    rates = spark.createDataFrame([("x", may, 0.0), ("x", june, 0.1), ("y", june, 0.5)], "community_id string, month date, rate double")
    got = O.occupancy_assessment(daily, master, rates)
    assert rows(got.select("id", "month", "typical_usage", "status")) == [
        ("a", may, 10.0, "occupied"), ("a", june, 5.5, "occupied"), ("b", may, 10.0, "occupied"), ("b", june, 5.5, "moved_out"),
        ("c", may, 10.0, "vacant"), ("c", june, 5.5, "vacant"), ("d", may, 10.0, "occupied"), ("d", june, 5.5, "occupied"), ("s", june, None, "unknown"),
    ]
    history = spark.createDataFrame([("c", D(2024, 5, 31), None, "x"), ("a", D(2020, 1, 1), D(2024, 5, 3), "x")], "user_id string, valid_from date, valid_to date, community_id string")
    checked = O.registration_check(got, history).where("id in ('a', 'c')")
    assert rows(checked.drop("status")) == [
        ("a", may, 2, "none"), ("a", june, 0, "unregistered_use"), ("c", may, 1, "none"), ("c", june, 30, "registered_vacant"),
    ]


def test_faulty_curves_are_filled_from_the_feed(spark):
    def cells(*changes):
        return [dict(changes).get(k, "1") for k in range(1, 97)]

    cut = [("2" if k < 90 else "0") for k in range(1, 97)]
    data = [
        ("good", "2024/05/01", "1", *cells()), ("bad", "2024/05/01", "1", *cells((3, "NaN"), (4, "-1"))),
        ("cut", "2024/05/01", None, *cut), ("cut", "2024/05/01", "0", *(cut[:5] + ["7"] + cut[6:])), ("zero", "2024/05/01", "0", *["0"] * 96),
    ]
    export = spark.createDataFrame(data, ", ".join(f"{c} string" for c in ["ID", "DATA_DATE", "DATA_WHOLE_FLAGS", *C.SLOT_COLUMNS]))
    feed = spark.createDataFrame(
        [("bad", D(2024, 5, 1), [Decimal(5)] * 96), ("cut", D(2024, 5, 1), [Decimal(3)] * 90 + [None] * 6)],
        "meter string, date date, slots_dec array<decimal(28,10)>",
    )
    got = C.repair_curves(export.union(export), feed)
    assert rows(got.select("id", "n_export", "n_feed", "n_missing", "usage")) == [
        ("bad", 94, 2, 0, 104.0), ("cut", 88, 2, 6, None), ("zero", 0, 0, 96, None),
    ]
    assert got.where("id = 'cut'").first()["slots"][4:7] == [2.0, 3.0, 2.0]


def test_repair_of_rival_and_odd_rows_moves_each_row_once(spark):
    def row(meter, day, flag, first):
        return (meter, day, flag, first, *["1"] * 95)

    data = [
        row("rivals", "2024/05/01", "1", "2"), row("rivals ", "2024-5-1", "1", "3"), row("rivals", "2024/05/01", "0", "3"),
        row("settled", "2024/05/01", "1", "2"), row("settled", "2024/05/01", "0", "3"), row("settled", "2024/05/01", "0", None),
        row("empty", "2024/05/01", "1", None), row(None, "2024/05/01", "0", "1"), row(" ", "2024/05/01", "0", "1"), row("a", None, "0", "1"),
    ]
    export = spark.createDataFrame(data, ", ".join(f"{c} string" for c in ["ID", "DATA_DATE", "DATA_WHOLE_FLAGS", *C.SLOT_COLUMNS]))
    feed = spark.createDataFrame([("rivals", D(2024, 5, 1), [Decimal(5)] * 96)], "meter string, date date, slots_dec array<decimal(28,10)>")
    got = C.repair_curves(export.union(export), feed)
    assert rows(got.select("id", "n_export", "n_feed", "n_missing", "usage")) == [("empty", 95, 0, 1, None), ("rivals", 95, 1, 0, 100.0)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("partial_collect_set") == 1 and "BroadcastExchange" not in plan


def test_labelled_lines_are_parsed_or_rejected(spark):
    lines = ["1.5 1:2 3:0 10:-1e1 ", "# note", "", "7", "x 1:2", "1 2:1 2:3", "1 0:1", "1 1:2f", "1 1:1:1", "1e999 1:1", None]
    points, malformed = G.labelled_points(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert rows(points) == [(1.5, [1, 3, 10], [2.0, 0.0, -10.0]), (7.0, [], [])]
    assert dict(map(tuple, malformed.collect())) == {
        "x 1:2": "bad_label", "1 2:1 2:3": "indices_not_ascending", "1 0:1": "indices_not_ascending",
        "1 1:2f": "bad_entry", "1 1:1:1": "bad_entry", "1e999 1:1": "bad_label",
    }


def test_points_use_earlier_days_and_are_readable_as_training_text(spark):
    daily = usage(spark, [("a", D(2024, 5, 3), "2"), ("a", D(2024, 5, 4), "4"), ("a", D(2024, 5, 6), "6"), ("b", D(2024, 5, 4), "9"), ("b", D(2024, 5, 5), "9")])
    types = spark.createDataFrame([("a", "5"), ("b", "shop")], "id string, user_type string")
    weather = spark.createDataFrame([(D(2024, 5, d), 20.5) for d in range(3, 7)], "obs_date date, temp_c double")
    points = G.regression_points(G.usage_points(daily, types, weather))
    assert rows(points) == [
        ("a", D(2024, 5, 4), 4.0, [5.0, 1.0, 5.0, 4.0, 20.5, 2.0, 2.0]), ("a", D(2024, 5, 6), 6.0, [5.0, 0.0, 0.0, 6.0, 20.5, 4.0, 3.0]),
    ]
    folder = work_dir(spark, "points-test")
    missing = jobs.regression_points_job(spark, daily, types, weather, folder)
    assert dict(map(tuple, missing.collect()))["user_type"] == 2
    back = G.parse_libsvm_lines(spark.read.text(folder), col="value")
    assert rows(back.select("label", "features")) == rows(points.select("label", "features"))


def test_cube_adds_up_in_every_subset(spark):
    curves = spark.createDataFrame(
        [("a", D(2024, 5, 1), [Decimal(1)] * 96), ("a", D(2024, 7, 1), [Decimal(1)] * 96), ("b", D(2024, 5, 1), [Decimal(2)] * 96)],
        "id string, date date, slots_dec array<decimal(28,10)>",
    )
    types = spark.createDataFrame([("a", "5")], "id string, user_type string")
    weather = spark.createDataFrame([(D(2024, 5, 1), -2.0)], "obs_date date, temp_c double")
    cube = U.usage_cube(curves, types, weather).cache()
    names = ["season", "band", "temp_band", "user_type"]
    totals = cube.groupBy(*[F.col(c).isNull().alias(c) for c in names]).agg(F.sum("usage")).collect()
    assert len(totals) == 16 and {r[-1] for r in totals} == {384.0}
    figures = ["usage", "n_meters", "n_days", "mean_per_day"]
    whole = cube.where(" and ".join(f"{c} is null" for c in names)).select(*figures).first()
    assert tuple(whole) == (384.0, 2, 3, 128.0)
    spring = cube.where("season = 'spring' and band = 'night' and temp_band = '-5' and user_type = 'unknown'").select(*figures)
    assert tuple(spring.first()) == (48.0, 1, 1, 48.0)
    assert U.usage_cube(curves.limit(0), types, weather).count() == 0


def test_homes_without_any_registration_have_no_registered_day(spark):
    may = D(2024, 5, 1)
    assessment = spark.createDataFrame([("used", may, "occupied"), ("empty", may, "vacant"), ("odd", may, "unknown")], "id string, month date, status string")
    history = spark.createDataFrame([("other", D(2020, 1, 1), None, "x")], "user_id string, valid_from date, valid_to date, community_id string")
    assert rows(O.registration_check(assessment, history)) == [("empty", may, "vacant", 0, "none"), ("used", may, "occupied", 0, "unregistered_use")]


def test_small_jumps_are_compared_exactly(spark):
    from meterflow.operators.trend import meter_daily_delta

    daily = usage(spark, [("a", D(2024, 5, 1), "1"), ("a", D(2024, 5, 2), "1.0000001"), ("a", D(2024, 5, 3), "1.0000011"), ("a", D(2024, 5, 4), "1.0000061")])
    assert [r[-1] for r in rows(meter_daily_delta(daily).select("date", "flag"))] == ["o", "x", "o"]


def test_numbers_too_large_for_their_type_are_reported(spark):
    from pyspark.errors import PySparkException

    from meterflow.functions import parse_decimal, parse_decimal_array

    cells = spark.createDataFrame([("1e3", " 7 "), ("-", "NaN"), (None, "")], "a string, b string")
    assert rows(cells.select(parse_decimal("a"))) == [(Decimal("1000.0000000000"),), (None,), (None,)]
    assert rows(cells.select(parse_decimal_array(["a", "b"]).alias("v")))[-1] == ([None, None],)
    large = spark.createDataFrame([("99999999999999999999", "1")], "a string, b string")
    for column in (parse_decimal("a"), parse_decimal_array(["b", "a"])):
        with pytest.raises(PySparkException, match="does not fit"):
            large.select(column).collect()


def test_sparse_lines_cost_their_entries(spark):
    lines = spark.createDataFrame([("1 3:2.5 1000000:1 ",), ("# note",), ("2.5",)], "line string")
    points = {r.label: r.features for r in G.sparse_points(lines).collect()}
    assert points[1.0].size == points[2.5].size == 1_000_000
    assert dict(zip(points[1.0].indices.tolist(), points[1.0].values.tolist())) == {2: 2.5, 999999: 1.0} and len(points[2.5].indices) == 0
    with pytest.raises(ValueError, match="bad_label"):
        G.sparse_points(spark.createDataFrame([("x 1:2",)], "line string"))

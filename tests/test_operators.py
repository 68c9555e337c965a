"""Small hand-built cases for the operators, including odd rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterflow.functions import numbers as N
from meterflow.operators import curves as C
from meterflow.operators import customers as M
from meterflow.operators import flows as FL
from meterflow.operators import occupancy as O
from meterflow.operators import quantiles as QN
from meterflow.operators import regression as G
from meterflow.operators import trend as T
from meterflow.operators import usage as U

D = dt.date


def daily_frame(spark, rows):
    """rows: (id, date, usage) -> daily usage with exact decimals."""
    df = spark.createDataFrame(
        [(i, d, Decimal(str(u))) for i, d, u in rows], "id string, date date, usage_dec decimal(28,6)"
    )
    return df.withColumn("usage", F.col("usage_dec").cast("double"))


def means_frame(spark, values):
    return spark.createDataFrame(
        [(D(2024, 1, 1) + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)], "date date, mean_value double"
    )


def flags(spark, values):
    deltas = T.daily_delta(means_frame(spark, values), "mean_value")
    return [(r["delta"], r["flag"]) for r in T.delta_flag(deltas).orderBy("date").collect()]


def test_delta_and_flag_cases(spark):
    assert flags(spark, [10, 11, 21, 20]) == [(1.0, "o"), (10.0, "x"), (-1.0, "o")]
    assert flags(spark, [10, 8]) == [(-2.0, "x")]
    assert [f for _, f in flags(spark, [10, 12, 11, 13])] == ["o", "o", "x"]
    assert flags(spark, [10]) == []
    assert flags(spark, []) == []


def test_daily_delta_uses_previous_present_day(spark):
    df = spark.createDataFrame([(D(2024, 1, 1), 1.0), (D(2024, 1, 9), 4.0)], "date date, mean_value double")
    assert [(r["date"], r["delta"]) for r in T.daily_delta(df, "mean_value").collect()] == [(D(2024, 1, 9), 3.0)]


def test_daily_mean_exact(spark):
    rows = [("m", "0.1", "2024/01/05 00:15"), ("m", "0.2", "2024/1/5 0:30"), ("m", "NaN", "2024/01/05 00:45"),
            ("m", "5", "junk")]
    feed = spark.createDataFrame(rows, "_c0 string, _c1 string, _c2 string")
    got = T.daily_mean(T.project_readings(feed)).collect()
    assert len(got) == 1 and got[0]["n"] == 2 and got[0]["mean_value"] == 0.15


def test_move_events_example(spark):
    usage = [10, 10, 10, 0, 0, 12]
    daily = daily_frame(spark, [("a", D(2024, 1, 1) + dt.timedelta(days=i), u) for i, u in enumerate(usage)])
    got = [r["event"] for r in O.move_events(daily).orderBy("date").collect()]
    assert got == ["stable", "move_out", "stable", "move_in"]


def test_move_events_needs_consecutive_days(spark):
    daily = daily_frame(spark, [("a", D(2024, 1, 1), 1), ("a", D(2024, 1, 2), 2), ("a", D(2024, 1, 4), 3)])
    assert O.move_events(daily).count() == 0


def test_vacancy_rate_example(spark):
    rows = []
    for home, n_low in (("h1", 8), ("h2", 7)):
        for d in range(10):
            rows.append((home, D(2024, 3, d + 1), 1.0 if d < n_low else 5.0))
    daily = daily_frame(spark, rows)
    communities = spark.createDataFrame([("h1", "c"), ("h2", "c")], "id string, community_id string")
    got = O.vacancy_rate(daily, communities).collect()
    assert [(r["n_homes"], r["n_vacant"], r["rate"]) for r in got] == [(2, 1, 0.5)]


def test_fuse_flows_example(spark):
    flows = spark.createDataFrame(
        [("10.0.0.1.1", "10.0.0.2.80", 1500), ("10.0.0.1.2", "10.0.0.2.81", 2500), ("10.0.0.9.1", "10.0.0.2.80", 1000)],
        "src string, dst string, packets long",
    )
    got = FL.fuse_flows(flows).collect()
    assert [(r["src"], r["dst"], r["n_flows"], r["packets"]) for r in got] == [("10.0.0.1.*", "10.0.0.2.*", 2, 4000)]


def test_heavy_threshold_is_strict(spark):
    flows = spark.createDataFrame([("a", "b", 1000), ("c", "d", 1001)], "src string, dst string, packets long")
    assert [r["packets"] for r in FL.heavy_flows(flows).collect()] == [1001]


def test_prefix_rollup_law(spark):
    flows = spark.createDataFrame(
        [("10.1.2.3.80", "10.9.9.9.1", 1500), ("10.1.2.4.80", "10.9.9.9.2", 2000), ("-", "-", 5000)],
        "src string, dst string, packets long",
    )
    out = FL.flow_prefix_rollup(flows)
    totals = {r["level"]: r["p"] for r in out.groupBy("level").agg(F.sum("packets").alias("p")).collect()}
    assert totals == {lvl: 8500 for lvl in range(1, 6)}
    top = out.where("level = 5 and src = '*'").first()
    assert top["n_flows"] == 2 and top["packets"] == 3500


def test_flow_report_counts_every_line(spark):
    # Made-up capture lines, including blank, ARP, IPv6 and repeated lines.
    lines = ["IP 10.0.0.1.1 > 10.0.0.2.2: x", "IP 10.0.0.1.1 > 10.0.0.2.2: x", "", None, "ARP, Request", "IP6 ::1 > ::2"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {(r["IN"], r["OUT"]): r["count"] for r in FL.flow_report(df).collect()}
    assert got == {("10.0.0.1.1", "10.0.0.2.2"): 2, ("-", "-"): 4}


def test_regression_rmse_example(spark):
    scored = spark.createDataFrame([(1.0, 0.0), (0.0, 7.0)], "prediction double, label double")
    assert G.regression_rmse(scored).first()["rmse"] == 5.0


def test_daily_usage_example(spark):
    canonical = spark.createDataFrame(
        [("a", D(2024, 1, 1), True, [Decimal("0.25")] * 96)], "id string, date date, complete boolean, slots_dec array<decimal(18,6)>"
    ).withColumn("usage_dec", C.slot_sum())
    assert U.daily_usage(canonical).first()["usage"] == 24.0
    assert U.daily_usage(canonical, scale=0.25).first()["usage"] == 6.0


@pytest.mark.parametrize("values,expected", [([1, 3, 2], 2.0), ([4, 1, 3, 2], 2.5), ([7], 7.0), ([5, 5, 5, 1], 5.0)])
def test_exact_median(spark, values, expected):
    df = spark.createDataFrame([("g", float(v)) for v in values], "g string, v double")
    got = QN.exact_median(df, ["g"], "v").first()
    assert got["median"] == expected and got["n"] == len(values)


def test_exact_median_matches_brute_force_on_many_values(spark):
    import random

    rnd = random.Random(7)
    vals = {g: [rnd.choice(range(50)) + rnd.random() for _ in range(n)] for g, n in (("a", 5001), ("b", 4000), ("c", 1))}
    df = spark.createDataFrame([(g, v) for g, vs in vals.items() for v in vs], "g string, v double")
    got = {r["g"]: r["median"] for r in QN.exact_median(df, ["g"], "v", accuracy=100).collect()}
    for g, vs in vals.items():
        s = sorted(vs)
        n = len(s)
        assert got[g] == (s[(n - 1) // 2] + s[n // 2]) / 2


def test_assign_row_key_is_partitioning_independent(spark):
    rows = [(f"m{i % 7}", D(2024, 1, 1 + i % 5), [float(i % 3)]) for i in range(60)] + [("m0", D(2024, 1, 1), [0.0])] * 3
    base = spark.createDataFrame(rows, "id string, date date, features array<double>")
    a = C.assign_row_key(base, ["date", "id", "features"], num_partitions=1)
    b = C.assign_row_key(base.repartition(5), ["date", "id", "features"], num_partitions=4)
    ka = sorted((r["key"], r["date"], r["id"], tuple(r["features"])) for r in a.collect())
    kb = sorted((r["key"], r["date"], r["id"], tuple(r["features"])) for r in b.collect())
    assert ka == kb
    assert [k for k, *_ in ka] == list(range(len(rows)))


def export_frame(spark, header, rows):
    return spark.createDataFrame(rows, ", ".join(f"`{h}` string" for h in header))


def test_assemble_features_header_variants(spark):
    slots = [f"P{i}" for i in range(1, 97)]
    header = ["ID", "DATA_DATE", "DATA_TYPE", "DATA_WHOLE_FLAGS"] + slots
    row = ["1", "2024/01/05", "1", "1"] + [str(i) for i in range(1, 97)]
    got = C.assemble_features(export_frame(spark, header, [row])).first()["features"]
    assert len(got) == 96 and got[1] == 2.0
    header2 = ["ID", "DATA_DATE", "DATA_WHOLE_FLAG"] + slots
    got2 = C.assemble_features(export_frame(spark, header2, [["1", "2024/01/05", "1"] + row[4:]])).first()["features"]
    assert got2 == got


@pytest.mark.parametrize("cell,kept,filled", [("", 0, None), ("-", 0, None), ("NaN", 0, None), ("2.5", 1, 2.5)])
def test_assemble_features_invalid_cells(spark, cell, kept, filled):
    slots = [f"P{i}" for i in range(1, 97)]
    row = ["1", "2024/01/05"] + [cell] + ["1"] * 95
    df = export_frame(spark, ["ID", "DATA_DATE"] + slots, [row])
    assert C.assemble_features(df, "skip").count() == kept
    if kept == 0:
        with pytest.raises(Exception, match="invalid cell"):
            C.assemble_features(df, "error").collect()
    zero = C.assemble_features(df, "zero").first()["features"][0]
    assert zero == (filled if filled is not None else 0.0)


def test_canonical_curve_resolution(spark):
    slots = [f"P{i}" for i in range(1, 97)]
    header = ["ID", "DATA_DATE", "DATA_WHOLE_FLAGS"] + slots
    full = ["1"] * 96
    cut = ["1"] * 48 + ["0"] * 48
    rows = [
        ["a", "2024/01/01", "1", *full], ["a", "2024/01/01", "1", *full],  # exact repeat: counts once
        ["b", "2024/01/01", "0", *cut], ["b ", "2024/1/1", "1", *full],  # cut then complete re-export
        ["c", "2024/01/01", "0", *cut], ["c", "2024/01/01", "0", *full],  # no single winner
        ["d", "2024/01/01", "1", "-1", *full[1:]],  # negative cell: quarantined
    ]
    canonical, quarantine = C.curve_ingest(export_frame(spark, header, rows))
    kept = {r["id"]: float(r["usage_dec"]) for r in canonical.collect()}
    assert kept == {"a": 96.0, "b": 96.0}
    reasons = sorted(r["reason"] for r in quarantine.collect())
    assert reasons == ["ambiguous_day", "ambiguous_day", "bad_slot"]


def test_customer_master_conflicts(spark):
    cols = ["user_id", "user_no", "user_type", "supply_unit_id", "supply_unit_name", "community_id", "community_name"]
    # Made-up customer rows: ids, account numbers and community names are invented.
    rows = [
        ("1", "11", " 5", "-", "-", "100", "东区　"),
        ("1", "11", "5", "-", None, "100", "东区"),  # equal after cleaning
        ("2", "22", "2", "-", "-", "100", "东区"),
        ("2", "22", "2", "-", "-", "200", "西区"),  # re-registration elsewhere
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = {r["user_id"]: r for r in M.customer_master_clean(df).collect()}
    assert got["1"]["conflict"] is False and got["1"]["user_type"] == "5" and got["1"]["community_name"] == "东区"
    assert got["2"]["conflict"] is True and got["2"]["community_id"] is None and got["2"]["user_no"] == "22"


def test_identity_metadata_and_dates(spark):
    header = ["ID", "DATA_DATE", "DATA_TYPE", "DATA_WHOLE_FLAG", "P1", "P2"]
    df = export_frame(spark, header, [[" 7 ", "2024/1/5 00:00:00", "1", "1", "0.5", "1"]])
    assert C.drop_metadata(df).columns == ["P1", "P2"]
    assert tuple(C.curve_identity(df).first()) == ("7", D(2024, 1, 5))
    assert C.normalize_dates(df, "DATA_DATE").first()["DATA_DATE"] == D(2024, 1, 5)


def test_custom_time_bands(spark):
    canonical = spark.createDataFrame(
        [("a", D(2024, 1, 1), True, [Decimal(1)] * 48 + [Decimal(3)] * 48)],
        "id string, date date, complete boolean, slots_dec array<decimal(18,6)>",
    )
    got = {r["band"]: (r["usage"], r["share"]) for r in U.usage_by_time_band(canonical, (("am", 1, 48), ("pm", 49, 96))).collect()}
    assert got == {"am": (48.0, 0.25), "pm": (144.0, 0.75)}


def test_hot_repeated_row_is_one_candidate(spark):
    slots = [f"P{i}" for i in range(1, 97)]
    header = ["ID", "DATA_DATE", "DATA_WHOLE_FLAGS"] + slots
    hot = ["h", "2024/01/01", "1"] + ["2"] * 96
    others = [[f"m{i}", "2024/01/01", "1"] + ["1"] * 96 for i in range(20)]
    export = export_frame(spark, header, [hot] * 400 + others).repartition(6)
    got = {r["id"]: float(r["usage_dec"]) for r in C.canonical_curves(export).collect()}
    assert got["h"] == 192.0 and len(got) == 21
    keyed = C.prepare_curves(export)
    assert sorted(r["key"] for r in keyed.collect()) == list(range(420))


def test_values_outside_six_decimals_and_twelve_digits_are_kept(spark):
    # Invented readings that a narrow fixed-point type would drop or round.
    rows = [("m", v, "2024/05/01 00:00") for v in ("1000000000000", "0.0000001", "-0.0000004")]
    df = spark.createDataFrame(rows, "v string, x string, t string")
    values = [r.value for r in df.select(N.parse_decimal("x").alias("value")).collect()]
    assert [float(v) for v in values] == [1e12, 1e-7, -4e-7]


def test_only_decimal_numbers_are_doubles(spark):
    # Invented cells; the last three are numbers only to a programming language.
    cells = ["1.5", "-2", "1e3", "1.5d", "2f", "0x1p3"]
    df = spark.createDataFrame([tuple(cells)], [f"c{i}" for i in range(6)])
    assert df.select(N.parse_double_array(df.columns)).first()[0] == [1.5, -2.0, 1000.0, None, None, None]


def test_trend_anomalies_ignores_exact_lines_and_flags_an_outlier(spark):
    day = lambda n: D(2024, 3, n)
    rows = [("two", day(1), 3.1), ("two", day(9), 7.7)]
    rows += [("line", day(n), 0.1 * n + 0.7) for n in range(1, 20)]
    rows += [("jump", day(n), 50.0 if n == 10 else 5.0) for n in range(1, 20)]
    result = U.trend_anomalies(spark.createDataFrame(rows, "id string, date date, usage double"))
    assert [(r.id, r.date) for r in result.where("is_anomaly").collect()] == [("jump", day(10))]


@pytest.mark.parametrize("analysis", [O.typical_profile, O.community_peak_load])
def test_whole_curves_are_never_broadcast(spark, tmp_path, analysis):
    """A compressed table of curves looks small enough for it, however long it is."""
    spark.createDataFrame(
        [(m, D(2024, 1, d), [Decimal(d)] * 96) for m in "ab" for d in (1, 2)], "id string, date date, slots_dec array<decimal(28,10)>"
    ).write.parquet(f"{tmp_path}/curves")
    communities = spark.createDataFrame([("a", "x"), ("b", "x")], "id string, community_id string")
    got = analysis(spark.read.parquet(f"{tmp_path}/curves"), communities)
    assert "BroadcastExchange" not in got._jdf.queryExecution().executedPlan().toString()
    assert got.count() == (96 if analysis is O.typical_profile else 1)

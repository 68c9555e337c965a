"""Analyses over a folder of small made-up tables, with every expected row worked out by hand."""

import datetime as dt

import numpy as np
import pytest

from meterflow.plans import queries as Q
from meterflow.sources import work_dir

FRI, SAT, SUN, JUNE1, JUNE2 = dt.date(2024, 5, 3), dt.date(2024, 5, 4), dt.date(2024, 5, 5), dt.date(2024, 6, 1), dt.date(2024, 6, 2)
MAY, JUNE = dt.date(2024, 5, 1), JUNE1
AT = dt.datetime


@pytest.fixture(scope="module")
def tables(spark):
    """Daily curves whose first quarter-hour holds the whole usage; ``z`` and ``y`` have no customer."""
    folder = work_dir(spark, "small-tables")

    def table(name, data, schema):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")

    usage = [
        ("a", FRI, 10), ("a", SAT, 20), ("a", SUN, 22), (" a", JUNE1, 100), ("b", FRI, 5), ("b", SAT, 6), ("b", JUNE2, 1), ("z", FRI, 7), ("b", None, 3),
    ]
    curves = [(i, f"{d:%Y/%m/%d}" if d else "junk", "1", str(u), *["0"] * 95) for i, d, u in usage]
    table("load_curves", curves, ", ".join(f"{c} string" for c in ["ID", "DATA_DATE", "DATA_WHOLE_FLAGS", *(f"P{k}" for k in range(1, 97))]))
    table("meter_readings", [
        ("a", "10", "2024/05/03 00:00", AT(2024, 5, 3, 1)), ("a", "1", "2024/05/03 00:15", AT(2024, 5, 4, 12, 15)),
        ("b ", "6.0004", "2024/05/04 00:00", AT(2024, 5, 3, 23)), ("y", "3", "2024/05/04 00:07", AT(2024, 5, 4, 0, 7)),
        ("b", "bad", "2024/05/04 00:15", AT(2024, 5, 4, 1)),
    ], "meter_id string, reading string, read_time string, recv_ts timestamp_ntz")
    table("meter_customers", [(i, f"no-{i}", t, "-", "-", "c", "Court") for i, t in [("a", "home"), ("b", "home"), ("w", "shop")]],
          "user_id string, user_no string, user_type string, supply_unit_id string, supply_unit_name string, community_id string, community_name string")
    # The fifth of May has two different temperatures and so none.
    table("weather_daily", [(FRI, -3.2), (SAT, 12.0), (SAT, 12.0), (SUN, 12.0), (SUN, 13.0), (JUNE1, 14.9), (JUNE2, None)], "obs_date date, temp_c double")
    pair = "IP 10.0.0.1.80 > 10.0.0.2.443: x"
    table("packet_log", [(f"2024-06-30 06:59:59.9 {pair}",), (f"2024-06-30 07:00:00 {pair}",), (f"2024-06-30 06:00:00 {pair}",),
                         ("2024-06-30 06:10:00 ARP, Request",), (pair,), (f"2024-13-30 06:00:00 {pair}",)], "value string")
    return folder


EXPECTED = {
    "curves_per_date": [(None, 1), (FRI, 3), (SAT, 2), (SUN, 1), (JUNE1, 1), (JUNE2, 1)],
    "curves_per_meter": [("a", 4), ("b", 4), ("z", 1)],
    "monthly_usage": [("a", MAY, 52.0, 3), ("a", JUNE, 100.0, 1), ("b", MAY, 11.0, 2), ("b", JUNE, 1.0, 1), ("z", MAY, 7.0, 1)],
    "usage_by_season": [("a", "spring", 52.0, 3), ("a", "summer", 100.0, 1), ("b", "spring", 11.0, 2), ("b", "summer", 1.0, 1), ("z", "spring", 7.0, 1)],
    "usage_by_weekday": [
        ("a", 4, False, 10.0, 1), ("a", 5, True, 60.0, 2), ("a", 6, True, 22.0, 1),
        ("b", 4, False, 5.0, 1), ("b", 5, True, 6.0, 1), ("b", 6, True, 1.0, 1), ("z", 4, False, 7.0, 1),
    ],
    "usage_by_weather": [("a", -5, 10.0, 1), ("a", 10, 60.0, 2), ("b", -5, 5.0, 1), ("b", 10, 6.0, 1), ("z", -5, 7.0, 1)],
    "meter_daily_delta": [("a", SAT, 10.0, "o"), ("a", SUN, 2.0, "o"), ("a", JUNE1, 78.0, "x"), ("b", SAT, 1.0, "o"), ("b", JUNE2, -5.0, "o")],
    "community_daily_usage": [("c", FRI, 15.0, 2), ("c", SAT, 26.0, 2), ("c", SUN, 22.0, 1), ("c", JUNE1, 100.0, 1), ("c", JUNE2, 1.0, 1)],
    "usage_by_user_type_month": [("home", MAY, 63.0, 2, 31.5), ("home", JUNE, 101.0, 2, 50.5)],
    "top_consumers_by_community": [("c", 1, "a", 152.0), ("c", 2, "b", 12.0)],
    "community_customers": [("c", 3, 2, 2)],
    "orphan_meters": [("y", 0, 1), ("z", 1, 0)],
    "community_flow": [("c", MAY, 1, 0, 1)],
    "vacancy_trend": [("c", JUNE, 0.5, MAY, 0.5)],
    "readings_ingest": [
        ("a", AT(2024, 5, 3), 10.0, AT(2024, 5, 3, 1), 3600.0), ("a", AT(2024, 5, 3, 0, 15), 1.0, AT(2024, 5, 4, 12, 15), 129600.0),
        ("b", AT(2024, 5, 4), 6.0004, AT(2024, 5, 3, 23), -3600.0), ("y", AT(2024, 5, 4, 0, 7), 3.0, AT(2024, 5, 4, 0, 7), 0.0),
    ],
    "readings_late_report": [(FRI, 2, 1, 36.0), (SAT, 2, 0, 0.0)],
    "curves_readings_reconcile": [("a", FRI, 2, 1, 10.0, 11.0), ("b", SAT, 1, 0, 6.0, 6.0004)],
    "community_consumption_trend": [("c", SAT, 6.0004, pytest.approx(0.5004), "o")],
    "flow_counts_by_hour": [
        (AT(2024, 6, 30, 6), "-", "-", 1), (AT(2024, 6, 30, 6), "10.0.0.1.80", "10.0.0.2.443", 2), (AT(2024, 6, 30, 7), "10.0.0.1.80", "10.0.0.2.443", 1),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_rows_are_those_worked_out_by_hand(spark, tables, name):
    result = getattr(Q, name)(spark, tables)
    assert [tuple(r) for r in result.orderBy(*result.columns[:3]).collect()] == EXPECTED[name]


def test_slots_of_curves(spark, tables):
    readings = {(r.id, r.ts): r.value for r in Q.curves_to_readings(spark, tables).collect()}
    assert len(readings) == 8 * 96
    assert {k: v for k, v in readings.items() if v and k[0] == "b"} == {("b", AT(2024, 5, 3)): 5.0, ("b", AT(2024, 5, 4)): 6.0, ("b", AT(2024, 6, 2)): 1.0}
    assert readings["a", AT(2024, 6, 1, 23, 45)] == 0.0
    profile = {(r.id, r.slot): (r.mean_value, r.n_days) for r in Q.meter_load_profile(spark, tables).collect()}
    assert len(profile) == 3 * 96
    assert (profile["a", 1], profile["a", 96], profile["b", 1], profile["z", 1]) == ((38.0, 4), (0.0, 4), (4.0, 3), (7.0, 1))


def test_fit_of_usage_on_temperature(spark, tables):
    fits = {r.id: tuple(r)[1:] for r in Q.weather_sensitivity(spark, tables).collect()}
    slope, intercept = np.polyfit([-3.2, 12.0, 14.9], [10, 20, 100], 1)
    r2 = np.corrcoef([-3.2, 12.0, 14.9], [10, 20, 100])[0, 1] ** 2
    assert fits["a"] == (3, pytest.approx(slope), pytest.approx(intercept), pytest.approx(r2))
    assert fits["b"] == (2, pytest.approx(1 / 15.2), pytest.approx(5 + 3.2 / 15.2), pytest.approx(1.0))
    assert fits["z"] == (1, None, None, None)

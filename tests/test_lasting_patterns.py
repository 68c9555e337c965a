"""Lasting moves, typical customers, seasonal comparisons, tariffs and traffic ranks.

All usage, registrations and capture lines here are made up for the tests.
"""

import datetime as dt
import random
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from meterflow.operators import flows as FL
from meterflow.operators import moves as MV
from meterflow.operators import seasonal as SE
from meterflow.operators import typical as TY
from meterflow.operators.tariff import load_shift_plan

D = dt.date
START = D(2023, 7, 3)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def usage(spark, series, start=START):
    data = [(i, start + dt.timedelta(days=k), float(u), Decimal(str(u))) for i, values in series.items() for k, u in enumerate(values) if u is not None]
    return spark.createDataFrame(data, "id string, date date, usage double, usage_dec decimal(37,10)")


def best_cuts(x, penalty, least):
    """Every way to cut a short series, the cheapest first."""
    n, found = len(x), []
    for k in range(n // least if n >= 2 * least else 1):
        for cuts in combinations(range(least, n), k):
            edges = [0, *cuts, n]
            if k and min(b - a for a, b in zip(edges, edges[1:])) < least:
                continue
            cost = sum(np.abs(x[a:b] - np.median(x[a:b])).sum() + penalty for a, b in zip(edges, edges[1:]))
            found.append((round(cost, 9), k, edges[:-1]))
    return min(found)[2]


def test_runs_equal_an_exhaustive_search():
    rng = random.Random(2)
    for _ in range(300):
        x = np.array([float(rng.choice([0, 0, 1, 1, 4, 9])) for _ in range(rng.randint(1, 14))])
        assert MV.level_runs(x, 3.0, 3) == best_cuts(x, 3.0, 3)


def test_lasting_moves_ignore_single_days(spark):
    odd = [24] * 40
    odd[12], odd[30] = 0, 9999
    daily = usage(spark, {"out": [24] * 20 + [1] * 20, "odd": odd, "gap": [1] * 20 + [None] * 9 + [30] * 15, "short": [1] * 6 + [99] * 6, "one": [5]})
    assert rows(MV.lasting_moves(daily)) == [
        ("gap", START + dt.timedelta(days=29), 1.0, 30.0, "move_in"), ("out", START + dt.timedelta(days=20), 24.0, 1.0, "move_out"),
    ]
    assert MV.lasting_moves(daily.limit(0)).count() == 0


@pytest.fixture(scope="module")
def history(spark):
    return spark.createDataFrame([
        ("a", D(2020, 1, 1), D(2024, 3, 1), "old"), ("a", D(2024, 3, 1), None, "new"), ("b", D(2024, 1, 10), D(2024, 2, 1), "old"),
        ("c", D(2024, 6, 1), None, "new"), ("e", D(2024, 2, 29), D(2024, 3, 2), "old"),
    ], "user_id string, valid_from date, valid_to date, community_id string")


def test_moves_count_where_the_customer_lived_then(spark, history):
    moves = spark.createDataFrame([
        ("a", D(2024, 2, 10), "move_out"), ("a", D(2024, 3, 1), "move_in"), ("b", D(2024, 3, 5), "move_in"), ("c", D(2024, 3, 9), "move_out"), ("d", D(2024, 2, 9), "move_in"),
    ], "id string, date date, event string")
    feb, mar = D(2024, 2, 1), D(2024, 3, 1)
    assert rows(MV.community_lasting_flow(moves, history)) == [
        ("new", mar, 1, 1, 0, 1), ("old", feb, 0, 1, -1, 2), ("old", mar, 1, 0, 1, 1), ("unknown", feb, 1, 0, 1, 0),
    ]


def test_registrations_match_within_the_window(spark, history):
    moves = spark.createDataFrame([
        ("a", D(2024, 3, 31), "move_in"), ("a", D(2024, 4, 1), "move_out"), ("b", D(2024, 1, 2), "move_out"), ("c", D(2024, 6, 3), "move_out"), ("z", D(2024, 6, 3), "move_in"),
    ], "id string, date date, event string")
    assert rows(MV.move_registration_match(moves, history)) == [
        ("a", D(2024, 3, 31), "move_in", D(2024, 3, 1), -30), ("a", D(2024, 4, 1), "move_out", None, None), ("b", D(2024, 1, 2), "move_out", D(2024, 2, 1), 30),
        ("c", D(2024, 6, 3), "move_out", None, None), ("z", D(2024, 6, 3), "move_in", None, None),
    ]


def test_no_exchange_of_a_typical_customer_is_better(spark, monkeypatch):
    rng = np.random.default_rng(4)
    shapes = np.concatenate([rng.dirichlet(a, n) for a, n in (([9, 1, 1, 1], 20), ([1, 9, 1, 1], 9), ([1, 1, 5, 5], 14), ([2, 2, 2, 2], 5))])
    data = [(f"m{i:02}", s.tolist()) for i, s in enumerate(shapes)]
    frame = spark.createDataFrame(data, "id string, shape array<double>").repartition(3)
    cost = lambda chosen: TY._distances(shapes, shapes[list(chosen)]).min(axis=1).sum()
    for sample in (2048, 12):
        monkeypatch.setattr(TY, "SAMPLE", sample)
        chosen = [int(i[1:]) for i, _ in TY.choose_typical(frame)]
        swaps = [cost([*chosen[:i], new, *chosen[i + 1 :]]) for i in range(3) for new in range(len(shapes))]
        assert min(swaps) >= cost(chosen) * (1 - 1e-9)


def test_typical_customers_have_different_shapes(spark):
    level = lambda k, big: [Decimal(big) * (5 if i // 24 == k else 1) for i in range(96)]
    days = [(f"{k}{big}", START, level(k, big)) for k in (0, 2) for big in (1, 3, 700)] + [("none", START, [Decimal(0)] * 96)]
    curves = spark.createDataFrame(days, "id string, date date, slots_dec array<decimal(28,10)>")
    got = rows(TY.typical_customers(curves))
    assert [r[0] for r in got] == ["01", "03", "0700", "21", "23", "2700"] and len({r[1] for r in got}) == 2
    assert all(r[1][0] == r[0][0] and r[2] < 1e-9 for r in got)
    assert TY.typical_customers(curves.limit(0)).count() == 0


def test_weekly_habits_are_no_anomalies(spark):
    week = [10, 10, 11, 10, 12, 30, 25]
    values = [Decimal(week[k % 7]) / 10 for k in range(70)]
    changed = list(values)
    changed[36] = Decimal("1.0000001")
    daily = usage(spark, {"w": values, "c": changed, "few": [1, 2, 3]})
    got = {(r.id, r.date): r for r in SE.seasonal_anomalies(daily).collect()}
    assert len(got) == 143 and [k for k, r in got.items() if r.is_anomaly] == [("c", START + dt.timedelta(days=36))]
    assert got["w", START + dt.timedelta(days=5)].expected == 3.0 and got["few", START].expected is None


def test_factors_equal_a_dense_fit(spark):
    rng = random.Random(8)
    series = {f"m{i}": [None if rng.random() < 0.2 else round(rng.uniform(1, 50), 3) for _ in range(rng.choice([30, 200]))] for i in range(6)}
    daily = usage(spark, {**series, "zero": [0] * 9})
    temps = {START + dt.timedelta(days=k): rng.choice([-7.5, 3.0, 12.0, 24.9]) for k in range(200) if k % 11}
    weather = spark.createDataFrame(list(temps.items()), "obs_date date, temp_c double")
    got = {(r.factor, r.value): r for r in SE.usage_factors(daily, weather).collect()}
    names = {12: "winter", 1: "winter", 2: "winter", 7: "summer", 8: "summer"}
    days = [(i, d, u) for i, d, u in ((r.id, r.date, r.usage) for r in daily.collect()) if u > 0 and d in temps]
    keys = [[("id", i), ("weekday", str(d.weekday())), ("temp_band", str(int(temps[d] // 5 * 5))), ("season", names.get(d.month, "autumn"))] for i, d, _ in days]
    columns = sorted({k for row in keys for k in row})
    x, y = np.array([[float(c in row) for c in columns] for row in keys]), np.log([u for *_, u in days])
    least = ((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).sum()
    left = y - np.array([sum(got[k].effect for k in row[1:]) for row in keys])
    error = sum(((left[m] - left[m].mean()) ** 2).sum() for m in ([i for i, d in enumerate(days) if d[0] == meter] for meter in series) if m)
    assert error <= least * (1 + 1e-9) and {k[0] for k in got} == {"weekday", "temp_band", "season"}
    for factor in ("weekday", "temp_band", "season"):
        held = [r for k, r in got.items() if k[0] == factor]
        assert abs(sum(r.effect * r.n_days for r in held)) < 1e-6 and sum(r.n_days for r in held) == len(days)
    assert SE.usage_factors(daily.limit(0), weather).count() == 0


def test_plans_are_as_cheap_as_possible(spark):
    rng = random.Random(6)
    profile = [("a", s, rng.uniform(0, 3)) for s in range(1, 97)] + [("flat", s, 2.0) for s in range(1, 97)] + [("none", s, 0.0) for s in range(1, 97)]
    forecasts = spark.createDataFrame([("a", START, 50.0), ("flat", START, 9.6), ("none", START, 5.0)], "id string, date date, forecast double")
    plan = load_shift_plan(forecasts, spark.createDataFrame(profile, "id string, slot int, mean_value double")).toPandas()
    assert set(plan["id"]) == {"a", "flat"}
    flat = plan[plan["id"] == "flat"]
    assert np.allclose(flat["planned"], 0.1) and np.allclose(flat["usage"], 0.1)
    a = plan[plan["id"] == "a"].sort_values(["price", "slot"])
    u, top = a["usage"].to_numpy(), a["usage"].max()
    best, left = 0.8 * u, 50 - 0.8 * u.sum()
    for i in range(96):
        best[i] += min(left, top - best[i])
        left -= best[i] - 0.8 * u[i]
    assert np.isclose(a["planned"].sum(), 50) and (a["planned"] >= 0.8 * u - 1e-9).all() and a["planned"].max() <= top + 1e-9
    assert np.isclose((a["planned"] * a["price"]).sum(), (best * a["price"]).sum())


def test_heavy_prefixes_count_nothing_twice(spark):
    flows = spark.createDataFrame([
        ("10.0.0.1.80", "10.0.1.1.5", 11), ("10.0.0.1.81", "10.0.1.1.5", 6), ("10.0.0.1", "10.0.1.1.6", 5), ("10.0.0.2.1", "10.0.1.9", 10), ("9.9.9.9", "8.8.8.8", 1), ("-", "-", 99),
    ], "src string, dst string, packets long")
    assert rows(FL.heavy_prefixes(flows, 10)) == [
        (0, "10.0.0.1.80", "10.0.1.1.5", 11, 11), (1, "10.0.0.1.*", "10.0.1.1.*", 11, 22), (5, "*", "*", 11, 33),
    ]
    assert FL.heavy_prefixes(flows.where("src = '-'"), 10).count() == 0


def test_ranks_solve_the_dense_equations(spark):
    rng = random.Random(9)
    flows = [(f"10.0.0.{rng.randint(1, 9)}.{rng.randint(1, 99)}", f"10.0.0.{rng.randint(1, 14)}", rng.randint(1, 50)) for _ in range(40)]
    got = {r.host: r for r in FL.host_ranks(spark.createDataFrame([*flows, ("-", "-", 7)], "src string, dst string, packets long")).collect()}
    names = sorted(got)
    w = np.zeros((len(names), len(names)))
    for a, b, n in flows:
        w[names.index(b), names.index(".".join(a.split(".")[:4]))] += n
    sent = w.sum(axis=0)
    step = np.where(sent > 0, w / np.where(sent > 0, sent, 1), 1 / len(names))
    want = np.linalg.solve(np.eye(len(names)) - 0.85 * step, np.full(len(names), 0.15 / len(names)))
    assert np.allclose([got[h].rank for h in names], want, rtol=1e-5) and np.isclose(sum(r.rank for r in got.values()), 1)
    assert [(got[h].sent, got[h].received) for h in names] == [(s, r) for s, r in zip(sent, w.sum(axis=1))]

"""Every determined analysis equals its DuckDB reference SQL."""

import duckdb
import pytest

from compare import diff, normalize, register_views, spark_rows
from meterflow.plans import queries as Q
from meterflow.plans.reference_sql import reference_sql

TABLES = ["load_curves", "meter_readings", "meter_customers", "packet_log", "weather_daily", "train_points"]
SQL = reference_sql()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    register_views(c, folder, TABLES)
    yield c
    c.close()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, folder, con, name):
    got = normalize(spark_rows(getattr(Q, name)(spark, folder)))
    want = normalize(con.execute(SQL[name]).fetchall())
    assert got == want, diff(got, want)


def test_every_reference_has_a_query():
    for name in SQL:
        assert callable(getattr(Q, name, None)), name

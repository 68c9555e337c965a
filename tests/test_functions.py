"""Hand-worked cases for the parsing expressions."""

import datetime as dt

from pyspark.sql import functions as F

from meterflow.functions import (
    blank_to_null,
    capture_time,
    endpoint_pair,
    mask_endpoint,
    parse_day,
    parse_decimal,
    parse_reading_time,
    prefix_mask,
)


def one_col(spark, values, expr_fn, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr_fn(F.col("s"))).collect()]


def test_parse_day_layouts(spark):
    got = one_col(spark, ["2024/01/05", "2024/1/5", "2024/01/05 10:15:00", "2024-01-05", "  2024/1/05  "], parse_day)
    assert got == [dt.date(2024, 1, 5)] * 5


def test_parse_day_rejects(spark):
    got = one_col(spark, ["2024/02/30", "junk", "", None, "24/05/03 10:00", "2024/13/01", "12024/01/01"], parse_day)
    assert got == [None] * 7


def test_parse_reading_time(spark):
    got = one_col(
        spark,
        ["2024/05/01 00:15", "2024/5/1 0:15", "2024-05-01 00:15:30", "2024/05/01", "2024/05/01 24:00", "2024/05/01 10:00:60", "junk"],
        parse_reading_time,
    )
    assert got[:3] == [dt.datetime(2024, 5, 1, 0, 15), dt.datetime(2024, 5, 1, 0, 15), dt.datetime(2024, 5, 1, 0, 15, 30)]
    assert got[3:] == [None] * 4


def test_capture_time(spark):
    got = one_col(
        spark,
        ["2024-06-24 00:05:46.715989 IP 10.0.0.6.1 > 10.0.0.7.2: x", "garbage line", "2024-02-30 00:00:00 IP"],
        capture_time,
    )
    assert got == [dt.datetime(2024, 6, 24, 0, 5, 46), None, None]


def test_parse_decimal(spark):
    got = one_col(spark, [" 1.5 ", "NaN", "", "-", None, "-1", "99999.999"], parse_decimal)
    assert [None if g is None else float(g) for g in got] == [1.5, None, None, None, None, -1.0, 99999.999]


def pair(spark, line):
    df = spark.createDataFrame([(line,)], "value string")
    src, dst = endpoint_pair("value")
    return tuple(df.select(src, dst).first())


def test_endpoint_pair_cases(spark):
    assert pair(spark, "IP 10.0.0.1.5001 > 10.0.0.2.netbios-ns: udp") == ("10.0.0.1.5001", "10.0.0.2.netbios-ns")
    assert pair(spark, "IP 10.0.0.3 > 10.0.0.4: ICMP echo request") == ("10.0.0.3", "10.0.0.4")
    assert pair(spark, "IP 999.0.0.1.1 > 10.0.0.2.2 > 10.0.0.3.3") == ("999.0.0.1.1", "10.0.0.2.2")
    assert pair(spark, "IP 10.0.0.1.80\t>\t10.0.0.2.81: tab separated") == ("10.0.0.1.80", "10.0.0.2.81")


def test_endpoint_pair_unmatched(spark):
    for line in ["ARP, Request who-has 10.0.0.1 tell 10.0.0.2", "IP6 fe80::1.546 > ff02::1:2.547: dhcp6", "", None,
                 "oid 1.3.6.1.2.1.1.5", "IP 10.0.0.1.80>10.0.0.2.81: no spaces"]:
        assert pair(spark, line) == ("-", "-"), line


def test_mask_and_prefix(spark):
    df = spark.createDataFrame([("10.1.2.3.80",), ("10.1.2.3",), ("-",)], "e string")
    assert [r[0] for r in df.select(mask_endpoint("e")).collect()] == ["10.1.2.3.*", "10.1.2.3.*", "-"]
    levels = spark.createDataFrame([("10.1.2.3.80", lvl) for lvl in range(1, 6)], "e string, level int")
    got = [r[0] for r in levels.orderBy("level").select(prefix_mask("e", "level")).collect()]
    assert got == ["10.1.2.3.*", "10.1.2.*", "10.1.*", "10.*", "*"]


def test_blank_to_null_unicode_space(spark):
    got = one_col(spark, ["兰湖郡　", " 5", "-", "", " a b "], blank_to_null)
    assert got == ["兰湖郡", "5", None, None, "a b"]

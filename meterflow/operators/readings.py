"""The narrow reading feed: validation, de-duplication and daily views.

Each feed row is one reading uploaded by the collection system: meter id,
value and reading time as text, plus the head-end's receipt timestamp.  Rows
are parsed with column expressions and shuffled once, by meter and day: re-sent
copies meet there, and the daily views need no further shuffle.  The many
readings of a district meter spread over the tasks day by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import parse_decimal, parse_reading_time
from meterflow.operators.curves import N_SLOTS

REASON_EMPTY_METER = "empty_meter"
REASON_BAD_TIME = "bad_time"
REASON_BAD_VALUE = "bad_value"


def parse_feed(feed: DataFrame, meter_col="meter_id", value_col="reading", time_col="read_time", recv_col="recv_ts") -> DataFrame:
    """``meter, read_ts, value_dec, recv_ts, reason`` plus the raw text.

    ``reason`` is NULL for a valid row.  A valid value is a finite decimal
    number >= 0; a valid time has a date and an hour and minute.
    """
    meter = F.trim(F.col(meter_col))
    ts = parse_reading_time(time_col)
    value = parse_decimal(value_col)
    reason = (
        F.when(meter.isNull() | (meter == ""), F.lit(REASON_EMPTY_METER))
        .when(ts.isNull(), F.lit(REASON_BAD_TIME))
        .when(value.isNull() | (value < 0), F.lit(REASON_BAD_VALUE))
    )
    return feed.select(
        meter.alias("meter"),
        ts.alias("read_ts"),
        value.alias("value_dec"),
        F.col(recv_col).alias("recv_ts"),
        reason.alias("reason"),
        F.col(meter_col).alias("raw_meter"),
        F.col(value_col).alias("raw_value"),
        F.col(time_col).alias("raw_time"),
    )


def valid_readings(feed: DataFrame, **cols) -> DataFrame:
    """Valid rows, repeats included: ``meter, read_ts, value_dec, recv_ts``."""
    return parse_feed(feed, **cols).where(F.col("reason").isNull()).select("meter", "read_ts", "value_dec", "recv_ts")


def readings_ingest(feed: DataFrame, **cols) -> tuple[DataFrame, DataFrame]:
    """``(valid readings, quarantine)``.

    Valid rows carry ``meter, read_ts, value, recv_ts, lateness_s`` (seconds
    from reading to receipt, fractional, possibly negative) and ``value_dec``.
    """
    parsed = parse_feed(feed, **cols)
    lateness = F.timestamp_diff("MICROSECOND", F.col("read_ts"), F.col("recv_ts")) / F.lit(1_000_000.0)
    valid = parsed.where(F.col("reason").isNull()).select(
        "meter",
        "read_ts",
        F.col("value_dec").cast("double").alias("value"),
        "recv_ts",
        lateness.alias("lateness_s"),
        "value_dec",
    )
    quarantine = parsed.where(F.col("reason").isNotNull()).select(
        "raw_meter", "raw_value", "raw_time", "recv_ts", "reason"
    )
    return valid, quarantine


def readings_dedupe(valid: DataFrame) -> DataFrame:
    """One reading per ``(meter, read_ts)``: the first received, then the
    smallest value.  ``copies`` counts the valid rows collapsed into it.

    Copies are rare, so combining them before the shuffle would cost a second
    sort of all rows and save little.  The day is part of the keys, though the
    time implies it, so that a later grouping by ``meter`` and
    ``to_date(read_ts)`` finds its rows in place.
    """
    day = F.to_date("read_ts")
    grouped = valid.repartition("meter", day).groupBy("meter", day.alias("date"), "read_ts").agg(
        F.min(F.struct("recv_ts", "value_dec")).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return grouped.select(
        "meter",
        "read_ts",
        F.col("_first.value_dec").cast("double").alias("value"),
        F.col("_first.recv_ts").alias("recv_ts"),
        "copies",
        F.col("_first.value_dec").alias("value_dec"),
    )


def quarter_hour_slots(readings: DataFrame) -> DataFrame:
    """``meter, date, slot, value_dec`` for readings on a quarter-hour mark."""
    minute = F.minute("read_ts")
    on_mark = (F.extract(F.lit("SECOND"), "read_ts") == 0) & (minute % 15 == 0)
    slot = F.hour("read_ts") * 4 + F.floor(minute / 15).cast("int") + 1
    return readings.where(on_mark).select(
        "meter", F.to_date("read_ts").alias("date"), slot.cast("int").alias("slot"), "value_dec"
    )


def readings_to_curves(readings: DataFrame) -> DataFrame:
    """``meter, date, slots (96 values, NULL where missing), n_filled``.

    Every slot is an aggregate of its own: after de-duplication it has one
    reading at most, and a task holds finished curves instead of lists of readings.
    """
    slotted = quarter_hour_slots(readings)
    slots = ", ".join(f"max(value_dec) FILTER (WHERE slot = {k})" for k in range(1, N_SLOTS + 1))
    grouped = slotted.groupBy("meter", "date").agg(
        F.expr(f"array({slots})").alias("slots_dec"), F.count(F.lit(1)).alias("_n")
    )
    return grouped.select(
        "meter",
        "date",
        F.col("slots_dec").cast("array<double>").alias("slots"),
        F.col("_n").cast("int").alias("n_filled"),
        "slots_dec",
    )


def readings_completeness(readings: DataFrame) -> DataFrame:
    """``meter, date, n_filled, completeness, first_gap_slot``."""
    slotted = quarter_hour_slots(readings)
    grouped = slotted.groupBy("meter", "date").agg(
        F.collect_set("slot").alias("_s")
    ).withColumn("n_filled", F.size("_s"))
    missing = F.array_except(F.sequence(F.lit(1), F.lit(N_SLOTS)), F.col("_s"))
    return grouped.select(
        "meter",
        "date",
        F.col("n_filled").cast("int"),
        (F.col("n_filled") / F.lit(float(N_SLOTS))).alias("completeness"),
        F.when(F.size(missing) > 0, F.array_min(missing)).cast("int").alias("first_gap_slot"),
    )


def reading_gap_runs(reading_curves: DataFrame) -> DataFrame:
    """``meter, date, gap_start_slot, gap_end_slot, n_slots``: every maximal
    run of quarter-hour slots without a reading, for meter-days that have at
    least one reading.

    Runs are found inside each day's 96-slot array (gaps and islands over the
    slot number), so the work is per row and needs no further shuffle.
    """
    slots = reading_curves.select("meter", "date", F.posexplode("slots").alias("_pos", "_v"))
    missing = slots.where(F.col("_v").isNull()).select("meter", "date", (F.col("_pos") + 1).alias("slot"))
    island = F.col("slot") - F.row_number().over(Window.partitionBy("meter", "date").orderBy("slot"))
    runs = missing.withColumn("_island", island).groupBy("meter", "date", "_island").agg(
        F.min("slot").alias("gap_start_slot"), F.max("slot").alias("gap_end_slot"), F.count(F.lit(1)).alias("n_slots")
    )
    return runs.select(
        "meter",
        "date",
        F.col("gap_start_slot").cast("int"),
        F.col("gap_end_slot").cast("int"),
        F.col("n_slots").cast("int"),
    )


def readings_daily_usage(deduped: DataFrame) -> DataFrame:
    """``meter, date, n_readings, sum_value, mean_value`` (exact sums)."""
    grouped = deduped.groupBy("meter", F.to_date("read_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum("value_dec").alias("_s")
    )
    return grouped.select(
        "meter",
        "date",
        "n_readings",
        F.col("_s").cast("double").alias("sum_value"),
        (F.col("_s").cast("double") / F.col("n_readings")).alias("mean_value"),
    )


def readings_late_report(valid: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """``date, n_rows, n_late, max_lateness_h`` per reading date."""
    lateness_us = F.timestamp_diff("MICROSECOND", F.col("read_ts"), F.col("recv_ts"))
    rows = valid.select(F.to_date("read_ts").alias("date"), lateness_us.alias("_us"))
    limit_us = int(late_after_hours * 3600 * 1_000_000)
    return rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_us") > limit_us).alias("n_late"),
        (F.max("_us") / F.lit(3600.0 * 1_000_000)).alias("max_lateness_h"),
    )


def distinct_meters_per_day(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``date, n_rows, est_meters`` with a fixed-size HyperLogLog++ per day."""
    return valid.groupBy(F.to_date("read_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("meter", rsd).cast("bigint").alias("est_meters"),
    )


def curves_readings_reconcile(canonical: DataFrame, reading_curves: DataFrame, tolerance: str = "0.0005") -> DataFrame:
    """Per meter-day, the curve's slots against the feed's slot readings.

    ``n_both`` slots are filled in both; ``n_diff`` of them differ by more
    than ``tolerance``; ``curve_sum`` and ``reading_sum`` are exact sums over
    those slots.  The join is on ``(id, date)``, one row per side.  Both sides
    already lie partitioned by these, so they merge in place; Spark takes a
    curve's array for a single value and would broadcast all curves.
    """
    feed = reading_curves.select(F.col("meter").alias("id"), "date", F.col("slots_dec").alias("_r"))
    joined = canonical.select("id", "date", F.col("slots_dec").alias("_c")).hint("merge").join(feed, ["id", "date"])
    pairs = F.arrays_zip(F.col("_c").alias("c"), F.col("_r").alias("r"))
    both = F.filter(pairs, lambda p: p["r"].isNotNull())
    tol = F.lit(tolerance).cast("decimal(28,10)")
    n_diff = F.size(F.filter(both, lambda p: F.abs(p["c"] - p["r"]) > tol))
    zero = F.lit(0).cast("decimal(37,10)")
    c_sum = F.aggregate(both, zero, lambda acc, p: (acc + p["c"]).cast("decimal(37,10)"))
    r_sum = F.aggregate(both, zero, lambda acc, p: (acc + p["r"]).cast("decimal(37,10)"))
    return joined.select(
        "id",
        "date",
        F.size(both).cast("int").alias("n_both"),
        n_diff.cast("int").alias("n_diff"),
        c_sum.cast("double").alias("curve_sum"),
        r_sum.cast("double").alias("reading_sum"),
    )

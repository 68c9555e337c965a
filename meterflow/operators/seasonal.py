"""Usage compared with the same weekday around it, and what drives it in general."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import days_since_epoch, iso_weekday, season_of
from meterflow.operators.usage import daily_temperature

FACTORS = ("weekday", "temp_band", "season")


def seasonal_anomalies(daily: DataFrame, weeks: int = 4, least: int = 3, factor: int = 5) -> DataFrame:
    """``id, date, usage, expected, is_anomaly``: days unlike their weekday at that time of year.

    ``expected`` is the median usage of the same weekday in the ``weeks`` before
    and after, NULL with fewer than ``least`` such days.  A day is an anomaly if it
    is off by more than ``factor`` times the meter's median error.  Twice the
    medians are compared, as exact decimals.
    """
    exact = "decimal(32,10)"
    day = days_since_epoch("date")
    around = Window.partitionBy("id", F.pmod(day, F.lit(7))).orderBy(day)
    values = F.concat(
        F.collect_list("usage_dec").over(around.rangeBetween(-7 * weeks, -7)), F.collect_list("usage_dec").over(around.rangeBetween(7, 7 * weeks))
    )

    def twice_median(sorted_values: str) -> str:
        n = f"size({sorted_values})"
        return f"{sorted_values}[cast(({n} - 1) div 2 as int)] + {sorted_values}[cast({n} div 2 as int)]"

    days = daily.select("id", "date", "usage", F.col("usage_dec").cast(exact).alias("usage_dec"))
    days = days.select("id", "date", "usage", "usage_dec", F.sort_array(values).alias("_v"))
    days = days.withColumn("_expected", F.expr(f"cast(if(size(_v) >= {least}, {twice_median('_v')}, null) as decimal(33,10))"))
    days = days.withColumn("_error", F.abs(2 * F.col("usage_dec") - F.col("_expected")).cast("decimal(34,10)")).drop("_v")
    errors = days.groupBy("id").agg(F.sort_array(F.collect_list("_error")).alias("_e"))
    typical = errors.where("size(_e) > 0").select("id", F.expr(f"cast({twice_median('_e')} as decimal(35,10))").alias("_typical"))
    far = 2 * F.col("_error") > factor * F.col("_typical")
    return days.join(typical, "id", "left").select(
        "id", "date", "usage", (F.col("_expected").cast("double") / 2).alias("expected"), F.coalesce(far, F.lit(False)).alias("is_anomaly")
    )


def usage_factors(daily: DataFrame, weather: DataFrame, step: int = 5) -> DataFrame:
    """``factor, value, effect, n_days``: how weekday, temperature and season change usage.

    Least squares on the logarithm of usage, with a level of its own for every
    meter.  The levels drop out once each meter's days are taken against their
    mean, which leaves equations for the few factor values only; every task sums
    its meters' share of them.  Each factor's effects average 0 over all days.
    """
    band = (F.floor(F.col("temp_c") / step) * step).cast("int").cast("string")
    days = daily.where("usage > 0").join(F.broadcast(daily_temperature(weather)), "date").select(
        "id", F.ln("usage").alias("y"), iso_weekday("date").cast("string").alias("weekday"), band.alias("temp_band"), season_of("date").alias("season")
    )
    # One row per factor value: 7 weekdays, 4 seasons, and 5-degree bands of outdoor temperatures.
    sizes = days.unpivot(["y"], list(FACTORS), "factor", "value").groupBy("factor", "value").agg(F.count("*").alias("n"), F.sum("y").alias("sum")).orderBy("factor", "value").collect()
    spark = daily.sparkSession
    schema = "factor string, value string, effect double, n_days bigint"
    if not sizes:
        return spark.createDataFrame([], schema)
    has = [F.col(r.factor) == r.value for r in sizes]
    meters = days.groupBy("id").agg(F.count("*").alias("n"), F.sum("y").alias("sum"), F.array(*(F.count_if(h).cast("double") for h in has)).alias("counts"))
    width = len(sizes)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column("counts").flatten().to_numpy().reshape(-1, width)
            n, total = batch.column("n").to_numpy(), batch.column("sum").to_numpy()
            part = np.column_stack([counts, total]).T @ (counts / n[:, None])
            yield pa.RecordBatch.from_arrays([pa.array(range(part.size)), pa.array(part.ravel())], ["at", "part"])

    parts = meters.select("n", "sum", "counts").mapInArrow(add, "at long, part double").groupBy("at").agg(F.sum("part").alias("part")).orderBy("at")
    means = np.array([r.part for r in parts.collect()]).reshape(width + 1, width)
    at = {(r.factor, r.value): i for i, r in enumerate(sizes)}
    both = np.zeros((width, width))
    for r in days.groupBy(*FACTORS).count().collect():
        held = [at[f, r[f]] for f in FACTORS]
        both[np.ix_(held, held)] += r["count"]
    effects = np.linalg.lstsq(both - means[:width], np.array([r["sum"] for r in sizes]) - means[width], rcond=1e-10)[0]
    rows = []
    for factor in FACTORS:
        held = [(i, r) for i, r in enumerate(sizes) if r.factor == factor]
        mean = sum(effects[i] * r.n for i, r in held) / sum(r.n for _, r in held)
        rows += [(factor, r.value, float(effects[i] - mean), r.n) for i, r in held]
    return spark.createDataFrame(rows, schema)

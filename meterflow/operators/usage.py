"""Consumption figures derived from canonical daily curves.

Daily usage keeps an exact decimal column ``usage_dec`` next to the double
``usage``; every sum below is taken on the decimals and converted once, so
results do not depend on how partitions are combined.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import BANDS, iso_weekday, season_of, days_since_epoch
from meterflow.operators.curves import N_SLOTS


def _exact(col: str) -> F.Column:
    return F.sum(col).cast("double")


def daily_usage(canonical: DataFrame, scale: float = 1.0) -> DataFrame:
    """``id, date, usage, usage_dec``: scale times the exact sum of the slots.

    Days without a canonical curve give no row; nothing is filled with zero.
    A scale of 0.25 turns quarter-hour kW readings into kWh.
    """
    factor = F.lit(Decimal(str(scale)))
    usage_dec = F.col("usage_dec") * factor if scale != 1.0 else F.col("usage_dec")
    return canonical.select("id", "date", usage_dec.alias("usage_dec")).select(
        "id", "date", F.col("usage_dec").cast("double").alias("usage"), "usage_dec"
    )


def monthly_usage(daily: DataFrame) -> DataFrame:
    """``id, month, usage, n_days`` (plus ``usage_dec``) per calendar month."""
    return daily.groupBy("id", F.trunc("date", "month").alias("month")).agg(
        _exact("usage_dec").alias("usage"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.sum("usage_dec").alias("usage_dec"),
    )


def usage_by_season(daily: DataFrame) -> DataFrame:
    """``id, season, usage, n_days``; years are not separated."""
    return daily.groupBy("id", season_of("date").alias("season")).agg(
        _exact("usage_dec").alias("usage"), F.count(F.lit(1)).cast("int").alias("n_days")
    )


def usage_by_weekday(daily: DataFrame) -> DataFrame:
    """``id, weekday (0 Monday), weekend, mean_usage, n_days``."""
    grouped = daily.groupBy("id", iso_weekday("date").alias("weekday")).agg(
        F.sum("usage_dec").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    return grouped.select(
        "id",
        F.col("weekday").cast("int").alias("weekday"),
        (F.col("weekday") >= 5).alias("weekend"),
        (F.col("_s").cast("double") / F.col("_n")).alias("mean_usage"),
        F.col("_n").cast("int").alias("n_days"),
    )


def slot_sums(col: str = "slots_dec") -> F.Column:
    """Aggregate: the element-wise sum of a 96-slot array column, as an array.

    Written as 96 ``sum`` aggregates, so each is partial before the shuffle.
    """
    return F.expr("array(" + ", ".join(f"sum(`{col}`[{i}])" for i in range(N_SLOTS)) + ")")


# Default bands: name, first slot, last slot (slots 1..96, 15 minutes each).
DEFAULT_BANDS = tuple((name, 24 * i + 1, 24 * (i + 1)) for i, name in enumerate(BANDS))


def _band_sum(lo: int, hi: int) -> F.Column:
    return F.aggregate(
        F.slice("slots_dec", lo, hi - lo + 1), F.lit(0).cast("decimal(37,10)"), lambda acc, x: (acc + x).cast("decimal(37,10)")
    )


def band_totals(canonical: DataFrame, bands=DEFAULT_BANDS) -> DataFrame:
    """Per meter, the exact usage of each band as ``band, usage_dec``.

    ``bands`` is a sequence of ``(name, first_slot, last_slot)``.  Bands are
    summed inside each curve first and then per meter, so the shuffle carries
    one partial sum per band, meter and task.
    """
    names = [f"_b{i}" for i in range(len(bands))]
    per_curve = canonical.select("id", *[_band_sum(lo, hi).alias(n) for n, (_, lo, hi) in zip(names, bands)])
    per_meter = per_curve.groupBy("id").agg(*[F.sum(n).alias(n) for n in names])
    stacked = ", ".join(f"'{b[0]}', `{n}`" for n, b in zip(names, bands))
    return per_meter.selectExpr("id", f"stack({len(bands)}, {stacked}) as (band, usage_dec)")


def usage_by_time_band(canonical: DataFrame, bands=DEFAULT_BANDS) -> DataFrame:
    """``id, band, usage, share``; shares of a meter sum to 1 unless NULL."""
    bands = band_totals(canonical, bands)
    total = F.sum("usage_dec").over(Window.partitionBy("id"))
    return bands.select(
        "id",
        "band",
        F.col("usage_dec").cast("double").alias("usage"),
        F.try_divide(F.col("usage_dec").cast("double"), total.cast("double")).alias("share"),
    )


def daily_temperature(weather: DataFrame) -> DataFrame:
    """``date, temp_c`` for days with one known temperature.

    Equal repeats count once; a day with two different values has none.
    """
    known = weather.where(F.col("temp_c").isNotNull())
    per_day = known.groupBy(F.col("obs_date").alias("date")).agg(
        F.min("temp_c").alias("_lo"), F.max("temp_c").alias("_hi")
    )
    return per_day.where(F.col("_lo") == F.col("_hi")).select("date", F.col("_lo").alias("temp_c"))


def usage_by_weather(daily: DataFrame, weather: DataFrame, step: int = 5) -> DataFrame:
    """``id, temp_band, mean_usage, n_days`` per ``step``-degree band.

    The temperature table has at most one row per calendar day, a bound that
    does not grow with the meter data, so it is broadcast.
    """
    temps = daily_temperature(weather)
    band = (F.floor(F.col("temp_c") / step) * step).cast("int")
    joined = daily.join(F.broadcast(temps), "date")
    grouped = joined.groupBy("id", band.alias("temp_band")).agg(
        F.sum("usage_dec").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    return grouped.select(
        "id",
        "temp_band",
        (F.col("_s").cast("double") / F.col("_n")).alias("mean_usage"),
        F.col("_n").cast("int").alias("n_days"),
    )


def weather_sensitivity(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """``id, n_days, slope, intercept, r2``: least-squares fit of each meter's
    daily usage on the day's temperature.

    ``slope`` is usage per degree Celsius: positive for cooling load, negative
    for heating load.  Days are those with one known temperature, as in
    :func:`usage_by_weather`; meters with fewer than two such days, or whose
    days all share one temperature, get NULL fit values.  The fit is a partial
    aggregate per meter, so the shuffle carries one row per meter and task.
    """
    joined = daily.join(F.broadcast(daily_temperature(weather)), "date")
    return joined.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.regr_slope("usage", "temp_c").alias("slope"),
        F.regr_intercept("usage", "temp_c").alias("intercept"),
        F.regr_r2("usage", "temp_c").alias("r2"),
    )


def meter_load_profile(canonical: DataFrame) -> DataFrame:
    """``id, slot, mean_value, n_days``: each slot's mean over the meter's days.

    The 96 slot sums are partial aggregates of one ``groupBy``; rows are
    unpivoted only after the shuffle, one row per meter and slot.
    """
    sums = canonical.groupBy("id").agg(F.count(F.lit(1)).alias("_n"), slot_sums().alias("_sums"))
    exploded = sums.select("id", "_n", F.posexplode("_sums").alias("_pos", "_s"))
    return exploded.select(
        "id",
        (F.col("_pos") + 1).cast("int").alias("slot"),
        (F.col("_s").cast("double") / F.col("_n")).alias("mean_value"),
        F.col("_n").cast("int").alias("n_days"),
    )


def community_daily_usage(daily: DataFrame, communities: DataFrame) -> DataFrame:
    """``community_id, date, usage, n_meters`` summed over member meters."""
    joined = daily.join(communities, "id")
    return joined.groupBy("community_id", "date").agg(
        _exact("usage_dec").alias("usage"), F.count(F.lit(1)).cast("int").alias("n_meters")
    )


def usage_by_user_type_month(monthly: DataFrame, types: DataFrame) -> DataFrame:
    """``user_type, month, usage, n_meters, mean_per_meter``."""
    joined = monthly.join(types, "id")
    grouped = joined.groupBy("user_type", "month").agg(
        F.sum("usage_dec").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    return grouped.select(
        "user_type",
        "month",
        F.col("_s").cast("double").alias("usage"),
        F.col("_n").cast("int").alias("n_meters"),
        (F.col("_s").cast("double") / F.col("_n")).alias("mean_per_meter"),
    )


def top_consumers_by_community(daily: DataFrame, communities: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest meters of each community by total usage.

    Totals are aggregated per meter before the join; the rank filter is
    planned as a window group limit, which keeps only ``k`` rows per community
    and task before the final shuffle.
    """
    totals = daily.groupBy("id").agg(F.sum("usage_dec").alias("_t"))
    joined = totals.join(communities, "id")
    w = Window.partitionBy("community_id").orderBy(F.col("_t").desc(), F.col("id").asc())
    ranked = joined.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "community_id", F.col("rank").cast("int").alias("rank"), "id", F.col("_t").cast("double").alias("total_usage")
    )


def trend_anomalies(daily: DataFrame) -> DataFrame:
    """Least-squares line of usage on days since 1970 per meter, and the days
    whose absolute error exceeds the meter's mean error.

    The fit and the mean error are window aggregates over each meter's days,
    so the data is shuffled once, by meter.  Days count from the meter's first
    one, which keeps the fit exact, and errors below a billionth of the meter's
    largest usage are rounding noise and count as 0.
    """
    w = Window.partitionBy("id")
    x = days_since_epoch("date").cast("double")
    pts = daily.select("id", "date", "usage", (x - F.min(x).over(w)).alias("_x"))
    fitted = pts.select(
        "id",
        "date",
        "usage",
        "_x",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.regr_slope("usage", "_x").over(w).alias("_b"),
        F.regr_intercept("usage", "_x").over(w).alias("_a"),
        (F.max(F.abs("usage")).over(w) * 1e-9).alias("_noise"),
    ).where(F.col("_n") >= 2)
    with_fit = fitted.withColumn("fitted", F.col("_a") + F.col("_b") * F.col("_x"))
    error = F.abs(F.col("usage") - F.col("fitted"))
    with_fit = with_fit.withColumn("_err", F.when(error > F.col("_noise"), error).otherwise(F.lit(0.0)))
    return with_fit.select(
        "id",
        "date",
        "usage",
        "fitted",
        (F.col("_err") > F.avg("_err").over(w)).alias("is_anomaly"),
    )


def usage_quantiles_by_community(daily: DataFrame, communities: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``community_id, n_days, p50, p90, p99`` from one bounded-memory pass.

    ``percentile_approx`` returns values of the data whose rank is within
    n / accuracy of the exact quantile's rank.
    """
    joined = daily.join(communities, "id")
    agg = joined.groupBy("community_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.percentile_approx("usage", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "community_id",
        "n_days",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def usage_cube(canonical: DataFrame, types: DataFrame, weather: DataFrame, bands=DEFAULT_BANDS, step: int = 5) -> DataFrame:
    """``season, band, temp_band, user_type, usage, n_meters, n_days,
    mean_per_day`` for every subset of the four dimensions.

    Dimensions outside a subset are NULL; an unknown temperature or customer
    type is ``'unknown'``, so every subset adds up to the same total.  Curves
    are summed per meter, season and temperature band before the subsets are
    formed, so the cube expands a few rows per meter, not its days.
    """
    temp = (F.floor(F.col("temp_c") / step) * step).cast("int").cast("string")
    names = [f"_b{i}" for i in range(len(bands))]
    curves = canonical.join(F.broadcast(daily_temperature(weather)), "date", "left").select(
        "id", season_of("date").alias("season"), F.coalesce(temp, F.lit("unknown")).alias("temp_band"),
        *[_band_sum(lo, hi).alias(n) for n, (_, lo, hi) in zip(names, bands)],
    )
    meters = curves.groupBy("id", "season", "temp_band").agg(F.count(F.lit(1)).alias("_days"), *[F.sum(n).alias(n) for n in names])
    stacked = ", ".join(f"'{b[0]}', `{n}`" for n, b in zip(names, bands))
    rows = meters.selectExpr("id", "season", "temp_band", "_days", f"stack({len(bands)}, {stacked}) as (band, usage_dec)")
    rows = rows.join(types, "id", "left").withColumn("user_type", F.coalesce("user_type", F.lit("unknown")))
    cube = rows.cube("season", "band", "temp_band", "user_type").agg(
        F.sum("usage_dec").cast("double").alias("usage"), F.count_distinct("id").alias("n_meters"), F.sum("_days").alias("_days")
    )
    # Every curve has one row in each band.
    days = F.when(F.col("band").isNull(), F.col("_days") / len(bands)).otherwise(F.col("_days")).cast("bigint")
    return cube.withColumn("n_days", days).withColumn("mean_per_day", F.col("usage") / F.col("n_days")).drop("_days")

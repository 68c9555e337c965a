"""Daily means and day-over-day changes with the jump flag.

The trend job averages every reading of a day across all meters, differences
consecutive present days and flags a jump when a fifth of today's change still
exceeds yesterday's change.  The same differencing runs per meter or per
community by passing partition columns.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from meterflow.functions import parse_day, parse_decimal


def project_readings(df: DataFrame, date_col: str = "_c2", value_col: str = "_c1", keep=()) -> DataFrame:
    """Reading rows to ``date, value``: the value as an exact decimal, the day
    from the reading time's date part.  Unparseable cells become NULL."""
    return df.select(
        *[F.col(c) for c in keep],
        parse_day(date_col).alias("date"),
        parse_decimal(value_col).alias("value"),
    )


def daily_mean(readings: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Mean value per day (and ``by`` keys): exact decimal sum over the count.

    Rows with a NULL date or value are left out.  The partial aggregation runs
    before the shuffle, so a hot day or meter costs one row per task.
    """
    clean = readings.where(F.col("date").isNotNull() & F.col("value").isNotNull())
    return (
        clean.groupBy(*by, "date")
        .agg(F.sum("value").alias("sum_value"), F.count(F.lit(1)).alias("n"))
        .select(
            *by,
            "date",
            (F.col("sum_value").cast("double") / F.col("n")).alias("mean_value"),
            "n",
        )
    )


def order_by_date(means: DataFrame, limit: int | None = None) -> DataFrame:
    """``position, date, mean_value`` in date order, positions from 1 without gaps.

    ``means`` has one row per date, so the single sorted partition is bounded by
    the calendar.  ``limit`` keeps the earliest dates only.
    """
    position = F.row_number().over(Window.orderBy("date")).cast("bigint")
    ordered = means.select(position.alias("position"), "date", "mean_value").orderBy("position")
    return ordered if limit is None else ordered.limit(limit)


def daily_delta(df: DataFrame, value_col: str, by: tuple[str, ...] = (), date_col: str = "date") -> DataFrame:
    """Change of ``value_col`` from the previous present date, per ``by`` group.

    n present dates give n - 1 rows, labelled with the later date.
    """
    w = Window.partitionBy(*by).orderBy(date_col) if by else Window.orderBy(date_col)
    return (
        df.withColumn("delta", F.col(value_col) - F.lag(value_col).over(w))
        .where(F.col("delta").isNotNull())
    )


def delta_flag(deltas: DataFrame, factor: float = 0.2, by: tuple[str, ...] = (), date_col: str = "date") -> DataFrame:
    """Jump flag: ``x`` when ``factor * delta`` exceeds the previous delta.

    The first delta of a group is compared with itself, so it is ``x`` exactly
    when it is negative.
    """
    w = Window.partitionBy(*by).orderBy(date_col) if by else Window.orderBy(date_col)
    prev = F.coalesce(F.lag("delta").over(w), F.col("delta"))
    jump = F.lit(factor) * F.col("delta") > prev
    if isinstance(deltas.schema["delta"].dataType, DecimalType):
        # Whole factors on both sides: a product with a fraction would be rounded.
        up, down = Fraction(str(factor)).as_integer_ratio()
        exact = lambda c, times: c.cast("decimal(33,10)") * F.lit(Decimal(times)).cast("decimal(4,0)")
        jump = exact(F.col("delta"), up) > exact(prev, down)
    return deltas.withColumn("flag", F.when(jump, "x").otherwise("o"))


def consumption_trend(readings: DataFrame, factor: float = 0.2) -> DataFrame:
    """``date, delta, flag`` of the all-meter daily mean, in date order.

    The window runs over the per-day means only, one row per calendar day, so
    its single partition stays small whatever the reading volume.
    """
    means = daily_mean(readings)
    flagged = delta_flag(daily_delta(means, "mean_value"), factor)
    return flagged.select("date", "delta", "flag").orderBy("date")


def community_consumption_trend(readings: DataFrame, communities: DataFrame, factor: float = 0.2) -> DataFrame:
    """Per-community daily mean, change and jump flag.

    ``readings`` carries ``meter, date, value``; ``communities`` maps
    ``id -> community_id``.  Readings are summed per meter and day before the
    join, so the join sees one row per meter-day instead of one per reading.
    """
    clean = readings.where(F.col("date").isNotNull() & F.col("value").isNotNull())
    per_meter_day = clean.groupBy("meter", "date").agg(
        F.sum("value").alias("sum_value"), F.count(F.lit(1)).alias("n")
    )
    joined = per_meter_day.join(communities, per_meter_day["meter"] == communities["id"], "inner")
    means = joined.groupBy("community_id", "date").agg(
        (F.sum("sum_value").cast("double") / F.sum("n")).alias("mean_value")
    )
    by = ("community_id",)
    flagged = delta_flag(daily_delta(means, "mean_value", by=by), factor, by=by)
    return flagged.select("community_id", "date", "mean_value", "delta", "flag")


def meter_daily_delta(daily: DataFrame, factor: float = 0.2) -> DataFrame:
    """Per-meter change of exact daily usage and its jump flag.

    ``daily`` carries ``id, date, usage_dec``; differences are taken on the
    exact decimals, so the flag comparison is exact too.
    """
    by = ("id",)
    deltas = daily_delta(daily.select("id", "date", "usage_dec"), "usage_dec", by=by)
    flagged = delta_flag(deltas, factor, by=by)
    return flagged.select("id", "date", F.col("delta").cast("double").alias("delta"), "flag")

"""Daily plans that move usage to cheaper hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.usage import DEFAULT_BANDS

#: Price per unit in each band of the day.
PRICES = {"night": 1, "morning": 2, "afternoon": 2, "evening": 3}


def load_shift_plan(forecasts: DataFrame, profile: DataFrame, prices: dict[str, int] = PRICES, fixed: float = 0.8, bands=DEFAULT_BANDS) -> DataFrame:
    """``id, date, slot, usage, price, planned``: the cheapest way to spread a home's forecast over the day.

    ``usage`` spreads the forecast by the meter's mean load profile.  A share of
    ``fixed`` of each slot stays where it is; the rest fills the cheapest slots
    first, none above the highest slot of the day.  Slots of one price share by the room they have.
    """
    day = Window.partitionBy("id")
    mean = F.sum("mean_value").over(day)
    slots = profile.select("id", "slot", "mean_value", mean.alias("_sum")).where("_sum > 0").join(forecasts, "id")
    usage = F.greatest("forecast", F.lit(0.0)) * F.col("mean_value") / F.col("_sum")
    price = F.coalesce(*(F.when(F.col("slot").between(first, last), prices[name]) for name, first, last in bands))
    slots = slots.select("id", "date", "slot", usage.alias("usage"), price.alias("price"))
    room = F.max("usage").over(day) - fixed * F.col("usage")
    slots = slots.withColumns({"_room": room, "_free": (1 - fixed) * F.sum("usage").over(day)})
    cheaper = F.coalesce(F.sum("_room").over(day.orderBy("price").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    equal = F.sum("_room").over(Window.partitionBy("id", "price"))
    slots = slots.withColumns({"_cheaper": cheaper, "_equal": equal})
    filled = F.least(F.greatest(F.try_divide(F.col("_free") - F.col("_cheaper"), F.col("_equal")), F.lit(0.0)), F.lit(1.0))
    planned = fixed * F.col("usage") + F.col("_room") * F.coalesce(filled, F.lit(0.0))
    return slots.select("id", "date", "slot", "usage", "price", planned.alias("planned"))

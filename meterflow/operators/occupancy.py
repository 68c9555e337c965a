"""Occupancy analyses: moves, community flows, vacancy and typical customers.

These follow the meter-analytics design goals: detect move-ins and move-outs
from changes in daily usage, count the resulting customer flows per
community, estimate housing vacancy from persistently low usage, and compare
customers with the typical customer of their kind.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.curves import N_SLOTS
from meterflow.operators.quantiles import exact_median


def move_events(daily: DataFrame, threshold: float = 0.05, min_change: float = 0.0, base: str = "prev_delta") -> DataFrame:
    """``id, date, delta, prev_delta, event`` for days with both previous
    calendar days present.

    A day is a move when ``|delta - prev_delta| >= threshold * base`` and
    ``|delta| > min_change``; the sign of ``delta`` gives ``move_in`` or
    ``move_out``, every other such day is ``stable``.  ``base`` is
    ``|prev_delta|`` by default, or the previous day's usage with
    ``base="prev_usage"``.  Comparisons run on exact decimals.
    """
    w = Window.partitionBy("id").orderBy("date")
    u = F.col("usage_dec")
    rows = daily.select(
        "id",
        "date",
        u.alias("_u0"),
        F.lag("usage_dec", 1).over(w).alias("_u1"),
        F.lag("usage_dec", 2).over(w).alias("_u2"),
        F.lag("date", 1).over(w).alias("_d1"),
        F.lag("date", 2).over(w).alias("_d2"),
    ).where((F.datediff("date", "_d1") == 1) & (F.datediff("date", "_d2") == 2))
    delta = F.col("_u0") - F.col("_u1")
    prev_delta = F.col("_u1") - F.col("_u2")
    ref = F.abs(prev_delta) if base == "prev_delta" else F.col("_u1")
    thr = F.lit(Decimal(str(threshold)))
    is_move = (F.abs(delta - prev_delta) >= thr * ref) & (F.abs(delta) > F.lit(Decimal(str(min_change))))
    event = (
        F.when(is_move & (delta > 0), "move_in").when(is_move & (delta < 0), "move_out").otherwise("stable")
    )
    return rows.select(
        "id",
        "date",
        delta.cast("double").alias("delta"),
        prev_delta.cast("double").alias("prev_delta"),
        event.alias("event"),
    )


def community_flow(moves: DataFrame, communities: DataFrame) -> DataFrame:
    """``community_id, month, moves_in, moves_out, net`` from move events."""
    joined = moves.join(communities, "id")
    grouped = joined.groupBy("community_id", F.trunc("date", "month").alias("month")).agg(
        F.count_if(F.col("event") == "move_in").alias("moves_in"),
        F.count_if(F.col("event") == "move_out").alias("moves_out"),
    )
    return grouped.select(
        "community_id",
        "month",
        F.col("moves_in").cast("bigint"),
        F.col("moves_out").cast("bigint"),
        (F.col("moves_in") - F.col("moves_out")).cast("bigint").alias("net"),
    )


def home_months(daily: DataFrame, low_usage: float = 2.0, min_share: float = 0.8) -> DataFrame:
    """``id, month, vacant`` for every month in which a meter has usage."""
    low = F.count_if(F.col("usage_dec") < F.lit(Decimal(str(low_usage))))
    return daily.groupBy("id", F.trunc("date", "month").alias("month")).agg(
        ((low / F.count(F.lit(1))) >= F.lit(min_share)).alias("vacant")
    )


def vacancy_persistence(daily: DataFrame, communities: DataFrame, **thresholds) -> DataFrame:
    """``community_id, n_homes, n_long, n_short, longest_run``: homes that stood
    vacant for two or more calendar months running, and homes with single
    vacant months only.  A month without data ends a run.
    """
    number = F.year("month") * 12 + F.month("month")
    island = number - F.row_number().over(Window.partitionBy("id", "vacant").orderBy("month"))
    runs = home_months(daily, **thresholds).withColumn("_run", island).groupBy("id", "vacant", "_run").agg(
        F.count(F.lit(1)).alias("_months")
    )
    homes = runs.groupBy("id").agg(F.max(F.when(F.col("vacant"), F.col("_months")).otherwise(0)).alias("_longest"))
    return homes.join(communities, "id").groupBy("community_id").agg(
        F.count(F.lit(1)).alias("n_homes"),
        F.count_if(F.col("_longest") >= 2).alias("n_long"),
        F.count_if(F.col("_longest") == 1).alias("n_short"),
        F.max("_longest").cast("int").alias("longest_run"),
    )


def _in_communities(canonical: DataFrame, communities: DataFrame) -> DataFrame:
    """Whole curves with the community of their meter.

    Spark estimates a curve's array as a single value and would broadcast all
    curves, so the join is told to hash the communities instead.
    """
    return canonical.join(communities.hint("shuffle_hash"), "id")


def community_peak_load(canonical: DataFrame, communities: DataFrame) -> DataFrame:
    """``community_id, month, peak_load, peak_ts, n_meters, load_factor``.

    The load of a quarter-hour is the exact sum over the community's meters.
    The earliest quarter-hour wins a tie; ``load_factor`` is the mean load over
    the peak, NULL when the peak is 0.
    """
    slots = _in_communities(canonical, communities).select("community_id", "date", F.posexplode("slots_dec").alias("_pos", "_v"))
    loads = slots.groupBy("community_id", "date", "_pos").agg(F.sum("_v").alias("_load"), F.count("_v").alias("_n"))
    earlier = -(F.unix_date("date") * N_SLOTS + F.col("_pos"))
    peaks = loads.groupBy("community_id", F.trunc("date", "month").alias("month")).agg(
        F.max(F.struct("_load", earlier.alias("_earlier"), "date", "_pos", "_n")).alias("_p"),
        F.sum("_load").alias("_sum"),
        F.count(F.lit(1)).alias("_times"),
    )
    peak = F.col("_p._load").cast("double")
    minutes = F.make_dt_interval(F.lit(0), F.lit(0), F.col("_p._pos") * 15, F.lit(0))
    return peaks.select(
        "community_id",
        "month",
        peak.alias("peak_load"),
        (F.col("_p.date").cast("timestamp_ntz") + minutes).alias("peak_ts"),
        F.col("_p._n").alias("n_meters"),
        F.try_divide(F.col("_sum").cast("double") / F.col("_times"), peak).alias("load_factor"),
    )


def vacancy_rate(daily: DataFrame, communities: DataFrame, low_usage: float = 2.0, min_share: float = 0.8) -> DataFrame:
    """``community_id, month, n_homes, n_vacant, rate``.

    A home is vacant in a month when at least ``min_share`` of its observed
    days there have usage below ``low_usage``; unobserved days count neither
    way.  Homes are first reduced to one row per month, then joined.
    """
    joined = home_months(daily, low_usage, min_share).join(communities, "id")
    grouped = joined.groupBy("community_id", "month").agg(
        F.count(F.lit(1)).alias("n_homes"), F.count_if("vacant").alias("n_vacant")
    )
    return grouped.select(
        "community_id",
        "month",
        F.col("n_homes").cast("int"),
        F.col("n_vacant").cast("int"),
        (F.col("n_vacant") / F.col("n_homes")).alias("rate"),
    )


def vacancy_trend(rates: DataFrame) -> DataFrame:
    """``community_id, month, rate, prev_month, change`` month over month."""
    w = Window.partitionBy("community_id").orderBy("month")
    return (
        rates.select(
            "community_id",
            "month",
            "rate",
            F.lag("month").over(w).alias("prev_month"),
            (F.col("rate") - F.lag("rate").over(w)).alias("change"),
        )
        .where(F.col("prev_month").isNotNull())
    )


def _community_slots(canonical: DataFrame, communities: DataFrame) -> DataFrame:
    joined = _in_communities(canonical, communities)
    return joined.select("community_id", F.posexplode("slots_dec").alias("_pos", "value")).select(
        "community_id", (F.col("_pos") + 1).cast("int").alias("slot"), "value"
    )


def typical_profile(canonical: DataFrame, communities: DataFrame) -> DataFrame:
    """``community_id, slot, typical, n_curves``: exact per-slot median over
    the community's canonical curves (even counts average the middle pair)."""
    med = exact_median(_community_slots(canonical, communities), ["community_id", "slot"], "value")
    return med.select("community_id", "slot", F.col("median").alias("typical"), F.col("n").alias("n_curves"))


def typical_profile_approx(canonical: DataFrame, communities: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-slot approximate median in one bounded-memory aggregation.

    The estimate is a value of the data whose rank is within
    n_curves / accuracy of the median's rank.
    """
    slots = _community_slots(canonical, communities)
    agg = slots.groupBy("community_id", "slot").agg(
        F.count(F.lit(1)).alias("n_curves"),
        F.percentile_approx("value", 0.5, accuracy).alias("_m"),
    )
    return agg.select("community_id", "slot", "n_curves", F.col("_m").cast("double").alias("typical"))


def peer_comparison(daily: DataFrame, types: DataFrame, benchmark: DataFrame | None = None) -> DataFrame:
    """``id, user_type, mean_usage, typical_usage, ratio``.

    ``typical_usage`` is the exact median of the meters' mean daily usage over
    all meters of the same type; ``benchmark`` (``id`` column) restricts which
    meters form the typical customer, by default every meter.
    """
    means = daily.groupBy("id").agg((F.sum("usage_dec").cast("double") / F.count(F.lit(1))).alias("mean_usage"))
    typed = means.join(types, "id")
    peers = typed if benchmark is None else typed.join(benchmark.select("id").distinct(), "id", "left_semi")
    med = exact_median(peers, ["user_type"], "mean_usage", few_groups=True).select(
        "user_type", F.col("median").alias("typical_usage")
    )
    # One row per customer type, a short code list: the meters stay where they are.
    joined = typed.join(F.broadcast(med), "user_type", "left")
    return joined.select(
        "id",
        "user_type",
        "mean_usage",
        "typical_usage",
        F.try_divide(F.col("mean_usage"), F.col("typical_usage")).alias("ratio"),
    )


def occupancy_assessment(daily: DataFrame, clean_master: DataFrame, rates: DataFrame, max_vacancy: float = 0.1, low_share: float = 0.2) -> DataFrame:
    """``id, month, mean_usage, typical_usage, status`` per home and month.

    ``typical_usage`` is the median home of the same customer type in
    communities whose vacancy ``rate`` is at most ``max_vacancy`` that month.  A
    home that uses less than ``low_share`` of it is low; being low now and in the
    home's previous comparable month tells vacant homes from moves.
    """
    homes = clean_master.where("community_id is not null and user_type is not null").select(
        F.col("user_id").alias("id"), "community_id", "user_type"
    )
    months = daily.groupBy("id", F.trunc("date", "month").alias("month")).agg(
        (F.sum("usage_dec").cast("double") / F.count(F.lit(1))).alias("mean_usage")
    ).join(homes, "id")
    lived_in = rates.where(F.col("rate") <= max_vacancy).select("community_id", "month")
    lived = months.join(lived_in, ["community_id", "month"], "left_semi")
    typical = exact_median(lived, ["user_type", "month"], "mean_usage", few_groups=True)
    # One row per customer type and month, both short lists.
    typical = typical.select("user_type", "month", F.col("median").alias("typical_usage"))
    compared = months.join(F.broadcast(typical), ["user_type", "month"], "left").withColumn(
        "_low", F.col("mean_usage") < low_share * F.col("typical_usage")
    )
    earlier = Window.partitionBy("id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    low, before = F.col("_low"), F.col("_before")
    status = (
        F.when(low.isNull(), "unknown")
        .when(low & F.coalesce(before, F.lit(True)), "vacant")
        .when(low, "moved_out")
        .when(before, "moved_in")
        .otherwise("occupied")
    )
    marked = compared.withColumn("_before", F.last("_low", ignorenulls=True).over(earlier))
    return marked.select("id", "month", "mean_usage", "typical_usage", status.alias("status"))


def registration_check(assessment: DataFrame, history: DataFrame) -> DataFrame:
    """``id, month, status, registered_days, finding``: observed occupancy
    against the registration periods of the same customer.

    Finds homes in use without any registered day and homes that are registered
    for the whole month but stand vacant.
    """
    end = F.add_months("month", 1)
    known = assessment.where("status <> 'unknown'").select("id", "month", "status")
    periods = history.withColumnRenamed("user_id", "id")
    overlap = F.when(F.col("valid_from").isNotNull(), F.datediff(F.least(F.coalesce("valid_to", end), end), F.greatest("valid_from", "month")))
    days = known.join(periods, "id", "left").groupBy("id", "month", "status").agg(
        F.sum(F.greatest(F.coalesce(overlap, F.lit(0)), F.lit(0))).cast("int").alias("registered_days")
    )
    finding = (
        F.when((F.col("status") == "occupied") & (F.col("registered_days") == 0), "unregistered_use")
        .when((F.col("status") == "vacant") & (F.col("registered_days") == F.datediff(end, "month")), "registered_vacant")
        .otherwise("none")
    )
    return days.withColumn("finding", finding)


__all__ = [
    "occupancy_assessment",
    "registration_check",
    "move_events",
    "community_flow",
    "community_peak_load",
    "home_months",
    "vacancy_persistence",
    "vacancy_rate",
    "vacancy_trend",
    "typical_profile",
    "typical_profile_approx",
    "peer_comparison",
    "N_SLOTS",
]

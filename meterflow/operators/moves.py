"""Lasting changes in how much a home uses, and what the registration says about them.

A move shows as a new level of daily usage that holds for weeks.  Each meter's
days are cut into runs of steady usage, as few as describe them well, so single
odd days and slow drift raise nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENALTY = 15.0
MIN_DAYS = 7


def level_runs(x: np.ndarray, penalty: float = PENALTY, min_days: int = MIN_DAYS) -> list[int]:
    """First positions of the runs that cut ``x`` at the least cost.

    The cost is the sum of ``|x - median of its run|`` and ``penalty`` for each run
    of at least ``min_days`` values.  Of equally good cuts the one with fewer runs
    is taken, then the one with earlier runs.  A run's median is one of the values,
    so it suffices to follow the best continuation for every value as its level.
    """
    n = len(x)
    if n < 2 * min_days:
        return [0]
    # A hair more for each run settles ties in favour of fewer.
    each, tie = penalty + 1e-7, 1e-8
    levels = np.unique(x)
    away = np.zeros((n + 1, len(levels)))
    np.cumsum(np.abs(x[:, None] - levels), axis=0, out=away[1:])
    best = np.full(n + 1, np.inf)
    best[n] = 0.0
    inside = np.full(len(levels), np.inf)
    for i in range(n - min_days, -1, -1):
        ends_here = away[i + min_days] - away[i] + best[i + min_days]
        inside = np.minimum(inside + away[i + 1] - away[i], ends_here)
        best[i] = each + inside.min()
    runs, at = [], 0
    while at < n:
        runs.append(at)
        ends = np.arange(at + min_days, n + 1)
        total = (away[ends] - away[at]).min(axis=1) + best[ends]
        at = int(ends[np.flatnonzero(total <= total.min() + tie)[0]])
    return runs


def lasting_moves(daily: DataFrame, penalty: float = PENALTY, min_days: int = MIN_DAYS) -> DataFrame:
    """``id, date, usage_before, usage_after, event``: one row per lasting change of level.

    Levels are compared on the logarithm of usage, so a home counts alike whatever
    its size.  Missing days are skipped.  ``usage_before`` and ``usage_after`` are
    the median usage of the run that ends and of the one that starts on ``date``.
    A task holds the days of one meter at a time.
    """

    def split(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date", ignore_index=True)
        usage = days["usage"].to_numpy()
        starts = level_runs(np.log1p(usage), penalty, min_days)
        levels = np.array([np.median(part) for part in np.split(usage, starts[1:])])
        before, after = levels[:-1], levels[1:]
        return pd.DataFrame({
            "id": days["id"].iloc[0], "date": days["date"].iloc[starts[1:]].to_numpy(), "usage_before": before, "usage_after": after,
            "event": np.where(after > before, "move_in", "move_out"),
        })

    return daily.select("id", "date", "usage").groupBy("id").applyInPandas(
        split, "id string, date date, usage_before double, usage_after double, event string"
    )


def moves_in_community(moves: DataFrame, history: DataFrame) -> DataFrame:
    """``moves`` with the ``community_id`` where the customer was registered on that day.

    Without a registration on the day, the latest earlier one counts, then the
    first later one; a customer without any belongs to ``unknown``.  Moves and
    periods meet per customer, who has few of either, so a large community is
    never gathered.
    """
    periods = history.withColumnRenamed("user_id", "id")
    joined = moves.join(periods, "id", "left")
    ended, started = F.col("valid_to") <= F.col("date"), F.col("valid_from") <= F.col("date")
    order = (
        F.when(F.col("valid_from").isNull(), F.struct(F.lit(3).alias("kind"), F.lit(0).alias("days")))
        .when(started & ~F.coalesce(ended, F.lit(False)), F.struct(F.lit(0).alias("kind"), F.lit(0).alias("days")))
        .when(ended, F.struct(F.lit(1).alias("kind"), F.datediff("date", "valid_to").alias("days")))
        .otherwise(F.struct(F.lit(2).alias("kind"), F.datediff("valid_from", "date").alias("days")))
    )
    nearest = joined.groupBy(*moves.columns).agg(F.min(F.struct(order.alias("order"), "community_id"))["community_id"].alias("community_id"))
    return nearest.withColumn("community_id", F.coalesce("community_id", F.lit("unknown")))


def community_lasting_flow(moves: DataFrame, history: DataFrame) -> DataFrame:
    """``community_id, month, moves_in, moves_out, net, n_registered`` from lasting moves.

    Each move counts where its customer was registered at the time.
    ``n_registered`` are the customers registered there on a day of the month.
    """
    month = F.trunc("date", "month")
    flows = moves_in_community(moves, history).groupBy("community_id", month.alias("month")).agg(
        F.count_if(F.col("event") == "move_in").alias("moves_in"), F.count_if(F.col("event") == "move_out").alias("moves_out")
    )
    # One row: periods are laid out over the months that have moves, however old a contract is.
    span = F.broadcast(flows.agg(F.min("month").alias("_from"), F.max("month").alias("_to")))
    first = F.greatest(F.trunc("valid_from", "month"), "_from")
    last = F.least(F.coalesce(F.trunc(F.date_sub("valid_to", 1), "month"), "_to"), "_to")
    stays = history.join(span, F.col("valid_from") < F.add_months("_to", 1)).where(first <= last)
    stays = stays.select("community_id", "user_id", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    members = stays.distinct().groupBy("community_id", "month").agg(F.count("*").alias("n_registered"))
    return flows.join(members, ["community_id", "month"], "left").select(
        "community_id", "month", "moves_in", "moves_out", (F.col("moves_in") - F.col("moves_out")).alias("net"),
        F.coalesce("n_registered", F.lit(0)).cast("bigint").alias("n_registered"),
    )


def move_registration_match(moves: DataFrame, history: DataFrame, window: int = 30) -> DataFrame:
    """``id, date, event, registered_on, lag_days``: the registration next to each lasting move.

    A move-in matches the start of a contract and a move-out its end, at most
    ``window`` days away; of two equally near ones the earlier.  Moves without one stay, with nulls.
    """
    ends = F.array(F.struct(F.lit("move_in").alias("event"), F.col("valid_from").alias("day")), F.struct(F.lit("move_out").alias("event"), F.col("valid_to").alias("day")))
    days = history.select(F.col("user_id").alias("id"), F.explode(ends).alias("_e")).select("id", "_e.*").where("day is not null").distinct()
    lag = F.datediff("day", "date")
    near = F.when(F.abs(lag) <= window, F.struct(F.abs(lag).alias("away"), F.col("day"), lag.alias("lag")))
    keys = ["id", "date", "event"]
    matched = moves.select(*keys).join(days, ["id", "event"], "left").groupBy(*keys).agg(F.min(near).alias("_m"))
    return matched.select(*keys, F.col("_m.day").alias("registered_on"), F.col("_m.lag").alias("lag_days"))

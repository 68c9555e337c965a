"""Exact grouped medians in bounded memory.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task, which a hot group (one community can hold a tenth of all meters) makes
unbounded.  Here the exact median is found in three distributed passes that
never hold more than a narrow band of one group:

1. per group, the count ``n`` and an approximate bracket ``[lo, hi]`` of the
   median from ``percentile_approx``, whose rank error is at most n / accuracy;
2. per group, the number of values below ``lo`` and a histogram (value, count)
   of the values inside the bracket, both as partial aggregates;
3. a running count over each group's histogram picks the values of the two
   middle ranks.

The histogram holds at most about 8 n / accuracy distinct values per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(
    df: DataFrame, group_cols: list[str], value_col: str, accuracy: int = 1000, few_groups: bool = False
) -> DataFrame:
    """``group_cols, n, median`` where an even count averages the two middle values.

    ``value_col`` may be a decimal, for an exact midpoint, or a double.
    NULL values are ignored.  With ``few_groups`` the brackets are broadcast, so
    that a large group stays spread over all tasks; otherwise the values are
    shuffled by group.  The values themselves are never broadcast, although
    Spark may take them for small when they come from compressed arrays.
    """
    margin = 3.0 / accuracy
    vals = df.select(*group_cols, F.col(value_col).alias("_v")).where(F.col("_v").isNotNull())
    bounds = vals.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_b"),
    )
    bounds = bounds.select(*group_cols, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    bounds = F.broadcast(bounds) if few_groups else bounds.hint("shuffle_hash")
    banded = vals.join(bounds, group_cols).where(F.col("_v") <= F.col("_hi"))
    key = F.when(F.col("_v") < F.col("_lo"), F.lit(None)).otherwise(F.col("_v"))
    hist = banded.groupBy(*group_cols, key.alias("_k"), "_n").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group_cols).orderBy(F.col("_k").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = hist.withColumn("_cum", F.sum("_c").over(w)).where(F.col("_k").isNotNull())
    r1 = F.floor((F.col("_n") + 1) / 2)
    r2 = F.ceil((F.col("_n") + 1) / 2)
    picked = cum.groupBy(*group_cols, "_n").agg(
        F.min_by("_k", F.when(F.col("_cum") >= r1, F.col("_cum"))).alias("_a"),
        F.min_by("_k", F.when(F.col("_cum") >= r2, F.col("_cum"))).alias("_b"),
    )
    mid = (F.col("_a") + F.col("_b")) / 2
    return picked.select(*group_cols, F.col("_n").alias("n"), mid.cast("double").alias("median"))

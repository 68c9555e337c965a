"""Customer master cleaning and the meter-to-customer links built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import blank_to_null

MASTER_COLUMNS = (
    "user_id",
    "user_no",
    "user_type",
    "supply_unit_id",
    "supply_unit_name",
    "community_id",
    "community_name",
)


def customer_master_clean(master: DataFrame) -> DataFrame:
    """One row per customer with trimmed text, placeholders as NULL.

    Rows equal after cleaning count once.  When a user id still has several
    rows (a re-registration), each column whose values differ among them is
    NULL and ``conflict`` is true.  De-duplication and the per-customer
    aggregate both combine map-side, so a user id repeated any number of times
    never lands whole in one task.
    """
    cleaned = master.select(*[blank_to_null(c).alias(c) for c in MASTER_COLUMNS])
    distinct_rows = cleaned.where(F.col("user_id").isNotNull()).dropDuplicates(list(MASTER_COLUMNS))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in MASTER_COLUMNS[1:]:
        aggs += [
            F.min(c).alias(f"_min_{c}"),
            F.max(c).alias(f"_max_{c}"),
            F.count(c).alias(f"_n_{c}"),
        ]
    grouped = distinct_rows.groupBy("user_id").agg(*aggs)
    out = [F.col("user_id")]
    for c in MASTER_COLUMNS[1:]:
        differs = (F.col(f"_min_{c}") != F.col(f"_max_{c}")) | (
            (F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("_rows"))
        )
        out.append(F.when(differs, F.lit(None).cast("string")).otherwise(F.col(f"_max_{c}")).alias(c))
    out.append((F.col("_rows") > 1).alias("conflict"))
    return grouped.select(*out)


def meter_attribute(clean_master: DataFrame, attribute: str) -> DataFrame:
    """``id, <attribute>`` for every customer whose attribute is known."""
    return clean_master.where(F.col(attribute).isNotNull()).select(
        F.col("user_id").alias("id"), F.col(attribute)
    )


def community_customers(clean_master: DataFrame, curve_ids: DataFrame, reading_ids: DataFrame) -> DataFrame:
    """Customers per community and how many have curves or readings.

    ``curve_ids`` and ``reading_ids`` hold one column ``id``; they are reduced
    to distinct ids before the joins, so the joins see one row per meter.
    """
    members = clean_master.where(F.col("community_id").isNotNull()).select("community_id", F.col("user_id").alias("id"))
    with_curves = curve_ids.select("id").distinct().withColumn("_c", F.lit(1))
    with_readings = reading_ids.select("id").distinct().withColumn("_r", F.lit(1))
    joined = members.join(with_curves, "id", "left").join(with_readings, "id", "left")
    return joined.groupBy("community_id").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count("_c").alias("n_with_curves"),
        F.count("_r").alias("n_with_readings"),
    )


def orphan_meters(curve_ids: DataFrame, reading_ids: DataFrame, master_ids: DataFrame) -> DataFrame:
    """Meter ids with curve or reading rows but no customer master row.

    Each input holds one trimmed ``id`` column, one row per source row.  Rows
    are counted per id before the outer join, then ids known to the master are
    removed with an anti join.
    """
    curve_counts = curve_ids.groupBy("id").agg(F.count(F.lit(1)).alias("n_curve_rows"))
    reading_counts = reading_ids.groupBy("id").agg(F.count(F.lit(1)).alias("n_reading_rows"))
    both = curve_counts.join(reading_counts, "id", "full_outer")
    known = master_ids.select("id").distinct()
    return both.join(known, "id", "left_anti").select(
        "id",
        F.coalesce("n_curve_rows", F.lit(0)).alias("n_curve_rows"),
        F.coalesce("n_reading_rows", F.lit(0)).alias("n_reading_rows"),
    )


def customer_history(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Registration log to ``(periods, rejected rows)``.

    Periods are ``user_id, valid_from, valid_to, community_id``: the unbroken
    stays of each customer in one community; ``valid_to`` is the first day after
    the stay, NULL while it lasts.  Of several entries for one customer and day
    the latest counts.  Rejected rows keep their text and get a ``reason``.
    """
    user, change, community = blank_to_null("user_id"), F.lower(blank_to_null("change")), blank_to_null("community_id")
    known = F.coalesce(change.isin("open", "transfer", "close"), F.lit(False))
    reason = (
        F.when(user.isNull(), "empty_user_id")
        .when(F.col("effective_on").isNull(), "no_effective_day")
        .when(~known, "unknown_change")
        .when((change != "close") & community.isNull(), "no_community")
    )
    marked = changes.withColumn("reason", reason)
    entries = marked.where("reason is null").select(
        user.alias("user_id"), "effective_on", "entered_at", change.alias("change"), community.alias("community_id")
    )
    newest_first = F.coalesce(-F.unix_micros(F.col("entered_at").cast("timestamp")), F.lit(2**63 - 1))
    entry = F.min(F.struct(newest_first.alias("_at"), "change", "community_id"))
    days = entries.groupBy("user_id", "effective_on").agg(entry.alias("_e")).select(
        "user_id", "effective_on", F.when(F.col("_e.change") != "close", F.col("_e.community_id")).alias("community_id")
    )
    w = Window.partitionBy("user_id").orderBy("effective_on")
    moves = days.withColumn("_before", F.lag("community_id").over(w)).where(~F.col("community_id").eqNullSafe(F.col("_before")))
    periods = moves.withColumn("valid_to", F.lead("effective_on").over(w)).where("community_id is not null")
    return periods.select("user_id", F.col("effective_on").alias("valid_from"), "valid_to", "community_id"), marked.where("reason is not null")

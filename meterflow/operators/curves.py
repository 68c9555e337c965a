"""Daily load curves: validation, canonical form, preparation and checks.

A load-curve export has one text row per meter and day: ``ID``, ``DATA_DATE``,
a few metadata codes and 96 quarter-hour values ``P1 .. P96``.  Every operator
here parses those cells with column expressions, so a whole export is read in
one codegen'd projection; no operator collects rows to the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import clean_text, column_array, parse_day, parse_decimal_array, parse_double_array

N_SLOTS = 96
SLOT_COLUMNS = tuple(f"P{i}" for i in range(1, N_SLOTS + 1))

# Export columns that are never features: identity, day and metadata codes.
# Both spellings of the completeness flag occur in exports.
NON_FEATURE_COLUMNS = (
    "ID",
    "DATA_DATE",
    "DATA_TYPE",
    "OBJECT_TYPE",
    "CATE_TYPE",
    "CATE_SUBTYPE",
    "DATA_POINT_FLAG",
    "DATA_WHOLE_FLAG",
    "DATA_WHOLE_FLAGS",
)

REASON_EMPTY_ID = "empty_id"
REASON_BAD_DATE = "bad_date"
REASON_BAD_SLOT = "bad_slot"
REASON_AMBIGUOUS = "ambiguous_day"


def _flag_column(export: DataFrame):
    for name in ("DATA_WHOLE_FLAGS", "DATA_WHOLE_FLAG"):
        if name in export.columns:
            return F.col(name)
    return F.lit(None).cast("string")


def parse_export(export: DataFrame) -> DataFrame:
    """Typed view of an export: ``id, date, flag, complete, slots_dec, reason``
    plus the raw ``raw_id``, ``raw_date`` and ``cells`` for quarantine.

    A slot is valid when its trimmed text is a finite decimal number >= 0; a
    row is valid (``reason`` NULL) when its trimmed id is not empty, its day
    parses and all 96 slots are valid.  Each cell is parsed once, into the
    decimal array; validity is then read off that array.
    """
    flag = _flag_column(export)
    typed = export.select(
        F.trim(F.col("ID")).alias("id"),
        parse_day("DATA_DATE").alias("date"),
        flag.alias("flag"),
        parse_decimal_array(SLOT_COLUMNS).alias("slots_dec"),
        F.col("ID").alias("raw_id"),
        F.col("DATA_DATE").alias("raw_date"),
        column_array(SLOT_COLUMNS).alias("cells"),
    )
    bad_slot = F.exists("slots_dec", lambda x: x.isNull() | (x < 0))
    reason = (
        F.when(F.col("id").isNull() | (F.col("id") == ""), F.lit(REASON_EMPTY_ID))
        .when(F.col("date").isNull(), F.lit(REASON_BAD_DATE))
        .when(bad_slot, F.lit(REASON_BAD_SLOT))
    )
    return typed.select(
        "id",
        "date",
        "flag",
        F.coalesce(F.col("flag") == "1", F.lit(False)).alias("complete"),
        "slots_dec",
        reason.alias("reason"),
        "raw_id",
        "raw_date",
        "cells",
    )


def slot_sum(col: str = "slots_dec"):
    """Exact sum of a decimal slot array."""
    return F.aggregate(col, F.lit(0).cast("decimal(37,10)"), lambda acc, x: (acc + x).cast("decimal(37,10)"))


KEPT = "kept"
AMBIGUOUS = "ambiguous"


def day_candidates(parsed: DataFrame) -> DataFrame:
    """``id, date, cands``: the distinct valid curves of each meter-day, each
    with its completeness flag.

    One aggregation by meter-day; ``collect_set`` is combined map-side, so
    exact repeats collapse before the shuffle however often a row is repeated,
    and the set holds only the day's distinct candidates.
    """
    valid = parsed.where(F.col("reason").isNull())
    return valid.groupBy("id", "date").agg(F.collect_set(F.struct("slots_dec", "complete")).alias("cands"))


def decide_days(cands: DataFrame, *carried: str) -> DataFrame:
    """Resolve each meter-day's candidates.

    One distinct curve is kept; among several, the single curve flagged
    complete wins; otherwise the day is ``ambiguous``.  Columns: ``id, date,
    status, complete, slots_dec, usage_dec, cands`` and the ``carried`` ones.
    """
    distinct = F.array_distinct(F.transform("cands", lambda c: c["slots_dec"]))
    flagged = F.array_distinct(F.transform(F.filter("cands", lambda c: c["complete"]), lambda c: c["slots_dec"]))
    winner = F.when(F.size(distinct) == 1, F.get(distinct, 0)).when(F.size(flagged) == 1, F.get(flagged, 0))
    decided = cands.select("id", "date", "cands", winner.alias("slots_dec"), *carried)
    complete = F.exists("cands", lambda c: c["complete"] & (c["slots_dec"] == F.col("slots_dec")))
    return decided.select(
        "id",
        "date",
        F.when(F.col("slots_dec").isNotNull(), KEPT).otherwise(AMBIGUOUS).alias("status"),
        F.when(F.col("slots_dec").isNotNull(), complete).alias("complete"),
        "slots_dec",
        slot_sum().alias("usage_dec"),
        "cands",
        *carried,
    )


def canonical_curves(export: DataFrame) -> DataFrame:
    """One canonical curve per meter-day, with exact decimals kept.

    Columns: ``id, date, complete, slots_dec (array<decimal>), usage_dec``.
    Identical valid rows count once; among distinct rivals the single row
    flagged complete wins; a meter-day with no single winner is dropped here
    and reported in the quarantine of :func:`curve_ingest`.
    """
    decided = decide_days(day_candidates(parse_export(export)))
    return decided.where(F.col("status") == KEPT).select("id", "date", "complete", "slots_dec", "usage_dec")


def present_curves(canonical: DataFrame) -> DataFrame:
    """Canonical curves as doubles: ``id, date, complete, slots, usage``."""
    return canonical.select(
        "id",
        "date",
        "complete",
        F.col("slots_dec").cast("array<double>").alias("slots"),
        F.col("usage_dec").cast("double").alias("usage"),
    )


def curve_ingest(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated export: ``(canonical curves, quarantine)``.

    Quarantine holds every invalid row with its reason, and every candidate of
    a meter-day that has no single winner, with reason ``ambiguous_day``.
    Rows superseded by a complete re-export of their day are simply replaced.
    """
    parsed = parse_export(export)
    decided = decide_days(day_candidates(parsed))
    canonical = decided.where(F.col("status") == KEPT).select("id", "date", "complete", "slots_dec", "usage_dec")
    rejected = parsed.where(F.col("reason").isNotNull()).select(
        "raw_id", "raw_date", "flag", "cells", "reason"
    )
    ambiguous = decided.where(F.col("status") == AMBIGUOUS).select(
        "id", "date", F.explode("cands").alias("_c")
    ).select(
        F.col("id").alias("raw_id"),
        F.date_format("date", "yyyy/MM/dd").alias("raw_date"),
        F.when(F.col("_c.complete"), F.lit("1")).otherwise(F.lit("0")).alias("flag"),
        F.col("_c.slots_dec").cast("array<string>").alias("cells"),
        F.lit(REASON_AMBIGUOUS).alias("reason"),
    )
    return canonical, rejected.unionByName(ambiguous)


def repair_curves(export: DataFrame, reading_curves: DataFrame) -> DataFrame:
    """``id, date, slots, n_export, n_feed, n_missing, usage`` of every meter-day
    that the export delivered only faulty or incomplete.

    A slot takes the value on which the day's export rows agree, else the one of
    ``reading_curves`` (``meter, date, slots_dec``), else NULL.  The zeros that
    end an incomplete row are a cut, not a measurement.  ``usage`` is NULL
    while a slot is missing.
    """
    measured_from_end = F.array_position(F.reverse(F.transform("slots_dec", lambda x: F.coalesce(x != 0, F.lit(True)))), True)
    cut_after = F.when(F.col("complete"), N_SLOTS).when(measured_from_end == 0, 0).otherwise(N_SLOTS + 1 - measured_from_end)
    rows = parse_export(export).where((F.col("id") != "") & F.col("date").isNotNull())
    # Each distinct row is shuffled once, for both the choice of a valid curve and its usable cells.
    row = F.struct("slots_dec", "complete", F.col("reason").isNull().alias("valid"), cut_after.alias("end"))
    days = rows.groupBy("id", "date").agg(F.collect_set(row).alias("_rows"))
    cands = F.filter("_rows", lambda r: r["valid"])
    faulty = decide_days(days.withColumn("cands", cands), "_rows").where(~F.coalesce("complete", F.lit(False)))

    def usable(r, i):
        value = F.get(r["slots_dec"], i)
        return F.when((value >= 0) & (i < r["end"]), value)

    values = F.transform(
        F.sequence(F.lit(0), F.lit(N_SLOTS - 1)),
        lambda i: F.array_distinct(F.filter(F.transform("_rows", lambda r: usable(r, i)), lambda x: x.isNotNull())),
    )
    agreed = F.transform(values, lambda v: F.when(F.size(v) == 1, F.get(v, 0)))
    feed = reading_curves.select(F.col("meter").alias("id"), "date", F.col("slots_dec").alias("_feed"))
    # Both sides already lie partitioned by meter and day; whole curves are never broadcast.
    both = faulty.select("id", "date", agreed.alias("_export")).join(feed.hint("merge"), ["id", "date"], "left")
    filled = F.transform("_export", lambda x, i: F.coalesce(x, F.get("_feed", i)))
    present = lambda name: F.size(F.filter(name, lambda x: x.isNotNull()))
    counted = both.withColumn("_slots", filled).withColumns({"n_export": present("_export"), "_filled": present("_slots")})
    return counted.select(
        "id",
        "date",
        F.col("_slots").cast("array<double>").alias("slots"),
        "n_export",
        (F.col("_filled") - F.col("n_export")).alias("n_feed"),
        (N_SLOTS - F.col("_filled")).alias("n_missing"),
        slot_sum("_slots").cast("double").alias("usage"),
    )


def merge_curves(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert canonical curves by ``(id, date)``: rows of ``batch`` replace or
    extend ``target``; target meter-days absent from the batch stay.

    Both inputs carry the canonical columns.  Applying the same batch twice
    gives the same table.  The anti join shuffles both sides by the key once.
    """
    untouched = target.join(batch.select("id", "date"), ["id", "date"], "left_anti")
    return untouched.unionByName(batch.select(*target.columns))


# --- preparation for clustering -------------------------------------------------


def normalize_dates(df: DataFrame, col: str) -> DataFrame:
    """Replace a text column by its parsed day (see ``functions.parse_day``)."""
    return df.withColumn(col, parse_day(col))


def curve_identity(export: DataFrame) -> DataFrame:
    """``id, date`` of each export row: trimmed meter id and parsed day."""
    return export.select(F.trim(F.col("ID")).alias("id"), parse_day("DATA_DATE").alias("date"))


def drop_metadata(export: DataFrame) -> DataFrame:
    """The export without identity and metadata columns; absent ones are ignored."""
    return export.drop(*[c for c in NON_FEATURE_COLUMNS if c in export.columns])


def feature_columns(export: DataFrame) -> list[str]:
    """The export's feature columns, in file order: all but identity and metadata."""
    return [c for c in export.columns if c not in NON_FEATURE_COLUMNS]


def assemble_features(export: DataFrame, on_invalid: str = "error") -> DataFrame:
    """``id, date, features array<double>`` from the feature columns, in order.

    A cell is valid when its trimmed text is a finite number.  ``on_invalid``:
    ``"error"`` fails the job at the first row with an invalid cell, ``"skip"``
    leaves such rows out, ``"zero"`` fills invalid cells with 0.
    Rows with an empty id or an unparseable day are always left out.
    """
    cols = feature_columns(export)
    raw = parse_double_array(cols)

    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))

    if on_invalid == "zero":
        features = F.transform(raw, lambda x: F.when(finite(x), x).otherwise(F.lit(0.0)))
        all_ok = F.lit(True)
    elif on_invalid in ("error", "skip"):
        features = raw
        all_ok = F.forall("features", finite)
        if on_invalid == "error":
            all_ok = F.when(all_ok, True).otherwise(F.raise_error(F.concat(F.lit("invalid cell in a curve of meter "), F.coalesce("id", F.lit("?")))))
    else:
        raise ValueError(f"unknown on_invalid: {on_invalid}")
    id_ = F.trim(F.col("ID"))
    date = parse_day("DATA_DATE")
    typed = export.select(id_.alias("id"), date.alias("date"), features.alias("features"))
    return typed.where(all_ok & F.col("id").isNotNull() & (F.col("id") != "") & F.col("date").isNotNull())


def assign_row_key(df: DataFrame, order_cols: list[str], key: str = "key", num_partitions: int | None = None) -> DataFrame:
    """Number rows 0 .. n-1 without gaps in ``order_cols`` order.

    Rows are range-partitioned and sorted on the order columns, tagged with
    their position inside the partition, and shifted by the row count of all
    earlier partitions.  The offsets table has one row per partition, so its
    broadcast is bounded by the partition count, and no task ever holds more
    than one range partition.  Only exact ties (rows equal on every order
    column) may swap keys.
    """
    # Rows equal on every order column are interchangeable; a tiebreaker from
    # their input position lets the range partitioner split a hot group of
    # identical rows across partitions instead of sending it to one task.
    keys = [*order_cols, "_tie"]
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    # By default one range per input split, so the sort scales with the data.
    n = num_partitions or max(df.rdd.getNumPartitions(), 1)
    ordered = tied.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright("_mid", 33)
    )
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    keyed = tagged.join(F.broadcast(offsets), "_part")
    pos = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return keyed.select((F.col("_offset") + pos).alias(key), *[c for c in df.columns])


def prepare_curves(export: DataFrame, on_invalid: str = "skip") -> DataFrame:
    """Keyed curves ready for clustering: ``key, id, date, features``.

    Repeated rows stay; ``key`` numbers rows by date, then id, then features.
    """
    assembled = assemble_features(export, on_invalid)
    keyed = assign_row_key(assembled, ["date", "id", "features"])
    return keyed.select(F.col("key").cast("bigint"), "id", "date", "features")


# --- counts and checks ----------------------------------------------------------


def curves_per_date(export: DataFrame) -> DataFrame:
    """Export rows per parsed day; unparseable days form one NULL row."""
    return export.groupBy(parse_day("DATA_DATE").alias("date")).agg(F.count(F.lit(1)).alias("n"))


def curves_per_meter(export: DataFrame) -> DataFrame:
    """Export rows per meter id without surrounding white space, every row counted."""
    return export.groupBy(clean_text("ID").alias("id")).agg(F.count(F.lit(1)).alias("n"))


def curve_quality_report(export: DataFrame) -> DataFrame:
    """Per meter: rows, bad days, invalid cells, repeats, incomplete rows, days.

    Exact repeats are counted by a 128-bit fingerprint of the row, then rolled up
    per meter; both aggregations combine map-side, so neither a massively
    repeated row nor a meter with most of the rows lands whole in one task, and
    the cells themselves are never shuffled.
    """
    id_ = F.trim(F.col("ID"))
    others = [c for c in export.columns if c != "ID"]
    flag = _flag_column(export)
    slots = parse_decimal_array(SLOT_COLUMNS)
    bad_cells = F.size(F.filter(slots, lambda x: x.isNull() | (x < 0)))
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("\x00")) for c in others]
    rows = export.select(
        id_.alias("id"),
        F.unhex(F.md5(F.concat_ws("\x1f", *cells))).alias("_row"),
        parse_day("DATA_DATE").alias("date"),
        bad_cells.alias("_bad"),
        F.coalesce(flag == "1", F.lit(False)).alias("_whole"),
    ).where(F.col("id").isNotNull() & (F.col("id") != ""))
    distinct = rows.groupBy("id", "_row", "date", "_bad", "_whole").agg(F.count(F.lit(1)).alias("copies"))
    per_row = distinct.select(
        "id",
        "copies",
        "date",
        (F.col("_bad") * F.col("copies")).alias("bad_cells"),
        F.when(F.col("date").isNull(), F.col("copies")).otherwise(0).alias("bad_date"),
        F.when(F.col("_whole"), 0).otherwise(F.col("copies")).alias("incomplete"),
    )
    return per_row.groupBy("id").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.sum("bad_date").cast("bigint").alias("n_bad_date"),
        F.sum("bad_cells").cast("bigint").alias("n_bad_cells"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("n_repeats"),
        F.sum("incomplete").cast("bigint").alias("n_incomplete"),
        F.count_distinct("date").cast("bigint").alias("n_days"),
    )


def export_latency(exports: DataFrame) -> DataFrame:
    """``export_day, n_arrived, n_only_incomplete, n_reexported, max_wait_h``.

    A meter-day arrives with its earliest ``exported_at``.  Counted are those
    that never had a complete row, and those that arrived cut short and were
    completed later, with the longest wait in hours.
    """
    rows = exports.select(
        F.trim(F.col("ID")).alias("id"),
        parse_day("DATA_DATE").alias("date"),
        "exported_at",
        F.coalesce(F.col("DATA_WHOLE_FLAGS") == "1", F.lit(False)).alias("_whole"),
    ).where((F.col("id") != "") & F.col("date").isNotNull())
    days = rows.groupBy("id", "date").agg(
        F.min("exported_at").alias("_first"),
        F.min(F.when(F.col("_whole"), F.col("exported_at"))).alias("_complete"),
        F.bool_or("_whole").alias("_ever"),
    )
    late = F.col("_complete") > F.col("_first")
    wait = F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("_complete")) / F.lit(3600.0 * 1_000_000)
    return days.groupBy(F.to_date("_first").alias("export_day")).agg(
        F.count(F.lit(1)).alias("n_arrived"),
        F.count_if(~F.col("_ever")).alias("n_only_incomplete"),
        F.count_if(late).alias("n_reexported"),
        F.max(F.when(late, wait)).alias("max_wait_h"),
    )


def incomplete_curves(export: DataFrame) -> DataFrame:
    """Valid daily curves cut short: zero in P96 after a nonzero slot.

    ``first_zero_slot`` is where the final run of zeros starts;
    ``has_complete_copy`` tells whether another valid row of the same meter-day
    is not cut.  Rows equal in id, day, flag and slots count once.
    """
    parsed = parse_export(export).where(F.col("reason").isNull())
    distinct = parsed.select("id", "date", "flag", "complete", "slots_dec").dropDuplicates(
        ["id", "date", "flag", "slots_dec"]
    )
    nonzero_from_end = F.array_position(F.reverse(F.transform("slots_dec", lambda x: x != 0)), True)
    cut = (F.col("slots_dec")[N_SLOTS - 1] == 0) & (nonzero_from_end > 0)
    marked = distinct.withColumn("_cut", cut).withColumn("_from_end", nonzero_from_end)
    w = Window.partitionBy("id", "date")
    with_copy = marked.withColumn("has_complete_copy", F.max(~F.col("_cut")).over(w))
    return with_copy.where("_cut").select(
        "id",
        "date",
        (F.lit(N_SLOTS + 2) - F.col("_from_end")).cast("int").alias("first_zero_slot"),
        F.col("complete").alias("flagged_complete"),
        "has_complete_copy",
    )


def meter_gaps(curves: DataFrame) -> DataFrame:
    """Runs of missing days between each meter's first and last curve."""
    w = Window.partitionBy("id").orderBy("date")
    prev = F.lag("date").over(w)
    gaps = curves.select("id", "date", prev.alias("_prev")).where(
        F.col("_prev").isNotNull() & (F.datediff("date", "_prev") > 1)
    )
    return gaps.select(
        "id",
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "_prev") - 1).cast("int").alias("n_days"),
    )


def curves_to_readings(curves: DataFrame) -> DataFrame:
    """One row per curve and quarter-hour: ``id, ts, value``."""
    exploded = curves.select("id", "date", F.posexplode("slots").alias("_pos", "value"))
    ts = F.col("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.col("_pos") * 15, F.lit(0)
    )
    return exploded.select("id", ts.alias("ts"), "value")

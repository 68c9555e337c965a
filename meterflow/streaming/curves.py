"""Canonical load curves kept current while export files land.

Valid rows are grouped by meter-day; the state holds the distinct candidate
curves seen for that day with their completeness flags.  Each changed day is
then decided exactly as the batch ingest decides it: one distinct candidate
is kept, else the single candidate flagged complete, else the day is
quarantined.  The decision depends on the set of candidates only, so the
order in which files arrive does not change the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterflow.operators.curves import AMBIGUOUS, KEPT, day_candidates, decide_days, parse_export
from meterflow.streaming.changelog import changelog_sink, read_latest


def _decide(batch: DataFrame) -> DataFrame:
    decided = decide_days(batch)
    return decided.select(
        "id",
        "date",
        "status",
        "complete",
        F.col("slots_dec").cast("array<double>").alias("slots"),
        F.col("usage_dec").cast("double").alias("usage"),
    )


def start_curve_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    table_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    source_format: str = "parquet",
    files_per_batch: int = 100,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Ingest export files from ``source_dir`` as they land.

    Returns the two running queries: invalid rows appended to the quarantine
    table, and the per-meter-day upsert of canonical curves.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).format(source_format)
    if source_format == "csv":
        reader = reader.option("header", True)
    parsed = parse_export(reader.load(source_dir))
    trig = (lambda w: w.trigger(availableNow=True)) if available_now else (lambda w: w.trigger(processingTime="10 seconds"))
    rejected = parsed.where(F.col("reason").isNotNull()).select("raw_id", "raw_date", "flag", "cells", "reason")
    q1 = trig(
        rejected.writeStream.outputMode("append")
        .format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/quarantine")
    ).start()
    cands = day_candidates(parsed)
    sink = changelog_sink(table_path, ["id", "date"])
    q2 = trig(
        cands.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/curves")
        .foreachBatch(lambda batch, epoch: sink(_decide(batch), epoch))
    ).start()
    return [q1, q2]


def curve_stream_result(spark: SparkSession, table_path: str) -> DataFrame:
    """``id, date, complete, slots, usage`` of the kept meter-days."""
    latest = read_latest(spark, table_path, ["id", "date"])
    return latest.where(F.col("status") == KEPT).select("id", "date", "complete", "slots", "usage")


def curve_stream_quarantine(spark: SparkSession, table_path: str, quarantine_path: str) -> DataFrame:
    """Rejected rows and meter-days currently without a single winner."""
    latest = read_latest(spark, table_path, ["id", "date"])
    days = latest.where(F.col("status") == AMBIGUOUS).select(
        F.col("id").alias("raw_id"),
        F.date_format("date", "yyyy/MM/dd").alias("raw_date"),
        F.lit(None).cast("string").alias("flag"),
        F.lit(None).cast("array<string>").alias("cells"),
        F.lit("ambiguous_day").alias("reason"),
    )
    rejected = spark.read.schema(
        "raw_id string, raw_date string, flag string, cells array<string>, reason string"
    ).parquet(quarantine_path)
    return rejected.unionByName(days)

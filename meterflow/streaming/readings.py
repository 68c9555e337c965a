"""Reading-feed aggregates kept current as uploads arrive.

Both streams key their results by reading date (or meter and reading time), not
by arrival time, so a row that arrives days late still updates its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterflow.operators.readings import parse_feed, readings_daily_usage, readings_dedupe
from meterflow.operators.trend import project_readings
from meterflow.streaming.changelog import changelog_sink, read_latest

READING = ["meter", "read_ts"]


def _source(spark: SparkSession, source_dir: str, schema: StructType, source_format: str, files_per_batch: int):
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .format(source_format)
        .load(source_dir)
    )


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_daily_mean_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    table_path: str,
    checkpoint_dir: str,
    source_format: str = "parquet",
    files_per_batch: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Exact sum and count of parsed readings per reading date.

    The state holds one decimal sum and one count per date, a bound set by
    the calendar rather than by the feed volume.
    """
    feed = _source(spark, source_dir, schema, source_format, files_per_batch)
    readings = project_readings(feed, date_col="read_time", value_col="reading")
    sums = readings.where(F.col("date").isNotNull() & F.col("value").isNotNull()).groupBy("date").agg(
        F.sum("value").alias("sum_value"), F.count(F.lit(1)).alias("n")
    )
    writer = (
        sums.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(changelog_sink(table_path, ["date"]))
    )
    return _trigger(writer, available_now).start()


def daily_mean_result(spark: SparkSession, table_path: str) -> DataFrame:
    """``date, mean_value, n`` as of the last committed batch."""
    latest = read_latest(spark, table_path, ["date"])
    return latest.select("date", (F.col("sum_value").cast("double") / F.col("n")).alias("mean_value"), "n")


def start_daily_usage_stream(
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
    """Validate and de-duplicate readings for totals per meter and day.

    Two queries share the source: invalid rows go to an append-only
    quarantine table (the file sink's log makes it exactly-once); of the valid
    rows, every batch adds the first copy of each meter's reading time to the
    table, which keeps the first one of all batches.  So no state is held in
    memory, and a task's work is bound by the size of a batch, which
    ``files_per_batch`` sets.  ``daily_usage_result`` totals the readings.
    """
    feed = _source(spark, source_dir, schema, source_format, files_per_batch)
    parsed = parse_feed(feed)
    quarantine = parsed.where(F.col("reason").isNotNull()).select(
        "raw_meter", "raw_value", "raw_time", "recv_ts", "reason"
    )
    q1 = _trigger(
        quarantine.writeStream.outputMode("append")
        .format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/quarantine"),
        available_now,
    ).start()
    valid = parsed.where(F.col("reason").isNull()).select("meter", "read_ts", "value_dec", "recv_ts")
    sink = changelog_sink(table_path, READING, smallest=True)
    q2 = _trigger(
        valid.writeStream.option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/usage").foreachBatch(
            lambda batch, epoch: sink(readings_dedupe(batch).select(*READING, "recv_ts", "value_dec"), epoch)
        ),
        available_now,
    ).start()
    return [q1, q2]


def daily_usage_result(spark: SparkSession, table_path: str) -> DataFrame:
    """``meter, date, n_readings, sum_value, mean_value`` as of the last batch."""
    return readings_daily_usage(read_latest(spark, table_path, READING, smallest=True))

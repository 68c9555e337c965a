"""Endpoint-pair counts kept current while capture lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.operators.flows import extract_endpoints
from meterflow.streaming.changelog import changelog_sink, read_latest


def start_flow_counts_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_dir: str,
    source_format: str = "text",
    files_per_batch: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Count lines per ``(IN, OUT)`` pair over capture files landing in
    ``source_dir``; each file is read once, tracked by the checkpoint.

    ``source_format`` is ``"text"`` for raw capture files or ``"parquet"`` for
    files with a ``value`` column.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if source_format == "text":
        lines = reader.text(source_dir)
    else:
        lines = reader.schema("value string").format(source_format).load(source_dir)
    counts = extract_endpoints(lines).groupBy(F.col("src").alias("IN"), F.col("dst").alias("OUT")).agg(
        F.count(F.lit(1)).alias("count")
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(changelog_sink(table_path, ["IN", "OUT"]))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def flow_counts_result(spark: SparkSession, table_path: str) -> DataFrame:
    """``IN, OUT, count`` as of the last committed batch."""
    return read_latest(spark, table_path, ["IN", "OUT"])

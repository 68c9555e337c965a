"""End-to-end jobs: read raw files, run an analysis, write the result.

Each job takes ``(spark, input_path, output_path)`` and returns its main
DataFrame.  Report outputs commit atomically and refuse an existing output
folder; table outputs (canonical curves, readings, the customer master) are
overwritten whole or per partition, so a rerun over the same input yields the
same tables without duplicates.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import parse_day
from meterflow.operators import clustering as K
from meterflow.operators import curves as C
from meterflow.operators import customers as M
from meterflow.operators import flows as FL
from meterflow.operators import readings as R
from meterflow.operators import regression as G
from meterflow.operators import trend as T
from meterflow.sources import (
    scan_csv_header,
    scan_csv_positional,
    scan_delimited,
    publish_partitions,
    scan_text,
    sink_csv,
    sink_json,
    sink_text,
    table_exists,
    write_table,
)


def flow_report_job(spark: SparkSession, input_path: str, output_path: str | None = None) -> DataFrame:
    """Capture text to JSON lines ``IN, OUT, count``, busiest pairs first."""
    report = FL.flow_report(scan_text(spark, input_path))
    if output_path:
        sink_json(report, output_path)
    return report


def consumption_trend_job(spark: SparkSession, input_path: str, output_path: str | None = None, sep: str = "\x01") -> DataFrame:
    """Ctrl-A readings (meter, value, reading time) to JSON lines
    ``date, delta, flag`` in date order."""
    raw = scan_delimited(spark, input_path, sep)
    trend = T.consumption_trend(T.project_readings(raw, date_col="_c2", value_col="_c1"))
    if output_path:
        sink_json(trend, output_path)
    return trend


def cluster_table_job(spark: SparkSession, input_path: str, output_path: str | None = None, k: int = 3, seed: int = 42) -> DataFrame:
    """Headerless numeric CSV to cluster assignments (JSON lines at
    ``output``) and centres ``prediction, center`` (at ``output + "_center"``).

    Rows with a cell that is not a finite number are left out.
    """
    raw = scan_csv_positional(spark, input_path)
    cols = raw.columns
    feats = F.array(*[F.trim(F.col(c)).try_cast("double") for c in cols])
    finite = F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    points = raw.select(*cols, feats.alias("features")).where(finite).persist(StorageLevel.MEMORY_AND_DISK)
    fit = K.kmeans_fit(points, "features", k, seed)
    assigned = fit.assign(points)
    if output_path:
        sink_json(assigned.select("features", "prediction"), output_path)
        sink_json(fit.centers_frame(spark).select("prediction", "center"), output_path.rstrip("/") + "_center")
    return assigned


def prepare_curves_job(spark: SparkSession, input_path: str, output_path: str | None = None) -> DataFrame:
    """Load-curve CSV export to CSV ``key, id, date, features`` with the
    features as one JSON-array cell."""
    prepared = C.prepare_curves(scan_csv_header(spark, input_path))
    if output_path:
        sink_csv(prepared, output_path)
    return prepared


def cluster_curves_job(spark: SparkSession, input_path: str, output_path: str | None = None, k: int = 3, seed: int = 42) -> DataFrame:
    """Prepare a load-curve export and cluster the daily curves: JSON lines
    ``key, id, date, features, prediction``; cluster sizes and centres at
    ``output + "_center"``."""
    prepared = C.prepare_curves(scan_csv_header(spark, input_path)).persist(StorageLevel.MEMORY_AND_DISK)
    fit = K.kmeans_fit(prepared, "features", k, seed)
    assigned = fit.assign(prepared)
    if output_path:
        sink_json(assigned, output_path)
        sink_json(fit.centers_frame(spark), output_path.rstrip("/") + "_center")
    return assigned


def train_regressor_job(spark: SparkSession, input_path: str, output_path: str | None = None, seed: int = 42) -> DataFrame:
    """LIBSVM text to hold-out predictions (CSV ``prediction, label,
    features``), RMSE and count (JSON at ``output + "_rmse"``) and the tree
    nodes (JSON at ``output + "_nodes"``; the model itself at
    ``output + "_model"``)."""
    points = G.sparse_points(scan_text(spark, input_path), col="value")
    run = G.train_regressor(points, seed=seed)
    if output_path:
        base = output_path.rstrip("/")
        sink_csv(run.scored, base)
        sink_json(G.regression_rmse(run.scored), base + "_rmse")
        sink_json(G.tree_nodes(spark, run.model, base + "_model"), base + "_nodes")
    return run.scored


def curve_ingest_job(spark: SparkSession, input_path: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Load-curve CSV export to the canonical curve table (partitioned by
    month, exact decimals kept) and a quarantine table with reasons.

    Both tables are replaced whole, so a rerun over the same export gives the
    same tables.
    """
    canonical, quarantine = C.curve_ingest(scan_csv_header(spark, input_path))
    write_curve_table(canonical, table_path)
    write_table(quarantine, quarantine_path)
    return canonical


# Stored canonical curve table.  A layer holds whole months (yyyy-MM); the newest
# layer of a month is the current one.
CURVE_TABLE_SCHEMA = (
    "id string, date date, complete boolean, slots_dec array<decimal(28,10)>, usage_dec decimal(37,10), "
    "layer int, month string"
)


def write_curve_table(canonical: DataFrame, table_path: str) -> None:
    """Store canonical curves as the first layer of a table, replacing it whole."""
    stored = canonical.withColumn("month", F.date_format("date", "yyyy-MM")).withColumn("layer", F.lit(0))
    write_table(stored, table_path, partition_by=["layer", "month"])


def _current_layers(spark: SparkSession, table_path: str) -> tuple[DataFrame, int]:
    """Current rows of a stored table, and the number of its next layer.

    The newest layer of each month comes from the partition columns, one row per
    calendar month, and prunes the scan.
    """
    stored = spark.read.schema(CURVE_TABLE_SCHEMA).parquet(table_path)
    newest = stored.groupBy("month").agg(F.max("layer").alias("layer")).collect()
    current = [f"{r['layer']}/{r['month']}" for r in newest]
    rows = stored.where(F.concat_ws("/", F.col("layer").cast("string"), "month").isin(current))
    return rows, max((r["layer"] for r in newest), default=0) + 1


def read_curve_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Canonical curves of a stored table, with exact decimals.

    The schema is given, so a table whose export was wholly rejected (and
    which therefore holds no data files) reads as empty.
    """
    return _current_layers(spark, table_path)[0].drop("layer", "month")


def upsert_curve_table(spark: SparkSession, table_path: str, batch_export: DataFrame, quarantine_path: str) -> DataFrame:
    """Merge a new export batch into a stored canonical curve table.

    Meter-days the batch keeps replace the stored ones; new meter-days are
    added; everything else stays.  Only the months the batch touches are read
    and written: they form a new layer, which one rename publishes, so a merge
    stopped at any point leaves the table as it was.  Rejected rows join the
    quarantine table unless it holds them already.  Applying the same batch
    twice changes nothing.
    """
    batch, quarantine = C.curve_ingest(batch_export)
    days = batch_export.select(F.date_format(parse_day("DATA_DATE"), "yyyy-MM").alias("month"))
    months = [r["month"] for r in days.where("month is not null").distinct().collect()]
    current, layer = _current_layers(spark, table_path)
    merged = C.merge_curves(current.where(F.col("month").isin(months)).select(*batch.columns), batch)
    if months:
        stored = merged.withColumn("month", F.date_format("date", "yyyy-MM"))
        publish_partitions(stored, f"{table_path.rstrip('/')}/layer={layer}", ["month"])
    if table_exists(spark, quarantine_path):
        known = spark.read.schema(quarantine.schema).parquet(quarantine_path)
        quarantine = quarantine.exceptAll(known)
    write_table(quarantine, quarantine_path, mode="append")
    return read_curve_table(spark, table_path)


def readings_ingest_job(spark: SparkSession, input_path: str, table_path: str, quarantine_path: str, sep: str = "\x01") -> DataFrame:
    """Ctrl-A feed text (meter, value, reading time, receipt time) to valid
    readings partitioned by reading date, and a quarantine table."""
    raw = scan_delimited(spark, input_path, sep)
    feed = raw.select(
        F.col("_c0").alias("meter_id"),
        F.col("_c1").alias("reading"),
        F.col("_c2").alias("read_time"),
        F.col("_c3").cast("timestamp_ntz").alias("recv_ts"),
    )
    valid, quarantine = R.readings_ingest(feed)
    write_table(valid.withColumn("read_date", F.to_date("read_ts")), table_path, partition_by=["read_date"])
    write_table(quarantine, quarantine_path)
    return valid


def customer_master_job(spark: SparkSession, master: DataFrame, table_path: str) -> DataFrame:
    """Write the cleaned customer master as a table, replacing it whole."""
    clean = M.customer_master_clean(master)
    write_table(clean, table_path)
    return clean


def forecast_job(spark: SparkSession, daily: DataFrame, table_path: str, model_path: str) -> DataFrame:
    """Write next-day usage forecasts as a table and save the model with them."""
    forecasts, model = G.forecast_next_day(daily)
    model.write().overwrite().save(model_path)
    write_table(forecasts, table_path)
    return forecasts


def customer_history_job(spark: SparkSession, changes: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write each customer's dated communities as a table, and rejected log rows with a reason."""
    history, rejected = M.customer_history(changes)
    write_table(history, table_path)
    write_table(rejected, quarantine_path)
    return history


def labelled_points_job(spark: SparkSession, input_path: str, table_path: str, quarantine_path: str) -> DataFrame:
    """LIBSVM text to a table of sparse points, and malformed lines with a reason."""
    points, malformed = G.labelled_points(scan_text(spark, input_path), col="value")
    write_table(points, table_path)
    write_table(malformed, quarantine_path)
    return points


def regression_points_job(
    spark: SparkSession, daily: DataFrame, types: DataFrame, weather: DataFrame, output_path: str
) -> DataFrame:
    """Write usage points as LIBSVM text, the input of :func:`train_regressor_job`, and
    at ``output + "_missing"`` how many meter-days lack each feature."""
    points = G.usage_points(daily, types, weather).persist(StorageLevel.MEMORY_AND_DISK)
    sink_text(G.libsvm_lines(G.regression_points(points)), output_path)
    missing = G.missing_features(points)
    sink_json(missing, output_path.rstrip("/") + "_missing")
    points.unpersist()
    return missing

"""Table access by name inside a data folder, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for intermediate tables, under ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state write there, so that the folder
    is the shared one the cluster names.  Every call returns a new sub-folder,
    so concurrent or repeated runs never collide.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
        )
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def use_scratch(spark: SparkSession) -> None:
    """Give the session a checkpoint folder if neither it nor the cluster names one.

    Only a local session falls back to a temporary folder; a cluster must name
    a folder that all its machines share.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", folder)


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a table in the shared checkpoint folder, which cuts its lineage.

    The table is removed when the application ends.
    """
    use_scratch(df.sparkSession)
    folder = work_dir(df.sparkSession, "saved")
    df.write.parquet(folder)
    remove_at_exit(df.sparkSession, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def remove_at_exit(spark: SparkSession, folder: str) -> None:
    """Remove an intermediate table that this application has written once the application ends."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)

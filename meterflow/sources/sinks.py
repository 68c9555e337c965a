"""Writers.

Outputs appear only when complete: Spark writes into a staging folder next to
the target, which is renamed to the target only once every task has committed.
A stopped run therefore leaves no output at the target, and a rerun starts
clean; with ``mode="error"`` an existing target is refused before any work is
done.  With ``mode="overwrite"`` the earlier output stays readable until the new
one is complete, and then moves aside to ``.replaced-<name>-<id>`` in the same
folder, where it remains until its owner removes it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.ml.linalg import VectorUDT


def vectors_to_json(df: DataFrame) -> DataFrame:
    """Replace ML vector and array columns by one JSON-array text cell each."""
    from pyspark.ml.functions import vector_to_array

    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, VectorUDT):
            cols.append(F.to_json(vector_to_array(F.col(field.name))).alias(field.name))
        elif field.dataType.typeName() == "array":
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def _vectors_to_arrays(df: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    cols = [
        vector_to_array(F.col(f.name)).alias(f.name) if isinstance(f.dataType, VectorUDT) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def _hadoop_fs(df: DataFrame, path: str):
    spark = df.sparkSession
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists at ``path``, on any file system."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def _atomic_write(df: DataFrame, path: str, mode: str, write) -> None:
    fs, target = _hadoop_fs(df, path)
    exists = fs.exists(target)
    if exists and mode in ("error", "errorifexists"):
        raise FileExistsError(f"output path {path} already exists")
    if exists and mode == "ignore":
        return
    if mode == "append":
        write(df.write.mode(mode), path)
        return
    # Readers skip names that start with a dot, should a stopped run leave it.
    parent, slash, name = path.rstrip("/").rpartition("/")
    aside = lambda purpose: f"{parent}{slash}.{purpose}-{name.replace('=', '-')}-{uuid.uuid4().hex}"
    staging, replaced = aside("staging"), aside("replaced")
    write(df.write.mode("error"), staging)
    _, jstaging = _hadoop_fs(df, staging)
    _, jreplaced = _hadoop_fs(df, replaced)
    if exists and not fs.rename(target, jreplaced):
        raise OSError(f"could not move the earlier output {path} aside")
    if not fs.rename(jstaging, target):
        if exists:
            fs.rename(jreplaced, target)
        raise OSError(f"could not move finished output {staging} to {path}")


def sink_json(df: DataFrame, path: str, mode: str = "error") -> None:
    """JSON Lines folder; ML vectors become arrays."""
    _atomic_write(_vectors_to_arrays(df), path, mode, lambda w, p: w.json(p))


def sink_text(df: DataFrame, path: str, mode: str = "error") -> None:
    """Text folder with the lines of the only column."""
    _atomic_write(df, path, mode, lambda w, p: w.text(p))


def sink_csv(df: DataFrame, path: str, mode: str = "error", header: bool = False) -> None:
    """CSV folder; vectors and arrays become one JSON-array cell."""
    _atomic_write(
        vectors_to_json(df), path, mode, lambda w, p: w.option("header", header).csv(p)
    )


def publish_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """New parquet folder that appears at ``path`` only when it is complete."""
    _atomic_write(df, path, "error", lambda w, p: w.partitionBy(*partition_by).parquet(p))


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    dynamic: bool = False,
) -> None:
    """Parquet table, optionally partitioned.

    ``dynamic=True`` replaces only the partitions present in ``df``, so an
    incremental rerun rewrites what it carries and nothing else.
    """
    parts = partition_by or []
    if dynamic:
        df.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
    else:
        _atomic_write(df, path, mode, lambda w, p: w.partitionBy(*parts).parquet(p))

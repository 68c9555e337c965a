"""File readers for the raw formats the jobs receive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Ctrl-A, the field separator of the reading feed's text exports.
CTRL_A = "\x01"


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``."""
    return spark.read.text(path)


def scan_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """Comma CSV with a header; every column stays text."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def scan_csv_positional(spark: SparkSession, path: str) -> DataFrame:
    """Headerless comma CSV; columns ``_c0 .. _cN`` as text."""
    return spark.read.option("header", False).option("inferSchema", False).csv(path)


def scan_delimited(spark: SparkSession, path: str, sep: str = CTRL_A) -> DataFrame:
    """Headerless delimited text, Ctrl-A by default; columns ``_c0 .. _cN``."""
    return spark.read.option("header", False).option("sep", sep).csv(path)


def scan_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """LIBSVM files as ``label double, features vector``.

    Passing ``num_features`` saves the pass Spark otherwise makes to find it.
    """
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)

"""From raw documents to training sequences.

Low-quality documents go first, then near-copies, repeated passages and
benchmark leaks; what is left is packed into sequences of one length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.common import use_scratch
from meterflow.llm.decontamination import remove_leaks
from meterflow.llm.packing import pack_documents
from meterflow.llm.quality import drop_low_quality
from meterflow.llm.queries import rank_file
from meterflow.llm.simhash import drop_near_copies
from meterflow.llm.suffixes import remove_repeats
from meterflow.sources.tables import read_table, work_dir


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier learned from the labels accepts."""
    return drop_low_quality(docs, read_table(spark, data_dir, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with similar fingerprints."""
    return drop_near_copies(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that stand elsewhere too."""
    cleaned = remove_repeats(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return remove_leaks(docs, read_table(spark, data_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 2048 token ids, one row per piece of a document."""
    return pack_documents(docs, rank_file(), with_ids=True)


STAGES = [
    ("quality classifier", quality),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", leaks),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    use_scratch(spark)
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        folder = work_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs

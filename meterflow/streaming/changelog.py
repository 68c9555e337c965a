"""An upsert result table for streaming aggregations, kept as a changelog.

In ``update`` output mode a stateful aggregation emits, per micro-batch, the
new value of every key it changed.  ``changelog_sink`` writes those rows into
``<table>/level=0/batch_id=<epoch>``, replacing that folder if the epoch is
replayed after a failure, so each epoch lands exactly once.  ``read_latest``
returns the current table: for every key, its row from the highest epoch.

A stream whose result is the smallest row of each key needs no state at all: it
writes the smallest rows of every micro-batch, and the table is read and folded
with ``smallest=True``.

Every ten epochs are folded into one folder of the next level, which keeps only
the newest row of each key; ten of those are folded again, and so on.  A reader
opens at most nine folders of each level, however long the stream has run, and
a row is rewritten once per level.  Folded folders stay in place for readers
that have already opened them.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.sources.sinks import publish_partitions, table_exists

BATCH_COLUMN = "batch_id"
FOLD = 10
PARTS_PER_SPLIT = 4


def _folder(table_path: str, level: int, epoch: int) -> str:
    return f"{table_path.rstrip('/')}/level={level}/{BATCH_COLUMN}={epoch}"


def _newest(spark: SparkSession, table_path: str, folders: list[str], keys: list[str], smallest: bool = False) -> DataFrame:
    """The newest row of every key in some folders of a changelog table, or the smallest one."""
    log = spark.read.option("basePath", table_path).parquet(*folders).drop("level")
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    kept = F.max_by(F.struct(*values), F.col(BATCH_COLUMN))
    if smallest:
        kept = F.min(F.struct(*values))
        # Few rows share a key, so they are sorted once, after the shuffle, in parts that stay small.
        log = log.repartition(PARTS_PER_SPLIT * max(log.rdd.getNumPartitions(), 1), *keys)
    latest = log.groupBy(*keys).agg(kept.alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def changelog_sink(table_path: str, keys: list[str], smallest: bool = False):
    """A ``foreachBatch`` function appending each epoch's changed keys and folding full levels."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_folder(table_path, 0, epoch_id))
        level = 1
        while (epoch_id + 1) % FOLD**level == 0:
            # A folded folder appears only when complete; a replayed epoch finds it and leaves it.
            if not table_exists(batch.sparkSession, _folder(table_path, level, epoch_id)):
                parts = [_folder(table_path, level - 1, epoch_id - k * FOLD ** (level - 1)) for k in range(FOLD)]
                folded = _newest(batch.sparkSession, table_path, parts, keys, smallest)
                publish_partitions(folded, _folder(table_path, level, epoch_id), [])
            level += 1

    return write


def current_folders(spark: SparkSession, table_path: str) -> list[str]:
    """The fewest folders that together hold every epoch of a changelog table."""
    written = lambda level, epoch: table_exists(spark, _folder(table_path, level, epoch))
    bound = 1
    while written(0, bound):
        bound *= 2
    epoch = bisect_left(range(bound), True, lo=bound // 2, key=lambda e: not written(0, e)) - 1
    folders = []
    while epoch >= 0:
        level = 0
        while (epoch + 1) % FOLD ** (level + 1) == 0 and written(level + 1, epoch):
            level += 1
        folders.append(_folder(table_path, level, epoch))
        epoch -= FOLD**level
    return folders or [_folder(table_path, 0, 0)]


def read_latest(spark: SparkSession, table_path: str, keys: list[str], smallest: bool = False) -> DataFrame:
    """Current rows of a changelog table: the newest version of each key, or the smallest one."""
    return _newest(spark, table_path, current_folders(spark, table_path), keys, smallest)

"""Stable assignment of rows to shards through a weighted tree of regions and racks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RACK = 4
REGION = 2


def shard_tree(shards: int, weights: dict[int, float] | None = None) -> dict[int, dict[int, dict[int, float]]]:
    """Regions of ``REGION`` racks of ``RACK`` shards each, with a weight per shard (1 unless given)."""
    tree: dict[int, dict[int, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // RACK
        tree.setdefault(rack // REGION, {}).setdefault(rack, {})[shard] = float((weights or {}).get(shard, 1))
    return tree


def _draw(node: dict | float, name: int, key: Column) -> Column:
    """(draw, shard) of a subtree: an exponential draw whose rate is the subtree's weight.

    A shard draws -ln(u) / weight from a hash of the key and its own number.
    The smallest of independent exponential draws is again exponential with the
    summed rate, so a rack or region inherits the smallest draw below it, and
    choosing the smallest draw at each level is a weighted choice among subtrees.
    """
    if isinstance(node, dict):
        draws = [_draw(child, k, key) for k, child in node.items()]
        return F.least(*draws) if len(draws) > 1 else draws[0]
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.struct((-F.log(uniform) / F.lit(node)).alias("draw"), F.lit(name).alias("shard"))


def choose_shard(key: Column, tree: dict) -> Column:
    """Shard number for ``key``; only the key and the tree decide.

    Changing one shard's weight, or adding or removing a shard, leaves all other
    draws as they are: rows move only into or out of that shard, whatever the
    other subtrees hold.  Shards of weight 0 must be left out of the tree.
    """
    return _draw(tree, -1, key)["shard"]


def assign_shards(
    df: DataFrame, key: str, shards: int, text: str = "text", blocks: int | None = None, weights: dict[int, float] | None = None
) -> DataFrame:
    """Place every row of ``df`` in one of ``shards`` shards and number the rows of each shard.

    Returns ``key, size, text_crc32, law, shard, slot, grown_shard, region, rack``:
    ``size`` is the UTF-8 length of the text plus one, ``slot`` counts from 0
    without gaps inside a shard, and ``grown_shard`` is the place with one more
    shard.  A shard takes rows in proportion to its weight, 1 unless ``weights``
    names another.  A null text counts as empty; rows with a null key share one shard;
    repeated rows each get their own slot.  Other columns are ignored.

    Slots are ranks inside ``blocks`` hashed blocks of each shard plus the row
    counts of earlier blocks, so no task sorts a whole shard; the count table
    has ``shards * blocks`` rows.
    """
    blocks = blocks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = df.select(
        F.col(key).alias("_key"), (F.octet_length(value) + 1).cast("long").alias("size"), F.crc32(value.cast("binary")).alias("text_crc32")
    )
    rows = rows.withColumns({
        "shard": choose_shard(F.col("_key"), shard_tree(shards, weights)),
        "grown_shard": choose_shard(F.col("_key"), shard_tree(shards + 1, weights)),
        "_block": F.pmod(F.xxhash64("_key", "text_crc32"), F.lit(blocks)).cast("int"),
    })
    counts = rows.groupBy("shard", "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    rank = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_key", "text_crc32", "size"))
    return (
        rows.withColumn("_rank", rank)
        .join(starts, ["shard", "_block"])
        .select(
            F.col("_key").alias(key), "size", "text_crc32", F.lit("key").alias("law"), "shard",
            (F.col("_start") + F.col("_rank") - 1).alias("slot"), "grown_shard",
            F.floor(F.col("shard") / (RACK * REGION)).cast("int").alias("region"), F.floor(F.col("shard") / RACK).cast("int").alias("rack"),
        )
    )

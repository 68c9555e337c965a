"""Merkle manifest of a table: one root hash for all rows, and a proof for each.

The rows of every group form a binary hash tree, and the roots of the groups
form one more above them.  A receiver who knows the root can verify any single
row with the hashes beside its path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import if_small, saved

#: Binary levels that one stored node row spans, so that a climb takes a sixth of the joins.
SPAN = 6
#: Rows that climb through one copy of a node row.  Nodes near the root have more copies.
CLIMBERS = 4096
#: Tree number of the tree above the groups' roots.
TOP = -1


def row_hash(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value preceded by its UTF-8 length and a colon, or ``-`` for null."""
    text = [c.cast("string") for c in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def numbered(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``place``, the position from 0 within the group, without gathering a group in one task."""
    dealt = rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    dealt = saved(dealt.withColumn("at", F.monotonically_increasing_id()))
    stretch = [F.col(c).alias(f"_{c}") for c in group]
    part = F.shiftright("at", 33)
    starts = dealt.groupBy(*stretch, part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy(*(f"_{c}" for c in group)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")
    starts = saved(starts.select(*(f"_{c}" for c in group), "part", shift.alias("shift")))
    same = part == F.col("part")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return dealt.join(if_small(starts, 500_000), same).withColumn("place", F.col("at") + F.col("shift")).select(*rows.columns, "at", "place")


def _bundled(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """One row per ``2 ** SPAN`` consecutive nodes of a level, with all hashes of the levels they span.

    ``tiers`` starts with the nodes themselves, and each further tier holds the
    hashes of the pairs below it.  A tree's last row stops at a single hash.
    """
    rows = members.groupBy("tree", F.shiftright("place", SPAN).alias("place")).agg(
        F.sort_array(F.collect_list(F.struct("place", "hash"))).alias("nodes"), F.sum("below").alias("below")
    )
    tiers = f"""
        aggregate(sequence(1, {SPAN}), array(nodes.hash), (tiers, _) -> if(
            nodes_in_tree <= {1 << SPAN} and size(element_at(tiers, -1)) = 1, tiers,
            concat(tiers, array(transform(sequence(0, cast((size(element_at(tiers, -1)) - 1) div 2 as int)), i -> unhex(sha2(concat(
                lower(hex(element_at(tiers, -1)[2 * i])), coalesce(lower(hex(get(element_at(tiers, -1), 2 * i + 1))), '')), 256)))))))
    """
    rows = rows.join(sizes, "tree").withColumn("tiers", F.expr(tiers))
    return rows.select("tree", "place", "below", "nodes_in_tree", "tiers", F.expr("element_at(tiers, -1)[0]").alias("hash"))


def _levels(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All node rows of the trees over ``members``, and the root of each tree."""
    levels, roots, level = None, None, 0
    while True:
        sizes = members.groupBy("tree").agg(F.count("*").alias("nodes_in_tree"))
        rows = saved(_bundled(members, sizes).withColumn("level", F.lit(level)))
        levels = rows if levels is None else levels.union(rows)
        whole = rows.where(F.col("nodes_in_tree") <= 1 << SPAN)
        roots = whole if roots is None else roots.union(whole)
        members = rows.where(F.col("nodes_in_tree") > 1 << SPAN)
        if members.isEmpty():
            return levels, roots.select("tree", "below", "level", "hash")
        level += 1


def _linked(levels: DataFrame, roots: DataFrame, top: DataFrame) -> DataFrame:
    """Node rows with a link to their parent, in as many copies as the rows below them need.

    The link names the parent row, the node's slot in it, and how many copies of it there are.
    """
    last = roots.select("tree", F.col("level").alias("last_level"))
    slot, up = F.col("place").bitwiseAND((1 << SPAN) - 1), F.shiftright("place", SPAN)
    is_root = F.col("level") == F.col("last_level")
    inner = levels.join(last, "tree").select(
        "tree", "level", "place", "below", "tiers",
        F.when(is_root, TOP).otherwise(F.col("tree")).alias("up_tree"),
        F.when(is_root, 0).otherwise(F.col("level") + 1).alias("up_level"),
        F.when(is_root, F.shiftright("tree", SPAN)).otherwise(up).alias("up_place"),
        F.when(is_root, F.col("tree").bitwiseAND((1 << SPAN) - 1)).otherwise(slot).cast("int").alias("slot"),
    )
    outer = top.select("tree", "level", "place", "below", "tiers", F.col("tree").alias("up_tree"), (F.col("level") + 1).alias("up_level"), up.alias("up_place"), slot.cast("int").alias("slot"))
    nodes = inner.union(outer)
    copies = F.ceil(F.col("below") / CLIMBERS).cast("int")
    parents = nodes.select(F.col("tree").alias("up_tree"), F.col("level").alias("up_level"), F.col("place").alias("up_place"), copies.alias("up_copies"))
    nodes = nodes.join(parents, ["up_tree", "up_level", "up_place"], "left")
    return nodes.withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1))).drop("below")


#: Every leaf ascends by one stored node row a step.  The step appends the
#: hashes beside the path and folds them into the hash that the leaf carries.
CLIMB = """
WITH RECURSIVE climb AS (
    SELECT at, 0 AS step, tree, 0 AS level, up AS place, slot, copy, folded, CAST(NULL AS array<binary>) AS beside
    FROM {leaves}
  UNION ALL
    SELECT at, step, tree, level, place, up_slot, copy,
           aggregate(beside, named_struct('h', folded, 's', slot),
               (x, other) -> named_struct('h', unhex(sha2(
                   if(x.s % 2 = 1, concat(lower(hex(other)), lower(hex(x.h))), concat(lower(hex(x.h)), coalesce(lower(hex(other)), ''))), 256)),
                   's', shiftright(x.s, 1)),
               x -> x.h),
           array_compact(beside)
    FROM (
        SELECT c.at, c.step + 1 AS step, n.up_tree AS tree, n.up_level AS level, n.up_place AS place, c.slot, n.slot AS up_slot,
               CAST(pmod(c.at, n.up_copies) AS int) AS copy, c.folded,
               transform(slice(n.tiers, 1, size(n.tiers) - 1), (tier, i) -> get(tier, shiftright(c.slot, i) ^ 1)) AS beside
        FROM climb c JOIN {nodes} n ON c.tree = n.tree AND c.level = n.level AND c.place = n.place AND c.copy = n.copy
    )
)
SELECT at, step, folded, beside FROM climb
"""


def verify_rows(docs: DataFrame, fields: Sequence[str], group: str, order: str, received: dict[str, str] | None = None) -> DataFrame:
    """Build the manifest of ``docs`` and verify each row as it was received against the root.

    ``fields`` are hashed in their order.  ``received`` names, for fields that may
    have changed on the way, the column with the received value.  The rows of a
    ``group`` are leaves in ascending ``order``; every two neighbouring hashes
    give their joint hash, an odd last one its own, until one is left; the
    groups' roots, in order of the group, likewise.  Returns all columns of
    ``docs`` and ``leaf, subroot, root, proof_sha256, folded_root, verified``:
    the hashes of the row, its group and all rows, the hash of the hashes beside
    the row's path, the root that follows from the received row, and whether
    it is the right one.

    Nulls form a group of their own, count as a value in a field, and come first
    in an order.  Rows with equal order are taken in the order of their hashes, so
    the root doesn't depend on how rows are stored.  An empty table gives no rows.
    """
    received = received or {}
    results = ["leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    rows = docs.select(
        F.struct(*(c for c in docs.columns if c not in results)).alias("row"),
        F.col(group).cast("string").alias("group"),
        F.col(order).alias("order"),
        F.unhex(row_hash([F.col(c) for c in fields])).alias("hash"),
        F.unhex(row_hash([F.col(received.get(c, c)) for c in fields])).alias("folded"),
    )
    groups = numbered(rows.groupBy("group").agg(F.count("*").alias("n")), [], ["group"])
    trees = saved(groups.select(F.col("group").alias("_group"), F.col("place").alias("tree")))
    leaves = numbered(rows, ["group"], ["order", "hash"])
    leaves = saved(leaves.join(if_small(trees, 500_000), F.col("group").eqNullSafe(F.col("_group"))).drop("group", "_group", "order"))

    levels, roots = _levels(leaves.select("tree", "place", "hash", F.lit(1).alias("below")))
    roots = saved(roots)
    top, root = _levels(roots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), "hash", "below"))
    nodes = saved(_linked(levels, roots, top))
    climbers = leaves.select(
        "at", "tree", F.shiftright("place", SPAN).alias("up"), F.col("place").bitwiseAND((1 << SPAN) - 1).cast("int").alias("slot"), F.lit(0).alias("copy"), "folded"
    )
    session = docs.sparkSession
    limit = session.conf.get("spark.sql.cteRecursionRowLimit")
    session.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    try:
        steps = saved(session.sql(CLIMB, leaves=climbers, nodes=nodes))
    finally:
        session.conf.set("spark.sql.cteRecursionRowLimit", limit)

    hexed = lambda c: F.lower(F.hex(c))
    beside = F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("step", "beside"))), lambda x: F.coalesce(x["beside"], F.array().cast("array<binary>"))))
    proofs = steps.groupBy("at").agg(F.sha2(F.array_join(F.transform(beside, hexed), ""), 256).alias("proof_sha256"), hexed(F.max_by("folded", "step")).alias("folded_root"))
    subroots = if_small(roots.select("tree", hexed("hash").alias("subroot")), 500_000)
    whole = F.lit((root.select(hexed("hash")).first() or [None])[0]).cast("string")
    checked = leaves.select("at", "tree", "row", hexed("hash").alias("leaf")).join(subroots, "tree").join(proofs, "at")
    return checked.select("row.*", "leaf", "subroot", whole.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == whole).alias("verified"))

"""Benchmark passages found in training documents, even with some words replaced."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import if_small, saved, without

WINDOW = 15
EQUAL = 12
#: Fifteen words hold five blocks of three, and twelve words hold four.  The
#: words that may differ leave two blocks equal, which together form a seed.
BLOCK = 3
#: Items of fewer words are found by one equal block, see `short_blocks`.
LONG = 12


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased runs of letters and digits; null counts as empty."""
    words = F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, not at each mention."""
    return F.get(F.transform(F.array(value), use), 0)


def allowed(words: int) -> int:
    """How many words of an item may differ, of at most 15 that are compared."""
    return min(words, WINDOW) * (WINDOW - EQUAL) // WINDOW


def blocks(hashes: Column) -> Column:
    """For every three words in a row, their hash and those of the blocks 3, 6, 9 and 12 words on."""

    def of_three(h: Column) -> Column:
        at = lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(BLOCK)))
        return F.when(F.size(h) >= BLOCK, F.transform(F.sequence(F.lit(0), F.size(h) - BLOCK), at))

    further = range(BLOCK, WINDOW, BLOCK)
    names = ", ".join(f"b{n}: bigint" for n in (0, *further))
    side_by_side = lambda b: F.arrays_zip(b, *(F.slice(b, n + 1, F.size(b)) for n in further))
    return once(once(hashes, of_three), side_by_side).cast(f"array<struct<{names}>>")


def _block_rows(df: DataFrame, key: str, words: Column, prefix: str) -> DataFrame:
    rows = df.select(F.col(key).alias(f"{prefix}_id"), F.posexplode(blocks(words)).alias(f"{prefix}_at", "_b"))
    return rows.select(f"{prefix}_id", f"{prefix}_at", "_b.*")


def _seed_rows(rows: DataFrame, prefix: str) -> DataFrame:
    """One row for every two blocks; the distance between them is part of the seed."""
    pairs = [F.when(F.col(f"b{n}").isNotNull(), F.xxhash64(F.lit(n), "b0", f"b{n}")) for n in range(BLOCK, WINDOW, BLOCK)]
    return rows.select(f"{prefix}_id", f"{prefix}_at", "b0", F.explode(F.array(*pairs)).alias("_seed")).where("_seed is not null")


def short_blocks(words: int) -> list[range]:
    """Cut a short item into one block more than words may differ, so that one stays equal."""
    parts = allowed(words) + 1
    size = words // parts
    return [range(n * size, (n + 1) * size) for n in range(parts)]


def _short_leaks(docs: DataFrame, items: DataFrame, key: str, text: str, broadcast_rows: int) -> DataFrame | None:
    """Quotes of items of fewer than 12 words, each compared where a block of it is equal."""
    lengths = [r[0] for r in items.where(F.size("_words").between(1, LONG - 1)).select(F.size("_words")).distinct().collect()]
    if not lengths:
        return None
    longest, before = max(lengths), allowed(max(lengths))

    def keys(words: str, n: int) -> Column:
        return F.array(*(F.xxhash64(F.lit(n), F.lit(b.start), *(F.get(words, F.lit(k)) for k in b)) for b in short_blocks(n)))

    by_length = F.coalesce(*(F.when(F.size("_words") == n, keys("_words", n)) for n in lengths))
    tests = saved(items.select(F.col("_item").alias("item_id"), "_words", F.explode(by_length).alias("_seed")).distinct())
    # An item may start before the document does, as its missing words count as different.
    padded = F.concat(F.array_repeat(F.lit(None).cast("long"), before), word_hashes(F.col(text)))
    near = once(padded, lambda h: F.transform(h, lambda _, i: F.slice(h, i + 1, longest)))
    places = docs.select(F.col(key).alias("doc_id"), F.posexplode(near).alias("_at", "_near"))
    places = places.select("doc_id", (F.col("_at") - before).alias("_at"), "_near", F.explode(F.array_distinct(F.concat(*(keys("_near", n) for n in lengths)))).alias("_seed"))
    same = [F.coalesce((F.get("_near", F.lit(k)) == F.get("_words", F.lit(k))).cast("int"), F.lit(0)) for k in range(longest)]
    found = places.join(if_small(tests, broadcast_rows), "_seed").withColumn("n", sum(same[1:], same[0]))
    found = found.where(F.col("n") >= F.ceil(F.size("_words") * EQUAL / WINDOW))
    return found.select("doc_id", "item_id", F.struct("n", (-F.col("_at")).alias("s")).alias("_best"))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    broadcast_rows: int = 200_000,
) -> DataFrame:
    """Benchmark items quoted by documents: one row per document and item.

    Returns ``key, item, n_equal, first_word``.  A document quotes an item if,
    in some stretch of 15 aligned words (the whole item if it is shorter), at
    most 3 differ; ``n_equal`` counts all equal aligned words and ``first_word``
    is where the item starts or would start in the document, counted from 0.
    Candidates come from seeds of two equal blocks of three words, which every
    such stretch holds; the words around each hit are then compared.  Items of
    fewer than 12 words are compared wherever a single block of them is equal.

    Null and empty texts match nothing.  Short items are found by the same rule:
    one of up to 4 words must stand in the document unchanged.
    Repeated rows count once, null keys are kept, and other columns are ignored.
    Tables of up to ``broadcast_rows`` rows are sent to every task, larger ones
    are joined by a shuffle.
    """
    items = saved(benchmark.select(F.col(item).alias("_item"), word_hashes(F.col(item_text)).alias("_words")).distinct())
    tests = saved(_seed_rows(_block_rows(items.where(F.size("_words") >= LONG), "_item", F.col("_words"), "item"), "item").distinct())
    # Few places of a document start with a block of any item; only those form seeds.
    known = if_small(tests.select("b0").distinct(), broadcast_rows)
    places = _block_rows(docs, key, word_hashes(F.col(text)), "doc").join(known, "b0", "left_semi")
    hits = _seed_rows(places, "doc").drop("b0").join(if_small(tests.drop("b0"), broadcast_rows), "_seed")
    lines = saved(hits.select("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("_shift")).distinct())
    lines = saved(lines.join(items, F.col("item_id").eqNullSafe(F.col("_item"))).drop("_item"))
    texts = docs.select(F.col(key).alias("_doc"), F.col(text).alias("_text"))
    aligned = texts.join(if_small(lines, broadcast_rows // 10), F.col("_doc").eqNullSafe(F.col("doc_id")))
    aligned = aligned.withColumn("_found", word_hashes(F.col("_text")))

    def equal(found: Column) -> Column:
        return F.transform("_words", lambda w, k: F.coalesce((F.get(found, k + F.col("_shift")) == w).cast("int"), F.lit(0)))

    stretch = F.least(F.lit(WINDOW), F.size("_words"))
    total = lambda a: F.aggregate(a, F.lit(0), lambda s, x: s + x)
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.size("_words") - stretch + 1), lambda i: total(F.slice("_equal", i, stretch))))
    checked = aligned.withColumn("_equal", F.get(F.transform(F.array("_found"), equal), 0))
    leaks = checked.where(best >= F.ceil(stretch * EQUAL / WINDOW)).select(
        "doc_id", "item_id", F.struct(total(F.col("_equal")).alias("n"), (-F.col("_shift")).alias("s")).alias("_best")
    )
    short = _short_leaks(docs, items, key, text, broadcast_rows)
    leaks = leaks.union(short) if short else leaks
    return leaks.groupBy("doc_id", "item_id").agg(F.max("_best").alias("_best")).select(
        F.col("doc_id").alias(key), F.col("item_id").alias(item), F.col("_best.n").alias("n_equal"), (-F.col("_best.s")).alias("first_word")
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents that quote no benchmark item, with all their columns."""
    return without(docs, find_leaks(docs, benchmark, key, **options), key)

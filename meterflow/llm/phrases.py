"""Fixed phrases of a corpus: word sequences that stand together more often than their parts suggest.

All phrases are counted in suffix trees of limited depth.  The suffixes of the
texts are dealt by their first words to groups of about equal size, and each
group is sorted on its own; the counts of its tree follow from runs of equal words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import saved, text_slices

PIECE_ENDS = "[.,;:!?\n\x0b\x0c\r]"
GAPS = "[ \t]+"
#: Suffixes that one group should hold, about 50 MB.
GROUP = 1 << 20
#: Most prefixes that may be extended because they outgrow a group.
EXTENDED = 1 << 14
#: Bits of the filter that knows the frequent words, 8 MB.
FILTER_BITS = 1 << 26


def split_words(part: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of all texts, each with the number of its piece and of its row."""
    text = pc.ascii_lower(pc.fill_null(part.column("text"), ""))
    pieces = pc.split_pattern_regex(text, PIECE_ENDS)
    words = pc.split_pattern_regex(pieces.flatten(), GAPS)
    flat = words.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    piece = pc.list_parent_indices(words).filter(real).to_numpy()
    return flat.filter(real), piece, pc.list_parent_indices(pieces).to_numpy()[piece]


def _word_counts(docs: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in text_slices(batches):
            words, _, row = split_words(part)
            table = pa.table({"lang": part.column("lang").take(pa.array(row)), "word": words})
            yield from table.group_by(["lang", "word"]).aggregate([([], "count_all")]).rename_columns(["lang", "word", "n"]).to_batches()

    return docs.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _word_filter(words: DataFrame) -> np.ndarray:
    """Bits that are set for all given words, and for few others; its size is fixed."""
    place = F.pmod(F.xxhash64("word"), F.lit(FILTER_BITS))
    chunks = words.groupBy(F.bitmap_bucket_number(place).alias("chunk")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((FILTER_BITS // 32768 + 2, 4096), np.uint8)
    for chunk, held in chunks.collect():
        bits[chunk] = np.frombuffer(held, np.uint8)
    return bits.ravel()


def _known(words: list[str], bits: np.ndarray) -> np.ndarray:
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words), np.uint64, len(words)).view(np.int64)
    # The bucket of a place counts from 1, except for place 0.
    place = hashes % FILTER_BITS
    bucket, bit = np.where(place > 0, 1 + (place - 1) // 32768, 0), np.where(place > 0, (place - 1) % 32768, 0)
    return bits[bucket * 4096 + bit // 8] >> (bit % 8).astype(np.uint8) & 1 > 0


def _suffixes(docs: DataFrame, depth: int, bits: np.ndarray, long_starts: set[str], only_long: bool = False) -> DataFrame:
    """Every place where two or more frequent words follow each other, as the next ``depth`` words.

    ``suffix`` ends every word with a space and fills up missing ones, so that
    equal first words always sort next to each other.  ``prefix`` is the number
    of words that decide about the group: one, and one more for each known start
    in ``long_starts``.  With ``only_long``, places with a prefix of one are left out.
    """
    known_words = docs.sparkSession.sparkContext.broadcast((bits, long_starts))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, long_starts = known_words.value
        for part, _ in text_slices(batches):
            words, piece, row = split_words(part)
            coded = words.dictionary_encode()
            names = coded.dictionary.to_pylist()
            code, frequent = coded.indices.to_numpy(), _known(names, bits)
            n = len(code)
            columns, open_ = [], np.ones(n, bool)
            for k in range(depth):
                ahead = np.full(n, len(names), np.int32)
                ahead[: max(0, n - k)] = code[k:]
                inside = np.zeros(n, bool)
                inside[: max(0, n - k)] = (piece[k:] == piece[: n - k]) & frequent[code[k:]]
                open_ &= inside
                columns.append(np.where(open_, ahead, len(names)))
            prefix = np.ones(n, np.int32)
            heavy = np.array([w in long_starts for w in names] + [False])
            prefix += heavy[columns[0]]
            pairs = np.flatnonzero(heavy[columns[0]] & (columns[1] < len(names)))
            distinct, same = np.unique(columns[0][pairs].astype(np.int64) * len(names) + columns[1][pairs], return_inverse=True)
            prefix[pairs] += np.array([f"{names[p // len(names)]} {names[p % len(names)]}" in long_starts for p in distinct.tolist()], np.int32)[same]
            kept = (columns[1] < len(names)) & ((prefix > 1) | (not only_long))
            table = pa.table({"row_lang": part.column("lang").take(pa.array(row[kept])), "prefix": prefix[kept], **{str(k): c[kept] for k, c in enumerate(columns)}})
            table = table.group_by(table.column_names).aggregate([([], "count_all")]).combine_chunks()
            shown = pa.array([f"{w} " for w in names] + [" "])
            suffix = pc.binary_join_element_wise(*(shown.take(table.column(str(k)).combine_chunks()) for k in range(depth)), "")
            yield from pa.table({"lang": table.column("row_lang"), "suffix": suffix, "prefix": table.column("prefix"), "n": table.column("count_all")}).to_batches()

    return docs.mapInArrow(cut, "lang string, suffix string, prefix int, n long")


def _tree_counts(suffixes: DataFrame, depth: int, least: int) -> DataFrame:
    """Phrases of two words and more that occur at least ``least`` times, from sorted suffixes.

    A node's count is the sum of the leaves below it.  Nodes at the edges of a
    batch may go on in the next one, so they are passed on with what is known.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, times, prefix = batch.num_rows, batch.column("n").to_numpy(), batch.column("prefix").to_numpy()
            if not n:
                continue
            flat = pc.split_pattern(batch.column("suffix"), " ").flatten()
            words = [flat.take(pa.array(np.arange(n) * (depth + 1) + k)) for k in range(depth)]
            lang = batch.column("lang")
            starts = np.ones(n, bool)
            starts[1:] = pc.not_equal(lang[1:], lang[:-1]).to_numpy(zero_copy_only=False)
            phrase = words[0]
            for k in range(depth):
                starts[1:] |= pc.not_equal(words[k][1:], words[k][:-1]).to_numpy(zero_copy_only=False)
                if not k:
                    continue
                first = np.flatnonzero(starts)
                total = np.add.reduceat(times, first)
                kept = total >= least
                kept[[0, -1]] = True
                # A shorter phrase than its group's prefix is spread over several groups.
                kept &= (prefix[first] <= k + 1) & (pc.binary_length(words[k]).to_numpy()[first] > 0)
                at = pa.array(first[kept])
                phrase = pc.binary_join_element_wise(*(w.take(at) for w in words[: k + 1]), " ")
                yield pa.RecordBatch.from_arrays([lang.take(at), phrase, pa.array(np.full(len(at), k + 1, np.int32)), pa.array(total[kept])], ["lang", "phrase", "words", "a"])

    counted = suffixes.mapInArrow(count, "lang string, phrase string, words int, a long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def count_phrases(docs: DataFrame, longest: int, least: int, group: int = GROUP) -> tuple[DataFrame, DataFrame]:
    """All words with their counts, and all phrases of 2 to ``longest`` words with ``least`` places or more.

    ``docs`` has the columns ``lang`` and ``text``; a phrase never crosses the end
    of a piece.  A word that occurs less often than ``least`` can't be part of such
    a phrase, so suffixes end before it.
    """
    words = saved(_word_counts(docs))
    total = words.agg(F.sum("n")).first()[0] or 0
    bits = _word_filter(words.where(F.col("n") >= least))
    heavy = max(group, total // EXTENDED)
    long_starts = {r.word for r in words.where(F.col("n") > heavy).select("word").distinct().collect()}
    spread = None
    if long_starts:
        pairs = _suffixes(docs, 2, bits, long_starts, only_long=True).groupBy("lang", F.rtrim("suffix").alias("phrase")).agg(F.sum("n").alias("a"))
        pairs = saved(pairs.where(F.col("a") >= least))
        long_pairs = saved(pairs.where(F.col("a") > heavy).select("phrase").distinct())
        long_starts |= {r.phrase for r in long_pairs.collect()}
        spread = pairs.join(F.broadcast(long_pairs), "phrase").select("lang", "phrase", F.lit(2).alias("words"), "a")
    prefix = F.expr("substring_index(suffix, ' ', prefix)")
    suffixes = _suffixes(docs, longest, bits, long_starts).repartition(max(1, -(-total // group)), "lang", prefix)
    # Any order that keeps equal first words together will do; most of these hashes differ, so few texts are compared.
    start = F.xxhash64("lang", F.substring_index("suffix", " ", 2))
    phrases = _tree_counts(suffixes.sortWithinPartitions(start, "lang", "suffix"), longest, least)
    return words, phrases.union(spread) if spread else phrases


def mine_phrases(
    docs: DataFrame, text: str = "text", group_by: str = "lang", longest: int = 4, least: int = 30, top: int = 2000, cover: int = 80
) -> DataFrame:
    """The ``top`` fixed phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are separated by spaces and tabs, letters A-Z count as small, and
    phrases end at punctuation and line breaks.  A phrase of 2 to ``longest`` words
    occurs ``a`` times, at least ``least``.  Its weakest cut into two parts with
    ``l`` and ``r`` places gives the score, the parts per million of
    ``2 * a / (l + r)``; ``n`` counts all words of the language.  A phrase is left out
    if a longer one covers ``cover`` per cent of its places or more.

    Null texts are empty, and texts without a language belong to ``und``.  Repeated
    rows count each time.  An empty table, or one without frequent phrases, gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(group_by).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"))
    words, phrases = count_phrases(texts, longest, least)
    phrases = saved(phrases)
    counts = words.where(F.col("n") >= least).select("lang", F.col("word").alias("part"), F.col("n").alias("places"))
    counts = counts.union(phrases.select("lang", "phrase", "a"))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("rest", F.expr("substr(phrase, length(first) + 2)"))
    cuts = cuts.join(counts.select("lang", F.col("part").alias("first"), F.col("places").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("part").alias("rest"), F.col("places").alias("r")), ["lang", "rest"])
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div cast(l + r as decimal(19,0))")
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut"))

    spans = "explode(flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> array_join(slice(split(phrase, ' '), i, m), ' ')))))"
    inner = phrases.where("words > 2").select("lang", "a", F.expr(spans).alias("phrase"))
    covered = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = weakest.join(covered, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {cover} * cut.a"))
    best_first = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("cut.a").desc(), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best_first).cast("long")).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "cut.a", "cut.l", "cut.r", "n", "cut.score")

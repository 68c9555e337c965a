"""Operators for training data against brute force, round trips and held-out rows.

All texts, pages and vectors here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from meterflow.llm import licences, passages, suffixes
from meterflow.llm.archives import LoserTree, archive_pages
from meterflow.llm.common import connected_components
from meterflow.llm.decontamination import find_leaks, remove_leaks
from meterflow.llm.embeddings import link_embeddings
from meterflow.llm.licences import scan_licences
from meterflow.llm.packing import first_fit_decreasing, pack_documents
from meterflow.llm.passages import remove_later_passages
from meterflow.llm.quality import classify_quality
from meterflow.llm.queries import rank_file
from meterflow.llm.sharding import assign_shards
from meterflow.llm.simhash import simhash_groups
from meterflow.llm.suffixes import remove_repeats
from meterflow.sources.tables import work_dir

ODD = [None, "", " ", "the " * 300, "a" * 450, "é" * 150, "one two"]


def frame(spark, texts):
    """Documents with columns whose names clash with those of the results."""
    rows = [(i, t, None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, kept string")


def stitched(seed, words, glue=" "):
    """Random texts that share parts of a few passages."""
    rng = random.Random(seed)
    made = lambda n: [rng.choice(words) for _ in range(n)]
    passages = [made(rng.randint(15, 120)) for _ in range(8)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(0, 5)):
            p = rng.choice(passages)
            a = rng.randint(0, len(p) // 2)
            parts += made(rng.randint(0, 20)) + p[a : rng.randint(a, len(p))]
        texts.append(glue.join(parts))
    return [*texts, *ODD, texts[3], texts[3]]


@pytest.mark.parametrize("crowd", [2, suffixes.CROWD])
def test_repeated_bytes_equal_brute_force(spark, crowd):
    texts = stitched(1, ["ab", "the", "cé", "d.", "E", "of"])
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 200] for t in data for i in range(len(t) - 199))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(frame(spark, texts), crowd=crowd).collect()}
    for doc, t in enumerate(data):
        gone = bytearray(len(t) + 1)
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(a < b for a, b in zip(b"\0" + gone, gone))
        assert got[doc] == (len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest())


def test_no_task_sorts_all_surroundings_of_a_common_footer(spark, monkeypatch):
    rng = random.Random(13)
    footer = "".join(rng.choices("abcdefgh ", k=150))
    texts = ["".join(rng.choices("abcdefgh ", k=250)) + footer + "".join(rng.choices("abcdefgh ", k=250)) for _ in range(300)]
    sorted_runs, reaches = [], suffixes._reaches

    def counted(runs, length):
        sorted_runs.append(max((r["count"] for r in runs.groupBy("group").count().collect()), default=0))
        return reaches(runs, length)

    monkeypatch.setattr(suffixes, "_reaches", counted)
    assert remove_repeats(frame(spark, texts), crowd=50).where("n_removed > 0").count() == 0
    assert max(sorted_runs) <= 50


def test_later_passages_equal_brute_force(spark):
    texts = stitched(2, ["a", "the", "cé", "d.", "E", "of"], "\n ")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_later_passages(frame(spark, texts)).collect()}
    seen = set()
    for doc, t in enumerate(texts):
        words = (t or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            passage = tuple(words[i : i + 20])
            if passage in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(passage)
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        assert got[doc] == (len(words), sum(gone), hashlib.sha256(kept).hexdigest())


def smallest_reachable(n, linked):
    root = list(range(n))
    for _ in range(n):
        new = [min(root[j] for j in range(n) if i == j or linked(i, j)) for i in range(n)]
        if new == root:
            break
        root = new
    return root


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choices("abcdefghij", k=300)) for _ in range(12)]
    texts = [b + " x" * rng.randint(0, 3) for b in base for _ in range(4)] + ODD
    prints = []
    for t in texts:
        w = (t or "").encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)))
    want = smallest_reachable(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(frame(spark, texts)).collect()}
    assert got == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, want))}


def test_one_of_repeated_rows_survives_near_copies_and_passages(spark):
    rng = random.Random(12)
    a, b, c, d = (" ".join(f"w{rng.randint(0, 9999)}" for _ in range(80)) for _ in range(4))
    rows = [(1, a), (1, a), (None, b), (None, b), (None, c), (2, d), (3, d), (3, "other " + c[::-1]), (None, a)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars int")
    kept = corpus_pipeline.near_copies(spark, docs, "")
    cleaned = corpus_pipeline.repeated_passages(spark, kept, "")
    expected = [(1, a), (None, b), (None, c), (2, d), (3, "other " + c[::-1])]
    assert Counter((r.doc_id, r.text) for r in cleaned.collect()) == Counter(expected)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(7, 7)], "a long, b long")
    assert {(r.node, r.component) for r in connected_components(edges).collect()} == {(i, 0) for i in range(41)}


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(10, 16))
    vectors = [(base[i % 10] + rng.normal(scale=0.25, size=16)).tolist() for i in range(80)]
    vectors += [vectors[0], [2 * x for x in vectors[0]], None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    x = np.array([v if v and v[0] == v[0] and v[0] is not None else [0.0] * 16 for v in vectors])
    norm = np.sqrt((x * x).sum(1))
    near = (x @ x.T) / np.maximum(np.outer(norm, norm), 1e-300) >= 0.95
    np.fill_diagonal(near, False)
    root = smallest_reachable(len(x), lambda i, j: near[i, j])
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_embeddings(df, tile=30).collect()}
    assert got == {i: (int(near[i].sum()), root[i], root[i] == i) for i in range(len(x))}


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    texts = stitched(4, ["hello", "wörld", "12", "a<|endoftext|>b", "\n\n", "don't"]) + ["word " * 5000]
    oracle = Tokenizer.from_file(os.path.join(os.path.dirname(rank_file()), "byte_bpe_50k.json"))
    rows = pack_documents(frame(spark, texts), rank_file(), with_ids=True).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, r.ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for doc, t in enumerate(texts):
        ids = [i for _, part in sorted(pieces[doc]) for i in part]
        assert ids == [*oracle.encode(t or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    sizes = np.random.default_rng(1).integers(1, 100, 300)
    bins, offsets = first_fit_decreasing(sizes, 100)
    used = []
    for i in np.argsort(-sizes, kind="stable"):
        first = next((b for b, u in enumerate(used) if u + sizes[i] <= 100), len(used))
        used += [0] * (first == len(used))
        assert (bins[i], offsets[i]) == (first, used[first])
        used[first] += sizes[i]


def test_licence_phrases_and_templates(spark):
    texts = [
        "X CC-BY y. All rights reserved, cc by", "Licensed under the Apache License, Version 2.0.", "licensed under the apache license version 3",
        "Copyright (c) 2020 Some One. All rights reserved", "accby", *ODD,
    ]
    got = [(r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in scan_licences(frame(spark, texts)).orderBy("doc_id").collect()]
    assert got[:5] == [
        (3, 1, 7, "cc-by,reserved", "cc-by,reserved"), (0, None, None, "", "apache-2.0"), (0, None, None, "", ""),
        (1, 5, 5, "reserved", "copyright-notice,reserved"), (0, None, None, "", ""),
    ]
    assert got[5:] == [(0, None, None, "", "")] * len(ODD)


def test_archives_round_trip(spark):
    html = [None, "", "<p>a\r\n\r\nb</p>\r\n", "\r\n\r\n", "\r", "é" * 5000, "<p>a\r\n\r\nb</p>\r\n", "WARC/1.1\r\n\r\nx"]
    rows = [(i, f"http://www.Example.com/{i % 3}" if i else None, h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = archive_pages(pages, work_dir(spark, "archives")).collect()
    last = {h or "": i for i, h in enumerate(html)}
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in index}
    want = {i: (len((h or "").encode()), *(("response", None) if last[h or ""] == i else ("revisit", last[h or ""]))) for i, h in enumerate(html)}
    assert got == want
    ordered = sorted(index, key=lambda r: (r.index_range, r.index_position))
    assert [r.page_id for r in ordered] == [r.page_id for r in sorted(index, key=lambda r: (r.url_key, r.page_id))]


def test_loser_tree_merges_sorted_runs():
    rng = random.Random(2)
    for k in range(7):
        runs = [sorted((rng.randint(0, 30),) for _ in range(rng.randint(0, 9))) for _ in range(k)]
        assert list(LoserTree([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


def test_shards_grow_into_the_new_one_only(spark):
    rows = assign_shards(frame(spark, [f"t{i}" for i in range(3000)] + ODD), "doc_id", 16).collect()
    assert all(r.grown_shard in (r.shard, 16) for r in rows)
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(slots) == 16 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 1.4 * len(rows) / 16


def test_leaks_with_replaced_words_are_found(spark):
    rng = random.Random(9)
    words = lambda n: [f"w{rng.randint(0, 9999)}" for _ in range(n)]
    item, other = words(30), words(30)
    changed = [w if i % 11 else "new" for i, w in enumerate(item)]
    texts = [" ".join(x) for x in (words(50) + item + words(9), words(5) + changed + words(5), words(80), item[:9] + words(40))] + ODD
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(other)), (2, None), (3, "short")], "item_id long, text string")
    docs = frame(spark, texts)
    assert {(r.doc_id, r.item_id, r.first_word) for r in find_leaks(docs, benchmark).collect()} == {(0, 0, 50), (1, 0, 5)}
    kept = remove_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 2


def test_every_allowed_replacement_is_found(spark):
    """Items of 1 to 17 words, quoted with every choice of replaced words up to one more than may differ."""
    texts, items, expected = [], [], set()
    for n in range(1, 18):
        item = [f"i{n}w{k}" for k in range(n)]
        items.append((n, " ".join(item)))
        most = min(n, 15) // 5
        for replaced in (c for m in range(most + 2) for c in combinations(range(min(n, 15)), m)):
            if n > 15 and len(replaced) > most:
                continue
            if len(replaced) <= most:
                expected.add((len(texts), n, n - len(replaced), 2))
            texts.append(" ".join(["x", "y", *("new" if k in replaced else w for k, w in enumerate(item)), "z"]))
        if most:
            expected.add((len(texts), n, n - most, -most))
            texts.append(" ".join(item[most:]))
    found = find_leaks(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in found.select("doc_id", "item_id", "n_equal", "first_word").collect()} == expected


def test_quality_is_learned_for_held_out_documents(spark):
    rng = random.Random(6)
    good = [" ".join(rng.choices(["Some", "plain", "words", "here,", "and", "there."], k=60 + i % 50)) for i in range(150)]
    bad = [" ".join(f"{w}$$$ |" for w in rng.choices(["buy", "NOW", "x"], k=60 + i % 50)) for i in range(150)]
    docs = frame(spark, good + bad + ODD)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 3], "doc_id long, quality int")
    scores = {r.doc_id: r for r in classify_quality(docs, labels).collect()}
    assert len(scores) == 300 + len(ODD) and all(0 <= r.score <= 1 for r in scores.values())
    assert all(scores[i].predicted == int(i < 150) for i in range(0, 300, 3))


@pytest.mark.parametrize(
    "operator",
    [remove_repeats, remove_later_passages, simhash_groups, scan_licences, lambda d: pack_documents(d, rank_file()), lambda d: assign_shards(d, "doc_id", 4)],
)
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(frame(spark, ["x"]).where("doc_id < 0")).count() == 0


def test_long_runs_of_one_character_are_packed(spark):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    texts = [" " * 1_000_000 + "x", "\n" * 30_000 + "y", "z" * 1_000_000, "a" + "\t" * 5_000, " " * 2_000 + "\n b" + " " * 1_500 + "."]
    got = {}
    for r in pack_documents(frame(spark, texts), rank_file(), with_ids=True).collect():
        got.setdefault(r.doc_id, {})[r.start] = r.ids
    for doc, text in enumerate(texts):
        ids = [i for start in sorted(got[doc]) for i in got[doc][start]]
        assert ids == [*encode(text, add_special_tokens=False).ids, 1]


def test_repeating_letters_do_not_make_words_equal(spark):
    """Sums of letters modulo a power of two are equal for these two words, whatever the base."""
    a = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    b = a.translate(str.maketrans("ab", "ba"))
    rest = " ".join(f"w{i}" for i in range(19))
    removed = [r.n_removed for r in remove_later_passages(frame(spark, [f"{a} {rest}", f"{b} {rest}", f"{b} {rest}"])).orderBy("doc_id").collect()]
    assert removed == [0, 0, 20]


def test_passages_with_one_sum_have_different_marks():
    """Word hashes made up so that the sums over both texts are equal wherever they differ."""
    a = np.random.default_rng(4).integers(0, 1 << 63, 60, dtype=np.uint64)
    b = a.copy()
    b[30:32] += np.array([suffixes._BASE, (1 << 64) - 1], np.uint64)
    places = np.arange(60)
    (windows, marks), (other, other_marks) = (
        [np.concatenate(x) for x in zip(*(c[4:] for c in passages.passage_chunks(words, places, 20)))] for words in (a, b)
    )
    differ = (places[:41] <= 30) & (places[:41] + 20 > 31)
    assert (windows == other)[differ].all()
    assert ((marks != other_marks) == ((places[:41] <= 31) & (places[:41] + 20 > 30))).all()


def test_standard_licences_are_found_and_changed_ones_are_not(spark):
    automata = {label: licences.TEMPLATES[label] for label in ("mit", "bsd")}
    plain = {label: re.sub(r"<\d+>", "Some Body", re.sub(r"[\[\]]", " ", t)).upper() for label, t in automata.items()}
    texts = [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        plain["mit"], "Copyright X\n" + plain["bsd"], plain["mit"].replace("SUBLICENSE", "RELICENSE"), plain["bsd"].replace("TORT", "SPORT"),
        "copyright " * 1_000_000,
    ]
    got = [r.template_labels for r in scan_licences(frame(spark, texts)).orderBy("doc_id").collect()]
    assert got == ["gpl-3.0", "cc-by-4.0", "cc-by-sa-4.0", "mit", "bsd", "", "", ""]


def test_captures_of_one_page_come_in_order_of_time(spark):
    rows = [(i, "http://a.example/x", f"v{i % 2}", time) for i, time in enumerate(["2024-03-01 10:00:00", "2023-01-01 00:00:00", "2024-03-01 09:59:59", None])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, seen string").withColumn("seen", F.col("seen").cast("timestamp"))
    index = archive_pages(pages.repartition(4), work_dir(spark, "archives"), captured_at="seen").orderBy("index_range", "index_position").collect()
    assert [(r.page_id, r.captured_at) for r in index] == [
        (3, "1970-01-01T00:00:00Z"), (1, "2023-01-01T00:00:00Z"), (2, "2024-03-01T09:59:59Z"), (0, "2024-03-01T10:00:00Z"),
    ]


def test_a_changed_weight_moves_rows_of_its_shard_only(spark):
    docs = frame(spark, [f"t{i}" for i in range(4000)])
    before, after = ({r.doc_id: r.shard for r in assign_shards(docs, "doc_id", 12, weights=w).collect()} for w in (None, {5: 3.0}))
    moved = [d for d in before if before[d] != after[d]]
    assert moved and all(after[d] == 5 for d in moved)
    assert 0.7 < sum(s == 5 for s in after.values()) / (4000 * 3 / 14) < 1.3

"""Manifest hashes against a plain recursive build.  All rows are made up for the tests."""

import random
from hashlib import sha256

import pytest

from meterflow.llm import manifest
from meterflow.llm.manifest import verify_rows

FIELDS = ["doc_id", "lang", "n_chars", "text"]


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def row_hash(*values):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """Root of a list of hashes, and for each the hashes beside its path."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            if (p ^ 1) < len(nodes):
                beside[i].append((p ^ 1, nodes[p ^ 1]))
            at[i] = p // 2
        nodes = [H(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], [[h for _, h in b] for b in beside]


def expected(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tree = {g: climb([row_hash(*r[:4]) for r in sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, row_hash(*r[:4])))]) for g in langs}
    root, above = climb([tree[g][0] for g in langs])
    found = []
    for g, up in zip(langs, above):
        for r, beside in zip(sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, row_hash(*r[:4]))), tree[g][1]):
            found.append((r[0], row_hash(*r[:4]), tree[g][0], root, H(*beside, *up), r[4] == r[2]))
    return found


@pytest.mark.parametrize("span,climbers", [(2, 3), (manifest.SPAN, manifest.CLIMBERS)])
def test_hashes_equal_a_plain_build(spark, monkeypatch, span, climbers):
    monkeypatch.setattr(manifest, "SPAN", span)
    monkeypatch.setattr(manifest, "CLIMBERS", climbers)
    rng = random.Random(5)
    langs = ["en"] * 60 + ["de"] * 17 + ["é"] * 8 + [None] * 3 + ["fr", "", "zz"]
    rows = []
    for i, lang in enumerate(langs):
        n = rng.choice([None, 1, 20_000])
        rows.append((i * 8 % 91, lang, n, rng.choice([None, "", "x: y", "ü" * 3000]), n if i % 5 or n is None else n + 1, "clash"))
    rows += [(None, "en", 3, "a", 3, "clash"), (None, "en", 3, "a", 3, "clash"), (5, "en", 3, "b", 4, "clash"), (5, "en", 3, "b", 4, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, n_chars int, text string, got int, root string")
    found = verify_rows(docs.repartition(7), FIELDS, "lang", "doc_id", {"n_chars": "got"}).collect()
    shown = [(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found]
    assert sorted(map(repr, shown)) == sorted(map(repr, expected(rows)))
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_single_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, 2, "a", 2)], "doc_id long, lang string, n_chars int, text string, got int")
    one = verify_rows(docs, FIELDS, "lang", "doc_id").first()
    assert one.leaf == one.subroot == one.root == one.folded_root == row_hash(1, None, 2, "a") and one.proof_sha256 == H()
    assert verify_rows(docs.limit(0), FIELDS, "lang", "doc_id").count() == 0

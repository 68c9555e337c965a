"""Fixed phrases against a brute-force count.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from meterflow.llm import phrases
from meterflow.llm.phrases import mine_phrases


def brute_force(rows, least, top):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for m in range(1, 5):
                f[lang].update(tuple(words[i : i + m]) for i in range(len(words) - m + 1))
    out = []
    for lang, c in f.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in found.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in found.items()):
                continue
            score, k = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("group", [50, phrases.GROUP])
def test_phrases_equal_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(phrases.count_phrases, "__defaults__", (group,))
    rng = random.Random(3)
    words = ["New", "york", "a", "a\x01", "\x01", "é", "of", "the", "end", "x-y", " ", "Ä"]
    weights = [5, 5, 20, 2, 2, 3, 9, 9, 2, 1, 1, 1]
    rows = []
    for _ in range(400):
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", " ! "]) for w in rng.choices(words, weights, k=rng.randint(0, 40)))
        rows.append((rng.choice(["en", "en", "de", None, "und"]), text))
    rows += [("en", None), ("en", ""), ("en", " \t"), ("fr", "rare words only")] + [("en", "one fixed phrase here")] * 40 + [("de", "a " * 5000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, text string, n string").repartition(5)
    got = mine_phrases(docs, top=60)
    assert dict(got.dtypes) == {"lang": "string", "phrase": "string", **dict.fromkeys(["rank", "a", "l", "r", "n", "score"], "bigint")}
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 30, 60)


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0

"""Spelling variants against all pairs compared one by one, on made-up words."""

import random
import re
from collections import Counter

from wardlake.llm import spelling
from wardlake.llm.spelling import group_variants, words


def near(a, b):
    """Exactly one code point inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(occurrences):
    n = {w: k for w, k in Counter(occurrences).items() if w and len(w) >= 6 and k >= 5}
    forms, count = {}, {}
    for word in n:
        others = [w for w in n if near(word, w)]
        best = min(others, key=lambda w: (-n[w], w), default=None)
        count[word], forms[word] = len(others), best if best and n[best] >= 5 * n[word] else None
    out = []
    for word in n:
        root = word
        while forms[root]:
            root = forms[root]
        out.append((word, forms[word], root, n[word], count[word], n.get(forms[word])))
    return sorted(out)


def occurrences():
    rng = random.Random(5)
    out = ["aaaaaaa", "aaaaaaaa", "aaaaaa", "abababab", "babababa", "ababab", "x" * 3000, "x" * 2999 + "y"] * 5
    for _ in range(40):
        word, times = "".join(rng.choices("abcé", k=rng.randint(5, 12))), rng.choice([1, 5, 30, 900])
        out += [word] * times
        while times >= 5 and rng.random() < 0.8:
            i, kind, times = rng.randrange(len(word)), rng.randrange(3), times // rng.choice([1, 4, 6])
            word = word[:i] + ["", "e", word[i] + "ß"][kind] + word[i + 1 :]
            out += [word] * times
    return out


def test_equals_all_pairs(spark, monkeypatch):
    rows = [(None, w) for w in [*occurrences(), None, ""]]
    df = spark.createDataFrame(rows, "form string, word string").repartition(4)
    want = expected(w for _, w in rows)
    assert len({r[2] for r in want}) < len(want) and any(r[2] != (r[1] or r[0]) for r in want)
    for block in (spelling.BLOCK, 3):  # small blocks cut the groups
        monkeypatch.setattr(spelling, "BLOCK", block)
        assert sorted(map(tuple, group_variants(df).collect())) == want


def test_words(spark):
    texts = [None, "", "Été d'ÉTÉ x1y_Z\nŒuvre", "÷×"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = [(i, "".join(c.lower() if c.isascii() else c for c in w)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert sorted(map(tuple, words(docs).collect())) == sorted(want)
    assert group_variants(words(docs)).count() == 0

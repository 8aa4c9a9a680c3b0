"""Word surprise against a plain Python model, on made-up texts."""

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from wardlake.llm.quality import judge, keep_good
from wardlake.llm.word_model import PairModel, discounts, word_surprise

PARTS = ["the a one".split(), "old small quiet green".split(), "river valley village harbour".split(), "follows crosses feeds guards".split()]


def sentence(rng):
    subject, verb = [rng.choice(p) for p in PARTS[:3]], rng.choice(PARTS[3])
    return [*subject, verb, *(rng.choice(p) for p in PARTS[:3])]


def plain(texts):
    """Mean surprise per word of each text."""
    words = [re.findall(r"[^\W_]+", (t or "").lower()) for t in texts]
    places = [[((["^"] + w)[i], x, (["^", "^"] + w)[i]) for i, x in enumerate(w)] for w in words]
    before = defaultdict(set)
    for a, b, c in {p for text in places for p in text}:
        before[a, b].add(c)
    n = {pair: len(found) for pair, found in before.items()}
    taken = discounts(*(sum(v == i for v in n.values()) for i in (1, 2, 3, 4)))
    total, left, last = Counter(), Counter(), Counter()
    for (a, b), v in n.items():
        total[a] += v
        left[a] += taken[min(v, 3)]
        last[b] += 1

    def p(a, b):
        others = n[a, b] - 1
        return (max(others - taken[min(others, 3)], 0) + left[a] * last[b] / len(n)) / total[a]

    return [sum(-math.log(p(a, b)) for a, b, _ in text) / max(1, len(text)) for text in places]


def test_surprise_equals_a_plain_model(spark):
    rng = random.Random(3)
    texts = [". ".join(" ".join(sentence(rng)) for _ in range(rng.randrange(1, 9))) for _ in range(60)] + [None, "", "Word", "?!"]
    docs = spark.createDataFrame([(t,) for t in texts * 2], "text string").repartition(3)
    got = {r.text_hash: r.word_surprise for r in word_surprise(docs.select("text", F.xxhash64("text"))).collect()}
    hashes = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").select(F.xxhash64("text")).collect()]
    assert len(got) == len(set(hashes))
    assert all(abs(got[h] - want) < 1e-3 for h, want in zip(hashes, plain(texts), strict=True))


def test_a_very_frequent_pair_takes_little_memory():
    blocks = lambda: (np.arange(1 << 18, dtype=np.uint64) % np.uint64(1000) | np.uint64(7 << 16) for _ in range(64))
    tracemalloc.start()
    sums = PairModel.sums(blocks())
    pair, log_p = PairModel.of(sums).log_p(blocks())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sums[0].sum() == 1000 and pair.tolist() == [7] and len(log_p) == 1
    assert peak < 64 << 20  # all places take 128 MB


def test_shuffled_words_are_rejected(spark):
    rng = random.Random(4)
    good = [sum((sentence(rng) for _ in range(12)), []) for _ in range(300)]
    mixed = [rng.sample(words, len(words)) for words in good[:6]]
    docs = spark.createDataFrame([(i, " ".join(words), "en") for i, words in enumerate(good + mixed)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in judge(docs).collect() if r.kept}
    assert not any(i in kept for i in range(300, 306)) and len(kept) > 280


def test_only_judged_texts_stay_in_the_corpus(spark):
    rng = random.Random(5)
    good = [sum((sentence(rng) for _ in range(12)), []) for _ in range(300)]
    rows = [(i, " ".join(words), None if i % 3 else "en", i) for i, words in enumerate([*good, rng.sample(good[0], len(good[0]))])]
    docs = spark.createDataFrame([*rows, rows[1], (999, None, None, 0)], "doc_id long, text string, lang string, words long")
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in judge(docs).collect() if r.kept)
    assert not {300, 999} & {r.doc_id for r in kept.collect()}

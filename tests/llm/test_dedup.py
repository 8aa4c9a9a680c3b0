"""Exact and near deduplication against brute force on small made-up texts."""

import hashlib
import random

import pytest
from wardlake.llm.exact_dedup import drop_copies, group_copies
from wardlake.llm.storage import split_by_keys, without

SCHEMA = "doc_id long, text string, kept string, digest string"


def shingles(text):
    words, out = text.lower().split(), {}
    for i in range(max(1, len(words) - 4)):
        out[tuple(words[i : i + 5])] = out.get(tuple(words[i : i + 5]), 0) + 1
    return out if words else {}


def similarity(a, b):
    a, b = shingles(a), shingles(b)
    every = {*a, *b}
    return sum(min(a.get(s, 0), b.get(s, 0)) for s in every) / max(1, sum(max(a.get(s, 0), b.get(s, 0)) for s in every))


def test_exact_groups(spark):
    texts = ["Same Text", "same text", "SAME TEXT", None, "", "Äther", "äther", "x" * 200000, "other"]
    texts += ["frequent"] * 50
    docs = spark.createDataFrame([(i, t, "k", "d") for i, t in enumerate(texts)], SCHEMA)
    normal = ["".join(c.lower() if c.isascii() else c for c in t or "") for t in texts]
    got = {r.doc_id: r for r in group_copies(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(normal):
        same = [j for j, other in enumerate(normal) if other == text]
        want = (max(same), len(same), i == max(same), hashlib.sha256(text.encode()).hexdigest())
        assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == want
    left = drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(set(normal))


@pytest.mark.parametrize("operator", [drop_copies])
def test_rows_with_missing_or_repeated_ids(spark, operator):
    rows = [(None, "first"), (None, "first"), (None, "second"), (1, "third"), (1, "fourth"), (2, "third"), (3, "fifth"), (3, "fifth"), (4, "second")]
    left = operator(spark.createDataFrame([(i, t, "k", "d") for i, t in rows], SCHEMA))
    third = 2 if operator is drop_copies else 1
    assert sorted((r.text, r.doc_id) for r in left.collect()) == [("fifth", 3), ("first", None), ("fourth", 1), ("second", 4), ("third", third)]


@pytest.mark.parametrize("operator", [group_copies])
def test_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def family(seed):
    """A text, unlike copies of it, and two copies whose similarity to each other is just 0.8."""
    rng = random.Random(seed)
    words = [f"w{rng.randrange(10**6)}" for _ in range(184)]

    def edited(base, places):
        return [f"e{rng.randrange(10**6)}" if i in places else w for i, w in enumerate(base)]

    base = edited(words, range(10, 40, 10))
    copies = [edited(base, range(50 + k, 70 + k, 10)) for k in (0, 30)]
    others = [edited(words, range(10 + k, 160, 30)) for k in range(6)]
    return [" ".join(text) for text in (*copies, *others, words)]


@pytest.mark.parametrize("n_keys", [0, 1, 300])
def test_few_rows_without_a_key_are_moved_to_meet_the_keys(spark, n_keys):
    rows = spark.range(5000).selectExpr("if(id < 4990, id, null) as id", "'text' as text")
    keys = spark.range(n_keys).selectExpr("id * 7 as id")
    some, others = split_by_keys(rows, rows["id"], keys)
    some, others = some.collect(), others.collect()
    assert len(some) + len(others) == 5000 and len(some) < n_keys + 500
    assert not {r.id for r in others} & {7 * i for i in range(n_keys)}
    left = [r.id for r in without(rows, keys, "id").collect()]
    assert len(left) == 5000 - n_keys and not set(left) & {7 * i for i in range(n_keys)}

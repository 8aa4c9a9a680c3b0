"""Fingerprints and components against a plain Python version, on made-up texts."""

import random

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardlake.llm import simhash
from wardlake.llm.simhash import group_by_fingerprint


def bits(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest id reachable from each id over links of at most 4 differing bits."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= 4 and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeéß", k=rng.randint(1, 7)))
    out = [None, "", " \n\t", "One", "one", "two words", "no break space here", "x y " * 30000]
    for _ in range(25):
        base = [word() for _ in range(rng.choice([3, 9, 400, 900]))]
        out.append(" ".join(base))
        for _ in range(rng.randint(0, 5)):
            edited = list(base)
            edited[rng.randrange(len(edited))] = word()
            out.append("\n".join(edited).title())
    return out


def test_equals_plain_version(spark):
    rows = [(i, text, "f", 0) for i, text in enumerate(texts(), 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, bits int")
    want = {i: bits(text) for i, text, *_ in rows}
    root = components(want)
    got = group_by_fingerprint(docs).collect()
    assert sorted(map(tuple, got)) == sorted((i, f"{want[i]:016x}", root[i]) for i in want)
    assert len(set(root.values())) < len(set(want.values())) < len(root)


def test_hash_is_that_of_spark(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("some longer text of more than 32 bytes")).alias("h")).first()
    assert row.h % 2**64 == xxh64_intdigest(b"some longer text of more than 32 bytes", 42)


def test_every_near_pair_is_found(spark, monkeypatch):
    rng = random.Random(8)
    prints, centre = {}, rng.getrandbits(64)
    while len(prints) < 900:
        base = rng.getrandbits(64) if rng.random() < 0.7 else centre
        for _ in range(rng.randint(1, 3)):
            flips = rng.sample(range(64), rng.randint(0, 7))
            prints[len(prints)] = base ^ sum(1 << b for b in flips)
    for block in (simhash.BLOCK, 20):  # small blocks cut the shards around the centre
        monkeypatch.setattr(simhash, "BLOCK", block)
        entries = {value: i for i, value in reversed(prints.items())}
        signed = [(value - (value >> 63 << 64), i) for value, i in entries.items()]
        links = simhash._near(spark.createDataFrame(signed, "bits long, id long")).collect()
        root = {i: i for i in entries.values()}

        def top(i):
            while root[i] != i:
                i = root[i]
            return i

        for a, b in links:
            low, high = sorted((top(a), top(b)))
            root[high] = low
        assert {i: top(i) for i in root} == components({i: value for value, i in entries.items()})


def test_odd_rows(spark):
    rows = [(3, "same"), (3, "same"), (None, "same"), (1, "other text of five words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in group_by_fingerprint(docs).collect()), key=str)
    assert got == [(1, 1), (3, 3), (3, 3), (None, None)]
    assert group_by_fingerprint(docs.limit(0)).count() == 0

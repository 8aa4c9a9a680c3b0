"""Manifest digests and proofs against a plain tree built in Python, on made-up documents."""

from hashlib import sha256

from pyspark.sql import functions as F

from wardlake.llm.merkle import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, rank long"


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(doc):
    fields = [doc[i] if doc[i] is None else str(doc[i]) for i in (0, 3, 2, 4, 1)]
    return h("".join("-" if f is None else f"{len(f.encode())}:{f}" for f in fields))


def tree(digests):
    """The top digest and, for each leaf, its siblings on each level as (left, right)."""
    paths, below = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 3, len(digests))) for i in range(0, len(digests), 3)]
        for run in runs:
            for i in run:
                for one in below[i]:
                    paths[one].append(("".join(digests[run[0] : i]), "".join(digests[i + 1 : run[-1] + 1])))
        below = [[one for i in run for one in below[i]] for run in runs]
        digests = [h("".join(digests[i] for i in run)) for run in runs]
    return digests[0], paths


def expected(docs):
    sources = {}
    for doc in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, leaf(d))):
        sources.setdefault(doc[3], []).append(doc)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = [tree([leaf(d) for d in sources[name]]) for name in names]
    root, upper = tree([top for top, _ in subtrees])
    out = []
    for name, (top, paths), above in zip(names, subtrees, upper):
        for doc, path in zip(sources[name], paths):
            out.append((doc[0], leaf(doc), top, root, h("".join(a + b for a, b in path + above))))
    return sorted(out, key=str)


def documents(n):
    docs = [(i, f"text {i}\nline", "en", "big", i) for i in range(n)]
    docs += [(1000 + i, f"t{i}", None, s, None) for i, s in enumerate([None, None, "", "é", "z", "b", "a", "a", "a", "a"])]
    docs += [(None, None, "en", "big", 3), (5, "again", "en", "big", 3), (7, "same", "x", "y", 1), (7, "same", "x", "y", 1)]
    return [(*d, "own", 9) for d in docs + [(2000, "long\n" * 100000, "en", "big", 0)]]


def test_digests_and_proofs_equal_a_plain_tree(spark):
    for n in (0, 60):
        docs = documents(n)
        rows = manifest(spark.createDataFrame(docs, SCHEMA).repartition(5)).collect()
        assert sorted((tuple(r)[:5] for r in rows), key=str) == expected(docs)
        assert all(r.verified and r.folded_root == r.root for r in rows)


def test_changed_text_fails_and_only_there(spark):
    docs = spark.createDataFrame(documents(20), SCHEMA).withColumn("seen", F.replace("text", F.lit("\n"), F.lit("")))
    for r in manifest(docs, "seen").join(docs.where("doc_id < 5").select("doc_id", "text"), "doc_id").collect():
        assert r.verified == ("\n" not in (r.text or ""))


def test_small_collections(spark):
    docs = spark.createDataFrame([(4, "only", "en", "s", 4, None, None)], SCHEMA)
    assert manifest(docs.limit(0)).count() == 0
    row = manifest(docs).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == h("")

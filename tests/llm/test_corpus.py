"""Mixing, packing, licences, page text and toxicity on small made-up tables."""

import itertools

import numpy as np

from wardlake.llm.html_text import extract, labelled_sample, train as train_pages
from wardlake.llm.licenses import scan_licenses
from wardlake.llm.mixing import mix_report, mix_sources
from wardlake.llm.packing import best_limits, pack
from wardlake.llm.toxicity import score, train as train_toxicity


def test_mix_meets_capped_targets(spark):
    sizes = {"a": [40] * 30, "b": [3] * 20, "c": [5] * 40, None: [7] * 10, "e": [0]}
    rows = [(i, "w " * n, source, 1) for i, (source, n) in enumerate((s, n) for s, ns in sizes.items() for n in ns)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    total, weight = 1.5 * sum(map(sum, sizes.values())), {"a": 5, "b": 2, "c": 1, "e": 5, None: 2}
    target, open_ = {}, dict(weight)
    while True:
        share = {s: (total - sum(target.values())) * w / sum(open_.values()) for s, w in open_.items()}
        over = [s for s in share if share[s] >= 2 * sum(sizes[s])]
        if not over:
            break
        for s in over:
            target[s] = 2 * sum(sizes[s])
            del open_[s]
        if not open_:
            share = {}
            break
    target |= share
    got = mix_report(docs).collect()
    for source, want in target.items():
        mine = [r for r, row in zip(sorted(got), rows, strict=True) if row[2] == source]
        assert all(abs(r.target - want) < 1e-6 and r.taken <= 2 * r.size for r in mine)
        assert abs(sum(r.taken for r in mine) - want) <= max(sizes[source])
    assert sorted(mix_report(docs).collect()) == sorted(got)
    assert mix_sources(docs).columns == docs.columns and mix_sources(docs).count() == sum(r.copies for r in got)


def test_limits_have_the_least_padding():
    lengths, counts = np.array([2, 3, 7, 8, 20]), np.array([5, 1, 4, 2, 1])
    padded = lambda limits: sum(c * min(x for x in limits if x >= n) for n, c in zip(lengths, counts, strict=True))
    for k in (1, 2, 3, 5, 9):
        best = min(padded([*some, 20]) for some in itertools.combinations(lengths[:-1], min(k, 5) - 1))
        assert padded(best_limits(lengths, counts, k)) == best


def test_batches_keep_to_the_budget(spark):
    docs = spark.createDataFrame([(i % 60, "some words here " * (i % 40)) for i in range(120)] + [(999, None)], "doc_id long, text string")
    rows = pack(docs, buckets=4, batch_tokens=500).collect()
    assert len(rows) == 121
    batches = {}
    for r in rows:
        assert (r.batch is None) == (r.n_tokens == 0)
        if r.n_tokens:
            assert r.padded_tokens >= r.n_tokens
            batches.setdefault((r.bucket, r.batch), []).append(r)
    assert all(len(b) == 1 or sum(r.padded_tokens for r in b) <= 500 for b in batches.values())
    assert all(sorted(r.slot for r in b) == list(range(len(b))) for b in batches.values())


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("a/x.txt", "plain text"), ("a/b/c/y.txt", None), ("a/b/z.txt", "first\nLicensed under the Apache License, Version 2.0.\nlast"),
    ]
    found = {r.path: (r.license, r.origin) for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found["a/x.txt"] == ("MIT", "") and found["a/b/c/y.txt"] == ("GPL-3.0", "a/b") and found["a/b/z.txt"] == ("Apache-2.0", "own")


def test_main_text_of_unseen_layouts(spark):
    text = "<p>A paragraph of the article that goes on for a while, with some words.</p><p>Short.</p>"
    page = '<html><body><nav><a href="/">Home</a></nav><div class="ad">Buy this</div><article><h1>Title</h1>{}</article><footer>End</footer></body></html>'
    schema = "page_id long, url string, html string"
    model = train_pages(labelled_sample(spark.createDataFrame([(i, "u", page.format(text * (1 + i % 3))) for i in range(40)], schema)))
    other = '<body><div class="menu"><a>Home</a></div><div class="entry-content"><h1>New &amp;  old</h1><p>One\n<i>two</i><p>Three</div><div class="comments"><p>I like it very much, thanks.</p></div><div cla'
    rows = extract(spark.createDataFrame([(1, "u", other), (2, None, None), (3, "u", page.format("<p>x</p>"))], schema), model).collect()
    assert {r.page_id: r.text for r in rows} == {1: "New & old\nOne two\nThree", 2: "", 3: "Title\nx"}


def test_toxicity_on_held_out_texts(spark):
    prose = "the report describes how rivers shape their valleys over many years and seasons".split()
    text = lambda i: " ".join(prose[i % 7 :] + (["you", ["idiot", "moron", "trash"][i % 3]] if i % 4 == 0 else []) + prose[: i % 5])
    docs = spark.createDataFrame([(i, text(i)) for i in range(400)] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(201, None)], "doc_id long, toxic int")
    rows = score(docs, train_toxicity(docs, labels)).collect()
    assert len(rows) == 401 and all(r.toxic == (r.doc_id % 4 == 0) for r in rows if 200 <= r.doc_id < 400)

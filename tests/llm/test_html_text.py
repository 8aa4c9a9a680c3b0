"""Main text of pages: odd markup, tables without landmark elements, exact probabilities."""

import itertools
import time

import pytest

from wardlake.llm.html_text import ContentModel, Page, extract, labelled_sample, train

SCHEMA = "page_id long, url string, html string, text string"
PLAIN = (
    '<body><div class="navbar"><a href="/">Home</a> <a href="/b">Blog</a></div><div class="post-content"><h1>A new b<wbr>ridge</h1>'
    "<p>The bridge over the river was opened on Monday, after four years of work and many delays.</p>"
    '<table><tr><td data-label="Price" data-is-content="no">12 million</td></tr></table></div>'
    '<div class="footer"><p>All rights reserved.</p></div></body>'
)
TEXT = "A new bridge\nThe bridge over the river was opened on Monday, after four years of work and many delays.\n12 million"


@pytest.fixture(scope="module")
def model(spark):
    """Trained on a table in which no page has a landmark element."""
    return train(labelled_sample(spark.createDataFrame([(1, "u", PLAIN, "x"), (2, None, None, None)], SCHEMA)))


def test_pages_without_landmarks_have_text(spark, model):
    pages = spark.createDataFrame([(1, "u", PLAIN, "other"), (1, "u", PLAIN, None), (2, None, None, None), (3, "u", "", "")], SCHEMA)
    assert sorted((r.page_id, r.text) for r in extract(pages, model).collect()) == [(1, TEXT), (1, TEXT), (2, ""), (3, "")]
    assert extract(pages.limit(0), model).collect() == []


def test_own_attributes_of_landmark_pages_are_no_labels(spark):
    page = PLAIN.replace('<div class="post-content">', "<article>").replace("</table></div>", "</table></article>")
    pages = spark.createDataFrame([(i, "u", page, "") for i in range(5)], SCHEMA)
    assert {r.text for r in extract(pages, train(labelled_sample(pages))).collect()} == {TEXT}


def test_probabilities_equal_a_sum_over_all_labellings(model):
    page = Page('<div class="menu"><p>Home</p></div><section><h1>Title</h1><p>Some words of a text</p><unknown>x</unknown></section>')
    n = len(page.parents)
    weight, content = 0.0, [0.0] * n
    for states in itertools.product((0, 1), repeat=n):
        p = 1.0
        for i, state in enumerate(states):
            for feature in page.features(i):
                p *= model.features.get(feature, (1, 1))[state]
            if i:
                p *= model.edges.get(page.tags[i], model.any_tag)[states[page.parents[i]]][state]
        weight += p
        content = [c + p * state for c, state in zip(content, states, strict=True)]
    assert model.marginals(page) == pytest.approx([c / weight for c in content])


def test_elements_that_are_never_closed(model: ContentModel):
    took = []
    for tags in ("<div>x", "<b>x", "<p><b>x</i>", "<div>x</p>"):
        start = time.process_time()
        assert len(Page(tags * 50_000).runs) >= 1
        took.append(time.process_time() - start)
    assert max(took) < 10
    assert model.text("<div>" * 50_000 + "x") in ("", "x")

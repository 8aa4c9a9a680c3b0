"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node that is either content or not. Its class names, text
length and share of link text speak for one or the other, and a node tends to be what its
parent is, more or less so depending on its tag. Messages passed up and down the tree combine all of that into the exact
probability of every node. All parameters are counted on labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.storage import on_texts, sample_texts, table

#: Pages used for training, at most.
SAMPLE = 1000

_INLINE = set("a abbr b big cite code em font i kbd label mark q s samp small span strong sub sup time tt u var".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_SILENT = set("script style template noscript".split())
_LABEL = "data-is-content"


class Page(HTMLParser):
    """The block elements of a page in page order, and its runs of text.

    Node i has parents[i] < i, tags[i], features(i) and labels[i] (from the closest element with
    a ``data-is-content`` of 0 or 1; only training reads them). A run is the text between two
    block boundaries, with the node it lies in. The time taken grows with the length of the page
    alone, also if thousands of elements are never closed.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.names, self.labels = [0], ["page"], [[]], [0]
        self.letters, self.linked = [0], [0]
        self.runs: list[tuple[int, list[str]]] = [(0, [])]
        self._open = [("page", 0)]
        self._blocks = [0]  # positions in _open of the elements that aren't inline
        self._at = defaultdict(list, page=[0])  # and of those with each tag
        self.feed(re.sub(r"<[A-Za-z/!][^<>]*$", "", html))  # a tag cut off at the end is no text
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            if tag == "hr":
                self._break()
            elif tag == "br":
                self.runs[-1][1].append(" ")
            return
        node = self._open[-1][1]
        if tag not in _INLINE:
            if tag in ("p", "li") and self._open[self._blocks[-1]][0] == tag:
                # A new paragraph or list item ends one that was left open in the same block.
                self._close_from(self._blocks[-1])
                node = self._open[-1][1]
            given = dict(attrs)
            names = re.findall(r"[a-z]+", f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}".lower())
            self.parents.append(node)
            self.tags.append(tag)
            self.names.append([f"name:{n}" for n in sorted(set(names))])
            label = given.get(_LABEL)
            self.labels.append(int(label) if label in ("0", "1") else self.labels[node])
            self.letters.append(0)
            self.linked.append(0)
            node = len(self.parents) - 1
            self._blocks.append(len(self._open))
        self._at[tag].append(len(self._open))
        self._open.append((tag, node))
        if tag not in _INLINE:
            self._break()

    def _close_from(self, position: int) -> None:
        """Close the open element at this position and all inside it."""
        while len(self._open) > position:
            tag, _ = self._open.pop()
            self._at[tag].pop()
            if self._blocks[-1] == len(self._open):
                self._blocks.pop()

    def handle_endtag(self, tag: str) -> None:
        if self._at[tag] and self._at[tag][-1] > 0:
            self._close_from(self._at[tag][-1])
            if tag not in _INLINE:
                self._break()

    def _break(self) -> None:
        self.runs.append((self._open[-1][1], []))

    def handle_data(self, data: str) -> None:
        tag, node = self._open[-1]
        if tag not in _SILENT:
            self.runs[-1][1].append(data)
            self.letters[node] += len(data)
            self.linked[node] += len(data) if self._at["a"] else 0

    def features(self, i: int) -> list[str]:
        letters = self.letters[i]
        length = "none" if not letters else "short" if letters < 30 else "medium" if letters < 120 else "long"
        linked = "linked" if self.linked[i] * 2 > letters else "plain"
        return [*self.names[i], f"text:{self.tags[i]}:{length}:{linked}"]


class ContentModel:
    """P(feature | state) and P(state | state of the parent, tag), counted on labelled pages.

    States are 0 (not content) and 1 (content). ``counts`` has for every feature, and for every
    "edge:<state of the parent>:<tag>", the number of nodes in each state.
    """

    def __init__(self, counts: dict[str, tuple[int, int]]):
        edges = {key[5:]: pair for key, pair in counts.items() if key.startswith("edge:")}
        by_tag: dict[str, list[int]] = {}
        for key, pair in edges.items():
            total = by_tag.setdefault(key[2:], [0, 0])
            total[0], total[1] = total[0] + pair[0], total[1] + pair[1]
        nodes = [sum(pair[state] for pair in by_tag.values()) for state in (0, 1)]
        self.features = {}
        for key, pair in counts.items():
            if not key.startswith("edge:"):
                # Text is compared among elements of the same tag: short paragraphs are common.
                totals = by_tag[key.split(":")[1]] if key.startswith("text:") else nodes
                share = sum(pair) / sum(totals)
                self.features[key] = tuple((n + share) / (total + 1) for n, total in zip(pair, totals, strict=True))
        every = [[sum(p[state] for key, p in edges.items() if key[0] == parent) + 1 for state in (0, 1)] for parent in "01"]
        self.any_tag = [tuple(n / sum(pair) for n in pair) for pair in every]
        self.edges = {}
        for tag in {key[2:] for key in edges}:
            # A tag that is rare below such a parent leans on what all tags do there.
            pairs = [edges.get(f"{parent}:{tag}", (0, 0)) for parent in "01"]
            self.edges[tag] = [
                tuple((n + share) / (sum(pair) + 1) for n, share in zip(pair, shares, strict=True))
                for pair, shares in zip(pairs, self.any_tag, strict=True)
            ]

    def marginals(self, page: Page) -> list[float]:
        """Probability of being content for every node, by sum-product message passing."""
        edges, n = [self.edges.get(tag, self.any_tag) for tag in page.tags], len(page.parents)
        belief = []  # evidence of the node and all below it, for each state
        for i in range(n):
            off = on = 1.0
            for feature in page.features(i):
                pair = self.features.get(feature)
                if pair:
                    off, on = off * pair[0], on * pair[1]
            belief.append([off / (off + on), on / (off + on)])
        up = [(1.0, 1.0)] * n
        for i in range(n - 1, 0, -1):
            off, on = belief[i]
            up[i] = tuple(edges[i][parent][0] * off + edges[i][parent][1] * on for parent in (0, 1))
            above = belief[page.parents[i]]
            off, on = above[0] * up[i][0], above[1] * up[i][1]
            above[0], above[1] = off / (off + on), on / (off + on)
        out = [belief[0][1]]
        for i in range(1, n):
            # What the parent believes without this node's own message.
            parent = out[page.parents[i]]
            off, on = (1 - parent) / up[i][0], parent / up[i][1]
            down = [off * edges[i][0][state] + on * edges[i][1][state] for state in (0, 1)]
            off, on = belief[i][0] * down[0], belief[i][1] * down[1]
            out.append(on / (off + on))
        return out

    def text(self, html: str) -> str:
        """Blocks that are rather content than not, one line each."""
        page = Page(html)
        content = self.marginals(page)
        blocks = (" ".join("".join(run).split()) for node, run in page.runs if content[node] > 0.5)
        return "\n".join(block for block in blocks if block)


_MAIN = r"<(article|main)\b"
_ASIDE = r"<(nav|header|footer|aside|form|menu|head)\b"
_NAMED = r"""<(div|section|ul)(\s[^>]*(?:class|id)=["'][^"'>]*\b(?:ad|ads|advert|menu|nav|sidebar|comments?|cookie|notice|footer|header|share|related)\b)"""
#: Names that pages give to parts for which HTML has elements of its own.
_MAIN_NAMES = ["post-content", "entry-content", "article-body", "story", "main-content", "post", "content"]
_ASIDE_NAMES = ["menu", "navbar", "nav", "breadcrumb", "header", "footer", "copyright", "sidebar", "widget", "related", "share", "social", "newsletter", "login", "search"]
_NOTICES = ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner", "cookie-notice", "consent", "alert", "popup"]


#: A page made up for training, with the usual parts and elements.
_EXAMPLE = """<html><head><title>Rivers and their valleys</title></head><body>
<header><a href="/">The Daily Example</a><p>News from all over the country</p></header>
<nav><ul><li><a href="/">Home</a></li><li><a href="/sport">Sport</a></li><li><a href="/contact">Contact</a></li></ul></nav>
<div class="ad"><p>Save half the price on all garden chairs until the end of this week.</p></div>
<article><h1>How rivers shape their valleys</h1>
<p>Over thousands of years, running water carries stones and sand from the mountains to the plain, and the valley that it leaves behind tells how fast it ran.</p>
<h2>In the mountains</h2><p>The slopes are steep and the river is narrow.</p><p>It runs fast.</p>
<ul><li>Snow melts in spring.</li><li>Heavy rain in autumn moves even the large stones that lie in the bed for the rest of the year.</li></ul>
<blockquote><p>Nobody who has seen the flood will build there again.</p></blockquote>
<div><p>Further down, the river is wide and slow. It lays down what it has carried, and its banks grow a little with every flood.</p></div>
<table><tr><th>River</th><th>Length</th></tr><tr><td>Upper reach</td><td>120 km</td></tr></table>
<p>Read more in <a href="/plain">our report on the plain</a>, where most of the towns stand on old banks.</p></article>
<aside><h3>Most read</h3><ul><li><a href="/a">Ten walks along the water</a></li><li><a href="/b">What the new bridge will cost the town and who pays for it</a></li></ul></aside>
<form><label>Your address</label><button>Subscribe</button></form>
<footer><p>All rights reserved.</p><ul><li><a href="/terms">Terms</a></li><li><a href="/privacy">Privacy</a></li></ul></footer>
</body></html>"""


def label_by_landmarks(html: str) -> str:
    """Mark article and main elements as content, and the parts with other purposes as not."""
    html = re.sub(rf"\b{_LABEL}\b", "data-other", html, flags=re.I)
    html = re.sub(_MAIN, rf'<\1 {_LABEL}="1"', html, flags=re.I)
    html = re.sub(_ASIDE, rf'<\1 {_LABEL}="0"', html, flags=re.I)
    return re.sub(_NAMED, rf'<\1 {_LABEL}="0"\2', html, flags=re.I)


def renamed(html: str, seed: int) -> str:
    """The same labelled page, built from div elements with customary names.

    It also gets a notice before the content and reader comments inside it, which are made
    up from the page's own text.
    """
    main, aside = _MAIN_NAMES[seed % len(_MAIN_NAMES)], _ASIDE_NAMES[seed % len(_ASIDE_NAMES)]
    notice = _NOTICES[seed % len(_NOTICES)]
    text = " ".join(re.findall(r"<p>([^<]+)", html)[:1])[:300]
    html = re.sub(r"(<div[^>]*class=)[\"']ad[\"']", rf'\1"{notice}"', html)
    comments = f'<section class="comments" {_LABEL}="0"><h3>Comments</h3><div class="comment reply"><p>{text}</p></div><form><label>Name</label><button>Send</button></form></section>'
    html = re.sub(r"</(article|main)>", lambda _: comments + "</div>", html)
    html = re.sub(rf'<(?:article|main) {_LABEL}="1"', f'<div class="{notice}" {_LABEL}="0"><p>{text}</p></div><div class="{main}" {_LABEL}="1"', html)
    html = re.sub(rf'<(?:nav|header|footer|aside) {_LABEL}="0"', f'<div class="{aside}" {_LABEL}="0"', html)
    return re.sub(r"</(?:nav|header|footer|aside)>", "</div>", html)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for html in chain.from_iterable(batch.column(0).to_pylist() for batch in batches):
        page = Page(html)
        for i in range(1, len(page.parents)):
            label = page.labels[i]
            counts.update((key, label) for key in (*page.features(i), f"edge:{page.labels[page.parents[i]]}:{page.tags[i]}"))
    keys = list(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array([k for k, _ in keys], pa.string()), pa.array([s for _, s in keys], pa.int64()), pa.array([counts[k] for k in keys], pa.int64())],
        ["feature", "state", "n"],
    )


def train(labelled: DataFrame) -> ContentModel:
    """Count the parameters on pages whose ``html`` has data-is-content="1" on content elements and
    "0" on others; an element without the attribute is labelled as its parent is."""
    counts = labelled.select("html").mapInArrow(_count, "feature string, state long, n long")
    table: dict[str, list[int]] = {}
    for row in counts.groupBy("feature", "state").agg(F.sum("n").alias("n")).collect():
        table.setdefault(row["feature"], [0, 0])[row["state"]] = row["n"]
    return ContentModel({key: tuple(pair) for key, pair in table.items()})


def examples() -> list[str]:
    """Labelled pages that come with the operator: one page under each of the customary names."""
    page = label_by_landmarks(_EXAMPLE)
    return [page, *(renamed(page, seed) for seed in range(len(_MAIN_NAMES) * len(_NOTICES)))]


def labelled_sample(pages: DataFrame) -> DataFrame:
    """The pages of :func:`examples`, and SAMPLE different ones of ``pages`` that mark their main
    part by an element, as they are and renamed. There may be none of the latter.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = [label_by_landmarks(html) for html in batch.column(0).to_pylist()]
            others = [renamed(html, seed) for seed, html in enumerate(plain)]
            yield pa.RecordBatch.from_arrays([pa.array(plain + others, pa.string())], ["html"])

    sample = sample_texts(pages.where(F.col("html").rlike(f"(?i){_MAIN}")), "html", SAMPLE)
    own = pages.sparkSession.createDataFrame([(html,) for html in examples()], "html string")
    return sample.mapInArrow(label, "html string").unionByName(own)


def extract(pages: DataFrame, model: ContentModel) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages``; other columns are ignored.

    A null page counts as empty, and a page without content has an empty text. Pages are read to
    their end however long they are, and no pages give no rows.
    """
    model = pages.sparkSession.sparkContext.broadcast(model)

    def text(html: pa.Array) -> pa.Array:
        return pa.array([model.value.text(page.as_py() or "") for page in html], pa.string())

    return pages.select("page_id", "url", on_texts(text, "string")("html").alias("text"))


def html_query(spark: SparkSession, source_dir: str) -> DataFrame:
    pages = table(spark, source_dir, "pages")
    found = extract(pages, train(labelled_sample(pages)))
    return found.withColumn("n_chars", F.length("text").cast("long"))

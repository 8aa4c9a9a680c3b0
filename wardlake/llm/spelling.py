"""Spelling variants: words of a collection that are one edit apart, and the form they vary.

Two words are one inserted, deleted or replaced code point apart exactly if their common
prefix and common suffix together reach the length of the longer one, less one. This is
tested on padded matrices of code points, a tile of word pairs at a time.

Only words that can pass are paired. Of a near pair whose longer word has n code points, the
longer of prefix and suffix has at least half of the other n - 1. So words meet in groups of
the same n and the same first half or last half, once as a word of n code points and once as
one of n - 1. Large groups are cut into blocks, and every two blocks meet in a task of their
own. A task passes on a count and the best form for each word, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.groups import ranges, starts, whole_groups
from wardlake.llm.storage import stored

LETTER = "[A-Za-zÀ-ÿ]"
MIN_LENGTH, MIN_COUNT = 6, 5
#: A form occurs at least so many times as often as its variant.
DOMINANCE = 5
#: Words of a group that one task compares with each other, or with as many others.
BLOCK = 2000
#: Code points that these may have together, unless a single word has more.
BLOCK_CODES = 1 << 18
#: Code points of the pairs in a tile, and rows gathered before a comparison.
TILE, ROWS = 1 << 21, 1 << 16


def words(docs: DataFrame, least: int = 1) -> DataFrame:
    """Every word of every text that has at least so many letters, one row each: doc_id, word.

    A word is a run of letters, and A-Z are in lower case.
    """
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"{LETTER}{{{least},}}"), F.lit(0))).alias("word"))
    # lower() is fast, but it would change other letters too.
    ascii_only = F.octet_length("word") == F.length("word")
    lower = F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", ascii_uppercase, ascii_lowercase))
    return found.select("doc_id", lower.alias("word"))


def _code_points(texts: pa.Array, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points aligned at the first one and at the last one, padded with zeros."""
    width = int(lengths.max())
    flat = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    row, place = np.repeat(np.arange(len(lengths)), lengths), ranges(np.zeros(len(lengths), np.int64), lengths)
    flat = flat.astype(np.uint8) if flat.max() < 256 else flat  # a quarter of the memory to compare
    left, right = np.zeros((2, len(lengths), width), flat.dtype)
    left[row, place] = flat
    right[row, np.repeat(lengths, lengths) - 1 - place] = flat
    return left, right


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each two rows, up to their padding."""
    differ = a != b
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def _compare(rows: pa.Table) -> pa.RecordBatch:
    """For each word of a group the number of near words in it, and the most frequent one.

    The rows hold whole groups of one length, each from its most frequent word on.
    """
    longest, last, slot, other, n = (rows[name].to_numpy() for name in ("longest", "last", "slot", "other", "n"))
    names, longest = rows["word"].combine_chunks(), int(longest[0])
    lengths = pc.utf8_length(names).to_numpy().astype(np.int64)
    forward, backward = _code_points(names, lengths)
    start, size = starts(rows["block"].to_numpy())
    after = np.arange(1, len(n) + 1)
    size = np.repeat(start + size, size) - after  # words that follow in the same group
    near, best = np.zeros(len(n), np.int64), np.full(len(n), len(n))
    done, ends = 0, np.cumsum(size)
    while done < len(n):
        until = max(done + 1, int(np.searchsorted(ends, ends[done] - size[done] + TILE // longest, side="right")))
        a, b = np.repeat(np.arange(done, until), size[done:until]), ranges(after[done:until], size[done:until])
        # Two words of the shorter length meet in the groups of that length.
        met = (slot[a] == other[b]) & (np.maximum(lengths[a], lengths[b]) == longest)
        a, b = a[met], b[met]
        prefix = _common(forward[a], forward[b])
        one = prefix + _common(backward[a], backward[b]) >= longest - 1
        one &= ~last[a] | (prefix < longest // 2)  # else their first halves have met as well
        for word, form in ((a[one], b[one]), (b[one], a[one])):
            np.add.at(near, word, 1)
            np.minimum.at(best, word, form)
        done = until
    found = np.flatnonzero(near)
    form = pa.array(best[found])
    return pa.RecordBatch.from_arrays([names.take(pa.array(found)), pa.array(near[found]), names.take(form), pa.array(n[best[found]])], _FOUND)


_FOUND = ["word", "n_near", "form", "form_n"]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within the blocks of a partition sorted by length and block."""
    for rows in whole_groups(batches, "block", ROWS):
        for start, size in zip(*starts(rows["longest"].to_numpy())):
            yield _compare(rows.slice(start, size))


def _near(vocabulary: DataFrame) -> DataFrame:
    """Word, number of near words, and the most frequent of them with its count."""
    longest = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longest")
    met = vocabulary.select("word", "n", longest).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("last"))
    half = F.expr("if(last, right(word, longest div 2), left(word, longest div 2))")
    met = met.withColumn("group", F.xxhash64("longest", "last", half))
    sizes = met.groupBy("group").agg(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("longest") / BLOCK_CODES).alias("slots"))
    large = stored(sizes.where("slots > 1").withColumn("slots", F.ceil("slots")))
    split = met.join(large, "group").withColumn("slot", F.pmod(F.xxhash64("word"), F.col("slots")))
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1))).drop("slots")
    alone = F.lit(0).cast("long")
    blocks = met.join(large, "group", "left_anti").withColumn("slot", alone).withColumn("other", alone).unionByName(split)
    blocks = blocks.withColumn("block", F.xxhash64("group", F.least("slot", "other"), F.greatest("slot", "other")))
    dealt = blocks.drop("group").repartition("block").sortWithinPartitions("longest", "block", F.desc("n"), "word")
    found = dealt.mapInArrow(_search, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Last form of each word's chain: word, root. Each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if joined.where("next is not null").isEmpty():
            return joined.select("word", "root")
        roots = joined.select("word", "root")


def group_variants(occurrences: DataFrame) -> DataFrame:
    """One row per frequent word: word, form, root, n, n_near and form_n.

    ``occurrences`` has a row for each time a word occurs, in column ``word``; other columns
    are ignored. Words of at least MIN_LENGTH code points and MIN_COUNT occurrences (``n``)
    take part. ``form`` is the most frequent near word, of equally frequent ones the first in
    code-point order, if it occurs DOMINANCE times as often; else it is null. ``root`` is the
    last form that following forms leads to, or the word itself. Null words are ignored, words
    of any length are compared whole, and no words give no rows.
    """
    counts = occurrences.where(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counts.where(F.col("n") >= MIN_COUNT))
    joined = vocabulary.join(_near(vocabulary), "word", "left")
    dominant = F.col("form_n") >= DOMINANCE * F.col("n")
    judged = stored(joined.select(
        "word", F.when(dominant, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(dominant, F.col("form_n")).alias("form_n"),
    ))
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

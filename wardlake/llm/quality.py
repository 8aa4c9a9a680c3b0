"""Quality rules: repetition counts and the perplexity of characters and of words.

Word pairs are judged by a model of all texts (see :mod:`wardlake.llm.word_model`), which
rejects texts whose words don't follow one another as elsewhere in their language. Spelling
is judged by a modified Kneser-Ney model of four characters, counted by Spark over every
whole text. Characters fall into 40 classes (letters, folded accents, capitals, digits and
kinds of punctuation), so this model has 40^4 n-grams at most, whatever the corpus holds,
and can be sent to every task. Each language gets a lower and an upper perplexity limit
from its own documents: junk made of symbols lies above the upper limit, endlessly repeated
or mechanical text below the lower one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.storage import documents, on_texts, split_by_keys, stored
from wardlake.llm.word_model import discounts, word_surprise
from wardlake.llm.words import SPACE, Chunk, chunks, windows

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

ORDER = 4
CLASSES = 40
_OTHER, _ACCENTED = 33, 34

_CLASS = np.full(256, _OTHER, np.int32)
_CLASS[97:123] = np.arange(26)
_CLASS[65:91] = 26
_CLASS[48:58] = 27
_CLASS[[32, *range(9, 14)]] = 28
_CLASS[ord(".")] = 29
_CLASS[ord(",")] = 30
_CLASS[[ord(c) for c in "'\"-:;?()"]] = 31
_CLASS[[ord(c) for c in "#*$%&|<>"]] = 32
_SYMBOL = _CLASS == 32


def _ngrams(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all n-grams in text order, and where those of each text begin and end."""
    lead = (chunk.data & 0xC0) != 0x80
    if lead.all():
        code, edges = _CLASS[chunk.data], chunk.edges
    else:
        at = np.flatnonzero(lead)
        first = chunk.data[at]
        code, edges = _CLASS[first], np.searchsorted(at, chunk.edges)
        wide = np.flatnonzero(first >= 0xC0)
        code[wide] = _ACCENTED + chunk.data[at[wide] + 1] % (CLASSES - _ACCENTED)
    key = np.zeros(max(0, len(code) - ORDER + 1), np.int32)
    for j in range(ORDER):
        key *= CLASSES
        key += code[j : j + len(key)]
    inside = np.ones(len(key), bool)
    for j in range(1, ORDER):
        cut = edges[1:-1] - j
        inside[cut[(cut >= 0) & (cut < len(key))]] = False
    place = np.concatenate([[0], np.cumsum(inside)])
    return key[inside], place[np.minimum(edges, len(key))]


@dataclass
class Level:
    """One order of the model: sorted n-gram keys with their discounted shares, and sorted
    context keys with the weight each leaves to the next lower order."""

    keys: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


class NgramModel:
    """Modified Kneser-Ney estimates from n-gram counts given by sorted key."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.levels: list[Level] = []
        for order in range(ORDER, 0, -1):
            self.levels.append(self._level(keys, counts))
            # Lower orders count in how many different contexts an n-gram occurs.
            keys, counts = np.unique(keys % CLASSES ** (order - 1), return_counts=True)

    @cached_property
    def _logs(self) -> np.ndarray:
        """Log probability of every possible n-gram, filled from the levels once per worker."""
        out, part = np.empty(CLASSES**ORDER, np.float32), CLASSES ** (ORDER - 1)
        for start in range(0, len(out), part):
            out[start : start + part] = np.log(self.probabilities(np.arange(start, start + part)))
        return out

    @staticmethod
    def _level(keys: np.ndarray, counts: np.ndarray) -> Level:
        taken = discounts(*((counts == i).sum() for i in (1, 2, 3, 4)))[np.minimum(counts, 3)]
        contexts, place = np.unique(keys // CLASSES, return_inverse=True)
        total = np.bincount(place, counts, len(contexts))
        return Level(keys, (counts - taken) / total[place], contexts, np.bincount(place, taken, len(contexts)) / total)

    def probabilities(self, keys: np.ndarray) -> np.ndarray:
        """P(last character | the ones before it), seen n-grams or not."""
        p = np.full(len(keys), 1 / CLASSES)
        for order, level in zip(range(1, ORDER + 1), reversed(self.levels), strict=True):
            own = keys % CLASSES**order
            p = _find(level.keys, level.shares, own, 0.0) + _find(level.contexts, level.weights, own // CLASSES, 1.0) * p
        return p

    def scores(self, key: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of n-grams of each text and the sum of their log probabilities."""
        total = np.concatenate([[0.0], np.cumsum(self._logs[key], dtype=np.float64)])
        return np.diff(edges), np.diff(total[edges])


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which entries equal another entry of the same text."""
    key = hashes ^ (owner.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    order = np.argsort(key)
    same = np.concatenate([[False], key[order][1:] == key[order][:-1], [False]])
    out = np.zeros(len(key), bool)
    out[order] = same[1:] | same[:-1]
    return out


def _base_counts(chunk: Chunk) -> dict[str, np.ndarray]:
    rows = len(chunk.edges) - 1
    start, end, owner = chunk.words()
    per_text = lambda owners: np.bincount(owners, minlength=rows).astype(np.int64)
    sums = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[chunk.edges])
    in_word = ~SPACE[chunk.data]

    breaks = np.flatnonzero(chunk.data == 10)
    line_start = np.sort(np.concatenate([chunk.edges[:-1], breaks + 1]))
    line_end = np.sort(np.concatenate([breaks, chunk.edges[1:]]))
    worded = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_start, line_end = line_start[worded], line_end[worded]
    line_owner = np.searchsorted(chunk.edges, line_start, side="right") - 1
    line = chunk.hashes(line_start, line_end) ^ (line_owner.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    _, first = np.unique(line, return_index=True)

    window, whole = windows(chunk.hashes(start, end), owner, WINDOW)
    found = np.flatnonzero(whole)
    found = found[_repeats(owner[found], window[found])]
    cover = np.zeros(len(start) + 1, np.int64)
    np.add.at(cover, found, 1)
    np.add.at(cover, np.minimum(found + WINDOW, len(start)), -1)
    return {
        "n_words": per_text(owner),
        "word_chars": sums(in_word & ((chunk.data & 0xC0) != 0x80)),
        "n_symbols": sums(_SYMBOL[chunk.data]),
        "n_dup_lines": per_text(line_owner) - per_text(line_owner[first]),
        "n_repeat_words": per_text(owner[np.cumsum(cover)[:-1] > 0]),
    }


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

TRIM, REJECT = 3.0, 5.5
_SPREAD = 0.02


def _limits(center: str, ngrams: str, width: float) -> tuple[Column, Column]:
    """Lower and upper limit of the mean surprise per character around a language's center.

    A mean over n characters scatters by about 1/sqrt(n), besides a spread that texts of
    any length have, so the band narrows with the length of the text.
    """
    half = width * F.sqrt(_SPREAD**2 + 1 / F.greatest(F.col(ngrams), F.lit(1)))
    return F.col(center) - half, F.col(center) + half


def _centers(scores: DataFrame) -> DataFrame:
    """Median surprise per character of each language, to three decimals."""
    binned = (
        scores.where("ngrams > 0").groupBy("lang", F.round(F.try_divide(-F.col("log_p"), F.col("ngrams")), 3).alias("surprise"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return stored(binned.groupBy(F.col("lang").alias("_lang")).agg(F.expr("percentile(surprise, 0.5, n)").alias("_center")))


def count_ngrams(texts: DataFrame, model: NgramModel | None = None) -> NgramModel:
    """Count the n-grams of every whole text; at most CLASSES^ORDER counts reach the driver.

    Given an earlier model and a column ``_center``, texts far from their language's center
    are left out.
    """
    if model is not None:
        model = texts.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**ORDER, np.uint32)  # of one task
        for batch in batches:
            done = 0
            for (chunk,) in chunks(batch.column(0)):
                keys, edges = _ngrams(chunk)
                if model is not None:
                    n, log_p = model.value.scores(keys, edges)
                    center = batch.column(1)[done : done + len(n)].to_numpy(zero_copy_only=False).astype(float)
                    near = np.abs(-log_p / np.maximum(n, 1) - center) <= TRIM * np.sqrt(_SPREAD**2 + 1 / np.maximum(n, 1))
                    keys = keys[np.repeat(near, np.diff(edges))]
                    done += len(n)
                np.add.at(total, keys, np.uint32(1))  # of its own type: others are far slower
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen].astype(np.int64))], ["ngram", "n"])

    counts = texts.mapInArrow(count, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
    table = counts.toPandas().sort_values("ngram")
    return NgramModel(table["ngram"].to_numpy(np.int64), table["n"].to_numpy(np.int64))


def _scored(text: Column, model: NgramModel, spark: SparkSession, base: bool = True) -> Column:
    """Struct of the repetition counts (if ``base``), n-grams and log probability of a text."""
    model = spark.sparkContext.broadcast(model)
    names = [*(COUNTS if base else []), "ngrams"]

    def score(texts: pa.Array) -> pa.Array:
        parts = []
        for (chunk,) in chunks(texts):
            n, log_p = model.value.scores(*_ngrams(chunk))
            parts.append((_base_counts(chunk) if base else {}) | {"ngrams": n, "log_p": log_p})
        join = lambda name, kind: pa.array(np.concatenate([np.zeros(0, kind), *(p[name] for p in parts)]))
        return pa.StructArray.from_arrays([*(join(n, np.int64) for n in names), join("log_p", float)], [*names, "log_p"])

    # Called deterministic, it would run once more for every filter that Spark moves below it.
    return on_texts(score, ", ".join(f"{n} long" for n in names) + ", log_p double").asNondeterministic()(text)


def fit(docs: DataFrame) -> NgramModel:
    """Count all texts, then count again without those that the first model finds odd.

    The first model has learned the junk along with the prose; the second has not.
    """
    spark = docs.sparkSession
    first = count_ngrams(docs.select("text"))
    centers = _centers(docs.select("lang", _scored(F.col("text"), first, spark, base=False).alias("s")).select("lang", "s.*"))
    return count_ngrams(_with_center(docs, centers).select("text", "_center"), first)


def _with_center(docs: DataFrame, centers: DataFrame) -> DataFrame:
    return docs.join(centers, F.col("lang").eqNullSafe(F.col("_lang")), "left")


def _word_limits(scores: DataFrame) -> DataFrame:
    """Median surprise per word of each language, and how far one word strays from it.

    The distance is a median too, scaled to a standard deviation, so odd texts don't widen it.
    """
    scores = scores.where("words > 0").select("lang", "words", F.round("word_surprise", 3).alias("surprise"))
    middle = scores.groupBy(F.col("lang").alias("_word_lang")).agg(F.expr("percentile(surprise, 0.5)").alias("_word_center"))
    middle = stored(middle)
    far = F.round(F.abs(F.col("surprise") - F.col("_word_center")) * F.sqrt("words"), 2)
    same = F.col("lang").eqNullSafe(F.col("_word_lang"))
    return stored(
        scores.join(middle, same).groupBy("_word_lang", "_word_center", far.alias("far")).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("_word_lang", "_word_center").agg((1.4826 * F.expr("percentile(far, 0.5, n)")).alias("_word_scatter"))
    )


def _judged(docs: DataFrame) -> DataFrame:
    """``docs`` with its text replaced by the hash of it, and with counts, limits and verdict."""
    spark = docs.sparkSession
    text_hash = F.xxhash64("text").alias("text_hash")
    model = fit(docs)
    scores = docs.select(*(c for c in docs.columns if c != "text"), text_hash, _scored(F.col("text"), model, spark).alias("s"))
    scores = scores.select(*(c for c in scores.columns if c != "s"), "s.*")
    scores = stored(scores.join(word_surprise(docs.select("text", text_hash)), "text_hash", "left"))
    low, high = _limits("_center", "ngrams", REJECT)
    word_limit = F.col("_word_center") + REJECT * F.sqrt(_SPREAD**2 + F.greatest(F.col("_word_scatter"), F.lit(1)) ** 2 / F.greatest("words", F.lit(1)))
    surprise = F.try_divide(-F.col("log_p"), F.col("ngrams"))
    usual = surprise.between(low, high) & ((F.col("words") == 0) | (F.col("word_surprise") <= word_limit))
    return (
        _with_center(scores, _centers(scores))
        .join(_word_limits(scores), F.col("lang").eqNullSafe(F.col("_word_lang")), "left")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(False)))
        .withColumns({"perplexity": F.exp(surprise), "lower_limit": F.exp(low), "upper_limit": F.exp(high)})
        .withColumns({"word_perplexity": F.exp("word_surprise"), "word_limit": F.exp(word_limit)})
    )


def judge(docs: DataFrame) -> DataFrame:
    """One row per document with its repetition counts, perplexities, limits and verdict.

    ``docs`` needs doc_id, text and lang; other columns are ignored. A null text counts as
    empty, and a null language is a language of its own. ``base_failed`` marks texts of
    fewer than 10 words or with over 20 percent of their words in repeated five-word
    windows. ``kept`` asks besides that the perplexity of the characters lie within the
    language's limits, and that of the words below its limit. Repeated rows are judged alike.
    """
    return _judged(docs.select("doc_id", "text", "lang")).select(
        "doc_id", *COUNTS, "base_failed", "kept", "perplexity", "lower_limit", "upper_limit", "word_perplexity", "word_limit"
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns."""
    bad = _judged(docs.select("text", "lang")).where(~F.col("kept")).select(F.col("text_hash").alias("_bad_text"), F.col("lang").alias("_bad_lang"))
    same = (F.xxhash64("text") == F.col("_bad_text")) & F.col("lang").eqNullSafe(F.col("_bad_lang"))
    bad = stored(bad.distinct())
    some, others = split_by_keys(docs, F.xxhash64("text"), bad.select("_bad_text"))
    return others.unionByName(some.join(bad, same, "left_anti"))


def quality_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return judge(documents(spark, source_dir))

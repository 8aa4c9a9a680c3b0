"""Toxicity by a chain of linear classifiers.

The chain predicts kinds of abuse one after the other and ends with toxicity as such. Every
link sees the words of a text and the probabilities of the links before it. In training,
those probabilities come from models that did not see the document (out-of-fold), so that a
link learns how far to trust the ones before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.storage import documents, on_texts, stored, table
from wardlake.llm.words import Chunk, chunks

#: A toxic document that holds one of these words is an example of the category.
CATEGORIES = {
    "insult": ["idiot", "moron", "loser", "clown", "scum", "stupid"],
    "contempt": ["worthless", "trash", "disgusting", "pathetic"],
}
CHAIN = [*CATEGORIES, "toxic"]

#: Labelled documents used for training, at most, and word features kept.
SAMPLE = 20000
FEATURES = 300
FOLDS = 5
#: Lengths of word beginnings that count as features besides whole words.
PREFIXES = (4, 5)

_NO_LETTER = np.ones(256, bool)
_NO_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and of their beginnings, with text numbers."""
    start, end, owner = chunk.words(_NO_LETTER)
    ends = [end, *(np.minimum(start + n, end) for n in PREFIXES)]
    return np.concatenate([chunk.hashes(start, e) for e in ends]), np.tile(owner, len(ends))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each feature occurs."""
    for batch in batches:
        done = 0
        for (chunk,) in chunks(batch.column(0), lower=True):
            rows = len(chunk.edges) - 1
            toxic = batch.column(1)[done : done + rows].to_numpy(zero_copy_only=False).astype(np.int64)
            keys, owner = _features(chunk)
            order = np.lexsort((owner, keys))
            keys, owner = keys[order], owner[order]
            first = np.concatenate([[True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])])[: len(keys)]
            features, place = np.unique(keys[first], return_inverse=True)
            n, bad = np.bincount(place, minlength=len(features)), np.bincount(place, toxic[owner[first]], len(features))
            yield pa.RecordBatch.from_arrays([pa.array(features.view(np.int64)), pa.array(n), pa.array(bad.astype(np.int64))], ["feature", "n", "toxic"])
            done += rows


def _present(chunk: Chunk, selected: np.ndarray) -> np.ndarray:
    """Which of the selected features (sorted hashes) each text has."""
    keys, owner = _features(chunk)
    at = np.minimum(np.searchsorted(selected, keys), len(selected) - 1)
    hit = selected[at] == keys
    out = np.zeros((len(chunk.edges) - 1, len(selected)), np.float32)
    out[owner[hit], at[hit]] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Logistic regression with a constant last column in ``x``, by accelerated gradient steps."""
    weights, ahead = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    step = 4 / max(1.0, float((x**2).sum(axis=1).mean()))
    for i in range(rounds):
        slope = x.T @ (_sigmoid(x @ ahead) - y) / max(1, len(y)) + 1e-4 * ahead
        moved = ahead - step * slope
        ahead = moved + i / (i + 3) * (moved - weights)
        weights = moved
    return weights


class Chain:
    """The links' weights: on the features, on the links before, and a constant."""

    def __init__(self, selected: np.ndarray, x: np.ndarray, labels: np.ndarray):
        self.selected, self.links = selected, []
        folds = np.arange(len(x)) % FOLDS
        x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
        for y in labels.T:
            self.links.append(fit_linear(x, y))
            held_out = np.zeros(len(x))
            for fold in range(FOLDS):
                out = folds == fold
                held_out[out] = _sigmoid(x[out] @ fit_linear(x[~out], y[~out]))
            x = np.insert(x, x.shape[1] - 1, held_out, axis=1)

    def probabilities(self, chunk: Chunk) -> np.ndarray:
        x = _present(chunk, self.selected)
        x = np.concatenate([x, np.ones((len(x), 1), np.float32)], axis=1)
        for link in self.links:
            x = np.insert(x, x.shape[1] - 1, _sigmoid(x @ link), axis=1)
        return x[:, len(self.selected) : -1]


def train(docs: DataFrame, labels: DataFrame) -> Chain:
    """Train on up to SAMPLE documents of ``labels`` (doc_id, toxic), chosen by hash.

    Rows without label are passed over. Without any labelled document every text gets
    probability one half.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = stored(known.orderBy(F.xxhash64("doc_id")).limit(SAMPLE))
    sample = stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(known, "doc_id"))
    # Weighted log odds of a feature in toxic texts, for features of five texts or more.
    total = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    counts = sample.select("text", "toxic").mapInArrow(_count, "feature long, n long, toxic long").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    expected = F.col("n") * total[0] / max(1, total[1])
    gain = F.abs(F.col("toxic") - expected) / F.sqrt(expected + 1)
    best = counts.where("n >= 5").orderBy(gain.desc(), "feature").limit(FEATURES).toPandas()
    selected = np.sort(best["feature"].to_numpy(np.int64).view(np.uint64)) if len(best) else np.zeros(1, np.uint64)

    def present(texts: pa.Array) -> pa.Array:
        rows = [np.packbits(_present(chunk, selected).astype(bool), axis=1) for (chunk,) in chunks(texts, lower=True)]
        return pa.array([bits.tobytes() for part in rows for bits in part], pa.binary())

    examples = [((F.col("toxic") == 1) & F.col("text").rlike(rf"(?i)\b({'|'.join(words)})\b")).cast("int").alias(name) for name, words in CATEGORIES.items()]
    rows = sample.select("doc_id", on_texts(present, "binary")("text").alias("bits"), *examples, "toxic").toPandas().sort_values("doc_id")
    bits = np.frombuffer(b"".join(rows["bits"]), np.uint8).reshape(len(rows), -(-len(selected) // 8))
    x = np.unpackbits(bits, axis=1, count=len(selected)).astype(np.float32)
    return Chain(selected, x, rows[CHAIN].to_numpy(float).reshape(len(rows), len(CHAIN)))


def score(docs: DataFrame, chain: Chain) -> DataFrame:
    """One row per row of ``docs``: doc_id, the probability of every link, and the verdict.

    ``docs`` needs doc_id and text; other columns are ignored. A null text counts as empty.
    """
    chain = docs.sparkSession.sparkContext.broadcast(chain)

    def probabilities(texts: pa.Array) -> pa.Array:
        parts = [chain.value.probabilities(chunk) for (chunk,) in chunks(texts, lower=True)]
        found = np.concatenate([np.zeros((0, len(CHAIN))), *parts])
        return pa.StructArray.from_arrays([pa.array(column) for column in found.T.copy()], CHAIN)

    found = on_texts(probabilities, ", ".join(f"{name} double" for name in CHAIN))("text")
    scored = docs.select("doc_id", found.alias("p"))
    return scored.select("doc_id", *(F.col(f"p.{name}").alias(f"p_{name}") for name in CHAIN), (F.col("p.toxic") > 0.5).alias("toxic"))


def toxicity_query(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = documents(spark, source_dir)
    return score(docs, train(docs, table(spark, source_dir, "labels")))

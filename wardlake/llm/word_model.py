"""How surprising the words of a text are after one another, judged by all texts of a corpus.

A modified Kneser-Ney model of word pairs, counted over every whole text. The most frequent
words have numbers of their own; the others share one, as their spelling is judged elsewhere.
A pair counts once for every different word before it, so a text that was copied a thousand
times makes its own words no likelier. For the same reason the place that is judged is left
out of the counts that judge it.

The pairs grow with the corpus, so they never come together: each task holds all
occurrences of a share of the pairs, counts them, and returns what they add to each text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardlake.llm.groups import starts
from wardlake.llm.words import SPACE, Chunk, chunks, mix

#: Words with a number of their own; two more numbers stand for all others and a text's edge.
FREQUENT = (1 << 16) - 2
OTHER, EDGE = FREQUENT, FREQUENT + 1

#: Words that a task gathers before it hands them on, and places of pairs in one task.
GATHERED, PLACES = 1 << 20, 1 << 22

#: Log probabilities are added as whole numbers, so their sum doesn't depend on the order.
UNIT = 1e-4

#: Words are told apart by the upper 44 bits of their hash, so that the rest can hold a place.
PLACE_BITS = np.uint64(20)

_BETWEEN = SPACE.copy()
_BETWEEN[[c for c in range(33, 127) if not chr(c).isalnum()]] = True


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and from 3 on."""
    n1, n2, n3, n4 = (max(1, int(n)) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 0.9, 1.8, 2.7])


def _packed(values: np.ndarray) -> bytes:
    """Compressed numbers of 64 bits, with the bytes of equal weight side by side."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    planes = pa.decompress(data, size * 8, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _merged(words: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word once, in order, with the sum of its counts."""
    order = np.argsort(words)
    start, _ = starts(words[order]) if len(words) else (np.zeros(0, int), None)
    return words[order][start], np.add.reduceat(n[order], start) if len(start) else n


def frequent_words(texts: DataFrame) -> tuple[np.ndarray, int]:
    """The most frequent words, the most frequent first, and the number of all words.

    Every task counts the words of its texts; tasks then add up the counts of a range of
    hashes each, and only the most frequent of all reach the driver.
    """
    parts = texts.sparkSession.sparkContext.defaultParallelism

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, n, waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), []
        for batch in batches:
            for (chunk,) in chunks(batch.column(0), lower=True):
                waiting.append(chunk.hashes(*chunk.words(_BETWEEN)[:2]) >> PLACE_BITS)
                if sum(map(len, waiting)) >= GATHERED:
                    words, n, waiting = *add(words, n, waiting), []
        words, n = add(words, n, waiting)
        edges = np.searchsorted(words * np.uint64(parts) >> np.uint64(44), np.arange(parts + 1))
        rows = [(i, int(b - a), _packed(np.diff(words[a:b], prepend=np.uint64(0))), _packed(n[a:b])) for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["part", "size", "words", "n"])

    def add(words: np.ndarray, n: np.ndarray, waiting: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        new = np.sort(np.concatenate([np.zeros(0, np.uint64), *waiting]))
        if not len(new):
            return words, n
        start, size = starts(new)
        return _merged(np.concatenate([words, new[start]]), np.concatenate([n, size]))

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                more = np.cumsum(_unpacked(row["words"], row["size"]), dtype=np.uint64), _unpacked(row["n"], row["size"]).view(np.int64)
                words, n = _merged(np.concatenate([words, more[0]]), np.concatenate([n, more[1]]))
        best = np.lexsort((words, -n))[:FREQUENT]
        yield pa.RecordBatch.from_arrays([pa.array(words[best].view(np.int64)), pa.array(n[best]), pa.array(np.full(len(best), n.sum()))], ["word", "n", "whole"])

    counts = texts.mapInArrow(count, "part long, size long, words binary, n binary").repartitionById(parts, F.col("part").cast("int"))
    found = counts.mapInArrow(top, "word long, n long, whole long").withColumn("part", F.spark_partition_id())
    table = found.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    # A part without any of these words has few words anyway.
    return table["word"].to_numpy(np.int64).view(np.uint64), int(table.drop_duplicates("part")["whole"].sum())


def _numbers(hashes: np.ndarray, known: np.ndarray, number: np.ndarray) -> np.ndarray:
    """The number of each word; ``known`` is sorted. Looking words up in order is faster."""
    out = np.full(len(hashes), OTHER, np.uint64)
    step = 1 << int(PLACE_BITS)
    for low in range(0, len(hashes) if len(known) else 0, step):
        part = hashes[low : low + step] >> PLACE_BITS << PLACE_BITS
        part = np.sort(part | np.arange(len(part), dtype=np.uint64))
        word, place = part >> PLACE_BITS, (part & np.uint64(step - 1)).astype(np.int64)
        at = np.minimum(np.searchsorted(known, word), len(known) - 1)
        out[low + place] = np.where(known[at] == word, number[at], np.uint64(OTHER))
    return out


def _places(chunk: Chunk, known: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word its pair, followed by the word before the pair, in 16 bits each, and its text."""
    start, end, owner = chunk.words(_BETWEEN)
    word = _numbers(chunk.hashes(start, end), known, number)
    before = [np.full(len(word), EDGE, np.uint64) for _ in range(2)]
    for j, out in enumerate(before, 1):
        same = owner[j:] == owner[:-j]
        out[j:][same] = word[:-j][same]
    return before[0] << np.uint64(32) | word << np.uint64(16) | before[1], owner


def _share_out(texts: DataFrame, words: np.ndarray, parts: int) -> DataFrame:
    """All places of each pair in one part, in blocks of texts whose hashes stand in part 0."""
    order = np.argsort(words)
    lookup = texts.sparkSession.sparkContext.broadcast((words[order], order.astype(np.uint64)))

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, block = TaskContext.get().partitionId(), 0
        places, sizes, hashes = [], [], []
        for batch in batches:
            done = 0
            for (chunk,) in chunks(batch.column(0), lower=True):
                place, owner = _places(chunk, *lookup.value)
                rows = len(chunk.edges) - 1
                places.append(place)
                sizes.append(np.bincount(owner, minlength=rows))
                hashes.append(batch.column(1)[done : done + rows].to_numpy())
                done += rows
                if sum(map(len, places)) >= GATHERED:
                    yield shared(task << 32 | block, places, sizes, hashes)
                    places, sizes, hashes, block = [], [], [], block + 1
        if sizes:
            yield shared(task << 32 | block, places, sizes, hashes)

    def shared(block: int, places: list, sizes: list, hashes: list) -> pa.RecordBatch:
        place, size = np.concatenate(places), np.concatenate(sizes)
        owner = np.repeat(np.arange(len(size)), size)
        part = (mix(place >> np.uint64(16)) % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.int64)
        order = np.argsort(part, kind="stable")
        edges = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])
        texts = np.stack([np.concatenate(hashes), size]).tobytes()
        rows = []
        for i in range(parts):
            mine = order[edges[i] : edges[i + 1]]
            if len(mine) or not i:
                in_text = np.bincount(owner[mine], minlength=len(size))
                rows.append((i, block, len(mine), len(size), _packed(place[mine]), _packed(in_text), None if i else texts))
        kinds = [pa.int32(), *[pa.int64()] * 3, *[pa.binary()] * 3]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)

    names = ["part", "block", "n_places", "n_texts", "places", "sizes", "texts"]
    schema = "part int, block long, n_places long, n_texts long, places binary, sizes binary, texts binary"
    return texts.mapInArrow(share, schema).repartitionById(parts, F.col("part"))


def _different(places: Iterable[np.ndarray]) -> np.ndarray:
    """The different places in order.

    Repeated ones go each time a task has gathered a number of them, so a pair that is very
    frequent takes no more memory than others.
    """
    found, waiting, size = np.zeros(0, np.uint64), [], 0
    for more in places:
        waiting.append(more)
        size += len(more)
        if size >= GATHERED:
            found, waiting, size = _distinct([found, *waiting]), [], 0
    return _distinct([found, *waiting])


def _distinct(parts: list[np.ndarray]) -> np.ndarray:
    out = np.concatenate(parts)
    out.sort()
    return out[np.concatenate([[True], out[1:] != out[:-1]])] if len(out) else out


def _pair_counts(places: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs in order, and before each how many different words stand."""
    pair = _different(places)
    if not len(pair):
        return pair, np.zeros(0, np.int64)
    pair >>= np.uint64(16)
    start, n = starts(pair)
    return pair[start], n


@dataclass
class PairModel:
    """What is known of single words; the counts of the pairs stay where they are."""

    taken: np.ndarray  #: discounts by count
    total: np.ndarray  #: counts of all pairs that begin with a word
    rest: np.ndarray  #: share of these left to words that never followed it
    alone: np.ndarray  #: probability of a word after any other

    @classmethod
    def of(cls, sums: np.ndarray) -> PairModel:
        taken = discounts(*sums[5, :4])
        total = np.maximum(sums[0], 1)
        return cls(taken, total, np.where(sums[0] > 0, taken[1:] @ sums[1:4] / total, 1.0), sums[4] / max(1, sums[4].sum()))

    @staticmethod
    def sums(places: Iterable[np.ndarray]) -> np.ndarray:
        """Rows: total; pairs with a count of 1, 2 and more by first word; pairs by last word;
        pairs with a count of 1, 2, 3 and 4."""
        pair, n = _pair_counts(places)
        first, last = (pair >> np.uint64(16)).astype(np.int64), (pair & np.uint64(0xFFFF)).astype(np.int64)
        by = lambda word, weights=None: np.bincount(word, weights, 1 << 16).astype(np.int64)
        out = [by(first, n), by(first[n == 1]), by(first[n == 2]), by(first[n > 2]), by(last), np.zeros(1 << 16, np.int64)]
        out[5][:4] = [(n == i).sum() for i in (1, 2, 3, 4)]
        return np.stack(out)

    def log_p(self, places: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The different pairs in order, and the log probability, in units, of the word that
        ends each, by all places but the one that is judged."""
        pair, n = _pair_counts(places)
        out = np.empty(len(pair), np.int32)
        for low in range(0, len(pair), GATHERED):
            part = slice(low, low + GATHERED)
            first, last = (pair[part] >> np.uint64(16)).astype(np.int64), (pair[part] & np.uint64(0xFFFF)).astype(np.int64)
            others = n[part] - 1
            seen = np.maximum(others - self.taken[np.minimum(others, 3)], 0) / self.total[first]
            out[part] = np.round(np.log(seen + self.rest[first] * self.alone[last]) / UNIT)
        return pair, out


def _looked_up(places: np.ndarray, pair: np.ndarray, log_p: np.ndarray) -> np.ndarray:
    """The log probability at each place. Looking pairs up in order is faster."""
    order = np.argsort(places)
    out = np.empty(len(places), np.int64)
    out[order] = log_p[np.searchsorted(pair, places[order] >> np.uint64(16))]
    return out


def word_surprise(texts: DataFrame) -> DataFrame:
    """``text_hash``, number of words and their mean surprise, once for each different text.

    ``texts`` has a text column and its ``xxhash64``, in this order.
    """
    spark = texts.sparkSession
    words, n = frequent_words(texts)
    parts = max(spark.sparkContext.defaultParallelism, -(-n // PLACES))
    shared = _share_out(texts, words, parts).rdd  # both passes read what was shuffled once

    def places(rows: Iterable[Row]) -> Iterator[np.ndarray]:
        return (_unpacked(r.places, r.n_places) for r in rows)

    def count(rows: Iterator[Row]) -> Iterator[tuple[int, np.ndarray]]:
        return enumerate(np.split(PairModel.sums(places(rows)), 64, axis=1))

    sums = dict(shared.mapPartitions(count).reduceByKey(np.add, 64).collect())
    model = spark.sparkContext.broadcast(PairModel.of(np.concatenate([sums[i] for i in range(64)], axis=1)))

    def score(rows: Iterator[Row]) -> Iterator[tuple]:
        rows = list(rows)  # still compressed
        known = model.value.log_p(places(rows))
        for row in rows:
            ends = np.concatenate([[0], np.cumsum(_unpacked(row.sizes, row.n_texts).view(np.int64))])
            total = np.concatenate([[0], np.cumsum(_looked_up(_unpacked(row.places, row.n_places), *known))])
            yield row.block, (row.texts, row.n_texts, _packed(-np.diff(total[ends])))

    def per_text(item: tuple) -> Iterator[tuple]:
        parts = list(item[1])
        hashes, size = np.frombuffer(next(texts for texts, *_ in parts if texts), np.int64).reshape(2, -1)
        surprise = sum(_unpacked(packed, n).view(np.int64) for _, n, packed in parts)
        return zip(hashes.tolist(), size.tolist(), (surprise * UNIT / np.maximum(size, 1)).tolist(), strict=True)

    scored = shared.mapPartitions(score).groupByKey(parts).flatMap(per_text)
    return spark.createDataFrame(scored, "text_hash long, words long, word_surprise double").dropDuplicates(["text_hash"])

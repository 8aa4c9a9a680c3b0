"""Packing documents into training batches with little padding.

Documents are padded to the upper length of their bucket. The bucket limits come from
dynamic programming over the global histogram of lengths, which finds the limits with the
least padding of all. Inside a bucket, documents form batches that fill a token budget.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.llm.storage import documents, on_texts, stored

BUCKETS = 16
BATCH_TOKENS = 1 << 19
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Lengths are rounded up to this many steps between a power of two and the next.
STEPS = 64
#: Documents numbered by one task.
CHUNK = 5000

_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _encoding(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding("documents", pat_str=_PATTERN, mergeable_ranks=ranks.value, special_tokens={})


def count_tokens(spark: SparkSession, text: Column, vocabulary: str | None = None) -> Column:
    """Number of tokens of a text; ``vocabulary`` is a file of ranks, by default the
    multilingual one in the folder that TOKENIZER_DIR names. Null has no tokens."""
    ranks = spark.sparkContext.broadcast(read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))

    def count(texts: pa.Array) -> pa.Array:
        encode = _encoding(ranks).encode_ordinary
        return pa.array([len(encode(t.as_py() or "")) for t in texts], pa.int64())

    return on_texts(count, "long")(text)


def rounded(length: Column) -> Column:
    """The length, rounded up to one of STEPS values per doubling."""
    step = F.greatest(F.lit(1), F.pow(2, F.floor(F.log2(F.greatest(length, F.lit(1)))) - int(np.log2(STEPS))))
    return (F.ceil(length / step) * step).cast("long")


def best_limits(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper limits of at most ``buckets`` buckets with the least padding.

    ``lengths`` ascend. cost[j] is the least padded size of the first j lengths with the
    buckets so far; each round allows one bucket more.
    """
    before = np.concatenate([[0], np.cumsum(counts)])
    n = len(lengths)
    # padded[i, j]: tokens when lengths i to j share a bucket.
    padded = (before[None, 1:] - before[:-1, None]) * lengths[None, :].astype(float)
    padded[np.tril_indices(n, -1)] = np.inf
    cost, choices = np.concatenate([[0.0], np.full(n, np.inf)]), []
    for _ in range(min(buckets, n)):
        total = cost[:-1, None] + padded
        start = total.argmin(axis=0)
        choices.append(start)
        cost = np.concatenate([[0.0], total[start, np.arange(n)]])
    limits, j = [], n
    for start in reversed(choices):
        if j == 0:
            break
        limits.append(int(lengths[j - 1]))
        j = start[j - 1]
    return limits[::-1]


def pack(docs: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, bucket, padded_tokens, batch, slot.

    ``docs`` needs doc_id and text; other columns are ignored. All batches of a bucket but
    the last hold as many documents as the budget allows at the bucket's length, at least
    one. Repeated rows are packed one by one. Texts without tokens, null ones included, need
    no place in a batch: their bucket, batch and slot are null.
    """
    sized = docs.select("doc_id", count_tokens(docs.sparkSession, F.col("text"), vocabulary).alias("n_tokens"))
    # A stored row number tells repeated rows apart; it stays as it is once written.
    sized = stored(sized.withColumn("row", F.monotonically_increasing_id()).withColumn("length", rounded(F.col("n_tokens"))))
    # STEPS rows per doubling of the length at most.
    histogram = sized.where("n_tokens > 0").groupBy("length").count().toPandas().sort_values("length")
    limits = best_limits(histogram["length"].to_numpy(), histogram["count"].to_numpy(), buckets) if len(histogram) else []
    edges = F.array(*map(F.lit, limits)).cast("array<bigint>")
    bucket = F.when(F.col("n_tokens") > 0, F.size(F.filter(edges, lambda limit: limit < F.col("length"))))
    placed = sized.withColumn("bucket", bucket).withColumn("padded_tokens", F.get(edges, F.col("bucket")))

    filled = placed.where("bucket is not null")
    chunks = max(1, -(-int(histogram["count"].sum()) // CHUNK))
    filled = filled.withColumn("chunk", F.pmod(F.xxhash64("row"), F.lit(chunks)))
    sizes = filled.groupBy("bucket", "chunk").count()
    before = F.sum("count").over(Window.partitionBy("bucket").orderBy("chunk")) - F.col("count")
    offsets = stored(sizes.select("bucket", "chunk", before.alias("before")))
    number = F.row_number().over(Window.partitionBy("bucket", "chunk").orderBy("row")) - 1
    numbered = filled.withColumn("number", number).join(offsets, ["bucket", "chunk"])
    place = F.col("number") + F.col("before")
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_tokens")))
    out = ["doc_id", "n_tokens", "bucket", "padded_tokens"]
    packed = numbered.select(*out, F.floor(place / room).alias("batch"), (place % room).alias("slot"))
    empty = placed.where("bucket is null").select(*out, F.lit(None).cast("long").alias("batch"), F.lit(None).cast("long").alias("slot"))
    return packed.unionByName(empty)


def packing_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return pack(documents(spark, source_dir))

"""Exact deduplication that keeps frequent texts out of the shuffle.

Texts are compared by the SHA-256 digest of their normalised form. Misra-Gries summaries,
one per task, find every digest that holds a fixed share of the rows. The verified winner of
each of these is sent to all tasks, which resolve its copies in place. Only the remaining
digests, none of them frequent, are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.llm.storage import documents, numbered, stored, without

#: Digests on more than one in SHARE rows are found for certain.
SHARE = 500


def digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z in lower case; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), 256)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Misra-Gries counters of one task: at most 2 * SHARE digests, each undercounted by at
    most the number of rows over 2 * SHARE."""
    counters: Counter = Counter()
    for batch in batches:
        counters.update(batch.column(0).to_pylist())
        if len(counters) > 2 * SHARE:
            least = sorted(counters.values(), reverse=True)[2 * SHARE]
            counters = Counter({k: n - least for k, n in counters.items() if n > least})
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(counters), pa.binary()), pa.array(list(counters.values()), pa.int64())], ["digest", "n"]
    )


def frequent(rows: DataFrame) -> DataFrame:
    """Digests that may hold over 1/SHARE of the rows: all that do, and at most 2 * SHARE."""
    least = rows.count() / (2 * SHARE)
    return (
        rows.select("digest").mapInArrow(_summaries, "digest binary, n long")
        .groupBy("digest").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("digest")
    )


def group_copies(docs: DataFrame) -> DataFrame:
    """One row per document: the document that stays for its text and how many share the text.

    ``docs`` needs doc_id and text; other columns are ignored. Of equal texts the largest
    doc_id stays; a null doc_id is the smallest. Rows that repeat both doc_id and text count
    in ``group_size`` and share one verdict.
    """
    rows = stored(docs.select("doc_id", F.unhex(digest(F.col("text"))).alias("digest")))
    best = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    # At most 2 * SHARE digests of 32 bytes, so both broadcasts are small at any input size.
    candidates = F.broadcast(stored(frequent(rows)))
    winners = stored(rows.join(candidates, "digest").groupBy("digest").agg(*best))
    marked = rows.join(F.broadcast(winners), "digest", "left")
    heavy = marked.where("group_size is not null")
    same = Window.partitionBy("digest")
    light = marked.where("group_size is null").select(
        "digest", "doc_id", F.max("doc_id").over(same).alias("keep_id"), F.count(F.lit(1)).over(same).alias("group_size")
    )
    return heavy.select(*light.columns).unionByName(light).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each text, the one with the largest doc_id, with all its columns.

    Rows are told apart by their number, so ids may be missing or repeated.
    """
    rows = numbered(docs)
    groups = group_copies(rows.select(F.struct("doc_id", "_row").alias("doc_id"), "text"))
    dropped = stored(groups.where("not kept").select("doc_id._row"))
    return without(rows, dropped, "_row").select(*docs.columns)


def exact_dedup_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return group_copies(documents(spark, source_dir))

"""Intermediate results written to the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import wardlake
from wardlake.sources.lakehouse import shared_dir


#: Texts in an Arrow batch.
BATCH = 500

#: Words of 64 bits in a table of marks, at most, and keys for each word below that.
MARK_WORDS, KEYS_PER_WORD = 1 << 18, 2

_shipped: set[str] = set()


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table, and let the Python workers of all executors import this package."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        root = Path(wardlake.__file__).parent
        archive = f"{tempfile.mkdtemp(prefix='wardlake-')}/wardlake.zip"
        with ZipFile(archive, "w") as out:
            for path in root.rglob("*.py"):
                out.write(path, path.relative_to(root.parent))
        context.addPyFile(archive)
        _shipped.add(context.applicationId)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "documents")


def on_texts(function: Callable, returns: str) -> Callable:
    """An Arrow function over whole texts, for use in a column expression.

    Texts can be long, so the session hands them to Python a few hundred at a time.
    """
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH)
    return F.arrow_udf(function, returns)


def sample_texts(df: DataFrame, column: str, size: int) -> DataFrame:
    """``size`` different texts of a column, or all if there are fewer, stored.

    They are those with the smallest hashes, so no task gathers whole texts to sort them.
    """
    texts = df.where(F.col(column).isNotNull()).select(column, F.xxhash64(column).alias("hash"))
    last = texts.select("hash").distinct().orderBy("hash").limit(size).agg(F.max("hash")).first()[0]
    return stored(texts.where(F.col("hash") <= F.lit(last).cast("long")).dropDuplicates(["hash"]).select(column))


def numbered(df: DataFrame) -> DataFrame:
    """``df``, stored with a number ``_row`` that tells apart rows without id or with the same."""
    return stored(df.withColumn("_row", F.monotonically_increasing_id()))


def split_by_keys(rows: DataFrame, value: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose value may be one of the keys, and those whose value surely isn't.

    A join with the keys then has to shuffle only the first part, not every text. Each key
    marks one bit by its hash. The marks go to all tasks, so their number is bounded: with very
    many keys the first part gets larger, up to all rows. ``keys`` has one column, of the type
    of ``value``.
    """
    words = min(MARK_WORDS, keys.count() // KEYS_PER_WORD + 1)

    def place(hash: Column) -> tuple[Column, Column]:
        return F.pmod(hash, F.lit(words)), F.shiftrightunsigned(hash, 58).cast("int")

    word, bit = place(F.xxhash64(keys.columns[0]))
    marks = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bit"))).alias("_marks")
    )
    word, bit = place(F.xxhash64(value))
    marked = rows.withColumns({"_at": word, "_bit": bit}).join(F.broadcast(marks), F.col("_at") == F.col("_word"), "left")
    found = F.coalesce(F.getbit("_marks", F.col("_bit")), F.lit(0)) == 1
    return marked.where(found).select(*rows.columns), marked.where(~found).select(*rows.columns)


def without(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` isn't in the column of that name of ``keys``."""
    some, others = split_by_keys(rows, F.col(key), keys.select(key))
    return others.unionByName(some.join(keys, key, "left_anti"))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the folder of ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation, and Spark
    knows the true size of the table, so it broadcasts it in joins only when it is small.
    """
    path = f"{shared_dir(df.sparkSession)}/wardlake-llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

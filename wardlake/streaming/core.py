"""Building blocks for the streaming jobs: folder sources and exactly-once batch logs.

Exports arrive as files in folders. Each folder is read as a stream with a declared
schema (no inference), and progress is kept in a checkpoint folder, so a restarted query
resumes after the last committed micro-batch.

Results are written by ``foreachBatch`` into a :class:`BatchLog`, which holds every
micro-batch exactly once, replays included, and merges old batches as the stream goes on.
Queries that keep a running aggregate log per-batch partial aggregates and merge them when
read, so rows arriving late are never dropped.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.lakehouse import matching_paths

#: Partition column of a log: first batch, last batch and writing time of a folder's rows.
SPAN = "batches"

#: Batches that a log keeps apart before it merges them.
MERGE_AFTER = 16

#: Log folders written by this process, the only ones that it deletes.
_written: set[str] = set()


def text_schema(columns) -> T.StructType:
    """A schema of text columns with the given names, in order."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def folder_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder of export files as a stream with a declared schema.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each micro-batch.
    Subfolders are read too, so each delivery may be a folder of its own.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("recursiveFileLookup", True)
    if fmt == "csv":
        reader = reader.option("header", True).option("quote", '"').option("escape", '"')
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


class BatchLog:
    """A Parquet folder holding each micro-batch's rows once, in a bounded number of files.

    Every write goes to a folder of its own, named after the batches whose rows it holds, and
    counts once Spark has marked it complete. A batch that is replayed after a failure gets a
    newer folder, which is read instead of the former. When ``merge_after`` single batches have
    gathered, they become one folder, and when as many of those have, everything does. So a log
    has at most ``2 * merge_after + 2`` folders that count, however long the stream runs, and a
    row is rewritten once in ``merge_after`` batches at most. A merge that is stopped leaves the
    folders it read, which go on counting.

    ``combine`` merges the rows of several batches into fewer with the same columns; without it
    they are kept as they are. The schema of the rows, partition columns included, is declared,
    so a log without rows can be read.

    What a merge has replaced stays until the next merge, for those who are still reading it.
    Then this process deletes the folders that it has written itself. Those that an earlier
    process left behind are no longer read and can be deleted by hand.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | T.StructType,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: tuple[str, ...] = (),
        merge_after: int = MERGE_AFTER,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.combine = combine or (lambda rows: rows)
        self.partition_by = partition_by
        self.merge_after = max(merge_after, 2)

    def _folders(self) -> tuple[list[tuple[int, int, str]], list[str]]:
        """(first batch, last batch, path) of the folders that count, in order, and the other
        complete folders, whose rows others hold by now."""
        found = []
        for marker in matching_paths(self.spark, f"{self.path}/{SPAN}=*/_SUCCESS"):
            folder = marker.getParent()
            first, last, written = map(int, folder.getName().split("=")[1].split("-"))
            found.append((first, -last, -written, folder.toString()))
        live, replaced, reached = [], [], -1
        for first, last, _, folder in sorted(found):  # the widest and newest come first
            if first > reached:
                live.append((first, -last, folder))
                reached = -last
            else:
                replaced.append(folder)
        return live, replaced

    def _store(self, rows: DataFrame, first: int, last: int) -> None:
        folder = f"{self.path}/{SPAN}={first:012d}-{last:012d}-{time.time_ns():020d}"
        rows.write.partitionBy(*self.partition_by).parquet(folder)
        _written.add(folder.rsplit("/", 1)[1])

    def _load(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        schema = T.StructType([*self.schema.fields, T.StructField(SPAN, T.StringType())])
        rows = self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders)
        return rows.select(*self.schema.names)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store one batch's rows, after merging old batches if enough have gathered.

        Only the last batch can be replayed, so only earlier ones are merged. An id that was
        merged already comes from a stream that lost its checkpoint, and is an error.
        """
        live, _ = self._folders()
        if any(first < last and batch_id <= last for first, last, _ in live):
            raise ValueError(f"batch {batch_id} is already merged into {self.path}; the checkpoint is not the one of this log")
        self.merge(before=batch_id)
        self._store(rows, batch_id, batch_id)

    def merge(self, before: int) -> None:
        """Merge batches older than ``before`` if there are enough of them."""
        live, replaced = self._folders()
        old = [folder for folder in live if folder[1] < before]
        single = [folder for folder in old if folder[0] == folder[1]]
        if len(single) < self.merge_after:
            return
        self._delete(replaced)
        merged = len(old) - len(single)
        chosen = old if merged >= self.merge_after else old[merged:]
        rows = self.combine(self._load([folder for *_, folder in chosen]))
        # Evens out the sizes of the files: small ones are joined and large ones are split.
        self._store(rows.hint("rebalance", *self.partition_by), chosen[0][0], chosen[-1][1])

    def _delete(self, folders: list[str]) -> None:
        context = self.spark.sparkContext
        for folder in folders:
            name = folder.rsplit("/", 1)[1]
            if name in _written:
                path = context._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
                _written.discard(name)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """The rows of all batches, or of one that isn't merged yet; no rows if nothing was logged."""
        live, _ = self._folders()
        return self._load([folder for first, last, folder in live if batch_id is None or first == last == batch_id])


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available now, wait, and return it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q

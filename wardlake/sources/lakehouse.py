"""Stored tables: a catalog database whose files live in the cluster's shared folder.

Every write of a table makes a new version in a folder of its own. Which version of each table
counts is said by a manifest, a small file written last that names one version of every table.
So tables written together switch together, a stop at any time leaves the last complete set,
and a later process that opens the same folder finds that set, even where the catalog itself
was not kept. One process writes at a time; others may read meanwhile, because versions stay
until they are removed.

Later jobs read the stored table back, which cuts the lineage of long plans. Files go under
the shared folder named by the session's ``spark.checkpoint.dir`` so every executor can reach
them; each lakehouse is a database of its own so concurrent runs do not collide.
"""

from __future__ import annotations

import json
import logging
import re
import tempfile
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Read from the session. Only a local-mode session without the setting gets a fresh
    folder of its own (as in tests); a cluster session without it is an error, because a
    machine-local folder is not visible to the executors.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="wardlake-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def matching_paths(spark: SparkSession, pattern: str) -> list:
    """Paths on the shared file system that match, in order of their names."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted((f.getPath() for f in found), key=lambda p: p.toString())


class Lakehouse:
    """A catalog database holding the bronze and silver tables of one deployment."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        if not _NAME.match(database):
            raise ValueError(f"bad database name {database!r}")
        self.spark = spark
        self.database = database
        self.root = root.rstrip("/")
        self._lock = threading.RLock()
        self._written: set[str] = set()
        self._pending: dict[str, dict[str, str]] | None = None
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}'"
        )
        self._named = self._last_manifest() or self._complete_versions()
        for table in self._named:
            self._point(table)

    def _files(self, pattern: str) -> list:
        """Paths below the folder that match, in order of their names."""
        return matching_paths(self.spark, f"{self.root}/{pattern}")

    def _last_manifest(self) -> dict[str, dict[str, str]]:
        """The newest manifest that was written to its end."""
        context = self.spark.sparkContext
        for path in reversed(self._files("_manifests/*.json")):
            stream = path.getFileSystem(context._jsc.hadoopConfiguration()).open(path)
            try:
                return json.loads(context._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            except json.JSONDecodeError:
                log.warning("%s is incomplete; using the one before", path.toString())
            finally:
                stream.close()
        return {}

    def _complete_versions(self) -> dict[str, dict[str, str]]:
        """The last complete version of every table in a folder without manifests."""
        done = [path.getParent() for path in self._files("*/v*/_SUCCESS")]
        return {
            version.getParent().getName(): {"version": version.getName(), "schema": self.spark.read.parquet(version.toString()).schema.json()}
            for version in done
        }

    def _commit(self, tables: dict[str, dict[str, str]]) -> None:
        """Name these versions, and those of all other tables as before."""
        context = self.spark.sparkContext
        named = self._named | tables
        path = context._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_manifests/{time.time_ns():020d}.json")
        out = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path, False)
        out.write(json.dumps(named).encode())
        out.close()
        self._named = named

    def _path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/{version}"

    def _point(self, table: str, entry: dict[str, str] | None = None) -> None:
        """Let the catalog read a table from the given version, or else from the named one."""
        entry = entry or self._named.get(table)
        self.drop(table)
        if entry:
            schema = StructType.fromJson(json.loads(entry["schema"]))
            self.spark.catalog.createTable(self.name(table), path=self._path(table, entry["version"]), source="parquet", schema=schema)

    def versions(self) -> dict[str, str]:
        """The folder that each table is read from by whoever opens the lakehouse now."""
        return {table: self._path(table, entry["version"]) for table, entry in self._named.items()}

    @contextmanager
    def together(self) -> Iterator[None]:
        """Tables stored inside the block take effect for others all at once, at its end.

        This process reads them at once. If the block fails, it returns to the former ones.
        """
        if self._pending is not None:  # inside another block, which ends later
            yield
            return
        self._pending = {}
        try:
            yield
            if self._pending:
                self._commit(self._pending)
        except BaseException:
            for table in self._pending:
                self._point(table)
            raise
        finally:
            self._pending = None

    def remove_replaced(self) -> list[str]:
        """Delete the versions that this object has written and replaced since.

        Nothing may be reading them any more. Versions of other processes are left alone.
        """
        context = self.spark.sparkContext
        gone = sorted(self._written - set(self.versions().values()) - {self._path(t, e["version"]) for t, e in (self._pending or {}).items()})
        for version in gone:
            path = context._jvm.org.apache.hadoop.fs.Path(version)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
            self._written.discard(version)
        return gone

    @classmethod
    def create(cls, spark: SparkSession, database: str | None = None, root: str | None = None):
        """Open (or create) a lakehouse; defaults to a new database in the shared folder."""
        database = database or f"wardlake_{uuid.uuid4().hex[:12]}"
        if root is None:
            root = f"{shared_dir(spark)}/lakehouse/{database}"
        return cls(spark, database, root)

    def name(self, table: str) -> str:
        if not _NAME.match(table):
            raise ValueError(f"bad table name {table!r}")
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as ``table``, replacing any older version, and return the stored table."""
        self.name(table)  # checks the name before anything is written
        entry = {"version": f"v{time.time_ns():020d}", "schema": df.schema.json()}
        df.write.parquet(self._path(table, entry["version"]))
        with self._lock:
            self._written.add(self._path(table, entry["version"]))
            if self._pending is None:
                self._commit({table: entry})
            else:
                self._pending[table] = entry
            self._point(table, entry)
        return self.table(table)

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def tables(self, prefix: str = "") -> list[str]:
        """Stored table names starting with ``prefix`` (case-sensitive), sorted."""
        names = [t.name for t in self.spark.catalog.listTables(self.database)]
        return sorted(n for n in names if n.startswith(prefix))

    def row_counts(self, prefix: str = "") -> DataFrame:
        """One row per stored table whose name starts with ``prefix``: table_name, row_count."""
        return row_counts(self.spark, {t: self.table(t) for t in self.tables(prefix)})

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Count the rows of each table as one distributed union of global counts."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")
        )
        for name, df in sorted(tables.items())
    ]
    if not frames:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

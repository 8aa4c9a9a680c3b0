"""Readers for the raw exports.

Raw exports come either as CSV files with a header (the production hand-off) or as
Parquet datasets. Both are read as DataFrames with every column as exported; nothing is
collected to the driver.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

RAW_TABLES = (
    "patients",
    "encounters",
    "conditions",
    "chartevents",
    "labevents",
    "outputevents",
    "medications",
)


def _needs_whole_files(spark: SparkSession, path: str) -> bool:
    """Whether a CSV record may go on in the next line, or a line is blank but not empty.

    A line with an odd number of quotes opens or closes a field that holds a line break. If
    there is none, every line is a record of its own. Many tasks share this scan of a file.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    bare_return = F.instr(line, "\r").between(1, F.length(line) - 1)
    blank = line.rlike(r"^[\x00-\x20]+$") & (line != "\r")
    found = (quotes % 2 == 1) | bare_return | blank
    return bool(spark.read.text(path, lineSep="\n").agg(F.max(found)).first()[0])


def csv_ingest(
    spark: SparkSession,
    path: str,
    infer: bool = False,
    sep: str = ",",
    multi_line: bool = True,
    schema=None,
) -> DataFrame:
    """Read one CSV export with a header, keeping every field and row intact.

    Fields are quoted with double quotes and inner quotes are doubled, so the escape
    character is the quote itself. Without inference every value stays text exactly as
    written (leading zeros and nested text survive); an empty unquoted field is NULL.
    ``multi_line`` lets a quoted field hold line breaks. Whether one does is looked up first:
    only then does Spark read each file in one task, so such exports should arrive as many
    files; all others are split. ``multi_line=False`` saves that look.
    """
    multi_line = multi_line and _needs_whole_files(spark, path)
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("sep", sep)
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        # An empty unquoted field is NULL, a quoted empty field ("") is an empty string:
        # the null marker is a character that never occurs in exported text.
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
    )
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet export ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class RawTables:
    """The raw exports of one folder, read lazily by table name."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.fmt}"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.fmt == "csv":
                self._cache[name] = csv_ingest(self.spark, self.path(name))
            else:
                self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def get(self, name: str) -> DataFrame | None:
        """The table, or None with a warning when its source is missing."""
        try:
            df = self[name]
            df.schema  # resolves the path now
            return df
        except AnalysisException as e:
            if is_missing_path(e):
                log.warning("source %s not found; skipping", self.path(name))
                return None
            raise


def is_missing_path(e: AnalysisException) -> bool:
    """True when the error says the input path does not exist."""
    cond = getattr(e, "getCondition", None) or getattr(e, "getErrorClass", None)
    code = cond() if cond else None
    return code == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(e)

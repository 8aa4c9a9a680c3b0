"""From raw documents to packed training batches.

Each stage takes the documents its predecessor kept: quality rules, exact and near
deduplication, mixing of sources to their target weights, and packing into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.llm.exact_dedup import drop_copies
from wardlake.llm.mixing import mix_sources
from wardlake.llm.near_dedup import drop_near_copies
from wardlake.llm.packing import pack
from wardlake.llm.quality import keep_good
from wardlake.llm.storage import documents, stored

STAGES = [
    ("quality rules", lambda spark, docs, source_dir: keep_good(docs)),
    ("exact deduplication", lambda spark, docs, source_dir: drop_copies(docs)),
    ("near deduplication", lambda spark, docs, source_dir: drop_near_copies(docs)),
    ("mixing", lambda spark, docs, source_dir: mix_sources(docs)),
    ("packing", lambda spark, docs, source_dir: pack(docs)),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The packed corpus of ``documents.parquet`` in a folder; each stage's result is stored."""
    docs = documents(spark, source_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir))
    return STAGES[-1][1](spark, docs, source_dir)

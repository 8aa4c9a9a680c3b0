"""Merkle manifest of a document collection: one root digest, and a proof for every document.

A document's leaf is the SHA-256 of its fields. The leaves of a source, in order of doc_id,
are hashed in runs of ``FANOUT`` until one digest is left, and the digests of all sources
are hashed the same way into the root. Every inner digest is stored with its children.

A proof is found by descending that store from the root: the digits of a document's rank, in
base FANOUT, say which child to take on every level, and the children passed over are its
siblings. Documents whose ranks begin with the same digits descend as one row, so a level
takes as many rows as it has digests, not as many as there are documents. Proofs are read from the leaf up, so the
collected path is reversed at the end.

Ranks come from a range-partitioned sort and a small table of counts per partition, and
runs are formed by their number, so a source of any size is spread over all tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.storage import stored

FANOUT = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_SIBLINGS = "array<struct<left:string,right:string>>"


def leaf(fields: dict[str, Column]) -> Column:
    """SHA-256 of a document's fields, each as its byte count, a colon and its value.

    A null field is ``-``, so null and empty differ, and no two documents write alike.
    """
    parts = []
    for value in fields.values():
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``rank``, their place from 0 within the group, and the group's ``size``.

    Rows are sorted across range partitions, which may cut a group anywhere. A row's rank is
    its place in its partition and the number of rows of its group in the partitions before.
    """
    place = F.monotonically_increasing_id()
    placed = stored(rows.orderBy(F.col(group).asc_nulls_first(), *order).withColumn("place", place).withColumn("part", F.shiftright("place", 33)))
    pieces = placed.groupBy(group, "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    same = Window.partitionBy(group)
    before = F.sum("n").over(same.orderBy("part")) - F.col("n")
    pieces = stored(
        pieces.select(F.col(group).alias("_group"), F.col("part").alias("_part"), "first", before.alias("before"), F.sum("n").over(same).alias("size"))
    )
    joined = placed.join(pieces, F.col(group).eqNullSafe(F.col("_group")) & (F.col("part") == F.col("_part")))
    return joined.select(*rows.columns, (F.col("place") - F.col("first") + F.col("before")).alias("rank"), "size")


def build(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The tree of every group: records of children by digest for each level, and the tops.

    ``leaves`` has group, rank, size, digest and load, which travels with a leaf. Records have
    digest and children, those of the leaves first. Tops have group, digest, height and load;
    a single leaf is its own top, of height 0.
    """
    records, tops, nodes = [], [], leaves
    while True:
        tops.append(nodes.where("size = 1").select("group", "digest", F.lit(len(records)).alias("height"), "load"))
        nodes = nodes.where("size > 1")
        if nodes.isEmpty():
            return records, reduce(DataFrame.unionByName, tops)
        child = F.struct("rank", "digest", "load")
        runs = nodes.groupBy("group", F.expr(f"rank div {FANOUT}").alias("rank"), F.ceil(F.col("size") / FANOUT).alias("size"))
        runs = runs.agg(F.array_sort(F.collect_list(child)).alias("children"))
        runs = stored(runs.withColumn("digest", F.sha2(F.array_join("children.digest", ""), 256)))
        # Equal digests have equal children, down to the leaves and what travels with them.
        records.append(runs.select("digest", F.transform("children", lambda c: F.struct(c["digest"], c["load"])).alias("children")))
        nodes = runs.select("group", "rank", "size", "digest", F.lit(None).cast(leaves.schema["load"].dataType).alias("load"))


def descend(records: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf below the tops with its path: the siblings on each level, from the top down.

    ``tops`` has digest, height, load, the path so far and any other columns, which are passed
    on to the leaves.
    """
    passed = [c for c in tops.columns if c not in ("digest", "height", "load", "path")]
    front = tops.where(F.col("height") == len(records))
    for level in range(len(records), 0, -1):
        record = records[level - 1].dropDuplicates(["digest"])
        children = front.join(record.withColumnRenamed("digest", "_digest"), F.col("digest") == F.col("_digest"))
        digit = F.posexplode(F.col("children")).alias("digit", "child")
        children = children.select("path", *passed, "children.digest", digit)
        step = F.struct(
            F.array_join(F.slice("digest", 1, F.col("digit")), "").alias("left"),
            F.array_join(F.slice("digest", F.col("digit") + 2, FANOUT), "").alias("right"),
        )
        children = children.select(
            F.col("child.digest").alias("digest"), F.lit(level - 1).alias("height"), F.col("child.load").alias("load"),
            F.array_append("path", step).alias("path"), *passed,
        )
        front = children.unionByName(tops.where(F.col("height") == level - 1))
        front = stored(front) if level > 1 else front
    return front


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings, given from the top down."""
    up = lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256)
    return F.aggregate(F.reverse(path), digest, up)


def manifest(docs: DataFrame, received: str | None = None) -> DataFrame:
    """One row per document: its leaf, the digest of its source, the root and its proof.

    ``docs`` needs doc_id, source, lang, n_chars and text; other columns are ignored.
    ``received`` names a column with the text as a reader has it; ``folded_root`` follows from
    that text and the proof, and ``verified`` says whether it is the root. Without it, the
    document's own text is checked.

    Any field may be null and a text of any length is hashed whole. Documents without source
    are a source of their own, the first. Rows that repeat a doc_id are ordered by their
    leaves, and equal rows are leaves of their own. A source of one document has its leaf as
    digest. No documents give no rows.
    """
    own = {name: F.col(name) for name in FIELDS}
    theirs = own | {"text": F.col(received or "text")}
    # Stored, because sorting reads its input twice.
    rows = stored(docs.select("source", "doc_id", leaf(own).alias("digest"), leaf(theirs).alias("received")))
    rows = ranked(rows, "source", ["doc_id", "digest"])
    records, sources = build(
        rows.select(F.col("source").alias("group"), "rank", "size", "digest", F.struct("doc_id", "received").alias("load"))
    )
    sources = stored(sources)
    above = ranked(sources.withColumn("all", F.lit(0)), "all", [F.col("group").asc_nulls_first()])
    subtree = F.struct("height", "load").alias("load")
    upper, top = build(above.select(F.col("all").alias("group"), "rank", "size", "digest", subtree))
    start = top.select("digest", "height", "load", F.array().cast(_SIBLINGS).alias("path"), F.col("digest").alias("root"))
    subroots = descend(upper, stored(start)).select("digest", "load.*", "path", "root", F.col("digest").alias("subroot"))
    leaves = descend(records, stored(subroots))
    siblings = F.transform(F.reverse("path"), lambda s: F.concat(s["left"], s["right"]))
    return leaves.select(
        "load.doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"), folded(F.col("load.received"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))

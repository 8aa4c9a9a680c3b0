"""Near-duplicates by SimHash fingerprints, found with vantage-point trees.

A fingerprint has 64 bits, each decided by a majority of a text's word shingles. Fingerprints
that differ in at most ``RADIUS`` bits are linked, and chains of links form a component.

Distances between unrelated fingerprints all lie near 32 bits, where the triangle bound of a
vantage point excludes little. So the bits are cut into three bands. Of 4 differing bits, one
band holds at most one, and within a band the bound is sharp: for any vantage point, the
distance of such a pair is the same (equal bands) or differs by exactly one. Each band has a
tree of its own:

1. A vantage point on every level deals fingerprints out by their distance to it, and the
   distances along the way name the shard that a fingerprint lives in.
2. A fingerprint also visits the shards across the boundary: those that its band would be in
   with one bit flipped. Of two such shards, only the nearer one's members visit the other.
3. In a shard, members are compared with members and visitors over all 64 bits.

Equal fingerprints are one entry from the start. A shard passes on its components, not its
pairs, and a large shard is compared in blocks by several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from wardlake.llm.components import connected_components
from wardlake.llm.groups import ranges, starts, whole_groups
from wardlake.llm.storage import documents, on_texts, stored

SHINGLE, SEED, RADIUS = 4, 42, 4
#: First bit and number of bits of each band; RADIUS < 2 * the number of bands.
BANDS = ((0, 22), (22, 21), (43, 21))
#: One for each level of the trees; any patterns do, if they differ in many bits.
VANTAGE_POINTS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xFF51AFD7ED558CCD)
#: Fingerprints of a shard that one task compares with each other, or with as many others.
BLOCK = 4000
#: Pairs compared in one numpy pass, and rows gathered before a search.
TILE, ROWS = 1 << 20, 1 << 17


def fingerprint(text: bytes | None) -> int:
    """Majority of the bits of all shingle hashes; a tie is 0, and so is a text without words.

    Words are separated by space and the ASCII controls 9 to 13, and A-Z are lower-cased.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32).tolist()
    starts, ends = [0, *(gap + 1 for gap in gaps)], [*gaps, len(line)]
    spans = list(zip(starts, ends[min(SHINGLE, len(words)) - 1 :]))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(spans), 1 << 14):
        hashes = b"".join([xxh64_digest(line[a:b], SEED) for a, b in spans[i : i + (1 << 14)]])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big", signed=True)


def fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint(t.as_py()) for t in pc.cast(texts, pa.large_binary())], pa.int64())


def _shard(bits: np.ndarray, band: int) -> np.ndarray:
    """The band's number and its distances to all vantage points, six bits each."""
    first, width = BANDS[band]
    mask, path = np.uint64(((1 << width) - 1) << first), np.full(bits.shape, band, np.int64)
    for point in VANTAGE_POINTS:
        path = path << 6 | np.bitwise_count((bits ^ np.uint64(point)) & mask)
    return path


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shard that a fingerprint lives in or visits.

    The first distance leads the path, and across a boundary it differs by one, so "visit
    higher shards only" lets each pair of neighbouring shards meet once.
    """
    for batch in batches:
        bits, ids = (batch[name].to_numpy() for name in ("bits", "id"))
        for band, (first, width) in enumerate(BANDS):
            home = _shard(bits.view(np.uint64), band)
            flips = np.uint64(1) << np.arange(first, first + width, dtype=np.uint64)
            across = np.sort(_shard(bits.view(np.uint64)[:, None] ^ flips, band), axis=1)
            visited = across > home[:, None]
            visited[:, 1:] &= across[:, 1:] != across[:, :-1]
            row, _ = np.nonzero(visited)
            everyone = np.concatenate([np.arange(len(bits)), row])
            shard, member = np.concatenate([home, across[visited]]), np.arange(len(everyone)) < len(bits)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (shard, member, bits[everyone], ids[everyone])], _DEALT)


_DEALT = ["shard", "member", "bits", "id"]


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked entries; ``root`` leads to the smallest entry of each group."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return
        np.minimum.at(root, high[apart], low[apart])
        while (root != root[root]).any():
            root[:] = root[root]


def _links(rows: pa.Table) -> pa.RecordBatch:
    """Links that join what is near in each shard; the rows hold whole shards, in order."""
    shard, member, bits, ids = (rows[name].to_numpy() for name in _DEALT)
    bits = bits.view(np.uint64)  # of a negative number, numpy counts the bits of its absolute value
    start, size = starts(shard)
    members = np.flatnonzero(member)
    of = np.repeat(np.arange(len(start)), size)[members]
    start, size = start[of], size[of]  # of each member's shard
    root, ends, done = np.arange(len(shard)), np.cumsum(size), 0
    while done < len(members):
        until = max(done + 1, int(np.searchsorted(ends, ends[done] - size[done] + TILE, side="right")))
        left = np.repeat(members[done:until], size[done:until])
        right = ranges(start[done:until], size[done:until])
        near = np.bitwise_count(bits[left] ^ bits[right]) <= RADIUS
        _merge(root, left[near], right[near])
        done = until
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the shards of a partition sorted by shard."""
    return map(_links, whole_groups(batches, "shard", ROWS))


def _near(entries: DataFrame) -> DataFrame:
    """Links a, b that connect all entries (bits, id) within RADIUS of each other."""
    dealt = entries.mapInArrow(_deal, "shard long, member boolean, bits long, id long")
    sizes = dealt.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK)
    large = stored(sizes.select("shard", F.ceil(F.col("n") / BLOCK).alias("slots")))
    # A large shard is cut into slots, and every two slots meet in a block of their own. A
    # block is named by a hash: should two names agree, only some comparisons are added.
    slot, other = F.pmod(F.xxhash64("bits"), F.col("slots")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1))
    split = dealt.join(large, "shard").select("*", slot.alias("slot"), other.alias("other"))
    block = F.xxhash64("shard", F.least("slot", "other"), F.greatest("slot", "other")).alias("shard")
    small = dealt.join(large, "shard", "left_anti").select(_DEALT)
    blocks = small.unionByName(split.select(block, *_DEALT[1:]))
    return stored(blocks.repartition("shard").sortWithinPartitions("shard").mapInArrow(_search, "a long, b long").distinct())


def group_by_fingerprint(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    ``docs`` needs doc_id and text; other columns are ignored. ``component_id`` is the smallest
    doc_id that a chain of links reaches, the document's own included. Null and empty texts
    have fingerprint zero and are linked like any other. A text of up to four words is one
    shingle. Rows that repeat a doc_id are rows of their own; a row without doc_id has no
    component and links nobody. No documents give no rows.
    """
    marked = stored(docs.select("doc_id", on_texts(fingerprints, "long")("text").alias("bits")))
    entries = stored(marked.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("id")))
    links = _near(entries)
    linked = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    roots = connected_components(linked.withColumn("root", F.col("id")), links)
    components = stored(entries.join(roots, "id", "left").select("bits", F.coalesce("root", "id").alias("component_id")))
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    hexadecimal = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return marked.join(components, "bits", "left").select("doc_id", hexadecimal, component)


def simhash_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return group_by_fingerprint(documents(spark, source_dir))

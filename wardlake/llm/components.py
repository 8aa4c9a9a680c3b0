"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.storage import stored


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Smallest node of each node's component: columns id, root.

    ``nodes`` has id with a first guess ``root`` (a node of the same component, no larger
    than id); ``links`` has a, b. Every round takes the smallest root among a node's
    neighbours and then the root of that root, so long chains shrink by halves. Minima are
    combined before the shuffle and stored before a join, so that Spark can split the rows
    of a node with very many links.
    """
    links = stored(links.select("a", "b").union(links.select("b", "a")))
    while True:
        roots = nodes.select(F.col("id").alias("b"), "root")
        nearest = stored(links.join(roots, "b").groupBy(F.col("a").alias("id")).agg(F.min("root").alias("near")))
        lower = stored(
            nodes.join(nearest, "id", "left")
            .select("id", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        )
        # A root that found a smaller one takes along all nodes below it.
        moved = stored(lower.where("root < old").groupBy(F.col("old").alias("root")).agg(F.min("root").alias("next")))
        if moved.isEmpty():
            return lower.select("id", "root")
        nodes = stored(lower.join(moved, "root", "left").select("id", F.least("root", "next").alias("root")))

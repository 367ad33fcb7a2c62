"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletally.llm.common import discard, staged


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: ``node``, ``root``.

    ``links`` has two columns of one orderable type.  Each step hangs the larger
    neighbours of every node on its smallest one, first over all neighbours, then
    over the smaller ones, until nothing changes; the number of steps grows with
    the logarithm of the longest chain.  Neighbour minima are partial aggregates,
    so a node with very many links is no hot group.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct()
    links = staged(links, "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("smallest"))
        large = (
            both.where("root > node")
            .join(nearest, "node")
            .select(F.col("root").alias("node"), F.col("smallest").alias("root"))
            .where("node != root")
            .distinct()
        )
        smallest = large.groupBy("node").agg(F.min("root").alias("smallest"))
        small = (
            large.join(smallest, "node")
            .select(F.explode(F.array("node", "root")).alias("node"), F.col("smallest").alias("root"))
            .where("node != root")
            .distinct()
        )
        links, used = staged(small, "links"), links
        discard(used)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now

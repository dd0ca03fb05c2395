"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.storage import cut


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node; the root is the component's smallest node.

    ``links`` has two long columns ``u, v``. Each round links all larger
    neighbours of a node to its smallest one, then all smaller ones, until only
    stars are left; the number of rounds grows with the logarithm of a
    component's size. A node with very many links is spread by partial
    aggregation and by adaptive skew joins; nothing is collected but a checksum.
    """
    edges, before = cut(links.where("u != v").select("u", "v").distinct(), "links"), None
    while True:
        checksum = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v"))).first()
        if checksum == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        before = checksum
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")

"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node``, ``root``.

    ``links`` has two columns of ids, in any order.  Every round points the
    neighbours of each node to its smallest neighbour, first the larger ones
    and then the smaller ones, until only stars around the smallest nodes are
    left; the number of rounds grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    edges = stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(),
        "links",
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy(F.col("node").alias("at")).agg(F.least(F.min("root"), F.first("node")).alias("lowest"))
        larger = both.join(lowest, F.col("node") == F.col("at")).where("root > node")
        edges = stored(larger.select(F.col("root").alias("node"), F.col("lowest").alias("root")).distinct(), "large-stars")
        lowest = edges.groupBy(F.col("node").alias("at")).agg(F.min("root").alias("lowest"))
        smaller = edges.join(lowest, F.col("node") == F.col("at")).where("root != lowest")
        edges = stored(
            smaller.select(F.col("root").alias("node"), F.col("lowest").alias("root"))
            .unionByName(lowest.select(F.col("at").alias("node"), F.col("lowest").alias("root")))
            .distinct(),
            "small-stars",
        )
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            return edges
        before = state

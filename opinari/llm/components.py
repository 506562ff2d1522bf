"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinari.session import saved, shared_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of links (a, b).

    Every round hangs the larger neighbours of each node on its smallest one, then the
    smaller neighbours; the rounds end when all nodes hang on the smallest of their
    component, after about as many rounds as its longest path has binary digits. Links may
    repeat; those with a null or from a node to itself are left out.
    """
    shared_folder(links.sparkSession)
    links = links.where("a != b")
    edges = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()).groupBy("node").agg(
                F.min("component").alias("component"))
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(
            F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = saved(large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .where("u != v").union(least).distinct())
